"""How far the mix of the scoring table has moved from the table a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.plans.prepare import MODEL_FEATURES, prepared_tables


def level_drift(train: DataFrame, score: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare how often each level of ``features`` occurs in two tables.

    One row per feature and level found in either table; null is a level of its
    own.  ``shift`` is half the summed difference of the shares: 0 for the same mix, 1 for
    none in common, null if a table is empty.
    """
    def levels(part: DataFrame, name: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])
        return part.select(F.explode(pairs).alias("_p")).groupBy("_p.feature", "_p.level").agg(F.count(F.lit(1)).alias(name))

    both = levels(train, "n_train").unionByName(levels(score, "n_score"), allowMissingColumns=True)
    counts = both.groupBy("feature", "level").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_train", "n_score")])
    # every row has one level of each feature, so a feature's counts add up to the rows of the table
    whole = Window.partitionBy("feature")
    shares = counts.select("*", *[F.try_divide(F.col(n).cast("double"), F.sum(n).over(whole)).alias(s) for n, s in (("n_train", "train_share"), ("n_score", "score_share"))])
    return shares.withColumn("shift", F.sum(F.abs(F.col("train_share") - F.col("score_share"))).over(whole) / 2)


def manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of every model feature in the manifest against the labelled history."""
    train, score, _ = prepared_tables(spark, data_dir)
    return level_drift(train, score, MODEL_FEATURES)
