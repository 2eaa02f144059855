"""Combinations of attributes that go with surviving or not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.plans.prepare import LABEL, labelled_rows, prepared_tables

PATTERN_FEATURES = ("pclass", "sex", "cabin", "title", "fare_binned", "age_binned", "embarked", "sibsp", "parch")
LEAST_SHARE = 0.01


def frequent_patterns(rows: DataFrame, features: Sequence[str], label: str, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every set of feature values that at least ``least_share`` of ``rows`` have together, with the share of positive labels.

    A value that is rare by itself is in no frequent pattern, so it is left out first.  What
    remains has few distinct profiles, and only these are expanded to their subsets.  A null is part of no
    pattern.
    """
    total, positive = rows.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1)).first()
    items = [F.concat(F.lit(f"{f}="), F.col(f).cast("string")) for f in features]
    profiles = rows.groupBy(F.filter(F.array(*items), lambda i: i.isNotNull()).alias("items")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_survived")).persist()
    single = profiles.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    # at most 1 / least_share values of a feature reach that share
    common = [r["item"] for r in single.where(F.col("n") >= least_share * total - 1e-9).select("item").collect()]
    kept = profiles.select(F.filter("items", lambda i: i.isin(common)).alias("items"), "n", "n_survived").groupBy("items").agg(
        F.sum("n").alias("n"), F.sum("n_survived").alias("n_survived"))
    none = F.array(F.array().cast("array<string>"))
    subsets = F.aggregate("items", none, lambda found, item: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(item)))))
    counted = kept.select(F.explode(subsets).alias("pattern"), "n", "n_survived").where(F.size("pattern") > 0).groupBy("pattern").agg(F.sum("n").alias("n"), F.sum("n_survived").alias("n_survived"))
    rate = F.col("n_survived") / F.col("n")
    return counted.where(F.col("n") >= least_share * total - 1e-9).select(
        "pattern", "n", "n_survived", rate.alias("survival_rate"), F.try_divide(rate, F.lit(positive / total if total else 0.0)).alias("lift"))


def survival_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute combinations that at least one in a hundred labelled passengers share, and how these fared."""
    train, _, _ = prepared_tables(spark, data_dir)
    return frequent_patterns(labelled_rows(train), PATTERN_FEATURES, LABEL)
