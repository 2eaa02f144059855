"""Taking newly labelled passengers into the history, and into the model in use if that helps."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators import trees
from tabspark.operators.sampling import holdout_split
from tabspark.operators.trees import ForestSpec
from tabspark.plans import modeling
from tabspark.plans.features import SEED, indicator_encoder
from tabspark.plans.prepare import KEY, LABEL, labelled_passengers, preparation
from tabspark.plans.uploads import first_records, parsed_uploads
from tabspark.session import run_folder
from tabspark.sources.csv_lines import good_records
from tabspark.sources.tables import PASSENGER_COLUMNS, save_table

RESULT = "model string, n_train bigint, n_holdout bigint, accuracy double, in_use boolean"


def _fit(rows: DataFrame) -> PipelineModel:
    """Preparation, levels and forest, all learned from ``rows`` alone."""
    known = Pipeline(stages=[*preparation().getStages(), indicator_encoder(True)]).fit(rows)
    *steps, encoder = known.stages
    prepared = PipelineModel(steps).transform(rows).withColumn(modeling.TARGET, F.col(LABEL).cast("double"))
    forest = trees.fit_forest(modeling.weighted(prepared, encoder), ForestSpec(100, 10, SEED), modeling.TARGET, modeling.WEIGHT)
    return PipelineModel([*known.stages, forest])


def retrain(spark: SparkSession, history: DataFrame, labelled: DataFrame, folder: str) -> DataFrame:
    """Compare a model of ``history`` with one that also knows ``labelled``, on passengers that neither has seen.

    Both tables hold labelled passenger records, one per passenger; one in both counts as newly
    labelled only.  The joint history, the model of the old one, and the new model if it is strictly better, are
    written under ``folder``; the table ``in_use`` there names the model to use.
    """
    old = history.join(labelled.select(KEY), KEY, "left_anti").select(*PASSENGER_COLUMNS, F.lit(False).alias("is_new"))
    joint = save_table(old.unionByName(labelled.select(*PASSENGER_COLUMNS, F.lit(True).alias("is_new"))), f"{folder}/history")
    split = save_table(holdout_split(joint, KEY, SEED), f"{folder}/split")
    unseen, seen = split.where("in_holdout"), split.where("not in_holdout")
    known = seen.where("not is_new")
    current, retrained = trees.parallel_map(_fit, [known, seen])
    scores = [modeling.accuracy(m.transform(unseen), LABEL) for m in (current, retrained)]
    better = scores[1] > scores[0]
    current.write().save(f"{folder}/current")
    if better:
        retrained.write().save(f"{folder}/retrained")
    n_holdout = unseen.count()
    rows = [("current", known.count(), n_holdout, scores[0], not better), ("retrained", seen.count(), n_holdout, scores[1], better)]
    return save_table(spark.createDataFrame(rows, RESULT), f"{folder}/in_use")


def retrain_on_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the labelled uploads to the passengers, and use the retrained forest if it predicts unseen ones better."""
    good = good_records(parsed_uploads(spark, data_dir)).where((F.col("kind") == "train") & F.col(LABEL).isNotNull())
    folder = run_folder(spark, "retrain_on_new_labels")
    return retrain(spark, labelled_passengers(spark, data_dir), save_table(first_records(good), f"{folder}/labelled"), folder)
