"""Why the models of the study predict what they do, and where they err."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.hashing import seeded_key
from tabspark.operators import trees
from tabspark.operators.errors import error_report, shuffled_once
from tabspark.operators.shapley import forest_contributions
from tabspark.operators.trees import ForestSpec
from tabspark.plans import modeling
from tabspark.plans.features import SEED, indicator_encoder
from tabspark.plans.modeling import TARGET
from tabspark.plans.prepare import KEY, LABEL, MODEL_FEATURES, labelled_rows, prepared_tables
from tabspark.session import run_folder

REPORT_GROUPS = ("sex", "pclass", "title")


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and AUC of the winning model on the holdout, overall and by sex, class and title."""
    winner = modeling.holdout_winner(spark, data_dir)
    _, hold = modeling.study_split(spark, data_dir)
    scored = modeling.predict(spark, winner.model, winner.spec, winner.encoder.transform(hold)).select(KEY, LABEL, "prediction", "chance")
    people = labelled_rows(prepared_tables(spark, data_dir)[0]).select(KEY, *REPORT_GROUPS)
    return error_report(scored.join(people, KEY), people, REPORT_GROUPS, LABEL, "prediction", "chance")


def permuted_importance(spark: SparkSession, winner: modeling.FinalModel, hold: DataFrame) -> DataFrame:
    """Accuracy on ``hold`` before and after each model feature is shuffled, beside its impurity importance."""
    donors = {f: seeded_key(F.col(KEY), SEED, f"shuffle:{f}:") for f in MODEL_FEATURES}
    shuffled = shuffled_once(hold, KEY, MODEL_FEATURES, donors)
    right = F.avg((F.col(TARGET) == F.col("prediction")).cast("double"))
    baseline = modeling.predict(spark, winner.model, winner.spec, winner.encoder.transform(hold)).agg(right.alias("baseline_accuracy"))
    permuted = modeling.predict(spark, winner.model, winner.spec, winner.encoder.transform(shuffled)).groupBy(F.col("shuffled").alias("feature")).agg(right.alias("permuted_accuracy"))
    impurity = modeling.grouped_frame(spark, modeling.importance_frame(spark, winner)).withColumnRenamed("importance", "impurity_importance")
    return impurity.join(permuted, "feature", "left").join(F.broadcast(baseline)).select(
        "feature", "baseline_accuracy", "permuted_accuracy", (F.col("baseline_accuracy") - F.col("permuted_accuracy")).alias("importance"), "impurity_importance")


def importance_by_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the winning model loses on the holdout when one feature is shuffled."""
    winner = modeling.holdout_winner(spark, data_dir)
    _, hold = modeling.study_split(spark, data_dir)
    return permuted_importance(spark, winner, hold)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered every manifest passenger's predicted chance of survival."""
    train, score, _ = prepared_tables(spark, data_dir)
    rows = labelled_rows(train).withColumn(TARGET, F.col(LABEL).cast("double"))
    encoder = indicator_encoder(True).fit(rows)
    model = trees.fit_forest(modeling.weighted(rows, encoder), ForestSpec(100, 10, SEED), TARGET, modeling.WEIGHT)
    explained = forest_contributions(spark, model, encoder, score.select(KEY, *MODEL_FEATURES), rows, f"{run_folder(spark, 'explain_predictions')}/forest")
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in MODEL_FEATURES]).alias("feature"), F.col("contributions").alias("contribution"))
    return explained.select(KEY, F.explode(pairs).alias("p"), "base", F.col("chance").alias("p_survived")).select(
        KEY, "p.feature", "p.contribution", "base", "p_survived")
