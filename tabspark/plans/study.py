"""The end-to-end study and the jobs built on the final model.

``select_features`` reports the association statistics, drops hand-picked
columns and runs backward elimination; ``study_run`` chains review,
preparation, selection, tuning, refit and scoring, writing each stage's
table; ``score_uploaded_files`` scores uploaded records with the final model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.plans import association, modeling
from tabspark.plans.prepare import KEY, LABEL, MODEL_FEATURES, prepared_tables
from tabspark.plans.review import review_report
from tabspark.plans.uploads import PREDICTION_SCHEMA, first_records, parsed_uploads
from tabspark.session import run_folder
from tabspark.sources import tables
from tabspark.sources.csv_lines import good_records
from tabspark.sources.csv_out import read_csv, write_csv
from tabspark.sources.tables import save_table
from tabspark.operators import profile

# Columns set aside before elimination: irrelevant ones and collinear ones.
IRRELEVANT = ("passenger_id", "age")
COLLINEAR = ("sex", "fare")


def write_feature_reports(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Normality, ANOVA, Cramer's V and correlation reports, written side by side."""
    save_table(association.shapiro_wilk_fare(spark, data_dir).unionByName(association.shapiro_wilk_age(spark, data_dir)),
               f"{folder}/normality")
    save_table(association.anova_matrix(spark, data_dir), f"{folder}/anova")
    save_table(association.cramers_v_matrix(spark, data_dir), f"{folder}/cramers_v")
    save_table(association.correlation_matrix(spark, data_dir), f"{folder}/correlation")


def selection_rows(rounds: list[dict], features=MODEL_FEATURES) -> list[tuple]:
    removed = {r["removed"]: r["round"] for r in rounds if r["removed"] is not None}
    return [(f, i, f not in removed, removed.get(f)) for i, f in enumerate(features, start=1)]


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which starting features backward elimination keeps; statistics and the elimination log are written."""
    folder = run_folder(spark, "select_features")
    write_feature_reports(spark, data_dir, folder)
    train, _, _ = prepared_tables(spark, data_dir)
    kept = [c for c in train.columns if c not in (*IRRELEVANT, *COLLINEAR, LABEL)]
    start = [f for f in MODEL_FEATURES if f in kept]
    rounds, log = modeling.elimination(spark, data_dir, start)
    modeling.write_elimination(spark, rounds, log, f"{folder}/elimination")
    return spark.createDataFrame(selection_rows(rounds, start), "feature string, position int, kept boolean, removed_round int")


def study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review, prepare, select, tune, refit and score; one prediction per manifest passenger, written as CSV."""
    folder = run_folder(spark, "study_run")
    passengers = tables.passengers(spark, data_dir)
    save_table(review_report(passengers), f"{folder}/review")
    save_table(profile.preview(passengers, KEY, 10), f"{folder}/preview")
    train, score, _ = prepared_tables(spark, data_dir)
    save_table(train, f"{folder}/prepared_train")
    prepared_score = save_table(score, f"{folder}/prepared_score")
    select_features(spark, data_dir)
    save_table(modeling.compare_models(spark, data_dir), f"{folder}/leaderboard")
    fm = modeling.final_model(spark, data_dir)
    imp = modeling.importance_frame(spark, fm)
    save_table(modeling.ranked_frame(modeling.grouped_frame(spark, imp)), f"{folder}/ranked_features")
    path = f"{folder}/predictions"
    write_csv(modeling.predict_rows(spark, fm, prepared_score), path)
    return read_csv(spark, path, PREDICTION_SCHEMA, line_breaks=False)


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the passengers of uploaded score files, one per passenger, written as CSV."""
    fm = modeling.final_model(spark, data_dir)
    _, _, prep = prepared_tables(spark, data_dir)
    good = good_records(parsed_uploads(spark, data_dir)).where(F.col("kind") == "score")
    preds = modeling.predict_rows(spark, fm, prep.transform(first_records(good)))
    path = f"{run_folder(spark, 'score_uploaded_files')}/predictions"
    write_csv(preds, path)
    return read_csv(spark, path, PREDICTION_SCHEMA, line_breaks=False)
