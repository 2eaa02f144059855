"""The study on tables, columns, classifiers and a final model that the caller names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators import profile, stats
from tabspark.operators.encode import IndicatorEncoder
from tabspark.operators.tuning import tune_classifier
from tabspark.plans import modeling
from tabspark.plans.prepare import CATEGORICAL, KEY, LABEL, LEVEL_ORDER, NUMERIC, preparation
from tabspark.plans.review import review_report
from tabspark.plans.uploads import first_records, parsed_uploads
from tabspark.session import run_folder
from tabspark.sources.csv_lines import good_records
from tabspark.sources.csv_out import write_csv
from tabspark.sources.tables import save_table

TARGET = modeling.TARGET


@dataclass(frozen=True)
class StudySettings:
    """What a study does with its tables.

    ``classifiers`` maps a name to a ``pyspark.ml`` classifier and its grid (parameter name to values);
    ``trees`` lists candidates of the pruned decision tree, which also knows ``min_samples_split``.  ``final`` names the
    classifier that predicts, whatever the leaderboard says.
    """
    features: Sequence[str]
    classifiers: Mapping[str, tuple[Estimator, Mapping[str, Sequence]]]
    final: str
    drop: Sequence[str] = ()
    trees: Sequence[dict] = ()
    baselines: Mapping[str, str] = field(default_factory=dict)


def _encoder(settings: StudySettings, features: Sequence[str]) -> IndicatorEncoder:
    known = {f: level for f, level in settings.baselines.items() if f in features}
    return IndicatorEncoder(list(features), "features", LEVEL_ORDER, known, bool(known))


def write_reports(raw: DataFrame, train: DataFrame, folder: str) -> None:
    """Review of the training table, and how its columns go with each other."""
    save_table(review_report(raw), f"{folder}/review")
    save_table(profile.preview(raw, KEY, 10), f"{folder}/preview")
    measures = [c for c in NUMERIC if c != KEY]
    normality = [stats.shapiro_wilk(train, c, KEY, 0.03) for c in measures]
    save_table(normality[0].unionByName(normality[1]), f"{folder}/normality")
    save_table(stats.anova(train, list(CATEGORICAL), measures), f"{folder}/anova")
    save_table(stats.association_matrix(train, list(CATEGORICAL)), f"{folder}/cramers_v")
    save_table(stats.correlation_matrix(train, list(NUMERIC)), f"{folder}/correlation")


def own_study(spark: SparkSession, train: DataFrame, score: DataFrame, settings: StudySettings, folder: str) -> DataFrame:
    """Review, prepare, select features, tune and predict; returns ``passenger_id, p_survived, survived``.

    ``train`` and ``score`` hold raw passenger records, one per passenger.  Only labelled rows of
    ``train`` are learned from, fill values included.  Reports, the elimination log, the leaderboard, the final
    model and the predictions as CSV are written under ``folder``.
    """
    labelled = train.where(F.col(LABEL).isNotNull())
    prepared = preparation().fit(labelled)
    rows = save_table(prepared.transform(labelled).withColumn(TARGET, F.col(LABEL).cast("double")), f"{folder}/prepared_train")
    write_reports(train, rows.drop(TARGET), folder)

    start = [f for f in settings.features if f not in settings.drop]
    rounds, log = modeling.eliminate_by_forest(rows, start, _encoder(settings, start))
    modeling.write_elimination(spark, rounds, log, f"{folder}/elimination")
    encoder = _encoder(settings, rounds[-1]["features_left"])

    part, holdout = modeling.split_rows(rows)
    board, best = [], {}
    if settings.trees:
        scores = modeling.tree_cv(spark, part, list(settings.trees), encoder=encoder)
        chosen = settings.trees[modeling.pick_best(scores)]
        _, _, predicted = modeling.fit_and_score(spark, modeling.tree_spec(chosen), part, holdout, encoder)
        board.append(("decision_tree", len(settings.trees), {k: float(v) for k, v in chosen.items()}, modeling.accuracy(predicted)))
    levels = encoder.fit(part)
    for name, (classifier, grid) in settings.classifiers.items():
        found = tune_classifier(levels.transform(part), classifier, grid, KEY)
        best[name] = {p: found.bestModel.getOrDefault(p) for p in grid}
        board.append((name, len(found.avgMetrics), {k: float(v) for k, v in best[name].items()}, modeling.accuracy(found.transform(levels.transform(holdout)))))
    save_table(spark.createDataFrame(board, "model string, n_candidates int, best_params map<string,double>, holdout_accuracy double"), f"{folder}/leaderboard")

    classifier = settings.classifiers[settings.final][0]
    levels = encoder.fit(rows)
    model = classifier.copy({classifier.getParam(p): v for p, v in best[settings.final].items()}).fit(levels.transform(rows))
    final = PipelineModel(stages=[prepared, levels, model])
    final.write().save(f"{folder}/model")
    chance = vector_to_array(F.col("probability"))[1]
    predictions = final.transform(score).select(KEY, chance.alias("p_survived"), (chance > 0.5).cast("int").alias(LABEL))
    predictions = save_table(predictions, f"{folder}/probabilities")
    write_csv(predictions.select(KEY, LABEL), f"{folder}/predictions")
    return predictions


UPLOAD_FEATURES = ("pclass", "sex", "sibsp", "parch", "embarked", "title", "fare_binned", "age_binned")


def study_on_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled uploads with logistic regression, and predict the passengers of the others."""
    good = save_table(good_records(parsed_uploads(spark, data_dir)), f"{run_folder(spark, 'uploads')}/good")
    train = first_records(good.where((F.col("kind") == "train") & F.col(LABEL).isNotNull()))
    regression = LogisticRegression(labelCol=TARGET, maxIter=100)
    settings = StudySettings(
        features=UPLOAD_FEATURES, drop=(KEY, "age", "fare", "cabin"), classifiers={"logistic_regression": (regression, {"regParam": [0.001, 0.01, 0.1]})},
        trees=modeling.grid_candidates(spark, data_dir, "decision_tree"), final="logistic_regression")
    return own_study(spark, train, first_records(good.where(F.col("kind") == "score")), settings, run_folder(spark, "study_on_uploads"))
