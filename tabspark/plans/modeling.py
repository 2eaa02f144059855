"""Model jobs of the survival study: fits, cross-validation, selection and tuning.

Rows are the labelled train part of the prepared tables; the eight features
are encoded as indicators with baselines left out.  Folds and the holdout come
from seeded hashes, so every result repeats for the same input and seed.
Independent fits run concurrently from a thread pool, the way a
cross-validator with parallelism does.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators import trees
from tabspark.operators.bagging import out_of_bag, out_of_bag_accuracy
from tabspark.operators.boosting import boosted_accuracies, fit_boosted
from tabspark.operators.forests import held_out_hits, held_out_tree_hits
from tabspark.plans import memo
from tabspark.operators.sampling import holdout_split, stratified_folds
from tabspark.operators.trees import BoostSpec, ForestSpec, TreeSpec, parallel_map
from tabspark.plans.features import SEED, indicator_encoder
from tabspark.plans.prepare import KEY, LABEL, MODEL_FEATURES, labelled_rows, prepared_tables
from tabspark.session import run_folder
from tabspark.sources import tables
from tabspark.sources.tables import save_table

TARGET = "label"
WEIGHT = "weight"
PREDICTION_ROWS = "passenger_id bigint, survived int, prediction int"


# --------------------------------------------------------------------- rows

def study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled model-ready rows: key, label (also as a double) and the eight features."""
    train, _, _ = prepared_tables(spark, data_dir)
    return labelled_rows(train).select(KEY, LABEL, F.col(LABEL).cast("double").alias(TARGET), *MODEL_FEATURES)


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(90% part, holdout) of the labelled rows, by the seeded split."""
    flagged = holdout_split(rows, KEY, SEED).persist()
    return flagged.where(~F.col("in_holdout")).drop("in_holdout"), flagged.where(F.col("in_holdout")).drop("in_holdout")


def study_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(90% part, holdout) of the study's labelled rows; the split is made once and stored."""
    flagged = memo.stored(spark, "study_split", data_dir, lambda: holdout_split(study_rows(spark, data_dir), KEY, SEED))
    return flagged.where(~F.col("in_holdout")).drop("in_holdout"), flagged.where(F.col("in_holdout")).drop("in_holdout")


def features_of(encoder) -> list[str]:
    """The columns that an encoder takes."""
    return encoder.getOrDefault(encoder.inputCols)


def counted(rows: DataFrame, features: Sequence[str], extra=()) -> DataFrame:
    """Distinct feature profiles with their row counts.

    Fits read them many times, so they are kept, in few partitions: their number is bounded by the level counts.
    """
    profiles = rows.groupBy(*features, TARGET, *extra).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))
    return profiles.coalesce(trees.TRAINING_PARTITIONS).persist()


def encoded(profiles: DataFrame, encoder, extra=()) -> DataFrame:
    return encoder.transform(profiles).select("features", TARGET, WEIGHT, *extra)


def weighted(rows: DataFrame, encoder, extra=()) -> DataFrame:
    """Distinct feature profiles with their row counts, encoded."""
    return encoded(counted(rows, features_of(encoder), extra), encoder, extra)


def fit_model(spark: SparkSession, spec, profiles: DataFrame):
    """Fit ``spec`` on encoded profiles."""
    if isinstance(spec, TreeSpec):
        return trees.fit_tree(profiles, spec, TARGET, WEIGHT)
    if isinstance(spec, ForestSpec):
        return trees.fit_forest(profiles, spec, TARGET, WEIGHT)
    return fit_boosted(profiles, spec, f"{run_folder(spark, 'boosting')}/trees", TARGET, WEIGHT)


def accuracy(pred: DataFrame, label: str = TARGET, prediction: str = "prediction", weight: str | None = None) -> float:
    """Share of the rows predicted right; ``weight`` says how many rows each one stands for."""
    right, number = (F.col(label) == F.col(prediction)).cast("double"), F.col(weight) if weight else F.lit(1)
    row = pred.agg(F.sum(right * number) / F.sum(number)).first()
    return float(row[0]) if row[0] is not None else float("nan")


# ----------------------------------------------------------- single models

def tree_predict(spark: SparkSession, model, spec: TreeSpec, rows: DataFrame) -> DataFrame:
    """``prediction`` and ``chance`` of class 1 by a fitted tree, pruned below nodes smaller than ``spec.min_split``."""
    if spec.min_split <= 2 * spec.min_leaf:
        return model.transform(rows).withColumns({"prediction": F.col("prediction").cast("int"), "chance": vector_to_array("probability")[1]})
    nodes = [r.asDict(recursive=True) for r in trees.node_table(spark, model, run_folder(spark, "tree")).collect()]
    ends = trees.pruned_leaf_stats(nodes, spec.max_depth, spec.min_split)
    outcomes = [(leaf, int(w[1] > w[0]), w[1] / sum(w)) for leaf, w in ends.items()]
    table = spark.createDataFrame(outcomes, "leaf int, prediction int, chance double")
    return trees.with_leaves(model, rows).join(table, "leaf").drop("leaf")


def predict(spark: SparkSession, model, spec, rows: DataFrame) -> DataFrame:
    """Encoded ``rows`` with the ``prediction`` of a fitted model and its ``chance`` of class 1."""
    if isinstance(spec, TreeSpec):
        return tree_predict(spark, model, spec, rows)
    return model.transform(rows).withColumns({"prediction": F.col("prediction").cast("int"), "chance": vector_to_array("probability")[1]})


def fit_and_score(spark: SparkSession, spec, train: DataFrame, test: DataFrame, encoder=None):
    """Fit ``spec`` on ``train`` (levels learned there) and predict ``test``; returns (model, encoder, predictions)."""
    encoder = encoder or indicator_encoder(True)
    profiles = counted(train, features_of(encoder))
    encoder = encoder.fit(profiles)
    model = fit_model(spark, spec, encoded(profiles, encoder))
    profiles.unpersist()
    return model, encoder, predict(spark, model, spec, encoder.transform(test))


def holdout_predictions(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    train, hold = study_split(spark, data_dir)
    _, _, pred = fit_and_score(spark, spec, train, hold)
    return pred.select(KEY, LABEL, "prediction")


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree (depth 5, leaves of at least 2) fitted on the 90% part, predicting the holdout."""
    return holdout_predictions(spark, data_dir, TreeSpec(5, 2, 2, SEED))


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bagged Gini trees of depth 10 fitted on the 90% part, predicting the holdout."""
    return holdout_predictions(spark, data_dir, ForestSpec(100, 10, SEED))


def gradient_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of depth-3 boosting at rate 0.1 fitted on the 90% part, predicting the holdout."""
    return holdout_predictions(spark, data_dir, BoostSpec(100, 0.1, 1.0, 3, SEED))


def model_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoder and tree fitted as one pipeline, saved, reloaded, and both copies score the manifest."""
    train, score, _ = prepared_tables(spark, data_dir)
    unit = Pipeline(stages=[
        indicator_encoder(True),
        DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, maxDepth=5, minInstancesPerNode=2,
                               impurity="gini", seed=SEED, predictionCol="prediction"),
    ]).fit(labelled_rows(train))
    path = f"{run_folder(spark, 'model_save_and_score')}/unit"
    unit.write().save(path)
    loaded = PipelineModel.load(path)
    live = unit.transform(score).select(KEY, F.col("prediction").cast("int").alias("survived_live"))
    saved = loaded.transform(score).select(KEY, F.col("prediction").cast("int").alias("survived_saved"))
    return live.join(saved, KEY)


# ---------------------------------------------------------- cross-validation

@dataclass
class FoldedRows:
    """Distinct feature profiles of each fold with their row counts, and the encoder of the study."""
    frame: DataFrame
    encoder: object
    k: int


def folded(rows: DataFrame, k: int, encoder=None) -> FoldedRows:
    encoder = encoder or indicator_encoder(True)
    frame = counted(stratified_folds(rows, KEY, LABEL, k, SEED), features_of(encoder), extra=("fold",))
    return FoldedRows(frame, encoder.fit(frame), k)


def encoded_profiles(data: FoldedRows, keep: Sequence[str] | None = None) -> DataFrame:
    """The profiles of every fold, encoded with the features in ``keep`` or all."""
    profiles = encoded(data.frame, data.encoder, extra=("fold",))
    columns = [i for i, (_, feature) in enumerate(data.encoder.lineage()) if keep is None or feature in keep]
    if len(columns) == len(data.encoder.lineage()):
        return profiles
    return VectorSlicer(inputCol="features", outputCol="sliced", indices=columns).transform(profiles).drop("features").withColumnRenamed("sliced", "features")


def fold_accuracies(data: FoldedRows, sizes: Sequence[tuple[int, int]], seed: int, keep: Sequence[str] | None = None) -> list[tuple[int, list[float]]]:
    """Rows of each fold, and the share of them that forests grown on the other folds get right, one for each (number of trees, depth)."""
    rows = {r.fold: int(r.n) for r in data.frame.groupBy("fold").agg(F.sum(WEIGHT).alias("n")).collect()}
    hits = held_out_hits(encoded_profiles(data, keep), data.k, sorted(set(sizes)), seed, TARGET, WEIGHT)
    return [(rows.get(f, 0), [hits[f, *size] / rows[f] if f in rows else float("nan") for size in sizes]) for f in range(data.k)]


def default_fold_accuracies(data: FoldedRows, keep: Sequence[str] | None = None) -> list[tuple[int, float]]:
    """Rows of each fold, and the share of them that the default forest (100 trees, full depth) gets right."""
    spec = ForestSpec()
    return [(n, found[0]) for n, found in fold_accuracies(data, [(spec.n_trees, spec.max_depth)], spec.seed, keep)]


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold stratified accuracy of the default forest (100 trees, full depth) on the model features."""
    data = folded(study_rows(spark, data_dir), 10)
    results = [(f, *found) for f, found in enumerate(default_fold_accuracies(data))]
    mean = sum(a for _, _, a in results) / len(results)
    data.frame.unpersist()
    return spark.createDataFrame([(f, n, a, mean) for f, n, a in results],
                                 "fold int, n_test bigint, accuracy double, mean_accuracy double")


def subset_scores(data: FoldedRows, sets: list[list[str]]) -> list[float]:
    """Mean fold accuracy of the default forest on each feature subset; all subsets run concurrently."""
    found = parallel_map(lambda keep: default_fold_accuracies(data, keep), sets)
    return [sum(a for _, a in folds) / data.k for folds in found]


def eliminate(features: list[str], score_many) -> tuple[list[dict], list[dict]]:
    """Backward elimination driven by ``score_many(list of feature lists) -> scores``.

    Returns (one row per round, every subset scored).  A feature is removed
    only when leaving it out strictly beats the best score so far; ties go to
    the earliest feature in list order.
    """
    left = list(features)
    best = score_many([left])[0]
    rounds = [{"round": 0, "removed": None, "score": best, "features_left": list(left)}]
    log = [{"round": 0, "left_out": None, "score": best}]
    r = 0
    while len(left) > 1:
        r += 1
        trials = list(zip(left, score_many([[x for x in left if x != f] for f in left])))
        log += [{"round": r, "left_out": f, "score": s} for f, s in trials]
        top = max(s for _, s in trials)
        if top > best:
            drop = next(f for f, s in trials if s == top)
            left = [x for x in left if x != drop]
            best = top
            rounds.append({"round": r, "removed": drop, "score": best, "features_left": list(left)})
        else:
            rounds.append({"round": r, "removed": None, "score": best, "features_left": list(left)})
            break
    return rounds, log


def elimination(spark: SparkSession, data_dir: str, features=MODEL_FEATURES) -> tuple[list[dict], list[dict]]:
    """Backward elimination that starts from ``features``: (one row per round, every subset score)."""
    return memo.remember(spark, f"elimination:{','.join(features)}", data_dir, lambda: eliminate_by_forest(study_rows(spark, data_dir), features))


def eliminate_by_forest(rows: DataFrame, features: Sequence[str], encoder=None) -> tuple[list[dict], list[dict]]:
    """Backward elimination on labelled rows by the ten-fold accuracy of the default forest."""
    data = folded(rows, 10, encoder)
    result = eliminate(list(features), lambda sets: subset_scores(data, sets))
    data.frame.unpersist()
    return result


ROUND_SCHEMA = "round int, removed string, score double, features_left array<string>"


def write_elimination(spark: SparkSession, rounds: list[dict], log: list[dict], folder: str) -> DataFrame:
    save_table(spark.createDataFrame(log, "round int, left_out string, score double"), f"{folder}/subset_scores")
    return save_table(spark.createDataFrame(rounds, ROUND_SCHEMA), f"{folder}/rounds")


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of backward elimination by ten-fold accuracy; every subset score is written."""
    rounds, log = elimination(spark, data_dir)
    return write_elimination(spark, rounds, log, run_folder(spark, "backward_elimination"))


# ------------------------------------------------------------------- tuning

# Parameter order of each model's grid; candidates are numbered from 1 in
# ascending order of the first parameter, then the second, then the third.
GRID_ORDER = {
    "decision_tree": ("min_samples_split", "max_depth", "min_samples_leaf"),
    "random_forest": ("n_estimators", "max_depth"),
    "gradient_boosting": ("learning_rate", "n_estimators", "subsample"),
}
MODEL_ORDER = ("decision_tree", "random_forest", "gradient_boosting")
RESULT_SCHEMA = "candidate int, params map<string,double>, cv_accuracy double, is_best boolean, holdout_accuracy double"


def grid_candidates(spark: SparkSession, data_dir: str, model: str) -> list[dict[str, float]]:
    """Every combination of the model's grid values, in candidate order."""
    rows = (tables.tuning_grid(spark, data_dir).where(F.col("model") == model)
            .select("param", "value").distinct().collect())
    values: dict[str, list[float]] = {}
    for r in rows:
        values.setdefault(r["param"], []).append(float(r["value"]))
    order = [p for p in GRID_ORDER[model] if p in values] + sorted(p for p in values if p not in GRID_ORDER[model])
    if not order:
        return [{}]
    return [dict(zip(order, combo)) for combo in itertools.product(*[sorted(values[p]) for p in order])]


def tree_spec(params: dict) -> TreeSpec:
    return TreeSpec(int(params.get("max_depth", 5)), int(params.get("min_samples_leaf", 1)),
                    int(params.get("min_samples_split", 2)), SEED)


def forest_spec(params: dict) -> ForestSpec:
    return ForestSpec(int(params.get("n_estimators", 100)), int(params.get("max_depth", trees.MAX_ENGINE_DEPTH)), SEED)


def boost_spec(params: dict) -> BoostSpec:
    return BoostSpec(int(params.get("n_estimators", 100)), float(params.get("learning_rate", 0.1)),
                     float(params.get("subsample", 1.0)), 3, SEED)


SPEC_OF = {"decision_tree": tree_spec, "random_forest": forest_spec, "gradient_boosting": boost_spec}


@dataclass
class Tuning:
    model: str
    grid: list[dict]
    cv: list[float]
    best: int
    holdout_accuracy: float
    n_holdout: int
    fitted: object  # the best candidate, fitted on the 90% part
    encoder: object

    def rows(self) -> list[tuple]:
        return [(i + 1, p, self.cv[i], i == self.best, self.holdout_accuracy if i == self.best else None)
                for i, p in enumerate(self.grid)]


def pick_best(cv: list[float]) -> int:
    top = max(cv)
    return next(i for i, v in enumerate(cv) if v == top)


def tree_cv(spark: SparkSession, train: DataFrame, grid: list[dict], k: int = 5, encoder=None) -> list[float]:
    """Mean fold accuracy of every tree candidate, one deep tree per (leaf size, fold)."""
    data = folded(train, k, encoder)
    found = tree_accuracies(data, [tree_spec(p) for p in grid])
    data.frame.unpersist()
    return found


def tree_accuracies(data: FoldedRows, specs: Sequence[TreeSpec]) -> list[float]:
    """Mean fold accuracy of single trees."""
    rows = {r.fold: r.n for r in data.frame.groupBy("fold").agg(F.sum(WEIGHT).alias("n")).collect()}
    limits = [(trees.engine_depth(s.max_depth), s.min_leaf, s.min_split) for s in specs]
    hits = held_out_tree_hits(encoded_profiles(data), data.k, sorted(set(limits)), TARGET, WEIGHT)
    return [sum(hits[f, *limit] / rows[f] for f in range(data.k) if f in rows) / data.k for limit in limits]


def forest_accuracies(data: FoldedRows, specs: Sequence[ForestSpec]) -> list[float]:
    """Mean fold accuracy of forests: the largest is grown once per fold, and smaller ones are its first trees, cut at their depth."""
    sizes = [(s.n_trees, trees.engine_depth(s.max_depth)) for s in specs]
    folds = fold_accuracies(data, sizes, SEED)
    return [sum(found[i] for _, found in folds) / data.k for i in range(len(sizes))]


def study_profiles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Distinct feature profiles of the labelled rows with their counts, per fold of the 90% part; ``fold`` is null in the holdout.

    Their number is bounded by the level counts.  They are stored, so that all searches, refits and holdout scores start from one pass over the rows.
    """
    def profiles() -> DataFrame:
        train, hold = study_split(spark, data_dir)
        rows = stratified_folds(train, KEY, LABEL, k, SEED).unionByName(hold.withColumn("fold", F.lit(None).cast("int")))
        return merged(rows.withColumn(WEIGHT, F.lit(1.0)), "fold").coalesce(trees.TRAINING_PARTITIONS)
    return memo.stored(spark, f"study_profiles_{k}", data_dir, profiles)


def merged(profiles: DataFrame, *extra: str) -> DataFrame:
    """Profiles that are alike but for other columns than ``extra``, as one."""
    return profiles.groupBy(*MODEL_FEATURES, TARGET, *extra).agg(F.sum(WEIGHT).alias(WEIGHT))


def search(spark: SparkSession, data_dir: str, model: str) -> tuple[list[dict], list[float]]:
    """The model's grid and the five-fold accuracy of each candidate on the 90% part."""
    def compute():
        grid = grid_candidates(spark, data_dir, model)
        specs = [SPEC_OF[model](p) for p in grid]
        part = study_profiles(spark, data_dir).where("fold is not null")
        data = FoldedRows(part, indicator_encoder(True).fit(part), 5)
        if model == "decision_tree":
            return grid, tree_accuracies(data, specs)
        if model == "random_forest":
            return grid, forest_accuracies(data, specs)
        return grid, boosted_accuracies(encoded_profiles(data), specs, SEED, data.k, TARGET, WEIGHT)
    return memo.remember(spark, f"search:{model}", data_dir, compute)


def fit_profiles(spark: SparkSession, spec, profiles: DataFrame):
    """Fit ``spec`` on profiles whose levels are learned with it; returns (model, encoder)."""
    profiles = merged(profiles).coalesce(1).persist()
    encoder = indicator_encoder(True).fit(profiles)
    model = fit_model(spark, spec, encoded(profiles, encoder))
    profiles.unpersist()
    return model, encoder


def tune(spark: SparkSession, data_dir: str, model: str) -> Tuning:
    """Search the model's grid by five-fold CV on the 90% part; refit the best and score the holdout."""
    grid, cv = search(spark, data_dir, model)
    best = pick_best(cv)
    spec, profiles = SPEC_OF[model](grid[best]), study_profiles(spark, data_dir)
    fitted, encoder = fit_profiles(spark, spec, profiles.where("fold is not null"))
    hold = merged(profiles.where("fold is null"))
    found = accuracy(predict(spark, fitted, spec, encoder.transform(hold)), weight=WEIGHT)
    return Tuning(model, grid, cv, best, found, int(hold.agg(F.sum(WEIGHT)).first()[0] or 0), fitted, encoder)


def tuning_frame(spark: SparkSession, t: Tuning) -> DataFrame:
    return spark.createDataFrame(t.rows(), RESULT_SCHEMA)


def grid_search_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-tree grid by five-fold CV on the 90% part; the winner is scored on the holdout."""
    return tuning_frame(spark, tune(spark, data_dir, "decision_tree"))


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest grid by five-fold CV on the 90% part; the winner is scored on the holdout."""
    return tuning_frame(spark, tune(spark, data_dir, "random_forest"))


def grid_search_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting grid by five-fold CV on the 90% part; the winner is scored on the holdout."""
    return tuning_frame(spark, tune(spark, data_dir, "gradient_boosting"))


def forest_oob_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the tuned forest on all labelled passengers, each judged by the trees that were not grown on it."""
    rows = study_rows(spark, data_dir)
    grid, cv = search(spark, data_dir, "random_forest")
    best = grid[pick_best(cv)]
    spec = forest_spec(best)
    scored = out_of_bag(rows, indicator_encoder(True).fit(rows), KEY, TARGET, spec, run_folder(spark, "forest_oob_accuracy"))
    depth = int(best.get("max_depth", spec.max_depth))
    return out_of_bag_accuracy(scored, TARGET, spec.n_trees).select(
        "n", F.lit(spec.n_trees).alias("n_trees"), F.lit(depth).alias("max_depth"), "n_scored", "oob_share", "oob_accuracy")


# -------------------------------------------------------- compare and refit

def leaderboard(spark: SparkSession, data_dir: str) -> list[Tuning]:
    """Tune the three models on the same 90/10 split (the searches run concurrently)."""
    def compute():
        study_profiles(spark, data_dir)  # stored before the searches share it
        return parallel_map(lambda m: tune(spark, data_dir, m), MODEL_ORDER, workers=3)
    return memo.remember(spark, "leaderboard", data_dir, compute)


def leaderboard_rows(board: list[Tuning]) -> list[tuple]:
    order = sorted(range(len(board)), key=lambda i: (-board[i].holdout_accuracy, MODEL_ORDER.index(board[i].model)))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(t.model, len(t.grid), t.n_holdout, t.grid[t.best], t.holdout_accuracy, rank[i]) for i, t in enumerate(board)]


LEADERBOARD_SCHEMA = "model string, n_candidates int, n_holdout bigint, best_params map<string,double>, holdout_accuracy double, rank int"


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy and best parameters of the three tuned models; the leaderboard is written."""
    board = spark.createDataFrame(leaderboard_rows(leaderboard(spark, data_dir)), LEADERBOARD_SCHEMA)
    return save_table(board, f"{run_folder(spark, 'compare_models')}/leaderboard")


@dataclass
class FinalModel:
    name: str
    params: dict
    spec: object
    model: object
    encoder: object
    path: str | None  # where it is saved, if it is


def choose(board: list[Tuning], name: str | None = None) -> Tuning:
    if name is not None:
        return next(t for t in board if t.model == name)
    rows = leaderboard_rows(board)
    return board[next(i for i, r in enumerate(rows) if r[5] == 1)]


def final_model(spark: SparkSession, data_dir: str, name: str | None = None) -> FinalModel:
    """The chosen model refitted on all labelled rows with its tuned parameters, saved to a folder."""
    def compute():
        chosen = choose(leaderboard(spark, data_dir), name)
        params = chosen.grid[chosen.best]
        spec = SPEC_OF[chosen.model](params)
        model, encoder = fit_profiles(spark, spec, study_profiles(spark, data_dir))
        path = run_folder(spark, "final_model")
        model.write().save(f"{path}/model")
        encoder.write().save(f"{path}/encoder")
        spark.createDataFrame([(chosen.model, json.dumps(params))], "model string, params string") \
            .write.json(f"{path}/choice")
        return FinalModel(chosen.model, params, spec, model, encoder, path)
    return memo.remember(spark, f"final_model:{name}", data_dir, compute)


def holdout_winner(spark: SparkSession, data_dir: str) -> FinalModel:
    """The best model of the leaderboard as it was fitted on the 90% part."""
    best = choose(leaderboard(spark, data_dir))
    params = best.grid[best.best]
    return FinalModel(best.model, params, SPEC_OF[best.model](params), best.fitted, best.encoder, None)


def predict_rows(spark: SparkSession, fm: FinalModel, rows: DataFrame) -> DataFrame:
    """(passenger_id, survived) predicted for prepared rows."""
    pred = predict(spark, fm.model, fm.spec, fm.encoder.transform(rows))
    return pred.select(KEY, F.col("prediction").alias(LABEL))


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning model refitted on all labelled passengers scores every manifest passenger."""
    fm = final_model(spark, data_dir)
    _, score, _ = prepared_tables(spark, data_dir)
    folder = run_folder(spark, "train_and_predict")
    found = save_table(importance_frame(spark, fm), f"{folder}/importances")
    save_table(ranked_frame(grouped_frame(spark, found)), f"{folder}/ranked_features")
    return predict_rows(spark, fm, score)


def importances(fm: FinalModel) -> list[tuple[str, str, float]]:
    """(column_name, feature, importance) for every encoded column of the final model."""
    lineage = fm.encoder.lineage()
    if isinstance(fm.spec, TreeSpec) and fm.spec.min_split > 2 * fm.spec.min_leaf:
        spark = SparkSession.getActiveSession()
        nodes = [r.asDict(recursive=True) for r in trees.node_table(spark, fm.model, run_folder(spark, "tree")).collect()]
        values = trees.pruned_importances(nodes, fm.spec.max_depth, fm.spec.min_split, len(lineage))
    else:
        values = fm.model.featureImportances.toArray().tolist()
    return [(col, feat, float(values[i]) if i < len(values) else 0.0) for i, (col, feat) in enumerate(lineage)]


def importance_frame(spark: SparkSession, fm: FinalModel) -> DataFrame:
    return spark.createDataFrame(importances(fm), "column_name string, feature string, importance double")


def grouped_frame(spark: SparkSession, imp: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Importance summed per source feature (0 for a feature without columns)."""
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    sums = imp.groupBy("feature").agg(F.sum("importance").alias("importance"))
    return names.join(sums, "feature", "left").select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance"))


def ranked_frame(grouped: DataFrame) -> DataFrame:
    """Rank 1 for the largest importance; equal importances by feature name."""
    from pyspark.sql import Window
    return grouped.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of every encoded column in the refitted final model."""
    return importance_frame(spark, final_model(spark, data_dir))


def grouped_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each source feature: the sum over its indicator columns."""
    return grouped_frame(spark, feature_importance(spark, data_dir))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source features ranked by grouped importance, most important first."""
    return ranked_frame(grouped_importance(spark, data_dir)).select("feature", "importance", "rank")
