"""Cross-validated gradient boosting for a whole grid, one task per configuration.

Tuning boosted trees needs one model per (learning rate, subsample, fold),
each scored after several round counts.  Fitting them one by one through
MLlib costs several Spark jobs per round per model.  Instead:

* Spark collapses the rows to distinct indicator profiles with their
  positive and negative counts, overall and in each fold (a grouped aggregate
  combined map-side), and repeats the profiles once per configuration.  The number
  of profiles is bounded by the product of the level counts, not by the
  number of rows, so a configuration's share stays small at any scale.
* ``applyInArrow`` grouped by configuration runs the whole boosting loop for
  that configuration in one task; Spark spreads the configurations over the
  cluster.
* The loop follows MLlib's GBTClassifier: labels in {-1, +1}, a first tree
  fitted to the labels, then depth-3 regression trees fitted to the log-loss
  pseudo-residuals 4y / (1 + exp(2yF)) with variance impurity, the first
  feature with the best positive gain splitting a node, leaf values the
  weighted mean residual, and prediction 1 when F > 0.  Subsampling draws
  each profile's in-bag count from a seeded binomial, as if every row were
  drawn on its own.  With subsample 1 the scores equal MLlib's.
* Smaller round counts are prefixes of larger ones, so one pass scores
  every n_estimators value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.forests import SPREAD, Forest, class_counts, indicators, matrix, numbers, ordered
from tabspark.operators.sampling import stratified_folds

KEY, LABEL = "passenger_id", "survived"
SCORE_SCHEMA = "c int, n_rounds int, accuracy double"


def grow_tree(X: np.ndarray, w: np.ndarray, s: np.ndarray, depth: int) -> np.ndarray:
    """The value of every row's leaf in one regression tree; see ``fitted_tree``."""
    return fitted_tree(X, w, s, depth)[0]


def fitted_tree(X: np.ndarray, w: np.ndarray, s: np.ndarray, depth: int, room: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One regression tree on weighted residual sums; returns the value of every row's leaf, and the tree.

    The tree is the feature that splits each node, level by level (-1 for none: all rows go left), the value of
    each of its 2 ** ``depth`` leaves, and what each feature took off the squared error.

    ``X`` holds 0/1 indicators, ``w`` the in-bag weights and ``s`` the
    weighted residuals (w times target).  Rows with zero weight are routed
    but do not shape the tree.  ``room`` is working memory of 2 ** ``depth`` by
    rows, for callers that fit many trees.
    """
    n, p = X.shape
    node = np.zeros(n, dtype=np.int64)
    room = np.empty((1 << depth, n)) if room is None else room
    flat, start = X.ravel(), np.arange(n) * p
    ended, value = np.zeros(1, dtype=bool), np.zeros(1)
    columns, removed = [], np.zeros(p)
    for level in range(depth):
        width = 1 << level
        nodes = np.arange(width)
        W = np.bincount(node, weights=w, minlength=width)
        S = np.bincount(node, weights=s, minlength=width)
        here = node == nodes[:, None]
        np.multiply(here, w, out=room[:width])
        np.multiply(here, s, out=room[width:2 * width])
        WR, SR = np.split(room[:2 * width] @ X, 2)
        WL, SL = W[:, None] - WR, S[:, None] - SR
        valid = (WR > 0) & (WL > 0) & (W[:, None] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (np.where(valid, SL * SL / WL, 0.0) + np.where(valid, SR * SR / WR, 0.0)
                    - np.where(W > 0, S * S / W, 0.0)[:, None]) / np.where(W > 0, W, 1.0)[:, None]
        gain = np.where(valid, gain, -np.inf)
        best = np.argmax(gain, axis=1)
        split = gain[nodes, best] > 0
        columns.append(np.where(split, best, -1))
        np.add.at(removed, best[split], gain[split, best[split]] * W[split])
        # A node that does not split keeps its mean from here on.
        mean = np.where(W > 0, S / np.where(W > 0, W, 1.0), 0.0)
        value, ended = np.where(ended | split, value, mean), ended | ~split
        if level == depth - 1:
            wr, sr = WR[nodes, best], SR[nodes, best]
            left = np.where(W - wr > 0, (S - sr) / np.where(W - wr > 0, W - wr, 1.0), 0.0)
            right = np.where(wr > 0, sr / np.where(wr > 0, wr, 1.0), 0.0)
            value = np.where(ended, value, [left, right]).T.ravel()
        else:
            value, ended = np.repeat(value, 2), np.repeat(ended, 2)
        bit = flat[start + best[node]].astype(np.int64)
        node = node * 2 + (bit if split.all() else bit * split[node])
    leaves = np.where(np.bincount(node, minlength=1 << depth) > 0, value, 0.0)
    return leaves[node], np.concatenate(columns), leaves, removed


def boost_round(X: np.ndarray, n_pos: np.ndarray, n_neg: np.ndarray, margin: np.ndarray | None, depth: int, room: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tree that follows ``margin`` (None before the first), as ``fitted_tree`` returns it, from the rows drawn of each profile."""
    tp = 1.0 if margin is None else 4.0 / (1.0 + np.exp(2.0 * margin))
    tn = -1.0 if margin is None else -4.0 / (1.0 + np.exp(-2.0 * margin))
    return fitted_tree(X, (n_pos + n_neg).astype(float), n_pos * tp + n_neg * tn, depth, room)


def boost_configuration(table: pa.Table, stops: Sequence[int], depth: int, seed: int) -> pa.Table:
    """Boost one configuration on the profiles of its training folds; accuracy on those of the fold held out at every stop."""
    table, X = ordered(table)
    c, rate, share = (table.column(name)[0].as_py() for name in ("c", "lr", "ss"))
    held_neg, held_pos, all_neg, all_pos = numbers(table, "negatives", "positives", "all_negatives", "all_positives")
    n_neg, n_pos, X, margin, found = all_neg - held_neg, all_pos - held_pos, X.astype(float), None, []
    held, room = float((held_neg + held_pos).sum()), np.empty((1 << depth, len(X)))
    for m in range(max(stops)):
        drawn = np.random.default_rng([seed, c, m]).binomial([n_pos, n_neg], share) if share < 1 else (n_pos, n_neg)
        value = boost_round(X, *drawn, margin, depth, room)[0]
        margin = value if margin is None else margin + rate * value
        if m + 1 in stops:
            found.append(float(np.where(margin > 0, held_pos, held_neg).sum()) / held if held else float("nan"))
    return pa.table({"c": pa.array([c] * len(stops), pa.int32()), "n_rounds": pa.array(stops, pa.int32()), "accuracy": found})


def boosting_cv(spark: SparkSession, train: DataFrame, grid: Sequence[dict], specs: Sequence, seed: int,
                k: int = 5) -> list[float]:
    """Mean k-fold accuracy of every boosting candidate (specs carry rounds, rate, subsample, depth)."""
    from tabspark.plans.features import indicator_encoder
    from tabspark.plans.prepare import MODEL_FEATURES

    with_folds = stratified_folds(train, KEY, LABEL, k, seed)
    profiles = with_folds.groupBy("fold", LABEL, *MODEL_FEATURES).agg(F.count(F.lit(1)).alias("n")).persist()
    found = boosted_accuracies(indicator_encoder(True).fit(profiles).transform(profiles), specs, seed, k, LABEL, "n")
    profiles.unpersist()
    return found


def boosted_accuracies(profiles: DataFrame, specs: Sequence, seed: int, k: int, label: str, weight: str) -> list[float]:
    """Mean k-fold accuracy of every candidate on encoded profiles with their ``fold`` and row counts."""
    pairs = sorted({(s.learning_rate, s.subsample) for s in specs})
    configs = [(ci, lr, ss, f) for ci, (lr, ss, f) in enumerate((lr, ss, f) for lr, ss in pairs for f in range(k))]
    stops = sorted({s.n_rounds for s in specs})
    depth = max(s.max_depth for s in specs)
    per_fold = [F.struct(*class_counts(label, weight, F.col("fold") == f)) for f in range(k)]
    everyone = [count.alias(f"all_{name}") for count, name in zip(class_counts(label, weight), ("negatives", "positives"))]
    merged = profiles.groupBy(indicators("features").alias("x")).agg(F.array(*per_fold).alias("folds"), *everyone)
    cfg = F.explode(F.array(*[F.struct(F.lit(ci).alias("c"), F.lit(float(lr)).alias("lr"), F.lit(float(ss)).alias("ss"),
                                       F.lit(f).alias("held")) for ci, lr, ss, f in configs]))
    state = merged.select("*", cfg.alias("cfg")).select("x", "all_negatives", "all_positives", "cfg.c", "cfg.lr", "cfg.ss", F.col("folds")[F.col("cfg.held")].alias("f"))
    state = state.select("*", "f.*").drop("f").repartition(SPREAD * len(configs), "c")

    def run(table: pa.Table) -> pa.Table:
        return boost_configuration(table, stops, depth, seed)

    scores = state.groupBy("c").applyInArrow(run, SCORE_SCHEMA).collect()
    accuracy = {(r["c"], r["n_rounds"]): r["accuracy"] for r in scores}
    index = {(lr, ss, f): ci for ci, lr, ss, f in configs}
    return [sum(accuracy[(index[(s.learning_rate, s.subsample, f)], s.n_rounds)] for f in range(k)) / k for s in specs]


class BoostedTrees(Forest):
    """A fitted boosted ensemble, kept as a ``table`` with one row per round."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability`` and ``prediction``; those alike in all features are scored once."""
        rounds = [(np.array(r["columns"]), np.array(r["leaves"])) for r in self.table.orderBy("tree").select("columns", "leaves").collect()]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, margin = matrix(pa.Table.from_batches([batch])), np.zeros(batch.num_rows)
                for columns, leaves in rounds:
                    node = np.zeros(len(x), np.int64)  # numbered through all levels
                    while len(x) and node[0] < len(columns):
                        f = columns[node]
                        node = 2 * node + 1 + np.where(f >= 0, x[np.arange(len(x)), f], 0)
                    margin += leaves[node - len(columns)]
                yield pa.RecordBatch.from_arrays([batch.column("x"), pa.array(margin)], ["x", "margin"])

        coded = rows.withColumn("_x", indicators(self.features))
        scored = coded.select(F.col("_x").alias("x")).distinct().mapInArrow(score, "x array<tinyint>, margin double")
        chance = 1 / (1 + F.exp(-2 * F.col("margin")))
        answers = scored.select(F.col("x").alias("_x"), array_to_vector(F.array(1 - chance, chance)).alias("probability"), (F.col("margin") > 0).cast("double").alias("prediction"))
        return coded.join(F.broadcast(answers), "_x").select(*rows.columns, "probability", "prediction")


def fit_boosted(rows: DataFrame, spec, folder: str, label: str = "label", weight: str | None = None) -> BoostedTrees:
    """Boost trees on rows with 0/1 ``features`` as the grid does, and store them under ``folder``.

    The rounds follow one another in one task, which holds the distinct profiles; every row behind them is drawn by itself.
    """
    def boost(table: pa.Table) -> pa.Table:
        table, x = ordered(table)
        (n_neg, n_pos), X, margin, found = numbers(table, "negatives", "positives"), x.astype(float), None, []
        room = np.empty((1 << spec.max_depth, len(X)))
        for m in range(spec.n_rounds):
            drawn = np.random.default_rng([spec.seed, m]).binomial([n_pos, n_neg], spec.subsample) if spec.subsample < 1 else (n_pos, n_neg)
            value, columns, leaves, removed = boost_round(X, *drawn, margin, spec.max_depth, room)
            rate = 1.0 if margin is None else spec.learning_rate
            margin = rate * value if margin is None else margin + rate * value
            found.append({"tree": m, "columns": columns, "leaves": rate * leaves, "importances": removed})
        return pa.Table.from_pylist(found, pa.schema([("tree", pa.int32()), ("columns", pa.list_(pa.int32())), ("leaves", pa.list_(pa.float64())), ("importances", pa.list_(pa.float64()))]))

    profiles = rows.groupBy(indicators("features").alias("x")).agg(*class_counts(label, weight)).withColumn("model", F.lit(0))
    profiles.groupBy("model").applyInArrow(boost, "tree int, columns array<int>, leaves array<double>, importances array<double>").write.parquet(folder)
    table = rows.sparkSession.read.parquet(folder)
    return BoostedTrees(table, len(table.first().importances), spec.n_rounds)
