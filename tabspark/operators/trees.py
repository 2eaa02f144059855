"""Tree classifiers, and scoring of pruned trees and tree prefixes.

Three levers keep tuning affordable on any table size:

* Distinct feature profiles.  Indicator features take few distinct values,
  so rows collapse to (profile, label, count).  A Gini tree or a boosted
  ensemble without subsampling is unchanged when it learns from these
  weighted rows (leaf size is enforced as a weight), and their number is
  bounded by the level product, not by the row count.
* Pruning.  Trees grow greedily, so a deep tree cut at depth d, or cut below
  nodes holding fewer than s rows, is exactly the tree grown with those
  limits.  One fit serves every (max_depth, min_samples_split) pair, and one
  forest serves every max_depth.
* Prefixes.  The first k trees of a boosted ensemble are exactly the k-round
  model; the first k trees of a forest, each grown by itself, are a forest of k.

Pruned trees are scored from the fitted model's node table (read from its saved
form) joined to each row's leaf ids (``leafCol``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.forests import Forest, grow_forest
from tabspark.session import run_folder

MAX_ENGINE_DEPTH = 30
TRAINING_PARTITIONS = 8


@dataclass(frozen=True)
class TreeSpec:
    max_depth: int = 5
    min_leaf: int = 2
    min_split: int = 2
    seed: int = 123


@dataclass(frozen=True)
class ForestSpec:
    n_trees: int = 100
    max_depth: int = MAX_ENGINE_DEPTH
    seed: int = 123


@dataclass(frozen=True)
class BoostSpec:
    n_rounds: int = 100
    learning_rate: float = 0.1
    subsample: float = 1.0
    max_depth: int = 3
    seed: int = 123


def parallel_map(fn, items, workers: int = 16) -> list:
    """Run independent Spark jobs from a thread pool (the driver schedules them concurrently)."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def engine_depth(depth: float) -> int:
    return int(min(depth, MAX_ENGINE_DEPTH))


# ------------------------------------------------------------------- fitting

def fit_tree(rows: DataFrame, spec: TreeSpec, label: str = "label", weight: str | None = None, features: str = "features"):
    """Gini tree; with ``weight``, rows are distinct profiles and min_leaf counts their weights."""
    est = DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=engine_depth(spec.max_depth),
                                 impurity="gini", maxBins=32, seed=spec.seed)
    if weight:
        total, n = rows.agg(F.coalesce(F.sum(weight), F.lit(0.0)), F.count(F.lit(1))).first()
        fraction = max(spec.min_leaf - 0.5, 0.0) / total if total else 0.0
        # beyond the square of maxBins, splits are looked for in a sample, which may miss a feature
        est.setWeightCol(weight).setMinInstancesPerNode(1).setMaxBins(max(32, math.isqrt(n) + 1))
        if fraction < 0.5:
            est.setMinWeightFractionPerNode(fraction)
        else:
            est.setMaxDepth(0)  # no split leaves enough rows on both sides
    else:
        est.setMinInstancesPerNode(spec.min_leaf)
    return est.fit(rows)


def fit_forest(rows: DataFrame, spec: ForestSpec, label: str = "label", weight: str | None = None, features: str = "features") -> Forest:
    """Bagged Gini trees over 0/1 features, with the square root of the feature count tried per split.

    With ``weight``, rows are profiles that stand for so many rows each; the bootstrap draws every one of them by itself.
    """
    return grow_forest(rows, spec.n_trees, engine_depth(spec.max_depth), spec.seed, f"{run_folder(rows.sparkSession, 'forest')}/trees", label, weight, features)


def fit_boosting(rows: DataFrame, spec: BoostSpec, label: str = "label", weight: str | None = None, features: str = "features"):
    """Gradient-boosted regression trees on log-loss."""
    est = GBTClassifier(featuresCol=features, labelCol=label, maxIter=spec.n_rounds, maxDepth=spec.max_depth,
                        stepSize=spec.learning_rate, subsamplingRate=spec.subsample, lossType="logistic",
                        maxBins=32, minInstancesPerNode=1, seed=spec.seed, featureSubsetStrategy="all")
    if weight:
        est.setWeightCol(weight)
    return est.fit(rows)


def stable_layout(rows: DataFrame, *keys: str, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Partition and sort by ``keys``, so that seeded ensembles repeat exactly.

    Their random draws go by partition, so the number of partitions is part of the
    seed: it is fixed, whatever the number of rows.  Raise it for tables whose
    partitions would not fit an executor.
    """
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys)


# ---------------------------------------------------------------- node table

def node_table(spark: SparkSession, model, folder: str) -> DataFrame:
    """The fitted nodes (treeID, id, prediction, impurityStats, gain, children, split) from the saved model."""
    if isinstance(model, Forest):
        return model.nodes()
    model.write().save(folder)
    data = spark.read.parquet(f"{folder}/data")
    if "treeID" in data.columns:
        return data.select("treeID", "nodeData.*")
    return data.select(F.lit(0).alias("treeID"), "*")


def pruned_leaf_stats(nodes: list[dict], max_depth: int, min_split: float) -> dict[int, list[float]]:
    """Map each leaf rank of the full tree to the class weights of the node where its pruned tree ends.

    A node stops splitting when it is a leaf, sits at ``max_depth``, or holds
    less weight than ``min_split``; every leaf below it then shares its weights.
    """
    by_id = {n["id"]: n for n in nodes}
    leaves = sorted(n["id"] for n in nodes if n["leftChild"] < 0)
    rank = {nid: i for i, nid in enumerate(leaves)}
    out: dict[int, list[float]] = {}
    stack = [(0, 0, None)]
    while stack:
        nid, depth, cut = stack.pop()
        node = by_id[nid]
        if cut is None and (node["leftChild"] < 0 or depth >= max_depth or sum(node["impurityStats"]) < min_split):
            cut = nid
        if node["leftChild"] < 0:
            out[rank[nid]] = by_id[cut]["impurityStats"]
        else:
            stack.append((node["rightChild"], depth + 1, cut))
            stack.append((node["leftChild"], depth + 1, cut))
    return out


def pruned_leaf_outcomes(nodes: list[dict], max_depth: int, min_split: float) -> dict[int, int]:
    """Map each leaf rank of the full tree to the majority class (ties to 0) of its pruned tree's leaf."""
    return {leaf: 1 if stats[1] > stats[0] else 0 for leaf, stats in pruned_leaf_stats(nodes, max_depth, min_split).items()}


def pruned_importances(nodes: list[dict], max_depth: int, min_split: float, n_features: int) -> list[float]:
    """Impurity importance (gain times node weight, normalised) of the pruned tree."""
    by_id = {n["id"]: n for n in nodes}
    imp = [0.0] * n_features
    stack = [(0, 0)]
    while stack:
        nid, depth = stack.pop()
        node = by_id[nid]
        if node["leftChild"] < 0 or depth >= max_depth or sum(node["impurityStats"]) < min_split:
            continue
        imp[node["split"]["featureIndex"]] += node["gain"] * sum(node["impurityStats"])
        stack.append((node["leftChild"], depth + 1))
        stack.append((node["rightChild"], depth + 1))
    total = sum(imp)
    return [v / total for v in imp] if total > 0 else imp


def with_leaves(model, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``leaf`` that each one reaches in a fitted single tree."""
    scored = model.copy().setLeafCol("leaf").transform(rows)
    return scored.select(*rows.columns, F.col("leaf").cast("int").alias("leaf"))


# -------------------------------------------------------------- cut forests

def cut_leaf_leanings(nodes: pa.Table, depths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """How far each leaf of a forest leans to class 1 (-1 to 1) once its trees are cut at each of ``depths``.

    ``nodes(tree, id, left, right, prediction, leaning)`` are ordered by tree and id.  Returns where
    each tree's leaves start, and one row of leanings per depth.  Sibling leaves that predict alike
    count as one, as in a fitted forest.
    """
    tree, left, right, leaning = (nodes.column(c).to_numpy() for c in ("tree", "left", "right", "leaning"))
    roots = np.flatnonzero(np.diff(tree, prepend=-1))
    start = roots[np.cumsum(np.diff(tree, prepend=-1) != 0) - 1]
    grown = left >= 0
    left, right = start + left, start + right
    levels = [roots]
    while len(levels[-1]):
        inner = levels[-1][grown[levels[-1]]]
        levels.append(np.concatenate([left[inner], right[inner]]))
    leaves = np.flatnonzero(~grown)
    found = []
    for depth in depths:
        ends, outcome = ~grown, nodes.column("prediction").to_numpy().copy()
        if depth < len(levels):
            ends[levels[depth]] = True
        for level in reversed(levels[:depth]):
            inner = level[~ends[level]]
            alike = inner[ends[left[inner]] & ends[right[inner]] & (outcome[left[inner]] == outcome[right[inner]])]
            ends[alike], outcome[alike] = True, outcome[left[alike]]
        end = np.arange(len(tree))
        for level in levels:
            inner = level[grown[level]]
            over = ends[inner] | (end[inner] != inner)
            for child in (left[inner], right[inner]):
                end[child] = np.where(over, end[inner], child)
        found.append(leaning[end[leaves]])
    return np.searchsorted(leaves, roots), np.array(found)


def cut_forest_hits(spark: SparkSession, model, rows: DataFrame, sizes: Sequence[tuple[int, int]], label: str, weight: str, folder: str) -> dict[tuple[int, int], float]:
    """Weight of the ``rows`` that parts of a fitted forest predict right: per (number of trees, depth), its first trees, cut at that depth.

    The leanings of the leaves are broadcast; like the model itself, they grow with its trees and not with the rows.
    """
    depths = sorted({depth for _, depth in sizes})
    stats = F.col("impurityStats")
    nodes = node_table(spark, model, folder).select(
        F.col("treeID").alias("tree"), "id", F.col("leftChild").alias("left"), F.col("rightChild").alias("right"), "prediction",
        ((stats[1] - stats[0]) / (stats[1] + stats[0])).alias("leaning"))
    starts, leanings = cut_leaf_leanings(nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")]), depths)
    shared = spark.sparkContext.broadcast((starts, leanings))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, lean = shared.value
        for batch in batches:
            reached = batch.column("leaves").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64) + first
            truth, weights = batch.column("truth").to_numpy(), batch.column("weight").to_numpy()
            right = [float(weights[(lean[depths.index(depth)][reached[:, :n]].sum(axis=1) > 0) == (truth == 1)].sum()) for n, depth in sizes]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in sizes], pa.int32()), pa.array([d for _, d in sizes], pa.int32()), pa.array(right, pa.float64())], ["n", "depth", "hits"])

    scored = model.copy().setLeafCol("leaf").transform(rows).select(
        vector_to_array("leaf").alias("leaves"), F.col(label).alias("truth"), F.col(weight).alias("weight"))
    found = scored.mapInArrow(hits, "n int, depth int, hits double").groupBy("n", "depth").agg(F.sum("hits").alias("hits"))
    return {(r.n, r.depth): r.hits for r in found.collect()}
