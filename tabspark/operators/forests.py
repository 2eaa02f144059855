"""Random forests of any depth over 0/1 features, grown side by side.

Rows with equal features collapse to one profile with its count per class, so what a
forest learns from is bounded by the product of the level counts, not by the
number of rows.  Spark repeats the profiles once per block of trees, and each
task grows its block.  A bootstrap still draws every row on its own: the draws of a
profile are a Poisson variate with its count as mean, which is what single draws add up to.

Trees follow MLlib's RandomForestClassifier: Gini impurity, the square root of the feature
count tried at each split, no split without gain, and sibling leaves that predict alike made one.
Each tree has its own seed, so a forest is the same however its trees are dealt to tasks.
A forest stays a table, one row per tree, and votes are added up as integers, in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = 96  # groups of trees grown side by side
SPREAD = 4  # partitions per group, so that few tasks get more than one
_UNIT = 2.0**52  # a vote of 1; those of up to 1,000 trees add up within 64 bits
_TREE = "tree int, left array<int>, column array<int>, negatives array<bigint>, positives array<bigint>, importances array<double>"


@dataclass
class Tree:
    """Nodes in level order: the left child (the right one follows it; -1 at a leaf), the feature that splits, and rows per class."""
    left: np.ndarray
    column: np.ndarray
    negatives: np.ndarray
    positives: np.ndarray


def _gini(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    return 2.0 * negatives * positives / np.maximum(negatives + positives, 1)


def _grown(x: np.ndarray, negatives: np.ndarray, positives: np.ndarray, depth: int, choose: Callable) -> Tree:
    """A tree grown level by level: ``choose(neg, pos, ones)`` names the feature that splits each node, or -1.

    ``neg`` and ``pos`` count the rows of each node, and ``ones`` tells how many of them have a 1 in the feature named for their node.
    """
    drawn = np.flatnonzero(negatives + positives)
    flat, start, negatives, positives = x.ravel(), drawn * x.shape[1], negatives[drawn], positives[drawn]
    node, count, made, levels = np.zeros(len(drawn), np.int64), 1, 1, []
    for level in range(depth + 1):
        def ones(feature: np.ndarray) -> list[np.ndarray]:
            found = np.flatnonzero(flat[start + feature[node]])
            at = node[found]
            return [np.bincount(at, w[found], count).astype(np.int64) for w in (negatives, positives)]

        neg, pos = (np.bincount(node, w, count).astype(np.int64) for w in (negatives, positives))
        column = choose(neg, pos, ones) if level < depth and x.shape[1] else np.full(count, -1)
        split = column >= 0
        left = np.where(split, made + 2 * (np.cumsum(split) - 1), -1)
        levels.append((left, column, neg, pos))
        if not split.any():
            break
        stay = split[node]
        start, negatives, positives, node = start[stay], negatives[stay], positives[stay], node[stay]
        node = left[node] - made + flat[start + column[node]]
        count = 2 * int(split.sum())
        made += count
    return Tree(*(np.concatenate(part) for part in zip(*levels)))


def grow_tree(x: np.ndarray, negatives: np.ndarray, positives: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """One tree on a bootstrap sample of the rows that the profiles ``x`` stand for."""
    tries = int(np.ceil(np.sqrt(x.shape[1])))

    def choose(neg: np.ndarray, pos: np.ndarray, ones: Callable) -> np.ndarray:
        best, column, impurity = np.zeros(len(neg)), np.full(len(neg), -1), _gini(neg, pos)
        tried = np.argpartition(rng.random((len(neg), x.shape[1])), tries - 1, axis=1)[:, :tries]
        for f in tried.T:
            right_neg, right_pos = ones(f)
            left_neg, left_pos = neg - right_neg, pos - right_pos
            gain = impurity - _gini(left_neg, left_pos) - _gini(right_neg, right_pos)
            better = (gain > best) & (right_pos * left_neg != right_neg * left_pos)
            best, column = np.where(better, gain, best), np.where(better, f, column)
        return column

    return _grown(x, rng.poisson(negatives).astype(float), rng.poisson(positives).astype(float), depth, choose)


def decision_tree(x: np.ndarray, negatives: np.ndarray, positives: np.ndarray, depth: int, min_leaf: int) -> Tree:
    """One tree on all rows, every feature tried at each split, that equals MLlib's DecisionTreeClassifier.

    So impurities are worked out in the same order, and of equal gains the first feature's wins.
    """
    def impurity(neg: np.ndarray, pos: np.ndarray) -> np.ndarray:
        n = np.maximum(neg + pos, 1)
        return 1.0 - (neg / n) ** 2 - (pos / n) ** 2

    def choose(neg: np.ndarray, pos: np.ndarray, ones: Callable) -> np.ndarray:
        best, column, n, whole = np.zeros(len(neg)), np.full(len(neg), -1), neg + pos, impurity(neg, pos)
        for f in range(x.shape[1]):
            right_neg, right_pos = ones(np.full(len(neg), f))
            left_neg, left_pos, right = neg - right_neg, pos - right_pos, right_neg + right_pos
            gain = whole - (n - right) / n * impurity(left_neg, left_pos) - right / n * impurity(right_neg, right_pos)
            better = (gain > best) & (np.minimum(right, n - right) >= max(min_leaf, 1))
            best, column = np.where(better, gain, best), np.where(better, f, column)
        return column

    return _grown(x, negatives.astype(float), positives.astype(float), depth if negatives.any() or positives.any() else 0, choose)


def stopped_tree(tree: Tree, depth: int, min_split: float) -> np.ndarray:
    """The node at which each node's rows end once nodes at ``depth`` or with fewer than ``min_split`` rows no longer split."""
    end, level, rows = np.arange(len(tree.left)), np.zeros(1, np.int64), tree.negatives + tree.positives
    for above in range(len(tree.left)):
        inner = level[tree.left[level] >= 0]
        if not len(inner):
            break
        over = (end[inner] != inner) | (rows[inner] < min_split) | (above >= depth)
        for child in (tree.left[inner], tree.left[inner] + 1):
            end[child] = np.where(over, end[inner], child)
        level = np.concatenate([tree.left[inner], tree.left[inner] + 1])
    return end


def cut_tree(tree: Tree, depth: int) -> np.ndarray:
    """The node at which each node's rows end once the tree is cut at ``depth`` and sibling leaves that predict alike are one."""
    levels = [np.zeros(1, np.int64)]
    while len(levels[-1]):
        inner = levels[-1][tree.left[levels[-1]] >= 0]
        levels.append((tree.left[inner][:, None] + np.arange(2)).ravel())
    ends, outcome = tree.left < 0, tree.positives > tree.negatives
    if depth < len(levels):
        ends[levels[depth]] = True
    for level in reversed(levels[:depth]):
        inner = level[~ends[level]]
        left = tree.left[inner]
        alike = ends[left] & ends[left + 1] & (outcome[left] == outcome[left + 1])
        ends[inner[alike]], outcome[inner[alike]] = True, outcome[left[alike]]
    end = np.arange(len(ends))
    for level in levels:
        inner = level[tree.left[level] >= 0]
        over = ends[inner] | (end[inner] != inner)
        for child in (tree.left[inner], tree.left[inner] + 1):
            end[child] = np.where(over, end[inner], child)
    return end


def pruned(tree: Tree, depth: int) -> Tree:
    """The tree without the nodes below those where rows end."""
    end = cut_tree(tree, depth)
    kept = end == np.arange(len(end))
    inner = kept & (tree.left >= 0)
    inner[inner] = kept[tree.left[inner]]
    place = np.cumsum(kept) - 1
    left = np.where(inner, place[np.where(inner, tree.left, 0)], -1)
    return Tree(left[kept], np.where(inner, tree.column, -1)[kept], tree.negatives[kept], tree.positives[kept])


def reached(left: np.ndarray, column: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The leaf that each profile reaches."""
    node, moving = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(moving := moving[left[node[moving]] >= 0]):
        at = node[moving]
        node[moving] = left[at] + x[moving, column[at]]
    return node


def importances(tree: Tree, n_features: int) -> np.ndarray:
    """Each feature's share of the impurity that the tree removes."""
    inner = np.flatnonzero(tree.left >= 0)
    impurity, left = _gini(tree.negatives, tree.positives), tree.left[inner]
    found = np.bincount(tree.column[inner], impurity[inner] - impurity[left] - impurity[left + 1], n_features)
    return found / found.sum() if len(inner) else found


def matrix(table: pa.Table, column: str = "x") -> np.ndarray:
    values = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, len(values) // max(1, table.num_rows))


def ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The profiles in an order of their own, whatever order they came in."""
    x = matrix(table)
    order = np.lexsort(x.T) if x.shape[1] else np.arange(len(x))
    return table.take(pa.array(order)), x[order]


def numbers(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table.column(c).to_numpy() for c in columns]


def indicators(features: str) -> Column:
    """A vector of 0/1 features as an array of small integers."""
    return vector_to_array(features).cast("array<tinyint>")


def class_counts(label: str, weight: str | None, where: Column | None = None) -> list[Column]:
    """Rows of class 0 and of class 1, as ``negatives`` and ``positives``."""
    number = F.col(weight) if weight else F.lit(1)
    among = F.lit(True) if where is None else where
    return [F.coalesce(F.sum(F.when(among & (F.col(label) == c), number)), F.lit(0)).cast("bigint").alias(name)
            for c, name in enumerate(("negatives", "positives"))]


# --------------------------------------------------------------------- model

class _ForestWriter(MLWriter):
    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.forest, path, self.sparkSession, {"numFeatures": self.forest.numFeatures, "numTrees": self.forest.numTrees})
        self.forest.table.write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def __init__(self, kind: type[Forest]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Forest:
        saved = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        forest = self.kind(self.sparkSession.read.parquet(f"{path}/trees"), saved["numFeatures"], saved["numTrees"])
        forest._resetUid(saved["uid"])
        return forest


class Forest(Model, MLWritable, MLReadable):
    """A fitted forest, kept as a ``table`` with one row per tree."""

    def __init__(self, table: DataFrame, n_features: int, n_trees: int, features: str = "features"):
        super().__init__()
        self.table, self.numFeatures, self.numTrees, self.features = table, n_features, n_trees, features

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader(cls)

    @property
    def featureImportances(self) -> DenseVector:
        """Impurity importance, the mean over the trees, adding up to 1."""
        rows = self.table.select("tree", "importances").orderBy("tree").collect()
        total = np.sum([r.importances for r in rows], axis=0) if rows else np.zeros(self.numFeatures)
        return Vectors.dense(total / total.sum() if total.sum() > 0 else total)

    def nodes(self) -> DataFrame:
        """One row per node, with the columns of a saved MLlib forest that scoring needs."""
        parts = F.arrays_zip("left", "column", "negatives", "positives")
        each = self.table.select(F.col("tree").alias("treeID"), F.posexplode(parts).alias("id", "n"))
        counts = F.array(F.col("n.negatives").cast("double"), F.col("n.positives").cast("double"))
        return each.select(
            "treeID", "id", (F.col("n.positives") > F.col("n.negatives")).cast("double").alias("prediction"), counts.alias("impurityStats"), F.col("n.left").alias("leftChild"),
            F.when(F.col("n.left") < 0, -1).otherwise(F.col("n.left") + 1).alias("rightChild"), F.struct(F.col("n.column").alias("featureIndex")).alias("split"))

    def _transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability`` and ``prediction``; those alike in all features are scored once."""
        blocks = min(BLOCKS, self.numTrees)
        coded = rows.withColumn("_x", indicators(self.features))
        asked = coded.select(F.col("_x").alias("x")).distinct().withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

        def votes(profiles: pa.Table, trees: pa.Table) -> pa.Table:
            total = np.zeros(profiles.num_rows, np.int64)
            x = matrix(profiles)
            for row in range(trees.num_rows if len(x) else 0):
                left, column, negatives, positives = (trees.column(c)[row].values.to_numpy() for c in ("left", "column", "negatives", "positives"))
                chance = positives / np.maximum(negatives + positives, 1)
                total += np.rint(chance * _UNIT).astype(np.int64)[reached(left, column, x)]
            return pa.table({"x": profiles.column("x"), "votes": total})

        dealt = self.table.withColumn("block", F.col("tree") % blocks)
        found = asked.groupBy("block").cogroup(dealt.groupBy("block")).applyInArrow(votes, "x array<tinyint>, votes bigint")
        chance = F.sum("votes") / F.lit(_UNIT * self.numTrees)
        scored = found.groupBy(F.col("x").alias("_x")).agg(chance.alias("_chance"))
        answer = array_to_vector(F.array(1 - F.col("_chance"), F.col("_chance")))
        return coded.join(F.broadcast(scored), "_x").select(*rows.columns, answer.alias("probability"), (F.col("_chance") > 0.5).cast("double").alias("prediction"))


def grow_forest(rows: DataFrame, n_trees: int, depth: int, seed: int, folder: str, label: str = "label", weight: str | None = None, features: str = "features") -> Forest:
    """Grow a forest on rows with 0/1 ``features`` and store it under ``folder``; ``weight`` says how many rows each one stands for."""
    blocks = min(BLOCKS, n_trees)

    def grow(table: pa.Table) -> pa.Table:
        table, x = ordered(table)
        negatives, positives = numbers(table, "negatives", "positives")
        found = []
        for t in range(table.column("block")[0].as_py(), n_trees, blocks):
            tree = pruned(grow_tree(x, negatives, positives, depth, np.random.default_rng([seed, t])), depth)
            found.append((t, tree.left, tree.column, tree.negatives, tree.positives, importances(tree, x.shape[1])))
        return pa.table(dict(zip(("tree", "left", "column", "negatives", "positives", "importances"), map(list, zip(*found)))), _SCHEMA)

    profiles = rows.groupBy(indicators(features).alias("x")).agg(*class_counts(label, weight))
    dealt = profiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(blocks, "block")
    dealt.groupBy("block").applyInArrow(grow, _TREE).write.parquet(folder)
    table = rows.sparkSession.read.parquet(folder)
    first = table.select(F.size("importances")).first()
    if first is None:
        raise ValueError("a forest needs rows to learn from")
    return Forest(table, first[0], n_trees, features)


_SCHEMA = pa.schema([("tree", pa.int32()), ("left", pa.list_(pa.int32())), ("column", pa.list_(pa.int32())),
                     ("negatives", pa.list_(pa.int64())), ("positives", pa.list_(pa.int64())), ("importances", pa.list_(pa.float64()))])


# ---------------------------------------------------------- cross-validation

def _held_out(profiles: DataFrame, k: int, label: str, weight: str, features: str, fold: str) -> DataFrame:
    """Every profile once per fold ``held`` out, with its rows per class in that fold and in all."""
    per_fold = [F.struct(F.lit(f).alias("held"), *class_counts(label, weight, F.col(fold) == f)) for f in range(k)]
    everyone = [c.alias(f"all_{name}") for c, name in zip(class_counts(label, weight), ("negatives", "positives"))]
    counted = profiles.groupBy(indicators(features).alias("x")).agg(F.array(*per_fold).alias("folds"), *everyone)
    return counted.select("x", "all_negatives", "all_positives", F.explode("folds").alias("f")).select("*", "f.*").drop("f")


def held_out_tree_hits(profiles: DataFrame, k: int, limits: Sequence[tuple[int, int, int]], label: str, weight: str, features: str = "features", fold: str = "fold") -> dict[tuple[int, int, int, int], int]:
    """Rows of each fold that single trees grown on the other folds predict right, per (fold, depth, rows of a leaf, rows to split).

    One deep tree per fold and leaf size serves all depths and sizes to split, as it grows from the top.
    """
    deepest = max(depth for depth, _, _ in limits)
    sizes = sorted({leaf for _, leaf, _ in limits})

    def judge(table: pa.Table) -> pa.Table:
        table, x = ordered(table)
        negatives, positives, all_negatives, all_positives = numbers(table, "negatives", "positives", "all_negatives", "all_positives")
        held, leaf = table.column("held")[0].as_py(), table.column("leaf")[0].as_py()
        tree = decision_tree(x, all_negatives - negatives, all_positives - positives, deepest, leaf)
        ends, found = reached(tree.left, tree.column, x), []
        for depth, split in sorted({(d, s) for d, size, s in limits if size == leaf}):
            node = stopped_tree(tree, depth, split)[ends]
            right = np.where(tree.positives[node] > tree.negatives[node], positives, negatives).sum()
            found.append({"held": held, "depth": depth, "leaf": leaf, "split": split, "hits": int(right)})
        return pa.Table.from_pylist(found, pa.schema([("held", pa.int32()), ("depth", pa.int32()), ("leaf", pa.int32()), ("split", pa.int32()), ("hits", pa.int64())]))

    dealt = _held_out(profiles, k, label, weight, features, fold).withColumn("leaf", F.explode(F.array(*[F.lit(size) for size in sizes])))
    judged = dealt.repartition(SPREAD * k * len(sizes), "held", "leaf").groupBy("held", "leaf").applyInArrow(judge, "held int, depth int, leaf int, split int, hits bigint")
    return {(r.held, r.depth, r.leaf, r.split): r.hits for r in judged.collect()}


def held_out_hits(profiles: DataFrame, k: int, sizes: Sequence[tuple[int, int]], seed: int, label: str, weight: str, features: str = "features", fold: str = "fold") -> dict[tuple[int, int, int], int]:
    """Rows of each fold that forests grown on the other folds predict right, per (fold, number of trees, depth).

    The largest forest is grown once per fold: smaller ones are its first trees, cut at their depth.  Trees are
    dropped as soon as they have voted.
    """
    n_trees, depths = max(n for n, _ in sizes), sorted({depth for _, depth in sizes})
    blocks = max(1, min(BLOCKS // k, n_trees))
    names = [f"votes_{i}" for i in range(len(sizes))]

    def vote(table: pa.Table) -> pa.Table:
        table, x = ordered(table)
        held, negatives, positives, all_negatives, all_positives = numbers(table, "held", "negatives", "positives", "all_negatives", "all_positives")
        asked = np.flatnonzero(negatives + positives)
        votes = np.zeros((len(sizes), len(asked)), np.int64)
        for t in range(table.column("block")[0].as_py(), n_trees, blocks):
            tree = grow_tree(x, all_negatives - negatives, all_positives - positives, depths[-1], np.random.default_rng([seed, t]))
            leaning = (tree.positives - tree.negatives) / np.maximum(tree.positives + tree.negatives, 1)
            leaves = reached(tree.left, tree.column, x[asked])
            for depth in depths:
                said = np.rint(leaning * _UNIT).astype(np.int64)[cut_tree(tree, depth)[leaves]]
                for i, size in enumerate(sizes):
                    if size[1] == depth and t < size[0]:
                        votes[i] += said
        return pa.table({"held": held[asked], "profile": asked, "negatives": negatives[asked], "positives": positives[asked]} | dict(zip(names, votes)))

    dealt = _held_out(profiles, k, label, weight, features, fold)
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(SPREAD * k * blocks, "held", "block")
    columns = "held int, profile bigint, negatives bigint, positives bigint, " + ", ".join(f"{name} bigint" for name in names)
    votes = dealt.groupBy("held", "block").applyInArrow(vote, columns).groupBy("held", "profile", "negatives", "positives").agg(*[F.sum(name).alias(name) for name in names])
    right = [F.sum(F.when(F.col(name) > 0, F.col("positives")).otherwise(F.col("negatives"))).alias(name) for name in names]
    return {(r.held, *size): r[name] for r in votes.groupBy("held").agg(*right).collect() for name, size in zip(names, sizes)}
