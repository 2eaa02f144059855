"""How much each feature raises or lowers a forest's prediction: exact Shapley values.

The value of a set of features is the mean prediction over a background table
whose rows take the explained row's values of that set.  A leaf of a tree is
reached by such a mixed row only if each feature's value, from whichever of the two
rows it comes, agrees with the leaf.  So all that matters of a row, per leaf,
is the set of features that agree, and the values follow in closed form from
the share of background rows with each such set; no mixed row is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.encode import IndicatorEncoderModel
from tabspark.operators.trees import node_table

MAX_FEATURES = 10
_ROWS = 256  # rows compared with a tree's leaves at a time


def level_codes(encoder: IndicatorEncoderModel) -> Column:
    """Per feature the number of the encoded level that a row holds, from 1; 0 for the baseline, null and unseen values."""
    codes = []
    for feature in encoder.getOrDefault(encoder.inputCols):
        kept = [lv["value"] for lv in encoder.encoded_levels() if lv["feature"] == feature]
        codes.append(F.coalesce(*[F.when(F.col(feature).eqNullSafe(F.lit(v)), i) for i, v in enumerate(kept, 1)], F.lit(0)))
    return F.array(*codes)


def leaf_conditions(nodes: pa.Table, encoder: IndicatorEncoderModel) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per tree: the levels that each leaf accepts (leaf x all features' codes), and the leaf's chance of class 1.

    ``nodes(tree, id, left, right, column, chance)`` are ordered by tree and id.
    """
    features = encoder.getOrDefault(encoder.inputCols)
    owners = [features.index(f) for _, f in encoder.lineage()]
    first = _first_codes(encoder)
    place = [first[f] + 1 + owners[:i].count(f) for i, f in enumerate(owners)]
    tree, left, right, column, chance = (nodes.column(c).to_numpy() for c in ("tree", "left", "right", "column", "chance"))
    found = []
    for own in np.split(np.arange(len(tree)), np.flatnonzero(np.diff(tree)) + 1):
        accepts = np.ones((len(own), first[-1]), bool)
        for i, node in enumerate(own):  # parents come before their children
            if left[node] >= 0:
                f, code = owners[column[node]], place[column[node]]
                accepts[[left[node], right[node]]] = accepts[i]
                accepts[left[node], code] = False
                accepts[right[node], first[f]:first[f + 1]] = False
                accepts[right[node], code] = accepts[i, code]
        ends = left[own] < 0
        found.append((accepts[ends], chance[own][ends]))
    return found


def _first_codes(encoder: IndicatorEncoderModel) -> list[int]:
    counts = [1 + sum(f == feature for _, f in encoder.lineage()) for feature in encoder.getOrDefault(encoder.inputCols)]
    return np.concatenate([[0], np.cumsum(counts)]).tolist()


def agreeing_sets(accepts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Row x leaf: the features, as bits, whose value in the row agrees with the leaf."""
    return sum(accepts[:, places[:, f]].T.astype(np.int64) << f for f in range(places.shape[1]))


def shares_by_set(n: int) -> np.ndarray:
    """Background set x (explained set, feature): Shapley value in a game won when the two rows together reach the leaf."""
    everything, table = (1 << n) - 1, np.zeros((1 << n, 1 << n, n))
    for background in range(1 << n):
        needed = everything ^ background  # must come from the explained row
        for harmful in range(1 << n):  # must not
            if harmful & needed:
                continue
            a, b = needed.bit_count(), harmful.bit_count()
            for f in range(n):
                if needed >> f & 1:
                    table[background, everything ^ harmful, f] = factorial(a - 1) * factorial(b) / factorial(a + b)
                elif harmful >> f & 1:
                    table[background, everything ^ harmful, f] = -factorial(a) * factorial(b - 1) / factorial(a + b)
    return table.reshape(1 << n, -1)


def forest_contributions(spark: SparkSession, model, encoder: IndicatorEncoderModel, rows: DataFrame, background: DataFrame, folder: str) -> DataFrame:
    """``rows`` with ``contributions`` (one per feature of ``encoder``), ``base`` and ``chance``; they add up.

    ``chance`` is the forest's probability of class 1, ``base`` its mean over ``background``.  Rows alike in all
    features are explained once.  What is broadcast grows with the leaves of the model, not with the rows.  With an
    empty background every value is 0 but ``chance``.  At most ``MAX_FEATURES`` features.
    """
    first = np.array(_first_codes(encoder)[:-1])
    n = len(first)
    if n > MAX_FEATURES:
        raise ValueError(f"{n} features, more than {MAX_FEATURES}")
    stats = F.col("impurityStats")
    nodes = node_table(spark, model, folder).select(
        F.col("treeID").alias("tree"), "id", F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("column"), (stats[1] / (stats[0] + stats[1])).alias("chance"))
    forest = spark.sparkContext.broadcast(leaf_conditions(nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")]), encoder))

    def places(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("codes").flatten().to_numpy().reshape(-1, n) + first

    def agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, weight = places(batch), batch.column("weight").to_numpy().astype(float)
            for t, (accepts, _) in enumerate(forest.value):
                held = np.zeros(len(accepts) << n)
                for i in range(0, len(at), _ROWS):
                    cells = agreeing_sets(accepts, at[i:i + _ROWS]) + (np.arange(len(accepts)) << n)
                    held += np.bincount(cells.ravel(), np.repeat(weight[i:i + _ROWS], len(accepts)), len(held))
                cell = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), t, np.int32)), pa.array(cell), pa.array(held[cell])], ["tree", "cell", "weight"])

    profiles = background.groupBy(level_codes(encoder).alias("codes")).agg(F.count(F.lit(1)).alias("weight"))
    known = profiles.mapInArrow(agreements, "tree int, cell bigint, weight double").groupBy("tree", "cell").agg(F.sum("weight").alias("weight"))
    known = known.toArrow().sort_by([("tree", "ascending"), ("cell", "ascending")])
    tree, cell, weight = (known.column(c).to_numpy() for c in ("tree", "cell", "weight"))
    total = weight[tree == 0].sum() / max(1, len(forest.value[0][0]))  # every row has one set per leaf
    bounds = np.searchsorted(tree, np.arange(len(forest.value) + 1))
    shares = spark.sparkContext.broadcast([(cell[a:b], weight[a:b] / total) for a, b in zip(bounds, bounds[1:])])

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_set, everything = shares_by_set(n), (1 << n) - 1
        for batch in batches:
            at = places(batch)
            parts, chance, base = np.zeros((len(at), n)), np.zeros(len(at)), 0.0
            for (accepts, leaf_chance), (cells, share) in zip(forest.value, shares.value):
                held = np.zeros(len(accepts) << n)
                held[cells] = share
                held = held.reshape(len(accepts), -1) * (leaf_chance / len(forest.value))[:, None]
                base += held[:, everything].sum()
                worth = (held @ by_set).reshape(-1, n)
                for i in range(0, len(at), _ROWS):
                    sets = agreeing_sets(accepts, at[i:i + _ROWS])
                    parts[i:i + _ROWS] += worth[sets + (np.arange(len(accepts)) << n)].sum(axis=1)
                    chance[i:i + _ROWS] += (sets == everything) @ leaf_chance / len(forest.value)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, parts.size + 1, n, dtype=np.int32)), pa.array(parts.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("codes"), lists, pa.array(np.full(len(at), base)), pa.array(chance)], ["codes", "contributions", "base", "chance"])

    coded = rows.withColumn("codes", level_codes(encoder))
    explained = coded.select("codes").distinct().mapInArrow(explain, "codes array<int>, contributions array<double>, base double, chance double")
    return coded.join(explained, "codes").drop("codes")
