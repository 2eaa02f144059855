"""Near-duplicate vectors from a forest of random-projection trees.

Every tree cuts the vectors of a label at the median of a random direction, again and again.
Vectors close to a cut go to both sides, and several trees are grown, so two
close vectors share a leaf almost surely.  The upper cuts are fitted on a bounded
sample and route every vector to a task; each task goes on cutting its own vectors and
compares them within the leaves.  Spanning links of all leaves give the groups,
and the links of each vector are then counted inside its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.blocks import BLOCK, link_batch, meeting_blocks, spanning_links, whole_groups
from tabspark.llm.components import connected_components
from tabspark.llm.staging import staged

TREES, LEAF = 5, 256
SPILL = 0.3  # of the standard deviation along the cut, on either side of it
SAMPLE_VECTORS = 20_000


def _unit(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _sides(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float, float]:
    direction = rng.normal(size=points.shape[1])
    along = points @ direction
    return direction, float(np.median(along)), SPILL * float(along.std())


def grow_routes(points: np.ndarray, depth: int, seed: int) -> list[list[tuple]]:
    """The upper cuts of one tree, level by level; the cut of node i leads to nodes 2i and 2i + 1."""
    rng, level, cuts = np.random.default_rng(seed), [points], []
    for _ in range(depth):
        found = [_sides(part if len(part) > 1 else points, rng) for part in level]
        cuts.append(found)
        level = [side for part, (d, middle, spill) in zip(level, found, strict=True)
                 for along in [part @ d] for side in (part[along < middle + spill], part[along >= middle - spill])]
    return cuts


def _route(batches: Iterator[pa.RecordBatch], trees: list[list[list[tuple]]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        points = _unit(batch.column("embedding"))
        for tree, cuts in enumerate(trees):
            rows, nodes = np.arange(len(points)), np.zeros(len(points), np.int64)
            for level in cuts:
                directions, middles, spills = (np.array(x) for x in zip(*level, strict=True))
                along = np.einsum("ij,ij->i", points[rows], directions[nodes])
                low, high = along < middles[nodes] + spills[nodes], along >= middles[nodes] - spills[nodes]
                rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([2 * nodes[low], 2 * nodes[high] + 1])
            part = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(nodes * len(trees) + tree)], [*part.schema.names, "leaf"])


def _leaf_links(points: np.ndarray, least: float, rng: np.random.Generator) -> Iterator[tuple[int, int]]:
    """Cut until the leaves are small, or until cutting no longer parts the vectors, and link within each leaf."""
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) > LEAF:
            direction, middle, spill = _sides(points[rows], rng)
            along = points[rows] @ direction
            low, high = rows[along < middle + spill], rows[along >= middle - spill]
            if max(len(low), len(high)) < 0.9 * len(rows):
                waiting += [low, high]
                continue
        own = points[rows]
        if len(rows) <= LEAF:
            a, b = np.nonzero(np.triu(own @ own.T >= least, 1))
            if len(a) <= 2 * len(rows):
                yield from zip(rows[a].tolist(), rows[b].tolist(), strict=True)
                continue
        for i, j in spanning_links(len(rows), lambda i, rest, own=own: own[rest] @ own[i] >= least):
            yield int(rows[i]), int(rows[j])


def _links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table, offsets in whole_groups(batches):
        points, nodes = _unit(table.column("embedding").combine_chunks()), table.column("node").to_numpy()
        pairs = {(a + i, a + j) for a, b in zip(offsets[:-1], offsets[1:], strict=True)
                 for i, j in _leaf_links(points[a:b], least, np.random.default_rng(int(a) + 1))}
        yield link_batch(nodes, sorted(pairs))


def _counts(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """How many vectors of its group each one links with; of two blocks that meet, the pairs within one count once over all tasks."""
    for table, offsets in whole_groups(batches):
        points, nodes = _unit(table.column("embedding").combine_chunks()), table.column("node").to_numpy()
        copies, own, blocks = (table.column(c).to_numpy() for c in ("copies", "_own", "_blocks"))
        label = table.column("label").to_numpy()
        other = np.where(own == table.column("_block_a").to_numpy(), table.column("_block_b").to_numpy(), table.column("_block_a").to_numpy())
        inner = (own + 1) % blocks == other
        found = np.zeros(len(nodes), np.int64)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            for at in range(a, b, 512):
                rows = slice(at, min(at + 512, b))
                near = (points[rows] @ points[a:b].T >= least) & (label[rows, None] == label[None, a:b])
                near &= (own[rows, None] != own[None, a:b]) | inner[rows, None]
                near[np.arange(near.shape[0]), np.arange(at - a, at - a + near.shape[0])] = False
                found[rows] += near @ copies[a:b]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(found)], ["node", "links"])


def _linked(usable: DataFrame, least: float, trees: int, sample: int) -> DataFrame:
    """``label, embedding, n_links, component_id`` of the distinct vectors among ``usable``, all of one length."""
    classes = staged(usable.groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
                     .withColumn("node", F.monotonically_increasing_id()), "classes")

    total = classes.count()
    chosen = classes.where(F.pmod(F.xxhash64("node"), F.lit(max(total, 1))) < sample).select("embedding", "node").toArrow().sort_by("node")
    points = _unit(chosen.column("embedding").combine_chunks()) if chosen.num_rows else np.empty((0, 1))
    depth = int(min(np.log2(max(total / BLOCK, 1)), np.log2(max(len(points) / 64, 1))) + 0.999)
    routes = [grow_routes(points, depth, seed) for seed in range(trees)]
    routed = classes.select("node", "embedding", "label").mapInArrow(lambda b: _route(b, routes), "node long, embedding array<double>, label long, leaf long")
    routed = staged(routed.withColumn("cell", F.xxhash64("label", "leaf")), "routed")
    lengths = routed.groupBy("cell").agg(F.count(F.lit(1)).alias("length"))
    met = meeting_blocks(routed.join(lengths, "cell").drop("leaf", "label"), "cell", F.col("length"), "node")
    groups = connected_components(met.mapInArrow(lambda b: _links(b, least), "a long, b long"))

    lengths = groups.groupBy("component").agg(F.count(F.lit(1)).alias("length"), F.min("node").alias("any"))
    members = groups.join(lengths.drop("any"), "component").join(classes, "node")
    counted = meeting_blocks(members, "component", F.col("length"), "node").mapInArrow(
        lambda b: _counts(b, least), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("smallest"))
    return classes.join(counted, "node", "left").join(groups, "node", "left").join(smallest, "component", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "first_id").alias("component_id"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, trees: int = TREES, sample: int = SAMPLE_VECTORS) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors with equal labels are linked when their cosine is at least ``least``.  A vector without
    a label, or one that is null, empty, zero or holds a null or non-finite number, stays alone.  Only vectors of
    one length are compared, in a forest for each length.  Equal vectors are one class, whose members link with each other.
    Repeated ``vec_id`` values keep one row each; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    number = F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    usable = rows.where(F.col("label").isNotNull() & number & F.exists("embedding", lambda v: v != 0))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().where("count > 1").orderBy("n").collect()
    parts = [_linked(usable.where(F.size("embedding") == length.n), least, trees, sample) for length in lengths]
    named = reduce(DataFrame.union, parts) if parts else usable.select("label", "embedding", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")).limit(0)
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
