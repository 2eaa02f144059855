"""Comparing the members of groups of any size in tasks of bounded size.

A group longer than ``BLOCK`` rows is dealt to blocks, and every two blocks meet
in a task of their own.  What a task reports is a spanning forest of the links
it found, at most one row per member, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096
_KEYS = ["_group", "_block_a", "_block_b"]


def meeting_blocks(rows: DataFrame, group: str, length: Column, member: str, block: int = BLOCK) -> DataFrame:
    """Send the rows of each group to the tasks where they meet; ``length`` is the group's size."""
    blocks = F.ceil(length / block).cast("int")
    dealt = rows.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda j: (j != F.col("_own")) | (F.col("_blocks") == 1))
    met = dealt.withColumn("_other", F.explode(others)).select(
        F.col(group).alias("_group"), F.least("_own", "_other").alias("_block_a"), F.greatest("_own", "_other").alias("_block_b"), "_own", "_blocks",
        *[c for c in rows.columns if c != group])
    return met.repartition(*_KEYS).sortWithinPartitions(*_KEYS)


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted batches to tables of whole groups, about ``rows`` rows or one group, with the groups' offsets."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        changed = np.zeros(table.num_rows, bool)
        changed[0] = True
        for key in _KEYS:
            values = table.column(key).to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(changed), table.num_rows)

    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            if sum(b.num_rows for b in held) < rows:
                continue
            table = pa.Table.from_batches(held)
            offsets = cut(table)
            if len(offsets) > 2:
                yield table.slice(0, offsets[-2]), offsets[:-1]
                held = table.slice(offsets[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        if table.num_rows:
            yield table, cut(table)


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of ``count`` members; ``linked(i, others)`` tells which of ``others`` link with member i."""
    waiting, found = np.arange(count), []
    while len(waiting):
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            i = queue.pop()
            hit = linked(i, waiting)
            reached = waiting[hit].tolist()
            waiting = waiting[~hit]
            found.extend((i, j) for j in reached)
            queue.extend(reached)
    return found


def link_batch(nodes: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(nodes[ends[:, 0]]), pa.array(nodes[ends[:, 1]])], ["a", "b"])
