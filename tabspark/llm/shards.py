"""Shards of near-equal size from a k-d tree over document metadata.

Every node is cut across its widest metadata dimension at a weighted median,
until each leaf holds one shard's share of the bytes.  All nodes of a level are
cut together; their medians come from histograms that zoom in on the cut, one
grouped count per step, so no document list is sorted or gathered.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.llm.staging import staged
from tabspark.operators.positions import with_group_ranks

_TIE_BITS, _VALUE_BITS = 42, 20
_NO_KEY = 1 << (_TIE_BITS + _VALUE_BITS)  # above every key
_HISTOGRAM_BITS = 18  # all histograms of one step together have about this many bins, as a power of two, or 16 per node


def _axis_keys(rows: DataFrame, axes: Mapping[str, Column], tie: Column) -> DataFrame:
    """Add ``keys``: per dimension a sortable number, the scaled value above a hash that orders equal values."""
    named = rows.withColumns({f"_x{i}": F.coalesce(c.cast("double"), F.lit(0.0)) for i, c in enumerate(axes.values())})
    bounds = named.agg(*[f(f"_x{i}").alias(f"{n}{i}") for i in range(len(axes)) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    keys = []
    for i in range(len(axes)):
        lo, width = bounds[f"lo{i}"] or 0.0, (bounds[f"hi{i}"] or 0.0) - (bounds[f"lo{i}"] or 0.0)
        scaled = ((F.col(f"_x{i}") - lo) / (width or 1.0) * (2**_VALUE_BITS - 1)).cast("long")
        keys.append(F.shiftleft(scaled, _TIE_BITS) + F.shiftrightunsigned(F.xxhash64(tie, F.lit(i)), 64 - _TIE_BITS))
    return named.withColumn("keys", F.array(*keys)).drop(*[f"_x{i}" for i in range(len(axes))])


def _of_node(values: Mapping[int, int], missing: int) -> Column:
    """What ``values`` holds for the node of a row, from one constant; nodes are never more than shards."""
    table = ",".join(str(values.get(n, missing)) for n in range(max(values) + 1))
    return F.coalesce(F.get(F.split(F.lit(table), ",").cast("array<bigint>"), F.col("node")), F.lit(missing))


def _cuts(rows: DataFrame, nodes: dict[int, int], axis_count: int) -> dict[int, tuple[int, int]]:
    """For every node to split: its axis, and the key where its right part begins."""
    values = [F.shiftright(F.col("keys")[i], _TIE_BITS) for i in range(axis_count)]
    ranges = rows.groupBy("node").agg(F.sum("size").alias("total"), *[(F.max(v) - F.min(v)).alias(f"w{i}") for i, v in enumerate(values)]).collect()
    axes, lows, goals, enough, cuts = {}, {}, {}, {}, {}
    for r in ranges:
        shards = nodes[r.node]
        if shards > 1:
            widths = [r[f"w{i}"] for i in range(axis_count)]
            axes[r.node], lows[r.node] = widths.index(max(widths)), 0
            goals[r.node], enough[r.node] = r.total * (shards // 2) / shards, r.total / shards / 5000
    bits = _TIE_BITS + _VALUE_BITS
    while lows:
        shift = max(0, bits - max(4, min(16, _HISTOGRAM_BITS - len(lows).bit_length())))
        offset = F.get("keys", _of_node(axes, 0).cast("int")) - _of_node(lows, _NO_KEY)
        inside = (offset >= 0) & (F.shiftright(offset, bits) == 0)
        bins = rows.select("node", "size", F.when(inside, F.shiftright(offset, shift)).alias("bin")).groupBy("node", "bin").agg(
            F.sum("size").alias("weight"), F.count(F.lit(1)).alias("n")).where("bin is not null").toArrow().sort_by([("node", "ascending"), ("bin", "ascending")])
        node, place, weight, count = (bins.column(c).to_numpy() for c in ("node", "bin", "weight", "n"))
        for n, low in list(lows.items()):
            own = slice(*np.searchsorted(node, [n, n + 1]))
            before = np.cumsum(weight[own]) - weight[own]
            at = int(np.searchsorted(before, goals[n], side="right")) - 1
            heavy, start, rest = int(weight[own][at]), low + (int(place[own][at]) << shift), goals[n] - float(before[at])
            if count[own][at] <= 1 or shift == 0 or heavy <= enough[n]:
                cuts[n] = axes[n], start + (1 << shift) if rest * 2 > heavy else start
                del lows[n]
            else:
                lows[n], goals[n] = start, rest
        bits = shift
    return cuts


def kd_shards(docs: DataFrame, axes: Mapping[str, Column], shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row of ``docs(doc_id, text, ...)``.

    ``axes`` names the metadata dimensions as numeric columns.  Give the number of
    shards, or the bytes that one shard should hold.  A document weighs the bytes
    of its text plus 16.  Documents with equal metadata are ordered by a hash of
    their text, so copies stay together unless a cut falls among them; within a
    shard, slots follow ``doc_id``.  A null text weighs 16, null metadata counts
    as zero, and repeated rows each get a slot.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *[c.alias(f"axis_{n}") for n, c in axes.items()])
    rows = staged(rows, "metadata")
    if shards is None:
        shards = max(1, math.ceil((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    tie = F.shiftleft(F.col("text_crc32"), 31) + F.coalesce(F.pmod("doc_id", F.lit(2**31 - 1)), F.lit(0))
    rows = staged(_axis_keys(rows, {n: F.col(f"axis_{n}") for n in axes}, tie).select("doc_id", "size", "text_crc32", "keys", F.lit(0).alias("node")), "keys")
    nodes = {0: shards}
    while any(n > 1 for n in nodes.values()):
        cuts = _cuts(rows, nodes, len(axes))
        if not cuts:
            break
        right = {}
        for node in cuts:
            right[node] = node + nodes[node] // 2
            nodes[right[node]] = nodes[node] - nodes[node] // 2
            nodes[node] //= 2
        beyond = F.get("keys", _of_node({n: axis for n, (axis, _) in cuts.items()}, 0).cast("int")) >= _of_node({n: start for n, (_, start) in cuts.items()}, _NO_KEY)
        rows = staged(rows.withColumn("node", F.when(beyond, _of_node(right, 0).cast("int")).otherwise(F.col("node"))), "nodes")
    placed = rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"))
    return with_group_ranks(placed, ["shard"], ["doc_id", "text_crc32"], "slot").withColumn("slot", F.col("slot") - 1)
