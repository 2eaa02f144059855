"""Removing every passage that occurs more than once, to the byte.

A string of ``length`` bytes is repeated if it starts anywhere else.  Suffix arrays
find such strings, and three steps keep them small enough for one task each:

1. Every string is tied to an anchor, the smallest hash among its first positions.
   Equal strings have equal anchors, and all strings of one anchor share a core.
   Only anchors whose core occurs again can matter.
2. The strings of one anchor form a piece of text.  A piece that occurs again as a
   whole is repeated throughout.
3. The other pieces, where a repeat begins or ends, are grouped by core.  Each group's
   pieces are joined, what neighbouring strings have in common counting as one symbol,
   and the suffix array of that text brings equal strings side by side.

Strings are judged on the input, so overlapping repeats all count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabspark.llm.blocks import meeting_blocks, whole_groups
from tabspark.llm.staging import broadcast_if_small, join_few, staged
from tabspark.llm.suffixes import suffix_array
from tabspark.llm.textbuf import Substrings, mixed, slices, text_bytes

LENGTH = 200
_SPREAD = 64  # strings look for their anchor among this many positions; a power of two
_STEP = 16  # divides _SPREAD
_GRAM = 16
_PLACE_BITS = np.uint64(28)
_RESULTS = ("text", "row", "found", "n_bytes", "n_removed", "kept", "kept_sha256", "spans")
_ANCHORS = "row long, core long, piece long, low int, anchor int, high int"


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For every anchor: its text, core hash, piece hash, and the first string, the anchor and the last string as byte positions."""
    none = np.empty(0, np.int64)
    hashes = Substrings(data)
    grams = hashes.windows(_GRAM)
    if len(data) < length:
        return none, none, none, none, none, none
    place = np.arange(len(grams), dtype=np.uint64)
    smallest = (grams >> _PLACE_BITS << _PLACE_BITS) | place
    reach = 1
    while reach < _SPREAD:
        smallest = np.minimum(smallest[:-reach], smallest[reach:])
        reach *= 2
    starts = len(data) - length + 1
    anchor = (smallest[:starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.ones(starts, bool)
    for end in offsets[1:-1]:
        inside[max(0, end - length + 1):end] = False
    change = np.empty(starts, bool)
    change[0] = True
    change[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    low = np.flatnonzero(change & inside)
    last = np.ones(starts, bool)
    last[:-1] = change[1:] | ~inside[1:]
    high = np.flatnonzero(last & inside)
    anchor = anchor[low]
    core = hashes.hashes(anchor, anchor + length - _SPREAD + 1)
    piece = mixed(hashes.hashes(low, high + length) + (anchor - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.searchsorted(offsets, low, side="right") - 1, core.view(np.int64), piece.view(np.int64), low, anchor, high


def _cores(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        core, count = np.unique(_anchors(*text_bytes(batch.column("text")), length)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(core), pa.array(count)], ["core", "times"])


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        text, core, piece, *places = _anchors(data, offsets, length)
        rows = batch.column("row").to_numpy()[text]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(core), pa.array(piece), *[pa.array((p - offsets[text]).astype(np.int32)) for p in places]],
            ["row", "core", "piece", "low", "anchor", "high"])


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed pieces of each text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        raw, found = data.tobytes(), []
        for start, wanted in zip(offsets, batch.column("wanted").to_pylist(), strict=False):
            found.extend((p["core"], p["piece"], p["times"], p["anchor"] - p["low"], raw[start + p["low"]:start + p["high"] + length]) for p in wanted)
        columns = list(zip(*found, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["core", "piece", "times", "before", "bytes"])


def _repeated_starts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For every piece the runs of string starts, counted from its first, that another piece of its group has too."""
    common = length - _STEP + 1
    for table, offsets in whole_groups(batches):
        group = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).tolist()
        texts, before = table.column("bytes").to_pylist(), table.column("before").to_pylist()
        counts = np.array([len(t) - length + 1 for t in texts])
        flat = np.cumsum(counts) - counts
        # strings that start within _STEP bytes of each other have most of their bytes in common, which then count as one symbol
        inner: dict[tuple, list[tuple[int, int]]] = {}
        for i, (g, anchor, text, count) in enumerate(zip(group, before, texts, counts.tolist(), strict=True)):
            for near in range((anchor - count + 1) // _STEP * _STEP, anchor + 1, _STEP):
                inner.setdefault((g, near, text[anchor - near:anchor - near + common]), []).append((i, near))
        codes, starts, places, size = [], [], [], 0
        for symbol, alike in enumerate(found for found in inner.values() if len(found) > 1):
            for i, near in alike:
                first, last = max(0, before[i] - near - _STEP + 1), min(before[i] - near, int(counts[i]) - 1)
                middle = before[i] - near
                text = np.frombuffer(texts[i], np.uint8).astype(np.int64) + 1
                codes += [text[first:middle], [257 + symbol], text[middle + common:last + length], [0]]
                starts.append(np.arange(size, size + last - first + 1))
                places.append(np.arange(flat[i] + first, flat[i] + last + 1))
                size += last + length - first - common + 2
        if not codes:
            continue
        text, starts, places = (np.concatenate(part).astype(np.int64) for part in (codes, starts, places))
        owner = np.full(len(text), -1)
        owner[starts] = np.arange(len(starts))
        ordered = owner[suffix_array(text)]
        ordered = ordered[ordered >= 0]
        strings = np.lib.stride_tricks.sliding_window_view(text, _STEP)  # a string: the common part and the bytes around it
        at = starts[ordered]
        equal = np.zeros(len(at) - 1, bool)
        for i in range(0, len(equal), 65536):
            step = at[i:i + 65537]
            equal[i:i + 65536] = (strings[step[:-1]] == strings[step[1:]]).all(axis=1)
        repeated = np.zeros(counts.sum(), bool)
        repeated[places[ordered[:-1][equal]]] = True
        repeated[places[ordered[1:][equal]]] = True
        hits = np.flatnonzero(repeated)
        if not len(hits):
            continue
        sources = np.searchsorted(flat, hits, side="right") - 1
        breaks = np.flatnonzero((np.diff(hits) != 1) | (np.diff(sources) != 0))
        first, last = np.append(0, breaks + 1), np.append(breaks, len(hits) - 1)
        owners = sources[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(table.column("core").to_numpy()[owners]), pa.array(table.column("piece").to_numpy()[owners]),
             pa.array((hits[first] - flat[owners]).astype(np.int32)), pa.array((hits[last] - flat[owners]).astype(np.int32))], ["core", "piece", "from", "to"])


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the overlapping and touching spans of each text."""
    for batch in batches:
        spans = batch.column("found")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
        start, stop = (spans.flatten().field(i).to_numpy() + (owner << 32) for i in range(2))  # texts are shorter than 4 GB
        order = np.argsort(start, kind="stable")
        start, reached = start[order], np.maximum.accumulate(stop[order])
        first = np.flatnonzero(np.append(True, start[1:] > reached[:-1]))
        start, stop = start[first], reached[np.append(first[1:], len(start)) - 1]
        ends = np.searchsorted(start >> 32, np.arange(batch.num_rows + 1)).astype(np.int32)
        united = pa.StructArray.from_arrays([pa.array(start & 0xFFFFFFFF), pa.array(stop & 0xFFFFFFFF)], ["start", "stop"])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(pa.array(ends), united)], ["row", "found"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the united spans out of every text."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        raw = data.tobytes()
        kept, removed, spans = [], [], []
        for start, stop, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("found").to_pylist(), strict=True):
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["stop"]) for s in found or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            edges = [start, *[start + e for run in runs for e in run], stop]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(stop - start - len(kept[-1]))
            spans.append([{"start": a, "stop": b} for a, b in runs])
        others = [c for c in batch.schema.names if c not in _RESULTS]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(others).columns, pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
            [*others, "n_bytes", "n_removed", "kept", "kept_sha256", "spans"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Replace the text of ``docs(doc_id, text, ...)`` by ``n_bytes, n_removed, kept, kept_sha256, spans``.

    A byte is removed if it lies in a string of ``length`` bytes (80 at least) that also starts anywhere
    else, in the same text or another one; strings never cross texts.  ``spans`` are the maximal
    removed runs and ``kept`` the bytes left.  A null text is empty.  Rows that repeat both id and text
    are texts of their own, so they lose every string.  Other columns stay, but for those named like the results.
    """
    others = [F.col(c) for c in docs.columns if c not in _RESULTS]
    docs = docs.select(*others, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    cores = docs.select("text").mapInArrow(lambda b: _cores(b, length), "core long, times long")
    repeated = staged(cores.groupBy("core").agg(F.sum("times").alias("times")).where("times > 1").select("core"), "cores")
    pieces = docs.mapInArrow(lambda b: _pieces(b, length), _ANCHORS)
    pieces = staged(pieces.join(broadcast_if_small(repeated, F.lit(24)), "core"), "pieces")

    texts = pieces.groupBy("core", "piece").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "low", "anchor", "high")).alias("at"))
    texts = staged(texts.select("core", "piece", "times", "at.*"), "texts")
    whole = texts.where("times > 1").select("core", "piece", F.lit(0).alias("from"), (F.col("high") - F.col("low")).alias("to"))
    open_cores = texts.groupBy("core").agg(F.count(F.lit(1)).alias("length"), F.min("times").alias("least")).where("length > 1 and least = 1")
    wanted = texts.join(open_cores.select("core"), "core", "left_semi").groupBy("row").agg(
        F.collect_list(F.struct("core", "piece", "times", "low", "anchor", "high")).alias("wanted"))
    wanted = staged(wanted, "wanted")
    cut = join_few(docs, wanted, "row", 64 + 48 * F.size("wanted")).select("text", "wanted").mapInArrow(
        lambda b: _cut_out(b, length), "core long, piece long, times long, before int, bytes binary")
    compared = meeting_blocks(
        cut.join(open_cores.select("core", "length"), "core").withColumn("key", F.col("core")), "key", F.col("length"), "piece")
    part = compared.drop("length", "times").mapInArrow(lambda b: _repeated_starts(b, length), "core long, piece long, from int, to int")

    found = pieces.join(whole.union(part), ["core", "piece"]).groupBy("row").agg(
        F.collect_set(F.struct((F.col("low") + F.col("from")).cast("long").alias("start"), (F.col("low") + F.col("to") + length).cast("long").alias("stop"))).alias("found"))
    found = staged(found.mapInArrow(_united, "row long, found array<struct<start: long, stop: long>>"), "found")
    results = "n_bytes long, n_removed long, kept binary, kept_sha256 string, spans array<struct<start: long, stop: long>>"
    schema = StructType([*docs.select(*others).schema.fields, *StructType.fromDDL(results).fields])
    return join_few(docs, found, "row", 64 + 32 * F.size("found"), "left").mapInArrow(_without, schema)
