"""Token counts that follow edits without counting whole documents again.

A document is a row of segments, each of a few hundred characters and cut where the
tokenizer splits anyway.  A tree over the segments holds the characters and tokens below every
node.  An edit finds its segments by walking down, encodes them anew with the
context their borders need, and updates the sums on the way up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabspark.llm.staging import broadcast_if_small, staged
from tabspark.llm.textbuf import slices, text_bytes
from tabspark.llm.tokens import Encoder, encoder, tokenizer_folder

SEGMENT_BYTES = 256
_BORDER = re.compile(r" (?=[!-~])")


def _segment_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where segments start, and the first segment of each text (an empty text has none)."""
    borders = np.flatnonzero((data[:-1] == 0x20) & (data[1:] > 0x20) & (data[1:] < 0x7F))
    text = np.searchsorted(offsets, borders, side="right") - 1
    inside = borders + 1 < offsets[text + 1]
    borders, text = borders[inside], text[inside]
    block = (borders - offsets[text]) // SEGMENT_BYTES
    new = np.ones(len(borders), bool)
    new[1:] = (block[1:] != block[:-1]) | (text[1:] != text[:-1])
    starts = np.union1d(borders[new & (block > 0)], offsets[:-1][offsets[:-1] < offsets[1:]])
    return starts, np.searchsorted(starts, offsets)


class SegmentTree:
    """Sums of characters and tokens; node i is above 2i and 2i + 1, and the leaves are the last half."""

    def __init__(self, sums: np.ndarray):
        self.sums, self.leaves = sums, len(sums) // 2

    @classmethod
    def over(cls, characters: np.ndarray, tokens: np.ndarray) -> SegmentTree:
        leaves = 1 << max(0, int(len(characters) - 1).bit_length())
        sums = np.zeros((2 * leaves, 2), np.int32)
        sums[leaves:leaves + len(characters)] = np.stack([characters, tokens], axis=1)
        level = leaves
        while level > 1:
            sums[level // 2:level] = sums[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2
        return cls(sums)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.leaves:
            node *= 2
            if position - before >= self.sums[node, 0] and self.sums[node + 1, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node, before

    def set(self, leaf: int, characters: int, tokens: int) -> None:
        change = np.array([characters, tokens], np.int32) - self.sums[leaf]
        while leaf:
            self.sums[leaf] += change
            leaf //= 2

    def edit(self, text: str, position: int, removed: int, inserted: str, encode: Encoder) -> tuple[str, int]:
        """Apply one edit; returns the new text and how many characters were encoded for it."""
        position = min(max(position, 0), len(text))
        removed = min(max(removed, 0), len(text) - position)
        first, start = self.find(max(position - 2, 0))  # a border needs the two characters after it untouched
        last, before = self.find(position + removed)
        stop = before + int(self.sums[last, 0])
        region = text[start:position] + inserted + text[position + removed:stop]
        at = 0
        for leaf in range(first, last + 1):
            cut = _BORDER.search(region, max(at + 1, len(region) * (leaf - first + 1) // (last - first + 1))) if leaf < last else None
            end = cut.start() if cut else len(region)
            self.set(leaf, end - at, encode.count(region[at:end]))
            at = end
        return text[:start] + region + text[stop:], len(region)


def _build(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=1 << 21):
        data, offsets = text_bytes(batch.column("text"))
        starts, first = _segment_starts(data, offsets)
        bounds = np.append(starts, len(data))
        tokens = encoder(folder).counts(data, bounds)
        letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        characters = np.diff(letters[bounds])
        trees = [SegmentTree.over(characters[a:b], tokens[a:b]).sums for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([int(t[1, 1]) for t in trees], pa.int64()), pa.array([t.tobytes() for t in trees], pa.binary())],
            [*batch.schema.names, "n_tokens", "tree"])


def _edit(batches: Iterator[pa.RecordBatch], folder: str, clip: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, trees, encoded, applied = batch.column("text").to_pylist(), batch.column("tree").to_pylist(), [], []
        for i, edits in enumerate(batch.column("edits").to_pylist()):
            encoded.append(0)
            applied.append(0)
            if edits:
                tree, text = SegmentTree(np.frombuffer(trees[i], np.int32).reshape(-1, 2).copy()), texts[i] or ""
                for e in edits:
                    position, removed = e["position"] or 0, e["removed"] or 0
                    if clip or (position >= 0 and removed >= 0 and position + removed <= len(text)):
                        text, size = tree.edit(text, position, removed, e["inserted"] or "", encoder(folder))
                        encoded[-1] += size
                        applied[-1] += 1
                texts[i], trees[i] = text, tree.sums.tobytes()
        others = [c for c in batch.schema.names if c not in ("text", "n_tokens", "tree", "edits")]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(others).columns, pa.array(texts, pa.string()), pa.array([int(np.frombuffer(t, np.int32)[3]) for t in trees], pa.int64()),
             pa.array(trees, pa.binary()), pa.array(encoded, pa.int64()), pa.array(applied, pa.int64())], [*others, "text", "n_tokens", "tree", "n_encoded", "n_applied"])


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the segment ``tree`` to ``docs(text, ...)``; a null or empty text has no tokens.

    Columns named like the results are replaced.
    """
    folder, docs = tokenizer_folder(folder), docs.drop("n_tokens", "tree")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_tokens long, tree binary").fields])
    return docs.mapInArrow(lambda b: _build(b, folder), schema)


def apply_edits(counted: DataFrame, edits: DataFrame, folder: str | None = None, clip: bool = True) -> DataFrame:
    """Apply ``edits(doc_id, turn, position, removed, inserted)`` to the result of ``count_tokens``.

    The edits of a document are applied in the order of ``turn``: at character ``position``, ``removed`` characters give
    way to ``inserted``; nulls count as zero or nothing.  What lies outside the text, as earlier edits left it, is clipped to it, or without ``clip`` such
    an edit is skipped.  Text, count and tree are brought up to date; ``n_encoded`` tells how many characters were encoded for it and
    ``n_applied`` how many edits were applied.  Rows that repeat a ``doc_id`` are all edited.
    """
    folder = tokenizer_folder(folder)
    edits = staged(edits.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("turn", "position", "removed", "inserted"))).alias("edits")), "edits")
    counted = counted.drop("edits", "n_encoded", "n_applied")
    others = [f for f in counted.schema.fields if f.name not in ("text", "n_tokens", "tree")]
    schema = StructType([*others, *StructType.fromDDL("text string, n_tokens long, tree binary, n_encoded long, n_applied long").fields])
    size = F.aggregate("edits", F.lit(64), lambda total, e: total + 48 + F.coalesce(F.length(e["inserted"]), F.lit(0)))
    return counted.join(broadcast_if_small(edits, size), "doc_id", "left").mapInArrow(lambda b: _edit(b, folder, clip), schema)
