"""Training sequences packed along a space-filling curve through the documents.

Every document's words are hashed into a short vector; its Hilbert key orders
the documents so that neighbours use similar words.  Along that order token
positions are running totals, so a document finds its sequences by arithmetic:
nothing is gathered to be packed, and only the last sequence has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.llm.staging import staged
from tabspark.llm.textbuf import Substrings, slices, text_bytes, word_spans
from tabspark.llm.tokens import encoder, tokenizer_folder

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
DIMENSIONS, LEVELS = 3, 16


def document_vectors(data: np.ndarray, offsets: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Each text's hashed bag of words, projected to ``dimensions`` with random signs; no words give zeros."""
    starts, ends, first = word_spans(data, offsets)
    hashes = Substrings(data, fold_case=True).hashes(starts, ends)
    counts = np.diff(first)
    out = np.zeros((len(counts), dimensions))
    for d in range(dimensions):
        signs = ((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1
        sums = np.concatenate([[0], np.cumsum(signs)])
        out[:, d] = (sums[first[1:]] - sums[first[:-1]]) / np.sqrt(np.maximum(counts, 1))
    return out


def hilbert_keys(cells: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Position on the Hilbert curve of integer cells in ``[0, 2**levels)``, one row per point.

    From the top bit down, each set or clear bit of a coordinate flips or swaps the
    lower bits, which turns the axes into the curve's Gray-coded digits.
    """
    x = cells.astype(np.int64).copy()
    count = x.shape[1]
    for level in range(levels - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(count):
            high = (x[:, d] >> level) & 1 == 1
            swap = np.where(high, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            if d:
                x[:, d] ^= swap
    for d in range(1, count):
        x[:, d] ^= x[:, d - 1]
    turn = np.zeros(len(x), np.int64)
    for level in range(levels - 1, 0, -1):
        turn ^= np.where((x[:, -1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(levels - 1, -1, -1):
        for d in range(count):
            key = (key << 1) | ((x[:, d] >> level) & 1)
    return key


def _encode(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=1 << 21):
        data, offsets = text_bytes(batch.column("text"))
        ids, first = encoder(folder, special=True).encode(data, offsets)
        vectors = document_vectors(data, offsets)
        cells = np.clip((vectors / (1 + np.abs(vectors)) + 1) * (1 << (LEVELS - 1)), 0, (1 << LEVELS) - 1)
        packed = ids.astype("<u2" if ids.size == 0 or ids.max() < 1 << 16 else "<u4")
        blobs = [packed[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(hilbert_keys(cells)), pa.array(np.diff(first) + 1), pa.array([packed.itemsize] * len(blobs), pa.int32()),
             pa.array(blobs, pa.binary())], ["doc_id", "curve", "doc_tokens", "width", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [pa.int64()] * 7 + [pa.binary()]
    for batch in batches:
        rows = []
        for doc_id, begin, width, blob in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "begin", "width", "ids")], strict=True):
            ids = np.append(np.frombuffer(blob, f"<u{width}"), SEPARATOR_ID).astype("<u4")
            at = 0
            while at < len(ids):
                sequence, offset = divmod(begin + at, length)
                piece = ids[at:at + length - offset].tobytes()
                rows.append((doc_id, at, len(piece) // 4, zlib.crc32(piece), len(ids), sequence, offset, piece if with_ids else None))
                at += length - offset
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(docs: DataFrame, length: int = SEQUENCE_TOKENS, folder: str | None = None, with_ids: bool = True) -> DataFrame:
    """Return one row per piece of ``docs(doc_id, text)`` cut into sequences of ``length`` tokens.

    A document's ids are followed by one separator id; a null or empty text is the separator alone.
    Strings of the vocabulary's special tokens get those tokens' ids.
    Every id lies in exactly one piece: ``start`` counts the document's ids before it,
    ``sequence_id, offset`` say where it goes, and ``ids`` holds it as little-endian 32-bit
    integers (null unless ``with_ids``).  Repeated rows are packed once each; other columns are ignored.
    """
    folder = tokenizer_folder(folder)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = staged(
        texts.mapInArrow(lambda b: _encode(b, folder), "doc_id long, curve long, doc_tokens long, width int, ids binary")
        .withColumn("row", F.monotonically_increasing_id()), "encoded")

    part, order = F.spark_partition_id(), Window.partitionBy("part").orderBy("curve", "row")
    ranged = staged(encoded.select("row", "curve", "doc_tokens").orderBy("curve", "row").withColumn("part", part), "ranged")
    # one row per partition of the sorted rows
    parts = ranged.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    begins = ranged.withColumn("inside", F.sum("doc_tokens").over(order) - F.col("doc_tokens")).join(F.broadcast(parts), "part").select(
        "row", (F.col("before") + F.col("inside")).alias("begin"))
    return encoded.drop("curve", "doc_tokens").join(begins, "row").mapInArrow(
        lambda b: _cut(b, length, with_ids),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
