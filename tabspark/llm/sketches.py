"""Near-duplicate documents from bottom-k sketches of their word shingles.

A sketch keeps the ``k`` smallest hashes of a document's shingle set, all under
one hash function.  Inverted lists over the retained values find documents that
share some, the sketch of the union estimates the similarity of a pair, and the
full sets decide.

Two similar documents share most of their sketches (24 of 32 values on average
at a similarity of 0.75), so a pair must share ``SHARED`` of the retained
values, and therefore at least one among the rarest ``size - need + 1`` values of
either sketch.  Only those are indexed: a phrase that a third of all documents
quote is the last to be looked up, and no list or pair is capped.

Copies with equal shingle sets are one class from the start.  Lists give the
families of documents whose sketches overlap enough; within a family the full
shingle sets are compared.  Both steps report spanning links only, so a family of
thousands of copies never turns into millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.blocks import link_batch, meeting_blocks, spanning_links, whole_groups
from tabspark.llm.components import connected_components
from tabspark.llm.staging import broadcast_if_small, staged
from tabspark.llm.textbuf import Substrings, mixed, slices, text_bytes, word_spans

SHINGLE_WORDS = 5
SKETCH_SIZE = 32
SHARED = 0.375
_PADDING = np.array([2**64 - 1, 2**64 - 2], np.uint64)  # ends the short sketches of either side of a comparison


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text shorter than one shingle is a single one."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    hashes = Substrings(data, fold_case=True).hashes(starts, ends)
    multipliers = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(hashes) - words + 1)
    rolled = np.zeros(count, np.uint64)
    for j in range(words):
        rolled += hashes[j:j + count] * multipliers[j]
    rolled = mixed(rolled)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            yield np.unique(rolled[a:b - words + 1])
        elif b > a:
            yield mixed(np.array([(hashes[a:b] * multipliers[:b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch], words: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, keys, kept = [], [], []
        for values in shingle_sets(batch.column("text"), words):
            counts.append(len(values))
            keys.append((values.sum(dtype=np.uint64), mixed(values + np.uint64(7)).sum(dtype=np.uint64)))
            kept.append(values[:size].view(np.int64))
        key = np.array(keys, np.uint64).view(np.int64)
        ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept)))],
            ["doc_id", "n_shingles", "key1", "key2", "sketch"])


def _estimated(sketch: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
    """Which of ``others`` share enough with ``sketch``, judged by the smallest values of each union."""
    both = np.concatenate([np.broadcast_to(sketch, others.shape), others], axis=1)
    both.sort(axis=1)
    real = both < _PADDING[1]
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~again, axis=1)
    shared = (again & (rank <= size)).sum(axis=1)
    return shared >= np.minimum(rank[:, -1], size) * SHARED


def _families(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Spanning links between the members of each inverted list whose sketches overlap enough."""
    for table, offsets in whole_groups(batches):
        nodes, values = table.column("node").to_numpy(), table.column("sketch").combine_chunks()
        counts = np.diff(values.offsets.to_numpy())
        sketches = np.full((len(nodes), size), _PADDING[0])
        sketches[np.arange(size) < counts[:, None]] = values.flatten().to_numpy().view(np.uint64)
        others = np.where(sketches == _PADDING[0], _PADDING[1], sketches)
        two = offsets[:-1][np.diff(offsets) == 2]
        near = two[_estimated(sketches[two], others[two + 1], size)]
        pairs = [(i, i + 1) for i in near.tolist()]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            if b - a > 2:
                found = spanning_links(b - a, lambda i, rest, a=a: _estimated(sketches[a + i], others[a + rest], size))
                pairs.extend((a + i, a + j) for i, j in found)
        yield link_batch(nodes, pairs)


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Spanning links between the members of each family whose full shingle sets overlap enough."""
    for table, offsets in whole_groups(batches):
        nodes = table.column("node").to_numpy()
        sets = [values for part in slices(iter(table.to_batches())) for values in shingle_sets(part.column("text"), words)]
        # another text under the same repeated doc_id stands for nothing: it gets a set of its own
        sums = np.array([values.sum(dtype=np.uint64) for values in sets]).view(np.int64)
        for i in np.flatnonzero(sums != table.column("key1").to_numpy()):
            sets[i] = mixed(np.array([i], np.uint64))
        pairs = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            codes = np.unique(np.concatenate(sets[a:b]), return_inverse=True)[1]
            sizes = np.array([len(values) for values in sets[a:b]])
            begins = np.cumsum(sizes) - sizes
            marked = np.zeros(codes.max() + 1, np.int64)

            def linked(i: int, rest: np.ndarray, codes=codes, sizes=sizes, begins=begins, marked=marked) -> np.ndarray:
                own = codes[begins[i]:begins[i] + sizes[i]]
                marked[own] = 1
                both = np.add.reduceat(marked[codes], begins)[rest]
                marked[own] = 0
                return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

            pairs.extend((a + i, a + j) for i, j in spanning_links(b - a, linked))
        yield link_batch(nodes, pairs)


def near_duplicates(docs: DataFrame, percent: int = 75, words: int = SHINGLE_WORDS, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``percent`` / 100; a component is named by its smallest ``doc_id``, and
    that document is kept.  Null, empty and blank texts have no shingles and stay
    alone.  Repeated ``doc_id`` values keep one row each; rows with a null
    ``doc_id`` take part, and their component is named by another member if there
    is one, else null.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = staged(
        docs.mapInArrow(lambda b: _sketch(b, words, sketch_size),
                        "doc_id long, n_shingles long, key1 long, key2 long, sketch array<long>"), "sketches")
    classes = staged(
        sketches.where("n_shingles > 0").groupBy("key1", "key2")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")

    entries = classes.select("node", "size", F.explode("sketch").alias("value"))
    lists = entries.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    surplus = F.ceil(F.least("size", F.lit(sketch_size)) * SHARED).cast("int") - 1
    # values found in no other sketch are the rarest of all; what is left of the indexed part are the rarest shared ones
    index = (
        entries.join(lists, "value").groupBy("node", "size").agg(F.array_sort(F.collect_list(F.struct("length", "value"))).alias("values"))
        .where(F.size("values") > surplus)
        .select("node", F.explode(F.slice("values", F.lit(1), F.size("values") - surplus)).alias("v")).select("node", "v.value", "v.length")
        .join(classes.select("node", "sketch"), "node")
    )
    alike = meeting_blocks(index, "value", F.col("length"), "node").mapInArrow(lambda b: _families(b, sketch_size), "a long, b long")
    families = connected_components(alike)
    lengths = families.groupBy("component").agg(F.count(F.lit(1)).alias("length"))
    members = families.join(lengths, "component").join(classes.select("node", F.xxhash64("first_id").alias("at"), "key1"), "node")
    members = staged(members, "members")
    # few documents have relatives: only their texts are shuffled
    texts = docs.select(F.xxhash64("doc_id").alias("at"), "text").join(broadcast_if_small(members.select("at").distinct(), F.lit(16)), "at", "left_semi")
    texts = texts.join(members, "at").select("component", "length", "node", "key1", "text")
    links = meeting_blocks(texts, "component", F.col("length"), "node").drop("length").mapInArrow(
        lambda b: _confirmed(b, words, percent), "a long, b long")
    labels = connected_components(links)

    named = classes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "component").select("key1", "key2", "component_id")
    rows = sketches.join(members, ["key1", "key2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
