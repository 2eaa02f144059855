"""The best documents for each of many queries, found by a search turned round.

Queries are few beside documents, so the inverted index is built over the queries'
terms and sent to every task.  Each document's term counts stream through it once; a task
keeps the best few documents of every query, and these short lists are merged at the end.

Scores follow BM25 with whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.llm.staging import staged
from tabspark.llm.textbuf import Substrings, runs, slices, text_bytes

KEPT = 10
INDEX_ENTRIES = 1 << 22  # (query, term) entries sent to the tasks at once, 16 bytes each
_CELLS = 1 << 20  # scores held at a time
_NO_ID = np.iinfo(np.int64).max
_TERM_BYTES = np.zeros(256, bool)
_TERM_BYTES[0x80:] = True
for _first, _last in ("09", "AZ", "az"):
    _TERM_BYTES[ord(_first):ord(_last) + 1] = True


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of each text in order, and the index of each text's first term."""
    data, offsets = text_bytes(column)
    starts, ends, first = runs(_TERM_BYTES[data], offsets)
    return Substrings(data, fold_case=True).hashes(starts, ends), first


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        terms, first = _terms(batch.column("text"))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(terms.view(np.int64))], ["item_id", "term"])


class QueryIndex:
    """For each term, by its place in ``terms``, the queries that hold it and how often."""

    def __init__(self, entries: pa.Table):
        items = entries.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        hashes = entries.column("term").to_numpy().view(np.uint64)
        self.item_ids = items.dictionary
        self.terms, term = np.unique(hashes, return_inverse=True)
        order = np.argsort(term, kind="stable")
        self.items = items.indices.to_numpy()[order]
        self.times = entries.column("times").to_numpy()[order]
        self.first = np.searchsorted(term[order], np.arange(len(self.terms) + 1))


def _term_counts(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds each ``known`` one."""
    for batch in slices(batches):
        terms, first = _terms(batch.column("text"))
        place = np.searchsorted(known, terms)
        place[place == len(known)] = 0
        hits = np.flatnonzero(known[place] == terms)
        owner = np.searchsorted(first, hits, side="right") - 1
        keys, times = np.unique(owner * len(known) + place[hits], return_counts=True)
        owner, place = np.divmod(keys, len(known))
        ends = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(first).astype(np.int64)), pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32))),
             pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int64)))], ["doc_id", "n_terms", "terms", "times"])


class _BestDocuments:
    """The ``kept`` best documents of every query so far: highest score first, then smallest id."""

    def __init__(self, n_items: int, kept: int):
        self.scores = np.zeros((n_items, kept), np.int64)
        self.docs = np.full((n_items, kept), _NO_ID)

    def update(self, low: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Offer ``scores`` of queries from ``low`` on, one row each, for ``docs``."""
        least, last = self.scores[low:low + len(scores), -1:], self.docs[low:low + len(scores), -1:]
        item, doc = np.nonzero((scores > least) | ((scores == least) & (scores > 0) & (docs < last)))
        if not len(item):
            return
        touched = np.unique(item)
        kept = self.scores.shape[1]
        items = np.concatenate([item, np.repeat(touched, kept)])
        offered = np.concatenate([scores[item, doc], self.scores[low + touched].ravel()])
        ids = np.concatenate([docs[doc], self.docs[low + touched].ravel()])
        order = np.lexsort((ids, -offered, items))
        begins = np.searchsorted(items[order], touched)
        best = order[(begins[:, None] + np.arange(kept)).ravel()]
        self.scores[low + touched] = offered[best].reshape(-1, kept)
        self.docs[low + touched] = ids[best].reshape(-1, kept)


def _search(batches: Iterator[pa.RecordBatch], index: QueryIndex, weights: np.ndarray, n_docs: int, n_terms: int, kept: int) -> Iterator[pa.RecordBatch]:
    """Stream term counts through the index; yields the best documents of every query among these."""
    n_items = len(index.item_ids)
    best = _BestDocuments(n_items, kept)
    width = min(n_items, 4096)
    step = max(1, _CELLS // width)
    for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
        docs = pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy()
        length = batch.column("n_terms").to_numpy()
        ends = np.diff(batch.column("terms").offsets.to_numpy())
        doc = np.repeat(np.arange(batch.num_rows), ends)
        term, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
        norm = 25 + 75 * length * n_docs // max(n_terms, 1)
        value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
        order = np.argsort(term, kind="stable")
        term, doc, value = term[order], doc[order], value[order]
        bounds = np.append(np.flatnonzero(np.diff(term, prepend=-1)), len(term))
        for low in range(0, n_items, width):
            scores = np.zeros((min(width, n_items - low), batch.num_rows), np.int64)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = slice(index.first[term[a]], index.first[term[a] + 1])
                items, repeats = index.items[own] - low, index.times[own]
                if n_items > width:
                    here = (items >= 0) & (items < width)
                    items, repeats = items[here], repeats[here]
                scores[items[:, None], doc[a:b]] += repeats[:, None] * value[a:b]
            best.update(low, scores, docs)
    item, place = np.nonzero(best.scores)
    found = best.docs[item, place]
    yield pa.RecordBatch.from_arrays(
        [index.item_ids.take(pa.array(item)), pa.array(found, mask=found == _NO_ID), pa.array(best.scores[item, place])], ["item_id", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, kept: int = KEPT) -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the ``kept`` documents of ``docs(doc_id, text)`` that suit each of ``items(item_id, text)`` best.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII, with A-Z lower-cased.  Only
    documents that share a term with an item are ranked; equal scores go by ascending ``doc_id``, those
    without an id last.  Null and empty texts have no terms.  Rows that repeat an ``item_id`` form one item with the terms of
    its distinct texts; rows that repeat a ``doc_id`` are documents of their own.  Other columns are ignored.

    Items are searched in blocks of bounded size, each of which has to see every document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    entries = staged(items.mapInArrow(_item_terms, "item_id long, term long").groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times")), "item-terms")
    blocks = -(-entries.count() // INDEX_ENTRIES)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        index = QueryIndex(entries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if not len(index.terms):
            continue
        counts = staged(docs.mapInArrow(lambda b, known=index.terms: _term_counts(b, known), "doc_id long, n_terms long, terms array<int>, times array<long>"), "term-counts")
        n_docs, n_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = np.zeros(len(index.terms), np.int64)
        for term, count in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()])
        found = found.union(counts.where("size(terms) > 0").mapInArrow(
            lambda b, index=index, weights=weights, n=n_docs, total=n_terms: _search(b, index, weights, n, total, kept), "item_id long, doc_id long, score long"))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= kept).select("item_id", "rank", "doc_id", "score")
