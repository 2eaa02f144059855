"""Spelling variants: words that differ by one letter, and the common form behind each.

Two words are one edit apart if what they share at the start and at the end together reaches the
longer length minus one.  One of the two shared parts is then at least half as long, so words meet only
where their first or their last half agrees.  There they stand as columns of padded code-point
matrices, one aligned at the first letter and one at the last, and blocks of words are compared
with each other letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.blocks import meeting_blocks, whole_groups
from tabspark.llm.staging import staged
from tabspark.llm.textbuf import Substrings, runs, slices, text_bytes

LEAST_LETTERS = 5
LEAST_TIMES = 3
DOMINANCE = 2
_CELLS = 1 << 20
_LETTERS = np.zeros(256, bool)
for _first, _last in ("AZ", "az"):
    _LETTERS[ord(_first):ord(_last) + 1] = True
_LATIN = 0xC3  # first byte of the letters U+00C0 to U+00FF


def latin_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of A-Z, a-z and U+00C0 to U+00FF, and the index of each text's first run."""
    latin = data == _LATIN
    inside = _LETTERS[data] | latin
    inside[1:] |= latin[:-1]
    return runs(inside, offsets)


def letters_before(data: np.ndarray) -> np.ndarray:
    """How many characters start before each byte, and in all."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, all other bytes as they are."""
    return data + np.where((data >= 0x41) & (data <= 0x5A), 32, 0).astype(np.uint8)


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The runs of ``data`` as a string column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def _words(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Words of at least ``least`` letters with their counts."""
    for batch in slices(batches, limit=1 << 21):
        data, offsets = text_bytes(batch.column("text"))
        if not len(data):
            continue
        starts, ends, _ = latin_words(data, offsets)
        letters = letters_before(data)
        long_enough = letters[ends] - letters[starts] >= least
        starts, ends = starts[long_enough], ends[long_enough]
        data = lower_case(data)
        _, place, times = np.unique(Substrings(data).hashes(starts, ends), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([_texts(data, starts[place], ends[place]), pa.array(times)], ["word", "n"])


def _matrices(words: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one word a column: from the first letter on, and from the last letter back."""
    data = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    offsets = np.cumsum(lengths) - lengths
    column = np.repeat(np.arange(len(words)), lengths)
    row = np.arange(len(data)) - offsets[column]
    forward, backward = np.zeros((2, int(lengths.max()), len(words)), np.uint8)
    forward[row, column] = data
    backward[lengths[column] - 1 - row, column] = data
    return forward, backward


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading rows of two matrices agree, column by column."""
    return np.logical_and.accumulate(a == b, axis=0).sum(axis=0, dtype=np.int32)


def _narrow(offsets: np.ndarray, longer: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of groups whose padded matrices hold about ``_CELLS`` letters, or one group."""
    first, widest = 0, 0
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        widest = max(widest, int(longer[a]))
        if i > first and widest * (b - int(offsets[first])) > _CELLS:
            yield first, i
            first, widest = i, int(longer[a])
    yield first, len(offsets) - 1


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word of a group that has any: how many others are one edit away, and the most frequent of them."""
    for table, offsets in whole_groups(batches, 8192):
        for first, last in _narrow(offsets, table.column("longer").to_numpy()):
            a, b = int(offsets[first]), int(offsets[last])
            yield _compared(table.slice(a, b - a).combine_chunks(), offsets[first:last + 1] - a)


def _compared(table: pa.Table, offsets: np.ndarray) -> pa.RecordBatch:
    words = table.column("word").combine_chunks()
    times, lengths, longer, own, blocks, low, high = (table.column(c).to_numpy() for c in ("n", "letters", "longer", "_own", "_blocks", "_block_a", "_block_b"))
    by_end = table.column("by_end").to_numpy(zero_copy_only=False)
    # a block meets every other one; its own words are compared where it meets the next
    inner = low + high - own == (own + 1) % blocks
    forward, backward = _matrices(words, lengths)
    order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy().astype(np.int64)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    stop = np.repeat(offsets[1:], np.diff(offsets))
    i = np.arange(len(words))
    for shift in range(1, int(np.diff(offsets).max())):
        i = i[i + shift < stop[i]]
        j = i + shift
        start = _shared(forward[:, i], forward[:, j])
        hit = start + _shared(backward[:, i], backward[:, j]) >= longer[i] - 1
        hit &= np.maximum(lengths[i], lengths[j]) == longer[i]  # two shorter words meet elsewhere
        hit &= ~by_end[i] | (start < longer[i] // 2)  # words that share the first half have met there
        hit &= (own[i] != own[j]) | inner[i]
        a, b = i[hit], j[hit]
        near[a] += 1
        near[b] += 1
        best[a] = np.minimum(best[a], place[b])
        best[b] = np.minimum(best[b], place[a])
    found = np.flatnonzero(near)
    form = order[best[found]]
    return pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(near[found]), words.take(pa.array(form)), pa.array(times[form])], ["word", "n_near", "form", "form_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms(word, root)`` to the last form; every pass doubles the steps taken."""
    while True:
        further = forms.select(F.col("word").alias("_word"), F.col("root").alias("_further"))
        forms = staged(forms.join(further, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``word, n`` for the words of ``docs(text)`` that have enough letters and occur often enough; a null text has none."""
    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(lambda b: _words(b, least_letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES, dominance: float = DOMINANCE) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for every word of ``docs(text)`` with enough letters and occurrences.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.  ``n`` counts a word and ``n_near`` the words
    one inserted, deleted or replaced letter away.  The most frequent of these (the first in code-point order, if several are) is the
    word's ``form`` if it is at least ``dominance`` (more than 1) times as frequent; ``root`` follows forms to the last and is the word itself
    if it has none.  Repeated rows count again; null and empty texts have no words; other columns are ignored.

    A task compares at most two blocks of one group of words, so its memory is bounded by the length of words only.
    """
    words = staged(count_words(docs, least_letters, least_times).withColumn("letters", F.length("word")), "words")
    met = F.array(*[F.struct((F.col("letters") + more).alias("longer"), F.lit(by_end).alias("by_end")) for more in (0, 1) for by_end in (False, True)])
    half = F.floor(F.col("longer") / 2).cast("int")
    shared = F.when(F.col("by_end"), F.substr("word", -half, half)).otherwise(F.substr("word", F.lit(1), half))
    entries = words.select("word", "n", "letters", F.explode(met).alias("met")).select("word", "n", "letters", "met.*").withColumn("half", F.xxhash64("longer", "by_end", shared))
    groups = entries.groupBy("half").agg(F.count(F.lit(1)).alias("size"), F.max(F.col("letters") == F.col("longer")).alias("whole")).where("size > 1 and whole").drop("whole")
    near = meeting_blocks(entries.join(groups, "half"), "half", F.col("size"), "word").mapInArrow(_neighbours, "word string, n_near long, form string, form_n long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))

    accepted = -F.col("best.less") >= dominance * F.col("n")
    judged = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, F.col("best.form")).alias("form"), F.when(accepted, -F.col("best.less")).alias("form_n")), "judged")
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
