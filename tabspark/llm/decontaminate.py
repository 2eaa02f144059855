"""Benchmark questions found in documents, also with other numbers, names or units.

Texts become templates: a number, a unit after a number, and a capitalised name each turn
into a placeholder of their type.  The first word of a sentence may be a name or not, so
every text is read both ways.  Windows of template words
are looked up by hash among those of the benchmark.  The values behind the
placeholders must then map one to one over the windows of a question that lie together,
which tells a re-parameterised question from a chance match.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.textbuf import Substrings, mixed, slices, text_bytes, word_spans

WINDOW_WORDS = 5
SHARE = 0.75
ITEMS_PER_BLOCK = 50_000
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mg", "g", "kg", "pounds", "ml", "l", "liters", "litres", "seconds",
         "minutes", "hours", "days", "weeks", "months", "years", "dollars", "cents", "euros", "percent", "%", "degrees", "mph", "km/h")
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)  # placeholders; hashes of words are never this small in practice
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ".,;:!?\"'()[]{}<>|*_`~-"]] = True
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?:\n"]] = True
_DIGITS = np.zeros(256, np.int64)
_DIGITS[ord("0"):ord("9") + 1] = 1


def _hashes_of(words: tuple[str, ...]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return np.unique(Substrings(data, fold_case=True).hashes(offsets[:-1], offsets[1:]))


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its template codes and its own hash, and each text's first word; words of signs only are left out.

    The first row of codes takes the capitalised first word of a sentence for an ordinary word, the second for a name.
    """
    starts, ends, first = word_spans(data, offsets)
    marks = np.append(0, np.cumsum(~_MARKS[data]))
    real = np.flatnonzero(marks[ends] > marks[starts])
    plain = np.flatnonzero(~_MARKS[data])
    starts, ends = plain[marks[starts[real]]], plain[marks[ends[real]] - 1] + 1
    first = np.searchsorted(real, first)
    values = Substrings(data, fold_case=True).hashes(starts, ends)
    codes = np.stack([values, values])
    digits = np.append(0, np.cumsum(_DIGITS[data]))
    numbers = digits[ends] > digits[starts]
    stops = np.append(0, np.cumsum(_ENDS[data]))
    capital = (data[starts] >= ord("A")) & (data[starts] <= ord("Z"))
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[first[:-1][first[:-1] < len(starts)]] = True
    codes[0, capital & ~opens] = _NAME
    codes[1, capital] = _NAME
    codes[:, numbers] = _NUMBER
    after = np.zeros(len(starts), bool)
    after[1:] = numbers[:-1]
    after[first[:-1][first[:-1] < len(starts)]] = False
    codes[:, after & np.isin(values, _hashes_of(UNITS))] = _UNIT
    return codes, values, first


def _window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    count = max(0, len(codes) - size + 1)
    out = np.full(count, size, np.uint64)
    spread = mixed(codes)
    for j, factor in enumerate(mixed(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)):
        out += spread[j:j + count] * factor
    return mixed(out)


class Benchmark:
    """Template windows of a block of items in one reading, sorted by hash.

    With ``openings`` the first words of sentences are names.  Windows of nothing but placeholders fit any list of names,
    so those with a word must then reach the share by themselves too.  Items with few of them are left out, and so are those
    of a single window: 'Who wrote Hamlet' would be found in every 'Anna wrote Boris'.
    """

    def __init__(self, ids: list, texts: pa.Array, size: int, openings: bool = False):
        self.ids, self.size, self.openings = ids, size, openings
        codes, self.values, first = templates(*text_bytes(texts))
        codes, self.first = codes[int(openings)], first
        self.slots = codes <= _UNIT
        self.lengths = lengths = np.diff(self.first)
        self.totals = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
        hashes, items, places, widths = [], [], [], []
        for width in sorted(set(np.minimum(lengths, size).tolist()) - {0}):
            found = _window_hashes(codes, width)
            mine = np.flatnonzero(np.minimum(lengths, size) == width)
            counts = lengths[mine] - width + 1
            at = np.repeat(self.first[:-1][mine] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            hashes.append(found[at]), items.append(np.repeat(mine, counts)), places.append(at), widths.append(np.full(len(at), width))
        hashes, items, places, widths = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (hashes, items, places, widths))
        words = np.append(0, np.cumsum(~self.slots))
        self.worded = words[np.minimum(np.arange(len(codes)) + size, len(codes))] > words[:-1]
        self.worded_totals = np.bincount(items[self.worded[places]], minlength=len(lengths))
        order = np.argsort(hashes, kind="stable")
        if openings:
            order = order[((self.totals > 1) & (2 * self.worded_totals >= self.totals))[items[order]]]
        self.hashes, self.items, self.places = hashes.astype(np.uint64)[order], items[order], places[order]
        self.widths = np.unique(widths[order]).tolist()

    def consistent(self, places: np.ndarray, at: np.ndarray, values: np.ndarray, width: int) -> tuple[list[int], int]:
        """The item's windows whose placeholder values map one to one, and how many values differ from the item's."""
        hits = []
        for place, start in zip(places.tolist(), at.tolist(), strict=True):
            slots = np.flatnonzero(self.slots[place:place + width])
            hits.append((place, list(zip(self.values[place + slots].tolist(), values[start + slots].tolist(), strict=True))))
        pairs: dict[int, Counter] = defaultdict(Counter)
        for _, found in hits:
            for own, other in found:
                pairs[own][other] += 1
        chosen, taken = {}, set()
        for own, others in sorted(pairs.items(), key=lambda kv: -max(kv[1].values())):
            other = next((o for o, _ in others.most_common() if o not in taken), None)
            chosen[own] = other
            taken.add(other)
        kept = {place for place, found in hits if all(chosen[own] == other for own, other in found)}
        return sorted(kept), sum(own != other for own, other in chosen.items())

    def stretches(self, item: int, places: np.ndarray, at: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
        """The matches of an item in one text by where a copy may start, those with most words in common first.

        Each window of the item is taken where it lies closest to its place in that copy, so other text has no vote on
        the values.  All matches together come last, for an item whose parts are spread over the text, but not if any
        first word may be a name.
        """
        width, reach = min(self.lengths[item], self.size), self.lengths[item] // 2
        starts = at - places
        order = np.argsort(starts, kind="stable")
        ordered = starts[order]
        begins, which = np.unique(starts, return_inverse=True)
        words = np.arange(width)
        same = (self.values[places[:, None] + words] == values[at[:, None] + words]).all(axis=1)
        low, high = np.searchsorted(ordered, begins - reach), np.searchsorted(ordered, begins + reach, side="right")
        for k in np.lexsort((begins, -np.bincount(which), -np.bincount(which, weights=same))).tolist():
            near = order[low[k]:high[k]]
            near = near[np.argsort(np.abs(starts[near] - begins[k]), kind="stable")]
            yield near[np.unique(places[near], return_index=True)[1]]
        if not self.openings:
            yield order

    def enough(self, item: int, places: np.ndarray, share: float) -> bool:
        worded = not self.openings or self.worded[places].sum() >= share * self.worded_totals[item]
        return bool(worded and len(places) >= share * self.totals[item])

    def found(self, item: int, places: np.ndarray, at: np.ndarray, values: np.ndarray, share: float) -> tuple[float, int] | None:
        """The share of the item's windows in the first stretch that has enough of them, and how many values differ."""
        if not self.enough(item, np.unique(places), share):
            return None
        for chosen in self.stretches(item, places, at, values):
            if len(chosen) >= share * self.totals[item]:
                kept, changed = self.consistent(places[chosen], at[chosen], values, min(self.lengths[item], self.size))
                if self.enough(item, np.array(kept, np.int64), share):
                    return len(kept) / self.totals[item], changed
        return None


def _matches(codes: np.ndarray, first: np.ndarray, bench: Benchmark) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Text, item, and the places in both of all windows they share."""
    parts = []
    for width in bench.widths:
        hashes = _window_hashes(codes, width)
        low = np.searchsorted(bench.hashes, hashes)
        at = np.flatnonzero(bench.hashes[np.minimum(low, len(bench.hashes) - 1)] == hashes)
        text = np.searchsorted(first, at, side="right") - 1
        inside = at + width <= first[text + 1]
        at, text = at[inside], text[inside]
        count = np.searchsorted(bench.hashes, hashes[at], side="right") - low[at]
        entry = np.repeat(low[at] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        parts.append((np.repeat(text, count), bench.items[entry], bench.places[entry], np.repeat(at, count)))
    if not parts:
        return
    text, item, place, at = (np.concatenate(part) for part in zip(*parts, strict=True))
    order = np.lexsort((at, item, text))
    text, item, place, at = text[order], item[order], place[order], at[order]
    edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1) | np.diff(item, prepend=-1, append=-1)).tolist()
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(text[a]), int(item[a]), place[a:b], at[a:b]


def _find(batches: Iterator[pa.RecordBatch], readings: list[Benchmark], share: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, values, first = templates(*text_bytes(batch.column("text")))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for bench in readings:
            for text, item, places, at in _matches(codes[int(bench.openings)], first, bench):
                if len(places) >= share * bench.totals[item] and (found := bench.found(item, places, at, values, share)):
                    best[text, item] = max(found, best.get((text, item), found), key=lambda f: (f[0], -f[1]))
        rows = [(text, readings[0].ids[item], *found) for (text, item), found in best.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), *[pa.array(c, k) for c, k in zip(columns[1:], (pa.int64(), pa.float64(), pa.int64()), strict=True)]],
            ["doc_id", "item_id", "share", "changed_values"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS, share: float = SHARE) -> DataFrame:
    """Return ``doc_id, item_id, share, changed_values`` for each benchmark item found in a document.

    An item counts as found when at least ``share`` of its windows of ``words`` template words occur in the
    document with consistent values; an item shorter than one window must occur as a whole.  A name that opens an
    item of a single window must be the same, as nothing else there tells it from an ordinary word.  ``changed_values``
    counts the numbers, names and units that differ.  Null and empty texts match nothing, and equal items are each
    reported.  The benchmark goes to the tasks in blocks of ``ITEMS_PER_BLOCK`` items, one pass over ``docs`` each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("length(text) > 0")
    schema, result = "doc_id long, item_id long, share double, changed_values long", None
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        texts = pa.concat_arrays(part.column("text").chunks) if part.num_rows else pa.array([], pa.string())
        readings = [Benchmark(part.column("item_id").to_pylist(), texts, words, openings) for openings in (False, True)]
        found = docs.mapInArrow(lambda b, readings=readings: _find(b, readings, share), schema)
        result = found if result is None else result.union(found)
    return result
