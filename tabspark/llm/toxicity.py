"""Toxic passages found by a recurrent network that reads words in both directions.

Each word enters as numbers learned from labelled texts: how much more often the word, and the
letter groups it is made of, occur in toxic texts.  Two gated recurrent layers read
a window of words, forwards and backwards; attention weighs their states, and a logistic
layer scores the window.  Windows overlap by half and cover the whole text; its score is that of
its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.textbuf import Substrings, slices, text_bytes, word_spans
from tabspark.llm.training import Adam, bounded_sample, held_out

WINDOW, STRIDE = 32, 16
HIDDEN, INPUTS = 8, 3
BUCKETS = 1 << 18
SAMPLE_TEXTS, STEPS, BATCH = 6000, 400, 128
THRESHOLD = 0.3
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, first word of each text, buckets of all groups of four letters, and each word's first group."""
    starts, ends, first = word_spans(data, offsets)
    letters = np.append(0, np.cumsum(_LETTERS[data]))
    bare = np.flatnonzero(letters[ends] > letters[starts])
    place = np.flatnonzero(_LETTERS[data])
    starts, ends = place[letters[starts[bare]]], place[letters[ends[bare]] - 1] + 1  # without the signs around a word
    hashes = Substrings(data, fold_case=True)
    groups = hashes.windows(4)
    counts = np.maximum(ends - starts - 3, 0)
    begin = np.append(0, np.cumsum(counts))
    at = np.repeat(starts - begin[:-1], counts) + np.arange(begin[-1])
    mask = np.uint64(BUCKETS - 1)
    return (hashes.hashes(starts, ends) & mask).astype(np.int32), np.searchsorted(bare, first), (groups[at] & mask).astype(np.int32), begin


def _units_of_all(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``_units`` of a whole sample, worked out a slice at a time, since hashing needs many times the bytes of its texts."""
    parts = [_units(*text_bytes(b.column("text"))) for b in slices(iter([pa.record_batch([texts], names=["text"])]))] or [_units(*text_bytes(texts))]
    words, first, groups, begin = zip(*parts, strict=True)
    first, begin = (np.append(0, np.cumsum(np.concatenate([np.diff(x) for x in ends]))) for ends in (first, begin))
    return np.concatenate(words), first, np.concatenate(groups), begin


def _odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log odds against the overall share; units seen in few texts stay near zero."""
    return np.clip(np.log((toxic + share) / (toxic + clean + 1) / share), -2, 5)


def _inputs(words: np.ndarray, groups: np.ndarray, begin: np.ndarray, word_odds: np.ndarray, group_odds: np.ndarray) -> np.ndarray:
    """Per word: its own odds, the highest odds of its letter groups, and one for being a word."""
    out = np.zeros((len(words), INPUTS), np.float32)
    out[:, 0], out[:, 2] = word_odds[words], 1
    filled = np.flatnonzero(begin[1:] > begin[:-1])
    if len(filled):
        out[filled, 1] = np.maximum.reduceat(group_odds[groups], begin[:-1][filled])
    return out


def _windows(inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over every text (zeros after its last word), and the text of each."""
    counts = np.maximum(1, -(-(np.diff(first) - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    start = first[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    padded = np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)])
    return padded[np.where(place < first[1:][text][:, None], place, len(inputs))], text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedReader:
    """Two gated recurrent layers with attention pooling and a logistic output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {"attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "shift": np.array([-1.0])}
        for side in "fb":
            self.weights |= {f"in_{side}": rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN)), f"state_{side}": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each word, and what the way back needs."""
        w, u = self.weights[f"in_{side}"], self.weights[f"state_{side}"]
        h, states, kept = np.zeros((len(x), HIDDEN), np.float32), np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        drive = x @ w
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            gates = _sigmoid(drive[:, t, :2 * HIDDEN] + h @ u[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(drive[:, t, 2 * HIDDEN:] + (reset * h) @ u[:, 2 * HIDDEN:])
            kept.append((t, h, update, reset, new))
            h = h + update * (new - h)
            states[:, t] = h
        return states, kept

    def _pool(self, x: np.ndarray) -> tuple:
        (ahead, kept_f), (back, kept_b) = self._read(x, "f"), self._read(x, "b")
        states = np.concatenate([ahead, back], axis=2)
        focus = states @ self.weights["attend"]
        focus = np.exp(focus - focus.max(axis=1, keepdims=True))
        focus /= focus.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", focus, states)
        return _sigmoid(pooled @ self.weights["out"] + self.weights["shift"]), pooled, focus, states, {"f": kept_f, "b": kept_b}

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self._pool(x)[0]

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        score, pooled, focus, states, kept = self._pool(x)
        error = (score - labels) / len(x)
        found = {"out": pooled.T @ error, "shift": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.weights["out"]
        pull = np.einsum("bh,bth->bt", d_pooled, states)
        d_focus = focus * (pull - (focus * pull).sum(axis=1, keepdims=True))
        found["attend"] = np.einsum("bt,bth->h", d_focus, states)
        d_states = focus[:, :, None] * d_pooled[:, None] + d_focus[:, :, None] * self.weights["attend"]
        for side, part in (("f", d_states[:, :, :HIDDEN]), ("b", d_states[:, :, HIDDEN:])):
            u = self.weights[f"state_{side}"]
            d_in, d_u = np.zeros_like(self.weights[f"in_{side}"]), np.zeros_like(u)
            carry = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, update, reset, new in reversed(kept[side]):
                carry = carry + part[:, t]
                d_new = carry * update * (1 - new * new)
                d_gated = d_new @ u[:, 2 * HIDDEN:].T
                d_gates = np.concatenate([carry * (new - h) * update * (1 - update), d_gated * h * reset * (1 - reset)], axis=1)
                d_u[:, :2 * HIDDEN] += h.T @ d_gates
                d_u[:, 2 * HIDDEN:] += (reset * h).T @ d_new
                d_in += x[:, t].T @ np.concatenate([d_gates, d_new], axis=1)
                carry = carry * (1 - update) + d_gated * reset + d_gates @ u[:, :2 * HIDDEN].T
            found |= {f"in_{side}": d_in, f"state_{side}": d_u}
        return found


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 1) -> tuple[GatedReader, np.ndarray, np.ndarray]:
    """The fitted reader with the odds of words and letter groups.

    While training, a text's own label is taken out of the odds of its words, so the reader sees them as it
    will see those of new texts.  It learns from the window of each text that looks worst, and one at random.
    """
    rng = np.random.default_rng(seed)
    words, first, groups, begin = _units_of_all(texts)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    text_of_group = np.repeat(text_of_word, np.diff(begin))
    share = float((toxic.sum() + 0.5) / (len(toxic) + 1))
    odds, own = [], []
    for units, owner in ((words, text_of_word), (groups, text_of_group)):
        seen = np.unique(owner * BUCKETS + units)
        label = toxic[seen // BUCKETS]
        counts = [np.bincount((seen % BUCKETS)[label == k], minlength=BUCKETS).astype(np.float32) for k in (1, 0)]
        odds.append(_odds(*counts, share).astype(np.float32))
        mine = toxic.astype(np.float32)[owner]
        own.append(_odds(counts[0][units] - mine, counts[1][units] - (1 - mine), share).astype(np.float32))
    x, text = _windows(_inputs(np.arange(len(words)), np.arange(len(groups)), begin, own[0], own[1]), first)
    heat = x[:, :, :2].max(axis=1).sum(axis=1) + x[:, :, 0].clip(0).sum(axis=1)
    by_heat = np.lexsort((-heat, text))
    worst = by_heat[np.searchsorted(text[by_heat], np.arange(len(texts)))]
    clean = np.flatnonzero(toxic[text] == 0)
    chosen = np.concatenate([worst, rng.choice(clean, min(len(clean), len(worst)), replace=False)]) if len(clean) else worst
    reader = GatedReader(seed)
    steps = Adam(reader.weights, 0.02)
    for _ in range(STEPS if len(chosen) else 0):
        part = rng.choice(chosen, min(BATCH, len(chosen)), replace=False)
        steps.step(reader.gradients(x[part], toxic[text[part]].astype(np.float32)))
    return reader, *odds


def _score(batches: Iterator[pa.RecordBatch], model: tuple) -> Iterator[pa.RecordBatch]:
    reader, word_odds, group_odds = model
    for batch in slices(batches, limit=1 << 20):
        words, first, groups, begin = _units(*text_bytes(batch.column("text")))
        x, text = _windows(_inputs(words, groups, begin, word_odds, group_odds), first)
        found = np.concatenate([reader.scores(x[at:at + 1024]) for at in range(0, len(x), 1024)])
        worst = np.maximum.reduceat(found, np.searchsorted(text, np.arange(batch.num_rows)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(worst.astype(np.float64))], [*batch.schema.names, "score"])


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs(text, ...)``, learning from ``labelled(doc_id, text, toxic)``.

    The model learns from about ``sample`` labelled texts; null labels are left out.  A null or empty text is scored as one
    window without words.  A column of ``docs`` named ``score`` is replaced.
    """
    docs = docs.drop("score")
    chosen = bounded_sample(labelled.where("toxic is not null"), "doc_id", sample).select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    texts = pa.concat_arrays(chosen.column("text").chunks) if chosen.num_rows else pa.array([], pa.string())
    model = train(texts, chosen.column("toxic").to_numpy().astype(np.int64))
    return docs.mapInArrow(lambda b: _score(b, model), docs.select("*", F.lit(0.0).alias("score")).schema)


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score_toxicity`` on all ``docs``, learning from the labels of those that are not held out."""
    known = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id"))).join(docs.select("doc_id", "text"), "doc_id")
    scored = score_toxicity(docs.select("doc_id", "text"), known)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
