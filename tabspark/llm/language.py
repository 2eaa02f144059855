"""Language of whole texts from a convolutional network over their bytes.

Texts are cut into windows of a fixed number of bytes.  Filters of several widths
slide over the embedded bytes, each keeps its strongest response, and a softmax
layer turns those into a language.  A text takes the mean of all its windows,
weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.textbuf import slices, text_bytes
from tabspark.llm.training import Adam, bounded_sample, held_out

WINDOW = 256
WIDTHS = (2, 3, 5)
FILTERS, EMBEDDING = 16, 8
SAMPLE_TEXTS, WINDOWS_PER_TEXT, EPOCHS, BATCH = 3000, 3, 6, 64
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts as rows of bytes (the last one is filled with zeros), their text and their own length."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    length = np.minimum(offsets[1:][text] - start, WINDOW)
    places = start[:, None] + np.arange(WINDOW)
    rows = np.where(np.arange(WINDOW) < length[:, None], data[np.minimum(places, max(len(data) - 1, 0))], 0) if len(text) else np.empty((0, WINDOW), np.uint8)
    return rows, text, length


def _responses(weights: dict[str, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    embedded = weights["bytes"][rows]
    pooled, best = [], {}
    for width in WIDTHS:
        spans = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1).reshape(len(rows), WINDOW - width + 1, -1)
        response = spans @ weights[f"filter{width}"]
        best[width] = response.argmax(axis=1)
        pooled.append(np.take_along_axis(response, best[width][:, None], axis=1)[:, 0] + weights[f"bias{width}"])
    return np.concatenate(pooled, axis=1), best


def probabilities(weights: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    found = np.maximum(_responses(weights, rows)[0], 0) @ weights["out"] + weights["shift"]
    found = np.exp(found - found.max(axis=1, keepdims=True))
    return found / found.sum(axis=1, keepdims=True)


def _gradients(weights: dict[str, np.ndarray], rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    pooled, best = _responses(weights, rows)
    active = np.maximum(pooled, 0)
    error = active @ weights["out"] + weights["shift"]
    error = np.exp(error - error.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(rows)), labels] -= 1
    error /= len(rows)
    found = {"out": active.T @ error, "shift": error.sum(axis=0), "bytes": np.zeros_like(weights["bytes"])}
    back = (error @ weights["out"].T) * (pooled > 0)
    for i, width in enumerate(WIDTHS):
        part = back[:, i * FILTERS:(i + 1) * FILTERS]
        # only the strongest place of each filter has a gradient
        places = best[width][:, :, None] + np.arange(width)
        letters = rows[np.arange(len(rows))[:, None, None], places]
        inputs = weights["bytes"][letters]
        found[f"filter{width}"] = np.einsum("bf,bfwe->wef", part, inputs).reshape(-1, FILTERS)
        found[f"bias{width}"] = part.sum(axis=0)
        kernel = weights[f"filter{width}"].reshape(width, EMBEDDING, FILTERS)
        np.add.at(found["bytes"], letters, np.einsum("bf,wef->bfwe", part, kernel))
    return found


def train(texts: pa.Array, labels: np.ndarray, classes: int, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the network to labelled texts; each contributes a few of its windows, spread evenly."""
    rng = np.random.default_rng(seed)
    rows, text, length = windows(*text_bytes(texts))
    turn = np.arange(len(text)) - np.searchsorted(text, text)
    count = np.bincount(text, minlength=len(texts))[text]
    chosen = (turn * WINDOWS_PER_TEXT // np.maximum(count, WINDOWS_PER_TEXT) != (turn - 1) * WINDOWS_PER_TEXT // np.maximum(count, WINDOWS_PER_TEXT)) | (turn == 0)
    rows, goal = rows[chosen & (length > 0)], labels[text[chosen & (length > 0)]]
    weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)), "out": rng.normal(0, 0.1, (FILTERS * len(WIDTHS), classes)), "shift": np.zeros(classes)}
    for width in WIDTHS:
        weights |= {f"filter{width}": rng.normal(0, (width * EMBEDDING) ** -0.5, (width * EMBEDDING, FILTERS)), f"bias{width}": np.zeros(FILTERS)}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    steps = Adam(weights, 0.01)
    for _ in range(max(EPOCHS, -(-300 * BATCH // max(len(rows), 1)))):  # small samples are seen more often
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            part = order[at:at + BATCH]
            steps.step(_gradients(weights, rows[part], goal[part]))
    return weights


def _predict(batches: Iterator[pa.RecordBatch], weights: dict[str, np.ndarray], languages: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=1 << 20):
        rows, text, length = windows(*text_bytes(batch.column("text")))
        total = np.zeros((batch.num_rows, max(len(languages), 1)))
        for at in range(0, len(rows) if languages else 0, 256):
            np.add.at(total, text[at:at + 256], probabilities(weights, rows[at:at + 256]) * length[at:at + 256, None])
        mean = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
        known = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(languages)
        names = np.where(known, np.array(languages or [UNKNOWN], object)[mean.argmax(axis=1)], UNKNOWN)
        yield pa.RecordBatch.from_arrays(
            [*batch.select([c for c in batch.schema.names if c != "lettered"]).columns, pa.array(names, pa.string()), pa.array(np.where(known, mean.max(axis=1), 0.0))],
            [*[c for c in batch.schema.names if c != "lettered"], "lang_pred", "score"])


def identify_languages(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Add ``lang_pred, score`` to ``docs(doc_id, text, ...)``, learning from ``labelled(doc_id, text, lang)``.

    The model learns from about ``sample`` labelled texts.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text if nothing is labelled.  Columns of ``docs`` named like the results are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lettered")
    chosen = bounded_sample(labelled.where("lang is not null and text is not null"), "doc_id", sample).select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    languages = sorted(set(chosen.column("lang").to_pylist()))
    weights = {}
    if languages:
        goal = np.searchsorted(languages, chosen.column("lang").to_pylist())
        weights = train(chosen.column("text").combine_chunks(), goal, len(languages))
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("lettered", lettered).mapInArrow(lambda b: _predict(b, weights, languages), schema)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """``identify_languages`` on ``docs(doc_id, text, lang)``, learning from those that are not held out."""
    return identify_languages(docs, docs.where(~held_out(F.col("doc_id")))).withColumn("held_out", held_out(F.col("doc_id")))
