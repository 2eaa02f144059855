"""Repeated passages against a direct count of every string."""

import hashlib
import random
from collections import Counter

import numpy as np

from pyspark.sql import functions as F

from tabspark.llm.staging import join_few
from tabspark.llm.passages import remove_repeats
from tabspark.llm.suffixes import suffix_array


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        codes = rng.integers(0, rng.choice([1, 2, 4]), rng.integers(1, 40))
        assert suffix_array(codes).tolist() == sorted(range(len(codes)), key=lambda i: codes[i:].tolist())


def by_counting(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((doc_id, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removed_bytes_equal_direct_count(spark):
    """Made-up texts with shared passages of many lengths, edited copies, runs of one letter, and null, empty and short texts."""
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choices("abcdefghijé  \n", k=n))

    shared = [prose(n) for n in (60, 199, 200, 201, 230, 320, 700)]
    texts = [None, "", "x", "-" * 1500, "-" * 300 + prose(90), prose(3000)]
    for _ in range(60):
        body = "".join(rng.choice([prose(rng.randint(0, 300)), rng.choice(shared), rng.choice(shared)[rng.randint(0, 99):]]) for _ in range(5))
        texts.append(body)
        if rng.random() < 0.3:
            at = rng.randrange(len(body) or 1)
            texts += [body, body[:at] + "#" + body[at + 1:]]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, core int")
    for length in (200, 80):
        got = sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in remove_repeats(df, length).collect())
        assert got == by_counting(rows, length)


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).collect() == []
    text = "".join(map(str, range(100)))
    got = remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, "z"), (1, "other")], schema), 90).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(1, 0), (5, 0), (190, 190), (190, 190)]


def test_joins_agree_at_every_size(spark, tmp_path):
    rows = spark.range(200).selectExpr("nullif(id % 50, 7) as key", "id")
    path = str(tmp_path / "few")
    spark.range(0, 50, 6).selectExpr("id as key", "array(id) as found").write.parquet(path)
    few = spark.read.parquet(path)
    for how in ("inner", "left"):
        found = [sorted(map(str, join_few(rows, few, "key", F.lit(1000), how, limit).collect())) for limit in (1 << 20, 200, 1)]
        assert found[0] == found[1] == found[2] and len(found[0]) == (200 if how == "left" else 36)
