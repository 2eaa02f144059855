"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from tabspark.llm import blocks
from tabspark.llm.spelling import meeting_blocks, spelling_variants

WORD = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def by_brute_force(texts):
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in WORD.findall(t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {}
    for w, n in counts.items():
        alike = [v for v in counts if one_edit(w, v)]
        near[w] = len(alike)
        best = min(alike, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        while forms[w]:
            w = forms[w]
        return w

    return {(w, forms[w], root(w), n, near[w], counts.get(forms[w])) for w, n in counts.items()}


def made_up_texts():
    """Made-up words that differ by a letter here and there, in every frequency."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcéÿ", k=rng.choice([4, 5, 5, 6, 7, 12]))) for _ in range(150)]
    words += ["strasse", "strassen", "Strasse", "STRASSE", "straße", "Älter", "älter", "q" * 300, "q" * 299, "aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 40 for i in range(len(words))], k=60)) for _ in range(120)]
    chain = ["kettel"] * 3 + ["ketteln"] * 8 + ["kettelns"] * 20
    return [None, "", "12 + 日本語abcde日", " ".join(chain), *texts, *texts[:3]]


def compare(spark):
    texts = made_up_texts()
    found = spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(5))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_brute_force(texts)
    assert any(r[2] not in (r[0], r[1]) for r in rows)


def test_equals_comparison_of_all_pairs(spark):
    compare(spark)


def test_groups_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("tabspark.llm.spelling.meeting_blocks", lambda *args: meeting_blocks(*args, block=3))
    assert blocks.BLOCK > 3
    compare(spark)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
