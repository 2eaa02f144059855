"""Near-duplicate classes against an all-pairs comparison of the same rows."""

import random
import re
from itertools import combinations

from tabspark.llm.sketches import near_duplicates


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def by_brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up_rows():
    """Made-up texts: families of edited copies, a phrase that most rows quote, blank, short and null texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    quoted = rng.choices(words, k=40)
    texts = [None, "", " \n\t ", "One", "one", "one two", "One Two", "one  two\n", "É one two", "é one two", "x" * 200_000]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([6, 8, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.05]) else w for w in base]
            texts.append(" ".join(copy + (quoted if rng.random() < 0.7 else [])))
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


def test_classes_equal_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert got == by_brute_force(rows)


def test_empty_repeated_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (9, None), (None, None)]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert got == sorted([(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (9, 0, 9, True), (None, 0, None, False)], key=repr)


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    from tabspark.llm import blocks
    monkeypatch.setattr(blocks.meeting_blocks, "__defaults__", (3,))
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert got == by_brute_force(rows)
