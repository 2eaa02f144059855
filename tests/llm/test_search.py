"""The best documents of each query against a plain scoring of all documents."""

import math
import random
import re
from collections import Counter

from tabspark.llm import search
from tabspark.llm.search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank int"


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def by_brute_force(docs, items, kept=10):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    total = sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(t for _, bag in bags for t in bag)
    texts = {}
    for i, t in set(items):
        texts.setdefault(i, []).extend(terms(t))
    out = set()
    for item, wanted in texts.items():
        scored = []
        for doc, bag in bags:
            m = 25 + 75 * sum(bag.values()) * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in wanted if t in bag)
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:kept], 1)}
    return out


def made_up_rows():
    """Made-up texts with equal scores, copies, blanks, other scripts and one very long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "日本", "x_y", "A1-b2", "THE", "the"]
    texts = [None, "", " .,; ", "the", "The THE the", *[" ".join(rng.choices(words, k=rng.choice([1, 5, 60]))) for _ in range(120)], "w1 w2 " * 30_000]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(5000 + i, "w3 the copy") for i in range(30)] + [(None, "w4 w5"), (9000, "w9"), (9000, "w9")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 20])))) for i in range(25)]
    return docs, [*items, (100, None), (101, ""), (102, "unseen"), (103, "w3"), (103, "w3"), (103, "copy w4"), (None, "w5 the")]


def compare(spark):
    docs, items = made_up_rows()
    found = best_documents(spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS).repartition(5), spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_brute_force(docs, items)


def test_equals_plain_scoring(spark):
    compare(spark)


def test_items_beyond_one_index_are_searched_too(spark, monkeypatch):
    monkeypatch.setattr(search, "INDEX_ENTRIES", 40)
    compare(spark)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "")], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert best_documents(docs.where("false"), items).collect() == []
    assert best_documents(docs, items.where("false")).collect() == []
