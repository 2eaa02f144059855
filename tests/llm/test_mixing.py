"""Laws of the mix: targets by hand, whole passes first, and budgets met to the word."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabspark.llm.mixing import mix_sources

DOCS = "doc_id long, text string, source string, target string"


def targets_by_hand(sizes):
    """Share the total out by weight again and again, until no source is above twice its size."""
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    found, left, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            found[s] += share * weight[s]
            if found[s] > 2 * sizes[s]:
                left += found[s] - 2 * sizes[s]
                found[s] = 2.0 * sizes[s]
                open_.discard(s)
    return found


def made_up_rows():
    """Made-up texts of very uneven sources, one of them without a name and one without words."""
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40]), rng.choice(["a", "b", "b", "b", "b", "c", "é", None, "Z"])) for i in range(600)]
    return [*rows, (600, None, "a"), (601, "   x y\n", "b"), (602, "long " * 20_000, "b"), (603, "", "blank"), (600, None, "a"), (None, "n n", "c"), (7, "w w", "c"), (7, "w w", "c")]


def mixed(spark, rows, **options):
    return mix_sources(spark.createDataFrame([(*r, "x") for r in rows], DOCS).repartition(7), **options).collect()


def test_budgets_are_met(spark):
    rows = made_up_rows()
    found = mixed(spark, rows)
    assert sorted((r.doc_id or -1, r.source or "") for r in found) == sorted((r[0] or -1, r[2] or "") for r in rows)
    assert next(r.size for r in found if r.doc_id == 601) == 2
    by_source = defaultdict(list)
    for r in found:
        by_source[r.source].append(r)
    expected = targets_by_hand({s: sum(r.size for r in own) for s, own in by_source.items()})
    assert {r.source_size * 2 == r.target for r in found} == {True, False}
    for source, own in by_source.items():
        size = sum(r.size for r in own)
        assert all(r.source_size == size and r.target == pytest.approx(expected[source]) for r in own)
        assert abs(sum(r.taken for r in own) - expected[source]) <= 0.5
        passes = int(expected[source] // size) if size else 0
        assert all(passes * r.size <= r.taken <= (passes + 1) * r.size and r.taken <= 2 * r.size for r in own)
        assert sum(r.taken not in (passes * r.size, (passes + 1) * r.size) for r in own) <= 1
    assert sorted(map(str, found)) == sorted(map(str, mixed(spark, rows[::-1])))


def test_better_documents_are_likelier(spark):
    """Made-up texts of equal length, half of them marked as good."""
    rows = [(i, "w w w", s) for i in range(4000) for s in "ab"]
    quality = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, 4.0).when(F.col("id") % 3 == 0, -1.0).alias("weight"))
    found = [r for r in mixed(spark, rows, weights=(1.0, 1.0), share=0.5, quality=quality) if r.taken]
    good = sum(r.doc_id % 2 == 0 for r in found) / len(found)
    assert 0.68 < good < 0.76  # x + x**4 = 1 leaves a share of 0.724 of the good ones


def test_no_documents_and_no_words(spark):
    assert mixed(spark, []) == []
    assert [(r.size, r.target, r.taken) for r in mixed(spark, [(1, None, None)])] == [(0, 0.0, 0)]
