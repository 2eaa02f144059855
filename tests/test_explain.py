"""Explanations and error reports against direct counts over small invented passengers."""

import itertools
from math import factorial

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabspark.operators import trees
from tabspark.operators.encode import IndicatorEncoder
from tabspark.operators.errors import error_report, shuffled_once
from tabspark.operators.shapley import forest_contributions
from tabspark.operators.trees import ForestSpec
from tabspark.session import run_folder

FEATURES = ["deck", "port", "alone"]


@pytest.fixture(scope="module")
def people(spark):
    decks, ports = ["A", "B", "C", None], ["S", "Q", None]
    rows = [(i, decks[i * 7 % 4], ports[i * i % 3], i % 5 == 0, float((i * 7 % 4 == 1) ^ (i % 5 == 0) ^ (i % 11 == 3))) for i in range(120)]
    return spark.createDataFrame(rows, "id long, deck string, port string, alone boolean, label double").persist()


def test_contributions_equal_averages_over_all_orders(spark, people):
    encoder = IndicatorEncoder(FEATURES, baselines={"port": "Q"}).fit(people)
    forest = trees.fit_forest(encoder.transform(people), ForestSpec(9, 4, 3))
    asked = spark.createDataFrame([(1, "B", "S", True), (2, None, None, None), (3, "unseen", "Q", False), (4, "B", "S", True)], "id long, deck string, port string, alone boolean")
    got = {r.id: r for r in forest_contributions(spark, forest, encoder, asked, people, run_folder(spark, "explain")).collect()}

    subsets = [s for k in range(4) for s in itertools.combinations(FEATURES, k)]
    own = asked.select(F.col("id").alias("asked"), *[F.col(f).alias(f"own_{f}") for f in FEATURES])
    mixed = own.crossJoin(people).withColumn("subset", F.explode(F.array(*[F.lit(",".join(s)) for s in subsets])))
    mixed = mixed.withColumns({f: F.when(F.array_contains(F.split("subset", ","), f), F.col(f"own_{f}")).otherwise(F.col(f)) for f in FEATURES})
    scored = forest.transform(encoder.transform(mixed)).groupBy("asked", "subset").agg(F.avg(vector_to_array("probability")[1]).alias("v"))
    value = {(r.asked, r.subset): r.v for r in scored.collect()}
    for i, row in got.items():
        assert row.base == pytest.approx(value[i, ""], abs=1e-12)
        assert row.chance == pytest.approx(value[i, ",".join(FEATURES)], abs=1e-12)
        for f, contribution in zip(FEATURES, row.contributions):
            expected = sum(
                factorial(len(s)) * factorial(2 - len(s)) / 6 * (value[i, ",".join(x for x in FEATURES if x in s or x == f)] - value[i, ",".join(s)])
                for s in subsets if f not in s)
            assert contribution == pytest.approx(expected, abs=1e-12)
    assert got[1].contributions == got[4].contributions


def test_report_equals_counting_all_pairs(spark):
    rows = [("f", 1, 1, 0.9), ("f", 0, 1, 0.9), ("f", 1, 0, 0.2), ("f", 0, 0, 0.1), (None, 0, 0, 0.3), (None, 0, 1, 0.7), ("m", 1, 1, 0.7)]
    scored = spark.createDataFrame(rows, "sex string, survived int, prediction int, chance double")
    levels = spark.createDataFrame([("f",), ("m",), (None,), ("x",)], "sex string")
    got = {(r.group_column, r.group_value): r for r in error_report(scored, levels, ["sex"], "survived", "prediction", "chance").collect()}
    assert set(got) == {("all", None), ("sex", "f"), ("sex", "m"), ("sex", None), ("sex", "x")}
    for (column, value), r in got.items():
        own = [x for x in rows if column == "all" or x[0] == value]
        pairs = [(a[3] > b[3]) + (a[3] == b[3]) / 2 for a in own if a[1] == 1 for b in own if b[1] == 0]
        assert r.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        assert r.n == r.tp + r.fp + r.fn + r.tn == len(own)
        assert r.accuracy == (pytest.approx(sum(x[1] == x[2] for x in own) / len(own)) if own else None)
    assert got["sex", None].recall is None and got["sex", "f"].precision == 0.5


def test_shuffling_moves_one_column_and_keeps_its_values(spark, people):
    keys = {f: F.xxhash64(F.lit(f), "id") for f in FEATURES}
    got = shuffled_once(people, "id", FEATURES, keys).collect()
    before = {r.id: r for r in people.collect()}
    assert len(got) == 3 * len(before)
    for f in FEATURES:
        rows = [r for r in got if r.shuffled == f]
        assert sorted(map(str, (r[f] for r in rows))) == sorted(str(r[f]) for r in before.values())
        assert any(r[f] != before[r.id][f] for r in rows)
        assert all(r[c] == before[r.id][c] for r in rows for c in before[0].asDict() if c != f)
