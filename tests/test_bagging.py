"""Out-of-bag scores against trees fitted on the drawn rows themselves."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabspark.operators.bagging import out_of_bag, out_of_bag_accuracy, times_drawn
from tabspark.operators.encode import IndicatorEncoder
from tabspark.operators.trees import ForestSpec
from tabspark.session import run_folder

SCHEMA = "id long, deck string, port string, label double"


def test_draws_follow_a_bootstrap(spark):
    drawn = spark.range(20_000).select(times_drawn(F.col("id"), F.lit(3), 5).alias("n"), times_drawn(F.col("id"), F.lit(4), 5).alias("other"))
    got = drawn.agg(F.avg("n"), F.variance("n"), F.avg((F.col("n") == 0).cast("int")), F.corr("n", "other")).first()
    assert got[0] == pytest.approx(1, abs=0.03) and got[1] == pytest.approx(1, abs=0.05)
    assert got[2] == pytest.approx(0.368, abs=0.01) and abs(got[3]) < 0.03


def test_scores_equal_trees_on_the_drawn_rows(spark):
    rows = [(i, ["A", "B", "C", None][i * 7 % 4], ["S", "Q", None][i * i % 3], float((i * 7 % 4 == 1) ^ (i % 5 == 0))) for i in range(90)]
    people = spark.createDataFrame(rows, SCHEMA)
    encoder = IndicatorEncoder(["deck", "port"], baselines={"port": "Q"}).fit(people)
    spec = ForestSpec(4, 3, 11)
    got = {r.id: r for r in out_of_bag(people, encoder, "id", "label", spec, run_folder(spark, "bags")).collect()}

    chances = {i: [] for i, *_ in rows}
    encoded = encoder.transform(people).withColumn("drawn", F.array(*[times_drawn(F.col("id"), F.lit(t), 11) for t in range(4)])).persist()
    for t in range(4):
        times = F.col("drawn")[t]
        sample = encoded.where(times > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
        tree = RandomForestClassifier(labelCol="label", numTrees=1, bootstrap=False, maxDepth=3, featureSubsetStrategy="sqrt", seed=11 + t).fit(sample)
        for r in tree.transform(encoded.where(times == 0)).select("id", vector_to_array("probability")[1].alias("p")).collect():
            chances[r.id].append(r.p)
    assert {i: r.trees_out for i, r in got.items()} == {i: len(c) for i, c in chances.items()}
    assert any(not c for c in chances.values())
    for i, c in chances.items():
        assert got[i].chance == (pytest.approx(sum(c) / len(c)) if c else None)


def test_few_rows_one_class_and_none(spark):
    for rows in ([], [(1, "A", None, 0.0)], [(1, None, None, 0.0), (2, "A", "S", 0.0), (3, "A", "S", 0.0)]):
        people = spark.createDataFrame(rows, SCHEMA)
        encoder = IndicatorEncoder(["deck", "port"]).fit(people)
        scored = out_of_bag(people, encoder, "id", "label", ForestSpec(3, 2, 1), run_folder(spark, "bags"))
        got = out_of_bag_accuracy(scored, "label", 3).first()
        assert got.n == len(rows) >= got.n_scored
        assert got.oob_accuracy == (1.0 if got.n_scored else None)
