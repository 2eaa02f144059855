"""Travel companions against counting them one by one, shifts of the mix, and CSV files with difficult texts."""

import csv
import random

import pytest

from tabspark.operators import groups
from tabspark.plans.companions import companions
from tabspark.plans.drift import level_drift
from tabspark.sources.csv_out import read_csv

PEOPLE = "passenger_id long, survived int, ticket string, sibsp int, parch int"


def test_companions_equal_a_direct_count(spark, tmp_path):
    """Made-up passengers, a third of them on one block ticket."""
    rng = random.Random(1)
    people = [(i, rng.choice([0, 1, 1, None]), rng.choice(["CHTR", "CHTR", "CHTR", " CHTR", None, f"T{rng.randint(0, 40)}", f"t{i}"]), rng.choice([None, 0, 2]), 1) for i in range(400)]
    train, score = people[:250], [(i, None, *rest) for i, _, *rest in people[250:]]
    found = companions(spark.createDataFrame(train, PEOPLE), spark.createDataFrame(score, PEOPLE).drop("survived"), str(tmp_path / "parties")).collect()
    expected = set()
    for source, part in (("train", train), ("score", score)):
        for i, survived, ticket, sibsp, parch in part:
            party = [p for p in train + score if p[2] == ticket and p[0] != i] if ticket is not None else []
            labels = [p[1] for p in party if p[1] is not None]
            expected.add((source, i, None if sibsp is None else sibsp + parch + 1, len(party) + 1, len(labels), sum(labels), sum(labels) / len(labels) if labels else None))
    assert len(found) == 400 and {tuple(r) for r in found} == expected


def test_rows_of_the_largest_group_are_not_shuffled(spark, tmp_path):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', cast(id as string)) as k", "id")
    rows.where("k is not null").groupBy("k").count().write.parquet(str(tmp_path / "totals"))
    joined = groups.join_group_totals(rows, spark.read.parquet(str(tmp_path / "totals")), "k", "count", largest=100)
    assert joined.count() == 3000 and joined.where("k = 'hot' and count = 1000").count() == 1000
    hot = joined.where("k = 'hot'")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in hot


def test_shift_of_the_mix(spark):
    def table(levels):
        return spark.createDataFrame([(level, 1) for level in levels], "f string, same int")
    found = {(r.feature, r.level): r for r in level_drift(table(["a", "a", "b", "b"]), table(["a", "b", "b", None]), ["f", "same"]).collect()}
    assert (found["f", None].n_train, found["f", None].n_score, found["f", None].score_share) == (0, 1, 0.25)
    assert {r.shift for k, r in found.items() if k[0] == "f"} == {0.25} and found["same", "1"].shift == 0
    assert {(r.n_score, r.score_share, r.shift) for r in level_drift(table("ab"), table([]), ["f"]).collect()} == {(0, None, None)}
    assert level_drift(table([]), table([]), ["f"]).collect() == []


TEXTS = ["a\nb", "a\r\nb", "a\rb", "\r\n", " x ", "\t", "\\", 'say ""no""', 'a\\"b', '"', ",", "é x", "#c", "null", "na", "x" * 200_000, "NA", "NaN", "", None]


@pytest.mark.parametrize(("end", "files"), [("\r\n", 1), ("\n", 3)])
def test_texts_come_back_exactly(spark, tmp_path, end, files):
    rows = [(i, t, 1.5, TEXTS[-i]) for i, t in enumerate(TEXTS)] + [(99, "x", "NaN", "last"), (100, "x", "high", " ")]
    for f in range(files):
        with open(tmp_path / f"{f}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=end)
            writer.writerows([("id", "text", "fare", "more"), *rows[f::files]])
    schema = spark.createDataFrame([], "id long, text string, fare double, more string").schema
    found = {r.id: tuple(r)[1:] for r in read_csv(spark, str(tmp_path), schema).collect()}
    assert found == {i: tuple(None if v in ("", "NA", "NaN", "high") else v for v in rest) for i, *rest in rows}
