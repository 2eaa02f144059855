"""Attribute patterns and daily totals against direct counts, and a study with the caller's settings."""

import datetime as dt
import os
import random
from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tabspark.plans import modeling
from tabspark.plans.forecast import daily_totals
from tabspark.plans.own_study import StudySettings, own_study
from tabspark.plans.patterns import frequent_patterns
from tabspark.plans.prepare import labelled_passengers
from tabspark.plans.retrain import retrain


def test_patterns_equal_a_direct_count(spark):
    """Made-up rows in which some values are too rare for any pattern."""
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "b", None, f"rare{i}"]), rng.randint(1, 3), rng.random() < 0.3, rng.choice([0, 1, 1])) for i in range(200)]
    found = frequent_patterns(spark.createDataFrame(rows, "x string, y int, z boolean, label int"), ["x", "y", "z"], "label", 0.05).collect()
    named = [([f"{f}={str(v).lower() if isinstance(v, bool) else v}" for f, v in zip("xyz", r) if v is not None], r[3]) for r in rows]
    counts = {}
    for items, label in named:
        for size in range(1, len(items) + 1):
            for subset in combinations(items, size):
                n, positive = counts.get(subset, (0, 0))
                counts[subset] = (n + 1, positive + label)
    assert {(tuple(r.pattern), r.n, r.n_survived) for r in found} == {(s, *c) for s, c in counts.items() if c[0] >= 10}
    rate = sum(r[3] for r in rows) / 200
    assert all(abs(r.lift - r.n_survived / r.n / rate) < 1e-9 for r in found)


def test_daily_totals_count_who_is_there_at_midnight(spark):
    """Made-up versions: open at both ends, within one day, ending at midnight, and without a class."""
    def at(day, hour=12):
        return dt.datetime(2026, 4, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 0.5, None, None), (1, 0.25, None, at(3)), (None, 0.5, at(2), at(4, 0)), (2, 0.1, at(2, 1), at(2, 23)), (1, 0.7, at(4), None)]
    found = daily_totals(spark.createDataFrame(rows, "c int, p double, valid_from timestamp, valid_to timestamp"), dt.date(2026, 4, 1), dt.date(2026, 4, 4), "c", "p")
    expected = {(1, 1, 2, 0.75), (2, 1, 2, 0.75), (2, None, 1, 0.5), (3, 1, 1, 0.5), (3, None, 1, 0.5), (4, 1, 2, 1.2)}
    assert {(r.day.day, r.c, r.n, r.total) for r in found.collect()} == expected


def test_study_with_own_tables_and_final_model(spark, tmp_path, monkeypatch):
    """Made-up passengers; elimination itself is tested elsewhere, here it drops one feature."""
    rng = random.Random(7)
    columns = "passenger_id long, survived int, pclass int, name string, sex string, age double, sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
    people = []
    for i in range(600):
        sex = rng.choice(["male", "female"])
        people.append((i, int(rng.random() < (0.8 if sex == "female" else 0.2)) if i % 9 else None, rng.randint(1, 3), "Doe, Mr. A", sex, rng.uniform(1, 70), rng.randint(0, 3), 0, "1", rng.uniform(0, 120), None, rng.choice("SCQ")))
    started = []

    def eliminate(rows, features, encoder):
        started.append((list(features), rows.where("survived is null").count()))
        return [{"round": 0, "removed": None, "score": 0.5, "features_left": list(features)}, {"round": 1, "removed": "sibsp", "score": 0.6, "features_left": [f for f in features if f != "sibsp"]}], [{"round": 0, "left_out": None, "score": 0.5}]

    monkeypatch.setattr(modeling, "eliminate_by_forest", eliminate)
    train, score = spark.createDataFrame(people[:500], columns), spark.createDataFrame([(r[0], *r[2:]) for r in people[500:]], columns.replace("survived int, ", ""))
    settings = StudySettings(features=["sex", "pclass", "sibsp", "embarked", "fare_binned"], drop=["embarked"], final="regression", trees=[{"max_depth": 2, "min_samples_leaf": 2}],
                             classifiers={"regression": (LogisticRegression(labelCol="label"), {"regParam": [0.01, 10.0]})})
    found = own_study(spark, train, score, settings, str(tmp_path / "study")).collect()
    assert started == [(["sex", "pclass", "sibsp", "fare_binned"], 0)]
    assert sorted(r.passenger_id for r in found) == list(range(500, 600)) and all(r.survived == (r.p_survived > 0.5) for r in found)
    chances = {}
    for r in found:
        _, _, pclass, _, sex, _, _, _, _, fare, *_ = people[r.passenger_id]
        chances.setdefault((sex, pclass, fare <= 50, fare <= 100), set()).add(r.p_survived)
        assert r.survived == (sex == "female")
    assert all(len(c) == 1 for c in chances.values())
    board = {r.model: r for r in spark.read.parquet(str(tmp_path / "study" / "leaderboard")).collect()}
    assert set(board) == {"decision_tree", "regression"} and board["regression"].best_params == {"regParam": 0.01}
    assert spark.read.option("header", True).csv(str(tmp_path / "study" / "predictions")).columns == ["passenger_id", "survived"]


def test_retraining_takes_new_labels_in(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    history = labelled_passengers(spark, folder).persist()
    n = history.count()
    new = history.limit(200).withColumn("passenger_id", F.when(F.col("passenger_id") % 2 == 0, F.col("passenger_id")).otherwise(-F.col("passenger_id"))).persist()
    moved = new.where("passenger_id < 0").count()
    current, retrained = sorted(retrain(spark, history, new, str(tmp_path / "new")).collect(), key=lambda r: r.model)
    assert current.n_holdout == retrained.n_holdout == -(-(n + moved) // 10)
    assert retrained.n_train == n + moved - retrained.n_holdout and current.n_train < retrained.n_train
    assert retrained.in_use == (retrained.accuracy > current.accuracy) == (not current.in_use) == os.path.isdir(tmp_path / "new" / "retrained")
    same = retrain(spark, history, new.limit(0), str(tmp_path / "none")).collect()
    assert len({(r.n_train, r.accuracy) for r in same}) == 1 and [r.model for r in same if r.in_use] == ["current"]
