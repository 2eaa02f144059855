"""Hand-computed cases for the column functions, statistics and selection logic."""

import math

import pytest
from pyspark.sql import functions as F

from tabspark.functions.bins import age_bin, fare_bin
from tabspark.functions.hashing import seeded_key
from tabspark.functions.text import deck_letter, ticket_prefix, title_feature, title_token
from tabspark.operators import profile, sampling, stats
from tabspark.operators.encode import IndicatorEncoder
from tabspark.operators.impute import MEAN, MODE, FillImputer
from tabspark.operators.sampling import holdout_split, stratified_folds
from tabspark.plans.modeling import eliminate, grouped_frame, ranked_frame, pick_best


def test_titles(spark):
    # Names made up for the test.
    names = ["Doe, Mrs. Ann", "Roe, Col. Al", "Poe, the Hon. Di", None, "Ames, Mr. Al, Jr.", "Ruiz, Señor. Jo",
             "Kay,  Mr. Two spaces", "Lee, . Empty", "NoComma Mr. X"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select(title_token(F.col("name")).alias("t"), title_feature(F.col("name")).alias("f")).collect()
    assert [r.t for r in got] == ["Mrs", "Col", None, None, "Mr", "Señor", None, "", None]
    assert [r.f for r in got] == ["Mrs", "Other", "Other", "Other", "Mr", "Other", "Other", "Other", "Other"]
    counts = {r.title: r.n for r in profile.token_counts(df.limit(4), title_token(F.col("name")), "title").collect()}
    assert counts == {"Mrs": 1, "Col": 1}


def test_decks_and_prefixes(spark):
    cabins = spark.createDataFrame([("B1 B2",), ("F G1",), ("17",), (None,), ("c85",)], "cabin string")
    decks = {r.deck: r.n for r in profile.token_counts(cabins, deck_letter(F.col("cabin")), "deck").collect()}
    assert decks == {"B": 1, "F": 1, "None": 1}
    tickets = spark.createDataFrame([("PC 1",), ("X/Y 2. 3",), ("42",), (None,), (" 7",)], "ticket string")
    got = [r.p for r in tickets.select(ticket_prefix(F.col("ticket")).alias("p")).collect()]
    assert got == ["PC", "X/Y", "none", "none", ""]


def test_bins_are_right_closed(spark):
    ages = spark.createDataFrame([(7.0,), (7.5,), (16.0,), (60.0,), (60.5,), (None,), (float("nan"),), (0.17,)], "age double")
    assert [r.b for r in ages.select(age_bin(F.col("age")).alias("b")).collect()] == \
        ["Kid", "Teen", "Teen", "Adult", "Elder", None, None, "Kid"]
    fares = spark.createDataFrame([(0.0,), (50.0,), (100.0,), (100.0001,), (float("nan"),)], "fare double")
    assert [r.b for r in fares.select(fare_bin(F.col("fare")).alias("b")).collect()] == \
        ["Cheap", "Cheap", "Normal", "Expensive", None]


def test_imputer_mean_and_mode(spark):
    train = spark.createDataFrame([(1, "b"), (2, "a"), (None, "b"), (None, "a"), (None, None), (None, None), (None, None)],
                                  "x int, y string")
    model = FillImputer({"x": MEAN, "y": MODE}).fit(train)
    fills = model.getFills()
    assert fills["x"]["value"] == 1.5 and fills["y"]["value"] == "a"
    out = model.transform(spark.createDataFrame([(None, None), (5, "z")], "x int, y string")).collect()
    assert (out[0].x, out[0].y, out[1].x, out[1].y) == (1.5, "a", 5.0, "z")


def test_encoder_baseline_and_unseen(spark):
    train = spark.createDataFrame([("a",), ("b",), ("c",)], "f string")
    model = IndicatorEncoder(["f"], baselines={"f": "a"}).fit(train)
    score = spark.createDataFrame([(1, "b"), (2, "z"), (3, None)], "k int, f string")
    rows = {(r.k, r.column_name): r.value for r in model.long_rows(score, "k").collect()}
    assert [(rows[(k, "f_b")], rows[(k, "f_c")]) for k in (1, 2, 3)] == [(1, 0), (0, 0), (0, 0)]
    with pytest.raises(ValueError):
        IndicatorEncoder(["f"], baselines={"f": "q"}).fit(train)


def test_shapiro_wilk_textbook_sample(spark):
    values = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "k long, x double")
    r = stats.shapiro_wilk(df, "x", "k", 0.03).first()
    assert math.isclose(r.w, 0.788815, abs_tol=1e-6) and math.isclose(r.p_value, 0.006704, abs_tol=1e-6)
    assert r.is_normal is False and r.p_reliable is True
    const = spark.createDataFrame([(i, 1.0) for i in range(5)], "k long, x double")
    assert stats.shapiro_wilk(const, "x", "k").first().w is None


def test_anova_and_one_group(spark):
    df = spark.createDataFrame([(str(g), float(x)) for g, xs in [(1, (1, 2, 3)), (2, (4, 5, 6)), (3, (7, 8, 9))] for x in xs],
                               "g string, v double")
    r = stats.anova(df, ["g"], ["v"]).first()
    assert (r.dof_between, r.dof_within) == (2, 6) and math.isclose(r.f, 27.0) and math.isclose(r.p_value, 0.001, rel_tol=1e-6)
    one = stats.anova(df.where("g = '1'"), ["g"], ["v"]).first()
    assert one.groups == 1 and one.f is None and one.p_value is None


def test_chi_square_with_yates(spark):
    rows = [("a", "s")] * 10 + [("a", "d")] * 20 + [("b", "s")] * 30 + [("b", "d")] * 15
    r = stats.association_with_target(spark.createDataFrame(rows, "f string, y string"), ["f"], "y").first()
    assert math.isclose(r.chi2, 6.752232, abs_tol=1e-6) and math.isclose(r.p_value, 0.009363, abs_tol=1e-6)
    assert math.isclose(r.v_squared, 0.090030, abs_tol=1e-6) and math.isclose(r.cramers_v, 0.300050, abs_tol=1e-6)
    diag = stats.association_matrix(spark.createDataFrame([("x", "x")] * 5 + [("y", "y")] * 5, "p string, q string"), ["p", "q"])
    for r in diag.collect():
        assert math.isclose(r.chi2, 6.4) and math.isclose(r.v_squared, 0.64) and math.isclose(r.cramers_v, 0.8)


def test_correlation_pairwise(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (None, 9.0), (4.0, None)], "a double, b double")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")][0] == 3 and math.isclose(got[("a", "b")][1], 0.720577, abs_tol=1e-6)
    assert got[("a", "b")] == got[("b", "a")] and got[("a", "a")][1] == 1.0
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(const, ["a", "b"]).collect()}[("a", "b")] is None


def test_split_and_folds(spark):
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(25)], "k long, y boolean")
    assert holdout_split(df, "k").where("in_holdout").count() == 3
    again = holdout_split(df.repartition(5), "k").where("in_holdout").select("k").collect()
    assert sorted(again) == sorted(holdout_split(df, "k").where("in_holdout").select("k").collect())
    folds = stratified_folds(df, "k", "y", 5).groupBy("y", "fold").count().collect()
    for label in (True, False):
        sizes = [r["count"] for r in folds if r.y == label]
        assert max(sizes) - min(sizes) <= 1


def test_elimination_control_flow():
    scores = {"abc": 0.70, "bc": 0.72, "ac": 0.72, "ab": 0.60, "c": 0.72, "b": 0.71}
    rounds, log = eliminate(["a", "b", "c"], lambda sets: [scores["".join(s)] for s in sets])
    assert [r["removed"] for r in rounds] == [None, "a", None]
    assert rounds[-1]["features_left"] == ["b", "c"]
    assert len(log) == 1 + 3 + 2


def test_grouped_and_ranked(spark):
    imp = spark.createDataFrame([("x_a", "x", 0.25), ("x_b_c", "x", 0.35), ("y_a", "y", 0.40)],
                                "column_name string, feature string, importance double")
    got = [(r.feature, round(r.importance, 6), r.rank) for r in ranked_frame(grouped_frame(spark, imp, ["x", "y", "z"])).collect()]
    assert got == [("x", 0.6, 1), ("y", 0.4, 2), ("z", 0.0, 3)]
    assert pick_best([0.5, 0.7, 0.7]) == 1


def test_elimination_tables(spark):
    from tabspark.plans.modeling import write_elimination
    from tabspark.session import run_folder
    scores = {"abc": 0.70, "bc": 0.72, "ac": 0.72, "ab": 0.60, "c": 0.72, "b": 0.71}
    rounds, log = eliminate(["a", "b", "c"], lambda sets: [scores["".join(s)] for s in sets])
    folder = run_folder(spark, "elimination-test")
    out = write_elimination(spark, rounds, log, folder).orderBy("round").collect()
    assert [(r["round"], r.removed, r.features_left) for r in out] == [(0, None, ["a", "b", "c"]), (1, "a", ["b", "c"]), (2, None, ["b", "c"])]
    assert spark.read.parquet(f"{folder}/subset_scores").count() == 6


def test_holdout_is_found_without_sorting_the_rows(spark, monkeypatch):
    df = spark.range(5000).withColumnRenamed("id", "k")
    hashed = df.select("k", seeded_key(F.col("k"), 7, "holdout:").alias("h")).collect()
    for fraction in (0.0, 0.0001, 0.1, 0.37, 1.0):
        first = sorted((r.h, r.k) for r in hashed)[:math.ceil(fraction * 5000)]
        with monkeypatch.context() as patched:
            patched.setattr(sampling, "with_positions", None)
            split = sampling.holdout_split(df, "k", 7, fraction)
        assert {r.k for r in split.where("in_holdout").collect()} == {k for _, k in first}


def test_holdout_keeps_its_size_where_keys_repeat_or_are_null(spark):
    twice = spark.createDataFrame([(k // 2,) for k in range(30)], "k long")
    some_null = spark.createDataFrame([(None if k < 9 else k,) for k in range(30)], "k long")
    for df in (twice, some_null):
        assert [holdout_split(df, "k", fraction=f).where("in_holdout").count() for f in (0.1, 0.2, 0.5)] == [3, 6, 15]
