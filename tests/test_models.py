"""Model invariants on the smallest tables, and the grid booster against MLlib."""

import os

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabspark.operators import trees
from tabspark.operators.boosting import boosting_cv
from tabspark.operators.sampling import stratified_folds
from tabspark.operators.trees import BoostSpec, TreeSpec
from tabspark.plans import modeling
from tabspark.plans.features import indicator_encoder
from tabspark.plans.prepare import distinct_passengers
from tabspark.session import run_folder


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rule(rows):
    return sum((r.sex == "female") == (r.survived == 1) for r in rows) / len(rows)


def test_tree_holdout_beats_rule_floor(spark, data_root):
    # The law is about a holdout of a few thousand rows; the smallest tables hold only 200.
    data = os.path.join(data_root, "sf0.01")
    pred = modeling.decision_tree_fit(spark, data)
    rows = pred.join(distinct_passengers(spark, data).select("passenger_id", "sex"), "passenger_id").collect()
    assert len({r.passenger_id for r in rows}) == len(rows)
    acc = sum(r.prediction == r.survived for r in rows) / len(rows)
    assert acc >= _rule(rows) - 0.03
    again = {(r.passenger_id, r.prediction) for r in modeling.decision_tree_fit(spark, data).collect()}
    assert again == {(r.passenger_id, r.prediction) for r in rows}


def test_weighted_profiles_grow_the_same_tree(spark, small):
    rows = modeling.study_rows(spark, small)
    enc = indicator_encoder(True).fit(rows)
    raw = trees.fit_tree(enc.transform(rows), TreeSpec(6, 3, 2, 123), "label")
    agg = trees.fit_tree(modeling.weighted(rows, enc), TreeSpec(6, 3, 2, 123), "label", "weight")
    assert raw.toDebugString.split("\n", 1)[1] == agg.toDebugString.split("\n", 1)[1]


def test_saved_unit_scores_like_the_live_one(spark, small):
    got = modeling.model_save_and_score(spark, small).collect()
    assert got and all(r.survived_live == r.survived_saved for r in got)


def test_grid_booster_equals_mllib(spark, small):
    train, _ = modeling.split_rows(modeling.study_rows(spark, small))
    specs = [BoostSpec(5, 0.1, 1.0, 3, 123), BoostSpec(12, 0.1, 1.0, 3, 123)]
    ours = boosting_cv(spark, train, [{}, {}], specs, 123)
    folds = stratified_folds(train, "passenger_id", "survived", 5, 123)
    enc = indicator_encoder(True).fit(train)
    profiles = modeling.weighted(folds, enc, extra=("fold",)).cache()
    tests = enc.transform(folds).cache()
    for spec, mine in zip(specs, ours):
        accs = []
        for f in range(5):
            model = trees.fit_boosting(profiles.where(F.col("fold") != f), spec, "label", "weight")
            accs.append(modeling.accuracy(model.transform(tests.where(F.col("fold") == f))))
        assert abs(sum(accs) / 5 - mine) < 1e-12


def test_searches_share_one_pass_over_the_rows(spark, small, monkeypatch):
    train, hold = modeling.study_split(spark, small)
    profiles = modeling.study_profiles(spark, small)
    sizes = {r.fold: r.n for r in profiles.groupBy("fold").agg(F.sum("weight").alias("n")).collect()}
    assert sizes.pop(None) == hold.count() and sum(sizes.values()) == train.count() and max(sizes.values()) - min(sizes.values()) <= 2
    monkeypatch.setattr(modeling, "study_rows", None)
    assert modeling.tune(spark, small, "decision_tree").n_holdout == hold.count()


def test_tree_grid_laws(spark, small):
    rows = modeling.grid_search_tree(spark, small).collect()
    assert len(rows) == 48 and sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    assert best.cv_accuracy == max(r.cv_accuracy for r in rows)
    assert best.candidate == min(r.candidate for r in rows if r.cv_accuracy == best.cv_accuracy)
    assert all((r.holdout_accuracy is None) != r.is_best for r in rows)


def test_forest_cut_at_a_depth_is_the_forest_grown_to_it(spark, small):
    # With every feature tried at every split, forests of one seed differ by their depth alone.
    rows = modeling.study_rows(spark, small)
    encoder = indicator_encoder(True).fit(rows)
    data = trees.stable_layout(modeling.weighted(rows, encoder), "features", "label", partitions=1).persist()

    def grown(depth):
        return RandomForestClassifier(numTrees=7, maxDepth=depth, featureSubsetStrategy="all", maxBins=32, seed=5, weightCol="weight").fit(data)

    depths = [0, 1, 3, 6, 12]
    full = grown(12)
    hits = trees.cut_forest_hits(spark, full, data, [(7, d) for d in depths] + [(3, 12)], "label", "weight", run_folder(spark, "cut"))
    for depth in depths:
        right = grown(depth).transform(data).where("label = prediction").agg(F.sum("weight")).first()[0]
        assert hits[7, depth] == right
    first, chances = data.select("features", "label", "weight").withColumn("total", F.lit(0.0)), vector_to_array("probability")
    for tree in full.trees[:3]:
        first = tree.transform(first).select("features", "label", "weight", (F.col("total") + chances[1] - chances[0]).alias("total"))
    assert hits[3, 12] == first.where((F.col("total") > 0) == (F.col("label") == 1)).agg(F.sum("weight")).first()[0]
