"""Forests and boosted trees kept as tables, against MLlib and against direct counts, on small invented rows."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabspark.operators import trees
from tabspark.operators.boosting import BoostedTrees, fit_boosted
from tabspark.operators.encode import IndicatorEncoder
from tabspark.operators.forests import Forest, grow_tree, held_out_hits, held_out_tree_hits, reached
from tabspark.operators.trees import BoostSpec, ForestSpec, TreeSpec
from tabspark.session import run_folder


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, "ABCD"[i * 7 % 4], "SQ"[i * i % 3 % 2], i // 100, float((i * 7 % 4 == 1) ^ (i % 5 == 0))) for i in range(400)]
    people = spark.createDataFrame(made, "id long, deck string, port string, fold int, label double")
    return IndicatorEncoder(["deck", "port"], baselines={"deck": "A", "port": "Q"}).fit(people).transform(people).persist()


def test_a_forest_learns_the_same_from_rows_and_from_their_profiles(spark, rows, tmp_path):
    profiles = rows.groupBy("features", "label").agg(F.count("*").cast("double").alias("weight"))
    one, other = trees.fit_forest(rows, ForestSpec(12, 3, 7)), trees.fit_forest(profiles, ForestSpec(12, 3, 7), weight="weight")
    one.write().save(str(tmp_path / "forest"))
    scores = [{r.id: (r.prediction, r.p) for r in m.transform(rows).select("id", "prediction", vector_to_array("probability")[1].alias("p")).collect()}
              for m in (one, other, Forest.load(str(tmp_path / "forest")))]
    assert scores[0] == scores[1] == scores[2] and len(scores[0]) == 400
    assert sum(one.featureImportances) == pytest.approx(1)


def test_every_row_behind_a_profile_is_drawn_by_itself():
    # drawn as a whole, a profile would be missing from every third tree
    x, negatives, positives = np.array([[0], [1]], np.int8), np.array([30_000, 10_000]), np.array([10_000, 30_000])
    for seed in range(20):
        tree = grow_tree(x, negatives, positives, 5, np.random.default_rng(seed))
        leaves = reached(tree.left, tree.column, x)
        assert np.allclose(tree.positives[leaves] / positives, 1, atol=0.06) and np.allclose(tree.negatives[leaves] / negatives, 1, atol=0.06)


def test_held_out_rows_are_judged_by_forests_of_the_other_folds(rows):
    weighted = rows.groupBy("features", "label", "fold").agg(F.count("*").cast("double").alias("weight"))
    hits = held_out_hits(weighted, 4, [(3, 1), (9, 30)], 7, "label", "weight")
    assert set(hits) == {(f, *size) for f in range(4) for size in ((3, 1), (9, 30))}
    for fold, size in ((0, (3, 1)), (2, (9, 30))):
        forest = trees.fit_forest(rows.where(F.col("fold") != fold), ForestSpec(*size, 7))
        assert hits[fold, *size] == forest.transform(rows.where(F.col("fold") == fold)).where("prediction = label").count() > 50


def test_held_out_rows_are_judged_by_the_trees_that_mllib_grows(spark, rows):
    weighted = rows.groupBy("features", "label", "fold").agg(F.count("*").cast("double").alias("weight")).persist()
    limits = [(depth, leaf, split) for depth in (0, 1, 2, 9) for leaf in (1, 40) for split in (2, 120)]
    hits = held_out_tree_hits(weighted, 4, limits, "label", "weight")
    assert set(hits) == {(f, *limit) for f in range(4) for limit in limits}
    for leaf in (1, 40):
        model = trees.fit_tree(weighted.where("fold != 1"), TreeSpec(9, leaf), "label", "weight")
        nodes = [r.asDict(recursive=True) for r in trees.node_table(spark, model, run_folder(spark, "tree")).collect()]
        held = trees.with_leaves(model, rows.where("fold = 1")).select("leaf", "label").collect()
        for depth, _, split in (limit for limit in limits if limit[1] == leaf):
            said = trees.pruned_leaf_outcomes(nodes, depth, split)
            assert hits[1, depth, leaf, split] == sum(said[r.leaf] == r.label for r in held)


def test_boosted_trees_equal_mllib(spark, rows, tmp_path):
    rows = rows.withColumn("label", (F.pmod(F.xxhash64("id"), F.lit(10)) < F.pmod(F.xxhash64("deck", "port"), F.lit(11))).cast("double"))  # without ties
    spec = BoostSpec(8, 0.1, 1.0, 3, 5)
    ours, theirs = fit_boosted(rows, spec, str(tmp_path / "rounds")), trees.fit_boosting(rows, spec)
    ours.write().save(str(tmp_path / "saved"))
    expected = {r.id: (r.prediction, r.p) for r in theirs.transform(rows).select("id", "prediction", vector_to_array("probability")[1].alias("p")).collect()}
    for model in (ours, BoostedTrees.load(str(tmp_path / "saved"))):
        got = model.transform(rows).select("id", "prediction", vector_to_array("probability")[1].alias("p")).collect()
        assert len(got) == 400 and all((r.prediction, pytest.approx(r.p)) == expected[r.id] for r in got)
    assert list(ours.featureImportances) == pytest.approx(theirs.featureImportances.toArray().tolist())
