"""Laws of the change-feed merge, the CSV parser, positions and the tree helpers."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabspark.operators import trees
from tabspark.operators.boosting import fitted_tree, grow_tree
from tabspark.operators.changes import apply_changes, change_history
from tabspark.operators.positions import with_group_ranks, with_positions

EVENTS = "update_id long, passenger_id long, op string, changed_at timestamp, v string"


def _ts(h):
    import datetime
    return datetime.datetime(2026, 4, 1, h)


def test_apply_changes_ignores_order_and_copies(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "passenger_id long, v string")
    ev = [(10, 1, "update", _ts(2), "a2"), (11, 1, "update", _ts(1), "a1"),   # late older update loses
          (12, 2, "delete", _ts(3), None), (13, 2, "update", _ts(2), "b2"),    # delete wins, stays deleted
          (14, 4, "insert", _ts(1), "d"), (15, 5, "update", _ts(1), "e"),      # keys absent from base appear
          (16, 3, "update", _ts(5), "c5"), (17, 3, "update", _ts(5), "c6")]    # same time: larger id wins
    events = spark.createDataFrame(ev, EVENTS)
    got = {r.passenger_id: r.v for r in apply_changes(base, events, "passenger_id", ["v"]).collect()}
    assert got == {1: "a2", 3: "c6", 4: "d", 5: "e"}
    doubled = events.unionByName(events).orderBy(F.rand(3))
    assert {r.passenger_id: r.v for r in apply_changes(base, doubled, "passenger_id", ["v"]).collect()} == got


def test_history_versions(spark):
    base = spark.createDataFrame([(1, "a")], "passenger_id long, v string")
    events = spark.createDataFrame([(11, 1, "update", _ts(2), "a2"), (10, 1, "update", _ts(1), "a1"),
                                    (12, 1, "delete", _ts(3), None), (13, 7, "insert", _ts(4), "z")], EVENTS)
    rows = sorted(change_history(base, events, "passenger_id", ["v"]).collect(), key=lambda r: (r.passenger_id, r.version))
    assert [(r.passenger_id, r.version, r.v, r.is_deleted) for r in rows] == \
        [(1, 0, "a", False), (1, 1, "a1", False), (1, 2, "a2", False), (1, 3, None, True), (7, 1, "z", False)]
    assert rows[0].valid_to == _ts(1) and rows[3].valid_to is None


def test_positions_match_row_number(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("k"), (F.col("id") % 3).alias("g")).repartition(7)
    placed = with_positions(df, ["k"]).collect()
    assert sorted(r.position for r in placed) == list(range(1, 2001))
    assert all(r.position == r.k + 1 for r in placed)
    ranked = with_group_ranks(df, ["g"], ["k"]).collect()
    expect = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("k"))).collect()
    assert sorted((r.g, r.k, r.rank) for r in ranked) == sorted((r.g, r.k, r.r) for r in expect)


def test_pruned_outcomes():
    # Root splits; its left child (4 rows) splits again; a prune at 5 rows stops the left child.
    nodes = [
        {"id": 0, "leftChild": 1, "rightChild": 4, "impurityStats": [6.0, 4.0]},
        {"id": 1, "leftChild": 2, "rightChild": 3, "impurityStats": [1.0, 3.0]},
        {"id": 2, "leftChild": -1, "rightChild": -1, "impurityStats": [1.0, 0.0]},
        {"id": 3, "leftChild": -1, "rightChild": -1, "impurityStats": [0.0, 3.0]},
        {"id": 4, "leftChild": -1, "rightChild": -1, "impurityStats": [5.0, 1.0]},
    ]
    assert trees.pruned_leaf_outcomes(nodes, 5, 2) == {0: 0, 1: 1, 2: 0}
    assert trees.pruned_leaf_outcomes(nodes, 5, 5) == {0: 1, 1: 1, 2: 0}
    assert trees.pruned_leaf_outcomes(nodes, 0, 2) == {0: 0, 1: 0, 2: 0}


def test_tree_growth_on_sums():
    X = np.array([[1, 0], [1, 1], [0, 1], [0, 0]], dtype=float)
    w = np.ones(4)
    s = np.array([1.0, 1.0, -1.0, -1.0])
    assert list(grow_tree(X, w, s, 1)) == [1.0, 1.0, -1.0, -1.0]
    assert list(grow_tree(X, np.zeros(4), s * 0, 2)) == [0.0, 0.0, 0.0, 0.0]


def test_working_memory_leaves_no_trace_in_later_trees():
    rng = np.random.default_rng(2)
    X, w = rng.integers(0, 2, (40, 5)).astype(float), rng.integers(0, 4, 40).astype(float)
    room = np.full((8, 40), np.nan)
    for _ in range(3):
        residuals = w * rng.normal(size=40)
        for shared, alone in zip(fitted_tree(X, w, residuals, 3, room), fitted_tree(X, w, residuals, 3)):
            assert np.array_equal(shared, alone)
