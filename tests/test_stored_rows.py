"""Rows that many fits read are derived once and stay few."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabspark.operators.boosting import boost_configuration
from tabspark.plans import modeling
from tabspark.plans.prepare import MODEL_FEATURES, prepared_tables


def test_labelled_table_is_derived_once_and_stored(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first, again = (prepared_tables(spark, folder)[0] for _ in range(2))
    assert not any("passengers" in path for path in first.inputFiles())
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())


def test_profiles_lie_in_few_partitions(spark, data_root):
    rows = modeling.study_rows(spark, f"{data_root}/sf0.001").repartition(40).persist()
    profiles = modeling.counted(rows, MODEL_FEATURES)
    assert profiles.rdd.getNumPartitions() <= 8 and profiles.is_cached
    assert profiles.agg({"weight": "sum"}).first()[0] == rows.count()
    profiles.unpersist()


def test_a_fold_held_out_is_not_learned_from():
    """Profiles come once, with their rows in all folds and in the one held out."""
    x = np.array([[0], [1]], np.int8)
    table = pa.table({"x": list(x), "c": [3, 3], "lr": [0.1, 0.1], "ss": [1.0, 1.0], "negatives": [0, 9], "positives": [9, 0],
                      "all_negatives": [5, 9], "all_positives": [9, 5]})
    assert boost_configuration(table, [1, 4], 1, 7).to_pylist() == [{"c": 3, "n_rounds": n, "accuracy": 0.0} for n in (1, 4)]
