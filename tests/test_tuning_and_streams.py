"""Tuning of any classifier, pruned against direct fits, file pairs, and streams with late events."""

import datetime as dt
import os

import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tabspark.operators import trees
from tabspark.operators.changes import change_history
from tabspark.operators.sampling import stratified_folds
from tabspark.operators.trees import TreeSpec
from tabspark.operators.tuning import tune_classifier
from tabspark.plans import modeling
from tabspark.plans.features import SEED, indicator_encoder
from tabspark.sources.csv_out import read_csv_pair
from tabspark.streaming.uploads import _seen_files


@pytest.fixture(scope="module")
def study(spark, data_root):
    return modeling.study_rows(spark, os.path.join(data_root, "sf0.001")).persist()


def test_any_classifier_is_tuned(study):
    rows = indicator_encoder(True).fit(study).transform(study)
    found = tune_classifier(rows, LogisticRegression(), {"regParam": [0.01, 100], "maxIter": [20]}, "passenger_id", folds=3)
    assert len(found.avgMetrics) == 2 and found.avgMetrics[0] > found.avgMetrics[1]
    assert found.bestModel.getRegParam() == 0.01


def test_pruned_candidates_score_like_direct_fits(spark, study):
    grid = [{"max_depth": d, "min_samples_leaf": leaf, "min_samples_split": 2} for d in (2, 4) for leaf in (1, 5)]
    folds = stratified_folds(study, "passenger_id", "survived", 5, SEED)
    encoder = indicator_encoder(True).fit(study)
    profiles, tests = modeling.weighted(folds, encoder, extra=("fold",)).persist(), encoder.transform(folds).persist()
    for params, score in zip(grid, modeling.tree_cv(spark, study, grid), strict=True):
        spec, found = TreeSpec(params["max_depth"], params["min_samples_leaf"], 2, SEED), []
        for fold in range(5):
            model = trees.fit_tree(profiles.where(F.col("fold") != fold), spec, "label", "weight")
            found.append(modeling.accuracy(model.transform(tests.where(F.col("fold") == fold))))
        assert abs(sum(found) / 5 - score) < 1e-12


def test_labelled_and_unlabelled_files(spark, tmp_path):
    (tmp_path / "train.csv").write_text('id,y,name\n1,0,"a, ""b"""\n')
    (tmp_path / "score.csv").write_text("id,name\n2,c\n")
    schema = spark.createDataFrame([], "id int, y int, name string").schema
    train, score = read_csv_pair(spark, str(tmp_path / "train.csv"), str(tmp_path / "score.csv"), schema, "y")
    assert list(map(tuple, train.collect())) == [(1, 0, 'a, "b"')]
    assert score.columns == ["id", "name"] and list(map(tuple, score.collect())) == [(2, "c")]


EVENTS = "update_id long, passenger_id long, op string, changed_at timestamp, received_at timestamp, fare double"


def arrive(spark, feed, *events):
    """Add events (id, passenger, op, day of the month, fare) to the feed as one file."""
    rows = [(i, passenger, op, dt.datetime(2026, 4, day), dt.datetime(2026, 4, 20), fare) for i, passenger, op, day, fare in events]
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(feed)
    return spark.readStream.schema(EVENTS).parquet(feed)


def test_only_a_missing_registry_counts_as_empty(spark, tmp_path):
    assert _seen_files(spark, str(tmp_path / "none")) is None
    with pytest.raises(IllegalArgumentException):
        _seen_files(spark, "")
