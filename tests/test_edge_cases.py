"""Inputs at the edge: long fields, missing headers, empty columns, small tables, late events, changed files."""

import datetime as dt

from tabspark.operators import stats, trees
from tabspark.operators.trees import TreeSpec
from tabspark.plans import memo
from tabspark.sources.csv_out import read_csv

LINES = "file_name string, line_no int, text string"


def test_read_csv_with_doubled_quotes(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,name\n1,"a ""b"", c"\n2,d\n')
    schema = spark.createDataFrame([], "id int, name string").schema
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), schema).collect())) == [(1, 'a "b", c'), (2, "d")]


def test_columns_without_values_keep_their_rows(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", None, 2.0), ("b", None, 4.0)], "x string, empty string, y double")
    assert {(r.cat_column, r.n) for r in stats.anova(df, ["x", "empty"], ["y"]).collect()} == {("x", 3), ("empty", 0)}
    assert len(stats.association_matrix(df, ["x", "empty"]).collect()) == 4
    assert {(r.feature, r.n) for r in stats.association_with_target(df, ["x", "empty"], "x").collect()} == {("x", 3), ("empty", 0)}


def test_leaf_size_larger_than_half_the_rows(spark):
    from pyspark.ml.feature import VectorAssembler
    rows = spark.createDataFrame([(float(i % 2), float(i % 2), 15.0) for i in range(2)], "x double, label double, weight double")
    model = trees.fit_tree(VectorAssembler(inputCols=["x"], outputCol="features").transform(rows), TreeSpec(5, 20), weight="weight")
    assert model.depth == 0


def test_changed_files_are_computed_anew(spark, tmp_path):
    path = tmp_path / "data"
    path.mkdir()
    (path / "t").write_text("1")
    values = iter([1, 2])
    assert memo.remember(spark, "edge", f"file://{path}", lambda: next(values)) == 1
    assert memo.remember(spark, "edge", f"file://{path}", lambda: next(values)) == 1
    (path / "t").write_text("12")
    assert memo.remember(spark, "edge", f"file://{path}", lambda: next(values)) == 2
