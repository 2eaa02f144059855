"""Physical plans: no Python in the hot path, pruned scans, no single-task windows over rows."""

import os

from tabspark.plans import association, changes, features, review


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sql_jobs_stay_in_the_jvm(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    for job in (review.title_counts, review.label_histogram, features.impute_mode, association.cramers_v_matrix,
                association.anova_matrix, changes.apply_manifest_updates):
        plan = _plan(job(spark, data))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(review.title_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<name:string>" in plan


def test_no_window_without_partitioning_over_rows(spark, data_root):
    df = changes.manifest_history(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "SinglePartition" not in plan
