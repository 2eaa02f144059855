"""Collapsing stored copies of the same record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, key: str, count_name: str | None = None) -> DataFrame:
    """One row per ``key`` where rows with equal keys are identical copies.

    The grouped aggregate combines map-side, so repeated keys never meet in
    one task.  ``count_name`` adds the number of stored copies.
    """
    values = [F.any_value(c).alias(c) for c in df.columns if c != key]
    extra = [F.count(F.lit(1)).cast("int").alias(count_name)] if count_name else []
    return df.groupBy(key).agg(*values, *extra).select(key, *[c for c in df.columns if c != key], *([count_name] if count_name else []))
