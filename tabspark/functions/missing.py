"""Missing values: SQL null, and NaN in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """The value, with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def is_missing(c: Column, floating: bool) -> Column:
    """Null, or NaN for a floating-point column."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def clear_nan(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by null in the given (default: all floating-point) columns."""
    cols = set(columns if columns is not None else floating_columns(df))
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])
