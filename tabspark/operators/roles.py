"""Column roles: numeric or categorical, whatever the storage type.

The role travels in the column's metadata (key ``tabspark.role``); without
it, text and boolean columns are categorical and numbers are numeric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROLE_KEY = "tabspark.role"
NUMERIC, CATEGORICAL = "numeric", "categorical"


def as_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Declare ``columns`` categorical without changing their values."""
    out = df
    for c in columns:
        meta = dict(df.schema[c].metadata)
        meta[ROLE_KEY] = CATEGORICAL
        out = out.withMetadata(c, meta)
    return out


def role_of(field: T.StructField) -> str | None:
    declared = field.metadata.get(ROLE_KEY)
    if declared:
        return declared
    if isinstance(field.dataType, (T.StringType, T.BooleanType)):
        return CATEGORICAL
    if isinstance(field.dataType, T.NumericType):
        return NUMERIC
    return None


def categorical_columns(df: DataFrame, label: str | None = None, with_label: bool = False) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f) == CATEGORICAL and (with_label or f.name != label)]


def numeric_columns(df: DataFrame, label: str | None = None, with_label: bool = False) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f) == NUMERIC and (with_label or f.name != label)]


def role_table(spark: SparkSession, df: DataFrame, label: str, skip: Sequence[str] = ()) -> DataFrame:
    """One row per column (schema order): column_name, role, is_label, position."""
    fields = [f for f in df.schema.fields if f.name not in skip]
    rows = [(f.name, role_of(f), f.name == label, i) for i, f in enumerate(fields, start=1)]
    return spark.createDataFrame(rows, "column_name string, role string, is_label boolean, position int")
