"""Tables written to the shared checkpoint folder between the steps of one job.

A written table cuts the lineage: a lost executor re-reads files instead of
recomputing (or worse, recomputing differently) everything before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.session import run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, row_bytes: Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of a staged table whose rows sum to at most ``limit`` bytes; beyond that it is shuffled."""
    total = df.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def join_few(rows: DataFrame, few: DataFrame, key: str, row_bytes: Column, how: str = "inner", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Inner or left join of ``rows`` with a staged table whose distinct, non-null ``key`` values few of them have.

    A small table is broadcast.  Of a larger one the keys alone may still be small: then only
    the rows that have one of them are shuffled.
    """
    total, count = few.agg(F.sum(row_bytes.cast("long")), F.count(F.lit(1))).first()
    if (total or 0) <= limit:
        return rows.join(F.broadcast(few), key, how)
    if 16 * count > limit:
        return rows.join(few, key, how)
    keys = F.broadcast(few.select(key))
    met = rows.join(keys, key, "left_semi").join(few.hint("merge"), key)
    return met if how == "inner" else met.unionByName(rows.join(keys, key, "left_anti"), allowMissingColumns=True)
