"""Giving every row the totals of its group, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 10_000


def join_group_totals(rows: DataFrame, totals: DataFrame, key: str, size: str, largest: int = LARGEST) -> DataFrame:
    """Left-join ``totals``, one row per non-null ``key`` with the group's ``size``, to ``rows``.

    Groups holding more than one in ``largest`` of all rows number less than
    ``largest``, so their totals are broadcast and their rows stay where they are.
    The other groups are small and meet their totals by a shuffle.  ``totals`` is
    read three times: pass a stored table.
    """
    total = totals.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * largest > total
    added = [c for c in totals.columns if c != key]
    large = totals.where(is_large).select(F.col(key).alias("_large_key"), F.struct(*added).alias("_large"))
    marked = rows.join(F.broadcast(large), F.col(key) == F.col("_large_key"), "left").drop("_large_key")
    done = marked.where(F.col("_large").isNotNull()).select(*rows.columns, *[F.col(f"_large.{c}").alias(c) for c in added])
    others = marked.where(F.col("_large").isNull()).drop("_large").join(totals.where(~is_large), key, "left").select(*rows.columns, *added)
    return done.unionByName(others)
