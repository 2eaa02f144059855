"""Global row positions without a single-partition window.

A window with no partition (or partitioned by a binary label) sends the whole
table to one task.  Here the table is range-partitioned by the sort order,
each partition counts its rows, the running offsets of those counts (one row
per partition, so a proven small table) are broadcast, and every row adds its
index inside its partition.  The sorted frame is checkpointed so the
positions stay the same if an executor is lost and a stage is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.session import checkpoint_root

_PART = "_tab_part"
_MID = "_tab_mid"


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first"))
    offsets = counts.select(
        _PART, "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("_offset") + (F.col(_MID) - F.col("_first")) + 1)
        .drop(_PART, _MID, "_first", "_offset")
    )


def with_group_ranks(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based rank of each row inside its group.

    The rows are placed globally by (groups, order); a group's first position
    comes from a grouped minimum, so a group holding a large share of the
    rows is still spread over many tasks.
    """
    placed = with_positions(df, [*groups, *order], "_tab_pos")
    firsts = placed.groupBy(*groups).agg(F.min("_tab_pos").alias("_tab_first")).select(
        *[F.col(g).alias(f"_tab_g{i}") for i, g in enumerate(groups)], "_tab_first")
    cond = [F.col(g).eqNullSafe(F.col(f"_tab_g{i}")) for i, g in enumerate(groups)]
    return (
        placed.join(firsts, cond)
        .withColumn(name, F.col("_tab_pos") - F.col("_tab_first") + 1)
        .drop("_tab_pos", "_tab_first", *[f"_tab_g{i}" for i in range(len(groups))])
    )
