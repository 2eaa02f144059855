"""Change feeds: duplicate deliveries, late arrivals, current state and history.

Events are ordered per key by (event time, event id).  The newest event per
key is a grouped ``max`` of a struct, which combines map-side, so a key with a
huge number of changes never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.operators.dedupe import collapse_copies
from tabspark.operators.positions import with_group_ranks


def unique_events(events: DataFrame, event_id: str = "update_id", count_name: str | None = None) -> DataFrame:
    """One row per event id; copies of an id are identical deliveries."""
    return collapse_copies(events, event_id, count_name)


def late_events(events: DataFrame, happened: str = "changed_at", arrived: str = "received_at",
                threshold_seconds: float = 3600.0) -> DataFrame:
    """Events that arrived more than ``threshold_seconds`` after they happened."""
    delay = (F.unix_micros(arrived) - F.unix_micros(happened)) / 1e6
    return events.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > threshold_seconds)


def newest_events(events: DataFrame, key: str, values: Sequence[str], time: str = "changed_at",
                  event_id: str = "update_id", op: str = "op") -> DataFrame:
    """The newest event of each key by (time, event_id): key, time, event_id, op, values."""
    packed = F.max(F.struct(F.col(time), F.col(event_id), F.col(op), *[F.col(v) for v in values])).alias("_e")
    return events.groupBy(key).agg(packed).select(key, "_e.*")


def apply_changes(base: DataFrame, events: DataFrame, key: str, values: Sequence[str],
                  time: str = "changed_at", event_id: str = "update_id", op: str = "op",
                  delete: str = "delete", changed_name: str = "last_changed_at") -> DataFrame:
    """Current records after merging the events into ``base``.

    A key whose newest event is a delete is absent; an insert or update gives
    exactly that event's values; an untouched key keeps its base values with
    a null ``changed_name``.  Replaying events or their copies changes nothing.
    """
    newest = newest_events(events, key, values, time, event_id, op).select(
        key, F.struct(time, op, *values).alias("_e"))
    joined = base.select(key, F.struct(*values).alias("_b")).join(newest, key, "full")
    live = joined.where(F.col("_e").isNull() | (F.col(f"_e.{op}") != delete))
    picked = [F.when(F.col("_e").isNull(), F.col(f"_b.{v}")).otherwise(F.col(f"_e.{v}")).alias(v) for v in values]
    return live.select(key, *picked, F.col(f"_e.{time}").alias(changed_name))


def change_history(base: DataFrame, events: DataFrame, key: str, values: Sequence[str],
                   time: str = "changed_at", event_id: str = "update_id", op: str = "op",
                   delete: str = "delete") -> DataFrame:
    """Every version of every key with its validity interval.

    Base rows are version 0 (valid from null); each event opens version
    1, 2, ... in (time, event_id) order.  Versions are ranked by a global
    sort and the next version is found by an equi-join on (key, version + 1),
    so no per-key window is needed.
    """
    ranked = with_group_ranks(events, [key], [time, event_id], "version")
    ev = ranked.select(
        key, F.col("version").cast("int").alias("version"), F.col(event_id).alias("update_id"), F.col(op).alias("op"),
        (F.col(op) == delete).alias("is_deleted"), F.col(time).alias("valid_from"),
        *[F.when(F.col(op) != delete, F.col(v)).alias(v) for v in values],
    )
    zero = base.select(
        key, F.lit(0).alias("version"), F.lit(None).cast("bigint").alias("update_id"), F.lit(None).cast("string").alias("op"),
        F.lit(False).alias("is_deleted"), F.lit(None).cast(events.schema[time].dataType).alias("valid_from"), *values,
    )
    versions = zero.unionByName(ev)
    nxt = ev.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    out = versions.join(nxt, [key, "version"], "left")
    return out.select(key, "version", "update_id", "op", "is_deleted", "valid_from", "valid_to", *values)
