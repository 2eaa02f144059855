"""Change-feed jobs over the scoring manifest: duplicates, late events, current state, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.operators import changes
from tabspark.plans.prepare import KEY
from tabspark.session import run_folder
from tabspark.sources import tables
from tabspark.sources.tables import RECORD_COLUMNS, save_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.unique_events(tables.manifest_updates(spark, data_dir))


def dedupe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change event with its number of deliveries."""
    return changes.unique_events(tables.manifest_updates(spark, data_dir), "update_id", "n_deliveries")


DEDUPE_UPDATES_SQL = "SELECT *, CAST(count(*) AS INTEGER) AS n_deliveries FROM manifest_updates GROUP BY ALL"


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events that arrived more than one hour after they happened."""
    return changes.late_events(_events(spark, data_dir)).select(
        "update_id", KEY, "op", "changed_at", "received_at", "delay_seconds")


LATE_UPDATES_SQL = """SELECT DISTINCT update_id, passenger_id, op, changed_at, received_at,
  (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay_seconds
FROM manifest_updates WHERE (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 > 3600"""


def current_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.apply_changes(tables.manifest(spark, data_dir), _events(spark, data_dir), KEY, list(RECORD_COLUMNS))


def apply_manifest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger's current record after merging the change feed; the table is written."""
    return save_table(current_manifest(spark, data_dir), f"{run_folder(spark, 'apply_manifest_updates')}/current")


_COLS = ", ".join(RECORD_COLUMNS)
APPLY_MANIFEST_UPDATES_SQL = f"""WITH e AS (SELECT DISTINCT * FROM manifest_updates),
last AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT passenger_id, {", ".join(f"CASE WHEN l.passenger_id IS NULL THEN m.{c} ELSE l.{c} END AS {c}" for c in RECORD_COLUMNS)},
       l.changed_at AS last_changed_at
FROM manifest m FULL JOIN last l USING (passenger_id)
WHERE l.passenger_id IS NULL OR l.op <> 'delete'"""


def manifest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record version of every manifest passenger with its validity interval; the table is written."""
    history = changes.change_history(tables.manifest(spark, data_dir), _events(spark, data_dir), KEY, list(RECORD_COLUMNS))
    return save_table(history, f"{run_folder(spark, 'manifest_history')}/history")


MANIFEST_HISTORY_SQL = f"""WITH e AS (SELECT DISTINCT * FROM manifest_updates),
v AS (
  SELECT passenger_id, 0 AS version, CAST(NULL AS BIGINT) AS update_id, CAST(NULL AS VARCHAR) AS op, false AS is_deleted,
         CAST(NULL AS TIMESTAMPTZ) AS valid_from, {_COLS} FROM manifest
  UNION ALL
  SELECT passenger_id, CAST(row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at, update_id) AS INTEGER), update_id, op,
         op = 'delete', changed_at, {", ".join(f"CASE WHEN op <> 'delete' THEN {c} END" for c in RECORD_COLUMNS)} FROM e)
SELECT passenger_id, CAST(version AS INTEGER) AS version, update_id, op, is_deleted, valid_from,
       lead(valid_from) OVER (PARTITION BY passenger_id ORDER BY version) AS valid_to, {_COLS}
FROM v"""
