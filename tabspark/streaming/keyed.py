"""Keyed tables that a stream keeps up to date, batch by batch.

Keys are dealt to buckets.  A batch writes to a folder of its own, and then names that
folder in the table's index.  It lays only its changes over the buckets it touches: a reader takes the last whole bucket and the layers since, and a bucket
with many layers is written anew.  No file is ever changed, so readers are not disturbed,
and a batch that runs again after a failure leaves the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 32
LAYERS = 16  # over a whole bucket, before it is written anew
_BUCKET = "_bucket"


def _touched(rows: DataFrame, key: str) -> list[int]:
    return [r[0] for r in _dealt(rows, key).select(_BUCKET).distinct().collect()]


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(_BUCKET, F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))


def _store(rows: DataFrame, table: str, key: str, batch_id: int, buckets: Sequence[int], whole: bool = True) -> None:
    folder = f"{table}/rows/{batch_id}-{uuid.uuid4().hex[:12]}"
    # rebalancing splits a bucket that holds far more rows than others
    _dealt(rows, key).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(folder)
    named = rows.sparkSession.createDataFrame([(b, batch_id, folder, whole) for b in buckets], "bucket int, batch_id long, folder string, whole boolean")
    named.coalesce(1).write.mode("append").parquet(f"{table}/index")


def create_keyed(rows: DataFrame, table: str, key: str) -> None:
    """Start a table at a new path with the given rows."""
    rows.limit(0).coalesce(1).write.parquet(f"{table}/columns")
    _store(rows, table, key, -1, _touched(rows, key))


def _layers(spark: SparkSession, table: str) -> dict[int, list[str]]:
    """The folders that make up each bucket: the last whole one, and the changes since."""
    found: dict[int, list[str]] = {}
    for r in sorted(spark.read.parquet(f"{table}/index").collect(), key=lambda r: (r.batch_id, r.whole, r.folder)):
        found[r.bucket] = [r.folder] if r.whole else [*found.get(r.bucket, []), r.folder]
    return found


def read_keyed(spark: SparkSession, table: str, buckets: Sequence[int] | None = None) -> DataFrame:
    """The table as its last batch left it, or only some of its buckets; with layers, a key may have a row in each."""
    paths = [f"{folder}/{_BUCKET}={bucket}" for bucket, folders in _layers(spark, table).items() if buckets is None or bucket in buckets for folder in folders]
    return spark.read.schema(spark.read.parquet(f"{table}/columns").schema).parquet(f"{table}/columns", *paths)


def layer_keyed(changes: DataFrame, table: str, key: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Lay ``changes`` over the table; ``merge`` makes one row per key of all layers, in any order and with copies."""
    layers, buckets = _layers(changes.sparkSession, table), _touched(changes, key)
    if buckets:
        _store(changes, table, key, batch_id, buckets, whole=False)
    full = [b for b in buckets if len(layers.get(b, [])) >= LAYERS]
    if full:
        _store(merge(read_keyed(changes.sparkSession, table, full)), table, key, batch_id, full)
