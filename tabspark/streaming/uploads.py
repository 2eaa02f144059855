"""Streaming ingest of uploaded CSV files.

Files arrive whole as (file_name, line_no, text) rows.  Each batch is parsed
as in batch reading; good records and rejects are appended to their tables
together with the names of the files they came from.  A file name already
ingested is skipped, and readers drop repeated (file, line) rows, so a batch
re-run after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabspark.sources.csv_lines import good_records, parse_lines, rejected_records


def _seen_files(spark: SparkSession, registry: str) -> DataFrame | None:
    """Names in the registry, or nothing before its first batch; any other fault in reading it ends the batch."""
    try:
        return spark.read.schema("file_name string, batch_id bigint").parquet(registry).select("file_name").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_uploads(lines: DataFrame, good: str, bad: str, registry: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Parse arriving upload files into the good-record and quarantine tables."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _seen_files(spark, registry)
        fresh = batch if seen is None else batch.join(seen, "file_name", "left_anti")
        parsed = parse_lines(fresh).persist()
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        good_records(parsed).select("*", tag).write.mode("append").parquet(good)
        rejected_records(parsed).select("*", tag).write.mode("append").parquet(bad)
        fresh.select("file_name").distinct().select("file_name", tag).write.mode("append").parquet(registry)
        parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested(spark: SparkSession, table: str) -> DataFrame:
    """Rows of an ingest table, one per (file, line)."""
    return spark.read.parquet(table).drop("batch_id").dropDuplicates(["file_name", "line_no"])
