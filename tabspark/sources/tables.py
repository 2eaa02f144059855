"""Reading the study's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PASSENGER_COLUMNS = (
    "passenger_id", "survived", "pclass", "name", "sex", "age",
    "sibsp", "parch", "ticket", "fare", "cabin", "embarked",
)
RECORD_COLUMNS = tuple(c for c in PASSENGER_COLUMNS if c not in ("passenger_id", "survived"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest")


def manifest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_updates")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_grid")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading back cuts the lineage, so later steps start from stored rows.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
