"""CSV files with a header: written from a table, and read with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.session import made_here
from tabspark.sources.csv_lines import NULL_TOKENS


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as CSV files with a header line under ``path``.

    ``replace`` lets a rerun replace a folder this process created earlier;
    any other existing folder is left alone and the write fails.
    """
    if replace and not made_here(path):
        raise ValueError(f"refusing to replace {path}: it was not created by this run")
    df.write.mode("overwrite" if replace else "errorifexists").option("header", True).option("escape", '"').csv(path)


def _ends_with_return(spark: SparkSession, path: str) -> bool:
    """Whether lines end with a carriage return and a line feed, told by the first header."""
    header = spark.read.option("lineSep", "\n").text(path).first()
    return header is not None and header.value.endswith("\r")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: Sequence[str] = NULL_TOKENS, line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header using an explicit schema; quotes inside quoted fields are doubled.

    A field that is one of ``null_tokens``, quoted or not, is missing, and so is a value that does not
    fit its type.  All other text comes back as it is, edge white space and line breaks included; only a
    carriage return that ends the last field of a row is taken for a part of the line's end.  Files whose header
    differs from ``schema``, or whose lines end otherwise than in the first file, raise an error.

    With ``line_breaks`` every file is read by one task, since a line may end inside a field.  Without it
    large files are split.
    """
    names = schema.names
    reader = spark.read.option("header", True).option("enforceSchema", False).option("escape", '"').option("maxCharsPerColumn", -1)
    returned = False
    if line_breaks:
        # the reader would otherwise turn the line ends inside fields into those of the file
        reader, returned = reader.option("multiLine", True).option("lineSep", "\n"), _ends_with_return(spark, path)
    stored = [*names[:-1], names[-1] + "\r"] if returned else names
    rows = reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in stored])).csv(path).toDF(*names)
    if returned:
        rows = rows.withColumn(names[-1], F.regexp_replace(names[-1], "\r\\z", ""))
    return rows.select(*[F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_pair(spark: SparkSession, train: str, score: str, schema: T.StructType, label: str) -> tuple[DataFrame, DataFrame]:
    """Read labelled rows, and rows to score, whose files have the same columns but for ``label``."""
    unlabelled = T.StructType([f for f in schema.fields if f.name != label])
    return read_csv(spark, train, schema), read_csv(spark, score, unlabelled)
