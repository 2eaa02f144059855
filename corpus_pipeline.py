"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written as
Parquet before the next one reads it, so a lost executor costs one stage's task and not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.decontaminate import find_leaks
from tabspark.llm.language import UNKNOWN, predicted_languages
from tabspark.llm.packing import pack_documents
from tabspark.llm.passages import remove_repeats
from tabspark.llm.sketches import near_duplicates
from tabspark.llm.staging import broadcast_if_small, staged


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``; documents without an id stay."""
    rejected = staged(rejected.select("doc_id").where("doc_id is not null").distinct(), "rejected")
    return docs.join(broadcast_if_small(rejected, F.lit(24)), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in the language where it is unknown, if any document tells one to learn from."""
    found = predicted_languages(docs).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of edited copies: the one with the smallest id, if any has one.

    Where ids repeat or are missing, rows are told apart by a number of their own.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    numbered = docs.withColumn("_number", F.col("doc_id")) if rows == ids else staged(docs.withColumn("_number", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered.select(F.col("_number").alias("doc_id"), "text")).select(F.col("doc_id").alias("_number"), "component_id")
    groups = staged(groups.join(numbered.select("_number", "doc_id"), "_number"), "groups")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_number")).alias("first")).select("first._number")
    rejected = staged(groups.select("_number").join(kept, "_number", "left_anti"), "rejected")
    return numbered.join(broadcast_if_small(rejected, F.lit(24)), "_number", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document with nothing left goes."""
    cut = remove_repeats(docs)
    # a cut may part the bytes of one letter; what is left of such a letter goes too
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    left = cut.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string"))).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
