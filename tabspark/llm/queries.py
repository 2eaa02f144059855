"""The operators applied to whole tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.counts import apply_edits, count_tokens
from tabspark.llm.decontaminate import find_leaks
from tabspark.llm.forest import near_duplicate_vectors
from tabspark.llm.language import predicted_languages
from tabspark.llm.mixing import mix_sources
from tabspark.llm.packing import pack_documents
from tabspark.llm.passages import remove_repeats
from tabspark.llm.search import best_documents
from tabspark.llm.shards import kd_shards
from tabspark.llm.sketches import near_duplicates
from tabspark.llm.toxicity import toxic_documents
from tabspark.llm.warc import read_archives, write_archives
from tabspark.session import run_folder

SHARDS = 40


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives that store each payload once, and list the records read back."""
    path = run_folder(spark, "archives")
    write_archives(_table(spark, sf_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents to shards of near-equal bytes, so that a shard holds documents with similar metadata."""
    axes = {"language": F.pmod(F.xxhash64("lang"), F.lit(1009)), "source": F.pmod(F.xxhash64("source"), F.lit(1009)),
            "length": F.log1p(F.coalesce(F.length("text"), F.lit(0)))}
    return kd_shards(_table(spark, sf_dir, "documents"), axes, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, neighbours in vocabulary side by side."""
    return pack_documents(_table(spark, sf_dir, "documents"), with_ids=False).drop("ids")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the documents that are edited copies of others, and the one to keep of each group."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs more than once among all documents."""
    return remove_repeats(_table(spark, sf_dir, "documents")).select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a reader trained on the labelled ones."""
    return toxic_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def languages_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from its bytes."""
    return predicted_languages(_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")).select("doc_id", "held_out", "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain, also with other numbers and names."""
    return find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the embeddings of one label that point almost the same way."""
    return near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def documents_for_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the documents whose words suit each benchmark item best."""
    return best_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources of all documents to target weights; documents labelled as good are taken before others."""
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    quality = _table(spark, sf_dir, "labels").select("doc_id", weight.alias("weight"))
    return mix_sources(_table(spark, sf_dir, "documents"), quality).select("doc_id", "size", "source_size", "target", "taken")


def recounted_drafts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every draft before and after its edits; edits that do not fit the text are skipped."""
    drafts = _table(spark, sf_dir, "drafts").select(F.col("draft_id").alias("doc_id"), "text")
    edits = _table(spark, sf_dir, "draft_edits").select(
        F.col("draft_id").alias("doc_id"), F.col("edit_id").alias("turn"), F.col("place").alias("position"), "removed", "inserted")
    counted = count_tokens(drafts).withColumn("tokens_before", F.col("n_tokens"))
    return apply_edits(counted, edits, clip=False).select(
        F.col("doc_id").alias("draft_id"), F.col("n_applied").alias("edits_applied"), "tokens_before", F.col("n_tokens").alias("tokens_after"))
