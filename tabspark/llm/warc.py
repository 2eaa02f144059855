"""Web archives without repeated payloads.

Headers (page key, digest, length) are grouped by payload digest to find the
first page of every payload; later pages become ``revisit`` records that refer to
it and carry no body.  Archives are plain WARC 1.1 files written by Spark's text
writer, so they go to any store that Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.staging import broadcast_if_small, staged

PAGES_PER_FILE = 1000
FILE_BYTES = 1 << 30  # a file is read as one value, which Spark limits to 2 GB
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID_HEADER, _REFERS_HEADER = b"x-page-id", b"x-refers-to-page-id"
_READ_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _base32(sha1_hex: Column) -> Column:
    """Forty hexadecimal digits as 32 digits of the RFC 4648 alphabet."""
    parts = [F.lpad(F.conv(F.substring(sha1_hex, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``payload, payload_bytes, payload_digest, record_type, refers_to`` to ``pages(page_id, url, html)``.

    Among pages with equal payloads of at least ``min_bytes`` bytes the smallest
    ``page_id`` is the response; the others revisit it.  A null ``html`` is an empty
    payload.  Rows that repeat the first page's id are responses as well; a null
    ``page_id`` revisits the first page that has one, and is a response if none has.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("payload_digest", _base32(F.sha1(F.col("payload")))).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    firsts = rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select("payload_digest", "_first")
    repeats = (F.col("payload_bytes") >= min_bytes) & F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    # the table of repeated payloads is small beside the pages, whose bodies then need no shuffle
    firsts = broadcast_if_small(staged(firsts, "repeated-payloads"), F.lit(64))
    return rows.join(firsts, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest",
        F.when(repeats, "revisit").otherwise("response").alias("record_type"), F.when(repeats, F.col("_first")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, written_at: datetime | None = None) -> None:
    """Write one record per page to WARC files under ``path``; revisits keep their headers only.

    A file holds at most ``PAGES_PER_FILE`` pages.  Pages too long for that go to files of their own, of
    about ``FILE_BYTES`` at most or one page.
    """
    date = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = resolve_revisits(pages, min_bytes)
    eol, revisit = F.lit("\r\n"), F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))

    def header(name: str, value: Column) -> Column:
        """A header line, or nothing where the value is null."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, eol), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("payload_digest"))), header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to"), F.col("payload_digest")))),
        header(_ID_HEADER.decode(), F.col("page_id").cast("string")), header(_REFERS_HEADER.decode(), F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"), header("Content-Length", F.octet_length("block").cast("string")),
        eol, F.col("block"))
    # a record ends with two line ends, which the writer adds after every row
    records = rows.withColumn("block", block).select("payload_bytes", record.alias("value"))
    longest = pages.agg(F.max(F.octet_length(F.col("html").cast("string")))).first()[0] or 0
    usual = FILE_BYTES // PAGES_PER_FILE
    parts = [(records, PAGES_PER_FILE)]
    if longest > usual:
        parts = [(records.where(F.col("payload_bytes") <= usual), PAGES_PER_FILE), (records.where(F.col("payload_bytes") > usual), max(1, FILE_BYTES // longest))]
    for i, (part, most) in enumerate(parts):
        part.select("value").write.mode("append" if i else "errorifexists").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", most).text(path)


def _records(content: memoryview) -> Iterator[tuple]:
    raw, at = bytes(content), 0
    while at < len(raw):
        head_end = raw.index(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in raw[at:head_end].split(b"\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        start = head_end + 4
        end = start + int(fields[b"content-length"])
        body = raw.index(b"\r\n\r\n", start) + 4
        full_length = int(raw[start:body].rsplit(b"Content-Length: ", 1)[1])
        digest = fields[b"warc-payload-digest"].removeprefix(b"sha1:").decode()
        payload = None
        if fields[b"warc-type"] == b"response":
            payload = raw[body:end]
            if len(payload) != full_length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged record {fields[b'warc-record-id'].decode()}")
        yield (int(fields[_ID_HEADER]) if _ID_HEADER in fields else None, fields[b"warc-target-uri"].decode() if b"warc-target-uri" in fields else None,
               full_length, digest, fields[b"warc-type"].decode(), int(fields[_REFERS_HEADER]) if _REFERS_HEADER in fields else None, payload)
        at = end + 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the records written by ``write_archives``, checking every payload against its digest.

    A revisit has no payload of its own (null); ``payloads=False`` leaves all of them out.
    """
    columns = _READ_SCHEMA.split(", ")
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found = list(zip(*_records(content.as_buffer()), strict=True)) or [()] * len(columns)
                if not payloads:
                    found[-1] = (None,) * len(found[-1])
                yield pa.RecordBatch.from_arrays([pa.array(v, types[c.split()[1]]) for v, c in zip(found, columns, strict=True)], [c.split()[0] for c in columns])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, _READ_SCHEMA)
