"""A content-addressed archive of web records.

Payload bytes are stored once, under their SHA-256 digest; the exact record
headers are stored apart, one row for each page. ``read_records`` joins the two
and gives each original record back, after checking the payload's digest.

Null payloads are empty ones. Pages with equal payloads of at least
``min_shared`` bytes are one response (that with the largest id) and revisits of
it; all other pages are responses. Repeated page ids stay separate records. An
empty table gives an empty archive. Extra columns are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED = 1000
END = "\r\n"


def _header(page_id: Column, url: Column, kind: Column, refers_to: Column, sha1: Column, length: Column, date: str) -> Column:
    """The header block of a WARC 1.0 record, up to and with its empty line. It is that
    of the whole record, so a revisit states the length of its payload too."""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    record_id = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.0{END}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", record_id(page_id)),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace(url, r"[\r\n]+", "%0A")), F.lit("")),
        F.coalesce(line("WARC-Refers-To", record_id(refers_to)), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", length.cast("string")),
        F.lit(END),
    ).cast("binary")


def write_archive(
    pages: DataFrame, path: str, min_shared: int = MIN_SHARED, captured: dt.datetime | None = None
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as the tables ``payloads`` and
    ``headers`` under ``path``. Records are dated ``captured`` (UTC), by default now.

    Equal payloads are reduced in each task before the shuffle, so a page copied
    without end costs one row a task.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    once = keyed.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("page_id").alias("newest"))
    once.write.option("compression", "zstd").parquet(f"{path}/payloads")

    newest = spark.read.parquet(f"{path}/payloads").select("digest", "newest")
    records = keyed.select(
        "page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("length")
    ).join(newest, "digest")
    revisits = (F.col("length") >= min_shared) & (F.col("page_id") != F.col("newest"))
    header = _header(
        F.col("page_id"),
        F.col("url"),
        F.when(revisits, "revisit").otherwise("response"),
        F.when(revisits, F.col("newest")),
        F.col("sha1"),
        F.col("length"),
        (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    records.select("page_id", "digest", header.alias("header")).write.option("compression", "zstd").parquet(
        f"{path}/headers"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each archived page: ``record``, its whole record rebuilt from header and
    payload, and what that record says and holds.

    The payload is what the record's own length marks in it. One whose bytes don't match
    the header's digest fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", "payload")
    headers = spark.read.parquet(f"{path}/headers")
    record = F.concat("header", "payload", F.lit(END + END).cast("binary"))
    text = F.col("header").cast("string")
    field = lambda pattern: F.regexp_extract(text, pattern, 1)
    rebuilt = headers.join(payloads, "digest").select(
        "page_id",
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        F.nullif(field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>"), F.lit("")).cast("long").alias("refers_to"),
        field(r"\r\nWARC-Payload-Digest: sha1:(\w+)").alias("stated"),
        F.substring(record, F.octet_length("header") + 1, field(r"\r\nContent-Length: (\d+)").cast("int")).alias("payload"),
        record.alias("record"),
    )
    damaged = F.raise_error(F.concat(F.lit("damaged record of page "), F.col("page_id").cast("string"))).cast("string")
    return rebuilt.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.sha1("payload") == F.col("stated"), F.col("stated")).otherwise(damaged).alias("payload_digest"),
        "record_type",
        "refers_to",
        "payload",
        "record",
    )
