"""A content-addressed web archive.

Each page becomes a WARC record. Payloads lie apart from the records and are
stored once per strong digest (SHA-256); the exact record headers are a table
of their own. A record is put together again by joining its header with its
payload, whose digest is checked on reading.

Of records with equal payloads the one with the largest id is the response,
the others revisit it. Null payloads count as empty, null URLs as an empty
target. Rows that share an id and a payload are all responses if that id is the
largest. Extra columns are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The digits that ``conv`` writes in base 32, and those of RFC 4648.
RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as bare upper-case base32: four times 40 bits, each eight digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), RADIX_DIGITS, BASE32_DIGITS)


def write(pages: DataFrame, out: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", captured: dt.datetime | None = None) -> None:
    """Writes ``out``/headers (one exact record header per page) and ``out``/payloads (each distinct payload once).

    ``captured`` is when the pages were fetched, now by default; a time without a zone is UTC.
    """
    captured = captured or dt.datetime.now(dt.timezone.utc)
    date = (captured.astimezone(dt.timezone.utc) if captured.tzinfo else captured).strftime("%Y-%m-%dT%H:%M:%SZ")
    spark = pages.sparkSession
    rows = pages.select(
        pages[id_column].cast("long").alias("page_id"),
        F.coalesce(pages[url_column], F.lit("")).alias("url"),
        F.coalesce(pages[payload_column].cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    digested = rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.length("payload").cast("long").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    digested.write.parquet(f"{out}/digests")
    records = spark.read.parquet(f"{out}/digests")
    responses = records.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    linked = records.join(responses, "digest")
    revisit = F.col("page_id") != F.col("response_id")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("response_id").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    ]
    linked.select("page_id", F.concat_ws("\r\n", *lines).alias("header"), "digest").write.parquet(f"{out}/headers")
    # the rows that bring a payload in: all but the revisits
    copies = linked.where(revisit).select("page_id", "digest")
    first = rows.withColumn("digest", F.sha2("payload", 256)).join(copies, ["page_id", "digest"], "left_anti")
    first.select("digest", "payload").write.option("compression", "zstd").parquet(f"{out}/payloads")


def payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads with their size and SHA-1 taken from the bytes read; a damaged payload raises an error."""
    found = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    size = F.when(intact, F.length("payload").cast("long")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("long"))
    return found.select("digest", "payload", size.alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))


def headers(spark: SparkSession, path: str) -> DataFrame:
    """Each record's fields, read from its header text."""
    found = spark.read.parquet(f"{path}/headers")

    def value(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))

    return found.select(
        value(r"WARC-Record-ID: <urn:page:(-?\d*)>").cast("long").alias("page_id"),
        value(r"WARC-Type: (\w+)").alias("record_type"),
        value(r"WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        "header",
        "digest",
    )


def records(spark: SparkSession, path: str) -> DataFrame:
    """Every record again: its fields, exact header and full payload (for revisits that of the response)."""
    return headers(spark, path).join(payloads(spark, path).dropDuplicates(["digest"]), "digest")


def serialised(spark: SparkSession, path: str) -> DataFrame:
    """page_id and record, the bytes of each whole WARC record: header, block and the two line ends that close it. A revisit has no block."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records(spark, path).select("page_id", F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"))
