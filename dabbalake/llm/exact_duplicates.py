"""Exact duplicates, found against an immutable snapshot of known texts.

Texts are equal if they are once each run of ASCII white space is one space.
A snapshot keeps one row per distinct text, dealt into buckets by digest, and a
binary fuse filter for each bucket. A new batch is grouped by digest on its
own; its digests then pass the filters, and only those that may be known are
looked up in the exact buckets, where the texts themselves are compared.

Null texts count as empty. Rows that share a document id and text share a
verdict. A row without an id is dropped if an equal text has one, else kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabbalake.llm.fuse_filter import FuseFilter
from dabbalake.llm.tables import bounded, stored

#: Distinct texts that one filter covers, about.
BUCKET_TEXTS = 20_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def grouped(digests: DataFrame) -> DataFrame:
    """One row per distinct text of a batch: digest, smallest id, number of rows."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """A filter for each of ``buckets`` buckets of the snapshot's digests."""

    def build(rows):
        made = FuseFilter.build(rows["key"].to_numpy().view(np.uint64))
        return rows.head(1)[["bucket"]].assign(seed=made.seed, segment=made.segment, segments=made.segments, table=made.table.tobytes())

    keyed = snapshot.select(F.xxhash64("digest").alias("key"))
    return keyed.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int")).groupBy("bucket").applyInPandas(build, "bucket int, seed long, segment long, segments long, table binary")


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``batch`` that the snapshot may hold.

    Each bucket's filter comes first in its task and the bucket's digests
    stream past it, so a task holds one filter at a time.
    """
    digests = batch.select(F.xxhash64("digest").alias("key"), "digest").withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
    missing = {name: F.lit(None).cast(kind) for name, kind in (("seed", "long"), ("segment", "long"), ("segments", "long"), ("table", "binary"))}
    rows = digests.withColumns(missing).unionByName(filters, allowMissingColumns=True)
    dealt = rows.repartition("bucket").sortWithinPartitions("bucket", F.col("table").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, None
        for batch in batches:
            bucket = np.asarray(batch.column("bucket"))
            is_filter = np.asarray(batch.column("table").is_valid())
            edges = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, np.flatnonzero(is_filter), np.flatnonzero(is_filter) + 1, [len(bucket)]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if is_filter[a]:
                    row = batch.slice(a, 1).to_pylist()[0]
                    current, known = row["bucket"], FuseFilter(row["seed"], row["segment"], row["segments"], np.frombuffer(row["table"], dtype=np.uint8))
                elif known is not None and bucket[a] == current:
                    part = batch.slice(a, b - a)
                    hit = known.may_hold(np.asarray(part.column("key")).view(np.uint64))
                    yield part.select(["digest"]).filter(pa.array(hit))

    return dealt.mapInArrow(run, "digest string")


def same_bytes(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """The matches (digest, known_id, new_id) whose two texts are equal byte for byte."""
    ids = stored(matches.select("digest", F.explode(F.array("known_id", "new_id")).alias("wanted_id")), "compared")
    found = texts.join(bounded(ids), F.col("doc_id") == F.col("wanted_id")).select("digest", normalised(F.col("text")).alias("text"))
    found = found.where(F.sha2("text", 256) == F.col("digest"))
    return found.groupBy("digest").agg((F.min("text") == F.max("text")).alias("equal")).where("equal").select("digest")


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    The older half of the documents, by id, is the snapshot; the other half is
    the batch that meets it. ``keep_id`` is the smallest id of equal texts.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    middle = texts.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    newer = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    digests = stored(texts.select("doc_id", newer.alias("newer"), F.sha2(normalised(F.col("text")), 256).alias("digest")), "digests")
    snapshot = stored(grouped(digests.where("not newer")), "snapshot")
    batch = stored(grouped(digests.where("newer")), "batch")
    buckets = max(1, -(-snapshot.count() // BUCKET_TEXTS))
    maybe = screen(batch, build_filters(snapshot, buckets), buckets)
    new = batch.select("digest", F.col("first_id").alias("new_id"), F.col("n").alias("new_n"))
    matches = stored(maybe.join(new, "digest").join(snapshot, "digest").select("digest", F.col("first_id").alias("known_id"), "new_id", (F.col("n") + F.col("new_n")).alias("total")), "matches")
    equal = same_bytes(matches, texts).withColumn("equal", F.lit(True))
    # a text known only from rows without an id can't be read again; its digest decides
    proven = matches.join(equal, "digest", "left").where("equal or known_id is null").select("digest", F.least("known_id", "new_id").alias("all_first"), "total")
    groups = snapshot.withColumn("newer", F.lit(False)).unionByName(batch.withColumn("newer", F.lit(True))).join(proven, "digest", "left")
    groups = groups.select("digest", "newer", F.coalesce("all_first", "first_id").alias("keep_id"), F.coalesce("total", "n").alias("group_size"))
    found = digests.join(groups, ["digest", "newer"])
    return found.select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), F.col("digest").alias("text_sha256"))
