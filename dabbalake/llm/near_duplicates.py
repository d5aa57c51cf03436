"""Near-duplicate documents: weighted Jaccard similarity of five-word shingles.

BagMinHash signatures are cut into bands. Documents that share a band are
candidates; each is compared with one central member of its band, whole text
against whole text, and verified links are joined into classes. Exact copies
(equal words) are taken together before, so they cost one signature row each
and no comparison.

Bands that still hold several classes are compared with another member once
more. This joins the large classes, and no step lists more pairs than the bands
have members. What is left gets an exact search: whatever two documents of a
band are similar enough share one of their rarest shingles, so those that do are
compared as well. No two similar documents of a band stay apart, and all pairs
of a band are never listed.

A text of fewer than five words has one shingle, all of its words. Texts
without words, null ones too, are copies of each other. A class is named by its
smallest document id. Rows without an id take the class of their copies and
link nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabbalake.llm import words
from dabbalake.llm.bag_min_hash import bands, signature
from dabbalake.llm.tables import bounded, stored
from dabbalake.operators.components import connected_components

SIMILARITY = 0.8
BANDS, ROWS = 28, 7  # a pair at 0.8 shares no band once in 700 times, at 0.85 once in 40,000
#: Comparisons with one member of each band before the exact search.
STEPS = 2


def shingles(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text's words and how often each occurs."""
    size = min(words.SHINGLE, max(1, len(hashes)))
    return np.unique(words.shingle_hashes(hashes, size), return_counts=True)


def sketches(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, a digest of the words and the band keys of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1)):
                starts, ends, edges = words.word_spans(data, offsets)
                hashes = words.span_hashes(data, starts, ends)
                digests, keys = [], []
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    digests.append(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest())
                    keys.append(bands(signature(*shingles(hashes[a:b]), BANDS * ROWS), ROWS).tobytes())
                ids = batch.column(0).slice(first, end - first).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(digests, pa.binary()), pa.array(keys, pa.binary())], ["doc_id", "digest", "bands"])

    return docs.select(docs[id_column], docs[text_column]).mapInArrow(run, "doc_id long, digest binary, bands binary")


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts, from their shingles."""
    (x, n), (y, m) = a, b
    total = int(n.sum() + m.sum())
    if not total:
        return 1.0
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / (total - both)


def _shingles_of(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = words.text_bytes(pa.array([text.as_py()], pa.string()))
    starts, ends, _ = words.word_spans(data, offsets)
    return shingles(words.span_hashes(data, starts, ends))


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough; ``texts`` has doc_id and text.

    The last join leaves the pairs of one b side by side, so its shingles are mostly computed once.
    """
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            close = []
            for b, x, y in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if b != last:
                    last, held = b, _shingles_of(y)
                close.append(overlap(_shingles_of(x), held) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def beside_centre(members: DataFrame, label: DataFrame, step: int) -> DataFrame:
    """Pairs (a, b) of each bucket's documents and one member b of another class: first the one that meets most documents, later any other."""
    rank = F.col("met") if step == 0 else F.xxhash64("doc", F.lit(step))
    named = members.join(label, "doc")
    centres = named.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.max(F.struct(rank.alias("rank"), "doc", "class")).alias("top"))
    centres = centres.where("low < high").select("bucket", F.col("top.doc").alias("b"), F.col("top.class").alias("b_class"))
    return named.join(centres, "bucket").where("class <> b_class").select(F.col("doc").alias("a"), "b").distinct()


def elements(texts: DataFrame) -> DataFrame:
    """doc, its number of shingles and a hash of each; the second and later copies of a shingle in a text have hashes of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in words.chunks(batch.column(1)):
                starts, ends, edges = words.word_spans(data, offsets)
                hashes = words.span_hashes(data, starts, ends)
                for row, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True), first):
                    distinct, counts = shingles(hashes[a:b])
                    size = int(counts.sum())
                    copy = np.arange(size) - np.repeat(np.cumsum(counts) - counts, counts)
                    keys = words.mix(np.repeat(distinct, counts) + words.mix(copy.astype(np.uint64)))
                    docs = np.full(size, batch.column(0)[row].as_py(), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.full(size, size, np.int64)), pa.array(keys.view(np.int64))], ["doc", "size", "element"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc long, size long, element long")


def apart(members: DataFrame, label: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different classes, among them every similar enough pair that shares a bucket.

    With the shingles of all texts in one order, rarest first, the first one
    that two similar texts share comes early in both: enough must follow it to
    make up their overlap. Of two classes in a bucket one is not the largest
    there, so only documents outside the largest class look for partners.
    """
    held = members.join(label, "doc").groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"))
    mixed = held.groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("top"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    mixed = bounded(stored(mixed.select("bucket", F.col("top.class").alias("largest")), "mixed"))
    left = members.join(label, "doc").join(mixed, "bucket").groupBy("doc", "class").agg(F.max(F.col("class") != F.col("largest")).alias("seeks"))
    left = stored(left, "apart")
    found = stored(elements(texts.join(bounded(left.select("doc")), F.col("doc_id") == F.col("doc"), "left_semi")), "elements")
    common = found.groupBy("element").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    # shingles of one text only come first and find no partner
    placed = found.join(common, "element", "left").withColumn("nth", F.row_number().over(Window.partitionBy("doc").orderBy(F.col("uses").asc_nulls_first(), "element")))
    early = placed.where("uses > 1").where(F.col("nth") <= (1 - similarity) * F.col("size") + 1 + 1e-6)
    early = stored(early.join(left, "doc").select("element", "doc", "class", "seeks", "size", (F.col("size") - F.col("nth")).alias("after")), "early")
    x, y = early.where("seeks").alias("x"), early.alias("y")
    shared = 1 + F.least("x.after", "y.after")
    enough = shared * (1 + similarity) >= similarity * (F.col("x.size") + F.col("y.size")) - 1e-6
    pairs = x.join(y, (F.col("x.element") == F.col("y.element")) & (F.col("x.class") != F.col("y.class")) & enough)
    return pairs.select(F.greatest("x.doc", "y.doc").alias("a"), F.least("x.doc", "y.doc").alias("b")).distinct()


def classes(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, class_id (the smallest id of its near-duplicates) and kept (it is that document) for each row."""
    sketched = stored(sketches(docs, id_column, text_column), "sketches")
    copies = sketched.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    places = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    # a band's number and key make one bucket
    in_band = copies.where("first_id is not null").select(F.col("first_id").alias("doc"), "bands", places.alias("band"))
    in_band = in_band.select("doc", F.xxhash64("band", F.expr("substring(bands, 8 * band + 1, 8)")).alias("bucket"))
    shared = stored(in_band.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "buckets")
    members = in_band.join(bounded(shared), "bucket")
    central = members.groupBy("doc").agg(F.sum(F.col("size") - 1).alias("met"))
    members = stored(members.select("bucket", "doc").join(central, "doc"), "members")

    wanted = bounded(stored(members.select("doc").distinct(), "candidates"))
    source = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    texts = stored(source.join(wanted, F.col("doc_id") == F.col("doc"), "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")), "texts")

    label = members.select("doc").distinct().withColumn("class", F.col("doc"))
    links = None
    for step in range(STEPS + 1):
        pairs = beside_centre(members, label, step) if step < STEPS else apart(members, label, texts, similarity)
        found = stored(verified(pairs, texts, similarity), "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        joined = stored(connected_components(links), "classes")
        label = members.select("doc").distinct().join(joined, F.col("doc") == F.col("node"), "left").select("doc", F.coalesce("component", "doc").alias("class"))

    named = copies.select("digest", "first_id")
    if links is not None:
        named = named.join(joined, F.col("first_id") == F.col("node"), "left").select("digest", F.coalesce("component", "first_id").alias("first_id"))
    found = sketched.select("doc_id", "digest").join(named, "digest")
    return found.select("doc_id", F.col("first_id").alias("class_id"), F.coalesce(F.col("doc_id") == F.col("first_id"), F.lit(False)).alias("kept"))
