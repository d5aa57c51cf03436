"""Lines that many documents share, dropped from all of them.

A line counts by its key: without white space at either end, A to Z in lower
case. Keys are kept as hashes in sorted runs, each with the number of documents
that hold it. Documents come in batches. What the runs already hold often enough
is settled: a merging anti-join takes it out of a new batch, and the rest
becomes a run of its own. Whenever a level has ``FANOUT`` runs they are merged
into one of the next level, so a corpus of n batches has about log n runs.

A hash has 64 bits; among 10**11 lines and 10**8 shared ones about one line in
the whole corpus is taken for another.

Null and empty texts are one empty line, and lines without a visible character
have no key and always stay. A document counts once for a line, however often it
holds it; repeated rows count as documents of their own. Extra columns are
ignored, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabbalake.llm import words
from dabbalake.llm.tables import bounded, stored
from dabbalake.sources.lake import read_if_stored

#: A line in this many documents is dropped.
MIN_DOCUMENTS = 10
#: Runs of one level that are merged into one of the next.
FANOUT = 3
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass(frozen=True)
class Lines:
    """The lines of a chunk of texts, in order."""

    data: np.ndarray  # the texts, each closed by a line feed
    edges: np.ndarray  # start of each line, then the end of the bytes
    owner: np.ndarray  # text of each line
    keyed: np.ndarray  # lines with a visible character
    keys: np.ndarray  # hashes of those


def lines_of(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Splits the texts that ``offsets`` cut out of ``data`` at line feeds."""
    data = np.insert(data, offsets[1:], 10)
    closes = np.flatnonzero(data == 10)
    edges = np.append(0, closes + 1)
    owner = np.searchsorted(offsets[1:] + np.arange(len(offsets) - 1), closes)
    visible = np.flatnonzero(~words.IS_SPACE[data])
    first, last = np.searchsorted(visible, edges[:-1]), np.searchsorted(visible, edges[1:])
    keyed = np.flatnonzero(last > first)
    keys = words.span_hashes(LOWER[data], visible[first[keyed]], visible[last[keyed] - 1] + 1)
    return Lines(data, edges, owner, keyed, keys.view(np.int64))


def keys(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and distinct line key: doc_id, text_hash (a hash of the whole text) and key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in words.chunks(batch.column(1)):
                found = lines_of(data, offsets)
                owner = found.owner[found.keyed]
                order = np.lexsort((found.keys, owner))
                fresh = np.ones(len(order), bool)
                fresh[1:] = (np.diff(owner[order]) != 0) | (np.diff(found.keys[order]) != 0)
                order = order[fresh]
                rows = pa.array(owner[order] + first)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(2).take(rows), pa.array(found.keys[order])], ["doc_id", "text_hash", "key"])

    source = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return source.withColumn("text_hash", F.xxhash64("text")).mapInArrow(run, "doc_id long, text_hash long, key long")


@dataclass(frozen=True)
class Run:
    """A sorted run of (key, n) in its own folder, and the batches whose lines it holds."""

    level: int
    path: str
    batches: list[str]


def live_runs(spark: SparkSession, folder: str) -> tuple[int, list[Run]]:
    """The number of the last finished step in ``folder`` and the runs that it left."""
    found = read_if_stored(spark, f"{folder}/steps")
    if found is None:
        return 0, []
    rows = found.collect()  # a few runs a step
    last = max(row["step"] for row in rows)
    return last, [Run(row["level"], row["path"], row["batches"]) for row in rows if row["step"] == last]


def totals(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Documents of each key over several runs."""
    return spark.read.schema("key long, n long").parquet(*[run.path for run in runs]).groupBy("key").agg(F.sum("n").alias("n"))


def _write_run(counted: DataFrame, path: str) -> None:
    counted.select("key", "n").repartitionByRange("key").sortWithinPartitions("key").write.mode("overwrite").parquet(path)


def add(found: DataFrame, folder: str, batch: str, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT) -> None:
    """Adds one batch of ``keys`` to the runs in ``folder``; a batch added before changes nothing.

    The list of runs is written last, so a step that failed half-way is done again as a whole.
    """
    spark = found.sparkSession
    step, runs = live_runs(spark, folder)
    if any(batch in run.batches for run in runs):
        return
    counted = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    if runs:
        settled = totals(spark, runs).where(F.col("n") >= min_documents)
        counted = counted.join(settled.select("key").hint("merge"), "key", "left_anti")
    step, level = step + 1, 0
    fresh = Run(0, f"{folder}/runs/{step}-0", [batch])
    _write_run(counted, fresh.path)
    runs.append(fresh)
    while len(full := [run for run in runs if run.level == level]) >= fanout:
        merged = Run(level + 1, f"{folder}/runs/{step}-{level + 1}", sum((run.batches for run in full), []))
        _write_run(totals(spark, full), merged.path)
        runs, level = [run for run in runs if run.level != level] + [merged], level + 1
    rows = [(run.level, run.path, run.batches) for run in runs]
    spark.createDataFrame(rows, "level int, path string, batches array<string>").coalesce(1).write.mode("overwrite").parquet(f"{folder}/steps/step={step}")


def shared_lines(spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keys of the lines that at least ``min_documents`` documents of all batches hold."""
    _, runs = live_runs(spark, folder)
    return totals(spark, runs).where(F.col("n") >= min_documents).select("key")


def drop(docs: DataFrame, found: DataFrame, shared: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_lines, n_dropped and the text without its ``shared`` lines, for each row of ``docs``; ``found`` are their ``keys``."""
    marked = found.join(shared, "key").groupBy(F.col("doc_id").alias("m_doc"), F.col("text_hash").alias("m_hash")).agg(F.collect_set("key").alias("dropped"))
    source = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("m_doc")) & (F.xxhash64("text") == F.col("m_hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1)):
                lines = lines_of(data, offsets)
                gone = np.zeros(len(lines.owner), bool)
                edges = np.searchsorted(lines.owner[lines.keyed], np.arange(end - first + 1))
                whole = np.searchsorted(lines.owner, np.arange(end - first + 1))
                texts = []
                for row, keys in enumerate(batch.column(2).slice(first, end - first)):
                    a, b = int(offsets[row]), int(offsets[row + 1])
                    if not keys.is_valid:
                        texts.append(data[a:b].tobytes())
                        continue
                    i, j = edges[row], edges[row + 1]
                    gone[lines.keyed[i:j]] = np.isin(lines.keys[i:j], keys.values.to_numpy())
                    kept = [k for k in range(whole[row], whole[row + 1]) if not gone[k]]
                    texts.append(b"".join(lines.data[lines.edges[k] : lines.edges[k + 1]].tobytes() for k in kept)[:-1])
                dropped = np.bincount(lines.owner[gone], minlength=end - first)
                ids = batch.column(0).slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(whole)), pa.array(dropped), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return source.join(marked, same, "left").select("doc_id", "text", "dropped").mapInArrow(run, "doc_id long, n_lines long, n_dropped long, text string")


def deduplicate(docs: DataFrame, folder: str, batches: int = 4, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``drop`` for a whole corpus, whose documents join the runs in ``folder``, a new one, in ``batches`` equal batches."""
    spark = docs.sparkSession
    keys(docs).withColumn("batch", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/keys")
    found = spark.read.schema("doc_id long, text_hash long, key long, batch int").parquet(f"{folder}/keys")
    for batch in range(batches):
        add(found.where(F.col("batch") == batch), f"{folder}/index", str(batch), min_documents)
    return drop(docs, found, bounded(stored(shared_lines(spark, f"{folder}/index", min_documents), "shared")))
