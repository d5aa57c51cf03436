"""Token ids of a corpus as binary shards with Elias-Fano document boundaries.

A shard is one row of a Parquet folder: the ids of successive documents in one
array, where each document ends, and the documents' ids, both of the latter as
Elias-Fano codes. Shards follow each other in ascending document id. Spark
commits the rows, so a lost executor leaves no half-written shard.

Null texts count as empty and hold the end id alone; null document ids come
first. Rows that share a document id stand side by side, ordered by text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabbalake.llm import words
from dabbalake.llm.elias_fano import EliasFano
from dabbalake.llm.tokens import library_ids, shared_file

#: Text that one shard holds, about; a longer document has a shard to itself.
SHARD_BYTES = 4 << 20

CODE = "struct<count:long,width:int,lower:binary,upper:binary,samples:binary>"
SHARD = f"part int, number int, n_ids long, id_bytes int, ids binary, ends {CODE}, n_null long, first_doc long, doc_ids {CODE}"


def _code(values: np.ndarray) -> dict:
    return vars(EliasFano.encode(values))


def with_end(ids: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each document, and the new offsets."""
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


def write(docs: DataFrame, tokenizer_path: str, out: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every text and writes the shards to ``out``, a new folder."""
    spec = shared_file(docs.sparkSession, tokenizer_path)
    source = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = library_ids(tokenizer_path, spec.value), 0
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1), SHARD_BYTES):
                ids, at = with_end(*known.of(data, offsets), end_id)
                kind = "<u2" if ids.max() < 1 << 16 else "<u4"
                names = batch.column(0).slice(first, end - first)
                values = np.asarray(names.drop_null(), dtype=np.int64)
                base = int(values[0]) if len(values) else 0
                row = {
                    "part": batch.column(2)[0].as_py(), "number": number, "n_ids": len(ids), "id_bytes": np.dtype(kind).itemsize,
                    "ids": ids.astype(kind).tobytes(), "ends": _code(at[1:]), "n_null": names.null_count, "first_doc": base, "doc_ids": _code(values - base),
                }
                number += 1
                yield pa.RecordBatch.from_pylist([row], SCHEMA)

    ordered.mapInArrow(run, SHARD).write.option("compression", "zstd").parquet(out)


_CODE_TYPE = pa.struct([("count", pa.int64()), ("width", pa.int32()), ("lower", pa.binary()), ("upper", pa.binary()), ("samples", pa.binary())])
SCHEMA = pa.schema([
    ("part", pa.int32()), ("number", pa.int32()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()),
    ("ends", _CODE_TYPE), ("n_null", pa.int64()), ("first_doc", pa.int64()), ("doc_ids", _CODE_TYPE),
])


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids as little-endian unsigned 32-bit integers and their CRC-32."""
    shards = spark.read.schema(SHARD).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                raw = np.frombuffer(shard["ids"], dtype=f"<u{shard['id_bytes']}").astype("<u4").tobytes()
                ends = EliasFano(**shard["ends"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                names = [None] * shard["n_null"] + (EliasFano(**shard["doc_ids"]).all() + shard["first_doc"]).tolist()
                ids = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["part"]] * n, pa.int32()), pa.array([shard["number"]] * n, pa.int32()), pa.array(names, pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(ids, pa.binary())],
                    ["part", "number", "doc_id", "within", "n_tokens", "ids"],
                )

    documents = shards.mapInArrow(run, "part int, number int, doc_id long, within long, n_tokens long, ids binary").withColumn("ids_crc32", F.crc32("ids"))
    # one short row per part in one task; shards are added up within their part
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before_part = parts.select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("before_part"))
    before = (
        shards.select("part", "number", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")).alias("before"))
        .join(before_part, "part")
        .select("part", "number", (F.col("before") + F.col("before_part")).alias("before"))
    )
    return documents.join(before, ["part", "number"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids", "ids_crc32")


def fetch(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """doc_id, n_tokens and ids of the documents named, found in each shard by a few selects; the rest stays encoded."""
    wanted = sorted(set(doc_ids))
    shards = spark.read.schema(SHARD).parquet(path).where(F.col("first_doc") <= (wanted[-1] if wanted else -1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                names, ends, found = EliasFano(**shard["doc_ids"]), EliasFano(**shard["ends"]), []
                for doc_id in wanted:
                    for i in range(names.position(doc_id - shard["first_doc"]), names.position(doc_id - shard["first_doc"] + 1)):
                        at = i + shard["n_null"]
                        start, end = ends.select(at - 1) if at else 0, ends.select(at)
                        ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}", end - start, start * shard["id_bytes"])
                        found.append((doc_id, end - start, ids.astype("<u4").tobytes()))
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "n_tokens", "ids"])

    return shards.mapInArrow(run, "doc_id long, n_tokens long, ids binary")
