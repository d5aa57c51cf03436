"""Packing token sequences into windows of a fixed length, best fit first.

Documents longer than a window are first cut into full windows. What remains
of each document is placed, longest first, into the open window with the least
room that still takes it; a segment tree over the remaining room finds that
window. Pieces are dealt evenly over tasks, each of which packs its share, so
no source or repeated document can fill one task; each task leaves at most a
few windows short.

Null texts count as empty and take one place, that of the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.llm import words
from dabbalake.llm.tables import stored
from dabbalake.llm.token_file import with_end
from dabbalake.llm.tokens import library_ids, shared_file

WINDOW = 1024
#: Pieces that one task packs in memory.
PIECES_PER_TASK = 250_000

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
IDS = ", ids binary"


def cut(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """The pieces of every document: full windows and what remains, with a checksum of their ids.

    ``keep_ids`` adds the column ids: little-endian unsigned 32-bit integers.
    """
    spec = shared_file(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = library_ids(tokenizer_path, spec.value)
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1)):
                ids, at = with_end(*known.of(data, offsets), end_id)
                raw = memoryview(ids.astype("<u4").tobytes())
                size = np.diff(at)
                n = -(-size // window)
                owner = np.repeat(np.arange(len(size)), n)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * window
                length = np.minimum(window, size[owner] - start)
                places = 4 * (at[owner] + start)
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(places.tolist(), (places + 4 * length).tolist(), strict=True)]
                names = batch.column(0).slice(first, end - first).cast(pa.int64()).take(pa.array(owner))
                columns = {"doc_id": names, "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": pa.array(size[owner])}
                if keep_ids:
                    columns["ids"] = pa.array([raw[a:b].tobytes() for a, b in zip(places.tolist(), (places + 4 * length).tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(docs[id_column], docs[text_column]).mapInArrow(run, PIECE + IDS * keep_ids)


class RoomTree:
    """Open windows by the room they have left; ``take`` finds the tightest that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window: int) -> None:
        self.open[room].append(window)
        i = room + self.leaves
        while i and not self.filled[i]:
            self.filled[i] = True
            i >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, window) of an open window with the least room of at least ``length``, which is then closed."""
        i = length + self.leaves
        if not self.filled[i]:
            while i > 1 and (i & 1 or not self.filled[i + 1]):  # up, until a filled subtree lies to the right
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.filled[2 * i] else 2 * i + 1
        room = i - self.leaves
        window = self.open[room].pop()
        if not self.open[room]:
            self.filled[i] = False
            while i > 1 and not (self.filled[i] or self.filled[i ^ 1]):
                i >>= 1
                self.filled[i] = False
        return room, window


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there, for pieces in descending order of length."""
    tree, used = RoomTree(window), 0
    places, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k, length in enumerate(lengths.tolist()):
        found = tree.take(length) if length < window else None
        if found is None:
            found, used = (window, used), used + 1
        room, place = found
        places[k], offsets[k] = place, window - room
        if room > length:
            tree.add(room - length, place)
    return places, offsets


def pack(pieces: DataFrame, window: int = WINDOW, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Adds sequence_id and offset to the rows of ``cut``; a sequence holds at most ``window`` ids.

    Ids that the rows carry stay on storage while their pieces are packed.
    """
    # tokens are counted once, and a lost task packs the same rows again
    held = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    tasks = max(1, -(-held.count() // pieces_per_task))
    dealt = held.drop("ids").repartition(tasks).withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = list(batches)
        if not sum(batch.num_rows for batch in share):
            return
        table = pa.Table.from_batches(share)
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        places, offsets = best_fit(np.asarray(table["length"]), window)
        part = np.asarray(table["part"]).astype(np.int64)
        out = table.drop_columns("part").append_column("sequence_id", pa.array((part << 32) + places)).append_column("offset", pa.array(offsets))
        yield from out.to_batches(max_chunksize=50_000)

    packed = dealt.mapInArrow(run, PIECE + ", piece long, sequence_id long, offset long")
    return (packed.join(held.select("piece", "ids"), "piece") if "ids" in held.columns else packed).drop("piece")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids, its pieces one after the other, for each sequence of ``pack`` with ids; nothing is padded."""
    held = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a window's pieces at most
    joined = F.aggregate(held, F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
