"""Byte-level BPE encoding and decoding in batched numpy merge steps.

The symbols of many words lie in one flat array. Each step finds every
adjacent pair's rank by binary search over the sorted pair keys, merges in
each word its lowest-ranked pair wherever it occurs, and goes on with the
words that still have a pair to merge. Vocabulary and merges come from a
tokenizer file; nothing is trained.

Null texts count as empty and have no ids. Special tokens written out in a
text get their own id, as the file says.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dabbalake.llm import words
from dabbalake.llm.tokens import PieceIds, gather, shared_file

#: Contractions, letters, digits, other signs (each with at most one space before), white space.
SPLIT = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, as character -> byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Pair ranks and token bytes of a byte-level BPE file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids, merges, as_byte = spec["model"]["vocab"], spec["model"]["merges"], byte_characters()
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        pairs = [x.split(" ") if isinstance(x, str) else x for x in merges]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)  # by rank
        self.of_byte = np.zeros(256, dtype=np.int64)
        for character, byte in as_byte.items():
            self.of_byte[byte] = ids[character]
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = token.encode() if token in special else bytes(as_byte[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        self.lengths = np.array(list(map(len, tokens)), dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def merge(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Applies all merges to words of ``counts`` symbols each; returns their ids and new counts."""
        done_ids, done_word = [], []
        word = np.repeat(np.arange(len(counts)), counts)
        none = len(self.merged)
        while len(symbols):
            pair = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:].astype(np.uint64)
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.full(len(symbols), none, dtype=np.int64)
            found = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank[:-1][found] = self.ranks[at[found]]
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(heads, len(symbols)))
            least = np.minimum.reduceat(rank, heads)
            ready = np.repeat(least == none, sizes)
            if ready.any():  # these words are finished
                done_ids.append(symbols[ready])
                done_word.append(word[ready])
                going = ~ready
                symbols, word, rank = symbols[going], word[going], rank[going]
                least, sizes = least[least < none], sizes[least < none]
                if not len(symbols):
                    break
            chosen = rank == np.repeat(least, sizes)
            # of overlapping occurrences (a a a) every second one, from the left
            hits = np.flatnonzero(chosen)
            run_start = np.concatenate([[True], np.diff(hits) != 1])
            nth = np.arange(len(hits)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
            hits = hits[nth % 2 == 0]
            symbols = symbols.copy()
            symbols[hits] = self.merged[rank[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done_ids:
            return np.zeros(0, dtype=np.int64), np.zeros(len(counts), dtype=np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_word)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(counts))

    def encode(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text, one after the other, and the number of ids of each."""
        raw, lengths, owner, fixed = [], [], [], {}
        for i, piece in enumerate(pieces):
            parts = self.split_special.split(piece) if self.split_special and "<" in piece else [piece]
            for k, part in enumerate(parts):
                if k % 2:
                    fixed[len(raw)] = self.special[part]
                    raw.append(b"\0")
                    lengths.append(1)
                    owner.append(i)
                    continue
                for token in SPLIT.findall(part):
                    b = token.encode()
                    raw.append(b)
                    lengths.append(len(b))
                    owner.append(i)
        ids, counts = self.merge(self.of_byte[np.frombuffer(b"".join(raw), dtype=np.uint8)], np.array(lengths, dtype=np.int64))
        if fixed:
            at = np.cumsum(counts) - counts
            for word, i in fixed.items():
                ids[at[word]] = i
        return ids, np.bincount(np.array(owner, dtype=np.int64), weights=counts, minlength=len(pieces)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids in UTF-8; bytes that form no character become U+FFFD."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace").encode()


_WORKER: dict[str, tuple[Vocabulary, PieceIds]] = {}


def _on_worker(text: str, name: str) -> tuple[Vocabulary, PieceIds]:
    if name not in _WORKER:
        vocabulary = Vocabulary(text)
        _WORKER[name] = vocabulary, PieceIds(vocabulary.encode)
    return _WORKER[name]


def encode(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens and ids (little-endian unsigned 32-bit integers)."""
    spec = shared_file(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known = _on_worker(spec.value, vocabulary_path)
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1)):
                ids, at = known.of(data, offsets)
                raw = ids.astype("<u4").tobytes()
                packed = [raw[4 * a : 4 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                names = batch.column(0).slice(first, end - first).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([names, pa.array(np.diff(at)), pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(docs[id_column], docs[text_column]).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Adds to the rows of ``encode`` the text that their ids stand for."""
    spec = shared_file(encoded.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = _on_worker(spec.value, vocabulary_path)
        for batch in batches:
            texts = [vocabulary.decode(np.frombuffer(ids.as_buffer(), dtype="<u4")) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")
