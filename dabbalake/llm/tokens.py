"""Token ids of whole texts, each distinct piece of text encoded once.

A piece is a run of white space with the characters that follow it; a comma or
full stop after a plain letter begins a piece as well. Neither byte-level nor
word-level BPE merges across these places, so the ids of a text are the ids of
its pieces in order. Workers keep the ids of the
pieces they have met, up to a bound, and look up whole chunks with numpy.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dabbalake.llm import words

#: Pieces that a worker keeps; beyond that it starts afresh.
KEPT_PIECES = 500_000
#: Pieces that the tokenizers library encodes in one call; few fit the processor's cache.
AT_ONCE = 100


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_STOP = np.isin(np.arange(256), [44, 46])


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every piece, and where each text's pieces begin among them."""
    space = words.IS_SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    at = np.flatnonzero(begins)
    # no cut after white space beyond ASCII: the run goes on there
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    wide = (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (three >= 0xE1) & (three <= 0xE3)
    begins[at[wide & (at > 0)]] = False
    begins[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)).astype(np.int64), np.searchsorted(starts, offsets)


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + count]`` one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(total)]


class PieceIds:
    """Ids by piece; ``encode`` gives the ids of pieces not met before."""

    def __init__(self, encode: Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]], limit: int = KEPT_PIECES):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that ``offsets`` cut out of ``data``, and the offset of each text in them."""
        begins, closes, piece_offsets = piece_spans(data, offsets)
        if not len(begins):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        keys, first, inverse = np.unique(words.span_hashes(data, begins, closes), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == keys[at < len(self.keys)]
        if not known.all():
            if len(self.keys) + np.count_nonzero(~known) > self.limit:
                self.clear()
                known[:] = False
            fresh = np.flatnonzero(~known)
            raw = data.tobytes()
            ids, counts = self.encode([raw[a:b].decode() for a, b in zip(begins[first[fresh]].tolist(), closes[first[fresh]].tolist(), strict=True)])
            place = np.searchsorted(self.keys, keys[fresh])
            self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, place, counts)
            self.keys = np.insert(self.keys, place, keys[fresh])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            at = np.searchsorted(self.keys, keys)
        which = at[inverse]
        counts = self.counts[which]
        total = np.concatenate([[0], np.cumsum(counts)])
        return gather(self.ids, self.starts[which], counts), total[piece_offsets]


_WORKER: dict[str, PieceIds] = {}


def shared_file(spark: SparkSession, path: str) -> Broadcast[str]:
    """The text of a vocabulary file (a few MB), sent once to each executor, so that only Spark's driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def library_ids(path: str, text: str) -> PieceIds:
    """Ids by the tokenizers library for the vocabulary file at ``path``, which holds ``text``; one per worker process."""
    if path not in _WORKER:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        tokenizer = Tokenizer.from_str(text)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
            ids, counts = [], []
            for i in range(0, len(pieces), AT_ONCE):
                found = [x.ids for x in tokenizer.encode_batch_fast(pieces[i : i + AT_ONCE], add_special_tokens=False)]
                counts.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
                ids.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32))
            return np.concatenate(ids), np.concatenate(counts)

        _WORKER[path] = PieceIds(encode)
    return _WORKER[path]
