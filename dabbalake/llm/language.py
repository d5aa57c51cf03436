"""Language identification with unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut the word
into pieces, found by a forward pass over its bytes; a text's is the product
over its words. Pieces are looked up by a 64-bit hash of their bytes. Long words
are first cut wherever no piece of the vocabulary lies across, which leaves the
sum as it is.

Null texts and texts without a letter are ``und`` with score 0. Rows without a
language are never learned from. Without any labelled row every text is ``und``,
and an empty table gives an empty one. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.llm import words
from dabbalake.llm.bpe import Vocabulary
from dabbalake.llm.tables import in_sample
from dabbalake.llm.tokens import library_ids, shared_file

#: Longer words (in bytes) are cut, or else scored one by one.
LONG_WORD = 40
KEPT_WORDS = 400_000
#: Documents of each language that the piece counts come from, about.
SAMPLE_PER_LANGUAGE = 1500
#: A piece's hash is a polynomial in this number, its last byte first.
BASE = np.uint64(0x9E3779B97F4A7C15)
_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


@dataclass
class Model:
    """``share[k][i, l]``: probability of the i-th piece of k bytes in language l; ``keys[k]`` are the sorted hashes of those pieces."""

    languages: list[str]
    keys: list[np.ndarray]
    share: list[np.ndarray]

    @classmethod
    def of_pieces(cls, languages: list[str], pieces: list[bytes], share: np.ndarray) -> Model:
        """A model of distinct pieces, each with its row of ``share``."""
        lengths = np.array(list(map(len, pieces)))
        keys, shares = [], []
        for k in range(int(lengths.max()) + 1):
            rows = np.flatnonzero(lengths == k)
            held = np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8).reshape(len(rows), k)
            key = np.zeros(len(rows), np.uint64)
            for column in held.T:
                key = key * BASE + column + np.uint64(1)
            order = np.argsort(key)
            keys.append(key[order])
            shares.append(share[rows[order]])
        return cls(languages, keys, shares)

    def find(self, k: int, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces of k bytes, and their rows in ``share[k]``."""
        known = self.keys[k]
        if not len(known) or not len(key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
        hit = np.flatnonzero(known[at] == key)
        return hit, at[hit]


def train(labelled: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Counts pieces in about ``per_language`` documents of each language, chosen by a hash of id and text."""
    rows = labelled.select(labelled[id_column].alias("doc_id"), labelled[text_column].alias("text"), labelled[lang_column].alias("lang")).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count().collect()  # the model has a column for each language
    if not sizes:
        return Model([], [], [])
    shares = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], per_language / row["count"])])
    sample = rows.where(in_sample(shares[F.col("lang")], "doc_id", "text")).select("lang", "text")
    spec = shared_file(labelled.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = library_ids(tokenizer_path, spec.value)
        for batch in batches:
            tags = np.asarray(batch.column(0))
            for first, end, data, offsets in words.chunks(batch.column(1)):
                ids, at = known.of(data, offsets)
                owner = np.repeat(tags[first:end], np.diff(at))
                for tag in np.unique(tags[first:end].astype(str)):
                    piece, n = np.unique(ids[owner == tag], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([tag] * len(piece), pa.string()), pa.array(piece.astype(np.int64)), pa.array(n)], ["lang", "piece", "n"])

    counted = sample.mapInArrow(run, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # languages x vocabulary at most
    vocabulary = Vocabulary(spec.value)
    languages = sorted(row["lang"] for row in sizes)
    raw = vocabulary.bytes.tobytes()
    of_id = [raw[a : a + n].strip() for a, n in zip(vocabulary.starts.tolist(), vocabulary.lengths.tolist(), strict=True)]
    pieces = sorted({p for p in of_id if p} | {bytes([b]) for b in range(256)})
    row = {p: i for i, p in enumerate(pieces)}
    counts = np.full((len(row), len(languages)), 0.5)
    for tag, piece, n in found.itertuples(index=False):
        if of_id[piece]:
            counts[row[of_id[piece]], languages.index(tag)] += n
    return Model.of_pieces(languages, pieces, counts / counts.sum(axis=0, keepdims=True))


def word_scores(model: Model, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(starts), len(model.languages)))
    long = lengths > LONG_WORD
    for i in np.flatnonzero(long).tolist():
        out[i] = _long_word_score(model, data[starts[i] : starts[i] + lengths[i]])
    order = np.argsort(-np.where(long, 0, lengths), kind="stable")[: len(starts) - int(long.sum())]
    starts, lengths = starts[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    live = np.searchsorted(-lengths, -np.arange(longest + 1), side="right")  # words of at least j bytes
    ways = [np.ones((len(starts), len(model.languages)))]  # probability of all segmentations of the first j bytes
    for j in range(1, longest + 1):
        n = int(live[j])
        total = np.zeros((n, len(model.languages)))
        key, power = np.zeros(n, dtype=np.uint64), np.uint64(1)
        for k in range(1, min(j, len(model.keys) - 1) + 1):
            key += (data[starts[:n] + j - k] + np.uint64(1)) * power
            power = np.multiply(power, BASE, dtype=np.uint64) if k < j else power
            hit, row = model.find(k, key)
            total[hit] += ways[j - k][hit] * model.share[k][row]
        ways.append(total)
        done = slice(int(live[j + 1]) if j < longest else 0, n)
        out[order[done]] = np.log(np.maximum(total[done], 1e-300))
    return out


def _pieces_within(model: Model, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length k: where pieces of that length begin in ``data``, and their rows."""
    key = np.zeros(len(data), np.uint64)
    for k in range(1, min(len(data), len(model.keys) - 1) + 1):
        key = key[: len(data) - k + 1] * BASE + data[k - 1 :] + np.uint64(1)
        yield k, *model.find(k, key)


def _long_word_score(model: Model, word: np.ndarray) -> np.ndarray:
    """The same forward pass over one word, with the probability scaled at each byte."""
    into: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(len(word) + 1)]
    for k, begin, row in _pieces_within(model, word):
        for i, share in zip(begin.tolist(), model.share[k][row], strict=True):
            into[i + k].append((i, share))
    logs = np.zeros((len(word) + 1, len(model.languages)))
    for j in range(1, len(word) + 1):
        last = logs[j - 1]  # within reach of every way here, since each byte is a piece
        logs[j] = last + np.log(sum(np.exp(logs[i] - last) * share for i, share in into[j]))
    return logs[-1]


def cut_long(model: Model, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with long ones cut at every place that no piece lies across."""
    long = np.flatnonzero(ends - starts > LONG_WORD)
    if not len(long):
        return starts, ends
    begins, closes = [np.delete(starts, long)], [np.delete(ends, long)]
    for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        across = np.zeros(b - a + 1, np.int64)
        for k, at, _ in _pieces_within(model, data[a:b]):
            if k > 1:
                across[: b - a] += np.bincount(at + 1, minlength=b - a)[: b - a]
                across -= np.bincount(at + k, minlength=b - a + 1)
        free = np.flatnonzero(np.cumsum(across)[1:-1] == 0) + 1 + a
        begins.append(np.append(a, free))
        closes.append(np.append(free, b))
    starts = np.concatenate(begins)
    order = np.argsort(starts)
    return starts[order], np.concatenate(closes)[order]


class Scorer:
    """Scores texts, keeping the scores of words met before up to a bound."""

    def __init__(self, model: Model):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.scores = np.zeros((0, len(self.model.languages)))

    def of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log probability of each text in each language."""
        starts, ends, _ = words.word_spans(data, offsets)
        starts, ends = cut_long(self.model, data, starts, ends)
        if not len(starts):
            return np.zeros((len(offsets) - 1, len(self.model.languages)))
        keys, first, inverse = np.unique(words.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        fresh = np.ones(len(keys), dtype=bool)
        inside = at < len(self.keys)
        fresh[inside] = self.keys[at[inside]] != keys[inside]
        if len(self.keys) + np.count_nonzero(fresh) > KEPT_WORDS:
            self.clear()
            fresh[:] = True
        if fresh.any():
            new = first[fresh]
            place = np.searchsorted(self.keys, keys[fresh])
            self.scores = np.insert(self.scores, place, word_scores(self.model, data, starts[new], ends[new] - starts[new]), axis=0)
            self.keys = np.insert(self.keys, place, keys[fresh])
        which = np.searchsorted(self.keys, keys)[inverse]
        edges = np.searchsorted(starts, offsets)
        total = np.zeros((len(offsets) - 1, len(self.model.languages)))
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
        for k in range(total.shape[1]):
            total[:, k] = np.bincount(owner, weights=self.scores[which, k], minlength=len(total))
        return total


def _predictions(scorer: Scorer, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the likeliest language (-1: none) and its posterior probability."""
    rows = len(offsets) - 1
    if not scorer.model.languages:
        return np.full(rows, -1), np.zeros(rows)
    lettered = np.diff(np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[offsets]) > 0
    for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
        lettered[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
    logs = scorer.of(data, offsets)
    best = logs.argmax(axis=1)
    share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    return np.where(lettered, best, -1), np.where(lettered, share, 0.0)


def _tags(model: Model, best: np.ndarray) -> list[str]:
    names = [*model.languages, "und"]  # -1 is the last
    return [names[i] for i in best.tolist()]


def predict(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (its posterior probability) for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x vocabulary at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1)):
                best, score = _predictions(scorer, data, offsets)
                names = batch.column(0).slice(first, end - first).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([names, pa.array(_tags(scorer.model, best), pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(docs[id_column], docs[text_column]).mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, min_score: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows whose language is told with at least ``min_score``; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(at)):
                best, score = _predictions(scorer, data, offsets)
                yield batch.slice(first, end - first).filter(pa.array((best >= 0) & (score >= min_score)))

    return docs.mapInArrow(run, docs.schema)
