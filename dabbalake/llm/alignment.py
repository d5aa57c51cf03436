"""How two tokenizers cut the same texts, token by token.

A byte-level BPE and a sentencepiece model each encode a text with one space
before it. Places where a token of both ends cut the text into groups: the
smallest runs of tokens that cover the same bytes. The two tokens that end a
group are linked; how often a pair of ids is linked over a whole corpus shows
which token of one vocabulary stands for which of the other.

The character offsets of the one and the byte spans of the other give coarse
cuts. Tokens that end inside a character (parts of a multi-byte character,
bytes that the vocabulary lacks a piece for) are placed by the bytes they
stand for.

Neither tokenizer merges across a space that follows a visible character, nor
across most signs that follow a letter, so a text is cut there and workers keep
what they found for each stretch.

Null and empty texts have no tokens, and neither have texts that the tokens of
either side don't spell out exactly. Repeated rows get equal results. Extra
columns are ignored, and an empty table gives an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dabbalake.llm import words
from dabbalake.llm.bpe import Vocabulary
from dabbalake.llm.tokens import gather

#: Stretches, and links within them, that a worker keeps; beyond either it forgets those met only once.
KEPT_STRETCHES, KEPT_LINKS = 300_000, 3_000_000
#: Stretches that the libraries encode in one call.
AT_ONCE = 4_000
#: Documents whose links are counted at once.
ROWS_AT_ONCE = 500
SPACE = "▁"  # what sentencepiece writes for a space
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def stretches(data: np.ndarray, offsets: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Where each stretch begins: at each text, at a space between a visible character and more text, and at any of ``signs`` after a letter."""
    begins = data == 32
    begins[1:] &= data[:-1] > 32
    at = np.flatnonzero(begins)
    # characters of these leading bytes may be white space
    two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    begins[at[(two == 0xC2) | (three >= 0xE1) & (three <= 0xE3)]] = False
    begins[offsets[1:][offsets[1:] > 0] - 1] = False  # a last space stays with what is before it
    begins[1:] |= signs[data[1:]] & LETTER[data[:-1]]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


def token_ends(coarse: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends in bytes: at its coarse cut, or, if it ends inside a character, by the sizes since the last cut."""
    coarse, total = np.append(0, coarse), np.append(0, np.cumsum(sizes))
    cut = np.maximum.accumulate(np.append(0, np.where(inside, 0, np.arange(1, len(coarse)))))
    return (coarse[cut] + total - total[cut])[1:]


def flat(lists: Iterable[Sequence[int]], counts: np.ndarray) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum()))


class Tokens:
    """The bytes of each id of a vocabulary."""

    def __init__(self, spelt: list[bytes]):
        self.sizes = np.array(list(map(len, spelt)), np.int64)
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(spelt), np.uint8)

    def spell(self, ids: np.ndarray, owner: np.ndarray, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Marks the stretches of ``data`` that their ids spell out; ``owner`` is the stretch of each id."""
        spelt = np.bincount(owner, weights=self.sizes[ids], minlength=len(edges) - 1) == np.diff(edges)
        ids = ids[spelt[owner]]
        same = gather(self.bytes, self.starts[ids], self.sizes[ids]) == data[np.repeat(spelt, np.diff(edges))]
        whole = np.flatnonzero(spelt)
        spelt[whole[np.repeat(np.arange(len(whole)), np.diff(edges)[whole])[~same]]] = False
        return spelt


class Aligner:
    """Aligns texts by their stretches, keeping the stretches met before."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.a.no_truncation()
        self.a.no_padding()
        vocabulary = Vocabulary(byte_bpe)
        raw = vocabulary.bytes.tobytes()
        self.spelt_a = Tokens([raw[i : i + n] for i, n in zip(vocabulary.starts.tolist(), vocabulary.lengths.tolist(), strict=True)])
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        every = range(self.b.get_piece_size())
        self.is_byte = np.array([self.b.is_byte(i) for i in every])
        self.spelt_b = Tokens([bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.is_byte[i] else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in every])
        # signs that follow a letter in no piece; an apostrophe may begin a contraction
        joined = {after for i in every if not self.b.is_control(i) and not self.b.is_unknown(i) for before, after in pairwise(self.b.id_to_piece(i).encode()) if LETTER[before]}
        self.signs = np.isin(np.arange(256), [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "'" and i not in joined])
        self.written = Tokens([b"%d," % i for i in range(max(len(self.spelt_a.sizes), len(every)))])
        self.clear()

    def clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.groups: list[bytes] = []
        self.sizes = np.zeros((0, 3), np.int64)  # tokens of either side and links; none if the tokens don't spell the stretch
        self.links = np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)  # met in a later chunk too

    def forget(self) -> None:
        """Drops the stretches not met again since the last time, or all if that leaves too many."""
        kept = self.again
        if np.count_nonzero(kept) > KEPT_STRETCHES // 2 or self.sizes[kept, 2].sum() > KEPT_LINKS // 2:
            self.clear()
            return
        begin, place = np.cumsum(self.sizes[:, 2]) - self.sizes[:, 2], np.cumsum(kept) - 1
        self.links = gather(self.links, begin[kept], self.sizes[kept, 2])
        self.sizes, self.groups = self.sizes[kept], [self.groups[i] for i in np.flatnonzero(kept).tolist()]
        alive = kept[self.slots]
        self.keys, self.slots, self.again = self.keys[alive], place[self.slots[alive]], np.zeros(len(self.sizes), bool)

    def known(self, keys: np.ndarray) -> np.ndarray:
        """Marks the stretches that are kept."""
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def learn(self, texts: Sequence[str]) -> None:
        """Adds what is found for new stretches."""
        for i in range(0, len(texts), AT_ONCE):
            self._learn(texts[i : i + AT_ONCE])

    def _learn(self, texts: Sequence[str]) -> None:
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # from characters to bytes
        first = np.append(0, np.cumsum([len(text) for text in texts]))
        edges, every = places[first], np.arange(len(texts))

        found = self.a.encode_batch(texts, add_special_tokens=False)
        ids = [x.ids for x in found]
        n_a = np.array(list(map(len, ids)))
        a, in_a = flat(ids, n_a), np.repeat(every, n_a)
        spans = flat((chain.from_iterable(x.offsets) for x in found), 2 * n_a).reshape(-1, 2) + first[in_a][:, None]
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)
        ends_a = token_ends(places[spans[:, 1]], inside, self.spelt_a.sizes[a])

        # the piece model puts a space before a text; where a stretch has none, a letter takes it
        spaced = np.array([text[0] == " " for text in texts])
        sent = [text[1:] if text[0] == " " else "a" + text for text in texts]
        pieces = [x.pieces for x in self.b.encode(sent, return_type="proto", num_threads=1)]
        pieces = [x if own else x[1:] for x, own in zip(pieces, spaced.tolist(), strict=True)]
        n_b = np.array(list(map(len, pieces)))
        b, in_b = flat(([piece.id for piece in x] for x in pieces), n_b), np.repeat(every, n_b)
        coarse = flat(([piece.end for piece in x] for x in pieces), n_b) + edges[in_b] + np.where(spaced, 1, -1)[in_b]
        ends_b = token_ends(coarse, self.is_byte[b], self.spelt_b.sizes[b])

        spelt = self.spelt_a.spell(a, in_a, data, edges) & self.spelt_b.spell(b, in_b, data, edges)
        a, in_a, ends_a = (x[spelt[in_a]] for x in (a, in_a, ends_a))
        b, in_b, ends_b = (x[spelt[in_b]] for x in (b, in_b, ends_b))
        is_end = np.zeros((2, len(data) + 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]  # tokens that end a group

        # every id in decimal digits with a comma, group by group; then the other signs
        order = np.argsort(np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1]), kind="stable")
        ids = np.concatenate([a, b])[order]
        sizes = self.written.sizes[ids]
        text, closes = gather(self.written.bytes, self.written.starts[ids], sizes), np.cumsum(sizes) - 1
        text[closes[np.concatenate([last_a, np.zeros(len(b), bool)])[order]]] = ord("|")
        text[closes[np.concatenate([np.zeros(len(a), bool), last_b])[order]]] = ord(";")
        cuts = np.append(0, np.cumsum(np.bincount(np.concatenate([in_a, in_b])[order], weights=sizes, minlength=len(texts)).astype(np.int64))).tolist()
        raw = text.tobytes()
        self.groups += [raw[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        self.sizes = np.concatenate([self.sizes, np.stack([np.bincount(x, minlength=len(texts)) for x in (in_a, in_b, in_a[last_a])], axis=1)])
        self.links = np.concatenate([self.links, a[last_a] << 32 | b[last_b]])

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes], list[bytes]]:
        """Tokens of either side and links of each text, its groups as text, and its links."""
        empty = np.diff(offsets) == 0
        data = np.insert(data, offsets[:-1], 32)
        offsets = offsets + np.arange(len(offsets))
        begins = stretches(data, offsets, self.signs)
        closes = np.append(begins[1:], len(data))
        keys, first, inverse = np.unique(words.span_hashes(data, begins, closes), return_index=True, return_inverse=True)
        fresh = ~self.known(keys)
        if len(self.keys) + np.count_nonzero(fresh) > KEPT_STRETCHES or len(self.links) > KEPT_LINKS:
            self.forget()
            fresh = ~self.known(keys)
        self.again[self.slots[np.searchsorted(self.keys, keys[~fresh])]] = True
        if fresh.any():
            raw, new = data.tobytes(), first[fresh]
            place = np.searchsorted(self.keys, keys[fresh])
            self.slots = np.insert(self.slots, place, len(self.groups) + np.arange(len(new)))
            self.keys = np.insert(self.keys, place, keys[fresh])
            self.again = np.append(self.again, np.zeros(len(new), bool))
            self.learn([raw[a:b].decode() for a, b in zip(begins[new].tolist(), closes[new].tolist(), strict=True)])
        which = self.slots[np.searchsorted(self.keys, keys)][inverse]
        edges = np.searchsorted(begins, offsets)
        sizes = self.sizes[which]
        spelt = np.minimum.reduceat(sizes[:, 0], edges[:-1]) > 0
        totals = np.add.reduceat(sizes, edges[:-1], axis=0) * (spelt & ~empty)[:, None]
        begin = np.cumsum(self.sizes[:, 2]) - self.sizes[:, 2]
        links = gather(self.links, begin[which], sizes[:, 2]).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes[:, 2])])[edges] * 8
        groups, linked, order = [], [], which.tolist()
        for total, i, j, k, n in zip(totals[:, 0].tolist(), edges[:-1].tolist(), edges[1:].tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            groups.append(b"".join([self.groups[s] for s in order[i:j]])[:-1] if total else b"")
            linked.append(links[k:n] if total else b"")
        return totals, groups, linked


_WORKER: dict[tuple[str, str], Aligner] = {}


def align(docs: DataFrame, byte_bpe_path: str, piece_model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``.

    doc_id; n_a and n_b, its tokens of either side; n_links; groups, written
    ``a1,a2|b1;a3|b2,b3`` with the ids in order; links, the linked pairs as
    64-bit integers with the first id in the upper half.
    """
    with open(byte_bpe_path, encoding="utf-8") as one, open(piece_model_path, "rb") as other:
        files = docs.sparkSession.sparkContext.broadcast((one.read(), other.read()))  # vocabularies of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = byte_bpe_path, piece_model_path
        if name not in _WORKER:
            _WORKER[name] = Aligner(*files.value)
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1)):
                totals, groups, links = _WORKER[name].of(data, offsets)
                ids = batch.column(0).slice(first, end - first).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, totals.T), pa.array(groups, pa.binary()).cast(pa.string()), pa.array(links, pa.binary())], ["doc_id", "n_a", "n_b", "n_links", "groups", "links"])

    return docs.select(docs[id_column], docs[text_column]).mapInArrow(run, "doc_id long, n_a long, n_b long, n_links long, groups string, links binary")


def translations(aligned: DataFrame) -> DataFrame:
    """Each linked pair (a, b), how many links hold it (n), and the largest n of any pair with that b (most).

    One token of a pair ends with the other's bytes, so the two vocabularies
    alone bound the table: about half a million rows for 50,000 and 32,000 ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                links = b"".join(batch.column(0).slice(first, ROWS_AT_ONCE).to_pylist())
                found, n = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                pairs, inverse = np.unique(np.concatenate([pairs, found]), return_inverse=True)
                counts = np.bincount(inverse, weights=np.concatenate([counts, n]), minlength=len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    total = aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    ids = total.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n")
    return ids.withColumn("most", F.max("n").over(Window.partitionBy("b")))


def score(aligned: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``align`` with sums in place of their links.

    n_best: links whose pair is the most frequent of its b; count_sum: n, added up over all links.
    """
    table = known.toPandas()  # bounded by the vocabularies
    pairs = table["a"].to_numpy(np.int64) << 32 | table["b"].to_numpy(np.int64)
    order = np.argsort(pairs)
    n, best = table["n"].to_numpy(np.int64)[order], (table["n"] == table["most"]).to_numpy()[order]
    shared = aligned.sparkSession.sparkContext.broadcast((pairs[order], n, best))
    at = aligned.columns.index("links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            found = [np.searchsorted(pairs, np.frombuffer(links.as_buffer(), np.int64)) for links in batch.column(at)]
            sums = pa.array([int(n[x].sum()) for x in found], pa.int64()), pa.array([int(best[x].sum()) for x in found], pa.int64())
            kept = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *sums], [*kept.schema.names, "count_sum", "n_best"])

    schema = aligned.drop("links").withColumns({"count_sum": F.lit(0).cast("long"), "n_best": F.lit(0).cast("long")}).schema
    return aligned.mapInArrow(run, schema)
