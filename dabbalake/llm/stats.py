"""Counts over documents and their lines, for many texts at once.

Both the quality rules and the quality classifier start from these numbers.
Every count covers the whole text; null counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from dabbalake.llm import words

SYMBOLS = b"#*$%&|<>"
#: Marks that end a sentence, and those that may close a line, in all common scripts.
STOPS = ".?。？！．।॥۔؟։።။។"
CLOSING = STOPS + "!:;)\"'»…：；）」』”’›؛"
#: Byte classes counted in lines and documents.
CLASSES = {
    "symbols": SYMBOLS,
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digits": b"0123456789",
    "exclamation": b"!",
    "pipes": b"|",
    "commas": b",",
    "stops": b".?",
    "brackets": b"(){}[]/\\=_@",
}
_CLASS = {name: np.isin(np.arange(256), list(members)) for name, members in CLASSES.items()}
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _codes(characters: str) -> np.ndarray:
    """The UTF-8 bytes of characters as integers."""
    return np.array([int.from_bytes(c.encode(), "big") for c in characters])


def characters_ending(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of the characters whose last bytes lie at ``at``, as integers."""
    one, two, three, four = (data[np.maximum(at - k, 0)].astype(np.int64) for k in range(4))
    code = np.where(one < 0x80, one, two << 8 | one)
    long = (one >= 0x80) & (two < 0xC0)
    code[long] |= three[long] << 16
    longer = long & (three < 0xC0)
    code[longer] |= four[longer] << 24
    return code


def stops(data: np.ndarray) -> np.ndarray:
    """Marks the last byte of every character that ends a sentence."""
    found = _CLASS["stops"][data]
    last = np.flatnonzero((data >= 0x80) & np.append(_STARTS_CHARACTER[data[1:]], True)) if len(data) else np.zeros(0, np.int64)
    found[last[np.isin(characters_ending(data, last), _codes(STOPS))]] = True
    return found


def between(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many elements of ``mask`` are true between each two successive edges."""
    total = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=total[1:])
    return np.diff(total[edges])


@dataclass
class Lines:
    """The ``\\n``-split lines of a chunk, those of each document in order."""

    edges: np.ndarray  # start of each line, then the end of the bytes
    document: np.ndarray  # row of the line's document
    n_words: np.ndarray
    word_chars: np.ndarray
    hashes: np.ndarray
    ends_well: np.ndarray  # the last character but white space is terminal punctuation
    counts: dict[str, np.ndarray] = field(default_factory=dict)


@dataclass
class Documents:
    """Counts for each document of a chunk."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_bytes: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_distinct_words: np.ndarray
    counts: dict[str, np.ndarray]
    lines: Lines


def _owned(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The hashes made distinct for each owner, so that equal ones meet only within an owner."""
    return words.mix(hashes + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))


def repeated_words(hashes: np.ndarray, word_offsets: np.ndarray, owner: np.ndarray, size: int = words.SHINGLE) -> np.ndarray:
    """Marks each word within a run of ``size`` words that its document holds twice or more, the first included."""
    covered = np.zeros(len(hashes), dtype=bool)
    runs = words.shingle_hashes(hashes, size)
    if not len(runs):
        return covered
    at = np.flatnonzero(owner[: len(runs)] == owner[size - 1 :])
    keys = _owned(runs[at], owner[at])
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    for k in range(size):
        covered[at[twice] + k] = True
    return covered


def count(data: np.ndarray, offsets: np.ndarray) -> Documents:
    """All counts for the texts that ``offsets`` cut out of ``data``."""
    starts, ends, word_offsets = words.word_spans(data, offsets)
    hashes = words.span_hashes(data, starts, ends)
    rows = len(offsets) - 1
    n_words = np.diff(word_offsets)
    owner = np.repeat(np.arange(rows), n_words)

    breaks = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate([offsets, breaks]))  # a line includes its line feed
    line_of = np.searchsorted(offsets, edges[:-1], side="right") - 1
    line_words = np.diff(np.searchsorted(starts, edges))
    character = _STARTS_CHARACTER[data] & ~words.IS_SPACE[data]
    closes = edges[1:] - (data[edges[1:] - 1] == 10) if len(edges) > 1 else edges[1:]
    last = np.searchsorted(starts, edges[1:]) - 1
    ends_well = np.zeros(len(line_of), dtype=bool)
    full = line_words > 0
    ends_well[full] = np.isin(characters_ending(data, ends[last[full]] - 1), _codes(CLOSING))
    lines = Lines(edges, line_of, line_words, between(character, edges), words.span_hashes(data, edges[:-1], closes), ends_well)
    for name, member in _CLASS.items():
        lines.counts[name] = between(stops(data) if name == "stops" else member[data], edges)

    def by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_of, weights=values, minlength=rows).astype(np.int64)

    keys = np.sort(_owned(lines.hashes[full], line_of[full]))
    distinct_lines = np.zeros(rows, dtype=np.int64)
    if len(keys):
        order = np.argsort(_owned(lines.hashes[full], line_of[full]), kind="stable")
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        distinct_lines = np.bincount(line_of[full][order[fresh]], minlength=rows)
    word_keys = _owned(hashes, owner)
    order = np.argsort(word_keys, kind="stable")
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = word_keys[order][1:] != word_keys[order][:-1]
    return Documents(
        n_words=n_words,
        word_chars=by_document(lines.word_chars),
        n_bytes=np.diff(offsets),
        n_dup_lines=by_document(full) - distinct_lines,
        n_repeat_words=np.bincount(owner[repeated_words(hashes, word_offsets, owner)], minlength=rows),
        n_distinct_words=np.bincount(owner[order[fresh]], minlength=rows),
        counts={name: by_document(values) for name, values in lines.counts.items()},
        lines=lines,
    )
