"""Line-first cleaning of documents.

Every line is judged on its own (punctuation, navigation, boilerplate), lines
that fail are removed, and a document that loses too much of its text this way
is rejected. Base rules on length and repetition reject a document before that.

Null texts count as empty: no words, hence rejected. Repeated rows get equal
verdicts. Extra columns of the input are ignored by ``judge`` and kept as they
are by ``clean``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dabbalake.llm import stats, words


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are of the line's or document's words."""

    min_words: int = 10
    max_repeat_share: float = 0.2  # words within repeated five-word runs
    words_per_stop: int = 60  # a line without terminal punctuation needs a sentence end this often
    max_pipe_share: float = 0.25  # menus: separators per word
    max_symbol_share: float = 0.2  # #*$%&|<> per word
    max_exclamation_share: float = 0.3
    max_upper_share: float = 0.5  # capitals among ASCII letters
    max_notice_words: int = 25  # longer lines are prose, whatever they mention
    max_lost: float = 0.3  # share of a document's characters in failed lines


VERDICT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, n_lines long, n_failed_lines long, lost_chars long"


#: Boilerplate: rights, licence, cookie, subscription and script notices.
_NOTICES = (
    r"\ball rights reserved\b",
    r"^\W*(copyright|\(c\)|\xc2\xa9)\W*(\(c\)\W*)?\d{4}\b",
    r"^\W*(this [a-z]+ is |(all )?content is )?(licensed|released|distributed|available) under (the |an? )?.*\b(licen[sc]e|cc|gpl|public domain)\b",
    r"\b(we|(this|our) (web)?site) uses? cookies\b",
    r"^\W*(accept|manage|reject) (all )?cookies\b",
    r"^\W*(please )?(subscribe|sign up) (to|for|now|today)\b",
    r"^\W*(please )?(enable|turn on|activate) javascript\b",
    r"\bjavascript (is|must be|has been) (disabled|enabled|required|turned off)\b",
)
_NOTICE = re.compile("|".join(_NOTICES).replace(" ", r"\s+").encode(), re.IGNORECASE)


def notices(data: np.ndarray, lines: stats.Lines, rules: Rules) -> np.ndarray:
    """Marks the short lines that are boilerplate, well punctuated or not."""
    found = np.zeros(len(lines.n_words), dtype=bool)
    text, edges = data.tobytes(), lines.edges.tolist()
    for k in np.flatnonzero((lines.n_words > 0) & (lines.n_words <= rules.max_notice_words)).tolist():
        found[k] = _NOTICE.search(text[edges[k] : edges[k + 1]]) is not None
    return found


def failed_lines(data: np.ndarray, lines: stats.Lines, rules: Rules) -> np.ndarray:
    """Marks the lines with words that break a rule."""
    n, count = lines.n_words, lines.counts
    unpunctuated = ~lines.ends_well & (count["stops"] * rules.words_per_stop < n)
    navigation = count["pipes"] > rules.max_pipe_share * n
    noise = (count["symbols"] > rules.max_symbol_share * n) & (count["symbols"] > 1)
    letters = count["upper"] + count["lower"]
    shouting = (count["exclamation"] > rules.max_exclamation_share * n) & (count["exclamation"] > 1)
    shouting |= (count["upper"] > rules.max_upper_share * letters) & (n > 2)
    return (n > 0) & (unpunctuated | navigation | noise | shouting | notices(data, lines, rules))


def verdicts(data: np.ndarray, offsets: np.ndarray, rules: Rules) -> tuple[dict[str, np.ndarray], stats.Documents, np.ndarray]:
    """Columns of ``VERDICT`` but doc_id, the counts behind them, and the failed lines."""
    found = stats.count(data, offsets)
    lines, rows = found.lines, len(offsets) - 1
    failed = failed_lines(data, lines, rules)
    lost = np.bincount(lines.document[failed], weights=lines.word_chars[failed], minlength=rows).astype(np.int64)
    base = (found.n_words < rules.min_words) | (found.n_repeat_words > rules.max_repeat_share * found.n_words)
    return {
        "n_words": found.n_words,
        "word_chars": found.word_chars,
        "n_symbols": found.counts["symbols"],
        "n_dup_lines": found.n_dup_lines,
        "n_repeat_words": found.n_repeat_words,
        "base_failed": base,
        "kept": ~base & (lost <= rules.max_lost * found.word_chars),
        "n_lines": np.bincount(lines.document[lines.n_words > 0], minlength=rows),
        "n_failed_lines": np.bincount(lines.document[failed], minlength=rows),
        "lost_chars": lost,
    }, found, failed


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Rules = Rules()) -> DataFrame:
    """One row of counts and the verdict for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(1)):
                columns, _, _ = verdicts(data, offsets, rules)
                ids = batch.column(0).slice(first, end - first).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], ["doc_id", *columns])

    return docs.select(docs[id_column], docs[text_column]).mapInArrow(run, VERDICT)


def clean(docs: DataFrame, text_column: str = "text", length_column: str | None = None, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, without their failed lines; all columns stay.

    ``length_column``, where given, is set to the new number of characters.
    """
    names = docs.columns
    at = names.index(text_column)
    length_at = names.index(length_column) if length_column else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in words.chunks(batch.column(at)):
                columns, found, failed = verdicts(data, offsets, rules)
                keep = np.flatnonzero(columns["kept"])
                edges, owner = found.lines.edges, found.lines.document
                texts = []
                for row in keep:
                    i, j = np.searchsorted(owner, [row, row + 1])
                    if failed[i:j].any():
                        text = b"".join(data[edges[k] : edges[k + 1]].tobytes() for k in range(i, j) if not failed[k])
                        texts.append(text.removesuffix(b"\n").decode())
                    else:
                        texts.append(data[offsets[row] : offsets[row + 1]].tobytes().decode())
                kept = pa.Table.from_batches([batch.slice(first, end - first)]).take(pa.array(keep))
                arrays = [column.combine_chunks() for column in kept.columns]
                arrays = [column.chunk(0) if isinstance(column, pa.ChunkedArray) else column for column in arrays]
                arrays[at] = pa.array(texts, batch.schema.field(at).type)
                if length_at is not None:
                    arrays[length_at] = pa.array(map(len, texts), batch.schema.field(length_at).type)
                yield pa.RecordBatch.from_arrays(arrays, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
