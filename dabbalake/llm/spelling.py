"""Spelling variants: words that differ by one letter, and the form most texts use.

Two words are near if one letter inserted, deleted or replaced turns one into
the other. Each word, closed by a mark, is written in all its rotations. Cut off
the last letter of a rotation, and what is left is shared by exactly the words
that differ in that letter; words that lack the letter have it as a whole
rotation. Sorted by that beginning, near words lie together in groups that hold
one word per letter of the alphabet at most, so each group is scanned alone.

Letters are A to Z and U+00C0 to U+00FF, and only A to Z are lower-cased. Null
texts have no words. Repeated rows count again. Extra columns are ignored, and
an empty table gives an empty one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabbalake.llm import words
from dabbalake.llm.line_duplicates import LOWER
from dabbalake.llm.tables import stored

#: Shorter words, and rarer ones, are left out: too many of them are near by chance.
MIN_LETTERS, MIN_COUNT = 5, 3
#: A form is used at least this many times as often as its variant.
DOMINANCE = 2
#: Closes a word; not a letter.
MARK = "$"
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of letters, and where each text's runs begin among them."""
    wide = data == 0xC3  # leads the two bytes of U+00C0 to U+00FF
    inside = _LETTER[data] | wide
    inside[1:] |= wide[:-1]
    return words.spans(inside, offsets)


def count_words(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its number of occurrences in all texts."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for _, _, data, offsets in words.chunks(batch.column(0)):
                data = LOWER[data]
                starts, ends, _ = letter_runs(data, offsets)
                long = ends - starts >= min_letters
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(words.span_hashes(data, starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                for a, b, k in zip(starts[first].tolist(), ends[first].tolist(), n.tolist(), strict=True):
                    counts[raw[a:b]] += k
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = docs.select(docs[text_column]).mapInArrow(run, "word string, n long")
    return found.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotations(vocabulary: DataFrame) -> DataFrame:
    """Each word once per beginning that it may share with near words.

    ``letter`` is the letter cut off the end, null for a whole rotation. Where a
    letter is doubled, leaving out either gives the same shorter word: ``first``
    marks the one that counts.
    """
    size, place = F.char_length("word"), F.col("place")
    after = F.substring(F.col("word"), place + 1, size)
    before = F.substring(F.col("word"), F.lit(1), place)
    letter = F.substring(F.col("word"), place, F.lit(1))
    places = vocabulary.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("place"))
    whole = F.struct(F.concat(after, F.lit(MARK), before).alias("beginning"), F.lit(None).cast("string").alias("letter"), F.lit(False).alias("first"))
    cut = F.struct(
        F.concat(after, F.lit(MARK), F.substring(F.col("word"), F.lit(1), place - 1)).alias("beginning"),
        letter.alias("letter"),
        ((place == 1) | (letter != F.substring(F.col("word"), place - 1, F.lit(1)))).alias("first"),
    )
    both = F.when(place == 0, F.array(whole)).otherwise(F.array(whole, cut))
    return places.select("word", "n", F.explode(both).alias("r")).select("r.beginning", "word", "n", "r.letter", "r.first")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """word, n_near (its near words) and best (the most frequent of them, with its n), for words that have any."""
    groups = rotations(vocabulary).groupBy("beginning").agg(F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "letter", "first")).alias("held"))

    def near(x: Column, y: Column) -> Column:
        return F.when(x["letter"].isNull(), y["first"]).when(y["letter"].isNull(), x["first"]).otherwise(x["letter"] != y["letter"])

    def scanned(x: Column) -> Column:
        others = F.filter("held", lambda y: near(x, y))
        return F.struct(x["word"].alias("word"), F.size(others).alias("n_near"), F.array_min(F.transform(others, lambda y: F.struct(y["less"].alias("less"), y["word"].alias("word")))).alias("best"))

    found = groups.where(F.size("held") > 1).select(F.explode(F.transform("held", scanned)).alias("x")).select("x.*").where("n_near > 0")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where following forms ends.

    Each step doubles how far a word has looked. A form is at least twice as
    frequent as its variant, so there are no circles and few steps.
    """
    state = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "roots")
    while not state.where("open").isEmpty():
        above = state.select(F.col("word").alias("at"), F.col("root").alias("next"))
        state = stored(state.join(above, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "roots")
    return state.select("word", "root")


def variants(vocabulary: DataFrame, dominance: float = DOMINANCE) -> DataFrame:
    """One row per word of ``vocabulary`` (word, n).

    n_near: number of near words; form and form_n: the most frequent of them (of
    equal ones the smallest) if it is ``dominance`` times as frequent, else null;
    root: the word that following forms leads to, the word itself without one.
    """
    vocabulary = stored(vocabulary, "vocabulary")
    usual = -F.col("best.less") >= dominance * F.col("n")
    found = vocabulary.join(neighbours(vocabulary), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    found = stored(found, "forms")
    return found.join(roots(found.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
