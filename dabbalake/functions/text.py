"""Text helpers: missing-value tokens, white space and normalised names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the raw exports use for a missing value, in addition to the
# empty string. These are the default missing-value tokens of the CSV reader
# the exports were first loaded with, and every raw column honours them.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The characters with the Unicode White_Space property: tab, newline, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, U+2000 to U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space. Spark's
# one-argument trim() removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """The value, or NULL when it is NULL, empty or a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL, empty or a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def strip_space(c: Column | str) -> Column:
    """Removes outer Unicode white space (tabs, newlines, no-break spaces).

    ``trim(BOTH chars FROM s)`` strips a character set without a regex.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))


#: ASCII text without white space at its ends; to see that takes less time than to strip it.
PLAIN_ENDS = r"^[!-~]([ -~]*[!-~])?\z"


def normalize_text(c: Column | str) -> Column:
    """Upper-cases, then strips outer Unicode white space."""
    upper = F.upper(_col(c))
    return F.when(upper.rlike(PLAIN_ENDS), upper).otherwise(strip_space(upper))


def is_blank(c: Column | str) -> Column:
    """True for NULL or the empty string; white-space-only values are not blank."""
    c = _col(c)
    return c.isNull() | (c == "")
