"""Number helpers: strict parsing and the two rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dabbalake.functions.text import strip_space

# A number is the whole text (outer white space allowed): optional sign,
# digits with an optional fraction, optional exponent. Java's double parser
# also accepts '12d', 'NaN' and hex floats, so the cast sits behind this guard.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Most numbers are short and plain. They need no stripping, which takes far longer than these patterns.
PLAIN_WHOLE = r"^[0-9]{1,15}\z"
PLAIN_NUMBER = r"^[0-9]{1,15}([.][0-9]{1,15})?\z"


def to_number(c: Column | str) -> Column:
    """Parses a decimal number as a double; junk and NULL become NULL."""
    c = _col(c)
    s = strip_space(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double")).when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def to_whole(c: Column | str) -> Column:
    """Parses a number with zero fraction ('35', '35.0', '1e3') as a long."""
    c = _col(c)
    n = to_number(c)
    return F.when(c.rlike(PLAIN_WHOLE), c.try_cast("long")).when(F.rint(n) == n, n.try_cast("long"))


def to_flag(c: Column | str) -> Column:
    """'true' and 'false' in any letter case as a boolean, anything else NULL."""
    s = F.lower(_col(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def round_half_even(c: Column | str, places: int) -> Column:
    """Scales by 10^places, rounds half to even, scales back (KPI tables)."""
    scale = float(10 ** places)
    return F.rint(_col(c) * scale) / scale


def round_half_up(c: Column | str, places: int) -> Column:
    """Scales by 10^places, rounds half away from zero, scales back (reports)."""
    scale = float(10 ** places)
    return F.round(_col(c) * scale, 0) / scale


def percentage(part: Column | str, whole: Column | str) -> Column:
    """part × 100 / whole, multiplying first; NULL when whole is 0."""
    return F.try_divide(_col(part) * 100.0, _col(whole))


def fill_zero(c: Column | str) -> Column:
    """Replaces NULL with 0.0."""
    return F.coalesce(_col(c), F.lit(0.0))


def to_int_minutes(c: Column | str) -> Column:
    """Rounds minutes half away from zero to an INT."""
    return F.round(_col(c), 0).cast("int")
