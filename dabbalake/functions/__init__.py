"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from dabbalake.functions.numbers import (
    NUMBER_PATTERN,
    fill_zero,
    percentage,
    round_half_even,
    round_half_up,
    to_flag,
    to_int_minutes,
    to_number,
    to_whole,
)
from dabbalake.functions.text import (
    MISSING_TOKENS,
    is_blank,
    is_missing,
    normalize_text,
    null_tokens,
    strip_space,
)
from dabbalake.functions.times import (
    BATCH_STAMP_FORMAT,
    WALL_CLOCK_FORMAT,
    format_utc,
    iso_weekday,
    parse_event_time,
    parse_lenient,
    parse_strict,
    parse_wall_clock_utc,
    seconds_between,
    utc_date,
    wall_clock_date,
    wall_clock_hour,
)

__all__ = [
    "BATCH_STAMP_FORMAT",
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "WALL_CLOCK_FORMAT",
    "fill_zero",
    "format_utc",
    "is_blank",
    "is_missing",
    "iso_weekday",
    "normalize_text",
    "null_tokens",
    "parse_event_time",
    "parse_lenient",
    "parse_strict",
    "parse_wall_clock_utc",
    "percentage",
    "round_half_even",
    "round_half_up",
    "seconds_between",
    "strip_space",
    "to_flag",
    "to_int_minutes",
    "to_number",
    "to_whole",
    "utc_date",
    "wall_clock_date",
    "wall_clock_hour",
]
