"""Date and time helpers.

Order times (``placed_at``) are wall-clock text with no zone. Feed times
(``timestamp``) are UTC ISO text whose fraction is omitted when zero. The
helpers here never depend on the session time zone: wall-clock fields are
read from the validated text, and instants are parsed with an explicit UTC
offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# placed_at must be written exactly like this to count as a valid date-time.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Landing batches are stamped with this format (UTC).
BATCH_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock_utc(c: Column | str) -> Column:
    """Strict parse of ``yyyy-MM-ddTHH:mm:ss`` text as a UTC instant.

    Anything else (NULL, junk, other layouts, fractional seconds, impossible
    dates) gives NULL.
    """
    c = _col(c)
    return F.when(
        c.rlike(WALL_CLOCK_PATTERN),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(WALL_CLOCK_FORMAT + "X")),
    )


def wall_clock_date(c: Column | str) -> Column:
    """Calendar day of valid wall-clock text, with no zone shift; else NULL."""
    c = _col(c)
    return F.when(parse_wall_clock_utc(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def wall_clock_hour(c: Column | str) -> Column:
    """Hour of day (0-23) of valid wall-clock text; else NULL."""
    c = _col(c)
    return F.when(parse_wall_clock_utc(c).isNotNull(), F.substring(c, 12, 2).cast("int"))


def iso_weekday(d: Column | str) -> Column:
    """Day of week of a date, 1 = Monday to 7 = Sunday."""
    return F.weekday(_col(d)) + 1


def parse_lenient(c: Column | str, fmt: str = WALL_CLOCK_FORMAT) -> Column:
    """Parses time text with a format that names no zone, as UTC; junk becomes NULL."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(fmt + "X"))


def parse_strict(c: Column | str) -> Column:
    """``parse_wall_clock_utc`` for text that must be valid: anything but NULL and a valid time is an error."""
    c, parsed = _col(c), parse_wall_clock_utc(c)
    junk = F.raise_error(F.concat(F.lit("not a time: "), c)).cast("timestamp")
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(junk)


def parse_event_time(c: Column | str) -> Column:
    """Reads feed time text (UTC, optional fraction) as an instant."""
    return F.concat(_col(c), F.lit("Z")).try_cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def format_utc(ts: Column | str, fmt: str) -> Column:
    """Renders an instant in UTC with a datetime pattern."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds, with fractions, from one instant to another."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1e6
