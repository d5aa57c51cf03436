"""Expression templates for the reference SQL that tests compare jobs with.

Each job whose result SQL can state exactly carries that SQL as a module
constant next to its code. The SQL runs on DuckDB over the raw tables
registered as views under their own names (``order_rows`` and so on), so it
restates the cleaning rules in SQL; these helpers keep those restatements
identical everywhere.
"""

from __future__ import annotations

from dabbalake.functions.text import MISSING_TOKENS

# The Unicode White_Space characters, as an RE2 class.
WS = r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
NUMBER_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
WALL_CLOCK_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def miss(c: str) -> str:
    """The column, or NULL when it is a missing-value token."""
    return f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END"


def is_miss(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({TOKENS}))"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def norm(c: str) -> str:
    return strip(f"upper({c})")


def num(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') THEN TRY_CAST({s} AS DOUBLE) END)"


def whole(c: str) -> str:
    n = num(c)
    return f"(CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS BIGINT) END)"


def flag(c: str) -> str:
    return f"(CASE lower({c}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END)"


def wall_ts(c: str) -> str:
    """Strictly parsed wall-clock text as a TIMESTAMP, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '{WALL_CLOCK_RE}') "
        f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S') END)"
    )


def rhe(x: str, d: int) -> str:
    """Round half to even on the scaled double."""
    return f"(round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0)"


def rhu(x: str, d: int) -> str:
    """Round half away from zero on the scaled double."""
    return f"(round(({x}) * {10 ** d}.0, 0) / {10 ** d}.0)"


def with_tables(body: str, **ctes: str) -> str:
    """Prefixes a SELECT with named CTEs."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
