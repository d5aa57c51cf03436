"""CSV exports: writing them, reading them back by header name, and landing them.

The exports quote fields where needed and double embedded quotes. Values keep
their outer blanks, tabs, newlines and no-break spaces, so the writer must not
trim and the reader must allow quoted line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dabbalake.functions import null_tokens
from dabbalake.sources.lake import MissingColumnError, require_columns, write_batch

_ROW_BITS = 33  # monotonically_increasing_id() keeps the row index in the low 33 bits


def write_csv(df: DataFrame, path: str) -> None:
    """Writes header CSV files; NULL becomes an empty field, text is kept as is."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )


def files_by_header(spark: SparkSession, paths: Sequence[str], glob: str = "*") -> dict[str, list[str]]:
    """The files at ``paths`` (files or folders) by their header line; one job reads the headers of all of them.

    Spark names the columns of all files that it reads together by one header,
    so files are only read together if their headers are equal. Empty files
    have none and are left out. One short row per file reaches Spark's driver.
    """
    lines = spark.read.option("pathGlobFilter", glob).text(list(paths)).where("_metadata.file_block_start = 0")
    placed = lines.select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("at"))
    groups: dict[str, list[str]] = {}
    for row in placed.groupBy("path").agg(F.min_by("value", "at").alias("header")).orderBy("path").collect():
        groups.setdefault(row["header"], []).append(unquote(row["path"]))
    return groups


def _read_text(spark: SparkSession, paths: Sequence[str], multiline: bool = True) -> DataFrame:
    """Files of one header line as text columns."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(list(paths))
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multiline: bool = True,
    glob: str = "*.csv",
) -> DataFrame:
    """Reads header CSV files and binds columns by each file's own header to a declared schema.

    Every field is read as text first; a declared column missing from any
    header is an error, extra columns are dropped. Values that are empty or a
    missing-value token become NULL in text columns, and typed columns are
    cast with ``try_cast``. ``multiline`` allows line breaks inside quoted
    fields, which stops Spark splitting a file across tasks.
    """
    cols = []
    for f in schema.fields:
        c = null_tokens(F.col(f.name))
        cols.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)).alias(f.name))
    rows = None
    for paths in files_by_header(spark, [path], glob).values():
        found = _read_text(spark, paths, multiline)
        require_columns(found, schema.names, f"CSV at {paths[0]}")
        rows = found.select(*cols) if rows is None else rows.union(found.select(*cols))
    return spark.createDataFrame([], schema) if rows is None else rows


def with_line_numbers(df: DataFrame, file_col: str = "file_name", name: str = "line_no") -> DataFrame:
    """Numbers rows 1, 2, … within each file, in the order Spark read them.

    Splits of one file are read by consecutive tasks, and each task numbers
    its rows in read order (the low bits of monotonically_increasing_id). A
    small table of rows per (file, task) gives each task's offset within its
    file, so no window has to hold a whole file in one task. That table goes to
    every task, and the rows stay where they were read.
    """
    ids = df.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _ROW_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_row"),
    )
    stats = ids.groupBy(file_col, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ids.join(F.broadcast(offsets.select(file_col, "_part", "_first", "_offset")), [file_col, "_part"])
    return numbered.withColumn(name, F.col("_offset") + F.col("_row") - F.col("_first") + 1).drop(
        "_mid", "_part", "_row", "_first", "_offset"
    )


def plain_path(path: str) -> str:
    """A path without the scheme that Spark puts before local ones."""
    return re.sub("^file:/+", "/", path)


def _decoded(path: Column | str) -> Column:
    """``_metadata.file_path`` as the path itself; only percent signs are codes in it."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:/+", "/")


def bound_rows(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """The rows of CSV files, as ``path`` (coded as in ``_metadata.file_path``) and ``columns``, and the files that lack columns with the names of those."""
    rows = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in ("path", *columns)]))
    given = {plain_path(path): path for path in paths}
    lacking = {}
    for group in files_by_header(spark, paths).values() if paths else ():
        found = _read_text(spark, group)
        missing = [c for c in columns if c not in found.columns]
        if missing:
            lacking.update({given.get(plain_path(path), path): missing for path in group})
            continue
        rows = rows.unionByName(found.select(F.col("_metadata.file_path").alias("path"), *[F.col(c) for c in columns]))
    return rows, lacking


def land_csv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    batch: str,
    dest: str,
) -> dict[str, list[str]]:
    """Lands CSV export files as raw text rows with lineage under ``dest``.

    Columns are bound by each file's own header, in whatever order it has
    them. A file that lacks declared columns is left out and returned with
    their names; an empty file has no rows. Rows get ``batch``, ``file_name``
    and ``line_no`` and are appended to ``dest`` partitioned by batch, so
    earlier batches are never overwritten; a rerun of the same batch replaces
    only that batch's partition.
    """
    rows, lacking = bound_rows(spark, paths, columns)
    named = with_line_numbers(rows, "path").select(F.lit(batch).alias("batch"), F.regexp_extract(_decoded("path"), "[^/]*$", 0).alias("file_name"), "line_no", *columns)
    write_batch(named, dest)
    return lacking


def land_exports(exports: DataFrame, columns: Sequence[str], dest: str) -> None:
    """Lands many files of one table, each under its own stamp and name: ``exports`` has path, batch and file_name.

    Batches that land again are replaced, all others stay. A file that lacks a
    declared column is an error, and then nothing lands.
    """
    spark = exports.sparkSession
    rows, lacking = bound_rows(spark, [row["path"] for row in exports.select("path").collect()], columns)
    if lacking:
        path, missing = next(iter(lacking.items()))
        raise MissingColumnError(f"{len(lacking)} file(s) lack declared columns, such as {path}: {', '.join(missing)}")
    named = exports.select(F.regexp_replace("path", "^file:/+", "/").alias("path"), "batch", "file_name")
    numbered = with_line_numbers(rows, "path").withColumn("path", _decoded("path"))
    write_batch(numbered.join(F.broadcast(named), "path").select("batch", "file_name", "line_no", *columns), dest)


def _roundtrip_sql() -> str:
    from dabbalake.plans import sqlparts as q
    from dabbalake.schemas import RAW_COLUMNS

    text = [f"{q.miss(c)} AS {c}" for c in ("batch", "file_name") + RAW_COLUMNS["orders"]]
    return f"SELECT {text[0]}, {text[1]}, line_no, {', '.join(text[2:])} FROM order_rows"


# Raw order rows as they must read back from CSV: missing tokens become NULL.
CSV_ROUNDTRIP_SQL = _roundtrip_sql()


def _scan_sql() -> str:
    from dabbalake.plans import sqlparts as q
    from dabbalake.schemas import RAW_COLUMNS

    return "SELECT " + ", ".join(f"{q.miss(c)} AS {c}" for c in RAW_COLUMNS["orders"]) + " FROM order_rows"


# Order export columns as a CSV scan returns them.
CSV_SCAN_SQL = _scan_sql()
