"""Intermediate tables in the shared folder, and joins that know their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabbalake.session import new_work_dir

#: Rows of a few numbers or a digest that are sent to every executor at most.
BROADCAST_ROWS = 300_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read from there, so that no later step or lost task computes them again."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of short rows, marked for broadcast if it has at most ``rows`` rows; beyond that joins shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def in_sample(share: float | Column, *columns: str) -> Column:
    """True for about ``share`` of all rows, chosen by a hash of ``columns``; equal rows share one fate."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) < share * F.lit(float(1 << 40))


def without(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped`` (a stored table of doc_id); all columns stay."""
    gone = bounded(dropped.select(dropped["doc_id"].alias("_dropped_id")))
    return docs.join(gone, docs[id_column] == gone["_dropped_id"], "left_anti")
