"""Row-level operators: filters, missing-row drops and ordered de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabbalake.schemas import LINEAGE


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = LINEAGE) -> DataFrame:
    """Keeps the first row per key in the given order; NULL keys form one key.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each map task sends at most one row per key: a key that
    holds a large share of the rows does not overload the task that owns it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows where any of the columns is NULL."""
    return df.dropna(subset=list(cols))


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Keeps rows whose column equals the value exactly (NULL never matches)."""
    return df.where(F.col(col) == F.lit(value))


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """SQL inequality: rows whose column differs from the value; NULL is dropped."""
    return df.where(F.col(col) != F.lit(value))


def filter_distinct_from(df: DataFrame, col: str, value) -> DataFrame:
    """Null-safe inequality: rows whose column differs from the value; NULL is kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Keeps rows whose column is not NULL."""
    return df.where(F.col(col).isNotNull())


def filter_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Keeps rows whose column is neither NULL nor ''; white space passes."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def filter_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Keeps rows with low <= column <= high; NULL is dropped."""
    return df.where(F.col(col).between(low, high))
