"""Grouping, sorting and top-k helpers with repeatable tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_by_non_null(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Groups after dropping rows with any NULL key (the KPI-table rule)."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*aggs)


def ordered(df: DataFrame, first: Sequence[Column], tiebreak: Sequence[str]) -> DataFrame:
    """Sorts on the given keys, then on tie-break columns ascending, NULLs last."""
    return df.orderBy(*first, *[F.col(c).asc_nulls_last() for c in tiebreak])


def top_k(df: DataFrame, by: str, tiebreak: Sequence[str], k: int = 10) -> DataFrame:
    """The k rows with the largest ``by``; ties broken on the tie-break columns.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own k best rows, so no full sort or single-partition shuffle happens.
    """
    return ordered(df, [F.col(by).desc()], tiebreak).limit(k)


def with_share_of_total(grouped: DataFrame, count_col: str, name: str) -> DataFrame:
    """Adds ``name`` = each group's count as a percentage of all groups' counts.

    The total is a global aggregate, exactly one row, joined back on a
    constant key; broadcasting one row is safe at any scale, and unlike an
    unpartitioned window it never moves the groups into a single task.
    """
    total = grouped.agg(F.sum(count_col).alias("_total")).withColumn("_k", F.lit(1))
    joined = grouped.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.withColumn(name, F.col(count_col) * 100.0 / F.col("_total")).drop("_k", "_total")


def rank_desc_within(df: DataFrame, group: str, value: str, name: str, buckets: int = 64) -> DataFrame:
    """Adds ``name`` = 1 + the number of rows of the same group with a larger value.

    This equals ``rank()`` over (partition by group order by value desc), but
    no task has to hold a whole group: each group's distinct values are cut
    into value buckets at approximate quantiles (``buckets`` split points per
    group, a bounded array), rows in higher buckets are counted per bucket,
    and the exact comparison runs only inside a bucket, over distinct values
    with their counts. A group (NULL included) holding a third of all rows is
    spread over about ``buckets`` tasks; heavy ties collapse into one count.
    """
    g, v = F.col(group), F.col(value)
    counts = df.where(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    qs = [i / buckets for i in range(1, buckets)]
    splits = counts.groupBy(group).agg(F.percentile_approx(value, qs, 10 * buckets).alias("_s"))
    c, s = counts.alias("c"), splits.alias("s")
    bucketed = c.join(s, F.col(f"c.{group}").eqNullSafe(F.col(f"s.{group}"))).select(
        F.col(f"c.{group}").alias(group), F.col(f"c.{value}").alias(value), "_c",
        F.size(F.filter("_s", lambda x: x < F.col(f"c.{value}"))).alias("_b"),
    )
    per_bucket = bucketed.groupBy(group, "_b").agg(F.sum("_c").alias("_n"))
    higher = Window.partitionBy(group).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bucket.withColumn("_above", F.coalesce(F.sum("_n").over(higher), F.lit(0))).drop("_n")
    in_bucket = Window.partitionBy(group, "_b").orderBy(v.desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_greater", F.coalesce(F.sum("_c").over(in_bucket), F.lit(0)))
    r, a = ranked.alias("r"), above.alias("a")
    values = r.join(a, F.col(f"r.{group}").eqNullSafe(F.col(f"a.{group}")) & (F.col("r._b") == F.col("a._b"))).select(
        F.col(f"r.{group}").alias("_g"), F.col(f"r.{value}").alias("_v"),
        (F.lit(1) + F.col("a._above") + F.col("r._greater")).cast("int").alias(name),
    )
    # Rows whose value is NULL find no match and keep a NULL rank.
    joined = df.join(values, g.eqNullSafe(F.col("_g")) & (v == F.col("_v")), "left")
    return joined.drop("_g", "_v")


def sum_if(pred: Column, value: Column) -> Column:
    """Sum of value over rows where pred holds; 0, not NULL, when none do."""
    return F.sum(F.when(pred, value).otherwise(F.lit(0)))
