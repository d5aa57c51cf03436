"""Distributions of delivery times and customers: exact and approximate, and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabbalake.functions import wall_clock_date, wall_clock_hour
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL
from dabbalake.plans.common import delivered

QUANTILES = (0.5, 0.9, 0.99)


def _delivered_minutes(orders: DataFrame) -> DataFrame:
    return orders.where(delivered() & F.col("delivery_mins").isNotNull()).select("city", "delivery_mins")


def delivery_time_percentiles(orders: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile delivery minutes per city.

    The nearest-rank value for q is the smallest v with at least q × n values
    <= v, compared in whole numbers (100 × count >= percent × n). Rows are
    first counted per (city, minutes) value, so the cumulative window runs
    over distinct values rather than over every order; a city with many
    orders but few distinct minute values stays small.
    """
    counts = _delivered_minutes(orders).groupBy("city", "delivery_mins").agg(F.count(F.lit(1)).alias("c"))
    w_cum = Window.partitionBy("city").orderBy("delivery_mins").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("city")
    cum = counts.select(
        "city", "delivery_mins",
        F.sum("c").over(w_cum).alias("cum"),
        F.sum("c").over(w_all).alias("n"),
    )
    names = ("p50_mins", "p90_mins", "p99_mins")
    aggs = [
        F.min(F.when(F.col("cum") * 100 >= F.lit(round(qv * 100)) * F.col("n"), F.col("delivery_mins"))).alias(name)
        for qv, name in zip(QUANTILES, names)
    ]
    return cum.groupBy("city").agg(
        F.max("n").alias("delivered_orders"), *aggs, F.max("delivery_mins").alias("max_mins")
    )


DELIVERY_TIME_PERCENTILES_SQL = q.with_tables(
    """
SELECT city, max(n) AS delivered_orders,
       min(delivery_mins) FILTER (WHERE cum * 100 >= 50 * n) AS p50_mins,
       min(delivery_mins) FILTER (WHERE cum * 100 >= 90 * n) AS p90_mins,
       min(delivery_mins) FILTER (WHERE cum * 100 >= 99 * n) AS p99_mins,
       max(delivery_mins) AS max_mins
FROM (
  SELECT city, delivery_mins,
         sum(c) OVER (PARTITION BY city ORDER BY delivery_mins ROWS UNBOUNDED PRECEDING) AS cum,
         sum(c) OVER (PARTITION BY city) AS n
  FROM (SELECT city, delivery_mins, count(*) AS c FROM orders
        WHERE status = 'delivered' AND delivery_mins IS NOT NULL GROUP BY 1, 2)
) GROUP BY city
""",
    orders=CLEAN_ORDERS_SQL,
)


def approx_delivery_time_percentiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery minutes per city.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial on each task; its rank error is at most n / accuracy
    (0.01 % of the city's rows at the default accuracy).
    """
    return _delivered_minutes(orders).groupBy("city").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        *[
            F.percentile_approx("delivery_mins", qv, accuracy).alias(name)
            for qv, name in zip(QUANTILES, ("p50_mins", "p90_mins", "p99_mins"))
        ],
    )


def approx_unique_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct delivered customers per city and day (HyperLogLog++)."""
    kept = orders.withColumn("order_date", wall_clock_date("placed_at")).where(
        delivered() & F.col("order_date").isNotNull()
    )
    return kept.groupBy("city", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable sample keeping each order with probability ``fraction`` in every city.

    The draw is a hash of (seed, order_id), not a per-partition random stream,
    so the same seed and input give the same sample however the input is
    split, and every city (the NULL city too) is sampled at the same rate.
    """
    u = (F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit((1 << 53) - 1))) / float(1 << 53)
    return orders.where(u < F.lit(fraction)).select("order_id", "city", "status", "total_amount", "placed_at")


def delivery_sla_breaches(orders: DataFrame, promised_mins: float = 60.0) -> DataFrame:
    """Delivered orders over the promised delivery time, per city and hour of day.

    The hour is the wall-clock hour of placement. An order that takes exactly
    the promised time is on time; hours without a breach are listed with 0.
    """
    over = F.col("delivery_mins") - promised_mins
    kept = orders.where(delivered() & F.col("delivery_mins").isNotNull()).select(
        "city", wall_clock_hour("placed_at").alias("hour"), over.alias("over")
    )
    late = F.when(F.col("over") > 0, F.col("over"))
    return kept.where(F.col("hour").isNotNull()).groupBy("city", "hour").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(late).alias("breached_orders"),
        (F.count(late) * 100.0 / F.count(F.lit(1))).alias("breach_pct"),
        F.avg(late).alias("avg_mins_over"),
    )


DELIVERY_SLA_BREACHES_SQL = q.with_tables(
    f"""
SELECT city, CAST(hour({q.wall_ts('placed_at')}) AS INTEGER) AS hour, count(*) AS delivered_orders,
       count(*) FILTER (WHERE delivery_mins > 60) AS breached_orders,
       count(*) FILTER (WHERE delivery_mins > 60) * 100.0 / count(*) AS breach_pct,
       avg(delivery_mins - 60) FILTER (WHERE delivery_mins > 60) AS avg_mins_over
FROM orders
WHERE status = 'delivered' AND delivery_mins IS NOT NULL AND {q.wall_ts('placed_at')} IS NOT NULL
GROUP BY 1, 2
""",
    orders=CLEAN_ORDERS_SQL,
)
