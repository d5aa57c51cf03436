"""Rider workload reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import parse_wall_clock_utc, wall_clock_date
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL
from dabbalake.plans.common import delivered


def rider_daily_load(orders: DataFrame) -> DataFrame:
    """Deliveries, delivery minutes and cities covered per rider and day."""
    kept = orders.withColumn("order_date", wall_clock_date("placed_at")).where(
        delivered() & F.col("rider_id").isNotNull() & F.col("order_date").isNotNull()
    )
    placed = parse_wall_clock_utc("placed_at")
    return kept.groupBy("rider_id", "order_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("delivery_mins").alias("total_del_mins"),
        F.count_distinct("city").alias("cities"),
        F.min(placed).alias("first_placed_at"),
        F.max(placed).alias("last_placed_at"),
    )


RIDER_DAILY_LOAD_SQL = q.with_tables(
    f"""
SELECT rider_id, CAST({q.wall_ts('placed_at')} AS DATE) AS order_date, count(*) AS deliveries,
       sum(delivery_mins) AS total_del_mins, count(DISTINCT city) AS cities,
       min({q.wall_ts('placed_at')}) AS first_placed_at, max({q.wall_ts('placed_at')}) AS last_placed_at
FROM orders
WHERE status = 'delivered' AND rider_id IS NOT NULL AND {q.wall_ts('placed_at')} IS NOT NULL
GROUP BY 1, 2
""",
    orders=CLEAN_ORDERS_SQL,
)
