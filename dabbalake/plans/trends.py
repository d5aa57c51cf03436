"""Time and city trends over processed orders: months, days, hours, items, statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabbalake.functions import iso_weekday, wall_clock_date, wall_clock_hour
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL
from dabbalake.plans.common import cancelled, delivered
from dabbalake.schemas import STATUSES


def _dated_delivered(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date", wall_clock_date("placed_at")).where(
        delivered() & F.col("order_date").isNotNull()
    )


def city_monthly_revenue(orders: DataFrame) -> DataFrame:
    """Delivered revenue per city and calendar month, with month-over-month growth.

    The previous month is found by an equi-join of the monthly aggregate on
    (city, month - 1): the aggregate is small, and a missing month gives NULL.
    """
    monthly = (
        _dated_delivered(orders)
        .withColumn("month", F.trunc("order_date", "month"))
        .groupBy("city", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    prev = monthly.select(
        F.col("city").alias("p_city"),
        F.add_months("month", 1).alias("p_month"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = monthly.join(
        prev,
        F.col("city").eqNullSafe(F.col("p_city")) & (F.col("month") == F.col("p_month")),
        "left",
    )
    return joined.select(
        "city", "month", "orders", "revenue", "unique_customers", "prev_revenue",
        F.try_divide((F.col("revenue") - F.col("prev_revenue")) * 100.0, F.col("prev_revenue")).alias("growth_pct"),
    )


CITY_MONTHLY_REVENUE_SQL = q.with_tables(
    """
SELECT m.city, m.month, m.orders, m.revenue, m.unique_customers, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) * 100.0 / p.revenue END AS growth_pct
FROM monthly m LEFT JOIN monthly p
  ON m.city IS NOT DISTINCT FROM p.city AND m.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)
""",
    orders=CLEAN_ORDERS_SQL,
    monthly=f"""
SELECT city, CAST(date_trunc('month', {q.wall_ts('placed_at')}) AS DATE) AS month,
       count(*) AS orders, sum(total_amount) AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM orders WHERE status = 'delivered' AND {q.wall_ts('placed_at')} IS NOT NULL GROUP BY 1, 2
""",
)


def daily_revenue_growth(orders: DataFrame) -> DataFrame:
    """Delivered revenue for every calendar day in range, empty days as 0, with day-over-day growth."""
    kept = _dated_delivered(orders)
    daily = kept.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    days = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("order_date")
    )
    filled = days.join(daily, "order_date", "left").select(
        "order_date",
        F.coalesce("n", F.lit(0)).cast("long").alias("delivered_orders"),
        F.coalesce("amount", F.lit(0.0)).alias("revenue"),
    )
    prev = filled.select(
        F.date_add("order_date", 1).alias("order_date"), F.col("revenue").alias("prev_revenue")
    )
    out = filled.join(prev, "order_date", "left").select(
        "order_date", "delivered_orders", "revenue", "prev_revenue",
        F.try_divide((F.col("revenue") - F.col("prev_revenue")) * 100.0, F.col("prev_revenue")).alias("growth_pct"),
    )
    return out.orderBy("order_date")


DAILY_REVENUE_GROWTH_SQL = q.with_tables(
    """
SELECT f.order_date, f.delivered_orders, f.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (f.revenue - p.revenue) * 100.0 / p.revenue END AS growth_pct
FROM filled f LEFT JOIN filled p ON p.order_date = f.order_date - 1
ORDER BY f.order_date
""",
    orders=CLEAN_ORDERS_SQL,
    daily=f"""
SELECT CAST({q.wall_ts('placed_at')} AS DATE) AS order_date, count(*) AS n, sum(total_amount) AS amount
FROM orders WHERE status = 'delivered' AND {q.wall_ts('placed_at')} IS NOT NULL GROUP BY 1
""",
    filled="""
SELECT CAST(d.order_date AS DATE) AS order_date, CAST(coalesce(n, 0) AS BIGINT) AS delivered_orders,
       CAST(coalesce(amount, 0) AS DOUBLE) AS revenue
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS order_date FROM daily) d
LEFT JOIN daily ON daily.order_date = CAST(d.order_date AS DATE)
""",
)


def hourly_demand(orders: DataFrame) -> DataFrame:
    """Orders per city, ISO weekday and wall-clock hour, with delivered and cancelled counts."""
    timed = orders.withColumn("order_date", wall_clock_date("placed_at")).where(F.col("order_date").isNotNull())
    return timed.groupBy(
        "city",
        iso_weekday("order_date").alias("weekday"),
        wall_clock_hour("placed_at").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered()).alias("delivered"),
        F.count_if(cancelled()).alias("cancelled"),
        F.avg("total_amount").alias("avg_order_value"),
    )


HOURLY_DEMAND_SQL = q.with_tables(
    f"""
SELECT city, CAST(isodow({q.wall_ts('placed_at')}) AS INTEGER) AS weekday,
       CAST(hour({q.wall_ts('placed_at')}) AS INTEGER) AS hour,
       count(*) AS orders, count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       avg(total_amount) AS avg_order_value
FROM orders WHERE {q.wall_ts('placed_at')} IS NOT NULL GROUP BY 1, 2, 3
""",
    orders=CLEAN_ORDERS_SQL,
)


def top_items_per_city(orders: DataFrame, k: int = 3) -> DataFrame:
    """The k most often delivered items of each city, ranked.

    The ranking window runs over the (city, item) aggregate, and the
    ``row_number() <= k`` filter becomes a WindowGroupLimit, so each task keeps
    only its k best items per city before rows meet.
    """
    per_item = orders.where(delivered()).groupBy("city", "item_name").agg(
        F.count(F.lit(1)).alias("times_ordered"), F.sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("city").orderBy(F.col("times_ordered").desc(), F.col("item_name").asc_nulls_last())
    ranked = per_item.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= k)
    return ranked.select("city", "item_rank", "item_name", "times_ordered", "revenue")


TOP_ITEMS_PER_CITY_SQL = q.with_tables(
    """
SELECT city, CAST(item_rank AS INTEGER) AS item_rank, item_name, times_ordered, revenue FROM (
  SELECT city, item_name, count(*) AS times_ordered, sum(total_amount) AS revenue,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, item_name ASC NULLS LAST) AS item_rank
  FROM orders WHERE status = 'delivered' GROUP BY city, item_name
) WHERE item_rank <= 3
""",
    orders=CLEAN_ORDERS_SQL,
)


def status_mix_by_city(orders: DataFrame) -> DataFrame:
    """Orders per status per city in one wide row; other statuses, NULL included, apart."""
    counts = [F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
    known = F.col("status").isin(*STATUSES)
    return orders.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *counts,
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other_status"),
    )


STATUS_MIX_BY_CITY_SQL = q.with_tables(
    "SELECT city, count(*) AS total_orders, "
    + ", ".join(f"count(*) FILTER (WHERE status = '{s}') AS {s}" for s in STATUSES)
    + ", count(*) FILTER (WHERE status IS NULL OR status NOT IN ("
    + ", ".join(f"'{s}'" for s in STATUSES)
    + ")) AS other_status FROM orders GROUP BY city",
    orders=CLEAN_ORDERS_SQL,
)

