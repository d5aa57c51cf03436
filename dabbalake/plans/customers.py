"""Customer reports: order history, cohorts, new versus returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabbalake.functions import parse_wall_clock_utc, wall_clock_date
from dabbalake.operators import sum_if
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL
from dabbalake.plans.common import delivered


def customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per-customer orders, deliveries, spend, first and last order and restaurants used."""
    placed = parse_wall_clock_utc("placed_at")
    agg = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered()).alias("delivered_orders"),
        sum_if(delivered(), F.col("total_amount")).cast("double").alias("delivered_spend"),
        F.min(placed).alias("first_order_at"),
        F.max(placed).alias("last_order_at"),
        F.count_distinct("restaurant_id").alias("distinct_restaurants"),
    )
    return agg.join(customers.select("customer_id", "name", "city"), "customer_id", "left")


CUSTOMER_SUMMARY_SQL = q.with_tables(
    f"""
SELECT a.*, c.name, c.city FROM (
  SELECT customer_id, count(*) AS orders,
         count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
         CAST(sum(CASE WHEN status = 'delivered' THEN total_amount ELSE 0 END) AS DOUBLE) AS delivered_spend,
         min({q.wall_ts('placed_at')}) AS first_order_at, max({q.wall_ts('placed_at')}) AS last_order_at,
         count(DISTINCT restaurant_id) AS distinct_restaurants
  FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id
) a LEFT JOIN customers c ON a.customer_id = c.customer_id
""",
    orders=CLEAN_ORDERS_SQL,
    customers=CLEAN_CUSTOMERS_SQL,
)


def _delivered_customer_days(orders: DataFrame) -> DataFrame:
    """(customer_id, order_date, n) for delivered orders with a valid placed_at."""
    kept = orders.withColumn("order_date", wall_clock_date("placed_at")).where(
        delivered() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return kept.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly retention of cohorts defined by the month of a customer's first delivery.

    Rows are first reduced to distinct (customer, month) pairs, so a very
    active customer contributes at most one row per month to the windows and
    joins that follow.
    """
    months = (
        _delivered_customer_days(orders)
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id")
    active = months.withColumn("cohort_month", F.min("month").over(by_customer)).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") * 100.0 / F.col("cohort_size")).alias("retention_pct"),
    )


CUSTOMER_COHORT_RETENTION_SQL = q.with_tables(
    """
SELECT cohort_month, months_since, count(*) AS active_customers,
       max(cohort_size) AS cohort_size, count(*) * 100.0 / max(cohort_size) AS retention_pct
FROM (
  SELECT *, count(*) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month,
           CAST(datediff('month', min(month) OVER (PARTITION BY customer_id), month) AS INTEGER) AS months_since
    FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM kept)
  )
) GROUP BY cohort_month, months_since
""",
    orders=CLEAN_ORDERS_SQL,
    kept=f"""
SELECT customer_id, CAST({q.wall_ts('placed_at')} AS DATE) AS order_date FROM orders
WHERE status = 'delivered' AND customer_id IS NOT NULL AND {q.wall_ts('placed_at')} IS NOT NULL
""",
)


def new_vs_returning_customers(orders: DataFrame) -> DataFrame:
    """Per day, ordering customers split into new (first delivery that day) and returning."""
    days = _delivered_customer_days(orders).withColumn(
        "first_date", F.min("order_date").over(Window.partitionBy("customer_id"))
    )
    agg = days.groupBy("order_date").agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("order_date") == F.col("first_date")).alias("new_customers"),
    )
    return agg.withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))


NEW_VS_RETURNING_CUSTOMERS_SQL = q.with_tables(
    """
SELECT order_date, CAST(sum(n) AS BIGINT) AS orders, count(*) AS active_customers,
       count(*) FILTER (WHERE order_date = first_date) AS new_customers,
       count(*) - count(*) FILTER (WHERE order_date = first_date) AS returning_customers
FROM (
  SELECT customer_id, order_date, count(*) AS n,
         min(order_date) OVER (PARTITION BY customer_id) AS first_date
  FROM kept GROUP BY customer_id, order_date
) GROUP BY order_date
""",
    orders=CLEAN_ORDERS_SQL,
    kept=f"""
SELECT customer_id, CAST({q.wall_ts('placed_at')} AS DATE) AS order_date FROM orders
WHERE status = 'delivered' AND customer_id IS NOT NULL AND {q.wall_ts('placed_at')} IS NOT NULL
""",
)
