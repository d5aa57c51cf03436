"""Curated KPI tables (processed → curated), built with the KPI-table rules.

Unlike the business questions, these drop rows with a NULL group key and
round half to even on the scaled value (30.25 → 30.2). Each table is an
aggregate that is joined to its dimension only after aggregation, so the join
sees one row per restaurant or rider however skewed the orders are, and a
missing dimension row leaves NULL attributes instead of dropping the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import percentage, round_half_even, wall_clock_date
from dabbalake.operators import group_by_non_null, ordered
from dabbalake.plans import sqlparts as q
from dabbalake.plans.common import cancelled, delivered
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL, CLEAN_RESTAURANTS_SQL, CLEAN_RIDERS_SQL


# Curated table names in the lake; the cancellation table is stored as 'cancellation'.
CURATED_NAMES = {
    "daily_revenue": "daily_revenue",
    "top_restaurants": "top_restaurants",
    "rider_performance": "rider_performance",
    "cancellation_analysis": "cancellation",
    "payment_analysis": "payment_analysis",
}


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Delivered revenue, orders, order value, delivery time and customers per city and day."""
    dated = orders.where(delivered()).withColumn(
        "order_date", F.date_format(wall_clock_date("placed_at"), "yyyy-MM-dd")
    )
    agg = group_by_non_null(
        dated,
        ["city", "order_date"],
        round_half_even(F.sum("total_amount"), 2).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        round_half_even(F.avg("total_amount"), 2).alias("avg_order_value"),
        round_half_even(F.avg("delivery_mins"), 1).alias("avg_delivery_mins"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return agg.orderBy("city", "order_date")


DAILY_REVENUE_SQL = q.with_tables(
    f"""
SELECT city, strftime(CAST({q.wall_ts('placed_at')} AS DATE), '%Y-%m-%d') AS order_date,
       {q.rhe('sum(total_amount)', 2)} AS total_revenue, count(order_id) AS total_orders,
       {q.rhe('avg(total_amount)', 2)} AS avg_order_value,
       {q.rhe('avg(delivery_mins)', 1)} AS avg_delivery_mins,
       count(DISTINCT customer_id) AS unique_customers
FROM orders
WHERE status = 'delivered' AND city IS NOT NULL AND {q.wall_ts('placed_at')} IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
""",
    orders=CLEAN_ORDERS_SQL,
)


def top_restaurants(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered orders, GMV, order value, rating and delivery time per restaurant."""
    agg = group_by_non_null(
        orders.where(delivered()),
        ["restaurant_id"],
        F.count("order_id").alias("total_orders"),
        round_half_even(F.sum("total_amount"), 2).alias("total_gmv"),
        round_half_even(F.avg("total_amount"), 2).alias("avg_order_value"),
        round_half_even(F.avg("customer_rating"), 2).alias("avg_rating"),
        round_half_even(F.avg("delivery_mins"), 1).alias("avg_del_mins"),
    )
    dims = restaurants.select("restaurant_id", "name", "city", "cuisine")
    return ordered(agg.join(dims, "restaurant_id", "left"), [F.col("total_orders").desc()], ["restaurant_id"])


TOP_RESTAURANTS_SQL = q.with_tables(
    f"""
SELECT a.*, r.name, r.city, r.cuisine FROM (
  SELECT restaurant_id, count(order_id) AS total_orders,
         {q.rhe('sum(total_amount)', 2)} AS total_gmv,
         {q.rhe('avg(total_amount)', 2)} AS avg_order_value,
         {q.rhe('avg(customer_rating)', 2)} AS avg_rating,
         {q.rhe('avg(delivery_mins)', 1)} AS avg_del_mins
  FROM orders WHERE status = 'delivered' AND restaurant_id IS NOT NULL GROUP BY restaurant_id
) a LEFT JOIN restaurants r ON a.restaurant_id = r.restaurant_id
ORDER BY total_orders DESC, restaurant_id
""",
    orders=CLEAN_ORDERS_SQL,
    restaurants=CLEAN_RESTAURANTS_SQL,
)


def rider_performance(orders: DataFrame, riders: DataFrame) -> DataFrame:
    """Deliveries, delivery time, rating and cities served per rider."""
    agg = group_by_non_null(
        orders.where(delivered()),
        ["rider_id"],
        F.count("order_id").alias("deliveries_done"),
        round_half_even(F.avg("delivery_mins"), 1).alias("avg_del_mins"),
        round_half_even(F.avg("customer_rating"), 2).alias("avg_rating"),
        F.count_distinct("city").alias("cities_served"),
    )
    dims = riders.select("rider_id", "name", "city", "vehicle_type")
    return ordered(agg.join(dims, "rider_id", "left"), [F.col("deliveries_done").desc()], ["rider_id"])


RIDER_PERFORMANCE_SQL = q.with_tables(
    f"""
SELECT a.*, r.name, r.city, r.vehicle_type FROM (
  SELECT rider_id, count(order_id) AS deliveries_done,
         {q.rhe('avg(delivery_mins)', 1)} AS avg_del_mins,
         {q.rhe('avg(customer_rating)', 2)} AS avg_rating,
         count(DISTINCT city) AS cities_served
  FROM orders WHERE status = 'delivered' AND rider_id IS NOT NULL GROUP BY rider_id
) a LEFT JOIN riders r ON a.rider_id = r.rider_id
ORDER BY deliveries_done DESC, rider_id
""",
    orders=CLEAN_ORDERS_SQL,
    riders=CLEAN_RIDERS_SQL,
)


def cancellation_analysis(orders: DataFrame) -> DataFrame:
    """Order, cancellation and delivery counts and rates per city, in-flight orders included."""
    agg = group_by_non_null(
        orders,
        ["city"],
        F.count("order_id").alias("total_orders"),
        F.count_if(cancelled()).alias("cancelled_orders"),
        F.count_if(delivered()).alias("delivered_orders"),
    )
    return agg.select(
        "*",
        round_half_even(percentage("cancelled_orders", "total_orders"), 2).alias("cancel_rate_pct"),
        round_half_even(percentage("delivered_orders", "total_orders"), 2).alias("delivery_success_pct"),
    ).orderBy("city")


CANCELLATION_ANALYSIS_SQL = q.with_tables(
    f"""
SELECT city, count(order_id) AS total_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
       {q.rhe("count(*) FILTER (WHERE status = 'cancelled') * 100.0 / count(order_id)", 2)} AS cancel_rate_pct,
       {q.rhe("count(*) FILTER (WHERE status = 'delivered') * 100.0 / count(order_id)", 2)} AS delivery_success_pct
FROM orders WHERE city IS NOT NULL GROUP BY city ORDER BY city
""",
    orders=CLEAN_ORDERS_SQL,
)


def payment_analysis(orders: DataFrame) -> DataFrame:
    """Transactions, value and order value per payment method for orders not cancelled.

    The null-safe inequality keeps orders with a NULL status.
    """
    kept = orders.where(~F.col("status").eqNullSafe("cancelled"))
    agg = group_by_non_null(
        kept,
        ["payment_method"],
        F.count("order_id").alias("transaction_count"),
        round_half_even(F.sum("total_amount"), 2).alias("total_value"),
        round_half_even(F.avg("total_amount"), 2).alias("avg_order_value"),
    )
    return ordered(agg, [F.col("transaction_count").desc()], ["payment_method"])


PAYMENT_ANALYSIS_SQL = q.with_tables(
    f"""
SELECT payment_method, count(order_id) AS transaction_count,
       {q.rhe('sum(total_amount)', 2)} AS total_value,
       {q.rhe('avg(total_amount)', 2)} AS avg_order_value
FROM orders WHERE status IS DISTINCT FROM 'cancelled' AND payment_method IS NOT NULL
GROUP BY payment_method ORDER BY transaction_count DESC, payment_method
""",
    orders=CLEAN_ORDERS_SQL,
)



def sort_curated(name: str, df: DataFrame) -> DataFrame:
    """Applies a curated table's documented row order."""
    if name == "daily_revenue":
        return df.orderBy("city", "order_date")
    if name == "top_restaurants":
        return ordered(df, [F.col("total_orders").desc()], ["restaurant_id"])
    if name == "rider_performance":
        return ordered(df, [F.col("deliveries_done").desc()], ["rider_id"])
    if name == "cancellation_analysis":
        return df.orderBy("city")
    return ordered(df, [F.col("transaction_count").desc()], ["payment_method"])
