"""Business questions over the processed tables (SQL rules).

These follow SQL semantics: a NULL key is a group of its own, rounding is
half away from zero, and ties are broken on the group keys ascending with
NULLs last so that results and limits repeat. They read processed tables,
never the curated KPI tables, whose rules differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import round_half_up, to_int_minutes, wall_clock_date
from dabbalake.operators import ordered, sum_if, top_k, with_share_of_total
from dabbalake.plans import sqlparts as q
from dabbalake.plans.common import cancelled, delivered
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL, CLEAN_RESTAURANTS_SQL, CLEAN_RIDERS_SQL



def revenue_by_city(orders: DataFrame) -> DataFrame:
    """Delivered orders, revenue, average order value and customers per city."""
    agg = orders.where(delivered()).groupBy("city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_revenue_rs"),
        round_half_up(F.avg("total_amount"), 2).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return ordered(agg, [F.col("total_revenue_rs").desc()], ["city"])


REVENUE_BY_CITY_SQL = q.with_tables(
    f"""
SELECT city, count(*) AS total_orders, sum(total_amount) AS total_revenue_rs,
       {q.rhu('avg(total_amount)', 2)} AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM orders WHERE status = 'delivered' GROUP BY city
ORDER BY total_revenue_rs DESC, city ASC NULLS LAST
""",
    orders=CLEAN_ORDERS_SQL,
)


def _rated_delivered_by(orders: DataFrame, key: str) -> DataFrame:
    """Pre-aggregates rated delivered orders per dimension id.

    Summing before the join keeps a hot id (one restaurant may take a large
    share of orders) from skewing the join, and shrinks the join input to one
    row per id. Means are rebuilt from sums and counts afterwards.
    """
    return (
        orders.where(delivered() & F.col("customer_rating").isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("total_amount").alias("amount"),
            F.sum("customer_rating").alias("rating_sum"),
            F.sum("delivery_mins").alias("mins_sum"),
            F.count("delivery_mins").alias("mins_n"),
        )
    )


def top10_restaurants(orders: DataFrame, restaurants: DataFrame, k: int = 10) -> DataFrame:
    """Restaurant groups (name, city, cuisine) with the most rated delivered orders."""
    per_id = _rated_delivered_by(orders, "restaurant_id")
    dims = restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"), "city", "cuisine")
    grouped = per_id.join(dims, "restaurant_id", "inner").groupBy("restaurant_name", "city", "cuisine").agg(
        F.sum("n").alias("total_orders"),
        F.sum("amount").alias("total_gmv_rs"),
        round_half_up(F.sum("rating_sum") / F.sum("n"), 2).alias("avg_rating"),
        round_half_up(F.try_divide(F.sum("mins_sum"), F.sum("mins_n")), 1).alias("avg_del_mins"),
    )
    return top_k(grouped, "total_orders", ["restaurant_name", "city", "cuisine"], k)


TOP10_RESTAURANTS_SQL = q.with_tables(
    f"""
SELECT r.name AS restaurant_name, r.city, r.cuisine, count(*) AS total_orders,
       sum(o.total_amount) AS total_gmv_rs,
       {q.rhu('avg(o.customer_rating)', 2)} AS avg_rating,
       {q.rhu('avg(o.delivery_mins)', 1)} AS avg_del_mins
FROM orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.status = 'delivered' AND o.customer_rating IS NOT NULL
GROUP BY r.name, r.city, r.cuisine
ORDER BY total_orders DESC, restaurant_name ASC NULLS LAST, city ASC NULLS LAST, cuisine ASC NULLS LAST
LIMIT 10
""",
    orders=CLEAN_ORDERS_SQL,
    restaurants=CLEAN_RESTAURANTS_SQL,
)


def delivery_speed_by_city(orders: DataFrame) -> DataFrame:
    """Average, fastest and slowest delivery minutes per city, fastest first."""
    agg = (
        orders.where(delivered() & F.col("delivery_mins").isNotNull())
        .groupBy("city")
        .agg(
            round_half_up(F.avg("delivery_mins"), 1).alias("avg_del_mins"),
            to_int_minutes(F.min("delivery_mins")).alias("fastest_mins"),
            to_int_minutes(F.max("delivery_mins")).alias("slowest_mins"),
            F.count(F.lit(1)).alias("delivered_orders"),
        )
    )
    return ordered(agg, [F.col("avg_del_mins").asc()], ["city"])


DELIVERY_SPEED_BY_CITY_SQL = q.with_tables(
    f"""
SELECT city, {q.rhu('avg(delivery_mins)', 1)} AS avg_del_mins,
       CAST(round(min(delivery_mins)) AS INTEGER) AS fastest_mins,
       CAST(round(max(delivery_mins)) AS INTEGER) AS slowest_mins,
       count(*) AS delivered_orders
FROM orders WHERE status = 'delivered' AND delivery_mins IS NOT NULL GROUP BY city
ORDER BY avg_del_mins ASC, city ASC NULLS LAST
""",
    orders=CLEAN_ORDERS_SQL,
)


def popular_items(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k most often delivered menu items, with revenue and average price."""
    agg = orders.where(delivered()).groupBy("item_name").agg(
        F.count(F.lit(1)).alias("times_ordered"),
        F.sum("total_amount").alias("total_revenue_rs"),
        round_half_up(F.avg("item_price"), 2).alias("avg_price_rs"),
    )
    return top_k(agg, "times_ordered", ["item_name"], k)


POPULAR_ITEMS_SQL = q.with_tables(
    f"""
SELECT item_name, count(*) AS times_ordered, sum(total_amount) AS total_revenue_rs,
       {q.rhu('avg(item_price)', 2)} AS avg_price_rs
FROM orders WHERE status = 'delivered' GROUP BY item_name
ORDER BY times_ordered DESC, item_name ASC NULLS LAST LIMIT 10
""",
    orders=CLEAN_ORDERS_SQL,
)


def payment_method_split(orders: DataFrame) -> DataFrame:
    """Transactions, value and share of transactions per payment method.

    The SQL inequality drops a NULL status here, unlike the KPI table.
    """
    agg = orders.where(F.col("status") != "cancelled").groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").alias("total_value_rs"),
    )
    shared = with_share_of_total(agg, "transactions", "pct_share")
    with_share = shared.withColumn("pct_share", round_half_up("pct_share", 1))
    return ordered(with_share, [F.col("transactions").desc()], ["payment_method"])


PAYMENT_METHOD_SPLIT_SQL = q.with_tables(
    f"""
SELECT payment_method, count(*) AS transactions, sum(total_amount) AS total_value_rs,
       {q.rhu('count(*) * 100.0 / sum(count(*)) OVER ()', 1)} AS pct_share
FROM orders WHERE status <> 'cancelled' GROUP BY payment_method
ORDER BY transactions DESC, payment_method ASC NULLS LAST
""",
    orders=CLEAN_ORDERS_SQL,
)


def cancellation_rate_by_city(orders: DataFrame) -> DataFrame:
    """Orders, cancellations, deliveries and cancellation rate per city, worst first."""
    agg = orders.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(cancelled()).alias("cancelled"),
        F.count_if(delivered()).alias("delivered"),
    )
    rated = agg.withColumn(
        "cancel_rate_pct", round_half_up(F.col("cancelled") * 100.0 / F.col("total_orders"), 2)
    )
    return ordered(rated, [F.col("cancel_rate_pct").desc()], ["city"])


CANCELLATION_RATE_BY_CITY_SQL = q.with_tables(
    f"""
SELECT city, count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       {q.rhu("count(*) FILTER (WHERE status = 'cancelled') * 100.0 / count(*)", 2)} AS cancel_rate_pct
FROM orders GROUP BY city
ORDER BY cancel_rate_pct DESC, city ASC NULLS LAST
""",
    orders=CLEAN_ORDERS_SQL,
)


def top10_riders(orders: DataFrame, riders: DataFrame, min_deliveries: int = 3, k: int = 10) -> DataFrame:
    """The k riders with the most rated deliveries, each with at least min_deliveries."""
    per_id = _rated_delivered_by(orders, "rider_id").where(F.col("n") >= min_deliveries)
    dims = riders.select("rider_id", F.col("name").alias("rider_name"), "city", "vehicle_type")
    joined = per_id.join(dims, "rider_id", "inner").select(
        "rider_id", "rider_name", "city", "vehicle_type",
        F.col("n").alias("deliveries"),
        round_half_up(F.try_divide(F.col("mins_sum"), F.col("mins_n")), 1).alias("avg_del_mins"),
        round_half_up(F.col("rating_sum") / F.col("n"), 2).alias("avg_rating"),
    )
    return top_k(joined, "deliveries", ["rider_id"], k)


TOP10_RIDERS_SQL = q.with_tables(
    f"""
SELECT o.rider_id, r.name AS rider_name, r.city, r.vehicle_type, count(*) AS deliveries,
       {q.rhu('avg(o.delivery_mins)', 1)} AS avg_del_mins,
       {q.rhu('avg(o.customer_rating)', 2)} AS avg_rating
FROM orders o JOIN riders r ON o.rider_id = r.rider_id
WHERE o.status = 'delivered' AND o.customer_rating IS NOT NULL AND o.rider_id IS NOT NULL
GROUP BY o.rider_id, r.name, r.city, r.vehicle_type
HAVING count(*) >= 3
ORDER BY deliveries DESC, o.rider_id ASC LIMIT 10
""",
    orders=CLEAN_ORDERS_SQL,
    riders=CLEAN_RIDERS_SQL,
)


def daily_growth(orders: DataFrame) -> DataFrame:
    """Orders placed, delivered, cancelled and delivered revenue per calendar day."""
    dated = orders.withColumn("order_date", wall_clock_date("placed_at")).where(
        F.col("order_date").isNotNull()
    )
    agg = dated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders_placed"),
        F.count_if(delivered()).alias("delivered"),
        F.count_if(cancelled()).alias("cancelled"),
        sum_if(delivered(), F.col("total_amount")).cast("double").alias("daily_revenue_rs"),
    )
    return agg.orderBy("order_date")


DAILY_GROWTH_SQL = q.with_tables(
    f"""
SELECT CAST({q.wall_ts('placed_at')} AS DATE) AS order_date, count(*) AS orders_placed,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(sum(CASE WHEN status = 'delivered' THEN total_amount ELSE 0 END) AS DOUBLE) AS daily_revenue_rs
FROM orders WHERE {q.wall_ts('placed_at')} IS NOT NULL
GROUP BY 1 ORDER BY 1
""",
    orders=CLEAN_ORDERS_SQL,
)
