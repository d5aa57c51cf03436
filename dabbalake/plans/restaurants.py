"""Restaurant-facing reports over processed orders and restaurants.

Orders are aggregated per restaurant id before they meet the restaurant
dimension: one restaurant may take a large share of all orders, and a join
on the raw fact rows would send that share to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import normalize_text, parse_wall_clock_utc, wall_clock_date
from dabbalake.operators import rank_desc_within
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL, CLEAN_RESTAURANTS_SQL
from dabbalake.plans.common import delivered


def restaurant_daily_kpis(orders: DataFrame) -> DataFrame:
    """Delivered orders, GMV, delivery time and ratings per restaurant and day."""
    kept = orders.withColumn("order_date", wall_clock_date("placed_at")).where(
        delivered() & F.col("restaurant_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return kept.groupBy("restaurant_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("gmv"),
        F.avg("delivery_mins").alias("avg_del_mins"),
        F.count("customer_rating").alias("rated_orders"),
        F.avg("customer_rating").alias("avg_rating"),
    )


RESTAURANT_DAILY_KPIS_SQL = q.with_tables(
    f"""
SELECT restaurant_id, CAST({q.wall_ts('placed_at')} AS DATE) AS order_date, count(*) AS orders,
       sum(total_amount) AS gmv, avg(delivery_mins) AS avg_del_mins,
       count(customer_rating) AS rated_orders, avg(customer_rating) AS avg_rating
FROM orders
WHERE status = 'delivered' AND restaurant_id IS NOT NULL AND {q.wall_ts('placed_at')} IS NOT NULL
GROUP BY 1, 2
""",
    orders=CLEAN_ORDERS_SQL,
)


def cuisine_revenue_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered orders, revenue, restaurants and rating per cuisine and order city."""
    per_id = (
        orders.where(delivered() & F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", "city")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("total_amount").alias("amount"),
            F.sum("customer_rating").alias("rating_sum"),
            F.count("customer_rating").alias("rating_n"),
        )
    )
    joined = per_id.join(restaurants.select("restaurant_id", "cuisine"), "restaurant_id", "inner")
    return joined.groupBy("cuisine", "city").agg(
        F.sum("n").alias("orders"),
        F.sum("amount").alias("revenue"),
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("avg_rating"),
    )


CUISINE_REVENUE_BY_CITY_SQL = q.with_tables(
    """
SELECT r.cuisine, o.city, count(*) AS orders, sum(o.total_amount) AS revenue,
       count(DISTINCT o.restaurant_id) AS restaurants, avg(o.customer_rating) AS avg_rating
FROM orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.status = 'delivered' GROUP BY 1, 2
""",
    orders=CLEAN_ORDERS_SQL,
    restaurants=CLEAN_RESTAURANTS_SQL,
)


def restaurant_rank_in_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Ranks every restaurant with delivered orders by GMV within its own city.

    Ranking runs over one row per restaurant, not over orders, and uses a
    bucketed rank, so a city holding a large share of all restaurants is not
    ranked in a single task. The totals are checkpointed first: ranks are joined
    back on them, and a sum computed again in another order may differ in its
    last digit.
    """
    per_id = orders.where(delivered()).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("gmv")
    )
    dims = restaurants.select("restaurant_id", normalize_text("city").alias("city"))
    joined = per_id.join(dims, "restaurant_id", "inner").checkpoint()
    ranked = rank_desc_within(joined, "city", "gmv", "city_rank")
    return ranked.select("restaurant_id", "city", "orders", "gmv", "city_rank")


RESTAURANT_RANK_IN_CITY_SQL = q.with_tables(
    f"""
SELECT restaurant_id, city, orders, gmv,
       CAST(rank() OVER (PARTITION BY city ORDER BY gmv DESC) AS INTEGER) AS city_rank
FROM (
  SELECT o.restaurant_id, {q.norm('r.city')} AS city, count(*) AS orders, sum(o.total_amount) AS gmv
  FROM orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
  WHERE o.status = 'delivered' GROUP BY 1, 2
)
""",
    orders=CLEAN_ORDERS_SQL,
    restaurants=CLEAN_RESTAURANTS_SQL,
)


def rating_distribution(orders: DataFrame) -> DataFrame:
    """Delivered orders per whole customer rating 1 to 5, per restaurant."""
    rating = F.col("customer_rating")
    kept = orders.where(delivered() & F.col("restaurant_id").isNotNull() & rating.isin(1.0, 2.0, 3.0, 4.0, 5.0))
    agg = kept.groupBy("restaurant_id").agg(
        *[F.count_if(rating == float(v)).alias(f"r{v}") for v in range(1, 6)],
        F.count(F.lit(1)).alias("rated_orders"),
        F.avg(rating).alias("avg_rating"),
    )
    return agg


RATING_DISTRIBUTION_SQL = q.with_tables(
    "SELECT restaurant_id, "
    + ", ".join(f"count(*) FILTER (WHERE customer_rating = {v}) AS r{v}" for v in range(1, 6))
    + ", count(*) AS rated_orders, avg(customer_rating) AS avg_rating FROM orders "
    "WHERE status = 'delivered' AND restaurant_id IS NOT NULL AND customer_rating IN (1, 2, 3, 4, 5) "
    "GROUP BY restaurant_id",
    orders=CLEAN_ORDERS_SQL,
)


def inactive_restaurant_orders(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders still reaching restaurants marked inactive, per restaurant."""
    per_id = orders.where(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered()).alias("delivered"),
        F.max(parse_wall_clock_utc("placed_at")).alias("last_placed_at"),
    )
    inactive = restaurants.where(F.col("is_active") == F.lit(False)).select("restaurant_id", "name")
    return per_id.join(inactive, "restaurant_id", "inner").select(
        "restaurant_id", "name", "orders", "delivered", "last_placed_at"
    )


INACTIVE_RESTAURANT_ORDERS_SQL = q.with_tables(
    f"""
SELECT o.restaurant_id, r.name, count(*) AS orders,
       count(*) FILTER (WHERE o.status = 'delivered') AS delivered,
       max({q.wall_ts('o.placed_at')}) AS last_placed_at
FROM orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE r.is_active = FALSE GROUP BY 1, 2
""",
    orders=CLEAN_ORDERS_SQL,
    restaurants=CLEAN_RESTAURANTS_SQL,
)
