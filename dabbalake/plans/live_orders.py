"""Orders of the live feed: beside the exported ones, and how long kitchens take.

Results depend on earliest times and latest events only, so repeated and
re-sent feed files change nothing and need not be removed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import format_utc, normalize_text, null_tokens
from dabbalake.functions.times import WALL_CLOCK_FORMAT
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL
from dabbalake.plans.feed import LATEST_ORDER_STATE_SQL, latest_order_state, with_event_time


def _minutes(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 60e6


def combined_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Processed orders and live orders as one table, ``source`` 'export' or 'live'.

    A live order takes its values from its latest event, cleaned as exports
    are, its ``placed_at`` from its earliest placed event and its delivery
    minutes from there to its earliest delivered event. An order found in both
    keeps its exported row; live orders without an id are left out.
    """
    times = with_event_time(events.where(F.col("status").isin("placed", "delivered"))).groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "placed", F.col("event_time"))).alias("placed"),
        F.min(F.when(F.col("status") == "delivered", F.col("event_time"))).alias("dropoff"),
    )
    named = latest_order_state(events).where(null_tokens("order_id").isNotNull())
    live = named.join(times, "order_id", "left").select(
        "order_id",
        F.lit("live").alias("source"),
        *[null_tokens(c).alias(c) for c in ("customer_id", "restaurant_id", "rider_id", "item_name")],
        "quantity", "item_price", "total_amount",
        null_tokens("payment_method").alias("payment_method"),
        normalize_text(null_tokens("city")).alias("city"),
        null_tokens("status").alias("status"),
        format_utc("placed", WALL_CLOCK_FORMAT).alias("placed_at"),
        _minutes("dropoff", "placed").alias("delivery_mins"),
        F.lit(None).cast("double").alias("customer_rating"),
    )
    exported = orders.withColumn("source", F.lit("export")).select(*live.columns)
    return exported.unionByName(live.join(orders.select("order_id"), "order_id", "left_anti"))


COMBINED_ORDERS_SQL = q.with_tables(
    f"""
SELECT order_id, 'export' AS source, customer_id, restaurant_id, rider_id, item_name, quantity, item_price,
       total_amount, payment_method, city, status, placed_at, delivery_mins, customer_rating
FROM orders
UNION ALL
SELECT order_id, 'live', {q.miss('customer_id')}, {q.miss('restaurant_id')}, {q.miss('rider_id')},
       {q.miss('item_name')}, quantity, item_price, total_amount, {q.miss('payment_method')},
       {q.norm('(' + q.miss('city') + ')')}, {q.miss('status')},
       strftime(make_timestamp(placed_us), '%Y-%m-%dT%H:%M:%S'), (dropoff_us - placed_us) / 60e6, NULL
FROM latest LEFT JOIN times USING (order_id)
WHERE NOT {q.is_miss('order_id')} AND order_id NOT IN (SELECT order_id FROM orders)
""",
    orders=CLEAN_ORDERS_SQL,
    latest="SELECT * FROM (" + LATEST_ORDER_STATE_SQL + ")",
    times="""
SELECT order_id, min(us) FILTER (WHERE status = 'placed') AS placed_us,
       min(us) FILTER (WHERE status = 'delivered') AS dropoff_us
FROM (SELECT order_id, status, epoch_us(TRY_CAST(timestamp || 'Z' AS TIMESTAMPTZ)) AS us FROM order_events)
GROUP BY order_id
""",
)


def restaurant_prep_times(events: DataFrame) -> DataFrame:
    """Orders, mean and longest minutes from confirmed to out for delivery.

    One row per restaurant and UTC hour of day. An order counts once, for the
    restaurant and hour of its earliest confirmed event (ties to the smallest
    restaurant id); orders lacking either step are left out.
    """
    steps = with_event_time(events.where(F.col("status").isin("confirmed", "out_for_delivery")))
    kitchen = F.struct("event_time", F.col("restaurant_id").isNull().alias("unnamed"), "restaurant_id")
    per_order = steps.where(F.col("event_time").isNotNull()).groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "confirmed", kitchen)).alias("c"),
        F.min(F.when(F.col("status") == "out_for_delivery", F.col("event_time"))).alias("pickup"),
    )
    timed = per_order.where(F.col("c").isNotNull() & F.col("pickup").isNotNull()).select(
        F.col("c.restaurant_id").alias("restaurant_id"),
        format_utc("c.event_time", "H").cast("int").alias("hour"),
        _minutes("pickup", "c.event_time").alias("prep_mins"),
    )
    return timed.groupBy("restaurant_id", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("prep_mins").alias("avg_prep_mins"),
        F.max("prep_mins").alias("max_prep_mins"),
    )


RESTAURANT_PREP_TIMES_SQL = """
WITH steps AS (
  SELECT order_id, restaurant_id, status, epoch_us(TRY_CAST(timestamp || 'Z' AS TIMESTAMPTZ)) AS us FROM order_events
), confirmed AS (
  SELECT * FROM steps WHERE status = 'confirmed' AND us IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY us, restaurant_id NULLS LAST) = 1
), pickup AS (
  SELECT order_id, min(us) AS us FROM steps WHERE status = 'out_for_delivery' GROUP BY order_id HAVING min(us) IS NOT NULL
)
SELECT c.restaurant_id, CAST(c.us // 3600000000 % 24 AS INTEGER) AS hour, count(*) AS orders,
       avg((p.us - c.us) / 60e6) AS avg_prep_mins, max((p.us - c.us) / 60e6) AS max_prep_mins
FROM confirmed c JOIN pickup p ON p.order_id IS NOT DISTINCT FROM c.order_id
GROUP BY 1, 2
"""


def customer_sessions(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Groups each customer's live orders into sessions; orders at most ``gap_minutes`` apart share one.

    An order counts at its earliest event, with that event's customer,
    restaurant and amount. Orders without a customer or a valid time are left out.
    """
    timed = with_event_time(events).where(F.col("event_time").isNotNull() & F.col("order_id").isNotNull())
    first = F.min_by(F.struct(null_tokens("customer_id").alias("customer_id"), "restaurant_id", "total_amount"), F.struct("event_time", "event_id"))
    placed = timed.groupBy("order_id").agg(first.alias("o"), F.min("event_time").alias("placed_at")).select("o.*", "placed_at")
    session = F.session_window("placed_at", f"{gap_minutes} minutes").alias("session")
    sessions = placed.where(F.col("customer_id").isNotNull()).groupBy("customer_id", session).agg(
        F.max("placed_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.sum("total_amount").alias("amount"),
    )
    return sessions.select("customer_id", F.col("session.start").alias("first_order_at"), "last_order_at", "orders", "restaurants", "amount")


CUSTOMER_FEED_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT *, TRY_CAST(timestamp || 'Z' AS TIMESTAMPTZ) AS placed_at FROM order_events WHERE order_id IS NOT NULL
), placed AS (
  SELECT {q.miss('customer_id')} AS customer_id, restaurant_id, total_amount, placed_at FROM timed WHERE placed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY placed_at, event_id) = 1
), gaps AS (
  SELECT *, coalesce(placed_at - lag(placed_at) OVER w > INTERVAL 60 MINUTE, TRUE) AS opens FROM placed WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY placed_at)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY customer_id ORDER BY placed_at) AS session FROM gaps
)
SELECT customer_id, min(placed_at) AS first_order_at, max(placed_at) AS last_order_at, count(*) AS orders,
       count(DISTINCT restaurant_id) AS restaurants, sum(total_amount) AS amount
FROM numbered GROUP BY customer_id, session
"""
