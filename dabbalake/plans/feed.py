"""The live order feed: lifecycle steps, latest state per order, funnel and timings.

Feed rows arrive at least once: a file may land twice unchanged, or be
re-sent under a new name, so events are made distinct by ``event_id`` where
they are counted; earliest times and steps reached are the same with repeats. Event times are the feed's UTC text read as instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import parse_event_time, seconds_between, utc_date
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL
from dabbalake.plans.common import delivered
from dabbalake.schemas import LIFECYCLE

STATE_COLUMNS = (
    "order_id", "event_id", "status", "event_time", "customer_id", "restaurant_id",
    "rider_id", "item_name", "quantity", "item_price", "total_amount", "payment_method", "city",
)


def lifecycle_step(status: Column | str) -> Column:
    """Position of a status in the lifecycle (placed = 0 … delivered = 4); else NULL."""
    c = F.col(status) if isinstance(status, str) else status
    expr = F.when(c == LIFECYCLE[0], F.lit(0))
    for i, s in enumerate(LIFECYCLE[1:], start=1):
        expr = expr.when(c == s, F.lit(i))
    return expr


def expand_order_lifecycle(orders: DataFrame) -> DataFrame:
    """Each delivered order as its five status steps, placed to delivered.

    The rider appears on the last two steps only, as the live feed emits it.
    """
    steps = F.posexplode(F.array(*[F.lit(s) for s in LIFECYCLE]))
    rows = orders.where(delivered()).select("*", steps.alias("step", "step_status"))
    return rows.select(
        "order_id",
        F.col("step").cast("int").alias("step"),
        F.col("step_status").alias("status"),
        F.when(F.col("step") >= 3, F.col("rider_id")).alias("rider_id"),
        "customer_id", "restaurant_id", "item_name", "quantity", "item_price",
        "total_amount", "payment_method", "city",
    )


EXPAND_ORDER_LIFECYCLE_SQL = q.with_tables(
    """
SELECT order_id, CAST(s.step AS INTEGER) AS step, s.status,
       CASE WHEN s.step >= 3 THEN rider_id END AS rider_id, customer_id, restaurant_id,
       item_name, quantity, item_price, total_amount, payment_method, city
FROM orders CROSS JOIN (VALUES (0, 'placed'), (1, 'confirmed'), (2, 'preparing'),
                               (3, 'out_for_delivery'), (4, 'delivered')) s(step, status)
WHERE orders.status = 'delivered'
""",
    orders=CLEAN_ORDERS_SQL,
)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy that landed first (ties by file_name).

    Copies of an event_id carry the same event, so which copy is kept only
    matters for the landing columns.
    """
    first = F.min_by(F.struct(*events.columns), F.struct("landed_at", "file_name"))
    return events.groupBy("event_id").agg(first.alias("e")).select("e.*")


def with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", parse_event_time("timestamp"))


def latest_order_state(events: DataFrame) -> DataFrame:
    """Each order's latest whole event and its count of distinct events.

    The latest event has the greatest event time, ties to the later lifecycle
    step, then the greater event_id; every column comes from that one event.
    ``max_by`` over a struct is a partial aggregate, so each task reduces its
    rows to one per order before the shuffle.
    """
    timed = with_event_time(distinct_events(events)).withColumn("step", lifecycle_step("status"))
    order_key = F.struct(F.col("event_time"), F.coalesce("step", F.lit(-1)), F.col("event_id"))
    latest = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS]), order_key)
    agg = timed.groupBy("order_id").agg(latest.alias("s"), F.count(F.lit(1)).alias("events_seen"))
    return agg.select("s.*", "events_seen")


def _events_sql() -> str:
    return """
SELECT *, CAST(timestamp || 'Z' AS TIMESTAMPTZ) AS event_time,
       CASE status WHEN 'placed' THEN 0 WHEN 'confirmed' THEN 1 WHEN 'preparing' THEN 2
                   WHEN 'out_for_delivery' THEN 3 WHEN 'delivered' THEN 4 ELSE -1 END AS step
FROM (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_name) = 1)
"""


LATEST_ORDER_STATE_SQL = q.with_tables(
    """
SELECT order_id, event_id, status, event_time, customer_id, restaurant_id, rider_id, item_name,
       quantity, item_price, total_amount, payment_method, city, events_seen
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS events_seen FROM ev)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, step DESC, event_id DESC) = 1
""",
    ev=_events_sql(),
)


def event_funnel(events: DataFrame) -> DataFrame:
    """Orders reaching each lifecycle step, with conversion from placed and from the previous step."""
    reached = (
        events.where(F.col("status").isin(*LIFECYCLE))
        .select("order_id", "status")
        .distinct()
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders_reached"))
    )
    steps = reached.select(
        "status", lifecycle_step("status").alias("step"), "orders_reached"
    )
    # Five rows at most: pivot them into one row to compare steps without a window.
    wide = steps.groupBy().pivot("step", list(range(len(LIFECYCLE)))).agg(F.first("orders_reached"))
    cols = [F.coalesce(F.col(str(i)), F.lit(0)).alias(f"n{i}") for i in range(len(LIFECYCLE))]
    wide = wide.select(*cols)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("status"),
                F.lit(i).alias("step"),
                F.col(f"n{i}").alias("orders_reached"),
                F.try_divide(F.col(f"n{i}") * 100.0, F.col("n0")).alias("pct_of_placed"),
                (F.try_divide(F.col(f"n{i}") * 100.0, F.col(f"n{i - 1}")) if i else F.lit(None).cast("double")).alias(
                    "pct_of_previous"
                ),
            )
            for i, s in enumerate(LIFECYCLE)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


EVENT_FUNNEL_SQL = q.with_tables(
    """
SELECT status, CAST(step AS INTEGER) AS step, orders_reached,
       CASE WHEN first_value(orders_reached) OVER (ORDER BY step) > 0
            THEN orders_reached * 100.0 / first_value(orders_reached) OVER (ORDER BY step) END AS pct_of_placed,
       CASE WHEN step > 0 AND lag(orders_reached) OVER (ORDER BY step) > 0
            THEN orders_reached * 100.0 / lag(orders_reached) OVER (ORDER BY step) END AS pct_of_previous
FROM (
  SELECT s.status, s.step, count(DISTINCT ev.order_id) AS orders_reached
  FROM (VALUES ('placed', 0), ('confirmed', 1), ('preparing', 2), ('out_for_delivery', 3), ('delivered', 4)) s(status, step)
  LEFT JOIN ev ON ev.status = s.status GROUP BY 1, 2
)
""",
    ev=_events_sql(),
)


def lifecycle_step_durations(events: DataFrame) -> DataFrame:
    """Seconds from placement to each later status, per order with a placed event."""
    timed = with_event_time(events)
    first = F.struct("event_time", "city")
    per_order = timed.where(F.col("status").isin(*LIFECYCLE)).groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "placed", first)).alias("placed"),
        *[F.min(F.when(F.col("status") == s, F.col("event_time"))).alias(s) for s in LIFECYCLE[1:]],
    )
    t0 = F.col("placed.event_time")
    return per_order.where(F.col("placed").isNotNull()).select(
        "order_id",
        F.col("placed.city").alias("city"),
        seconds_between("confirmed", t0).alias("secs_to_confirmed"),
        seconds_between("preparing", t0).alias("secs_to_preparing"),
        seconds_between("out_for_delivery", t0).alias("secs_to_pickup"),
        seconds_between("delivered", t0).alias("secs_to_delivered"),
    )


LIFECYCLE_STEP_DURATIONS_SQL = q.with_tables(
    """
SELECT order_id, arg_min(city, struct_pack(t := event_time, c := city)) FILTER (WHERE status = 'placed') AS city,
       (epoch_us(min(event_time) FILTER (WHERE status = 'confirmed')) - epoch_us(min(event_time) FILTER (WHERE status = 'placed'))) / 1e6 AS secs_to_confirmed,
       (epoch_us(min(event_time) FILTER (WHERE status = 'preparing')) - epoch_us(min(event_time) FILTER (WHERE status = 'placed'))) / 1e6 AS secs_to_preparing,
       (epoch_us(min(event_time) FILTER (WHERE status = 'out_for_delivery')) - epoch_us(min(event_time) FILTER (WHERE status = 'placed'))) / 1e6 AS secs_to_pickup,
       (epoch_us(min(event_time) FILTER (WHERE status = 'delivered')) - epoch_us(min(event_time) FILTER (WHERE status = 'placed'))) / 1e6 AS secs_to_delivered
FROM ev GROUP BY order_id HAVING count(*) FILTER (WHERE status = 'placed') > 0
""",
    ev=_events_sql(),
)


def stalled_feed_orders(events: DataFrame, stall_minutes: float = 120.0) -> DataFrame:
    """Orders whose latest status is not delivered and that have been quiet too long.

    ``as_of`` is the latest event time in the whole feed. It is a global
    aggregate, so exactly one row: broadcasting it is safe at any scale, and it
    is never collected to the driver.
    """
    latest = latest_order_state(events).withColumn("_k", F.lit(1))
    as_of = with_event_time(events).agg(F.max("event_time").alias("as_of")).withColumn("_k", F.lit(1))
    joined = latest.join(F.broadcast(as_of), "_k")
    minutes = (F.unix_micros("as_of") - F.unix_micros("event_time")) / 60e6
    return joined.where(~F.col("status").eqNullSafe("delivered") & (minutes > stall_minutes)).select(
        "order_id",
        F.col("status").alias("last_status"),
        F.col("event_time").alias("last_event_at"),
        minutes.alias("minutes_stalled"),
    )


STALLED_FEED_ORDERS_SQL = q.with_tables(
    """
SELECT order_id, status AS last_status, event_time AS last_event_at,
       (epoch_us(as_of) - epoch_us(event_time)) / 60e6 AS minutes_stalled
FROM latest, (SELECT max(CAST(timestamp || 'Z' AS TIMESTAMPTZ)) AS as_of FROM order_events)
WHERE status IS DISTINCT FROM 'delivered' AND (epoch_us(as_of) - epoch_us(event_time)) / 60e6 > 120
""",
    latest="SELECT * FROM (" + LATEST_ORDER_STATE_SQL + ")",
)


def rider_utilisation(events: DataFrame) -> DataFrame:
    """Busy minutes per rider and UTC hour, from each order's pickup to its delivery.

    Per order: pickup is the earliest out_for_delivery event, delivery the
    earliest delivered event, and the rider the one named on that delivered
    event (a rider can change mid-order). The busy interval is split at UTC
    hour boundaries with ``sequence`` over the hours it touches, a handful
    per order, and the overlaps are summed per (rider, hour).
    """
    timed = with_event_time(events)
    per_order = timed.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "out_for_delivery", F.col("event_time"))).alias("pickup"),
        F.min(F.when(F.col("status") == "delivered", F.struct("event_time", "rider_id"))).alias("d"),
    )
    trips = per_order.select(
        "pickup", F.col("d.event_time").alias("dropoff"), F.col("d.rider_id").alias("rider_id")
    ).where(
        F.col("pickup").isNotNull() & F.col("dropoff").isNotNull() & (F.col("dropoff") > F.col("pickup"))
        & F.col("rider_id").isNotNull() & (F.col("rider_id") != "")
    )
    first_hour = F.unix_seconds("pickup") - F.pmod(F.unix_seconds("pickup"), F.lit(3600))
    last_hour = F.unix_seconds("dropoff") - F.pmod(F.unix_seconds("dropoff"), F.lit(3600))
    hours = trips.select(
        "rider_id", "pickup", "dropoff",
        F.explode(F.sequence(first_hour, last_hour, F.lit(3600))).alias("h"),
    )
    start = F.greatest(F.unix_micros("pickup"), F.col("h") * 1_000_000)
    end = F.least(F.unix_micros("dropoff"), (F.col("h") + 3600) * 1_000_000)
    busy = hours.select("rider_id", F.timestamp_seconds("h").alias("hour_start"), ((end - start) / 60e6).alias("m"))
    return busy.where(F.col("m") > 0).groupBy("rider_id", "hour_start").agg(
        F.sum("m").alias("busy_minutes"), F.count(F.lit(1)).alias("trips")
    )


def event_arrival_lag(events: DataFrame, late_after_secs: float = 600.0) -> DataFrame:
    """How late feed rows land after they happen, per UTC landing day (repeats included)."""
    lag = seconds_between("landed_at", "event_time")
    timed = with_event_time(events).withColumn("lag", lag)
    return timed.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > late_after_secs).alias("late_events"),
        F.max("lag").alias("max_lag_secs"),
        F.count_distinct("file_name").alias("files"),
    )


EVENT_ARRIVAL_LAG_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS events,
       count(*) FILTER (WHERE lag > 600) AS late_events, max(lag) AS max_lag_secs,
       count(DISTINCT file_name) AS files
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(CAST(timestamp || 'Z' AS TIMESTAMPTZ))) / 1e6 AS lag FROM order_events)
GROUP BY 1
"""
