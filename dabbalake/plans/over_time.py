"""Orders and customers over time: what held when an order was placed, how many orders were open at once, who was active lately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabbalake.functions import parse_wall_clock_utc, wall_clock_date
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL
from dabbalake.plans.common import delivered
from dabbalake.plans.feed import LATEST_ORDER_STATE_SQL, latest_order_state, with_event_time
from dabbalake.plans.quality import RESTAURANT_CHANGE_HISTORY_SQL


def orders_with_restaurant_then(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the restaurant version that was in force when it was placed; nulls where there is none.

    A version holds from its first batch until the next version's. Those spans
    don't overlap, so an order meets at most one.
    """
    stamp = F.when(parse_wall_clock_utc("placed_at").isNotNull(), F.translate("placed_at", "T-:", "_"))
    versions = history.select(
        F.col("restaurant_id").alias("known_id"), F.col("version").alias("restaurant_version"), F.col("name").alias("restaurant_name"),
        F.col("city").alias("restaurant_city"), "cuisine", "valid_from_batch", "valid_to_batch",
    )
    in_force = (
        (F.col("restaurant_id") == F.col("known_id"))
        & (F.col("stamp") >= F.col("valid_from_batch"))
        & (F.col("valid_to_batch").isNull() | (F.col("stamp") < F.col("valid_to_batch")))
    )
    return orders.withColumn("stamp", stamp).join(versions, in_force, "left").select(
        "order_id", "placed_at", "status", "total_amount", "restaurant_id", "restaurant_version", "restaurant_name", "restaurant_city", "cuisine"
    )


ORDERS_WITH_RESTAURANT_THEN_SQL = q.with_tables(
    f"""
SELECT o.order_id, o.placed_at, o.status, o.total_amount, o.restaurant_id, v.version AS restaurant_version,
       v.name AS restaurant_name, v.city AS restaurant_city, v.cuisine
FROM orders o LEFT JOIN history v
  ON v.restaurant_id = o.restaurant_id AND v.valid_from_batch <= strftime({q.wall_ts('o.placed_at')}, '%Y%m%d_%H%M%S')
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.version DESC NULLS LAST) = 1
""",
    orders=CLEAN_ORDERS_SQL,
    history=f"SELECT * FROM ({RESTAURANT_CHANGE_HISTORY_SQL})",
)


HOUR = 3_600_000_000  # microseconds


def _filled(totals: DataFrame, group: str, at: str, step: int) -> DataFrame:
    """Rows (group, at, delta 0) for the steps between two changes at which something is still counted.

    ``totals`` has one row per group and changing step with its net ``delta``;
    ``after`` is what is counted from then on. Nothing is added while it is 0.
    """
    ordered = Window.partitionBy(group).orderBy(at)
    running = totals.withColumn("after", F.sum("delta").over(ordered)).withColumn("next", F.lead(at).over(ordered))
    gaps = running.where((F.col("after") > 0) & (F.col("next") > F.col(at) + step))
    return gaps.select(group, F.explode(F.sequence(F.col(at) + step, F.col("next") - step, F.lit(step))).alias(at), F.col("after").alias("before"))


def peak_open_orders(events: DataFrame) -> DataFrame:
    """Most live orders open at one moment, per city and UTC hour with any open.

    Orders open and close at moments of a city. Hours carry over how many are
    open, from sums of one row per hour, and moments are only added up within
    their hour, so a busy city is spread over as many tasks as it has hours.
    """
    timed = with_event_time(events).where(F.col("event_time").isNotNull()).withColumn("us", F.unix_micros("event_time"))
    spans = timed.groupBy("order_id").agg(
        F.min("us").alias("start"), F.coalesce(F.min(F.when(F.col("status") == "delivered", F.col("us"))), F.max("us")).alias("end")
    )
    cities = latest_order_state(events).select(F.col("order_id").alias("named"), "city")
    placed = spans.where(F.col("start") < F.col("end")).join(cities, F.col("order_id").eqNullSafe(F.col("named")))
    moves = placed.select("city", F.explode(F.array(F.struct(F.col("start").alias("us"), F.lit(1).alias("delta")), F.struct(F.col("end").alias("us"), F.lit(-1).alias("delta")))).alias("m"))
    moments = moves.groupBy("city", F.col("m.us").alias("us")).agg(F.sum("m.delta").alias("delta"))
    moments = moments.withColumn("hour", F.col("us") - F.pmod("us", F.lit(HOUR)))

    hours = moments.groupBy("city", "hour").agg(F.sum("delta").alias("delta"))
    before = F.sum("delta").over(Window.partitionBy("city").orderBy("hour")) - F.col("delta")
    carried = hours.select("city", "hour", before.alias("before")).union(_filled(hours, "city", "hour", HOUR).select("city", "hour", "before"))
    # each hour begins with what it takes over
    opening = carried.select("city", "hour", F.col("hour").alias("us"), F.col("before").alias("delta"))
    steps = moments.select("city", "hour", "us", "delta").union(opening).groupBy("city", "hour", "us").agg(F.sum("delta").alias("delta"))
    counted = steps.withColumn("open", F.sum("delta").over(Window.partitionBy("city", "hour").orderBy("us")))
    best = counted.groupBy("city", "hour").agg(F.max(F.struct("open", -F.col("us"))).alias("best")).select("city", "hour", "best.open", (-F.col("best.col2")).alias("us"))
    return best.where("open > 0").select("city", F.timestamp_micros("hour").alias("hour_start"), F.col("open").alias("peak_open"), F.timestamp_micros("us").alias("peak_at"))


PEAK_OPEN_ORDERS_SQL = q.with_tables(
    """
SELECT city, make_timestamptz(hour) AS hour_start, max(open) AS peak_open, make_timestamptz(arg_min(us, (-open, us))) AS peak_at
FROM (SELECT m.city, m.hour, m.us, count(*) AS open
      FROM moments m JOIN spans s ON s.city IS NOT DISTINCT FROM m.city AND s.start <= m.us AND m.us < s.finish GROUP BY ALL)
GROUP BY city, hour
""",
    timed="SELECT order_id, status, epoch_us(TRY_CAST(timestamp || 'Z' AS TIMESTAMPTZ)) AS us FROM order_events",
    latest=f"SELECT order_id, city FROM ({LATEST_ORDER_STATE_SQL})",
    spans="""
SELECT l.city, min(us) AS start, coalesce(min(us) FILTER (WHERE status = 'delivered'), max(us)) AS finish
FROM timed t JOIN latest l ON l.order_id = t.order_id WHERE us IS NOT NULL GROUP BY t.order_id, l.city
""",
    moments="""
SELECT DISTINCT city, start - start % 3600000000 AS hour, start AS us FROM spans WHERE start < finish
UNION
SELECT city, h, h FROM (SELECT city, unnest(range(start - start % 3600000000, finish, 3600000000)) AS h FROM spans WHERE start < finish)
""",
)


def active_customers_28_days(orders: DataFrame, window_days: int = 28) -> DataFrame:
    """Customers with a delivery that day, and in the ``window_days`` up to it, per city and day; exact.

    A customer counts from a day with a delivery until the window has passed or
    the next such day takes over, so a running sum of comings and goings gives
    each day's number and nobody is counted twice.
    """
    dated = orders.where(delivered() & F.col("customer_id").isNotNull()).select("city", "customer_id", F.unix_date(wall_clock_date("placed_at")).alias("day"))
    days = dated.where("day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy("city", "customer_id").orderBy("day"))
    spans = days.withColumn("until", F.least(F.col("day") + window_days, following))

    def moves(day: str, delta: int, orders_that_day: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(delta).alias("delta"), F.lit(orders_that_day).alias("seen"))

    changes = spans.select("city", F.explode(F.array(moves("day", 1, 1), moves("until", -1, 0))).alias("m")).groupBy("city", "m.day").agg(F.sum("m.delta").alias("delta"), F.sum("m.seen").alias("seen"))
    active = changes.select("city", "day", "seen", F.sum("delta").over(Window.partitionBy("city").orderBy("day")).alias("active"))
    quiet = _filled(changes, "city", "day", 1).select("city", "day", F.lit(0).cast("long"), "before")
    last = days.agg(F.max("day").alias("last"))
    found = active.union(quiet).where("active > 0").join(F.broadcast(last), F.col("day") <= F.col("last"))  # one row
    return found.select("city", F.date_from_unix_date("day").alias("order_date"), F.col("seen").alias("customers_that_day"), F.col("active").alias("active_customers"))


ACTIVE_CUSTOMERS_28_DAYS_SQL = q.with_tables(
    """
SELECT d.city, d.day AS order_date, count(DISTINCT k.customer_id) FILTER (WHERE k.day = d.day) AS customers_that_day,
       count(DISTINCT k.customer_id) AS active_customers
FROM (SELECT DISTINCT city, CAST(unnest(generate_series(day, least(day + 27, (SELECT max(day) FROM kept)), INTERVAL 1 DAY)) AS DATE) AS day FROM kept) d
JOIN kept k ON k.city IS NOT DISTINCT FROM d.city AND k.day BETWEEN d.day - 27 AND d.day
GROUP BY 1, 2
""",
    orders=CLEAN_ORDERS_SQL,
    kept=f"""
SELECT DISTINCT city, customer_id, CAST({q.wall_ts('placed_at')} AS DATE) AS day FROM orders
WHERE status = 'delivered' AND customer_id IS NOT NULL AND {q.wall_ts('placed_at')} IS NOT NULL
""",
)
