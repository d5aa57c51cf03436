"""The jobs' building blocks, each run on its own over the whole lake tables.

Every function applies one operator or expression of the library (a filter,
join, aggregate, window, sort or scalar function) to the processed or raw
tables and returns the rows it produces, next to SQL stating the same result.
They document each operator's exact semantics on real data (NULL handling,
rounding rule, tie-breaks) and let each be checked and timed alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import (
    fill_zero,
    format_utc,
    normalize_text,
    null_tokens,
    parse_lenient,
    parse_strict,
    parse_wall_clock_utc,
    percentage,
    round_half_even,
    round_half_up,
    to_int_minutes,
    to_number,
    wall_clock_date,
)
from dabbalake.operators import (
    small_side,
    drop_missing,
    filter_distinct_from,
    filter_equal,
    filter_not_blank,
    filter_not_equal,
    filter_not_null,
    filter_range,
    group_by_non_null,
    keep_first,
    ordered,
    sum_if,
    top_k,
    with_share_of_total,
)
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL, CLEAN_RESTAURANTS_SQL, blank_missing
from dabbalake.plans.common import cancelled, delivered

_O = {"orders": CLEAN_ORDERS_SQL}
_OR = {"orders": CLEAN_ORDERS_SQL, "restaurants": CLEAN_RESTAURANTS_SQL}


def _sql(body: str, tables: dict[str, str] = _O) -> str:
    return q.with_tables(body, **tables)


# ---- projections and filters ---------------------------------------------


def project(orders: DataFrame) -> DataFrame:
    """Selects, renames and derives columns."""
    return orders.select(
        "order_id", "city",
        F.col("total_amount").alias("amount_rs"),
        (F.col("item_price") * F.col("quantity")).alias("base_amount"),
    )


PROJECT_SQL = _sql("SELECT order_id, city, total_amount AS amount_rs, item_price * quantity AS base_amount FROM orders")


def filter_equal_delivered(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered' (case-sensitive, no trimming)."""
    return filter_equal(orders, "status", "delivered").select("order_id", "status")


FILTER_EQUAL_SQL = _sql("SELECT order_id, status FROM orders WHERE status = 'delivered'")


def filter_not_equal_cancelled(orders: DataFrame) -> DataFrame:
    """SQL inequality: status <> 'cancelled' drops NULL statuses."""
    return filter_not_equal(orders, "status", "cancelled").select("order_id", "status")


FILTER_NOT_EQUAL_SQL = _sql("SELECT order_id, status FROM orders WHERE status <> 'cancelled'")


def filter_distinct_from_cancelled(orders: DataFrame) -> DataFrame:
    """Null-safe inequality: NULL statuses are kept."""
    return filter_distinct_from(orders, "status", "cancelled").select("order_id", "status")


FILTER_DISTINCT_FROM_SQL = _sql("SELECT order_id, status FROM orders WHERE status IS DISTINCT FROM 'cancelled'")


def filter_not_null_minutes(orders: DataFrame) -> DataFrame:
    """Delivered orders that have delivery minutes (non-NULL test AND-ed with another)."""
    kept = filter_not_null(orders.where(delivered()), "delivery_mins")
    return kept.select("order_id", "delivery_mins")


FILTER_NOT_NULL_SQL = _sql(
    "SELECT order_id, delivery_mins FROM orders WHERE status = 'delivered' AND delivery_mins IS NOT NULL"
)


def filter_not_blank_rider(orders: DataFrame) -> DataFrame:
    """Orders whose rider_id is neither NULL nor ''; white space passes."""
    return filter_not_blank(orders, "rider_id").select("order_id", "rider_id")


FILTER_NOT_BLANK_SQL = _sql("SELECT order_id, rider_id FROM orders WHERE rider_id IS NOT NULL AND rider_id <> ''")


def filter_range_minutes(orders: DataFrame) -> DataFrame:
    """Orders with 1 <= delivery_mins <= 180; NULL is dropped."""
    return filter_range(orders, "delivery_mins", 1, 180).select("order_id", "delivery_mins")


FILTER_RANGE_SQL = _sql("SELECT order_id, delivery_mins FROM orders WHERE delivery_mins BETWEEN 1 AND 180")


def drop_missing_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows left after dropping those missing order_id or total_amount."""
    blank = blank_missing(raw_orders, "orders")
    return drop_missing(blank, ["order_id", "total_amount"]).select(
        "batch", "file_name", "line_no", "order_id", "total_amount"
    )


DROP_MISSING_SQL = f"""
SELECT * FROM (SELECT batch, file_name, line_no, {q.miss('order_id')} AS order_id,
                      {q.miss('total_amount')} AS total_amount FROM order_rows)
WHERE order_id IS NOT NULL AND total_amount IS NOT NULL
"""


def dedup_keep_first_customers(raw_customers: DataFrame) -> DataFrame:
    """The first raw row (file order) of each customer_id; NULL ids count as one key."""
    first = keep_first(blank_missing(raw_customers, "customers"), ["customer_id"])
    return first.select("customer_id", "batch", "file_name", "line_no")


DEDUP_KEEP_FIRST_SQL = f"""
SELECT customer_id, batch, file_name, line_no FROM (
  SELECT batch, file_name, line_no, {q.miss('customer_id')} AS customer_id FROM customer_rows)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch, file_name, line_no) = 1
"""


# ---- joins ----------------------------------------------------------------


def join_inner_restaurants(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered orders joined to their restaurant; orders of unknown restaurants vanish."""
    dims = small_side(restaurants.select("restaurant_id", "name", "cuisine"))
    return orders.where(delivered()).join(dims, "restaurant_id", "inner").select(
        "order_id", "restaurant_id", "name", "cuisine"
    )


JOIN_INNER_SQL = _sql(
    "SELECT o.order_id, o.restaurant_id, r.name, r.cuisine FROM orders o "
    "JOIN restaurants r ON o.restaurant_id = r.restaurant_id WHERE o.status = 'delivered'",
    _OR,
)


def join_left_restaurants(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered orders per restaurant id, then the restaurant's name (NULL when unknown)."""
    agg = orders.where(delivered() & F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return agg.join(restaurants.select("restaurant_id", "name"), "restaurant_id", "left")


JOIN_LEFT_SQL = _sql(
    "SELECT a.restaurant_id, a.orders, r.name FROM (SELECT restaurant_id, count(*) AS orders FROM orders "
    "WHERE status = 'delivered' AND restaurant_id IS NOT NULL GROUP BY 1) a "
    "LEFT JOIN restaurants r ON a.restaurant_id = r.restaurant_id",
    _OR,
)


# ---- aggregates -------------------------------------------------------------


def group_by_city_status(orders: DataFrame) -> DataFrame:
    """Orders per (city, status); NULL is a group of its own."""
    return orders.groupBy("city", "status").agg(F.count(F.lit(1)).alias("orders"))


GROUP_BY_SQL = _sql("SELECT city, status, count(*) AS orders FROM orders GROUP BY 1, 2")


def group_by_non_null_city_status(orders: DataFrame) -> DataFrame:
    """Orders per (city, status) after dropping rows with a NULL key."""
    return group_by_non_null(orders, ["city", "status"], F.count(F.lit(1)).alias("orders"))


GROUP_BY_NON_NULL_SQL = _sql(
    "SELECT city, status, count(*) AS orders FROM orders WHERE city IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2"
)


def group_by_order_date(orders: DataFrame) -> DataFrame:
    """Orders per computed calendar day of a valid placed_at (NULL day is a group)."""
    return orders.groupBy(wall_clock_date("placed_at").alias("order_date")).agg(F.count(F.lit(1)).alias("orders"))


GROUP_BY_EXPRESSION_SQL = _sql(
    f"SELECT CAST({q.wall_ts('placed_at')} AS DATE) AS order_date, count(*) AS orders FROM orders GROUP BY 1"
)


def _per_city(orders: DataFrame, *aggs) -> DataFrame:
    return orders.groupBy("city").agg(*aggs)


def agg_count(orders: DataFrame) -> DataFrame:
    """Rows, and non-NULL ratings, per city."""
    return _per_city(orders, F.count(F.lit(1)).alias("orders"), F.count("customer_rating").alias("rated"))


AGG_COUNT_SQL = _sql("SELECT city, count(*) AS orders, count(customer_rating) AS rated FROM orders GROUP BY city")


def agg_sum(orders: DataFrame) -> DataFrame:
    """Sum of amounts per city (NULLs skipped)."""
    return _per_city(orders, F.sum("total_amount").alias("amount"))


AGG_SUM_SQL = _sql("SELECT city, sum(total_amount) AS amount FROM orders GROUP BY city")


def agg_avg(orders: DataFrame) -> DataFrame:
    """Mean delivery minutes per city; NULL when a city has none."""
    return _per_city(orders, F.avg("delivery_mins").alias("avg_mins"))


AGG_AVG_SQL = _sql("SELECT city, avg(delivery_mins) AS avg_mins FROM orders GROUP BY city")


def agg_min_max(orders: DataFrame) -> DataFrame:
    """Smallest and largest delivery minutes per city."""
    return _per_city(orders, F.min("delivery_mins").alias("min_mins"), F.max("delivery_mins").alias("max_mins"))


AGG_MIN_MAX_SQL = _sql(
    "SELECT city, min(delivery_mins) AS min_mins, max(delivery_mins) AS max_mins FROM orders GROUP BY city"
)


def agg_count_distinct(orders: DataFrame) -> DataFrame:
    """Exact distinct customers per city, ignoring NULL."""
    return _per_city(orders, F.count_distinct("customer_id").alias("customers"))


AGG_COUNT_DISTINCT_SQL = _sql("SELECT city, count(DISTINCT customer_id) AS customers FROM orders GROUP BY city")


def agg_count_if(orders: DataFrame) -> DataFrame:
    """Cancelled orders per city; 0 when none."""
    return _per_city(orders, F.count_if(cancelled()).alias("cancelled"))


AGG_COUNT_IF_SQL = _sql("SELECT city, count(*) FILTER (WHERE status = 'cancelled') AS cancelled FROM orders GROUP BY city")


def agg_sum_if(orders: DataFrame) -> DataFrame:
    """Delivered revenue per city; 0, not NULL, when a city has no delivery."""
    return _per_city(orders, sum_if(delivered(), F.col("total_amount")).cast("double").alias("delivered_rs"))


AGG_SUM_IF_SQL = _sql(
    "SELECT city, CAST(sum(CASE WHEN status = 'delivered' THEN total_amount ELSE 0 END) AS DOUBLE) AS delivered_rs "
    "FROM orders GROUP BY city"
)


def having_busy_restaurants(orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Restaurants with at least ``min_orders`` delivered orders (a filter on an aggregate)."""
    agg = orders.where(delivered()).groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders"))
    return agg.where(F.col("orders") >= min_orders)


HAVING_SQL = _sql(
    "SELECT restaurant_id, count(*) AS orders FROM orders WHERE status = 'delivered' "
    "GROUP BY restaurant_id HAVING count(*) >= 10"
)


def share_of_status(orders: DataFrame) -> DataFrame:
    """Each status's order count as a percentage of all orders (unrounded)."""
    agg = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    return with_share_of_total(agg, "orders", "pct")


SHARE_OF_TOTAL_SQL = _sql(
    "SELECT status, count(*) AS orders, count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM orders GROUP BY status"
)


# ---- sorts and limits -------------------------------------------------------


def sort_cities_by_revenue(orders: DataFrame) -> DataFrame:
    """Cities by delivered revenue, highest first, ties by city with NULL last."""
    agg = orders.where(delivered()).groupBy("city").agg(F.sum("total_amount").alias("revenue"))
    return ordered(agg, [F.col("revenue").desc()], ["city"])


SORT_SQL = _sql(
    "SELECT city, sum(total_amount) AS revenue FROM orders WHERE status = 'delivered' GROUP BY city "
    "ORDER BY revenue DESC, city ASC NULLS LAST"
)


def top_k_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most delivered orders, ties by customer_id."""
    agg = orders.where(delivered() & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return top_k(agg, "orders", ["customer_id"], k)


TOP_K_SQL = _sql(
    "SELECT customer_id, count(*) AS orders FROM orders WHERE status = 'delivered' AND customer_id IS NOT NULL "
    "GROUP BY customer_id ORDER BY orders DESC, customer_id ASC NULLS LAST LIMIT 10"
)


# ---- scalar functions over raw text ----------------------------------------


def null_tokens_amount(raw_orders: DataFrame) -> DataFrame:
    """Raw amount text and the same value with missing-value tokens as NULL."""
    return raw_orders.select(
        "batch", "file_name", "line_no", "total_amount", null_tokens("total_amount").alias("amount_text")
    )


NULL_TOKENS_SQL = (
    f"SELECT batch, file_name, line_no, total_amount, {q.miss('total_amount')} AS amount_text FROM order_rows"
)


def normalize_city(raw_orders: DataFrame) -> DataFrame:
    """Raw city text upper-cased and stripped of outer Unicode white space."""
    return raw_orders.select("batch", "file_name", "line_no", "city", normalize_text("city").alias("city_norm"))


NORMALIZE_TEXT_SQL = f"SELECT batch, file_name, line_no, city, {q.norm('city')} AS city_norm FROM order_rows"


def to_number_amount(raw_orders: DataFrame) -> DataFrame:
    """Raw amount text parsed as a number; junk and missing give NULL."""
    return raw_orders.select("batch", "file_name", "line_no", "total_amount", to_number("total_amount").alias("amount"))


TO_NUMBER_SQL = f"SELECT batch, file_name, line_no, total_amount, {q.num('total_amount')} AS amount FROM order_rows"


def fill_null_amount(raw_orders: DataFrame) -> DataFrame:
    """Parsed raw amount with NULL replaced by 0."""
    return raw_orders.select(
        "batch", "file_name", "line_no", fill_zero(to_number("total_amount")).alias("amount")
    )


FILL_NULL_SQL = f"SELECT batch, file_name, line_no, coalesce({q.num('total_amount')}, 0.0) AS amount FROM order_rows"


# ---- scalar functions over processed orders --------------------------------


def to_int_minutes_col(orders: DataFrame) -> DataFrame:
    """Delivery minutes rounded half away from zero to an INT."""
    return orders.where(F.col("delivery_mins").isNotNull()).select(
        "order_id", "delivery_mins", to_int_minutes("delivery_mins").alias("mins")
    )


TO_INT_SQL = _sql(
    "SELECT order_id, delivery_mins, CAST(round(delivery_mins) AS INTEGER) AS mins FROM orders "
    "WHERE delivery_mins IS NOT NULL"
)


def round_half_up_value(orders: DataFrame) -> DataFrame:
    """Mean order value per city rounded half away from zero to 2 places."""
    return _per_city(orders, round_half_up(F.avg("total_amount"), 2).alias("avg_value"))


ROUND_HALF_UP_SQL = _sql(f"SELECT city, {q.rhu('avg(total_amount)', 2)} AS avg_value FROM orders GROUP BY city")


def round_half_even_value(orders: DataFrame) -> DataFrame:
    """Mean order value per city rounded half to even to 2 places."""
    return _per_city(orders, round_half_even(F.avg("total_amount"), 2).alias("avg_value"))


ROUND_HALF_EVEN_SQL = _sql(f"SELECT city, {q.rhe('avg(total_amount)', 2)} AS avg_value FROM orders GROUP BY city")


def percentage_cancelled(orders: DataFrame) -> DataFrame:
    """Cancelled orders × 100 / orders per city, multiplying first, unrounded."""
    agg = _per_city(orders, F.count_if(cancelled()).alias("c"), F.count(F.lit(1)).alias("n"))
    return agg.select("city", percentage("c", "n").alias("cancel_pct"))


PERCENTAGE_SQL = _sql(
    "SELECT city, count(*) FILTER (WHERE status = 'cancelled') * 100.0 / count(*) AS cancel_pct FROM orders GROUP BY city"
)


def case_when_size(orders: DataFrame) -> DataFrame:
    """Order size band; a NULL amount takes the ELSE branch."""
    amt = F.col("total_amount")
    band = F.when(amt >= 500, "large").when(amt >= 200, "medium").otherwise("small")
    return orders.select("order_id", band.alias("size_band"))


CASE_WHEN_SQL = _sql(
    "SELECT order_id, CASE WHEN total_amount >= 500 THEN 'large' WHEN total_amount >= 200 THEN 'medium' "
    "ELSE 'small' END AS size_band FROM orders"
)


def parse_placed_strict(orders: DataFrame) -> DataFrame:
    """placed_at of the orders dated yyyy-MM-ddTHH:mm:ss, as a UTC instant; junk among them would be an error."""
    dated = orders.where(wall_clock_date("placed_at").isNotNull())
    return dated.select("order_id", "placed_at", parse_strict("placed_at").alias("placed_ts"))


PARSE_TIMESTAMP_STRICT_SQL = _sql(
    f"SELECT order_id, placed_at, {q.wall_ts('placed_at')} AS placed_ts FROM orders WHERE {q.wall_ts('placed_at')} IS NOT NULL"
)


def parse_placed_lenient(orders: DataFrame) -> DataFrame:
    """placed_at parsed with the order-time format, junk NULL, fraction-free only."""
    return orders.select("order_id", parse_lenient("placed_at").alias("placed_ts"))


PARSE_TIMESTAMP_LENIENT_SQL = _sql(
    "SELECT order_id, try_strptime(placed_at, '%Y-%m-%dT%H:%M:%S') AS placed_ts FROM orders"
)


def to_date_placed(orders: DataFrame) -> DataFrame:
    """Calendar day of a valid placed_at, with no zone shift."""
    return orders.select("order_id", wall_clock_date("placed_at").alias("order_date"))


TO_DATE_SQL = _sql(f"SELECT order_id, CAST({q.wall_ts('placed_at')} AS DATE) AS order_date FROM orders")


def format_placed(orders: DataFrame) -> DataFrame:
    """A valid placed_at rendered as an ISO day and as a compact landing stamp."""
    ts = parse_wall_clock_utc("placed_at")
    return orders.select(
        "order_id",
        format_utc(ts, "yyyy-MM-dd").alias("day_text"),
        format_utc(ts, "yyyyMMdd_HHmmss").alias("stamp"),
    )


FORMAT_DATETIME_SQL = _sql(
    f"SELECT order_id, strftime({q.wall_ts('placed_at')}, '%Y-%m-%d') AS day_text, "
    f"strftime({q.wall_ts('placed_at')}, '%Y%m%d_%H%M%S') AS stamp FROM orders"
)
