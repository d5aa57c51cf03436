"""Cleaning jobs: raw landed rows to the typed processed tables.

Each cleaner takes the raw table as read by ``sources.lake.read_raw`` (text
columns plus ``batch``, ``file_name``, ``line_no``) and returns the processed
columns. "First row" always means file order, ascending
(batch, file_name, line_no); a NULL key counts as one key. Step order matters:
missing rows are dropped on the text, before any cast, so an order whose
first row lacks an amount is supplied by a later row, while a first row with
a junk amount wins and is kept with amount 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import (
    fill_zero,
    normalize_text,
    null_tokens,
    to_flag,
    to_number,
    to_whole,
)
from dabbalake.operators import filter_range, keep_first
from dabbalake.plans import sqlparts as q
from dabbalake.schemas import KEYS, LINEAGE, RAW_COLUMNS

#: Ratings that a restaurant can have.
RATINGS = (1.0, 5.0)


def blank_missing(raw: DataFrame, table: str) -> DataFrame:
    """Lineage columns as they are; every export column with missing tokens as NULL."""
    return raw.select(*LINEAGE, *[null_tokens(c).alias(c) for c in RAW_COLUMNS[table]])


def first_rows(raw: DataFrame, table: str) -> DataFrame:
    """The first usable row per key, as text and with its lineage."""
    rows = blank_missing(raw, table)
    if table == "orders":
        rows = rows.where(F.col("order_id").isNotNull() & F.col("total_amount").isNotNull())
    return keep_first(rows, [KEYS[table]])


def kept_rows(raw: DataFrame, table: str) -> DataFrame:
    """Lineage of each row of the processed table: where the row that cleaning keeps comes from."""
    rows = first_rows(raw, table)
    if table == "restaurants":
        rows = filter_range(rows.withColumn("rating", to_number("rating")), "rating", *RATINGS)
    return rows.select(*LINEAGE)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Processed orders: drop rows lacking id or amount, keep the first row per
    order_id, coerce numbers (junk amount → 0) and normalise the city."""
    return clean_orders_typed(first_rows(raw, "orders")).drop("_batch")


def clean_orders_typed(first: DataFrame) -> DataFrame:
    """Types de-duplicated order rows; the source batch is kept as ``_batch``."""
    return first.select(
        "order_id", "customer_id", "restaurant_id", "rider_id", "item_name",
        to_whole("quantity").alias("quantity"),
        to_whole("item_price").alias("item_price"),
        fill_zero(to_number("total_amount")).alias("total_amount"),
        "payment_method",
        normalize_text("city").alias("city"),
        "status", "placed_at",
        to_number("delivery_mins").alias("delivery_mins"),
        to_number("customer_rating").alias("customer_rating"),
        F.col("batch").alias("_batch"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Processed customers: first row per customer_id; counts as whole numbers."""
    first = first_rows(raw, "customers")
    return first.select(
        "customer_id", "name", "phone", "city", "signup_date",
        to_whole("total_orders").alias("total_orders"),
        to_whole("loyalty_points").alias("loyalty_points"),
        "preferred_cuisine",
    )


def clean_restaurants(raw: DataFrame) -> DataFrame:
    """Processed restaurants: first row per id, then keep 1.0 <= rating <= 5.0.

    A restaurant whose first row has a bad rating is dropped even when a
    later row is valid, because the range check runs after de-duplication.
    """
    first = first_rows(raw, "restaurants")
    typed = first.select(
        "restaurant_id", "name", "city", "cuisine",
        to_number("rating").alias("rating"),
        to_whole("avg_prep_mins").alias("avg_prep_mins"),
        to_flag("is_active").alias("is_active"),
        "joined_date",
    )
    return filter_range(typed, "rating", *RATINGS)


def clean_riders(raw: DataFrame) -> DataFrame:
    """Processed riders: first row per rider_id; the rating is not range-checked."""
    first = first_rows(raw, "riders")
    return first.select(
        "rider_id", "name", "city", "vehicle_type",
        to_number("rating").alias("rating"),
        to_whole("total_deliveries").alias("total_deliveries"),
        to_number("avg_delivery_mins").alias("avg_delivery_mins"),
        to_flag("is_active").alias("is_active"),
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Processed payments: first row per payment_id; failed and refunded stay."""
    return clean_payments_typed(first_rows(raw, "payments")).drop("_batch")


def clean_payments_typed(first: DataFrame) -> DataFrame:
    """Types de-duplicated payment rows; the source batch is kept as ``_batch``."""
    return first.select(
        "payment_id", "order_id", "customer_id",
        to_whole("amount").alias("amount"),
        "method", "status", "gateway", "time", "city",
        F.col("batch").alias("_batch"),
    )


CLEANERS = {
    "orders": clean_orders,
    "customers": clean_customers,
    "restaurants": clean_restaurants,
    "riders": clean_riders,
    "payments": clean_payments,
}


def _blanked_sql(table: str, view: str) -> str:
    cols = ", ".join(f"{q.miss(c)} AS {c}" for c in RAW_COLUMNS[table])
    return f"SELECT batch, file_name, line_no, {cols} FROM {view}"


def _first_sql(table: str, view: str, key: str, where: str = "TRUE") -> str:
    return (
        f"SELECT * FROM ({_blanked_sql(table, view)}) WHERE {where} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch, file_name, line_no) = 1"
    )


CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, restaurant_id, rider_id, item_name,
       {q.whole('quantity')} AS quantity, {q.whole('item_price')} AS item_price,
       coalesce({q.num('total_amount')}, 0.0) AS total_amount, payment_method,
       {q.norm('city')} AS city, status, placed_at,
       {q.num('delivery_mins')} AS delivery_mins, {q.num('customer_rating')} AS customer_rating
FROM ({_first_sql('orders', 'order_rows', 'order_id',
                  'order_id IS NOT NULL AND total_amount IS NOT NULL')})
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, name, phone, city, signup_date,
       {q.whole('total_orders')} AS total_orders, {q.whole('loyalty_points')} AS loyalty_points,
       preferred_cuisine
FROM ({_first_sql('customers', 'customer_rows', 'customer_id')})
"""

CLEAN_RESTAURANTS_SQL = f"""
SELECT * FROM (
  SELECT restaurant_id, name, city, cuisine, {q.num('rating')} AS rating,
         {q.whole('avg_prep_mins')} AS avg_prep_mins, {q.flag('is_active')} AS is_active,
         joined_date
  FROM ({_first_sql('restaurants', 'restaurant_rows', 'restaurant_id')})
) WHERE rating BETWEEN 1.0 AND 5.0
"""

CLEAN_RIDERS_SQL = f"""
SELECT rider_id, name, city, vehicle_type, {q.num('rating')} AS rating,
       {q.whole('total_deliveries')} AS total_deliveries,
       {q.num('avg_delivery_mins')} AS avg_delivery_mins, {q.flag('is_active')} AS is_active
FROM ({_first_sql('riders', 'rider_rows', 'rider_id')})
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, customer_id, {q.whole('amount')} AS amount,
       method, status, gateway, time, city
FROM ({_first_sql('payments', 'payment_rows', 'payment_id')})
"""
