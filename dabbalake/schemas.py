"""Fixed schemas of the raw, processed and feed tables, and the order lifecycle."""

from __future__ import annotations

from pyspark.sql import types as T

# Order statuses in lifecycle order; 'cancelled' can follow any of the first four.
LIFECYCLE = ("placed", "confirmed", "preparing", "out_for_delivery", "delivered")
STATUSES = LIFECYCLE + ("cancelled",)

# Columns that say where a raw row came from; "file order" sorts on them.
LINEAGE = ("batch", "file_name", "line_no")

RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "order_id", "customer_id", "restaurant_id", "rider_id", "item_name",
        "quantity", "item_price", "total_amount", "payment_method", "city",
        "status", "placed_at", "delivery_mins", "customer_rating",
    ),
    "customers": (
        "customer_id", "name", "phone", "city", "signup_date", "total_orders",
        "loyalty_points", "preferred_cuisine",
    ),
    "restaurants": (
        "restaurant_id", "name", "city", "cuisine", "rating", "avg_prep_mins",
        "is_active", "joined_date",
    ),
    "riders": (
        "rider_id", "name", "city", "vehicle_type", "rating", "total_deliveries",
        "avg_delivery_mins", "is_active",
    ),
    "payments": (
        "payment_id", "order_id", "customer_id", "amount", "method", "status",
        "gateway", "time", "city",
    ),
}

# Key column of each table.
KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "restaurants": "restaurant_id",
    "riders": "rider_id",
    "payments": "payment_id",
}

# Name of each raw table in the raw zone.
RAW_TABLES = {
    "orders": "order_rows",
    "customers": "customer_rows",
    "restaurants": "restaurant_rows",
    "riders": "rider_rows",
    "payments": "payment_rows",
}


def raw_schema(table: str) -> T.StructType:
    """Raw landed schema: lineage columns, then every export column as text."""
    return T.StructType(
        [
            T.StructField("batch", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
        ]
        + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table]]
    )


def export_schema(table: str) -> T.StructType:
    """Schema of a raw CSV export file: every column as text."""
    return T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table]])


_S, _L, _D, _B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()

PROCESSED: dict[str, T.StructType] = {
    "orders": T.StructType(
        [
            T.StructField("order_id", _S), T.StructField("customer_id", _S),
            T.StructField("restaurant_id", _S), T.StructField("rider_id", _S),
            T.StructField("item_name", _S), T.StructField("quantity", _L),
            T.StructField("item_price", _L), T.StructField("total_amount", _D),
            T.StructField("payment_method", _S), T.StructField("city", _S),
            T.StructField("status", _S), T.StructField("placed_at", _S),
            T.StructField("delivery_mins", _D), T.StructField("customer_rating", _D),
        ]
    ),
    "customers": T.StructType(
        [
            T.StructField("customer_id", _S), T.StructField("name", _S),
            T.StructField("phone", _S), T.StructField("city", _S),
            T.StructField("signup_date", _S), T.StructField("total_orders", _L),
            T.StructField("loyalty_points", _L), T.StructField("preferred_cuisine", _S),
        ]
    ),
    "restaurants": T.StructType(
        [
            T.StructField("restaurant_id", _S), T.StructField("name", _S),
            T.StructField("city", _S), T.StructField("cuisine", _S),
            T.StructField("rating", _D), T.StructField("avg_prep_mins", _L),
            T.StructField("is_active", _B), T.StructField("joined_date", _S),
        ]
    ),
    "riders": T.StructType(
        [
            T.StructField("rider_id", _S), T.StructField("name", _S),
            T.StructField("city", _S), T.StructField("vehicle_type", _S),
            T.StructField("rating", _D), T.StructField("total_deliveries", _L),
            T.StructField("avg_delivery_mins", _D), T.StructField("is_active", _B),
        ]
    ),
    "payments": T.StructType(
        [
            T.StructField("payment_id", _S), T.StructField("order_id", _S),
            T.StructField("customer_id", _S), T.StructField("amount", _L),
            T.StructField("method", _S), T.StructField("status", _S),
            T.StructField("gateway", _S), T.StructField("time", _S),
            T.StructField("city", _S),
        ]
    ),
}

# The live feed's event fields, as the producer writes them into JSON.
EVENT_FIELDS = T.StructType(
    [
        T.StructField("event_id", _S), T.StructField("order_id", _S),
        T.StructField("customer_id", _S), T.StructField("restaurant_id", _S),
        T.StructField("rider_id", _S), T.StructField("item_name", _S),
        T.StructField("quantity", _L), T.StructField("item_price", _L),
        T.StructField("total_amount", _D), T.StructField("payment_method", _S),
        T.StructField("city", _S), T.StructField("status", _S),
        T.StructField("timestamp", _S),
    ]
)

# Feed rows as landed: the file each came in and when it arrived, then the event.
FEED_ROWS = T.StructType(
    [T.StructField("file_name", _S), T.StructField("landed_at", T.TimestampType())]
    + list(EVENT_FIELDS.fields)
)
