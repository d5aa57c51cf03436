"""Data-quality jobs: quarantined rows, repeated keys, column profiles, orphans, types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dabbalake.functions import fill_zero, is_missing, null_tokens, parse_wall_clock_utc, to_number, to_whole
from dabbalake.operators.aggregate import sum_if
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_RESTAURANTS_SQL,
    CLEAN_RIDERS_SQL,
)
from dabbalake.schemas import KEYS, LINEAGE, RAW_COLUMNS, RAW_TABLES


def quarantine_bad_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows that cleaning drops or whose amount it coerces, with the first reason.

    The first row per order_id is found with a partial aggregate (min over
    the lineage struct) and joined back, so an order_id that repeats many
    times is reduced on each task before the shuffle. Rows lacking an id or an
    amount need no join, so those without an id never gather on one key.
    """
    oid, amt = null_tokens("order_id"), null_tokens("total_amount")
    rows = raw.select(*LINEAGE, "order_id", "total_amount", oid.alias("_oid"), amt.alias("_amt"))
    is_complete = F.col("_oid").isNotNull() & F.col("_amt").isNotNull()
    complete = rows.where(is_complete)
    firsts = complete.groupBy("_oid").agg(F.min(F.struct(*LINEAGE)).alias("_first"))
    is_first = F.col("_first") == F.struct(*LINEAGE)
    lacking = F.when(F.col("_oid").isNull(), "missing_order_id").otherwise("missing_amount")
    coerced = F.when(~is_first, "duplicate").when(to_number("_amt").isNull(), "junk_amount")
    shown = (*LINEAGE, "order_id", "total_amount")
    return rows.where(~is_complete).select(*shown, lacking.alias("reason")).unionByName(
        complete.join(firsts, "_oid").select(*shown, coerced.alias("reason")).where(F.col("reason").isNotNull())
    )


QUARANTINE_BAD_ORDERS_SQL = f"""
SELECT batch, file_name, line_no, order_id, total_amount, reason FROM (
  SELECT *, CASE WHEN oid IS NULL THEN 'missing_order_id'
                 WHEN amt IS NULL THEN 'missing_amount'
                 WHEN rn > 1 THEN 'duplicate'
                 WHEN {q.num('amt')} IS NULL THEN 'junk_amount' END AS reason
  FROM (
    SELECT *, CASE WHEN oid IS NOT NULL AND amt IS NOT NULL
                   THEN row_number() OVER (PARTITION BY oid, (amt IS NULL) ORDER BY batch, file_name, line_no) END AS rn
    FROM (SELECT *, {q.miss('order_id')} AS oid, {q.miss('total_amount')} AS amt FROM order_rows)
  )
) WHERE reason IS NOT NULL
"""


def late_landing_report(raw_orders: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per landing batch: raw order rows, those with a valid placed_at, and those
    landing more than ``late_after_hours`` after they were placed, with the
    largest delay. The batch stamp is the UTC landing time."""
    landed = F.try_to_timestamp(F.concat("batch", F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))
    placed = parse_wall_clock_utc(null_tokens("placed_at"))
    delay = (F.unix_micros(landed) - F.unix_micros(placed)) / 3.6e9
    rows = raw_orders.select("batch", delay.alias("delay_h"))
    return rows.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay_h").alias("dated_rows"),
        F.count_if(F.col("delay_h") > late_after_hours).alias("late_rows"),
        F.max("delay_h").alias("max_delay_hours"),
    )


LATE_LANDING_REPORT_SQL = f"""
SELECT batch, count(*) AS rows, count(delay_h) AS dated_rows,
       count(*) FILTER (WHERE delay_h > 24) AS late_rows, max(delay_h) AS max_delay_hours
FROM (
  SELECT batch, (epoch_us(strptime(batch, '%Y%m%d_%H%M%S')) - epoch_us({q.wall_ts(q.miss('placed_at'))})) / 3.6e9 AS delay_h
  FROM order_rows
) GROUP BY batch
"""


def duplicate_keys(raw: DataFrame, table: str) -> DataFrame:
    """Keys of one raw table held by more than one row, with versions and batch span.

    Versions are told apart by a SHA-256 digest of the row as JSON, so that
    keys and digests are shuffled, not whole rows.
    """
    key = KEYS[table]
    version = F.sha2(F.to_json(F.struct(*RAW_COLUMNS[table])), 256)
    rows = raw.where(~is_missing(key))
    agg = rows.groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(version).alias("versions"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
    )
    return agg.where(F.col("row_count") > 1).select(
        F.lit(RAW_TABLES[table]).alias("table_name"),
        "key_value", "row_count", "versions", "first_batch", "last_batch",
    )


def duplicate_key_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys across the five raw tables."""
    out = None
    for table, raw in raws.items():
        part = duplicate_keys(raw, table)
        out = part if out is None else out.unionByName(part)
    return out


def _dup_sql(table: str) -> str:
    key = KEYS[table]
    cols = ", ".join(RAW_COLUMNS[table])
    return (
        f"SELECT '{RAW_TABLES[table]}' AS table_name, {key} AS key_value, count(*) AS row_count, "
        f"count(DISTINCT ({cols})) AS versions, min(batch) AS first_batch, max(batch) AS last_batch "
        f"FROM {RAW_TABLES[table]} WHERE NOT {q.is_miss(key)} GROUP BY {key} HAVING count(*) > 1"
    )


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(t) for t in RAW_TABLES)


def column_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """Nulls, missing values, exact distinct counts and longest text of every raw column.

    Each table is unpivoted to (column, value) rows and these are counted per
    distinct value first, so lengths and missing tokens are looked at once a
    value and a value that dominates its column is one row by then.
    """
    out = None
    for table, raw in raws.items():
        names = list(raw.columns)
        long = raw.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(c).cast("string").alias("value"),
                            F.lit(isinstance(raw.schema[c].dataType, T.StringType)).alias("is_text"),
                        )
                        for c in names
                    ]
                )
            ).alias("v")
        ).select("v.*")
        values = long.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
        is_null = F.col("value").isNull()
        agg = values.groupBy("column_name").agg(
            F.sum("n").alias("row_count"),
            sum_if(is_null, F.col("n")).alias("null_count"),
            sum_if(is_null | (F.col("is_text") & is_missing("value")), F.col("n")).alias("missing_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(F.col("is_text"), F.char_length("value"))).cast("long").alias("max_length"),
        )
        part = agg.select(F.lit(RAW_TABLES[table]).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def _profile_sql(table: str) -> str:
    parts = []
    for c in ("batch", "file_name", "line_no") + RAW_COLUMNS[table]:
        text = c != "line_no"
        miss = f"count(*) FILTER (WHERE {q.is_miss(c)})" if text else f"count(*) FILTER (WHERE {c} IS NULL)"
        length = f"CAST(max(length({c})) AS BIGINT)" if text else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{RAW_TABLES[table]}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {miss} AS missing_count, "
            f"count(DISTINCT {c}) AS distinct_count, {length} AS max_length FROM {RAW_TABLES[table]}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in RAW_TABLES)


def _moved_on(raw: DataFrame, table: str, amount: str, complete: Column) -> DataFrame:
    key, status = KEYS[table], null_tokens("status")
    place = [F.col(c) for c in LINEAGE]
    first = F.struct(F.struct(*place).alias("at"), status.alias("status"), F.col(amount).alias("amount"))
    last = F.struct(F.struct(*place).alias("at"), status.alias("status"))
    per_key = raw.where(~is_missing(key)).groupBy(F.col(key).alias("key_value")).agg(
        F.min(F.when(complete, first)).alias("p"), F.max(F.when(status.isNotNull(), last)).alias("l")
    )
    return per_key.where((F.col("l.at") > F.col("p.at")) & ~F.col("l.status").eqNullSafe(F.col("p.status"))).select(
        F.lit(table).alias("table_name"), "key_value",
        F.col("p.status").alias("processed_status"), F.col("l.status").alias("latest_status"),
        F.col("p.amount").alias("amount"),
        F.col("p.at.batch").alias("processed_batch"), F.col("l.at.batch").alias("latest_batch"),
    )


def late_status_changes(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Orders and payments whose status moved on in a later export row.

    Processed tables keep a key's first row. Here that row's status is compared
    with the last one that any later row of the key gives; missing statuses
    are passed over, and a status that changed and changed back is not listed.
    Both rows come from one partial aggregate per key.
    """
    orders = _moved_on(raw_orders, "orders", "total_amount", ~is_missing("total_amount"))
    payments = _moved_on(raw_payments, "payments", "amount", F.lit(True))
    return orders.withColumn("amount", fill_zero(to_number("amount"))).unionByName(
        payments.withColumn("amount", to_whole(null_tokens("amount")).cast("double"))
    )


def _moved_on_sql(table: str, view: str, key: str, complete: str, amount: str) -> str:
    place = "batch, file_name, line_no"
    return f"""
SELECT '{table}' AS table_name, p.{key} AS key_value, p.status AS processed_status, l.status AS latest_status,
       {amount} AS amount, p.batch AS processed_batch, l.batch AS latest_batch
FROM (SELECT * REPLACE ({q.miss('status')} AS status) FROM {view} WHERE {complete}
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {place}) = 1) p
JOIN (SELECT * FROM {view} WHERE NOT {q.is_miss('status')}
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch DESC, file_name DESC, line_no DESC) = 1) l
  ON l.{key} = p.{key}
WHERE NOT {q.is_miss(f'p.{key}')} AND (l.batch, l.file_name, l.line_no) > (p.batch, p.file_name, p.line_no)
  AND l.status IS DISTINCT FROM p.status"""


LATE_STATUS_CHANGES_SQL = (
    _moved_on_sql("orders", "order_rows", "order_id", f"NOT {q.is_miss('total_amount')}",
                  f"coalesce({q.num('p.total_amount')}, 0.0)")
    + "\nUNION ALL\n"
    + _moved_on_sql("payments", "payment_rows", "payment_id", "TRUE", f"CAST({q.whole(q.miss('p.amount'))} AS DOUBLE)")
)

REFERENCES = (("customer_id", "customers"), ("restaurant_id", "restaurants"), ("rider_id", "riders"))


def orphan_references(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Order references to customers, restaurants or riders missing from the dimensions.

    The three references are unpivoted into (ref_column, ref_value) rows. Their
    distinct values are checked with a single anti-join against all dimension
    ids, so a busy restaurant is one row there; only orders with an unknown
    reference are then looked up.
    """
    refs = orders.select(
        "order_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("ref_column"), F.col(c).alias("ref_value")) for c, _ in REFERENCES])
        ).alias("r"),
    ).select("order_id", "r.*").where(F.col("ref_value").isNotNull())
    ids = None
    for c, table in REFERENCES:
        part = dims[table].select(F.lit(c).alias("ref_column"), F.col(KEYS[table]).alias("ref_value"))
        ids = part if ids is None else ids.unionByName(part)
    reference = ["ref_column", "ref_value"]
    unknown = refs.select(*reference).distinct().join(ids.where(F.col("ref_value").isNotNull()), reference, "left_anti")
    return refs.join(unknown, reference).select("order_id", *reference)


ORPHAN_REFERENCES_SQL = q.with_tables(
    """
SELECT order_id, 'customer_id' AS ref_column, customer_id AS ref_value FROM orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT order_id, 'restaurant_id', restaurant_id FROM orders
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL)
UNION ALL
SELECT order_id, 'rider_id', rider_id FROM orders
WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
""",
    orders=CLEAN_ORDERS_SQL,
    customers=CLEAN_CUSTOMERS_SQL,
    restaurants=CLEAN_RESTAURANTS_SQL,
    riders=CLEAN_RIDERS_SQL,
)


def catalog_type(dt: T.DataType) -> str:
    """Catalog type of a Spark type, by type class (never by name)."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "BIGINT"
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "DOUBLE"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dt, T.BooleanType):
        return "BOOLEAN"
    return "STRING"


_CATALOG_CAST = {"BIGINT": "long", "DOUBLE": "double", "TIMESTAMP": "timestamp", "BOOLEAN": "boolean", "STRING": "string"}


def conform(df: DataFrame) -> DataFrame:
    """Casts every column to the Spark type of its catalog type."""
    return df.select(
        *[F.col(f.name).cast(_CATALOG_CAST[catalog_type(f.dataType)]).alias(f.name) for f in df.schema.fields]
    )


def conform_types(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Catalog type of every column of the processed tables, from their schemas."""
    rows = [
        (table, f.name, catalog_type(f.dataType)) for table, df in tables.items() for f in df.schema.fields
    ]
    schema = "table_name string, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def _conform_sql() -> str:
    from dabbalake.schemas import PROCESSED

    values = ", ".join(
        f"('{t}', '{f.name}', '{catalog_type(f.dataType)}')" for t, s in PROCESSED.items() for f in s.fields
    )
    return f"SELECT * FROM (VALUES {values}) AS v(table_name, column_name, data_type)"


# The catalog types of the processed tables follow from their fixed schemas.
CONFORM_TYPES_SQL = _conform_sql()


def restaurant_change_history(raw: DataFrame) -> DataFrame:
    """Every version of each restaurant's attributes across raw batches.

    Rows of one restaurant go in file order; a row whose attributes differ
    from the previous row's (NULLs equal) starts a new version. The window
    runs per restaurant id over master-data rows, a handful per id.
    """
    attrs = [c for c in RAW_COLUMNS["restaurants"] if c != "restaurant_id"]
    rows = raw.select(*LINEAGE, *[null_tokens(c).alias(c) for c in RAW_COLUMNS["restaurants"]]).where(
        F.col("restaurant_id").isNotNull()
    )
    w = Window.partitionBy("restaurant_id").orderBy(*LINEAGE)
    cur = F.struct(*[F.col(c) for c in attrs])
    changed = rows.withColumn("_prev", F.lag(cur).over(w)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(cur), 1).otherwise(0)
    )
    versioned = changed.withColumn(
        "version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).where(F.col("_new") == 1)
    w_v = Window.partitionBy("restaurant_id").orderBy("version")
    return versioned.select(
        "restaurant_id", "version", *attrs,
        F.col("batch").alias("valid_from_batch"),
        F.lead("batch").over(w_v).alias("valid_to_batch"),
        F.lead("version").over(w_v).isNull().alias("is_current"),
    )


HISTORY_ATTRS = tuple(c for c in RAW_COLUMNS["restaurants"] if c != "restaurant_id")


def newest_history(stored: DataFrame, last: int) -> DataFrame:
    """Each restaurant's versions from the newest step, up to ``last``, that wrote it."""
    w = Window.partitionBy("restaurant_id")
    steps = stored.where(F.col("step") <= last).withColumn("_newest", F.max("step").over(w))
    return steps.where(F.col("step") == F.col("_newest")).drop("step", "_newest")


def merge_restaurant_history(history: DataFrame, raw_new: DataFrame) -> DataFrame:
    """Merges raw restaurant rows from later batches into a stored history.

    Only restaurants present in the new rows change: their current version
    is replayed ahead of the new rows, so an unchanged first row extends it,
    a changed one closes it (its ``valid_to_batch`` becomes the new
    version's first batch) and opens the next version number. Closed
    versions and untouched restaurants are carried over as they are.
    """
    new_rows = raw_new.select(*LINEAGE, *[null_tokens(c).alias(c) for c in RAW_COLUMNS["restaurants"]]).where(
        F.col("restaurant_id").isNotNull()
    )
    touched = new_rows.select("restaurant_id").distinct()
    current = history.where(F.col("is_current")).join(touched, "restaurant_id", "left_semi")
    seeds = current.select(
        F.col("valid_from_batch").alias("batch"), F.lit("").alias("file_name"), F.lit(-1).cast("long").alias("line_no"),
        "restaurant_id", *HISTORY_ATTRS, F.col("version").alias("_base"), F.lit(0).alias("_seed_last"),
    )
    rows = seeds.unionByName(
        new_rows.withColumn("_base", F.lit(None).cast("int")).withColumn("_seed_last", F.lit(1))
    )
    w = Window.partitionBy("restaurant_id").orderBy("_seed_last", *LINEAGE)
    cur = F.struct(*[F.col(c) for c in HISTORY_ATTRS])
    flagged = rows.withColumn("_prev", F.lag(cur).over(w)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(cur), 1).otherwise(0)
    )
    base = F.coalesce(F.max("_base").over(Window.partitionBy("restaurant_id")), F.lit(0))
    has_seed = F.max(1 - F.col("_seed_last")).over(Window.partitionBy("restaurant_id"))
    versioned = flagged.withColumn(
        "version",
        (base + F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - has_seed).cast("int"),
    ).where(F.col("_new") == 1)
    w_v = Window.partitionBy("restaurant_id").orderBy("version")
    redone = versioned.select(
        "restaurant_id", "version", *HISTORY_ATTRS,
        F.col("batch").alias("valid_from_batch"),
        F.lead("batch").over(w_v).alias("valid_to_batch"),
        F.lead("version").over(w_v).isNull().alias("is_current"),
    )
    kept = history.join(touched, "restaurant_id", "left_anti").unionByName(
        history.where(~F.col("is_current")).join(touched, "restaurant_id", "left_semi")
    )
    return kept.unionByName(redone)


RESTAURANT_CHANGE_HISTORY_SQL = f"""
SELECT restaurant_id, CAST(version AS INTEGER) AS version, name, city, cuisine, rating, avg_prep_mins,
       is_active, joined_date, batch AS valid_from_batch,
       lead(batch) OVER (PARTITION BY restaurant_id ORDER BY version) AS valid_to_batch,
       lead(version) OVER (PARTITION BY restaurant_id ORDER BY version) IS NULL AS is_current
FROM (
  SELECT *, sum(is_new) OVER (PARTITION BY restaurant_id ORDER BY batch, file_name, line_no
                              ROWS UNBOUNDED PRECEDING) AS version
  FROM (
    SELECT *, CASE WHEN lag(struct_pack(name, city, cuisine, rating, avg_prep_mins, is_active, joined_date))
                        OVER (PARTITION BY restaurant_id ORDER BY batch, file_name, line_no)
                        IS NOT DISTINCT FROM struct_pack(name, city, cuisine, rating, avg_prep_mins, is_active, joined_date)
                   THEN 0 ELSE 1 END AS is_new
    FROM (SELECT batch, file_name, line_no, {', '.join(f"{q.miss(c)} AS {c}" for c in RAW_COLUMNS['restaurants'])}
          FROM restaurant_rows) WHERE restaurant_id IS NOT NULL
  )
) WHERE is_new = 1
"""
