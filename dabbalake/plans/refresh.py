"""Full and incremental refresh of the lake: raw → processed → curated, and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabbalake.functions import wall_clock_date
from dabbalake.plans import cleaning, kpis
from dabbalake.plans import sqlparts as q
from dabbalake.plans.common import delivered
from dabbalake.schemas import KEYS, RAW_COLUMNS, RAW_TABLES, raw_schema
from dabbalake.session import new_work_dir
from dabbalake.sources import csv
from dabbalake.sources.lake import (
    files_state,
    read_if_stored,
    read_parquet,
    source_path,
    write_batch,
    write_parquet,
    zone_path,
)

TABLES = ("orders", "customers", "restaurants", "riders", "payments")
CURATED = ("daily_revenue", "top_restaurants", "rider_performance", "cancellation_analysis", "payment_analysis")


def store_processed(raw: DataFrame, table: str, out: str) -> None:
    """Cleans a raw table, replaces the processed one in the lake ``out``, and notes the raw files it stems from."""
    write_parquet(cleaning.CLEANERS[table](raw), zone_path(out, "processed", table))
    state = raw.sparkSession.createDataFrame([(files_state(raw),)], "files string")
    write_parquet(state.coalesce(1), source_path(out, table))


def stored_processed(raw: DataFrame, table: str, out: str) -> DataFrame | None:
    """The processed table in the lake ``out`` if it stems from exactly the files of ``raw``, else None."""
    noted = read_if_stored(raw.sparkSession, source_path(out, table))
    if noted is None or noted.first()["files"] != files_state(raw):
        return None
    return read_if_stored(raw.sparkSession, zone_path(out, "processed", table))


def build_curated(name: str, processed: dict[str, DataFrame]) -> DataFrame:
    """One curated KPI table from the processed tables."""
    orders = processed["orders"]
    if name == "top_restaurants":
        return kpis.top_restaurants(orders, processed["restaurants"])
    if name == "rider_performance":
        return kpis.rider_performance(orders, processed["riders"])
    return getattr(kpis, name)(orders)


def _count(df: DataFrame, zone: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(zone).alias("zone"), F.lit(table).alias("table_name"), "row_count"
    )


def stage_row_counts(
    raws: dict[str, DataFrame], processed: dict[str, DataFrame], curated: dict[str, DataFrame]
) -> DataFrame:
    """Rows per zone and table: raw inputs, processed outputs and curated tables."""
    parts = [_count(raws[t], "raw", t) for t in TABLES]
    parts += [_count(processed[t], "processed", t) for t in TABLES]
    parts += [_count(curated[n], "curated", kpis.CURATED_NAMES[n]) for n in CURATED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stage_sql() -> str:
    from dabbalake.plans.cleaning import (
        CLEAN_CUSTOMERS_SQL,
        CLEAN_ORDERS_SQL,
        CLEAN_PAYMENTS_SQL,
        CLEAN_RESTAURANTS_SQL,
        CLEAN_RIDERS_SQL,
    )

    clean = {
        "orders": CLEAN_ORDERS_SQL, "customers": CLEAN_CUSTOMERS_SQL, "restaurants": CLEAN_RESTAURANTS_SQL,
        "riders": CLEAN_RIDERS_SQL, "payments": CLEAN_PAYMENTS_SQL,
    }
    parts = [f"SELECT 'raw' AS zone, '{t}' AS table_name, count(*) AS row_count FROM {RAW_TABLES[t]}" for t in TABLES]
    parts += [f"SELECT 'processed', '{t}', count(*) FROM ({clean[t]})" for t in TABLES]
    parts += [
        f"SELECT 'curated', '{kpis.CURATED_NAMES[n]}', count(*) FROM ({getattr(kpis, n.upper() + '_SQL')})"
        for n in CURATED
    ]
    return "\nUNION ALL\n".join(parts)


STAGE_ROW_COUNTS_SQL = _stage_sql()


def _catalog_sql() -> str:
    from dabbalake.plans import cleaning as c

    return "\nUNION ALL\n".join(
        f"SELECT 'processed_{t}' AS table_name, count(*) AS row_count FROM ({getattr(c, f'CLEAN_{t.upper()}_SQL')})"
        for t in TABLES
    )


# Row counts read back through the catalog equal those of the cleaned tables.
CATALOG_TABLES_SQL = _catalog_sql()


def register_processed(
    spark: SparkSession, out: str, db: str = "delivery_db", tables: tuple[str, ...] = TABLES
) -> DataFrame:
    """Registers the stored processed tables as db.processed_<table> over their locations.

    Registering again replaces the entries. Returns each registered table's
    row count, read back through its catalog name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    parts = []
    for t in tables:
        name = f"`{db}`.`processed_{t}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{zone_path(out, 'processed', t)}'")
        parts.append(_count(spark.table(name), "catalog", f"processed_{t}").select("table_name", "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def store_tables(spark: SparkSession, raws: dict[str, DataFrame], out: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Stores the processed tables of ``raws`` and the curated ones built from them, and reads both back."""
    for t in TABLES:
        store_processed(raws[t], t, out)
    processed = {t: read_parquet(spark, zone_path(out, "processed", t)) for t in TABLES}
    for n in CURATED:
        write_parquet(build_curated(n, processed), zone_path(out, "curated", kpis.CURATED_NAMES[n]))
    return processed, {n: read_parquet(spark, zone_path(out, "curated", kpis.CURATED_NAMES[n])) for n in CURATED}


def full_refresh(spark: SparkSession, raws: dict[str, DataFrame], out: str, db: str = "delivery_db") -> DataFrame:
    """Replaces the processed and curated zones from the raw tables and registers them.

    Each processed table is written once and the curated tables read the
    stored versions, so cleaning runs once per table and the KPI plans start
    from Parquet, not from the cleaning lineage. A rerun on the same inputs
    writes the same rows.
    """
    processed, curated = store_tables(spark, raws, out)
    register_processed(spark, out, db)
    return stage_row_counts(raws, processed, curated)


def refresh_from_exports(spark: SparkSession, exports: DataFrame, lake: str, db: str = "delivery_db") -> DataFrame:
    """Lands uploaded CSV exports, refreshes the lake from all that has landed, and accounts for every file.

    ``exports`` has a row per file: path, table_name, batch (the landing stamp)
    and file_name. All files must have every declared column, in any order.
    Returns, for each file ever landed, its data rows (repeats included) and the
    rows of the processed table that stem from it. A rerun stores the same rows.
    """
    for t in TABLES:
        csv.land_exports(exports.where(F.col("table_name") == t), RAW_COLUMNS[t], f"{lake}/raw/{t}")
    raws = {t: spark.read.schema(raw_schema(t)).parquet(f"{lake}/raw/{t}") for t in TABLES}
    full_refresh(spark, raws, lake, db)
    one, none = F.lit(1).alias("landed"), F.lit(0).alias("landed")
    rows = exports.select("table_name", "batch", "file_name", none, F.lit(0).alias("processed"))  # a file may have no rows
    for t in TABLES:
        rows = rows.union(raws[t].select(F.lit(t), "batch", "file_name", one, F.lit(0)))
        rows = rows.union(cleaning.kept_rows(raws[t], t).select(F.lit(t), "batch", "file_name", none, F.lit(1)))
    return rows.groupBy("table_name", "batch", "file_name").agg(F.sum("landed").alias("rows_landed"), F.sum("processed").alias("rows_processed"))


def _refresh_from_exports_sql() -> str:
    from dabbalake.plans import sqlparts as q

    parts = []
    for t in TABLES:
        usable = f"NOT {q.is_miss('order_id')} AND NOT {q.is_miss('total_amount')}" if t == "orders" else "TRUE"
        valid = f"coalesce({q.num('rating')} BETWEEN 1 AND 5, FALSE)" if t == "restaurants" else "TRUE"
        parts.append(f"""
SELECT '{t}' AS table_name, batch, file_name, count(*) AS rows_landed,
       count(*) FILTER (WHERE usable AND nth = 1 AND {valid}) AS rows_processed
FROM (SELECT *, row_number() OVER (PARTITION BY usable, {q.miss(KEYS[t])} ORDER BY batch, file_name, line_no) AS nth
      FROM (SELECT *, {usable} AS usable FROM {RAW_TABLES[t]}))
GROUP BY ALL""")
    return "\nUNION ALL\n".join(parts)


# Rows of each raw file, and those that the processed table keeps.
REFRESH_FROM_EXPORTS_SQL = _refresh_from_exports_sql()


# --------------------------------------------------------------------------
# Incremental cleaning of orders and payments, one landing batch at a time.


def incremental_path(out: str, table: str) -> str:
    """Location of an incrementally cleaned table (partitioned by batch)."""
    return zone_path(out, "processed", f"{table}_incremental")


def applied_batches(spark: SparkSession, out: str, table: str = "orders") -> set[str]:
    """Batches already merged: the batch partitions of the stored table.

    Each merge writes a marker row into the partition of every batch it
    applies, in the same commit as the batch's rows, so a batch that added no
    new key is still recorded, and a crash between writing rows and recording
    the batch cannot happen.
    """
    stored = read_if_stored(spark, incremental_path(out, table))
    if stored is None:
        return set()
    return {r["batch"] for r in stored.select("batch").distinct().collect()}


def _added_rows(spark: SparkSession, raw: DataFrame, out: str, table: str, batches: list[str]) -> DataFrame:
    """Cleaned rows, with their batch, that the raw batches add to the stored table.

    A key already stored keeps its earlier row (an anti-join on the key, all
    missing keys being one), and among the batches the first row in file order
    wins, exactly as if they were applied one after another: batch b adds the
    keys whose first row is in b.
    """
    key = KEYS[table]
    first = cleaning.first_rows(raw.where(F.col("batch").isin(*batches)), table)
    stored = read_if_stored(spark, incremental_path(out, table))
    if stored is not None:
        present = stored.where(~F.col("is_marker") & ~F.col("batch").isin(*batches)).select(F.col(key).alias("_present"))
        first = first.join(present, F.col(key).eqNullSafe(F.col("_present")), "left_anti")
    typed = cleaning.clean_orders_typed if table == "orders" else cleaning.clean_payments_typed
    return typed(first).withColumnRenamed("_batch", "batch")


def _merge(spark: SparkSession, added: DataFrame, out: str, table: str, batches: list[str]) -> None:
    """Stores what the batches add, each in a partition of its own with its marker, in one commit."""
    markers = spark.createDataFrame([(b, True) for b in batches], "batch string, is_marker boolean")
    rows = added.withColumn("is_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
    write_batch(rows, incremental_path(out, table))


def apply_batches(spark: SparkSession, raw: DataFrame, out: str, table: str, batches: list[str]) -> None:
    """Merges raw batches, in ascending order, into the stored processed table.

    After batch b the table equals a full clean of batches <= b. Partitions are
    written with dynamic overwrite, so replaying a merge rewrites the same rows.
    """
    _merge(spark, _added_rows(spark, raw, out, table, batches), out, table, batches)


def incremental_clean(
    spark: SparkSession, raw: DataFrame, out: str, table: str, batches_per_step: int = 1
) -> DataFrame:
    """Applies every not-yet-applied raw batch in ascending order, then returns the table.

    ``batches_per_step`` batches are merged per commit (one by default); a
    catch-up run over a long backlog may merge several per commit with the
    same result. What a backlog of several steps adds is worked out once, sorted
    by batch, so that no step reads the raw or the stored table again. Only
    batch stamps, one per landing, reach the driver.
    """
    done = applied_batches(spark, out, table)
    pending = sorted(r["batch"] for r in raw.select("batch").distinct().collect() if r["batch"] not in done)
    if len(pending) > batches_per_step:
        sorted_rows = f"{new_work_dir(spark, 'backlog')}/{table}"
        write_parquet(_added_rows(spark, raw, out, table, pending).sortWithinPartitions("batch"), sorted_rows)
        added = read_parquet(spark, sorted_rows)
        for i in range(0, len(pending), batches_per_step):
            step = pending[i : i + batches_per_step]
            _merge(spark, added.where(F.col("batch").between(step[0], step[-1])), out, table, step)
    elif pending:
        apply_batches(spark, raw, out, table, pending)
    return read_parquet(spark, incremental_path(out, table)).where(~F.col("is_marker")).drop("batch", "is_marker")


# --------------------------------------------------------------------------
# Daily revenue kept up to date, with a log of days that changed afterwards.


def restate_revenue(spark: SparkSession, raw: DataFrame, lake: str) -> DataFrame:
    """Takes up new order batches in the stored daily revenue table and returns the log of restated days.

    ``<lake>/curated/daily_revenue_current`` is partitioned by day, and only
    days with new delivered orders are written again. The log has a row for
    each batch, city and day whose published figures the batch changed. Its
    partitions also hold a marker per applied batch, written last and in one
    commit, so a run that failed half-way is repeated and a finished one is not.
    """
    incremental_clean(spark, raw, lake, "orders", batches_per_step=1000)
    orders = read_parquet(spark, incremental_path(lake, "orders"))
    log, table = zone_path(lake, "curated", "revenue_restatements"), zone_path(lake, "curated", "daily_revenue_current")
    logged = read_if_stored(spark, log)
    done = set() if logged is None else {r["batch"] for r in logged.select("batch").distinct().collect()}
    pending = sorted({r["batch"] for r in orders.select("batch").distinct().collect()} - done)
    if pending:
        day = F.date_format(wall_clock_date("placed_at"), "yyyy-MM-dd")
        sold = orders.where(~F.col("is_marker") & delivered() & F.col("city").isNotNull()).withColumn("order_date", day).where("order_date is not null")
        fresh = F.col("batch").isin(*pending)
        touched = sold.where(fresh).select("order_date").distinct()
        affected = sold.join(touched, "order_date", "left_semi")
        write_days(kpis.daily_revenue(affected.drop("order_date")), table)
        added = affected.groupBy("city", "order_date", "batch").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
        so_far = Window.partitionBy("city", "order_date").orderBy("batch")
        running = added.select("batch", "city", "order_date", F.sum("orders").over(so_far).alias("orders_after"), F.sum("revenue").over(so_far).alias("revenue_after"))
        before = running.select(
            "batch", "city", "order_date", F.lag("orders_after").over(so_far).alias("orders_before"), "orders_after",
            F.lag("revenue_after").over(so_far).alias("revenue_before"), "revenue_after",
        )
        restated = before.where(fresh & F.col("orders_before").isNotNull()).withColumn("is_marker", F.lit(False))
        markers = spark.createDataFrame([(b, True) for b in pending], "batch string, is_marker boolean")
        write_batch(restated.unionByName(markers, allowMissingColumns=True), log)
    found = read_parquet(spark, log).where(~F.col("is_marker"))
    return found.select("batch", "city", "order_date", "orders_before", "orders_after", "revenue_before", "revenue_after")


def write_days(days: DataFrame, path: str) -> None:
    """Replaces the days that ``days`` holds in a table partitioned by order_date."""
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(path)


REVENUE_RESTATEMENTS_SQL = q.with_tables(
    f"""
SELECT b.batch, b.city, b.order_date, sum(a.n)::BIGINT AS orders_before, (sum(a.n) + b.n)::BIGINT AS orders_after,
       sum(a.revenue) AS revenue_before, sum(a.revenue) + b.revenue AS revenue_after
FROM added b JOIN added a ON a.city = b.city AND a.order_date = b.order_date AND a.batch < b.batch
GROUP BY b.batch, b.city, b.order_date, b.n, b.revenue
""",
    first=f"""
SELECT batch, {q.norm(f"({q.miss('city')})")} AS city, {q.wall_ts(f"({q.miss('placed_at')})")} AS placed, {q.miss('status')} AS status,
       coalesce({q.num('total_amount')}, 0.0) AS amount
FROM order_rows WHERE NOT {q.is_miss('order_id')} AND NOT {q.is_miss('total_amount')}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch, file_name, line_no) = 1
""",
    added="""
SELECT batch, city, strftime(CAST(placed AS DATE), '%Y-%m-%d') AS order_date, count(*) AS n, sum(amount) AS revenue
FROM first WHERE status = 'delivered' AND city IS NOT NULL AND placed IS NOT NULL GROUP BY ALL
""",
)
