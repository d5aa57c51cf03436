"""Runnable jobs: each takes a SparkSession and the lake root of raw tables.

``root`` is the folder holding the raw zone as ``<root>/<table>.parquet``
(``order_rows``, ``payment_rows``, ``restaurant_rows``, ``rider_rows``,
``customer_rows``, ``order_events``, ``upload_files``, ``storage_metrics``).
Jobs that store tables take ``out``, the lake folder that receives the
processed and curated zones. When it is omitted they use the lake that the
session names in ``dabbalake.lake``, or else a fresh folder under its shared
``spark.checkpoint.dir``.

Every job returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabbalake.functions import format_utc
from dabbalake.plans import (
    accounts,
    baskets,
    building_blocks,
    cleaning,
    customers,
    distribution,
    feed,
    forecast,
    kpis,
    live_orders,
    models,
    over_time,
    payments,
    quality,
    refresh,
    related,
    reports,
    restaurants,
    riders,
    segments,
    storage,
    trends,
)
from dabbalake.schemas import FEED_ROWS, PROCESSED, RAW_COLUMNS, export_schema, raw_schema
from dabbalake.sources import csv, events_json, files
from dabbalake.session import ensure_checkpoint_dir, new_work_dir
from dabbalake.sources.lake import (
    read_if_stored,
    read_parquet,
    read_raw,
    read_table,
    require_columns,
    write_batch,
    write_parquet,
    zone_path,
)


#: Session setting that names the lake folder whose tables jobs replace, extend and read.
LAKE_CONF = "dabbalake.lake"


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or spark.conf.get(LAKE_CONF, None) or new_work_dir(spark, name)


# --------------------------------------------------------------------------
# Processed tables.


def processed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A processed table of the raw rows under ``root``.

    Read from the session's lake if it was made there from exactly the files
    that ``root`` holds now, else cleaned on the fly.
    """
    raw, lake = read_raw(spark, root, table), spark.conf.get(LAKE_CONF, None)
    stored = refresh.stored_processed(raw, table, lake) if lake else None
    return cleaning.CLEANERS[table](raw) if stored is None else stored


def _store_processed(spark: SparkSession, root: str, table: str, lake: str) -> None:
    """Stores a processed table in ``lake``, unless it is there already, made from the same raw files."""
    raw = read_raw(spark, root, table)
    if refresh.stored_processed(raw, table, lake) is None:
        refresh.store_processed(raw, table, lake)


def _clean_and_store(spark: SparkSession, root: str, table: str, out: str | None) -> DataFrame:
    lake = _out(spark, out, f"clean_{table}")
    refresh.store_processed(read_raw(spark, root, table), table, lake)
    return read_parquet(spark, zone_path(lake, "processed", table))


def clean_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleans raw order rows and replaces the processed orders table."""
    return _clean_and_store(spark, root, "orders", out)


def clean_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleans raw customer rows and replaces the processed customers table."""
    return _clean_and_store(spark, root, "customers", out)


def clean_restaurants(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleans raw restaurant rows and replaces the processed restaurants table."""
    return _clean_and_store(spark, root, "restaurants", out)


def clean_riders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleans raw rider rows and replaces the processed riders table."""
    return _clean_and_store(spark, root, "riders", out)


def clean_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleans raw payment rows and replaces the processed payments table."""
    return _clean_and_store(spark, root, "payments", out)


# --------------------------------------------------------------------------
# Business questions.


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, revenue, average order value and customers per city."""
    return reports.revenue_by_city(processed(spark, root, "orders"))


def top10_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant groups (name, city, cuisine) with the most rated delivered orders."""
    return reports.top10_restaurants(processed(spark, root, "orders"), processed(spark, root, "restaurants"))


def delivery_speed_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Average, fastest and slowest delivery minutes per city, fastest first."""
    return reports.delivery_speed_by_city(processed(spark, root, "orders"))


def popular_items(spark: SparkSession, root: str) -> DataFrame:
    """The k most often delivered menu items, with revenue and average price."""
    return reports.popular_items(processed(spark, root, "orders"))


def payment_method_split(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, value and share of transactions per payment method."""
    return reports.payment_method_split(processed(spark, root, "orders"))


def cancellation_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Orders, cancellations, deliveries and cancellation rate per city, worst first."""
    return reports.cancellation_rate_by_city(processed(spark, root, "orders"))


def top10_riders(spark: SparkSession, root: str) -> DataFrame:
    """The k riders with the most rated deliveries, each with at least min_deliveries."""
    return reports.top10_riders(processed(spark, root, "orders"), processed(spark, root, "riders"))


def daily_growth(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed, delivered, cancelled and delivered revenue per calendar day."""
    return reports.daily_growth(processed(spark, root, "orders"))


# --------------------------------------------------------------------------
# Curated KPI tables.


def _curated(spark: SparkSession, root: str, name: str, out: str | None) -> DataFrame:
    orders = processed(spark, root, "orders")
    if name == "top_restaurants":
        df = kpis.top_restaurants(orders, processed(spark, root, "restaurants"))
    elif name == "rider_performance":
        df = kpis.rider_performance(orders, processed(spark, root, "riders"))
    else:
        df = getattr(kpis, name)(orders)
    path = zone_path(_out(spark, out, name), "curated", kpis.CURATED_NAMES[name])
    write_parquet(df, path)
    return kpis.sort_curated(name, read_parquet(spark, path))


def daily_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Builds and stores the curated daily_revenue table."""
    return _curated(spark, root, "daily_revenue", out)


def top_restaurants(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Builds and stores the curated top_restaurants table."""
    return _curated(spark, root, "top_restaurants", out)


def rider_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Builds and stores the curated rider_performance table."""
    return _curated(spark, root, "rider_performance", out)


def cancellation_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Builds and stores the curated cancellation table."""
    return _curated(spark, root, "cancellation_analysis", out)


def payment_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Builds and stores the curated payment_analysis table."""
    return _curated(spark, root, "payment_analysis", out)


# --------------------------------------------------------------------------
# Trends, restaurants, riders, customers, distributions and payments.


def city_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue per city and calendar month, with month-over-month growth."""
    return trends.city_monthly_revenue(processed(spark, root, "orders"))


def daily_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue for every calendar day in range, empty days as 0, with day-over-day growth."""
    return trends.daily_revenue_growth(processed(spark, root, "orders"))


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Orders per city, ISO weekday and wall-clock hour, with delivered and cancelled counts."""
    return trends.hourly_demand(processed(spark, root, "orders"))


def top_items_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The k most often delivered items of each city, ranked."""
    return trends.top_items_per_city(processed(spark, root, "orders"))


def status_mix_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status per city in one wide row; other statuses, NULL included, apart."""
    return trends.status_mix_by_city(processed(spark, root, "orders"))


def restaurant_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, GMV, delivery time and ratings per restaurant and day."""
    return restaurants.restaurant_daily_kpis(processed(spark, root, "orders"))


def cuisine_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, revenue, restaurants and rating per cuisine and order city."""
    return restaurants.cuisine_revenue_by_city(processed(spark, root, "orders"), processed(spark, root, "restaurants"))


def restaurant_rank_in_city(spark: SparkSession, root: str) -> DataFrame:
    """Ranks every restaurant with delivered orders by GMV within its own city."""
    ensure_checkpoint_dir(spark)
    return restaurants.restaurant_rank_in_city(processed(spark, root, "orders"), processed(spark, root, "restaurants"))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per whole customer rating 1 to 5, per restaurant."""
    return restaurants.rating_distribution(processed(spark, root, "orders"))


def inactive_restaurant_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders still reaching restaurants marked inactive, per restaurant."""
    return restaurants.inactive_restaurant_orders(
        processed(spark, root, "orders"), processed(spark, root, "restaurants")
    )


def rider_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, delivery minutes and cities covered per rider and day."""
    return riders.rider_daily_load(processed(spark, root, "orders"))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer orders, deliveries, spend, first and last order and restaurants used."""
    return customers.customer_summary(processed(spark, root, "orders"), processed(spark, root, "customers"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of cohorts defined by the month of a customer's first delivery."""
    return customers.customer_cohort_retention(processed(spark, root, "orders"))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per day, ordering customers split into new (first delivery that day) and returning."""
    return customers.new_vs_returning_customers(processed(spark, root, "orders"))


def delivery_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile delivery minutes per city."""
    return distribution.delivery_time_percentiles(processed(spark, root, "orders"))


def approx_delivery_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery minutes per city."""
    return distribution.approx_delivery_time_percentiles(processed(spark, root, "orders"))


def delivery_sla_breaches(spark: SparkSession, root: str, promised_mins: float = 60.0) -> DataFrame:
    """Delivered orders over the promised delivery time, per city and hour of day."""
    return distribution.delivery_sla_breaches(processed(spark, root, "orders"), promised_mins)


def approx_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct delivered customers per city and day (HyperLogLog++)."""
    return distribution.approx_unique_customers(processed(spark, root, "orders"))


def stratified_order_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable sample keeping each order with probability ``fraction`` in every city."""
    return distribution.stratified_order_sample(processed(spark, root, "orders"), fraction, seed)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Orders expected per city and hour in the coming week, and how the last week would have been forecast."""
    return forecast.demand_forecast(processed(spark, root, "orders"))


def active_customers_28_days(spark: SparkSession, root: str) -> DataFrame:
    """Customers active on each day and in the 28 days up to it, per city."""
    return over_time.active_customers_28_days(processed(spark, root, "orders"))


def items_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and triples of menu items that customers often order on the same day."""
    return baskets.items_ordered_together(processed(spark, root, "orders"))


def related_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """For each restaurant the five others whose customers overlap most with its own."""
    return related.related_restaurants(related.known_restaurants(processed(spark, root, "orders")))


def home_screen_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """For each customer five active restaurants to try, related to those they know."""
    known = related.known_restaurants(processed(spark, root, "orders"))
    return related.home_screen_restaurants(known, related.related_restaurants(known), processed(spark, root, "restaurants"))


def orders_with_restaurant_then(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its restaurant's name, city and cuisine at the time."""
    history = quality.restaurant_change_history(read_raw(spark, root, "restaurants"))
    return over_time.orders_with_restaurant_then(processed(spark, root, "orders"), history)


def derive_payments(spark: SparkSession, root: str) -> DataFrame:
    """The one expected payment of each order not cancelled (a NULL status is kept)."""
    return payments.derive_payments(processed(spark, root, "orders"))


def price_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks each order's total against the pricing rule."""
    return payments.price_check(processed(spark, root, "orders"))


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders priced again from the surcharge and discount that explain their totals."""
    return payments.explain_pricing(processed(spark, root, "orders"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Matches payments to orders and flags missing, orphan and mismatched payments."""
    return payments.payment_reconciliation(processed(spark, root, "orders"), processed(spark, root, "payments"))


def payment_gateway_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payment outcomes per gateway and status: counts, value and share of the gateway."""
    return payments.payment_gateway_summary(processed(spark, root, "payments"))


def payment_retry_chains(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a failed payment: how many failed, whether and how fast a retry succeeded."""
    return payments.payment_retry_chains(processed(spark, root, "payments"))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch: raw order rows, dated rows, rows landing over a day late, largest delay."""
    return quality.late_landing_report(read_raw(spark, root, "orders"))


# --------------------------------------------------------------------------
# The live order feed.


def order_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed rows, one per event copy, in the declared feed schema."""
    df = read_table(spark, root, "order_events")
    require_columns(df, FEED_ROWS.names, "order_events")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_ROWS.fields])


def combined_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exported and live orders in one stored table; an order in both keeps its exported row."""
    path = zone_path(_out(spark, out, "combined_orders"), "processed", "combined_orders")
    write_parquet(live_orders.combined_orders(processed(spark, root, "orders"), order_events(spark, root)), path)
    return read_parquet(spark, path)


def peak_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Most live orders open at the same moment, per city and UTC hour."""
    return over_time.peak_open_orders(order_events(spark, root))


def restaurant_prep_times(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from confirmed to out for delivery, per restaurant and UTC hour of day."""
    return live_orders.restaurant_prep_times(order_events(spark, root))


def customer_feed_sessions(spark: SparkSession, root: str, gap_minutes: int = 60) -> DataFrame:
    """Each customer's live orders grouped into sessions, with their number, restaurants and value."""
    return live_orders.customer_sessions(order_events(spark, root), gap_minutes)


def expand_order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered order as its five status steps, placed to delivered."""
    return feed.expand_order_lifecycle(processed(spark, root, "orders"))


def latest_order_state(spark: SparkSession, root: str) -> DataFrame:
    """Each order's latest whole event and its count of distinct events."""
    return feed.latest_order_state(order_events(spark, root))


def event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders reaching each lifecycle step, with conversion from placed and from the previous step."""
    return feed.event_funnel(order_events(spark, root))


def lifecycle_step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from placement to each later status, per order with a placed event."""
    return feed.lifecycle_step_durations(order_events(spark, root))


def stalled_feed_orders(spark: SparkSession, root: str, stall_minutes: float = 120.0) -> DataFrame:
    """Orders whose latest status is not delivered and that have been quiet too long."""
    return feed.stalled_feed_orders(order_events(spark, root), stall_minutes)


def event_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late feed rows land after they happen, per UTC landing day (repeats included)."""
    return feed.event_arrival_lag(order_events(spark, root))


def rider_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Busy minutes per rider and UTC hour, from each order's pickup to its delivery."""
    return feed.rider_utilisation(order_events(spark, root))


def event_json_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Packs each order's events into one JSON array, writes them one per line, reads them back."""
    path = f"{_out(spark, out, 'event_json_sink')}/feed_arrays"
    events_json.write_event_arrays(events_json.pack_event_arrays(order_events(spark, root)), path)
    return events_json.read_event_arrays_text(spark, path)


# --------------------------------------------------------------------------
# Upload folder, CSV exports and landing.


def upload_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_files")


def discover_files(spark: SparkSession, root: str, folder: str = "incoming") -> DataFrame:
    """CSV files waiting directly in ``folder``, with their size in KiB."""
    return files.discover_files(upload_listing(spark, root), folder)


def route_files(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file with the raw table its name routes it to."""
    return files.route_files(upload_listing(spark, root))


def upload_volume_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes waiting in the listing per destination raw table."""
    return files.upload_volume_by_table(upload_listing(spark, root))


def _landed_batches(spark: SparkSession, manifest: str) -> set[str]:
    """Stamps of the batches landed so far."""
    found = read_if_stored(spark, manifest)
    return set() if found is None else {r["batch"] for r in found.select("batch").distinct().collect()}


def land_raw_batch(
    spark: SparkSession,
    root: str,
    folder: str = "incoming",
    batch_ts: dt.datetime | None = None,
    source_root: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Lands the discovered upload files under one batch stamp and returns the manifest.

    The manifest is appended to ``<out>/raw/_manifest`` (partitioned by batch,
    earlier batches kept) once everything else is written. When
    ``source_root`` holds the listed files, each routed CSV is also landed as
    raw text rows under ``<out>/raw/<table>``. A file that lacks a declared
    column is not landed: its key in the manifest is NULL, and
    ``<out>/raw/_rejected`` names the columns. A stamp is used once: landing
    under one that the manifest holds is an error. Without ``batch_ts`` the
    stamp is the newest listed modification time, or the first free second
    after it.
    """
    listing = upload_listing(spark, root)
    lake = _out(spark, out, "land_raw_batch")
    used = _landed_batches(spark, f"{lake}/raw/_manifest")
    if batch_ts is None:
        newest = listing.agg(format_utc(F.max("modified_at"), "yyyy-MM-dd'T'HH:mm:ss")).first()[0]
        batch_ts = dt.datetime.fromisoformat(newest) if newest else dt.datetime.fromtimestamp(0, dt.timezone.utc)
        while files.batch_stamp(batch_ts) in used:
            batch_ts += dt.timedelta(seconds=1)
    stamp = files.batch_stamp(batch_ts)
    if stamp in used:
        raise ValueError(f"batch {stamp} has landed before")
    manifest = files.land_manifest(listing, stamp, folder)
    if source_root:
        rejected = []
        routed = manifest.where(F.col("landed_key").isNotNull()).select("path", "table_name").collect()
        for table in sorted({r["table_name"] for r in routed}):
            paths = {f"{source_root.rstrip('/')}/{r['path']}": r["path"] for r in routed if r["table_name"] == table}
            lacking = csv.land_csv(spark, list(paths), RAW_COLUMNS[table], stamp, f"{lake}/raw/{table}")
            rejected += [(paths[path], table, missing, stamp) for path, missing in lacking.items()]
        if rejected:
            refused = spark.createDataFrame(rejected, "path string, table_name string, missing array<string>, batch string")
            write_batch(refused, f"{lake}/raw/_rejected")
            landed = ~F.col("path").isin([r[0] for r in rejected])
            manifest = manifest.withColumn("landed_key", F.when(landed, F.col("landed_key")))
    write_batch(manifest, f"{lake}/raw/_manifest")
    stored = read_parquet(spark, f"{lake}/raw/_manifest").where(F.col("batch") == stamp)
    return stored.select("path", "file_name", "table_name", "size_kb", "batch", "landed_key")


def refresh_from_exports(spark: SparkSession, exports: DataFrame, out: str | None = None, db: str = "delivery_db") -> DataFrame:
    """Lands uploaded CSV exports, refreshes the lake from them and accounts for every file."""
    return refresh.refresh_from_exports(spark, exports, _out(spark, out, "exports_refresh"), db)


def refresh_landed(spark: SparkSession, lake: str, db: str = "delivery_db") -> DataFrame:
    """Full refresh of a lake from the exports landed in it by ``land_raw_batch``."""
    raws = {t: read_parquet(spark, f"{lake}/raw/{t}") for t in refresh.TABLES}
    return refresh.full_refresh(spark, raws, lake, db)


def csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes raw order rows as header CSV and reads them back with the raw schema."""
    path = f"{_out(spark, out, 'csv_roundtrip')}/order_rows_csv"
    csv.write_csv(read_raw(spark, root, "orders"), path)
    return csv.read_csv(spark, path, raw_schema("orders"))


# --------------------------------------------------------------------------
# Data quality.


def _raws(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t) for t in refresh.TABLES}


def quarantine_bad_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sets aside dropped or coerced raw order rows in a table beside processed orders."""
    path = zone_path(_out(spark, out, "quarantine"), "processed", "orders_quarantine")
    write_parquet(quality.quarantine_bad_orders(read_raw(spark, root, "orders")), path)
    return read_parquet(spark, path)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys across the five raw tables."""
    return quality.duplicate_key_report(_raws(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, missing values, exact distinct counts and longest text of every raw column."""
    return quality.column_profile(_raws(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Order references to customers, restaurants or riders missing from the dimensions."""
    dims = {t: processed(spark, root, t) for t in ("customers", "restaurants", "riders")}
    return quality.orphan_references(processed(spark, root, "orders"), dims)


def late_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Orders and payments whose status moved on after the row that cleaning keeps."""
    return quality.late_status_changes(read_raw(spark, root, "orders"), read_raw(spark, root, "payments"))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Catalog type of every column of the processed tables, from their schemas."""
    return quality.conform_types(spark, {t: processed(spark, root, t) for t in refresh.TABLES})


def restaurant_change_history(
    spark: SparkSession, root: str, out: str | None = None, batches_per_step: int = 16
) -> DataFrame:
    """Merges new raw restaurant batches, in ascending order, into a stored version history.

    Each step writes all versions of the restaurants that its batches hold, and
    of no others, to ``<out>/curated/restaurant_history/step=<n>``; a
    restaurant's history is what the newest finished step with it says.
    ``restaurant_history_batches`` beside it lists the batches of each finished
    step; a later run goes on from the last one.
    """
    raw = read_raw(spark, root, "restaurants")
    lake = _out(spark, out, "restaurant_history")
    path, log = zone_path(lake, "curated", "restaurant_history"), zone_path(lake, "curated", "restaurant_history_batches")
    merged = read_if_stored(spark, log)
    done = {} if merged is None else {r["batch"]: r["step"] for r in merged.collect()}
    pending = sorted(r["batch"] for r in raw.select("batch").distinct().collect() if r["batch"] not in done)
    last = max(done.values(), default=-1)
    for i in range(0, len(pending), batches_per_step):
        batches = pending[i : i + batches_per_step]
        rows = raw.where(F.col("batch").isin(*batches))
        if last < 0:
            changed = quality.restaurant_change_history(rows)
        else:
            known = quality.newest_history(read_parquet(spark, path), last)
            changed = quality.merge_restaurant_history(known.join(rows.select("restaurant_id").distinct(), "restaurant_id", "left_semi"), rows)
        last += 1
        write_parquet(changed, f"{path}/step={last}")
        spark.createDataFrame([(b, last) for b in batches], "batch string, step int").write.mode("append").parquet(log)
    return quality.restaurant_change_history(raw) if last < 0 else quality.newest_history(read_parquet(spark, path), last)


# --------------------------------------------------------------------------
# Refresh runs and the catalog.


def run_full_refresh(spark: SparkSession, root: str, out: str | None = None, db: str = "delivery_db") -> DataFrame:
    """Full refresh: raw → processed → curated, processed tables registered in ``db``."""
    return refresh.full_refresh(spark, _raws(spark, root), _out(spark, out, "full_refresh"), db)


def stage_row_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Row counts per zone and table for one refresh run (tables are stored, not registered)."""
    lake = _out(spark, out, "stage_row_counts")
    raws = _raws(spark, root)
    for t in refresh.TABLES:
        refresh.store_processed(raws[t], t, lake)
    stored = {t: read_parquet(spark, zone_path(lake, "processed", t)) for t in refresh.TABLES}
    curated = {n: refresh.build_curated(n, stored) for n in refresh.CURATED}
    return refresh.stage_row_counts(raws, stored, curated)


def catalog_tables(spark: SparkSession, root: str, out: str | None = None, db: str = "delivery_db") -> DataFrame:
    """Stores the processed tables and registers them as db.processed_<table>."""
    lake = _out(spark, out, "catalog_tables")
    for t in refresh.TABLES:
        _store_processed(spark, root, t, lake)
    return refresh.register_processed(spark, lake, db)


def incremental_clean_orders(
    spark: SparkSession, root: str, out: str | None = None, batches_per_step: int = 16
) -> DataFrame:
    """Applies pending raw order batches in ascending order to a stored processed orders table.

    A catch-up over a backlog commits ``batches_per_step`` batches at a time;
    each batch's partition holds exactly what applying it alone would add.
    A scheduled run after each landing applies its one new batch.
    """
    return refresh.incremental_clean(
        spark, read_raw(spark, root, "orders"), _out(spark, out, "incremental"), "orders", batches_per_step
    )


def incremental_clean_payments(
    spark: SparkSession, root: str, out: str | None = None, batches_per_step: int = 16
) -> DataFrame:
    """Applies pending raw payment batches, as ``incremental_clean_orders`` does for orders."""
    return refresh.incremental_clean(
        spark, read_raw(spark, root, "payments"), _out(spark, out, "incremental"), "payments", batches_per_step
    )


def revenue_restatements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keeps daily revenue current batch by batch and returns the log of published days that changed."""
    return refresh.restate_revenue(spark, read_raw(spark, root, "orders"), _out(spark, out, "restatements"))


# --------------------------------------------------------------------------
# Storage monitoring.


def threshold_monitor(spark: SparkSession, root: str, threshold: float = 1.0) -> DataFrame:
    """One verdict per (bucket, storage_type) and every day of the table's range."""
    return storage.threshold_monitor(read_table(spark, root, "storage_metrics"), threshold=threshold)


# --------------------------------------------------------------------------
# Customer graph, segments and models.


def linked_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each customer id with the smallest id of its component and the component's size."""
    ensure_checkpoint_dir(spark)
    return accounts.linked_customer_accounts(read_raw(spark, root, "customers"))


def customer_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Segments delivered customers into k groups forming a k-means fixed point."""
    ensure_checkpoint_dir(spark)
    return segments.customer_segments(processed(spark, root, "orders"), k)


def delivery_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicts delivery minutes from city, hour, weekday, quantity, item and prep time."""
    ensure_checkpoint_dir(spark)
    return models.delivery_time_model(processed(spark, root, "orders"), processed(spark, root, "restaurants"))


def cancel_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimates the chance that an order is cancelled from facts known at placement."""
    ensure_checkpoint_dir(spark)
    return models.cancel_risk_model(processed(spark, root, "orders"))


# --------------------------------------------------------------------------
# Building blocks run alone over the lake tables.


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return processed(spark, root, "orders")


def csv_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes raw order exports as CSV files (no lineage) and scans them by header name."""
    path = f"{_out(spark, out, 'csv_scan')}/raw/orders"
    csv.write_csv(read_raw(spark, root, "orders").drop("batch", "file_name", "line_no"), path)
    return csv.read_csv(spark, path, export_schema("orders"))


def csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes processed orders as header CSV and reads them back typed."""
    path = f"{_out(spark, out, 'csv_sink')}/export/orders"
    csv.write_csv(_orders(spark, root), path)
    return csv.read_csv(spark, path, PROCESSED["orders"])


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scans raw order rows with a pushed-down filter and a two-column projection."""
    return read_raw(spark, root, "orders").where(F.col("status") == "delivered").select("order_id", "total_amount")


def parquet_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replaces the processed restaurants table and reads it back."""
    return clean_restaurants(spark, root, out)


def catalog_table(spark: SparkSession, root: str, out: str | None = None, db: str = "delivery_db") -> DataFrame:
    """Registers processed orders as db.processed_orders and reads the rows back by name."""
    lake = _out(spark, out, "catalog_table")
    _store_processed(spark, root, "orders", lake)
    refresh.register_processed(spark, lake, db, tables=("orders",))
    return spark.table(f"`{db}`.`processed_orders`")


def project(spark: SparkSession, root: str) -> DataFrame:
    """Selects, renames and derives columns."""
    return building_blocks.project(_orders(spark, root))


def filter_equal(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status is exactly 'delivered' (case-sensitive, no trimming)."""
    return building_blocks.filter_equal_delivered(_orders(spark, root))


def filter_not_equal(spark: SparkSession, root: str) -> DataFrame:
    """SQL inequality: status <> 'cancelled' drops NULL statuses."""
    return building_blocks.filter_not_equal_cancelled(_orders(spark, root))


def filter_distinct_from(spark: SparkSession, root: str) -> DataFrame:
    """Null-safe inequality: NULL statuses are kept."""
    return building_blocks.filter_distinct_from_cancelled(_orders(spark, root))


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders that have delivery minutes (non-NULL test AND-ed with another)."""
    return building_blocks.filter_not_null_minutes(_orders(spark, root))


def filter_not_blank(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose rider_id is neither NULL nor ''; white space passes."""
    return building_blocks.filter_not_blank_rider(_orders(spark, root))


def filter_range(spark: SparkSession, root: str) -> DataFrame:
    """Orders with 1 <= delivery_mins <= 180; NULL is dropped."""
    return building_blocks.filter_range_minutes(_orders(spark, root))


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows left after dropping those missing order_id or total_amount."""
    return building_blocks.drop_missing_orders(read_raw(spark, root, "orders"))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first raw row (file order) of each customer_id; NULL ids count as one key."""
    return building_blocks.dedup_keep_first_customers(read_raw(spark, root, "customers"))


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders joined to their restaurant; orders of unknown restaurants vanish."""
    return building_blocks.join_inner_restaurants(_orders(spark, root), processed(spark, root, "restaurants"))


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders per restaurant id, then the restaurant's name (NULL when unknown)."""
    return building_blocks.join_left_restaurants(_orders(spark, root), processed(spark, root, "restaurants"))


def group_by(spark: SparkSession, root: str) -> DataFrame:
    """Orders per (city, status); NULL is a group of its own."""
    return building_blocks.group_by_city_status(_orders(spark, root))


def group_by_non_null(spark: SparkSession, root: str) -> DataFrame:
    """Orders per (city, status) after dropping rows with a NULL key."""
    return building_blocks.group_by_non_null_city_status(_orders(spark, root))


def group_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """Orders per computed calendar day of a valid placed_at (NULL day is a group)."""
    return building_blocks.group_by_order_date(_orders(spark, root))


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, and non-NULL ratings, per city."""
    return building_blocks.agg_count(_orders(spark, root))


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of amounts per city (NULLs skipped)."""
    return building_blocks.agg_sum(_orders(spark, root))


def agg_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery minutes per city; NULL when a city has none."""
    return building_blocks.agg_avg(_orders(spark, root))


def agg_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest delivery minutes per city."""
    return building_blocks.agg_min_max(_orders(spark, root))


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers per city, ignoring NULL."""
    return building_blocks.agg_count_distinct(_orders(spark, root))


def agg_count_if(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled orders per city; 0 when none."""
    return building_blocks.agg_count_if(_orders(spark, root))


def agg_sum_if(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue per city; 0, not NULL, when a city has no delivery."""
    return building_blocks.agg_sum_if(_orders(spark, root))


def having(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants with at least ``min_orders`` delivered orders (a filter on an aggregate)."""
    return building_blocks.having_busy_restaurants(_orders(spark, root))


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each status's order count as a percentage of all orders (unrounded)."""
    return building_blocks.share_of_status(_orders(spark, root))


def sort(spark: SparkSession, root: str) -> DataFrame:
    """Cities by delivered revenue, highest first, ties by city with NULL last."""
    return building_blocks.sort_cities_by_revenue(_orders(spark, root))


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The k customers with the most delivered orders, ties by customer_id."""
    return building_blocks.top_k_customers(_orders(spark, root))


def null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Raw amount text and the same value with missing-value tokens as NULL."""
    return building_blocks.null_tokens_amount(read_raw(spark, root, "orders"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw city text upper-cased and stripped of outer Unicode white space."""
    return building_blocks.normalize_city(read_raw(spark, root, "orders"))


def to_number(spark: SparkSession, root: str) -> DataFrame:
    """Raw amount text parsed as a number; junk and missing give NULL."""
    return building_blocks.to_number_amount(read_raw(spark, root, "orders"))


def fill_null(spark: SparkSession, root: str) -> DataFrame:
    """Parsed raw amount with NULL replaced by 0."""
    return building_blocks.fill_null_amount(read_raw(spark, root, "orders"))


def to_int(spark: SparkSession, root: str) -> DataFrame:
    """Delivery minutes rounded half away from zero to an INT."""
    return building_blocks.to_int_minutes_col(_orders(spark, root))


def round_half_up(spark: SparkSession, root: str) -> DataFrame:
    """Mean order value per city rounded half away from zero to 2 places."""
    return building_blocks.round_half_up_value(_orders(spark, root))


def round_half_even(spark: SparkSession, root: str) -> DataFrame:
    """Mean order value per city rounded half to even to 2 places."""
    return building_blocks.round_half_even_value(_orders(spark, root))


def percentage(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled orders × 100 / orders per city, multiplying first, unrounded."""
    return building_blocks.percentage_cancelled(_orders(spark, root))


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Order size band; a NULL amount takes the ELSE branch."""
    return building_blocks.case_when_size(_orders(spark, root))


def parse_timestamp_strict(spark: SparkSession, root: str) -> DataFrame:
    """placed_at of dated orders as a UTC instant, by a parser that junk makes fail."""
    return building_blocks.parse_placed_strict(_orders(spark, root))


def parse_timestamp_lenient(spark: SparkSession, root: str) -> DataFrame:
    """placed_at parsed with the order-time format, junk NULL, fraction-free only."""
    return building_blocks.parse_placed_lenient(_orders(spark, root))


def to_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar day of a valid placed_at, with no zone shift."""
    return building_blocks.to_date_placed(_orders(spark, root))


def format_datetime(spark: SparkSession, root: str) -> DataFrame:
    """A valid placed_at rendered as an ISO day and as a compact landing stamp."""
    return building_blocks.format_placed(_orders(spark, root))
