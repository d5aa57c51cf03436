"""Properties that hold for any input: split independence, idempotence, consistency."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dabbalake import jobs
from dabbalake.functions import to_number
from dabbalake.functions.text import WHITE_SPACE as WS
from dabbalake.plans import cleaning, kpis, reports
from dabbalake.schemas import RAW_COLUMNS
from dabbalake.sources.lake import read_raw


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _reference_number(text):
    if text is None:
        return None
    s = text.strip(WS)
    # ASCII digits only: Python's \d and float() also accept other scripts' digits.
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def test_results_do_not_depend_on_splits(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    raw = read_raw(spark, root, "orders")
    one = _sorted((cleaning.clean_orders(raw.coalesce(1)).collect()))
    many = _sorted((cleaning.clean_orders(raw.repartition(13)).collect()))
    assert one == many
    split = reports.revenue_by_city(cleaning.clean_orders(raw.repartition(5))).collect()
    assert [tuple(r) for r in split] == [tuple(r) for r in reports.revenue_by_city(cleaning.clean_orders(raw)).collect()]


def test_cleaning_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    once = cleaning.clean_orders(read_raw(spark, root, "orders"))
    as_raw = once.select(
        F.lit("b").alias("batch"), F.lit("f").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS["orders"]],
    )
    twice = cleaning.clean_orders(as_raw)
    assert _sorted((once.collect())) == _sorted((twice.collect()))


def test_daily_revenue_adds_up_to_city_revenue(spark, data_dir):
    orders = jobs.processed(spark, os.path.join(data_dir, "sf0.01"), "orders").cache()
    kept = orders.where(F.col("city").isNotNull())
    daily = kpis.daily_revenue(kept).groupBy("city").agg(F.sum("total_orders").alias("n"))
    dated = kept.where(F.col("placed_at").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"))
    by_city = {r.city: r.total_orders for r in reports.revenue_by_city(dated).collect()}
    for r in daily.collect():
        assert by_city.get(r.city, 0) >= r.n
    orders.unpersist()


def _instants(df):
    """Rows with timestamps as epoch microseconds, so they compare across zones."""
    cols = [F.unix_micros(c.name).alias(c.name) if c.dataType.typeName() == "timestamp" else F.col(c.name)
            for c in df.schema.fields]
    return _sorted(df.select(*cols).collect())


def test_results_do_not_depend_on_the_session_zone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    names = ("daily_growth", "customer_summary", "event_arrival_lag", "threshold_monitor", "hourly_demand",
             "lifecycle_step_durations", "daily_revenue_growth", "late_landing_report")
    in_utc = {n: _instants(getattr(jobs, n)(spark, root)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n in names:
            assert _instants(getattr(jobs, n)(spark, root)) == in_utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet="0123456789+-.eEd, \t\xa0", max_size=8),
    st.from_regex(r"[ \t]?[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ \t]?", fullmatch=True),
    st.sampled_from(["٣", "１２", "12d", "1,250", "Rs.240", "NaN", "Infinity", "0x1p3"]),
    st.none(),
), min_size=50, max_size=200))
def test_to_number_matches_python_reference(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.n for r in df.select("i", to_number("t").alias("n")).collect()}
    for i, t in enumerate(texts):
        want = _reference_number(t)
        assert got[i] == want or (got[i] is not None and want is not None and abs(got[i] - want) <= 1e-9 * abs(want))
