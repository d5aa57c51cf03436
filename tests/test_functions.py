"""Column helpers and upload routing on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dabbalake import functions as fn
from dabbalake.functions import (
    is_blank,
    normalize_text,
    null_tokens,
    parse_event_time,
    parse_wall_clock_utc,
    round_half_even,
    round_half_up,
    to_flag,
    to_number,
    to_whole,
    wall_clock_date,
)
from dabbalake.operators import filter_not_blank
from dabbalake.sources import files


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_to_number_accepts_only_decimal_syntax(spark):
    df = _one_col(spark, [" 12 ", "1e3", "12d", "1,200", "Rs.240", "-35", "240.0", "  7.5\t", "abc", None, "NaN"])
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got == [12.0, 1000.0, None, None, None, -35.0, 240.0, 7.5, None, None, None]


def test_plain_values_are_not_stripped_and_read_like_stripped_ones(spark):
    plain = ["35", "0", "007", "12.50", "999999999999999", "Pune", "new  delhi", "é"]
    df = spark.createDataFrame([(v, f"\u00a0{v}\n") for v in plain], "v string, padded string")
    for clean in (fn.to_number, to_whole, fn.normalize_text):
        assert df.where(~clean("v").eqNullSafe(clean("padded"))).count() == 0
        assert "trim" not in str(clean("v")).lower().split(" then ")[0]  # told apart before any stripping


def test_to_whole_needs_zero_fraction(spark):
    df = _one_col(spark, ["35", "35.0", "35.5", "1e3", " 4 ", "x", None])
    assert [r[0] for r in df.select(to_whole("v")).collect()] == [35, 35, None, 1000, 4, None, None]


def test_rounding_rules_scale_the_double(spark):
    df = _one_col(spark, [0.125, 1.015, 30.25, 2.5, -2.5], "double")
    up = [r[0] for r in df.select(round_half_up("v", 2)).collect()]
    even = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert up[:2] == [0.13, 1.01] and even[:2] == [0.12, 1.01]
    one = df.select(round_half_up("v", 1).alias("u"), round_half_even("v", 1).alias("e")).collect()
    assert (one[2].u, one[2].e) == (30.3, 30.2)
    zero = df.select(round_half_up("v", 0).alias("u"), round_half_even("v", 0).alias("e")).collect()
    assert (zero[3].u, zero[3].e, zero[4].u, zero[4].e) == (3.0, 2.0, -3.0, -2.0)


def test_missing_tokens_and_blank(spark):
    df = _one_col(spark, ["", "N/A", "#N/A N/A", "-nan", "none", " NA", "ok", None])
    assert [r[0] for r in df.select(null_tokens("v")).collect()] == [None] * 4 + ["none", " NA", "ok", None]
    blank = _one_col(spark, [None, "", " "])
    assert [r[0] for r in filter_not_blank(blank, "v").collect()] == [" "]
    assert [r[0] for r in blank.select(is_blank("v")).collect()] == [True, True, False]


def test_normalize_text_strips_unicode_space(spark):
    # Dirty city spellings made up for the test: tab, no-break space, newline.
    df = _one_col(spark, ["\t delhi ", "DELHI ", "delhi\n", " ", "Pune"])
    assert [r[0] for r in df.select(normalize_text("v")).collect()] == ["DELHI", "DELHI", "DELHI", "", "PUNE"]


def test_flags(spark):
    df = _one_col(spark, ["True", "false", "TRUE", "yes", None])
    assert [r[0] for r in df.select(to_flag("v")).collect()] == [True, False, True, None, None]


def test_wall_clock_parsing_is_strict(spark):
    df = _one_col(spark, ["2025-05-14T13:20:00", "2025-05-14T13:20:00.5", "14/05/2025 13:20", "2025-02-30T10:00:00",
                          "not recorded", " 2025-05-14T13:20:00", None])
    rows = df.select(parse_wall_clock_utc("v").alias("t"), wall_clock_date("v").alias("d")).collect()
    assert rows[0].t == dt.datetime(2025, 5, 14, 13, 20) and rows[0].d == dt.date(2025, 5, 14)
    assert all(r.t is None and r.d is None for r in rows[1:])


def test_event_time_with_and_without_fraction(spark):
    df = _one_col(spark, ["2025-04-01T01:49:50.916105", "2025-04-01T01:49:50"])
    got = [r[0] for r in df.select(parse_event_time("v")).collect()]
    assert got == [dt.datetime(2025, 4, 1, 1, 49, 50, 916105), dt.datetime(2025, 4, 1, 1, 49, 50)]


def test_route_files_first_keyword_wins(spark):
    names = ["customer_orders.csv", "Rider_Payments.csv", "border.csv", "menu.csv", "RESTAURANT list.CSV"]
    listing = spark.createDataFrame([(f"incoming/{n}", n) for n in names], "path string, file_name string")
    got = [r.table_name for r in files.route_files(listing).collect()]
    assert got == ["orders", "riders", "orders", "misc", "restaurants"]


def test_discover_keeps_direct_lower_case_csv(spark):
    rows = [("incoming/a.csv", "a.csv", 2048), ("incoming/b.CSV", "b.CSV", 1), ("incoming/c.json", "c.json", 1),
            ("incoming/sub/d.csv", "d.csv", 1), ("incoming/e.csv.bak", "e.csv.bak", 1), ("incoming/f.csv", "f.csv", 0)]
    listing = spark.createDataFrame(rows, "path string, file_name string, size_bytes long")
    got = files.discover_files(listing).orderBy("path").collect()
    assert [(r.file_name, r.size_kb) for r in got] == [("a.csv", 2.0), ("f.csv", 0.0)]
    manifest = files.land_manifest(listing, "20250101_000000").collect()
    assert {r.landed_key for r in manifest} == {None}
    orders = spark.createDataFrame([("incoming/orders_1.csv", "orders_1.csv", 10)], "path string, file_name string, size_bytes long")
    assert files.land_manifest(orders, "20250101_000000").first().landed_key == "raw/orders/20250101_000000_orders_1.csv"


def test_batch_stamp_is_utc():
    ist = dt.timezone(dt.timedelta(hours=5, minutes=30))
    assert files.batch_stamp(dt.datetime(2025, 1, 1, 5, 30, tzinfo=ist)) == "20250101_000000"


def test_lifecycle_expression_order(spark):
    from dabbalake.plans.feed import lifecycle_step

    df = _one_col(spark, ["placed", "confirmed", "preparing", "out_for_delivery", "delivered", "cancelled", None])
    assert [r[0] for r in df.select(lifecycle_step(F.col("v"))).collect()] == [0, 1, 2, 3, 4, None, None]


def test_bucketed_rank_equals_window_rank(spark):
    import random

    from pyspark.sql import Window

    from dabbalake.operators import rank_desc_within

    rng = random.Random(5)
    # Made-up groups: one huge group, ties, a NULL group and a NULL value.
    rows = [("big" if i % 3 else rng.choice(["x", "y", None]), float(rng.randint(0, 400))) for i in range(5000)]
    rows.append(("x", None))
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    got = rank_desc_within(df, "g", "v", "r", buckets=16)
    want = df.where(F.col("v").isNotNull()).withColumn(
        "w", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc()))
    )
    pairs = got.join(want.select("id", "w"), "id", "left").select("r", "w").collect()
    assert len(pairs) == len(rows) and all(p.r == p.w for p in pairs)


def test_strict_times_fail_on_junk_and_lenient_ones_keep_their_instant(spark):
    times = spark.createDataFrame([("2025-05-01T10:00:00",), (None,)], "t string")
    expected = [1746093600, None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            for parse in (fn.parse_strict, fn.parse_lenient):
                assert [r.s for r in times.select(F.unix_seconds(parse("t")).alias("s")).collect()] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    junk = spark.createDataFrame([("01/05/2025",)], "t string")
    assert junk.select(fn.parse_lenient("t").alias("t")).first().t is None
    with pytest.raises(Exception, match="not a time: 01/05/2025"):
        junk.select(fn.parse_strict("t")).collect()
