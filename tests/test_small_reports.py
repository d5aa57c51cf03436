"""Reports on a few rows made up for the test, with every expected result worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dabbalake.plans import distribution, feed, live_orders, quality
from dabbalake.schemas import FEED_ROWS, PROCESSED, raw_schema


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def table(spark, schema, found):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in found], schema)


def raw(spark, name, found):
    lines = [{"batch": "20250101_000000", "file_name": "f.csv", "line_no": i + 1} | r for i, r in enumerate(found)]
    return table(spark, raw_schema(name), lines)


@pytest.fixture(scope="module")
def orders(spark):
    base = {"status": "delivered", "city": "PUNE", "restaurant_id": "r1", "rider_id": "d1", "customer_id": "c1"}
    return table(spark, PROCESSED["orders"], [
        base | {"order_id": "1", "total_amount": 100.0, "placed_at": "2025-01-06T10:05:00", "delivery_mins": 60.0, "customer_rating": 5.0},
        base | {"order_id": "2", "total_amount": 50.0, "placed_at": "2025-01-06T10:55:00", "delivery_mins": 90.0},
        base | {"order_id": "3", "total_amount": 300.0, "placed_at": "2025-02-01T00:00:00", "delivery_mins": 20.0, "city": None, "customer_id": None},
        base | {"order_id": "4", "total_amount": 70.0, "placed_at": "junk", "delivery_mins": 99.0},
        base | {"order_id": "5", "total_amount": 10.0, "placed_at": "2025-01-06T10:00:00", "status": "cancelled", "rider_id": None},
        base | {"order_id": "6", "total_amount": 10.0, "placed_at": "2025-01-07T23:59:59", "status": None, "rider_id": None},
    ])


@pytest.fixture(scope="module")
def events(spark):
    """Order a is delivered and partly sent twice; b stops at confirmed; c has a fraction of a second."""
    def event(order, n, status, time, restaurant="r1", file="f1", **more):
        return {"order_id": order, "event_id": f"{order}{n}", "status": status, "timestamp": time, "restaurant_id": restaurant,
                "file_name": file, "landed_at": dt.datetime(2025, 1, 2), "city": " pune", "rider_id": ""} | more
    return table(spark, FEED_ROWS, [
        event("a", 1, "placed", "2025-01-01T10:00:00"),
        event("a", 2, "confirmed", "2025-01-01T10:01:00"),
        event("a", 2, "confirmed", "2025-01-01T10:01:00", file="f2"),
        event("a", 3, "out_for_delivery", "2025-01-01T10:11:00", rider_id="d1"),
        event("a", 4, "delivered", "2025-01-01T10:30:00", rider_id="d1"),
        event("a", 4, "delivered", "2025-01-01T10:30:00", rider_id="d1"),
        event("b", 1, "placed", "2025-01-01T11:00:00"),
        event("b", 2, "confirmed", "2025-01-01T11:02:00"),
        event("c", 1, "confirmed", "2025-01-01T10:59:59.500000", restaurant="r2"),
        event("c", 2, "out_for_delivery", "2025-01-01T10:59:29.500000", restaurant="r2"),
    ])


def test_promised_delivery_time(orders):
    assert rows(distribution.delivery_sla_breaches(orders)) == [("PUNE", 10, 2, 1, 50.0, 30.0), (None, 0, 1, 0, 0.0, None)]


def test_kitchen_times_count_orders_once(events):
    assert rows(live_orders.restaurant_prep_times(events)) == [("r1", 10, 1, 10.0, 10.0), ("r2", 10, 1, -0.5, -0.5)]


def test_exported_order_wins_over_live_one(spark, events):
    exported = table(spark, PROCESSED["orders"], [{"order_id": "b", "status": "cancelled"}])
    got = live_orders.combined_orders(exported, events).select(
        "order_id", "source", "status", "city", "rider_id", "placed_at", "delivery_mins")
    assert rows(got) == [
        ("a", "live", "delivered", "PUNE", "d1", "2025-01-01T10:00:00", 30.0),
        ("b", "export", "cancelled", None, None, None, None),
        ("c", "live", "confirmed", "PUNE", None, None, None),
    ]


def test_funnel_counts_orders_not_copies(events):
    got = sorted((r.step, r.orders_reached, r.pct_of_placed) for r in feed.event_funnel(events).collect())
    assert got == [(0, 2, 100.0), (1, 3, 150.0), (2, 0, 0.0), (3, 2, 100.0), (4, 1, 50.0)]


def test_stalled_orders_measure_from_the_latest_event(events):
    got = [(r.order_id, r.last_status, r.minutes_stalled) for r in feed.stalled_feed_orders(events, 2.0).collect()]
    assert got == [("c", "confirmed", pytest.approx(2 + 0.5 / 60))]


def test_arrival_lag_counts_copies(events):
    assert rows(feed.event_arrival_lag(events)) == [(dt.date(2025, 1, 2), 10, 10, 50400.0, 2)]


def test_status_that_moved_on_later(spark):
    orders = raw(spark, "orders", [
        {"order_id": "1", "total_amount": "N/A", "status": "placed"},
        {"order_id": "1", "total_amount": "10", "status": "preparing"},
        {"order_id": "1", "total_amount": "", "status": "delivered", "batch": "20250102_000000"},
        {"order_id": "1", "total_amount": "10", "status": "", "batch": "20250103_000000"},
        {"order_id": "2", "total_amount": "abc", "status": None},
        {"order_id": "2", "total_amount": "5", "status": "placed"},
        {"order_id": "3", "total_amount": "5", "status": "placed"},
        {"order_id": "3", "total_amount": "5", "status": "delivered"},
        {"order_id": "3", "total_amount": "5", "status": "placed"},
        {"order_id": None, "total_amount": "5", "status": "placed"},
        {"order_id": None, "total_amount": "5", "status": "delivered"},
    ])
    paid = raw(spark, "payments", [
        {"payment_id": "p", "amount": None, "status": "success"},
        {"payment_id": "p", "amount": "7", "status": "refunded"},
    ])
    first, second = "20250101_000000", "20250102_000000"
    assert rows(quality.late_status_changes(orders, paid)) == [
        ("orders", "1", "preparing", "delivered", 10.0, first, second),
        ("orders", "2", None, "placed", 0.0, first, first),
        ("payments", "p", "success", "refunded", None, first, first),
    ]


def test_repeated_keys_and_their_versions(spark):
    found = quality.duplicate_keys(raw(spark, "riders", [
        {"rider_id": "d1", "name": "A"}, {"rider_id": "d1", "name": "A"}, {"rider_id": "d1", "name": ""},
        {"rider_id": "d1"}, {"rider_id": "d2"}, {"rider_id": "N/A"}, {"rider_id": "N/A"},
    ]), "riders")
    assert rows(found) == [("rider_rows", "d1", 4, 3, "20250101_000000", "20250101_000000")]


def test_profile_of_a_column(spark):
    found = quality.column_profile({"riders": raw(spark, "riders", [
        {"rider_id": "d1"}, {"rider_id": "d1"}, {"rider_id": "N/A"}, {"rider_id": None}, {"rider_id": ""},
    ])})
    got = {r.column_name: tuple(r)[2:] for r in found.collect()}
    assert got["rider_id"] == (5, 1, 3, 3, 3)
    assert got["name"] == (5, 5, 5, 0, None)
    assert got["line_no"] == (5, 0, 0, 5, None)


def test_orphans_keep_every_order(spark, orders):
    dims = {
        "customers": table(spark, PROCESSED["customers"], [{"customer_id": "c1"}]),
        "restaurants": table(spark, PROCESSED["restaurants"], [{"restaurant_id": "r1"}, {"restaurant_id": None}]),
        "riders": table(spark, PROCESSED["riders"], [{"rider_id": "other"}]),
    }
    assert rows(quality.orphan_references(orders, dims)) == [(str(i), "rider_id", "d1") for i in range(1, 5)]


def test_quarantine_reasons(spark):
    found = quality.quarantine_bad_orders(raw(spark, "orders", [
        {"order_id": "1", "total_amount": ""}, {"order_id": "1", "total_amount": "x"}, {"order_id": "1", "total_amount": "y"},
        {"order_id": None, "total_amount": None}, {"order_id": "2", "total_amount": "5"},
    ]))
    assert sorted((r.line_no, r.reason) for r in found.collect()) == [
        (1, "missing_amount"), (2, "junk_amount"), (3, "duplicate"), (4, "missing_order_id")]
