"""Order, restaurant and payment reports on rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dabbalake.plans import building_blocks, customers, distribution, feed, live_orders, quality, refresh, restaurants, riders, trends
from dabbalake.schemas import FEED_ROWS, PROCESSED
from dabbalake.sources import files
from test_small_reports import raw, rows, table

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def orders(spark):
    """Two restaurants in Pune and one order without a city; the fifth order has no valid time."""
    base = {"status": "delivered", "city": "PUNE", "restaurant_id": "r1", "rider_id": "d1", "customer_id": "c1", "total_amount": 100.0}
    return table(spark, PROCESSED["orders"], [
        base | {"order_id": "1", "placed_at": "2025-01-06T10:00:00", "delivery_mins": 20.0, "customer_rating": 4.0},
        base | {"order_id": "2", "placed_at": "2025-01-06T10:59:59", "delivery_mins": 40.0, "customer_id": "c2", "total_amount": 50.0},
        base | {"order_id": "3", "placed_at": "2025-01-08T23:00:00", "customer_rating": 1.0, "restaurant_id": "r2", "total_amount": 300.0},
        base | {"order_id": "4", "placed_at": "2025-02-03T10:00:00", "delivery_mins": 20.0, "customer_id": None, "total_amount": 90.0},
        base | {"order_id": "5", "placed_at": "2025-01-06 10:00:00", "delivery_mins": 60.0, "restaurant_id": None, "rider_id": None},
        base | {"order_id": "6", "placed_at": "2025-01-06T10:30:00", "status": "cancelled", "customer_id": "c3", "total_amount": 30.0},
        base | {"order_id": "7", "placed_at": "2025-01-07T00:00:00", "status": "Delivered", "customer_id": "c3", "total_amount": 10.0},
        base | {"order_id": "8", "placed_at": "2025-01-07T00:00:00", "status": None, "city": None},
        base | {"order_id": "9", "placed_at": "2025-01-06T11:00:00", "city": None, "delivery_mins": 5.0, "total_amount": 0.0},
    ])


@pytest.fixture(scope="module")
def places(spark):
    return table(spark, PROCESSED["restaurants"], [
        {"restaurant_id": "r1", "name": "Asha", "city": "Pune", "cuisine": "Thali", "is_active": False},
        {"restaurant_id": "r2", "name": "Bela", "city": "Pune", "cuisine": "Thali", "is_active": True},
        {"restaurant_id": "r3", "name": "Chai", "city": "Pune", "cuisine": None, "is_active": False},
    ])


def test_months_grow_from_the_month_before(orders):
    growth = pytest.approx((90 - 450) * 100 / 450)
    assert rows(trends.city_monthly_revenue(orders)) == [
        ("PUNE", D(2025, 1, 1), 3, 450.0, 2, None, None),
        ("PUNE", D(2025, 2, 1), 1, 90.0, 0, 450.0, growth),
        (None, D(2025, 1, 1), 1, 0.0, 1, None, None),
    ]


def test_days_without_orders_are_filled(orders):
    days = [tuple(r) for r in trends.daily_revenue_growth(orders).collect()]
    assert len(days) == 29 and [d[0] for d in days] == [D(2025, 1, 6) + dt.timedelta(days=n) for n in range(29)]
    assert days[:4] == [
        (D(2025, 1, 6), 3, 150.0, None, None), (D(2025, 1, 7), 0, 0.0, 150.0, -100.0),
        (D(2025, 1, 8), 1, 300.0, 0.0, None), (D(2025, 1, 9), 0, 0.0, 300.0, -100.0),
    ]
    assert days[-1] == (D(2025, 2, 3), 1, 90.0, 0.0, None)


def test_demand_by_weekday_and_hour(orders):
    assert rows(trends.hourly_demand(orders)) == [
        ("PUNE", 1, 10, 4, 3, 1, 67.5),
        ("PUNE", 2, 0, 1, 0, 0, 10.0),
        ("PUNE", 3, 23, 1, 1, 0, 300.0),
        (None, 1, 11, 1, 1, 0, 0.0),
        (None, 2, 0, 1, 0, 0, 100.0),
    ]


def test_unexpected_statuses_are_counted_apart(orders):
    got = {r.city: r.asDict() for r in trends.status_mix_by_city(orders).collect()}
    pune, none = got["PUNE"], got[None]
    assert (pune["total_orders"], pune["delivered"], pune["cancelled"], pune["other_status"]) == (7, 5, 1, 1)
    assert (none["total_orders"], none["delivered"], none["cancelled"], none["other_status"]) == (2, 1, 0, 1)


def test_restaurant_days(orders):
    assert rows(restaurants.restaurant_daily_kpis(orders)) == [
        ("r1", D(2025, 1, 6), 3, 150.0, pytest.approx(65 / 3), 1, 4.0),
        ("r1", D(2025, 2, 3), 1, 90.0, 20.0, 0, None),
        ("r2", D(2025, 1, 8), 1, 300.0, None, 1, 1.0),
    ]


def test_cuisines_weigh_every_rating_alike(orders, places):
    assert rows(restaurants.cuisine_revenue_by_city(orders, places)) == [
        ("Thali", "PUNE", 4, 540.0, 2, 2.5), ("Thali", None, 1, 0.0, 1, None)]


def test_ratings_and_orders_of_closed_restaurants(orders, places):
    assert rows(restaurants.rating_distribution(orders)) == [("r1", 0, 0, 0, 1, 0, 1, 4.0), ("r2", 1, 0, 0, 0, 0, 1, 1.0)]
    assert rows(restaurants.inactive_restaurant_orders(orders, places)) == [("r1", "Asha", 7, 4, T(2025, 2, 3, 10))]


def test_rider_days(orders):
    got = [(r.rider_id, r.order_date, r.deliveries, r.total_del_mins, r.cities, r.first_placed_at, r.last_placed_at)
           for r in riders.rider_daily_load(orders).orderBy("order_date").collect()]
    assert got == [
        ("d1", D(2025, 1, 6), 3, 65.0, 1, T(2025, 1, 6, 10), T(2025, 1, 6, 11)),
        ("d1", D(2025, 1, 8), 1, None, 1, T(2025, 1, 8, 23), T(2025, 1, 8, 23)),
        ("d1", D(2025, 2, 3), 1, 20.0, 1, T(2025, 2, 3, 10), T(2025, 2, 3, 10)),
    ]


def test_percentiles_are_values_that_occur(orders):
    assert rows(distribution.delivery_time_percentiles(orders)) == [
        ("PUNE", 4, 20.0, 60.0, 60.0, 60.0), (None, 1, 5.0, 5.0, 5.0, 5.0)]


def test_customers_with_and_without_details(spark, orders):
    known = table(spark, PROCESSED["customers"], [{"customer_id": "c1", "name": "Mira", "city": "Pune"}, {"customer_id": "c9"}])
    assert rows(customers.customer_summary(orders, known)) == [
        ("c1", 5, 4, 500.0, T(2025, 1, 6, 10), T(2025, 1, 8, 23), 2, "Mira", "Pune"),
        ("c2", 1, 1, 50.0, T(2025, 1, 6, 10, 59, 59), T(2025, 1, 6, 10, 59, 59), 1, None, None),
        ("c3", 2, 0, 0.0, T(2025, 1, 6, 10, 30), T(2025, 1, 7), 1, None, None),
    ]


def test_delivered_orders_take_five_steps(orders):
    steps = feed.expand_order_lifecycle(orders.where("order_id in ('1', '6', '7', '8')"))
    assert [(r.order_id, r.step, r.status, r.rider_id) for r in steps.orderBy("step").collect()] == [
        ("1", 0, "placed", None), ("1", 1, "confirmed", None), ("1", 2, "preparing", None),
        ("1", 3, "out_for_delivery", "d1"), ("1", 4, "delivered", "d1"),
    ]


@pytest.fixture(scope="module")
def paid(spark):
    """Order a succeeds at the third try, b never does, c was paid before a failure."""
    tries = [
        ("a", "failed", "10:00:00"), ("a", "failed", "10:01:00"), ("a", "success", "10:05:00"), ("a", "success", "10:09:00"),
        ("b", "failed", "10:00:00"), ("c", "success", "09:00:00"), ("c", "failed", "10:00:00"), ("d", "success", "10:00:00"),
    ]
    return table(spark, PROCESSED["payments"], [
        {"payment_id": f"p{n}", "order_id": o, "status": s, "time": f"2025-01-06T{t}", "amount": 10 * n or None, "gateway": "G" if o != "d" else None}
        for n, (o, s, t) in enumerate(tries)
    ])


def test_uploads_per_table(spark):
    listing = spark.createDataFrame([
        ("incoming/orders_1.csv", "orders_1.csv", 10, T(2025, 1, 1)), ("incoming/Orders_2.CSV", "Orders_2.CSV", 0, T(2025, 1, 3)),
        ("incoming/notes.txt", "notes.txt", 5, T(2025, 1, 2)),
    ], "path string, file_name string, size_bytes long, modified_at timestamp")
    assert rows(files.upload_volume_by_table(listing)) == [
        ("misc", 1, 0, 5, 0, T(2025, 1, 2)), ("orders", 2, 1, 10, 1, T(2025, 1, 3))]


def test_landings_over_a_day_late(spark):
    found = raw(spark, "orders", [
        {"placed_at": "2024-12-31T00:00:00"}, {"placed_at": "2024-12-30T23:59:59"}, {"placed_at": "N/A"}, {"placed_at": "31/12/2024"},
        {"placed_at": "2025-01-03T00:00:00", "batch": "20250102_000000"},
    ])
    assert rows(quality.late_landing_report(found)) == [
        ("20250101_000000", 4, 2, 1, pytest.approx(24 + 1 / 3600)), ("20250102_000000", 1, 1, 0, -24.0)]


def test_sessions_end_after_an_hour_without_orders(spark):
    def event(order, time, customer="c1", restaurant="r1", **more):
        return {"order_id": order, "event_id": f"{order}{time}", "customer_id": customer, "restaurant_id": restaurant,
                "total_amount": 10.0, "timestamp": f"2025-01-01T{time}"} | more
    events = table(spark, FEED_ROWS, [
        event("a", "10:00:00"), event("a", "10:50:00"), event("a", "10:00:00"),  # later steps and copies are no orders
        event("b", "11:00:00", restaurant="r2"), event("c", "12:00:01"), event("d", "12:00:01"), event("e", "11:30:00", customer="c2"),
        event("f", "11:30:00", customer=None), event("g", "noon"),
    ])
    day = [T(2025, 1, 1, h) for h in range(13)]
    assert rows(live_orders.customer_sessions(events)) == [
        ("c1", day[10], day[11], 2, 2, 20.0),
        ("c1", day[12].replace(second=1), day[12].replace(second=1), 2, 1, 20.0),
        ("c2", day[11].replace(minute=30), day[11].replace(minute=30), 1, 1, 10.0),
    ]


def test_payments_keep_their_first_row_batch_by_batch(spark, tmp_path):
    def payment(batch, key, status, amount):
        return {"batch": batch, "payment_id": key, "status": status, "amount": amount}
    found = raw(spark, "payments", [
        payment("3", "p2", "refunded", "9"), payment("1", "p1", "failed", "x"), payment("1", "p1", "success", "5"), payment("2", "p1", "success", "5"),
        payment("2", "p2", "success", "7"), payment("2", "N/A", "success", "1"), payment("3", None, "success", "2"),
    ])

    def applied(upto):
        table = refresh.incremental_clean(spark, found.where(f"batch <= '{upto}'"), str(tmp_path), "payments")
        return rows(table.select("payment_id", "status", "amount"))

    assert applied("1") == [("p1", "failed", None)]
    everything = [("p1", "failed", None), ("p2", "success", 7), (None, "success", 1)]
    assert applied("3") == everything and applied("3") == everything


def test_valid_times_are_written_as_day_and_stamp(orders):
    found = building_blocks.format_placed(orders.where("order_id in ('2', '5')"))
    assert rows(found.select("order_id", "day_text", "stamp")) == [("2", "2025-01-06", "20250106_105959"), ("5", None, None)]
