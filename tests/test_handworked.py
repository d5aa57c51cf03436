"""A small hand-worked case: dirty raw rows, with every expected output worked out by hand.

The rows are made up for the test: a duplicate order with another amount, a
missing and a junk amount, a missing id, a padded lower-case city, a missing
status, a blank rider and an order of an unknown restaurant.
"""

from __future__ import annotations

import datetime as dt

import pytest

from dabbalake.plans import cleaning, kpis, reports
from dabbalake.schemas import RAW_COLUMNS, raw_schema

ORDER_ROWS = [
    ("o1", "c1", "r1", "d1", "Dosa", "1", "120", "120", "UPI", " delhi ", "delivered", "2025-01-01T10:00:00", "30", "5"),
    ("o1", "c1", "r1", "d1", "Dosa", "1", "120", "999", "UPI", "Delhi", "delivered", "2025-01-01T10:00:00", "30", "5"),
    ("o2", "c2", "r1", "d1", "Dosa", "2", "120", "N/A", "UPI", "Delhi", "delivered", "2025-01-01T11:00:00", "41", "4"),
    ("o2", "c2", "r1", "d1", "Dosa", "2", "120", "240", "UPI", "Delhi", "delivered", "2025-01-01T11:00:00", "41", "4"),
    ("o3", "c1", "r2", "d1", "Pizza", "1", "250", "abc", "Card", "Delhi", "delivered", "2025-01-01T12:00:00", "25", "2"),
    ("o4", "c3", "r1", "d1", "Pizza", "1", "250", "250", "Card", "Delhi", "delivered", "2025-01-01T13:00:00", "25", ""),
    ("", "c3", "r1", "d1", "Pizza", "1", "250", "250", "Card", "Delhi", "delivered", "2025-01-01T14:00:00", "25", "1"),
    ("o5", "c3", "r1", "", "Dosa", "1", "120", "120", "UPI", "Pune", "cancelled", "2025-01-02T09:00:00", "", ""),
    ("o6", "c4", "r1", "", "Dosa", "1", "120", "100", "UPI", "Pune", "", "2025-01-02T10:00:00", "", ""),
    ("o7", "c4", "r9", "d9", "Dosa", "1", "120", "140", "Card", "", "delivered", "", "50", "3"),
]


def _raw(spark, table, rows):
    width = len(RAW_COLUMNS[table])
    full = [("20250101_000000", f"{table}.csv", i + 1) + tuple(r) + (None,) * (width - len(r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, raw_schema(table))


@pytest.fixture(scope="module")
def tables(spark):
    orders = cleaning.clean_orders(_raw(spark, "orders", ORDER_ROWS)).cache()
    restaurants = cleaning.clean_restaurants(_raw(spark, "restaurants", [
        ("r1", "Alpha", "Delhi", "Pizza", "4.0"),
        ("r2", "Beta", "Pune", "Rolls", "7.0"),
        ("r2", "Beta", "Pune", "Rolls", "4.5"),
    ]))
    riders = cleaning.clean_riders(_raw(spark, "riders", [("d1", "Dee", "Delhi", "Bike")]))
    return orders, restaurants, riders


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_orders(tables):
    orders, restaurants, _ = tables
    got = sorted((r.order_id, r.total_amount) for r in orders.collect())
    assert got == [("o1", 120.0), ("o2", 240.0), ("o3", 0.0), ("o4", 250.0), ("o5", 120.0), ("o6", 100.0), ("o7", 140.0)]
    cities = {r.order_id: r.city for r in orders.collect()}
    assert cities["o1"] == "DELHI" and cities["o7"] is None
    assert [r.restaurant_id for r in restaurants.collect()] == ["r1"]


def test_kpi_tables(tables):
    orders, restaurants, riders = tables
    assert rows(kpis.daily_revenue(orders)) == [("DELHI", "2025-01-01", 610.0, 4, 152.5, 30.2, 3)]
    assert rows(kpis.top_restaurants(orders, restaurants)) == [
        ("r1", 3, 610.0, 203.33, 4.5, 32.0, "Alpha", "Delhi", "Pizza"),
        ("r2", 1, 0.0, 0.0, 2.0, 25.0, None, None, None),
        ("r9", 1, 140.0, 140.0, 3.0, 50.0, None, None, None),
    ]
    assert rows(kpis.rider_performance(orders, riders)) == [
        ("d1", 4, 30.2, 3.67, 1, "Dee", "Delhi", "Bike"),
        ("d9", 1, 50.0, 3.0, 0, None, None, None),
    ]
    assert rows(kpis.cancellation_analysis(orders)) == [
        ("DELHI", 4, 0, 4, 0.0, 100.0),
        ("PUNE", 2, 1, 0, 50.0, 0.0),
    ]
    assert rows(kpis.payment_analysis(orders)) == [("Card", 3, 390.0, 130.0), ("UPI", 3, 460.0, 153.33)]


def test_business_questions(tables):
    orders, restaurants, riders = tables
    assert rows(reports.revenue_by_city(orders)) == [("DELHI", 4, 610.0, 152.5, 3), (None, 1, 140.0, 140.0, 1)]
    assert rows(reports.top10_restaurants(orders, restaurants)) == [("Alpha", "Delhi", "Pizza", 2, 360.0, 4.5, 35.5)]
    assert rows(reports.delivery_speed_by_city(orders)) == [("DELHI", 30.3, 25, 41, 4), (None, 50.0, 50, 50, 1)]
    assert rows(reports.popular_items(orders)) == [("Dosa", 3, 500.0, 120.0), ("Pizza", 2, 250.0, 250.0)]
    assert rows(reports.payment_method_split(orders)) == [("Card", 3, 390.0, 60.0), ("UPI", 2, 360.0, 40.0)]
    assert rows(reports.cancellation_rate_by_city(orders)) == [
        ("PUNE", 2, 1, 0, 50.0),
        ("DELHI", 4, 0, 4, 0.0),
        (None, 1, 0, 1, 0.0),
    ]
    assert rows(reports.top10_riders(orders, riders)) == [("d1", "Dee", "Delhi", "Bike", 3, 32.0, 3.67)]
    assert rows(reports.daily_growth(orders)) == [
        (dt.date(2025, 1, 1), 4, 4, 0, 610.0),
        (dt.date(2025, 1, 2), 2, 0, 1, 0.0),
    ]


def test_top10_riders_needs_three_rated_deliveries(spark):
    # Two riders made up for the test: one with two, one with three rated deliveries.
    base = ("c1", "r1", None, "Dosa", "1", "120", "120", "UPI", "Delhi", "delivered", "2025-01-01T10:00:00", "30", "4")
    raw = [(f"o{i}", *base[:2], rider, *base[3:]) for i, rider in enumerate(["a", "a", "b", "b", "b"])]
    orders = cleaning.clean_orders(_raw(spark, "orders", raw))
    riders = cleaning.clean_riders(_raw(spark, "riders", [("a", "A", "Delhi", "Bike"), ("b", "B", "Pune", "Cycle")]))
    assert [r.rider_id for r in reports.top10_riders(orders, riders).collect()] == ["b"]


def test_first_bad_rating_drops_restaurant(spark):
    got = cleaning.clean_restaurants(_raw(spark, "restaurants", [
        ("a", "A", "X", "Y", "0.9"), ("b", "B", "X", "Y", "1.0"), ("c", "C", "X", "Y", "5.0"),
        ("d", "D", "X", "Y", "5.1"), ("e", "E", "X", "Y", "abc"), ("f", "F", "X", "Y", ""),
        ("a", "A", "X", "Y", "4.0"),
    ]))
    assert sorted(r.restaurant_id for r in got.collect()) == ["b", "c"]
