"""Related restaurants, suggestions, open orders, active customers and combo offers on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest

from dabbalake.plans import baskets, over_time
from dabbalake.schemas import FEED_ROWS, PROCESSED


def orders(spark, rows):
    """Processed orders from (customer, restaurant, item, city, status, placed_at); ids are their positions."""
    names = ("customer_id", "restaurant_id", "item_name", "city", "status", "placed_at")
    full = [{"order_id": f"o{i}", "total_amount": 10.0} | dict(zip(names, row, strict=True)) for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in PROCESSED["orders"]) for r in full], PROCESSED["orders"])


def test_orders_keep_the_restaurant_of_their_time(spark):
    history = spark.createDataFrame(
        [("r", 1, "Old", "Pune", "Thai", "20250102_000000", "20250105_120000"), ("r", 2, "Same day", None, "Thai", "20250105_120000", "20250105_120000"), ("r", 3, "New", "Delhi", None, "20250105_120000", None)],
        "restaurant_id string, version int, name string, city string, cuisine string, valid_from_batch string, valid_to_batch string",
    )
    times = ["2025-01-01T23:59:59", "2025-01-02T00:00:00", "2025-01-05T11:59:59", "2025-01-05T12:00:00", "05/01/2025", None]
    found = over_time.orders_with_restaurant_then(orders(spark, [("c", "r", "i", "X", None, t) for t in times] + [("c", None, "i", "X", None, times[3])]), history).collect()
    assert [(r.restaurant_version, r.restaurant_name, r.cuisine) for r in sorted(found, key=lambda r: r.order_id)] == [
        (None, None, None), (1, "Old", "Thai"), (1, "Old", "Thai"), (3, "New", None), (None, None, None), (None, None, None), (None, None, None),
    ]


def test_peaks_count_orders_opened_in_earlier_hours(spark):
    # feed events made up for the test: (order, city, status, time)
    events = [
        ("a", "P", "placed", "10:50:00"), ("a", "P", "delivered", "14:00:00"), ("a", "P", "delivered", "15:30:00"),
        ("b", "P", "placed", "10:55:00"), ("b", "P", "delivered", "11:00:00"),
        ("c", "P", "placed", "11:10:00"), ("c", "P", "confirmed", "11:20:00"),
        ("d", "P", "placed", "11:20:00"), ("d", "P", "delivered", "11:40:00"),
        ("e", "Q", "placed", "10:00:00"), ("f", "Q", "placed", None), ("a", "P", "placed", "10:50:00"),
    ]
    rows = [{"order_id": o, "city": c, "status": s, "event_id": f"{o}{s}{t}", "timestamp": f"2025-05-01T{t}" if t else "soon"} for o, c, s, t in events]
    found = over_time.peak_open_orders(spark.createDataFrame([tuple(r.get(f.name) for f in FEED_ROWS) for r in rows], FEED_ROWS)).collect()
    day = dt.datetime(2025, 5, 1)
    assert sorted((r.city, r.hour_start - day, r.peak_open, r.peak_at - day) for r in found) == [
        ("P", dt.timedelta(hours=10), 2, dt.timedelta(hours=10, minutes=55)),
        ("P", dt.timedelta(hours=11), 2, dt.timedelta(hours=11, minutes=10)),
        ("P", dt.timedelta(hours=12), 1, dt.timedelta(hours=12)),
        ("P", dt.timedelta(hours=13), 1, dt.timedelta(hours=13)),
    ]


def test_active_customers_stay_for_the_window(spark):
    rows = [("c", "r", "i", city, status, f"2025-01-{day:02}T10:00:00") for city, status, day in
            [("P", "delivered", 1), ("P", "delivered", 1), ("P", "delivered", 3), ("P", "cancelled", 8), (None, "delivered", 9)]]
    rows += [("d", "r", "i", "P", "delivered", "2025-01-03T00:00:00"), (None, "r", "i", "P", "delivered", "2025-01-07T00:00:00"), ("d", "r", "i", "P", "delivered", "soon")]
    found = over_time.active_customers_28_days(orders(spark, rows), window_days=3).collect()
    assert sorted((str(r.city), r.order_date.day, r.customers_that_day, r.active_customers) for r in found) == [
        ("None", 9, 1, 1), ("P", 1, 1, 1), ("P", 2, 0, 1), ("P", 3, 2, 2), ("P", 4, 0, 2), ("P", 5, 0, 2),
    ]


def test_item_sets_against_all_combinations(spark):
    rng = random.Random(2)
    held = {(f"c{c}", day): rng.sample("ABCDEFGh é", rng.choice([1, 1, 2, 3, 5])) for c in range(60) for day in (1, 2)}
    rows = [(c, "r", item, "P", "delivered", f"2025-01-0{day}T10:00:00") for (c, day), items in held.items() for item in items + items[:1]]
    full = [set(x) for x in held.values() if len(x) > 1]
    single = {i: sum(i in x for x in full) for i in "ABCDEFGh é"}
    expected = {}
    for size in (2, 3):
        for items in itertools.combinations(sorted("ABCDEFGh é"), size):
            n = sum(set(items) <= x for x in full)
            if n and n * 20 >= len(full):
                lift = n / len(full)
                for i in items:
                    lift /= single[i] / len(full)
                expected[(*items, None)[:3]] = (n, lift)
    found = {tuple(r)[:3]: (r.baskets, r.lift) for r in baskets.items_ordered_together(orders(spark, rows), one_in=20).collect()}
    assert found.keys() == expected.keys() and {len([i for i in k if i]) for k in found} == {2, 3}
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
