"""Refreshes from CSV exports and restated revenue: every file and day accounted for, reruns change nothing."""

from __future__ import annotations

import os

import pytest

from dabbalake import jobs
from dabbalake.plans.refresh import TABLES
from dabbalake.schemas import RAW_COLUMNS
from dabbalake.sources.lake import MissingColumnError


def write(folder, table, batch, name, rows, columns=None):
    """Writes one export; ``rows`` hold the columns that matter, the others are blank."""
    columns = columns or RAW_COLUMNS[table]
    path = f"{folder}/{table}/{batch}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(columns), *(",".join(str(row.get(c, "")) for c in columns) for row in rows)]) + "\n")
    return path, table, batch, name


def test_every_file_is_accounted_for(spark, tmp_path):
    # exports made up for the test
    turned = RAW_COLUMNS["orders"][::-1]
    files = [
        write(tmp_path, "orders", "b1", "one.csv", [{"order_id": "o1", "total_amount": 5}, {"order_id": "o1", "total_amount": 6}, {"order_id": "o2"}]),
        write(tmp_path, "orders", "b2", "one.csv", [{"order_id": "o2", "total_amount": 7}, {"order_id": "o1", "total_amount": 8}], turned),
        write(tmp_path, "orders", "b2", "none.csv", []),
        write(tmp_path, "customers", "b1", "c.csv", [{"customer_id": "c"}]),
        write(tmp_path, "restaurants", "b1", "r.csv", [{"restaurant_id": "r", "rating": 9}, {"restaurant_id": "r", "rating": 4}, {"restaurant_id": "s", "rating": 4}]),
        write(tmp_path, "riders", "b1", "d.csv", [{"rider_id": "d"}]),
        write(tmp_path, "payments", "b1", "p.csv", [{"payment_id": "p"}]),
    ]
    exports, lake = spark.createDataFrame(files, "path string, table_name string, batch string, file_name string"), str(tmp_path / "lake")
    expected = {
        ("orders", "b1", "one.csv"): (3, 1), ("orders", "b2", "one.csv"): (2, 1), ("orders", "b2", "none.csv"): (0, 0), ("customers", "b1", "c.csv"): (1, 1),
        ("restaurants", "b1", "r.csv"): (3, 1), ("riders", "b1", "d.csv"): (1, 1), ("payments", "b1", "p.csv"): (1, 1),
    }
    for _ in range(2):
        found = jobs.refresh_from_exports(spark, exports, lake, db="exports_db").collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
        stored = {t: spark.read.parquet(f"{lake}/processed/{t}") for t in TABLES}
        assert {r.order_id: r.total_amount for r in stored["orders"].collect()} == {"o1": 5.0, "o2": 7.0}
        assert {t: df.count() for t, df in stored.items()} == {"orders": 2, "customers": 1, "restaurants": 1, "riders": 1, "payments": 1}
    lacking = spark.createDataFrame([write(tmp_path, "riders", "b3", "short.csv", [], ["rider_id"])], exports.schema)
    with pytest.raises(MissingColumnError, match="short.csv"):
        jobs.refresh_from_exports(spark, exports.union(lacking), lake, db="exports_db")


def test_revenue_is_restated_once_per_batch(spark, tmp_path):
    # order rows made up for the test: (batch, order, amount, day, status)
    rows = [
        ("b1", "o1", 10, 1, "delivered"), ("b1", "o2", 20, 1, "delivered"),
        ("b2", "o1", 99, 1, "delivered"), ("b2", "o3", 5, 2, "delivered"), ("b2", "o4", 5, 1, "cancelled"),
        ("b3", "o5", 7.5, 1, "delivered"), ("b3", "o6", 1, 2, "delivered"),
        ("b4", "o7", 2, 1, "delivered"),
    ]
    columns = RAW_COLUMNS["orders"]
    schema = "batch string, file_name string, line_no long, " + ", ".join(f"{c} string" for c in columns)

    def land(batches):
        full = []
        for i, (batch, order, amount, day, status) in enumerate(rows):
            values = {"order_id": order, "total_amount": str(amount), "city": "Pune", "status": status, "placed_at": f"2025-01-0{day}T10:00:00"}
            if batch in batches:
                full.append((batch, "f.csv", i, *(values.get(c) for c in columns)))
        root = str(tmp_path / "-".join(batches))
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{root}/order_rows.parquet")
        return root

    early = [("b3", "PUNE", "2025-01-01", 2, 3, 30.0, 37.5), ("b3", "PUNE", "2025-01-02", 1, 2, 5.0, 6.0)]
    late = [("b4", "PUNE", "2025-01-01", 3, 4, 37.5, 39.5)]
    lake = str(tmp_path / "lake")
    for batches, expected in ((("b1", "b2"), []), (("b1", "b2", "b3"), early), (("b1", "b2", "b3"), early), (("b1", "b2", "b3", "b4"), early + late)):
        root = land(batches)
        assert sorted(map(tuple, jobs.revenue_restatements(spark, root, out=lake).collect())) == expected
        table = spark.read.parquet(f"{lake}/curated/daily_revenue_current")
        whole = jobs.daily_revenue(spark, root)
        assert sorted(map(str, table.select([table[c].cast("string") for c in whole.columns]).collect())) == sorted(map(str, whole.select([whole[c].cast("string") for c in whole.columns]).collect()))
