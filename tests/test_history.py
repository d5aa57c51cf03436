"""Restaurant version history: a full build and batch-by-batch merges agree.

Restaurant rows below are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from dabbalake.plans import quality, refresh
from dabbalake.schemas import raw_schema

ROWS = [
    ("20250101_000000", "r.csv", 1, "a", "Alpha", "Pune", "Rolls", "4.0", "20", "True", "2024-01-01"),
    ("20250101_000000", "r.csv", 2, "b", "Beta", "Pune", "Pizza", "4.1", "25", "True", "2024-01-01"),
    ("20250102_000000", "r.csv", 1, "a", "Alpha", "Pune", "Rolls", "4.0", "20", "True", "2024-01-01"),
    ("20250102_000000", "r.csv", 2, "b", "Beta Two", "Pune", "Pizza", "4.1", "25", "True", "2024-01-01"),
    ("20250103_000000", "r.csv", 1, "a", "Alpha", "Pune", "Rolls", "N/A", "20", "False", "2024-01-01"),
    ("20250103_000000", "r.csv", 2, "c", "Gamma", "Delhi", "Dosa", "3.9", "15", "True", "2024-06-01"),
    ("20250104_000000", "r.csv", 1, "b", "Beta", "Pune", "Pizza", "4.1", "25", "True", "2024-01-01"),
]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_full_history_versions(spark):
    hist = quality.restaurant_change_history(spark.createDataFrame(ROWS, raw_schema("restaurants")))
    got = {(r.restaurant_id, r.version): (r.name, r.rating, r.valid_from_batch, r.valid_to_batch, r.is_current)
           for r in hist.collect()}
    assert got == {
        ("a", 1): ("Alpha", "4.0", "20250101_000000", "20250103_000000", False),
        ("a", 2): ("Alpha", None, "20250103_000000", None, True),
        ("b", 1): ("Beta", "4.1", "20250101_000000", "20250102_000000", False),
        ("b", 2): ("Beta Two", "4.1", "20250102_000000", "20250104_000000", False),
        ("b", 3): ("Beta", "4.1", "20250104_000000", None, True),
        ("c", 1): ("Gamma", "3.9", "20250103_000000", None, True),
    }


def test_merging_batch_by_batch_equals_full_build(spark):
    raw = spark.createDataFrame(ROWS, raw_schema("restaurants"))
    batches = sorted({r[0] for r in ROWS})
    history = quality.restaurant_change_history(raw.where(F.col("batch") == batches[0]))
    for b in batches[1:]:
        history = quality.merge_restaurant_history(history, raw.where(F.col("batch") == b))
    assert _sorted(history) == _sorted(quality.restaurant_change_history(raw))


def test_a_backlog_is_cleaned_once(spark, tmp_path, monkeypatch):
    """Payments made up for the test: p1 comes again in a later batch, and two batches hold a missing id."""
    fields = raw_schema("payments").names
    given = [("b1", "p1", "10"), ("b1", None, "11"), ("b2", "p1", "12"), ("b2", "p2", "13"), ("b3", None, "14"), ("b3", "p3", "15")]
    rows = [{"batch": b, "file_name": "f", "line_no": n, "payment_id": p, "amount": a} for n, (b, p, a) in enumerate(given)]
    raw = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], raw_schema("payments"))
    calls, first_rows = [], refresh.cleaning.first_rows
    monkeypatch.setattr(refresh.cleaning, "first_rows", lambda *a: calls.append(1) or first_rows(*a))
    found = refresh.incremental_clean(spark, raw, str(tmp_path), "payments")
    assert {(r.payment_id, r.amount) for r in found.collect()} == {("p1", 10), (None, 11), ("p2", 13), ("p3", 15)}
    assert found.count() == 4 and len(calls) == 1
    assert refresh.applied_batches(spark, str(tmp_path), "payments") == {"b1", "b2", "b3"}
