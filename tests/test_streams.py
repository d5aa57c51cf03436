"""Streaming jobs on feed files written here, including restarts from the checkpoint.

All events below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from dabbalake.plans import feed
from dabbalake.schemas import FEED_ROWS, raw_schema
from dabbalake.streaming import storage_alarm, unpaid_orders, upsert

UTC = dt.timezone.utc


def _event(eid, oid, status, ts, city="Pune", amount=100.0):
    return {
        "event_id": eid, "order_id": oid, "customer_id": "c1", "restaurant_id": "r1", "rider_id": "",
        "item_name": "Dosa", "quantity": 1, "item_price": 100, "total_amount": amount,
        "payment_method": "UPI", "city": city, "status": status, "timestamp": ts,
    }


def _write_file(folder, name, events, landed):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        json.dump(events, fh, indent=4)
    ns = int(landed.timestamp() * 1e9)
    os.utime(path, ns=(ns, ns))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _landed_rows(spark, rows):
    full = [(f, landed, *_event(eid, oid, status, ts).values()) for f, landed, eid, oid, status, ts in rows]
    return spark.createDataFrame(full, FEED_ROWS)


def test_storage_alarm_stream_counts_late_samples(spark, tmp_path):
    src, alerts = str(tmp_path / "samples"), str(tmp_path / "alerts")
    schema = storage_alarm.SAMPLES
    day = dt.datetime(2025, 1, 1, tzinfo=UTC)
    waves = [
        [(day, "b", "All", "NumberOfObjects", 1.0), (day + dt.timedelta(days=1), "b", "All", "NumberOfObjects", 0.0)],
        [(day + dt.timedelta(hours=3), "b", "All", "NumberOfObjects", 0.0),
         (day + dt.timedelta(hours=4), "b", "All", "NumberOfObjects", None)],
    ]
    for rows in waves:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        _run(storage_alarm.start_threshold_monitor(spark, src, alerts, str(tmp_path / "ck")))
    got = sorted(tuple(r) for r in storage_alarm.current_alerts(spark, alerts).collect())
    assert got == [("b", "All", dt.date(2025, 1, 1), 2, 0.5, False), ("b", "All", dt.date(2025, 1, 2), 1, 0.0, False)]


def test_batch_alarm_fills_days_and_breaches_at_threshold(spark):
    from dabbalake.plans import storage

    day = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [(day, "b", "All", "NumberOfObjects", 1.0), (day + dt.timedelta(days=2), "b", "All", "NumberOfObjects", 3.0),
            (day, "b", "All", "BucketSizeBytes", 9.0)]
    got = sorted(tuple(r) for r in storage.threshold_monitor(spark.createDataFrame(rows, storage_alarm.SAMPLES)).collect())
    assert got == [
        ("b", "All", dt.date(2025, 1, 1), 1, 1.0, True),
        ("b", "All", dt.date(2025, 1, 2), 0, None, False),
        ("b", "All", dt.date(2025, 1, 3), 1, 3.0, True),
    ]


def test_state_table_merges_and_outlives_its_checkpoint(spark, tmp_path):
    """Made-up rows: changes merge into the next period, and a new checkpoint does not revive old rows."""
    table = str(tmp_path / "state")

    def write(checkpoint, epoch, rows):
        folder = tmp_path / checkpoint
        folder.mkdir(exist_ok=True)
        (folder / "metadata").write_text(json.dumps({"id": checkpoint}))
        upsert.write_changes(spark.createDataFrame(rows, "k string, v long"), epoch, table, ["k"], str(folder), merge_every=2)

    def current():
        return sorted((r.k or "", r.v) for r in upsert.read_current(spark, table, ["k"]).collect())

    write("first", 0, [("a", 1), (None, 1)])
    write("first", 1, [("a", 2)])
    write("first", 1, [("a", 3)])  # a replay replaces the changes
    assert current() == [("", 1), ("a", 3)]
    for epoch in range(2, 5):
        write("first", epoch, [("b", epoch)])
    write("first", 5, [])
    assert current() == [("", 1), ("a", 3), ("b", 4)]
    write("second", 0, [("b", 9)])
    write("second", 0, [("b", 10)])
    assert current() == [("", 1), ("a", 3), ("b", 10)]
    assert spark.read.parquet(f"{table}/periods").count() == 4


def test_unpaid_orders_are_withdrawn_when_a_timely_payment_lands(spark, tmp_path):
    src = {t: str(tmp_path / t) for t in ("orders", "payments")}

    def land(table, batch, found):
        schema = raw_schema(table)
        lines = [{"batch": batch, "file_name": "f.csv", "line_no": n} | r for n, r in enumerate(found)]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in lines], schema).write.mode("append").parquet(src[table])

    def order(key, at, **more):
        return {"order_id": key, "customer_id": "c", "total_amount": "100", "status": "placed", "placed_at": f"2025-01-01T{at}"} | more

    def payment(key, at, status="success"):
        return {"payment_id": f"p{key}{at}", "order_id": key, "status": status, "time": f"2025-01-01T{at}"}

    def listed():
        query = unpaid_orders.start_unpaid_orders(spark, src["orders"], src["payments"], str(tmp_path / "state"), str(tmp_path / "ck"))
        _run(query)
        return {r.order_id: r.paid_at for r in unpaid_orders.unpaid_orders(spark, str(tmp_path / "state")).collect()}

    land("orders", "1", [
        order("paid", "10:00:00"), order("late", "10:00:00"), order("slow", "10:00:00"), order("never", "10:45:00"),
        order("cancelled", "10:00:00", status="cancelled"), order("no status", "10:00:00", status=None), order("odd time", "10 o'clock"),
        order("unclear", "10:00:00"), order(None, "10:00:00"), order("waiting", "10:45:01"), order("newest", "11:00:00"),
        order("no amount", "10:00:00", total_amount="N/A"), order("cancelled", "10:00:00"),
    ])
    land("payments", "1", [
        payment("paid", "10:15:00", "refunded"), payment("late", "10:15:01"), payment("late", "10:20:00"), payment("never", "10:46:00", "failed"),
        payment("unclear", "soon"), payment("early bird", "09:00:00"), payment(None, "10:00:00"),
    ])
    late = dt.datetime(2025, 1, 1, 10, 15, 1)
    assert listed() == {"late": late, "slow": None, "never": None, "no status": None}
    land("payments", "2", [payment("slow", "10:01:00"), payment("slow", "10:30:00")])
    land("orders", "2", [order("early bird", "09:00:00"), order("never", "12:00:00")])  # a later row of a known order changes nothing
    assert listed() == {"late": late, "never": None, "no status": None}
    assert listed() == {"late": late, "never": None, "no status": None}


def _files_under(folder):
    return {os.path.join(at, n) for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}
