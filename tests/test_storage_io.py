"""Files and stored tables: CSV round trips, landing, incremental and full refreshes.

Text values and order rows below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dabbalake import jobs
from dabbalake.plans import cleaning, refresh
from dabbalake.schemas import RAW_COLUMNS, raw_schema
from dabbalake.sources import csv
from dabbalake.sources.lake import MissingColumnError

TRICKY = ['A, "B" C', "tab\there", "two\nlines", " nbsp ", "  padded  ", "ünïcødé ₹", "", "N/A", None]


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [(f"v{i}", i, t) for i, t in enumerate(TRICKY)]
    df = spark.createDataFrame(rows, "k string, n long, text string")
    path = str(tmp_path / "csv")
    csv.write_csv(df, path)
    back = {r.k: (r.n, r.text) for r in csv.read_csv(spark, path, df.schema).collect()}
    for i, t in enumerate(TRICKY):
        want = None if t in ("", "N/A", None) else t
        assert back[f"v{i}"] == (i, want)


def test_csv_read_fails_on_missing_declared_column(spark, tmp_path):
    path = str(tmp_path / "csv")
    csv.write_csv(spark.createDataFrame([("a",)], "k string"), path)
    with pytest.raises(MissingColumnError):
        csv.read_csv(spark, path, spark.createDataFrame([("a", "b")], "k string, other string").schema)


def test_csv_reads_crlf_and_doubled_quotes(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "x.csv").write_bytes(b'k,v\r\n1,"A, ""B"" C"\r\n2,plain\r\n')
    got = {r.k: r.v for r in csv.read_csv(spark, str(folder), spark.createDataFrame([], "k string, v string").schema).collect()}
    assert got == {"1": 'A, "B" C', "2": "plain"}


def test_line_numbers_follow_file_order_across_splits(spark):
    df = spark.range(0, 1000, 1, numPartitions=7).select(
        F.lit("f.csv").alias("file_name"), F.col("id").alias("pos")
    )
    got = csv.with_line_numbers(df).select("pos", "line_no").collect()
    assert all(r.line_no == r.pos + 1 for r in got)


def test_line_numbers_leave_rows_where_they_were_read(spark):
    few = spark.newSession()
    few.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = few.range(0, 1000, 1, numPartitions=7).select(F.when(F.col("id") < 500, "a.csv").otherwise("b.csv").alias("file_name"), "id")
    got = csv.with_line_numbers(df)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all(r.line_no == r.id % 500 + 1 for r in got.collect())


def test_land_csv_numbers_lines_per_file(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    header = ",".join(RAW_COLUMNS["riders"])
    for name, n in (("riders_a.csv", 3), ("riders_b.csv", 2)):
        lines = [header] + [f"R{name[-5]}{i},Name {i},City,Bike,4.5,10,30,True" for i in range(n)]
        (src / name).write_text("\n".join(lines) + "\n")
    dest = str(tmp_path / "raw" / "riders")
    csv.land_csv(spark, [str(src / "riders_a.csv"), str(src / "riders_b.csv")], RAW_COLUMNS["riders"], "20250101_000000", dest)
    csv.land_csv(spark, [str(src / "riders_b.csv")], RAW_COLUMNS["riders"], "20250102_000000", dest)
    landed = spark.read.parquet(dest)
    assert landed.count() == 7
    per_file = {(r.batch, r.file_name): r.n for r in landed.groupBy("batch", "file_name").agg(F.max("line_no").alias("n")).collect()}
    assert per_file == {("20250101_000000", "riders_a.csv"): 3, ("20250101_000000", "riders_b.csv"): 2,
                        ("20250102_000000", "riders_b.csv"): 2}


def _orders_raw(spark):
    rows = []
    for b in range(4):
        for i in range(6):
            oid = f"o{(b * 3 + i) % 10}"
            amount = "N/A" if (b, i) == (0, 1) else str(100 + b * 10 + i)
            rows.append((f"2025010{b + 1}_000000", "orders.csv", i + 1, oid, "c", "r", "", "Dosa", "1", "100",
                         amount, "UPI", "pune", "delivered", "2025-01-01T10:00:00", "30", "4"))
    return spark.createDataFrame(rows, raw_schema("orders"))


@pytest.mark.parametrize("per_step", [1, 3])
def test_incremental_equals_full_clean_and_replays_nothing(spark, tmp_path, per_step):
    raw = _orders_raw(spark)
    out = str(tmp_path / "lake")
    got = refresh.incremental_clean(spark, raw.where(F.col("batch") <= "20250102_000000"), out, "orders", per_step)
    partial = cleaning.clean_orders(raw.where(F.col("batch") <= "20250102_000000"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, partial.collect()))
    got = refresh.incremental_clean(spark, raw, out, "orders", per_step)
    full = sorted(map(tuple, cleaning.clean_orders(raw).collect()))
    assert sorted(map(tuple, got.collect())) == full
    again = refresh.incremental_clean(spark, raw, out, "orders", per_step)
    assert sorted(map(tuple, again.collect())) == full
    assert refresh.applied_batches(spark, out) == {f"2025010{b + 1}_000000" for b in range(4)}


def test_full_refresh_is_repeatable_and_registered(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "lake")
    first = sorted(map(tuple, jobs.run_full_refresh(spark, root, out, db="test_db").collect()))
    snapshot = {t: sorted(map(tuple, spark.read.parquet(f"{out}/processed/{t}").collect())) for t in refresh.TABLES}
    second = sorted(map(tuple, jobs.run_full_refresh(spark, root, out, db="test_db").collect()))
    assert first == second and len(first) == 15
    for t in refresh.TABLES:
        assert sorted(map(tuple, spark.read.parquet(f"{out}/processed/{t}").collect())) == snapshot[t]
        assert spark.table(f"test_db.processed_{t}").count() == len(snapshot[t])
    assert os.path.isdir(f"{out}/curated/cancellation")


def test_reports_can_read_the_stored_processed_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "lake")
    jobs.stage_row_counts(spark, root, out).collect()
    fresh = [tuple(r) for r in jobs.revenue_by_city(spark, root).collect()]
    spark.conf.set(jobs.LAKE_CONF, out)
    try:
        stored = [tuple(r) for r in jobs.revenue_by_city(spark, root).collect()]
    finally:
        spark.conf.unset(jobs.LAKE_CONF)
    assert stored == fresh


def test_missing_raw_column_is_an_error(spark, tmp_path):
    df = spark.createDataFrame([("b", "f", 1, "x")], "batch string, file_name string, line_no long, rider_id string")
    df.write.parquet(str(tmp_path / "rider_rows.parquet"))
    with pytest.raises(MissingColumnError):
        jobs.read_raw(spark, str(tmp_path), "riders")


def test_list_folder_feeds_discovery(spark, tmp_path):
    from dabbalake.sources import files

    folder = tmp_path / "incoming"
    (folder / "archive").mkdir(parents=True)
    # Upload names made up for the test.
    for name, body in (("orders_1.csv", "a,b\n1,2\n"), ("notes.CSV", "x"), ("menu.json", "{}"), ("empty.csv", "")):
        (folder / name).write_text(body)
    (folder / "archive" / "old.csv").write_text("a\n")
    listing = files.list_folder(spark, str(folder))
    got = {r.file_name: r.size_bytes for r in listing.collect()}
    assert got == {"orders_1.csv": 8, "notes.CSV": 1, "menu.json": 2, "empty.csv": 0}
    prefix = listing.first().path.rsplit("/", 1)[0]
    found = files.discover_files(listing, prefix)
    assert sorted(r.file_name for r in found.collect()) == ["empty.csv", "orders_1.csv"]


def test_land_raw_batch_lands_routed_files(spark, tmp_path):
    import datetime as dt

    src = tmp_path / "uploads"
    (src / "incoming").mkdir(parents=True)
    header = ",".join(RAW_COLUMNS["orders"])
    # Export lines made up for the test.
    line = "o{},c1,r1,d1,Dosa,1,120,120,UPI,Pune,delivered,2025-01-01T10:00:00,30,4"
    (src / "incoming" / "orders_a.csv").write_text("\n".join([header] + [line.format(i) for i in range(3)]) + "\n")
    (src / "incoming" / "menu.csv").write_text("item\nDosa\n")
    (src / "incoming" / "riders.csv").write_text("rider_id,name\nd1,Asha\n")  # lacks columns
    listing = spark.createDataFrame(
        [("incoming/orders_a.csv", "orders_a.csv", 100, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)),
         ("incoming/riders.csv", "riders.csv", 10, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)),
         ("incoming/menu.csv", "menu.csv", 10, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))],
        "path string, file_name string, size_bytes long, modified_at timestamp",
    )
    root = tmp_path / "raw_zone"
    listing.write.parquet(str(root / "upload_files.parquet"))
    out = str(tmp_path / "lake")
    stamp = dt.datetime(2025, 1, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
    manifest = jobs.land_raw_batch(spark, str(root), batch_ts=stamp, source_root=str(src), out=out)
    rows = {r.file_name: r.landed_key for r in manifest.collect()}
    assert rows == {"orders_a.csv": "raw/orders/20250103_040506_orders_a.csv", "menu.csv": None, "riders.csv": None}
    refused = spark.read.parquet(f"{out}/raw/_rejected").first()
    assert refused.path == "incoming/riders.csv" and refused.missing == [c for c in RAW_COLUMNS["riders"] if c not in ("rider_id", "name")]
    landed = spark.read.parquet(f"{out}/raw/orders")
    assert sorted((r.batch, r.line_no, r.order_id) for r in landed.collect()) == [
        ("20250103_040506", i + 1, f"o{i}") for i in range(3)
    ]
    jobs.land_raw_batch(spark, str(root), batch_ts=stamp + dt.timedelta(days=1), source_root=str(src), out=out)
    assert spark.read.parquet(f"{out}/raw/orders").select("batch").distinct().count() == 2
    with pytest.raises(ValueError, match="landed before"):
        jobs.land_raw_batch(spark, str(root), batch_ts=stamp, source_root=str(src), out=out)
    first, second = (jobs.land_raw_batch(spark, str(root), out=out).first().batch for _ in range(2))
    assert (first, second) == ("20250102_000000", "20250102_000001")


def test_land_csv_binds_each_file_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,extra,id\ny,?,2\n")
    (tmp_path / "c.csv").write_text("")
    csv.land_csv(spark, [str(tmp_path / f) for f in ("a.csv", "b.csv", "c.csv")], ["id", "name"], "b1", str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.file_name, r.line_no, str(r.id), r["name"]) for r in rows) == [("a.csv", 1, "1", "x"), ("b.csv", 1, "2", "y")]


def test_registering_a_lake_over_itself_keeps_its_rows(spark, data_dir, tmp_path):
    lake = str(tmp_path / "lake")
    for clean in (jobs.clean_orders, jobs.clean_customers, jobs.clean_restaurants, jobs.clean_riders, jobs.clean_payments):
        clean(spark, f"{data_dir}/sf0.001", out=lake)
    before = spark.read.parquet(f"{lake}/processed/orders").count()
    spark.conf.set(jobs.LAKE_CONF, lake)
    try:
        counts = {r.table_name: r.row_count for r in jobs.catalog_tables(spark, f"{data_dir}/sf0.001", out=lake, db="own_lake").collect()}
    finally:
        spark.conf.unset(jobs.LAKE_CONF)
    assert counts["processed_orders"] == before > 0


def test_jobs_share_the_lake_that_the_session_names(spark, data_dir, tmp_path):
    """Reports read what a refresh stored, and jobs run again replace or extend the same tables."""
    root, lake = f"{data_dir}/sf0.001", str(tmp_path / "lake")
    spark.conf.set(jobs.LAKE_CONF, lake)
    try:
        raw_plan = jobs.revenue_by_city(spark, root).inputFiles()
        first = jobs.clean_orders(spark, root).count()
        assert jobs.clean_orders(spark, root).count() == first
        assert all("order_rows" in f for f in raw_plan)
        assert all(f"{lake}/processed/orders/" in f for f in jobs.revenue_by_city(spark, root).inputFiles())
        whole = sorted(map(str, jobs.restaurant_change_history(spark, root).collect()))
        steps = sorted(os.listdir(f"{lake}/curated/restaurant_history"))
        assert sorted(map(str, jobs.restaurant_change_history(spark, root).collect())) == whole
        assert sorted(os.listdir(f"{lake}/curated/restaurant_history")) == steps
    finally:
        spark.conf.unset(jobs.LAKE_CONF)


def test_restaurant_history_takes_up_new_batches(spark, data_dir, tmp_path):
    raw = jobs.read_raw(spark, f"{data_dir}/sf0.001", "restaurants")
    batches = sorted(r.batch for r in raw.select("batch").distinct().collect())
    half = batches[len(batches) // 2]
    raw.where(F.col("batch") < half).write.parquet(str(tmp_path / "early" / "restaurant_rows.parquet"))
    raw.write.parquet(str(tmp_path / "all" / "restaurant_rows.parquet"))
    jobs.restaurant_change_history(spark, str(tmp_path / "early"), out=str(tmp_path / "lake"))
    resumed = jobs.restaurant_change_history(spark, str(tmp_path / "all"), out=str(tmp_path / "lake"))
    fresh = jobs.restaurant_change_history(spark, str(tmp_path / "all"), out=str(tmp_path / "other"))
    assert sorted(map(str, resumed.collect())) == sorted(map(str, fresh.collect()))


def test_csv_scan_binds_each_file_by_its_own_header(spark, tmp_path):
    # file names and rows made up for the test
    (tmp_path / "a b+%.csv").write_text('id,name\n1,"x\ny"\n')
    (tmp_path / "b.csv").write_text("name,extra,id\ny,?,2\n")
    (tmp_path / "c.csv").write_text("")
    schema = spark.createDataFrame([], "id long, name string").schema
    assert sorted(map(tuple, csv.read_csv(spark, str(tmp_path), schema).collect())) == [(1, "x\ny"), (2, "y")]
    (tmp_path / "d.csv").write_text("name\nz\n")
    with pytest.raises(MissingColumnError, match="d.csv"):
        csv.read_csv(spark, str(tmp_path), schema)


def test_reports_never_read_a_table_of_other_raw_rows(spark, data_dir, tmp_path):
    small, large, lake = f"{data_dir}/sf0.001", f"{data_dir}/sf0.01", str(tmp_path / "lake")
    expected = {root: jobs.filter_equal(spark, root).count() for root in (small, large)}
    spark.conf.set(jobs.LAKE_CONF, lake)
    try:
        jobs.clean_orders(spark, small)
        assert {root: jobs.filter_equal(spark, root).count() for root in (small, large)} == expected
        # new rows land beside the ones that the stored table was made from
        landing = str(tmp_path / "raw" / "order_rows.parquet")
        rows = jobs.read_raw(spark, small, "orders")
        rows.where("batch < '20250701'").write.parquet(landing)
        jobs.clean_orders(spark, str(tmp_path / "raw"))
        before = jobs.filter_equal(spark, str(tmp_path / "raw")).count()
        rows.where("batch >= '20250701'").write.mode("append").parquet(landing)
        assert before < jobs.filter_equal(spark, str(tmp_path / "raw")).count() == expected[small]
    finally:
        spark.conf.unset(jobs.LAKE_CONF)
