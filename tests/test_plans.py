"""Physical-plan checks: work stays in the JVM, scans are pruned, limits do not sort everything."""

from __future__ import annotations

import os

import pytest

from dabbalake import jobs


@pytest.fixture(scope="module")
def smallest(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = (
    "revenue_by_city", "top10_restaurants", "daily_growth", "customer_summary", "latest_order_state",
    "column_profile", "duplicate_key_report", "payment_reconciliation", "restaurant_rank_in_city",
    "delivery_time_percentiles", "threshold_monitor", "event_funnel", "quarantine_bad_orders",
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, smallest, name):
    plan = _plan(getattr(jobs, name)(spark, smallest))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, smallest):
    df = jobs.parquet_scan(spark, smallest)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,delivered)]" in plan
    assert "ReadSchema: struct<order_id:string,total_amount:string,status:string>" in plan


def test_report_reads_only_needed_columns(spark, smallest):
    plan = _plan(jobs.revenue_by_city(spark, smallest))
    assert "ReadSchema: struct<batch:string,file_name:string,line_no:bigint,order_id:string," in plan
    assert "item_name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_first_row_dedup_limits_before_the_shuffle(spark, smallest):
    plan = _plan(jobs.processed(spark, smallest, "orders"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_does_not_sort_everything(spark, smallest):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.top_k(spark, smallest))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("build", ["top_restaurants", "top10_restaurants", "top10_riders"])
def test_dimension_joins_follow_aggregation(spark, smallest, build):
    from dabbalake.plans import kpis, reports

    orders = jobs.processed(spark, smallest, "orders")
    if build == "top_restaurants":
        df = kpis.top_restaurants(orders, jobs.processed(spark, smallest, "restaurants"))
    elif build == "top10_restaurants":
        df = reports.top10_restaurants(orders, jobs.processed(spark, smallest, "restaurants"))
    else:
        df = reports.top10_riders(orders, jobs.processed(spark, smallest, "riders"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Parents print before children: the orders side of the join must already be aggregated.
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]
