"""Orders whose payment did not arrive in time, watched while exports land.

Landed order and payment rows are two streams that meet in one running
aggregate per order: the order's first usable row, its earliest valid payment
time, and whether a payment without a valid time exists. Payments may land
before their order or long after it, so state is kept for every order and no
watermark is set. ``unpaid_orders`` judges the stored state, so an order that
was listed disappears once a payment made in time lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dabbalake.functions import fill_zero, parse_wall_clock_utc, to_number
from dabbalake.plans.cleaning import blank_missing
from dabbalake.schemas import LINEAGE, raw_schema
from dabbalake.session import stateful_session
from dabbalake.streaming.upsert import read_current, write_changes

#: Statuses of payment rows that pay an order; a refund follows a payment.
PAYING = ("success", "refunded")


def _landed(spark: SparkSession, table: str, source: str) -> DataFrame:
    rows = spark.readStream.schema(raw_schema(table)).option("maxFileAge", "36500d").parquet(source)
    return blank_missing(rows, table).where(F.col("order_id").isNotNull())


def start_unpaid_orders(
    spark: SparkSession, orders: str, payments: str, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintains per order what ``unpaid_orders`` needs, from folders of landed order and payment rows.

    Repeated rows change nothing, and of an order's rows the first in file
    order counts, in whatever order they land. Rows without an order id are
    left out. A restart resumes from the checkpoint.
    """
    spark = stateful_session(spark)
    placed = _landed(spark, "orders", orders).where(F.col("total_amount").isNotNull()).select(
        "order_id",
        F.struct(*LINEAGE).alias("at"),
        F.struct(
            "customer_id", fill_zero(to_number("total_amount")).alias("amount"), "status",
            parse_wall_clock_utc("placed_at").alias("placed_at"),
        ).alias("placed"),
    )
    time = parse_wall_clock_utc("time")
    paid = _landed(spark, "payments", payments).where(F.col("status").isin(*PAYING)).select(
        "order_id", time.alias("paid_at"), time.isNull().alias("untimed")
    )
    known = placed.unionByName(paid, allowMissingColumns=True).groupBy("order_id").agg(
        F.min_by("placed", "at").alias("placed"), F.min("paid_at").alias("paid_at"), F.max("untimed").alias("untimed")
    )
    writer = (
        known.select("order_id", "placed.*", "paid_at", "untimed")
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: write_changes(batch, epoch, table, ["order_id"], checkpoint))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def unpaid_orders(spark: SparkSession, table: str, wait_minutes: int = 15) -> DataFrame:
    """Orders that no payment reached within ``wait_minutes``, with the late payment if one followed.

    The clock is the latest order's time: orders still within their wait are
    not listed. Cancelled orders, orders without a valid time and orders with
    a payment of unknown time are never listed.
    """
    known = read_current(spark, table, ["order_id"])
    owed = known.where(F.col("placed_at").isNotNull() & ~F.col("status").eqNullSafe("cancelled"))
    owed = owed.withColumn("due_at", F.col("placed_at") + F.make_dt_interval(mins=F.lit(wait_minutes)))
    now = F.broadcast(owed.agg(F.max("placed_at").alias("now")))  # one row
    late = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("due_at"))
    due = owed.where(late & ~F.coalesce("untimed", F.lit(False))).join(now, F.col("due_at") <= F.col("now"))
    return due.select("order_id", "customer_id", "amount", "due_at", "paid_at")
