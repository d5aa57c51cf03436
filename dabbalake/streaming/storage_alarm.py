"""The daily storage alarm as a stream over arriving metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dabbalake.functions import utc_date
from dabbalake.session import stateful_session
from dabbalake.streaming.upsert import read_current, write_changes

#: Key of the alert table.
BUCKET_DAY = ["bucket", "storage_type", "day"]

SAMPLES = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("storage_type", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def start_threshold_monitor(
    spark: SparkSession,
    source: str,
    alerts: str,
    checkpoint: str,
    metric_name: str = "NumberOfObjects",
    threshold: float = 1.0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintains samples, mean and verdict per (bucket, storage_type, UTC day) as samples arrive.

    Late samples update their own day; each micro-batch upserts the days it
    changed into the alert table, with ``breach`` where the mean reaches the
    threshold. Repeated samples each count.
    """
    rows = stateful_session(spark).readStream.schema(SAMPLES).option("maxFileAge", "36500d").parquet(source)
    kept = rows.where((F.col("metric_name") == metric_name) & F.col("value").isNotNull())
    agg = kept.groupBy("bucket", "storage_type", F.window("ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("value").alias("avg_value")
    )
    out = agg.select(
        "bucket", "storage_type", utc_date(F.col("w.start")).alias("day"), "samples", "avg_value",
        (F.col("avg_value") >= threshold).alias("breach"),
    )
    writer = (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: write_changes(batch, epoch, alerts, BUCKET_DAY, checkpoint))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The latest verdict of each (bucket, storage_type, day)."""
    return read_current(spark, alerts, BUCKET_DAY)
