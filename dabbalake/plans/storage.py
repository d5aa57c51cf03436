"""The daily storage alarm over bucket metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import utc_date


def daily_metric(samples: DataFrame, metric_name: str = "NumberOfObjects") -> DataFrame:
    """Samples and mean value per (bucket, storage_type, UTC day) for one metric.

    Repeated samples each count; NULL values are not samples.
    """
    kept = samples.where(F.col("metric_name") == metric_name).withColumn("day", utc_date("ts"))
    return kept.groupBy("bucket", "storage_type", "day").agg(
        F.count("value").alias("samples"), F.avg("value").alias("avg_value")
    )


def threshold_monitor(
    samples: DataFrame, metric_name: str = "NumberOfObjects", threshold: float = 1.0
) -> DataFrame:
    """One verdict per (bucket, storage_type) and every day of the table's range.

    A day breaches when its mean is at or above the threshold; a day without
    data has no mean and never breaches. The day range is a one-row aggregate
    that each pair expands for itself, so no calendar is sent around, however
    long a wrongly dated sample makes it.
    """
    daily = daily_metric(samples, metric_name)
    kept = samples.where(F.col("metric_name") == metric_name)
    span = kept.agg(F.min(utc_date("ts")).alias("lo"), F.max(utc_date("ts")).alias("hi"))
    pairs = kept.select("bucket", "storage_type").distinct()
    one_row = pairs.join(F.broadcast(span), F.col("lo") <= F.col("hi"))
    grid = one_row.select("bucket", "storage_type", F.explode(F.sequence("lo", "hi")).alias("day"))
    joined = grid.join(daily, ["bucket", "storage_type", "day"], "left")
    avg = F.col("avg_value")
    return joined.select(
        "bucket", "storage_type", "day",
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        avg.alias("avg_value"),
        F.coalesce(avg >= threshold, F.lit(False)).alias("breach"),
    )


THRESHOLD_MONITOR_SQL = """
WITH kept AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM storage_metrics WHERE metric_name = 'NumberOfObjects'),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM kept),
pairs AS (SELECT DISTINCT bucket, storage_type FROM kept),
daily AS (SELECT bucket, storage_type, day, count(value) AS samples, avg(value) AS avg_value FROM kept GROUP BY 1, 2, 3)
SELECT p.bucket, p.storage_type, d.day, coalesce(daily.samples, 0) AS samples, daily.avg_value,
       coalesce(daily.avg_value >= 1, FALSE) AS breach
FROM pairs p CROSS JOIN days d
LEFT JOIN daily ON daily.bucket = p.bucket AND daily.storage_type = p.storage_type AND daily.day = d.day
"""
