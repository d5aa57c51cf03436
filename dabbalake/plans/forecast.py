"""Orders expected per city and hour, for planning rider shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import wall_clock_date, wall_clock_hour

#: Past weeks that a forecast averages.
WEEKS = 16


def demand_forecast(orders: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Orders per city and hour for the last known week and the coming one.

    Each hour is expected to bring the mean of the same weekday and hour over
    up to ``weeks`` weeks before it. Both weeks look back at least seven days,
    so the last known one is forecast without its own orders and shows how far
    off the method is. Hours without orders count as 0.
    """
    counts = orders.select("city", F.unix_date(wall_clock_date("placed_at")).alias("day"), wall_clock_hour("placed_at").alias("hour"))
    counts = counts.where("day is not null").groupBy("city", "day", "hour").agg(F.count(F.lit(1)).alias("orders"))
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))  # one row
    dated = counts.join(F.broadcast(span), F.col("day") > F.col("last") - 7 * (weeks + 1))

    # each past hour speaks for the same hour of later weeks; its own is week 0
    ahead = dated.select("city", "hour", "orders", "last", "day", F.explode(F.sequence(F.col("day"), F.col("day") + 7 * weeks, F.lit(7))).alias("target"))
    ahead = ahead.where((F.col("target") > F.col("last") - 7) & (F.col("target") <= F.col("last") + 7)).groupBy("city", "target", "hour").agg(
        F.sum(F.when(F.col("target") > F.col("day"), F.col("orders"))).alias("before"), F.sum(F.when(F.col("target") == F.col("day"), F.col("orders"))).alias("actual")
    )
    cities = counts.select("city").distinct().join(F.broadcast(span), F.col("first") <= F.col("last"))
    hours = cities.withColumn("target", F.explode(F.sequence(F.col("last") - 6, F.col("last") + 7))).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    known = ahead.select(F.col("city").alias("c"), F.col("target").alias("t"), F.col("hour").alias("h"), "before", "actual")
    found = hours.join(known, F.col("city").eqNullSafe(F.col("c")) & (F.col("target") == F.col("t")) & (F.col("hour") == F.col("h")), "left")

    seen = F.least(F.lit(weeks), F.floor((F.col("target") - F.col("first")) / 7))  # weeks that the table reaches back
    is_holdout = F.col("target") <= F.col("last")
    return found.select(
        "city", F.date_from_unix_date("target").alias("forecast_date"), "hour",
        F.when(seen > 0, F.coalesce("before", F.lit(0)) / seen).otherwise(0.0).alias("forecast_orders"),
        F.when(is_holdout, F.coalesce("actual", F.lit(0))).alias("actual_orders"),
        is_holdout.alias("is_holdout"),
    )
