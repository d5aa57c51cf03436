"""Customer segments by recency, frequency and spend (k-means)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import wall_clock_date
from dabbalake.plans.common import delivered

FEATURES = ("recency_days", "frequency", "monetary")
_Z = ("z_recency", "z_frequency", "z_monetary")


def rfm_features(orders: DataFrame) -> DataFrame:
    """Recency in days, order count and spend per customer over delivered orders."""
    kept = orders.withColumn("order_date", wall_clock_date("placed_at")).where(
        delivered() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    per_customer = kept.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )
    latest = kept.agg(F.max("order_date").alias("as_of")).withColumn("_k", F.lit(1))
    # One row (the latest order date overall); broadcasting it is bounded.
    joined = per_customer.withColumn("_k", F.lit(1)).join(F.broadcast(latest), "_k")
    return joined.select(
        "customer_id",
        F.datediff("as_of", "last_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def standardise(df: DataFrame) -> DataFrame:
    """Adds z-scores of the three features (population standard deviation; 0 spread → 0)."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]
    ).withColumn("_k", F.lit(1))
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    z = [
        F.coalesce(F.try_divide(F.col(c) - F.col(f"m_{c}"), F.col(f"s_{c}")), F.lit(0.0)).alias(zc)
        for c, zc in zip(FEATURES, _Z)
    ]
    return joined.select(*df.columns, *z)


def _nearest(centers: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest center to the z-point (first one on ties)."""
    dists = [
        sum((F.col(zc) - F.lit(float(c[i]))) ** 2 for i, zc in enumerate(_Z)) for c in centers
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(d, best_d)
    return best


def customer_segments(orders: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segments delivered customers into k groups forming a k-means fixed point.

    Spark ML's k-means (k-means|| start) finds the clusters; Lloyd rounds then
    continue with the k cluster means (k small rows, the only data brought to
    the driver) until no customer changes segment, so every customer is
    nearest to the mean of its own segment. Customers are stored once: their
    segment follows from the means alone.
    """
    points = standardise(rfm_features(orders)).checkpoint()
    assembled = VectorAssembler(inputCols=list(_Z), outputCol="z").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-12, featuresCol="z", predictionCol="segment").fit(assembled)
    segment = _nearest([tuple(float(x) for x in c) for c in model.clusterCenters()])
    while True:
        means = points.groupBy(segment.alias("segment")).agg(*[F.avg(zc).alias(zc) for zc in _Z]).orderBy("segment").collect()
        if len(means) < k:
            raise RuntimeError("a k-means segment became empty; try another seed")
        moved = _nearest([tuple(r[zc] for zc in _Z) for r in means])
        if points.where(moved != segment).isEmpty():
            return points.select("customer_id", *FEATURES, segment.alias("segment"))
        segment = moved
