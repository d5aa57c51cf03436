"""Menu items that customers order on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import wall_clock_date
from dabbalake.plans import sqlparts as q
from dabbalake.plans.cleaning import CLEAN_ORDERS_SQL
from dabbalake.plans.common import delivered

#: A set of items counts if one basket in this many holds it.
ONE_IN = 500


def items_ordered_together(orders: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Pairs and triples of items that at least one basket in ``one_in`` holds, and their lift.

    A basket is what one customer had delivered on one day, if that is more than
    one item. Whatever is frequent consists of frequent parts: rare items leave
    the baskets before pairs are formed, and triples grow from frequent pairs
    only, so even a basket of very many items yields few sets.
    """
    kept = orders.where(delivered() & F.col("customer_id").isNotNull() & F.col("item_name").isNotNull())
    held = kept.select("customer_id", wall_clock_date("placed_at").alias("day"), F.col("item_name").alias("item")).where("day is not null").distinct()
    several = held.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    held = held.join(several.drop("n"), ["customer_id", "day"], "left_semi")
    total = F.broadcast(several.agg(F.count(F.lit(1)).alias("total")))  # one row
    often = F.col("baskets") * one_in >= F.col("total")

    def frequent(sets: DataFrame, *names: str) -> DataFrame:
        return sets.groupBy(*names).agg(F.count(F.lit(1)).alias("baskets")).join(total, often)

    items = frequent(held, "item").select("item", "baskets")
    held = held.join(items.select("item"), "item", "left_semi")
    first, second = (held.select("customer_id", "day", F.col("item").alias(name)) for name in ("item_1", "item_2"))
    in_baskets = first.join(second, ["customer_id", "day"]).where("item_1 < item_2")
    pairs = frequent(in_baskets, "item_1", "item_2")

    known = pairs.select("item_1", "item_2")
    in_baskets = in_baskets.join(known, ["item_1", "item_2"], "left_semi")
    longer = in_baskets.join(in_baskets.withColumnRenamed("item_2", "item_3"), ["customer_id", "day", "item_1"]).where("item_2 < item_3")
    triples = frequent(longer.join(known.toDF("item_2", "item_3"), ["item_2", "item_3"], "left_semi"), "item_1", "item_2", "item_3")

    found = pairs.withColumn("item_3", F.lit(None).cast("string")).unionByName(triples)
    lift = F.col("baskets") / F.col("total")
    for name in ("item_1", "item_2", "item_3"):
        share = items.select(F.col("item").alias(name), F.col("baskets").alias(f"{name}_baskets"))
        found = found.join(share, name, "left")
        lift = lift / F.coalesce(F.col(f"{name}_baskets") / F.col("total"), F.lit(1.0))
    return found.select("item_1", "item_2", "item_3", "baskets", lift.alias("lift"))


ITEMS_ORDERED_TOGETHER_SQL = q.with_tables(
    """
SELECT s.item_1, s.item_2, s.item_3, s.baskets,
       s.baskets / (b.n * (x.n / b.n) * (y.n / b.n) * coalesce(z.n / b.n, 1)) AS lift
FROM (SELECT p.item AS item_1, r.item AS item_2, NULL AS item_3, count(*) AS baskets
      FROM held p JOIN held r ON r.customer_id = p.customer_id AND r.day = p.day AND p.item < r.item GROUP BY ALL
      UNION ALL
      SELECT p.item, r.item, t.item, count(*)
      FROM held p JOIN held r ON r.customer_id = p.customer_id AND r.day = p.day AND p.item < r.item
                  JOIN held t ON t.customer_id = p.customer_id AND t.day = p.day AND r.item < t.item GROUP BY ALL) s
CROSS JOIN (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, day FROM held)) b
JOIN items x ON x.item = s.item_1 JOIN items y ON y.item = s.item_2 LEFT JOIN items z ON z.item = s.item_3
WHERE s.baskets * 500 >= b.n
""",
    orders=CLEAN_ORDERS_SQL,
    held=f"""
SELECT * FROM (SELECT DISTINCT customer_id, CAST({q.wall_ts('placed_at')} AS DATE) AS day, item_name AS item FROM orders
               WHERE status = 'delivered' AND customer_id IS NOT NULL AND item_name IS NOT NULL AND {q.wall_ts('placed_at')} IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY customer_id, day) > 1
""",
    items="SELECT item, count(*) AS n FROM held GROUP BY 1",
)
