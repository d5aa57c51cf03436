"""Linked customer accounts: connected components of ids that share a phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.functions import null_tokens
from dabbalake.operators.components import connected_components


def phone_links(raw_customers: DataFrame) -> DataFrame:
    """(customer_id, link_key) for every raw row whose phone has at least ten digits.

    The link key is the last ten digits, so '+91 98765-43210' and
    '9876543210' link. Every raw row counts, not only each id's first.
    """
    digits = F.regexp_replace(null_tokens("phone"), r"[^0-9]", "")
    rows = raw_customers.select(
        null_tokens("customer_id").alias("customer_id"),
        F.when(F.length(digits) >= 10, F.substring(digits, -10, 10)).alias("link_key"),
    )
    return rows.where(F.col("customer_id").isNotNull() & F.col("link_key").isNotNull()).distinct()


def _linked_sql() -> str:
    from dabbalake.plans import sqlparts as q

    digits = f"regexp_replace({q.miss('phone')}, '[^0-9]', '', 'g')"
    return f"""
WITH RECURSIVE rows AS (
  SELECT {q.miss('customer_id')} AS customer_id,
         CASE WHEN length({digits}) >= 10 THEN right({digits}, 10) END AS link_key
  FROM customer_rows
),
ids AS (SELECT DISTINCT customer_id FROM rows WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT customer_id, link_key FROM rows WHERE customer_id IS NOT NULL AND link_key IS NOT NULL),
pairs AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b USING (link_key)),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src
),
comp AS (SELECT src AS customer_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src)
SELECT ids.customer_id, coalesce(comp.group_id, ids.customer_id) AS group_id,
       coalesce(comp.group_size, 1) AS group_size
FROM ids LEFT JOIN comp USING (customer_id)
"""


# Every id reaches the ids of its component through chains of shared link keys.
LINKED_CUSTOMER_ACCOUNTS_SQL = _linked_sql()


def linked_customer_accounts(raw_customers: DataFrame) -> DataFrame:
    """Each customer id with the smallest id of its component and the component's size.

    Every phone number links its accounts to the smallest id among them, one
    link per account however many share the number. Components of those links
    take a number of rounds that grows with the logarithm of the longest chain.
    """
    ids = raw_customers.select(null_tokens("customer_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()
    ).distinct()
    links = phone_links(raw_customers)
    first = links.groupBy("link_key").agg(F.min("customer_id").alias("first_id"))
    components = connected_components(links.join(first, "link_key"), "customer_id", "first_id")
    grouped = ids.join(components, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
