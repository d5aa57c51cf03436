"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabbalake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link; the component is its smallest node.

    Large-star and small-star steps alternate: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows, until
    only stars are left. The number of rounds grows with the logarithm of the
    longest chain. Minima are aggregated on each task first, and edges are
    joined to them one row per node, so a node with very many links is split
    like any skewed join key. Null ends and self-links are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = small.union(least).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number and combined hash of the edges; equal states mean equal edges."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1] or 0
