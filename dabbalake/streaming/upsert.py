"""Keyed current-state tables on plain Parquet, written from streaming micro-batches.

A table is a series of periods. ``state/period=<p>`` holds the row of every key
when period p began, ``changes/period=<p>/epoch=<e>`` the rows that micro-batch
e changed since, and ``periods`` one row per period. After ``merge_every``
micro-batches the next one merges state and changes into the state of a new
period, so readers never go through more than one period's changes. A stream
with a new checkpoint, whose micro-batches count from 0 again, begins a new
period as well: what it writes is newer than all that is stored.

No step overwrites what it reads, and a micro-batch that Spark replays after a
failure replaces its own changes. Files of closed periods are left to the
storage's expiry rules.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dabbalake.sources.lake import read_if_stored, write_parquet


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps for as long as it keeps its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _open_period(spark: SparkSession, path: str) -> Row | None:
    periods = read_if_stored(spark, f"{path}/periods")
    return None if periods is None else periods.orderBy(F.desc("period")).first()


def _latest_rows(spark: SparkSession, path: str, period: int, keys: Sequence[str]) -> DataFrame | None:
    """The latest row per key in a period: its last change, else its row when the period began."""
    state = read_if_stored(spark, f"{path}/state/period={period}")
    changes = read_if_stored(spark, f"{path}/changes/period={period}")
    if changes is None:
        return state
    rows = changes if state is None else changes.unionByName(state.withColumn("epoch", F.lit(-1)))
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("epoch"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def write_changes(
    batch: DataFrame, epoch: int, path: str, keys: Sequence[str], checkpoint: str, merge_every: int = 1000
) -> None:
    """Stores a micro-batch's changed rows, at most one per key."""
    spark = batch.sparkSession
    query = _query_id(spark, checkpoint)
    last = _open_period(spark, path)
    if last is None or last["query"] != query or epoch - last["first_epoch"] >= merge_every:
        period = 0 if last is None else last["period"] + 1
        merged = None if last is None else _latest_rows(spark, path, last["period"], keys)
        if merged is not None:
            write_parquet(merged, f"{path}/state/period={period}")
        begun = spark.range(1).select(
            F.lit(period).cast("long").alias("period"), F.lit(query).alias("query"), F.lit(epoch).cast("long").alias("first_epoch")
        )
        begun.write.mode("append").parquet(f"{path}/periods")
    else:
        period = last["period"]
    write_parquet(batch, f"{path}/changes/period={period}/epoch={epoch}")


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key."""
    last = _open_period(spark, path)
    rows = None if last is None else _latest_rows(spark, path, last["period"], keys)
    if rows is None:
        raise FileNotFoundError(f"no micro-batch has been written to {path}")
    return rows
