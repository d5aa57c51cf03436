"""Refreshes published as versions: all tables change together, and earlier versions stay.

Each refresh builds its ten tables in a folder of its own. ``<lake>/versions/log``
gets one row when all of them are there, and another whenever a version is made
current again; the last row names the current version. Readers go through the
log, so they see all tables of one version, and a refresh that fails before its
row is written changes nothing for them. One refresh publishes at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabbalake.plans import kpis
from dabbalake.plans.refresh import CURATED, TABLES, store_tables
from dabbalake.sources.lake import read_if_stored, read_parquet, zone_path

TABLE_NAMES = [("processed", t) for t in TABLES] + [("curated", kpis.CURATED_NAMES[n]) for n in CURATED]


def _log(spark: SparkSession, lake: str) -> list[tuple[int, int, str]]:
    """(entry, version, folder) of each publication, in order."""
    found = read_if_stored(spark, f"{lake}/versions/log")
    return [] if found is None else sorted(tuple(r) for r in found.select("entry", "version", "folder").collect())


def _append(spark: SparkSession, lake: str, entry: int, version: int, folder: str) -> None:
    row = spark.createDataFrame([(entry, version, folder)], "entry int, version int, folder string")
    row.coalesce(1).write.mode("append").parquet(f"{lake}/versions/log")


def publish(spark: SparkSession, raws: dict[str, DataFrame], lake: str) -> int:
    """Builds all tables from the raw ones, publishes them as the next version and returns its number."""
    log = _log(spark, lake)
    version = max((v for _, v, _ in log), default=0) + 1
    folder = f"{lake}/versions/{version}-{uuid.uuid4().hex[:8]}"  # a failed build is never taken up
    store_tables(spark, raws, folder)
    _append(spark, lake, len(log) + 1, version, folder)
    return version


def make_current(spark: SparkSession, lake: str, version: int) -> None:
    """Makes an earlier version current again; nothing is built."""
    log = _log(spark, lake)
    folders = {v: folder for _, v, folder in log}
    if version not in folders:
        raise ValueError(f"no version {version} in {lake}")
    _append(spark, lake, len(log) + 1, version, folders[version])


def read(spark: SparkSession, lake: str, version: int | None = None) -> dict[tuple[str, str], DataFrame]:
    """All tables of one version, the current one by default, by zone and name."""
    log = _log(spark, lake)
    if not log:
        raise ValueError(f"nothing has been published in {lake}")
    folder = {v: folder for _, v, folder in log}[version] if version else log[-1][2]
    return {name: read_parquet(spark, zone_path(folder, *name)) for name in TABLE_NAMES}


def versions(spark: SparkSession, lake: str) -> DataFrame:
    """Rows of each table of each published version, and whether the version is current."""
    log, parts = _log(spark, lake), []
    for version in sorted({v for _, v, _ in log}):
        for (zone, name), table in read(spark, lake, version).items():
            about = [F.lit(version).alias("version"), F.lit(zone).alias("zone"), F.lit(name).alias("table_name")]
            parts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(*about, "row_count", F.lit(version == log[-1][1]).alias("is_current")))
    return reduce(DataFrame.union, parts)
