"""The lake's zones on storage: raw text tables, processed and curated Parquet.

A lake root holds raw tables as ``<root>/<name>.parquet`` (all-text landed
rows with lineage), processed tables under ``<out>/processed/<table>`` and
curated KPI tables under ``<out>/curated/<table>``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabbalake.schemas import RAW_TABLES, raw_schema


class MissingColumnError(ValueError):
    """A declared column is absent from an input table."""


def require_columns(df: DataFrame, names, what: str) -> None:
    """Raises MissingColumnError when any declared column is absent."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks declared column(s): {', '.join(missing)}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one table of the raw zone by name (for example ``order_events``)."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Reads a raw landed table (``orders``, ``customers``, ...) by column name.

    The raw columns are bound by name and typed as the declared raw schema
    (text, except ``line_no``); a missing declared column is an error.
    """
    df = read_table(spark, root, RAW_TABLES[table])
    schema = raw_schema(table)
    require_columns(df, schema.names, RAW_TABLES[table])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces the table at ``path`` with the DataFrame's rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str) -> None:
    """Stores the rows of one landing batch, keeping those of all others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reads a processed or curated table."""
    return spark.read.parquet(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def files_state(df: DataFrame) -> str:
    """A digest of the files a table is read from: their paths, sizes and times. Only file metadata is read."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    n, digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{n}-{digest}"


def source_path(out: str, table: str) -> str:
    """Where a lake notes which raw files a processed table was made from."""
    return zone_path(out, "processed", f"_{table}_source")


PARQUET_SCAN_SQL = "SELECT order_id, total_amount FROM order_rows WHERE status = 'delivered'"


def zone_path(out: str, zone: str, table: str) -> str:
    """Location of a table in the processed or curated zone."""
    return f"{out.rstrip('/')}/{zone}/{table}"
