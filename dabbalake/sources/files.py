"""The batch upload step: find CSV exports in an upload folder, route and land them.

A listing has one row per file: ``path`` (folder + '/' + file_name),
``file_name``, ``size_bytes`` and ``modified_at``. ``list_folder`` builds it
from storage with Spark's binaryFile source (never reading file contents);
the other functions work on any listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Routing rules, tried in this order: the first keyword found anywhere in the
# lower-cased file name picks the raw table; a name with none goes to misc.
ROUTES = (
    ("order", "orders"),
    ("customer", "customers"),
    ("restaurant", "restaurants"),
    ("rider", "riders"),
    ("payment", "payments"),
)
MISC = "misc"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the files directly in a folder (not recursive) as a listing.

    The storage's own listing is used (the Hadoop FileSystem of the path, so
    local disks and object stores alike), because Spark's file sources leave
    zero-length files out and an empty upload must still be listed. Only the
    folder's metadata is read, one row per file.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = [
        (str(st.getPath().toString()), str(st.getPath().getName()), int(st.getLen()),
         dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0, tz=dt.timezone.utc))
        for st in fs.listStatus(path)
        if st.isFile()
    ]
    schema = "path string, file_name string, size_bytes long, modified_at timestamp"
    return spark.createDataFrame(rows, schema)


def discover_files(listing: DataFrame, folder: str = "incoming") -> DataFrame:
    """CSV files waiting directly in ``folder``, with their size in KiB.

    Subfolders are left out, and only the exact lower-case '.csv' extension
    counts; empty files and odd names stay.
    """
    direct = F.col("path") == F.concat(F.lit(folder.rstrip("/") + "/"), F.col("file_name"))
    return listing.where(direct & F.col("file_name").endswith(".csv")).select(
        "path", "file_name", (F.col("size_bytes") / 1024.0).alias("size_kb")
    )


DISCOVER_FILES_SQL = """
SELECT path, file_name, size_bytes / 1024.0 AS size_kb FROM upload_files
WHERE path = 'incoming/' || file_name AND suffix(file_name, '.csv')
"""


def route_table(file_name: Column | str) -> Column:
    """Raw table a file belongs to, from keywords in its lower-cased name."""
    name = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    expr = None
    for keyword, table in ROUTES:
        cond = name.contains(keyword)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr.otherwise(F.lit(MISC))


def route_files(listing: DataFrame) -> DataFrame:
    """Every listed file with the raw table its name routes it to."""
    return listing.select("path", "file_name", route_table("file_name").alias("table_name"))


def _route_sql(c: str) -> str:
    whens = " ".join(f"WHEN contains(lower({c}), '{k}') THEN '{t}'" for k, t in ROUTES)
    return f"CASE {whens} ELSE '{MISC}' END"


ROUTE_FILES_SQL = f"SELECT path, file_name, {_route_sql('file_name')} AS table_name FROM upload_files"


def batch_stamp(batch_ts: dt.datetime) -> str:
    """A UTC landing stamp, yyyyMMdd_HHmmss."""
    if batch_ts.tzinfo is not None:
        batch_ts = batch_ts.astimezone(dt.timezone.utc)
    return batch_ts.strftime("%Y%m%d_%H%M%S")


def land_manifest(listing: DataFrame, batch: str, folder: str = "incoming") -> DataFrame:
    """The manifest of one landing: each discovered file, its table and raw key.

    Files routed to misc are listed with a NULL key and are not landed.
    """
    found = discover_files(listing, folder)
    table = route_table("file_name")
    key = F.when(table != MISC, F.concat(F.lit("raw/"), table, F.lit(f"/{batch}_"), F.col("file_name")))
    return found.select(
        "path", "file_name", table.alias("table_name"), "size_kb",
        F.lit(batch).alias("batch"), key.alias("landed_key"),
    )


LAND_RAW_BATCH_SQL = f"""
WITH stamp AS (SELECT strftime(timezone('UTC', max(modified_at)), '%Y%m%d_%H%M%S') AS batch FROM upload_files)
SELECT path, file_name, {_route_sql('file_name')} AS table_name, size_bytes / 1024.0 AS size_kb, stamp.batch,
       CASE WHEN {_route_sql('file_name')} <> '{MISC}'
            THEN 'raw/' || {_route_sql('file_name')} || '/' || stamp.batch || '_' || file_name END AS landed_key
FROM upload_files, stamp
WHERE path = 'incoming/' || file_name AND suffix(file_name, '.csv')
"""


def upload_volume_by_table(listing: DataFrame) -> DataFrame:
    """Files and bytes waiting in the listing per destination raw table."""
    return listing.groupBy(route_table("file_name").alias("table_name")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("file_name").endswith(".csv")).alias("csv_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.max("modified_at").alias("latest_modified_at"),
    )


UPLOAD_VOLUME_BY_TABLE_SQL = f"""
SELECT {_route_sql('file_name')} AS table_name, count(*) AS files,
       count(*) FILTER (WHERE suffix(file_name, '.csv')) AS csv_files,
       sum(size_bytes) AS total_bytes, count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       max(modified_at) AS latest_modified_at
FROM upload_files GROUP BY 1
"""