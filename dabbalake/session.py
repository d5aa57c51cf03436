"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialise a table (to cut lineage, or because writing it is
    part of the job) put it under this folder, which every executor can reach.
    When the session names no checkpoint folder, the catalog's warehouse
    folder (``spark.sql.warehouse.dir``, where managed tables already live)
    is used instead, and registered as the checkpoint folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = f"{warehouse.rstrip('/')}/_dabbalake_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_dir(spark)


#: Settings for reading very many tiny files: few tasks list them, and a task reads hundreds.
TINY_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64", "spark.sql.files.openCostInBytes": "256k"}


def _session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    own = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def tiny_files_session(spark: SparkSession) -> SparkSession:
    """A session like the given one, whose readers are set for very many tiny files."""
    return _session_with(spark, TINY_FILES)


#: Fewest partitions that a stream's state is cut down to; clusters with more than half as many cores get two a core.
STATE_PARTITIONS = 24


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session like the given one, whose streams keep their state in few partitions.

    Every partition of a stream's state writes files of its own in each
    micro-batch, which takes longer than the work on its rows if there are many.
    Spark fixes their number when a stream first starts. Set
    ``dabbalake.state_partitions`` to choose it, such as for very many keys.
    """
    few = max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    usual = min(few, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _session_with(spark, {"spark.sql.shuffle.partitions": spark.conf.get("dabbalake.state_partitions", str(usual))})


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/dabbalake/{name}-{uuid.uuid4().hex[:12]}"
