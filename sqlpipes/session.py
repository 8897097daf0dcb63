"""Session settings and shared working folders.

Every job computes calendar dates in UTC, so the session time zone is pinned
to UTC. Streaming checkpoints, staged tables and sink folders live under the
folder the cluster names in ``spark.checkpoint.dir``; only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Compressed, as they lie in shuffle files; sorting and windowing them takes some thirty times as much memory.
PARTITION_BYTES = "8m"
ROWS_PER_PARTITION = 250_000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on; cheap to call before every job."""
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone") != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    if conf.get("spark.sql.adaptive.enabled", "true") != "true":
        conf.set("spark.sql.adaptive.enabled", "true")
    # Keyed state of streaming jobs can outgrow executor memory; RocksDB
    # spills to local disk and checkpoints incrementally.
    if conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # Counting the rows of a store costs a look-up for every row written, and no job asks for their number.
    if conf.get(COUNT_STATE_ROWS, "true") != "false":
        conf.set(COUNT_STATE_ROWS, "false")
    return spark


def bound_shuffles(spark: SparkSession, rows: int) -> None:
    """Let shuffles of a table with ``rows`` rows be read in parts of about the same size, however large it grows.

    A fixed number of partitions would make each task sort and hold more with every row. Adaptive execution merges
    partitions that turn out small.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_BYTES)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a
    fresh private folder; a cluster session without it is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="sqlpipes-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the shared root."""
    path = f"{shared_root(spark)}/sqlpipes/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
