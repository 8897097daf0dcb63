"""File sinks: partitioned Parquet tables built from micro-batches.

A streaming sink must survive a micro-batch being replayed after a failure.
``write_batch`` writes each micro-batch into its own partition
(``_batch=<id>``) with dynamic partition overwrite, so a replay replaces
exactly what the failed attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.session import run_folder

BATCH_COL = "_batch"


def staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    Whatever decided them, such as the bounds of a range partitioning that Spark samples anew for each use, is then
    decided once for all later uses.
    """
    path = f"{run_folder(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, on whatever file system it lies, unless it exists."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder, on whatever file system it lies, to a path that doesn't exist yet."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    a, b = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(a.getFileSystem(conf), a, b.getFileSystem(conf), b, False, conf)


def file_sink(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "append") -> None:
    """Write ``df`` as Parquet; with ``mode='overwrite'`` only the partitions written are replaced."""
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch idempotently into partition ``_batch=<batch_id>``."""
    file_sink(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), path, [BATCH_COL], mode="overwrite")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Everything written by ``write_batch``; the batch id stays as ``_batch``."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema.add(BATCH_COL, "long") if BATCH_COL not in schema.fieldNames() else schema)
    return r.parquet(path)
