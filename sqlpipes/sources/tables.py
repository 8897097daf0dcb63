"""Reading named tables from a data folder, as batch or as stream.

A table ``name`` lives at ``<data_dir>/<name>.parquet``, either one Parquet
file or a folder of part files. Column selection is left to Catalyst, which
prunes the scan to the columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a batch scan over every core when it has fewer splits than cores.

    A Parquet file written as one row group is read by one task however many
    rows it holds, and whatever is fused into the scan stage (payload
    decoding, say) then runs on one core. A round-robin repartition costs one
    shuffle of the scanned rows and lets that work run everywhere. A scan with
    at least as many splits as cores, which is every table of real size, is
    returned unchanged, so no shuffle is added at scale. Filters and column
    pruning still reach the scan through the repartition.
    """
    cores = few_splits(df)
    return df.repartition(cores) if cores else df


def few_splits(batch: DataFrame) -> int:
    """The core count when ``batch`` scans in fewer splits than that, else 0."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return cores if batch.rdd.getNumPartitions() < cores else 0


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Streaming read of one table with the ``schema`` given, or else that of its files.

    A folder of part files is streamed directly. A single file is streamed
    from its parent folder with a file-name filter, because the file source
    only watches folders.
    """
    path = table_path(data_dir, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(
            os.path.dirname(path)
        )
    return reader.parquet(path)
