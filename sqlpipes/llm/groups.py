"""Values per group brought back to every row, with hot groups spread over all tasks.

One key may hold a third of all rows. An ordinary join would send them to one task; here the few keys that hot are
answered by a broadcast, and only the others are joined by key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlpipes.session import run_folder

# A key is hot if it has more than this share of the rows; so there are fewer than 1 / HOT_SHARE hot keys to broadcast.
HOT_SHARE = 1 / 500
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read again; shuffle files that led to them are deleted at once.

    Spark otherwise keeps them until the driver happens to collect the objects that stand for them.
    """
    spark = rows.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def save(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read again: later steps neither repeat nor lose what led to them."""
    return _write(rows, f"{run_folder(rows.sparkSession, name)}/rows")


@contextmanager
def temporary(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``save``, for a large table that only the block needs: it is deleted at the end of the block.

    Whatever the block returns must be written by then.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, name)
    try:
        yield _write(rows, f"{folder}/rows")
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def with_group_values(rows: DataFrame, keys: list[str], values: dict[str, Column], total: int, spread: str, named: str | None = None, least: int = 1) -> DataFrame:
    """``rows`` with the aggregates ``values`` of their group, and optionally a ``named`` integer for each group.

    ``total`` is the number of rows, from which it follows which groups are hot; ``spread`` is a column whose hash
    deals out the rows of hot groups. ``keys`` must not be null and are strings or longs; they are not kept. Names are
    given in sorted order: hot groups count down from -1, the others up from 0 in each task. Equal keys and only equal
    keys share a name, and a task that runs again gives the same names, because it sorts the same keys. Rows of groups
    with fewer than ``least`` rows are left out.
    """
    found = rows.groupBy(*keys).agg(F.count("*").alias("_rows"), *(v.alias(k) for k, v in values.items()))
    if least > 1:
        found = found.where(F.col("_rows") >= least)
    limit = max(1.0, total * HOT_SHARE)
    hot, rest = found.where(F.col("_rows") > limit), found.where(F.col("_rows") <= limit)
    if named:
        hot = hot.withColumn(named, -F.row_number().over(Window.orderBy(*keys)).cast("long"))
        rest = rest.sortWithinPartitions(*keys).withColumn(named, F.monotonically_increasing_id())
    out = [*values, *([named] if named else [])]
    hot = hot.select(*(F.col(k).alias(f"_hot_{k}") for k in keys), F.struct(*out).alias("_hot"))
    rest = rest.select(*(F.col(k).alias(f"_key_{k}") for k in keys), F.struct(*out).alias("_rest"))
    marked = rows.join(F.broadcast(hot), [F.col(k) == F.col(f"_hot_{k}") for k in keys], "left")
    # A row with its answer gets some other key: it goes anywhere, and what it may meet there is ignored.
    anywhere = F.pmod(F.xxhash64(spread), F.lit(100_003))
    kinds = dict(rows.dtypes)
    moved = marked.select(
        *(c for c in rows.columns if c not in keys),
        "_hot",
        *(F.when(F.col("_hot").isNull(), F.col(k)).otherwise(anywhere.cast(kinds[k])).alias(k) for k in keys),
    )
    joined = moved.join(rest, [F.col(k) == F.col(f"_key_{k}") for k in keys], "left")
    answer = F.coalesce("_hot", "_rest")
    if least > 1:
        joined = joined.where(answer.isNotNull())
    return joined.select(*(c for c in rows.columns if c not in keys), *(answer[c].alias(c) for c in out))
