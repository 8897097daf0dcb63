"""Top-n per key and first/last row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, key: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows per key, numbered 1..n in ``order`` as ``rank_col``.

    ``order`` must break ties so the numbering is deterministic. Spark plans
    the filter on the row number as a per-partition group limit before the
    full window, so each key keeps at most ``n`` rows in memory.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def dedup_keep(df: DataFrame, key: list[str], order: list[str], keep: str = "last") -> DataFrame:
    """One row per key: the first or last in ``order``.

    Uses ``max_by``/``min_by`` over a struct of the row, an aggregate with a
    map-side partial step, so a hot key is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in others])
    ordk = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(row, ordk) if keep == "last" else F.min_by(row, ordk)
    picked = df.groupBy(*key).agg(pick.alias("_row"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in df.columns])
