"""Relative days: the slice of data for ``run_date + offset`` days.

A daily job names the day it works on relative to its run date, never the
wall clock, so a rerun for the same run date reads the same rows. Patterns
are Spark datetime patterns (``yyyy`` for the calendar year).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def plus_days(run_date: str | dt.date, offset: int) -> dt.date:
    return as_date(run_date) + dt.timedelta(days=offset)


def day_label(run_date: str | dt.date, offset: int, pattern: str) -> Column:
    """The day ``run_date + offset`` formatted by ``pattern``, as a column."""
    return F.date_format(F.lit(plus_days(run_date, offset)), pattern)


def day_slice(
    df: DataFrame, ts_col: str, run_date: str | dt.date, offset: int, pattern: str | None = None
) -> DataFrame:
    """Rows with ``ts_col`` in the half-open UTC day ``run_date + offset``.

    The bounds are literals, so a filter on a stored timestamp column reaches
    the Parquet scan. With ``pattern``, adds ``day_label``.
    """
    day = plus_days(run_date, offset)
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    out = df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))
    if pattern is not None:
        out = out.withColumn("day_label", day_label(run_date, offset, pattern))
    return out
