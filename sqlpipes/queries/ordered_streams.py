"""Stream jobs whose result depends on each account's event order.

The stream decodes each message once and adds it to the event log of its run. Results follow from the log by scans that
stay parallel when one account is busy, so an event counts however late it arrives, and a run that is resumed reads only
new messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.operators.ordered import number_sessions, recent_sum, running_sum, with_neighbours
from sqlpipes.operators.patterns import Pattern, Step, match_patterns
from sqlpipes.queries.event_log import logged_events
from sqlpipes.queries.event_reports import EVENT_ORDER, segment
from sqlpipes.streaming import runner

HOUR_US = 3_600_000_000


def check_retention(retention_hours) -> int | None:
    """A retention must be a positive whole number of hours; None keeps state forever."""
    if retention_hours is None:
        return None
    if isinstance(retention_hours, bool) or int(retention_hours) != retention_hours or retention_hours <= 0:
        raise ValueError(f"retention must be a positive number of hours, got {retention_hours!r}")
    return int(retention_hours)


def _pays(spark: SparkSession, data_dir: str, run: runner.Run, max_files_per_trigger: int | None) -> DataFrame:
    events = logged_events(spark, data_dir, run, max_files_per_trigger)
    return events.where("kind = 'pay'").select("event_id", "account_id", "event_time", "amount_cents")


def running_totals_retention(
    spark: SparkSession, data_dir: str, retention_hours: int | None = 1, run: runner.Run | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running pay totals per account, forgotten after ``retention_hours`` idle hours.

    A pay more than the retention after the account's previous pay starts a new total. Resumes on an earlier ``run``.
    """
    hours = check_retention(retention_hours)
    pays = _pays(spark, data_dir, run or runner.new_run(spark, "running_totals_retention"), max_files_per_trigger)
    if hours is None:
        pays = pays.withColumn("total_no", F.lit(1))
    else:
        pays = number_sessions(pays, "account_id", EVENT_ORDER, "event_time", hours * HOUR_US, segment(), "total_no")
    totals = pays.select(
        "*", F.struct("account_id", "total_no").alias("total"), F.lit(1).alias("one"), F.coalesce("amount_cents", F.lit(0)).alias("cents")
    )
    for value, out in (("one", "running_pays"), ("cents", "running_cents")):
        totals = running_sum(totals, "total", EVENT_ORDER, value, segment(), out)
    return totals.select("event_id", "account_id", "event_time", "running_pays", "running_cents")


def stream_over_pays(
    spark: SparkSession, data_dir: str, run: runner.Run | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per pay: the account's spend over the preceding hour and the mean of its last three pays.

    The hour is a RANGE frame (pays at the same instant included); the last
    three is a ROWS frame in (event_time, event_id) order. Resumes on an earlier ``run``.
    """
    pays = _pays(spark, data_dir, run or runner.new_run(spark, "stream_over_pays"), max_files_per_trigger)
    pays = pays.withColumnRenamed("amount_cents", "a0")
    for earlier, later in (("a1", "a0"), ("a2", "a1")):
        near = with_neighbours(pays, "account_id", EVENT_ORDER, [later], segment(), next_=False)
        pays = near.withColumnRenamed(f"prev_{later}", earlier)
    known = F.array_compact(F.array("a0", "a1", "a2"))
    mean = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("long"), lambda s, x: s + x) / F.size(known))
    return recent_sum(pays, "account_id", "event_time", "a0", HOUR_US, "sum_1h").select(
        "event_id", "account_id", "sum_1h", mean.cast("double").alias("avg_last3")
    )


def _kind(name: str) -> str:
    return f"kind = '{name}'"


BOOKING = Pattern(
    "booking", (Step(_kind("search")), Step(_kind("view"), most=None), Step(_kind("book"))), dt.timedelta(minutes=10)
)
RIDER_PATTERNS = [
    Pattern(
        "recovered",
        (Step(_kind("error"), most=None), Step(_kind("search")), Step(_kind("view"), most=None), Step(_kind("book"))),
        dt.timedelta(hours=1),
    ),
    Pattern(
        "changed_mind",
        (Step(_kind("view"), most=None), Step(_kind("book")), Step(_kind("pay"), least=0), Step(_kind("cancel"))),
        dt.timedelta(hours=1),
    ),
    Pattern(
        "return_trip", tuple(Step(_kind(k)) for k in ("tap_in", "tap_out", "tap_in", "tap_out")), dt.timedelta(hours=3), overlap=True
    ),
]


def stream_pattern_booking(
    spark: SparkSession, data_dir: str, run: runner.Run | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Search, one or more views, then a booking, consecutive within ten minutes. Resumes on an earlier ``run``."""
    events = logged_events(spark, data_dir, run or runner.new_run(spark, "stream_pattern_booking"), max_files_per_trigger)
    return match_patterns(events, [BOOKING], "account_id", "event_time", "event_id").select(
        "account_id", F.col("start_id").alias("start_event_id"), F.col("end_id").alias("end_event_id"),
        (F.col("rows") - 2).alias("views"), "start_time", "end_time",
    )


def rider_patterns(
    spark: SparkSession, data_dir: str, patterns: list[Pattern] | None = None, run: runner.Run | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every match of several behaviour patterns in each account's events, found in one pass.

    By default recovery after errors, cancelled bookings and return trips. Resumes on an earlier ``run``.
    """
    events = logged_events(spark, data_dir, run or runner.new_run(spark, "rider_patterns"), max_files_per_trigger)
    found = match_patterns(events, patterns or RIDER_PATTERNS, "account_id", "event_time", "event_id")
    return found.select(
        "pattern", "account_id", F.col("start_id").alias("start_event_id"), F.col("end_id").alias("end_event_id"), F.col("rows").alias("events")
    )
