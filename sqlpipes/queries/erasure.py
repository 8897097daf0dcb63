"""Removing accounts from stored events for good.

A stored table is split by day, and only days with events of such accounts are written anew. What stays of them is first
written beside the table, as a whole; then the days are replaced. A failure before that leaves the table as it was, and
after it everything needed to finish is there, so no other event is lost whenever it happens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.operators.sizing import small_side
from sqlpipes.queries.event_reports import EVENTS_SQL
from sqlpipes.session import prepare
from sqlpipes.sources import topic
from sqlpipes.sources.changelog import last_change_per_key
from sqlpipes.sources.files import file_sink, make_folder
from sqlpipes.sources.tables import read_table
from sqlpipes.streaming.lifecycle import exists
from sqlpipes.streaming.runner import Run, new_run

STORED_EVENTS = "event_id bigint, account_id bigint, kind string, event_time timestamp, event_date date"


def erase_accounts(
    spark: SparkSession, table: str, schema: str, accounts: DataFrame, run: Run, before_replacing: Callable[[], None] | None = None
) -> list:
    """Remove the rows of ``accounts`` (``account_id``) from a table split by ``event_date``; returns the days rewritten.

    Called again with the ``run`` of an erasure that failed, it completes that one. Nobody else may write to the table
    until it is complete. ``before_replacing`` is called when the rows that stay are safe and no day is replaced yet.
    """
    kept_path, days_path, finished = run.sink("kept"), run.sink("days"), run.sink("finished")
    if exists(spark, finished):
        return []
    if not exists(spark, f"{days_path}/_SUCCESS"):
        rows = spark.read.schema(schema).parquet(table)
        gone = small_side(accounts.select("account_id").distinct())
        touched = rows.join(gone, "account_id", "left_semi").select("event_date").distinct().collect()
        kept = rows.where(F.col("event_date").isin([day for (day,) in touched])).join(gone, "account_id", "left_anti")
        file_sink(kept.select(*rows.columns), kept_path, ["event_date"], mode="overwrite")
        # The list of days comes last: once it is complete, so are the rows.
        file_sink(spark.createDataFrame(touched, "event_date date").coalesce(1), days_path, mode="overwrite")
    days = {day for (day,) in spark.read.schema("event_date date").parquet(days_path).collect()}
    if days:
        if before_replacing:
            before_replacing()
        kept = spark.read.schema(schema).parquet(kept_path)
        filled = {day for (day,) in kept.select("event_date").distinct().collect()}
        file_sink(kept, table, ["event_date"], mode="overwrite")
        # A day without any row left is not replaced along with the others.
        for day in sorted(days - filled):
            kept.limit(0).drop("event_date").write.mode("overwrite").parquet(f"{table}/event_date={day}")
    make_folder(spark, finished)
    return sorted(days)


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Accounts whose last change deleted them."""
    return last_change_per_key(changes, "account_id", "change_seq").where("op = 'd'").select(F.col("_key").alias("account_id"))


def store_events(spark: SparkSession, data_dir: str, table: str) -> None:
    """Write the JSON topic's events, each once, as a table split by day."""
    events = topic.events(spark, data_dir).select("event_id", "account_id", "kind", "event_time", F.to_date("event_time").alias("event_date"))
    file_sink(events, table, ["event_date"], mode="overwrite")


def erase_deleted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events without those of accounts that were deleted, whether they happened before or after."""
    prepare(spark)
    run = new_run(spark, "erase_deleted_accounts")
    store_events(spark, data_dir, run.output)
    erase_accounts(spark, run.output, STORED_EVENTS, deleted_accounts(read_table(spark, data_dir, "account_changes")), run)
    return spark.read.schema(STORED_EVENTS).parquet(run.output)


ERASE_DELETED_ACCOUNTS_SQL = EVENTS_SQL + """
, keyed AS (
  SELECT change_seq, op, CASE WHEN op = 'd' THEN before.account_id ELSE after.account_id END AS account_id FROM account_changes
), gone AS (
  SELECT account_id FROM keyed WHERE account_id IS NOT NULL GROUP BY 1 HAVING arg_max(op, change_seq) = 'd'
)
SELECT event_id, account_id, kind, event_time, CAST(event_time AS DATE) AS event_date FROM events
WHERE account_id NOT IN (SELECT account_id FROM gone)
"""
