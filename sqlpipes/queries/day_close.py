"""Figures published day by day: the closing of payments, and revenue in versions that later payments never overwrite.

Both are dated batch jobs that continue where they stopped and repeat no finished day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.plans.batch import Step, run_steps
from sqlpipes.queries.event_log import logged_events
from sqlpipes.queries.event_reports import EVENTS_SQL
from sqlpipes.session import prepare
from sqlpipes.sources import topic
from sqlpipes.sources.files import file_sink, staged
from sqlpipes.streaming.lifecycle import exists
from sqlpipes.streaming.runner import Run, new_run

CLOSING_STEPS = [
    Step(
        "day_payments",
        "SELECT event_id, account_id, kind, amount_cents FROM payment_events WHERE event_date = :run_date",
    ),
    Step("day_accounts", "SELECT account_id, sum(amount_cents) AS account_cents FROM day_payments GROUP BY account_id"),
    Step(
        "day_close",
        """SELECT :run_date AS business_date, count_if(kind = 'pay') AS pays, count_if(kind = 'cancel') AS cancels,
                  (SELECT count(*) FROM day_accounts) AS accounts, sum(amount_cents) AS net_cents,
                  (SELECT max(account_cents) FROM day_accounts) AS top_account_cents
           FROM day_payments""",
    ),
]


def close_days(
    spark: SparkSession, data_dir: str, run: Run | None = None, before_step: Callable[[str, str], None] | None = None
) -> DataFrame:
    """Each day's closing figures of pays and cancels.

    The topic is decoded once into payments partitioned by day, so every day's steps read that day only. Called again
    with the ``run`` of a job that failed, it repeats no finished step.
    """
    prepare(spark)
    run = run or new_run(spark, "close_days")
    payments = run.sink("payment_events")
    if not exists(spark, f"{payments}/_SUCCESS"):
        events = topic.events(spark, data_dir).where(
            F.col("kind").isin("pay", "cancel") & F.col("amount_cents").isNotNull()
        )
        rows = events.select("event_id", "account_id", "kind", "amount_cents", F.to_date("event_time").alias("event_date"))
        file_sink(rows, payments, ["event_date"], mode="overwrite")
    schema = "event_id bigint, account_id bigint, kind string, amount_cents bigint, event_date date"
    by_day = spark.read.schema(schema).parquet(payments)
    for (day,) in by_day.select("event_date").distinct().orderBy("event_date").collect():
        run_steps(spark, CLOSING_STEPS, day.isoformat(), run.output, {"payment_events": by_day}, before_step)
    closing = "business_date date, pays bigint, cancels bigint, accounts bigint, net_cents bigint, top_account_cents bigint"
    target = f"{run.output}/{CLOSING_STEPS[-1].target}"
    if not exists(spark, target):
        return spark.createDataFrame([], closing)
    # The folders' run_date would come along as a column.
    return spark.read.schema(closing).parquet(target).drop("run_date")


DAY_CLOSE_SQL = EVENTS_SQL + """
, p AS (
  SELECT CAST(event_time AS DATE) AS business_date, account_id, count(*) FILTER (WHERE kind = 'pay') AS pays,
         count(*) FILTER (WHERE kind = 'cancel') AS cancels, sum(amount_cents) AS cents
  FROM events WHERE kind IN ('pay', 'cancel') AND amount_cents IS NOT NULL GROUP BY 1, 2
)
SELECT business_date, CAST(sum(pays) AS BIGINT) AS pays, CAST(sum(cancels) AS BIGINT) AS cancels,
       count(*) AS accounts, CAST(sum(cents) AS BIGINT) AS net_cents, CAST(max(cents) AS BIGINT) AS top_account_cents
FROM p GROUP BY 1
"""


REVENUE_STEP = Step(
    "revenue",
    """SELECT c.event_date, c.published_on, coalesce(p.version, 0) + 1 AS version, coalesce(p.pays, 0) + c.pays AS pays,
              coalesce(p.revenue_cents, 0) + c.change_cents AS revenue_cents, c.change_cents
       FROM revenue_changes c LEFT JOIN last_versions p USING (event_date)
       WHERE c.published_on = :run_date""",
)
REVENUE_SCHEMA = "event_date date, published_on date, version int, pays bigint, revenue_cents bigint, change_cents bigint"


def published_revenue(spark: SparkSession, run: Run, before: dt.date | None = None) -> DataFrame:
    """All versions that ``run`` has published, or those of the days ``before`` a date."""
    path = f"{run.output}/{REVENUE_STEP.target}"
    if not exists(spark, path):
        return spark.createDataFrame([], REVENUE_SCHEMA)
    versions = spark.read.schema(REVENUE_SCHEMA).parquet(path)
    return (versions if before is None else versions.where(F.col("run_date") < F.lit(before))).drop("run_date")


def revenue_as_published(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Each day's revenue as it was published, with a new version on every later day that brought payments for it.

    A payment counts on the day its first message arrived. The topic is read once and summed by both days; each
    publishing day then adds its few sums to the versions before it and writes a folder of its own. Called again with the
    same ``run``, the job reads what is new and publishes the days that followed; published days stay as they are, so a
    day's messages must all be there when the job runs.
    """
    prepare(spark)
    run = run or new_run(spark, "revenue_as_published")
    pays = logged_events(spark, data_dir, run).where("kind = 'pay'")
    days = [F.to_date("msg_ts").alias("published_on"), F.to_date("event_time").alias("event_date")]
    sums = [F.count("*").alias("pays"), F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("change_cents")]
    changes = staged(pays.groupBy(*days).agg(*sums), "revenue-changes")
    for (day,) in changes.select("published_on").distinct().orderBy("published_on").collect():
        if exists(spark, f"{run.output}/{REVENUE_STEP.target}/run_date={day}/_SUCCESS"):
            continue
        newest = F.max_by(F.struct("version", "pays", "revenue_cents"), "version").alias("newest")
        # A few rows for each day of events: one task sums them faster than a shuffle.
        last = published_revenue(spark, run, day).coalesce(1).groupBy("event_date").agg(newest).select("event_date", "newest.*")
        run_steps(spark, [REVENUE_STEP], day.isoformat(), run.output, {"revenue_changes": changes, "last_versions": last})
    return published_revenue(spark, run)


REVENUE_AS_PUBLISHED_SQL = EVENTS_SQL + """
, changes AS (
  SELECT CAST(event_time AS DATE) AS event_date, CAST(msg_ts AS DATE) AS published_on, count(*) AS n,
         coalesce(sum(amount_cents), 0) AS cents
  FROM events WHERE kind = 'pay' GROUP BY 1, 2
)
SELECT event_date, published_on, CAST(row_number() OVER w AS INTEGER) AS version, CAST(sum(n) OVER w AS BIGINT) AS pays,
       CAST(sum(cents) OVER w AS BIGINT) AS revenue_cents, CAST(cents AS BIGINT) AS change_cents
FROM changes WINDOW w AS (PARTITION BY event_date ORDER BY published_on)
"""
