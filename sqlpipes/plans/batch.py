"""Dated batch jobs: ordered steps that resume, and backfills of missing days.

A batch job runs for a ``run_date``: ordered SQL steps, each writing its
target table. A step that finishes leaves a marker, so a rerun continues at
the first unfinished step. The run log of such jobs is analysed by
``resume_points`` and ``run_health``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """One step: SQL over named views, written to ``target`` (a folder name)."""

    target: str
    sql: str


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def run_steps(
    spark: SparkSession,
    steps: list[Step],
    run_date: str,
    out_root: str,
    views: dict[str, DataFrame] | None = None,
    before_step: Callable[[str, str], None] | None = None,
) -> list[str]:
    """Run ``steps`` in order for ``run_date``, skipping those already finished.

    Each step writes ``<out_root>/<target>/run_date=<run_date>`` and is
    finished when that folder holds Spark's ``_SUCCESS`` marker. Earlier
    targets are visible to later steps as views named after the target.
    ``:run_date`` is bound as a parameter. ``before_step(run_date, target)``
    is called before each step that runs. Returns the targets written.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    written = []
    for step in steps:
        path = f"{out_root.rstrip('/')}/{step.target}/run_date={run_date}"
        if not _exists(spark, f"{path}/_SUCCESS"):
            if before_step:
                before_step(run_date, step.target)
            rows = spark.sql(step.sql, args={"run_date": dt.date.fromisoformat(run_date)})
            rows.write.mode("overwrite").parquet(path)
            written.append(step.target)
            done = spark.read.schema(rows.schema).parquet(path)
        else:
            done = spark.read.parquet(path)
        done.createOrReplaceTempView(step.target)
    return written


def dedup_runs(runs: DataFrame) -> DataFrame:
    """The run log with records logged twice (same run_id) counted once."""
    return runs.dropDuplicates(["run_id"])


def _step_counts(runs: DataFrame) -> DataFrame:
    return runs.groupBy("job_name").agg(F.max("step_no").alias("n_steps"))


def resume_points(runs: DataFrame) -> DataFrame:
    """Per job and run date: the step a rerun starts at, and progress so far.

    A job's steps are 1..n, n its largest step number in the log; a step is
    finished when some attempt SUCCEEDED. Columns: job_name, run_date,
    resume_step (NULL when all are finished), done_steps and last_status
    (status of the latest attempt at resume_step).
    """
    r = dedup_runs(runs)
    n = _step_counts(r)
    days = r.select("job_name", "run_date").distinct().join(n, "job_name")
    all_steps = days.select("job_name", "run_date", F.explode(F.sequence(F.lit(1), F.col("n_steps"))).alias("step_no"))
    finished = r.where(F.col("run_status") == "SUCCEEDED").select("job_name", "run_date", "step_no").distinct()
    marked = all_steps.join(finished.withColumn("_done", F.lit(True)), ["job_name", "run_date", "step_no"], "left")
    prog = marked.groupBy("job_name", "run_date").agg(
        F.min(F.when(F.col("_done").isNull(), F.col("step_no"))).alias("resume_step"),
        F.count("_done").cast("int").alias("done_steps"),
    )
    latest = r.groupBy("job_name", "run_date", "step_no").agg(
        F.max_by("run_status", F.struct("started_at", "run_id")).alias("last_status")
    )
    out = prog.join(
        latest.withColumnRenamed("step_no", "resume_step"), ["job_name", "run_date", "resume_step"], "left"
    )
    return out.select("job_name", "run_date", F.col("resume_step").cast("int"), "done_steps", "last_status")


def run_health(runs: DataFrame) -> DataFrame:
    """Per job: days run, days fully finished, failures and mean step time."""
    r = dedup_runs(runs)
    n = _step_counts(r)
    ok = r.where(F.col("run_status") == "SUCCEEDED")
    done_days = (
        ok.join(n, "job_name")
        .where(F.col("step_no").between(1, F.col("n_steps")))
        .groupBy("job_name", "run_date", "n_steps")
        .agg(F.count_distinct("step_no").alias("_k"))
        .where(F.col("_k") == F.col("n_steps"))
        .groupBy("job_name")
        .agg(F.count("*").alias("days_done"))
    )
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    per_job = r.groupBy("job_name").agg(
        F.count_distinct("run_date").alias("days_run"),
        F.count(F.when(F.col("run_status") == "FAILED", 1)).alias("failed"),
        F.count(F.when(F.col("run_status") == "RUNNING", 1)).alias("running"),
        F.avg(F.when(F.col("run_status") == "SUCCEEDED", secs)).alias("mean_success_s"),
        F.max("run_date").alias("last_run_date"),
    )
    out = per_job.join(done_days, "job_name", "left")
    return out.select(
        "job_name", "days_run", F.coalesce("days_done", F.lit(0)).alias("days_done"),
        "failed", "running", "mean_success_s", "last_run_date",
    )


def missing_days(target_days: DataFrame, start: str, end: str, col: str = "event_date") -> DataFrame:
    """Days in ``[start, end]`` that have no partition in the target yet."""
    span = F.sequence(F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)))
    spark = target_days.sparkSession
    days = spark.range(1).select(F.explode(span).alias(col))
    return days.join(target_days.select(col).distinct(), col, "left_anti")


def backfill(
    spark: SparkSession,
    compute,
    target: str,
    start: str,
    end: str,
    day_col: str = "event_date",
) -> list[dt.date]:
    """Fill every missing day of a daily table in one job.

    ``compute(days)`` receives a DataFrame of the missing days and returns
    the rows of exactly those days. Only their partitions are written (the
    write overwrites partitions dynamically); days already present are not
    recomputed, so a second run writes nothing. A day without rows leaves no
    partition, so finished days are also listed beside the partitions, where
    readers of the table do not see them. Returns the days written.
    """
    finished = f"{target}/_finished_days"
    present = spark.createDataFrame([], f"{day_col} date")
    if _exists(spark, finished):
        present = present.unionByName(spark.read.schema(present.schema).parquet(finished))
    # The list comes first; a table that was filled without one is known by its partitions.
    elif _exists(spark, target):
        present = present.unionByName(spark.read.parquet(target).select(day_col).distinct())
    todo = missing_days(present, start, end, day_col)
    days = [r[0] for r in todo.collect()]
    if not days:
        return []
    rows = compute(todo)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(target)
    )
    known = present.collect() if not _exists(spark, finished) else []
    done = [(d,) for d in [*days, *(r[0] for r in known)]]
    spark.createDataFrame(done, present.schema).coalesce(1).write.mode("append").parquet(finished)
    return days


__all__ = ["Step", "run_steps", "resume_points", "run_health", "missing_days", "backfill", "dedup_runs"]
