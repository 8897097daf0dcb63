"""Jobs whose input arrives in several deliveries give what one pass over all of it gives."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sqlpipes.operators.ordered import ranks_within
from sqlpipes.plans import batch
from sqlpipes.queries import ordered_streams
from sqlpipes.sources import topic
from sqlpipes.streaming import runner
from tests.compare import assert_same_rows, spark_rows


def deliver(spark, source: str, folder: str, parts: list) -> None:
    """Add the messages of each condition in ``parts`` to the topic in ``folder``, one file each, in this order."""
    target = os.path.join(folder, "topic_messages.parquet")
    os.makedirs(target, exist_ok=True)
    for condition in parts:
        made = os.path.join(folder, f"made-{len(os.listdir(target))}")
        spark.read.parquet(f"{source}/topic_messages.parquet").where(condition).coalesce(1).write.parquet(made)
        (part,) = [f for f in os.listdir(made) if f.endswith(".parquet")]
        shutil.copy(os.path.join(made, part), os.path.join(target, f"part-{len(os.listdir(target)):03d}.parquet"))


def same(got, want) -> None:
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want, want.columns))


@pytest.mark.parametrize(
    "job", [ ordered_streams.running_totals_retention]
)
def test_job_resumes_when_more_input_arrives(spark, small_dir, tmp_path, job):
    half = F.lit("2025-06-16").cast("timestamp")
    run = runner.new_run(spark, "resumed")
    deliver(spark, small_dir, str(tmp_path), [F.col("msg_ts") < half])
    assert job(spark, str(tmp_path), run=run).count() > 0
    deliver(spark, small_dir, str(tmp_path), [F.col("msg_ts") >= half])
    same(job(spark, str(tmp_path), run=run), job(spark, small_dir))


def test_ranks_with_extra_columns(spark):
    rows = spark.range(200_000).select(
        "id", (F.col("id") % 3).alias("tier"), F.pmod(F.xxhash64("id"), F.lit(5000)).alias("balance"), F.lit("kept").alias("extra")
    )
    rows.createOrReplaceTempView("ranked_rows")
    want = spark.sql(
        """SELECT *, row_number() OVER (PARTITION BY tier ORDER BY balance DESC, id) AS row_number,
                  rank() OVER (PARTITION BY tier ORDER BY balance DESC) AS rank,
                  dense_rank() OVER (PARTITION BY tier ORDER BY balance DESC) AS dense_rank FROM ranked_rows"""
    )
    got = ranks_within(rows, "tier", "balance", "id", 7)
    assert got.exceptAll(want).count() == 0 and got.count() == 200_000


def test_backfill_lists_days_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([("2025-06-01", 1), ("2025-06-03", 2), ("2025-06-05", 3)], "day string, n int")
    rows = rows.select(F.to_date("day").alias("event_date"), "n")
    target = str(tmp_path / "daily")
    rows.where("n = 1").write.partitionBy("event_date").parquet(target)

    def fill(end: str) -> int:
        return len(batch.backfill(spark, lambda days: rows.join(days, "event_date", "left_semi"), target, "2025-06-01", end))

    assert [fill("2025-06-03"), fill("2025-06-03"), fill("2025-06-06"), fill("2025-06-06")] == [2, 0, 3, 0]
    assert spark.read.parquet(target).count() == 3
