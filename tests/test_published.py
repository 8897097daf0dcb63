"""Published revenue and erased accounts against DuckDB, over restarts and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sqlpipes.queries import day_close, erasure
from sqlpipes.streaming import runner
from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import duck_for
from tests.test_restarts import deliver


def files(folder: str) -> dict[str, set[str]]:
    """The data files of every partition folder."""
    return {name: {f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet")} for name in os.listdir(folder) if "=" in name}


def test_revenue_versions(spark, duck, sf_dir):
    assert_matches_sql(day_close.revenue_as_published(spark, sf_dir), duck, day_close.REVENUE_AS_PUBLISHED_SQL)


def test_published_revenue_is_never_overwritten(spark, small_dir, tmp_path):
    run = runner.new_run(spark, "revenue")
    half = F.lit("2025-06-16").cast("timestamp")
    deliver(spark, small_dir, str(tmp_path), [F.col("msg_ts") < half])
    first = spark_rows(day_close.revenue_as_published(spark, str(tmp_path), run), ["event_date", "version"])
    folder = os.path.join(run.output.removeprefix("file:"), "revenue")
    before = files(folder)
    deliver(spark, small_dir, str(tmp_path), [F.col("msg_ts") >= half])
    whole = day_close.revenue_as_published(spark, str(tmp_path), run)
    assert 0 < len(first) < whole.count()
    after = files(folder)
    assert {day: after[day] for day in before} == before
    assert_matches_sql(whole, duck_for(small_dir), day_close.REVENUE_AS_PUBLISHED_SQL)
    day_close.revenue_as_published(spark, str(tmp_path), run)
    assert files(folder) == after


def test_deleted_accounts_are_erased(spark, duck, sf_dir):
    assert_matches_sql(erasure.erase_deleted_accounts(spark, sf_dir), duck, erasure.ERASE_DELETED_ACCOUNTS_SQL)


def test_erasure_survives_a_failure_and_rewrites_only_what_it_must(spark, tmp_path):
    table = str(tmp_path / "events")
    # Made up for the test: account 1 is alone on the first day, shares the second and is absent from the third.
    rows = [(1, 1, "2025-06-01"), (2, 1, "2025-06-02"), (3, 2, "2025-06-02"), (4, 2, "2025-06-03"), (5, None, "2025-06-02")]
    made = spark.createDataFrame(rows, "event_id bigint, account_id bigint, day string")
    stored = made.select("event_id", "account_id", F.to_date("day").alias("event_date"))
    stored.write.partitionBy("event_date").parquet(table)
    schema = "event_id bigint, account_id bigint, event_date date"
    gone = spark.createDataFrame([(1,), (9,), (1,)], "account_id bigint")
    before, run = files(table), runner.new_run(spark, "erase")

    def fail() -> None:
        raise RuntimeError("stopped before replacing")

    with pytest.raises(RuntimeError, match="stopped before replacing"):
        erasure.erase_accounts(spark, table, schema, gone, run, fail)
    assert files(table) == before
    assert len(erasure.erase_accounts(spark, table, schema, gone, run)) == 2
    left = spark_rows(spark.read.schema(schema).parquet(table), ["event_id"])
    assert_same_rows(left, [(3,), (4,), (5,)])
    after = files(table)
    assert after["event_date=2025-06-03"] == before["event_date=2025-06-03"]
    assert erasure.erase_accounts(spark, table, schema, gone, runner.new_run(spark, "again")) == []
    assert files(table) == after
