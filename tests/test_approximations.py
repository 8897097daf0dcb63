"""Approximate reports stay within their error bounds; store paths are parsed as plain Python does."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right

from sqlpipes.queries import checkpoints
from sqlpipes.queries import event_reports as q


def test_distinct_accounts_within_five_percent(spark, duck, sf_dir):
    exact = duck.execute(
        q.EVENTS_SQL + "SELECT epoch_us(event_time) // 3600000000, count(DISTINCT account_id) FROM events GROUP BY 1"
    ).fetchall()
    rows = q.approx_distinct_accounts_hourly(spark, sf_dir).selectExpr("unix_seconds(window_start) DIV 3600", "accounts_est")
    got = {hour: estimate for hour, estimate in rows.collect()}
    assert got.keys() == {hour for hour, _ in exact}
    assert [(n, got[hour]) for hour, n in exact if abs(got[hour] - n) > 0.05 * n] == []


def test_pay_quantiles_within_one_percent_of_rank(spark, duck, sf_dir):
    exact = duck.execute(
        q.EVENTS_SQL + """SELECT CAST(event_time AS DATE), list_sort(list(amount_cents)) FROM events
                          WHERE kind = 'pay' AND amount_cents IS NOT NULL GROUP BY 1"""
    ).fetchall()
    got = {r["event_date"]: r for r in q.approx_pay_quantiles(spark, sf_dir).collect()}
    assert got.keys() == {day for day, _ in exact}
    for day, amounts in exact:
        n = len(amounts)
        assert got[day]["n"] == n
        for share, value in ((0.5, got[day]["p50"]), (0.95, got[day]["p95"])):
            first, last = bisect_left(amounts, value) + 1, bisect_right(amounts, value)
            rank = math.ceil(share * n)
            assert first <= last and first - 0.01 * n <= rank <= last + 0.01 * n


def test_store_paths(spark, sf_dir):
    for r in checkpoints.fn_extract_paths(spark, sf_dir).collect():
        version = re.fullmatch(r"chk-([0-9]+)", r["path"].split("/")[0])
        assert r["version"] == (int(version[1]) if version else None)
        assert r["base_name"] == r["path"].rsplit("/", 1)[-1]
        area = r["path"].split("/")[0]
        if version:
            area = "metadata" if r["path"] == f"{version[0]}/_metadata" else "checkpoint"
        assert r["area"] == (area if area in ("metadata", "checkpoint", "shared", "taskowned") else "other")
