"""Event reports checked against reference SQL on the sf0.01 tables."""

from __future__ import annotations

import re

import pytest

from sqlpipes import session
from sqlpipes.queries import event_reports as q
from sqlpipes.sources import topic
from tests.compare import assert_matches_sql

CASES = [
    (q.agg_kind_daily, q.AGG_KIND_DAILY_SQL),
    (q.agg_distinct_daily, q.AGG_DISTINCT_DAILY_SQL),
    (q.agg_rollup_zone_kind, q.AGG_ROLLUP_ZONE_KIND_SQL),
    (q.agg_collect_kinds, q.AGG_COLLECT_KINDS_SQL),
    (q.win_event_gaps, q.WIN_EVENT_GAPS_SQL),
    (q.session_funnel_daily, q.SESSION_FUNNEL_DAILY_SQL),
    (q.session_funnel_per_account, q.SESSION_FUNNEL_PER_ACCOUNT_SQL),
    (q.win_station_rolling, q.WIN_STATION_ROLLING_SQL),
    (q.top_n_stations_per_zone, q.TOP_N_STATIONS_PER_ZONE_SQL),
    (q.join_semi_anti_accounts, q.JOIN_SEMI_ANTI_ACCOUNTS_SQL),
    (q.join_lookup_taps, q.JOIN_LOOKUP_TAPS_SQL),
    (q.join_interval_search_before_book, q.JOIN_INTERVAL_SEARCH_BEFORE_BOOK_SQL),
    (q.join_asof_tap_fare, q.JOIN_ASOF_TAP_FARE_SQL),
    (q.set_union_station_ids, q.SET_UNION_STATION_IDS_SQL),
    (q.set_intersect_payers_changed, q.SET_INTERSECT_PAYERS_CHANGED_SQL),
    (q.set_except_untapped_stations, q.SET_EXCEPT_UNTAPPED_STATIONS_SQL),
    (q.fn_datetime_parts, q.FN_DATETIME_PARTS_SQL),
    (q.fn_json_props, q.FN_JSON_PROPS_SQL),
    (q.udf_scalar_fare_band, q.UDF_SCALAR_FARE_BAND_SQL),
    (q.udf_aggregate_geomean, q.UDF_AGGREGATE_GEOMEAN_SQL),
    (q.daily_slice_report, q.DAILY_SLICE_REPORT_SQL),
    (q.redelivery_audit, q.REDELIVERY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_event_report_matches_reference_sql(spark, duck, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql, rel=1e-9)


def estimated_bytes(rows) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_events_are_not_taken_for_a_small_table(spark, small_dir):
    """Two columns of a message make a part of its size, not a thousandth; else all events would be broadcast."""
    ids = topic.events(spark, small_dir).select("event_id", "account_id")
    assert estimated_bytes(ids) > estimated_bytes(topic.messages(spark, small_dir)) / 50


@pytest.mark.parametrize("job", [q.win_event_gaps, q.session_funnel_daily, q.session_funnel_per_account])
def test_summaries_of_many_events_are_not_broadcast(spark, small_dir, job):
    """A summary per account and hour grows with the events, so with a low limit for broadcasts it is joined by key."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, str(estimated_bytes(topic.messages(spark, small_dir)) // 100))
    try:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("job", [q.win_event_gaps, q.session_funnel_daily])
def test_summaries_that_look_small_are_not_broadcast(spark, small_dir, job):
    """Spark's guess at a size can be far too low, and a broadcast passes through the driver whole."""
    assert "BroadcastHashJoin" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_partitions_grow_with_the_events(spark, small_dir, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 50)
    rows = topic.messages(spark, small_dir).count()
    plan = topic.events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    partitions = int(re.search(r"hashpartitioning\(event_id#\d+L, (\d+)\)", plan)[1])
    assert partitions >= rows / 50 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    session.bound_shuffles(spark, 0)
