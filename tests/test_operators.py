"""Skew-safe operators against plain versions: ranking, running maximum and the as-of join."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from sqlpipes.operators.ordered import number_sessions, ranks_within, running_max, running_sum
from sqlpipes.sources.tables import read_table
from tests.compare import assert_same_rows


def brute_force(rows):
    """rows: (id, grp, val). Order by val desc with NULLs last, ties by id."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        rank = dense = 0
        prev = object()
        for i, (rid, _, val) in enumerate(members, start=1):
            if val != prev:
                rank, dense, prev = i, dense + 1, val
            out[rid] = (i, rank, dense)
    return out


def made_up_rows(seed, n, groups, values, null_share):
    # Made-up rows for the test: few groups, few values, so ties and NULLs cross range borders.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(groups)
        v = None if rnd.random() < null_share else rnd.choice(values)
        rows.append((i, g, v))
    return rows


CASES = [
    (1, 500, ["a", "b", "c"], list(range(10)), 0.1, 7),
    (2, 400, ["hot"], [5, 5, 5, 7], 0.0, 13),
    (3, 300, ["x", "y"], [1], 0.5, 9),
    (4, 50, ["a", "b", "c", "d", "e"], list(range(100)), 0.0, 40),
    (5, 200, ["only-null"], [None], 1.0, 6),
]


@pytest.mark.parametrize("seed,n,groups,values,null_share,parts", CASES)
def test_ranks_within_equal_brute_force(spark, seed, n, groups, values, null_share, parts):
    rows = made_up_rows(seed, n, groups, values, null_share)
    df = spark.createDataFrame(rows, "id bigint, grp string, val bigint")
    got = {r["id"]: (r["row_number"], r["rank"], r["dense_rank"]) for r in ranks_within(df, "grp", "val", "id", parts).collect()}
    assert got == brute_force(rows)


def test_hot_group_spreads_over_ranges(spark):
    rows = made_up_rows(6, 2000, ["hot"], [1, 2, 3], 0.0)
    df = spark.createDataFrame(rows, "id bigint, grp string, val bigint")
    ranked = ranks_within(df, "grp", "val", "id", 8)
    sizes = [r["n"] for r in ranked.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
    assert max(sizes) < 2000
    got = {r["id"]: (r["row_number"], r["rank"], r["dense_rank"]) for r in ranked.collect()}
    assert got == brute_force(rows)


def test_running_max_equals_plain_window(spark):
    # Made-up readings of three keys over ten hours, one key holding most rows.
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    seg = F.floor(F.col("t") / 60)
    got = running_max(df, "k", ["t"], "v", seg, "best").select("k", "t", "best")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "t", F.max("v").over(w).alias("best"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_running_sum_equals_plain_window(spark):
    # Made-up amounts of three keys, one key holding most rows.
    rnd = random.Random(8)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, rnd.randint(-5, 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    got = running_sum(df, "k", ["t"], "v", F.floor(F.col("t") / 45), "total").select("k", "t", "total")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "t", F.sum("v").over(w).alias("total"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def brute_force_sessions(rows, gap_s):
    out = {}
    by_key = {}
    for rid, k, t in rows:
        by_key.setdefault(k, []).append((t, rid))
    for members in by_key.values():
        members.sort()
        n, prev = 0, None
        for t, rid in members:
            if prev is None or t - prev > gap_s:
                n += 1
            out[rid] = n
            prev = t
    return out


@pytest.mark.parametrize("segment_s", [60, 600, 3600, 10**9])
def test_number_sessions_equal_brute_force(spark, segment_s):
    # Made-up activity: bursts with gaps around the 30-minute limit, equal times included.
    rnd = random.Random(segment_s)
    rows = []
    t = {1: 0, 2: 0, 3: 0}
    for i in range(800):
        k = rnd.choice([1, 1, 1, 2, 3])
        t[k] += rnd.choice([0, 5, 60, 1799, 1800, 1801, 4000])
        rows.append((i, k, t[k]))
    df = spark.createDataFrame(rows, "id bigint, k bigint, s bigint").withColumn("ts", F.timestamp_seconds("s"))
    seg = F.floor(F.col("s") / segment_s)
    got = number_sessions(df, "k", ["ts", "id"], "ts", 1800 * 1_000_000, seg).select("id", "session_no").collect()
    assert {r["id"]: r["session_no"] for r in got} == brute_force_sessions(rows, 1800)
