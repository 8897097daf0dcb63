"""Checks against brute-force Python versions and small hand-built inputs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sqlpipes.queries import accounts
from tests.compare import assert_matches_sql, assert_same_rows


def closure_by_dfs(graph: dict[str, list[str] | None]):
    """Depth-first include order, written directly as a recursive walk."""
    out = {}
    for root in graph:
        order, seen, missing = [], set(), []
        state = {"cycle": False}

        def visit(name, path):
            for child in graph.get(name) or []:
                if child not in graph:
                    if child not in missing:
                        missing.append(child)
                    continue
                if child in path:
                    state["cycle"] = True
                    continue
                if child in seen:
                    continue
                seen.add(child)
                visit(child, path | {child})
                order.append(child)

        visit(root, {root})
        out[root] = (tuple(order), tuple(missing), state["cycle"])
    return out


GRAPHS = [
    # Diamond, repeats, a self reference, an unknown name, a cycle and an empty list.
    {
        "a": ["b", "c", "b", "zz"],
        "b": ["d"],
        "c": ["d", "a", "yy"],
        "d": None,
        "e": ["e"],
        "f": ["g"],
        "g": ["f", "d"],
        "h": [],
    },
    # A deeper name reached later by a shorter path.
    {"r": ["x", "y"], "x": ["y2"], "y2": ["y"], "y": ["q"], "q": None},
    # Order depends on which branch reaches a shared name first.
    {"p": ["m", "n"], "m": ["n2", "k"], "n": ["k", "m"], "n2": ["n"], "k": ["m2"], "m2": None},
]


def test_pays_with_tier_at_time_matches_sql(spark, duck, sf_dir):
    assert_matches_sql(accounts.pays_with_tier_at_time(spark, sf_dir), duck, accounts.PAYS_WITH_TIER_AT_TIME_SQL)


def test_fn_string_names_matches_python(spark, sf_dir):
    rows = pq.read_table(f"{sf_dir}/accounts.parquet", columns=["account_id", "display_name"]).to_pylist()
    want = []
    for r in rows:
        inner = r["display_name"].strip(" ")
        while "  " in inner:
            inner = inner.replace("  ", " ")
        name = inner
        initials = "".join(w[:1].upper() for w in name.split(" "))
        want.append((r["account_id"], name, name.upper(), initials, len(name), str(r["account_id"]).rjust(12, "0")))
    got = accounts.fn_string_names(spark, sf_dir).collect()
    assert_same_rows([tuple(x) for x in got], want)


def test_upper_expands_sharp_s(spark):
    # Made-up name for the test.
    df = spark.createDataFrame([(1, "  straße  groß ")], "account_id bigint, display_name string")
    out = df.select(F.upper(F.regexp_replace(F.trim("display_name"), " +", " ")).alias("u")).first()["u"]
    assert out == "STRASSE GROSS"
