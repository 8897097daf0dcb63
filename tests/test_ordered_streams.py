"""Order-dependent stream jobs equal their batch twins."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from sqlpipes.operators.patterns import Automaton, Pattern, Search, Step, match_patterns
from sqlpipes.queries import event_reports as ev
from sqlpipes.queries import ordered_streams as os_
from sqlpipes.streaming import runner
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import duck_for
from tests.test_restarts import deliver

E = ev.EVENTS_SQL

RETENTION = E + """
, p AS (SELECT * FROM events WHERE kind = 'pay'),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 1 HOUR
                THEN 1 ELSE 0 END AS new_s FROM p WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY account_id ORDER BY event_time, event_id) AS sno FROM g)
SELECT event_id, account_id, event_time,
       count(*) OVER w AS running_pays, CAST(sum(coalesce(amount_cents, 0)) OVER w AS BIGINT) AS running_cents
FROM s WINDOW w AS (PARTITION BY account_id, sno ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING)
"""

OVER = E + """
SELECT event_id, account_id,
       CAST(coalesce(sum(amount_cents) OVER (PARTITION BY account_id ORDER BY event_time
            RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS sum_1h,
       avg(amount_cents) OVER (PARTITION BY account_id ORDER BY event_time, event_id ROWS 2 PRECEDING) AS avg_last3
FROM events WHERE kind = 'pay'
"""


def test_running_totals_retention(spark, duck, sf_dir):
    assert_matches_sql(os_.running_totals_retention(spark, sf_dir), duck, RETENTION)


@pytest.mark.parametrize("bad", [0, -1, 1.5])
def test_retention_must_be_positive(bad):
    with pytest.raises(ValueError):
        os_.check_retention(bad)


def test_stream_over_pays(spark, duck, sf_dir):
    assert_matches_sql(os_.stream_over_pays(spark, sf_dir), duck, OVER)


LETTERS = {"error": "e", "search": "s", "view": "v", "book": "b", "pay": "p", "cancel": "c", "tap_in": "i", "tap_out": "o"}
# Name, the pattern as a regular expression over one letter per event, time limit, and whether matches may overlap.
PATTERNS = [
    ("recovered", "e+sv+b", dt.timedelta(hours=1), False),
    ("changed_mind", "v+bp?c", dt.timedelta(hours=1), False),
    ("return_trip", "ioio", dt.timedelta(hours=3), True),
]


def brute_force_matches(events, patterns=PATTERNS):
    """Try every start in order; go on behind a match, or at the next event if matches may overlap."""
    out, accounts = [], {}
    for e in events:
        accounts.setdefault(e[1], []).append(e)
    for account, rows in accounts.items():
        rows.sort(key=lambda e: (e[3], e[0]))
        text = "".join(LETTERS.get(e[2], "-") for e in rows)
        for name, pattern, within, overlap in patterns:
            at = 0
            while at < len(rows):
                found = re.compile(pattern).match(text, at)
                if found and rows[found.end() - 1][3] - rows[at][3] <= within:
                    out.append((name, account, rows[at][0], rows[found.end() - 1][0], found.end() - at))
                    at = at + 1 if overlap else found.end()
                else:
                    at += 1
    return out


def all_events(duck):
    return duck.execute(E + "SELECT event_id, account_id, kind, event_time FROM events").fetchall()


def test_rider_patterns(spark, duck, sf_dir):
    got = [tuple(r) for r in os_.rider_patterns(spark, sf_dir).collect()]
    assert_same_rows(got, brute_force_matches(all_events(duck)))


def test_stream_pattern_booking(spark, duck, sf_dir):
    events = all_events(duck)
    times = {e[0]: e[3].astimezone(dt.timezone.utc).replace(tzinfo=None) for e in events}
    found = brute_force_matches(events, [("booking", "sv+b", dt.timedelta(minutes=10), False)])
    got = [tuple(r) for r in os_.stream_pattern_booking(spark, sf_dir).collect()]
    assert_same_rows(got, [(account, a, b, n - 2, times[a], times[b]) for _, account, a, b, n in found])


def test_overlapping_matches_of_a_busy_key(spark):
    # Made-up events of one account, half a minute apart, so that matches hang together and cross every border.
    draw, zero = random.Random(4), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    events = [(i, 7, draw.choice(["error", "view", "book"]), zero + dt.timedelta(seconds=30 * i)) for i in range(6000)]
    rows = spark.createDataFrame([(*e, "x") for e in events], "event_id long, account_id long, kind string, event_time timestamp, rows string")
    steps = (Step("kind = 'view'", most=None), Step("kind IN ('view', 'book')", least=0, most=2), Step("kind = 'error'"))
    patterns = [Pattern(n, steps, dt.timedelta(minutes=5), overlap=n == "all") for n in ("all", "apart")]
    found = match_patterns(rows, patterns, "account_id", "event_time", "event_id")
    want = brute_force_matches(events, [(n, "v+[vb]{0,2}e", dt.timedelta(minutes=5), n == "all") for n in ("all", "apart")])
    assert_same_rows([tuple(r) for r in found.select("pattern", "account_id", "start_id", "end_id", "rows").collect()], want)
    assert match_patterns(rows.limit(0), patterns, "account_id", "event_time", "event_id").collect() == []


@pytest.mark.parametrize("within", [5, 40])
def test_automaton_equals_regular_expressions(within):
    draw = random.Random(within)
    for _ in range(2000):
        steps, pattern = [], ""
        for _ in range(draw.randint(1, 4)):
            letter, least = draw.choice("abc"), draw.randint(0, 2)
            most = draw.choice([None, max(least, 1), least + 2])
            steps.append(Step(letter, least, most))
            pattern += f"{letter}{{{least},{most or ''}}}"
        text = "".join(draw.choice("abc") for _ in range(12))
        search = Search(Automaton(tuple(steps), ["a", "b", "c"]), within)
        for i, letter in enumerate(text):
            search.read((3 * i, i, i), 1 << "abc".index(letter), True)
        want = []
        for i in range(len(text)):
            ends = [j for j in range(i, len(text)) if 3 * (j - i) <= within and re.fullmatch(pattern, text[i : j + 1])]
            want += [(i, ends[-1])] if ends else []
        assert sorted((a[1], b[1]) for a, b in search.finish()) == want


def test_late_deliveries_change_nothing(spark, small_dir, tmp_path):
    run, source = runner.new_run(spark, "late"), str(tmp_path)
    con = duck_for(small_dir)
    # One Kafka partition after the other, so most events of the later ones are weeks late.
    for parts in ([F.col("kafka_partition") == 0], [F.col("kafka_partition") == 1, F.col("kafka_partition") > 1]):
        deliver(spark, small_dir, source, parts)
        found = os_.running_totals_retention(spark, source, run=run, max_files_per_trigger=1)
    assert_matches_sql(found, con, RETENTION)
