"""The event log and the station ledger against a direct Python decoding of both topics."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sqlpipes.queries import event_log
from sqlpipes.streaming import runner
from tests.compare import assert_same_rows, spark_rows
from tests.test_ingest import _messages, _ts, csv_rows
from tests.test_restarts import deliver

TYPES = {"event_id": int, "account_id": int, "kind": str, "station_id": int, "amount_cents": int, "event_time": str, "device": str}


def json_rows(folder):
    for m in _messages(folder, "rides.events.v1"):
        try:
            j = json.loads((m["msg_value"] or b"").decode())
        except ValueError:
            continue
        if not isinstance(j, dict) or any(j.get(c) is not None and type(j[c]) is not t for c, t in TYPES.items()):
            continue
        at = _ts(j.get("event_time"))
        if at is None or any(j.get(c) is None for c in ("event_id", "account_id", "kind")):
            continue
        row = (j["event_id"], j["account_id"], j["kind"].strip(" ").lower(), j.get("station_id"), j.get("amount_cents"), at)
        yield (m["msg_ts"], "rides.events.v1", m["kafka_partition"], m["msg_offset"]), row


def ledger_by_hand(folder):
    rows = list(json_rows(folder))
    rows += [((ts, "rides.events.csv", p, o), r[:6]) for (ts, p, o), r in csv_rows(folder)]
    first = {}
    for key, row in sorted(rows, key=lambda r: r[0]):
        first.setdefault(row[0], row)
    zones = {s["station_id"]: s["zone"] for s in pq.read_table(f"{folder}/stations.parquet").to_pylist()}
    groups = {}
    for row in first.values():
        groups.setdefault((row[5].date(), row[3]), []).append(row)
    return [
        (day, station, zones.get(station), len(g), len({r[1] for r in g}), sum(r[2] in ("tap_in", "tap_out") for r in g),
         sum(r[2] == "pay" for r in g), sum(r[4] or 0 for r in g if r[2] == "pay"))
        for (day, station), g in groups.items()
    ]


def test_ledger_equals_python(spark, sf_dir):
    ledger = event_log.station_day_ledger(spark, sf_dir)
    assert_same_rows(spark_rows(ledger, ledger.columns), ledger_by_hand(sf_dir))


def test_ledger_of_a_restarted_backlog(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/stations.parquet").write.parquet(str(tmp_path / "stations.parquet"))
    run = runner.new_run(spark, "ledger")
    source = str(tmp_path)
    deliver(spark, small_dir, source, [F.col("kafka_partition") % 2 == 1])
    assert event_log.station_day_ledger(spark, source, run, 1).count() > 0
    deliver(spark, small_dir, source, [F.col("kafka_partition") % 4 == n for n in (0, 2)])
    ledger = event_log.station_day_ledger(spark, source, run, 1)
    assert_same_rows(spark_rows(ledger, ledger.columns), ledger_by_hand(small_dir))
    bad = event_log.quarantine(spark, run)
    assert bad.count() == bad.distinct().count() > 0
