"""Ingest jobs against a direct Python decoding of the same messages."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

import pyarrow.parquet as pq

from sqlpipes.queries import ingest
from tests.compare import assert_same_rows


def _ts(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _earliest(rows):
    best = {}
    for key, r in rows:
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return [r for _, r in best.values()]


def _messages(folder, topic_name):
    t = pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()
    return [m for m in t if m["topic"] == topic_name]


def csv_events(folder):
    return _earliest(csv_rows(folder))


def csv_rows(folder):
    """Every decodable line with its arrival key."""
    out = []
    for m in _messages(folder, "rides.events.csv"):
        if m["msg_value"] is None:
            continue
        line = m["msg_value"].decode("utf-8", errors="replace")
        try:
            fields = next(csv.reader(io.StringIO(line), strict=True))
        except (csv.Error, StopIteration):
            continue
        if len(fields) != 7:
            continue
        vals = [None if f == "" else f for f in fields]
        try:
            eid = int(vals[0]) if vals[0] is not None else None
            acc = int(vals[1]) if vals[1] is not None else None
            st = int(vals[3]) if vals[3] is not None else None
            amt = int(vals[4]) if vals[4] is not None else None
        except ValueError:
            continue
        et = _ts(vals[5])
        if vals[5] is not None and et is None:
            continue
        kind = vals[2].strip(" ").lower() if vals[2] is not None else None
        if eid is None or acc is None or kind is None or et is None:
            continue
        key = (m["msg_ts"], m["kafka_partition"], m["msg_offset"])
        out.append((key, (eid, acc, kind, st, amt, et, vals[6], et.date())))
    return out


def test_ingest_csv_matches_python(spark, sf_dir):
    got = ingest.ingest_csv_topic(spark, sf_dir)
    assert_same_rows([tuple(r) for r in got.collect()], csv_events(sf_dir))


def test_ingest_json_matches_events(spark, duck, sf_dir):
    from sqlpipes.queries.event_reports import EVENTS_SQL

    got = ingest.ingest_json_topic(spark, sf_dir)
    rows = [
        (r["event_id"], r["account_id"], r["kind"], r["station_id"], r["amount_cents"], r["event_time"], r["device"],
         json.loads(r["props"]) if r["props"] else None, r["event_date"])
        for r in got.collect()
    ]
    want = duck.execute(
        EVENTS_SQL + """SELECT event_id, account_id, kind, station_id, amount_cents, event_time, device, props,
                        CAST(event_time AS DATE) FROM events"""
    ).fetchall()
    want = [
        (a, b, c, d, e, f.astimezone(dt.timezone.utc).replace(tzinfo=None), g, json.loads(h) if h else None, i)
        for a, b, c, d, e, f, g, h, i in want
    ]
    assert len(rows) == len(want)
    for a, b in zip(sorted(rows, key=lambda r: r[0]), sorted(want, key=lambda r: r[0])):
        assert a == b


def test_raw_messages_are_not_cached(spark, small_dir, monkeypatch):
    """A task reads its whole part of the cached batch, of which the raw messages would be the larger half."""
    cached, frame = [], type(spark.range(1))
    cache = frame.cache
    monkeypatch.setattr(frame, "cache", lambda rows: cached.append(rows.columns) or cache(rows))
    ingest.ingest_json_topic(spark, small_dir)
    assert cached and all("msg_value" not in columns for columns in cached)
