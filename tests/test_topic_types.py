"""Type rules of JSON event messages. All messages here are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from sqlpipes.sources import topic

TIME = "2025-06-01T10:00:00Z"
AT = dt.datetime(2025, 6, 1, 10)
GOOD = f'"event_id": 1, "account_id": 2, "kind": " Pay ", "event_time": "{TIME}"'

# message, decodable, usable event as (event_id, account_id, kind, station_id, amount_cents, event_time), or None
MESSAGES = [
    (f"{{{GOOD}}}", True, (1, 2, "pay", None, None, AT)),
    (f'{{{GOOD}, "station_id": 7, "amount_cents": null, "props": {{"a": 1}}}}', True, (1, 2, "pay", 7, None, AT)),
    # A mistyped side field spoils the typed row, not the event.
    (f'{{{GOOD}, "station_id": "7"}}', False, (1, 2, "pay", None, None, AT)),
    (f'{{{GOOD}, "station_id": 99999999999}}', False, (1, 2, "pay", None, None, AT)),
    (f'{{{GOOD}, "amount_cents": 1.5}}', False, (1, 2, "pay", None, None, AT)),
    (f'{{{GOOD}, "device": 5}}', False, (1, 2, "pay", None, None, AT)),
    (f'{{{GOOD}, "props": [1]}}', False, (1, 2, "pay", None, None, AT)),
    # Mistyped required fields.
    (f'{{"event_id": 1, "account_id": 2, "kind": 5, "event_time": "{TIME}"}}', False, None),
    ('{"event_id": 1, "account_id": 2, "kind": "pay", "event_time": 2025}', False, None),
    ('{"event_id": 1, "account_id": 2, "kind": "pay", "event_time": "2025"}', False, None),
    ('{"event_id": 1, "account_id": 2, "kind": "pay", "event_time": "10:00:00"}', False, None),
    (f'{{"event_id": "1", "account_id": 2, "kind": "pay", "event_time": "{TIME}"}}', False, None),
    # Absent required fields: decodable, but no event.
    ('{"event_id": 1}', True, None),
    ("{}", True, None),
    # No JSON object.
    (f'{{{GOOD}, "props": {{"a": ', False, None),
    (f"[{{{GOOD}}}]", False, None),
    ("null", False, None),
    ("", False, None),
    (b'{"event_id": 1, "device": "\xff"}', False, None),
    (None, False, None),
    # Texts that look like something else, and the reverse.
    (f'{{{GOOD}, "device": "5"}}', True, (1, 2, "pay", None, None, AT)),
    (f'{{{GOOD}, "device": true}}', False, (1, 2, "pay", None, None, AT)),
    (f'{{{GOOD}, "device": NaN}}', False, (1, 2, "pay", None, None, AT)),
    (f'{{{GOOD}, "device": {{"a": 1}}}}', False, (1, 2, "pay", None, None, AT)),
    (f'{{"event_id": 1, "account_id": 2, "kind": "[x", "event_time": "{TIME}"}}', True, (1, 2, "[x", None, None, AT)),
    ('{"event_id": 1, "account_id": 2, "kind": "pay", "event_time": "2025-06-01T25:00:00Z"}', False, None),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        (i, topic.JSON_TOPIC, bytearray(m.encode() if isinstance(m, str) else m) if m is not None else None)
        for i, (m, _, _) in enumerate(MESSAGES)
    ]
    return spark.createDataFrame(rows, "no int, topic string, msg_value binary")


def test_decodable_messages(messages):
    got = {r["no"]: r["decodable"] for r in topic.parse_json_payload(messages).select("no", "decodable").collect()}
    assert got == {i: ok for i, (_, ok, _) in enumerate(MESSAGES)}


def test_usable_events(messages):
    columns = ["event_id", "account_id", "kind", "station_id", "amount_cents", "event_time"]
    rows = topic.valid_json_events(messages).select("no", *columns).collect()
    assert {r["no"]: tuple(r[1:]) for r in rows} == {i: e for i, (_, _, e) in enumerate(MESSAGES) if e is not None}


def test_one_good_field_is_enough_for_jobs_that_need_only_it(messages):
    rows = topic.parse_json_payload(messages).select("no", "event_id", "event_time").collect()
    by_no = {r["no"]: r for r in rows}
    assert by_no[7]["event_time"] == AT and by_no[8]["event_id"] == 1
    assert by_no[14]["event_id"] is None


def test_decoding_is_small_enough_to_be_compiled(messages, capsys):
    """The JVM interprets methods above 8000 bytes, which takes several times as long."""
    topic.parse_json_payload(messages).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


@pytest.mark.parametrize(
    "line, decodable",
    [
        (f"1,2,pay,3,400,{TIME},note", True),
        (f'1,2,pay,,,{TIME},"a ""b"", c"', True),
        ("1,2,pay,3,400,,", True),
        ("1,2,pay,3,400,2025,note", False),
        ("1,2,pay,3,400,10:00:00,note", False),
        (f"1,2,pay,3,x,{TIME},note", False),
        (f"1,2,pay,3,400,{TIME}", False),
        (f"1,2,pay,3,400,{TIME},".encode() + b"\xff", False),
        (None, False),
    ],
)
def test_csv_lines(spark, line, decodable):
    value = line if line is None else bytearray(line.encode() if isinstance(line, str) else line)
    messages = spark.createDataFrame([(value,)], "msg_value binary")
    assert topic.parse_csv_payload(messages).first().decodable is decodable
