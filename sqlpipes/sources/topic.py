"""Message topics: decoding event payloads into typed rows.

A topic table holds one row per delivered record: ``topic``,
``kafka_partition``, ``msg_offset``, ``msg_key``, ``msg_value`` (bytes) and
``msg_ts``. Two payload formats carry ride events: a JSON object per message
and one CSV line per message. Decoding is done with built-in expressions
(``from_json`` with a corrupt-record column, and an anchored regular
expression for CSV) so it stays inside whole-stage code generation.

Delivery is at least once: a record can arrive twice under the same
(topic, kafka_partition, msg_offset), and a producer retry re-sends a payload
under a new offset. An event counts once, as its earliest message in
(msg_ts, kafka_partition, msg_offset) order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sqlpipes.session import bound_shuffles
from sqlpipes.sources.tables import few_splits, read_table, spread_scan, stream_table

JSON_TOPIC = "rides.events.v1"
CSV_TOPIC = "rides.events.csv"
TOPIC_TABLE = "topic_messages"

# Payload fields of the JSON topic and their types. "5" is no number and 5 is no text. ``props`` is kept as JSON text.
JSON_FIELDS = {
    "event_id": "bigint",
    "account_id": "bigint",
    "kind": "string",
    "station_id": "int",
    "amount_cents": "bigint",
    "event_time": "timestamp",
    "device": "string",
}
# Variants keep the type each value was written with, but take several times as long as plain columns. These tell as much
# unless a number is amiss, which makes the record corrupt, or a text could have been written as something else.
EVENT_JSON_SCHEMA = ", ".join(f"{name} variant" for name in JSON_FIELDS) + ", props string, _corrupt_record string"
_PLAIN_TYPES = {name: "string" if type_name == "timestamp" else type_name for name, type_name in JSON_FIELDS.items()}
_PLAIN_SCHEMA = ", ".join(f"{name} {t}" for name, t in _PLAIN_TYPES.items()) + ", props string, _corrupt_record string"
_MAYBE_NO_TEXT = r'^([-+0-9"\[{]|(true|false)$)'
# An ISO-8601 time begins with a calendar date; Spark's own parser also takes a bare year or time of day.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Field order of one CSV line of the CSV topic.
CSV_FIELDS = [
    ("event_id", "bigint"),
    ("account_id", "bigint"),
    ("kind", "string"),
    ("station_id", "int"),
    ("amount_cents", "bigint"),
    ("event_time", "timestamp"),
    ("note", "string"),
]
# One CSV field: double-quoted with "" for a quote inside, or unquoted
# without commas or quotes.
_CSV_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'
CSV_LINE_PATTERN = "^" + ",".join([_CSV_FIELD] * len(CSV_FIELDS)) + "$"

ARRIVAL_ORDER = ["msg_ts", "kafka_partition", "msg_offset"]

EVENT_COLUMNS = [
    "event_id",
    "account_id",
    "kind",
    "station_id",
    "amount_cents",
    "event_time",
    "device",
    "props",
]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch read of the topic table, spread over all cores before decoding."""
    return spread_scan(read_table(spark, data_dir, TOPIC_TABLE))


def message_schema(spark: SparkSession, data_dir: str):
    """The topic table's schema, read from the file footers."""
    return read_table(spark, data_dir, TOPIC_TABLE).schema


def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Streaming read of the topic table.

    When the table scans in fewer splits than there are cores (one large
    row group, say), each micro-batch is spread over all cores before
    decoding, as in the batch read.
    """
    stream = stream_table(spark, data_dir, TOPIC_TABLE, max_files_per_trigger)
    cores = few_splits(read_table(spark, data_dir, TOPIC_TABLE))
    return stream.repartition(cores) if cores else stream


def normalize_kind(col: Column) -> Column:
    """Kinds arrive mis-cased or padded; compare them trimmed and lower-cased."""
    return F.lower(F.trim(col))


def decode_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add column ``name`` holding ``value``, computed once per row.

    Catalyst pushes a filter through a projection by copying the projected
    expression into the filter, so a filter on decoded fields would decode
    each message once per field it names, and below any repartition, in the
    scan task. The value is therefore produced by a generator (the single
    element of an exploded array): a filter on generated columns stays above
    the generator, while filters on the input columns still reach the scan.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _typed(field: Column, type_name: str) -> Column:
    """A variant's value if it was written with the declared type, else NULL."""
    written = F.schema_of_variant(field)
    if type_name == "timestamp":
        text = F.try_variant_get(field, "$", "string")
        return F.when((written == "STRING") & text.rlike(_ISO_DATE), F.try_to_timestamp(text))
    wanted = "STRING" if type_name == "string" else "BIGINT"
    return F.when(written == wanted, F.try_variant_get(field, "$", type_name))


def parse_json_payload(msgs: DataFrame) -> DataFrame:
    """Decode ``msg_value`` as an event JSON object.

    Adds the payload fields, NULL where absent or of another type than declared, and two flags: ``is_object``, the
    value is UTF-8 text of a JSON object, and ``decodable``, all of its fields have their declared types too. Without
    an object every field is NULL.
    """
    text = F.col("msg_value").cast("string")
    plain = F.when(F.is_valid_utf8(text), F.from_json(text, _PLAIN_SCHEMA, _JSON_OPTIONS))
    j = decode_once(msgs, plain, "_plain")
    doubts = [F.col("_plain._corrupt_record").isNotNull()]
    for name, type_name in JSON_FIELDS.items():
        if type_name == "string":
            doubts.append(F.coalesce(F.col(f"_plain.{name}").rlike(_MAYBE_NO_TEXT), F.lit(False)))
        elif type_name == "timestamp":
            doubts.append(F.coalesce(~F.col(f"_plain.{name}").rlike(_ISO_DATE), F.lit(False)))
    j = decode_once(j, F.when(reduce(Column.__or__, doubts), F.from_json(text, EVENT_JSON_SCHEMA, _JSON_OPTIONS)), "_j")
    # In a step of its own, which keeps the generated code of each small enough to be compiled.
    j = decode_once(j, F.when(F.col("_j").isNotNull(), _variant_fields()), "_strict")
    # Spark judges a table's size by the widths of its columns, and takes variants for very wide. A projection that
    # drops them would make all events look small enough to broadcast; the last generator drops them without that.
    return decode_once(j, F.coalesce("_strict", _plain_fields()), "_event").select(*msgs.columns, "_event.*")


def _plain_fields() -> Column:
    """The fields and flags of a message whose plain columns leave no doubt about the types it was written with."""
    is_object = F.col("_plain").isNotNull() & F.col("_plain._corrupt_record").isNull()
    typed = {name: F.col(f"_plain.{name}") for name in JSON_FIELDS}
    decodable = is_object
    for name, type_name in JSON_FIELDS.items():
        if type_name == "timestamp":
            typed[name] = F.try_to_timestamp(typed[name])
            decodable = decodable & (F.col(f"_plain.{name}").isNull() | typed[name].isNotNull())
    return _event_fields(typed, F.col("_plain.props"), is_object, decodable)


def _variant_fields() -> Column:
    """The fields and flags of a message read as variants."""
    is_object = F.col("_j").isNotNull() & F.col("_j._corrupt_record").isNull()
    typed = {name: _typed(F.col(f"_j.{name}"), type_name) for name, type_name in JSON_FIELDS.items()}
    decodable = is_object
    for name, value in typed.items():
        absent = F.coalesce(F.schema_of_variant(F.col(f"_j.{name}")), F.lit("VOID")) == "VOID"
        decodable = decodable & (absent | value.isNotNull())
    return _event_fields(typed, F.col("_j.props"), is_object, decodable)


def _event_fields(typed: dict[str, Column], props: Column, is_object: Column, decodable: Column) -> Column:
    typed = typed | {"kind": normalize_kind(typed["kind"])}
    return F.struct(
        *[F.when(is_object, value).alias(name) for name, value in typed.items()],
        F.when(is_object & props.startswith("{"), props).alias("props"),
        is_object.alias("is_object"),
        (decodable & (props.isNull() | props.startswith("{"))).alias("decodable"),
    )


def usable_event() -> Column:
    """Whether a decoded JSON message carries an event: integer ids, a kind and a time; other fields may be amiss."""
    return (
        F.col("event_id").isNotNull()
        & F.col("account_id").isNotNull()
        & F.col("kind").isNotNull()
        & F.col("event_time").isNotNull()
    )


def valid_json_events(msgs: DataFrame) -> DataFrame:
    """Messages of the JSON topic that carry a usable event; all other messages are skipped."""
    return parse_json_payload(msgs.where(F.col("topic") == JSON_TOPIC)).where(usable_event())


def earliest_per_key(df: DataFrame, key: str | list[str], order: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row that is first in ``order`` (arrival order by default).

    Expressed as ``row_number() = 1`` over the key so that Catalyst can
    prune every column the caller does not use; the shuffle is on the key,
    which is close to unique for events, so no task holds a hot group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = order or ARRIVAL_ORDER
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated event table of the JSON topic, one row per event_id.

    Columns: event_id, account_id, kind, station_id, amount_cents,
    event_time, device, props and the arrival columns of the kept message.
    """
    bound_shuffles(spark, read_table(spark, data_dir, TOPIC_TABLE).count())
    valid = valid_json_events(messages(spark, data_dir))
    kept = valid.select(*EVENT_COLUMNS, "topic", *ARRIVAL_ORDER)
    return earliest_per_key(kept, "event_id")


def parse_csv_payload(msgs: DataFrame) -> DataFrame:
    """Decode ``msg_value`` as one CSV line of seven fields.

    A line decodes when it is UTF-8 text, has exactly seven fields, every quote is closed
    and every non-empty field converts to its type; a time begins with a date. An empty unquoted field
    is NULL; a quoted field keeps its text with ``""`` turned into ``"``.
    Adds the typed fields plus ``decodable``.
    """
    line = F.col("msg_value").cast("string")
    fields = F.struct(
        line.rlike(CSV_LINE_PATTERN).alias("ok_shape"),
        *[F.regexp_extract(line, CSV_LINE_PATTERN, i).alias(f"raw{i}") for i in range(1, len(CSV_FIELDS) + 1)],
    )
    df = decode_once(msgs, fields, "_csv")
    texts = {}
    for i, (name, _) in enumerate(CSV_FIELDS, start=1):
        raw = F.col(f"_csv.raw{i}")
        texts[name] = (
            F.when(raw.startswith('"'), F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"'))
            .when(raw == "", F.lit(None).cast("string"))
            .otherwise(raw)
        )
    converted = []
    for name, typ in CSV_FIELDS:
        txt = texts[name]
        if typ == "string":
            val = txt
        elif typ == "timestamp":
            val = F.when(txt.rlike(_ISO_DATE), F.try_to_timestamp(txt))
        else:
            val = txt.try_cast(typ)
        converted.append((name, txt, val))
    ok = F.col("msg_value").isNotNull() & F.is_valid_utf8(F.col("msg_value").cast("string")) & F.col("_csv.ok_shape")
    for name, txt, val in converted:
        ok = ok & (txt.isNull() | val.isNotNull())
    out = df.select(
        *msgs.columns,
        *[(normalize_kind(val) if name == "kind" else val).alias(name) for name, _, val in converted],
        F.coalesce(ok, F.lit(False)).alias("decodable"),
    )
    return out


def csv_sixth_field_time() -> Column:
    """The event time in the sixth field of a CSV line, read leniently.

    Only the first six fields need to be well formed; NULL when that field
    is missing or is not a timestamp.
    """
    prefix = "^" + ",".join([_CSV_FIELD] * 6) + "(,|$)"
    raw = F.regexp_extract(F.col("msg_value").cast("string"), prefix, 6)
    return F.try_to_timestamp(F.when(raw != "", raw))


def valid_csv_events(msgs: DataFrame) -> DataFrame:
    parsed = parse_csv_payload(msgs.where(F.col("topic") == CSV_TOPIC))
    return parsed.where("decodable")


__all__ = [
    "JSON_TOPIC",
    "CSV_TOPIC",
    "EVENT_JSON_SCHEMA",
    "CSV_FIELDS",
    "CSV_LINE_PATTERN",
    "ARRIVAL_ORDER",
    "messages",
    "message_schema",
    "message_stream",
    "parse_json_payload",
    "usable_event",
    "valid_json_events",
    "earliest_per_key",
    "events",
    "parse_csv_payload",
    "csv_sixth_field_time",
    "valid_csv_events",
]
