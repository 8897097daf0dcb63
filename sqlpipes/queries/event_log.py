"""One typed event log fed by both topics, and what is published from it.

The stream only decodes: each micro-batch is written into a partition of its own, so a replayed batch replaces what the
failed attempt wrote, and no state is kept. Which copy of an event counts, and which taps follow each other, is decided
when the log is read, over everything that has arrived. Late events therefore count like all others, and neither
arrival order nor batch size changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.operators.joins import asof_join
from sqlpipes.operators.ordered import with_neighbours
from sqlpipes.operators.sizing import small_side
from sqlpipes.queries.event_reports import EVENT_ORDER, EVENTS_SQL, segment
from sqlpipes.session import prepare
from sqlpipes.sources import topic
from sqlpipes.sources.files import file_sink, read_batches, write_batch
from sqlpipes.sources.tables import read_table
from sqlpipes.streaming import runner

COORDINATES = ["topic", "kafka_partition", "msg_offset"]
LOG_COLUMNS = [
    *COORDINATES, "msg_ts", "event_id", "account_id", "kind", "station_id", "amount_cents", "event_time", "decodable",
]


def log_events(spark: SparkSession, source_dir: str, run: runner.Run, max_files_per_trigger: int | None = None) -> None:
    """Decode all messages that ``run`` has not seen into its event log; undecodable ones also go to quarantine."""
    prepare(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        js = topic.parse_json_payload(batch.where(F.col("topic") == topic.JSON_TOPIC)).select(*LOG_COLUMNS)
        lines = topic.parse_csv_payload(batch.where(F.col("topic") == topic.CSV_TOPIC)).select(*LOG_COLUMNS)
        parsed = js.unionByName(lines).cache()
        try:
            write_batch(parsed.where(~F.col("decodable")).select(*COORDINATES), batch_id, run.sink("quarantine"))
            write_batch(parsed.where(topic.usable_event()), batch_id, run.sink("event_log"))
        finally:
            parsed.unpersist()

    stream = topic.message_stream(spark, source_dir, max_files_per_trigger)
    runner.run_available_now(stream.writeStream.foreachBatch(write), run.checkpoint)


def logged_events(
    spark: SparkSession, data_dir: str, run: runner.Run, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The JSON topic's events, each once, after ``run`` has read what is new; other messages are skipped.

    For jobs whose result depends on the order of events. An event may be late by any time: results are made from the
    log, so they neither lose it nor depend on how the topic was delivered.
    """
    prepare(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(topic.valid_json_events(batch).select(*LOG_COLUMNS), batch_id, run.sink("event_log"))

    stream = topic.message_stream(spark, data_dir, max_files_per_trigger)
    runner.run_available_now(stream.writeStream.foreachBatch(write), run.checkpoint)
    return json_events(spark, run)


def quarantine(spark: SparkSession, run: runner.Run) -> DataFrame:
    """Coordinates of the messages that could not be decoded, once each however often they were delivered."""
    return read_batches(spark, run.sink("quarantine")).select(*COORDINATES).distinct()


def json_events(spark: SparkSession, run: runner.Run) -> DataFrame:
    """The JSON topic's events in the log of ``run``, each once, as its earliest message."""
    log = read_batches(spark, run.sink("event_log"))
    return topic.earliest_per_key(log.where(F.col("topic") == topic.JSON_TOPIC), "event_id")


def priced_trips(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Taps paired into trips, with the fare valid at the entry station when the trip began.

    A tap-in whose account's next tap is a tap-out forms a complete trip with it; any other tap is a trip alone.
    Neighbouring taps are found in hourly segments of each account, so a busy account is not one task.
    """
    taps = events.where(F.col("kind").isin("tap_in", "tap_out")).select(
        "event_id", "account_id", "kind", "station_id", "event_time"
    )
    near = with_neighbours(taps, "account_id", EVENT_ORDER, ["kind", "station_id", "event_time"], segment())
    enters = F.col("kind") == "tap_in"
    complete = enters & F.coalesce(F.col("next_kind") == "tap_out", F.lit(False))
    exits_trip = ~enters & F.coalesce(F.col("prev_kind") == "tap_in", F.lit(False))
    trips = near.where(~exits_trip).select(
        F.col("event_id").alias("trip_id"),
        "account_id",
        F.when(complete, "complete").when(enters, "no_exit").otherwise("no_entry").alias("status"),
        F.when(enters, F.col("station_id")).alias("entry_station"),
        F.when(enters, F.col("event_time")).alias("entry_time"),
        F.when(complete, F.col("next_station_id")).when(~enters, F.col("station_id")).alias("exit_station"),
        F.when(complete, F.col("next_event_time")).when(~enters, F.col("event_time")).alias("exit_time"),
    )
    versions = fares.select(F.col("station_id").alias("entry_station"), "valid_from", "fare_cents").dropDuplicates(
        ["entry_station", "valid_from"]
    )
    return asof_join(trips, versions, "entry_station", "entry_time", "valid_from").select(*trips.columns, "fare_cents")


def station_day_ledger(
    spark: SparkSession, data_dir: str, run: runner.Run | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each station's daily events, riders, taps, pays and revenue, from the events of both topics.

    Events without a station form a row of their own each day. Resumes on an earlier ``run``.
    """
    run = run or runner.new_run(spark, "station_day_ledger")
    log_events(spark, data_dir, run, max_files_per_trigger)
    log = read_batches(spark, run.sink("event_log")).where("decodable")
    first = topic.earliest_per_key(log, "event_id", ["msg_ts", *COORDINATES])
    events = first.select(
        "event_id", "account_id", "kind", "station_id", "amount_cents", "event_time",
        F.to_date("event_time").alias("event_date"),
    )
    file_sink(events, run.sink("events"), ["event_date"], mode="overwrite")
    pay = F.col("kind") == "pay"
    days = (
        spark.read.schema(events.schema).parquet(run.sink("events"))
        .groupBy("event_date", "station_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("account_id").alias("riders"),
            F.count(F.when(F.col("kind").isin("tap_in", "tap_out"), 1)).alias("taps"),
            F.count(F.when(pay, 1)).alias("pays"),
            F.coalesce(F.sum(F.when(pay, F.col("amount_cents"))), F.lit(0)).alias("revenue_cents"),
        )
    )
    zones = small_side(read_table(spark, data_dir, "stations").select("station_id", "zone"))
    ledger = days.join(zones, "station_id", "left").select(
        "event_date", "station_id", "zone", "events", "riders", "taps", "pays", "revenue_cents"
    )
    file_sink(ledger, run.output, mode="overwrite")
    return spark.read.schema(ledger.schema).parquet(run.output)


TRIP_FARES_SQL = EVENTS_SQL + """
, taps AS (
  SELECT *, lead(kind) OVER w AS next_kind, lag(kind) OVER w AS prev_kind, lead(station_id) OVER w AS next_station,
         lead(event_time) OVER w AS next_time
  FROM events WHERE kind IN ('tap_in', 'tap_out') WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id)
), trips AS (
  SELECT event_id AS trip_id, account_id, 'complete' AS status, station_id AS entry_station, event_time AS entry_time,
         next_station AS exit_station, next_time AS exit_time
  FROM taps WHERE kind = 'tap_in' AND next_kind = 'tap_out'
  UNION ALL
  SELECT event_id, account_id, 'no_exit', station_id, event_time, NULL, NULL
  FROM taps WHERE kind = 'tap_in' AND next_kind IS DISTINCT FROM 'tap_out'
  UNION ALL
  SELECT event_id, account_id, 'no_entry', NULL, NULL, station_id, event_time
  FROM taps WHERE kind = 'tap_out' AND prev_kind IS DISTINCT FROM 'tap_in'
), v AS (SELECT DISTINCT station_id, valid_from, fare_cents FROM fare_versions)
SELECT trips.*, v.fare_cents
FROM trips ASOF LEFT JOIN v ON v.station_id = trips.entry_station AND trips.entry_time >= v.valid_from
"""
