"""Running streaming queries over a bounded replay of a topic.

A job reads the message table as a stream and runs with the
``availableNow`` trigger: every file present at start is processed, in
micro-batches, and the query stops. Windows and sessions in append mode are
emitted once the event-time watermark passes them, so at the end of a
bounded replay the newest ones are still open. ``bounded_result`` closes them on a
copy of the checkpoint: a control record on a side channel of the stream
carries an event time beyond every window, advances the watermark, and is
dropped before any aggregate sees it. The job's own checkpoint stays as it
was and can be resumed when more input arrives.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sqlpipes.session import prepare, run_folder
from sqlpipes.sources import topic
from sqlpipes.sources.files import copy_folder, make_folder, write_batch

END_TOPIC = "__end_of_input__"
END_TIME = dt.datetime(3000, 1, 1, tzinfo=dt.timezone.utc)


@dataclass
class Run:
    """Folders of one streaming job run: checkpoint, output and control channel."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    def sink(self, name: str) -> str:
        return f"{self.root}/sinks/{name}"


def new_run(spark: SparkSession, name: str) -> Run:
    prepare(spark)
    return Run(run_folder(spark, name))


def await_query(query: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to end, without limit unless ``timeout_s`` is given; raise its error."""
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_available_now(
    writer: DataStreamWriter, checkpoint: str, timeout_s: int | None = None, wall_clock_in: SparkSession | None = None
) -> StreamingQuery:
    """Start ``writer`` on ``checkpoint`` with the availableNow trigger and wait.

    State that expires by the wall clock always asks for one more micro-batch, so a query with such state would never
    end. Give its session as ``wall_clock_in``, and it ends with the last micro-batch that has data.
    """
    start = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start
    if wall_clock_in is None:
        return await_query(start(), timeout_s)
    before = wall_clock_in.conf.get(NO_DATA_BATCHES)
    wall_clock_in.conf.set(NO_DATA_BATCHES, "false")
    try:
        query = start()
    finally:
        wall_clock_in.conf.set(NO_DATA_BATCHES, before)
    return await_query(query, timeout_s)


def message_schema(spark: SparkSession, data_dir: str):
    return topic.message_schema(spark, data_dir)


def control_stream(spark: SparkSession, run: Run, schema) -> DataFrame:
    """The run's side channel, a folder of message files shaped like the topic."""
    return spark.readStream.schema(schema).parquet(run.control)


def with_end(rows: DataFrame, run: Run, schema, ts: str) -> DataFrame:
    """Another stream of the job together with the run's end-of-input record, flagged ``_end``, at its time in ``ts``."""
    ends = control_stream(rows.sparkSession, run, schema).select(F.col("msg_ts").alias(ts), F.lit(True).alias("_end"))
    return rows.withColumn("_end", F.lit(False)).unionByName(ends, allowMissingColumns=True)


def write_end_marker(spark: SparkSession, run: Run, schema) -> None:
    """Put the end-of-input record on the run's control channel."""
    payload = json.dumps(
        {"event_id": -1, "account_id": -1, "kind": "end", "event_time": END_TIME.strftime("%Y-%m-%dT%H:%M:%SZ")}
    ).encode()
    row = {f.name: None for f in schema.fields}
    row.update(topic=END_TOPIC, kafka_partition=-1, msg_offset=-1, msg_value=bytearray(payload), msg_ts=END_TIME)
    spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema).coalesce(1).write.mode(
        "append"
    ).parquet(run.control)


def topic_stream(spark: SparkSession, data_dir: str, run: Run, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message table as a stream, merged with the run's control channel."""
    schema = message_schema(spark, data_dir)
    # The control folder must exist before a file stream can watch it. It stays empty until the end marker, as a copy of
    # the checkpoint reads the last batch again and must not look for files of another run's folder.
    make_folder(spark, run.control)
    msgs = topic.message_stream(spark, data_dir, max_files_per_trigger)
    return msgs.unionByName(control_stream(spark, run, schema))


def is_end(col_topic: Column | None = None) -> Column:
    return (col_topic if col_topic is not None else F.col("topic")) == END_TOPIC


def _usable_events(msgs: DataFrame) -> DataFrame:
    parsed = topic.parse_json_payload(msgs.where((F.col("topic") == topic.JSON_TOPIC) | is_end()))
    return parsed.where(topic.usable_event()).withColumn("_end", is_end()).drop(
        "msg_value", "msg_key", "is_object", "decodable"
    )


def all_events(msgs: DataFrame) -> DataFrame:
    """Usable JSON-topic events of a message stream, each once, however late it arrives.

    For jobs without event-time windows. There is no watermark, because one would drop rows behind it, and a backlog
    read partition by partition is days behind. The ids seen stay in the state store, one small entry per event.
    """
    ev = _usable_events(msgs).dropDuplicates(["event_id"])
    return ev.where(~F.col("_end")).drop("_end")


def stream_events(msgs: DataFrame, delay: str = "3 days", dedup: bool = True) -> DataFrame:
    """Usable JSON-topic events of a message stream, with an event-time watermark; for windowed jobs.

    Events behind the watermark are dropped, as their windows are closed.
    Keeps the end-of-input record (flagged ``_end``) through the watermark so
    it can advance it; callers drop it with ``live``. Copies of an event
    (same ``event_id``) carry the same payload, so the first copy kept by
    the watermark-bounded deduplication has the earliest copy's fields.
    """
    ev = _usable_events(msgs).withWatermark("event_time", delay)
    if dedup:
        ev = ev.dropDuplicatesWithinWatermark(["event_id"])
    return ev


def live(ev: DataFrame, ts: str = "event_time", only: Column | None = None) -> DataFrame:
    """Drop the end-of-input record after it has moved the watermark, and rows for which ``only`` isn't true.

    The predicate names the watermark column ``ts`` on purpose: the
    optimizer pushes filters that do not reference it below the watermark
    node, which would drop the record before it advances the watermark. Where
    no other stateful step stands between, filters that would also drop the record therefore belong into ``only``.
    """
    ended = F.col("_end") & (F.col(ts) >= F.lit(END_TIME))
    return ev.where(~ended if only is None else F.when(~ended, only)).drop("_end")


def bounded_result(
    spark: SparkSession, data_dir: str, name: str, build, run: Run | None = None, timeout_s: int | None = None
) -> DataFrame:
    """Run an append-mode job to the end of its input and return all results, those of open windows included.

    ``build(run)`` makes the streaming result from sources that belong to ``run``. Given an earlier ``run``, the job
    resumes from its checkpoint. The end marker goes through a copy of the checkpoint with an output of its own, so the
    job itself never sees it and can go on when more input arrives.
    """
    run = run or new_run(spark, name)

    out = build(run)
    run_available_now(out.writeStream.format("parquet").option("path", run.output), run.checkpoint, timeout_s)
    closed = spark.read.schema(out.schema).parquet(run.output)
    closing = new_run(spark, f"{name}-end")
    copy_folder(spark, run.checkpoint, closing.checkpoint)
    write_end_marker(spark, closing, message_schema(spark, data_dir))
    # A file sink insists on an output that knows every batch since the first, which the copy's new one doesn't.
    writer = build(closing).writeStream.foreachBatch(lambda rows, batch: write_batch(rows, batch, closing.output))
    run_available_now(writer, closing.checkpoint, timeout_s)
    return closed.unionByName(spark.read.schema(out.schema).parquet(closing.output).select(*out.columns))


def windowed_to_parquet(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build,
    delay: str = "3 days",
    timeout_s: int | None = None,
    max_files_per_trigger: int | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Run an append-mode windowed job over the topic, or resume it on ``run``, and read back its output.

    ``build(events)`` maps the watermarked, deduplicated event stream to the windowed result.
    """

    def stream(on: Run) -> DataFrame:
        return build(stream_events(topic_stream(spark, data_dir, on, max_files_per_trigger), delay))

    return bounded_result(spark, data_dir, name, stream, run, timeout_s)
