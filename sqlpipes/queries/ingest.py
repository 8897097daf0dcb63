"""Ingest jobs: decode a topic into a typed event table partitioned by day.

The topic is read as a stream with its declared schema. Every micro-batch
is split into decodable and undecodable messages; the undecodable ones and
NULL values go to a quarantine table with their coordinates (topic,
kafka_partition, msg_offset). Decoded rows that break the NOT NULL columns
are dropped. Each event is written once, from its earliest message: copies
inside a batch are reduced by arrival order, and copies of events already
in the table are removed by an anti-join restricted to the days the batch
touches, which also makes a replayed batch write nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlpipes.operators.conform import conform
from sqlpipes.session import prepare
from sqlpipes.sources import topic
from sqlpipes.sources.files import BATCH_COL, read_batches, write_batch
from sqlpipes.streaming import runner

REQUIRED = ["event_id", "account_id", "kind", "event_time"]
JSON_COLUMNS = ["event_id", "account_id", "kind", "station_id", "amount_cents", "event_time", "device", "props"]
CSV_COLUMNS = ["event_id", "account_id", "kind", "station_id", "amount_cents", "event_time", "note"]
QUARANTINE_COLUMNS = ["topic", "kafka_partition", "msg_offset"]


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def ingest_batch(parse, columns: list[str], table: str, quarantine: str):
    """A ``foreachBatch`` function decoding one micro-batch into ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Without the raw messages, which are the larger part of a batch and have been decoded.
        needed = dict.fromkeys(QUARANTINE_COLUMNS + columns + topic.ARRIVAL_ORDER + ["decodable"])
        parsed = parse(batch).select(*needed).cache()
        try:
            bad = parsed.where(~F.col("decodable")).select(*QUARANTINE_COLUMNS).distinct()
            if _table_exists(spark, quarantine):
                earlier = read_batches(spark, quarantine, StructType(bad.schema.fields[:])).where(F.col(BATCH_COL) != batch_id)
                bad = bad.join(earlier.select(*QUARANTINE_COLUMNS), QUARANTINE_COLUMNS, "left_anti")
            write_batch(bad, batch_id, quarantine)
            good = conform(parsed.where("decodable"), columns + topic.ARRIVAL_ORDER, REQUIRED)
            first = topic.earliest_per_key(good, "event_id").drop(*topic.ARRIVAL_ORDER)
            rows = first.withColumn("event_date", F.to_date("event_time"))
            if _table_exists(spark, table):
                # As literals, the days of the batch prune the table to their partitions.
                days = [r[0] for r in rows.select("event_date").distinct().collect()]
                existing = spark.read.schema(rows.schema).parquet(table).where(F.col("event_date").isin(days)).select("event_date", "event_id")
                rows = rows.join(existing, ["event_date", "event_id"], "left_anti")
            rows.write.mode("append").partitionBy("event_date").parquet(table)
        finally:
            parsed.unpersist()

    return write


def run_ingest(
    spark: SparkSession, data_dir: str, name: str, topic_name: str, parse, columns: list[str],
    run: runner.Run | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest all messages that a new run, or the earlier ``run`` it resumes, has not seen."""
    prepare(spark)
    run = run or runner.new_run(spark, name)
    msgs = topic.message_stream(spark, data_dir, max_files_per_trigger).where(F.col("topic") == topic_name)
    w = msgs.writeStream.foreachBatch(ingest_batch(parse, columns, run.output, run.sink("quarantine")))
    runner.run_available_now(w, run.checkpoint)
    return spark.read.parquet(run.output).select(*columns, "event_date")


def ingest_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON topic decoded into a typed event table partitioned by event_date."""
    return run_ingest(spark, data_dir, "ingest_json_topic", topic.JSON_TOPIC, topic.parse_json_payload, JSON_COLUMNS)


def ingest_csv_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV topic decoded into the same typed event table, with its note."""
    return run_ingest(spark, data_dir, "ingest_csv_topic", topic.CSV_TOPIC, topic.parse_csv_payload, CSV_COLUMNS)
