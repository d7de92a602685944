"""Stream jobs run to the end of a data folder's logs, and their final tables.

Each function starts its job with an available-now trigger over the folder's
log, in a fresh workspace (tables and checkpoint) below the shared folder,
waits for it, and reads back the job's final table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA, RECORD_FIELDS
from vidpulse.operators import engagement, ingest, ranking
from vidpulse.session import new_workspace, report
from vidpulse.sources import event_store
from vidpulse.sources.tables import event_messages
from vidpulse.streaming import compaction, jobs, sinks, sources


def _workspace(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_workspace(spark, label)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


@report
def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log read as a stream with a declared schema, unchanged."""
    out, ck = _workspace(spark, "read-stream")
    sinks.run_to_end(jobs.read_event_stream(sources.message_stream(spark, data_dir), out, ck))
    return sinks.read_table(spark, out, MESSAGE_SCHEMA)


@report
def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events after ingesting the whole message stream (dead letters beside them)."""
    out, ck = _workspace(spark, "ingest")
    sinks.run_to_end(jobs.ingest_event_stream(sources.message_stream(spark, data_dir), out, ck))
    return jobs.read_ingested(spark, out).select("message_id", *EVENT_COLUMNS, "event_date")


@report
def hourly_backfill_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose metrics were rebuilt with events recovered from stored dead letters.

    The message stream is ingested and its hourly metrics are stored first.  Then
    optional fields that break their rules count as absent.
    """
    out, ck = _workspace(spark, "backfill")
    sinks.run_to_end(jobs.ingest_event_stream(sources.message_stream(spark, data_dir), out, ck))
    event_store.save_hourly_metrics(spark, engagement.hourly_metrics(jobs.read_ingested(spark, out)), out)
    return jobs.recover_dead_letters(spark, out)


@report
def hourly_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly metrics table kept by the stream, after the whole log."""
    out, ck = _workspace(spark, "hourly-stream")
    events = jobs.valid_event_stream(sources.message_stream(spark, data_dir))
    sinks.run_to_end(jobs.hourly_metrics_stream(events, out, ck))
    return event_store.read_hourly_metrics(spark, out)


def window_stream(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Live records of all sliding windows of the message stream, and the valid events behind them."""
    out, ck = _workspace(spark, "windows")
    events = jobs.valid_event_stream(sources.message_stream(spark, data_dir))
    sinks.run_to_end(jobs.realtime_metrics_stream(events, out, ck))
    return jobs.read_all_windows(spark, out), jobs.read_window_events(spark, out)


@report
def realtime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding five-minute live records of the message stream."""
    return window_stream(spark, data_dir)[0]


@report
def approx_realtime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window live records with sketch-estimated users and countries."""
    out, ck = _workspace(spark, "approx-realtime")
    events = jobs.valid_event_stream(sources.message_stream(spark, data_dir))
    sinks.run_to_end(jobs.realtime_metrics_stream(events, out, ck, exact=False))
    return jobs.read_approx_windows(spark, out)


@report
def sliding_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event in each of its sliding windows, numbered within the group."""
    out, ck = _workspace(spark, "groups")
    events = ingest_typed_stream(spark, data_dir)
    sinks.run_to_end(jobs.sliding_event_groups_stream(events, out, ck))
    schema = spark.createDataFrame([], (
        "window_start timestamp, window_end timestamp, video_id string, message_id bigint, "
        "event_timestamp timestamp, event_type string, user_id string, watch_time double, "
        "country_code string, device_type string, playback_quality string, "
        "metadata struct<browser:string,os:string,referrer:string>")).schema
    return jobs.number_groups(sinks.read_table(spark, out, schema))


@report
def ingest_typed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.typed_events(ingest.check_messages(sources.message_stream(spark, data_dir)))


@report
def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows of every sliding five-minute window of the request stream."""
    out, ck = _workspace(spark, "monitor-stream")
    sinks.run_to_end(jobs.monitor_stream(sources.request_stream(spark, data_dir), out, ck))
    return jobs.read_monitor(spark, out)


@report
def live_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's live record left by the stream job: its newest window's record."""
    out, ck = _workspace(spark, "live-metrics")
    for query in jobs.live_metrics_stream(sources.message_stream(spark, data_dir), out, ck):
        sinks.run_to_end(query)
    return jobs.read_live_records(spark, out).select("video_id", "window_end", *RECORD_FIELDS)


@report
def trending_from_stream(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top n of the live records the stream leaves behind, by engagement rate."""
    return ranking.top_videos(live_metrics_stream(spark, data_dir), n)


@report
def for_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """User logic per micro-batch (here: events per type and day), written by batch id."""
    out, ck = _workspace(spark, "for-each-batch")

    def count_types(events: DataFrame, batch_id: int) -> None:
        counts = events.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))
        sinks.write_batch(counts, out, batch_id)

    sinks.run_to_end(jobs.for_each_batch(sources.message_stream(spark, data_dir), count_types, ck))
    schema = spark.createDataFrame([], "event_date date, event_type string, events bigint").schema
    return sinks.read_table(spark, out, schema, keep_batch=True)


@report
def stream_event_buffer(spark: SparkSession, data_dir: str, window_seconds: int = 300) -> DataFrame:
    """The recent-event buffer the stream leaves behind after the whole log."""
    out, ck = _workspace(spark, "buffer")
    sinks.run_to_end(jobs.stream_event_buffer(sources.message_stream(spark, data_dir), out, ck, window_seconds))
    return jobs.read_buffer(spark, out, window_seconds)


@report
def live_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live state the update stream leaves behind after the whole log."""
    out, ck = _workspace(spark, "live-state")
    sinks.run_to_end(jobs.live_state_stream(sources.update_stream(spark, data_dir), out, ck))
    return jobs.read_live_state(spark, out)


def stream_in_order(messages: DataFrame, path: str, batches: int, start: Callable[[], list[StreamingQuery]]) -> None:
    """Let streams read a log in as many batches of about equal size, in order of publishing.

    Each share of the log is added to the folder and streamed whole before the next
    is written, however many files it takes.
    """
    timed = messages.withColumn("_published", F.unix_micros("publish_time").cast("double"))
    bounds = timed.approxQuantile("_published", [i / batches for i in range(1, batches)], 0.001)
    for low, high in zip([float("-inf"), *bounds], [*bounds, float("inf")]):
        share = timed.where((F.col("_published") > low) & (F.col("_published") <= high))
        share.drop("_published").write.mode("append").parquet(path)
        for query in start():
            sinks.run_to_end(query)


def start_table_streams(spark: SparkSession, messages: str, root: str) -> list[StreamingQuery]:
    """The streams that keep the live, hourly and buffer tables below a folder; new messages are one batch."""
    log = sources.message_stream(spark, messages, "*.parquet")
    out, ck = (lambda name: os.path.join(root, name)), (lambda name: os.path.join(root, "checkpoints", name))
    return [*jobs.live_metrics_stream(log, out("live"), ck("live")),
            jobs.hourly_metrics_stream(jobs.valid_event_stream(log), out("hourly"), ck("hourly")),
            jobs.stream_event_buffer(log, out("buffer"), ck("buffer"))]


@report
def compact_stream_tables(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Rows and files of the tables that the streams keep, once compacted.

    The message log is streamed in several batches first, in order of publishing.
    """
    root = new_workspace(spark, "compaction")
    log = os.path.join(root, "messages")
    stream_in_order(event_messages(spark, data_dir), log, batches, lambda: start_table_streams(spark, log, root))
    tables = compaction.stream_tables(spark, *(os.path.join(root, name) for name in ("live", "hourly", "buffer")))
    return spark.createDataFrame(compaction.compact_all(tables), "table_name string, rows bigint, files_before bigint, files_after bigint")


@report
def late_event_drops(spark: SparkSession, data_dir: str, delay_seconds: int = 0, batches: int = 6) -> DataFrame:
    """Events that reached the window stream after one of their windows had closed.

    The message log is streamed in several batches, in order of publishing.
    """
    out, ck = _workspace(spark, "late-events")
    log, windows = os.path.join(out, "messages"), os.path.join(out, "windows")

    def start() -> list[StreamingQuery]:
        events = jobs.valid_event_stream(sources.message_stream(spark, log, "*.parquet"))
        return [jobs.realtime_metrics_stream(events, windows, ck, delay_seconds=delay_seconds)]

    stream_in_order(event_messages(spark, data_dir), log, batches, start)
    return jobs.read_late_events(spark, windows)
