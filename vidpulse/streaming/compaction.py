"""Compaction of the tables that the stream jobs keep.

Every micro-batch leaves files of its own, and state, buffer and window tables
also keep superseded rows.  Compacting merges the files and leaves those rows out;
what readers see stays the same, and a stream goes on from the compacted tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.sources import event_store
from vidpulse.streaming import jobs, sinks


class StreamTable(NamedTuple):
    read: Callable[[], DataFrame]
    """What readers of the table get."""
    stored: Callable[[], DataFrame]
    """The stored rows behind it."""
    compact: Callable[[], None]


def _newest_window(rows: DataFrame) -> DataFrame:
    """Per video, the row that readers of the live records take."""
    order = Window.partitionBy("video_id").orderBy(F.desc("window_end"), F.desc(sinks.BATCH_COLUMN))
    return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def stream_tables(spark: SparkSession, live: str, hourly: str, buffer: str) -> dict[str, StreamTable]:
    """The tables in the folders of the live-metrics, hourly-metrics and event-buffer streams."""
    day, published = [("event_date", "date")], [("publish_date", "date")]
    events, dead = (os.path.join(live, "ingest", name) for name in ("raw_events", "dead_letters"))
    windows, state, bodies = os.path.join(live, "windows"), os.path.join(live, "live_state"), os.path.join(buffer, "buffer")

    def table(path: str, schema, read: Callable[[], DataFrame], days=None, keep=None) -> StreamTable:
        return StreamTable(read, lambda: sinks.read_table(spark, path, schema, days, keep_batch=True),
                           lambda: sinks.compact(spark, path, schema, days, keep))

    return {
        "events": table(events, jobs.INGESTED_SCHEMA, lambda: jobs.read_ingested(spark, os.path.join(live, "ingest")), day),
        "dead_letters": table(dead, jobs.DEAD_SCHEMA, lambda: jobs.read_dead_letters(spark, os.path.join(live, "ingest")), published),
        "hourly_metrics": StreamTable(lambda: event_store.read_hourly_metrics(spark, hourly),
                                      lambda: event_store.read_stored(spark, hourly, "hourly_metrics"),
                                      lambda: event_store.compact_hourly_metrics(spark, hourly)),
        "window_metrics": table(windows, jobs.WINDOW_SCHEMA, lambda: jobs.read_windows(spark, windows),
                                keep=lambda rows: sinks.latest_rows(rows, ["window_start", "video_id"], keep_batch=True)),
        "live_state": table(state, jobs.LIVE_RECORD_SCHEMA, lambda: jobs.read_live_records(spark, live), keep=_newest_window),
        "event_buffer": StreamTable(lambda: jobs.read_buffer(spark, buffer),
                                    lambda: sinks.read_table(spark, bodies, jobs.BUFFER_SCHEMA, keep_batch=True),
                                    lambda: jobs.compact_buffer(spark, buffer)),
    }


def compact_all(tables: dict[str, StreamTable]) -> list[tuple[str, int, int, int]]:
    """Compact every table; gives its name, the rows that readers see, and its files before and after."""
    found = []
    for name, table in tables.items():
        before = sinks.file_count(table.stored())
        table.compact()
        found.append((name, table.read().count(), before, sinks.file_count(table.stored())))
    return found
