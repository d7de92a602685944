"""The recent-event buffer: each video's distinct events of the last few minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.columns import ts_lit
from vidpulse.functions.schemas import EVENT_COLUMNS
from vidpulse.operators.ordered_scan import Running, prefix_scan


def buffer_order_columns() -> list[Column]:
    """Order of a video's buffered events, all ascending with NULL first: time,
    then every other column (strings compare as bytes), and a NULL metadata
    before one whose members are all NULL."""
    return [
        F.col("event_timestamp"), F.col("event_type"), F.col("user_id"), F.col("watch_time"),
        F.col("country_code"), F.col("device_type"), F.col("playback_quality"),
        F.col("metadata.browser"), F.col("metadata.os"), F.col("metadata.referrer"),
        F.col("metadata").isNotNull(),
    ]


def trailing_event_buffer(events: DataFrame, as_of, window_seconds: float = 300) -> DataFrame:
    """Distinct events with event_timestamp > as_of - w; later events stay.

    Identical rows collapse (at-least-once delivery); rows that differ in any
    column, even in case or blanks, stay apart.
    """
    lower = ts_lit(as_of) - F.expr(f"INTERVAL {float(window_seconds)} SECONDS")
    rows = events.where(F.col("event_timestamp") > lower)
    if "event_date" in events.columns:
        rows = rows.where(F.col("event_date") >= F.to_date(lower))
    return rows.select(*EVENT_COLUMNS).distinct()


def window_events(events: DataFrame, as_of, window_seconds: float = 300) -> DataFrame:
    """The buffer as each video's ordered list: one row per event with its position.

    Positions are a running count along the buffer order, computed by the
    time-bucketed scan, so a video with a large share of recent events is
    numbered by many tasks.
    """
    buffered = trailing_event_buffer(events, as_of, window_seconds)
    names = [f"_order_{i}" for i in range(len(buffer_order_columns()))]
    keyed = buffered.select("*", *[c.alias(n) for c, n in zip(buffer_order_columns(), names)])
    second = F.floor(F.unix_micros("event_timestamp") / F.lit(1_000_000)).cast("long")
    numbered = prefix_scan(keyed, ["video_id"], names, second, [Running("position", "sum", F.lit(1))])
    return numbered.select(
        "video_id", F.col("position").cast("int").alias("position"),
        *[c for c in EVENT_COLUMNS if c != "video_id"])
