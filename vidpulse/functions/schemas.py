"""Schemas of the stored tables and of the logs the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

METADATA_TYPE = T.StructType([
    T.StructField("browser", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("referrer", T.StringType()),
])

# The nine typed fields of an interaction event, in schema order.
EVENT_FIELDS = [
    T.StructField("video_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("watch_time", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("playback_quality", T.StringType()),
    T.StructField("metadata", METADATA_TYPE),
]
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS]
RAW_EVENTS_SCHEMA = T.StructType(EVENT_FIELDS)

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

METRIC_UPDATES_SCHEMA = T.StructType([
    T.StructField("op_id", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("op_time", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("ttl_seconds", T.IntegerType()),
])

API_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("is_error", T.BooleanType()),
])

HOURLY_METRICS_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("unique_views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("total_watch_time", T.DoubleType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("countries_reached", T.LongType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("avg_watch_time", T.DoubleType()),
])

BATCH_MEASURES_TYPE = T.StructType([
    T.StructField("unique_views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("total_watch_time", T.DoubleType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("countries_reached", T.LongType()),
    T.StructField("device_breakdown", T.MapType(T.StringType(), T.LongType())),
    T.StructField("quality_breakdown", T.MapType(T.StringType(), T.LongType())),
    T.StructField("engagement_rate", T.DoubleType()),
])
BATCH_MEASURES = [f.name for f in BATCH_MEASURES_TYPE.fields]

BATCH_METRICS_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("metrics", BATCH_MEASURES_TYPE),
])

# The typed live-metrics record the service reads, in record order.
RECORD_LONG_FIELDS = ["views", "likes", "unique_users", "countries_reached"]
RECORD_FIELDS = ["views", "likes", "watch_time", "unique_users", "countries_reached",
                 "engagement_rate", "avg_watch_time"]

LIVE_STATE_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("expires_at", T.TimestampType()),
])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("error", T.StringType()),
])
