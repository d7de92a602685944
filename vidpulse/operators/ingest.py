"""From delivered message bodies to typed events and dead letters.

``check_messages`` runs the decode-and-validate helper once per delivery and
keeps every delivery; the other operators are projections and filters of its
result, so each one works on a batch DataFrame and on a streaming one alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.schemas import EVENT_COLUMNS
from vidpulse.functions.validation import decode_and_check, decode_leniently, metadata_struct

RANGE_ERROR = "event_timestamp:range"
DECODE_ERRORS = ["$:utf8", "$:json"]


def check_messages(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Every delivery with its decoded text, first error and typed event fields.

    ``lenient`` takes optional fields that break their rules as absent.
    Columns: message_id, publish_time, data, text, decode_error, schema_error,
    error (the dead-letter code), valid, the nine event fields and event_date.
    """
    checked = messages.select("message_id", "publish_time", "data",
                              (decode_leniently if lenient else decode_and_check)(F.col("data")).alias("c"))
    c = F.col("c")
    error = c["error"]
    event_ts = F.timestamp_seconds(c["epoch_seconds"])
    return checked.select(
        "message_id", "publish_time", "data",
        c["text"].alias("text"),
        F.when(error.isin(*DECODE_ERRORS), error).alias("decode_error"),
        F.when(error != RANGE_ERROR, error).alias("schema_error"),
        error.alias("error"),
        error.isNull().alias("valid"),
        c["video_id"].alias("video_id"),
        event_ts.alias("event_timestamp"),
        c["event_type"].alias("event_type"),
        c["user_id"].alias("user_id"),
        c["watch_time"].alias("watch_time"),
        c["country_code"].alias("country_code"),
        c["device_type"].alias("device_type"),
        c["playback_quality"].alias("playback_quality"),
        metadata_struct(c).alias("metadata"),
        F.to_date(event_ts).alias("event_date"),
    )


def decoded_messages(checked: DataFrame) -> DataFrame:
    """Decoded text of each delivery and its decode error ($:utf8 or $:json)."""
    return checked.select("message_id", "publish_time", "text", F.col("decode_error").alias("error"))


def validated_messages(checked: DataFrame) -> DataFrame:
    """First schema error of each delivery (decode errors included), or NULL."""
    return checked.select("message_id", "publish_time", F.col("schema_error").alias("error"))


def event_times(checked: DataFrame) -> DataFrame:
    """Event time of each schema-valid delivery; out-of-range times give an error."""
    return checked.where(F.col("schema_error").isNull()).select(
        "message_id", "publish_time", F.col("event_timestamp").alias("event_time"), "error")


def valid_deliveries(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("valid")).select("message_id", "publish_time", "data")


def dead_letters(checked: DataFrame) -> DataFrame:
    """Every delivery that cannot become a stored event, with its original bytes."""
    return checked.where(~F.col("valid")).select(
        "message_id", "publish_time", F.col("data").alias("payload"), "error")


def split_flags(checked: DataFrame) -> DataFrame:
    return checked.select("message_id", "publish_time", "valid", "error")


def typed_events(checked: DataFrame, with_message_id: bool = True) -> DataFrame:
    """Valid deliveries as typed events with their UTC event date."""
    cols = (["message_id"] if with_message_id else []) + EVENT_COLUMNS + ["event_date"]
    return checked.where(F.col("valid")).select(*cols)


def dead_letter_summary(dead: DataFrame) -> DataFrame:
    """Failed deliveries and distinct messages per publish hour and error code."""
    return dead.groupBy(F.date_trunc("hour", F.col("publish_time")).alias("hour"), "error").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
    )
