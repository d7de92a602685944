"""Validation rules on hand-written bodies (all made up for the test)."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from vidpulse.operators import ingest

BASE = {"video_id": "AAAAAAAAAAA", "event_timestamp": 1704103200, "event_type": "view"}


def body(**changes):
    event = dict(BASE)
    for key, value in changes.items():
        if value is ...:
            event.pop(key)
        else:
            event[key] = value
    return json.dumps(event).encode()


CASES = [
    (body(), None),
    (body(extra="x"), None),
    (body(watch_time=0), None),
    (body(country_code="ZZ"), None),
    (b'{"video_id":"AAAAAAAAAAA","event_timestamp":1704103200.0,"event_type":"view"}', None),
    (b"{bad", "$:json"),
    (b"", "$:json"),
    (b"   ", "$:json"),
    (b"[1]", "$:type"),
    (b"\xff\xfe{}", "$:utf8"),
    (b"\xef\xbb\xbf" + body(), "$:json"),
    (body() + b" x", "$:json"),
    (b"  " + body() + b"\n", None),
    (body(video_id=...), "video_id:required"),
    (body(video_id="example123"), "video_id:pattern"),
    (body(video_id="AAAAAAAAAAA\n"), None),
    (body(video_id="AAAAAAAAAA.A"), "video_id:pattern"),
    (body(video_id=12345678901), "video_id:type"),
    (body(event_timestamp="1704103200"), "event_timestamp:type"),
    (body(event_timestamp=1.5), "event_timestamp:type"),
    (body(event_timestamp=True), "event_timestamp:type"),
    (body(event_timestamp=-1), "event_timestamp:minimum"),
    (body(event_timestamp=99999999999999), "event_timestamp:range"),
    (body(event_type="VIEW"), "event_type:enum"),
    (body(user_id=None), "user_id:type"),
    (body(watch_time=-0.1), "watch_time:minimum"),
    (body(watch_time=True), "watch_time:type"),
    (b'{"video_id":"AAAAAAAAAAA","event_timestamp":1704103200,"event_type":"view","watch_time":NaN}', None),
    (body(country_code="us"), "country_code:pattern"),
    (body(device_type="console"), "device_type:enum"),
    (body(playback_quality="4k"), "playback_quality:enum"),
    (body(metadata={"os": 7}), "metadata.os:type"),
    (body(metadata="x"), "metadata:type"),
    (body(video_id="bad", event_type=...), "event_type:required"),
    (b'{"video_id":"AAAAAAAAAAA","event_timestamp":1,"event_type":"VIEW","event_type":"like"}', None),
]


def test_messages_split_without_loss(spark):
    schema = T.StructType([T.StructField("message_id", T.LongType()),
                           T.StructField("publish_time", T.TimestampType()),
                           T.StructField("data", T.BinaryType())])
    rows = [(i, None, bytearray(d)) for i, (d, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, schema).withColumn("publish_time", F.current_timestamp())
    checked = ingest.check_messages(messages)
    got = {r.message_id: r.error for r in ingest.split_flags(checked).collect()}
    assert got == {i: e for i, (_, e) in enumerate(CASES)}
    valid = ingest.valid_deliveries(checked).count()
    dead = ingest.dead_letters(checked).count()
    assert valid + dead == len(CASES)
    typed = ingest.typed_events(checked).where("message_id = 4").first()
    assert typed.event_timestamp is not None and typed.event_type == "view"
    newline = ingest.typed_events(checked).where("message_id = 15").first()
    assert newline.video_id == "AAAAAAAAAAA\n"
