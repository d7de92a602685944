"""Hand-worked cases over twelve made-up events: each metric definition kept apart."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vidpulse.functions.schemas import RAW_EVENTS_SCHEMA
from vidpulse.operators import buffer, engagement, ranking

A, B, C, D = "AAAAAAAAAAA", "BBBBBBBBBBB", "CCCCCCCCCCC", "DDDDDDDDDDD"


def t(hh, mm, ss=0, day=1):
    return datetime(2024, 1, day, hh, mm, ss)


ROWS = [
    (A, t(10, 0), "view", "u1", 30.0, "US", "mobile", "720p"),
    (A, t(10, 1), "view", "u1", 10.0, "US", "mobile", "1080p"),
    (A, t(10, 2), "view", "u2", 20.0, "DE", "desktop", "720p"),
    (A, t(10, 3), "like", "u2", 5.0, "DE", "desktop", None),
    (A, t(10, 4), "view", None, 40.0, None, None, None),
    (A, t(11, 0), "view", "u1", 50.0, "FR", "tv", "2160p"),
    (B, t(10, 30), "like", "u3", None, "US", "mobile", None),
    (B, t(10, 31), "share", "u3", None, "US", "mobile", None),
    (C, t(10, 45), "view", "u4", None, "JP", "tablet", "480p"),
    (C, t(10, 46), "like", "u4", None, "JP", "tablet", None),
    (C, t(10, 47), "like", "u4", None, "JP", "tablet", None),
    (D, t(10, 50), "view", "u5", None, "BR", "other", "360p"),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([(*r, None) for r in ROWS], RAW_EVENTS_SCHEMA)


def by_video(df, *cols):
    return {r.video_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_hourly(events):
    rows = {(r.video_id, r.timestamp.hour): r for r in engagement.hourly_metrics(events).collect()}
    cols = ("unique_views", "likes", "total_watch_time", "unique_users", "countries_reached",
            "engagement_rate", "avg_watch_time")
    expected = {
        (A, 10): (2, 1, 100.0, 2, 2, 0.5, 50.0), (A, 11): (1, 0, 50.0, 1, 1, 0.0, 50.0),
        (B, 10): (0, 1, 0.0, 1, 1, 0.0, 0.0), (C, 10): (1, 2, 0.0, 1, 1, 2.0, 0.0),
        (D, 10): (1, 0, 0.0, 1, 1, 0.0, 0.0),
    }
    assert {k: tuple(v[c] for c in cols) for k, v in rows.items()} == expected


def test_trailing_hour_with_breakdowns(events):
    got = {r.video_id: r for r in engagement.trailing_batch_metrics(events, t(11, 0)).collect()}
    a = got[A]
    assert (a.unique_views, a.likes, a.total_watch_time, a.unique_users, a.countries_reached) == (3, 1, 150.0, 3, 4)
    assert a.engagement_rate == pytest.approx(1 / 3)
    assert a.device_breakdown == {"desktop": 2, "mobile": 2, "tv": 1}
    assert a.quality_breakdown == {"1080p": 1, "2160p": 1, "720p": 2}
    assert got[B].quality_breakdown == {} and got[B].device_breakdown == {"mobile": 2}
    assert (got[C].unique_views, got[C].likes, got[C].engagement_rate) == (1, 2, 2.0)
    assert got[D].quality_breakdown == {"360p": 1}


def test_history_recent_and_windows(events):
    hourly = engagement.hourly_metrics(events)
    hist = engagement.historical_metrics(hourly, t(10, 0), t(11, 0), [A]).first()
    assert (hist.views, hist.likes, hist.watch_time, hist.unique_users, hist.countries_reached) == (3, 1, 150.0, 3, 2)
    assert (hist.engagement_rate, hist.avg_watch_time) == (0.25, 50.0)
    recent = by_video(engagement.recent_summary(events, t(10, 5)), "unique_viewers", "likes",
                      "total_watch_time", "countries_reached")
    assert recent == {A: (2, 1, 105.0, 2)}
    windows = engagement.realtime_metrics_batch(events)
    assert windows.agg(F.sum("views") + F.sum("likes")).first()[0] is not None
    first = windows.where((F.col("video_id") == A) & (F.col("window_start") == t(10, 0))).first()
    assert (first.views, first.likes, first.watch_time, first.unique_users, first.countries_reached) == \
        (4, 1, 100.0, 2, 2)
    assert (first.engagement_rate, first.avg_watch_time) == (0.25, 25.0)


def test_buffer_order(spark, events):
    rows = events.where((F.col("video_id") == A) & (F.col("event_timestamp") < t(10, 5)))
    rows = rows.unionByName(rows.where(F.col("event_timestamp") == t(10, 2)))
    listed = buffer.window_events(rows, t(10, 5)).orderBy("position").collect()
    assert [(r.position, r.event_timestamp.minute) for r in listed] == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_trending_from_hourly_rates(events):
    hour = engagement.hourly_metrics(events).where(F.col("timestamp") == t(10, 0)).select(
        "video_id", F.col("unique_views").alias("views"), "likes", "engagement_rate")
    assert [r.video_id for r in ranking.top_videos(hour, 3).orderBy("rank").collect()] == [C, A, B]
