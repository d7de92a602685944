"""Physical-plan properties and approximate-count error bounds."""

import math

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.columns import covering_blocks
from vidpulse.functions.schemas import RAW_EVENTS_SCHEMA
from vidpulse.operators import engagement
from vidpulse.plans import engagement_reports


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = plan_text(engagement_reports.recent_summary(spark, small_dir))
    assert "ReadSchema: struct<video_id:string,event_timestamp:timestamp,event_type:string," \
           "user_id:string,watch_time:double,country_code:string>" in plan
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in plan


@pytest.mark.parametrize("report", [engagement_reports.hourly_metrics, engagement_reports.trailing_batch_metrics,
                                    engagement_reports.realtime_metrics_batch])
def test_engagement_plans_stay_in_the_jvm(spark, small_dir, report):
    plan = plan_text(report(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_history_copies_events_and_hours_few_times(spark, monkeypatch):
    events = spark.createDataFrame([], RAW_EVENTS_SCHEMA)
    assert "Expand" not in plan_text(engagement.hourly_metrics(events))  # one row for the user, one for the country
    levels = []
    monkeypatch.setattr(engagement, "covering_blocks", lambda first, last, top, *bits: levels.append(top) or covering_blocks(first, last, top, *bits))
    asks = spark.sql("""SELECT 1L AS request_id, 'v' AS video_id, TIMESTAMP '2026-02-01' + make_interval(0, 0, 0, id * 100) AS range_start,
                        TIMESTAMP '2026-02-08' + make_interval(0, 0, 0, id * 100) AS range_end FROM range(2)""")
    assert engagement.historical_for_ranges(engagement.hourly_metrics(events), asks).count() == 0
    assert levels == [2]  # blocks of 1, 8 and 64 hours, however far the ranges lie apart


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_blocks_tile_every_range(spark, bits):
    ranges = [(a, a + n) for a in (0, 1, 7, 8, 63, 100) for n in (0, 1, 6, 7, 8, 55, 64, 130, 511)]
    rows = spark.createDataFrame(ranges, "a long, b long").select("a", "b", covering_blocks("a", "b", 9 // bits, bits).alias("blocks")).collect()
    for a, b, blocks in rows:
        steps = [i for k, j in blocks for i in range(j << bits * k, j + 1 << bits * k)]
        assert sorted(steps) == list(range(a, b + 1))
        assert len(blocks) <= 2 * ((1 << bits) - 1) * (9 // bits + 1)


def within(estimate, exact):
    return abs(estimate - exact) <= math.ceil(0.05 * exact) + 1 and ((estimate == 0) == (exact == 0))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_hourly_reach_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = engagement_reports.hourly_metrics(spark, data_dir)
    approx = engagement_reports.approx_hourly_reach(spark, data_dir)
    rows = exact.join(approx.select("video_id", "timestamp",
                                    *[F.col(c).alias(f"a_{c}") for c in approx.columns[2:]]),
                      ["video_id", "timestamp"], "full").collect()
    for r in rows:
        for c in ("unique_views", "unique_users", "countries_reached"):
            assert within(r[f"a_{c}"], r[c]), (r.video_id, r.timestamp, c)
        assert r.likes == r.a_likes
        assert r.total_watch_time == pytest.approx(r.a_total_watch_time)
