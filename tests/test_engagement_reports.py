import math

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from vidpulse.plans import engagement_reports as reports

ORACLES = [
    ("scan_events", reports.scan_events, reports.SCAN_EVENTS_LAST_DAY_SQL),
    ("hourly_metrics", reports.hourly_metrics, reports.HOURLY_METRICS_SQL),
    ("trending_by_hour", reports.trending_by_hour, reports.TRENDING_BY_HOUR_SQL),
    ("device_breakdown", reports.device_breakdown, reports.DEVICE_BREAKDOWN_SQL),
    ("quality_breakdown", reports.quality_breakdown, reports.QUALITY_BREAKDOWN_SQL),
    ("historical_metrics", reports.historical_metrics, reports.HISTORICAL_METRICS_SQL),
    ("recent_summary", reports.recent_summary, reports.RECENT_SUMMARY_SQL),
    ("realtime_metrics_batch", reports.realtime_metrics_batch, reports.REALTIME_METRICS_BATCH_SQL),
    ("trailing_event_buffer", reports.trailing_event_buffer, reports.TRAILING_EVENT_BUFFER_SQL),
    ("window_events", reports.window_events, reports.WINDOW_EVENTS_SQL),
]


@pytest.mark.parametrize("name,report,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder, name, report, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_same(report(spark, data_dir), duck(data_dir), sql)
    assert n > 0


def test_reports_pin_the_utc_clock(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        df = reports.hourly_metrics(spark, small_dir)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert assert_same(df, duck(small_dir), reports.HOURLY_METRICS_SQL) > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_viewers_are_close_to_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r[:2]: r[2:] for r in rows_of_spark(reports.daily_video_summary(spark, data_dir))}
    want = {r[:2]: r[2:] for r in rows_of_duck(duck(data_dir), reports.DAILY_VIDEO_SUMMARY_EXACT_SQL)}
    assert got.keys() == want.keys() and got
    for key, (views, likes, watch_time, viewers) in got.items():
        exact = want[key]
        assert (views, likes) == exact[:2] and math.isclose(watch_time, exact[2], abs_tol=1e-9)
        assert abs(viewers - exact[3]) <= math.ceil(0.05 * exact[3]) + 1 and (viewers == 0) == (exact[3] == 0)


def test_an_empty_user_id_is_a_viewer(spark):
    from pyspark.sql import functions as F

    from vidpulse.operators import engagement
    rows = spark.createDataFrame([("",), (None,)], "user_id string")
    assert rows.agg(engagement.approx_distinct(F.col("user_id"))).first()[0] == 1
