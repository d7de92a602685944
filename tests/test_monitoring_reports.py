import pytest

from tests.compare import assert_same, duck
from vidpulse.plans import monitoring_reports as reports

ORACLES = [
    ("latency_alerts", reports.latency_alerts, reports.LATENCY_ALERTS_SQL),
    ("error_rate_alerts", reports.error_rate_alerts, reports.ERROR_RATE_ALERTS_SQL),
    ("latency_series", reports.latency_series, reports.LATENCY_SERIES_SQL),
    ("latency_alert_windows", reports.latency_alert_windows, reports.LATENCY_ALERT_WINDOWS_SQL),
    ("error_rate_windows", reports.error_rate_windows, reports.ERROR_RATE_WINDOWS_SQL),
    ("alert_incidents", reports.alert_incidents, reports.ALERT_INCIDENTS_SQL),
    ("monitor_job", reports.monitor_job, reports.MONITOR_JOB_SQL),
]


@pytest.mark.parametrize("name,report,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder, name, report, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(report(spark, data_dir), duck(data_dir), sql) > 0


def test_alert_edges(spark):
    from datetime import datetime

    from vidpulse.operators import monitoring
    t = datetime(2024, 1, 1, 12, 0, 0)
    rows = [(1, t, 500.0, False), (2, t, 1500.0, True)]
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp, latency_ms double, is_error boolean")
    one = monitoring.latency_alerts(df, t).first()
    assert one.mean_latency_ms == 1000.0 and one.alert is False
    more = df.unionByName(spark.createDataFrame([(3, t, 1500.0, False)], df.schema))
    assert monitoring.latency_alerts(more, t).first().alert is True
    assert monitoring.latency_alerts(df, datetime(2024, 1, 2)).count() == 0
    empty = monitoring.error_rate_alerts(df.where("false")).first()
    assert (empty.requests, empty.error_rate_pct, empty.alert) == (0, 0.0, False)
