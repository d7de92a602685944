"""Monitoring reports over the request log of a data folder (``api_requests``).

``as_of`` defaults to the latest request time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import monitoring
from vidpulse.plans.defaults import latest
from vidpulse.session import new_workspace, report
from vidpulse.sources.tables import api_requests


@report
def latency_alerts(spark: SparkSession, data_dir: str, as_of=None,
                   threshold: float = monitoring.LATENCY_THRESHOLD_MS) -> DataFrame:
    """Mean latency of the five minutes before as_of, flagged above the threshold."""
    requests = api_requests(spark, data_dir)
    as_of = latest(requests, "ts") if as_of is None else as_of
    return monitoring.latency_alerts(requests, as_of, threshold)


@report
def error_rate_alerts(spark: SparkSession, data_dir: str, as_of=None, window_seconds=None,
                      threshold: float = monitoring.ERROR_RATE_THRESHOLD_PCT) -> DataFrame:
    """Cumulative share of failed requests (or over the last w seconds before as_of)."""
    return monitoring.error_rate_alerts(api_requests(spark, data_dir), as_of, window_seconds, threshold)


@report
def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean-latency point per minute over the five minutes before it, stored
    as a time series table and read back."""
    series = monitoring.latency_series(api_requests(spark, data_dir))
    path = new_workspace(spark, "latency-series")
    series.write.mode("overwrite").parquet(path)
    return spark.read.schema(series.schema).parquet(path)


@report
def latency_alert_windows(spark: SparkSession, data_dir: str,
                          threshold: float = monitoring.LATENCY_THRESHOLD_MS) -> DataFrame:
    return monitoring.latency_alert_windows(api_requests(spark, data_dir), threshold)


@report
def error_rate_windows(spark: SparkSession, data_dir: str,
                       threshold: float = monitoring.ERROR_RATE_THRESHOLD_PCT) -> DataFrame:
    return monitoring.error_rate_windows(api_requests(spark, data_dir), threshold)


@report
def monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring loop replayed over the whole log, one check per minute.

    Writes the latency point of every tick to a metrics table and every
    raised alert to an alerts table, and returns the ticks as stored.
    """
    ticks = monitoring.monitor_ticks(api_requests(spark, data_dir))
    root = new_workspace(spark, "monitor")
    ticks.write.mode("overwrite").parquet(os.path.join(root, "ticks"))
    stored = spark.read.schema(ticks.schema).parquet(os.path.join(root, "ticks"))
    stored.select("tick", "mean_latency_ms").where("mean_latency_ms IS NOT NULL") \
        .write.mode("overwrite").parquet(os.path.join(root, "latency_points"))
    monitoring.raised_alerts(stored).write.mode("overwrite").parquet(os.path.join(root, "alerts"))
    return stored


@report
def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each latency or error incident began and ended, and how bad it got."""
    return monitoring.alert_incidents(api_requests(spark, data_dir))


LATENCY_ALERTS_SQL = """
WITH bound AS (SELECT max(ts) AS hi FROM api_requests),
s AS (SELECT count(*) AS samples, avg(latency_ms) AS mean_latency_ms, min(bound.hi) AS as_of
      FROM api_requests, bound
      WHERE ts BETWEEN bound.hi - INTERVAL 300 SECOND AND bound.hi AND latency_ms IS NOT NULL)
SELECT (SELECT hi FROM bound) AS as_of, samples, mean_latency_ms, mean_latency_ms > 1000 AS alert
FROM s WHERE samples > 0
"""

ERROR_RATE_ALERTS_SQL = """
SELECT count(*) AS requests, count(*) FILTER (WHERE is_error) AS errors,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_error) * 100.0 / count(*) ELSE 0.0 END
         AS error_rate_pct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_error) * 100.0 / count(*) ELSE 0.0 END > 1.0
         AS alert
FROM api_requests
"""

_WINDOWS_SQL = """
WITH w AS (
  SELECT r.*, to_timestamp((floor(epoch(r.ts) / 60) - k) * 60) AS window_start
  FROM api_requests r, range(0, 5) AS g(k))
"""

LATENCY_SERIES_SQL = _WINDOWS_SQL + """
SELECT window_start + INTERVAL 300 SECOND AS ts, count(*) AS samples, avg(latency_ms) AS mean_latency_ms
FROM w WHERE latency_ms IS NOT NULL GROUP BY window_start
"""

LATENCY_ALERT_WINDOWS_SQL = _WINDOWS_SQL + """
SELECT window_start + INTERVAL 300 SECOND AS window_end, count(*) AS samples,
       avg(latency_ms) AS mean_latency_ms, avg(latency_ms) > 1000 AS alert
FROM w WHERE latency_ms IS NOT NULL GROUP BY window_start
"""

ERROR_RATE_WINDOWS_SQL = _WINDOWS_SQL + """
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE is_error) AS errors,
       count(*) FILTER (WHERE is_error) * 100.0 / count(*) AS error_rate_pct,
       count(*) FILTER (WHERE is_error) * 100.0 / count(*) > 1.0 AS alert
FROM w GROUP BY window_start
"""

ALERT_INCIDENTS_SQL = _WINDOWS_SQL + """,
m AS (SELECT window_start, avg(latency_ms) AS latency, count(*) FILTER (WHERE is_error) * 100.0 / count(*) AS errors
      FROM w GROUP BY window_start),
a AS (SELECT 'latency' AS kind, window_start, latency AS value FROM m WHERE latency > 1000
      UNION ALL SELECT 'errors', window_start, errors FROM m WHERE errors > 1.0),
r AS (SELECT *, epoch(window_start) - 60 * row_number() OVER (PARTITION BY kind ORDER BY window_start) AS run FROM a),
i AS (SELECT kind, min(window_start) AS started, max(window_start) + INTERVAL 300 SECOND AS ended,
             count(*) AS windows, max(value) AS peak
      FROM r GROUP BY kind, run)
SELECT i.kind, i.started, i.ended, i.windows, i.peak, count(*) AS requests, count(*) FILTER (WHERE q.is_error) AS errors
FROM i JOIN api_requests q ON epoch(q.ts) >= epoch(i.started) AND epoch(q.ts) < epoch(i.ended)
GROUP BY ALL
"""

MONITOR_JOB_SQL = """
WITH b AS (SELECT time_bucket(INTERVAL '1 minute', min(ts)) AS lo,
                  CASE WHEN time_bucket(INTERVAL '1 minute', max(ts)) = max(ts) THEN max(ts)
                       ELSE time_bucket(INTERVAL '1 minute', max(ts)) + INTERVAL 1 MINUTE END AS hi
           FROM api_requests),
ticks AS (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MINUTE)) AS tick FROM b),
lat AS (SELECT t.tick, avg(r.latency_ms) AS mean_latency_ms
        FROM ticks t JOIN api_requests r
          ON r.ts BETWEEN t.tick - INTERVAL 300 SECOND AND t.tick AND r.latency_ms IS NOT NULL
        GROUP BY t.tick),
err AS (SELECT t.tick, count(r.ts) AS n, count(r.ts) FILTER (WHERE r.is_error) AS e
        FROM ticks t LEFT JOIN api_requests r ON r.ts <= t.tick GROUP BY t.tick)
SELECT ticks.tick, lat.mean_latency_ms, coalesce(lat.mean_latency_ms > 1000, false) AS latency_alert,
       CASE WHEN err.n > 0 THEN err.e * 100.0 / err.n ELSE 0.0 END AS error_rate_pct,
       CASE WHEN err.n > 0 THEN err.e * 100.0 / err.n ELSE 0.0 END > 1.0 AS error_alert
FROM ticks LEFT JOIN lat USING (tick) JOIN err USING (tick)
"""
