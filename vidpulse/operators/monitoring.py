"""Service monitoring over a request log: latency and error-rate alerts.

The request log holds one row per request (ts, latency_ms, is_error).  Every
request counts, equal latencies included.  Both alert comparisons are strict:
a mean of exactly the threshold raises nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.columns import ts_lit
from vidpulse.operators.engagement import sliding_window

LATENCY_THRESHOLD_MS = 1000.0
ERROR_RATE_THRESHOLD_PCT = 1.0
WINDOW_SECONDS = 300
SLIDE_SECONDS = 60


def error_rate(errors: Column, requests: Column) -> Column:
    """errors / requests * 100, and 0 when there is no request."""
    return F.when(requests > 0, errors.cast("double") / requests.cast("double") * 100.0).otherwise(F.lit(0.0))


def latency_alerts(requests: DataFrame, as_of, threshold: float = LATENCY_THRESHOLD_MS,
                   window_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Mean latency over [as_of - w, as_of]; one row when there is a sample, else none."""
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {float(window_seconds)} SECONDS")
    samples = requests.where((F.col("ts") >= start) & (F.col("ts") <= end) & F.col("latency_ms").isNotNull())
    agg = samples.agg(F.count(F.lit(1)).alias("samples"), F.avg("latency_ms").alias("mean_latency_ms"))
    return agg.where(F.col("samples") > 0).select(
        end.alias("as_of"), "samples", "mean_latency_ms",
        (F.col("mean_latency_ms") > F.lit(threshold)).alias("alert"))


def error_rate_alerts(requests: DataFrame, as_of=None, window_seconds: float | None = None,
                      threshold: float = ERROR_RATE_THRESHOLD_PCT) -> DataFrame:
    """Share of failed requests up to as_of (optionally only the last w seconds); one row."""
    rows = requests
    if as_of is not None:
        end = ts_lit(as_of)
        rows = rows.where(F.col("ts") <= end)
        if window_seconds is not None:
            rows = rows.where(F.col("ts") >= end - F.expr(f"INTERVAL {float(window_seconds)} SECONDS"))
    agg = rows.agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("is_error")).alias("errors"))
    pct = error_rate(F.col("errors"), F.col("requests"))
    return agg.select("requests", "errors", pct.alias("error_rate_pct"),
                      (pct > F.lit(threshold)).alias("alert"))


def latency_series(requests: DataFrame, size_seconds: int = WINDOW_SECONDS,
                   slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """One mean-latency point per window [s, s + size), stamped with the window end."""
    samples = requests.where(F.col("latency_ms").isNotNull())
    agg = samples.groupBy(sliding_window(F.col("ts"), size_seconds, slide_seconds).alias("w")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("latency_ms").alias("mean_latency_ms"))
    return agg.select(F.col("w.end").alias("ts"), "samples", "mean_latency_ms")


def latency_alert_windows(requests: DataFrame, threshold: float = LATENCY_THRESHOLD_MS) -> DataFrame:
    series = latency_series(requests)
    return series.select(F.col("ts").alias("window_end"), "samples", "mean_latency_ms",
                         (F.col("mean_latency_ms") > F.lit(threshold)).alias("alert"))


def window_measures(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("is_error")).alias("errors"),
        F.count("latency_ms").alias("samples"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def error_rate_windows(requests: DataFrame, threshold: float = ERROR_RATE_THRESHOLD_PCT) -> DataFrame:
    agg = requests.groupBy(sliding_window(F.col("ts")).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("is_error")).alias("errors"))
    pct = error_rate(F.col("errors"), F.col("requests"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "requests", "errors", pct.alias("error_rate_pct"),
                      (pct > F.lit(threshold)).alias("alert"))


def window_alerts(measured: DataFrame, latency_threshold: float = LATENCY_THRESHOLD_MS,
                  error_threshold: float = ERROR_RATE_THRESHOLD_PCT) -> DataFrame:
    """Both alerts of per-window measures (window_start, window_end, counts, mean)."""
    pct = error_rate(F.col("errors"), F.col("requests"))
    return measured.select(
        "window_start", "window_end", "requests", "errors", pct.alias("error_rate_pct"),
        "samples", "mean_latency_ms",
        F.coalesce(F.col("mean_latency_ms") > F.lit(latency_threshold), F.lit(False)).alias("latency_alert"),
        (pct > F.lit(error_threshold)).alias("error_alert"),
    )


def alert_incidents(requests: DataFrame) -> DataFrame:
    """Unbroken runs of alerting five-minute windows, for latency and for errors.

    One row per kind and run, with the highest mean latency or error rate of its
    windows.  Requests are counted per minute first and each minute of a run once.
    Only the alerting windows, at most one a minute, are put in order.
    """
    windows = window_alerts(window_measures(requests.groupBy(sliding_window(F.col("ts")).alias("w"))).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*"))
    kinds = F.array(
        F.struct(F.lit("latency").alias("kind"), F.col("latency_alert").alias("alert"), F.col("mean_latency_ms").alias("value")),
        F.struct(F.lit("errors").alias("kind"), F.col("error_alert").alias("alert"), F.col("error_rate_pct").alias("value")))
    alerts = windows.select("window_start", "window_end", F.inline(kinds)).where("alert")
    place = F.row_number().over(Window.partitionBy("kind").orderBy("window_start"))
    run = F.unix_seconds("window_start") - place * SLIDE_SECONDS
    incidents = alerts.withColumn("run", run).groupBy("kind", "run").agg(
        F.min("window_start").alias("started"), F.max("window_end").alias("ended"),
        F.count(F.lit(1)).alias("windows"), F.max("value").alias("peak"))
    per_minute = requests.groupBy(_minute_floor(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_error")).alias("e"))
    minute = F.expr("INTERVAL 1 MINUTE")
    minutes = incidents.withColumn("minute", F.explode(F.sequence(F.col("started"), F.col("ended") - minute, minute)))
    return minutes.join(per_minute, "minute").groupBy("kind", "started", "ended", "windows", "peak").agg(
        F.sum("n").alias("requests"), F.sum("e").alias("errors"))


def _minute_floor(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def _minute_ceil(ts: Column) -> Column:
    floor = _minute_floor(ts)
    return F.when(floor == ts, ts).otherwise(floor + F.expr("INTERVAL 1 MINUTE"))


def monitor_ticks(requests: DataFrame, latency_threshold: float = LATENCY_THRESHOLD_MS,
                  error_threshold: float = ERROR_RATE_THRESHOLD_PCT,
                  window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The monitoring loop replayed: one check per whole minute.

    Ticks run from the minute holding the first request through the first
    whole minute at or after the last.  At tick t: mean latency over
    [t - w, t] and the cumulative error rate of requests with ts <= t.

    Each request is credited to the ticks that see it (at most w/60 + 1
    latency ticks, one error bucket), so the work is a few aggregations over
    the log; only the per-minute tick table, bounded by the time span, is
    ordered in one window for the running error totals.
    """
    bounds = requests.agg(_minute_floor(F.min("ts")).alias("lo"), _minute_ceil(F.max("ts")).alias("hi"))
    ticks = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("tick"))

    timed = requests.where(F.col("latency_ms").isNotNull())
    seen_by = F.sequence(_minute_ceil(F.col("ts")),
                         _minute_floor(F.col("ts") + F.expr(f"INTERVAL {int(window_seconds)} SECONDS")),
                         F.expr("INTERVAL 1 MINUTE"))
    latency = timed.select(F.explode(seen_by).alias("tick"), "latency_ms").groupBy("tick").agg(
        F.avg("latency_ms").alias("mean_latency_ms"))

    per_minute = requests.groupBy(_minute_ceil(F.col("ts")).alias("tick")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_error")).alias("e"))
    running = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = ticks.join(per_minute, "tick", "left").select(
        "tick",
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).alias("requests"),
        F.sum(F.coalesce(F.col("e"), F.lit(0))).over(running).alias("errors"))
    pct = error_rate(F.col("errors"), F.col("requests"))
    return cumulative.join(latency, "tick", "left").select(
        "tick", "mean_latency_ms",
        F.coalesce(F.col("mean_latency_ms") > F.lit(latency_threshold), F.lit(False)).alias("latency_alert"),
        pct.alias("error_rate_pct"),
        (pct > F.lit(error_threshold)).alias("error_alert"),
    )


def raised_alerts(ticks: DataFrame) -> DataFrame:
    """One row per raised alert of the monitoring loop: tick, kind and value."""
    latency = ticks.where(F.col("latency_alert")).select(
        "tick", F.lit("latency").alias("kind"), F.col("mean_latency_ms").alias("value"))
    errors = ticks.where(F.col("error_alert")).select(
        "tick", F.lit("error_rate").alias("kind"), F.col("error_rate_pct").alias("value"))
    return latency.unionByName(errors)
