"""Engagement reports over the stored events of a data folder.

Each function takes the session and the folder holding ``raw_events.parquet``
and returns a lazy DataFrame.  Instants default to "now", the latest event time
in the table (see ``defaults``); pass them explicitly in scheduled runs.

The SQL constants state what each report returns, over views named after the
tables, with the same defaults.  Tests run them in DuckDB against the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import buffer, engagement, ranking
from vidpulse.plans.defaults import DAY_MICROS, ceil_hour, earliest, floor_hour, latest
from vidpulse.session import new_workspace, report
from vidpulse.sources.tables import raw_events


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_events(spark, data_dir)


# ---------------------------------------------------------------- scan

@report
def scan_events(spark: SparkSession, data_dir: str, start=None, end=None, video_ids=None) -> DataFrame:
    """The nine event columns for a closed range; by default the last day of events."""
    events = _events(spark, data_dir)
    if end is None:
        end = latest(events, "event_timestamp")
    if start is None:
        start = end - DAY_MICROS
    return engagement.scan_events(events, start, end, video_ids)


SCAN_EVENTS_LAST_DAY_SQL = """
WITH bound AS (SELECT max(event_timestamp) AS hi FROM raw_events)
SELECT r.video_id, r.event_timestamp, r.event_type, r.user_id, r.watch_time, r.country_code,
       r.device_type, r.playback_quality, r.metadata
FROM raw_events r, bound
WHERE r.event_timestamp BETWEEN bound.hi - INTERVAL 1 DAY AND bound.hi
"""


# ---------------------------------------------------------------- hourly

@report
def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and UTC clock hour over the whole table."""
    return engagement.hourly_metrics(_events(spark, data_dir))


HOURLY_METRICS_SQL = """
SELECT video_id, time_bucket(INTERVAL '1 hour', event_timestamp) AS timestamp,
       count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS unique_views,
       CAST(count(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS likes,
       coalesce(sum(CASE WHEN event_type = 'view' THEN watch_time END), 0.0) AS total_watch_time,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT country_code) AS countries_reached,
       CASE WHEN count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) > 0
            THEN count(*) FILTER (WHERE event_type = 'like')
                 / count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END)
            ELSE 0.0 END AS engagement_rate,
       CASE WHEN count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) > 0
            THEN coalesce(sum(CASE WHEN event_type = 'view' THEN watch_time END), 0.0)
                 / count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END)
            ELSE 0.0 END AS avg_watch_time
FROM raw_events
GROUP BY 1, 2
"""


@report
def approx_hourly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics with sketch-estimated distinct viewers, users and countries."""
    return engagement.approx_hourly_metrics(_events(spark, data_dir))


@report
def daily_video_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and UTC day: views, likes, watch time and estimated viewers.

    The hourly sketches are stored first and the days built from them alone, so
    a longer period needs no second look at the events.
    """
    hours = engagement.hourly_viewer_sketches(_events(spark, data_dir))
    path = new_workspace(spark, "viewer-sketches")
    hours.write.mode("overwrite").parquet(path)
    return engagement.daily_summary(spark.read.schema(hours.schema).parquet(path))


DAILY_VIDEO_SUMMARY_EXACT_SQL = """
SELECT video_id, CAST(time_bucket(INTERVAL '1 day', event_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'like') AS likes,
       coalesce(sum(watch_time) FILTER (WHERE event_type = 'view'), 0.0) AS watch_time,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS exact_viewers
FROM raw_events GROUP BY 1, 2
"""


@report
def trending_by_hour(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each clock hour, the n videos with the highest hourly engagement rate."""
    return ranking.top_per_hour(engagement.hourly_metrics(_events(spark, data_dir)), n)


TRENDING_BY_HOUR_SQL = f"""
WITH hourly AS ({HOURLY_METRICS_SQL}),
ranked AS (
  SELECT timestamp, CAST(row_number() OVER (PARTITION BY timestamp
                   ORDER BY engagement_rate DESC, video_id ASC) AS INTEGER) AS rank,
         video_id, unique_views, likes, engagement_rate
  FROM hourly)
SELECT * FROM ranked WHERE rank <= 10
"""


# ---------------------------------------------------------------- trailing hour

def _trailing_default(events: DataFrame) -> int:
    return ceil_hour(latest(events, "event_timestamp"))


@report
def trailing_batch_metrics(spark: SparkSession, data_dir: str, t=None) -> DataFrame:
    """Trailing-hour metrics at t; by default at the first whole hour at or after the latest event."""
    events = _events(spark, data_dir)
    t = _trailing_default(events) if t is None else t
    return engagement.trailing_batch_metrics(events, t)


@report
def device_breakdown(spark: SparkSession, data_dir: str, t=None) -> DataFrame:
    events = _events(spark, data_dir)
    t = _trailing_default(events) if t is None else t
    return engagement.device_breakdown(events, t)


@report
def quality_breakdown(spark: SparkSession, data_dir: str, t=None) -> DataFrame:
    events = _events(spark, data_dir)
    t = _trailing_default(events) if t is None else t
    return engagement.quality_breakdown(events, t)


@report
def trailing_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-hour metrics at every whole hour of the stored history."""
    return engagement.trailing_batch_backfill(_events(spark, data_dir))


_TRAILING_T_SQL = """
bound AS (SELECT CASE WHEN time_bucket(INTERVAL '1 hour', max(event_timestamp)) = max(event_timestamp)
                      THEN max(event_timestamp)
                      ELSE time_bucket(INTERVAL '1 hour', max(event_timestamp)) + INTERVAL 1 HOUR END AS t
          FROM raw_events),
rows AS (SELECT r.*, bound.t AS ts_t FROM raw_events r, bound
         WHERE r.event_timestamp BETWEEN bound.t - INTERVAL 1 HOUR AND bound.t)
"""

DEVICE_BREAKDOWN_SQL = f"""
WITH {_TRAILING_T_SQL},
counted AS (SELECT video_id, device_type, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT video_id,
       coalesce(map_from_entries(list(struct_pack(k := device_type, v := n))
                                 FILTER (WHERE device_type IS NOT NULL)), MAP {{}}) AS device_breakdown
FROM counted GROUP BY video_id
"""

QUALITY_BREAKDOWN_SQL = DEVICE_BREAKDOWN_SQL.replace("device_type", "playback_quality") \
    .replace("device_breakdown", "quality_breakdown")


# ---------------------------------------------------------------- history

@report
def historical_metrics(spark: SparkSession, data_dir: str, start=None, end=None,
                       video_ids=None) -> DataFrame:
    """Re-aggregated hourly metrics over [start, end]; by default the whole history."""
    events = _events(spark, data_dir)
    if start is None:
        start = floor_hour(earliest(events, "event_timestamp"))
    if end is None:
        end = floor_hour(latest(events, "event_timestamp"))
    return engagement.historical_metrics(engagement.hourly_metrics(engagement.events_for_hours(events, start, end)),
                                         start, end, video_ids)


HISTORICAL_METRICS_SQL = f"""
WITH hourly AS ({HOURLY_METRICS_SQL}),
bound AS (SELECT time_bucket(INTERVAL '1 hour', min(event_timestamp)) AS lo,
                 time_bucket(INTERVAL '1 hour', max(event_timestamp)) AS hi FROM raw_events)
SELECT video_id, min(bound.lo) AS start_time, min(bound.hi) AS end_time,
       CAST(sum(unique_views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       sum(total_watch_time) AS watch_time, CAST(sum(unique_users) AS BIGINT) AS unique_users,
       max(countries_reached) AS countries_reached, avg(engagement_rate) AS engagement_rate,
       avg(avg_watch_time) AS avg_watch_time
FROM hourly, bound
WHERE hourly.timestamp BETWEEN bound.lo AND bound.hi
GROUP BY video_id
"""


@report
def recent_summary(spark: SparkSession, data_dir: str, as_of=None, window_seconds: float = 300) -> DataFrame:
    """Viewers, likes, watch time and countries over the last five minutes before as_of."""
    events = _events(spark, data_dir)
    as_of = latest(events, "event_timestamp") if as_of is None else as_of
    return engagement.recent_summary(events, as_of, window_seconds)


RECENT_SUMMARY_SQL = """
WITH bound AS (SELECT max(event_timestamp) AS hi FROM raw_events)
SELECT video_id, count(DISTINCT user_id) AS unique_viewers,
       CAST(count(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS likes,
       sum(watch_time) AS total_watch_time, count(DISTINCT country_code) AS countries_reached
FROM raw_events r, bound
WHERE r.event_timestamp BETWEEN bound.hi - INTERVAL 5 MINUTE AND bound.hi
GROUP BY video_id
"""


# ---------------------------------------------------------------- sliding windows

@report
def realtime_metrics_batch(spark: SparkSession, data_dir: str, size_seconds: int = 300,
                           slide_seconds: int = 60) -> DataFrame:
    """Sliding five-minute live records over all stored events."""
    return engagement.realtime_metrics_batch(_events(spark, data_dir), size_seconds, slide_seconds)


REALTIME_METRICS_BATCH_SQL = """
WITH starts AS (
  SELECT r.*, to_timestamp((floor(epoch(r.event_timestamp) / 60) - k) * 60) AS window_start
  FROM raw_events r, range(0, 5) AS g(k))
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, video_id,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS likes,
       coalesce(sum(CASE WHEN event_type = 'view' THEN watch_time END), 0.0) AS watch_time,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT country_code) AS countries_reached,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
            THEN count(*) FILTER (WHERE event_type = 'like') / count(*) FILTER (WHERE event_type = 'view')
            ELSE 0.0 END AS engagement_rate,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
            THEN coalesce(sum(CASE WHEN event_type = 'view' THEN watch_time END), 0.0)
                 / count(*) FILTER (WHERE event_type = 'view')
            ELSE 0.0 END AS avg_watch_time
FROM starts
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- buffer

@report
def trailing_event_buffer(spark: SparkSession, data_dir: str, as_of=None, window_seconds: float = 300) -> DataFrame:
    """Distinct events newer than as_of - w, by default before the latest event."""
    events = _events(spark, data_dir)
    as_of = latest(events, "event_timestamp") if as_of is None else as_of
    return buffer.trailing_event_buffer(events, as_of, window_seconds)


@report
def window_events(spark: SparkSession, data_dir: str, as_of=None, window_seconds: float = 300) -> DataFrame:
    """Each video's buffered events in time order with their 1-based place."""
    events = _events(spark, data_dir)
    as_of = latest(events, "event_timestamp") if as_of is None else as_of
    return buffer.window_events(events, as_of, window_seconds)


TRAILING_EVENT_BUFFER_SQL = """
WITH bound AS (SELECT max(event_timestamp) AS hi FROM raw_events)
SELECT DISTINCT r.video_id, r.event_timestamp, r.event_type, r.user_id, r.watch_time, r.country_code,
       r.device_type, r.playback_quality, r.metadata
FROM raw_events r, bound
WHERE r.event_timestamp > bound.hi - INTERVAL 300 SECOND
"""

WINDOW_EVENTS_SQL = """
WITH bound AS (SELECT max(event_timestamp) AS hi FROM raw_events),
buf AS (SELECT DISTINCT r.video_id, r.event_timestamp, r.event_type, r.user_id, r.watch_time, r.country_code,
               r.device_type, r.playback_quality, r.metadata
        FROM raw_events r, bound WHERE r.event_timestamp > bound.hi - INTERVAL 300 SECOND)
SELECT video_id,
       CAST(row_number() OVER (PARTITION BY video_id ORDER BY event_timestamp, event_type NULLS FIRST,
            user_id NULLS FIRST, watch_time NULLS FIRST, country_code NULLS FIRST, device_type NULLS FIRST,
            playback_quality NULLS FIRST, metadata.browser NULLS FIRST, metadata.os NULLS FIRST,
            metadata.referrer NULLS FIRST, metadata IS NOT NULL) AS INTEGER) AS position,
       event_timestamp, event_type, user_id, watch_time, country_code, device_type, playback_quality, metadata
FROM buf
"""
