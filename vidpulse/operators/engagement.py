"""Per-video engagement measures over events.

Four families share column names but not definitions, and each is kept apart:

* hourly metrics: clock hour [h, h+1h); NULL ids and codes are ignored in
  distinct counts; watch time of views only, 0 when none.
* trailing batch metrics: closed range [t-1h, t]; NULL counts as one more
  distinct value; with device and playback-quality breakdowns.
* recent summary: closed trailing window; viewers are distinct users of any
  event type; watch time of every type, NULL when none.
* window metrics: sliding event-time windows; views count view events and both
  ratios divide by that count.

Every operator works on all videos at once and returns a lazy DataFrame; all
distinct counts are exact unless the name says approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.columns import (
    count_distinct_nonnull,
    count_distinct_null_as_value,
    covering_blocks,
    guarded_ratio,
    hour_ceil,
    hour_floor,
    map_of_counts,
    ts_lit,
    where_time,
)
from vidpulse.functions.schemas import EVENT_COLUMNS


def is_view() -> Column:
    return F.col("event_type") == "view"


def is_like() -> Column:
    return F.col("event_type") == "like"


# log2 of the HyperLogLog sketch size for approximate distinct counts.  At
# 2^14 slots the relative standard error is 0.8%, so a 5% error budget is six
# standard errors wide; small groups stay in the sketch's compact exact-list
# mode and only large ones grow to the full 8 KiB.
APPROX_LG_K = 14


def sketch(value: Column, lg_k: int = APPROX_LG_K) -> Column:
    """Mergeable sketch of the distinct non-NULL values (DataSketches HLL).

    Sketches skip empty text, so every value gets a character in front.
    """
    return F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), lg_k)


def approx_distinct(value: Column, lg_k: int = APPROX_LG_K) -> Column:
    """Estimated number of distinct non-NULL values."""
    return F.hll_sketch_estimate(sketch(value, lg_k)).cast("long")


def for_videos(df: DataFrame, video_ids=None) -> DataFrame:
    """Keep the given videos (exact, case-sensitive); None keeps all.

    A list becomes an IN filter that reaches the scan; a DataFrame of ids
    becomes a left-semi join, so a long id list is never collected.
    """
    if video_ids is None:
        return df
    if isinstance(video_ids, DataFrame):
        ids = video_ids.select(F.col(video_ids.columns[0]).alias("video_id")).distinct()
        return df.join(ids, "video_id", "left_semi")
    ids = list(video_ids)
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col("video_id").isin(ids))


def scan_events(events: DataFrame, start, end, video_ids=None) -> DataFrame:
    """Rows with start <= event_timestamp <= end, optionally for some videos."""
    rows = where_time(events, "event_timestamp", start, end)
    return for_videos(rows, video_ids).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- hourly

def _hourly_measures(view_users: Column, users: Column, countries: Column) -> list[Column]:
    watch = F.coalesce(F.sum(F.when(is_view(), F.col("watch_time"))), F.lit(0.0))
    return [
        view_users.alias("unique_views"),
        F.count_if(is_like()).alias("likes"),
        watch.alias("total_watch_time"),
        users.alias("unique_users"),
        countries.alias("countries_reached"),
    ]


def _with_hourly_ratios(df: DataFrame) -> DataFrame:
    return df.select(
        "video_id", "timestamp", "unique_views", "likes", "total_watch_time",
        "unique_users", "countries_reached",
        guarded_ratio(F.col("likes"), F.col("unique_views")).alias("engagement_rate"),
        guarded_ratio(F.col("total_watch_time"), F.col("unique_views")).alias("avg_watch_time"),
    )


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Per video and UTC clock hour: viewers, likes, watch time, users, countries.

    One pass over all hours.  Each event gives a row for its user, with what is
    summed, and one for its country; rows of one user or country are merged first,
    so a hot video spreads over its distinct users instead of landing in one task.
    """
    rows = events.select("video_id", hour_floor(F.col("event_timestamp")).alias("timestamp"), F.inline(F.array(
        F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("value"), is_view().alias("viewed"),
                 is_like().cast("long").alias("likes"), F.when(is_view(), F.col("watch_time")).alias("watch_time")),
        F.struct(F.lit(False).alias("is_user"), F.col("country_code").alias("value"), F.lit(None).cast("boolean").alias("viewed"),
                 F.lit(None).cast("long").alias("likes"), F.lit(None).cast("double").alias("watch_time")))))
    values = rows.groupBy("video_id", "timestamp", "is_user", "value").agg(
        F.max("viewed").alias("viewed"), F.sum("likes").alias("likes"), F.sum("watch_time").alias("watch_time"))
    is_user, named = F.col("is_user"), F.col("value").isNotNull()
    return _with_hourly_ratios(values.groupBy("video_id", "timestamp").agg(
        F.count_if(is_user & named & F.col("viewed")).alias("unique_views"),
        F.coalesce(F.sum("likes"), F.lit(0)).alias("likes"),
        F.coalesce(F.sum("watch_time"), F.lit(0.0)).alias("total_watch_time"),
        F.count_if(is_user & named).alias("unique_users"),
        F.count_if(~is_user & named).alias("countries_reached")))


def approx_hourly_metrics(events: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Hourly metrics with HyperLogLog estimates for the three distinct counts.

    Sketches merge map-side, so no per-user shuffle is needed; likes and watch
    time stay exact.
    """
    grouped = events.groupBy("video_id", hour_floor(F.col("event_timestamp")).alias("timestamp")).agg(
        *_hourly_measures(
            approx_distinct(F.when(is_view(), F.col("user_id")), lg_k),
            approx_distinct(F.col("user_id"), lg_k),
            approx_distinct(F.col("country_code"), lg_k),
        )
    )
    return _with_hourly_ratios(grouped)


def hourly_viewer_sketches(events: DataFrame) -> DataFrame:
    """Per video and UTC hour: views, likes, watch time of views and a sketch of the viewers."""
    return events.groupBy("video_id", hour_floor(F.col("event_timestamp")).alias("hour")).agg(
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
        F.coalesce(F.sum(F.when(is_view(), F.col("watch_time"))), F.lit(0.0)).alias("watch_time"),
        sketch(F.when(is_view(), F.col("user_id"))).alias("viewers"))


def daily_summary(hours: DataFrame) -> DataFrame:
    """Days from hourly sketches: a viewer seen in several hours of a day counts once."""
    return hours.groupBy("video_id", F.to_date("hour").alias("day")).agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.sum("watch_time").alias("watch_time"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers")).cast("long").alias("unique_viewers"))


def hourly_metrics_for_hour(events: DataFrame, t) -> DataFrame:
    """Hourly metrics of the clock hour holding instant t only."""
    start = hour_floor(ts_lit(t))
    rows = events.where((F.col("event_timestamp") >= start)
                        & (F.col("event_timestamp") < start + F.expr("INTERVAL 1 HOUR")))
    if "event_date" in events.columns:
        rows = rows.where(F.col("event_date") == F.to_date(start))
    return hourly_metrics(rows)


# ---------------------------------------------------------------- trailing hour

TRAILING_COLUMNS = ["video_id", "timestamp", "unique_views", "likes", "total_watch_time",
                    "unique_users", "countries_reached", "device_breakdown",
                    "quality_breakdown", "engagement_rate"]


def _trailing_measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Trailing-hour measures and breakdowns of rows already tagged with ``timestamp``.

    The measures and the two breakdowns are separate aggregations joined on
    the key; each breakdown is counted per (key, value) first, so the map a
    group collects has at most one entry per distinct device or quality.
    """
    user = F.col("user_id")
    measures = rows.groupBy(*keys).agg(
        count_distinct_null_as_value(user, is_view()).alias("unique_views"),
        F.count_if(is_like()).alias("likes"),
        F.coalesce(F.sum(F.when(is_view(), F.col("watch_time"))), F.lit(0.0)).alias("total_watch_time"),
        count_distinct_null_as_value(user).alias("unique_users"),
        count_distinct_null_as_value(F.col("country_code")).alias("countries_reached"),
    )
    dims = F.explode(F.array(
        F.struct(F.lit("device").alias("dim"), F.col("device_type").alias("key")),
        F.struct(F.lit("quality").alias("dim"), F.col("playback_quality").alias("key")),
    )).alias("d")
    counted = (rows.select(*keys, dims).select(*keys, "d.dim", "d.key")
               .groupBy(*keys, "dim", "key").count())
    maps = counted.groupBy(*keys).agg(
        map_of_counts(F.when(F.col("dim") == "device", F.col("key")), F.col("count")).alias("device_breakdown"),
        map_of_counts(F.when(F.col("dim") == "quality", F.col("key")), F.col("count")).alias("quality_breakdown"),
    )
    joined = measures.join(maps, keys)
    return joined.select(
        *TRAILING_COLUMNS[:-1],
        guarded_ratio(F.col("likes"), F.col("unique_views")).alias("engagement_rate"),
    )


def trailing_rows(events: DataFrame, t) -> DataFrame:
    """Rows with t-1h <= event_timestamp <= t, stamped with timestamp = t."""
    end = ts_lit(t)
    start = end - F.expr("INTERVAL 1 HOUR")
    rows = where_time(events, "event_timestamp", start, end)
    return rows.withColumn("timestamp", end)


def trailing_batch_metrics(events: DataFrame, t) -> DataFrame:
    """Per-video metrics over the closed hour ending at t, one flat row per video."""
    return _trailing_measures(trailing_rows(events, t), ["video_id", "timestamp"])


def trailing_batch_backfill(events: DataFrame) -> DataFrame:
    """Trailing-hour metrics at every whole hour t whose range [t-1h, t] has rows.

    Each row is tagged with the one or two runs it belongs to (a row exactly
    on a whole hour belongs to two) and all runs aggregate in one pass.
    """
    ts = F.col("event_timestamp")
    first = hour_ceil(ts)
    runs = F.when(first == ts, F.array(first, first + F.expr("INTERVAL 1 HOUR"))).otherwise(F.array(first))
    tagged = events.withColumn("timestamp", F.explode(runs))
    return _trailing_measures(tagged, ["video_id", "timestamp"])


def _breakdown(events: DataFrame, t, column: str, name: str) -> DataFrame:
    rows = trailing_rows(events, t)
    counted = rows.groupBy("video_id", column).count()
    return counted.groupBy("video_id").agg(map_of_counts(F.col(column), F.col("count")).alias(name))


def device_breakdown(events: DataFrame, t) -> DataFrame:
    """Per video, events of every type per device over [t-1h, t]; NULL devices left out."""
    return _breakdown(events, t, "device_type", "device_breakdown")


def quality_breakdown(events: DataFrame, t) -> DataFrame:
    """Per video, events of every type per playback quality over [t-1h, t]."""
    return _breakdown(events, t, "playback_quality", "quality_breakdown")


# ---------------------------------------------------------------- history

def events_for_hours(events: DataFrame, start, end) -> DataFrame:
    """Only the events whose clock hour starts in [start, end].

    floor_hour(ts) >= start  <=>  ts >= ceil_hour(start), and
    floor_hour(ts) <= end    <=>  ts <  floor_hour(end) + 1h,
    stated on the raw timestamp so the scan and partition filters apply.
    """
    lo = hour_ceil(ts_lit(start))
    hi = hour_floor(ts_lit(end)) + F.expr("INTERVAL 1 HOUR")
    return where_time(events, "event_timestamp", lo, hi, True, False)


HISTORICAL_COLUMNS = ["video_id", "start_time", "end_time", "views", "likes", "watch_time",
                      "unique_users", "countries_reached", "engagement_rate", "avg_watch_time"]


def historical_metrics(hourly: DataFrame, start, end, video_ids=None) -> DataFrame:
    """Re-aggregate hourly rows whose hour start lies in [start, end].

    Exactly the service's arithmetic: distinct users are summed over hours
    (overcounting), countries take the hourly maximum (undercounting) and the
    two ratios are unweighted means of hourly values.
    """
    rows = where_time(hourly, "timestamp", start, end)
    rows = for_videos(rows, video_ids)
    return rows.groupBy("video_id").agg(
        F.sum("unique_views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("total_watch_time").alias("watch_time"),
        F.sum("unique_users").alias("unique_users"),
        F.max("countries_reached").alias("countries_reached"),
        F.avg("engagement_rate").alias("engagement_rate"),
        F.avg("avg_watch_time").alias("avg_watch_time"),
    ).select(
        "video_id", ts_lit(start).alias("start_time"), ts_lit(end).alias("end_time"),
        *HISTORICAL_COLUMNS[3:],
    )


SUMMED_OVER_HOURS = {"views": "unique_views", "likes": "likes", "watch_time": "total_watch_time",
                     "unique_users": "unique_users"}
MEAN_OVER_HOURS = ["engagement_rate", "avg_watch_time"]
BLOCK_BITS = 3
"""Blocks of hours grow by a factor of 2 ** BLOCK_BITS."""
HOUR_MICROS = 3_600_000_000


def historical_for_ranges(hourly: DataFrame, ranges: DataFrame) -> DataFrame:
    """Historical metrics for many (request_id, video_id, range_start, range_end) requests.

    Hourly rows are summed in aligned blocks of 1, 8, 64, ... hours, up to the
    longest range.  A request meets only the blocks that tile its closed range, at
    most 14 of each size, so a long range costs little more than a short one, an
    hour is copied few times and those of a popular video are spread over many keys.
    """
    start, end = F.unix_micros("range_start"), F.unix_micros("range_end")
    hour = F.lit(HOUR_MICROS)
    asks = ranges.select("request_id", "video_id",
                         ((start + F.pmod(-start, hour)) / hour).cast("long").alias("first"),
                         ((end - F.pmod(end, hour)) / hour).cast("long").alias("last")).where("first <= last")
    lo, hi, longest = asks.agg(F.min("first"), F.max("last"), F.max(F.col("last") - F.col("first") + 1)).first()
    lo, hi, longest = lo or 0, hi or 0, longest or 1
    levels = (longest.bit_length() - 1) // BLOCK_BITS
    tiles = asks.withColumns({"first": F.col("first") - lo, "last": F.col("last") - lo}).select(
        "request_id", "video_id", F.inline(covering_blocks("first", "last", levels, BLOCK_BITS)))

    summed = [*SUMMED_OVER_HOURS.values(), *MEAN_OVER_HOURS]
    hours = hourly.withColumn("h", (F.unix_micros("timestamp") / hour).cast("long")).where(F.col("h").between(lo, hi))
    blocks = hours.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(levels)))) \
        .groupBy("video_id", "k", F.expr(f"shiftright(h - {lo}, {BLOCK_BITS} * k)").alias("j")).agg(
            F.count(F.lit(1)).alias("hours"), F.max("countries_reached").alias("countries_reached"),
            *[F.sum(c).alias(c) for c in summed])
    return tiles.join(blocks, ["video_id", "k", "j"]).groupBy("request_id").agg(
        *[F.sum(c).alias(name) for name, c in SUMMED_OVER_HOURS.items()],
        F.max("countries_reached").alias("countries_reached"),
        *[(F.sum(c) / F.sum("hours")).alias(c) for c in MEAN_OVER_HOURS])


# ---------------------------------------------------------------- recent

def recent_summary(events: DataFrame, as_of, window_seconds: float = 300) -> DataFrame:
    """Per video over [as_of - w, as_of]: viewers of any type, likes, watch time, countries."""
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {float(window_seconds)} SECONDS")
    rows = where_time(events, "event_timestamp", start, end)
    return rows.groupBy("video_id").agg(
        count_distinct_nonnull(F.col("user_id")).alias("unique_viewers"),
        F.count_if(is_like()).alias("likes"),
        F.sum("watch_time").alias("total_watch_time"),
        count_distinct_nonnull(F.col("country_code")).alias("countries_reached"),
    )


def recent_record(events: DataFrame, as_of, window_seconds: float = 300) -> DataFrame:
    """The live-record measures over [as_of - w, as_of], as the fallback computes them."""
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {float(window_seconds)} SECONDS")
    rows = where_time(events, "event_timestamp", start, end)
    return window_record_measures(rows.groupBy("video_id"), exact=True).select(
        "video_id", *RECORD_COLUMNS)


# ---------------------------------------------------------------- sliding windows

RECORD_COLUMNS = ["views", "likes", "watch_time", "unique_users", "countries_reached",
                  "engagement_rate", "avg_watch_time"]


def window_record_measures(grouped, exact: bool = True, lg_k: int = APPROX_LG_K) -> DataFrame:
    """The seven live-record measures of each group.

    ``exact=False`` estimates the two distinct counts with HyperLogLog
    sketches, whose size is bounded however popular the video.
    """
    if exact:
        users = F.count_distinct(F.col("user_id"))
        countries = F.count_distinct(F.col("country_code"))
    else:
        users = approx_distinct(F.col("user_id"), lg_k)
        countries = approx_distinct(F.col("country_code"), lg_k)
    agg = grouped.agg(
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
        F.coalesce(F.sum(F.when(is_view(), F.col("watch_time"))), F.lit(0.0)).alias("watch_time"),
        users.alias("unique_users"),
        countries.alias("countries_reached"),
    )
    return agg.withColumn("engagement_rate", guarded_ratio(F.col("likes"), F.col("views"))) \
              .withColumn("avg_watch_time", guarded_ratio(F.col("watch_time"), F.col("views")))


def sliding_window(ts: Column, size_seconds: int = 300, slide_seconds: int = 60) -> Column:
    return F.window(ts, f"{int(size_seconds)} seconds", f"{int(slide_seconds)} seconds")


def realtime_metrics_batch(events: DataFrame, size_seconds: int = 300, slide_seconds: int = 60,
                           exact: bool = True) -> DataFrame:
    """Sliding-window live records over stored events (each row in size/slide windows).

    Exact records are counted by intervals: no event is copied for each of its windows.
    """
    if exact and size_seconds % slide_seconds == 0:
        return _interval_records(events, size_seconds * 1_000_000, slide_seconds * 1_000_000)
    grouped = events.groupBy(sliding_window(F.col("event_timestamp"), size_seconds, slide_seconds).alias("w"),
                             "video_id")
    return window_record_measures(grouped, exact).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "video_id", *RECORD_COLUMNS)


def _interval_records(events: DataFrame, size: int, slide: int) -> DataFrame:
    """Exact live records of windows of `size` microseconds, one every `slide`.

    Counts and sums are taken per slide first, and only those few rows are added up
    by window.  A user who is seen in slide m counts in the windows that begin from
    m - size + slide to m; where these runs of one user touch, they become one.  A
    run adds 1 where it begins and takes it away behind its end, so a running sum
    along time gives each window's distinct users, and countries likewise.
    """
    times = F.unix_micros("event_timestamp")
    rows = events.withColumn("slide", times - F.pmod(times, F.lit(slide)))
    sums = rows.groupBy("video_id", "slide").agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"),
        F.coalesce(F.sum(F.when(is_view(), F.col("watch_time"))), F.lit(0.0)).alias("watch_time"))
    sums = sums.select("video_id", F.explode(F.sequence(F.col("slide") - (size - slide), F.col("slide"), F.lit(slide))).alias("start"),
                       "views", "likes", "watch_time", F.lit(True).alias("held"))

    seen = F.explode(F.array(F.struct(F.lit("users").alias("kind"), F.col("user_id").alias("value")),
                             F.struct(F.lit("countries").alias("kind"), F.col("country_code").alias("value")))).alias("seen")
    seen = rows.select("video_id", "slide", seen).select("video_id", "slide", "seen.*").where("value IS NOT NULL").distinct()
    along = Window.partitionBy("video_id", "kind", "value").orderBy("slide")
    apart = lambda other: other.isNull() | (F.abs(other - F.col("slide")) > size)
    runs = seen.select(
        "video_id", "kind", F.when(apart(F.lag("slide").over(along)), F.col("slide") - (size - slide)).alias("begin"),
        F.when(apart(F.lead("slide").over(along)), F.col("slide") + slide).alias("behind"))
    turns = F.explode(F.array(F.struct(F.col("begin").alias("start"), F.lit(1).alias("change")), F.struct(F.col("behind").alias("start"), F.lit(-1).alias("change")))).alias("turn")
    turns = runs.select("video_id", "kind", turns).select("video_id", "kind", "turn.*").where("start IS NOT NULL")
    turns = turns.select("video_id", "start", *[F.when(F.col("kind") == kind, F.col("change")).alias(kind) for kind in ("users", "countries")])

    starts = sums.unionByName(turns, allowMissingColumns=True).groupBy("video_id", "start").agg(
        F.max("held").alias("held"), *[F.sum(c).alias(c) for c in ("views", "likes", "watch_time", "users", "countries")])
    so_far = Window.partitionBy("video_id").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda kind: F.coalesce(F.sum(kind).over(so_far), F.lit(0))
    windows = starts.select("*", running("users").alias("unique_users"), running("countries").alias("countries_reached"))
    return windows.where("held").select(
        F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + size).alias("window_end"),
        "video_id", "views", "likes", "watch_time", "unique_users", "countries_reached",
        guarded_ratio(F.col("likes"), F.col("views")).alias("engagement_rate"),
        guarded_ratio(F.col("watch_time"), F.col("views")).alias("avg_watch_time"))
