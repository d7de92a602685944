"""Structured Streaming jobs over the event, update and request logs.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started query.  Sinks are ``foreachBatch`` writers
that are idempotent per batch id (see ``sinks``), so a restart from the
checkpoint neither loses nor doubles a batch.

Exact windowed metrics keep no per-window state: each micro-batch stores its
events, and the windows (or hours) that it closes or corrects are computed from
the stored events.  No event is lost for being late and no state row grows with a
video's audience.  The approximate window records and the request monitor store
each batch's counts, sums and sketches, which add up when the table is read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions.columns import guarded_ratio
from vidpulse.functions.schemas import EVENT_COLUMNS, EVENT_FIELDS, METRIC_UPDATES_SCHEMA, RECORD_FIELDS
from vidpulse.operators import ingest, live_state, monitoring
from vidpulse.operators.ordered_scan import Running, prefix_scan
from vidpulse.operators.engagement import hourly_metrics, realtime_metrics_batch, sketch, sliding_window
from vidpulse.sources import event_store
from vidpulse.streaming import sinks


def _start(df: DataFrame, checkpoint: str, handler, output_mode: str = "append", available_now: bool = True,
           name: str | None = None):
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- raw message log

def read_event_stream(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Copy the message log unchanged into a table, one partition per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out, batch_id)

    return _start(messages, checkpoint, handle, available_now=available_now)


INGESTED_SCHEMA = T.StructType([T.StructField("message_id", T.LongType()), *EVENT_FIELDS,
                                T.StructField("payload", T.BinaryType())])
DEAD_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()), T.StructField("error", T.StringType())])


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Validate one micro-batch once and feed both sinks from that single pass.

    Valid events go to ``<out>/raw_events`` partitioned by event_date (rows
    range-partitioned and sorted by video and type within a day), with the
    original body kept beside the typed columns; every other delivery goes to
    ``<out>/dead_letters`` with its body and error code.
    """
    checked = ingest.check_messages(batch).select(
        "message_id", "publish_time", "data", "valid", "error", *EVENT_COLUMNS, "event_date").persist()
    try:
        valid = checked.where(F.col("valid")).select(
            "message_id", *EVENT_COLUMNS, F.col("data").alias("payload"), "event_date")
        keys = ["event_date", "video_id", "event_type", "event_timestamp"]
        valid = valid.repartitionByRange(*keys).sortWithinPartitions(*keys)
        sinks.write_batch(valid, os.path.join(out, "raw_events"), batch_id, ["event_date"])
        dead = ingest.dead_letters(checked).withColumn("publish_date", F.to_date("publish_time"))
        sinks.write_batch(dead, os.path.join(out, "dead_letters"), batch_id, ["publish_date"])
    finally:
        checked.unpersist()


def ingest_event_stream(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Decode and validate every delivery; store valid events and dead letters."""
    return _start(messages, checkpoint, lambda b, i: ingest_batch(b, i, out), available_now=available_now)


def read_ingested(spark, out: str) -> DataFrame:
    return sinks.read_table(spark, os.path.join(out, "raw_events"), INGESTED_SCHEMA, [("event_date", "date")])


def read_dead_letters(spark, out: str) -> DataFrame:
    return sinks.read_table(spark, os.path.join(out, "dead_letters"), DEAD_SCHEMA, [("publish_date", "date")])


RECOVERED_BATCH = -1
"""Events recovered from dead letters; no micro-batch has this number."""


def recover_dead_letters(spark, out: str) -> DataFrame:
    """Store the events that dead letters hold once broken optional fields count as absent.

    They take a place of their own in the ingested events table, so a rerun replaces
    them.  Dead letters stay.  Returns, per video and hour with recovered events,
    their number and the hourly metrics over all its stored events, which are put in
    place of those in the hourly metrics table of the folder.
    """
    dead = read_dead_letters(spark, out).withColumnRenamed("payload", "data")
    recovered = ingest.check_messages(dead, lenient=True).where(F.col("valid")).select(
        "message_id", *EVENT_COLUMNS, F.col("data").alias("payload"), "event_date")
    sinks.write_batch(recovered, os.path.join(out, "raw_events"), RECOVERED_BATCH, ["event_date"])
    events = sinks.read_table(spark, os.path.join(out, "raw_events"), INGESTED_SCHEMA, [("event_date", "date")], keep_batch=True)
    events = events.withColumn("timestamp", F.date_trunc("hour", "event_timestamp"))
    keys = ["video_id", "timestamp"]
    found = events.where(F.col(sinks.BATCH_COLUMN) == RECOVERED_BATCH).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("recovered_events")).checkpoint(eager=True)
    restated = hourly_metrics(events.join(found, keys, "left_semi").drop("timestamp")).checkpoint(eager=True)
    event_store.merge_hourly_metrics(spark, restated, out)
    return found.join(restated, keys)


def valid_event_stream(messages: DataFrame) -> DataFrame:
    """Typed valid events of a message stream with their publish time; no event is too late."""
    return ingest.check_messages(messages).where(F.col("valid")).select(
        "message_id", "publish_time", *EVENT_COLUMNS, "event_date")


# ---------------------------------------------------------------- windowed metrics

def _upsert(out: str, partition_cols: list[str] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out, batch_id, partition_cols)
    return handle


def hourly_metrics_stream(events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Tumbling UTC hours per video, kept current in the hourly metrics table of the warehouse `out`.

    Each micro-batch stores its events and rewrites the hours it touched,
    computed from all stored events of those hours for the touched videos:
    exact, never late, and no per-hour sets of users held in streaming state.
    """
    event_store.ensure_table(events.sparkSession, out, "hourly_metrics")  # readers find it before the first batch
    return _start(events, checkpoint, lambda b, i: recompute_touched_hours(b, i, out),
                  available_now=available_now)


def recompute_touched_hours(batch: DataFrame, batch_id: int, out: str) -> None:
    batch = batch.persist()
    try:
        _recompute_hours(batch, batch_id, out)
    finally:
        batch.unpersist()


def _recompute_hours(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    events_path = os.path.join(out, "_events")
    sinks.write_batch(batch.select(*[f.name for f in WINDOW_EVENT_SCHEMA.fields], "event_date"),
                      events_path, batch_id, ["event_date"])
    touched = batch.select("video_id", F.date_trunc("hour", "event_timestamp").alias("timestamp")).distinct()
    touched = touched.checkpoint(eager=True)
    stored = events_of_days(spark, events_path, touched.select("timestamp"))
    relevant = stored.withColumn("timestamp", F.date_trunc("hour", "event_timestamp")).join(
        touched.hint("merge"), ["video_id", "timestamp"], "left_semi").drop("timestamp")
    event_store.merge_hourly_metrics(spark, hourly_metrics(relevant), out)


def events_of_days(spark, path: str, times: DataFrame) -> DataFrame:
    """Stored events of the days that hold the given times, reading no other day's partition.

    The days become a list in the partition filter, so one very old event in a
    batch adds one day to it, not the history since.
    """
    days = times.select(F.unix_date(F.to_date(times.columns[0]))).distinct().collect()
    stored = sinks.read_table(spark, path, WINDOW_EVENT_SCHEMA, [("event_date", "date")])
    return stored.where(F.unix_date("event_date").isin([d[0] for d in days]))


def window_partials(events: DataFrame, size_seconds: int = 300, slide_seconds: int = 60) -> DataFrame:
    """Counts, sums and HyperLogLog sketches of each sliding window and video, which add up over batches."""
    view = F.col("event_type") == "view"
    return events.groupBy(sliding_window(F.col("event_timestamp"), size_seconds, slide_seconds).alias("w"),
                          "video_id").agg(
        F.count_if(view).alias("views"),
        F.count_if(F.col("event_type") == "like").alias("likes"),
        F.coalesce(F.sum(F.when(view, F.col("watch_time"))), F.lit(0.0)).alias("watch_time"),
        sketch(F.col("user_id")).alias("users"),
        sketch(F.col("country_code")).alias("countries"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "video_id",
             *[f.name for f in WINDOW_PARTIAL_FIELDS])


WINDOW_PARTIAL_FIELDS = [
    T.StructField("views", T.LongType()), T.StructField("likes", T.LongType()),
    T.StructField("watch_time", T.DoubleType()), T.StructField("users", T.BinaryType()),
    T.StructField("countries", T.BinaryType())]
WINDOW_PARTIAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("video_id", T.StringType()), *WINDOW_PARTIAL_FIELDS])


def read_approx_windows(spark, out: str) -> DataFrame:
    """The approximate live record of every window and video, over all batches."""
    partials = sinks.read_table(spark, out, WINDOW_PARTIAL_SCHEMA)
    estimate = lambda column: F.hll_sketch_estimate(F.hll_union_agg(column)).cast("long")
    return partials.groupBy("window_start", "window_end", "video_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.sum("watch_time").alias("watch_time"),
        estimate("users").alias("unique_users"), estimate("countries").alias("countries_reached"),
    ).select("*", guarded_ratio(F.col("likes"), F.col("views")).alias("engagement_rate"),
             guarded_ratio(F.col("watch_time"), F.col("views")).alias("avg_watch_time"))


def realtime_metrics_stream(events: DataFrame, out: str, checkpoint: str, exact: bool = True,
                            available_now: bool = True, delay_seconds: int = 0):
    """Sliding-window live records of a stream of typed events with their publish time.

    Exact records are written once, when their window closes, and again only if an
    event comes later still (see ``close_windows``).  Approximate records store each batch's
    counts and sketches, which ``read_approx_windows`` adds up; nothing is late.
    """
    if not exact:
        return _start(events, checkpoint, lambda b, i: sinks.write_batch(window_partials(b), out, i),
                      available_now=available_now)
    return _start(events, checkpoint, lambda b, i: close_windows(b, i, out, delay_seconds),
                  available_now=available_now)


WINDOW_EVENT_SCHEMA = T.StructType([T.StructField("message_id", T.LongType()), *EVENT_FIELDS])
WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("video_id", T.StringType()), T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("watch_time", T.DoubleType()),
    T.StructField("unique_users", T.LongType()), T.StructField("countries_reached", T.LongType()),
    T.StructField("engagement_rate", T.DoubleType()), T.StructField("avg_watch_time", T.DoubleType())])


def read_windows(spark, out: str) -> DataFrame:
    """The live record of every window and video that was written, as the latest batch left it."""
    return sinks.latest_rows(sinks.read_table(spark, out, WINDOW_SCHEMA, keep_batch=True), ["window_start", "video_id"])


def read_window_events(spark, out: str) -> DataFrame:
    """The valid events that the windows are computed from."""
    return sinks.read_table(spark, os.path.join(out, "_events"), WINDOW_EVENT_SCHEMA, [("event_date", "date")])


CLOSED_SCHEMA = T.StructType([T.StructField("watermark", T.TimestampType())])
LATE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("publish_time", T.TimestampType()),
    T.StructField("video_id", T.StringType()), T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("watermark", T.TimestampType())])


def _watermark(spark, out: str, before: int | None = None) -> int | None:
    """Up to when windows have closed, in epoch microseconds, or None before the first batch."""
    marks = sinks.read_table(spark, os.path.join(out, "_closed"), CLOSED_SCHEMA, keep_batch=True)
    marks = marks if before is None else marks.where(F.col(sinks.BATCH_COLUMN) < before)
    return marks.agg(F.unix_micros(F.max("watermark"))).first()[0]


def _windows_ending(events: DataFrame, after: int | None, upto: int | None, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Records of the windows that end in (after, upto], from the events since the first of them began."""
    if after is not None:
        first = F.timestamp_micros(F.lit(after - size_seconds * 1_000_000))
        events = events.where((F.col("event_timestamp") >= first) & (F.col("event_date") >= F.to_date(first)))
    end = F.unix_micros("window_end")
    records = realtime_metrics_batch(events, size_seconds, slide_seconds)
    records = records if after is None else records.where(end > after)
    return records if upto is None else records.where(end <= upto)


def close_windows(batch: DataFrame, batch_id: int, out: str, delay_seconds: int = 0, size_seconds: int = 300,
                  slide_seconds: int = 60) -> None:
    """Store one batch of events and write the records of the windows that it closes.

    A window closes when the watermark passes its end: the latest event time seen,
    or the latest publish time if that is earlier, less the delay.  An event that
    comes later is listed in the table of late events, and its windows are written
    again from all their events, so none is lost.
    """
    batch = batch.persist()
    try:
        spark = batch.sparkSession
        latest = batch.agg(F.unix_micros(F.least(F.max("event_timestamp"), F.max("publish_time")))).first()[0]
        if latest is None:
            return
        sinks.write_batch(batch.select(*WINDOW_EVENT_SCHEMA.fieldNames(), "event_date"),
                          os.path.join(out, "_events"), batch_id, ["event_date"])
        before = _watermark(spark, out, batch_id)
        watermark = max(latest - delay_seconds * 1_000_000, before if before is not None else latest - delay_seconds * 1_000_000)
        records = _windows_ending(read_window_events(spark, out), before, watermark, size_seconds, slide_seconds)
        if before is not None:
            late = window_memberships(batch, size_seconds, slide_seconds, ["publish_time"]).where(
                F.unix_micros("window_end") <= before).withColumn("watermark", F.timestamp_micros(F.lit(before)))
            late = late.select(*LATE_SCHEMA.fieldNames()).checkpoint(eager=True)
            sinks.write_batch(late, os.path.join(out, "_late"), batch_id)
            touched = late.select("window_start", "video_id").distinct()
            records = records.unionByName(_records_of(spark, out, touched, size_seconds, slide_seconds))
        sinks.write_batch(records, out, batch_id)
        sinks.write_batch(spark.range(1).select(F.timestamp_micros(F.lit(watermark)).alias("watermark")),
                          os.path.join(out, "_closed"), batch_id)
    finally:
        batch.unpersist()


def read_all_windows(spark, out: str, size_seconds: int = 300, slide_seconds: int = 60) -> DataFrame:
    """Closed windows as written, and those still open as their events stand now."""
    watermark = _watermark(spark, out)
    opened = _windows_ending(read_window_events(spark, out), watermark, None, size_seconds, slide_seconds)
    return read_windows(spark, out).unionByName(opened)


def read_late_events(spark, out: str) -> DataFrame:
    """Each event that came after one of its windows had closed, with that window and the watermark then."""
    return sinks.read_table(spark, os.path.join(out, "_late"), LATE_SCHEMA)


def recompute_touched_windows(batch: DataFrame, batch_id: int, out: str, size_seconds: int = 300,
                              slide_seconds: int = 60) -> DataFrame:
    """Store one batch of events, then rewrite the records of every (window, video)
    the batch touched, computed from all stored events of those windows.

    Nothing is late and no state grows with a window's audience; the work per
    batch is the stored events of the touched windows (recent minutes, plus
    the windows of any late event), read with time and day pruning.  The
    batch is cached for the handler, so each body is validated once.
    """
    batch = batch.persist()
    try:
        return _recompute_windows(batch, batch_id, out, size_seconds, slide_seconds)
    finally:
        batch.unpersist()


def _recompute_windows(batch: DataFrame, batch_id: int, out: str, size_seconds: int,
                       slide_seconds: int) -> DataFrame:
    spark = batch.sparkSession
    events_path = os.path.join(out, "_events")
    sinks.write_batch(batch.select(*[f.name for f in WINDOW_EVENT_SCHEMA.fields], "event_date"),
                      events_path, batch_id, ["event_date"])
    touched = window_memberships(batch, size_seconds, slide_seconds).select("window_start", "video_id").distinct()
    records = _records_of(spark, out, touched.checkpoint(eager=True), size_seconds, slide_seconds)
    sinks.write_batch(records, out, batch_id)
    return records


def _records_of(spark, out: str, touched: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Records of these windows and videos, from all their stored events.

    There are about as many of them as events in a large batch, so they are never
    gathered in one place for the joins.
    """
    last_slide = F.col("window_start") + F.expr(f"INTERVAL {int(size_seconds - slide_seconds)} SECONDS")
    slides = touched.select("video_id", F.explode(F.sequence(
        "window_start", last_slide, F.expr(f"INTERVAL {int(slide_seconds)} SECONDS"))).alias("slide")).distinct()
    stored = events_of_days(spark, os.path.join(out, "_events"), slides.select("slide"))
    relevant = stored.withColumn("slide", F.timestamp_micros(_slide_start(slide_seconds))).join(
        slides.hint("merge"), ["video_id", "slide"], "left_semi").drop("slide")
    records = realtime_metrics_batch(relevant, size_seconds, slide_seconds)
    return records.join(touched.hint("merge"), ["window_start", "video_id"], "left_semi")


def _slide_start(slide_seconds: int) -> Column:
    """Microseconds of the latest multiple of the slide up to the event's time."""
    ts = F.unix_micros("event_timestamp")
    return ts - F.pmod(ts, F.lit(slide_seconds * 1_000_000))


def window_memberships(events: DataFrame, size_seconds: int = 300, slide_seconds: int = 60,
                       also: list[str] | None = None) -> DataFrame:
    """One row per (window, event): the size/slide windows [s, s + size) holding
    each event, s a multiple of the slide.  Stateless, so nothing is late."""
    step = slide_seconds * 1_000_000
    last_start = _slide_start(slide_seconds)
    count = size_seconds // slide_seconds
    starts = F.sequence(last_start - F.lit((count - 1) * step), last_start, F.lit(step))
    fields = ["message_id", *[c for c in EVENT_COLUMNS if c != "video_id"], *(also or [])]
    exploded = events.select(F.explode(starts).alias("s"), "video_id", *fields)
    return exploded.select(F.timestamp_micros("s").alias("window_start"),
                           F.timestamp_micros(F.col("s") + F.lit(size_seconds * 1_000_000)).alias("window_end"),
                           "video_id", *fields)


def sliding_event_groups_stream(events: DataFrame, out: str, checkpoint: str, size_seconds: int = 300,
                                slide_seconds: int = 60, available_now: bool = True):
    """Store every (window, video, event) membership of the stream, per batch.

    Window assignment needs no state; positions inside a group are numbered
    when the table is read (``number_groups``), so no group is ever collected
    into one row or one task.
    """
    return _start(window_memberships(events, size_seconds, slide_seconds), checkpoint, _upsert(out),
                  available_now=available_now)


def number_groups(memberships: DataFrame) -> DataFrame:
    """Give each event its 1-based place in its (window, video) group, ordered by
    event_timestamp then message_id, with a scan bucketed by event second."""
    second = F.floor(F.unix_micros("event_timestamp") / F.lit(1_000_000)).cast("long")
    numbered = prefix_scan(memberships, ["window_start", "video_id"], ["event_timestamp", "message_id"],
                           second, [Running("position", "sum", F.lit(1))])
    fields = ["message_id", *[c for c in EVENT_COLUMNS if c != "video_id"]]
    return numbered.select("window_start", "window_end", "video_id", F.col("position").cast("int").alias("position"),
                           *fields)


# ---------------------------------------------------------------- monitoring

MONITOR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("requests", T.LongType()), T.StructField("errors", T.LongType()),
    T.StructField("samples", T.LongType()), T.StructField("latency_ms", T.DoubleType())])


ALERT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("requests", T.LongType()), T.StructField("errors", T.LongType()),
    T.StructField("error_rate_pct", T.DoubleType()), T.StructField("samples", T.LongType()),
    T.StructField("mean_latency_ms", T.DoubleType()), T.StructField("latency_alert", T.BooleanType()),
    T.StructField("error_alert", T.BooleanType())])


def monitor_stream(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Write the latency and error-rate alerts of every sliding five-minute window that a batch touches.

    Each batch stores its request counts and latency sums, which add up over
    batches, so a request counts however late it arrives.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = os.path.join(out, "_sums")
        measured = batch.groupBy(sliding_window(F.col("ts")).alias("w")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(F.col("is_error")).alias("errors"),
            F.count("latency_ms").alias("samples"), F.sum("latency_ms").alias("latency_ms"))
        sinks.write_batch(measured.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                          "requests", "errors", "samples", "latency_ms"), sums, batch_id)
        stored = sinks.read_table(batch.sparkSession, sums, MONITOR_SCHEMA, keep_batch=True)
        touched = stored.where(F.col(sinks.BATCH_COLUMN) == batch_id).select("window_start")
        totals = stored.join(touched, "window_start", "left_semi").groupBy("window_start", "window_end").agg(
            *[F.sum(c).alias(c) for c in ("requests", "errors", "samples", "latency_ms")])
        mean = F.when(F.col("samples") > 0, F.col("latency_ms") / F.col("samples"))
        sinks.write_batch(monitoring.window_alerts(totals.withColumn("mean_latency_ms", mean)), out, batch_id)

    return _start(requests, checkpoint, handle, available_now=available_now)


def read_monitor(spark, out: str) -> DataFrame:
    """The alerts of every window, as the latest batch that touched it left them."""
    return sinks.latest_rows(sinks.read_table(spark, out, ALERT_SCHEMA, keep_batch=True), ["window_start"])


# ---------------------------------------------------------------- user logic

def for_each_batch(messages: DataFrame, logic: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool = True):
    """Run user logic on each micro-batch of decoded, valid events.

    The logic receives the typed events and the batch id.  An exception stops
    the query before the batch is committed in the checkpoint, so a restart
    replays the same batch; logic that writes by batch id stays exactly-once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = ingest.typed_events(ingest.check_messages(batch)).persist()
        try:
            logic(events, batch_id)
        finally:
            events.unpersist()

    return _start(messages, checkpoint, handle, available_now=available_now)



# ---------------------------------------------------------------- event buffer

BUFFER_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("body", T.StringType())])
MARK_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("latest_publish", T.TimestampType())])


MERGE_EVERY = 16
"""Batches after which the buffer's files are merged and its old entries dropped."""


def current_entries(entries: DataFrame, marks: DataFrame, window_seconds: int) -> DataFrame:
    """Distinct (video, body) entries newer than their video's latest publish time minus the window."""
    latest = marks.groupBy("video_id").agg(F.max("latest_publish").alias("latest_publish"))
    cutoff = F.col("latest_publish") - F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
    return entries.dropDuplicates(["video_id", "body"]).join(latest, "video_id").where(
        F.col("event_timestamp") > cutoff).drop("latest_publish")


def compact_buffer(spark, out: str, window_seconds: int = 300, through: int | None = None) -> None:
    """Merge the buffer's finished batches and drop the entries that have grown too old."""
    buffer_path, mark_path = os.path.join(out, "buffer"), os.path.join(out, "marks")
    marks = sinks.read_table(spark, mark_path, MARK_SCHEMA, keep_batch=True)
    marks = marks if through is None else marks.where(F.col(sinks.BATCH_COLUMN) <= through)
    sinks.compact(spark, buffer_path, BUFFER_SCHEMA, keep=lambda rows: current_entries(rows, marks, window_seconds), through=through)
    newest = F.max_by(F.struct("latest_publish", sinks.BATCH_COLUMN), "latest_publish").alias("m")
    sinks.compact(spark, mark_path, MARK_SCHEMA, keep=lambda rows: rows.groupBy("video_id").agg(newest).select("video_id", "m.*"), through=through)


def buffer_batch(batch: DataFrame, batch_id: int, out: str, window_seconds: int) -> None:
    """Add one batch's entries and its videos' latest publish times; nothing stored before is written again.

    Every MERGE_EVERY batches the finished ones are merged without their old entries.
    """
    checked = ingest.check_messages(batch).where(F.col("valid")).select(
        "video_id", "publish_time", "event_timestamp", "text").persist()
    try:
        marks = checked.groupBy("video_id").agg(F.max("publish_time").alias("latest_publish"))
        entries = checked.select("video_id", "event_timestamp", F.col("text").alias("body"))
        sinks.write_batch(current_entries(entries, marks, window_seconds), os.path.join(out, "buffer"), batch_id)
        sinks.write_batch(marks, os.path.join(out, "marks"), batch_id)
    finally:
        checked.unpersist()
    if batch_id and batch_id % MERGE_EVERY == 0:
        compact_buffer(batch.sparkSession, out, window_seconds, through=batch_id - 1)


def stream_event_buffer(messages: DataFrame, out: str, checkpoint: str, window_seconds: int = 300,
                        available_now: bool = True):
    """Keep each video's recent distinct event bodies, trimmed as the stream advances."""
    return _start(messages, checkpoint, lambda b, i: buffer_batch(b, i, out, window_seconds),
                  available_now=available_now)


def read_buffer(spark, out: str, window_seconds: int = 300) -> DataFrame:
    return current_entries(sinks.read_table(spark, os.path.join(out, "buffer"), BUFFER_SCHEMA),
                           sinks.read_table(spark, os.path.join(out, "marks"), MARK_SCHEMA), window_seconds)


# ---------------------------------------------------------------- live state

STATE_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("expires_at", T.TimestampType()),
    T.StructField("last_op_time", T.TimestampType()), T.StructField("last_op_id", T.LongType())])
APPLIED_SCHEMA = T.StructType([T.StructField("applied_through", T.TimestampType())])


def _finished_batch(spark, mark_path: str, schema: T.StructType, before: int | None = None) -> int | None:
    """The latest batch in a marker table, which has a row for every snapshot, even an empty one."""
    marks = sinks.read_table(spark, mark_path, schema, keep_batch=True)
    if before is not None:
        marks = marks.where(F.col(sinks.BATCH_COLUMN) < before)
    return marks.agg(F.max(sinks.BATCH_COLUMN)).first()[0]


def _snapshot(spark, path: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
    """Rows that exactly this batch wrote."""
    rows = sinks.read_table(spark, path, schema, keep_batch=True)
    return rows.where(F.col(sinks.BATCH_COLUMN) == F.lit(batch_id)).drop(sinks.BATCH_COLUMN)


def live_state_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Fold one batch of the update log into the live state snapshot.

    The batch is appended to the stored log first.  Videos whose new rows all
    come after the state's instant are merged incrementally from their stored
    records; videos with rows at or before it (out of order, or replayed
    copies) are replayed from their stored log, so every operation takes
    effect in (op_time, op_id) order exactly once.  The snapshot is taken at
    the latest operation time seen, which drops expired records.
    """
    spark = batch.sparkSession
    log_path = os.path.join(out, "log")
    sinks.write_batch(batch, log_path, batch_id)
    rows = sinks.read_table(spark, log_path, METRIC_UPDATES_SCHEMA, keep_batch=True) \
        .where(F.col(sinks.BATCH_COLUMN) <= batch_id).drop(sinks.BATCH_COLUMN)
    fresh = sinks.read_table(spark, log_path, METRIC_UPDATES_SCHEMA, keep_batch=True) \
        .where(F.col(sinks.BATCH_COLUMN) == batch_id).drop(sinks.BATCH_COLUMN)
    state_path, applied_path = os.path.join(out, "state"), os.path.join(out, "applied")
    finished = _finished_batch(spark, applied_path, APPLIED_SCHEMA, batch_id)
    prev_state = _snapshot(spark, state_path, STATE_SCHEMA, finished)
    newest = fresh.agg(F.unix_micros(F.max("op_time"))).first()[0]
    if newest is None:
        return
    before = None if finished is None else _snapshot(spark, applied_path, APPLIED_SCHEMA, finished).select(
        F.unix_micros("applied_through")).first()[0]
    upto = newest if before is None else max(newest, before)
    if before is None:
        state = live_state.Replay(rows).fields_at(upto)
    else:
        late = fresh.where(F.unix_micros("op_time") <= before).select("video_id").distinct()
        kept = prev_state.join(late, "video_id", "left_anti")
        merged = live_state.merge_state(kept, fresh.join(late, "video_id", "left_anti"), before, upto)
        replayed = live_state.Replay(rows.join(late, "video_id", "left_semi")).fields_at(upto)
        state = merged.unionByName(replayed)
    sinks.write_batch(state.select(*[f.name for f in STATE_SCHEMA.fields]), state_path, batch_id)
    sinks.write_batch(spark.range(1).select(live_state.ts_lit(upto).alias("applied_through")),
                      applied_path, batch_id)


def live_state_stream(updates: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep each video's live record from the update log across batches."""
    return _start(updates, checkpoint, lambda b, i: live_state_batch(b, i, out), available_now=available_now)


def read_live_state(spark, out: str) -> DataFrame:
    last = _finished_batch(spark, os.path.join(out, "applied"), APPLIED_SCHEMA)
    return _snapshot(spark, os.path.join(out, "state"), STATE_SCHEMA, last).select(
        "video_id", "metric", "value", "expires_at")


# ---------------------------------------------------------------- live records from windows

def live_records_batch(batch: DataFrame, batch_id: int, out: str, ttl_seconds: int = 3600) -> None:
    """Recompute the windows a batch touched and set each video's newest one as
    its live record with the default lifetime."""
    records = recompute_touched_windows(batch, batch_id, os.path.join(out, "windows"))
    written = sinks.read_table(batch.sparkSession, os.path.join(out, "windows"), records.schema,
                               keep_batch=True).where(F.col(sinks.BATCH_COLUMN) == batch_id)
    newest = written.groupBy("video_id").agg(
        F.max_by(F.struct("window_end", *RECORD_FIELDS), "window_end").alias("r"))
    live = newest.select("video_id", "r.*", (F.current_timestamp()
                         + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")).alias("expires_at"))
    sinks.write_batch(live, os.path.join(out, "live_state"), batch_id)


def live_metrics_stream(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> list:
    """Ingest the message stream and keep each video's sliding-window record live.

    Two queries share the source: the ingest query stores events and dead
    letters; the window query recomputes the sliding-window records its batch
    touched and upserts each video's newest record into the live state table
    with the default lifetime.
    """
    ingest_query = ingest_event_stream(messages, os.path.join(out, "ingest"), os.path.join(checkpoint, "ingest"),
                                       available_now)
    events = ingest.typed_events(ingest.check_messages(messages))
    window_query = _start(events, os.path.join(checkpoint, "windows"),
                          lambda b, i: live_records_batch(b, i, out), available_now=available_now)
    return [ingest_query, window_query]


LIVE_RECORD_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("views", T.LongType()), T.StructField("likes", T.LongType()),
    T.StructField("watch_time", T.DoubleType()), T.StructField("unique_users", T.LongType()),
    T.StructField("countries_reached", T.LongType()), T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("avg_watch_time", T.DoubleType()), T.StructField("expires_at", T.TimestampType())])


def read_live_records(spark, out: str) -> DataFrame:
    """Per video, the stored record of its newest window (latest write among equals)."""
    rows = sinks.read_table(spark, os.path.join(out, "live_state"), LIVE_RECORD_SCHEMA, keep_batch=True)
    newest = rows.groupBy("video_id").agg(
        F.max_by(F.struct(*[f.name for f in LIVE_RECORD_SCHEMA.fields if f.name != "video_id"]),
                 F.struct("window_end", sinks.BATCH_COLUMN)).alias("r"))
    return newest.select("video_id", "r.*")
