"""Stream jobs: restart from a checkpoint, batch independence, parity with batch reports.

The message logs here are made up for the test and written as several files,
so that the stream sees them as separate micro-batches.
"""

import json
import os
import shutil
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from vidpulse.functions.schemas import MESSAGE_SCHEMA, METRIC_UPDATES_SCHEMA
from vidpulse.operators import engagement, ingest
from vidpulse.plans import stream_reports
from vidpulse.streaming import jobs, sinks, sources

T0 = datetime(2024, 1, 1, 10, 0, 0)


def message_rows(n_files=3, per_file=40):
    """Deliveries with valid events, a few bad bodies, a redelivery and late events."""
    files = []
    mid = 0
    for f in range(n_files):
        rows = []
        for i in range(per_file):
            mid += 1
            t = T0 + timedelta(minutes=7 * f, seconds=13 * i)
            event = {"video_id": f"VIDEO{(mid % 3):06d}", "event_timestamp": int((t - datetime(1970, 1, 1)).total_seconds()),
                     "event_type": ["view", "like", "comment", "share"][mid % 4], "user_id": f"u{mid % 7}",
                     "country_code": ["US", "DE", "ZZ"][mid % 3]}
            if mid % 5 == 0:
                event["watch_time"] = 12.5
            body = json.dumps(event).encode()
            if mid % 17 == 0:
                body = b"{truncated"
            rows.append((mid, t + timedelta(seconds=2), bytearray(body)))
        if f == n_files - 1:
            rows.append(rows[0])
            late = {"video_id": "VIDEO000000", "event_timestamp": int((T0 - datetime(1970, 1, 1)).total_seconds()),
                    "event_type": "view", "user_id": "late"}
            rows.append((10_000, T0 + timedelta(hours=1), bytearray(json.dumps(late).encode())))
        files.append(rows)
    return files


def write_files(spark, folder, files, schema, prefix):
    paths = []
    for i, rows in enumerate(files):
        tmp = os.path.join(folder, f"_tmp_{prefix}{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        target = os.path.join(folder, f"{prefix}{i:03d}.parquet")
        shutil.copy(os.path.join(tmp, part), target)
        paths.append(target)
    return paths


def feed(spark, scratch, files, schema, prefix):
    staging = os.path.join(scratch, "staging")
    source = os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    paths = write_files(spark, staging, files, schema, prefix)
    return source, paths


def test_ingest_resumes_without_loss_or_doubles(spark, scratch):
    files = message_rows()
    source, paths = feed(spark, scratch, files, MESSAGE_SCHEMA, "m")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path in paths[:2]:
        shutil.copy(path, source)
    sinks.run_to_end(jobs.ingest_event_stream(sources.message_stream(spark, source, "m*.parquet", 1), out, ck))
    shutil.copy(paths[2], source)
    sinks.run_to_end(jobs.ingest_event_stream(sources.message_stream(spark, source, "m*.parquet", 1), out, ck))
    sinks.run_to_end(jobs.ingest_event_stream(sources.message_stream(spark, source, "m*.parquet", 1), out, ck))
    delivered = [r for rows in files for r in rows]
    messages = spark.createDataFrame(delivered, MESSAGE_SCHEMA)
    want = ingest.typed_events(ingest.check_messages(messages)).drop("event_date")
    got = jobs.read_ingested(spark, out).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    dead = jobs.read_dead_letters(spark, out).count()
    assert got.count() + dead == len(delivered)


def test_window_streams_match_batch(spark, scratch):
    files = message_rows()
    source, paths = feed(spark, scratch, files, MESSAGE_SCHEMA, "m")
    for path in paths:
        shutil.copy(path, source)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    events = jobs.valid_event_stream(sources.message_stream(spark, source, "m*.parquet", 1))
    sinks.run_to_end(jobs.realtime_metrics_stream(events, out, ck))
    got = jobs.read_all_windows(spark, out)
    messages = spark.createDataFrame([r for rows in files for r in rows], MESSAGE_SCHEMA)
    want = engagement.realtime_metrics_batch(ingest.typed_events(ingest.check_messages(messages)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_failed_batch_is_given_to_the_logic_again(spark, scratch):
    source, paths = feed(spark, scratch, message_rows(), MESSAGE_SCHEMA, "m")
    for path in paths:
        shutil.copy(path, source)
    out, ck, calls = os.path.join(scratch, "out"), os.path.join(scratch, "ck"), []

    def logic(events, batch_id):
        sinks.write_batch(events.select("message_id"), out, batch_id)
        calls.append((batch_id, events.count()))
        if len(calls) == 2:
            raise RuntimeError("made up for the test")

    run = lambda: sinks.run_to_end(jobs.for_each_batch(sources.message_stream(spark, source, "m*.parquet", 1), logic, ck))
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert [batch for batch, _ in calls] == [0, 1, 1, 2] and calls[1] == calls[2]
    stored = [r.message_id for r in spark.read.parquet(out).collect()]
    messages = spark.createDataFrame([r for rows in message_rows() for r in rows], MESSAGE_SCHEMA)
    assert sorted(stored) == sorted(r.message_id for r in ingest.typed_events(ingest.check_messages(messages)).collect())


def test_windows_are_written_once_when_they_close(spark, scratch):
    """Made up for the test: an event on time, then a late one, a much later one and one ahead of its time."""
    A = "VIDEO000001"

    def rows(*deliveries):
        return [(i, T0 + timedelta(seconds=published), json.dumps({"video_id": A, "event_type": "view", "user_id": user,
                 "event_timestamp": int((T0 + timedelta(seconds=at)).replace(tzinfo=timezone.utc).timestamp())}).encode())
                for i, user, published, at in deliveries]

    files = [rows((1, "a", 5, 0), (2, "b", 185, 180)), rows((3, "c", 300, 30), (4, "a", 400, 400)), rows((5, "a", 4000, 3990), (6, "b", 4001, 9000))]
    source, paths = feed(spark, scratch, files, MESSAGE_SCHEMA, "m")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path in paths:
        shutil.copy(path, source)
        sinks.run_to_end(jobs.realtime_metrics_stream(jobs.valid_event_stream(sources.message_stream(spark, source, "m*.parquet", 1)), out, ck))
    minute = lambda time: round((time - T0).total_seconds() / 60)
    late = {(r.message_id, minute(r.window_end)) for r in jobs.read_late_events(spark, out).collect()}
    assert late == {(3, end) for end in (1, 2, 3)}
    written = Counter(minute(r.window_end) for r in sinks.read_table(spark, out, jobs.WINDOW_SCHEMA).collect())
    assert written == {end: 2 if end <= 3 else 1 for end in range(1, 12)}
    messages = spark.createDataFrame([r for rows in files for r in rows], MESSAGE_SCHEMA)
    want = engagement.realtime_metrics_batch(ingest.typed_events(ingest.check_messages(messages)))
    assert sorted(jobs.read_all_windows(spark, out).collect()) == sorted(want.collect())


def update_files():
    """An update log in three out-of-order files, with a replayed copy (made up)."""
    def row(op_id, video, secs, op, metric, value, ttl=None):
        return (op_id, video, T0 + timedelta(seconds=secs), op, metric, value, ttl)
    first = [row(1, "A", 0, "set", "views", 10.0, 100), row(2, "B", 10, "incr", "views", 1.0),
             row(3, "A", 50, "incr", "views", 5.0)]
    second = [row(5, "A", 200, "incr", "views", 2.0), row(6, "B", 300, "set", "likes", 3.0, -1),
              row(7, "C", 310, "set", "views", 9.0, 0)]
    third = [row(4, "A", 60, "set", "likes", 4.0, 100), row(3, "A", 50, "incr", "views", 5.0),
             row(8, "C", 320, "incr", "views", 1.0)]
    return [first, second, third]


def test_sliding_groups_number_every_membership(spark, scratch):
    from pyspark.sql import Window
    files = message_rows()
    source, paths = feed(spark, scratch, files, MESSAGE_SCHEMA, "m")
    for path in paths:
        shutil.copy(path, source)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    events = ingest.typed_events(ingest.check_messages(sources.message_stream(spark, source, "m*.parquet", 1)))
    sinks.run_to_end(jobs.sliding_event_groups_stream(events, out, ck))
    stored = spark.read.parquet(out).drop("batch_id")
    got = jobs.number_groups(stored)
    messages = spark.createDataFrame([r for rows in files for r in rows], MESSAGE_SCHEMA)
    valid = ingest.typed_events(ingest.check_messages(messages))
    minute = F.date_trunc("minute", "event_timestamp")
    want = valid.select(F.explode(F.sequence(minute - F.expr("INTERVAL 240 SECONDS"), minute,
                                             F.expr("INTERVAL 60 SECONDS"))).alias("window_start"), "*")
    want = want.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 300 SECONDS"))
    order = Window.partitionBy("window_start", "video_id").orderBy("event_timestamp", "message_id")
    want = want.withColumn("position", F.row_number().over(order).cast("int")).select(*got.columns)
    assert got.count() == 5 * valid.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("merge_every", [1, 16])
def test_event_buffer_keeps_recent_distinct_bodies(spark, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(jobs, "MERGE_EVERY", merge_every)
    files = message_rows()
    source, paths = feed(spark, scratch, files, MESSAGE_SCHEMA, "m")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    window = 3600 + 600
    for path in paths:
        shutil.copy(path, source)
        sinks.run_to_end(jobs.stream_event_buffer(sources.message_stream(spark, source, "m*.parquet", 1),
                                                  out, ck, window))
    got = sorted((r.video_id, r.event_timestamp, r.body) for r in jobs.read_buffer(spark, out, window).collect())
    messages = spark.createDataFrame([r for rows in files for r in rows], MESSAGE_SCHEMA)
    valid = ingest.check_messages(messages).where("valid").collect()
    latest = {}
    for r in valid:
        latest[r.video_id] = max(r.publish_time, latest.get(r.video_id, r.publish_time))
    want = sorted({(r.video_id, r.event_timestamp, r.text) for r in valid
                   if r.event_timestamp > latest[r.video_id] - timedelta(seconds=window)})
    assert got == want and 0 < len(want) < len(valid)


def test_approx_window_stream_within_bounds(spark, scratch):
    import math
    files = message_rows()
    far = {"video_id": "VIDEO000001", "event_timestamp": 4_000_000_000, "event_type": "view", "user_id": "far"}
    files[0].append((20_000, T0, bytearray(json.dumps(far).encode())))
    files[2].append((20_001, T0, bytearray(json.dumps(far | {"event_timestamp": 86_400}).encode())))
    source, paths = feed(spark, scratch, files, MESSAGE_SCHEMA, "m")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path in paths:
        shutil.copy(path, source)
        events = jobs.valid_event_stream(sources.message_stream(spark, source, "m*.parquet", 1))
        sinks.run_to_end(jobs.realtime_metrics_stream(events, out, ck, exact=False))
    approx = jobs.read_approx_windows(spark, out)
    messages = spark.createDataFrame([r for rows in files for r in rows], MESSAGE_SCHEMA)
    exact = engagement.realtime_metrics_batch(ingest.typed_events(ingest.check_messages(messages)))
    rows = exact.join(approx.select("window_start", "video_id", *[F.col(c).alias(f"a_{c}") for c in
                                    ("views", "unique_users", "countries_reached")]),
                      ["window_start", "video_id"], "full").collect()
    assert rows
    for r in rows:
        assert r.views == r.a_views
        for c in ("unique_users", "countries_reached"):
            est, val = r[f"a_{c}"], r[c]
            assert abs(est - val) <= math.ceil(0.05 * val) + 1 and (est == 0) == (val == 0)


def test_monitor_counts_late_requests_over_batches(spark, scratch):
    from vidpulse.functions.schemas import API_REQUESTS_SCHEMA
    from vidpulse.operators import monitoring
    times = [datetime(2060, 1, 1), *[T0 + timedelta(seconds=40 * i) for i in range(20)], datetime(1970, 1, 2)]
    rows = [(i, t, "health", None, None, None, 200, None if i % 5 == 0 else 100.0 * i, i % 4 == 0)
            for i, t in enumerate(times)]
    source, paths = feed(spark, scratch, [rows[:5], rows[5:14], rows[14:]], API_REQUESTS_SCHEMA, "r")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path in paths:
        shutil.copy(path, source)
        requests = spark.readStream.schema(API_REQUESTS_SCHEMA).parquet(source)
        sinks.run_to_end(jobs.monitor_stream(requests, out, ck))
    grouped = spark.createDataFrame(rows, API_REQUESTS_SCHEMA).groupBy(engagement.sliding_window(F.col("ts")).alias("w"))
    measured = monitoring.window_measures(grouped).select("w.start", "w.end", "*").drop("w").withColumnsRenamed(
        {"start": "window_start", "end": "window_end"})
    def key(df):
        return sorted((r.window_start, r.requests, r.errors, r.samples, round(r.mean_latency_ms or -1, 6),
                       r.latency_alert, r.error_alert) for r in df.collect())
    assert key(jobs.read_monitor(spark, out)) == key(monitoring.window_alerts(measured))


def test_a_batch_that_empties_the_state_reads_back_empty(spark, scratch):
    rows = [(1, "VIDEO000001", T0, "set", "views", 5.0, 60), (2, "VIDEO000002", T0 + timedelta(hours=2), "set", "views", 1.0, -5)]
    source, paths = feed(spark, scratch, [rows[:1], rows[1:]], METRIC_UPDATES_SCHEMA, "u")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for path, left in zip(paths, (1, 0)):
        shutil.copy(path, source)
        sinks.run_to_end(jobs.live_state_stream(spark.readStream.schema(METRIC_UPDATES_SCHEMA).parquet(source), out, ck))
        assert jobs.read_live_state(spark, out).count() == left


def test_an_old_event_adds_one_day_to_what_a_batch_reads(spark, scratch):
    days = [datetime(1970, 1, 2, 5), datetime(2000, 1, 1), datetime(2023, 12, 31, 23), T0]
    rows = [(i, "VIDEO000001", day, "view", "u", 1.0, "US", "tv", "720p", None) for i, day in enumerate(days)]
    events = spark.createDataFrame(rows, jobs.WINDOW_EVENT_SCHEMA).withColumn("event_date", F.to_date("event_timestamp"))
    sinks.write_batch(events, scratch, 0, ["event_date"])
    times = spark.createDataFrame([(days[0],), (T0,)], "t timestamp")
    read = jobs.events_of_days(spark, scratch, times)
    assert sorted(r.event_timestamp for r in read.collect()) == [days[0], T0]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [unix_date(event_date" in plan


def test_late_events_do_not_depend_on_the_files_of_the_log(spark, scratch):
    messages = spark.createDataFrame([row for rows in message_rows() for row in rows], MESSAGE_SCHEMA)
    found = []
    for files in (1, 4):
        folder = os.path.join(scratch, f"in-{files}")
        messages.repartition(files).write.parquet(os.path.join(folder, "event_messages.parquet"))
        found.append(Counter(stream_reports.late_event_drops(spark, folder, batches=3).collect()))
    assert found[0] and found[0] == found[1]


def test_a_log_is_streamed_in_as_many_batches_as_asked(spark, scratch):
    messages = spark.createDataFrame([row for rows in message_rows() for row in rows], MESSAGE_SCHEMA).repartition(4)
    log, out, ck = (os.path.join(scratch, name) for name in ("log", "out", "ck"))
    stream_reports.stream_in_order(messages, log, 3, lambda: [
        jobs.read_event_stream(sources.message_stream(spark, log, "*.parquet"), out, ck)])
    read = sinks.read_table(spark, out, MESSAGE_SCHEMA, keep_batch=True)
    assert read.count() == messages.count() and read.select("batch_id").distinct().count() == 3
