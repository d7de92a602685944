"""Live-state replay against a step-by-step model, on stored logs and hand cases."""

from datetime import datetime, timedelta

import pytest
from vidpulse.plans import live_state_reports as reports
from vidpulse.sources.tables import metric_updates

T0 = datetime(2024, 1, 1, 0, 0, 0)


def model(rows, as_of):
    """Replay the log one operation at a time; {(video, metric): (value, expiry)}."""
    seen, ops = set(), {}
    for r in rows:
        if r.op_time > as_of or (r.op_id, r.metric) in seen:
            continue
        seen.add((r.op_id, r.metric))
        ops.setdefault((r.video_id, r.op_time, r.op_id), []).append(r)
    records = {}
    for (video, t, _), fields in sorted(ops.items(), key=lambda kv: (kv[0][1], kv[0][2], kv[0][0])):
        rec = records.get(video)
        if rec is not None and rec["expiry"] is not None and rec["expiry"] <= t:
            rec = None
        if rec is None:
            rec = {"fields": {}, "expiry": None}
        if fields[0].op == "set":
            for f in fields:
                rec["fields"][f.metric] = f.value
            ttl = max((f.ttl_seconds for f in fields if f.ttl_seconds is not None), default=None)
            ttl = 3600 if ttl in (None, 0) else ttl
            rec["expiry"] = t if ttl < 0 else t + timedelta(seconds=ttl)
        else:
            for f in fields:
                rec["fields"][f.metric] = rec["fields"].get(f.metric, 0.0) + f.value
        records[video] = rec
    out = {}
    for video, rec in records.items():
        if rec["expiry"] is not None and rec["expiry"] <= as_of:
            continue
        for metric, value in rec["fields"].items():
            out[(video, metric)] = (value, rec["expiry"])
    return out


def assert_states_equal(got, want):
    assert set(got) == set(want)
    for key, (value, expiry) in want.items():
        assert got[key][1] == expiry, key
        assert got[key][0] == pytest.approx(value, rel=1e-12, abs=1e-9), key


def hand_log(spark):
    """The state cases: two videos, sets with lifetimes, increments, expiry."""
    rows = [
        (1, "A", 0, "set", "views", 10.0, 100), (1, "A", 0, "set", "likes", 1.0, 100),
        (2, "B", 0, "set", "views", 7.0, 0),
        (3, "A", 50, "incr", "views", 5.0, None),
        (4, "A", 60, "set", "likes", 4.0, 100),
        (5, "A", 200, "incr", "views", 2.0, None),
        (5, "A", 200, "incr", "views", 2.0, None),
    ]
    data = [(i, v, T0 + timedelta(seconds=s), op, m, val, ttl) for i, v, s, op, m, val, ttl in rows]
    return spark.createDataFrame(
        data, "op_id bigint, video_id string, op_time timestamp, op string, metric string, "
              "value double, ttl_seconds int")


def test_increments_ignore_sets(spark, small_dir):
    totals = reports.increment_metrics(spark, small_dir).collect()
    rows = metric_updates(spark, small_dir).collect()
    last = max(r.op_time for r in rows)
    want = {}
    for key in {(r.op_id, r.metric): r for r in rows if r.op == "incr" and r.op_time <= last}.values():
        want[(key.video_id, key.metric)] = want.get((key.video_id, key.metric), 0.0) + key.value
    assert {(r.video_id, r.metric): r.total for r in totals} == pytest.approx(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_merge_equals_full_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    merged = reports.merge_live_state(spark, data_dir).collect()
    full = reports.upsert_metrics(spark, data_dir).collect()
    def as_dict(rows):
        return {(r.video_id, r.metric): (r.value, r.expires_at) for r in rows}

    assert_states_equal(as_dict(merged), as_dict(full))
