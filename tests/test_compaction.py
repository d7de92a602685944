"""Compacted stream tables: the same rows, fewer files, and streams that go on from them."""

import os

import pytest

from vidpulse.plans import stream_reports
from vidpulse.sources import snapshots
from vidpulse.sources.tables import event_messages
from vidpulse.streaming import compaction, sinks


def _rows(table):
    columns = [c for c in table.read().columns if c != "expires_at"]  # set from the clock
    return sorted((tuple(r) for r in table.read().select(*columns).collect()), key=repr)


def _run(spark, log, root):
    for query in stream_reports.start_table_streams(spark, log, root):
        sinks.run_to_end(query)
    return compaction.stream_tables(spark, *(os.path.join(root, name) for name in ("live", "hourly", "buffer")))


def test_streams_go_on_from_compacted_tables(spark, small_dir, scratch, monkeypatch):
    messages = event_messages(spark, small_dir)
    middle = messages.approxQuantile("message_id", [0.5], 0.0)[0]
    parts = [messages.where(f"message_id <= {middle}"), messages.where(f"message_id > {middle}")]
    logs = [f"{scratch}/{name}" for name in ("first", "second")]
    plain, compacted = f"{scratch}/plain", f"{scratch}/compacted"
    for part in parts:
        for log in logs:
            part.coalesce(1).write.mode("append").parquet(log)
        expected, tables = _run(spark, logs[0], plain), _run(spark, logs[1], compacted)
        before = {name: _rows(table) for name, table in tables.items()}
        assert before == {name: _rows(table) for name, table in expected.items()}

        with monkeypatch.context() as broken:
            broken.setattr(snapshots, "_point", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                compaction.compact_all(tables)
        assert {name: _rows(table) for name, table in tables.items()} == before
        for _ in range(2):
            for name, rows, files, left in compaction.compact_all(tables):
                assert rows == len(before[name]) and left <= files
            assert {name: _rows(table) for name, table in tables.items()} == before
