"""Order-insensitive comparison of a Spark result with a DuckDB query result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_events", "event_messages", "metric_updates", "api_requests"]


def duck(data_dir: str, time_zone: str = "Asia/Kathmandu") -> duckdb.DuckDBPyConnection:
    """DuckDB views over a data folder.  The session zone is deliberately not
    UTC (and not a whole-hour offset), so statements must not depend on it."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), _norm_value(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((str(k), _norm_value(x)) for k, x in v))
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.3e}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return repr(_coarse(row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm_value(x) for x in row) for row in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    out = []
    for row in rel.fetchall():
        vals = []
        for x in row:
            if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                x = pd.Timestamp(x)
            vals.append(_norm_value(x))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql: str) -> int:
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
    return len(got)
