"""Column expressions shared by the batch and streaming operators."""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_epoch_micros(value: datetime) -> int:
    """Epoch microseconds of a datetime; a naive datetime is taken as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond


def ts_lit(value) -> Column:
    """An instant as a timestamp column.

    Accepts UTC text ('2026-02-10 12:00:00'), a datetime (naive means UTC),
    epoch microseconds, or a column.  Literals fold to constants, so filters
    built from them still reach the Parquet scan.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, datetime):
        return F.timestamp_micros(F.lit(to_epoch_micros(value)))
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    raise TypeError(f"not an instant: {value!r}")


def latest_micros(df: DataFrame, column: str) -> int | None:
    """Largest value of a timestamp column as epoch microseconds (one scalar)."""
    return df.agg(F.unix_micros(F.max(column))).first()[0]


def earliest_micros(df: DataFrame, column: str) -> int | None:
    return df.agg(F.unix_micros(F.min(column))).first()[0]


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def hour_ceil(ts: Column) -> Column:
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, ts).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when the denominator is 0 (the service's rule)."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def count_distinct_nonnull(value: Column, condition: Column | None = None) -> Column:
    if condition is not None:
        value = F.when(condition, value)
    return F.count_distinct(value)


def count_distinct_null_as_value(value: Column, condition: Column | None = None) -> Column:
    """Distinct values where NULL counts as one more value (pandas nunique(dropna=False))."""
    is_null = value.isNull().cast("int")
    if condition is not None:
        value = F.when(condition, value)
        is_null = F.when(condition, is_null)
    return F.count_distinct(value) + F.coalesce(F.max(is_null), F.lit(0))


def date_bounds(df: DataFrame, start, end) -> Column | None:
    """Extra predicate on the ``event_date`` partition column, when present.

    Spark does not derive a partition filter from a timestamp filter, so the
    day bounds are stated explicitly for partition pruning.
    """
    if "event_date" not in df.columns:
        return None
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_date") >= F.to_date(ts_lit(start)))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.to_date(ts_lit(end)))
    return cond


def where_time(df: DataFrame, column: str, start=None, end=None,
               start_inclusive: bool = True, end_inclusive: bool = True) -> DataFrame:
    ts = F.col(column)
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((ts >= ts_lit(start)) if start_inclusive else (ts > ts_lit(start)))
    if end is not None:
        cond = cond & ((ts <= ts_lit(end)) if end_inclusive else (ts < ts_lit(end)))
    day = date_bounds(df, start, end) if column == "event_timestamp" else None
    if day is not None:
        cond = cond & day
    return df.where(cond)


def map_of_counts(key: Column, count: Column) -> Column:
    """Aggregate: map from each non-NULL key to its count; empty map if none."""
    entries = F.collect_list(F.when(key.isNotNull(), F.struct(key.alias("key"), count.alias("value"))))
    return F.map_from_entries(entries)


def covering_blocks(first: str, last: str, levels: int, bits: int = 1) -> Column:
    """Aligned blocks (level k, index j) of steps that exactly tile the
    steps [first, last]: per level, the outermost blocks inside the range
    whose parent block is not inside it.  A block of level k has 2 ** (bits * k)
    steps, so at most 2 * (2 ** bits - 1) blocks of a level are needed."""
    inside = ("(({j}) * shiftleft(1L, {k}) >= {a} AND (({j}) + 1) * shiftleft(1L, {k}) - 1 <= {b})")
    size = f"shiftleft(1L, {bits} * k)"
    lo = f"CAST(floor(({first} + {size} - 1) / {size}) AS BIGINT)"
    hi = f"CAST(floor(({last} + 1) / {size}) AS BIGINT) - 1"
    parent_inside = inside.format(j=f"div(j, {1 << bits})", k=f"{bits} * (k + 1)", a=first, b=last)
    outermost = ", ".join(f"{lo} + {n}, {hi} - {n}" for n in range((1 << bits) - 1))
    blocks = (f"flatten(transform(sequence(0, {levels}), k -> "
              f"transform(filter(array_distinct(array({outermost})), "
              f"j -> j <= {hi} AND j >= {lo} AND NOT {parent_inside}), j -> named_struct('k', k, 'j', j))))")
    return F.expr(f"CASE WHEN {first} <= {last} THEN {blocks} ELSE array() END")
