"""Running sums and last-seen values along a time order, split by time buckets.

A plain ``Window.partitionBy(key).orderBy(time)`` puts every row of a key in
one task; a key holding a third of the data would then run on one core.  This
scan partitions by (key, time bucket) instead:

1. inside each (key, bucket), an ordinary running window;
2. per (key, bucket), a one-row summary (bucket total, last value in it);
3. over the summaries of a key (one row per bucket, so small), the carry of
   all earlier buckets;
4. the carry is joined back on (key, bucket) and combined with the local value.

Sums combine by addition and "last non-NULL value" by preferring the local
value, so the result equals one running window over the whole key.  Steps 1
and 4 share the (key, bucket) partitioning, so a scan costs one shuffle of the
rows plus small shuffles of the summaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Running:
    """One running column: ``kind`` is "sum" or "last" (last non-NULL value)."""

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def prefix_scan(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                specs: list[Running]) -> DataFrame:
    """Add one running column per spec along ``order`` within each ``keys`` group.

    ``bucket`` must be non-decreasing along ``order`` (a time bucket of the
    leading order column).  Exclusive specs leave the current row out.
    """
    parts = [*keys, BUCKET]
    values = {s.name: f"_scan_v_{s.name}" for s in specs}
    rows = df.withColumn(BUCKET, bucket)
    for s in specs:
        rows = rows.withColumn(values[s.name], s.expr)

    ordering = [F.col(c) for c in order]
    upto_here = Window.partitionBy(*parts).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    before_here = Window.partitionBy(*parts).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)

    def local(s: Running) -> Column:
        w = upto_here if s.inclusive else before_here
        v = F.col(values[s.name])
        return (F.sum(v) if s.kind == "sum" else F.last(v, ignorenulls=True)).over(w)

    rows = rows.select("*", *[local(s).alias(f"_scan_l_{s.name}") for s in specs])

    position = F.struct(*ordering)
    summary = rows.groupBy(*parts).agg(*[
        (F.sum(values[s.name]) if s.kind == "sum"
         else F.max_by(F.col(values[s.name]), F.when(F.col(values[s.name]).isNotNull(), position))
         ).alias(f"_scan_b_{s.name}")
        for s in specs
    ])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*parts, *[
        (F.sum(f"_scan_b_{s.name}") if s.kind == "sum"
         else F.last(f"_scan_b_{s.name}", ignorenulls=True)).over(earlier).alias(f"_scan_c_{s.name}")
        for s in specs
    ])

    joined = rows.join(carry, parts, "left")
    out = []
    for s in specs:
        loc, car = F.col(f"_scan_l_{s.name}"), F.col(f"_scan_c_{s.name}")
        if s.kind == "sum":
            out.append((F.coalesce(car, F.lit(0)) + F.coalesce(loc, F.lit(0))).alias(s.name))
        else:
            out.append(F.coalesce(loc, car).alias(s.name))
    drop = [BUCKET, *values.values(), *[f"_scan_l_{s.name}" for s in specs],
            *[f"_scan_c_{s.name}" for s in specs]]
    return joined.select("*", *out).drop(*drop)
