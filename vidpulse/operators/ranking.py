"""Top-k rankings by engagement rate (ties by video id, byte order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_order() -> list:
    return [F.col("engagement_rate").desc(), F.col("video_id").asc()]


def top_per_hour(hourly: DataFrame, n: int = 10) -> DataFrame:
    """Per hour, the n rows with the highest engagement rate, ranked 1..n.

    ``row_number() <= n`` is planned with a per-partition group limit before
    the shuffle, so each hour ships at most n rows per input partition.
    """
    w = Window.partitionBy("timestamp").orderBy(*rate_order())
    ranked = hourly.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "timestamp", "rank", "video_id", "unique_views", "likes", "engagement_rate")


def top_videos(records: DataFrame, n: int = 10, columns=("views", "likes", "engagement_rate")) -> DataFrame:
    """The n records with the highest engagement rate, ranked 1..n.

    ``orderBy().limit(n)`` plans as a distributed take-ordered (each task keeps
    its n best); only those n rows are ranked afterwards.
    """
    top = records.orderBy(*rate_order()).limit(n)
    w = Window.orderBy(*rate_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "video_id", *columns)
