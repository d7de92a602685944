"""Readers for the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a data folder.
Readers declare the schema (no inference) and leave projection and filters to
the caller, so Catalyst pushes them into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vidpulse.functions.schemas import (
    API_REQUESTS_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_UPDATES_SCHEMA,
    RAW_EVENTS_SCHEMA,
)

TABLE_SCHEMAS = {
    "raw_events": RAW_EVENTS_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "metric_updates": METRIC_UPDATES_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages")


def metric_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_updates")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")
