"""Streaming sources: the message log and the other logs as unbounded tables.

Sources are folders of Parquet files with a declared schema (no inference);
``file_glob`` picks the log's files inside the folder, or names a folder in it
that holds them.  Any streaming
DataFrame with the same columns (for example a Kafka topic projected to
message_id, publish_time, data) can be passed to the jobs instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vidpulse.functions.schemas import API_REQUESTS_SCHEMA, MESSAGE_SCHEMA, METRIC_UPDATES_SCHEMA


def _is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(hpath)


def file_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    if _is_folder(spark, os.path.join(folder, file_glob)):
        folder, file_glob = os.path.join(folder, file_glob), "*"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def message_stream(spark: SparkSession, folder: str, file_glob: str = "event_messages.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The event message log (message_id, publish_time, data) as a stream."""
    return file_stream(spark, folder, MESSAGE_SCHEMA, file_glob, max_files_per_trigger)


def update_stream(spark: SparkSession, folder: str, file_glob: str = "metric_updates.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, METRIC_UPDATES_SCHEMA, file_glob, max_files_per_trigger)


def request_stream(spark: SparkSession, folder: str, file_glob: str = "api_requests.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, API_REQUESTS_SCHEMA, file_glob, max_files_per_trigger)
