"""Stored tables that are replaced whole, in one step.

Each version of a table is a folder of Parquet files of its own.  A small file,
``_current``, names the version that readers follow, and how far its contents
reach.  A new version is written completely before that file is replaced, so a
run that stops halfway changes nothing, and readers of the version before go on
undisturbed.  Superseded folders are left to the store's own lifetime rules.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POINTER = "_current"


def _pointer(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """Folder name and reach of the current version; None before the first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    file = hadoop.Path(path, POINTER)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return tuple(stream.readUTF().split("\n"))
    finally:
        stream.close()


def _point(spark: SparkSession, path: str, version: str, reach: str) -> None:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    written, file = hadoop.Path(path, f"_{version}"), hadoop.Path(path, POINTER)
    stream = file.getFileSystem(conf).create(written)
    stream.writeUTF(f"{version}\n{reach}")
    stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(file.getFileSystem(conf).getUri(), conf).rename(written, file, options)


def replace(df: DataFrame, path: str, reach: int | str = "", partition_by: list[str] | None = None) -> None:
    """Make the rows the table's contents; they may come from the table itself."""
    version = f"v-{uuid.uuid4().hex}"
    df.write.partitionBy(*(partition_by or [])).parquet(os.path.join(path, version))
    _point(df.sparkSession, path, version, str(reach))


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current version; a table never written is empty."""
    current = _pointer(spark, path)
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, current[0]))


def reach(spark: SparkSession, path: str) -> int | None:
    """How far the current version's contents reach, as given when it was written."""
    current = _pointer(spark, path)
    return int(current[1]) if current and current[1] else None
