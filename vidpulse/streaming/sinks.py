"""Exactly-once table sinks for ``foreachBatch``.

Each micro-batch writes its rows into partitions tagged with its batch id,
replacing them if the batch runs again after a failure (dynamic partition
overwrite), so a replayed batch never doubles rows and a failed write commits
nothing.

* append tables: every batch's rows are kept (raw events, dead letters);
* upsert tables: a batch carries the newest version of the keys it touches;
  readers keep, per key, the rows of the latest batch (``latest_rows``).

``compact`` merges the finished batches of a table into one version, which readers
take in place of those batches from the moment it is complete.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vidpulse.sources import snapshots

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch's rows, replacing that batch's earlier attempt."""
    parts = [*(partition_cols or []), BATCH_COLUMN]
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType, partition_cols: list[str] | None = None,
               keep_batch: bool = False) -> DataFrame:
    """A sink table with its declared schema; an absent table reads as empty."""
    full = StructType(list(schema.fields))
    for col, typ in (partition_cols or []):
        full = full.add(col, typ)
    full = full.add(BATCH_COLUMN, "long")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        rows = spark.createDataFrame([], full)
    else:
        rows = spark.read.schema(full).parquet(path)
    merged = snapshots.reach(spark, _merged(path))
    if merged is not None:  # batches below 0 are not a stream's own and stay apart
        rows = rows.where((F.col(BATCH_COLUMN) > merged) | (F.col(BATCH_COLUMN) < 0)).unionByName(
            snapshots.read(spark, _merged(path), full))
    return rows if keep_batch else rows.drop(BATCH_COLUMN)


def _merged(path: str) -> str:
    return os.path.join(path, "_merged")


def compact(spark: SparkSession, path: str, schema: StructType, partition_cols: list[str] | None = None,
            keep: Callable[[DataFrame], DataFrame] | None = None, through: int | None = None) -> None:
    """Merge a table's finished batches, up to `through` or all, into few files.

    `keep` leaves out rows that no reader needs any more.  Batches that are still
    to be written again after a failure must not be merged, so a running stream's
    table is compacted through its last committed batch.  A run that stops halfway
    changes nothing.
    """
    rows = read_table(spark, path, schema, partition_cols, keep_batch=True).where(F.col(BATCH_COLUMN) >= 0)
    through = rows.agg(F.max(BATCH_COLUMN)).first()[0] if through is None else through
    if through is None:
        return
    rows = rows.where(F.col(BATCH_COLUMN) <= through)
    days = [name for name, _ in partition_cols or []]
    snapshots.replace((keep(rows) if keep else rows).hint("rebalance", *days), _merged(path), through, days)


def file_count(rows: DataFrame) -> int:
    """Data files that rows read from a stored table come from."""
    return rows.select(F.input_file_name().alias("file")).distinct().count()


def latest_rows(rows: DataFrame, keys: list[str], keep_batch: bool = False) -> DataFrame:
    """Per key, the rows written by the latest batch that wrote the key."""
    newest = Window.partitionBy(*keys)
    return rows.withColumn("_newest", F.max(BATCH_COLUMN).over(newest)).where(
        F.col(BATCH_COLUMN) == F.col("_newest")).drop("_newest", *([] if keep_batch else [BATCH_COLUMN]))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
