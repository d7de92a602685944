"""Spark session settings and the shared working folder.

The library never creates a session behind the caller's back: every job takes
the caller's ``SparkSession``.  ``build_session`` is a convenience for scripts
and tests that want the settings the jobs are tuned for.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all event times are UTC),
# adaptive execution for skewed keys and small shuffles, and dynamic partition
# overwrite so a rerun replaces only the partitions it writes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vidpulse", driver_memory: str = "8g") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone, overwrite mode)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, SESSION_SETTINGS[key])


def report(fn):
    """Mark a report function of (spark, data_dir, ...): its session is pinned
    to the settings the computation relies on (UTC clock, dynamic partition
    overwrite) before the plan is built."""
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        apply_session_settings(spark)
        return fn(spark, data_dir, *args, **kwargs)
    return run


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs write their tables, stream checkpoints and lineage cuts below it.  The
    folder is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh private
    folder, since a machine-local folder is useless to remote executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="vidpulse-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
