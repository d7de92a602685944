"""Live-state reports over the update log of a data folder (``metric_updates``).

The jobs that change the state keep it in the stored live-state table
(``sources.live_table``) of a warehouse folder.  Instants default to the latest operation time in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import live_state, ranking
from vidpulse.plans.defaults import earliest, latest
from vidpulse.session import new_workspace, report
from vidpulse.sources import live_table
from vidpulse.sources.tables import metric_updates


def _log(spark: SparkSession, data_dir: str):
    updates = metric_updates(spark, data_dir)
    return updates, latest(updates, "op_time")


@report
def upsert_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every surviving field of every live record at as_of, with its expiry."""
    updates, last = _log(spark, data_dir)
    as_of = last if as_of is None else as_of
    warehouse = new_workspace(spark, "live-state")
    live_table.save(live_state.Replay(updates).fields_at(as_of), warehouse, as_of)
    return live_state.state_table(live_table.load(spark, warehouse))


@report
def increment_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per video and field, the total of all increments up to as_of."""
    updates, last = _log(spark, data_dir)
    return live_state.increment_totals(updates, last if as_of is None else as_of)


@report
def current_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every unexpired record at as_of as the typed seven-field metrics record."""
    updates, last = _log(spark, data_dir)
    as_of = last if as_of is None else as_of
    return live_state.metrics_records(live_state.Replay(updates).fields_at(as_of))


@report
def basic_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Views, likes and watch time of every unexpired record."""
    return current_metrics(spark, data_dir, as_of).select("video_id", "views", "likes", "watch_time")


@report
def trending_videos(spark: SparkSession, data_dir: str, as_of=None, n: int = 10) -> DataFrame:
    """The n live records with the highest engagement rate at as_of."""
    return ranking.top_videos(current_metrics(spark, data_dir, as_of), n)


@report
def purge_expired(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many records were removed from the stored live state because they had expired by as_of."""
    updates, last = _log(spark, data_dir)
    as_of = last if as_of is None else as_of
    warehouse = new_workspace(spark, "purge")
    live_table.save(live_state.Replay(updates).fields_at(as_of, with_expired=True), warehouse, as_of)
    return spark.createDataFrame([(live_table.purge(spark, warehouse, as_of),)], "purged bigint")


@report
def merge_live_state(spark: SparkSession, data_dir: str, after=None, upto=None) -> DataFrame:
    """Incremental upsert: the state at the log's midpoint is stored, then the
    rest of the log is merged into it (by default up to the latest operation)."""
    updates, last = _log(spark, data_dir)
    upto = last if upto is None else upto
    if after is None:
        first = earliest(updates, "op_time")
        after = first + (upto - first) // 2
    warehouse = new_workspace(spark, "merge-state")
    live_table.merge(spark, updates, warehouse, after)
    live_table.merge(spark, updates, warehouse, upto)
    return live_state.state_table(live_table.load(spark, warehouse))


INCREMENT_METRICS_SQL = """
WITH log AS (SELECT DISTINCT ON (op_id, metric) * FROM metric_updates),
bound AS (SELECT max(op_time) AS hi FROM metric_updates)
SELECT video_id, metric, sum(value) AS total
FROM log, bound
WHERE op = 'incr' AND op_time <= bound.hi
GROUP BY video_id, metric
"""
