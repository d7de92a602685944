"""Exact search for the vectors of highest inner product, by a uniform threshold in three phases.

A vector's components are dealt to LISTS lists, and its score is the sum of what
each list gives.  First every task gathers the best of each list and their full
scores; the k-th best of these is a safe cutoff.  A vector that reaches the cutoff
must reach an equal share of it in some list, so the second phase collects those
entries alone, and the third resolves their full scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERIES = 4096
"""Queries broadcast at once; a larger set is searched in blocks."""
LISTS = 2

_ROWS = 2048
_FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; components beyond a vector's length are 0."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    out[np.repeat(np.arange(len(vectors)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return out[:, :width]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest of each row, or all."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def search(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best vectors for each query, ties to the lesser vec_id.

    Both tables have vec_id and embedding.  Components x count as
    floor(scale * x), and scores are whole numbers, exact below 2 ** 53.  Rows with
    the query's own id are not among its results.  Vectors without an id, null
    ones, and those with null or non-finite components take no part; a shorter
    vector counts as if filled up with zeros.  Repeated rows are found each, and
    repeated queries answered once.  Other columns are ignored.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors, queries = (t.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long"), parts.alias("embedding")) for t in (vectors, queries))
    queries = queries.dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // QUERIES)
    found = [_search_block(vectors, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    result = vectors.sparkSession.createDataFrame([], _FOUND)
    for part in found:
        result = result.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    wanted = queries.toArrow().combine_chunks()
    if not wanted.num_rows:
        return vectors.sparkSession.createDataFrame([], _FOUND)
    embedding = wanted["embedding"].combine_chunks()
    width = int(embedding.value_lengths().to_numpy().max())
    ids, matrix = wanted["vec_id"].to_numpy(), _matrix(embedding, width)
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast((ids, matrix))
    lists = [slice(i, None, LISTS) for i in range(LISTS)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For some vectors: ids, which are the query's own, and the scores each list gives."""
        ids, matrix = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                rows, found = _matrix(part["embedding"], width), part["vec_id"].to_numpy()
                yield found, ids[:, None] == found, [matrix[:, some] @ rows[:, some].T for some in lists]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(shared.value[0]), k), -np.inf)
        for _, own, scores in cells(batches):
            total = np.where(own, -np.inf, sum(scores))
            chosen = np.zeros(total.shape, bool)
            for some in scores:
                np.put_along_axis(chosen, _best(np.where(own, -np.inf, some), k), True, axis=1)
            best = np.concatenate([best, np.where(chosen, total, -np.inf)], axis=1)
            best = np.take_along_axis(best, _best(best, k), axis=1)
        n = len(best)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n), pa.int32()), pa.array(list(best), pa.list_(pa.float64()))], ["query", "scores"])

    lists_found = vectors.mapInArrow(gather, "query int, scores array<double>").select("query", F.explode("scores").alias("score"))
    ranked = lists_found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))))
    cutoff = np.full(len(ids), -np.inf)
    for query, score in ranked.where(F.col("rank") == k).select("query", "score").collect():
        cutoff[query] = score
    limits = context.broadcast(cutoff)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, least = shared.value[0], limits.value[:, None]
        for found, own, scores in cells(batches):
            enough = np.logical_or.reduce([some >= least / LISTS for some in scores]) & ~own
            query, row = np.nonzero(enough)
            total = sum(some[query, row] for some in scores)
            kept = total >= limits.value[query]
            query, row, total = query[kept], row[kept], total[kept]
            order = np.lexsort((found[row], -total, query))
            query, row, total = query[order], row[order], total[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            first = place < k
            yield pa.RecordBatch.from_arrays([pa.array(ids[query[first]]), pa.array(found[row[first]]), pa.array(total[first].astype(np.int64))], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(collect, _FOUND)
