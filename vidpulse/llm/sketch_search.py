"""Exact ranked search for the texts that share the most telling terms with a query.

Each document is folded into a sketch: its terms are dealt to SKETCH coordinates by
their hash, and a coordinate keeps the greatest impact of its terms.  Looking up a
query's terms there can only overrate a document, so one product of matrices bounds
the scores of many documents for all queries.  Documents are then scored exactly in
descending order of their bounds, until the next bound lies below the k-th score.

Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
They are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidpulse.llm.words import Words, blocks, hash_words, text_bytes

QUERIES = 256
"""Queries broadcast at once; a larger set is searched in blocks."""
SKETCH = 4096

_STEP = 8
"""Documents scored at once for a query."""
_FOUND = "query int, doc_id long, score long"
_SPACED = np.array([b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def terms(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_SPACED[data])]
    return hash_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers), lower=True)


class Counts(NamedTuple):
    """Occurrences of each document's terms, by document and term."""

    doc: np.ndarray
    term: np.ndarray
    tf: np.ndarray
    lengths: np.ndarray
    """Terms of each document with repeats."""

    @classmethod
    def of(cls, texts: pa.Array) -> Counts:
        hashes, bounds = terms(texts)
        lengths = np.diff(bounds)
        doc = np.repeat(np.arange(len(texts)), lengths)
        order = np.lexsort((hashes, doc))
        hashes = hashes[order]  # documents keep their places
        first = np.ones(len(doc), bool)
        first[1:] = (np.diff(doc) > 0) | (hashes[1:] != hashes[:-1])
        at = np.flatnonzero(first)
        return cls(doc[at], hashes[at], np.diff(np.append(at, len(doc))), lengths)


class Queries(NamedTuple):
    vocabulary: np.ndarray
    """Hashes of all queries' terms in ascending order."""
    pairs: np.ndarray
    """Place in the vocabulary times the number of queries, plus the query, in ascending order."""
    weights: np.ndarray
    """For each pair the term's weight, times its occurrences in the query."""
    sketch: np.ndarray
    """The weights by coordinate and query."""
    docs: int
    terms: int

    def impacts(self, counts: Counts) -> np.ndarray:
        """What each term gives per unit of weight: less, the longer the document is."""
        share = 25 + 75 * counts.lengths * self.docs // self.terms
        return 1_000_000_000 * counts.tf // (1000 * counts.tf + 8 * share[counts.doc])

    def bounds(self, counts: Counts, impacts: np.ndarray) -> np.ndarray:
        """No score of a document for a query is above its bound."""
        size = len(self.sketch)
        folded = np.zeros((len(counts.lengths), size), np.float32)
        np.maximum.at(folded.reshape(-1), counts.doc * size + (counts.term % np.uint64(size)).astype(np.int64), impacts.astype(np.float32))
        return folded @ self.sketch * np.float32(1.001)  # more than rounding can take away

    def scores(self, known: Counts, impacts: np.ndarray, doc: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact scores of pairs; `known` holds the documents' terms by their places in the vocabulary."""
        begin, end = np.searchsorted(known.doc, doc), np.searchsorted(known.doc, doc, "right")
        pair = np.repeat(np.arange(len(doc)), end - begin)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
        wanted = known.term[at] * self.sketch.shape[1] + query[pair]
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        out = np.zeros(len(doc), np.int64)
        np.add.at(out, pair, np.where(self.pairs[place] == wanted, self.weights[place] * impacts[at], 0))
        return out


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for block in blocks(batches):
            found = Counts.of(block["text"])
            place = np.minimum(np.searchsorted(vocabulary, found.term), len(vocabulary) - 1)
            totals[2:] += np.bincount(place[vocabulary[place] == found.term], minlength=len(vocabulary))
            totals[:2] += (found.lengths > 0).sum(), found.lengths.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["place", "held"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for place, held in docs.mapInArrow(count, "place long, held long").groupBy("place").agg(F.sum("held")).collect():
        totals[place] = held
    return int(totals[0]), int(totals[1]), totals[2:]


def _prepare(docs: DataFrame, texts: pa.Array) -> Queries | None:
    """The queries with the weights that the documents give their terms; null if none can be found."""
    asked = Counts.of(texts)
    vocabulary = np.unique(asked.term)
    if not len(vocabulary):
        return None
    n, total, holding = _statistics(docs, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) if df else 0 for df in holding.tolist()], np.int64)
    place = np.searchsorted(vocabulary, asked.term)
    weights = weight[place] * asked.tf
    sketch = np.zeros((SKETCH, len(texts)), np.float32)
    np.add.at(sketch, ((asked.term % np.uint64(SKETCH)).astype(np.int64), asked.doc), weights)
    pairs = place * len(texts) + asked.doc
    order = np.argsort(pairs)
    return Queries(vocabulary, pairs[order], weights[order], sketch, n, total) if total else None


class _Best(NamedTuple):
    """The highest scores of each query so far, in descending order."""

    query: np.ndarray
    score: np.ndarray
    doc_id: np.ndarray

    def with_more(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray, k: int) -> _Best:
        query, score, doc_id = (np.concatenate(pair) for pair in zip(self, (query, score, doc_id)))
        order = np.lexsort((doc_id, -score, query))
        query = query[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return _Best(query[kept], score[order][kept], doc_id[order][kept])

    def least(self, queries: int, k: int) -> np.ndarray:
        """Score that a document must reach for each query."""
        out = np.ones(queries, np.int64)
        last = np.flatnonzero(np.arange(len(self.query)) - np.searchsorted(self.query, self.query) == k - 1)
        out[self.query[last]] = self.score[last]
        return out


def _search_block(docs: DataFrame, texts: pa.Array, k: int) -> DataFrame:
    prepared = _prepare(docs, texts)
    if not prepared:
        return docs.sparkSession.createDataFrame([], _FOUND)
    shared = docs.sparkSession.sparkContext.broadcast(prepared)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        count = queries.sketch.shape[1]
        none = np.zeros(0, np.int64)
        best = _Best(none, none, none)
        for block in blocks(batches):
            counts, doc_ids = Counts.of(block["text"]), block["doc_id"].to_numpy(zero_copy_only=False)
            impacts = queries.impacts(counts)
            bounds = queries.bounds(counts, impacts)
            place = np.minimum(np.searchsorted(queries.vocabulary, counts.term), len(queries.vocabulary) - 1)
            met = queries.vocabulary[place] == counts.term
            known, impacts = Counts(counts.doc[met], place[met], counts.tf[met], counts.lengths), impacts[met]
            order = np.argsort(-bounds, axis=0)
            for start in range(0, len(order), _STEP):
                rows = order[start : start + _STEP]
                row, query = np.nonzero(np.take_along_axis(bounds, rows, axis=0) >= best.least(count, k))
                if not len(row):
                    break
                doc = rows[row, query]
                scores = queries.scores(known, impacts, doc, query)
                some = scores > 0
                best = best.with_more(query[some], scores[some], doc_ids[doc[some]], k)
        yield pa.RecordBatch.from_arrays([pa.array(best.query, pa.int32()), pa.array(best.doc_id), pa.array(best.score)], ["query", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").mapInArrow(rank, _FOUND)


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of highest score for each item, ties to the lesser doc_id.

    With N documents that have terms and L terms in all, a term found in df of them
    weighs floor(1000 ln((2N + 2) / (2 df + 1))).  A document of n terms that holds
    it tf times gives 10^9 tf div (1000 tf + 8 m) per unit of weight, where m is 25 +
    (75 n N div L).  Scores add up over an item's terms, repeats included; those of 0
    are left out.  Null texts have no terms.  Documents without doc_id count, but are
    not found.  Repeated documents are found each, equal items are answered once, and
    different texts of one item_id each.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    asked = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks_of = -(-asked.count() // QUERIES)
    spark, found = docs.sparkSession, None
    for block in range(blocks_of):
        wanted = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks_of)) == block).toArrow().combine_chunks()
        if not wanted.num_rows:
            continue
        names = spark.createDataFrame(wanted.select(["item_id"]).append_column("query", pa.array(range(wanted.num_rows), pa.int32())))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = _search_block(docs, wanted["text"].combine_chunks(), k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionAll(ranked)
    return found if found is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
