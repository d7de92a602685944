"""Removal of passages that occur earlier in the corpus, by seed and extend.

Winnowing picks an anchor, a short run of words, in every window of the least
length to be removed, and picks the same one wherever the window occurs.
Documents are joined on their anchors; from the shared ones the match is extended
both ways by comparing every window that holds the anchor, and the windows that
start earlier elsewhere add up to the maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.exchange import chunks, deal, exchange, part_count, received
from vidpulse.llm.words import BLOCK_BYTES, Words, blocks, hash_words, rolling, room, window_minima

ANCHOR = np.dtype([("seed", "u8"), ("row", "i8"), ("at", "i4")])
WINDOW = np.dtype([("seed", "u8"), ("words", "u8"), ("doc", "i8"), ("row", "i8"), ("at", "i4")])
_LAST = np.iinfo(np.int64).max


def anchored_windows(units: Words, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window in a document: its start, and its anchor's place and hash."""
    hashes, bounds = units
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = rolling(hashes, anchor)
    start = np.flatnonzero(room(bounds)[: len(hashes) - length + 1] >= length)
    place = window_minima(grams, length - anchor + 1)[start]
    return start, place, grams[place]


def shared_anchors(docs: DataFrame, length: int, anchor: int, units: Callable[[pa.Array], Words] = hash_words, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, anchors): positions of the anchors that occur more than once in the corpus.

    `units` splits texts into what lengths and positions count: words, or bytes.
    """
    parts = part_count(docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in blocks(batches, limit=block_bytes):
            split = units(block["text"])
            bounds = split.bounds
            _, place, seed = anchored_windows(split, length, anchor)
            place, first = np.unique(place, return_index=True)
            doc = np.searchsorted(bounds, place, "right") - 1
            out = np.empty(len(place), ANCHOR)
            out["seed"], out["row"], out["at"] = seed[first], block["row"].to_numpy()[doc], place - bounds[doc]
            yield out

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in chunks(found(batches)):
            _, first, group, count = np.unique(records["seed"], return_index=True, return_inverse=True, return_counts=True)
            known = count[group] > 1
            yield deal(records[first], "seed", parts)
            yield deal(records[known], "row", parts, kind=1)

    def receive(group: pa.Table) -> pa.Table:
        records = received(group, ANCHOR)
        _, same, count = np.unique(records["seed"], return_inverse=True, return_counts=True)
        records = np.concatenate([records[count[same] > 1], received(group, ANCHOR, kind=1)])
        records = records[np.argsort(records["row"], kind="stable")]
        rows, begins = np.unique(records["row"], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(records)), pa.int32()), pa.array(records["at"]))
        return pa.table({"row": rows, "anchors": lists})

    lists = exchange(docs.select("row", "text"), send, receive, "row long, anchors array<int>")
    return lists.groupBy("row").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))


def earlier_windows(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """(row, spans): runs (begin, end) of words whose windows start earlier in the corpus too.

    Takes `doc_id`, `row`, `text` and the `anchors` that documents share.
    """
    parts = part_count(docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in blocks(batches):
            split = hash_words(block["text"])
            bounds, words = split.bounds, rolling(split.hashes, length)
            start, place, seed = anchored_windows(split, length, anchor)
            kept = marked(block["anchors"], bounds)[place]
            start, doc = start[kept], np.searchsorted(bounds, start[kept], "right") - 1
            out = np.empty(len(start), WINDOW)
            out["seed"], out["words"], out["at"] = seed[kept], words[start], start - bounds[doc]
            out["row"], out["doc"] = block["row"].to_numpy()[doc], block["doc_id"].fill_null(_LAST).to_numpy()[doc]
            yield out

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in chunks(found(batches)):
            first, later = _split_first(records)
            yield deal(first, "seed", parts)
            yield deal(_runs(later), "row", parts, kind=1)

    def receive(group: pa.Table) -> pa.Table:
        later = _runs(_split_first(received(group, WINDOW))[1])
        later = np.concatenate([later, received(group, later.dtype, kind=1)])
        return pa.table({"row": later["row"], "begin": later["begin"], "end": later["end"] + np.int32(length - 1)})

    runs = exchange(docs, send, receive, "row long, begin int, end int")
    return runs.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def marked(lists: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which positions of a block its documents' lists name."""
    out = np.zeros(bounds[-1] + 1, bool)
    out[lists.flatten().to_numpy() + np.repeat(bounds[:-1], lists.value_lengths().to_numpy())] = True
    return out


def _split_first(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest occurrence of each window, and all others; equal records count once."""
    records = records[np.lexsort([records[c] for c in ("at", "row", "doc", "words", "seed")])]
    again = np.zeros(len(records), bool)
    again[1:] = records[1:] == records[:-1]
    records = records[~again]
    same = np.zeros(len(records), bool)
    same[1:] = (records["words"][1:] == records["words"][:-1]) & (records["seed"][1:] == records["seed"][:-1])
    return records[~same], records[same]


def _runs(windows: np.ndarray) -> np.ndarray:
    """Windows that start at consecutive words, as (row, begin, end) of their starts."""
    windows = windows[np.lexsort((windows["at"], windows["row"]))]
    row, at = windows["row"], windows["at"]
    cut = np.ones(len(windows), bool)
    cut[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
    begins = np.flatnonzero(cut)
    out = np.empty(len(begins), [("row", "i8"), ("begin", "i4"), ("end", "i4")])
    out["row"], out["begin"] = row[begins], at[begins]
    out["end"] = at[np.append(begins[1:], len(at))[: len(begins)] - 1] + 1
    return out


def with_row_key(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): row is a hash that tells rows apart unless id and text are equal."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), "text", F.xxhash64(F.coalesce(doc_id, F.lit(_LAST)), "text").alias("row"))


def merged(spans: list[dict] | None) -> list[list[int]]:
    """The spans (begin, end) in order, joined where they touch."""
    out: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def remove_repeats(docs: DataFrame, length: int = 20, anchor: int = 8) -> DataFrame:
    """(doc_id, text, n_words, n_removed, spans, kept_sha256) for every row of the documents.

    Of every passage of at least `length` words the occurrence with the least
    doc_id, and in it the least position, stays; `spans` holds the removed runs
    of words as (begin, end), and `text` the kept words joined by one space.
    Documents shorter than `length` lose nothing, and null and empty texts have
    no words.  Null ids come last in order.  Rows equal in id and text are one
    document and have equal results; other rows of an id come in a fixed order.
    Other columns are ignored.
    """
    if not 0 < anchor <= length:
        raise ValueError("an anchor must have from 1 to `length` words")
    docs = with_row_key(docs)
    dealt = docs.repartition("row")
    spans = earlier_windows(dealt.join(shared_anchors(docs, length, anchor), "row"), length, anchor)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = [_removed(text, found) for text, found in zip(block["text"].to_pylist(), block["spans"].to_pylist())]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([block["doc_id"], *(pa.array(c, t.type) for c, t in zip(columns, list(_RESULT)[1:]))], schema=_RESULT)

    return dealt.join(spans, "row", "left").mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long, spans array<struct<begin:int,end:int>>, kept_sha256 string")


_SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
_RESULT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("spans", _SPANS), ("kept_sha256", pa.string())])


def _removed(text: str | None, found: list[dict] | None) -> tuple:
    words = (text or "").encode().split()
    gone = merged(found)
    kept, at = [], 0
    for begin, end in gone:
        kept += words[at:begin]
        at = end
    left = b" ".join(kept + words[at:])
    spans = [{"begin": b, "end": e} for b, e in gone]
    return left.decode(), len(words), sum(e - b for b, e in gone), spans, hashlib.sha256(left).hexdigest()
