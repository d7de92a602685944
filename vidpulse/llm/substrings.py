"""Removal of every byte string that occurs twice, by suffix arrays.

A suffix array of a whole corpus would have to be built in one place.  Instead,
winnowing gives every string of the least length an anchor that it has wherever it
occurs.  Strings whose anchors are found twice meet by the anchor and the half of
their other bytes that lies before or behind it, so that a common phrase in different
surroundings is spread over tasks.  There a
suffix array over symbols of SYMBOL bytes, aligned to the anchors, brings together
what has a long prefix in common, and the strings found are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.exchange import part_count
from vidpulse.llm.repeats import anchored_windows, marked, merged, shared_anchors, with_row_key
from vidpulse.llm.suffix_array import suffix_array
from vidpulse.llm.words import blocks, hash_bytes, mix, rolling, text_bytes

SYMBOL = 8
ANCHOR = 16

_BLOCK = 512 << 10
_KEPT_BYTES = 32 << 20
_SENT = pa.schema([("part", pa.int32()), ("seed", pa.int64()), ("row", pa.int64()), ("at", pa.int32()), ("starts", pa.int32()), ("lead", pa.int32()), ("piece", pa.binary())])
_SPANS = pa.schema([("row", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())])


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """(seed, row, at, starts, lead, piece) of the strings around each shared anchor.

    `starts` strings begin at `at` and after; `piece` holds them all, and `lead` is
    the anchor's place in it.  `seed` is the hash of the anchor and `side` bytes that
    all of them have before it, or behind it; equal strings have equal seeds.
    """
    anchor = min(ANCHOR, length)
    side = (length - anchor) // 2
    for block in blocks(batches, limit=_BLOCK):
        units = hash_bytes(block["text"])
        start, place, _ = anchored_windows(units, length, anchor)
        kept = marked(block["anchors"], units.bounds)[place]
        start, place = start[kept], place[kept]
        before = place - start >= side
        seed = rolling(units.hashes, anchor + side)[place - side * before] if len(start) else np.zeros(0, np.uint64)
        cut = np.flatnonzero((np.diff(place) != 0) | (before[1:] != before[:-1])) + 1
        begins, ends = np.append(0, cut)[: len(start)], np.append(cut, len(start))
        data, rows = text_bytes(block["text"])[0].tobytes(), block["row"].to_numpy()
        docs = np.searchsorted(units.bounds, start[begins], "right") - 1
        for i, j, doc in zip(begins, ends, docs):
            first, last = int(start[i]), int(start[j - 1])
            yield int(seed[i].view(np.int64)), int(rows[doc]), first - int(units.bounds[doc]), last - first + 1, int(place[i]) - first, data[first : last + length]


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """(row, spans): bytes (begin, end) covered by strings of `length` bytes found twice.

    Takes `row`, `text` and the `anchors` that documents share.
    """
    parts = part_count(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each different piece once a chunk; its repetitions are settled here."""
        rows, seen, size = [], {}, 0
        for seed, row, at, starts, lead, piece in _pieces(batches, length):
            first = seen.get(piece)
            if first is None:
                seen[piece] = [row, at, False]
                rows.append((seed % parts, seed, row, at, starts, lead, piece))
                size += len(piece)
            elif first[:2] != [row, at]:
                rows.append((row % parts, seed, row, at, starts, lead, None))
                if not first[2]:
                    first[2] = True
                    rows.append((first[0] % parts, seed, first[0], first[1], starts, lead, None))
            if size > _KEPT_BYTES or len(rows) > 200_000:
                yield _batch(rows, _SENT)
                rows, seen, size = [], {}, 0
        yield _batch(rows, _SENT)

    def receive(group: pa.Table) -> pa.Table:
        known, places = [], defaultdict(set)
        for seed, row, at, starts, lead, piece in zip(*(group[c].to_pylist() for c in _SENT.names[1:])):
            if piece is None:
                known.append((row, at, at + starts + length - 1))
            else:
                places[seed, lead, starts, piece].add((row, at))
        kinds = defaultdict(list)
        for key, found in places.items():
            if len(found) > 1:
                known += [(row, at, at + key[2] + length - 1) for row, at in found]
            kinds[key[0]].append(key)
        unlike = [key for keys in kinds.values() if len(keys) > 1 for key in keys]
        for key, begin, end in _common(unlike, length):
            known += [(row, at + begin, at + end + length - 1) for row, at in places[key]]
        return pa.Table.from_batches([_batch(known, _SPANS)])

    sent = docs.mapInArrow(send, "part int, seed long, row long, at int, starts int, lead int, piece binary")
    spans = sent.groupBy("part").applyInArrow(receive, "row long, begin int, end int")
    return spans.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _common(pieces: list[tuple], length: int) -> Iterator[tuple[tuple, int, int]]:
    """Runs of starts (piece, begin, end) whose strings of `length` bytes stand in two places."""
    if not pieces:
        return
    width = SYMBOL if length >= 8 * SYMBOL else 1
    whole = (length - width + 1) // width  # symbols that lie within a string wherever it begins
    shift = np.array([key[1] % width for key in pieces])
    texts = [key[3] for key in pieces]
    counts = np.array([(len(t) - s) // width for t, s in zip(texts, shift)])
    raw = b"".join(t[s : s + n * width] for t, s, n in zip(texts, shift, counts))
    names = np.unique(np.frombuffer(raw, f"u{width}"), return_inverse=True)[1] + 1
    ends = np.cumsum(counts)
    symbols = np.insert(names, ends, 0)  # pieces are parted by a symbol of their own
    owner = np.repeat(np.arange(len(pieces)), counts + 1)
    at = np.arange(len(symbols)) - (ends - counts + np.arange(len(pieces)))[owner]

    order = suffix_array(symbols)
    prefix = rolling(mix(symbols.astype(np.uint64)), whole)
    order = order[order < len(prefix)]
    order = order[at[order] + whole <= counts[owner[order]]]
    alike = prefix[order[1:]] == prefix[order[:-1]]
    near = np.unique(np.concatenate([order[1:][alike], order[:-1][alike]]))

    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    start = (at[near] * width + shift[owner[near]])[:, None] - np.arange(width)
    piece = np.broadcast_to(owner[near][:, None], start.shape)
    starts = np.array([key[2] for key in pieces])
    inside = (start >= 0) & (start < starts[piece])
    start, piece = start[inside], piece[inside]
    data = b"".join(texts)
    strings = rolling(mix(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)), length)[begins[piece] + start]
    order = np.lexsort((start, piece, strings))
    start, piece, strings = start[order], piece[order], strings[order]
    place, same = begins[piece] + start, np.zeros(len(start), bool)
    for i in np.flatnonzero(strings[1:] == strings[:-1]):
        if data[place[i] : place[i] + length] == data[place[i + 1] : place[i + 1] + length]:
            same[i] = same[i + 1] = True
    start, piece = start[same], piece[same]
    order = np.lexsort((start, piece))
    start, piece = start[order], piece[order]
    cut = np.flatnonzero((np.diff(piece) != 0) | (np.diff(start) != 1)) + 1
    for i, j in zip(np.append(0, cut)[: len(start)], np.append(cut, len(start))):
        yield pieces[piece[i]], int(start[i]), int(start[j - 1]) + 1


def remove_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, spans, kept_sha256) for every row of the documents.

    Removes each byte covered by a string of `length` bytes of UTF-8 that starts
    anywhere else too, in this or another document; no occurrence stays.  `kept`
    holds the other bytes, which may begin or end within a character, and `spans`
    the removed runs as (begin, end).  Null texts are empty, and texts below
    `length` bytes stay whole.  Rows equal in id and text are one document and
    have equal results.  Other columns are ignored.
    """
    docs = with_row_key(docs)
    dealt = docs.repartition("row")
    anchors = shared_anchors(docs, length, min(ANCHOR, length), hash_bytes, _BLOCK)
    spans = repeated_strings(dealt.join(anchors, "row"), length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            for doc_id, text, found in zip(*(block[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                data, gone, kept, at = (text or "").encode(), merged(found), [], 0
                for begin, end in gone:
                    kept.append(data[at:begin])
                    at = end
                left = b"".join([*kept, data[at:]])
                rows.append((doc_id, left, len(data), len(data) - len(left), [{"begin": b, "end": e} for b, e in gone], hashlib.sha256(left).hexdigest()))
            yield _batch(rows, _RESULT)

    return dealt.join(spans, "row", "left").mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<begin:int,end:int>>, kept_sha256 string")


_RESULT = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))), ("kept_sha256", pa.string())])
