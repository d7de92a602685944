"""Benchmark passages in training text, found by greedy string tiling.

Documents and benchmark items are joined on shared runs of words.  Of a pair
that shares enough, the longest common run not yet covered is marked as a tile,
again and again; since tiles may come in any order, reordered passages count
too.  An item is leaked when tiles cover enough of it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.words import blocks, hash_words, rolling, room

BROADCAST_WORDS = 1 << 20
"""Benchmark words broadcast at once, 20 bytes each; a larger benchmark is compared in turns."""

PAIRS = 1 << 20
"""Equal places of texts and benchmark listed at once; a text with more of its own is tiled without listing them."""

_MATCHES = "array<struct<item_id:long,item_words:int,matched_words:int,tiles:int>>"
_ARROW_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("item_words", pa.int32()), ("matched_words", pa.int32()), ("tiles", pa.int32())]))
_FILTER_BITS = 22


class Seeds(NamedTuple):
    """Runs of words of the benchmark, sorted by hash."""

    grams: np.ndarray
    item: np.ndarray
    at: np.ndarray
    ids: np.ndarray
    words: np.ndarray


def _seeds(items: pa.Table, min_match: int) -> Seeds:
    hashes, bounds = hash_words(items["text"].combine_chunks(), lower=True)
    grams = rolling(hashes, min_match)
    at = np.flatnonzero(room(bounds)[: len(grams)] >= min_match)
    item = np.searchsorted(bounds, at, "right") - 1
    order = np.argsort(grams[at], kind="stable")
    return Seeds(grams[at][order], item[order], (at - bounds[item])[order], items["item_id"].to_numpy(), np.diff(bounds))


def tiles(item_at: np.ndarray, doc_at: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two texts that share runs of `min_match` words at the given places.

    Returns (item position, document position, length) of the tiles, longest first.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    i, shift = item_at[order], (doc_at - item_at)[order]
    cuts = np.flatnonzero((np.diff(i) != 1) | (np.diff(shift) != 0)) + 1
    begins, ends = np.append(0, cuts), np.append(cuts, len(i))
    runs = [(int(b - e - min_match + 1), int(i[b]), int(i[b] + shift[b])) for b, e in zip(begins, ends)]
    heapq.heapify(runs)
    in_item, in_doc, found = set(), set(), []
    while runs:
        length, a, b = heapq.heappop(runs)
        free = [a + n not in in_item and b + n not in in_doc for n in range(-length)]
        if all(free):
            found.append((a, b, -length))
            in_item.update(range(a, a - length))
            in_doc.update(range(b, b - length))
            continue
        start = 0
        for n, is_free in enumerate([*free, False]):
            if not is_free:
                if n - start >= min_match:
                    heapq.heappush(runs, (start - n, a + start, b + start))
                start = n + 1
    return found


def tiles_by_hash(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """The same tiling from the hashes of all runs of `min_match` words, for repetitive texts.

    The longest free run that both share is searched by halving, so memory grows with
    the texts' lengths and not with their product.
    """
    words = len(item) + min_match - 1
    in_item, in_doc, found = np.zeros(words, bool), np.zeros(len(doc) + min_match - 1, bool), []
    while True:
        shortest, place = min_match, None
        while shortest <= words:
            length = (shortest + words + 1) // 2
            common = _common_run(item, doc, in_item, in_doc, length, min_match)
            if common:
                place, shortest = (*common, length), length + 1
            else:
                words = length - 1
        if not place:
            return found
        a, b, words = place
        in_item[a : a + words] = in_doc[b : b + words] = True
        found.append(place)


def _common_run(item: np.ndarray, doc: np.ndarray, in_item: np.ndarray, in_doc: np.ndarray, length: int, min_match: int) -> tuple[int, int] | None:
    """First places of a run of `length` words that both texts hold outside their tiles."""
    runs, places = [], []
    for grams, used in ((item, in_item), (doc, in_doc)):
        before = np.append(0, np.cumsum(used))
        places.append(np.flatnonzero(before[length:] == before[:-length]))
        runs.append(rolling(grams, length - min_match + 1)[places[-1]])
    if not len(runs[0]) or not len(runs[1]):
        return None
    known = np.unique(runs[0])
    at = np.minimum(np.searchsorted(known, runs[1]), len(known) - 1)
    shared = known[at[known[at] == runs[1]]]
    if not len(shared):
        return None
    first = np.flatnonzero(np.isin(runs[0], shared))[0]
    return int(places[0][first]), int(places[1][np.flatnonzero(runs[1] == runs[0][first])[0]])


def with_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.8) -> DataFrame:
    """Adds `leaks`, the benchmark items (item_id, text) found in each document, with their figures.

    Words are compared with A-Z in lower case.  An item is found if tiles of
    `min_match` words or more cover at least `coverage` of its words; items with
    fewer than `min_match` words are never found.  `leaks` is an empty list for
    clean, null and empty texts.  All rows and columns stay, but a column named
    `leaks` is replaced.  Repeated items are reported each.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    turns = -(-words // BROADCAST_WORDS)
    docs = docs.withColumn("leaks", F.array().cast(_MATCHES))
    for turn in range(turns):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        docs = _add_leaks(docs, _seeds(part.toArrow(), min_match), min_match, coverage)
    return docs


def _add_leaks(docs: DataFrame, seeds: Seeds, min_match: int, coverage: float) -> DataFrame:
    if not len(seeds.grams):
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(seeds)
    low = np.uint64((1 << _FILTER_BITS) - 1)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[seeds.grams & low] = True
        for block in blocks(batches):
            hashes, bounds = hash_words(block["text"], lower=True)
            grams = rolling(hashes, min_match)
            at = np.flatnonzero(maybe[grams & low])
            at = at[room(bounds)[at] >= min_match]
            first, last = (np.searchsorted(seeds.grams, grams[at], side) for side in ("left", "right"))
            n, doc = last - first, np.searchsorted(bounds, at, "right") - 1
            pairs = np.bincount(doc, n, len(bounds) - 1)
            many = pairs > PAIRS
            turn = np.cumsum(np.where(many, 0, pairs)) // PAIRS
            leaks = {d: _repetitive_leaks(seeds, grams[bounds[d] : bounds[d + 1] - min_match + 1], min_match, coverage) for d in np.flatnonzero(many)}
            for some in np.unique(turn[~many]):
                chosen = (turn[doc] == some) & ~many[doc]
                begin, count = first[chosen], n[chosen]
                seed = np.repeat(begin, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                leaks |= _leaks(seeds, seed, np.repeat(at[chosen], count), bounds, min_match, coverage)
            old = block["leaks"].to_pylist()
            column = pa.array([o + leaks.get(doc, []) for doc, o in enumerate(old)], _ARROW_MATCHES)
            yield block.set_column(block.schema.get_field_index("leaks"), "leaks", column)

    return docs.mapInArrow(match, docs.schema)


def _coverable(places: np.ndarray, words: int, min_match: int) -> int:
    """Words of an item in shared runs, given where these begin; tiles cannot cover more."""
    touched = np.zeros(words + 1, np.int64)
    np.add.at(touched, places, 1)
    np.add.at(touched, places + min_match, -1)
    return int((np.cumsum(touched) > 0).sum())


def _leak(seeds: Seeds, item: int, tiled: list[tuple[int, int, int]], coverage: float) -> list[dict]:
    words, matched = int(seeds.words[item]), sum(t[2] for t in tiled)
    return [{"item_id": seeds.ids[item], "item_words": words, "matched_words": matched, "tiles": len(tiled)}] if matched >= coverage * words else []


def _repetitive_leaks(seeds: Seeds, grams: np.ndarray, min_match: int, coverage: float) -> list[dict]:
    """Leaked items of one document that meets the benchmark at too many places to list."""
    known = np.unique(grams)
    held = known[np.minimum(np.searchsorted(known, seeds.grams), len(known) - 1)] == seeds.grams
    found = []
    for item in np.unique(seeds.item[held]):
        if _coverable(seeds.at[held & (seeds.item == item)], seeds.words[item], min_match) >= coverage * seeds.words[item]:
            own = np.flatnonzero(seeds.item == item)
            found += _leak(seeds, item, tiles_by_hash(seeds.grams[own[np.argsort(seeds.at[own])]], grams, min_match), coverage)
    return found


def _leaks(seeds: Seeds, seed: np.ndarray, at: np.ndarray, bounds: np.ndarray, min_match: int, coverage: float) -> dict[int, list[dict]]:
    """Leaked items of each document of a block, from the seeds found and their places."""
    doc, item = np.searchsorted(bounds, at, "right") - 1, seeds.item[seed]
    order = np.lexsort((item, doc))
    doc, item, at, item_at = doc[order], item[order], at[order], seeds.at[seed[order]]
    cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1
    found: dict[int, list[dict]] = {}
    for i, j in zip(np.append(0, cuts)[: len(doc)], np.append(cuts, len(doc))):
        if _coverable(np.unique(item_at[i:j]), seeds.words[item[i]], min_match) >= coverage * seeds.words[item[i]]:
            leak = _leak(seeds, item[i], tiles(item_at[i:j], at[i:j], min_match), coverage)
            found.setdefault(int(doc[i]), []).extend(leak)
    return found
