"""Words and rolling hashes of whole texts, computed with numpy for a block of documents at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words never cross documents, and a null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
"""Text handled at once; a longer document makes a block of its own."""

_SLICE_BYTES = 1 << 20
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    hashes: np.ndarray
    """64-bit hash of each word."""
    bounds: np.ndarray
    """Index of each document's first word, and the number of words at the end."""


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts one after another, and where each begins and the last ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that each holds about `limit` bytes of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    bounds = np.searchsorted(np.flatnonzero(first), offsets)
    letters, at = data[inside], np.flatnonzero(first[inside])
    lengths = np.diff(np.append(at, len(letters)))
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    place = powers(_BASE, int(lengths.max(initial=0)))
    hashes = np.empty(len(at), np.uint64)
    word = 0
    while word < len(at):  # slices of whole words, which stay in the processor's cache
        end = max(word + 1, int(np.searchsorted(at, at[word] + _SLICE_BYTES)))
        start, stop = at[word], at[end] if end < len(at) else len(letters)
        within = np.arange(stop - start) - np.repeat(at[word:end] - start, lengths[word:end])
        hashes[word:end] = np.add.reduceat(values[letters[start:stop]] * place[within], at[word:end] - start)
        word = end
    return Words(mix(hashes + lengths.astype(np.uint64)), bounds)


def hash_bytes(texts: pa.Array) -> Words:
    """The same for bytes in place of words."""
    data, offsets = text_bytes(texts)
    return Words(_BYTE_VALUES[data], offsets)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of each run of `width` values, at the run's first position."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mix((total[width:] - total[:-width]) * powers(_INVERSE, n))


def room(bounds: np.ndarray) -> np.ndarray:
    """For each position, how many positions its document has from there on."""
    counts = np.diff(bounds)
    return np.repeat(bounds[1:], counts) - np.arange(bounds[-1])


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Winnowing: position of the least hash in each run of `width`, the first of equals.

    The choice depends on nothing outside the run, so equal runs choose alike.
    """
    bits = np.uint64(max(len(hashes), 2).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return (least & low).astype(np.int64)
