"""Simple-8b coding of whole numbers in 64-bit words.

The top 4 bits of a word select how many numbers the other 60 hold and how wide
each is; the first number lies lowest.  Selector 0 is an escape: the next word is
one number of up to 64 bits as it is.  Numbers are coded in blocks of BLOCK, each
starting a new word, so blocks are coded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256

COUNTS = (1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
"""Numbers held by a word, by selector."""
WIDTHS = (64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
"""Bits of each of them."""

_SLICE = 256 * BLOCK
"""Numbers coded at once, which bounds the memory that takes."""
_LIMITS = np.array([1 << width for width in WIDTHS[1:]], np.uint64)
"""The least number too wide for each selector from 1 on."""
_PAYLOAD = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, and for each block the index of its first word."""
    parts = [_encode_slice(values[start : start + _SLICE]) for start in range(0, max(len(values), 1), _SLICE)]
    before = np.cumsum([0, *(len(words) for words, _ in parts)])
    return np.concatenate([words for words, _ in parts]), np.concatenate([starts + n for (_, starts), n in zip(parts, before)])


def _selectors(values: np.ndarray, blocks: int) -> np.ndarray:
    """For each place the selector of the fullest word that can begin there, 0 for an escape."""
    least = np.full(blocks * BLOCK, 255, np.uint8)
    least[: len(values)] = np.searchsorted(_LIMITS, values, "right") + 1
    widest = np.full((blocks, BLOCK + max(COUNTS)), 255, np.uint8)  # nothing fits beyond a block's end
    widest[:, :BLOCK] = least.reshape(blocks, BLOCK)
    choice, covered = np.zeros((blocks, BLOCK), np.uint8), 1
    for selector in range(len(COUNTS) - 1, 0, -1):
        step = COUNTS[selector] - covered
        if step:  # the greatest of `covered` numbers becomes that of `step` more
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            covered += step
        choice[widest[:, :BLOCK] <= selector] = selector
    return choice.reshape(-1)


def _encode_slice(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.asarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    ends = np.minimum(np.arange(1, blocks + 1) * BLOCK, len(values))
    choice = _selectors(values, blocks)
    at, order, found = np.arange(blocks) * BLOCK, np.arange(blocks), []
    while len(order):  # one word of every unfinished block
        found.append((order, at, choice[at]))
        at = at + np.array(COUNTS)[choice[at]]
        left = at < ends[order]
        at, order = at[left], order[left]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    block, at, selector = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(at)
    block, at, selector = block[order], at[order], selector[order]
    place = np.arange(len(at)) + np.append(0, np.cumsum(selector == 0)[:-1])
    words = np.zeros(len(at) + int((selector == 0).sum()), np.uint64)
    for kind in np.unique(selector):
        chosen = selector == kind
        if kind == 0:
            words[place[chosen] + 1] = values[at[chosen]]
            continue
        packed = np.full(chosen.sum(), int(kind) << 60, np.uint64)
        for n in range(COUNTS[kind]):
            packed |= values[at[chosen] + n] << np.uint64(n * WIDTHS[kind])
        words[place[chosen]] = packed
    return words, place[np.searchsorted(block, np.arange(blocks))]


def decode(words: np.ndarray) -> np.ndarray:
    """The numbers of whole blocks."""
    words = np.asarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    starts = np.ones(len(words), bool)
    for place in np.flatnonzero(selector == 0):  # the word after an escape has no selector
        if starts[place]:
            starts[place + 1] = False
    at = np.flatnonzero(starts)
    selector = selector[at]
    count = np.array(COUNTS)[selector]
    first = np.cumsum(count) - count
    out = np.empty(int(count.sum()), np.uint64)
    for kind in np.unique(selector):
        chosen = selector == kind
        if kind == 0:
            out[first[chosen]] = words[at[chosen] + 1]
            continue
        payload = words[at[chosen]] & _PAYLOAD
        for n in range(COUNTS[kind]):
            out[first[chosen] + n] = payload >> np.uint64(n * WIDTHS[kind]) & np.uint64((1 << WIDTHS[kind]) - 1)
    return out
