"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes.

First, groups of suffixes with a common prefix are taken from the highest down.
Each member points to the nearest suffix before it in a lower group, and the ones
pointed to move into new groups just above their old ones, those with more
pointers higher.  In the end a group holds the suffixes of one Lyndon prefix.
Then the suffixes are emitted from the lowest up: each one settles, through the
same pointers, the next place in the groups of those that continue with it.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in ascending order; a suffix precedes its continuations."""
    text = np.append(np.asarray(symbols, np.int64) + 1, 0)  # an end below all symbols
    size = len(text)
    placed = np.argsort(text, kind="stable")
    counts = np.bincount(np.unique(text, return_inverse=True)[1])
    begins = np.cumsum(counts) - counts
    of_place = np.repeat(begins, counts)
    group_array = np.empty(size, np.int64)
    group_array[placed] = of_place
    where_array = np.empty(size, np.int64)
    where_array[placed] = np.arange(size)
    order, group, where = placed.tolist(), group_array.tolist(), where_array.tolist()
    members = [0] * size
    for begin, count in zip(begins.tolist(), counts.tolist()):
        members[begin] = count
    before = _group(order, group, where, members)
    return np.array(_emit(group, before), np.int64)[1:]


def _group(order: list[int], group: list[int], where: list[int], members: list[int]) -> list[int]:
    """Splits the groups, named by their first place in the order; returns the pointers."""
    before = [-1] * len(order)
    top = len(order)
    while top:
        current = group[order[top - 1]]
        pointers: dict[int, int] = {}
        for suffix in sorted(order[current:top]):
            lower = suffix - 1
            while lower >= 0 and group[lower] >= current:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                pointers[lower] = pointers.get(lower, 0) + 1
        top = current
        if len(pointers) == 1:
            moves = [(0, group[next(iter(pointers))], list(pointers))]
        else:
            gathered: dict[tuple[int, int], list[int]] = {}
            for suffix, count in pointers.items():
                gathered.setdefault((-count, group[suffix]), []).append(suffix)
            moves = [(count, old, gathered[count, old]) for count, old in sorted(gathered)]
        for _, old, moved in moves:
            end = old + members[old]
            for suffix in moved:
                end -= 1
                other, place = order[end], where[suffix]
                order[place], where[other] = other, place
                order[end], where[suffix] = suffix, end
            members[old] -= len(moved)
            members[end] = len(moved)
            for suffix in moved:
                group[suffix] = end
    return before


def _emit(group: list[int], before: list[int]) -> list[int]:
    size = len(group)
    found, free, settled = [-1] * size, list(range(size)), bytearray(size)
    found[0], settled[size - 1] = size - 1, 1
    for place in range(size):
        suffix = found[place] - 1
        while suffix >= 0 and not settled[suffix]:
            begin = group[suffix]
            found[free[begin]] = suffix
            free[begin] += 1
            settled[suffix] = 1
            suffix = before[suffix]
    return found
