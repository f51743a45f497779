"""Suffix sorting of byte strings in two stages."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,)).astype(np.uint64)


def word_offsets(length: int) -> list[int]:
    """Where to read eight bytes at a time to cover ``length`` bytes (eight at least)."""
    return [*range(0, length - 8, 8), length - 8]


def sort_suffixes(data: np.ndarray, words: np.ndarray, wanted: np.ndarray,
                  length: int) -> np.ndarray:
    """Positions marked in ``wanted``, ordered by the ``length`` bytes from there on.

    ``data`` ends with at least ``length`` zero bytes that are not wanted.  First only suffixes
    smaller than their successor are sorted, by comparing their bytes.  A scan over the buckets
    of first bytes, from the lowest, then induces the order of the others: each goes to the
    end of its bucket so far when its successor comes up, which is always earlier.
    """
    last = len(data) - length
    # A suffix is smaller than its successor if the first byte that differs from its own is
    # larger; within a run of equal bytes that is the byte after the run.
    ends = np.append(np.flatnonzero(data[:-1] != data[1:]), len(data) - 1)
    smaller_runs = np.append(data[ends[:-1]] < data[ends[:-1] + 1], True)
    smaller = np.repeat(smaller_runs, np.diff(ends, prepend=-1))
    smaller[last:] = True
    # To induce a suffix its successor is needed too, up to the next one sorted directly.
    sorted_ones = np.flatnonzero(smaller)
    needed = wanted.copy()
    tails = np.flatnonzero(wanted & ~smaller & ~np.append(wanted[1:], False))
    stops = sorted_ones[np.searchsorted(sorted_ones, tails)]
    marks = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(marks, tails, 1)
    np.add.at(marks, stops + 1, -1)
    needed |= np.cumsum(marks[:-1]) > 0

    direct = np.flatnonzero(needed & smaller)
    direct = direct[np.lexsort([words[np.minimum(direct + k, len(words) - 1)]
                                for k in reversed(word_offsets(length))])]
    split = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    to_induce, result = needed & ~smaller, []
    for byte in np.unique(data[np.flatnonzero(needed)]).tolist():
        layers = induced[byte]
        layer = np.concatenate(layers) if layers else direct[:0]
        bucket = [layer]
        while len(layer):
            before = layer[layer > 0] - 1
            layer = before[to_induce[before] & (data[before] == byte)]
            bucket.append(layer)
        found = np.concatenate([*bucket, direct[split[byte]:split[byte + 1]]])
        result.append(found)
        before = found[found > 0] - 1
        before = before[to_induce[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        firsts = np.flatnonzero(np.diff(data[before], prepend=-1)) if len(before) else []
        for part in np.split(before, firsts[1:]) if len(before) else []:
            induced[data[part[0]]].append(part)
    order = np.concatenate([direct[:0], *result])
    return order[wanted[order]]


def share_prefix(words: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has its first ``length`` bytes in common with the next."""
    alive = np.arange(max(0, len(order) - 1))
    for k in word_offsets(length):
        alive = alive[words[order[alive] + k] == words[order[alive + 1] + k]]
    same = np.zeros(len(order), dtype=bool)
    same[alive] = True
    return same
