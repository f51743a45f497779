"""Bin configurations for a length histogram: a linear program, priced by dynamic programming.

The work depends on the capacity alone, never on how many items the histogram counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# A bin filled with these lengths, and how many bins are filled that way.
Filling = tuple[tuple[int, ...], int]

# Configurations that cannot be filled any more, after which a round sets new prices.
MISSES = 60
# What the price of a length is multiplied by where a configuration needs more of it than are left.
TOO_FEW = 0.9
IDLE_ROUNDS = 20


def best_configurations(prices: np.ndarray, nearly: float = 0.98) -> Iterator[tuple[int, ...]]:
    """Sets of lengths that fit one bin at the highest total price, or ``nearly`` that.

    ``prices[i]`` is the price of length ``i + 1``; the capacity is ``len(prices)``.  One run of
    the unbounded knapsack's dynamic program gives the best set for each length that it must hold.
    """
    capacity = len(prices)
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        totals = prices[:room] + best[room - 1::-1]
        last[room] = k = room - 1 - int(totals[::-1].argmax())  # ties to the longest
        best[room] = totals[k]
    totals = np.where(prices > 0, prices + best[capacity - 1::-1], 0)
    for i in np.argsort(-totals, kind="stable"):
        if totals[i] <= 0 or totals[i] < nearly * best[capacity]:
            return
        chosen, room = [int(i) + 1], capacity - int(i) - 1
        while room > 0 and best[room] > 0:
            length = int(last[room]) + 1
            if prices[length - 1] > 0:
                chosen.append(length)
            room -= length
        yield tuple(sorted(chosen))


def solve_program(counts: np.ndarray, rounds: int, step: float = 1.0) -> tuple[Counter, np.ndarray]:
    """Solution of the configuration program in whole bins, and the items it leaves over.

    Multiplicative weights: each round takes the configurations with the highest price, uses each
    for a ``step`` of what is left of its scarcest length, and lowers the prices of the lengths
    by the share of their demand that it covers.  Lengths start at a price in proportion to
    the room they take; fully covered ones cost nothing any more.  Using whole bins rounds the
    solution as it grows.  It ends when no priced configuration can be filled once more.
    """
    capacity, left, bins = len(counts), counts.copy(), Counter()
    prices, idle = np.where(counts > 0, np.arange(1, capacity + 1) / capacity, 0.0), 0
    for _ in range(rounds):
        placed, misses = False, 0
        for chosen in best_configurations(prices):
            if misses == MISSES:
                break
            sizes, copies = np.unique(np.array(chosen) - 1, return_counts=True)
            possible = int((left[sizes] // copies).min())
            if possible:
                amount, placed = max(1, int(step * possible)), True
                bins[chosen] += amount
                left[sizes] -= copies * amount
                prices[sizes] *= np.exp(-copies * amount / counts[sizes])
            else:
                misses += 1
                prices[sizes[left[sizes] < copies]] *= TOO_FEW
        prices[left == 0] = 0.0
        idle = 0 if placed else idle + 1
        if idle == IDLE_ROUNDS or not prices.any():
            break
    return bins, left


def fill_bins(counts: np.ndarray, rounds: int = 400) -> list[Filling]:
    """Place every item of the histogram: ``counts[i]`` items of length ``i + 1``.

    What the configuration program leaves over goes, longest first, where it leaves the least
    room, else into new bins.
    """
    fillings, left = solve_program(counts.astype(np.int64), rounds)
    by_room: dict[int, Counter] = {}
    capacity = len(counts)
    for chosen, times in fillings.items():
        by_room.setdefault(capacity - sum(chosen), Counter())[chosen] += times
    for length in range(capacity, 0, -1):
        waiting = int(left[length - 1])
        while waiting:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                each = capacity // length
                chosen, times = (length,) * min(each, waiting), max(1, waiting // each)
                waiting -= len(chosen) * times
                rest = capacity - sum(chosen)
            else:
                old, bins = next(iter(by_room[room].items()))
                times = min(bins, waiting)
                by_room[room][old] -= times
                if by_room[room][old] == 0:
                    del by_room[room][old]
                if not by_room[room]:
                    del by_room[room]
                chosen, rest = (*old, length), room - length
                waiting -= times
            by_room.setdefault(rest, Counter())[chosen] += times
    return [(chosen, times) for group in by_room.values() for chosen, times in group.items()]
