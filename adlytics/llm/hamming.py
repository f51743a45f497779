"""Links between 64-bit fingerprints that differ in few bits, found with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.common import arrow_schema

# Fingerprints from which the tree that deals out the shards is built, and shards for each
# shuffle partition.
TREE_SAMPLE = 16_384
# Comparisons made at once inside a shard.
BLOCK_CELLS = 1 << 21


def distances(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


class VantageTree:
    """A complete binary tree of balls: inside a node's radius lies left, beyond it right."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.centres = np.zeros(2**depth - 1, dtype=np.uint64)
        self.radii = np.zeros(2**depth - 1, dtype=np.int16)
        self._build(np.unique(points), 0)

    def _build(self, points: np.ndarray, node: int) -> None:
        if node >= len(self.centres):
            return
        if len(points):
            self.centres[node] = points[0]
            away = distances(points, points[0])
            self.radii[node] = np.median(away)
            inside = away <= self.radii[node]
            points, beyond = points[inside], points[~inside]
        else:
            beyond = points
        self._build(points, 2 * node + 1)
        self._build(beyond, 2 * node + 2)

    def shards(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (row, shard) whose region may hold a point within ``reach`` of the row's point.

        By the triangle inequality a side of a ball can be left out if the point is more than
        ``reach`` away from its border.  The third array tells the shard that the point is in.
        """
        rows = np.arange(len(points))
        nodes, home = np.zeros(len(points), dtype=np.int64), np.ones(len(points), dtype=bool)
        for _ in range(self.depth):
            away, radius = distances(points[rows], self.centres[nodes]), self.radii[nodes]
            left, right = away - reach <= radius, away + reach > radius
            inside = away <= radius
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
            home = np.concatenate([(home & inside)[left], (home & ~inside)[right]])
        return rows, nodes - len(self.centres), home


def near_links(inside: np.ndarray, visiting: np.ndarray,
               reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from points to the smallest one they connect to, over all pairs within ``reach``.

    ``inside`` is searched for each of the ``visiting`` points, by vantage points again until
    few comparisons are left.  A dense group yields one link per point, not all its pairs.
    """
    if not len(inside) or not len(visiting):
        return
    away = distances(inside, inside[len(inside) // 2])
    radius = int(np.median(away))
    radius -= radius == away.max()
    if len(inside) * len(visiting) <= BLOCK_CELLS or radius < 0:
        step = max(1, BLOCK_CELLS // len(inside))
        for start in range(0, len(visiting), step):
            block = visiting[start:start + step]
            i, j = np.nonzero(distances(block[:, None], inside[None, :]) <= reach)
            yield _smallest_reached(block[i], inside[j])
        return
    visits = distances(visiting, inside[len(inside) // 2])
    near = away <= radius
    yield from near_links(inside[near], visiting[visits - reach <= radius], reach)
    yield from near_links(inside[~near], visiting[visits + reach > radius], reach)


def _smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    points, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[:len(a)], ends[len(a):]
    lowest = np.arange(len(points))
    while True:
        low = np.minimum(lowest[i], lowest[j])
        if (low == lowest[i]).all() and (low == lowest[j]).all():
            moved = lowest != np.arange(len(points))
            return points[moved], points[lowest[moved]]
        np.minimum.at(lowest, i, low)
        np.minimum.at(lowest, j, low)


def fingerprint_links(fingerprints: DataFrame, reach: int) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``reach`` bits.

    ``fingerprints`` has one column of distinct longs.  A vantage-point tree, built from a
    bounded sample, deals them out to shards; each fingerprint also visits the shards across
    the borders near it, so every close pair meets in one of them.  The sample only decides how
    evenly shards are filled.  Returns columns ``a`` and ``b``; pairs inside a dense group are
    linked through its smallest member.
    """
    column, = fingerprints.columns
    total = fingerprints.count()
    share = min(1.0, 1.2 * TREE_SAMPLE / max(1, total))
    sample = [row[0] for row in fingerprints.sample(share, seed=7).limit(TREE_SAMPLE).collect()]
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = min(10, max(2, int(np.log2(2 * partitions))))
    tree = VantageTree(np.array(sample, dtype=np.int64).view(np.uint64), depth)
    dealt, linked = arrow_schema("shard int, home boolean, point long"), arrow_schema("a long, b long")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            rows, shards, home = tree.shards(points, reach)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards.astype(np.int32)), pa.array(home),
                 pa.array(points[rows].view(np.int64))], schema=dealt)

    def search(shard: pa.Table) -> pa.Table:
        points = shard["point"].to_numpy().view(np.uint64)
        found = list(near_links(points[shard["home"].to_numpy()], points, reach))
        sides = [np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64)
                 for side in (zip(*found) if found else ((), ()))]
        return pa.Table.from_arrays([pa.array(side) for side in sides], schema=linked)

    return (fingerprints.select(column).mapInArrow(deal, "shard int, home boolean, point long")
            .repartitionByRange("shard").groupBy("shard").applyInArrow(search, "a long, b long"))
