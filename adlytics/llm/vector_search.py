"""Exact search for the vectors with the highest inner product, by sorted access alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.common import arrow_schema, stored

# Queries that are sent to the executors at a time, and vectors that a task compares at a time.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 2048
RESULT = "query_id long, vec_id long, score long"


def bounds(queries: np.ndarray, vectors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest scores possible after reading ``depth`` entries of each sorted list.

    There is a list per component, read from its high end for positive query components and
    from its low end for negative ones.  A component not read yet lies between the last value
    read and the other end of the list.
    """
    lists = np.sort(vectors, axis=0)
    low, high = lists[0], lists[-1]
    from_top, from_bottom = lists[-depth], lists[depth - 1]
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    upper = (positive @ np.where(vectors >= from_top, vectors, from_top).T
             + negative @ np.where(vectors <= from_bottom, vectors, from_bottom).T)
    lower = (positive @ np.where(vectors >= from_top, vectors, low).T
             + negative @ np.where(vectors <= from_bottom, vectors, high).T)
    return lower, upper


def block_candidates(queries: np.ndarray, vectors: np.ndarray, k: int
                     ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) positions that can be among a query's ``k`` best, as reading goes on.

    The lists are read to growing depths, each time half of what is left.  A query is done when few vectors have an upper bound
    that reaches the k-th highest lower bound; the others cannot qualify any more.
    """
    n, waiting, depth = len(vectors), np.arange(len(queries)), (len(vectors) + 1) // 2
    while len(waiting):
        lower, upper = bounds(queries[waiting], vectors, depth)
        least = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(
            len(waiting), -np.inf)
        possible = upper >= least[:, None]
        done = (possible.sum(axis=1) <= 10 * k) | (depth == n)
        rows, columns = np.nonzero(possible & done[:, None])
        yield waiting[rows], columns
        waiting, depth = waiting[~done], depth + (n - depth + 1) // 2


def best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    grouped = queries[order]
    first = np.searchsorted(grouped, grouped)
    return order[np.arange(len(order)) - first < k]


def nearest_vectors(vectors: DataFrame, query_every: int = 50, k: int = 5, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector.

    Queries are the rows whose id is divisible by ``query_every``; they are compared with all
    rows of another id.  Components count as ``floor(scale * x)``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    Vectors are compared with those of their own length.  Those that are null or empty, hold null
    or non-finite components or have no id take no part.  Of repeated ids, each row is a candidate and the smallest
    vector is the query.

    Queries travel in blocks of bounded size, and a block's results are written before the next
    is read, so the driver holds one block at a time.  Each task keeps ``k`` results per query.
    """
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(
        vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = stored(rows.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector")),
                  "vectors")
    asked = rows.where(F.col("id") % query_every == 0).groupBy("id").agg(
        F.min("vector").alias("vector"))
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = vectors.sparkSession.createDataFrame([], RESULT)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        found = found.union(stored(rows.mapInArrow(_search(_by_length(part), k), RESULT), "nearest"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _by_length(asked: list[tuple]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries of each length."""
    groups: dict[int, list[tuple]] = {}
    for row in asked:
        groups.setdefault(len(row[1]), []).append(row)
    return {length: (np.array([row[0] for row in group], dtype=np.int64),
                     np.array([row[1] for row in group], dtype=np.float64))
            for length, group in groups.items()}


def _search(asked: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    schema = arrow_schema(RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3  # query, vector id, score
        for batch in batches:
            for start in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(start, VECTOR_BLOCK)
                lengths = pc.list_value_length(part.column(1))
                for length in asked.keys() & set(lengths.unique().to_pylist()):
                    query_ids, queries = asked[length]
                    own = part.filter(pc.equal(lengths, length))
                    ids = own.column(0).to_numpy()
                    vectors = own.column(1).flatten().to_numpy().reshape(-1, length).astype(float)
                    # One more than k, as a query may find itself; equal scores beyond are kept too.
                    for q, v in block_candidates(queries, vectors, k + 1):
                        other = query_ids[q] != ids[v]
                        q, v = q[other], v[other]
                        scores = np.einsum("ij,ij->i", queries[q], vectors[v]).astype(np.int64)
                        new = [np.concatenate(pair)
                               for pair in zip(kept, (query_ids[q], ids[v], scores))]
                        top = best(*new, k)
                        kept = [column[top] for column in new]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in kept], schema=schema)

    return run
