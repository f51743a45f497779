"""Whitening of embeddings, from exact sums of integer products."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.common import arrow_schema, stored

# Vectors whose bits are packed at a time.
PACKED_ROWS = 8192
# Components beyond this size have no exact integers here.
LARGEST = 2.0**30


def whole_numbers(vectors: pa.Array, scale: int, shift: int) -> np.ndarray:
    """Rows of ``floor(scale * x) + shift``, led by a one.

    Products with the leading one are plain sums, so the scatter matrix holds these as well.
    """
    length = len(vectors[0]) if len(vectors) else 0
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)
    whole = np.floor(scale * values).astype(np.int64) + shift
    return np.concatenate([np.ones((len(whole), 1), dtype=np.int64), whole], axis=1)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """One row per column and bit of ``values``: that bit of all rows, 64 rows to a word."""
    rows, columns = values.shape
    padded = np.zeros((-(-rows // 64) * 64, columns), dtype=np.int64)
    padded[:rows] = values
    planes = [np.packbits((padded >> bit & 1).astype(np.uint8), axis=0) for bit in range(bits)]
    return np.ascontiguousarray(np.stack(planes).transpose(2, 0, 1)).view(np.uint64).reshape(
        columns * bits, -1)


def scatter(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers (upper triangle).

    Each column is shifted to begin at zero.  Two bit planes have as many rows in common as the
    conjunction of their words has bits; these counts, weighted by the powers of two of both
    planes, add up to the sum of products.  The shifts are put back afterwards.
    """
    rows, columns = values.shape
    low = values.min(axis=0)
    raised = values - low
    bits = max(1, int(raised.max()).bit_length())
    planes, weights = bit_planes(raised, bits), 1 << np.arange(bits, dtype=np.int64)
    products = np.zeros((columns, columns), dtype=object)
    for i in range(columns):
        later = planes[i * bits:]
        for bit in range(bits):
            common = np.bitwise_count(later[bit] & later).sum(axis=1, dtype=np.int64)
            products[i, i:] += (common.reshape(-1, bits) @ weights).astype(object) << bit
    low, sums = low.astype(object), raised.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def principal_axes(products: dict[tuple[int, int], int], size: int
                   ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, sums by component, and falling eigenvalues and vectors of the covariance.

    Products are centred as integers, so no digits are lost before the one division.
    """
    n = products[0, 0]
    sums = [products[0, i] for i in range(1, size + 1)]
    covariance = np.zeros((size, size))
    for i, j in combinations_with_replacement(range(size), 2):
        centred = n * products[i + 1, j + 1] - sums[i] * sums[j]
        covariance[i, j] = covariance[j, i] = centred / n**2
    values, vectors = np.linalg.eigh(covariance)
    return n, np.array(sums, dtype=object), values[::-1], vectors[:, ::-1]


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on the axes of their largest variance, each scaled to variance one.

    Components count as whole numbers, ``floor(scale * x) + shift``.  Returns one row per vector:
    the id, ``n`` (vectors in all), ``deviation`` (exact square of ``n`` times the distance from
    the mean), ``whitened`` (one number per axis, by falling variance), ``explained`` (each axis's
    share of all variance) and ``identity_error`` (how far the covariance of the whitened vectors,
    measured on all of them, is from the identity).

    Left out are vectors that are null or empty, hold null or non-finite components or such of
    ``2**30`` or more, or differ in length from most (of equally frequent lengths, the longest
    stays).  An axis without variance has null in ``whitened``.  Null and repeated ids are kept.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias(
        "vector")).where((F.size("vector") > 0) & F.forall(
            "vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    schema = (f"id {id_type}, n long, deviation decimal(38,0), whitened array<double>, "
              "explained array<double>, identity_error double")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    size = lengths.length
    rows = rows.where(F.size("vector") == size)
    products = {(row.i, row.j): int(row.total) for row in rows.select("vector").mapInArrow(
        _scatter_blocks(scale, shift), "i int, j int, products decimal(38,0)").groupBy("i", "j").agg(
        F.sum("products").alias("total")).collect()}  # one row per pair of components
    n, sums, variances, axes = principal_axes(products, size)
    kept = min(components, size)
    # What rounding leaves of an axis without variance is no variance.
    flat = variances[:kept] <= variances[0] * size * np.finfo(float).eps
    scaled = axes[:, :kept] / np.sqrt(np.where(flat, np.nan, variances[:kept]))
    found = stored(rows.mapInArrow(_project(scale, shift, n, sums, scaled, id_type),
                                   f"id {id_type}, deviation decimal(38,0), whitened array<double>"),
                   "whitened")
    axis = [F.col("whitened")[k] for k in range(kept) if not flat[k]]
    pairs = list(combinations_with_replacement(range(len(axis)), 2))
    covariance = found.agg(*(F.covar_pop(axis[i], axis[j]) for i, j in pairs)).first() if pairs else []
    error = max((abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs)), default=None)
    total = variances.sum()
    shares = [max(0.0, float(v / total)) if total > 0 else None for v in variances[:kept]]
    return found.select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def _scatter_blocks(scale: int, shift: int):
    schema = arrow_schema("i int, j int, products decimal(38,0)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, batch.num_rows, PACKED_ROWS):
                part = batch.column(0).slice(start, PACKED_ROWS)
                total = total + scatter(whole_numbers(part, scale, shift))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(map(Decimal, total[i, j]), schema.field(2).type)], schema=schema)

    return run


def _project(scale: int, shift: int, n: int, sums: np.ndarray, axes: np.ndarray, id_type: str):
    schema = arrow_schema(f"id {id_type}, deviation decimal(38,0), whitened array<double>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            from_mean = n * whole_numbers(batch.column(1), scale, shift)[:, 1:].astype(object) - sums
            whitened = (from_mean / n).astype(float) @ axes
            ends = pa.array(np.arange(len(whitened) + 1) * axes.shape[1], pa.int32())
            numbers = pa.array(whitened.ravel(), from_pandas=True)  # NaN becomes null
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(Decimal, (from_mean**2).sum(axis=1)), schema.field(1).type),
                 pa.ListArray.from_arrays(ends, numbers).cast(schema.field(2).type)], schema=schema)

    return run
