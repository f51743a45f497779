"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adlytics.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: what follows can be recomputed from the written table when an
    executor is lost, and costly steps before it run once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(text_col: str) -> Column:
    """The text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def map_rows(df: DataFrame, schema: str, rows: Callable[..., Iterator[tuple]],
             block: int = 512) -> DataFrame:
    """Apply ``rows`` to blocks of input columns (as lists); it yields output tuples.

    Blocks are small, so a task holds few texts and results at a time.
    """
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                found = list(rows(*(column.to_pylist() for column in part.columns)))
                columns = list(zip(*found)) if found else [[] for _ in target]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, target)], schema=target)

    return df.mapInArrow(run, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
