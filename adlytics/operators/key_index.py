"""A stored index of a partitioned table's rows: where each key is, and what its row holds.

The index keeps two 64-bit hashes per row, of the key and of the whole row, partitioned as the
table is.  A merge looks its batch up there instead of in the table: it learns which partitions
hold its keys, and which of its rows are stored already.

Each indexed partition names the data files it was made from.  Partitions whose files have changed
since are indexed anew at the next look-up, so the index stays right whatever writes to the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.operators.writes import balanced, read_table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_TIMES = {"timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS}


def place(column: str) -> Column:
    """A row's partition, as its folder names it."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))


def with_hashes(rows: DataFrame, key: str, columns: Collection[str] | None = None) -> DataFrame:
    """Add ``key_hash`` (null for a null key) and ``row_hash``, over ``columns`` (all) by name."""
    parts = []
    for field in sorted(rows.schema.fields, key=lambda field: field.name):
        if columns is not None and field.name not in columns:
            continue
        column = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, T.ArrayType | T.StructType | T.MapType)
        # Hashes skip nulls; without the flags, a value could move to another column unseen.
        parts += [column.isNull(), F.to_json(F.struct(column), JSON_TIMES) if nested else column]
    return rows.withColumn("row_hash", F.xxhash64(*parts)).withColumn(
        "key_hash", F.when(F.col(key).isNotNull(), F.xxhash64(key)))


def files_by_partition(table: DataFrame) -> dict[str, int]:
    """A number for the data files of each partition folder; other files give another number."""
    names = defaultdict(list)
    for path in table.inputFiles():
        folder, name = path.split("/")[-2:]
        names[unquote(unquote(folder)).split("=", 1)[1]].append(name)
    return {folder: int.from_bytes(sha256("/".join(sorted(files)).encode()).digest()[:8], "big", signed=True)
            for folder, files in names.items()}


def stored_keys(spark: SparkSession, table: DataFrame, index_path: str, key: str,
                partition_col: str, columns: Collection[str] | None = None) -> DataFrame:
    """The index of ``table``, brought up to date: ``key_hash``, ``row_hash`` and ``partition_col``.

    Only partitions written since the last look-up are read.  Rows are told apart by ``columns``
    (all), and no others are read.  A row without a key hash holds the number of its partition's files.
    """
    schema = T.StructType([T.StructField("key_hash", T.LongType()), T.StructField("row_hash", T.LongType()),
                           table.schema[partition_col]])
    files, index = files_by_partition(table), read_table(spark, index_path, schema)
    known = {} if index is None else {row.place: row.row_hash for row in index.where(
        "key_hash is null").select(place(partition_col).alias("place"), "row_hash").collect()}
    changed = [name for name, number in files.items() if known.get(name) != number]
    if changed:
        marks = spark.createDataFrame(
            [(None, files[name], None if name == NULL_PARTITION else name) for name in changed],
            "key_hash long, row_hash long, place string").select(
            "key_hash", "row_hash", F.col("place").cast(schema[partition_col].dataType).alias(partition_col))
        rows = with_hashes(table.where(in_partitions(partition_col, changed)), key, columns)
        (balanced(rows.where("key_hash is not null").select(*schema.names).unionByName(marks), partition_col)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(index_path))
    gone = known.keys() - files.keys()
    index = spark.read.schema(schema).parquet(index_path).where("key_hash is not null")
    return index.where(~in_partitions(partition_col, gone)) if gone else index


def in_partitions(column: str, places: Collection[str]) -> Column:
    """Whether a row lies in one of the partitions; only their folders are read."""
    return place(column).isin(*places)
