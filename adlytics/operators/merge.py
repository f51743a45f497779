"""Incremental maintenance of date-partitioned Parquet tables.

``merge_upsert`` gives a plain Parquet table keyed-merge semantics: matching keys
are replaced, new keys inserted, nothing deleted.  An index beside the target,
``<target>.keys``, tells which batch rows are stored already and where older versions
of the others are (a replay can move a key to a later day).  Only partitions that gain,
lose or change a row are read and rewritten:

1. the new content of those partitions (old rows minus replaced keys, plus the
   changed batch rows) is written to a folder beside the target, ``<target>.merges/<run>``;
2. the list of touched partitions is written there, which makes the run pending;
3. partitions that the target lacks are moved there; the others are written over the
   target with dynamic partition overwrite, so untouched partitions are left as they
   are, and touched partitions without rows are overwritten with an empty file;
4. the run is marked as done, and its folder deleted.

A run that stops before step 2 leaves the target as it was.  One that stops
during step 3 leaves all its rows beside the target, and the next run repeats
that step first.  The folder of a stopped run stays; once marked as done it can
be deleted at any time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.operators.key_index import (
    NULL_PARTITION, in_partitions, place, stored_keys, with_hashes)
from adlytics.operators.writes import (
    balanced, delete_own_path, folder_names, move_folder, partition_values, read_table, read_text,
    write_and_read, write_text)


class MergeKeyConflict(ValueError):
    """A batch holds the same merge key more than once."""


def finish_pending(spark: SparkSession, target_path: str) -> None:
    """Complete merges into ``target_path`` that stopped while partitions were replaced."""
    root = f"{target_path}.merges"
    for run in folder_names(spark, root):
        names = folder_names(spark, f"{root}/{run}")
        if "touched" in names and "done" not in names:
            plan = json.loads(read_text(spark, f"{root}/{run}/touched"))
            _replace_partitions(spark, target_path, f"{root}/{run}", plan["column"],
                                T.StructType.fromJson(plan["schema"]), plan["partitions"],
                                plan.get("new", []))


def _replace_partitions(spark: SparkSession, target_path: str, run: str, column: str,
                        schema: T.StructType, partitions: list[str], new: list[str]) -> None:
    """Put the new content of ``partitions`` in place; the target had none of those in ``new``."""
    present = partition_values(spark, f"{run}/rows", column)
    for value in present.intersection(new):  # A stopped run may have moved some already.
        move_folder(spark, f"{run}/rows/{column}={value}", f"{target_path}/{column}={value}")
    if present.difference(new):
        (spark.read.schema(schema).parquet(f"{run}/rows").select(*schema.names)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(target_path))
    empty = T.StructType([f for f in schema.fields if f.name != column])
    for value in partitions:
        if value not in present.union(new):
            (spark.createDataFrame([], empty).write.mode("overwrite")
             .parquet(_partition_dir(target_path, column, value)))
    write_text(spark, f"{run}/done", "")


def replace_partitions(spark: SparkSession, target_path: str, content: DataFrame, column: str,
                       values: list | None = None, grouped: bool = False) -> int:
    """Replace the partitions ``values`` of ``column`` by the rows of ``content``.

    ``content`` may read the target.  Partitions that it has no rows for end up empty.  Without
    ``values``, those that it has rows for are replaced.  ``grouped`` rows lie together by partition
    already, as in the target's own files, and are not shuffled.  Returns the number of partitions.
    """
    run = f"{target_path}.merges/{uuid.uuid4().hex}"
    (content if grouped else balanced(content, column)).write.partitionBy(column).parquet(f"{run}/rows")
    present = partition_values(spark, f"{run}/rows", column)
    partitions = sorted(present) if values is None else [_partition_text(value) for value in values]
    new = sorted(present - partition_values(spark, target_path, column))
    if partitions:
        write_text(spark, f"{run}/touched", json.dumps({
            "column": column, "schema": content.schema.jsonValue(), "partitions": partitions, "new": new}))
        _replace_partitions(spark, target_path, run, column, content.schema, partitions, new)
    delete_own_path(spark, run)
    return len(partitions)


def latest_value(spark: SparkSession, path: str, column: str):
    """Greatest value of ``column`` in the table at ``path`` (None when empty or absent)."""
    finish_pending(spark, path)
    t = read_table(spark, path)
    if t is None or column not in t.columns:
        return None
    return t.agg(F.max(column)).first()[0]


def lookback_cutoff(latest: dt.date | None, days: int = 1) -> dt.date | None:
    """First day a run keeps: the target's latest day minus ``days``; None keeps all."""
    if latest is None:
        return None
    return latest - dt.timedelta(days=days)


def assert_unique_keys(batch: DataFrame, key: str) -> None:
    repeated = batch.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise MergeKeyConflict(f"batch repeats merge key {key!r}")


def _partition_text(value) -> str:
    if value is None:
        return NULL_PARTITION
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def _partition_dir(root: str, column: str, value) -> str:
    return f"{root}/{column}={_partition_text(value)}"


def merge_upsert(spark: SparkSession, target_path: str, batch: DataFrame, key: str,
                 partition_col: str, schema: T.StructType | None = None,
                 newer_col: str | None = None, keys_unique: bool = False) -> dict:
    """Merge ``batch`` into the partitioned table at ``target_path`` on ``key``.

    ``schema`` fixes the table's columns; batch columns beyond it are ignored.
    With ``newer_col``, a batch row replaces a stored row only when its value of
    that column is greater (an older or equal copy leaves the stored row).
    ``keys_unique`` skips the repeated-key check for batches whose key is unique
    by construction (one row per key after keep-latest).  Returns the number of touched
    partitions and whether the table was created.

    The batch is computed once and stored for the length of the merge, unless it is the first
    and needs no check.  Rows equal to the stored ones are left out, so merging a batch again
    touches nothing.
    """
    names = (schema or batch.schema).names
    finish_pending(spark, target_path)
    if keys_unique and read_table(spark, target_path, schema or batch.schema) is None:
        return {"partitions": replace_partitions(spark, target_path, batch.select(*names), partition_col),
                "created": True}
    run = f"{target_path}.merges/{uuid.uuid4().hex}-batch"
    # A row that is no newer than the stored one stays out, whatever else it holds.
    compared = None if newer_col is None else [key, partition_col, newer_col]
    try:
        batch = write_and_read(with_hashes(batch.select(*names), key, compared), f"{run}/rows")
        if not keys_unique:
            assert_unique_keys(batch, key)
        target = read_table(spark, target_path, schema or T.StructType(batch.schema.fields[:len(names)]))
        if target is None:
            changes, content = batch.withColumn("places", F.array(place(partition_col))), batch
        else:
            index = stored_keys(spark, target, f"{target_path}.keys", key, partition_col, compared)
            changes = _changed_rows(batch, index, partition_col)
            if newer_col is not None:
                changes = _newer_rows(changes, target, key, partition_col, newer_col)
            changes = write_and_read(changes, f"{run}/changes")
            content = changes
        touched = _all_places(changes)
        if touched and target is not None:
            content = target.where(in_partitions(partition_col, touched)).join(
                changes.select(key), key, "left_anti").select(*names).unionByName(changes.select(*names))
        if touched:
            replace_partitions(spark, target_path, content.select(*names), partition_col, touched)
    finally:
        delete_own_path(spark, run)
    return {"partitions": len(touched), "created": target is None}


def _changed_rows(batch: DataFrame, index: DataFrame, partition_col: str) -> DataFrame:
    """Batch rows that are not stored as they are, with the ``places`` to rewrite for each."""
    held = index.join(batch.select("key_hash"), "key_hash", "left_semi").groupBy("key_hash").agg(
        F.count("*").alias("copies"), F.min("row_hash").alias("held_hash"),
        F.collect_set(place(partition_col)).alias("held_in"))
    same = (F.col("copies") == 1) & (F.col("held_hash") == F.col("row_hash"))
    return batch.join(held, "key_hash", "left").where(~F.coalesce(same, F.lit(False))).select(
        *batch.columns, F.array_union(F.array(place(partition_col)), F.coalesce(
            "held_in", F.array().cast("array<string>"))).alias("places"))


def _newer_rows(changes: DataFrame, target: DataFrame, key: str, partition_col: str,
                newer_col: str) -> DataFrame:
    """Rows whose ``newer_col`` is greater than that of the stored row, or which have none."""
    stored = target.where(in_partitions(partition_col, _all_places(changes))).groupBy(key).agg(
        F.max(newer_col).alias("__stored"))
    return changes.join(stored, key, "left").where(
        F.col("__stored").isNull() | (F.col(newer_col) > F.col("__stored"))).drop("__stored")


def _all_places(changes: DataFrame) -> list[str]:
    return [row[0] for row in changes.select(F.explode("places")).distinct().collect()]
