"""Erasing devices from a stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.joins import bounded_broadcast
from adlytics.operators.key_index import place
from adlytics.operators.merge import finish_pending, replace_partitions
from adlytics.operators.writes import (
    delete_own_path, folder_names, read_table, write_and_read, write_table)
from adlytics.plans.facts import FACT_DATES
from adlytics.session import scratch_path

DEVICE_TABLES = [*FACT_DATES, "dim_devices"]

# Device ids up to which they are sent to every task (about 60 bytes each); beyond, facts are shuffled.
BROADCAST_IDS = 1_000_000


def _rewrite(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at ``path`` by ``rows``, which may read it."""
    aside = scratch_path(rows.sparkSession, "erasure")
    write_table(write_and_read(rows, aside), path, partition_by)
    delete_own_path(rows.sparkSession, aside)


def _erase_from_audits(spark: SparkSession, root: str, ids: DataFrame) -> None:
    """Remove the devices' rows from the failing rows that quality checks have kept."""
    gone = ids.withColumnRenamed("device_id", "__gone")
    for name in folder_names(spark, root):
        rows = read_table(spark, f"{root}/{name}")  # None if no row failed
        device = None if rows is None else next((column for column, among in [
            ("device_id", "device_id"), ("event_context.did", "event_context")] if among in rows.columns), None)
        if device and rows.join(gone, F.col(device) == F.col("__gone"), "left_semi").limit(1).count():
            _rewrite(rows.join(gone, F.col(device) == F.col("__gone"), "left_anti"), f"{root}/{name}",
                     "check_name" if "check_name" in rows.columns else None)


def erase_devices(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Delete every row of the devices ``ids`` (column ``device_id``) from the star under ``root``.

    Facts lose only rows in the days that hold them; other days are not written.  Rows that
    quality checks kept under ``_audit`` are erased too.  Returns ``table_name``, ``rows_erased``
    and ``rows_left``.  Ids that no table holds change nothing, and nor does a second run.
    """
    listed = scratch_path(spark, "erased-ids")
    ids = bounded_broadcast(
        write_and_read(ids.select("device_id").where("device_id is not null").distinct(), listed), BROADCAST_IDS)
    found = []
    for name in DEVICE_TABLES:
        path, day = f"{root}/{name}", FACT_DATES.get(name)
        finish_pending(spark, path)
        table = spark.read.parquet(path)
        before = table.count()
        kept = table.join(ids, "device_id", "left_anti").select(*table.columns)
        if day is None:
            _rewrite(kept, path)
        else:
            touched = [row[0] for row in table.join(ids, "device_id", "left_semi").select(
                place(day)).distinct().collect()]
            if touched:
                replace_partitions(spark, path, kept.where(place(day).isin(touched)), day, touched,
                                   grouped=True)
        left = spark.read.schema(table.schema).parquet(path).count()
        found.append((name, before - left, left))
    _erase_from_audits(spark, f"{root}/_audit", ids)
    delete_own_path(spark, listed)
    return spark.createDataFrame(found, "table_name string, rows_erased long, rows_left long")
