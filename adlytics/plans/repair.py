"""Repair of stored facts: rebuild only the days on which they differ from the raw feed.

Daily loads look back a fixed number of days, so rows that land later than that are missing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.operators.merge import finish_pending, replace_partitions
from adlytics.operators.writes import delete_own_path, read_table
from adlytics.plans.facts import FACT_DATES, FACT_KEYS
from adlytics.plans.warehouse import Warehouse
from adlytics.session import scratch_path

# Event time of each fact.
FACT_TIMES = {
    "fact_tagloads": "event_created_at",
    "fact_mounts": "mount_timestamp",
    "fact_impressions": "impression_timestamp",
    "fact_clicks": "click_timestamp",
}


def differing_days(stored: DataFrame, full: DataFrame, fact: str) -> DataFrame:
    """Days whose keys and event times, repeats counted, are not the same in both tables.

    Returns ``day``, ``rows_before`` (stored) and ``rows_after`` (full).
    """
    # A hash takes a quarter of the room that key and time take in the shuffle.
    columns = [F.col(FACT_DATES[fact]).alias("day"),
               F.xxhash64(FACT_KEYS[fact], F.col(FACT_KEYS[fact]).isNull(), FACT_TIMES[fact]).alias("row_hash")]
    rows = stored.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        full.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))
    per_key = rows.groupBy("day", "row_hash").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    return per_key.groupBy("day").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs")).where("differs").drop("differs")


def repair_facts(wh: Warehouse, root: str, parallel_jobs: int = 4) -> DataFrame:
    """Replace the differing days of the facts stored under ``root`` by those of ``wh``.

    Returns ``table_name``, ``day``, ``rows_before`` and ``rows_after`` for each replaced day.
    Other days are not written; a second repair finds nothing.  Each fact of ``wh`` is derived once
    and stored for the length of the repair.
    """
    aside = scratch_path(wh.spark, "whole-facts")

    def repair(fact: str) -> list[tuple]:
        path, schema = f"{root}/{fact}", wh.table(fact).schema
        wh.write(fact, f"{aside}/{fact}", by_day=False)
        full = read_table(wh.spark, f"{aside}/{fact}", schema).select(*schema.names)
        finish_pending(wh.spark, path)
        stored = read_table(wh.spark, path, schema)
        if stored is None:
            stored = full.limit(0)
        days = differing_days(stored, full, fact).collect()
        if days:
            column, values = FACT_DATES[fact], [row.day for row in days]
            replace_partitions(wh.spark, path, full.where(F.col(column).isin(values)), column, values)
        return [(fact, *row) for row in days]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            found = [row for rows in pool.map(repair, FACT_DATES) for row in rows]
    finally:
        delete_own_path(wh.spark, aside)
    return wh.spark.createDataFrame(
        found, "table_name string, day date, rows_before long, rows_after long")
