"""Daily refresh of a stored star schema, and the reports that are written from it.

Facts take in newly landed events by keyed merges; dimensions are rebuilt whole, since a new
event can change when an article, device or publisher was last seen.  Reports then read the
stored tables, so none of them derives the star from the raw feed again.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.merge import MergeKeyConflict
from adlytics.operators.writes import delete_own_path, write_and_read, write_table
from adlytics.plans import incremental, intermediate, quality, reports, staging
from adlytics.plans.build import WrittenWarehouse
from adlytics.plans.facts import FACT_DATES
from adlytics.plans.warehouse import STAR_TABLES, Warehouse
from adlytics.session import scratch_path
from adlytics.sources.readers import RawTables

# Tables that new events can change.
EVENT_TABLES = ["dim_publishers", "dim_articles", "dim_devices", *FACT_DATES]

# What the entities behind the dimensions are told apart by.
SEEN_BY = {"publishers": ["publisher_id", "domain"], "articles": ["url", "domain"],
           "devices": ["device_id", "user_agent"]}

REPORTS: list[Callable[[Warehouse], DataFrame]] = [
    reports.top_articles, reports.top_clicked_products, reports.top_campaign_product,
    reports.mount_rate, reports.reach, reports.top_clicked_products_active_week,
    reports.mount_rate_with_unmatched, reports.impressions_per_user,
]


def refresh_star(spark: SparkSession, raw: RawTables, root: str, days: int = 1,
                 parallel_jobs: int = 4) -> DataFrame:
    """Bring the star tables under ``root`` up to date; they are created if absent.

    Each fact takes in the events dated from ``days`` before its latest day on.  If a key
    repeats among them, they cannot be merged, and the fact is rebuilt whole like a dimension.
    Returns ``table_name``, ``rebuilt`` and ``row_count``.  A refresh that was stopped can be
    run again.
    """
    source = Warehouse(spark, raw)

    def refresh(name: str) -> bool:
        if name in FACT_DATES:
            try:
                incremental.run_once(spark, raw.events, name, f"{root}/{name}", days)
                return False
            except MergeKeyConflict:
                pass
        source.write(name, f"{root}/{name}")
        return True

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        rebuilt = list(pool.map(refresh, STAR_TABLES))
        stored = WrittenWarehouse(spark, raw, root)
        counts = list(pool.map(lambda name: stored.table(name).count(), STAR_TABLES))
    return spark.createDataFrame(list(zip(STAR_TABLES, rebuilt, counts)),
                                 "table_name string, rebuilt boolean, row_count long")


def refresh_by_day(spark: SparkSession, raw: RawTables, root: str, days: int = 1,
                   parallel_jobs: int = 4) -> DataFrame:
    """One refresh of the event-derived tables per landing day, then their declared checks.

    Each refresh merges all events landed so far into the four facts and rebuilds publishers,
    articles and devices.  A fact whose batch repeats a key stays as it was.  The failures are
    stored beside the tables.

    The feed is stored by landing day for the length of the job, so a run reads the days it needs.
    Dimensions are rebuilt from the first and last sighting of everything seen so far, to which each
    run adds its own day, so no run goes through the events of earlier days for them.  Returns ``table_name``, ``day`` and ``row_count``: facts by day,
    dimensions whole with a null day.
    """
    runs: dict[str, incremental.Run] = {}
    seen: dict[str, DataFrame] = {}
    work = scratch_path(spark, "daily-refresh")
    feed = write_and_read(raw.events.where("file_date is not null"), f"{work}/events", "file_date")

    def see(new: DataFrame, day: dt.date, name: str) -> None:
        columns = [*SEEN_BY[name], "event_created_at"]
        rows = new.select(*columns)
        if name in seen:
            rows = rows.unionByName(seen[name])
        seen[name] = write_and_read(intermediate.first_and_last(rows, SEEN_BY[name]), f"{work}/{name}-{day}")

    def rebuild(landed: Warehouse, name: str) -> None:
        write_table(landed.table(name), f"{root}/{name}")

    def merge(landed: Warehouse, day: dt.date, name: str) -> None:
        try:
            found = incremental.run_once(spark, landed.raw.events, name, f"{root}/{name}", days,
                                         last=runs.get(name))
            runs[name] = incremental.Run(day, found["cutoff"])
        except MergeKeyConflict:
            pass

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for day in incremental.landing_days(feed):
            landed = Warehouse(spark, dataclasses.replace(
                raw, events=feed.where(F.col("file_date") <= F.lit(day))))
            merges = pool.map(partial(merge, landed, day), FACT_DATES)
            list(pool.map(partial(see, staging.stg_events(feed.where(F.col("file_date") == F.lit(day))), day),
                          SEEN_BY))
            landed.use_stored("int_publishers", intermediate.int_publishers(seen["publishers"], raw.companies))
            landed.use_stored("int_articles", intermediate.int_articles(seen["articles"]))
            landed.use_stored("int_devices", intermediate.int_devices(seen["devices"]))
            list(pool.map(partial(rebuild, landed), [name for name in EVENT_TABLES if name not in FACT_DATES]))
            list(merges)
    delete_own_path(spark, work)

    stored = WrittenWarehouse(spark, raw, root, stored_tables=EVENT_TABLES)
    write_table(quality.table_checks(spark, stored, EVENT_TABLES, f"{root}/_audit"),
                f"{root}/_quality_report")

    def counts(name: str) -> DataFrame:
        day = F.col(FACT_DATES[name]) if name in FACT_DATES else F.lit(None).cast("date")
        table = stored.table(name).select(day.alias("day"))
        found = (table.groupBy("day").agg(F.count("*").alias("row_count")) if name in FACT_DATES
                 else table.agg(F.lit(None).cast("date").alias("day"), F.count("*").alias("row_count")))
        return found.select(F.lit(name).alias("table_name"), "day", "row_count")

    return reduce(DataFrame.unionByName, map(counts, EVENT_TABLES))


def dashboard_reports(wh: Warehouse) -> DataFrame:
    """Five business reports in one long table: ``report``, ``group_name``, ``item``, ``value``."""
    columns = [
        (reports.top_articles, "domain", "article_title", "traffic_count"),
        (reports.top_clicked_products, "company_name", "product_name", "click_count"),
        (reports.top_campaign_product, "campaign_name", "product_name", "impression_count"),
        (reports.mount_rate, "domain", None, "mount_rate"),
        (reports.reach, None, None, "unique_users_advertised"),
    ]

    def text(name: str | None) -> Column:
        return (F.lit(None) if name is None else F.col(name)).cast("string")

    return reduce(DataFrame.unionByName, [
        report(wh).select(F.lit(report.__name__).alias("report"), text(group).alias("group_name"),
                          text(item).alias("item"), F.col(value).cast("double").alias("value"))
        for report, group, item, value in columns])


def write_reports(wh: Warehouse, root: str, parallel_jobs: int = 4) -> DataFrame:
    """Write every business report under ``root``; return ``report_name`` and ``row_count``."""
    def write(report: Callable[[Warehouse], DataFrame]) -> tuple[str, int]:
        name = report.__name__
        return name, write_and_read(report(wh), f"{root}/{name}").count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        return wh.spark.createDataFrame(list(pool.map(write, REPORTS)),
                                        "report_name string, row_count long")
