"""Feed and dimension monitoring: replays, late files, unknown ids, key conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.columns import utc_wall_clock
from adlytics.plans.warehouse import Warehouse


def replayed_events(wh: Warehouse) -> DataFrame:
    """Event ids received more than once, with copy counts, time spread and files.

    ``identical`` is true when every raw copy is equal in every column, landing
    day included.  Repeated ids are found from the id column alone, so only their
    rows are read whole; these are compared as structs, and no copies are collected.
    """
    raw = wh.raw.events.where(F.col("event_context.eid").isNotNull()
                              & F.col("event_created_at").isNotNull())
    whole = F.struct(*[F.col(c) for c in raw.columns])
    created = utc_wall_clock("event_created_at")
    event_id = F.col("event_context.eid").alias("event_id")
    repeated = raw.groupBy(event_id).count().where("count >= 2").select("event_id")
    g = (raw.select("*", event_id).join(repeated, "event_id", "left_semi").groupBy("event_id")
         .agg(F.count("*").alias("row_count"),
              F.countDistinct(created).alias("distinct_times"),
              F.min(created).alias("first_created_at"),
              F.max(created).alias("last_created_at"),
              F.min("file_date").alias("first_file_date"),
              F.max("file_date").alias("last_file_date"),
              F.min(whole).alias("lo"), F.max(whole).alias("hi")))
    return g.withColumn("identical", F.col("lo") == F.col("hi")).drop("lo", "hi")


def late_arrivals(wh: Warehouse) -> DataFrame:
    """Per landing file: rows, rows without time, late and future rows, greatest lag."""
    raw = wh.raw.events
    event_day = F.to_date(utc_wall_clock("event_created_at"))
    lag = F.datediff(F.col("file_date"), event_day)
    return (raw.groupBy("file_date")
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("event_created_at").isNull()).alias("untimed"),
                 F.count_if(event_day < F.col("file_date")).alias("late"),
                 F.count_if(event_day > F.col("file_date")).alias("future"),
                 F.max(F.when(event_day < F.col("file_date"), lag)).cast("bigint").alias("max_lag_days"))
            .orderBy("file_date"))


def unknown_id_share(wh: Warehouse) -> DataFrame:
    """Per event day: staged rows and how many miss a device, page view, publisher or domain."""
    s = wh.stg_events
    unknown = {"unknown_device": "device_id", "unknown_page_view": "page_view_id",
               "unknown_publisher": "publisher_id", "unknown_domain": "domain"}
    return (s.groupBy("event_date")
            .agg(F.count("*").alias("events"),
                 *[F.count_if(F.col(c) == "Unknown").alias(name) for name, c in unknown.items()])
            .orderBy("event_date"))


def publisher_domain_conflicts(wh: Warehouse) -> DataFrame:
    """Domains shared by several publishers, and publishers spread over several domains."""
    p = wh.dim_publishers
    shared = (p.groupBy(F.col("publisher_domain").alias("value"))
              .agg(F.countDistinct("publisher_id").alias("members"))
              .where(F.col("members") >= 2)
              .select(F.lit("shared_domain").alias("kind"), "value", "members"))
    split = (p.groupBy(F.col("publisher_id").alias("value"))
             .agg(F.countDistinct("publisher_domain").alias("members"))
             .where(F.col("members") >= 2)
             .select(F.lit("split_publisher").alias("kind"), "value", "members"))
    return shared.unionByName(split)


def device_agent_conflicts(wh: Warehouse) -> DataFrame:
    """Devices with two or more rows in the device dimension (one per agent)."""
    return (wh.dim_devices.groupBy("device_id")
            .agg(F.count("*").alias("agents"),
                 F.countDistinct("device_type").alias("device_types"),
                 F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"))
            .where(F.col("agents") >= 2))
