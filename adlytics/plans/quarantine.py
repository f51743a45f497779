"""Splitting the landed feed into usable rows and rows set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USABLE = "usable"
EVENTS = ["tagloaded", "mounts", "productimpressions", "productclick"]


def outcome() -> Column:
    """What becomes of a raw event: ``usable``, or the first reason that no fact can take it."""
    name = F.lower("event_name")
    shows = F.exists("event_data.products", lambda product: product["product_id"].isNotNull())
    clicks = F.col("event_data.click_id").isNotNull() & F.col("event_data.product_id").isNotNull()
    return (F.when(F.col("event_created_at").isNull(), "no_time")
            .when(F.col("event_context.eid").isNull(), "no_event_id")
            .when(~F.coalesce(name.isin(EVENTS), F.lit(False)), "unknown_event")
            .when((name == "productimpressions") & ~F.coalesce(shows, F.lit(False)), "no_content")
            .when((name == "productclick") & ~clicks, "no_content")
            .otherwise(USABLE))


def quarantine_feed(events: DataFrame, root: str) -> DataFrame:
    """Write every raw row under ``root`` by its outcome; return rows per ``file_date`` and ``outcome``.

    ``outcome=usable`` holds the feed that the facts can be built from; the other folders hold
    what was set aside, each named for the reason.  Rows keep all their columns, and repeated
    rows are kept one by one.
    """
    sorted_out = events.withColumn("outcome", outcome())
    sorted_out.hint("rebalance", "outcome", "file_date").write.partitionBy(
        "outcome", "file_date").parquet(root)
    stored = events.sparkSession.read.schema(sorted_out.schema).parquet(root)
    return stored.groupBy("file_date", "outcome").agg(F.count("*").alias("row_count"))


def usable_events(stored: DataFrame) -> DataFrame:
    """The usable rows of a stored split, with the columns of the raw feed."""
    return stored.where(F.col("outcome") == USABLE).drop("outcome")
