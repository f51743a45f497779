"""What devices do over time: page views, visits, and impressions before a click.

Events without a device id share one id and can hold a large part of the feed.  No window here
therefore spans all events of a device: events are first brought into order within an hour or a
day, and only the summaries of those are put in order over the whole time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.plans.warehouse import Warehouse


def page_view_depth(wh: Warehouse) -> DataFrame:
    """How many page views had n impression events and m click events.

    Page views are those with a tag load; the shared id of events without one is left out.
    """
    def events(fact: DataFrame, kind: str) -> DataFrame:
        return fact.where("page_view_id <> 'Unknown'").select(
            "page_view_id", "event_id", F.lit(kind).alias("kind"))

    found = (events(wh.fact_tagloads, "load").unionByName(events(wh.fact_impressions, "impression"))
             .unionByName(events(wh.fact_clicks, "click")).distinct())
    per_view = found.groupBy("page_view_id").agg(
        F.count_if(F.col("kind") == "impression").alias("impression_events"),
        F.count_if(F.col("kind") == "click").alias("click_events"),
        F.bool_or(F.col("kind") == "load").alias("loaded"))
    return per_view.where("loaded").groupBy("impression_events", "click_events").agg(
        F.count("*").alias("page_views"))


def _visited(wh: Warehouse) -> DataFrame:
    """One row per device and event at its latest time, with the page views it names then."""
    is_click = ((F.lower("event_name") == "productclick") & F.col("click_id").isNotNull()
                & F.col("product_id").isNotNull())
    copies = wh.stg_events.groupBy("device_id", "event_id", F.col("event_created_at").alias("at")).agg(
        F.collect_set("page_view_id").alias("page_views"),
        F.coalesce(F.bool_or(is_click), F.lit(False)).alias("is_click"))
    return copies.groupBy("device_id", "event_id").agg(
        F.max(F.struct("at", "page_views", "is_click")).alias("latest")).select(
        "device_id", "latest.*")


def device_sessions(wh: Warehouse, gap_minutes: int = 30) -> DataFrame:
    """Visits of each device; one ends when ``gap_minutes`` pass without an event.

    Events are chained within each hour first; the chains, a few per device and hour, are then
    joined into visits.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    hour = Window.partitionBy("device_id", "hour").orderBy("at")
    previous = F.lag("at").over(hour)
    starts = previous.isNull() | (F.col("at") >= previous + gap)
    chained = (_visited(wh).withColumn("hour", F.date_trunc("hour", "at"))
               .withColumn("start", F.when(starts, F.col("at")))
               .withColumn("chain", F.last("start", ignorenulls=True).over(
                   hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    chains = chained.groupBy("device_id", "chain").agg(F.max("at").alias("end"))
    in_order = Window.partitionBy("device_id").orderBy("chain")
    before = F.lag("end").over(in_order)
    visits = (chains.withColumn("start", F.when(
                  before.isNull() | (F.col("chain") >= before + gap), F.col("chain")))
              .select("device_id", "chain", F.last("start", ignorenulls=True).over(
                  in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                  .alias("session_start")))

    # An event counts once, with the first of its page views.
    seen = chained.join(visits, ["device_id", "chain"]).select(
        "device_id", "session_start", "at", "is_click",
        F.posexplode("page_views").alias("place", "page_view_id"))
    first = F.col("place") == 0
    length = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end"))
    return seen.groupBy("device_id", "session_start").agg(
        F.max("at").alias("session_end"), F.count_if(first).alias("events"),
        F.countDistinct("page_view_id").alias("page_views"),
        F.count_if(first & F.col("is_click")).alias("clicks")).select(
        "device_id", "session_start", "session_end", (length / 1e6).alias("length_seconds"),
        "events", "page_views", "clicks")


def click_paths(wh: Warehouse) -> DataFrame:
    """For each click: how often and when its device had been shown its product until then.

    Impressions of the click's day are counted in order of time, those of earlier days from one
    summary per device, product and day.
    """
    shown = wh.fact_impressions.select(
        "device_id", "product_id", F.col("impression_timestamp").alias("at"),
        F.col("impression_timestamp").alias("shown_at"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("string").alias("click_id"))
    clicked = wh.fact_clicks.select(
        "device_id", "product_id", F.col("click_timestamp").alias("at"),
        F.lit(None).cast("timestamp_ntz").alias("shown_at"), "event_id", "click_id")
    events = shown.unionByName(clicked).withColumn("day", F.to_date("at"))

    def summary(over: Window | None = None) -> list:
        found = {"n": F.count("shown_at"), "first": F.min("shown_at"), "last": F.max("shown_at")}
        return [(c if over is None else c.over(over)).alias(name) for name, c in found.items()]

    keys = ["device_id", "product_id", "day"]
    until = Window.partitionBy(*keys).orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    clicks = events.select("*", *summary(until)).where("event_id is not null")
    past = Window.partitionBy("device_id", "product_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = events.groupBy(*keys).agg(*summary()).select(
        *keys, F.coalesce(F.sum("n").over(past), F.lit(0)).alias("past_n"),
        F.min("first").over(past).alias("past_first"), F.max("last").over(past).alias("past_last"))
    return clicks.join(earlier, keys).select(
        "event_id", "click_id", "product_id", "device_id", F.col("at").alias("click_timestamp"),
        (F.col("n") + F.col("past_n")).alias("prior_impressions"),
        F.coalesce("past_first", "first").alias("first_impression_at"),
        F.coalesce("last", "past_last").alias("last_impression_at"))
