"""Wide facts (star joins) and bridges between facts.

A star join attaches one row per key of each dimension, so the widened fact has
exactly the fact's rows.  Dimensions whose key repeats (a device with several
agents, an article under several domains) are first reduced to one row per key
with a deterministic choice.  Those dimensions grow with traffic, so they are not
broadcast by hint.  They are written to the shared folder first: adaptive execution
broadcasts a stored table when its size allows and otherwise splits hot fact keys (the
shared unknown device, a viral article) across tasks, which it cannot do while the join
reuses the partitioning of the aggregation that picks the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.operators.dedupe import keep_first, newest_first
from adlytics.operators.joins import bounded_broadcast
from adlytics.operators.writes import write_and_read
from adlytics.plans.warehouse import Warehouse
from adlytics.session import scratch_path

CAMPAIGN_BROADCAST_ROWS = 100_000


def publisher_per_id(wh: Warehouse) -> DataFrame:
    """One publisher row per id: latest last_seen, then smallest domain (nulls first)."""
    d = wh.dim_publishers.select("publisher_id", "publisher_domain", "publisher_name", "last_seen")
    return keep_first(d, ["publisher_id"], [newest_first("last_seen"), F.col("publisher_domain")]) \
        .drop("last_seen")


def device_per_id(wh: Warehouse) -> DataFrame:
    """One device row per id: latest last_seen, then smallest agent (nulls first)."""
    d = wh.dim_devices.select("device_id", "user_agent", "device_type", "os_type", "browser_name",
                              "last_seen")
    return keep_first(d, ["device_id"], [newest_first("last_seen"), F.col("user_agent")]) \
        .drop("last_seen", "user_agent")


def article_per_key(wh: Warehouse) -> DataFrame:
    """One article row per key: latest last_seen, then smallest domain (nulls first)."""
    d = wh.seen_articles.select("article_key", "domain", "section", "sub_section", "article_title",
                               "last_seen")
    return keep_first(d, ["article_key"], [newest_first("last_seen"), F.col("domain")]) \
        .drop("last_seen")


def product_per_id(wh: Warehouse) -> DataFrame:
    """One catalogue row per product id: latest created_at, then smallest sku."""
    d = wh.dim_products.select("product_id", "product_name", "price", "on_sale", "created_at", "sku")
    return keep_first(d, ["product_id"], [newest_first("created_at"), F.col("sku")]) \
        .drop("created_at", "sku")


def campaign_per_brand(wh: Warehouse) -> DataFrame:
    """One current campaign per brand: latest valid_from, then smallest campaign id."""
    d = wh.current_campaigns.select("brand_id", "campaign_id", "campaign_name", "company_name",
                                    "product_type", "valid_from")
    picked = keep_first(d, ["brand_id"], [newest_first("valid_from"), F.col("campaign_id")]) \
        .drop("valid_from")
    return bounded_broadcast(picked, CAMPAIGN_BROADCAST_ROWS)


def _dates(wh: Warehouse) -> DataFrame:
    # One row per calendar day: the size is fixed by the calendar bounds.
    return F.broadcast(wh.dim_dates.select("date_actual", "day_name", "is_weekend",
                                           "week_beginning_date"))


def _stored(wh: Warehouse, per_key: DataFrame) -> DataFrame:
    return write_and_read(per_key, scratch_path(wh.spark, "dimension-per-key"))


COMMON_ADDED = ["publisher_domain", "publisher_name", "device_type", "os_type", "browser_name",
                "domain", "section", "sub_section", "article_title", "day_name", "is_weekend",
                "week_beginning_date"]
PRODUCT_ADDED = ["product_name", "price", "on_sale", "campaign_id", "campaign_name",
                 "company_name", "product_type"]


def _widen(wh: Warehouse, fact: DataFrame, date_col: str, with_products: bool) -> DataFrame:
    fact_cols = fact.columns
    out = (fact
           .join(_stored(wh, publisher_per_id(wh)), "publisher_id", "left")
           .join(_stored(wh, device_per_id(wh)), "device_id", "left")
           .join(_stored(wh, article_per_key(wh)), "article_key", "left")
           .join(_dates(wh), F.col(date_col) == F.col("date_actual"), "left"))
    added = list(COMMON_ADDED)
    if with_products:
        out = (out.join(_stored(wh, product_per_id(wh)), "product_id", "left")
               .join(campaign_per_brand(wh), "brand_id", "left"))
        added += PRODUCT_ADDED
    return out.select(*fact_cols, *added)


def star_join_tagloads(wh: Warehouse) -> DataFrame:
    return _widen(wh, wh.fact_tagloads, "event_date", False)


def star_join_mounts(wh: Warehouse) -> DataFrame:
    return _widen(wh, wh.fact_mounts, "mount_date", False)


def star_join_impressions(wh: Warehouse) -> DataFrame:
    return _widen(wh, wh.fact_impressions, "impression_date", True)


def star_join_clicks(wh: Warehouse) -> DataFrame:
    return _widen(wh, wh.fact_clicks, "click_date", True)


def device_mix(wh: Warehouse) -> DataFrame:
    """Tag loads, devices and page views by device type, OS and browser.

    Tag loads are reduced to counts per (device, page view) before the device
    classes are attached.
    """
    per_view = wh.columns("fact_tagloads", "device_id", "page_view_id").groupBy(
            "device_id", "page_view_id").agg(F.count("*").alias("n"))
    classed = per_view.join(_stored(wh, device_per_id(wh)), "device_id", "left")
    return (classed.groupBy("device_type", "os_type", "browser_name")
            .agg(F.sum("n").cast("bigint").alias("tagloads"),
                 F.countDistinct("device_id").alias("devices"),
                 F.countDistinct("page_view_id").alias("page_views")))


def bridge_tagloads_products(wh: Warehouse) -> DataFrame:
    """Tag loads linked to the distinct products shown in the same page view.

    Impressions are reduced to distinct (page view, product, brand) triples first;
    the unknown page view is left out, since it would link unrelated events.
    """
    shown = (wh.columns("fact_impressions", "page_view_id", "product_id", "brand_id").where(
            F.col("page_view_id") != "Unknown")
             .select("page_view_id", "product_id", "brand_id").distinct())
    loads = wh.columns("fact_tagloads", "event_id", "event_date", "page_view_id")
    return loads.join(shown, "page_view_id").select(
        "event_id", "event_date", "page_view_id", "product_id", "brand_id")


def bridge_mounts_campaigns(wh: Warehouse) -> DataFrame:
    """Mounts on articles where each current campaign's brand was shown.

    Mounts are counted per article before the join, so the bridge multiplies
    article counts, not mount rows, by the brands shown on each article.
    """
    pairs = (wh.columns("fact_impressions", "article_key", "brand_id").where(
            F.col("brand_id").isNotNull())
             .select("article_key", "brand_id").distinct())
    camps = bounded_broadcast(
        wh.current_campaigns.select("campaign_id", "campaign_name", "brand_id").distinct(),
        CAMPAIGN_BROADCAST_ROWS)
    mounts = wh.columns("fact_mounts", "article_key").groupBy(
            "article_key").agg(F.count("*").alias("n"))
    return (pairs.join(camps, "brand_id").join(mounts, "article_key")
            .groupBy("campaign_id", "campaign_name", "brand_id")
            .agg(F.sum("n").cast("bigint").alias("mounts"),
                 F.countDistinct("article_key").alias("articles")))


def bridge_mounts_products(wh: Warehouse) -> DataFrame:
    """Mounted ad slots in the page views in which each product was shown.

    Mounts are counted per page view first; a product shown several times in a page view
    counts its mounts once.  The unknown page view links nothing.
    """
    known = F.col("page_view_id") != "Unknown"
    shown = wh.columns("fact_impressions", "page_view_id", "product_id").where(
            known & F.col("product_id").isNotNull()).select(
        "page_view_id", "product_id").distinct()
    mounts = wh.columns("fact_mounts", "page_view_id").where(
            known).groupBy("page_view_id").agg(F.count("*").alias("n"))
    return shown.join(mounts, "page_view_id").groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("mounts"), F.count("*").alias("page_views"))


def bridge_tagloads_campaigns(wh: Warehouse) -> DataFrame:
    """Tag loads linked to the current campaigns whose brand was shown in the same page view."""
    shown = wh.columns("fact_impressions", "page_view_id", "brand_id").where(
            F.col("page_view_id") != "Unknown").select(
        "page_view_id", "brand_id").distinct()
    campaigns = bounded_broadcast(wh.current_campaigns.select("campaign_id", "brand_id").distinct(),
                                  CAMPAIGN_BROADCAST_ROWS)
    loads = wh.columns("fact_tagloads", "event_id", "event_date", "page_view_id")
    return loads.join(shown.join(campaigns, "brand_id"), "page_view_id").select(
        "event_id", "event_date", "page_view_id", "campaign_id", "brand_id")
