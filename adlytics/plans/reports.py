"""Business reports over the star schema.

Design rule used throughout: facts are reduced to the grain of the join key
(counts per article, per brand and product, per device...) *before* they are
joined to dimensions, so the shuffles move aggregated rows rather than events.
Only tables with a fixed, checked size (the calendar, current campaigns) are
broadcast; everything else is left to adaptive execution, which broadcasts from
measured sizes and splits skewed join partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.operators.joins import bounded_broadcast
from adlytics.operators.ranking import top_n_per_group
from adlytics.plans.warehouse import Warehouse

# Fixed lookups (campaign versions) are broadcast below this many rows.
CAMPAIGN_BROADCAST_ROWS = 100_000


def _dates(wh: Warehouse) -> DataFrame:
    # The calendar has one row per day between two given dates: its size is known.
    return F.broadcast(wh.dim_dates)


def _current_campaigns(wh: Warehouse, *cols: str) -> DataFrame:
    return bounded_broadcast(wh.current_campaigns.select(*cols), CAMPAIGN_BROADCAST_ROWS)


def _ratio(num, den, places: int | None = None):
    r = F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
    return F.round(r, places) if places is not None else r


# ---------------------------------------------------------------------------
# Article traffic


def top_articles(wh: Warehouse, n: int = 5) -> DataFrame:
    """Top ``n`` articles per domain by distinct page views with a tag load."""
    views = wh.columns("fact_tagloads", "article_key", "page_view_id").distinct()
    articles = wh.seen_articles.select("article_key", "domain", "article_title")
    counted = (views.join(articles, "article_key")
               .groupBy("domain", "article_title")
               .agg(F.countDistinct("page_view_id").alias("traffic_count")))
    top = top_n_per_group(counted, ["domain"],
                          [F.desc("traffic_count"), F.asc_nulls_last("article_title")], n)
    return top.orderBy(F.asc_nulls_last("domain"), F.desc("traffic_count"),
                       F.asc_nulls_last("article_title"))


def _fact_counts_per_article(wh: Warehouse, by_day: bool = False) -> DataFrame:
    """Mounts and tag loads per article key (and day), one shuffle for both facts."""
    m = wh.columns("fact_mounts", "article_key", "mount_date").select(
            "article_key", F.col("mount_date").alias("day"), F.lit(1).alias("is_mount"))
    t = wh.columns("fact_tagloads", "article_key", "event_date").select(
            "article_key", F.col("event_date").alias("day"), F.lit(0).alias("is_mount"))
    keys = ["article_key", "day"] if by_day else ["article_key"]
    return (m.unionByName(t).groupBy(*keys)
            .agg(F.sum("is_mount").alias("mounts"),
                 F.sum(1 - F.col("is_mount")).alias("tagloads")))


def _rate_frame(grouped: DataFrame) -> DataFrame:
    return grouped.withColumn("mount_rate", _ratio("total_mounts", "total_tagloads", 4))


def mount_rate(wh: Warehouse) -> DataFrame:
    """Mounts per tag load per article domain, over facts that match an article."""
    counts = _fact_counts_per_article(wh)
    joined = counts.join(wh.seen_articles.select("article_key", "domain"), "article_key")
    g = (joined.groupBy("domain")
         .agg(F.sum("mounts").cast("bigint").alias("total_mounts"),
              F.sum("tagloads").cast("bigint").alias("total_tagloads"))
         .where(F.col("total_tagloads") > 0))
    return _rate_frame(g).orderBy(F.desc("mount_rate"), F.asc_nulls_last("domain"))


def mount_rate_with_unmatched(wh: Warehouse) -> DataFrame:
    """Mount rate per domain; facts without an article count under a null domain."""
    counts = _fact_counts_per_article(wh)
    joined = counts.join(wh.seen_articles.select("article_key", "domain"), "article_key", "left")
    g = (joined.groupBy("domain")
         .agg(F.sum("mounts").cast("bigint").alias("total_mounts"),
              F.sum("tagloads").cast("bigint").alias("total_tagloads"))
         .where(F.col("total_tagloads") > 0))
    return _rate_frame(g).orderBy(F.desc("mount_rate"), F.asc_nulls_first("domain"))


def daily_mount_rate(wh: Warehouse) -> DataFrame:
    """Mounts per tag load for each article domain and fact day."""
    counts = _fact_counts_per_article(wh, by_day=True)
    joined = counts.join(wh.seen_articles.select("article_key", "domain"), "article_key")
    g = (joined.groupBy("domain", "day")
         .agg(F.sum("mounts").cast("bigint").alias("total_mounts"),
              F.sum("tagloads").cast("bigint").alias("total_tagloads")))
    return _rate_frame(g).orderBy("domain", "day")


def section_traffic(wh: Warehouse) -> DataFrame:
    """Distinct page views, articles and tag loads per domain, section and sub-section."""
    per_view = wh.columns("fact_tagloads", "article_key", "page_view_id").groupBy(
            "article_key", "page_view_id").agg(F.count("*").alias("n"))
    articles = wh.seen_articles.select("article_key", "domain", "section", "sub_section")
    return (per_view.join(articles, "article_key")
            .groupBy("domain", "section", "sub_section")
            .agg(F.countDistinct("page_view_id").alias("page_views"),
                 F.countDistinct("article_key").alias("articles"),
                 F.sum("n").cast("bigint").alias("tagloads")))


def article_daily_traffic(wh: Warehouse) -> DataFrame:
    """Tag loads, distinct page views and devices per article and day."""
    return (wh.columns("fact_tagloads", "article_key", "event_date", "page_view_id", "device_id").groupBy(
            "article_key", "event_date")
            .agg(F.count("*").alias("tagloads"),
                 F.countDistinct("page_view_id").alias("page_views"),
                 F.countDistinct("device_id").alias("devices")))


def hourly_traffic(wh: Warehouse) -> DataFrame:
    """Tag loads, page views and devices by weekday (Sunday = 1) and UTC hour."""
    t = wh.columns("fact_tagloads", "event_created_at", "page_view_id", "device_id")
    return (t.groupBy(F.dayofweek("event_created_at").cast("bigint").alias("day_of_week"),
                      F.hour("event_created_at").cast("bigint").alias("hour"))
            .agg(F.count("*").alias("tagloads"),
                 F.countDistinct("page_view_id").alias("page_views"),
                 F.countDistinct("device_id").alias("devices"))
            .orderBy("day_of_week", "hour"))


# ---------------------------------------------------------------------------
# Products, brands and campaigns


def _last_calendar_week(start: dt.date, end: dt.date) -> dt.date:
    """Greatest Monday-based week start among the calendar's days."""
    return end - dt.timedelta(days=end.weekday())


def _clicks_with_company(wh: Warehouse, clicks: DataFrame) -> DataFrame:
    """Clicks counted per (brand, product), then joined to the catalogue and to the
    company of the brand's current campaigns; each match multiplies the count."""
    per_product = clicks.groupBy("brand_id", "product_id").agg(F.count("*").alias("n"))
    products = wh.dim_products.select("product_id", "product_name")
    camps = _current_campaigns(wh, "brand_id", "company_name")
    joined = (per_product.join(products, "product_id")
              .join(camps, "brand_id", "left"))
    return joined.withColumn("company_name", F.coalesce("company_name", F.lit("Unknown Company")))


def _top_clicked(wh: Warehouse, week: dt.date | None, n: int) -> DataFrame:
    dates = _dates(wh).where(F.col("week_beginning_date") == F.lit(week)).select("date_actual")
    clicks = (wh.columns("fact_clicks", "click_date", "brand_id", "product_id").join(
            dates, F.col("click_date") == F.col("date_actual"))
              .select("brand_id", "product_id"))
    grouped = (_clicks_with_company(wh, clicks)
               .groupBy("company_name", "product_name", "brand_id")
               .agg(F.sum("n").cast("bigint").alias("click_count")))
    return top_n_per_group(grouped, ["brand_id"],
                           [F.desc("click_count"), F.asc_nulls_last("product_name"),
                            F.asc_nulls_last("company_name")], n)


def top_clicked_products(wh: Warehouse, n: int = 3) -> DataFrame:
    """Top ``n`` clicked products per brand in the calendar's last week."""
    week = _last_calendar_week(wh.calendar_start, wh.calendar_end)
    top = _top_clicked(wh, week, n)
    return (top.orderBy(F.desc("click_count"), F.asc_nulls_last("company_name"),
                        F.asc_nulls_last("product_name"))
            .select("company_name", "product_name", "click_count"))


def last_active_week(wh: Warehouse) -> dt.date | None:
    """The greatest calendar week that holds a click (one scalar aggregate)."""
    dates = _dates(wh).select("date_actual", "week_beginning_date")
    row = (wh.columns("fact_clicks", "click_date")
           .join(dates, F.col("click_date") == F.col("date_actual"))
           .agg(F.max("week_beginning_date").alias("w")).first())
    return row["w"] if row else None


def top_clicked_products_active_week(wh: Warehouse, n: int = 3) -> DataFrame:
    """Top ``n`` clicked products per brand in the last calendar week with clicks."""
    week = last_active_week(wh)
    top = _top_clicked(wh, week, n)
    return (top.orderBy(F.desc_nulls_last("company_name"), F.desc("click_count"),
                        F.asc_nulls_last("product_name"))
            .select("company_name", "product_name", "click_count"))


def weekly_company_clicks(wh: Warehouse) -> DataFrame:
    """Clicks and distinct clicked product names per calendar week and company."""
    dates = _dates(wh).select("date_actual", "week_beginning_date")
    clicks = (wh.columns("fact_clicks", "click_date", "brand_id", "product_id").join(
            dates, F.col("click_date") == F.col("date_actual"))
              .groupBy("week_beginning_date", "brand_id", "product_id").agg(F.count("*").alias("n")))
    products = wh.dim_products.select("product_id", "product_name")
    camps = _current_campaigns(wh, "brand_id", "company_name")
    joined = (clicks.join(products, "product_id").join(camps, "brand_id", "left")
              .withColumn("company_name", F.coalesce("company_name", F.lit("Unknown Company"))))
    return (joined.groupBy("week_beginning_date", "company_name")
            .agg(F.sum("n").cast("bigint").alias("clicks"),
                 F.countDistinct("product_name").alias("products"))
            .orderBy("week_beginning_date", "company_name"))


def top_campaign_product(wh: Warehouse) -> DataFrame:
    """Most-shown catalogue product name per current campaign."""
    per_product = (wh.columns("fact_impressions", "brand_id", "product_id").groupBy(
            "brand_id", "product_id")
                   .agg(F.count("product_id").alias("n")))
    camps = _current_campaigns(wh, "brand_id", "campaign_id", "campaign_name")
    products = wh.dim_products.select("product_id", "product_name")
    joined = (per_product.join(camps, "brand_id", "left")
              .join(products, "product_id", "left"))
    grouped = (joined.groupBy("campaign_id", "campaign_name", "product_name")
               .agg(F.sum("n").cast("bigint").alias("impression_count")))
    top = top_n_per_group(grouped, ["campaign_id"],
                          [F.desc("impression_count"), F.asc_nulls_last("product_name"),
                           F.asc_nulls_last("campaign_name")], 1)
    return (top.select(F.coalesce("campaign_name", F.lit("Unknown Campaign")).alias("campaign_name"),
                       "product_name", "impression_count")
            .orderBy(F.desc("impression_count"), "campaign_name", F.asc_nulls_last("product_name")))


def product_ctr(wh: Warehouse) -> DataFrame:
    """Impressions, clicks, devices shown and click-through rate per product id."""
    imps = (wh.columns("fact_impressions", "product_id", "device_id").groupBy("product_id")
            .agg(F.count("*").alias("impressions"), F.countDistinct("device_id").alias("devices_shown")))
    clicks = wh.columns("fact_clicks", "product_id").groupBy(
            "product_id").agg(F.count("*").alias("clicks"))
    joined = imps.join(clicks, "product_id", "full")
    return joined.select(
        "product_id",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("devices_shown", F.lit(0)).cast("bigint").alias("devices_shown"),
    ).withColumn("ctr", _ratio("clicks", "impressions"))


def brand_daily_performance(wh: Warehouse) -> DataFrame:
    """Impressions, clicks, devices and clicked value per brand and day."""
    imps = (wh.columns("fact_impressions", "brand_id", "impression_date", "device_id").groupBy(
            "brand_id", F.col("impression_date").alias("day"))
            .agg(F.count("*").alias("impressions"), F.countDistinct("device_id").alias("devices"))
            .select("brand_id", "day", "impressions", F.lit(0).cast("bigint").alias("clicks"),
                    "devices", F.lit(None).cast("double").alias("clicked_value")))
    clicks = (wh.columns("fact_clicks", "brand_id", "click_date", "price_at_click").groupBy(
            "brand_id", F.col("click_date").alias("day"))
              .agg(F.count("*").alias("clicks"), F.sum("price_at_click").alias("clicked_value"))
              .select("brand_id", "day", F.lit(0).cast("bigint").alias("impressions"), "clicks",
                      F.lit(0).cast("bigint").alias("devices"), "clicked_value"))
    # Union and re-group instead of a full outer join: a null brand is a group of its own.
    return (imps.unionByName(clicks).groupBy("brand_id", "day")
            .agg(F.sum("impressions").cast("bigint").alias("impressions"),
                 F.sum("clicks").cast("bigint").alias("clicks"),
                 F.sum("devices").cast("bigint").alias("devices"),
                 F.sum("clicked_value").alias("clicked_value")))


def campaign_billing(wh: Warehouse) -> DataFrame:
    """Estimated cost per current campaign from its billing type, rate and brand traffic."""
    imps = wh.columns("fact_impressions", "brand_id").groupBy(
            "brand_id").agg(F.count("*").alias("impressions"))
    clicks = wh.columns("fact_clicks", "brand_id").groupBy(
            "brand_id").agg(F.count("*").alias("clicks"))
    camps = wh.current_campaigns.select("campaign_id", "campaign_name", "brand_id", "product_type",
                                        "cpc_rate", "cmp_rate")
    joined = camps.join(imps, "brand_id", "left").join(clicks, "brand_id", "left")
    return joined.select("campaign_id", "campaign_name", "brand_id", "product_type", *_billed())


def _billed() -> list[Column]:
    """Impressions and clicks, 0 when missing, and their cost by billing type and rate."""
    i = F.coalesce("impressions", F.lit(0)).cast("bigint")
    c = F.coalesce("clicks", F.lit(0)).cast("bigint")
    cost = (F.when(F.col("product_type") == "CPC", c * F.col("cpc_rate"))
            .when(F.col("product_type") == "CPM", i / F.lit(1000.0) * F.col("cmp_rate")))
    return [i.alias("impressions"), c.alias("clicks"), cost.cast("double").alias("cost")]


def campaign_version_billing(wh: Warehouse) -> DataFrame:
    """Estimated cost per campaign version from its brand's traffic while it was valid.

    An event inside several versions counts for each; a version without a start has no traffic.
    """
    span = ["brand_id", "valid_from", "valid_to"]
    versions = bounded_broadcast(
        wh.dim_campaigns.where("valid_from is not null").select(*span).distinct(),
        CAMPAIGN_BROADCAST_ROWS)
    events = (wh.columns("fact_impressions", "brand_id", "impression_timestamp").select(
            F.col("brand_id").alias("brand"), F.lit(0).alias("click"),
                                         F.col("impression_timestamp").alias("at"))
              .unionByName(wh.columns("fact_clicks", "brand_id", "click_timestamp").select(
                      F.col("brand_id").alias("brand"),
                                                 F.lit(1).alias("click"),
                                                 F.col("click_timestamp").alias("at"))))
    valid = ((F.col("brand") == F.col("brand_id")) & (F.col("at") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    traffic = events.join(versions, valid).groupBy(*span).agg(
        F.count_if(F.col("click") == 0).alias("impressions"),
        F.count_if(F.col("click") == 1).alias("clicks")).select(
        F.struct(*span).alias("span"), "impressions", "clicks")
    return wh.dim_campaigns.join(traffic, F.struct(*span) == F.col("span"), "left").select(
        "campaign_id", "campaign_name", "brand_id", "product_type", "valid_from", "valid_to",
        *_billed())


def catalog_coverage(wh: Warehouse) -> DataFrame:
    """Per catalogue brand: products, how many were shown or clicked, and never shown."""
    catalogue = wh.dim_products.select("brand_id", "product_id").distinct()
    shown = wh.columns("fact_impressions", "product_id").distinct().withColumn("is_shown", F.lit(1))
    clicked = wh.columns("fact_clicks", "product_id").distinct().withColumn("is_clicked", F.lit(1))
    joined = catalogue.join(shown, "product_id", "left").join(clicked, "product_id", "left")
    g = joined.groupBy("brand_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.count("is_shown").alias("shown"),
        F.count("is_clicked").alias("clicked"))
    return g.withColumn("never_shown", F.col("products") - F.col("shown"))


def price_drift(wh: Warehouse) -> DataFrame:
    """Per product, how often the shown price differs from the catalogue's current price."""
    from adlytics.operators.dedupe import keep_first, newest_first
    catalogue = keep_first(
        wh.dim_products.select("product_id", "created_at", "sku", "price", "sale_price", "on_sale"),
        ["product_id"], [newest_first("created_at"), F.col("sku")])
    effective = catalogue.select(
        "product_id",
        F.when(F.col("on_sale"), F.col("sale_price")).otherwise(F.col("price")).alias("effective_price"))
    shown = (wh.columns("fact_impressions", "product_id", "price_at_impression").where(
            F.col("price_at_impression").isNotNull())
             .groupBy("product_id", "price_at_impression").agg(F.count("*").alias("n")))
    joined = shown.join(effective, "product_id")
    differs = F.abs(F.col("price_at_impression") - F.col("effective_price")) > 0.005
    return (joined.groupBy("product_id", "effective_price")
            .agg(F.sum("n").cast("bigint").alias("shown"),
                 F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint").alias("mismatched"),
                 F.min("price_at_impression").alias("min_shown"),
                 F.max("price_at_impression").alias("max_shown")))


# ---------------------------------------------------------------------------
# Reach and audience


def reach(wh: Warehouse) -> DataFrame:
    """Exact number of distinct devices shown at least one product."""
    return wh.columns("fact_impressions", "device_id").agg(
            F.countDistinct("device_id").alias("unique_users_advertised"))


def impressions_per_user(wh: Warehouse) -> DataFrame:
    """Impressions, distinct devices and their ratio."""
    g = wh.columns("fact_impressions", "device_id").agg(F.count("*").alias("impressions"),
                                F.countDistinct("device_id").alias("users"))
    return g.withColumn("impressions_per_user", _ratio("impressions", "users"))


def reach_by_publisher(wh: Warehouse) -> DataFrame:
    g = (wh.columns("fact_impressions", "publisher_id", "device_id").groupBy("publisher_id")
         .agg(F.countDistinct("device_id").alias("devices"), F.count("*").alias("impressions")))
    return g.withColumn("impressions_per_device", _ratio("impressions", "devices"))


def reach_by_campaign(wh: Warehouse) -> DataFrame:
    """Distinct devices and impressions per current campaign (through its brand)."""
    per_device = wh.columns("fact_impressions", "brand_id", "device_id").groupBy(
            "brand_id", "device_id").agg(F.count("*").alias("n"))
    camps = _current_campaigns(wh, "brand_id", "campaign_id", "campaign_name")
    return (per_device.join(camps, "brand_id")
            .groupBy("campaign_id", "campaign_name")
            .agg(F.countDistinct("device_id").alias("devices"),
                 F.sum("n").cast("bigint").alias("impressions")))


def impressions_by_campaign_version(wh: Warehouse) -> DataFrame:
    """Impressions attributed to the campaign version valid at impression time."""
    versions = bounded_broadcast(
        wh.dim_campaigns.where(F.col("valid_from").isNotNull())
        .select("brand_id", "campaign_id", "campaign_name", "valid_from", "valid_to"),
        CAMPAIGN_BROADCAST_ROWS)
    imps = wh.columns("fact_impressions", "brand_id", "impression_timestamp", "device_id").select(
            F.col("brand_id").alias("imp_brand"), "impression_timestamp",
                                      "device_id")
    cond = ((F.col("imp_brand") == F.col("brand_id"))
            & (F.col("valid_from") <= F.col("impression_timestamp"))
            & (F.col("valid_to").isNull() | (F.col("impression_timestamp") < F.col("valid_to"))))
    return (imps.join(versions, cond)
            .groupBy("campaign_id", "campaign_name", "valid_from")
            .agg(F.count("*").alias("impressions"), F.countDistinct("device_id").alias("devices")))


def impression_frequency(wh: Warehouse) -> DataFrame:
    """How many devices received exactly n impressions, for each n."""
    per_device = wh.columns("fact_impressions", "device_id").groupBy(
            "device_id").agg(F.count("*").alias("n"))
    return (per_device.groupBy(F.col("n").alias("impressions_per_device"))
            .agg(F.count("*").alias("devices")).orderBy("impressions_per_device"))


def click_attribution(wh: Warehouse) -> DataFrame:
    """Daily share of clicks whose product was shown in the same page view.

    Impressions are first reduced to the (page view, product) pairs that some click
    has, with a semi join against the clicks' distinct pairs; clicks are far fewer
    than impressions, so that side is small and the impressions are filtered
    before any shuffle of their own.
    """
    clicks = wh.columns("fact_clicks", "click_date", "page_view_id", "product_id")
    clicked = clicks.select("page_view_id", "product_id").distinct()
    shown = (wh.columns("fact_impressions", "page_view_id", "product_id").where(
            F.col("page_view_id") != "Unknown")
             .select("page_view_id", "product_id")
             .join(clicked, ["page_view_id", "product_id"], "left_semi")
             .distinct().withColumn("seen", F.lit(1)))
    joined = clicks.join(shown, ["page_view_id", "product_id"], "left")
    g = joined.groupBy("click_date").agg(F.count("*").alias("clicks"),
                                         F.count("seen").alias("attributed"))
    return g.withColumn("share", _ratio("attributed", "clicks")).orderBy("click_date")


def publisher_daily_summary(wh: Warehouse) -> DataFrame:
    """Per publisher and day: rows of each fact and distinct devices over all four."""
    def part(fact, day, kind):
        return wh.columns(fact, "publisher_id", day, "device_id").select(
            "publisher_id", F.col(day).alias("day"), "device_id", F.lit(kind).alias("kind"))
    rows = (part("fact_tagloads", "event_date", "t")
            .unionByName(part("fact_mounts", "mount_date", "m"))
            .unionByName(part("fact_impressions", "impression_date", "i"))
            .unionByName(part("fact_clicks", "click_date", "c")))
    per_device = rows.groupBy("publisher_id", "day", "device_id").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("t", "m", "i", "c")])
    return per_device.groupBy("publisher_id", "day").agg(
        F.sum("t").cast("bigint").alias("tagloads"),
        F.sum("m").cast("bigint").alias("mounts"),
        F.sum("i").cast("bigint").alias("impressions"),
        F.sum("c").cast("bigint").alias("clicks"),
        F.count("device_id").alias("devices"))


def visibility_mix(wh: Warehouse) -> DataFrame:
    """Mounted slots per publisher and visibility class, with the class's share."""
    g = (wh.columns("fact_mounts", "publisher_id", "visibility_category", "page_view_id").groupBy(
            "publisher_id", "visibility_category")
         .agg(F.count("*").alias("mounts"), F.countDistinct("page_view_id").alias("page_views")))
    total = F.sum("mounts").over(Window.partitionBy("publisher_id"))
    return g.withColumn("share", F.col("mounts") / total)


def slot_click_rate(wh: Warehouse) -> DataFrame:
    """Mounted slots per visibility class, and how many showed an image that was clicked.

    A slot counts once however often its image was clicked in the page view.  The unknown page
    view and missing images match nothing.
    """
    slot = ["page_view_id", "image_id"]
    clicked = wh.columns("fact_clicks", *slot).where(
        (F.col("page_view_id") != "Unknown") & F.col("image_id").isNotNull()).distinct().withColumn(
        "clicked", F.lit(1))
    mounts = wh.columns("fact_mounts", "visibility_category", *slot).groupBy(
        "visibility_category", *slot).agg(F.count("*").alias("n"))
    return mounts.join(clicked, slot, "left").groupBy("visibility_category").agg(
        F.sum("n").cast("bigint").alias("mounts"),
        F.sum(F.col("n") * F.coalesce("clicked", F.lit(0))).cast("bigint").alias("clicked_mounts")
    ).withColumn("click_rate", _ratio("clicked_mounts", "mounts"))


# Device ids that stand for many devices.
SHARED_DEVICES = ["Unknown", "00000000-0000-0000-0000-000000000000"]


def related_products(wh: Warehouse, n: int = 5) -> DataFrame:
    """For each clicked product, the ``n`` others that most of its devices clicked as well.

    Each device counts a pair of products once, and a pair is counted in one direction only
    before the counts are mirrored.
    """
    clicked = wh.columns("fact_clicks", "device_id", "product_id").where(
        ~F.col("device_id").isin(*SHARED_DEVICES)).distinct()
    other = clicked.withColumnRenamed("product_id", "related_product_id")
    pairs = clicked.join(other, "device_id").where("product_id < related_product_id").groupBy(
        "product_id", "related_product_id").agg(F.count("*").alias("common_devices"))
    both = pairs.unionByName(pairs.select(
        F.col("related_product_id").alias("product_id"), F.col("product_id").alias("related_product_id"),
        "common_devices"))
    order = Window.partitionBy("product_id").orderBy(F.desc("common_devices"), "related_product_id")
    return both.withColumn("position", F.row_number().over(order).cast("bigint")).where(
        F.col("position") <= n).select("product_id", "position", "related_product_id", "common_devices")
