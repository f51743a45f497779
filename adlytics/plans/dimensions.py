"""Dimensions of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.columns import identity_key

# Default calendar: May 2025.
CALENDAR_START = dt.date(2025, 5, 1)
CALENDAR_END = dt.date(2025, 5, 31)


def article_key(url="url", publisher_id="publisher_id"):
    """Identity of an article: (url, publisher), null equal to null."""
    return identity_key(url, publisher_id)


def dim_publishers(int_publishers: DataFrame) -> DataFrame:
    return int_publishers.select("publisher_id", "publisher_domain", "publisher_name",
                                 "first_seen", "last_seen")


def dim_articles(int_articles: DataFrame, publishers: DataFrame) -> DataFrame:
    """Articles with the publisher taken from the article's domain (ignoring case).

    One row per matching publisher, or one row with a null publisher.  The
    publisher side is one row per (publisher, domain, name), so it grows with the
    number of sites, not with traffic.
    """
    pubs = publishers.select(F.lower("publisher_domain").alias("pub_domain"), "publisher_id")
    joined = int_articles.join(pubs, F.lower(F.col("domain")) == F.col("pub_domain"), "left")
    return joined.select(
        article_key("url", "publisher_id").alias("article_key"),
        "url", "domain", "section", "sub_section", "article_title", "publisher_id",
        "first_seen", "last_seen",
    )


def seen_articles(int_articles: DataFrame, publishers: DataFrame, stg: DataFrame) -> DataFrame:
    """Rows of the article dimension whose publisher sent an event for that URL.

    No fact refers to any other.  The dimension also pairs every URL without a known domain with
    every publisher without one; here such pairs are never made.
    """
    pairs = stg.where(F.col("url").isNotNull()).select("url", "publisher_id").distinct()
    pubs = publishers.select(F.lower("publisher_domain").alias("pub_domain"),
                             F.col("publisher_id").alias("pub_id"))
    found = int_articles.join(pairs, "url").join(
        pubs, (F.lower("domain") == F.col("pub_domain")) & (F.col("publisher_id") == F.col("pub_id")))
    return found.select(
        article_key("url", "publisher_id").alias("article_key"),
        "url", "domain", "section", "sub_section", "article_title", "publisher_id",
        "first_seen", "last_seen",
    )


def dim_devices(int_devices: DataFrame) -> DataFrame:
    return int_devices.where(F.col("device_id").isNotNull())


def dim_products(stg_products: DataFrame) -> DataFrame:
    return stg_products


def dim_campaigns(stg_campaigns: DataFrame) -> DataFrame:
    return stg_campaigns


def calendar_days(start: dt.date, end: dt.date) -> int:
    return (end - start).days + 1


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START,
              end: dt.date = CALENDAR_END) -> DataFrame:
    """Inclusive calendar from ``start`` to ``end``.

    ``date_key`` is ``yyyyMMdd``; ``day_of_week`` counts Sunday as 1; weeks begin
    on Monday; ``day_name`` is the full English name.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_actual"))
    d = F.col("date_actual")
    dow = F.dayofweek(d)
    return days.select(
        F.date_format(d, "yyyyMMdd").alias("date_key"),
        d,
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month_number"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        dow.cast("bigint").alias("day_of_week"),
        F.trunc(d, "week").alias("week_beginning_date"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    )
