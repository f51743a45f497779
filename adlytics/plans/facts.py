"""Facts of the star schema.

Each fact carries ``article_key``, the identity of (url, publisher) shared with
the article dimension, and drops the URL itself.  A job that needs few columns of a
fact names them; the shuffle that keeps the latest copy of each event then moves only
what these are made from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.columns import identity_key
from adlytics.operators.dedupe import keep_latest
from adlytics.operators.writes import balanced
from adlytics.plans.dimensions import article_key
from adlytics.plans.intermediate import events_named

FACT_KEYS = {
    "fact_tagloads": "event_id",
    "fact_mounts": "mount_key",
    "fact_impressions": "impression_key",
    "fact_clicks": "product_click_key",
}

FACT_DATES = {
    "fact_tagloads": "event_date",
    "fact_mounts": "mount_date",
    "fact_impressions": "impression_date",
    "fact_clicks": "click_date",
}

FACT_COLUMNS = {
    "fact_tagloads": ["event_id", "event_created_at", "event_date", "publisher_id", "device_id",
                      "page_view_id", "article_key"],
    "fact_mounts": ["mount_key", "mount_date", "mount_timestamp", "event_id", "page_view_id",
                    "publisher_id", "device_id", "article_key", "image_id", "mount_index",
                    "visibility_category"],
    "fact_impressions": ["impression_key", "impression_timestamp", "impression_date", "event_id",
                         "product_id", "brand_id", "publisher_id", "device_id", "article_key",
                         "page_view_id", "price_at_impression"],
    "fact_clicks": ["product_click_key", "click_date", "click_timestamp", "event_id", "page_view_id",
                    "click_id", "image_id", "product_id", "brand_id", "publisher_id", "device_id",
                    "article_key", "price_at_click"],
}


def visibility_category(index) -> F.Column:
    """Slot visibility from the mount index; a null index is ``Low``."""
    i = F.col(index) if isinstance(index, str) else index
    return (F.when(i <= 1, F.lit("Better"))
            .when(i <= 3, F.lit("High Visibility"))
            .when(i <= 10, F.lit("Medium Visibility"))
            .otherwise(F.lit("Low")))


# Fact columns that are worked out from others, and what they are worked out from.
DERIVED = {
    "article_key": (["url", "publisher_id"], article_key),
    "mount_key": (["event_id", "image_id", "mount_index"],
                  lambda: identity_key("event_id", "image_id", "mount_index")),
    "visibility_category": (["mount_index"], lambda: visibility_category("mount_index")),
    "impression_key": (["event_id", "product_id"], lambda: identity_key("event_id", "product_id")),
    "product_click_key": (["event_id", "click_id", "product_id"],
                          lambda: identity_key("event_id", "click_id", "product_id")),
}


def inputs_of(columns: Sequence[str]) -> set[str]:
    """Columns of the unnested events that the fact ``columns`` are made from."""
    return {source for name in columns for source in (DERIVED[name][0] if name in DERIVED else [name])}


def fact_of(rows: DataFrame, columns: Sequence[str], by_day: str | None = None) -> DataFrame:
    """The fact ``columns`` of ``rows``, grouped by the date column ``by_day`` for a write.

    Rows are grouped before keys are worked out, since the shuffle compresses what keys are made of
    far better than their digests.
    """
    rows = balanced(rows, by_day) if by_day else rows
    return rows.select(*(DERIVED[name][1]().alias(name) if name in DERIVED else name
                         for name in columns))


def tagload_candidates(stg: DataFrame, include_mounts: bool = True) -> DataFrame:
    """Staged rows that count as tag loads: tag-load events and, by default, mounts events."""
    names = ("tagloaded", "mounts") if include_mounts else ("tagloaded",)
    return events_named(stg, *names).select(
        "event_id", "event_created_at", "event_date", "publisher_id", "device_id",
        "page_view_id", "url", F.lower("event_name").alias("kind"))


def fact_tagloads_from(candidates: DataFrame,
                       columns: Sequence[str] = FACT_COLUMNS["fact_tagloads"],
                       by_day: str | None = None) -> DataFrame:
    return fact_of(keep_latest(candidates.drop("kind"), ["event_id"], ["event_created_at"],
                               inputs_of(columns)), columns, by_day)


def latest_tagloads(stg: DataFrame, include_mounts: bool = True, single: bool = False) -> DataFrame:
    """Latest row per event id among tag-load candidates; if ``single``, no event id repeats."""
    rows = tagload_candidates(stg, include_mounts).drop("kind")
    return rows if single else keep_latest(rows, ["event_id"], ["event_created_at"])


def fact_tagloads(stg: DataFrame, include_mounts: bool = True,
                  columns: Sequence[str] = FACT_COLUMNS["fact_tagloads"],
                  by_day: str | None = None) -> DataFrame:
    """Latest row per event id among tag-load (and mounts) events."""
    return fact_tagloads_from(tagload_candidates(stg, include_mounts), columns, by_day)


def fact_mounts(int_mounts: DataFrame,
                columns: Sequence[str] = FACT_COLUMNS["fact_mounts"],
                by_day: str | None = None) -> DataFrame:
    return fact_of(int_mounts, columns, by_day)


def fact_impressions(int_impressions: DataFrame,
                     columns: Sequence[str] = FACT_COLUMNS["fact_impressions"],
                     by_day: str | None = None) -> DataFrame:
    return fact_of(int_impressions, columns, by_day)


def fact_clicks(int_clicks: DataFrame,
                columns: Sequence[str] = FACT_COLUMNS["fact_clicks"],
                by_day: str | None = None) -> DataFrame:
    return fact_of(int_clicks, columns, by_day)
