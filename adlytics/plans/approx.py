"""Estimated reach and price quantiles with bounded error.

Distinct counts use HyperLogLog sketches, which merge map-side, so the estimate
never moves device ids through a shuffle.  The sketches are close to exact for
small groups; for large ones their size keeps the stated bound at four standard
deviations or more.  Quantiles use
``percentile_approx`` (a mergeable quantile summary) with an accuracy whose rank
error, 1 / accuracy, is far below the one-percent bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.plans.warehouse import Warehouse

REACH_ERROR = 0.02
PUBLISHER_REACH_ERROR = 0.03
ARTICLE_VIEWS_ERROR = 0.05
QUANTILE_ACCURACY = 10_000


def _distinct(column: str, bound: float) -> Column:
    """Estimated distinct values; 2^size registers err by about 0.83 / sqrt(2^size)."""
    size = math.ceil(2 * math.log2(4 * 0.83 / bound))
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, size)).cast("double")


def approx_reach(wh: Warehouse) -> DataFrame:
    """Estimated distinct devices shown a product (within 2%)."""
    return wh.columns("fact_impressions", "device_id").agg(
        _distinct("device_id", REACH_ERROR)
        .alias("unique_users_estimate"))


def approx_reach_by_publisher(wh: Warehouse) -> DataFrame:
    """Estimated distinct devices (within 3%) and exact impressions per publisher."""
    return (wh.columns("fact_impressions", "publisher_id", "device_id").groupBy("publisher_id")
            .agg(_distinct("device_id", PUBLISHER_REACH_ERROR)
                 .alias("devices_estimate"),
                 F.count("*").alias("impressions")))


def approx_article_views(wh: Warehouse) -> DataFrame:
    """Estimated distinct page views (within 5%) and exact tag loads per article key."""
    return (wh.columns("fact_tagloads", "article_key", "page_view_id").groupBy("article_key")
            .agg(_distinct("page_view_id", ARTICLE_VIEWS_ERROR)
                 .alias("page_views_estimate"),
                 F.count("*").alias("tagloads")))


def approx_price_quantiles(wh: Warehouse) -> DataFrame:
    """Median and 90th percentile of shown prices per brand (rank error under 1%)."""
    q = F.percentile_approx("price_at_impression", [0.5, 0.9], QUANTILE_ACCURACY)
    return (wh.columns("fact_impressions", "brand_id", "price_at_impression").where(
            F.col("price_at_impression").isNotNull())
            .groupBy("brand_id")
            .agg(F.count("*").alias("shown"), q.alias("q"))
            .select("brand_id", "shown", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
