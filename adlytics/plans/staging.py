"""Staging: clean and type the raw inputs, one output row per kept input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.columns import (
    or_unknown,
    parse_number,
    title_case,
    utc_wall_clock,
)
from adlytics.operators.joins import bounded_broadcast
from adlytics.sources.schemas import EVENT_DATA_SCALARS

STG_EVENT_COLUMNS = [
    "event_created_at", "event_date", "event_name", "event_id", "device_id", "domain",
    "publisher_id", "page_view_id", "user_agent", "url", *EVENT_DATA_SCALARS, "mounts", "products",
]


def normalise_domain(c):
    """Lower-case a host and drop one leading ``www.``."""
    return F.regexp_replace(F.lower(c), r"^www\.", "")


def stg_events(events: DataFrame, keep_file_date: bool = False) -> DataFrame:
    """Flatten the nested feed into one typed row per received event.

    Rows without an event id or a time are dropped; repeated rows and replays are
    kept (they are resolved per fact).  Missing device, page view, publisher and
    domain become ``'Unknown'``; the domain is lower-cased without ``www.``.
    """
    kept = events.where(F.col("event_context.eid").isNotNull() & F.col("event_created_at").isNotNull())
    created = utc_wall_clock("event_created_at")
    cols = [
        created.alias("event_created_at"),
        F.to_date(created).alias("event_date"),
        F.col("event_name"),
        F.col("event_context.eid").alias("event_id"),
        or_unknown("event_context.did").alias("device_id"),
        or_unknown(normalise_domain(F.col("event_context.domain"))).alias("domain"),
        or_unknown(F.col("event_context.publisher_id").cast("string")).alias("publisher_id"),
        or_unknown("event_context.pvid").alias("page_view_id"),
        F.col("event_context.ua").alias("user_agent"),
        F.col("event_context.url").alias("url"),
    ]
    cols += [F.col(f"event_data.{name}").alias(name) for name in EVENT_DATA_SCALARS]
    cols += [F.col("event_data.mounts").alias("mounts"), F.col("event_data.products").alias("products")]
    if keep_file_date:
        cols.append(F.col("file_date"))
    return kept.select(*cols)


def stg_products(products: DataFrame) -> DataFrame:
    """Catalogue rows with an id, renamed, with a sale flag and discount.

    The discount is ``(price - sale_price) / price * 100`` to two places (halves
    away from zero) when on sale, null for a zero or missing price, and 0.0 when
    not on sale.  A sale price above the price gives a negative discount.
    """
    on_sale = F.col("sale_price").isNotNull()
    discount = F.round(F.try_divide(F.col("price") - F.col("sale_price"), F.col("price")) * 100, 2)
    discount = F.when(F.col("price") == 0, F.lit(None)).otherwise(discount)
    return products.where(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id"),
        "brand_id",
        "sku",
        F.col("name").alias("product_name"),
        "product_url",
        "image_url",
        "price",
        "sale_price",
        "created_at",
        on_sale.alias("on_sale"),
        F.when(on_sale, discount).otherwise(F.lit(0.0)).cast("double").alias("discount_percentage"),
    )


def stg_campaigns(campaigns: DataFrame, companies: DataFrame) -> DataFrame:
    """Campaign versions with a billing type, validated rates and standard company names.

    Billing type, first match: the declared type upper-cased; ``INVALID`` when two
    or more of CPC rate, numeric CPM rate and CPA share are set; otherwise the
    first present rate's type.  A rate is nulled only when the raw declared type
    is exactly its label and the value is out of range (CPC and CPM must be
    positive, CPA in (0, 1]).  The company name comes from the lookup by domain
    (ignoring case), else the title-cased raw name, else ``'Unknown'``.
    """
    c = campaigns.where(F.col("id").isNotNull() & F.col("brand_id").isNotNull()).alias("c")
    lookup = bounded_broadcast(companies.select(
        F.lower("company_domain").alias("lookup_domain"), "standard_company_name")).alias("cs")
    joined = c.join(lookup, F.lower(F.col("c.company_domain")) == F.col("cs.lookup_domain"), "left")

    raw_type = F.col("c.product_type")
    cpc = F.col("c.cpc_rate")
    cpm = parse_number(F.col("c.cpm_rate"))
    cpa = F.col("c.cpa_percentage")
    rates_set = (F.when(cpc.isNotNull(), 1).otherwise(0) + F.when(cpm.isNotNull(), 1).otherwise(0)
                 + F.when(cpa.isNotNull(), 1).otherwise(0))
    billing = (F.when(raw_type.isNotNull(), F.upper(raw_type))
               .when(rates_set > 1, F.lit("INVALID"))
               .when(cpc.isNotNull(), F.lit("CPC"))
               .when(F.col("c.cpm_rate").isNotNull(), F.lit("CPM"))
               .when(cpa.isNotNull(), F.lit("CPA")))
    return joined.select(
        F.col("c.id").cast("string").alias("campaign_id"),
        F.col("c.brand_id").alias("brand_id"),
        F.coalesce(F.col("c.name"), F.lit("Unknown")).alias("campaign_name"),
        billing.alias("product_type"),
        F.when((raw_type == "CPC") & (cpc <= 0), F.lit(None)).otherwise(cpc).cast("double").alias("cpc_rate"),
        F.when((raw_type == "CPM") & (cpm <= 0), F.lit(None)).otherwise(cpm).cast("double").alias("cmp_rate"),
        F.when((raw_type == "CPA") & ((cpa <= 0) | (cpa > 1)), F.lit(None)).otherwise(cpa)
        .cast("double").alias("cpa_percentage"),
        F.coalesce(F.col("cs.standard_company_name"), title_case(F.col("c.company_name")),
                   F.lit("Unknown")).alias("company_name"),
        F.coalesce(F.col("c.company_domain"), F.lit("Unknown")).alias("company_domain"),
        F.col("c.created_at"),
        F.col("c.valid_from"),
        F.col("c.valid_to"),
        F.col("c.current_record"),
    )
