"""Intermediate entities: unnested events and the entities seen in them.

Each event job filters on the event name before unnesting, projects only the
columns it carries forward, and resolves replays with the map-side-combining
keep-latest aggregate.  Entity jobs (articles, devices, publishers) aggregate to
one row per entity first and only then apply the regular-expression rules, so the
expensive string work runs once per distinct URL or agent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.agents import browser_name, device_type, os_type
from adlytics.functions.columns import parse_integer, parse_number
from adlytics.functions.urls import article_fields
from adlytics.operators.dedupe import keep_latest, repeated_hashes
from adlytics.operators.joins import bounded_broadcast


IMPRESSION_COLUMNS = [
    "event_id", "publisher_id", "device_id", "url", "page_view_id", "impression_timestamp",
    "impression_date", "product_id", "brand_id", "product_name", "price_at_impression", "product_url",
    "product_image_url"]
MOUNT_COLUMNS = ["event_id", "publisher_id", "device_id", "page_view_id", "domain", "url",
                 "mount_timestamp", "mount_date", "image_id"]


def events_named(stg: DataFrame, *names: str) -> DataFrame:
    """Staged events whose lower-cased name is one of ``names``."""
    return stg.where(F.lower("event_name").isin(*names))


def shuffling_only_copies(stg: DataFrame, names: Sequence[str] | None, latest: Callable[..., DataFrame],
                          items: str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """The rows of ``latest(stg)``, a table of the latest copies of the events ``names`` (None: of all).

    Events received once are not shuffled: they go through ``latest(..., single=True)``, which has
    nothing to choose from.  An event whose list ``items`` repeats an element, by its fields
    ``keys``, counts as received several times.  Finding the copies takes a pass of its own over
    the event ids, so this pays for tables that are written, not for a report that reads a few columns.
    """
    events = stg if names is None else events_named(stg, *names)
    repeated = repeated_hashes(events, ["event_id"])
    if repeated is None:
        return latest(stg)
    several = F.col("repeated_hash").isNotNull()
    if items:
        hashes = F.transform(items, lambda item: F.xxhash64(*(item[key] for key in keys)))
        several |= F.coalesce(F.size(F.array_distinct(hashes)) < F.size(hashes), F.lit(False))
    marked = events.join(repeated, F.xxhash64("event_id") == F.col("repeated_hash"), "left")
    return latest(marked.where(~several).select(*stg.columns), single=True).unionByName(
        latest(marked.where(several).select(*stg.columns)))


def latest_events(stg: DataFrame, single: bool = False) -> DataFrame:
    """The latest copy of every event; if ``single``, no event id repeats."""
    return stg if single else keep_latest(stg, ["event_id"], ["event_created_at"])


def _latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
            columns: Collection[str] | None, single: bool) -> DataFrame:
    if single:
        return rows.select(*(c for c in rows.columns if columns is None or c in columns or c in keys))
    return keep_latest(rows, keys, order, columns)


def _one_row_per_item(events: DataFrame, items: str, *fields: str, single: bool = False) -> DataFrame:
    """Each event once per element of its list ``items``, with the element's ``fields``.

    The copies of an event are brought together while its list is still whole, so the event's own
    values are shuffled once and not with every element, and keeping the latest copy needs no
    further shuffle.  Events that are ``single`` have no copies to bring together.
    """
    lists = [F.col(f"{items}.{field}").alias(field) for field in fields]
    whole = events.select(*(c for c in events.columns if c != items), *lists)
    whole = whole if single else whole.repartition("event_id")
    return whole.select(*(c for c in events.columns if c != items), F.inline(F.arrays_zip(*fields)))


def int_impressions(stg: DataFrame, columns: Collection[str] | None = None,
                    single: bool = False) -> DataFrame:
    """One row per (event, product shown), the latest copy of the event.

    Product fields come from the list element.  Among copies, the latest time
    wins, then the greatest device id.  ``columns`` limits what is carried beside the keys.
    ``single`` says that no event or product in it repeats.
    """
    events = events_named(stg, "productimpressions").select(
        "event_id", "publisher_id", "device_id", "url", "page_view_id",
        F.col("event_created_at").alias("impression_timestamp"),
        F.col("event_date").alias("impression_date"), "products")
    # Lists of fields that nobody asked for would be shuffled if they were named here.
    fields = [name for name in ("product_name", "product_url", "product_image_url")
              if columns is None or name in columns]
    shown = (_one_row_per_item(events, "products", "product_id", "brand_id", "product_price", *fields,
                               single=single)
             .where(F.col("product_id").isNotNull())
             .withColumn("product_price", parse_number("product_price"))
             .withColumnRenamed("product_price", "price_at_impression"))
    latest = _latest(shown, ["event_id", "product_id"], ["impression_timestamp", "device_id"],
                     columns, single)
    return latest.select(*(name for name in IMPRESSION_COLUMNS if name in latest.columns))


def int_mounts(stg: DataFrame, keep_raw_index: bool = False,
               columns: Collection[str] | None = None, single: bool = False) -> DataFrame:
    """One row per (event, image, raw slot index), the latest copy.

    The index is parsed only after deduplication, so two unparseable raw values of
    one image stay separate rows.  ``keep_raw_index`` also returns the raw text.
    ``columns`` limits what is carried beside the keys.  ``single`` says that no event or slot in
    it repeats.
    """
    events = events_named(stg, "mounts").select(
        "event_id", "publisher_id", "device_id", "page_view_id", "url",
        F.col("event_created_at").alias("mount_timestamp"), F.col("event_date").alias("mount_date"),
        "domain", "mounts")
    mounted = (_one_row_per_item(events, "mounts", "image_id", "mount_index", single=single)
               .where(F.col("image_id").isNotNull()).withColumnRenamed("mount_index", "raw_index"))
    latest = _latest(mounted, ["event_id", "image_id", "raw_index"], ["mount_timestamp"], columns, single)
    return latest.select(
        *(name for name in MOUNT_COLUMNS if name in latest.columns),
        parse_integer("raw_index").alias("mount_index"),
        *(["raw_index"] if keep_raw_index else []),
    )


def int_product_clicks(stg: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """One row per (event, click, product): latest time, then greatest page view.

    ``columns`` limits what is carried beside the keys.
    """
    clicks = (events_named(stg, "productclick")
              .where(F.col("click_id").isNotNull() & F.col("product_id").isNotNull())
              .select(
                  "event_id", "publisher_id", "device_id", "page_view_id", "event_created_at",
                  F.col("event_created_at").alias("click_timestamp"),
                  F.col("event_date").alias("click_date"),
                  "brand_id", "click_id", "image_id", "product_id", "product_image_url",
                  "product_name", "url",
                  parse_number("product_price").alias("price_at_click"),
                  "product_url",
              ))
    return keep_latest(clicks, ["event_id", "click_id", "product_id"],
                       ["event_created_at", "page_view_id"], columns)


def first_and_last(stg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first and last event time of each combination of ``keys``, as rows like the events.

    Entities derived from these rows have the same sightings as those derived from all events.
    """
    seen = stg.groupBy(*keys).agg(F.array(F.min("event_created_at"), F.max("event_created_at")).alias("times"))
    return seen.select(*keys, F.explode(F.array_distinct("times")).alias("event_created_at"))


def int_articles(stg: DataFrame, normalize_urls: bool = False) -> DataFrame:
    """One row per (url, domain) with section, sub-section, title and first/last sighting.

    ``normalize_urls`` reads sections after removing scheme, query and fragment.
    """
    seen = (stg.where(F.col("url").isNotNull())
            .groupBy("url", "domain")
            .agg(F.min("event_created_at").alias("first_seen"),
                 F.max("event_created_at").alias("last_seen")))
    fields = article_fields("url", normalize_urls)
    return seen.select("url", "domain", fields["section"].alias("section"),
                       fields["sub_section"].alias("sub_section"),
                       fields["article_title"].alias("article_title"),
                       "first_seen", "last_seen")


def int_devices(stg: DataFrame, match_mobile: bool = False) -> DataFrame:
    """One row per (device, raw agent) with device, OS and browser classes.

    A null agent is its own group but shows as ``''``.  ``match_mobile`` classes
    agents sending ``Mobile`` as phones.
    """
    seen = (stg.where(F.col("device_id").isNotNull())
            .groupBy("device_id", "user_agent")
            .agg(F.min("event_created_at").alias("first_seen"),
                 F.max("event_created_at").alias("last_seen")))
    ua = F.coalesce(F.col("user_agent"), F.lit(""))
    return seen.select("device_id", ua.alias("user_agent"),
                       device_type(ua, match_mobile).alias("device_type"), os_type(ua).alias("os_type"),
                       browser_name(ua).alias("browser_name"), "first_seen", "last_seen")


def int_publishers(stg: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per (publisher, domain, standard name) with first and last sighting.

    Events are aggregated per (publisher, domain) before the lookup join, so the
    join sees one row per pair instead of one per event.
    """
    seen = (stg.groupBy("publisher_id", "domain")
            .agg(F.min("event_created_at").alias("first_seen"),
                 F.max("event_created_at").alias("last_seen")))
    lookup = bounded_broadcast(companies.select(
        F.lower("company_domain").alias("lookup_domain"), "standard_company_name"))
    named = seen.join(lookup, F.lower(F.col("domain")) == F.col("lookup_domain"), "left")
    return (named.groupBy("publisher_id", F.col("domain").alias("publisher_domain"),
                          F.coalesce("standard_company_name", F.lit("")).alias("publisher_name"))
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
