"""The star schema as a graph of lazily built DataFrames.

``Warehouse`` wires the staging, intermediate, dimension and fact functions
together over one set of raw inputs.  Each table is built once per instance and
is an ordinary lazy DataFrame, so a report that needs two facts and a dimension
plans exactly those branches, and Catalyst prunes columns and pushes filters
through the whole chain down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.writes import write_table
from adlytics.plans import dimensions, facts, intermediate, staging
from adlytics.sources.readers import RawTables, load_raw

STAR_TABLES = [
    "dim_publishers", "dim_articles", "dim_devices", "dim_products", "dim_campaigns", "dim_dates",
    "fact_tagloads", "fact_mounts", "fact_impressions", "fact_clicks",
]

# All tables, each layer derived from those before.
LAYERS = [
    ["stg_events", "stg_products", "stg_campaigns"],
    ["int_impressions", "int_mounts", "int_product_clicks", "int_articles", "int_devices",
     "int_publishers"],
    ["dim_publishers", "dim_devices", "dim_products", "dim_campaigns", "dim_dates", *facts.FACT_DATES],
    ["dim_articles"],
]


class GivenTables:
    """Tables that exist already, as attributes; enough for a report that reads no others."""

    def __init__(self, **tables: DataFrame):
        self.__dict__.update(tables)

    def columns(self, name: str, *columns: str) -> DataFrame:
        return getattr(self, name).select(*columns)

    @property
    def seen_articles(self) -> DataFrame:
        return self.dim_articles


class Warehouse:
    """Lazily built staging, intermediate and star tables over raw inputs."""

    def __init__(self, spark: SparkSession, raw: RawTables,
                 calendar_start: dt.date = dimensions.CALENDAR_START,
                 calendar_end: dt.date = dimensions.CALENDAR_END,
                 include_mounts: bool = True, normalize_urls: bool = False,
                 match_mobile: bool = False):
        self.spark = spark
        self.normalize_urls = normalize_urls
        self.match_mobile = match_mobile
        self.raw = raw
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.include_mounts = include_mounts
        self.stored: set[str] = set()

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, **kwargs) -> Warehouse:
        return cls(spark, load_raw(spark, source_dir, with_dumps=True), **kwargs)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use_stored(self, name: str, table: DataFrame) -> None:
        """Take ``name``, and what is built from it, from a written table from now on."""
        self.__dict__[name] = table
        self.stored.add(name)

    def columns(self, fact: str, *columns: str) -> DataFrame:
        """Some columns of a fact.  Unless it is stored, no others are carried while it is built."""
        if fact in self.stored:
            return self.table(fact).select(*columns)
        return self._build_fact(fact, columns)

    def _unnested(self, name: str, columns: Collection[str] | None = None) -> DataFrame:
        """Impressions or mounts for a write, which shuffles only events received several times."""
        event, latest, items, keys = {
            "int_impressions": ("productimpressions", intermediate.int_impressions, "products", ["product_id"]),
            "int_mounts": ("mounts", intermediate.int_mounts, "mounts", ["image_id", "mount_index"]),
        }[name]
        return intermediate.shuffling_only_copies(
            self.stg_events, [event], partial(latest, columns=columns), items, keys)

    def _table_to_write(self, name: str, by_day: str | None) -> DataFrame:
        if name in self.stored:
            return self.table(name)
        if name in ("int_impressions", "int_mounts"):
            return self._unnested(name)
        columns = facts.FACT_COLUMNS.get(name)
        if name == "fact_tagloads":
            names = ["tagloaded", "mounts"] if self.include_mounts else ["tagloaded"]
            return facts.fact_of(intermediate.shuffling_only_copies(
                self.stg_events, names, partial(facts.latest_tagloads, include_mounts=self.include_mounts)),
                columns, by_day)
        source = {"fact_mounts": "int_mounts", "fact_impressions": "int_impressions"}.get(name)
        if source and source not in self.stored:
            return facts.fact_of(self._unnested(source, facts.inputs_of(columns)), columns, by_day)
        return self._build_fact(name, columns, by_day) if columns else self.table(name)

    def _build_fact(self, fact: str, columns: Sequence[str], by_day: str | None = None) -> DataFrame:
        needed, stg = facts.inputs_of(columns), self.stg_events
        if fact == "fact_tagloads":
            return facts.fact_tagloads(stg, self.include_mounts, columns, by_day)
        if fact == "fact_mounts":
            rows = (self.int_mounts if "int_mounts" in self.stored
                    else intermediate.int_mounts(stg, columns=needed))
            return facts.fact_mounts(rows, columns, by_day)
        if fact == "fact_impressions":
            rows = (self.int_impressions if "int_impressions" in self.stored
                    else intermediate.int_impressions(stg, needed))
            return facts.fact_impressions(rows, columns, by_day)
        # A whole click is the latest copy by all columns, as in ``int_product_clicks``.
        whole = set(columns) == set(facts.FACT_COLUMNS[fact])
        rows = (self.int_product_clicks if whole or "int_product_clicks" in self.stored
                else intermediate.int_product_clicks(stg, needed))
        return facts.fact_clicks(rows, columns, by_day)

    def write(self, name: str, path: str, metrics: Mapping[str, Column] = {},
              by_day: bool = True) -> dict[str, int]:
        """Write the table ``name``; return its aggregates ``metrics``.

        Facts are written by date, which shuffles them, unless ``by_day`` is false.
        """
        day = facts.FACT_DATES.get(name) if by_day else None
        return write_table(self._table_to_write(name, day), path, day, metrics,
                           grouped=name not in self.stored)

    @cached_property
    def seen_articles(self) -> DataFrame:
        """The articles that facts can refer to, without the rest of the dimension if it is not stored."""
        if "dim_articles" in self.stored:
            return self.dim_articles
        return dimensions.seen_articles(self.int_articles, self.dim_publishers, self.stg_events)

    def store(self, paths: Mapping[str, str], metrics: Mapping[str, Mapping[str, Column]] = {},
              parallel_jobs: int = 4, by_day: bool = True) -> dict[str, dict[str, int]]:
        """Write the tables named in ``paths``, and build every later table from the written ones.

        Jobs that need many tables would otherwise derive the lower ones from the raw feed again
        for each; a written table also cuts the lineage back to the raw files.  Returns each
        table's ``rows`` and its aggregates in ``metrics``, taken during the write.  Up to
        ``parallel_jobs`` tables of a layer are written at once.
        """
        def write(name: str) -> tuple[str, dict[str, int]]:
            table = self.table(name)
            found = self.write(name, paths[name], {"rows": F.count("*"), **metrics.get(name, {})},
                               by_day)
            self.use_stored(name, self.spark.read.schema(table.schema).parquet(
                paths[name]).select(*table.columns))
            return name, found

        found: dict[str, dict[str, int]] = {}
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            for layer in LAYERS:
                found.update(pool.map(write, [name for name in layer if name in paths]))
        return found

    # staging
    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw.events)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    @cached_property
    def stg_campaigns(self) -> DataFrame:
        return staging.stg_campaigns(self.raw.campaigns, self.raw.companies)

    # intermediate
    @cached_property
    def int_impressions(self) -> DataFrame:
        return intermediate.int_impressions(self.stg_events)

    @cached_property
    def int_mounts(self) -> DataFrame:
        return intermediate.int_mounts(self.stg_events)

    @cached_property
    def int_product_clicks(self) -> DataFrame:
        return intermediate.int_product_clicks(self.stg_events)

    @cached_property
    def int_articles(self) -> DataFrame:
        return intermediate.int_articles(self.stg_events, self.normalize_urls)

    @cached_property
    def int_devices(self) -> DataFrame:
        return intermediate.int_devices(self.stg_events, self.match_mobile)

    @cached_property
    def int_publishers(self) -> DataFrame:
        return intermediate.int_publishers(self.stg_events, self.raw.companies)

    # dimensions
    @cached_property
    def dim_publishers(self) -> DataFrame:
        return dimensions.dim_publishers(self.int_publishers)

    @cached_property
    def dim_articles(self) -> DataFrame:
        return dimensions.dim_articles(self.int_articles, self.dim_publishers)

    @cached_property
    def dim_devices(self) -> DataFrame:
        return dimensions.dim_devices(self.int_devices)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.stg_products)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return dimensions.dim_campaigns(self.stg_campaigns)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.spark, self.calendar_start, self.calendar_end)

    # facts
    @cached_property
    def fact_tagloads(self) -> DataFrame:
        return self._build_fact("fact_tagloads", facts.FACT_COLUMNS["fact_tagloads"])

    @cached_property
    def fact_mounts(self) -> DataFrame:
        return self._build_fact("fact_mounts", facts.FACT_COLUMNS["fact_mounts"])

    @cached_property
    def fact_impressions(self) -> DataFrame:
        return self._build_fact("fact_impressions", facts.FACT_COLUMNS["fact_impressions"])

    @cached_property
    def fact_clicks(self) -> DataFrame:
        return self._build_fact("fact_clicks", facts.FACT_COLUMNS["fact_clicks"])

    @cached_property
    def current_campaigns(self) -> DataFrame:
        """Campaign versions flagged current (a brand may have several)."""
        return self.dim_campaigns.where(F.col("current_record"))
