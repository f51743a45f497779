"""Readers for the raw feed and the catalogues.

Every reader takes a path (a file, a folder of files or a glob) and applies the
fixed schema from :mod:`adlytics.sources.schemas`.  Parquet is the default; the
catalogues may also arrive as CSV with a header, whose columns are matched by
name and cast, since the column order of a CSV export is not guaranteed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.session import ensure_utc
from adlytics.sources import schemas


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    ensure_utc(spark)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # Quotes inside quoted text are doubled, and quoted text may hold line breaks.  Such a
        # file is read by one task, so large catalogues should arrive as several files.
        raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
               .option("escape", '"').option("multiLine", True).csv(path))
        present = {c.lower(): c for c in raw.columns}
        cols = []
        for field in schema.fields:
            source = present.get(field.name.lower())
            if source is None:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            elif isinstance(field.dataType, T.StringType):
                cols.append(F.col(f"`{source}`").alias(field.name))
            else:
                cols.append(F.col(f"`{source}`").try_cast(field.dataType).alias(field.name))
        return raw.select(*cols)
    raise ValueError(f"unsupported format {fmt!r}")


def read_events(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The nested tracker feed; ``schema`` overrides the declared one if a feed differs."""
    return _read(spark, path, schema or schemas.EVENTS, "parquet")


def read_products(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The product catalogue."""
    return _read(spark, path, schemas.PRODUCTS, fmt)


def read_campaigns(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The versioned campaign source; ``cpm_rate`` stays text and is parsed when staged."""
    return _read(spark, path, schemas.CAMPAIGNS, fmt)


def read_companies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The domain to company-name lookup, read as text exactly as stored.

    Names are not trimmed: a leading space in a name is part of the data.
    """
    return _read(spark, path, schemas.COMPANIES, fmt)


def read_campaign_dumps(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily extracts of the live campaigns, feeding the change history."""
    return _read(spark, path, schemas.CAMPAIGN_DUMPS, fmt)


TABLE_FILES = {
    "events": "ad_events",
    "products": "product_catalog",
    "campaigns": "campaign_versions",
    "companies": "company_names",
    "campaign_dumps": "campaign_dumps",
}


@dataclass
class RawTables:
    """The raw inputs of one warehouse build, as lazily read DataFrames."""

    events: DataFrame
    products: DataFrame
    campaigns: DataFrame
    companies: DataFrame
    campaign_dumps: DataFrame | None = None


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table inside a landing folder (``<dir>/<table>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{TABLE_FILES.get(name, name)}.parquet"


def load_raw(spark: SparkSession, source_dir: str, with_dumps: bool = False) -> RawTables:
    """Read every raw table of a landing folder holding one Parquet table per input."""
    return RawTables(
        events=read_events(spark, table_path(source_dir, "events")),
        products=read_products(spark, table_path(source_dir, "products")),
        campaigns=read_campaigns(spark, table_path(source_dir, "campaigns")),
        companies=read_companies(spark, table_path(source_dir, "companies")),
        campaign_dumps=(read_campaign_dumps(spark, table_path(source_dir, "campaign_dumps"))
                        if with_dumps else None),
    )
