"""Entry points: every job as a function of (spark, source_dir).

``source_dir`` is a landing folder holding one Parquet table per raw input
(``ad_events``, ``product_catalog``, ``campaign_versions``, ``company_names``,
``campaign_dumps``).  Each function returns a lazy DataFrame; jobs that write
tables (builds, incremental loads, snapshots, streams) put them under the
session's shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators.writes import write_and_read
from adlytics.plans import (
    approx, build, incremental, journeys, monitoring, planning, quality, quarantine, refresh, repair,
    reports, snapshot, star)
from adlytics.plans.facts import FACT_DATES
from adlytics.plans.warehouse import Warehouse
from adlytics.session import scratch_path
from adlytics.sources.readers import load_raw, table_path


def warehouse(spark: SparkSession, source_dir: str, **kwargs) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir, **kwargs)


def _table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return warehouse(spark, source_dir).table(name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` table built from the raw inputs in ``source_dir``."
    return job


def _stored(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh, path = warehouse(spark, source_dir), scratch_path(spark, name)
        wh.write(name, path)
        table = wh.table(name)
        return spark.read.schema(table.schema).parquet(path).select(*table.columns)
    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` anew, write it, facts by date, and return the stored table."
    return job


def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(warehouse(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


# Staging and intermediate tables
stg_events = _table("stg_events")
stg_products = _table("stg_products")
stg_campaigns = _table("stg_campaigns")
int_impressions = _table("int_impressions")
int_mounts = _table("int_mounts")
int_product_clicks = _table("int_product_clicks")
int_articles = _table("int_articles")
int_devices = _table("int_devices")
int_publishers = _table("int_publishers")

# Star schema
dim_publishers = _stored("dim_publishers")
dim_articles = _stored("dim_articles")
dim_devices = _stored("dim_devices")
dim_products = _stored("dim_products")
dim_campaigns = _stored("dim_campaigns")
dim_dates = _table("dim_dates")
fact_tagloads = _stored("fact_tagloads")
fact_mounts = _stored("fact_mounts")
fact_impressions = _stored("fact_impressions")
fact_clicks = _stored("fact_clicks")

# Reports
top_articles = _report(reports.top_articles)
top_clicked_products = _report(reports.top_clicked_products)
top_clicked_products_active_week = _report(reports.top_clicked_products_active_week)
top_campaign_product = _report(reports.top_campaign_product)
mount_rate = _report(reports.mount_rate)
mount_rate_with_unmatched = _report(reports.mount_rate_with_unmatched)
daily_mount_rate = _report(reports.daily_mount_rate)
reach = _report(reports.reach)
impressions_per_user = _report(reports.impressions_per_user)
reach_by_publisher = _report(reports.reach_by_publisher)
reach_by_campaign = _report(reports.reach_by_campaign)
product_ctr = _report(reports.product_ctr)
brand_daily_performance = _report(reports.brand_daily_performance)
campaign_billing = _report(reports.campaign_billing)
campaign_version_billing = _report(reports.campaign_version_billing)
catalog_coverage = _report(reports.catalog_coverage)
price_drift = _report(reports.price_drift)
impressions_by_campaign_version = _report(reports.impressions_by_campaign_version)
impression_frequency = _report(reports.impression_frequency)
click_attribution = _report(reports.click_attribution)
publisher_daily_summary = _report(reports.publisher_daily_summary)
visibility_mix = _report(reports.visibility_mix)
section_traffic = _report(reports.section_traffic)
article_daily_traffic = _report(reports.article_daily_traffic)
hourly_traffic = _report(reports.hourly_traffic)
weekly_company_clicks = _report(reports.weekly_company_clicks)
slot_click_rate = _report(reports.slot_click_rate)
related_products = _report(reports.related_products)
reach_plan = _report(planning.reach_plan)

# Page views, visits and click paths

page_view_depth = _report(journeys.page_view_depth)
device_sessions = _report(journeys.device_sessions)
click_paths = _report(journeys.click_paths)

# Wide facts and bridges

star_join_tagloads = _report(star.star_join_tagloads)
star_join_mounts = _report(star.star_join_mounts)
star_join_impressions = _report(star.star_join_impressions)
star_join_clicks = _report(star.star_join_clicks)
device_mix = _report(star.device_mix)
bridge_tagloads_products = _report(star.bridge_tagloads_products)
bridge_mounts_campaigns = _report(star.bridge_mounts_campaigns)
bridge_mounts_products = _report(star.bridge_mounts_products)
bridge_tagloads_campaigns = _report(star.bridge_tagloads_campaigns)

# Monitoring

replayed_events = _report(monitoring.replayed_events)
late_arrivals = _report(monitoring.late_arrivals)
unknown_id_share = _report(monitoring.unknown_id_share)
publisher_domain_conflicts = _report(monitoring.publisher_domain_conflicts)
device_agent_conflicts = _report(monitoring.device_agent_conflicts)

# Estimates

approx_reach = _report(approx.approx_reach)
approx_reach_by_publisher = _report(approx.approx_reach_by_publisher)
approx_article_views = _report(approx.approx_article_views)
approx_price_quantiles = _report(approx.approx_price_quantiles)

# Data quality; failing rows are kept as audit tables under the shared folder.


def _checked(fn, label: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(spark, warehouse(spark, source_dir), scratch_path(spark, f"audit-{label}"))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


raw_event_checks = _checked(quality.raw_event_checks, "raw-event-checks")
catalog_checks = _checked(quality.catalog_checks, "catalog-checks")
orphan_references = _checked(quality.orphan_references, "orphan-references")
quality_report = _checked(quality.quality_report, "quality-report")


def quarantine_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the landed feed split into usable rows and rows set aside; rows per file and outcome."""
    return quarantine.quarantine_feed(load_raw(spark, source_dir).events, scratch_path(spark, "feed"))


# Builds, incremental loads and history; outputs go under the shared folder.


def build_star(spark: SparkSession, source_dir: str, root: str, **kwargs) -> DataFrame:
    """The whole star schema of ``source_dir``, written under ``root``; row counts per table."""
    return build.full_build(
        spark, table_path(source_dir, "events"), table_path(source_dir, "products"),
        table_path(source_dir, "campaigns"), table_path(source_dir, "companies"), root, **kwargs)


def full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write and check the whole star schema; row counts per written table."""
    return build_star(spark, source_dir, scratch_path(spark, "full-build"))


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the star schema, then five business reports from its tables, as one long table."""
    root = scratch_path(spark, "published")
    build_star(spark, source_dir, root, run_checks=False)
    stored = build.WrittenWarehouse(spark, load_raw(spark, source_dir), root)
    return write_and_read(refresh.dashboard_reports(stored), f"{root}/_reports")


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event-derived star tables after one refresh per landing day; rows per table and day."""
    return refresh.refresh_by_day(spark, load_raw(spark, source_dir),
                                  scratch_path(spark, "daily-star"))


def star_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored star up to date, then write every business report from its tables."""
    root, raw = scratch_path(spark, "star"), load_raw(spark, source_dir)
    refresh.refresh_star(spark, raw, root)
    return refresh.write_reports(build.WrittenWarehouse(spark, raw, root), f"{root}/reports")


def _incremental(fact: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        target = scratch_path(spark, f"incremental-{fact}")
        incremental.run_daily(spark, table_path(source_dir, "events"), fact, target)
        return incremental.read_fact(spark, target, fact)
    job.__name__ = f"incremental_{fact.removeprefix('fact_')}"
    job.__doc__ = f"``{fact}`` kept current by daily runs with a one-day look-back and a keyed merge."
    return job


incremental_impressions = _incremental("fact_impressions")
incremental_clicks = _incremental("fact_clicks")
incremental_mounts = _incremental("fact_mounts")
incremental_tagloads = _incremental("fact_tagloads")


def repair_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all facts day by day, then rebuild the days that differ from the whole feed."""
    root, events = scratch_path(spark, "repaired"), table_path(source_dir, "events")
    with ThreadPoolExecutor(max_workers=len(FACT_DATES)) as pool:
        list(pool.map(lambda fact: incremental.run_daily(spark, events, fact, f"{root}/{fact}"),
                      FACT_DATES))
    return repair.repair_facts(warehouse(spark, source_dir), root)


def campaign_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change history of campaign names and companies from the daily extracts."""
    log = scratch_path(spark, "campaign-history")
    snapshot.run_snapshots(spark, table_path(source_dir, "campaign_dumps"), log)
    return snapshot.read_history(spark, log)
