"""Physical plans stay on built-in operators; estimates stay inside their error bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics import jobs
from adlytics.plans import approx, reports
from adlytics.plans.warehouse import GivenTables, Warehouse
from tests import handworked

PLANNED = ["top_articles", "top_clicked_products", "top_campaign_product", "mount_rate", "reach",
           "star_join_impressions", "bridge_mounts_campaigns", "publisher_daily_summary",
           "int_articles", "int_devices", "fact_impressions"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_pushes_filters_and_prunes(spark, sf0001):
    plan = _plan(jobs.int_impressions(spark, sf0001))
    assert "PushedFilters: [IsNotNull(event_name), IsNotNull(event_context.eid)" in plan
    assert "user_agent" not in plan and "ua:" not in plan


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse.from_dir(spark, sf001)


def test_reach_estimates_within_bounds(wh):
    exact = wh.fact_impressions.agg(F.countDistinct("device_id")).first()[0]
    est = approx.approx_reach(wh).first()[0]
    assert abs(est - exact) <= approx.REACH_ERROR * exact
    exact_pub = {r[0]: r[1] for r in wh.fact_impressions.groupBy("publisher_id")
                 .agg(F.countDistinct("device_id")).collect()}
    for r in approx.approx_reach_by_publisher(wh).collect():
        assert abs(r.devices_estimate - exact_pub[r.publisher_id]) <= (
            approx.PUBLISHER_REACH_ERROR * exact_pub[r.publisher_id])
    exact_views = {r[0]: r[1] for r in wh.fact_tagloads.groupBy("article_key")
                   .agg(F.countDistinct("page_view_id")).collect()}
    got = approx.approx_article_views(wh).collect()
    assert len(got) == len(exact_views)
    for r in got:
        assert abs(r.page_views_estimate - exact_views[r.article_key]) <= (
            approx.ARTICLE_VIEWS_ERROR * exact_views[r.article_key])


def test_quantiles_within_rank_error(wh):
    prices = {}
    for r in wh.fact_impressions.where(F.col("price_at_impression").isNotNull()) \
            .select("brand_id", "price_at_impression").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in approx.approx_price_quantiles(wh).collect():
        values = sorted(prices[r.brand_id])
        n = len(values)
        assert r.shown == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = values[max(0, int(-(-(q - 0.01) * n // 1)) - 1)]
            hi = values[min(n - 1, int(-(-(q + 0.01) * n // 1)) - 1)]
            assert lo <= got <= hi


def _kept_per_event(df) -> str:
    """The aggregates that pick the latest copy of each event, before their shuffle."""
    return "\n".join(line for line in _plan(df).split("\n") if "partial_max(struct(" in line)


def test_reports_shuffle_only_columns_they_need(spark, sf0001):
    wh = Warehouse.from_dir(spark, sf0001)
    assert "product_name" in _kept_per_event(wh.int_impressions)
    for report in (reports.reach, reports.impressions_per_user, reports.top_campaign_product):
        kept = _kept_per_event(report(wh))
        assert "device_id" in kept
        assert not any(name in kept for name in ("product_name", "url", "page_view_id"))


def test_articles_are_built_for_facts_only(spark):
    """Made up: three publishers and three articles without a domain make nine dimension rows."""
    when = dt.datetime(2025, 5, 20, 10, tzinfo=dt.timezone.utc)
    rows = [handworked.event(f"e{i}", when, "TagLoaded", "d1", f"v{i}", f"/life/hair/title-{i}",
                             publisher=i, domain=None) for i in range(3)]
    wh = Warehouse(spark, handworked.raw_tables(spark, rows))
    assert (wh.dim_articles.count(), wh.seen_articles.count()) == (9, 3)
    by_dimension = GivenTables(fact_tagloads=wh.fact_tagloads, fact_mounts=wh.fact_mounts,
                               dim_articles=wh.dim_articles)
    for report in (reports.top_articles, reports.mount_rate, reports.mount_rate_with_unmatched,
                   reports.section_traffic, reports.daily_mount_rate):
        found = report(wh).collect()
        assert found and found == report(by_dimension).collect()
