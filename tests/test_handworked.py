"""End-to-end expectations on the hand-worked warehouse."""

import datetime as dt

import pytest

from adlytics.plans import approx, monitoring, reports, star
from adlytics.plans.warehouse import Warehouse
from tests import handworked


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, handworked.raw_tables(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_keeps_rows_with_id_and_time(wh):
    stg = wh.stg_events
    assert stg.count() == 10
    first = stg.where("event_id = 'e2'").first()
    assert first.domain == "news.example"
    assert first.publisher_id == "1"
    assert first.event_created_at == dt.datetime(2025, 5, 20, 10, 6)
    assert stg.where("device_id = 'Unknown'").count() == 1


def test_entities(wh):
    assert wh.dim_publishers.count() == 1
    assert rows(wh.dim_publishers.select("publisher_id", "publisher_domain", "publisher_name")) == [
        ("1", "news.example", "News Co")]
    assert wh.dim_articles.count() == 2
    assert sorted(r.device_id for r in wh.dim_devices.collect()) == ["Unknown", "d1", "d2"]


def test_facts(wh):
    tl = {r.event_id: r.event_created_at for r in wh.fact_tagloads.collect()}
    assert set(tl) == {"e1", "e2", "e5", "e9"}
    assert tl["e1"] == dt.datetime(2025, 5, 20, 10, 5)
    mounts = sorted(rows(wh.fact_mounts.select("image_id", "mount_index", "visibility_category")))
    assert mounts == [("i1", 0, "Better"), ("i2", 3, "High Visibility"), ("i3", 11, "Low")]
    imps = sorted(rows(wh.fact_impressions.select("event_id", "product_id", "price_at_impression")))
    assert imps == [("e3", "p1", 99.0), ("e3", "p2", 50.5), ("e6", "p1", None), ("e6", "p3", 80.0)]
    assert wh.fact_clicks.count() == 3


def test_products_and_campaigns(wh):
    p = {r.product_id: (r.on_sale, r.discount_percentage) for r in wh.dim_products.collect()}
    assert p == {"p1": (True, 25.0), "p2": (False, 0.0), "p3": (True, -25.0), "p4": (True, None)}
    c = {r.campaign_name: (r.product_type, r.cpc_rate, r.cmp_rate, r.cpa_percentage, r.company_name)
         for r in wh.dim_campaigns.collect()}
    assert c["Spring v1"] == ("CPC", None, None, None, "Acme Group")
    assert c["Spring v2"] == ("CPC", -1.0, None, None, "Acme Group")
    assert c["Unknown"] == ("CPM", None, 2.5, None, "Beta Shop")
    assert c["Mixed"] == ("INVALID", 0.5, 3.0, None, "Unknown")
    assert c["Junk rate"] == ("CPM", None, None, 0.1, "Unknown")
    assert c["Too high"] == ("CPA", None, None, None, "Gamma")
    assert c["Inferred"] == ("CPA", None, None, 1.5, "Gamma")
    assert "No brand" not in c


def test_top_articles(wh):
    assert rows(reports.top_articles(wh)) == [("news.example", "Curly Tips", 2),
                                              ("news.example", "Big Match", 1)]


def test_top_clicked_products(wh):
    assert rows(reports.top_clicked_products(wh)) == [("Acme Group", "Desk", 1),
                                                      ("Unknown Company", "Skirt", 1)]
    assert rows(reports.top_clicked_products_active_week(wh)) == [("Unknown Company", "Skirt", 1),
                                                                  ("Acme Group", "Desk", 1)]


def test_clicks_outside_last_week(spark):
    evs = [e for e in handworked.events_rows() if e[2] is None or e[2]["eid"] not in ("e7", "e8")]
    wh = Warehouse(spark, handworked.raw_tables(spark, evs))
    assert rows(reports.top_clicked_products(wh)) == []
    assert rows(reports.top_clicked_products_active_week(wh)) == [("Acme Group", "Lamp", 1)]


def test_top_campaign_product(wh):
    assert rows(reports.top_campaign_product(wh)) == [("Spring v2", "Desk", 2), ("Unknown", "Skirt", 1)]


def test_mount_rate(wh, spark):
    assert rows(reports.mount_rate(wh)) == [("news.example", 3, 4, 0.75)]
    assert rows(reports.mount_rate_with_unmatched(wh)) == [("news.example", 3, 4, 0.75)]
    only_tags = Warehouse(spark, handworked.raw_tables(spark), include_mounts=False)
    assert rows(reports.mount_rate(only_tags)) == [("news.example", 3, 2, 1.5)]


def test_reach(wh):
    assert rows(reports.reach(wh)) == [(2,)]
    assert rows(reports.impressions_per_user(wh)) == [(4, 2, 2.0)]
    assert rows(approx.approx_reach(wh)) == [(2.0,)]


def test_star_join_keeps_fact_rows(wh):
    wide = star.star_join_impressions(wh)
    assert wide.count() == wh.fact_impressions.count()
    r = wide.where("event_id = 'e3' and product_id = 'p1'").first()
    assert (r.publisher_name, r.domain, r.article_title, r.product_name, r.campaign_name) == (
        "News Co", "news.example", "Curly Tips", "Desk", "Spring v2")


def test_bridges(wh):
    b = sorted(rows(star.bridge_tagloads_products(wh).select("event_id", "product_id")))
    assert b == [("e1", "p1"), ("e1", "p2"), ("e2", "p1"), ("e2", "p2"), ("e5", "p1"), ("e5", "p3")]
    m = sorted(rows(star.bridge_mounts_campaigns(wh)))
    assert m == [("1", "Spring v2", "b1", 3, 1), ("2", "Unknown", "b2", 3, 1)]


def test_bridges_through_the_page_view(wh):
    assert sorted(rows(star.bridge_mounts_products(wh))) == [("p1", 3, 1), ("p2", 3, 1)]
    links = star.bridge_tagloads_campaigns(wh).select("event_id", "campaign_id")
    assert sorted(rows(links)) == [("e1", "1"), ("e2", "1"), ("e5", "1"), ("e5", "2")]


def test_price_drift(wh):
    assert sorted(rows(reports.price_drift(wh))) == [
        ("p1", 75.0, 1, 1, 99.0, 99.0), ("p2", 50.0, 1, 1, 50.5, 50.5), ("p3", 100.0, 1, 1, 80.0, 80.0)]


def test_replayed_events(spark):
    events = handworked.events_rows()
    wh = Warehouse(spark, handworked.raw_tables(spark, [*events, events[2]]))
    days = [dt.date(2025, 5, 20)] * 2
    assert sorted(rows(monitoring.replayed_events(wh))) == [
        ("e1", 2, 2, dt.datetime(2025, 5, 20, 10, 0), dt.datetime(2025, 5, 20, 10, 5), *days, False),
        ("e2", 2, 1, dt.datetime(2025, 5, 20, 10, 6), dt.datetime(2025, 5, 20, 10, 6), *days, True)]


def test_calendar(wh):
    dates = {r.date_actual: tuple(r) for r in wh.dim_dates.collect()}
    assert len(dates) == (wh.calendar_end - wh.calendar_start).days + 1
    sunday = dt.date(2025, 5, 25)
    assert dates[sunday] == ("20250525", sunday, 2025, 5, 25, 1, dt.date(2025, 5, 19), "Sunday", True)
