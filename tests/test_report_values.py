"""Every row of the smaller reports on the hand-worked warehouse, worked out by hand."""

import datetime as dt

import pytest

from adlytics.plans import monitoring, reports, star
from adlytics.plans.warehouse import Warehouse
from tests import handworked

D20, D27 = dt.date(2025, 5, 20), dt.date(2025, 5, 27)
W19, W26 = dt.date(2025, 5, 19), dt.date(2025, 5, 26)
THIRD = pytest.approx(1 / 3)

# Impressions: e3 shows p1 and p2 of b1 to d1 on the 20th; e6 shows p1 of b1 and p3 of b2 to a device
# without an id on the 27th.  Clicks: d1 clicks p2 on the 20th; d2 clicks p1, and p3 as of b0, on the 27th.
EXPECTED = {
    reports.daily_mount_rate: [("news.example", D20, 3, 2, 1.5), ("news.example", D27, 0, 2, 0.0)],
    reports.reach_by_publisher: [("1", 2, 4, 2.0)],
    reports.reach_by_campaign: [("1", "Spring v2", 2, 3), ("2", "Unknown", 1, 1)],
    reports.product_ctr: [("p1", 2, 1, 2, 0.5), ("p2", 1, 1, 1, 1.0), ("p3", 1, 1, 1, 1.0)],
    reports.brand_daily_performance: [
        ("b0", D27, 0, 1, 0, None), ("b1", D20, 2, 1, 1, 50.0), ("b1", D27, 1, 1, 1, 75.0),
        ("b2", D27, 1, 0, 1, None)],
    reports.campaign_billing: [
        ("1", "Spring v2", "b1", "CPC", 3, 2, -2.0), ("2", "Unknown", "b2", "CPM", 1, 0, 0.0025),
        ("3", "Mixed", "b3", "INVALID", 0, 0, None), ("4", "Junk rate", "b3", "CPM", 0, 0, None),
        ("5", "Too high", "b4", "CPA", 0, 0, None)],
    reports.catalog_coverage: [("b1", 2, 2, 2, 0), ("b2", 2, 1, 1, 1)],
    reports.impressions_by_campaign_version: [
        ("1", "Spring v2", dt.datetime(2024, 1, 15), 3, 2), ("2", "Unknown", dt.datetime(2024, 1, 1), 1, 1)],
    reports.impression_frequency: [(2, 2)],
    reports.click_attribution: [(D20, 1, 1, 1.0), (D27, 2, 2, 1.0)],
    reports.publisher_daily_summary: [("1", D20, 2, 3, 2, 1, 1), ("1", D27, 2, 0, 2, 2, 2)],
    reports.visibility_mix: [("1", "Better", 1, 1, THIRD), ("1", "High Visibility", 1, 1, THIRD),
                             ("1", "Low", 1, 1, THIRD)],
    reports.section_traffic: [("news.example", "Life", "Hair", 2, 1, 3),
                              ("news.example", "Sport", "Big Match", 1, 1, 1)],
    reports.hourly_traffic: [(3, 9, 1, 1, 1), (3, 10, 2, 1, 1), (3, 11, 1, 1, 1)],
    reports.weekly_company_clicks: [(W19, "Acme Group", 1, 1), (W26, "Acme Group", 1, 1),
                                    (W26, "Unknown Company", 1, 1)],
    star.device_mix: [("Desktop", "Windows", "Chrome", 4, 2, 3)],
}


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, handworked.raw_tables(spark))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(wh, report):
    assert _rows(report(wh)) == sorted(EXPECTED[report], key=repr)


def test_article_daily_traffic(wh):
    keys = {r.article_title: r.article_key for r in wh.dim_articles.collect()}
    assert {tuple(r) for r in reports.article_daily_traffic(wh).collect()} == {
        (keys["Curly Tips"], D20, 2, 1, 1), (keys["Curly Tips"], D27, 1, 1, 1),
        (keys["Big Match"], D27, 1, 1, 1)}


def test_star_joins(wh):
    common = ["publisher_domain", "publisher_name", "device_type", "os_type", "browser_name", "domain",
              "section", "sub_section", "article_title", "day_name", "is_weekend", "week_beginning_date"]
    site = ("news.example", "News Co", "Desktop", "Windows", "Chrome", "news.example")
    hair = (*site, "Life", "Hair", "Curly Tips", "Tuesday", False)
    match = (*site, "Sport", "Big Match", "Big Match", "Tuesday", False)
    assert _rows(star.star_join_tagloads(wh).select("event_id", *common)) == [
        ("e1", *hair, W19), ("e2", *hair, W19), ("e5", *hair, W26), ("e9", *match, W26)]
    assert _rows(star.star_join_mounts(wh).select("image_id", "visibility_category", *common)) == [
        ("i1", "Better", *hair, W19), ("i2", "High Visibility", *hair, W19), ("i3", "Low", *hair, W19)]
    # "b0" has no campaign; the price is the catalogue's, not the clicked one.
    assert _rows(star.star_join_clicks(wh).select(
        "click_id", *common, "product_name", "price", "on_sale", "campaign_id", "company_name")) == [
        ("c1", *hair, W19, "Lamp", 50.0, False, "1", "Acme Group"),
        ("c2", *hair, W26, "Desk", 100.0, True, "1", "Acme Group"),
        ("c3", *hair, W26, "Skirt", 80.0, True, None, None)]


def test_monitoring(spark):
    """Made up: late, future and untimed rows, a shared domain and a device with two agents."""
    event, utc = handworked.event, dt.timezone.utc
    late = dt.datetime(2025, 5, 18, 23, tzinfo=utc)
    rows = [
        *handworked.events_rows(),
        event("m1", late, "TagLoaded", "d1", "v9", handworked.URL_A, file_day=D20),
        event("m2", late + dt.timedelta(days=1), "TagLoaded", "d1", None, handworked.URL_A, file_day=D20),
        event("m3", dt.datetime(2025, 12, 1, tzinfo=utc), "TagLoaded", "d1", "v9", handworked.URL_A,
              file_day=D27, publisher=2, ua="curl/8"),
        (None, *event("m4", late, "TagLoaded", "d1", "v9", handworked.URL_A, file_day=D27)[1:]),
        event("m5", dt.datetime(2025, 5, 27, 23, tzinfo=utc), "TagLoaded", "d9", "v9", None,
              publisher=None, domain=None),
    ]
    wh = Warehouse(spark, handworked.raw_tables(spark, rows))
    assert _rows(monitoring.late_arrivals(wh)) == [(D20, 7, 0, 2, 0, 2), (D27, 9, 1, 0, 1, None)]
    assert set(_rows(monitoring.unknown_id_share(wh))) == {
        (late.date(), 1, 0, 0, 0, 0), (W19, 1, 0, 1, 0, 0), (D20, 5, 0, 0, 0, 0), (D27, 6, 1, 0, 1, 1),
        (dt.date(2025, 12, 1), 1, 0, 0, 0, 0)}
    assert [r[:3] for r in _rows(monitoring.device_agent_conflicts(wh))] == [("d1", 2, 1)]
    assert _rows(monitoring.publisher_domain_conflicts(wh)) == [("shared_domain", "news.example", 2)]
