"""Page views, visits, click paths and version billing, on hand-worked rows and by brute force."""

import datetime as dt
from collections import defaultdict

import pytest

from adlytics.jobs import warehouse
from adlytics.plans import journeys, reports
from adlytics.plans.warehouse import Warehouse
from tests import handworked


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, handworked.raw_tables(spark))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _sessions(rows, gap=dt.timedelta(minutes=30)):
    copies, found = defaultdict(list), []
    for r in rows:
        copies[r.device_id, r.event_id].append(r)
    devices = defaultdict(list)
    for (device, _), same in copies.items():
        at = max(r.event_created_at for r in same)
        latest = [r for r in same if r.event_created_at == at]
        click = any((r.event_name or "").lower() == "productclick" and r.click_id is not None
                    and r.product_id is not None for r in latest)
        devices[device].append((at, {r.page_view_id for r in latest}, click))
    for device, events in devices.items():
        events.sort(key=lambda e: e[0])
        cuts = [0, *(i for i in range(1, len(events)) if events[i][0] - events[i - 1][0] >= gap),
                len(events)]
        for a, b in zip(cuts, cuts[1:]):
            part = events[a:b]
            found.append((device, part[0][0], part[-1][0],
                          (part[-1][0] - part[0][0]).total_seconds(), len(part),
                          len(set().union(*(e[1] for e in part))), sum(e[2] for e in part)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_equal_brute_force(spark, data_root, folder):
    wh = warehouse(spark, str(data_root / folder))
    assert _rows(journeys.device_sessions(wh)) == _sessions(wh.stg_events.collect())


def test_a_visit_ends_after_exactly_the_gap(spark):
    day = dt.datetime(2025, 5, 20, tzinfo=dt.timezone.utc)
    seconds = [0, 1799, 3599, 5399, 7198, 86_400]
    events = [handworked.event(f"s{s}", day + dt.timedelta(seconds=s), "TagLoaded", "d", "v", "u")
              for s in seconds]
    found = journeys.device_sessions(Warehouse(spark, handworked.raw_tables(spark, events)))
    # 1799 to 3599 and 3599 to 5399 are 30 minutes each; 5399 to 7198 is a second less.
    assert sorted((r.length_seconds, r.events) for r in found.collect()) == [
        (0.0, 1), (0.0, 1), (1799.0, 2), (1799.0, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_click_paths_equal_brute_force(spark, data_root, folder):
    wh = warehouse(spark, str(data_root / folder))
    shown = defaultdict(list)
    for r in wh.fact_impressions.collect():
        shown[r.device_id, r.product_id].append(r.impression_timestamp)
    expected = []
    for r in wh.fact_clicks.collect():
        before = [t for t in shown[r.device_id, r.product_id] if t <= r.click_timestamp]
        expected.append((r.event_id, r.click_id, r.product_id, r.device_id, r.click_timestamp,
                         len(before), min(before, default=None), max(before, default=None)))
    assert _rows(journeys.click_paths(wh)) == sorted(expected, key=repr)


def test_page_view_depth(wh):
    assert _rows(journeys.page_view_depth(wh)) == [(0, 0, 1), (1, 1, 1), (1, 2, 1)]


def test_billing_per_campaign_version(wh):
    found = {r.campaign_name: (r.impressions, r.clicks, r.cost)
             for r in reports.campaign_version_billing(wh).collect()}
    assert len(found) == wh.dim_campaigns.count()
    assert found["Spring v1"] == (0, 0, None)
    assert found["Spring v2"] == (3, 2, -2.0)
    assert found["Unknown"] == (1, 0, 0.0025)
