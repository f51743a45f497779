"""A star refreshed after new files landed equals one built at once; reports read the stored tables."""

import dataclasses
import datetime as dt

from pyspark.sql import Row

from adlytics.plans import intermediate, reports
from adlytics.plans.refresh import (
    EVENT_TABLES, dashboard_reports, refresh_by_day, refresh_star, write_reports)
from adlytics.plans.repair import repair_facts
from adlytics.plans.warehouse import Warehouse
from tests import handworked


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_refresh_without_clicks(spark, tmp_path):
    rows = [e for e in handworked.events_rows() if e[1] != "ProductClick"]
    raw = handworked.raw_tables(spark, rows)
    counts = {r.table_name: r.row_count
              for r in refresh_star(spark, raw, str(tmp_path / "star")).collect()}
    assert counts["fact_clicks"] == 0 and counts["fact_impressions"] == 4


def test_a_repeated_key_rebuilds_the_fact(spark, tmp_path):
    # Made up: two mount indexes that are no numbers share one key.
    rows = [*handworked.events_rows(), handworked.event(
        "e10", dt.datetime(2025, 5, 27, 13, tzinfo=dt.timezone.utc), "Mounts", "d1", "v5",
        handworked.URL_A, mounts=[("i9", "x"), ("i9", "y")])]
    raw = handworked.raw_tables(spark, rows)
    refreshed = {r.table_name: (r.rebuilt, r.row_count)
                 for r in refresh_star(spark, raw, str(tmp_path / "star")).collect()}
    assert refreshed["fact_mounts"] == (True, Warehouse(spark, raw).fact_mounts.count())


def test_daily_refreshes_keep_two_sightings_of_a_device(spark, tmp_path, monkeypatch):
    # Made up: one device that sends the same tag load every second.
    rows = [handworked.event(f"s{n}", dt.datetime(2025, 5, 20 + n % 2, 11, 0, n, tzinfo=dt.timezone.utc),
                             "TagLoaded", "d1", "v1", handworked.URL_A, file_day=dt.date(2025, 5, 20 + n % 2))
            for n in range(40)]
    raw, root, read = handworked.raw_tables(spark, rows), str(tmp_path / "star"), []
    built = Warehouse(spark, raw)
    expected = {name: _rows(built.table(name)) for name in EVENT_TABLES if name.startswith("dim_")}
    devices = intermediate.int_devices

    def counted(events, *args):
        read.append(events.count())
        return devices(events, *args)

    monkeypatch.setattr(intermediate, "int_devices", counted)
    refresh_by_day(spark, raw, root)
    assert read[:2] == [2, 2]
    for name, dimension in expected.items():
        assert _rows(spark.read.parquet(f"{root}/{name}")) == dimension


def test_a_day_without_events_is_emptied_and_missing_facts_are_created(spark, tmp_path):
    raw, root = handworked.raw_tables(spark), str(tmp_path / "star")
    first_day = dataclasses.replace(raw, events=raw.events.where("file_date = '2025-05-20'"))
    full, part = Warehouse(spark, raw), Warehouse(spark, first_day)
    assert repair_facts(full, root).count() == 7
    assert {(r.rows_before > 0, r.rows_after) for r in repair_facts(part, root).collect()} == {
        (True, 0)}
    assert repair_facts(part, root).count() == 0


def test_dashboard_reports_hold_the_rows_of_each_report(spark):
    wh = Warehouse(spark, handworked.raw_tables(spark))
    assert _rows(dashboard_reports(wh)) == sorted(map(repr, [
        Row(report="top_articles", group_name="news.example", item="Curly Tips", value=2.0),
        Row(report="top_articles", group_name="news.example", item="Big Match", value=1.0),
        Row(report="top_clicked_products", group_name="Acme Group", item="Desk", value=1.0),
        Row(report="top_clicked_products", group_name="Unknown Company", item="Skirt", value=1.0),
        Row(report="top_campaign_product", group_name="Spring v2", item="Desk", value=2.0),
        Row(report="top_campaign_product", group_name="Unknown", item="Skirt", value=1.0),
        Row(report="mount_rate", group_name="news.example", item=None, value=0.75),
        Row(report="reach", group_name=None, item=None, value=2.0)]))
