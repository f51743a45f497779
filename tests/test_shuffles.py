"""How often the rows of large tables are shuffled."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from adlytics.operators import checks as ck
from adlytics.operators import dedupe
from adlytics.plans.warehouse import Warehouse
from adlytics.session import ensure_utc
from adlytics.sources import schemas
from adlytics.sources.readers import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_lists_are_shuffled_whole(spark, sf0001):
    wh = Warehouse.from_dir(spark, sf0001)
    for name in ("fact_impressions", "fact_mounts"):
        plan = _plan(wh.table(name))
        assert re.findall(r"Exchange (\w+)\((\w+)#", plan) == [("hashpartitioning", "event_id")], plan
        # Plans are printed from the last step to the first.
        assert plan.index("Generate") < plan.index("Exchange")


def test_facts_are_grouped_by_day_before_their_keys_are_made(spark, sf0001):
    wh = Warehouse.from_dir(spark, sf0001)
    plan = _plan(wh._build_fact("fact_mounts", ["mount_key", "mount_date"], "mount_date"))
    assert plan.index("md5") < plan.index("hashpartitioning(mount_date")


def test_few_values_without_parent_do_not_shuffle_their_rows(spark):
    child = spark.range(1000).select((F.col("id") % 4).cast("string").alias("p"), "id")
    found = ck.orphans(child, "p", spark.createDataFrame([("0",), ("1",), ("2",)], "p string"), "p")
    assert found.count() == 250
    assert "hashpartitioning" not in _plan(found)


def test_many_values_without_parent(spark, monkeypatch):
    monkeypatch.setattr(ck, "DEFAULT_BROADCAST_ROWS", 10)
    child = spark.range(1000).select((F.col("id") % 100).cast("string").alias("p"), "id")
    found = ck.orphans(child, "p", spark.createDataFrame([("7",), (None,)], "p string"), "p")
    assert found.count() == 990


def test_tasks_read_small_parts_of_a_shuffle_unless_told_otherwise(spark):
    key, other = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.newSession()
    assert other.conf.get(key, None) is None
    assert ensure_utc(other).conf.get(key) == "16m"
    other.conf.set(key, "8m")
    assert ensure_utc(other).conf.get(key) == "8m"


def _event(name, eid, second, device, **lists):
    # Made up for the tests.
    return {"event_created_at": dt.datetime(2025, 5, 1, 0, 0, second, tzinfo=dt.timezone.utc), "event_name": name,
            "event_context": {"eid": eid, "did": device, "url": "u"}, "event_data": lists,
            "file_date": dt.date(2025, 5, 1)}


@pytest.mark.parametrize("bound", [-1, 100])
def test_only_events_received_twice_are_shuffled_for_a_write(spark, monkeypatch, bound):
    monkeypatch.setattr(dedupe, "BROADCAST_HASHES", bound)
    shown = [{"product_id": "p", "product_price": "1"}, {"product_id": "q"}, {"product_id": None}]
    slots = [{"image_id": "i", "mount_index": "1"}, {"image_id": "i", "mount_index": None}]
    events = spark.createDataFrame([
        _event("ProductImpressions", "once", 1, "d", products=shown),
        _event("ProductImpressions", "twice", 1, "old", products=shown),
        _event("ProductImpressions", "twice", 2, "new", products=shown[:1]),
        _event("ProductImpressions", "again", 1, "d", products=[{"product_id": "p", "product_price": "2"}, *shown]),
        _event("ProductImpressions", "none", 1, "d"),
        _event("Mounts", "m", 1, "d", mounts=slots + slots[:1]),
        _event("Mounts", "n", 1, "d", mounts=slots),
        _event("TagLoaded", "m", 3, "late"),
        _event("TagLoaded", "t", 3, "d"),
    ], schemas.EVENTS)
    wh = Warehouse(spark, RawTables(events, None, None, None))
    for name, rows in {"int_impressions": 6, "int_mounts": 4, "fact_tagloads": 3, "fact_impressions": 6,
                       "fact_mounts": 4}.items():
        written = wh._table_to_write(name, None)
        assert written.columns == wh.table(name).columns
        assert sorted(map(str, written.collect())) == sorted(map(str, wh.table(name).collect())), name
        assert written.count() == rows, name
        assert ("Union" in _plan(written)) == (bound > 0)


@pytest.mark.parametrize("bound", [-1, 100])
def test_repeated_values_are_found_by_their_hashes(spark, monkeypatch, bound):
    monkeypatch.setattr(dedupe, "BROADCAST_HASHES", bound)
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)], "k string, n int")
    assert {tuple(r) for r in ck.repeated_values(rows, ["k"], True).collect()} == {("a", 3)}
    found = ck.repeated_values(rows, ["k", "n"], False)
    assert {tuple(r) for r in found.collect()} == {("a", 1, 2), (None, 1, 2)}
    assert ("BroadcastHashJoin" in _plan(found)) == (bound > 0)
