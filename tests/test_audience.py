"""Reach plan, related products, slot clicks, feed quarantine and erasure against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from adlytics.jobs import build_star
from adlytics.operators import merge
from adlytics.plans import planning, quarantine, reports
from adlytics.plans.erasure import DEVICE_TABLES, erase_devices
from adlytics.plans.facts import FACT_DATES
from adlytics.plans.warehouse import GivenTables, Warehouse
from tests import handworked


def _greedy(pairs):
    seen = defaultdict(set)
    for publisher, device in pairs:
        seen[publisher].add(device)
    rows, reached = [], set()
    while seen:
        publisher = min(seen, key=lambda p: (-len(seen[p] - reached), p))
        new = seen.pop(publisher) - reached
        reached |= new
        rows.append((len(rows) + 1, publisher, len(new), len(reached)))
    return rows


@pytest.mark.parametrize("compared", [2, 12])
def test_reach_plan(spark, monkeypatch, compared):
    monkeypatch.setattr(planning, "COMPARED", compared)
    rng = random.Random(compared)
    pairs = [(str(rng.randrange(15)), f"d{int(rng.paretovariate(0.5)) % 40}") for _ in range(150)]
    pairs += [("20", "d1"), ("21", "d1"), ("Unknown", "Unknown"), *pairs[:20]]
    facts = GivenTables(fact_impressions=spark.createDataFrame(pairs, "publisher_id string, device_id string"))
    facts.spark = spark
    assert [tuple(r) for r in planning.reach_plan(facts).collect()] == _greedy(pairs)
    facts.fact_impressions = facts.fact_impressions.limit(0)
    assert planning.reach_plan(facts).count() == 0


def test_related_products(spark):
    rng = random.Random(1)
    clicks = [(f"d{rng.randrange(30)}", f"p{rng.randrange(12)}") for _ in range(200)]
    clicks += [(device, f"p{i}") for device in reports.SHARED_DEVICES for i in range(12)] + [("d99", "alone")]
    common = Counter()
    for device in {d for d, _ in clicks} - set(reports.SHARED_DEVICES):
        common.update(permutations({p for d, p in clicks if d == device}, 2))
    want = {(a, position, b, n) for a in {a for a, _ in common} for position, (b, n) in enumerate(
        sorted(((b, n) for (x, b), n in common.items() if x == a), key=lambda r: (-r[1], r[0]))[:3], 1)}
    facts = GivenTables(fact_clicks=spark.createDataFrame(clicks, "device_id string, product_id string"))
    assert {tuple(r) for r in reports.related_products(facts, 3).collect()} == want


def test_slot_click_rate(spark):
    mounts = [("Low", "v1", "i1"), ("Low", "v1", "i1"), ("Better", "v1", "i1"), ("Low", "v2", "i1"),
              ("Low", "Unknown", "i1"), ("Low", "v1", None)]
    clicks = [("v1", "i1"), ("v1", "i1"), ("Unknown", "i1"), ("v1", None), ("v3", "i1")]
    facts = GivenTables(
        fact_mounts=spark.createDataFrame(mounts, "visibility_category string, page_view_id string, image_id string"),
        fact_clicks=spark.createDataFrame(clicks, "page_view_id string, image_id string"))
    assert {tuple(r) for r in reports.slot_click_rate(facts).collect()} == {
        ("Low", 5, 2, 0.4), ("Better", 1, 1, 1.0)}


def test_quarantine(spark, tmp_path):
    """Made up: one row for each way in which an event is of no use."""
    when, event, url = dt.datetime(2025, 5, 20, 9, tzinfo=dt.timezone.utc), handworked.event, handworked.URL_A
    day = when.date()
    rows = [
        (None, "TagLoaded", None, None, day), (when, "TagLoaded", None, None, day),
        event("q1", when, None, "d", "v", url), event("q2", when, "AdRefresh", "d", "v", url),
        event("q3", when, "ProductImpressions", "d", "v", url),
        event("q4", when, "productimpressions", "d", "v", url, products=[(None, "b1", "1")]),
        event("q5", when, "ProductClick", "d", "v", url, click={"click": "c"}),
        (*event("q6", when, "ProductClick", "d", "v", url)[:3], None, day),
        (*event("q7", when, "MOUNTS", "d", "v", url)[:3], None, day), event("", when, "TagLoaded", "d", "v", url),
        *handworked.events_rows()]
    raw = handworked.raw_tables(spark, [*rows, rows[2]])
    found = quarantine.quarantine_feed(raw.events, str(tmp_path / "feed")).collect()
    assert {tuple(r) for r in found} == {
        (day, "no_time", 1), (day, "no_event_id", 1), (day, "unknown_event", 3), (day, "no_content", 4),
        (day, "usable", 7), (dt.date(2025, 5, 27), "usable", 5), (dt.date(2025, 5, 27), "no_event_id", 1)}
    stored = spark.read.parquet(str(tmp_path / "feed"))
    usable = quarantine.usable_events(stored).select(*raw.events.columns)
    whole, part = Warehouse(spark, raw), Warehouse(spark, type(raw)(
        events=usable, products=raw.products, campaigns=raw.campaigns, companies=raw.companies))
    for fact in FACT_DATES:
        assert sorted(map(repr, whole.table(fact).collect())) == sorted(map(repr, part.table(fact).collect()))


def test_erasing_devices_does_not_shuffle_the_facts(spark, tmp_path, monkeypatch):
    root, built = str(tmp_path / "star"), Warehouse(spark, handworked.raw_tables(spark))
    for name in DEVICE_TABLES:
        built.write(name, f"{root}/{name}")

    def shuffle(rows, column):
        raise AssertionError(f"rows are shuffled by {column}")

    monkeypatch.setattr(merge, "balanced", shuffle)
    found = erase_devices(spark, root, spark.createDataFrame([("d1",)], "device_id string")).collect()
    assert all(r.rows_erased > 0 for r in found)
    assert {r.table_name: r.rows_left for r in found} == {
        name: built.table(name).where("device_id != 'd1'").count() for name in DEVICE_TABLES}


def test_erased_devices_leave_no_trace(spark, sf0001, tmp_path):
    root = str(tmp_path / "star")
    counts = {r.table_name: r.row_count for r in build_star(spark, sf0001, root).collect()}
    ids = spark.read.parquet(f"{root}/dim_devices").where("device_id like '%7'").select("device_id")
    ids = spark.createDataFrame([*ids.collect(), ("nobody",), (None,)], "device_id string")
    kept = {name: spark.read.parquet(f"{root}/{name}").join(ids, "device_id", "left_anti").count()
            for name in DEVICE_TABLES}
    found = {r.table_name: (r.rows_erased, r.rows_left) for r in erase_devices(spark, root, ids).collect()}
    assert found == {name: (counts[name] - kept[name], kept[name]) for name in DEVICE_TABLES}
    assert sum(erased for erased, _ in found.values()) > 0
    gone = {r.device_id for r in ids.collect() if r.device_id}
    for path in {file.parent for file in (tmp_path / "star").rglob("*.parquet")}:
        text = "\n".join(spark.read.parquet(str(path)).selectExpr("to_json(struct(*))").toPandas().iloc[:, 0])
        assert not any(device in text for device in gone), path
    assert all(list((tmp_path / "star" / name).glob(f"{day}=*")) for name, day in FACT_DATES.items())
    again = {r.table_name: (r.rows_erased, r.rows_left) for r in erase_devices(spark, root, ids).collect()}
    assert again == {name: (0, kept[name]) for name in DEVICE_TABLES}
