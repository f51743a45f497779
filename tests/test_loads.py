"""Incremental fact loads and the campaign history, checked against brute-force replays."""

import datetime as dt

import pytest

from adlytics.operators import merge as mg
from adlytics.operators.scd import ExtractConflict
from adlytics.plans import snapshot
from adlytics.plans.warehouse import Warehouse
from adlytics.session import scratch_path
from adlytics.sources import schemas
from adlytics.sources.readers import table_path


def test_repeated_merge_key_is_rejected(spark):
    target = scratch_path(spark, "test-reject")
    df = spark.createDataFrame([("k", dt.date(2025, 5, 1), 1), ("k", dt.date(2025, 5, 1), 2)],
                               "key string, d date, v int")
    with pytest.raises(mg.MergeKeyConflict):
        mg.merge_upsert(spark, target, df, "key", "d")
    assert mg.latest_value(spark, target, "d") is None


def test_newer_copy_wins(spark):
    target = scratch_path(spark, "test-newer")
    schema = "key string, d date, ts int"
    mg.merge_upsert(spark, target, spark.createDataFrame([("a", dt.date(2025, 5, 1), 5)], schema),
                    "key", "d", newer_col="ts")
    mg.merge_upsert(spark, target, spark.createDataFrame([("a", dt.date(2025, 5, 2), 3)], schema),
                    "key", "d", newer_col="ts")
    assert [tuple(r) for r in spark.read.parquet(target).select("key", "ts").collect()] == [("a", 5)]
    mg.merge_upsert(spark, target, spark.createDataFrame([("a", dt.date(2025, 5, 2), 7)], schema),
                    "key", "d", newer_col="ts")
    got = [tuple(r) for r in spark.read.parquet(target).select("key", "ts", "d").collect()]
    assert got == [("a", 7, dt.date(2025, 5, 2))]


def _dump(spark, path, rows):
    spark.createDataFrame(rows, schemas.CAMPAIGN_DUMPS).write.mode("overwrite").parquet(path)


def test_campaign_history(spark):
    # Extract rows made up for the test.
    t1, t2, t3 = (dt.datetime(2025, 5, d, 6, 0) for d in (1, 2, 3))
    rows = [
        (t1, 1, "b1", "Spring", "Acme", "acme.example"),
        (t1, 2, "b2", "Summer", "Beta", "beta.example"),
        (t1, 2, "b2", "Summer", "Beta", "beta.example"),
        (t2, 1, "b9", "Spring", "Acme", "acme.example"),
        (t2, 2, "b2", "Summer", None, "beta.example"),
        (t2, 3, "b3", "Autumn", "Gamma", None),
        (t3, 2, "b2", "Summer", None, "beta.example"),
    ]
    dumps = scratch_path(spark, "test-dumps")
    _dump(spark, dumps, rows)
    log = scratch_path(spark, "test-history")
    snapshot.run_snapshots(spark, dumps, log)
    hist = {(r.campaign_id, r.company_name, r.brand_id, r.valid_from, r.valid_to)
            for r in snapshot.read_history(spark, log).collect()}
    assert hist == {
        ("1", "Acme", "b1", t1, None),
        ("2", None, "b2", t2, None),
        ("2", "Beta", "b2", t1, t2),
        ("3", "Gamma", "b3", t2, None),
    }
    # Resuming skips the runs already logged and leaves the history as it was.
    results = snapshot.run_snapshots(spark, dumps, log)
    assert [r.get("applied") for r in results[:2]] == [False, False]
    again = {(r.campaign_id, r.company_name, r.brand_id, r.valid_from, r.valid_to)
             for r in snapshot.read_history(spark, log).collect()}
    assert again == hist


def test_conflicting_extract_fails(spark):
    t1 = dt.datetime(2025, 5, 1, 6, 0)
    dumps = scratch_path(spark, "test-dumps")
    _dump(spark, dumps, [(t1, 1, "b1", "A", "X", None), (t1, 1, "b1", "B", "X", None)])
    log = scratch_path(spark, "test-history")
    results = snapshot.run_snapshots(spark, dumps, log)
    assert "rejected" in results[0]
    from adlytics.operators import scd
    with pytest.raises(ExtractConflict):
        extract = snapshot.extract_rows(spark.read.parquet(dumps))
        scd.apply_run(spark, log, extract, "campaign_id", snapshot.CHECKED, snapshot.CARRIED, t1)


def _history_by_hand(rows):
    """SCD2 over extracts in time order, with a dict of open versions."""
    by_run: dict = {}
    for r in rows:
        if r.id is not None:
            by_run.setdefault(r.dumped_at, set()).add(
                (str(r.id), r.name, r.company_name, r.brand_id))
    open_versions: dict = {}
    history = []
    for as_of in sorted(by_run):
        extract = by_run[as_of]
        ids = [e[0] for e in extract]
        if len(ids) != len(set(ids)):
            continue
        for cid, name, company, brand in sorted(extract, key=repr):
            current = open_versions.get(cid)
            if current is not None and (current["campaign_name"], current["company_name"]) == (name, company):
                continue
            if current is not None:
                current["valid_to"] = as_of
            new = {"campaign_id": cid, "campaign_name": name, "company_name": company,
                   "brand_id": brand, "valid_from": as_of, "valid_to": None}
            history.append(new)
            open_versions[cid] = new
    return {tuple(h.values()) for h in history}


def test_campaign_history_matches_hand_replay(spark, sf0001):
    dumps = table_path(sf0001, "campaign_dumps")
    log = scratch_path(spark, "test-history")
    snapshot.run_snapshots(spark, dumps, log)
    got = {(r.campaign_id, r.campaign_name, r.company_name, r.brand_id, r.valid_from, r.valid_to)
           for r in snapshot.read_history(spark, log).collect()}
    expected = _history_by_hand(spark.read.parquet(dumps).collect())
    assert got == expected
    hist = snapshot.read_history(spark, log)
    assert hist.where("valid_to is null").groupBy("campaign_id").count().where("count > 1").count() == 0


def test_full_build_writes_the_star_tables(spark, sf0001):
    from adlytics import jobs
    from adlytics.plans.warehouse import STAR_TABLES
    counts = {r.table_name: r.row_count for r in jobs.full_build(spark, sf0001).collect()}
    assert set(counts) == set(STAR_TABLES)
    wh = Warehouse.from_dir(spark, sf0001)
    for name in STAR_TABLES:
        assert counts[name] == wh.table(name).count(), name
