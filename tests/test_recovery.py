"""Stopped writes lose nothing, and catalogues arrive as standard CSV."""

import datetime as dt

import pytest

from adlytics.operators import merge, scd
from adlytics.session import scratch_path
from adlytics.sources.readers import read_products

SCHEMA = "key string, d date, v int"
DAYS = [dt.date(2025, 5, n) for n in (1, 2, 3)]


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("key", "d", "v").collect())


def test_merge_stopped_while_replacing_partitions(spark, monkeypatch):
    target = scratch_path(spark, "test-stopped")
    merge.merge_upsert(spark, target, spark.createDataFrame(
        [("a", DAYS[0], 1), ("b", DAYS[0], 1), ("c", DAYS[1], 1)], SCHEMA), "key", "d")
    batch = spark.createDataFrame([("a", DAYS[2], 2), ("c", DAYS[1], 2)], SCHEMA)

    def stop(*args):
        # What a stop in the middle can leave: a partition is gone, its new rows not yet there.
        merge.delete_own_path(spark, f"{target}/d={DAYS[0]}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(merge, "_replace_partitions", stop)
        with pytest.raises(RuntimeError):
            merge.merge_upsert(spark, target, batch, "key", "d")
    assert merge.latest_value(spark, target, "d") == DAYS[2]
    assert _rows(spark, target) == [("a", DAYS[2], 2), ("b", DAYS[0], 1), ("c", DAYS[1], 2)]


def test_first_load_stopped_while_partitions_are_moved(spark, monkeypatch):
    target = scratch_path(spark, "test-stopped-first")
    batch = spark.createDataFrame([("a", DAYS[0], 1), ("b", DAYS[1], 1), ("c", DAYS[2], 1)], SCHEMA)
    move, moved = merge.move_folder, []

    def move_one(*args):
        if moved:
            raise RuntimeError("stopped")
        moved.append(args)
        move(*args)

    with monkeypatch.context() as patch:
        patch.setattr(merge, "move_folder", move_one)
        with pytest.raises(RuntimeError):
            merge.merge_upsert(spark, target, batch, "key", "d", keys_unique=True)
    assert len(_rows(spark, target)) == 1
    assert merge.latest_value(spark, target, "d") == DAYS[2]
    assert _rows(spark, target) == [("a", DAYS[0], 1), ("b", DAYS[1], 1), ("c", DAYS[2], 1)]


def test_history_run_without_marker_is_written_again(spark, monkeypatch):
    log = scratch_path(spark, "test-history")
    extracts = [spark.createDataFrame([(1, name, "x")], "id int, name string, extra string")
                for name in ("old", "new")]
    times = [dt.datetime(2025, 5, n, 6) for n in (1, 2)]
    assert scd.apply_run(spark, log, extracts[0], "id", ["name"], ["extra"], times[0])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(scd, "write_text", stop)
        with pytest.raises(RuntimeError):
            scd.apply_run(spark, log, extracts[1], "id", ["name"], ["extra"], times[1])
    assert [r["name"] for r in scd.history(scd.applied_log(spark, log)).collect()] == ["old"]
    assert scd.apply_run(spark, log, extracts[1], "id", ["name"], ["extra"], times[1])
    found = scd.history(scd.applied_log(spark, log)).collect()
    assert {(r["name"], r["valid_to"]) for r in found} == {("old", times[1]), ("new", None)}


def test_csv_with_quotes_commas_and_line_breaks(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        'name,price,id\n"Say ""hi"", now",2.5,1\n"two\nlines", 3,2\n', encoding="utf-8")
    rows = read_products(spark, str(tmp_path), fmt="csv").select("id", "name", "price").collect()
    assert [tuple(r) for r in rows] == [("1", 'Say "hi", now', 2.5), ("2", "two\nlines", 3.0)]
