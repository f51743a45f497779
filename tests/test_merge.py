"""Keyed merges read, compare and rewrite only what a batch changes."""

import datetime as dt

import pytest

from adlytics.operators import key_index, merge
from adlytics.operators.key_index import files_by_partition, with_hashes
from adlytics.operators.writes import write_table
from adlytics.session import scratch_path

SCHEMA = "key string, d date, v int, w int, slots array<struct<a:string,b:string>>"
DAYS = [dt.date(2025, 5, n) for n in range(1, 6)]


def _frame(spark, rows):
    return spark.createDataFrame([(*row, *[None] * (5 - len(row))) for row in rows], SCHEMA)


def _files(spark, path):
    return files_by_partition(spark.read.parquet(path))


def _rows(spark, path):
    return sorted((r.key, r.d, r.v, r.w) for r in spark.read.parquet(path).collect())


@pytest.fixture
def target(spark):
    path = scratch_path(spark, "test-merge")
    merge.merge_upsert(spark, path, _frame(spark, [
        ("a", DAYS[0], 1), ("b", DAYS[0], 1), ("c", DAYS[1], 1), ("d", DAYS[2], 1), ("n", None, 1)]),
        "key", "d")
    return path


def test_only_partitions_with_changes_are_written(spark, target):
    before = _files(spark, target)
    # "a" moves to another day, "c" is as stored, "e" is new.
    batch = _frame(spark, [("a", DAYS[3], 2), ("c", DAYS[1], 1), ("e", DAYS[3], 1)])
    assert merge.merge_upsert(spark, target, batch, "key", "d") == {"partitions": 2, "created": False}
    after = _files(spark, target)
    assert {name for name in after if after[name] != before.get(name)} == {str(DAYS[0]), str(DAYS[3])}
    assert [row[0] for row in _rows(spark, target)] == ["a", "b", "c", "d", "e", "n"]
    assert merge.merge_upsert(spark, target, batch, "key", "d")["partitions"] == 0
    assert _files(spark, target) == after


def test_merges_by_version_compare_only_keys_and_versions(spark, monkeypatch):
    path, hashed, hashes = scratch_path(spark, "test-versions"), [], key_index.with_hashes

    def recorded(rows, key, columns=None):
        hashed.append(columns)
        return hashes(rows, key, columns)

    monkeypatch.setattr(key_index, "with_hashes", recorded)
    for rows in [[("a", DAYS[0], 2, 1), ("b", DAYS[0], 2, 1)],
                 [("a", DAYS[1], 3, 2), ("b", DAYS[0], 2, 9), ("c", DAYS[1], 1, 1)],
                 [("a", DAYS[0], 1, 9), ("c", DAYS[2], 2, 2)]]:
        merge.merge_upsert(spark, path, _frame(spark, rows), "key", "d", newer_col="v", keys_unique=True)
    assert _rows(spark, path) == [("a", DAYS[1], 3, 2), ("b", DAYS[0], 2, 1), ("c", DAYS[2], 2, 2)]
    assert hashed == [["key", "d", "v"]] * 2


def test_other_partitions_are_not_read(spark, target):
    merge.merge_upsert(spark, target, _frame(spark, [("a", DAYS[0], 2)]), "key", "d")
    merge.merge_upsert(spark, target, _frame(spark, [("a", DAYS[0], 3)]), "key", "d")
    # Days 2 and 3 are in the index by now.  Unreadable files there would end a merge that reads them.
    for day in DAYS[1:3]:
        for path in spark.read.parquet(target).where(f"d = '{day}'").inputFiles():
            if f"d={day}" in path:
                with open(path.removeprefix("file://"), "wb") as file:
                    file.write(b"not a table")
    merge.merge_upsert(spark, target, _frame(spark, [("a", DAYS[4], 4), ("x", DAYS[0], 1)]), "key", "d")
    found = spark.read.schema(SCHEMA).parquet(target).where(f"d in ('{DAYS[0]}', '{DAYS[4]}')")
    assert sorted((r.key, r.v) for r in found.collect()) == [("a", 4), ("b", 1), ("x", 1)]


def test_tables_written_otherwise_are_indexed_anew(spark, target):
    write_table(_frame(spark, [("a", DAYS[1], 5), ("c", DAYS[1], 1), ("c", DAYS[2], 1)]), target, "d")
    # The stored copies of "c" become one; what the first table held is forgotten.
    merge.merge_upsert(spark, target, _frame(spark, [("b", DAYS[0], 1), ("c", DAYS[1], 1)]), "key", "d")
    assert _rows(spark, target) == [("a", DAYS[1], 5, None), ("b", DAYS[0], 1, None), ("c", DAYS[1], 1, None)]


def test_emptied_and_null_partitions(spark, target):
    merge.merge_upsert(spark, target, _frame(spark, [("c", DAYS[0], 1), ("n", DAYS[0], 1)]), "key", "d")
    merge.merge_upsert(spark, target, _frame(spark, [("c", DAYS[1], 1), ("m", None, 1)]), "key", "d")
    assert sorted((r.key, r.d) for r in spark.read.parquet(target).where("key in ('c', 'n')").collect()) == [
        ("c", DAYS[1]), ("n", DAYS[0])]
    assert [r.key for r in spark.read.parquet(target).where("d is null").collect()] == ["m"]


def test_a_value_in_another_column_is_a_change(spark):
    rows = _frame(spark, [("a", DAYS[0], 1, None), ("a", DAYS[0], None, 1),
                          ("a", DAYS[0], 1, None, [("x", None)]), ("a", DAYS[0], 1, None, [(None, "x")]),
                          ("a", DAYS[0], 1, None, [])])
    assert with_hashes(rows, "key").select("row_hash").distinct().count() == 5
