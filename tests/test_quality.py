"""Planted faults of every kind of check are counted; each table is written once."""

import datetime as dt

import pytest

from adlytics.operators import checks as ck
from adlytics.plans.warehouse import Warehouse
from tests import handworked

WHEN = dt.datetime(2025, 5, 21, 9, tzinfo=dt.timezone.utc)


def _faulty_events():
    """The hand-worked events and, made up, some that break one rule each."""
    event, url = handworked.event, handworked.URL_A
    return [
        *handworked.events_rows(),
        event("f1", WHEN, None, "d1", "v1", url),                                  # no name
        event("f2", WHEN, "AdRefresh", "d1", "v1", url),                           # unknown name
        (None, "TagLoaded", None, None, WHEN.date()),                              # no time, no context
        event("f3", WHEN, "TagLoaded", "d1", "v1", None, publisher=7, domain="other.example"),
        event("f4", WHEN, "ProductClick", "d1", "v1", url,                         # unknown product
              click={"click": "c1", "product": "p9", "brand": "b1", "price": "5"}),
        event("f5", WHEN, "Mounts", "d1", "v1", url, mounts=[("i9", "x"), ("i9", "y")]),
    ]


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, handworked.raw_tables(spark, _faulty_events()))


def test_rows_of_one_value_are_spread(spark):
    """A publisher with most rows does not end up in one task, whether it is known or not."""
    from pyspark.sql import functions as F

    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in off}
    child = spark.range(0, 4000, 1, 4).select(F.when(F.col("id") % 10 > 0, "hot").otherwise("known").alias("p"))
    parent = spark.createDataFrame([("known",)], "p string")
    try:
        for name, value in off.items():
            spark.conf.set(name, value)
        found = ck.orphans(child, "p", parent, "p")
        per_task = [r[0] for r in found.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(per_task) == 3600 and max(per_task) < 1800
