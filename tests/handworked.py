"""A small hand-worked warehouse: every row here is made up for the tests.

One publisher on ``WWW.News.example``, two articles, two devices plus a missing
one, replays, a repeated product in a list, a null image id and an event without
an id.  Expected results were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from adlytics.sources import schemas
from adlytics.sources.readers import RawTables

UA0 = "Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36"
URL_A = "news.example/life/hair/curly-tips"
URL_B = "news.example/sport/big-match/1234567"


def _ts(day: int, hh: int, mm: int) -> dt.datetime:
    return dt.datetime(2025, 5, day, hh, mm, tzinfo=dt.timezone.utc)


def event(eid, when, name, did, pvid, url, mounts=None, products=None, click=None,
          file_day=None, publisher=1, domain="WWW.News.example", ua=UA0):
    click = click or {}
    data = {
        "brand_id": click.get("brand"), "click_id": click.get("click"), "image_id": click.get("image"),
        "product_id": click.get("product"), "product_image_url": None, "product_name": None,
        "product_price": click.get("price"), "product_url": None,
        "mounts": None if mounts is None else [{"image_id": i, "mount_index": m} for i, m in mounts],
        "products": None if products is None else [
            {"product_id": p, "brand_id": b, "product_name": f"shown {p}", "product_price": price,
             "product_url": None, "product_image_url": None} for p, b, price in products],
    }
    ctx = {"eid": eid, "did": did, "domain": domain, "publisher_id": publisher, "pvid": pvid,
           "ua": ua, "url": url}
    return (when, name, ctx, data, file_day or when.date())


def events_rows():
    return [
        event("e1", _ts(20, 10, 0), "TagLoaded", "d1", "v1", URL_A),
        event("e1", _ts(20, 10, 5), "TagLoaded", "d1", "v1", URL_A),
        event("e2", _ts(20, 10, 6), "Mounts", "d1", "v1", URL_A,
              mounts=[("i1", "0"), ("i1", "0"), ("i2", "3"), ("i3", "11"), (None, "4")]),
        event("e3", _ts(20, 10, 7), "ProductImpressions", "d1", "v1", URL_A,
              products=[("p1", "b1", "99"), ("p1", "b1", "99"), ("p2", "b1", " 50.5 ")]),
        event("e4", _ts(20, 10, 8), "ProductClick", "d1", "v1", URL_A,
              click={"click": "c1", "product": "p2", "brand": "b1", "price": "50"}),
        event("e5", _ts(27, 9, 0), "TagLoaded", "d2", "v2", URL_A),
        event("e6", _ts(27, 9, 1), "ProductImpressions", None, "v2", URL_A,
              products=[("p1", "b1", "n/a"), ("p3", "b2", "80")]),
        event("e7", _ts(27, 9, 2), "ProductClick", "d2", "v2", URL_A,
              click={"click": "c2", "product": "p1", "brand": "b1", "price": "75"}),
        event("e8", _ts(27, 9, 3), "ProductClick", "d2", "v2", URL_A,
              click={"click": "c3", "product": "p3", "brand": "b0", "price": None}),
        event("e9", _ts(27, 11, 0), "Mounts", "d2", "v3", URL_B, mounts=[]),
        event(None, _ts(27, 12, 0), "TagLoaded", "d2", "v4", URL_B),
    ]


def products_rows():
    c = dt.datetime(2024, 1, 1)
    return [
        ("p1", "b1", "s1", "Desk", None, None, 100.0, 75.0, c),
        ("p2", "b1", "s2", "Lamp", None, None, 50.0, None, c),
        ("p3", "b2", "s3", "Skirt", None, None, 80.0, 100.0, c),
        ("p4", "b2", "s4", "Sample", None, None, 0.0, 0.0, c),
        (None, "b2", "s5", "Ghost", None, None, 1.0, None, c),
    ]


def campaigns_rows():
    d1, d15 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 15)
    return [
        (1, "b1", "Spring v1", "CPC", 0.0, None, None, "acme", "ACME.example", d1, d1, d15, False),
        (1, "b1", "Spring v2", "cpc", -1.0, None, None, "acme", "acme.example", d1, d15, None, True),
        (2, "b2", None, None, None, "2.5", None, "beta shop", "beta.example", d1, d1, None, True),
        (3, "b3", "Mixed", None, 0.5, "3", None, None, None, d1, d1, None, True),
        (4, "b3", "Junk rate", None, None, "n/a", 0.1, None, None, d1, d1, None, True),
        (5, "b4", "Too high", "CPA", None, None, 1.5, "gamma", "gamma.example", d1, d1, None, True),
        (6, "b4", "Inferred", None, None, None, 1.5, "gamma", "gamma.example", d1, d1, None, False),
        (7, None, "No brand", "CPC", 1.0, None, None, None, None, d1, d1, None, True),
    ]


def companies_rows():
    return [("news.example", "News Co"), ("acme.example", "Acme Group"), ("style.example", " Style")]


def raw_tables(spark: SparkSession, events=None) -> RawTables:
    return RawTables(
        events=spark.createDataFrame(events if events is not None else events_rows(), schemas.EVENTS),
        products=spark.createDataFrame(products_rows(), schemas.PRODUCTS),
        campaigns=spark.createDataFrame(campaigns_rows(), schemas.CAMPAIGNS),
        companies=spark.createDataFrame(companies_rows(), schemas.COMPANIES),
    )
