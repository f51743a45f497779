"""Column rules: URL attributes, user-agent classes, parsing, keys, title case."""

import pytest
from pyspark.sql import functions as F

from adlytics.functions import (
    article_fields,
    browser_name,
    device_type,
    identity_key,
    os_type,
    parse_integer,
    parse_number,
    title_case,
)
from adlytics.plans.facts import visibility_category

URL_CASES = [
    ("x.example", "Home", "General", None),
    ("x.example/", "Home", "General", None),
    ("/news/story", "Home", "General", None),
    ("x.example/Life-Style//hair/top-tips/", "Life Style", "Hair", "Top Tips"),
    ("x.example/news/story/123456", "News", "Story", "Story"),
    ("x.example/news/story/12345", "News", "Story", "12345"),
    ("x.example/111111/222222/0a1b2c3d4e5f0a1b2c3d", "111111", "222222", "222222"),
    ("https://x.example/news/story", "X.Example", "News", "Story"),
    ("x.example/a/b/my_story.html?ref=x", "A", "B", "My_Story.Html?Ref=x"),
]

AGENT_CASES = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36", "Desktop", "Windows", "Chrome"),
    ("Mozilla/5.0 (iPhone) AppleWebKit/605.1 Mobile/15E148 Safari/604.1", "Desktop", "iOS", "Safari"),
    ("Mozilla/5.0 (iPad) AppleWebKit/605.1 CriOS/120.0 Mobile/15E148 Safari/604.1",
     "Tablet", "iPadOS", "Chrome"),
    ("Mozilla/5.0 (Linux; Android 14; wv) Chrome/120.0 Mobile Safari/537.36",
     "Desktop", "Android", "Android WebView"),
    ("Mozilla/5.0 (iPhone) AppleWebKit/605.1 Mobile/15E148", "Desktop", "iOS", "iOS WebView"),
    ("Dalvik/2.1.0 (Linux; U; Android 13)", "Mobile", "Android", "Unknown"),
    ("Opera/9.80 (Android; Opera Mobi/123)", "Mobile", "Android", "Opera"),
    ("Mozilla/5.0 (Macintosh) Firefox/121.0", "Desktop", "macOS", "Firefox"),
    ("Mozilla/5.0 (X11; Linux) Firefox/91.0 SeaMonkey/2.53", "Desktop", "Linux", "SeaMonkey"),
    ("Mozilla/5.0 (X11; Linux) Chromium/120.0 Chrome/120.0 Safari/537.36", "Desktop", "Linux", "Chromium"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 Edg/120.0", "Desktop", "Windows", "Edge"),
    ("", "Desktop", "Other/Unknown", "Unknown"),
]


def test_url_rules(spark):
    df = spark.createDataFrame([(u,) for u, *_ in URL_CASES], "url string")
    f = article_fields("url")
    got = {r.url: (r.s, r.ss, r.t) for r in
           df.select("url", f["section"].alias("s"), f["sub_section"].alias("ss"),
                     f["article_title"].alias("t")).collect()}
    for url, section, sub, title in URL_CASES:
        assert got[url] == (section, sub, title), url


def test_agent_rules(spark):
    df = spark.createDataFrame([(a,) for a, *_ in AGENT_CASES], "ua string")
    got = {r.ua: (r.d, r.o, r.b) for r in
           df.select("ua", device_type("ua").alias("d"), os_type("ua").alias("o"),
                     browser_name("ua").alias("b")).collect()}
    for ua, d, o, b in AGENT_CASES:
        assert got[ua] == (d, o, b), ua


@pytest.mark.parametrize("text,number,integer", [
    ("12.5", 12.5, None), ("12", 12.0, 12), (" 12.5 ", 12.5, None), ("n/a", None, None),
    ("", None, None), (None, None, None), ("-1", -1.0, -1), ("3.0", 3.0, None), ("x", None, None),
    ("+7", 7.0, 7), ("1e3", 1000.0, None), ("NaN", None, None), ("Infinity", None, None),
])
def test_parsing(spark, text, number, integer):
    r = spark.createDataFrame([(text,)], "t string").select(
        parse_number("t").alias("n"), parse_integer("t").alias("i")).first()
    assert (r.n, r.i) == (number, integer)


def test_identity_key_is_injective(spark):
    # Values chosen so that naive separator joins would collide.
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "x"), ("", "x"), ("~", "x"),
                                ("a|1:b", None), ("a", "1:b|~")], "u string, p string")
    keys = [r.k for r in df.select(identity_key("u", "p").alias("k")).collect()]
    assert len(set(keys)) == len(keys)
    again = [r.k for r in df.select(identity_key(F.col("u"), F.col("p")).alias("k")).collect()]
    assert keys == again


def test_title_case(spark):
    cases = {"hello world": "Hello World", "o'neil-smith": "O'neil-Smith", "ÉCOLE été": "École Été",
             "a.b_c": "A.B_C", "12ab cd": "12ab Cd", "": "", "x  y": "X  Y"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()}
    assert got == cases


def test_visibility(spark):
    df = spark.createDataFrame([(i,) for i in [-1, 0, 1, 2, 3, 4, 10, 11, None]], "i bigint")
    got = [r.v for r in df.select(visibility_category("i").alias("v")).collect()]
    assert got == ["Better"] * 3 + ["High Visibility"] * 2 + ["Medium Visibility"] * 2 + ["Low"] * 2


def test_url_normalisation_option(spark):
    df = spark.createDataFrame([("https://x.example/news/story?ref=a#top",)], "url string")
    f = article_fields("url", normalize=True)
    r = df.select(f["section"].alias("s"), f["sub_section"].alias("ss"), f["article_title"].alias("t")).first()
    assert (r.s, r.ss, r.t) == ("News", "Story", "Story")


def test_mobile_matching_option(spark):
    ua = "Mozilla/5.0 (iPhone) AppleWebKit/605.1 Mobile/15E148 Safari/604.1"
    df = spark.createDataFrame([(ua,), ("Opera/9.80 (Android; Opera Mobi/123)",), ("Dalvik/2.1.0",)], "ua string")
    got = [r.d for r in df.select(device_type("ua", match_mobile=True).alias("d")).collect()]
    assert got == ["Mobile", "Mobile", "Mobile"]
    default = [r.d for r in df.select(device_type("ua").alias("d")).collect()]
    assert default == ["Desktop", "Mobile", "Mobile"]
