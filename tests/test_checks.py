"""Quality checks count the violations that DuckDB finds with plain SQL."""

import duckdb
import pytest

from adlytics import jobs
from adlytics.plans.warehouse import Warehouse

RAW_EVENT_COUNTS = {
    "not_null_event_created_at": "SELECT count(*) FROM ad_events WHERE event_created_at IS NULL",
    "not_null_event_name": "SELECT count(*) FROM ad_events WHERE event_name IS NULL",
    "not_null_event_context": "SELECT count(*) FROM ad_events WHERE event_context IS NULL",
    "accepted_event_name": "SELECT count(*) FROM ad_events WHERE event_name IS NOT NULL AND event_name "
                           "NOT IN ('TagLoaded', 'Mounts', 'ProductImpressions', 'ProductClick')",
    "unique_event_id": ("SELECT count(*) FROM (SELECT event_id FROM stg_events "
                                 "GROUP BY event_id HAVING count(*) > 1)"),
    "staged_accepted_event_name": ("SELECT count(*) FROM stg_events WHERE event_name NOT IN "
        "('TagLoaded', 'Mounts', 'ProductImpressions', 'ProductClick')"),
}

CATALOG_COUNTS = {
    "products_not_null_id": "SELECT count(*) FROM product_catalog WHERE id IS NULL",
    "products_unique_id": "SELECT count(*) FROM (SELECT id FROM product_catalog WHERE id IS NOT NULL "
                          "GROUP BY id HAVING count(*) > 1)",
    "campaigns_accepted_type": "SELECT count(*) FROM campaign_versions WHERE product_type NOT IN "
                               "('CPC', 'CPM', 'CPA')",
    "stg_products_sale_le_price": ("SELECT count(*) FROM stg_products WHERE sale_price > price"),
    "stg_campaigns_unique_id_valid_from": ("SELECT count(*) FROM (SELECT campaign_id, valid_from FROM stg_campaigns "
        "GROUP BY ALL HAVING count(*) > 1)"),
    "stg_campaigns_cpm_rate": ("SELECT count(*) FROM stg_campaigns WHERE product_type = 'CPM' AND cmp_rate <= 0"),
}


@pytest.fixture(scope="module")
def duck(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["ad_events", "product_catalog", "campaign_versions", "company_names"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    wh = Warehouse.from_dir(spark, sf001)
    for t in ["stg_events", "stg_products", "stg_campaigns", "dim_articles", "dim_products",
              "dim_publishers", "fact_tagloads", "fact_mounts", "fact_impressions", "fact_clicks"]:
        con.register(t, wh.table(t).toArrow())
    return con


def test_raw_event_checks(spark, sf001, duck):
    got = {r.check_name: (r.failures, r.status) for r in jobs.raw_event_checks(spark, sf001).collect()}
    assert set(got) == set(RAW_EVENT_COUNTS)
    for name, sql in RAW_EVENT_COUNTS.items():
        n = duck.sql(sql).fetchall()[0][0]
        assert got[name] == (n, "pass" if n == 0 else "fail"), name


def test_catalog_checks(spark, sf001, duck):
    rows = jobs.catalog_checks(spark, sf001).collect()
    assert len(rows) == 11
    got = {r.check_name: (r.severity, r.failures, r.status) for r in rows}
    for name, sql in CATALOG_COUNTS.items():
        n = duck.sql(sql).fetchall()[0][0]
        assert got[name][1] == n, name
    assert got["campaigns_accepted_type"][0] == "warn"
    assert got["campaigns_accepted_type"][2] == ("warn" if got["campaigns_accepted_type"][1] else "pass")


def test_orphan_references(spark, sf001, duck):
    rows = jobs.orphan_references(spark, sf001).collect()
    assert len(rows) == 10
    got = {(r.fact_table, r.column_name): r.failures for r in rows}
    for (fact, col), n in got.items():
        dim = {"article_key": "dim_articles", "product_id": "dim_products",
               "publisher_id": "dim_publishers"}[col]
        expected = duck.sql((f"SELECT count(*) FROM {fact} f WHERE f.{col} IS NOT NULL AND f.{col} NOT IN "
            f"(SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)")).fetchall()[0][0]
        assert n == expected, (fact, col)


def test_quality_report_shape(spark, sf0001):
    rows = jobs.quality_report(spark, sf0001).collect()
    assert len(rows) >= 130
    assert {r.status for r in rows} <= {"pass", "fail", "warn"}
    assert all(r.failures >= 0 for r in rows)
