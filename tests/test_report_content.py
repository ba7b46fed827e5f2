"""What the chain, store, advertising and search reports write, compared with the queries behind them."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import chain_report
from marketlens.sources.tables import Tables, current_orders
from tests.conftest import data_root
from tests.rows import table

RUNNING_WEEK = "2026-02-09"


def _sections(docs):
    """(section, partner, period) -> rows of the section."""
    found = {}
    for d in docs.collect():
        for name, rows in json.loads(d.document).items():
            found[name, d.partner_id, str(d.period) if d.period else None] = rows or []
    return found


@pytest.fixture(scope="module")
def extended(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("extended"))
    return _sections(chain_report.chain_report(Tables(spark, sf0001), "extended", base)), base


def test_report_sections_agree_with_the_queries(spark, sf0001, tmp_path):
    for preset, query, section in (("basic", jobs.network_kpis, "network_kpis"), ("yearly", jobs.campaign_summary, "campaigns")):
        sections = _sections(chain_report.chain_report(Tables(spark, sf0001), preset, str(tmp_path / preset)))
        rows = [row for (name, _, _), found in sections.items() if name == section for row in found]
        expected = query(spark, sf0001)
        if preset == "yearly":
            assert len(rows) == expected.count()
        else:
            assert sum(r["orders"] for r in rows) == chain_report.network.network_kpis(
                chain_report.order_ops.weekly_store_kpis(current_orders(Tables(spark, sf0001).order_facts)), Tables(spark, sf0001).stores).agg(F.sum("orders")).first()[0]


def test_advertising_documents_cover_one_zone_each(spark):
    data = os.path.join(data_root(), "sf0.1")  # the smaller copies have no advertiser in the default country
    docs = jobs.advertising_report(spark, data).collect()
    found = []
    for d in docs:
        for row in json.loads(d.document)["advertisers"] or []:
            found.append((d.city_name, d.zone, row["store_id"], row["rank"]))
    expected = [(r.city_name, r.zone, r.store_id, r.rank) for r in jobs.advertiser_ranking(spark, data).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected)) and len(found) > 0
    rolled = [row for d in docs for row in json.loads(d.document)["portfolio"] or []]
    assert len(rolled) == jobs.ad_portfolio_rollup(spark, data).count()


def test_search_overview_has_a_row_for_each_brand(spark, sf001):
    pages = jobs.search_demand_report(spark, sf001).collect()
    quarters = {}
    for r in jobs.search_demand_quarterly(spark, sf001).collect():
        quarters.setdefault(r.brand, []).append((str(r.quarter_start), r.searches))
    for kind in ("overview", None):
        own = {p.brand: json.loads(p.document) for p in pages if p.page == (kind or p.brand)}
        assert {b: [(q["quarter_start"], q["searches"]) for q in d["quarters"]] for b, d in own.items()} == {b: sorted(q) for b, q in quarters.items()}


def test_cohort_export_holds_every_section(spark, sf001):
    lines = jobs.promo_cohort_export(spark, sf001).groupBy("section").count().collect()
    counts = {r.section: r["count"] for r in lines}
    assert counts["stores"] == jobs.cohort_stores(spark, sf001).count()
    assert counts["traits"] == jobs.cohort_sizes(spark, sf001).count()
    assert counts.get("deal_orders", 0) == jobs.deal_orders(spark, sf001).count()


def test_number_of_report_files_does_not_follow_the_number_of_partners(spark, tmp_path):
    day = dt.date(2026, 2, 3)
    when = dt.datetime.combine(day, dt.time(12))
    ids = range(1, 61)
    rows = {
        "stores": [{"store_id": k, "store_name": "s", "partner_id": k, "status": "active"} for k in ids],
        "order_facts": [{"order_id": k, "store_id": k, "order_date": day, "state": "delivered" if k % 2 else "failed", "created_ts": when, "updated_ts": when} for k in ids],
        "order_money": [{"order_id": k, "order_date": day} for k in ids],
        "order_details": [{"order_id": k, "is_bad": True} for k in ids],
    }
    for name in ("stores", "order_facts", "order_money", "order_details", "basket_items", "redemptions", "store_days", "availability_log", "code_labels"):
        table(spark, name, rows.get(name, [])).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    for preset in ("basic", "extended", "yearly"):
        out = tmp_path / preset
        docs = chain_report.chain_report(Tables(spark, str(tmp_path / "in")), preset, str(out))
        assert {d.partner_id for d in docs.collect()} >= {k for k in ids if k % 2}
        for name in ("documents", "ledger", "complaints", "cancelled"):
            assert len(list(out.glob(f"run-*/{name}/**/part-*"))) < 30
