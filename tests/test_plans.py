"""Physical plans: no row-at-a-time Python, no Cartesian products, filters reach the scan."""

import pytest

from marketlens import jobs, session

PLAN_CHECKED = [
    "weekly_store_kpis", "order_ledger", "order_ledger_all_states", "ops_daily", "top_items_weekly",
    "customer_mix_weekly", "store_outages", "search_demand_quarterly", "network_kpis", "promo_weekly",
    "ad_attribution_weekly", "campaign_weekly",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plan_has_no_python_udf_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_date_filter_reaches_scan(spark, sf001):
    plan = _plan(jobs.ops_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), GreaterThanOrEqual(snapshot_date" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.availability_daily(spark, sf001))
    assert "ReadSchema: struct<store_id:bigint,snapshot_date:date,availability:decimal(12,6)" in plan
    assert "rating_30d" not in plan


@pytest.mark.parametrize("name", ["order_ledger", "ledger_totals", "weekly_revenue_compensated"])
def test_date_filter_reaches_the_money_scan(spark, sf001, name):
    scans = [line for line in jobs_plan(spark, sf001, name).splitlines() if "order_money.parquet" in line]
    assert scans and all("GreaterThanOrEqual(order_date" in line for line in scans)


WINDOWED = [
    "weekly_store_kpis", "weekly_revenue", "weekly_revenue_compensated", "order_ledger", "order_ledger_all_states", "order_ledger_compensated",
    "subscription_fee_flags", "ledger_breakdowns", "ledger_totals", "filter_orders", "cancelled_orders", "complaint_orders", "complaint_narratives",
    "ops_effective", "store_directory", "period_axis", "network_kpis", "ops_trend", "revenue_summary", "monthly_store_kpis", "monthly_revenue",
    "period_change", "kpi_alerts", "top_items_weekly", "top_items_monthly", "promo_weekly", "promo_penetration",
    "promo_leaderboard", "campaign_spend_trend", "ad_attribution_weekly", "ad_roas_weekly", "advertiser_summary", "ad_roas_totals", "store_window_totals",
]


@pytest.mark.parametrize("name", WINDOWED)
def test_date_filter_reaches_the_order_scan(spark, sf001, name):
    scans = [line for line in jobs_plan(spark, sf001, name).splitlines() if "order_facts.parquet" in line]
    assert scans and all("GreaterThanOrEqual(order_date" in line for line in scans)


def test_operations_read_store_days_once(spark, sf001):
    for name in ("ops_weekly", "ops_effective", "store_scorecard"):
        assert jobs_plan(spark, sf001, name).count("store_days.parquet") == 1, name


@pytest.mark.parametrize("name", ["store_scorecard", "partner_week_digest", "promo_uplift_weekly"])
def test_order_versions_are_reduced_once_and_stored(spark, sf001, name, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "stored", lambda df, name: written.append(_plan(df)) or session.stored(df, name))
    assert "order_facts.parquet" not in jobs_plan(spark, sf001, name)
    assert sum(plan.count("order_facts.parquet") for plan in written) == 1


def jobs_plan(spark, data_dir, name) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return _plan(getattr(jobs, name)(spark, data_dir))
