"""Tables with a row for each order are never sent whole to every task, however small Spark takes them for."""

import pytest

from marketlens import jobs
from marketlens.sources.tables import SCHEMAS
from tests.rows import table

NAMES = ["ad_attribution_weekly", "ad_roas_totals", "order_ledger_compensated", "weekly_revenue_compensated", "order_money_audit",
         "complaint_orders", "cancelled_orders", "incident_report", "top_items_weekly", "items_bought_together", "promo_weekly", "promo_penetration"]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in SCHEMAS:
        table(spark, name, []).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_orders_are_joined_by_shuffle(spark, empty_tables, name):
    plan = getattr(jobs, name)(spark, empty_tables)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [order_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
