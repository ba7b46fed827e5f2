"""Orders and money stored in equal buckets are joined where they lie."""

import pytest

from marketlens import jobs
from marketlens.sources.tables import Tables, save_by_order


@pytest.fixture(scope="module")
def bucketed(spark, sf001, tmp_path_factory):
    spark.sql(f"CREATE DATABASE by_order LOCATION '{tmp_path_factory.mktemp('by_order')}'")
    save_by_order(Tables(spark, sf001), "by_order", 4)
    yield f"catalog:by_order:{sf001}"
    spark.sql("DROP DATABASE by_order CASCADE")


@pytest.mark.parametrize("name", ["order_ledger", "order_ledger_all_states", "ledger_breakdowns", "weekly_revenue_compensated", "ledger_totals"])
def test_no_shuffle_up_to_the_join(spark, sf001, bucketed, name):
    job = getattr(jobs, name)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # at this size, Spark would broadcast the money
    try:
        found = job(spark, bucketed)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Join" in plan and "Exchange" not in plan[plan.index("Join"):]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, job(spark, sf001).collect()), key=str)
