"""Results do not depend on the session time zone (timestamps are zone-less)."""

import pytest

from marketlens import jobs

ZONE_SENSITIVE = ["order_restatements", "store_outages", "availability_log_ingest", "outage_minutes_weekly",
                  "availability_events", "search_demand_quarterly", "ad_campaign_status", "ad_billing_proration",
                  "order_calendar", "bad_order_risk"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_another_zone(spark, sf001, name):
    utc = sorted(tuple(r) for r in getattr(jobs, name)(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Europe/Bucharest")
    try:
        other = sorted(tuple(r) for r in getattr(jobs, name)(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
