"""Worked cases of the money, network, promotion and advertising rules, on rows built here."""

import datetime as dt
from decimal import Decimal

from marketlens.operators import advertising, network, orders as order_ops
from tests.rows import table

D = dt.date(2026, 2, 2)


def test_weekly_revenue_net_income_example(spark):
    orders = table(spark, "order_facts", [
        {"order_id": 1, "store_id": 1, "order_date": D, "state": "delivered", "price_after_discount": Decimal(100),
         "commission": Decimal(10)},
        {"order_id": 2, "store_id": 1, "order_date": D, "state": "delivered", "price_after_discount": Decimal(50)},
    ])
    row = order_ops.weekly_revenue(orders).first()
    assert row.net_income == Decimal(138) and row.fees == Decimal(12)


def test_network_cooking_null_counts_as_zero(spark):
    weekly = spark.createDataFrame(
        [(1, D, 10, Decimal(100), Decimal("12.0"), 0), (2, D, 10, Decimal(100), None, 1)],
        "store_id bigint, week_start date, orders bigint, avg_check decimal(38,0), avg_cooking decimal(38,1), "
        "bad_orders bigint",
    )
    stores = table(spark, "stores", [{"store_id": 1, "partner_id": 9}, {"store_id": 2, "partner_id": 9}])
    row = network.network_kpis(weekly, stores).first()
    assert row.avg_cooking == Decimal("6.0") and row.bad_rate == Decimal("5.0")


def test_monthly_check_rounds_half_to_even(spark):
    weekly = spark.createDataFrame(
        [(1, dt.date(2026, 1, 5), 1, Decimal(100), None, 0), (1, dt.date(2026, 1, 12), 1, Decimal(101), None, 0)],
        "store_id bigint, week_start date, orders bigint, avg_check decimal(38,0), avg_cooking decimal(38,1), "
        "bad_orders bigint",
    )
    row = network.monthly_store_kpis(weekly).first()
    assert row.avg_check == Decimal(100) and row.avg_cooking == Decimal("0.0")


def test_reporting_month_of_a_week(spark):
    df = spark.createDataFrame([(dt.date(2027, 2, 1),), (dt.date(2025, 12, 29),)], "d date")
    from marketlens.functions.calendar import report_month, week_label

    out = df.select(report_month("d").alias("m"), week_label("d").alias("w")).collect()
    assert out[0].m == dt.date(2027, 1, 1) and out[0].w == "2027-W5"
    assert out[1].w == "2026-W1"


def test_ad_price_examples(spark):
    camps = table(spark, "ad_campaigns", [
        {"campaign_id": 1, "pricing": '{"price": "49.5 uah"}'}, {"campaign_id": 2, "pricing": '{"price": "50 грн"}'},
        {"campaign_id": 3, "pricing": '{"price": "150"}'}, {"campaign_id": 4, "pricing": '{"price": 150}'},
        {"campaign_id": 5, "pricing": '{"price": "70 ron"'}, {"campaign_id": 6, "pricing": None},
        {"campaign_id": 7, "pricing": '{"price": 12345678.5}'},
    ])
    got = {r.campaign_id: (r.price, r.currency) for r in advertising.ad_prices(camps).collect()}
    assert got[1] == (Decimal("49.5000"), "UAH") and got[2] == (Decimal("50.0000"), "ГРН")
    assert all(got[i] == (None, None) for i in (3, 4, 5, 6, 7))


def test_campaign_status_example(spark):
    su = [{"signup_id": 1, "store_id": 5, "start_ts": dt.datetime(2026, 1, 1), "state": "active"}]
    camps = table(spark, "ad_campaigns", [
        {"campaign_id": 1, "store_id": 5, "state": "aborted", "end_ts": dt.datetime(2026, 6, 1), "signups": su},
        {"campaign_id": 2, "store_id": 5, "state": "approved", "end_ts": None, "signups": []},
        {"campaign_id": 3, "store_id": 5, "state": "draft", "end_ts": dt.datetime(2025, 1, 1), "signups": []},
    ])
    got = {r.campaign_id: r.status for r in advertising.ad_campaign_status(camps).collect()}
    assert got == {1: "active", 2: "active", 3: "finished"}


def test_proration_example(spark):
    su = [{"signup_id": 1, "store_id": 5, "city_id": 1, "start_ts": dt.datetime(2026, 1, 6, 12),
           "end_ts": dt.datetime(2026, 2, 1), "state": "active"}]
    camps = table(spark, "ad_campaigns", [{"campaign_id": 1, "store_id": 5, "start_ts": dt.datetime(2025, 1, 1),
                                           "signups": su, "placements": []}])
    billing = spark.createDataFrame(
        [(10, 5, 1, 100, dt.date(2026, 1, 5), dt.date(2026, 1, 12), Decimal("300"), Decimal(50), "search"),
         (11, 5, 1, 101, dt.date(2026, 1, 5), dt.date(2026, 1, 12), Decimal("300"), None, None)],
        "charge_id bigint, store_id bigint, campaign_id bigint, period_id bigint, period_start date, period_end date, "
        "charge decimal(18,4), price decimal(18,4), placement string",
    )
    rows = advertising.ad_billing_proration(billing, camps).collect()
    assert [(r.charge_id, r.hours, r.days, r.expected) for r in rows] == [(10, 132.0, 5.5, 275.0)]


def test_roas_examples(spark):
    attr = spark.createDataFrame(
        [(5, D, 3, 1, 0, 0, Decimal(2000), Decimal(1000))],
        "store_id bigint, week_start date, orders bigint, sponsored_orders bigint, home_orders bigint, "
        "search_orders bigint, gmv decimal(38,0), sponsored_gmv decimal(38,0)",
    )
    billing = spark.createDataFrame(
        [(5, D, Decimal(200), Decimal(0)), (5, dt.date(2025, 1, 6), Decimal(300), Decimal(0))],
        "store_id bigint, period_start date, charge decimal(18,4), free_days decimal(18,4)",
    )
    w = advertising.ad_roas_weekly(attr, billing).first()
    assert (w.roas, w.tier) == (Decimal("5.0"), "high")
    adv = spark.createDataFrame([(5,)], "store_id bigint")
    empty_cat = spark.createDataFrame([], "campaign_id bigint, store_id bigint, placement string, status string")
    s = advertising.advertiser_summary(adv, empty_cat, billing, attr).first()
    assert s.headline_roas == Decimal("2.0") and s.listings == 0
