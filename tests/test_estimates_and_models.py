"""Error bounds of the approximate aggregates, laws of the customer mix, and model quality."""

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.functions.calendar import quarter_start, week_start
from marketlens.operators import  forecast, risk
from marketlens.sources.tables import Tables, current_orders
from tests.conftest import data_root


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_bad_order_risk_quality_and_stability(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.1"))
    orders = current_orders(t.order_facts)
    scores = risk.bad_order_risk(orders)
    labelled = scores.join(orders.select("order_id", "is_bad"), "order_id").where("is_bad IS NOT NULL").collect()
    assert all(0.0 <= r.risk <= 1.0 for r in labelled)
    assert _auc([(r.risk, r.is_bad) for r in labelled]) >= 0.60
    again = risk.bad_order_risk(orders.repartition(3))
    a = {r.order_id: r.risk for r in scores.collect()}
    b = {r.order_id: r.risk for r in again.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_forecast_beats_last_week_on_held_out_weeks(spark, sf001):
    import datetime as dt

    from marketlens.operators import forecast

    orders = current_orders(Tables(spark, sf001).order_facts)
    as_of = dt.date(2026, 1, 7)  # forecast the four weeks from 2026-01-05 using only earlier weeks
    fc = forecast.weekly_orders_forecast(orders, as_of=as_of)
    delivered = orders.where("state = 'delivered'")
    actual = delivered.groupBy("store_id", week_start("order_date").alias("week_start")).agg(F.count(F.lit(1)).alias("y"))
    last_week = delivered.where("order_date >= DATE'2025-12-29' AND order_date < DATE'2026-01-05'").groupBy(
        "store_id").agg(F.count(F.lit(1)).alias("naive"))
    j = fc.join(actual, ["store_id", "week_start"], "left").join(last_week, "store_id", "left").fillna(0, ["y", "naive"])
    r = j.agg(F.avg(F.abs(F.col("forecast_orders") - F.col("y"))).alias("mae"),
              F.avg(F.abs(F.col("naive") - F.col("y"))).alias("naive_mae")).first()
    assert fc.where("forecast_orders < 0").count() == 0
    assert r.mae < r.naive_mae


def test_forecast_covers_new_and_idle_stores(spark):
    """Store 1 opened three weeks ago with a steady 10 orders a week; store 2 has been idle for over 12 weeks."""
    weeks = [dt.date(2026, 2, 2) - dt.timedelta(weeks=k) for k in range(3)]
    rows = [(1, w, "delivered") for w in weeks for _ in range(10)] + [(2, dt.date(2025, 6, 2), "delivered")]
    found = forecast.weekly_orders_forecast(spark.createDataFrame(rows, "store_id bigint, order_date date, state string")).collect()
    assert sorted((r.store_id, r.horizon) for r in found) == [(s, h) for s in (1, 2) for h in (1, 2, 3, 4)]
    assert all(abs(r.forecast_orders - (10 if r.store_id == 1 else 0)) < 1e-6 for r in found)
