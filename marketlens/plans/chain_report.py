"""Chain reports: one document per partner with network roll-ups, plus order-level extracts.

Three presets share one set of operators:

* basic — 8 weeks, running week kept: network KPIs, operations, scorecard, revenue, complaint
  and cancellation counts, weekly top items;
* extended — running week dropped from order and promo data: adds promotions, customer mix,
  the availability grid and status log, and compensated income;
* yearly — 52 weeks: weekly and monthly roll-ups, the all-state ledger, campaign spend and
  store budgets.

Documents hold only aggregates and top-k lists; order-level rows leave through extracts.
Files are sorted by partner, so a partner's rows are found through their statistics, and the number of files follows
the size of the data and not the number of partners.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import DEFAULT_AS_OF, monday_of, month_start, week_start
from marketlens.functions.labels import current_labels, decode_labels
from marketlens.functions.text import redact
from marketlens.operators import customers, finance, items, network, operations, promotions, quality
from marketlens.operators import orders as order_ops
from marketlens.plans import sinks
from marketlens.sources.tables import Tables, current_orders, money_rows

PRESETS = {
    "basic": {"days": 56, "drop_running_week": False},
    "extended": {"days": 56, "drop_running_week": True},
    "yearly": {"days": 364, "drop_running_week": False},
}


def _per_partner_counts(df: DataFrame, stores: DataFrame, name: str) -> DataFrame:
    df = df.withColumn("week_start", week_start("order_date"))
    return network.with_partner(df, stores).groupBy("partner_id", "store_id", "week_start").agg(
        F.count(F.lit(1)).alias(name)
    )


#: Order columns that the sections and extracts read.
ORDER_COLUMNS = [
    "order_id", "store_id", "store_name", "user_id", "order_date", "created_ts", "state", "is_bad", "has_ticket", "is_subscription",
    "is_rejected_by_store", "is_unanswered", "cooking_minutes", "gmv", "price_before_discount", "item_discount",
    "price_after_discount", "commission", "refunded",
]


def chain_report(
    t: Tables, preset: str, out_base: str, as_of: dt.date = DEFAULT_AS_OF, current: DataFrame | None = None,
    store_ids: list[int] | None = None, cities: list[str] | None = None, locale: str | None = None,
) -> DataFrame:
    """Compute, write and return the JSON documents of the chosen preset: one per partner and
    period (week or month), plus one per partner for partner-level sections (period NULL).

    ``current`` is the current-orders table where one is published; else the versions are reduced here.
    A preset without the running week sees no order dated in it. ``store_ids`` or ``cities`` restrict the report
    to those stores, and ``locale`` shows codes in the order lists as labels of that language."""
    cfg = PRESETS[preset]
    days, drop = cfg["days"], cfg["drop_running_week"]
    stores = network.select_stores(t.stores, cities, store_ids, city="city_name")
    roster = stores if store_ids or cities else None
    labels = current_labels(t.code_labels, locale) if locale else None
    current = current_orders(t.order_facts) if current is None else current
    orders = order_ops.scope_orders(current, as_of, days, drop_running_week=drop, roster=roster).select(*ORDER_COLUMNS)
    orders = orders.persist(StorageLevel.MEMORY_AND_DISK)
    money = money_rows(t.order_money)
    details = t.order_details
    # Small aggregates that several sections read are computed once and kept for this report.
    shared: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        shared.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return shared[-1]

    weekly = keep(order_ops.weekly_store_kpis(orders, as_of, days, drop_running_week=drop))
    revenue = keep(order_ops.weekly_revenue(orders, as_of, days))
    daily = keep(operations.ops_daily(t.store_days, as_of, days))
    latest = keep(operations.ops_latest(daily))
    ops_weekly = keep(operations.ops_weekly(daily, stores))
    nk = keep(network.network_kpis(weekly, stores))
    nops = operations.network_ops(latest, stores)
    effective = operations.ops_effective(weekly, daily, stores)
    top_items = keep(items.top_items_weekly(orders, t.basket_items, as_of, days))
    sections: dict[str, DataFrame] = {
        "network_kpis": nk,
        "network_ops": nops,
        "ops_trend": operations.ops_trend(nk, ops_weekly),
        "alerts": network.kpi_alerts(nk, nops),
        "scorecard": network.store_scorecard(weekly, stores, effective),
        "changes": network.with_partner(network.period_change(weekly, stores), stores),
        "revenue": network.revenue_summary(revenue, stores),
        "complaints": _per_partner_counts(quality.complaint_orders(orders, details, as_of, days), stores, "complaints"),
        "cancellations": _per_partner_counts(
            quality.cancelled_orders(orders, details, as_of, days), stores, "cancellations"
        ),
        "top_items": network.with_partner(top_items, stores),
    }
    order = {k: ["week_start"] for k in sections}
    order["scorecard"] = ["week_start", "rank"]
    order["top_items"] = ["week_start", "store_id", "rank"]
    if preset == "extended":
        pw = promotions.promo_weekly(orders, t.redemptions, as_of, days)
        sections["promo_penetration"] = promotions.promo_penetration(orders, t.redemptions, stores, pw, as_of, days)
        sections["promo_leaderboard"] = promotions.promo_leaderboard(pw, orders, stores, as_of, days)
        sections["customers"] = network.network_customers(customers.customer_mix_weekly(orders, as_of, days), stores)
        sections["availability"] = network.with_partner(_availability_weeks(t.store_days, stores, as_of, days), stores)
        sections["revenue_compensated"] = network.with_partner(
            order_ops.weekly_revenue_compensated(orders, money, as_of, days), stores
        )
        order["promo_leaderboard"] = ["rank"]
        order["availability"] = ["store_id"]
    if preset == "yearly":
        cw = keep(promotions.campaign_weekly(t.redemptions, as_of, days))
        summary = keep(promotions.campaign_summary(cw, stores))
        sections["monthly_kpis"] = network.with_partner(network.monthly_store_kpis(weekly), stores)
        sections["monthly_ops"] = network.with_partner(network.monthly_ops(ops_weekly), stores)
        sections["monthly_revenue"] = network.with_partner(network.monthly_revenue(revenue), stores)
        sections["campaigns"] = summary
        sections["campaign_trend"] = promotions.campaign_spend_trend(nk, cw, stores)
        sections["budgets"] = promotions.budget_utilisation(summary, cw, stores)
        ledger = finance.order_ledger_all_states(orders, money, as_of, days)
        sections["ledger_totals"] = network.with_partner(finance.ledger_totals(ledger), stores)
        sections["top_items_monthly"] = network.with_partner(
            items.top_items_monthly(top_items), stores
        )
        for k in ["monthly_kpis", "monthly_ops", "monthly_revenue", "campaigns", "budgets", "top_items_monthly", "ledger_totals"]:
            order[k] = ["month_start"]
    docs = sinks.to_documents({k: _with_period(v) for k, v in sections.items()}, ["partner_id", "period"], order)
    docs = docs.withColumn("preset", F.lit(preset)).withColumn("as_of", F.lit(as_of))
    path = _publish_by_partner(docs, out_base, "documents", [F.col("period")], fmt="json")
    _write_extracts(t, preset, stores, orders, money, details, out_base, as_of, days, labels)
    for df in shared:
        df.unpersist()
    orders.unpersist()
    return t.spark.read.schema(
        "period date, preset string, as_of date, document string, partner_id bigint"
    ).json(path)


def _full_weeks(as_of: dt.date, days: int) -> list[dt.date]:
    """Mondays of the weeks that lie wholly between ``as_of - days`` and ``as_of``'s week, newest first."""
    last = monday_of(as_of) - dt.timedelta(weeks=1)
    return [w for k in range(days // 7) if (w := last - dt.timedelta(weeks=k)) >= as_of - dt.timedelta(days=days)]


def _availability_weeks(store_days: DataFrame, stores: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """The availability grid of every full week."""
    daily = operations.availability_daily(store_days, as_of, days)
    grids = [operations.availability_matrix(daily, stores, week).withColumn("week_start", F.lit(week)) for week in _full_weeks(as_of, days)]
    return reduce(DataFrame.unionByName, grids)


def _publish_by_partner(df: DataFrame, out_base: str, table: str, then: list, **layout) -> str:
    """Publish rows sorted by partner. Sorted files need a first pass for their bounds, so the rows are kept and computed once."""
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    path = sinks.publish(rows, out_base, table, sort_within=[F.col("partner_id"), *then], **layout)
    rows.unpersist()
    return path


def _with_period(df: DataFrame) -> DataFrame:
    """Key each section by its period (week, else month; NULL for partner-level sections) so a
    document holds one partner's period, and its size is bounded by the partner's stores rather
    than by the length of the history."""
    for c in ("week_start", "month_start"):
        if c in df.columns:
            return df.withColumn("period", F.col(c))
    return df.withColumn("period", F.lit(None).cast("date"))


def _write_extracts(t, preset, stores, orders, money, details, out_base, as_of, days, labels) -> None:
    newest = [F.col("order_date").desc(), F.col("order_id").desc()]
    if preset == "yearly":
        ledger = finance.order_ledger_all_states(orders, money, as_of, days)
    elif preset == "extended":
        ledger = finance.order_ledger_compensated(orders, money, t.redemptions, as_of, days)
    else:
        ledger = finance.order_ledger(orders, money, as_of, days)
    ledger = network.with_partner(ledger, stores, "left").withColumn("month_start", month_start("order_date"))
    _publish_by_partner(ledger, out_base, "ledger", newest, partition_by=["month_start"])
    complaints = quality.complaint_orders(orders, details, as_of, days)
    narrated = complaints.join(quality.complaint_narratives(complaints), "order_id", "left").drop(
        "rating_comment", "failure_comment", "success_comment"
    )
    if labels is not None:
        narrated = decode_labels(narrated, labels, {"state": "state", "problem_type": "problem_type", "at_fault": "at_fault"})
    _publish_by_partner(network.with_partner(narrated, stores, "left"), out_base, "complaints", newest)
    cancelled = quality.cancelled_orders(orders, details, as_of, days).withColumn(
        "failure_comment", redact("failure_comment")
    )
    if labels is not None:
        cancelled = decode_labels(cancelled, labels, {"state": "state", "reason": "cancel_reason"})
    _publish_by_partner(network.with_partner(cancelled, stores, "left"), out_base, "cancelled", newest)
    if preset == "extended":
        events = operations.availability_events(t.availability_log, as_of=as_of, weeks=len(_full_weeks(as_of, days)))
        _publish_by_partner(network.with_partner(events, stores), out_base, "status_log", [F.col("created_ts").desc(), F.col("log_id").desc()])
