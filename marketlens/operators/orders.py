"""Order-grain and store-week operators over the current order versions.

All functions take ``orders``: the output of :func:`marketlens.sources.current_orders` (one row per
order, its latest version). Scoping to a lookback is done here with literal bounds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import (
    DEFAULT_AS_OF,
    in_range,
    micros_between,
    monday_of,
    report_month,
    week_label,
    week_start,
    window_dates,
)
from marketlens.functions.numeric import VAT, r, z
from marketlens.sources.tables import by_shuffle, flag


def scope_orders(
    orders: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    days: int | None = 56,
    states: list[str] | None = None,
    drop_running_week: bool = False,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Orders dated in ``[as_of - days, as_of]`` (no lower bound when ``days`` is None), optionally
    only some states, only dates before the Monday of as_of's week, and only the stores listed in
    ``roster`` (a DataFrame with ``store_id``; a semi join, so it never multiplies orders)."""
    lo, hi = window_dates(as_of, days if days is not None else 0, drop_running_week)
    if days is None:
        lo = None
    out = orders.where(in_range("order_date", lo, hi))
    if states is not None:
        out = out.where(F.col("state").isin(states))
    if roster is not None:
        out = out.join(roster.select("store_id"), "store_id", "left_semi")
    return out.withColumn("week_start", week_start("order_date"))


def weekly_store_kpis(
    orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int | None = 56, drop_running_week: bool = False
) -> DataFrame:
    """Delivered orders per store and ISO week: count, check, cooking time, bad and ticketed orders.

    The displayed name is the trimmed name on the store's latest order of the week, so a store
    renamed mid-week still yields one row.
    """
    d = scope_orders(orders, as_of, days, ["delivered"], drop_running_week)
    return d.groupBy("store_id", "week_start").agg(
        F.max_by(F.trim("store_name"), F.struct("created_ts", "order_id")).alias("store_name"),
        F.count(F.lit(1)).alias("orders"),
        r(F.avg("gmv"), 0).alias("avg_check"),
        r(F.sum("gmv"), 0).alias("total_gmv"),
        r(F.avg("cooking_minutes"), 1).alias("avg_cooking"),
        F.count_if(flag("is_bad")).alias("bad_orders"),
        F.count_if(flag("has_ticket")).alias("ticket_orders"),
    )


def revenue_aggregates(vat=VAT) -> list:
    """Aggregates shared by the weekly revenue sheets (food revenue, fees with VAT, refunds)."""
    return [
        F.count(F.lit(1)).alias("orders"),
        r(F.sum("price_after_discount"), 0).alias("revenue"),
        r(F.sum(F.col("commission") * F.lit(vat)), 0).alias("fees"),
        r(F.sum(z("refunded")), 0).alias("refunds"),
    ]


def _net(vat=VAT, plus=None):
    net = F.sum(z("price_after_discount")) - F.sum(z(F.col("commission") * F.lit(vat))) - F.sum(z("refunded"))
    if plus is not None:
        net = net + plus
    return r(net, 0).alias("net_income")


def weekly_revenue(
    orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int | None = 56, vat=VAT
) -> DataFrame:
    """Delivered orders per store and week with rounded revenue, fees with VAT, refunds and net income.

    Net income rounds the difference of the unrounded sums, so it may differ by one from the
    difference of the rounded columns.
    """
    d = scope_orders(orders, as_of, days, ["delivered"])
    return d.groupBy("store_id", "week_start").agg(*revenue_aggregates(vat), _net(vat))


def weekly_revenue_compensated(
    orders: DataFrame, money: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 56, vat=VAT
) -> DataFrame:
    """Weekly revenue over delivered orders that have a money row, with the platform-funded
    discount shown and added back to net income. The running week is left out."""
    d = scope_orders(orders, as_of, days, ["delivered"], drop_running_week=True)
    lo, hi = window_dates(as_of, days)
    m = money.where(in_range("order_date", lo, hi)).select(
        "order_id",
        ((z("platform_delivery_cost_eur") + z("platform_menu_cost_eur")) * F.col("fx_rate")).alias("_comp"),
    )
    j = d.join(by_shuffle(m), "order_id", "inner")
    return j.groupBy("store_id", "week_start").agg(
        *revenue_aggregates(vat),
        r(F.sum("_comp"), 0).alias("compensation"),
        _net(vat, plus=F.sum(z("_comp"))),
    )


def order_calendar(orders: DataFrame) -> DataFrame:
    """Every current order with its ISO week bounds, label and reporting month."""
    ws = week_start("order_date")
    label = week_label("order_date")
    return orders.select(
        "order_id",
        "order_date",
        ws.alias("week_start"),
        F.date_add(ws, 6).alias("week_end"),
        label.alias("week_label"),
        report_month("order_date").alias("report_month"),
        F.when(F.col("order_week").isNotNull(), F.col("order_week") == label).alias("label_matches"),
    )


def order_restatements(order_facts: DataFrame) -> DataFrame:
    """Orders restated after first load: first and final state and refund, versions and delay."""
    v = order_facts.select("order_id", "store_id", "updated_ts", "state", "refunded").dropDuplicates(
        ["order_id", "updated_ts"]
    )
    g = v.groupBy("order_id").agg(
        F.count_distinct("updated_ts").alias("versions"),
        F.min_by(F.struct("state", "refunded", "store_id"), "updated_ts").alias("first"),
        F.max_by(F.struct("state", "refunded", "store_id"), "updated_ts").alias("final"),
        F.min("updated_ts").alias("t0"),
        F.max("updated_ts").alias("t1"),
    )
    return g.where("versions >= 2").select(
        "order_id",
        F.col("final.store_id").alias("store_id"),
        "versions",
        F.col("first.state").alias("first_state"),
        F.col("final.state").alias("final_state"),
        F.col("first.refunded").alias("first_refunded"),
        F.col("final.refunded").alias("final_refunded"),
        (micros_between("t0", "t1") / 3.6e9).cast("double").alias("delay_hours"),
    )


def order_money_audit(orders: DataFrame, order_money: DataFrame) -> DataFrame:
    """Per store and week of delivered orders: orders lacking a money row, with duplicate money
    rows, or whose money row is dated differently. Money rows are reduced to order grain first."""
    d = orders.where(F.col("state") == "delivered").select(
        "order_id", "store_id", "order_date", week_start("order_date").alias("week_start")
    )
    m = order_money.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("money_rows"),
        F.collect_set("order_date").alias("money_dates"),
    )
    j = d.join(by_shuffle(m), "order_id", "left")
    mismatch = F.exists(F.coalesce("money_dates", F.array()), lambda x: x != F.col("order_date"))
    return j.groupBy("store_id", "week_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("money_rows").isNull()).alias("missing_money"),
        F.count_if(F.col("money_rows") > 1).alias("duplicate_money"),
        F.count_if(mismatch).alias("date_mismatch"),
    )


def report_corrections(order_facts: DataFrame, as_of: dt.date = DEFAULT_AS_OF, vat=VAT) -> DataFrame:
    """Store weeks whose reported figures have changed since, because orders were restated later.

    A week is reported at 00:00 on the Monday after it, from each order's newest version at that moment. Both versions of an
    order are found in one pass over its versions, and both reports are summed in one aggregation.
    """
    week = week_start("order_date")
    sent_at = F.date_add(week, 7).cast("timestamp_ntz")
    v = order_facts.where(F.col("order_date") < F.lit(monday_of(as_of)))
    row = F.struct("state", "store_id", "price_after_discount", "commission", "refunded")
    known = F.when(F.col("updated_ts") < sent_at, F.col("updated_ts"))
    versions = v.groupBy("order_id", "order_date").agg(F.max_by(row, known).alias("sent"), F.max_by(row, "updated_ts").alias("now"))

    def store(report: str) -> Column:
        """The store for which an order counts in a report."""
        return F.when(F.col(f"{report}.state") == "delivered", F.col(f"{report}.store_id"))

    same = store("sent").eqNullSafe(store("now"))
    entries = F.array(*[F.struct(F.lit(report).alias("report"), store(report).alias("store_id"), same.alias("same"), *[F.col(f"{report}.{c}").alias(c) for c in ("price_after_discount", "commission", "refunded")]) for report in ("sent", "now")])
    e = versions.select(week.alias("week_start"), F.explode(entries).alias("e")).select("week_start", "e.*").where("store_id IS NOT NULL")

    def figures(report: str) -> list[Column]:
        def total(value: Column) -> Column:
            return F.coalesce(F.sum(F.when(F.col("report") == report, value)), F.lit(0))

        income = total(z("price_after_discount")) - total(z(F.col("commission") * F.lit(vat))) - total(z("refunded"))
        return [F.count_if(F.col("report") == report).alias(f"orders_{report}"), r(total(z("refunded")), 0).alias(f"refunds_{report}"), r(income, 0).alias(f"net_income_{report}")]

    moved = [F.count_if((F.col("report") == report) & ~F.col("same")).alias(name) for report, name in (("now", "added"), ("sent", "removed"))]
    g = e.groupBy("store_id", "week_start").agg(*figures("sent"), *figures("now"), *moved)
    measures = ["orders", "refunds", "net_income"]
    changed = reduce(Column.__or__, [F.col(f"{m}_sent") != F.col(f"{m}_now") for m in measures])
    return g.where(changed).select(
        "store_id", "week_start", "orders_sent", "orders_now", "added", "removed", *[f"{m}_{report}" for m in measures[1:] for report in ("sent", "now")])
