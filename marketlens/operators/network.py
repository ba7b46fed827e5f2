"""Partner (network) roll-ups, monthly roll-ups, period changes, alerts and scorecards.

A partner owns a set of stores; "network" values combine all of a partner's stores. Windows here
run over a partner's distinct weeks or a partner-week's stores, both small after aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import DEFAULT_AS_OF, in_range, lookback, report_month
from marketlens.functions.numeric import br, r, ratio, z


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _null(typ: str) -> Column:
    return F.lit(None).cast(typ)


def _zero(places: int) -> Column:
    return F.lit(0).cast(f"decimal(38,{places})")


def with_partner(df: DataFrame, stores: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(stores.select("store_id", "partner_id"), "store_id", how)


def previous_period(periods: DataFrame, key: str = "partner_id", period: str = "week_start") -> DataFrame:
    """Distinct (key, period) pairs with the key's preceding period that has data."""
    p = periods.select(key, period).distinct()
    w = Window.partitionBy(key).orderBy(period)
    return p.select(key, period, F.lag(period).over(w).alias("prev_period"))


def change_pct(cur: Column, prev: Column) -> Column:
    """``100 × (cur − prev) / |prev|`` as double, NULL when prev is NULL or 0."""
    return F.when(prev != 0, (cur - prev) * 100.0 / F.abs(prev)).cast("double")


def select_stores(
    directory: DataFrame, cities: list[str] | None = None, store_ids: list[int] | None = None, city: str = "city"
) -> DataFrame:
    """Stores chosen for a report: explicit store ids override cities; no selection means all.
    Apply the result to other tables with a ``left_semi`` join on ``store_id``."""
    if store_ids:
        return directory.where(F.col("store_id").isin(list(store_ids)))
    if cities:
        return directory.where(F.trim(city).isin(list(cities)))
    return directory


def store_directory(
    weekly: DataFrame, scoped_orders: DataFrame, stores: DataFrame, include_idle: bool = True
) -> DataFrame:
    """Stores shown in a partner's report: name from ``stores`` (else the latest order's), city from
    the latest order, optionally with stores that have no orders (and their city from ``stores``)."""
    seen = weekly.select("store_id").distinct().withColumn("has_orders", F.lit(True))
    latest = (
        scoped_orders.join(seen.select("store_id"), "store_id", "left_semi")
        .groupBy("store_id")
        .agg(F.max_by(F.struct("store_name", "city_name"), F.struct("created_ts", "order_id")).alias("_o"))
    )
    s = stores.select("store_id", "partner_id", "store_name", "short_name", "city_name")
    base = seen.join(s, "store_id", "full" if include_idle else "left").join(latest, "store_id", "left")
    return base.select(
        "store_id",
        "partner_id",
        F.coalesce(F.trim("store_name"), F.trim("_o.store_name")).alias("name"),
        "short_name",
        F.trim(F.when(F.col("has_orders"), F.col("_o.city_name")).otherwise(s["city_name"])).alias("city"),
        F.coalesce("has_orders", F.lit(False)).alias("has_orders"),
    )


def period_axis(weekly: DataFrame, revenue: DataFrame, stores: DataFrame) -> DataFrame:
    """The distinct weeks of each partner in order, with the previous week, latest flag, whether
    any store traded, and the 1-based position."""
    rows = weekly.select("store_id", "week_start", "orders").unionByName(
        revenue.select("store_id", "week_start", "orders")
    )
    g = with_partner(rows, stores).groupBy("partner_id", "week_start").agg(
        F.bool_or(F.coalesce(F.col("orders"), F.lit(0)) > 0).alias("traded")
    )
    w = Window.partitionBy("partner_id").orderBy("week_start")
    return g.select(
        "partner_id",
        "week_start",
        F.lag("week_start").over(w).alias("prev_week"),
        (F.col("week_start") == F.max("week_start").over(Window.partitionBy("partner_id"))).alias("is_latest"),
        "traded",
        F.row_number().over(w).alias("seq"),
    )


def network_kpis(weekly: DataFrame, stores: DataFrame) -> DataFrame:
    """Per partner and week: orders, order-weighted check and cooking (from the rounded weekly
    values, NULL cooking as 0), bad-order rate and stores with orders."""
    j = with_partner(weekly, stores)
    return j.groupBy("partner_id", "week_start").agg(
        F.sum("orders").alias("orders"),
        r(ratio(F.sum(F.col("avg_check") * F.col("orders")), F.sum("orders")), 0).alias("avg_check"),
        r(ratio(F.sum(z("avg_cooking") * F.col("orders")), F.sum("orders")), 1).alias("avg_cooking"),
        r(ratio(F.sum("bad_orders") * 100.0, F.sum("orders")), 1).alias("bad_rate"),
        F.count_if(F.col("orders") > 0).alias("stores_with_orders"),
    )


REVENUE_MEASURES = ["orders", "revenue", "fees", "refunds", "net_income"]


def revenue_summary(revenue: DataFrame, stores: DataFrame) -> DataFrame:
    """Store revenue rows ranked by net income within partner and week, plus a partner total row
    (store and rank NULL) per week; the totals form the revenue trend."""
    j = with_partner(revenue, stores)
    w = Window.partitionBy("partner_id", "week_start").orderBy(F.col("net_income").desc(), "store_id")
    store_rows = j.select(
        "partner_id", "week_start", "store_id", F.row_number().over(w).alias("rank"), *REVENUE_MEASURES
    )
    totals = j.groupBy("partner_id", "week_start").agg(*[F.sum(c).alias(c) for c in REVENUE_MEASURES])
    totals = totals.select(
        "partner_id",
        "week_start",
        F.lit(None).cast("bigint").alias("store_id"),
        F.lit(None).cast("int").alias("rank"),
        *[F.col(c).cast("bigint" if c == "orders" else "decimal(38,0)").alias(c) for c in REVENUE_MEASURES],
    )
    return store_rows.unionByName(totals)


def monthly_store_kpis(weekly: DataFrame) -> DataFrame:
    """Weekly store KPIs rolled up to reporting months with half-even rounding; cooking counts only
    weeks with a positive value and is 0 when there are none."""
    m = weekly.withColumn("month_start", report_month("week_start"))
    pos = F.col("avg_cooking") > 0
    cooking = ratio(
        F.sum(F.when(pos, F.col("avg_cooking") * F.col("orders"))), F.sum(F.when(pos, F.col("orders")))
    )
    return m.groupBy("store_id", "month_start").agg(
        F.sum("orders").alias("orders"),
        F.sum("bad_orders").alias("bad_orders"),
        br(ratio(F.sum(F.col("avg_check") * F.col("orders")), F.sum("orders")), 0).alias("avg_check"),
        F.coalesce(br(cooking, 1), F.lit(0).cast("decimal(38,1)")).alias("avg_cooking"),
    )


def monthly_ops(weekly_ops: DataFrame) -> DataFrame:
    """Plain monthly means of weekly availability, acceptance and photo coverage (NULL as 0)."""
    m = weekly_ops.withColumn("month_start", report_month("week_start"))
    return m.groupBy("store_id", "month_start").agg(
        *[br(F.avg(z(c)), 1).alias(c) for c in ["availability", "acceptance", "photo_coverage"]]
    )


def monthly_revenue(revenue: DataFrame) -> DataFrame:
    """Weekly rounded revenue measures summed per store and reporting month."""
    m = revenue.withColumn("month_start", report_month("week_start"))
    return m.groupBy("store_id", "month_start").agg(*[F.sum(c).alias(c) for c in REVENUE_MEASURES])


LOWER_IS_BETTER = {"avg_cooking", "bad_orders", "fees", "bad_rate", "cancellations", "complaints"}


def verdict(metric: Column, change: Column) -> Column:
    lower_better = metric.isin(sorted(LOWER_IS_BETTER))
    good = F.when(lower_better, change < 0).otherwise(change > 0)
    return F.when(change.isNull() | (change == 0), "neutral").when(good, "good").otherwise("bad")


def period_change(
    weekly: DataFrame, stores: DataFrame, metrics: tuple[str, ...] = ("orders", "avg_check", "avg_cooking", "bad_orders")
) -> DataFrame:
    """Each store KPI against the store's value in the partner's previous week with data."""
    j = with_partner(weekly, stores)
    prev = previous_period(j)
    # The store's own previous row (a window over one store's few weeks) counts only when it is
    # the partner's previous week with data; this replaces a self-join of the weekly table.
    w = Window.partitionBy("store_id").orderBy("week_start")
    both = j.join(prev, ["partner_id", "week_start"], "inner").select(
        "*",
        *[
            F.when(F.lag("week_start").over(w) == F.col("prev_period"), F.lag(m).over(w)).alias(f"_p_{m}")
            for m in metrics
        ],
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.col(m).cast("double").alias("cur"),
                    F.col(f"_p_{m}").cast("double").alias("prev"),
                )
                for m in metrics
            ]
        )
    )
    long = both.select("store_id", "week_start", stack.alias("_m")).select("store_id", "week_start", "_m.*")
    ch = change_pct(F.col("cur"), F.col("prev"))
    return long.select(
        "store_id", "week_start", "metric", "cur", "prev", ch.alias("change_pct"),
        verdict(F.col("metric"), ch).alias("verdict"),
    )


def with_orders_change(network: DataFrame) -> DataFrame:
    """Partner weeks with the change of their orders against the partner's previous week with data."""
    before = F.lag("orders").over(Window.partitionBy("partner_id").orderBy("week_start"))
    return network.withColumn("orders_change", change_pct(F.col("orders"), before))


def kpi_alerts(network: DataFrame, network_ops_df: DataFrame) -> DataFrame:
    """Per partner and week: order swings against the previous week with data, availability of the
    latest snapshots, and a high bad-order rate."""
    j = with_orders_change(network).join(network_ops_df.select("partner_id", F.col("availability").alias("_avail")), "partner_id", "left")
    ch = F.col("orders_change")
    return j.select(
        "partner_id",
        "week_start",
        "orders_change",
        _false_if_null(ch < -10).alias("orders_down"),
        _false_if_null(ch > 10).alias("orders_up"),
        _false_if_null(F.col("_avail") < 80).alias("low_availability"),
        _false_if_null(F.col("_avail") >= 95).alias("high_availability"),
        _false_if_null(F.col("bad_rate") > 15).alias("high_bad_rate"),
    )


def store_scorecard(weekly: DataFrame, stores: DataFrame, effective_ops: DataFrame) -> DataFrame:
    """Stores ranked by orders within each partner week with order change, operations and bad
    rate, plus a total row with the pooled bad rate."""
    j = with_partner(weekly, stores)
    changes = period_change(weekly, stores, ("orders",)).select(
        "store_id", "week_start", F.col("change_pct").alias("orders_change")
    )
    ops = effective_ops.select("store_id", "week_start", "availability", "acceptance", "rating")
    w = Window.partitionBy("partner_id", "week_start").orderBy(F.col("orders").desc(), "store_id")
    rows = j.join(changes, ["store_id", "week_start"], "left").join(ops, ["store_id", "week_start"], "left")
    store_rows = rows.select(
        "partner_id", "week_start", "store_id", F.row_number().over(w).alias("rank"), "orders",
        "orders_change", "avg_check", "avg_cooking", "bad_orders",
        r(ratio(F.col("bad_orders") * 100.0, F.col("orders")), 1).alias("bad_rate"),
        "availability", "acceptance", "rating",
    )
    totals = j.groupBy("partner_id", "week_start").agg(
        F.sum("orders").alias("orders"),
        F.sum("bad_orders").alias("bad_orders"),
        r(ratio(F.sum("bad_orders") * 100.0, F.sum("orders")), 1).alias("bad_rate"),
    )
    totals = totals.select(
        "partner_id", "week_start", _null("bigint").alias("store_id"), _null("int").alias("rank"), "orders",
        _null("double").alias("orders_change"), _null("decimal(38,0)").alias("avg_check"),
        _null("decimal(38,1)").alias("avg_cooking"), "bad_orders", "bad_rate",
        _null("decimal(38,1)").alias("availability"), _null("decimal(38,1)").alias("acceptance"),
        _null("decimal(38,2)").alias("rating"),
    )
    return store_rows.unionByName(totals)


def network_customers(mix: DataFrame, stores: DataFrame) -> DataFrame:
    """Customer mix summed over a partner's stores per week, with frequency, returning share and
    the change in unique customers against the partner's previous week with data."""
    j = with_partner(mix, stores)
    g = j.groupBy("partner_id", "week_start").agg(
        *[F.sum(c).alias(c) for c in ["unique_customers", "new_customers", "returning_customers", "orders"]]
    )
    prev = previous_period(g)
    g = g.join(prev, ["partner_id", "week_start"], "inner")
    p = g.select("partner_id", F.col("week_start").alias("prev_period"), F.col("unique_customers").alias("_pu"))
    g = g.join(p, ["partner_id", "prev_period"], "left")
    u = F.col("unique_customers")
    return g.select(
        "partner_id", "week_start", "unique_customers", "new_customers", "returning_customers", "orders",
        F.coalesce(r(ratio(F.col("orders").cast("decimal(20,0)"), u), 2), _zero(2)).alias("frequency"),
        F.coalesce(r(ratio(F.col("returning_customers") * 100.0, u), 0), _zero(0)).alias("returning_share"),
        r(ratio((u - F.col("_pu")) * 100.0, F.col("_pu")), 0).alias("unique_change"),
    )


#: Whether more is better, for each measure in which stores of a city are compared.
PEER_METRICS = {"orders": True, "avg_check": True, "avg_cooking": False, "bad_rate": False, "lost_rate": False}


def store_peer_standing(orders: DataFrame, stores: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 56) -> DataFrame:
    """Where each store stands among the stores of its city: one row per store and measure that has a value."""
    o = orders.where(in_range("order_date", *lookback(as_of, days)))
    delivered = F.col("state") == "delivered"

    def mean(column: str) -> Column:
        value = F.when(delivered, F.col(column))
        return F.sum(value).cast("decimal(24,4)") / F.nullif(F.count(value), F.lit(0)).cast("decimal(12,0)")

    def percent(part: Column, whole: Column) -> Column:
        return F.count_if(part).cast("decimal(12,0)") * 100 / F.nullif(F.count_if(whole), F.lit(0)).cast("decimal(12,0)")

    values = {
        "orders": F.count_if(delivered), "avg_check": mean("gmv"), "avg_cooking": mean("cooking_minutes"), "bad_rate": percent(delivered & _false_if_null(F.col("is_bad")), delivered),
        "lost_rate": percent(F.col("state").isin("rejected", "cancelled", "failed"), F.col("state") != "in_progress"),
    }
    per_store = o.groupBy("store_id").agg(*[r(value, 4).alias(name) for name, value in values.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"), F.when(F.lit(more), -F.col(name)).otherwise(F.col(name)).alias("worse")) for name, more in PEER_METRICS.items()]))
    long = per_store.join(stores.select("store_id", "city_id"), "store_id").select("store_id", "city_id", rows.alias("m")).select("store_id", "city_id", "m.*").where("value IS NOT NULL")
    city = ["city_id", "metric"]
    peers = long.groupBy(*city).agg(F.median("value").cast("double").alias("city_median"), F.count(F.lit(1)).alias("peers"))
    ranked = long.withColumn("rank", F.rank().over(Window.partitionBy(*city).orderBy("worse")))
    return ranked.join(peers, city).select("store_id", "metric", "city_id", "value", "city_median", "peers", "rank")
