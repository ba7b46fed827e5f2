"""Weekly delivered-order forecast per store.

Each store's complete weeks since its first order, the latest ``HISTORY_WEEKS`` of them at most, are
fitted with an ordinary least-squares trend using Spark's ``regr_*`` aggregates. A week without orders
counts as 0. The trend is blended with the recent mean so one unusual week cannot swing the forecast,
which is never negative. Every store that ever delivered gets a forecast, an idle one of 0. The weeks
come from ``sequence`` on each store's row, not from a join with a calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import DEFAULT_AS_OF, monday_of, week_start

HISTORY_WEEKS = 12
HORIZON = 4
TREND_WEIGHT = 0.5


def weekly_orders_forecast(
    orders: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    history_weeks: int = HISTORY_WEEKS,
    horizon: int = HORIZON,
    trend_weight: float = TREND_WEIGHT,
) -> DataFrame:
    """Forecast of delivered orders for each of the next ``horizon`` weeks per store."""
    this_monday = monday_of(as_of)
    counts = (
        orders.where((F.col("state") == "delivered") & (F.col("order_date") < F.lit(this_monday)))
        .groupBy("store_id", week_start("order_date").alias("week_start")).agg(F.count(F.lit(1)).alias("orders"))
    )
    recent = this_monday - dt.timedelta(weeks=history_weeks)
    last = F.lit(this_monday - dt.timedelta(weeks=1))
    stores = counts.groupBy("store_id").agg(F.greatest(F.min("week_start"), F.lit(recent)).alias("first"))
    grid = stores.select("store_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    hist = grid.join(counts, ["store_id", "week_start"], "left").select(
        "store_id",
        (F.datediff("week_start", F.lit(recent)) / 7).cast("double").alias("x"),
        F.coalesce("orders", F.lit(0)).cast("double").alias("y"),
    )
    fit = hist.groupBy("store_id").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg(F.when(F.col("x") >= history_weeks - 4, F.col("y"))).alias("recent_mean"),
        F.avg("y").alias("mean"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    x_next = F.lit(history_weeks - 1) + F.col("horizon")
    trend = F.col("intercept") + F.col("slope") * x_next
    blended = F.lit(trend_weight) * F.coalesce(trend, F.col("mean")) + F.lit(1 - trend_weight) * F.col("recent_mean")
    return steps.select(
        "store_id",
        F.date_add(F.lit(this_monday), (F.col("horizon") - 1) * 7).alias("week_start"),
        "horizon",
        F.greatest(blended, F.lit(0.0)).alias("forecast_orders"),
        F.col("recent_mean").alias("recent_weekly_mean"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("weekly_trend"),
    )
