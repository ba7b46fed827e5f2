"""Store operations: daily rates, snapshots, availability grids and status-log outages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import DEFAULT_AS_OF, in_range, lookback, micros_between, monday_of, ntz, week_start
from marketlens.functions.numeric import r, z
from marketlens.session import stored
from marketlens.sources.tables import by_shuffle

OPS_VALUES = ["availability", "acceptance", "photo_coverage", "rating"]


def ops_daily(store_days: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 56) -> DataFrame:
    """Per store and day: trailing availability, acceptance and photo coverage as percentages, and
    the first available of the 7, 14 and 30-day ratings."""
    lo, hi = lookback(as_of, days)
    d = store_days.where(in_range("snapshot_date", lo, hi))
    return d.select(
        "store_id",
        "snapshot_date",
        r(F.col("availability_7d") * 100, 1).alias("availability"),
        r(F.col("acceptance_7d") * 100, 1).alias("acceptance"),
        r(F.col("photo_coverage") * 100, 1).alias("photo_coverage"),
        r(F.coalesce("rating_7d", "rating_14d", "rating_30d"), 2).alias("rating"),
    )


def ops_latest(daily: DataFrame) -> DataFrame:
    """Each store's newest daily snapshot, as a whole row."""
    cols = ["snapshot_date", *OPS_VALUES]
    return (
        daily.groupBy("store_id")
        .agg(F.max_by(F.struct(*cols), "snapshot_date").alias("_s"))
        .select("store_id", *[F.col(f"_s.{c}").alias(c) for c in cols])
    )


def store_snapshots(daily: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per store with its newest snapshot (``latest``), those of its Mondays (``mondays``), and whether any
    store of its partner has a Monday (``partner_has_monday``). Reads the days once."""
    row = F.struct("snapshot_date", *OPS_VALUES)
    per_store = daily.groupBy("store_id").agg(
        F.max_by(row, "snapshot_date").alias("latest"),
        F.collect_list(F.when(F.dayofweek("snapshot_date") == 2, row)).alias("mondays"),
    )
    has_monday = F.max(F.size("mondays") > 0).over(Window.partitionBy("partner_id"))
    return per_store.join(stores.select("store_id", "partner_id"), "store_id", "left").withColumn("partner_has_monday", has_monday)


def _monday_rows() -> Column:
    """A store's weekly snapshots: its Mondays' or, if its partner has none at all, its latest one."""
    return F.when(F.col("partner_has_monday"), F.col("mondays")).otherwise(F.array("latest"))


def ops_weekly(daily: DataFrame, stores: DataFrame) -> DataFrame:
    """Weekly snapshots from Monday rows, filed under the week that Monday starts.

    Only a partner with no Monday row at all falls back to each store's latest row, filed under
    that row's own week.
    """
    each = store_snapshots(daily, stores).select("store_id", "partner_id", F.explode(_monday_rows()).alias("_s"))
    return each.select("store_id", "partner_id", week_start("_s.snapshot_date").alias("week_start"), "_s.*")


def ops_effective(store_weeks: DataFrame, daily: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and week with orders: the week's snapshot, or else the store's latest one as a
    whole row (never mixing fields of two rows). ``from_fallback`` is NULL when neither exists."""
    j = store_weeks.select("store_id", "week_start").join(store_snapshots(daily, stores), "store_id", "left")
    own = F.get(F.filter(_monday_rows(), lambda s: week_start(s["snapshot_date"]) == F.col("week_start")), F.lit(0))
    chosen = j.withColumn("_own", own).withColumn("_s", F.coalesce("_own", "latest"))
    fallback = F.when(F.col("_s").isNotNull(), F.col("_own").isNull())
    return chosen.select("store_id", "week_start", *[F.col(f"_s.{c}").alias(c) for c in ["snapshot_date", *OPS_VALUES]], fallback.alias("from_fallback"))


def network_ops(latest: DataFrame, stores: DataFrame) -> DataFrame:
    """Per partner: mean latest availability and acceptance (NULL as 0), mean positive rating, and
    their verdicts."""
    j = latest.join(stores.select("store_id", "partner_id"), "store_id", "inner")
    g = j.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("stores"),
        r(F.avg(z("availability")), 1).alias("availability"),
        r(F.avg(z("acceptance")), 1).alias("acceptance"),
        r(F.avg(F.when(F.col("rating") > 0, F.col("rating"))), 2).alias("rating"),
    )
    return g.select(
        "*",
        (F.col("availability") >= 90).alias("availability_good"),
        (F.col("acceptance") >= 90).alias("acceptance_good"),
        F.when(F.col("rating") >= 4.5, "good")
        .when(F.col("rating") >= 4.0, "neutral")
        .when(F.col("rating").isNotNull(), "bad")
        .alias("rating_verdict"),
    )


def ops_trend(partner_weeks: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per partner and week with orders: mean availability and acceptance of the weekly snapshots
    of its stores (NULL without snapshots; no fallback)."""
    g = weekly.groupBy("partner_id", "week_start").agg(
        r(F.avg("availability"), 1).alias("availability"),
        r(F.avg("acceptance"), 1).alias("acceptance"),
    )
    return partner_weeks.select("partner_id", "week_start").join(g, ["partner_id", "week_start"], "left")


def band(pct) -> F.Column:
    return F.when(pct >= 90, "high").when(pct >= 70, "medium").when(pct.isNotNull(), "low")


def availability_daily(store_days: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 56) -> DataFrame:
    """Per store and day: availability percentage, active/working/inactive minutes and hours, band."""
    lo, hi = lookback(as_of, days)
    d = store_days.where(in_range("snapshot_date", lo, hi))
    pct = r(F.col("availability") * 100, 1)
    mins = {k: F.round(F.col(f"{k}_seconds") / 60, 0).cast("bigint") for k in ["active", "working", "inactive"]}
    return d.select(
        "store_id",
        "snapshot_date",
        pct.alias("pct"),
        mins["active"].alias("active_min"),
        mins["working"].alias("working_min"),
        mins["inactive"].alias("inactive_min"),
        r(mins["active"].cast("decimal(20,0)") / 60, 1).alias("active_hours"),
        r(mins["working"].cast("decimal(20,0)") / 60, 1).alias("working_hours"),
        band(pct).alias("band"),
    )


WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def availability_matrix(
    daily: DataFrame, stores: DataFrame, week: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Store × weekday grid of daily availability for one week with the mean of the days present.

    Every active or hidden store keeps a row, NULLs where it has no data.
    """
    week = week or monday_of(as_of) - dt.timedelta(days=7)
    d = daily.where(in_range("snapshot_date", week, week + dt.timedelta(days=6)))
    offset = F.datediff("snapshot_date", F.lit(week))
    g = d.groupBy("store_id").agg(
        *[F.max(F.when(offset == i, F.col("pct"))).alias(n) for i, n in enumerate(WEEKDAYS)],
        r(F.avg("pct"), 1).alias("mean_pct"),
    )
    s = stores.where(F.col("status").isin("active", "hidden")).select("store_id")
    out = s.join(g, "store_id", "left")
    return out.select("store_id", *WEEKDAYS, "mean_pct", band(F.col("mean_pct")).alias("band"))


def availability_events(
    availability_log: DataFrame, week: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF, weeks: int = 1
) -> DataFrame:
    """Status changes of each store and week, newest first, online or offline, with a count.

    Covers ``weeks`` weeks up to ``week``, a Monday; by default the last full week before ``as_of``.
    """
    week = week or monday_of(as_of) - dt.timedelta(days=7)
    d = availability_log.where(
        in_range(F.to_date("created_ts"), week - dt.timedelta(weeks=weeks - 1), week + dt.timedelta(days=6))
    )
    own_week = Window.partitionBy("store_id", week_start("created_ts"))
    w = own_week.orderBy(F.col("created_ts").desc(), F.col("log_id").desc())
    return d.select(
        "log_id",
        "store_id",
        "created_ts",
        "status",
        (F.col("status") == "active").alias("online"),
        "change_reason",
        "offline_reason",
        F.row_number().over(w).alias("rank"),
        F.count(F.lit(1)).over(own_week).alias("changes_in_week"),
    )


EVENT_KEY = ["store_id", "created_ts", "status", "change_reason", "offline_reason"]


def distinct_status_events(availability_log: DataFrame) -> DataFrame:
    """Resent status events collapsed: one row per (store, time, status, reasons), keeping the
    smallest log id and the earliest arrival. NULL reasons compare equal."""
    return availability_log.groupBy(*EVENT_KEY).agg(
        F.min("log_id").alias("log_id"),
        F.min("received_ts").alias("received_ts"),
        F.min("created_date").alias("created_date"),
    )


def store_outages(events: DataFrame) -> DataFrame:
    """Offline periods of each store, from distinct status events in event-time order.

    An outage is a maximal run of offline events; it ends at the next online event. Every offline
    event of one run shares the same next online event, so runs are found by grouping on it. The
    next online event is looked up within the event's own store-day and, failing that, from a
    per-store list of days; no window ever spans a store's whole history.
    """
    e = events.select(
        "store_id", "created_ts", "log_id", "offline_reason",
        F.to_date("created_ts").alias("_day"),
        (F.col("status") == "active").alias("_online"),
    )
    day_w = (
        Window.partitionBy("store_id", "_day")
        .orderBy("created_ts", "log_id")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    e = e.withColumn("_next_same_day", F.min(F.when(F.col("_online"), F.col("created_ts"))).over(day_w))
    days = e.groupBy("store_id", "_day").agg(
        F.min(F.when(F.col("_online"), F.col("created_ts"))).alias("_first_online")
    )
    later_w = Window.partitionBy("store_id").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("store_id", "_day", F.min("_first_online").over(later_w).alias("_next_later_day"))
    off = e.where(~F.col("_online")).join(by_shuffle(days), ["store_id", "_day"], "inner")
    off = off.withColumn("end_ts", F.coalesce("_next_same_day", "_next_later_day"))
    runs = off.groupBy("store_id", "end_ts").agg(
        F.min_by(F.struct("created_ts", "offline_reason"), F.struct("created_ts", "log_id")).alias("_first"),
        F.count(F.lit(1)).alias("events"),
    )
    start = F.col("_first.created_ts")
    minutes = F.floor(micros_between(start, "end_ts") / 60_000_000).cast("bigint")
    return runs.select(
        "store_id",
        start.alias("start_ts"),
        "end_ts",
        minutes.alias("minutes"),
        F.col("_first.offline_reason").alias("first_reason"),
        "events",
    )


def outage_minutes_weekly(outages: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Offline minutes per store and ISO week, each outage split at week boundaries.

    An outage still open counts up to the end of ``as_of``. Each outage is expanded only into the
    weeks it spans (a generator on its own row), so the work follows the outages' length, and the
    per-week pieces are summed with map-side combining.
    """
    o = outages.select(
        "store_id", "start_ts",
        F.coalesce(F.col("end_ts"), ntz(as_of + dt.timedelta(days=1))).alias("_end"),
    ).where(F.col("_end") > F.col("start_ts"))
    weeks = F.sequence(week_start(F.to_date("start_ts")), week_start(F.to_date("_end")), F.expr("INTERVAL 7 DAYS"))
    pieces = o.select("store_id", "start_ts", "_end", F.explode(weeks).alias("week_start"))
    lo = F.greatest(F.col("start_ts"), F.col("week_start").cast("timestamp_ntz"))
    hi = F.least(F.col("_end"), F.date_add("week_start", 7).cast("timestamp_ntz"))
    micros = micros_between(lo, hi)
    g = pieces.where(hi > lo).groupBy("store_id", "week_start").agg(
        F.sum(micros).alias("_micros"), F.count(F.lit(1)).alias("outages")
    )
    return g.select(
        "store_id", "week_start", "outages",
        F.round(F.col("_micros") / 60_000_000.0, 1).alias("offline_minutes"),
    )


HOUR = 3_600_000_000  # microseconds
DAY, WEEK = 24 * HOUR, 168 * HOUR
FIRST_MONDAY = dt.date(1970, 1, 5)


def _since_monday(column: str) -> Column:
    """Microseconds since the first Monday of 1970."""
    return F.unix_micros(F.col(column).cast("timestamp")) - 4 * DAY


def _orders_with_status(events: DataFrame, orders: DataFrame, end: int) -> DataFrame:
    """Delivered orders placed from their store's first event to ``end``: store, time, revenue and whether it was online.

    An order's status is that of the last event before it on its day, else that of the store's last day with events.
    """
    day = F.floor(F.col("at") / DAY).alias("day")
    changes = events.select("store_id", _since_monday("created_ts").alias("at"), "log_id", (F.col("status") == "active").alias("online")).select("*", day)
    days = changes.groupBy("store_id", "day").agg(F.max_by("online", F.struct("at", "log_id")).alias("online"))
    last_day = F.lit(end // DAY - 1)
    until = F.least(F.coalesce(F.lead("day").over(Window.partitionBy("store_id").orderBy("day")), last_day), last_day)
    carried = days.withColumn("until", until).where(F.col("day") < F.col("until")).select(
        "store_id", F.explode(F.sequence(F.col("day") + 1, "until")).alias("day"), F.col("online").alias("carried"))

    placed = orders.where(F.col("state") == "delivered").select("store_id", _since_monday("created_ts").alias("at"), z("price_after_discount").alias("revenue"))
    timeline = placed.where(F.col("at") < end).select("*", day).unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy("store_id", "day").orderBy("at", F.asc_nulls_last("log_id")).rowsBetween(Window.unboundedPreceding, 0)
    sold = timeline.withColumn("online", F.last("online", ignorenulls=True).over(so_far)).where(F.col("log_id").isNull())
    known = sold.join(by_shuffle(carried), ["store_id", "day"], "left").withColumn("online", F.coalesce("online", "carried"))
    return known.where(F.col("online").isNotNull()).select("store_id", "at", "revenue", "online")


def outage_lost_orders(events: DataFrame, orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per store and week: the orders and revenue that a store probably lost while offline.

    A store's offline time is valued at its own rate of orders in the same hour of the week while online. For each store,
    the worth of a week up to each hour is summed up once. An outage's worth is the difference between its two ends, so
    it takes a row for each week that it touches, however long it is.
    """
    end = (monday_of(as_of) - FIRST_MONDAY).days * DAY
    hour, within = F.floor(F.col("at") / HOUR), F.pmod("at", F.lit(HOUR))
    lives = events.groupBy("store_id").agg(F.min(_since_monday("created_ts")).alias("first")).where(F.col("first") < end)

    outages = store_outages(events).select("store_id", _since_monday("start_ts").alias("start"), F.least(F.coalesce(_since_monday("end_ts"), F.lit(end)), F.lit(end)).alias("end"))
    weeks = F.sequence(F.floor(F.col("start") / WEEK), F.floor((F.col("end") - 1) / WEEK))
    in_weeks = outages.where("start < end").select("*", F.explode(weeks).alias("week"))
    monday = F.col("week") * WEEK
    pieces = stored(in_weeks.select("store_id", "week", (F.greatest("start", monday) - monday).alias("start"), (F.least("end", monday + WEEK) - monday).alias("end")), "outage_weeks")
    sold = stored(_orders_with_status(events, orders, end).groupBy("store_id", F.floor(F.col("at") / WEEK).alias("week"), F.pmod(hour, F.lit(168)).alias("slot")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("online").alias("online_orders"), F.sum(F.when(F.col("online"), F.col("revenue"))).alias("online_revenue")), "orders_by_hour")

    # Offline time of each hour of the week: an outage's end counts for all hours before it, less those before its start.
    ends = pieces.select("store_id", F.explode(F.array(F.struct(F.col("end").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("start").alias("at"), F.lit(-1).alias("sign")))).alias("_e")).select("store_id", "_e.*")
    marks = ends.groupBy("store_id", hour.alias("slot")).agg(F.sum("sign").alias("sign"), F.sum(F.col("sign") * within).alias("part"))
    online = sold.groupBy("store_id", "slot").agg(*[F.sum(f"online_{c}").cast("double").alias(c) for c in ("orders", "revenue")])
    slots = lives.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(168).cast("bigint"))).alias("slot"))  # the last one is the week's end
    slots = slots.join(by_shuffle(marks), ["store_id", "slot"], "left").join(by_shuffle(online), ["store_id", "slot"], "left").na.fill(0)
    by_slot = Window.partitionBy("store_id").orderBy("slot")
    offline = F.col("part") + HOUR * F.coalesce(F.sum("sign").over(by_slot.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    begun = F.floor(F.col("first") / HOUR)
    in_first = F.when(F.pmod(begun, F.lit(168)) == F.col("slot"), F.pmod("first", F.lit(HOUR))).otherwise(0)
    time = (F.lit(end // WEEK) - F.ceil((begun - F.col("slot")) / 168)) * HOUR - in_first - offline
    rates = slots.withColumn("time", time).select("store_id", "slot", *[F.when(F.col("time") > 0, F.col(c) / F.col("time")).otherwise(0.0).alias(c) for c in ("orders", "revenue")])
    before = {f"{c}_before": F.coalesce(F.sum(F.col(c) * HOUR).over(by_slot.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) for c in ("orders", "revenue")}
    worth = rates.withColumns(before).groupBy("store_id").agg(F.array_sort(F.collect_list(F.struct("slot", "orders", "revenue", *before))).alias("worth"))

    def up_to(at: str, what: str) -> Column:
        slot = F.get("worth", F.floor(F.col(at) / HOUR).cast("int"))
        return slot[f"{what}_before"] + slot[what] * F.pmod(at, F.lit(HOUR))

    lost = pieces.join(by_shuffle(worth), "store_id").groupBy("store_id", "week").agg(
        F.sum(F.col("end") - F.col("start")).alias("offline"), *[F.sum(up_to("end", c) - up_to("start", c)).alias(f"lost_{c}") for c in ("orders", "revenue")])
    placed = sold.groupBy("store_id", "week").agg(F.sum("orders").alias("orders"))
    grid = lives.select("store_id", F.explode(F.sequence(F.floor(F.col("first") / WEEK), F.lit(end // WEEK - 1).cast("bigint"))).alias("week"))
    out = grid.join(by_shuffle(placed), ["store_id", "week"], "left").join(by_shuffle(lost), ["store_id", "week"], "left").na.fill(0)
    return out.select(
        "store_id", F.date_add(F.lit(FIRST_MONDAY), (F.col("week") * 7).cast("int")).alias("week_start"), F.col("orders").cast("bigint"),
        (F.col("offline") / 60_000_000).cast("double").alias("offline_minutes"), F.col("lost_orders").cast("double"), F.col("lost_revenue").cast("double"))
