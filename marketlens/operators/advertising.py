"""Paid listings: advertisers, campaign catalog and status, attribution, return on ad spend,
billing proration and reconciliation, and the advertiser list's roll-ups and filters.

Sign-ups and placements are nested arrays of a campaign; they are exploded into rows and reduced
to their join key before any money is summed, so repeated elements never multiply spend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import DEFAULT_AS_OF, micros_between, ntz, week_start
from marketlens.functions.numeric import r, z
from marketlens.operators.orders import scope_orders
from marketlens.sources.tables import by_shuffle, flag

DEFAULT_COUNTRY = "RO"
DEFAULT_NOW = dt.datetime(2026, 2, 11)

# A daily price: a number, optional white space, then a currency word starting with a letter.
PRICE_PATTERN = r"^\s*(\d+(?:\.\d+)?)\s*(\p{L}\S*)\z"


def country_cities(stores: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """City ids that belong to a country (some store row has both)."""
    return stores.where(F.col("country") == country).select("city_id").distinct()


def daily_price() -> dict[str, Column]:
    """``price`` and ``currency`` from a campaign's ``pricing``.

    Malformed JSON parses to NULL as a whole; a numeric or missing price, or text without a
    currency word, gives NULL for both. So does, for the price alone, a number that is too large.
    """
    value = F.try_variant_get(F.try_parse_json("pricing"), "$.price", "variant")
    price = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    ok = price.rlike(PRICE_PATTERN)
    return {
        "price": F.when(ok, F.regexp_extract(price, PRICE_PATTERN, 1)).try_cast("decimal(18,4)"),
        "currency": F.when(ok, F.upper(F.regexp_extract(price, PRICE_PATTERN, 2))),
    }


def ad_prices(ad_campaigns: DataFrame) -> DataFrame:
    """Each campaign's pricing text parsed into a daily price and an upper-cased currency."""
    return ad_campaigns.withColumns(daily_price()).select("campaign_id", "price", "currency")


def segment_code() -> Column:
    """Sales segment code from segment and sub-segment texts, case-sensitive, first match."""
    seg, sub = F.col("segment"), F.col("subsegment")
    return (
        F.when(seg.isNull() | (seg == "") | (seg == "Missing"), "none")
        .when(sub.contains("International Chain"), "IC")
        .when(seg.contains("Enterprise"), "ENT")
        .when(seg.contains("Mid-market"), "MM")
        .when(seg.contains("SMB"), "SMB")
        .otherwise("none")
    )


def store_segments(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", F.coalesce(segment_code(), F.lit("none")).alias("segment_code"))


SIGNUP_FIELDS = ["signup_id", "store_id", "city_id", "start_ts", "end_ts", "state", "signup_type"]


def ad_signups(ad_campaigns: DataFrame, stores: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Listing sign-ups in a country's cities, one row per sign-up element, with its campaign."""
    s = ad_campaigns.select("campaign_id", F.explode("signups").alias("_s"))
    s = s.select(*[F.col(f"_s.{c}").alias(c) for c in SIGNUP_FIELDS], "campaign_id")
    s = s.join(country_cities(stores, country), "city_id", "left_semi")
    return s.select("signup_id", "campaign_id", "store_id", "city_id", "start_ts", "end_ts", "state", "signup_type")


def advertisers(stores: DataFrame, signups: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Stores of the country that ever signed up for a listing in one of its cities, with facets."""
    s = stores.where(F.col("country") == country).join(signups.select("store_id"), "store_id", "left_semi")
    return s.select(
        "store_id", "store_name", "city_name", F.coalesce("zone", F.lit("Undefined")).alias("zone"), "manager",
        "brand", "group_name", F.coalesce(segment_code(), F.lit("none")).alias("segment_code"),
    )


def placement_kind(content_type: Column) -> Column:
    return (
        F.when(content_type.isNull(), "unknown")
        .when(content_type == "category", "home_screen")
        .when(content_type == "search_result", "search")
        .otherwise(content_type)
    )


def ad_campaign_catalog(ad_campaigns: DataFrame, stores: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row per campaign of the country's stores and placement element (one NULL row when it has
    none), with store, dates, state, placement kind, parsed price and effective status."""
    local = stores.where(F.col("country") == country).select("store_id")
    c = ad_campaigns.join(local, "store_id", "left_semi").withColumns({**daily_price(), "status": campaign_status()["status"]})
    e = c.select("*", F.explode_outer("placements").alias("_p"))
    return e.select(
        "campaign_id", "store_id", placement_kind(F.col("_p.content_type")).alias("placement"),
        F.col("_p.city_id").alias("placement_city_id"), "state", "start_ts", "end_ts", "price", "currency", "status",
    )


def ad_billing(ad_charges: DataFrame, catalog: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Charges of the country per store, campaign and period, with the placement and daily price of
    one catalog row per campaign (the greatest placement and city) when the campaign is known."""
    per_campaign = catalog.groupBy("campaign_id").agg(
        F.max_by(F.struct("placement", "price"), F.struct("placement", "placement_city_id")).alias("_c")
    )
    ch = ad_charges.where(F.col("country") == country).join(per_campaign, "campaign_id", "left")
    zero = F.lit(0).cast("decimal(18,4)")
    return ch.select(
        "charge_id", "store_id", "campaign_id", "period_id",
        F.to_date("period_start_ts").alias("period_start"), F.to_date("period_end_ts").alias("period_end"),
        F.coalesce("charge", zero).alias("charge"), F.coalesce("free_days", zero).alias("free_days"),
        F.col("_c.placement").alias("placement"), F.col("_c.price").alias("price"),
        F.col("period_start_ts"), F.col("period_end_ts"),
    )


def _last_signup() -> Column:
    """The last sign-up of a campaign: that of the greatest store, start and id."""
    return F.array_max(F.transform("signups", lambda s: F.struct(s["store_id"], s["start_ts"], s["signup_id"], s["state"])))


def campaign_status(now: dt.datetime = DEFAULT_NOW) -> dict[str, Column]:
    """``ended`` and the effective ``status`` of a campaign, from its last sign-up, its own state and its end."""
    ended = F.coalesce(F.col("end_ts") < ntz(now), F.lit(False))
    last = _last_signup()["state"]
    status = (
        F.when(last == "disabled", "disabled")
        .when(last == "cost_aborted", "aborted")
        .when(last == "active", F.when(ended, "finished").otherwise("active"))
        .when(F.col("state") == "aborted", "aborted")
        .when(ended, "finished")
        .when(F.col("state") == "approved", "active")
        .otherwise(F.col("state"))
    )
    return {"ended": ended, "status": status}


def ad_campaign_status(ad_campaigns: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Each campaign's effective status."""
    found = ad_campaigns.withColumns({"last_signup_id": _last_signup()["signup_id"], **campaign_status(now)})
    return found.select("campaign_id", "store_id", "last_signup_id", "ended", "status")


def active_signup_counts(signups: DataFrame) -> DataFrame:
    """Sign-ups in state ``active`` per store, repeats included, whatever their end date."""
    return signups.where(F.col("state") == "active").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("active_signups")
    )


def ad_attribution_weekly(
    orders: DataFrame, details: DataFrame, signups: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Per signed-up store and week: delivered orders, sponsored, home-screen and search orders
    (independent flags), and total and sponsored GMV."""
    o = scope_orders(orders, as_of, days, ["delivered"]).join(signups.select("store_id"), "store_id", "left_semi")
    j = o.select("order_id", "store_id", "week_start", "gmv").join(
        by_shuffle(details.select("order_id", "is_sponsored", "is_home_placement", "is_search_placement")), "order_id", "inner"
    )
    zero = F.lit(0).cast("decimal(38,0)")
    return j.groupBy("store_id", "week_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(flag("is_sponsored")).alias("sponsored_orders"),
        F.count_if(flag("is_home_placement")).alias("home_orders"),
        F.count_if(flag("is_search_placement")).alias("search_orders"),
        F.coalesce(r(F.sum("gmv"), 0), zero).alias("gmv"),
        F.coalesce(r(F.sum(F.when(flag("is_sponsored"), F.col("gmv"))), 0), zero).alias("sponsored_gmv"),
    )


def roas_tier(roas: Column) -> Column:
    return F.when(roas >= 5, "high").when(roas >= 2, "medium").when(roas.isNotNull(), "low")


def weekly_spend(billing: DataFrame) -> DataFrame:
    """Charges per store and week, each charge wholly in the week its period starts in."""
    return billing.groupBy("store_id", week_start("period_start").alias("week_start")).agg(
        F.sum("charge").alias("spend")
    )


def ad_roas_weekly(attribution: DataFrame, billing: DataFrame) -> DataFrame:
    """Per advertiser and week with attributed orders: spend, sponsored GMV, ROAS and its tier.
    Weeks with spend but no orders have no row."""
    j = attribution.join(weekly_spend(billing), ["store_id", "week_start"], "left")
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(38,2)")
    roas = r(F.when(spend > 0, F.col("sponsored_gmv") / spend), 1)
    return j.select(
        "store_id", "week_start", "sponsored_gmv", spend.alias("spend"), roas.alias("roas"),
        roas_tier(roas).alias("tier"),
    )


def _hours_between(a: Column, b: Column) -> Column:
    return (micros_between(a, b) / 3.6e9).cast("double")


def ad_billing_proration(billing: DataFrame, ad_campaigns: DataFrame) -> DataFrame:
    """Expected charge per billing row from the hours the store's last sign-up for the campaign
    overlaps the billing period, beside the actual charge.

    The sign-up's missing bounds fall back to the campaign's; rows without bounds, and empty
    overlaps, are dropped. The period ends at 00:00 of its end date; free days are not deducted.
    """
    camp = ad_campaigns.select(
        "campaign_id", F.col("start_ts").alias("_c_start"), F.col("end_ts").alias("_c_end"), "signups"
    )
    # A known campaign is one the catalog has: its billing rows carry a placement.
    j = billing.where(F.col("placement").isNotNull()).join(camp, "campaign_id", "inner")
    mine = F.filter("signups", lambda s: s["store_id"] == F.col("store_id"))
    last = F.array_max(F.transform(mine, lambda s: F.struct(s["start_ts"], s["signup_id"], s["end_ts"])))
    j = j.withColumn("_s", last)
    start = F.coalesce(F.col("_s.start_ts"), F.col("_c_start"))
    end = F.coalesce(F.col("_s.end_ts"), F.col("_c_end"))
    lo = F.greatest(F.col("period_start").cast("timestamp_ntz"), start)
    hi = F.least(F.col("period_end").cast("timestamp_ntz"), end)
    hours = _hours_between(lo, hi)
    out = j.where(start.isNotNull() & end.isNotNull()).select(
        "charge_id", "store_id", "campaign_id", "period_id", hours.alias("hours"), "price", "charge"
    )
    out = out.where(F.col("hours") > 0)
    days = F.col("hours") / 24.0
    return out.select(
        "charge_id", "store_id", "campaign_id", "period_id", "hours", days.alias("days"),
        (days * F.coalesce(F.col("price"), F.lit(0)).cast("double")).alias("expected"), "charge",
    )


def ad_billing_reconciliation(proration: DataFrame) -> DataFrame:
    """Expected against actual charges per store and billing period, plus a per-store total row
    (period NULL) over all kept rows."""
    store, period = F.col("store_id"), F.col("period_id")
    out = proration.groupingSets([[store, period], [store]], store, period).agg(
        F.sum("expected").alias("expected"), F.sum("charge").cast("double").alias("actual"))
    return out.withColumn("difference", F.col("actual") - F.col("expected"))


def advertiser_summary(
    advertisers_df: DataFrame,
    catalog: DataFrame,
    billing: DataFrame,
    attribution: DataFrame,
) -> DataFrame:
    """Per advertiser: listings, active listings, all-time spend and free days, sponsored orders
    and GMV, and headline ROAS (180-day GMV over all-time spend). Each input is aggregated to
    store grain before the joins."""
    listings = catalog.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("status") == "active").alias("active_listings")
    )
    money = billing.groupBy("store_id").agg(
        F.sum("charge").cast("decimal(38,2)").alias("spend"), F.sum("free_days").cast("decimal(38,2)").alias("free_days")
    )
    attr = attribution.groupBy("store_id").agg(
        F.sum("sponsored_orders").alias("sponsored_orders"),
        F.sum("sponsored_gmv").cast("decimal(38,0)").alias("sponsored_gmv"),
    )
    j = advertisers_df.select("store_id").join(listings, "store_id", "left").join(money, "store_id", "left").join(
        attr, "store_id", "left"
    )
    z2 = F.lit(0).cast("decimal(38,2)")
    spend = F.coalesce("spend", z2)
    gmv = F.coalesce("sponsored_gmv", F.lit(0).cast("decimal(38,0)"))
    return j.select(
        "store_id",
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce("active_listings", F.lit(0)).cast("bigint").alias("active_listings"),
        spend.alias("spend"),
        F.coalesce("free_days", z2).alias("free_days"),
        F.coalesce("sponsored_orders", F.lit(0)).cast("bigint").alias("sponsored_orders"),
        gmv.alias("sponsored_gmv"),
        r(F.when(spend > 0, gmv / spend), 1).alias("headline_roas"),
    )


def ad_placement_coverage(advertisers_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per advertiser, for home-screen and search placements: active, ended or none."""
    g = catalog.groupBy("store_id").agg(
        *[
            F.struct(
                F.bool_or((F.col("placement") == p) & (F.col("status") == "active")).alias("active"),
                F.bool_or(F.col("placement") == p).alias("any"),
            ).alias(n)
            for n, p in [("_home", "home_screen"), ("_search", "search")]
        ]
    )
    j = advertisers_df.select("store_id").join(g, "store_id", "left")

    def state(c: str) -> Column:
        return F.when(F.col(f"{c}.active"), "active").when(F.col(f"{c}.any"), "ended").otherwise("none")

    return j.select("store_id", state("_home").alias("home"), state("_search").alias("search"))


def ad_portfolio_rollup(summary: DataFrame, advertisers_df: DataFrame) -> DataFrame:
    """Advertiser counts by city and zone, by city, and overall, with active stores, listings,
    spend, and (overall only) distinct cities, zones and managers."""
    j = summary.join(advertisers_df.select("store_id", "city_name", "zone", "manager"), "store_id", "inner")
    level = F.element_at(F.array(*map(F.lit, ["city_zone", "city", "overall"])), F.array_position(F.array(F.lit(0), F.lit(1), F.lit(3)), F.grouping_id()).cast("int"))

    def values(column: str) -> Column:
        return F.when(F.grouping_id() == 3, F.size(F.collect_set(column))).cast("bigint")

    return j.select("*", F.col("city_name").alias("_city"), F.col("zone").alias("_zone")).rollup("city_name", "zone").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("stores"),
        F.count_if(F.col("active_listings") > 0).alias("active_stores"),
        F.sum("active_listings").alias("active_listings"),
        F.sum("spend").cast("decimal(38,2)").alias("spend"),
        values("_city").alias("cities"), values("_zone").alias("zones"), values("manager").alias("managers"),
    ).select("level", "city_name", "zone", "stores", "active_stores", "active_listings", "spend", "cities", "zones", "managers")


def filter_overlapping(
    df: DataFrame, start: str, end: str, lo: dt.date | None, hi: dt.date | None
) -> DataFrame:
    """Rows whose interval ``[start, end]`` overlaps ``[lo, hi]``; a missing bound is open, and a
    NULL start or end counts as open on that side."""
    cond = F.lit(True)
    if hi is not None:
        cond = cond & (F.col(start).isNull() | (F.col(start) <= F.lit(hi)))
    if lo is not None:
        cond = cond & (F.col(end).isNull() | (F.col(end) >= F.lit(lo)))
    return df.where(cond)


def ad_roas_totals(
    roas_weekly: DataFrame,
    attribution: DataFrame,
    lo: dt.date | None = dt.date(2025, 11, 1),
    hi: dt.date | None = dt.date(2026, 2, 11),
) -> DataFrame:
    """Per advertiser over weeks overlapping ``[lo, hi]``: order counts, GMV, spend and ROAS as a
    ratio of sums."""
    j = roas_weekly.select("store_id", "week_start", "spend").join(attribution, ["store_id", "week_start"], "inner")
    j = filter_overlapping(j.withColumn("_week_end", F.date_add("week_start", 6)), "week_start", "_week_end", lo, hi)
    g = j.groupBy("store_id").agg(
        *[F.sum(c).alias(c) for c in ["orders", "sponsored_orders", "home_orders", "search_orders"]],
        F.sum("gmv").cast("decimal(38,0)").alias("gmv"),
        F.sum("sponsored_gmv").cast("decimal(38,0)").alias("sponsored_gmv"),
        F.sum("spend").cast("decimal(38,2)").alias("spend"),
    )
    return g.withColumn("roas", r(F.when(F.col("spend") > 0, F.col("sponsored_gmv") / F.col("spend")), 1))


def advertiser_ranking(summary: DataFrame, advertisers_df: DataFrame) -> DataFrame:
    """Advertisers ranked within city and zone by active listings, then name (binary), then id."""
    j = summary.join(advertisers_df.select("store_id", "city_name", "zone", "store_name"), "store_id", "inner")
    w = Window.partitionBy("city_name", "zone").orderBy(F.col("active_listings").desc(), "store_name", "store_id")
    return j.select("store_id", "city_name", "zone", F.row_number().over(w).alias("rank"))


FACETS = [("city", "city_name"), ("manager", "manager"), ("segment", "segment_code"), ("brand", "brand"), ("group", "group_name")]


def distinct_facets(df: DataFrame, facets: list[tuple[str, str]], parents: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Distinct known (non-NULL, non-empty) values of several facet columns as (facet, parent,
    value) rows. ``parents`` maps a facet name to (value column, parent column) for facets listed
    under a parent value, such as zones per city. One pass over ``df`` unpivots every facet."""
    items = [F.struct(F.lit(f).alias("facet"), F.lit(None).cast("string").alias("parent"), F.col(c).cast("string").alias("value"))
             for f, c in facets]
    items += [F.struct(F.lit(f).alias("facet"), F.col(p).cast("string").alias("parent"), F.col(c).cast("string").alias("value"))
              for f, (c, p) in (parents or {}).items()]
    rows = df.select(F.explode(F.array(*items)).alias("_f")).select("_f.*")
    return rows.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def date_bounds(df: DataFrame, col: str) -> DataFrame:
    """First and last value of a date facet."""
    return df.agg(F.min(col).alias("first"), F.max(col).alias("last"))


def facet_values(advertisers_df: DataFrame) -> DataFrame:
    """Distinct known values of each advertiser facet; zones come with the city they occur in."""
    return distinct_facets(advertisers_df, FACETS, {"zone": ("zone", "city_name")})


FACET_COLUMNS = dict(FACETS + [("zone", "zone")])


def filter_advertisers(
    summary: DataFrame,
    advertisers_df: DataFrame,
    facets: dict[str, list[str]] | None = None,
    status: str = "any",
    text: str = "kitchen",
) -> DataFrame:
    """Advertisers matching facet selections (AND across facets, OR within one), an active-status
    choice, and a trimmed, case-blind substring search over name, id, brand and group."""
    j = summary.join(advertisers_df, "store_id", "inner")
    cond = F.lit(True)
    for facet, values in (facets or {}).items():
        if values:
            cond = cond & F.col(FACET_COLUMNS[facet]).isin(list(values))
    if status == "active":
        cond = cond & (F.col("active_listings") >= 1)
    elif status == "inactive":
        cond = cond & (F.col("active_listings") < 1)
    needle = (text or "").strip().lower()
    if needle:
        hay = [F.lower("store_name"), F.col("store_id").cast("string"), F.lower("brand"), F.lower("group_name")]
        hit = F.lit(False)
        for h in hay:
            hit = hit | F.coalesce(h.contains(needle), F.lit(False))
        cond = cond & hit
    return j.where(cond).select("store_id")


def ad_spend_pacing(
    ad_charges: DataFrame, ad_campaigns: DataFrame, country: str = DEFAULT_COUNTRY, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Per store and billing period: charges, what the sign-up time to date justifies, and listings billed ahead.

    A store's last sign-up for a campaign counts, with the campaign's own dates where it lacks one. Days are exact
    fractions and free days are not deducted. ``ahead`` names the priced campaigns charged above expectation.
    """
    period = ["period_id", F.to_date("period_start_ts").alias("period_start"), F.to_date("period_end_ts").alias("period_end")]
    charges = ad_charges.where(F.col("country") == country).groupBy("store_id", "campaign_id", *period).agg(F.sum(z("charge")).cast("decimal(38,4)").alias("charge"))
    campaigns = ad_campaigns.select("campaign_id", F.col("start_ts").alias("own_start"), F.col("end_ts").alias("own_end"), "signups").join(ad_prices(ad_campaigns).select("campaign_id", "price"), "campaign_id")
    j = charges.join(campaigns, "campaign_id")
    own = F.filter("signups", lambda s: s["store_id"] == F.col("store_id"))
    last = F.array_max(F.transform(own, lambda s: F.struct(s["start_ts"].alias("start_ts"), s["signup_id"].alias("signup_id"), s["end_ts"].alias("end_ts"))))
    j = j.withColumn("last", last)
    start = F.greatest(F.coalesce("last.start_ts", "own_start"), F.col("period_start").cast("timestamp_ntz"))
    end = F.least(F.coalesce("last.end_ts", "own_end"), F.col("period_end").cast("timestamp_ntz"), ntz(as_of + dt.timedelta(days=1)))
    shared = F.greatest(micros_between(start, end), F.lit(0)).cast("decimal(20,0)")
    expected = r(shared * F.coalesce(F.col("price"), F.lit(0)).cast("decimal(18,4)") / F.lit(86_400_000_000).cast("decimal(11,0)"), 2)
    listings = j.withColumn("expected", expected)
    ahead = F.when(F.col("price").isNotNull() & (F.col("charge") > F.col("expected")), F.col("campaign_id"))
    return listings.groupBy("store_id", "period_id", "period_start", "period_end").agg(
        F.sum("charge").cast("decimal(38,4)").alias("charge"), F.sum("expected").cast("decimal(38,2)").alias("expected"), F.array_sort(F.collect_set(ahead)).alias("ahead"))
