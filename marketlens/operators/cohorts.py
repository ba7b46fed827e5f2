"""Trait cohorts of stores, their promo enrollments and offers, and deal orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.calendar import DEFAULT_AS_OF, in_range, lookback

DEFAULT_TRAITS = (301, 302, 303)
DEFAULT_SINCE = dt.date(2026, 1, 1)
DEAL_OFFER_TYPE = "double_deal"


def memberships(stores: DataFrame) -> DataFrame:
    """All trait memberships of stores, one row per array element."""
    return stores.select("store_id", F.explode("traits").alias("_t")).select("store_id", "_t.*")


def cohort_members(
    stores: DataFrame, trait_ids: tuple[int, ...] = DEFAULT_TRAITS, since: dt.date = DEFAULT_SINCE
) -> DataFrame:
    """Memberships of the chosen traits created since a date and not deleted (NULL is dropped).
    Repeated elements stay repeated."""
    m = memberships(stores)
    return m.where(
        F.col("trait_id").isin(list(trait_ids))
        & (F.col("created_date") >= F.lit(since))
        & (F.col("is_deleted") == F.lit(False))
    ).select("trait_id", "store_id", "created_date")


def cohort_sizes(
    spark: SparkSession, stores: DataFrame, members: DataFrame, trait_ids: tuple[int, ...] = DEFAULT_TRAITS
) -> DataFrame:
    """Each chosen trait with its smallest known name and distinct member count (0 if empty)."""
    ids = spark.createDataFrame([(int(i),) for i in trait_ids], "trait_id bigint")
    names = memberships(stores).groupBy("trait_id").agg(F.min("trait_name").alias("trait_name"))
    counts = members.groupBy("trait_id").agg(F.count_distinct("store_id").alias("stores"))
    j = ids.join(names, "trait_id", "left").join(counts, "trait_id", "left")
    return j.select("trait_id", "trait_name", F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores"))


def cohort_stores(stores: DataFrame, members: DataFrame, country: str = "RO") -> DataFrame:
    """Every active or hidden store of a country with its sorted distinct cohort trait ids."""
    s = stores.where((F.col("country") == country) & F.col("status").isin("active", "hidden"))
    t = members.groupBy("store_id").agg(F.array_sort(F.collect_set("trait_id")).alias("_ids"))
    j = s.select("store_id", "store_name", "city_name", "status").join(t, "store_id", "left")
    ids = F.coalesce("_ids", F.array().cast("array<bigint>"))
    return j.select("store_id", "store_name", "city_name", "status", ids.alias("trait_ids"),
                    (F.size(ids) > 0).alias("in_cohort"))


ENROLLMENT_FIELDS = [
    "store_id", "offer_id", "offer_type", "promo_type", "offer_mode", "objective", "state", "bundle_id",
    "offer_start_ts", "offer_end_ts", "enrolled_date",
]


def enrollments(promo_campaigns: DataFrame) -> DataFrame:
    """Promo enrollment elements as rows, with their campaign id."""
    e = promo_campaigns.select("campaign_id", F.explode("enrollments").alias("_e"))
    return e.select("campaign_id", *[F.col(f"_e.{c}").alias(c) for c in ENROLLMENT_FIELDS])


def active_enrollments(
    promo_campaigns: DataFrame, members: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 28
) -> DataFrame:
    """Active enrollments of cohort stores that began within the lookback, repeats included."""
    lo, hi = lookback(as_of, days)
    e = enrollments(promo_campaigns).where(
        (F.col("state") == "active") & in_range("enrolled_date", lo, hi)
    )
    e = e.join(members.select("store_id"), "store_id", "left_semi")
    return e.select(
        "store_id", "offer_id", "offer_type", "promo_type", "offer_mode", "objective", "state", "campaign_id",
        "bundle_id", "offer_start_ts", "offer_end_ts",
    )


OFFER_KEY = ["offer_id", "offer_type", "offer_mode", "objective", "campaign_id", "bundle_id", "offer_start_ts",
             "offer_end_ts"]
CAMPAIGN_TERMS = ["name", "bonus_type", "bonus_pct", "bonus_max", "cost_share_pct", "city_id", "start_ts", "end_ts"]


def offer_catalog(
    active: DataFrame, promo_campaigns: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 35
) -> DataFrame:
    """Distinct offers of active enrollments with their campaign's terms when the campaign was
    created within the lookback."""
    lo, _ = lookback(as_of, days)
    recent = promo_campaigns.where(F.col("created_date") >= F.lit(lo)).select("campaign_id", *CAMPAIGN_TERMS)
    return active.select(*OFFER_KEY).distinct().join(recent, "campaign_id", "left").select(*OFFER_KEY, *CAMPAIGN_TERMS)


def distinct_enrollments(active: DataFrame) -> DataFrame:
    """Campaign-level enrollment rows collapsed to distinct store offers."""
    return active.select(
        "store_id", "offer_id", "offer_type", "offer_mode", "objective", "state", "offer_start_ts", "offer_end_ts"
    ).distinct()


def deal_orders(
    redemptions: DataFrame,
    promo_campaigns: DataFrame,
    members: DataFrame,
    offer_type: str = DEAL_OFFER_TYPE,
    since: dt.date = DEFAULT_SINCE,
    as_of: dt.date = DEFAULT_AS_OF,
    country: str = "RO",
    days: int = 28,
) -> DataFrame:
    """Recent redemptions at cohort stores for campaigns that any cohort store is actively
    enrolled in with the offer type. Store and campaign are tested separately, not as a pair."""
    cohort = members.select("store_id")
    deal = (
        enrollments(promo_campaigns)
        .where((F.col("offer_type") == offer_type) & (F.col("state") == "active") & (F.col("enrolled_date") >= F.lit(since)))
        .join(cohort, "store_id", "left_semi")
        .select("campaign_id")
    )
    lo, hi = lookback(as_of, days)
    red = redemptions.where((F.col("country") == country) & in_range("order_date", lo, hi))
    red = red.join(deal, "campaign_id", "left_semi").join(cohort, "store_id", "left_semi")
    return red.select(
        "redemption_id", "order_id", "store_id", "order_date", "campaign_id", "objective", "discount",
        "platform_spend", "store_spend",
    )
