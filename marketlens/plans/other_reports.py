"""The advertising report, the trait-cohort export and the search-demand pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import DEFAULT_AS_OF
from marketlens.operators import advertising, cohorts, search
from marketlens.plans import sinks
from marketlens.sources.tables import Tables, current_orders


def advertising_report(
    t: Tables, out_base: str, country: str = advertising.DEFAULT_COUNTRY, current: DataFrame | None = None
) -> DataFrame:
    """The paid-listing report of one country: a document of advertisers for each city and zone, with status,
    coverage, ranking and the zone's roll-up. The roll-ups of a city and of the country are documents without a
    zone and without a city. Filter facets, campaigns, ROAS, billing, proration and reconciliation are extracts
    sorted by store; empty ones are skipped. ``current`` is the current-orders table, if one is published."""
    signups = advertising.ad_signups(t.ad_campaigns, t.stores, country)
    adv = advertising.advertisers(t.stores, signups, country)
    catalog = advertising.ad_campaign_catalog(t.ad_campaigns, t.stores, country)
    billing = advertising.ad_billing(t.ad_charges, catalog, country)
    orders = current_orders(t.order_facts) if current is None else current
    attribution = advertising.ad_attribution_weekly(orders, t.order_details, signups)
    summary = advertising.advertiser_summary(adv, catalog, billing, attribution)
    roas = advertising.ad_roas_weekly(attribution, billing)
    proration = advertising.ad_billing_proration(billing, t.ad_campaigns)
    per_store = (
        adv.join(summary, "store_id", "left")
        .join(advertising.ad_placement_coverage(adv, catalog), "store_id", "left")
        .join(advertising.advertiser_ranking(summary, adv).drop("city_name", "zone"), "store_id", "left")
        .join(advertising.active_signup_counts(signups), "store_id", "left")
    )
    key = F.lit(country).alias("country")
    sections = {
        "advertisers": per_store.select(key, "*"),
        "portfolio": advertising.ad_portfolio_rollup(summary, adv).select(key, "*"),
    }
    docs = sinks.to_documents(sections, ["country", "city_name", "zone"], {"advertisers": ["rank"]})
    path = sinks.publish(docs, out_base, "documents", fmt="json")
    extracts = {
        "campaigns": catalog,
        "roas": roas,
        "billing": billing.drop("period_start_ts", "period_end_ts"),
        "proration": proration,
        "reconciliation": advertising.ad_billing_reconciliation(proration),
        "facets": advertising.facet_values(adv),
    }
    for name, df in extracts.items():
        if not df.isEmpty():
            sinks.publish(df, out_base, name, sort_within=[F.col("facet" if name == "facets" else "store_id")], fmt="csv")
    return t.spark.read.schema("country string, city_name string, zone string, document string").json(path)


def promo_cohort_export(t: Tables, out_base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The daily cohort export as one JSON-lines dataset: each line is one record of a section
    (stores with traits, trait sizes, active enrollments, offers, deal orders). Every section is
    written in parallel; nothing is gathered into one task."""
    members = cohorts.cohort_members(t.stores)
    active = cohorts.active_enrollments(t.promo_campaigns, members, as_of)
    sections = {
        "stores": cohorts.cohort_stores(t.stores, members),
        "traits": cohorts.cohort_sizes(t.spark, t.stores, members),
        "enrollments": cohorts.distinct_enrollments(active),
        "offers": cohorts.offer_catalog(active, t.promo_campaigns, as_of),
        "deal_orders": cohorts.deal_orders(t.redemptions, t.promo_campaigns, members, as_of=as_of),
    }
    lines = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
        lines = part if lines is None else lines.unionByName(part)
    assert lines is not None
    lines = lines.withColumn("generated_for", F.lit(as_of))
    path = sinks.publish(lines, out_base, "export", fmt="json")
    return t.spark.read.schema("section string, record string, generated_for date").json(path)


def search_demand_report(t: Tables, out_base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The search-demand pages: the overview with one row for each brand (quarters, top 10 cities and
    highlights), and one page per brand (top 12 cities)."""
    brands = search.brand_terms(t.stores)
    matches = search.match_brands(search.distinct_searches(t.search_log, as_of), brands)
    quarterly = search.search_demand_quarterly(matches, brands, as_of)
    top10 = search.search_top_cities(matches, 10)
    top12 = search.search_top_cities(matches, 12)
    highlights = search.search_highlights(quarterly, top10)
    pages = None
    for page, cities in ((F.lit("overview"), top10), (F.col("brand"), top12)):
        sections = {"quarters": quarterly, "top_cities": cities, "highlights": highlights}
        docs = sinks.to_documents(sections, ["brand"], {"quarters": ["quarter_start"], "top_cities": ["rank"]}).select(page.alias("page"), "brand", "document")
        pages = docs if pages is None else pages.unionByName(docs)
    path = sinks.publish(pages, out_base, "pages", fmt="json")
    return t.spark.read.schema("page string, brand string, document string").json(path)
