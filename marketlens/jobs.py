"""Jobs: each analysis bound to the tables stored under one folder.

Every function here takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` with their declared schemas, and returns the result DataFrame with
the documented column names and types. Defaults (``as_of`` 2026-02-11, lookbacks, country) are the
operators' parameter defaults; call the operators directly to change them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import advertising, cohorts, customers, estimates, exam_leaks, forecast, risk, finance, items, network, operations, promotions, quality, search
from marketlens.operators import orders as order_ops
from marketlens.plans import order_journal as journals
from marketlens.plans import chain_report, other_reports, roster_report, sinks, store_report
from marketlens.session import shared_root, stored
from marketlens.sources import ingest
from marketlens.sources.tables import Tables, current_orders, money_rows


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _orders(t: Tables) -> DataFrame:
    return current_orders(t.order_facts)


def _money(t: Tables) -> DataFrame:
    return money_rows(t.order_money)


def _cols(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast to a ``name type, ...`` column list."""
    out = []
    for p in [x.strip() for x in spec.split(", ")]:
        name, typ = p.split(" ", 1)
        out.append(F.col(name).cast(typ).alias(name))
    return df.select(*out)


# --- orders and revenue -------------------------------------------------------------------------


def weekly_store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per store and ISO week over 56 days: count, check, cooking, bad and ticketed."""
    t = _t(spark, data_dir)
    return _cols(
        order_ops.weekly_store_kpis(_orders(t)),
        "store_id bigint, week_start date, store_name string, orders bigint, avg_check decimal(38,0), "
        "total_gmv decimal(38,0), avg_cooking decimal(38,1), bad_orders bigint, ticket_orders bigint",
    )


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per store and week with rounded revenue, fees with VAT, refunds and net income."""
    t = _t(spark, data_dir)
    return _cols(
        order_ops.weekly_revenue(_orders(t)),
        "store_id bigint, week_start date, orders bigint, revenue decimal(38,0), fees decimal(38,0), "
        "refunds decimal(38,0), net_income decimal(38,0)",
    )


def weekly_revenue_compensated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue over delivered orders with a money row, adding back the platform discount."""
    t = _t(spark, data_dir)
    return _cols(
        order_ops.weekly_revenue_compensated(_orders(t), _money(t)),
        "store_id bigint, week_start date, orders bigint, revenue decimal(38,0), fees decimal(38,0), "
        "refunds decimal(38,0), compensation decimal(38,0), net_income decimal(38,0)",
    )


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current order with ISO week start, end, label and reporting month."""
    t = _t(spark, data_dir)
    return order_ops.order_calendar(_orders(t))


def order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders restated after first load: first and final state, refund change and delay."""
    t = _t(spark, data_dir)
    return order_ops.order_restatements(t.order_facts)


def order_money_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and week: delivered orders missing, duplicating or misdating their money row."""
    t = _t(spark, data_dir)
    return order_ops.order_money_audit(_orders(t), t.order_money)


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered order with a money row: prices, discounts by payer, fees, refund, net income."""
    t = _t(spark, data_dir)
    return finance.order_ledger(_orders(t), _money(t))


LEDGER_ALL_STATES_COLUMNS = [
    "order_id", "store_id", "order_date", "state", "fail_reason", "has_money_row", "food_revenue", "fee_net",
    "extra_fee_net", "total_fee_gross", "platform_discount", "refund", "net_income",
]


def order_ledger_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger for orders in every state over 364 days, with fail reasons and money-row presence."""
    t = _t(spark, data_dir)
    return finance.order_ledger_all_states(_orders(t), _money(t)).select(*LEDGER_ALL_STATES_COLUMNS)


def order_ledger_compensated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered-order ledger with the platform discount added back and promotion names and amounts."""
    t = _t(spark, data_dir)
    return finance.order_ledger_compensated(_orders(t), _money(t), t.redemptions).select(
        "order_id", "store_id", "order_date", "platform_discount", "net_income", "promo_names",
        "promo_discount", "promo_platform_spend", "promo_store_spend",
    )


def subscription_fee_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores charging subscription extra fees and the delivered orders that carry one."""
    t = _t(spark, data_dir)
    return finance.subscription_fee_flags(_orders(t), _money(t))


def ledger_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee net/VAT/gross split, discount payer and negative-income flag per all-state ledger order."""
    t = _t(spark, data_dir)
    return finance.ledger_breakdowns(finance.order_ledger_all_states(_orders(t), _money(t)))


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month: orders by outcome and sums of the all-state ledger's money columns."""
    t = _t(spark, data_dir)
    return finance.ledger_totals(finance.order_ledger_all_states(_orders(t), _money(t)))


def order_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with promotions: sorted distinct campaign names and summed amounts by payer."""
    t = _t(spark, data_dir)
    return finance.order_promos(t.redemptions)


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compensated-ledger orders of 5–25 January 2026 that redeemed a promotion."""
    t = _t(spark, data_dir)
    led = finance.order_ledger_compensated(_orders(t), _money(t), t.redemptions)
    return finance.filter_orders(led).select("order_id", "order_date")


# --- complaints and cancellations ---------------------------------------------------------------


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected, cancelled and failed orders of the lookback with reason and failure comment."""
    t = _t(spark, data_dir)
    return quality.cancelled_orders(_orders(t), t.order_details)


def complaint_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose detail row is bad or ticketed, with check, cooking, rating and tags."""
    t = _t(spark, data_dir)
    return quality.complaint_orders(_orders(t), t.order_details).drop("failure_comment", "success_comment")


def comment_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure comments with staff names, reasons and links removed."""
    t = _t(spark, data_dir)
    return quality.comment_redaction(t.order_details)


def complaint_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable narrative per complaint order from redacted comments and decoded tags."""
    t = _t(spark, data_dir)
    return quality.complaint_narratives(quality.complaint_orders(_orders(t), t.order_details))


# --- store operations ---------------------------------------------------------------------------


def _ops_daily(t: Tables, days: int = 56) -> DataFrame:
    return operations.ops_daily(t.store_days, days=days)


def ops_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: trailing availability, acceptance, photo coverage and best rating."""
    return _ops_daily(_t(spark, data_dir))


def ops_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's newest daily operations snapshot within the lookback."""
    return operations.ops_latest(_ops_daily(_t(spark, data_dir)))


def ops_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly operations from Monday snapshots, with the partner-level fallback to latest rows."""
    t = _t(spark, data_dir)
    return operations.ops_weekly(_ops_daily(t), t.stores)


def ops_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store-week with orders: the week's snapshot, else the store's latest whole row."""
    t = _t(spark, data_dir)
    return operations.ops_effective(order_ops.weekly_store_kpis(_orders(t)), _ops_daily(t), t.stores).drop("photo_coverage")


def _network_ops(t: Tables) -> DataFrame:
    return operations.network_ops(operations.ops_latest(_ops_daily(t)), t.stores)


def network_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner: mean latest availability and acceptance, mean positive rating, verdicts."""
    return _network_ops(_t(spark, data_dir))


def _network_kpis(t: Tables, days: int = 56) -> DataFrame:
    return network.network_kpis(order_ops.weekly_store_kpis(_orders(t), days=days), t.stores)


def ops_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and week with orders: mean availability and acceptance of weekly snapshots."""
    t = _t(spark, data_dir)
    return operations.ops_trend(_network_kpis(t), operations.ops_weekly(_ops_daily(t), t.stores))


def availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: availability percentage, minutes and hours online, and a band."""
    return operations.availability_daily(_t(spark, data_dir).store_days)


def availability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store by weekday availability grid for the last full week, with mean and band."""
    t = _t(spark, data_dir)
    return operations.availability_matrix(operations.availability_daily(t.store_days), t.stores)


def availability_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes of each store in the week of 2 February 2026, newest first."""
    return operations.availability_events(_t(spark, data_dir).availability_log)


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline periods of each store from its status log, in event-time order."""
    t = _t(spark, data_dir)
    return operations.store_outages(operations.distinct_status_events(t.availability_log))


def outage_minutes_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline minutes per store and ISO week from the status log, outages split at week ends."""
    t = _t(spark, data_dir)
    return operations.outage_minutes_weekly(operations.store_outages(operations.distinct_status_events(t.availability_log)))


# --- network roll-ups ---------------------------------------------------------------------------


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores shown in partner reports with display name, short name, city and order presence."""
    t = _t(spark, data_dir)
    o = _orders(t)
    scoped = order_ops.scope_orders(o, states=["delivered"])
    return network.store_directory(order_ops.weekly_store_kpis(o), scoped, t.stores)


def period_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct weeks of each partner with previous week, latest flag and trading flag."""
    t = _t(spark, data_dir)
    o = _orders(t)
    return network.period_axis(order_ops.weekly_store_kpis(o), order_ops.weekly_revenue(o), t.stores)


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and week: orders, weighted check and cooking, bad rate, trading stores."""
    return _network_kpis(_t(spark, data_dir))


def _revenue_summary(t: Tables) -> DataFrame:
    return network.revenue_summary(order_ops.weekly_revenue(_orders(t)), t.stores)


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and week: store revenue rows ranked by net income plus a total row."""
    return _revenue_summary(_t(spark, data_dir))


def monthly_store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly store KPIs over 364 days rolled up to reporting months."""
    t = _t(spark, data_dir)
    return network.monthly_store_kpis(order_ops.weekly_store_kpis(_orders(t), days=364))


def monthly_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of weekly availability, acceptance and photo coverage over 364 days."""
    t = _t(spark, data_dir)
    return network.monthly_ops(operations.ops_weekly(_ops_daily(t, 364), t.stores))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rounded revenue measures over 364 days summed per store and reporting month."""
    t = _t(spark, data_dir)
    return network.monthly_revenue(order_ops.weekly_revenue(_orders(t), days=364))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change of store KPIs against the partner's previous week with data."""
    t = _t(spark, data_dir)
    return network.period_change(order_ops.weekly_store_kpis(_orders(t)), t.stores)


def _kpi_alerts(t: Tables) -> DataFrame:
    return network.kpi_alerts(_network_kpis(t), _network_ops(t))


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and week: order swing, availability and bad-rate alert flags."""
    return _kpi_alerts(_t(spark, data_dir))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by orders within partner weeks with change, operations and a total row."""
    t = _t(spark, data_dir)
    weekly = stored(order_ops.weekly_store_kpis(_orders(t)), "store_weeks")
    return network.store_scorecard(weekly, t.stores, operations.ops_effective(weekly, _ops_daily(t), t.stores))


def top_items_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent basket items per store and week among delivered orders."""
    t = _t(spark, data_dir)
    return items.top_items_weekly(_orders(t), t.basket_items)


def top_items_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top ten items per store from weekly top-ten lists over 364 days."""
    t = _t(spark, data_dir)
    return items.top_items_monthly(items.top_items_weekly(_orders(t), t.basket_items, days=364))


def _customer_mix(t: Tables) -> DataFrame:
    return customers.customer_mix_weekly(_orders(t))


def customer_mix_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and week: distinct, new and returning customers, orders and frequency."""
    return _customer_mix(_t(spark, data_dir))


def network_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer mix summed per partner and week with frequency, returning share and change."""
    t = _t(spark, data_dir)
    return network.network_customers(_customer_mix(t), t.stores)


# --- promotions ---------------------------------------------------------------------------------


def _promo_weekly(t: Tables) -> DataFrame:
    return promotions.promo_weekly(_orders(t), t.redemptions)


def promo_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, store and campaign: distinct delivered promo orders and summed amounts."""
    return _promo_weekly(_t(spark, data_dir))


def _promo_penetration(t: Tables) -> DataFrame:
    return promotions.promo_penetration(_orders(t), t.redemptions, t.stores, _promo_weekly(t))


def promo_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and week: delivered orders with promotions, their share and summed amounts."""
    return _promo_penetration(_t(spark, data_dir))


def promo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner, campaigns ranked by promo orders with share and main type."""
    t = _t(spark, data_dir)
    return promotions.promo_leaderboard(_promo_weekly(t), _orders(t), t.stores)


def promo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct promotion name classified into kind, percent, payer split, cap or target."""
    return promotions.promo_labels(_t(spark, data_dir).redemptions)


def promo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw promotion names grouped under one normalised label."""
    return promotions.promo_catalog(promotions.promo_labels(_t(spark, data_dir).redemptions))


def _campaign_weekly(t: Tables) -> DataFrame:
    return promotions.campaign_weekly(t.redemptions)


def campaign_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, store and week over a year: redemptions and amounts with terms and label."""
    return _campaign_weekly(_t(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner, month and campaign: redemptions, spend, stores and payer, ranked."""
    t = _t(spark, data_dir)
    return promotions.campaign_summary(_campaign_weekly(t), t.stores)


def campaign_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and week with orders over a year: campaign spend and redemptions, zero-filled."""
    t = _t(spark, data_dir)
    return promotions.campaign_spend_trend(_network_kpis(t, days=364), _campaign_weekly(t), t.stores)


def budget_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and store: promotion spend against a 2500 monthly budget, plus partner totals."""
    t = _t(spark, data_dir)
    cw = _campaign_weekly(t)
    return promotions.budget_utilisation(promotions.campaign_summary(cw, t.stores), cw, t.stores)


def partner_week_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per partner and week: orders, bad rate, net income, promo share, customers, change."""
    t = _t(spark, data_dir)
    columns = ["order_id", "order_date", "created_ts", "store_id", "store_name", "user_id", "state", "gmv", "cooking_minutes",
               "price_after_discount", "commission", "refunded", "is_bad", "has_ticket"]
    orders = stored(order_ops.scope_orders(_orders(t), states=["delivered"]).select(*columns), "digest_orders")
    kpis = network.with_orders_change(network.network_kpis(order_ops.weekly_store_kpis(orders), t.stores))
    income = network.revenue_summary(order_ops.weekly_revenue(orders), t.stores).where(F.col("store_id").isNull())
    promos = promotions.promo_penetration(orders, t.redemptions, t.stores, promotions.promo_weekly(orders, t.redemptions))
    mix = network.network_customers(customers.customer_mix_weekly(orders), t.stores)
    keys = ["partner_id", "week_start"]
    return (
        kpis.select(*keys, "orders", "bad_rate", "orders_change")
        .join(income.select(*keys, "net_income"), keys, "left")
        .join(promos.select(*keys, F.col("share").alias("promo_share")), keys, "left")
        .join(mix.select(*keys, "unique_customers"), keys, "left")
        .select(*keys, "orders", "bad_rate", "net_income", "promo_share", "unique_customers", "orders_change")
    )


# --- paid listings ------------------------------------------------------------------------------


class _Ads:
    """The advertising inputs of one country. With ``keep``, those that a job reads several times are stored."""

    def __init__(self, t: Tables, country: str = advertising.DEFAULT_COUNTRY, keep: bool = False):
        def kept(df: DataFrame, name: str) -> DataFrame:
            return stored(df, name) if keep else df

        self.t = t
        self.signups = kept(advertising.ad_signups(t.ad_campaigns, t.stores, country), "ad_signups")
        self.advertisers = advertising.advertisers(t.stores, self.signups, country)
        self.catalog = kept(advertising.ad_campaign_catalog(t.ad_campaigns, t.stores, country), "ad_catalog")
        self.billing = advertising.ad_billing(t.ad_charges, self.catalog, country)
        self.status = advertising.ad_campaign_status(t.ad_campaigns)

    @property
    def attribution(self) -> DataFrame:
        return advertising.ad_attribution_weekly(_orders(self.t), self.t.order_details, self.signups)

    @property
    def summary(self) -> DataFrame:
        return advertising.advertiser_summary(self.advertisers, self.catalog, self.billing, self.attribution)

    @property
    def roas_weekly(self) -> DataFrame:
        return advertising.ad_roas_weekly(self.attribution, self.billing)

    @property
    def proration(self) -> DataFrame:
        return advertising.ad_billing_proration(self.billing, self.t.ad_campaigns)


def ad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad campaign's pricing text parsed into a daily price and currency."""
    return advertising.ad_prices(_t(spark, data_dir).ad_campaigns)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's sales segment code from its segment and sub-segment texts."""
    return advertising.store_segments(_t(spark, data_dir).stores)


def advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores of the country that signed up for a paid listing in its cities, with facets."""
    return _Ads(_t(spark, data_dir)).advertisers


def ad_campaign_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ad campaign and placement link with store, dates, state, kind and price."""
    return _Ads(_t(spark, data_dir)).catalog.drop("status")


def ad_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing sign-ups in the country's cities with campaign, interval, state and type."""
    return _Ads(_t(spark, data_dir)).signups


def ad_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges and free days per store, campaign and period with placement and daily price."""
    return _Ads(_t(spark, data_dir)).billing.drop("period_start_ts", "period_end_ts")


def ad_campaign_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's effective status from its last sign-up, state and end time."""
    return _Ads(_t(spark, data_dir)).status


def active_signup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups in state active per store, ignoring end dates."""
    return advertising.active_signup_counts(_Ads(_t(spark, data_dir)).signups)


def ad_attribution_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signed-up store and week over 180 days: delivered, sponsored, home and search orders."""
    return _Ads(_t(spark, data_dir)).attribution


def ad_roas_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and week with orders: spend, sponsored GMV, ROAS and tier."""
    return _Ads(_t(spark, data_dir)).roas_weekly


def ad_billing_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected charge per billing row from sign-up overlap hours, beside the actual charge."""
    return _Ads(_t(spark, data_dir)).proration.drop("period_id")


def ad_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against actual ad charges per store and period, and per store overall."""
    return advertising.ad_billing_reconciliation(_Ads(_t(spark, data_dir)).proration)


def advertiser_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: listings, active listings, spend, free days, sponsored orders, ROAS."""
    return _Ads(_t(spark, data_dir), keep=True).summary


def ad_placement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: home-screen and search placement state (active, ended or none)."""
    a = _Ads(_t(spark, data_dir))
    return advertising.ad_placement_coverage(a.advertisers, a.catalog)


def ad_portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertiser counts by city and zone, by city and overall with spend and facets."""
    a = _Ads(_t(spark, data_dir), keep=True)
    return advertising.ad_portfolio_rollup(a.summary, a.advertisers)


def ad_roas_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser over weeks overlapping 1 Nov 2025 – 11 Feb 2026: counts, GMV, spend, ROAS."""
    a = _Ads(_t(spark, data_dir))
    return advertising.ad_roas_totals(a.roas_weekly, a.attribution)


def advertiser_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertisers ranked within city and zone by active listings, then name."""
    a = _Ads(_t(spark, data_dir), keep=True)
    return advertising.advertiser_ranking(a.summary, a.advertisers)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct filter values of the advertiser list, zones per city."""
    return advertising.facet_values(_Ads(_t(spark, data_dir)).advertisers)


def filter_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertisers whose name, id, brand or group contains "kitchen"."""
    a = _Ads(_t(spark, data_dir), keep=True)
    return advertising.filter_advertisers(a.summary, a.advertisers)


# --- trait cohorts ------------------------------------------------------------------------------


def _members(t: Tables) -> DataFrame:
    return cohorts.cohort_members(t.stores)


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store memberships of traits 301–303 created since 2026-01-01 and not deleted."""
    return _members(_t(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chosen trait with its name and distinct member store count."""
    t = _t(spark, data_dir)
    return cohorts.cohort_sizes(spark, t.stores, _members(t))


def cohort_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active or hidden RO store with its sorted cohort trait ids."""
    t = _t(spark, data_dir)
    return cohorts.cohort_stores(t.stores, _members(t))


def _active_enrollments(t: Tables) -> DataFrame:
    return cohorts.active_enrollments(t.promo_campaigns, _members(t))


def active_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active promo enrollments of cohort stores that began within the last 28 days."""
    return _active_enrollments(_t(spark, data_dir))


def offer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct offers of active enrollments with recent campaigns' terms."""
    t = _t(spark, data_dir)
    return cohorts.offer_catalog(_active_enrollments(t), t.promo_campaigns)


def distinct_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active enrollments collapsed to distinct store offers."""
    return cohorts.distinct_enrollments(_active_enrollments(_t(spark, data_dir)))


def deal_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent redemptions at cohort stores for campaigns with active double-deal enrollments."""
    t = _t(spark, data_dir)
    return cohorts.deal_orders(t.redemptions, t.promo_campaigns, _members(t))


# --- search demand ------------------------------------------------------------------------------


class _Search:
    def __init__(self, t: Tables):
        self.brands = search.brand_terms(t.stores)
        self.matches = search.match_brands(search.distinct_searches(t.search_log), self.brands)

    @property
    def quarterly(self) -> DataFrame:
        return search.search_demand_quarterly(self.matches, self.brands)

    def top_cities(self, k: int | None = 10) -> DataFrame:
        return search.search_top_cities(self.matches, k)


def search_demand_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and distinct searchers per brand and quarter, zero-filled, partial quarter marked."""
    return _Search(_t(spark, data_dir)).quarterly


def search_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand, the ten cities with most matching searches as a percent of the leader."""
    return _Search(_t(spark, data_dir)).top_cities()


def search_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: total searches, peak quarter and top city."""
    s = _Search(_t(spark, data_dir))
    return search.search_highlights(s.quarterly, s.top_cities())


def search_conversion_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and quarter: searches that led to an order within a day, at the brand or at a rival."""
    t = _t(spark, data_dir)
    return search.search_conversion_quarterly(search.distinct_searches(t.search_log), search.brand_terms(t.stores), _orders(t), t.stores)


# --- money, customers, baskets and promotions over longer periods --------------------------------


def partner_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly money statement per partner and month with a total row; writes one document per partner."""
    t = _t(spark, data_dir)
    statement = stored(finance.partner_statement(finance.order_ledger_all_states(_orders(t), _money(t)), t.ad_charges, t.stores), "partner_statement")
    docs = sinks.to_documents({"months": statement}, ["partner_id"], {"months": ["month_start"]})
    sinks.publish(docs, _out(spark, "partner_statement"), "documents", sort_within=[F.col("partner_id")], fmt="json")
    return statement


def customer_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and first-order month: customers who come back in each later month."""
    t = _t(spark, data_dir)
    return customers.customer_retention_monthly(_orders(t), t.stores)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: menu items ordered together, how often, and how much more often than chance."""
    t = _t(spark, data_dir)
    return items.items_bought_together(_orders(t), t.basket_items)


def promo_uplift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and week: orders of its stores against their usual share of the market."""
    t = _t(spark, data_dir)
    return promotions.promo_uplift_weekly(stored(promotions.weekly_order_counts(_orders(t)), "store_weeks"), t.redemptions)


def ad_spend_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and billing period: ad charges against what sign-up time to date justifies."""
    t = _t(spark, data_dir)
    return advertising.ad_spend_pacing(t.ad_charges, t.ad_campaigns)


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints and cancellations in one list with readable labels and redacted comments."""
    t = _t(spark, data_dir)
    return quality.incident_report(_orders(t), t.order_details, t.code_labels)


def roster_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly KPIs, changes, availability and status changes for freely chosen lists of stores."""
    t = _t(spark, data_dir)
    report = stored(roster_report.roster_week_report(t.report_rosters, t.stores, _orders(t), t.store_days, t.availability_log), "roster_week_report")
    roster_report.write_roster_report(report, t.report_rosters, _out(spark, "roster_week_report"))
    return report


def customer_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner and month: its share of its customers' orders, exclusive customers and the top rival."""
    t = _t(spark, data_dir)
    return customers.customer_share_monthly(_orders(t), t.stores)


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weeks whose reported orders, refunds or income changed through later restatements."""
    return order_ops.report_corrections(_t(spark, data_dir).order_facts)


def store_peer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's place among the stores of its city in orders, check, cooking, bad and lost orders."""
    t = _t(spark, data_dir)
    return network.store_peer_standing(_orders(t), t.stores)


def order_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of a year in readable words; writes one list per store, newest orders first."""
    t = _t(spark, data_dir)
    journal = stored(journals.order_journal(_orders(t), _money(t), t.order_details, t.redemptions, t.code_labels), "order_journal")
    journals.write_journals(journal, _out(spark, "order_journal"))
    return journal


def outage_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and week: orders and revenue probably lost while offline, by the store's own usual rate."""
    t = _t(spark, data_dir)
    events = stored(operations.distinct_status_events(t.availability_log), "status_events")
    return operations.outage_lost_orders(events, _orders(t))


def benchmark_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each benchmark item the crawled corpus contains after each crawl."""
    t = _t(spark, data_dir)
    return exam_leaks.benchmark_drift(t.exam_items, t.crawl_texts)


# --- estimates and models -----------------------------------------------------------------------


def approx_weekly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per store and week over the whole order history."""
    return estimates.approx_weekly_customers(_orders(_t(spark, data_dir)))


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per store and month."""
    return estimates.approx_check_quantiles(_orders(_t(spark, data_dir)))


def approx_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised search queries holding at least 1% of their quarter's searches."""
    return estimates.approx_top_queries(_t(spark, data_dir).search_log)


def bad_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores for delivered orders of 2026-01-01 to 2026-02-11 from a model of earlier orders."""
    return risk.bad_order_risk(_orders(_t(spark, data_dir)))


def weekly_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each store's delivered orders for the next four weeks."""
    return forecast.weekly_orders_forecast(_orders(_t(spark, data_dir)))


# --- reports, extracts and ingest (these write under the session's shared folder) ---------------


def _out(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/marketlens/{name}"


def store_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store over the 56-day window: orders, revenue, fees, net income, cancellations,
    complaints and order-weighted check and cooking time."""
    t = _t(spark, data_dir)
    return store_report.store_window_totals(store_report.store_week_sheet(_orders(t), t.order_details))


def single_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-store report for every store: writes documents, ledger, cancellation and complaint
    lists, and returns the weekly sheet."""
    t = _t(spark, data_dir)
    return store_report.single_store_report(_orders(t), _money(t), t.order_details, _out(spark, "single_store_report"))


def _chain_report(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    t = _t(spark, data_dir)
    return chain_report.chain_report(t, preset, _out(spark, f"{preset}_chain_report"), current=_orders(t))


def basic_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8-week chain report per partner (documents and extracts)."""
    return _chain_report(spark, data_dir, "basic")


def extended_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain report without the running week, with promotions, customers and availability."""
    return _chain_report(spark, data_dir, "extended")


def yearly_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 52-week chain report with monthly roll-ups, campaigns and budgets."""
    return _chain_report(spark, data_dir, "yearly")


def advertising_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paid-listing report for RO: advertisers by city and zone, and campaign, ROAS, billing extracts."""
    t = _t(spark, data_dir)
    return other_reports.advertising_report(t, _out(spark, "advertising_report"), current=_orders(t))


def promo_cohort_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trait-cohort export as one JSON-lines dataset of sections."""
    return other_reports.promo_cohort_export(_t(spark, data_dir), _out(spark, "promo_cohort_export"))


def search_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search-demand overview and per-brand pages."""
    return other_reports.search_demand_report(_t(spark, data_dir), _out(spark, "search_demand_report"))


LEDGER_EXTRACT_COLUMNS = [
    "order_id", "partner_id", "month_start", "order_date", "food_revenue", "total_fee_gross", "refund", "net_income",
]


def ledger_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered-order ledger over 364 days written one folder per partner and month, newest
    first within each file; returns the rows read back from the files."""
    t = _t(spark, data_dir)
    led = finance.order_ledger(_orders(t), _money(t), days=364)
    led = network.with_partner(led, t.stores, "left").withColumn("month_start", F.trunc("order_date", "month"))
    ordered = led.select("order_id", "partner_id", "month_start", *[c for c in led.columns if c not in ("order_id", "partner_id", "month_start")])
    path = sinks.publish(
        ordered, _out(spark, "ledger_extract"), "ledger", partition_by=["partner_id", "month_start"],
        sort_within=[F.col("order_date").desc(), F.col("order_id").desc()],
    )
    back = spark.read.parquet(path).withColumn("partner_id", F.col("partner_id").cast("bigint"))
    return back.withColumn("month_start", F.col("month_start").cast("date")).select(*LEDGER_EXTRACT_COLUMNS)


def order_facts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw order versions, quarantine bad rows, publish one current row per order."""
    t = _t(spark, data_dir)
    raw = ingest.read_raw(spark, t.path("order_facts"), "order_facts")
    cur = ingest.order_facts_ingest(raw, f"{_out(spark, 'order_facts_ingest')}/{uuid.uuid4().hex}")
    return cur.select("order_id", "store_id", "order_date", "state", "updated_ts", "gmv", "refunded", "version_count")


def search_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate searches, normalise query text and publish searches by day."""
    t = _t(spark, data_dir)
    out = ingest.search_log_ingest(ingest.read_raw(spark, t.path("search_log"), "search_log"), _out(spark, "search_log_ingest"))
    return out.select("search_id", "search_ts", "search_date", "user_id", "city_name", "query_norm")


def availability_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse resent status events and publish one row per distinct status change."""
    t = _t(spark, data_dir)
    raw = ingest.read_raw(spark, t.path("availability_log"), "availability_log")
    out = ingest.availability_log_ingest(raw, _out(spark, "availability_log_ingest"))
    return out.select(
        "log_id", "store_id", "created_ts", "status", "is_online", "change_reason", "offline_reason", "received_ts",
        "delay_seconds",
    )
