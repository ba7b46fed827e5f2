"""Declared schemas of the marketplace tables and the loader that applies them.

Tables are read with an explicit schema, so a file with a changed or missing column fails at the
scan instead of silently changing a result, and Spark prunes columns and pushes filters into the
Parquet reader. Each table may be a single Parquet file or a folder of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
RATE = "decimal(12,6)"

SCHEMAS: dict[str, str] = {
    "stores": (
        "store_id bigint, store_name string, short_name string, partner_id bigint, vendor_id bigint, "
        "vendor_name string, brand string, group_name string, city_id bigint, city_name string, "
        "country string, zone string, zone_segment string, manager string, status string, segment string, "
        "subsegment string, traits array<struct<trait_id: bigint, trait_name: string, is_deleted: boolean, "
        "created_date: date>>"
    ),
    "order_facts": (
        "order_id bigint, order_ref string, order_date date, order_week string, store_id bigint, "
        "store_name string, city_name string, country string, user_id bigint, state string, is_bad boolean, "
        "has_ticket boolean, is_subscription boolean, is_rejected_by_store boolean, is_unanswered boolean, "
        f"cooking_minutes {MONEY}, gmv {MONEY}, price_before_discount {MONEY}, item_discount {MONEY}, "
        f"price_after_discount {MONEY}, commission {MONEY}, refunded {MONEY}, created_ts timestamp_ntz, "
        "updated_ts timestamp_ntz"
    ),
    "order_money": (
        f"order_id bigint, order_date date, fx_rate {RATE}, platform_delivery_cost_eur {MONEY}, "
        f"platform_menu_cost_eur {MONEY}, store_delivery_cost_eur {MONEY}, store_menu_cost_eur {MONEY}, "
        f"commission_net_eur {MONEY}, commission_gross_eur {MONEY}"
    ),
    "order_details": (
        "order_id bigint, is_bad boolean, has_support_ticket boolean, problem_type string, at_fault string, "
        "rating int, rating_comment string, rating_highlights string, rating_tags string, "
        "quality_ticket_types string, missing_item_ticket_types string, refund_reason string, "
        "failure_comment string, success_comment string, is_sponsored boolean, is_home_placement boolean, "
        "is_search_placement boolean"
    ),
    "basket_items": (
        "line_id bigint, order_id bigint, store_id bigint, created_date date, name string, "
        f"name_translations string, quantity int, total_price {MONEY}"
    ),
    "redemptions": (
        "redemption_id bigint, order_id bigint, campaign_id bigint, store_id bigint, order_date date, "
        "country string, campaign_name string, campaign_type string, objective string, target string, "
        f"start_ts timestamp_ntz, end_ts timestamp_ntz, discount_level {RATE}, cost_share {RATE}, "
        f"discount {MONEY}, platform_spend {MONEY}, store_spend {MONEY}"
    ),
    "promo_campaigns": (
        "campaign_id bigint, name string, bonus_type string, objective string, target string, city_id bigint, "
        f"bundle_id bigint, bonus_pct {RATE}, cost_share_pct {RATE}, bonus_max {MONEY}, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, created_date date, enrollments array<struct<store_id: bigint, offer_id: bigint, "
        "offer_type: string, promo_type: string, offer_mode: string, objective: string, state: string, "
        "bundle_id: bigint, offer_start_ts: timestamp_ntz, offer_end_ts: timestamp_ntz, enrolled_date: date>>"
    ),
    "store_days": (
        f"store_id bigint, snapshot_date date, availability_7d {RATE}, acceptance_7d {RATE}, "
        f"photo_coverage {RATE}, rating_7d {RATE}, rating_14d {RATE}, rating_30d {RATE}, availability {RATE}, "
        "active_seconds bigint, working_seconds bigint, inactive_seconds bigint"
    ),
    "availability_log": (
        "log_id bigint, store_id bigint, created_ts timestamp_ntz, created_date date, received_ts timestamp_ntz, "
        "status string, change_reason string, offline_reason string"
    ),
    "ad_campaigns": (
        "campaign_id bigint, account_id bigint, store_id bigint, name string, pricing string, state string, "
        "start_ts timestamp_ntz, end_ts timestamp_ntz, placements array<struct<content_type: string, "
        "city_id: bigint>>, signups array<struct<signup_id: bigint, store_id: bigint, city_id: bigint, "
        "start_ts: timestamp_ntz, end_ts: timestamp_ntz, state: string, signup_type: string>>"
    ),
    "ad_charges": (
        "charge_id bigint, store_id bigint, campaign_id bigint, period_id bigint, period_start_ts timestamp_ntz, "
        f"period_end_ts timestamp_ntz, country string, free_days {MONEY}, charge {MONEY}"
    ),
    "search_log": "search_id bigint, search_ts timestamp_ntz, user_id bigint, city_name string, query string",
    "report_rosters": (
        "entry_id bigint, report_id bigint, partner_id bigint, store_id bigint, display_name string, "
        "short_name string, city_name string"
    ),
    "exam_items": "item_id bigint, text string",
    "crawl_texts": "text_id bigint, crawl_date date, text string",
    "code_labels": "label_id bigint, domain string, code string, locale string, label string, revised_ts timestamp_ntz",
}


#: Tables with a row or more for each order, which jobs join with each other.
ORDER_TABLES = ("order_facts", "order_money", "order_details")


class Tables:
    """Lazy access to the marketplace tables stored under one folder (``<root>/<name>.parquet``).

    A root ``catalog:<database>`` takes the tables of ``ORDER_TABLES`` from that database, where
    :func:`save_by_order` has stored them in equal buckets, and the others from the folder named after a second colon.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.database = None
        if root.startswith("catalog:"):
            _, self.database, root = root.split(":", 2)
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._cache and self.database and name in ORDER_TABLES:
            self._cache[name] = self.spark.table(f"{self.database}.{name}")
        elif name not in self._cache:
            self._cache[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def save_by_order(tables: Tables, database: str, buckets: int) -> None:
    """Store the tables of ``ORDER_TABLES`` in ``database``, each in ``buckets`` buckets by ``order_id``.

    Jobs that read them there reduce order versions and join orders with money and details without a shuffle. Choose
    the number so that a bucket of the largest table fits a task, for example one for each 500 MB.
    """
    for name in ORDER_TABLES:
        rows = tables.read(name).repartition(buckets, "order_id")  # so that each bucket is one file
        rows.write.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(f"{database}.{name}")


ORDER_COLUMNS = [c.split(" ")[0] for c in SCHEMAS["order_facts"].split(", ")]


def current_orders(order_facts: DataFrame) -> DataFrame:
    """One row per order: the version with the greatest ``updated_ts``.

    Rows equal in (order_id, updated_ts) are copies, so whichever of them wins is the same row.
    All versions of an order have the same ``order_date``. Naming it in the key lets date filters pass
    the reduction and prune the scan. Written as "first row per order" so that Catalyst also prunes
    the columns that a query doesn't use, and drops restated versions before the shuffle.
    """
    w = Window.partitionBy("order_id", "order_date").orderBy(F.col("updated_ts").desc())
    return order_facts.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def money_rows(order_money: DataFrame) -> DataFrame:
    """The money ledger with exact copies collapsed: one row per ``order_id``.

    Rows of one order are copies, so they also agree in their date. Naming it in the key lets date
    filters pass the grouping and prune the scan.
    """
    return order_money.dropDuplicates(["order_id", "order_date"])


def by_shuffle(rows: DataFrame) -> DataFrame:
    """``rows`` for a join in which both sides are shuffled.

    For sides that grow with the orders or events. Spark judges a side by its files' size and its columns' widths, so
    a few narrow columns of millions of rows look small enough to go through the driver's memory to every task.
    """
    return rows.hint("merge")


def flag(col: str | Column) -> Column:
    """A boolean flag where NULL counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))
