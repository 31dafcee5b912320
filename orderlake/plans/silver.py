"""Silver builds: standardized, deduplicated, validated copies of the raw sources.

Each ``build_*`` function is a pure DataFrame transformation returning a
:class:`SilverBuild` (kept rows and, where rules apply, quarantined rows with the names of
the rules they failed; kept plus quarantined equal the collapsed input).  Each
``silver_*`` job reads the raw sources, writes the silver table (and its quarantine) to
the silver namespace and returns the written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import money
from orderlake.functions.text import lower_trim, upper_trim, with_standard_name
from orderlake.operators.dedup import asc, desc, keep_one, keep_one_non_null
from orderlake.operators.validate import Rule, check, membership, split
from orderlake.plans.facts import KNOWN_STATUSES, status_rank
from orderlake.plans.layers import stage_table, table_name, write_table
from orderlake.sources.raw import RawTables

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
ORDER_TIMES = ORDER_COLUMNS[3:]
ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                "price", "freight_value"]
PAYMENT_TYPES = ["credit_card", "boleto", "debit_card", "voucher"]
REVIEW_COLUMNS = ["review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp"]


@dataclass
class SilverBuild:
    """Kept rows and quarantined rows (with ``failed_rules``) of one silver build.

    ``checked`` holds every collapsed row with its failed rules, the common input of
    both outputs; a job checkpoints it once so the two writes do not recompute it.
    """

    kept: DataFrame
    quarantined: DataFrame | None = None
    checked: DataFrame | None = None


def materialized(df: DataFrame) -> DataFrame:
    """Compute a shared intermediate once and cut its lineage (see :func:`stage_table`)."""
    return stage_table(df)


def _as_is(df: DataFrame) -> DataFrame:
    return df


def build_counts(kept: DataFrame, quarantined: DataFrame, build: str) -> DataFrame:
    """One row: the build name with its kept and quarantined row counts."""
    both = (kept.agg(F.count(F.lit(1)).alias("kept"))
            .unionByName(quarantined.agg(F.count(F.lit(1)).alias("quarantined")),
                         allowMissingColumns=True))
    return both.agg(F.lit(build).alias("build"),
                    F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("kept"),
                    F.coalesce(F.sum("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"))


def _write(build: SilverBuild, table: str, prefix: str = "ecommerce") -> DataFrame:
    if build.quarantined is not None:
        write_table(build.quarantined, table_name("silver", f"{table}_quarantine", prefix))
    return write_table(build.kept, table_name("silver", table, prefix))


# ---------------------------------------------------------------- orders

def collapse_orders(orders: DataFrame) -> DataFrame:
    """Standardize status and keep one row per non-NULL order_id.

    Survivor: most non-NULL timestamps, then highest lifecycle rank, then smallest
    (status, customer_id) with NULL last.  Rows with a NULL order_id pass unchanged.
    """
    std = orders.select(*ORDER_COLUMNS).withColumn("order_status", lower_trim("order_status"))
    filled = sum((F.col(c).isNotNull().cast("int") for c in ORDER_TIMES), F.lit(0))
    return keep_one_non_null(std, ["order_id"], [
        desc(filled), desc(status_rank(F.col("order_status"))),
        asc("order_status"), asc("customer_id"),
    ])


def order_rules() -> list[Rule]:
    purchase = F.col("order_purchase_timestamp")
    return [
        Rule("null_order_id", F.col("order_id").isNull()),
        Rule("null_customer_id", F.col("customer_id").isNull()),
        Rule("unknown_status", ~F.coalesce(F.col("order_status").isin(KNOWN_STATUSES), F.lit(False))),
        Rule("approved_before_purchase", F.col("order_approved_at") < purchase),
        Rule("carrier_before_purchase", F.col("order_delivered_carrier_date") < purchase),
        Rule("delivered_before_purchase", F.col("order_delivered_customer_date") < purchase),
    ]


def customer_person_state(customers: DataFrame) -> DataFrame:
    """Per customer_id: smallest person id and smallest trimmed upper-case state."""
    return (customers.groupBy("customer_id")
            .agg(F.min("customer_unique_id").alias("customer_unique_id"),
                 F.min(upper_trim("customer_state")).alias("customer_state")))


def validate_orders(collapsed: DataFrame, customers: DataFrame, stage=_as_is) -> SilverBuild:
    """Check collapsed orders, attach person and state to the valid ones."""
    checked = stage(check(collapsed, order_rules()))
    valid, rejected = split(checked)
    kept = valid.join(customer_person_state(customers), "customer_id", "left").select(
        *ORDER_COLUMNS, "customer_unique_id", "customer_state")
    return SilverBuild(kept, rejected, checked)


def build_orders(orders: DataFrame, customers: DataFrame, stage=_as_is) -> SilverBuild:
    return validate_orders(collapse_orders(orders), customers, stage)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders: one valid row per order id with person and state; failures
    quarantined with their rule names, and kept/quarantined counts recorded."""
    raw = RawTables(spark, source_dir)
    build = build_orders(raw.orders, raw.customers, materialized)
    kept = _write(build, "orders")
    quarantined = spark.table(table_name("silver", "orders_quarantine"))
    counts = build_counts(kept, quarantined, "orders")
    write_table(counts, table_name("silver", "orders_build_counts"))
    return kept


# ---------------------------------------------------------------- customers

def build_customers(customers: DataFrame) -> SilverBuild:
    """One row per customer_id with standardized city and state.

    Rows that still differ after standardization keep the smallest
    (person, city, zip, state), NULL last.
    """
    std = with_standard_name(customers, "customer_city").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        upper_trim("customer_state").alias("customer_state"))
    kept = keep_one(std, ["customer_id"], [
        asc("customer_unique_id"), asc("customer_city"), asc("customer_zip_code_prefix"),
        asc("customer_state")])
    return SilverBuild(kept)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers: standardized city and state, one row per customer record."""
    return _write(build_customers(RawTables(spark, source_dir).customers), "customers")


# ---------------------------------------------------------------- order lines

def collapse_items(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id): the greatest price, then smallest
    (product, seller, limit date, freight), NULL last.  Exact repeats fall out of the same
    aggregate, which needs only a clustering on ``order_id``."""
    return keep_one(items, ["order_id", "order_item_id"], [
        desc("price"), asc("product_id"), asc("seller_id"), asc("shipping_limit_date"),
        asc("freight_value")])


def build_items(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame,
                translation: DataFrame, stage=_as_is) -> SilverBuild:
    # The order membership join shuffles lines on order_id once; the survivor aggregate
    # on (order_id, order_item_id) reuses that partitioning.
    lines = membership(items.select(*ITEM_COLUMNS), "order_id", orders, "order_id", "_known_order")
    lines = collapse_items(lines)
    lines = membership(lines, "product_id", products, "product_id", "_known_product")
    checked = check(lines, [
        Rule("null_product", F.col("product_id").isNull()),
        Rule("unknown_product", F.col("product_id").isNotNull() & ~F.col("_known_product")),
        Rule("unknown_order", ~F.col("_known_order")),
        Rule("non_positive_price", F.col("price") <= 0),
        Rule("negative_freight", F.col("freight_value") < 0),
    ]).drop("_known_order", "_known_product")
    checked = stage(checked)
    valid, rejected = split(checked)
    categories = (products.select("product_id", "product_category_name")
                  .join(translation.select("product_category_name", "product_category_name_english"),
                        "product_category_name", "left")
                  .select("product_id", "product_category_name_english"))
    states = sellers.groupBy("seller_id").agg(F.min(upper_trim("seller_state")).alias("seller_state"))
    kept = (valid.join(categories, "product_id", "left").join(states, "seller_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    money("price").alias("price"), money("freight_value").alias("freight_value"),
                    "product_category_name_english", "seller_state"))
    return SilverBuild(kept, rejected, checked)


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order lines: collapsed, validated, with English category and seller state."""
    raw = RawTables(spark, source_dir)
    return _write(build_items(raw.items, raw.orders, raw.products, raw.sellers, raw.translation, materialized),
                  "order_items")


# ---------------------------------------------------------------- payments

def build_payments(payments: DataFrame, orders: DataFrame, stage=_as_is) -> SilverBuild:
    rows = membership(payments, "order_id", orders, "order_id", "_known_order").distinct() \
        .withColumn("payment_type", lower_trim("payment_type"))
    checked = check(rows, [
        Rule("unknown_order", ~F.col("_known_order")),
        Rule("undefined_type", ~F.coalesce(F.col("payment_type").isin(PAYMENT_TYPES), F.lit(False))),
        Rule("negative_value", F.col("payment_value") < 0),
        Rule("bad_installments", F.col("payment_installments") < 1),
    ]).drop("_known_order")
    checked = stage(checked)
    valid, rejected = split(checked)
    kept = valid.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                        money("payment_value").alias("payment_value"))
    return SilverBuild(kept, rejected, checked)


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver payments: distinct, standardized type, exact amounts, failures quarantined."""
    raw = RawTables(spark, source_dir)
    return _write(build_payments(raw.payments, raw.orders, materialized), "order_payments")


# ---------------------------------------------------------------- reviews

def clean_comment(col: str) -> F.Column:
    """CRLF and lone CR become LF, outer white space is removed, '' becomes NULL."""
    unified = F.regexp_replace(F.col(col), r"\r\n?", "\n")
    stripped = F.regexp_replace(unified, r"^[ \t\n\f\x0B]+|[ \t\n\f\x0B]+$", "")
    return F.when(stripped == F.lit(""), F.lit(None)).otherwise(stripped)


def build_reviews(reviews: DataFrame, orders: DataFrame, stage=_as_is) -> SilverBuild:
    rows = (membership(reviews.select(*REVIEW_COLUMNS), "order_id", orders, "order_id", "_known_order")
            .distinct()
            .withColumn("review_comment_title", clean_comment("review_comment_title"))
            .withColumn("review_comment_message", clean_comment("review_comment_message")))
    checked = check(rows, [
        Rule("unknown_order", ~F.col("_known_order")),
        Rule("bad_score", ~F.coalesce(F.col("review_score").between(1, 5), F.lit(False))),
        Rule("answer_before_creation", F.col("review_answer_timestamp") < F.col("review_creation_date")),
    ]).drop("_known_order")
    checked = stage(checked)
    valid, rejected = split(checked)
    return SilverBuild(valid.select(*REVIEW_COLUMNS), rejected, checked)


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver reviews: distinct, comments normalized, failures quarantined."""
    raw = RawTables(spark, source_dir)
    return _write(build_reviews(raw.reviews, raw.orders, materialized), "order_reviews")


# ---------------------------------------------------------------- products and sellers

def build_products(products: DataFrame, translation: DataFrame) -> SilverBuild:
    std = products.withColumn("product_category_name", lower_trim("product_category_name"))
    names = translation.select("product_category_name", "product_category_name_english")
    volume = (F.col("product_length_cm").cast("bigint") * F.col("product_height_cm").cast("bigint")
              * F.col("product_width_cm").cast("bigint"))
    kept = std.join(names, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english", "product_weight_g",
        volume.alias("product_volume_cm3"), "product_photos_qty")
    return SilverBuild(kept)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products: standardized category with English name, weight, volume, photos."""
    raw = RawTables(spark, source_dir)
    return _write(build_products(raw.products, raw.translation), "products")


def build_sellers(sellers: DataFrame) -> SilverBuild:
    kept = with_standard_name(sellers, "seller_city").select(
        "seller_id", "seller_zip_code_prefix", "seller_city", upper_trim("seller_state").alias("seller_state"))
    return SilverBuild(kept)


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sellers: standardized city and state, postal prefix kept."""
    return _write(build_sellers(RawTables(spark, source_dir).sellers), "sellers")


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """One survivor per order_id, NULL ids forming one key, by the silver survivor rule;
    it removes exactly the surplus rows the quality report counts."""
    std = orders.select(*ORDER_COLUMNS).withColumn("order_status", lower_trim("order_status"))
    filled = sum((F.col(c).isNotNull().cast("int") for c in ORDER_TIMES), F.lit(0))
    return keep_one(std, ["order_id"], [
        desc(filled), desc(status_rank(F.col("order_status"))), asc("order_status"), asc("customer_id")])


def deduplicated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders reduced to one deterministic survivor per order id."""
    return deduplicate_orders(RawTables(spark, source_dir).orders)
