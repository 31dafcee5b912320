"""Shared order-level facts used by the silver, gold and analysis jobs.

Raw orders carry about 1.015 rows per order (repeats and earlier 'shipped' copies), so an
order's facts are aggregated over its rows once, keyed and hash-partitioned by
``order_id``.  Lines are joined to orders on the same key, so the marts reuse that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import lower_trim, upper_trim, with_standard_name

# Lifecycle rank of each standardized order status; any other value ranks 0.
STATUS_RANK = {
    "created": 1, "approved": 2, "invoiced": 3, "processing": 4,
    "shipped": 5, "delivered": 6, "canceled": 7, "unavailable": 7,
}
KNOWN_STATUSES = list(STATUS_RANK)
UNKNOWN = "unknown"


def status_rank(status: Column) -> Column:
    """Lifecycle rank of a standardized status; NULL ranks -1, unknown text 0."""
    expr = F.when(status.isNull(), F.lit(-1))
    for name, rank in STATUS_RANK.items():
        expr = expr.when(status == F.lit(name), F.lit(rank))
    return expr.otherwise(F.lit(0))


def order_facts(orders: DataFrame) -> DataFrame:
    """One row per non-NULL order_id with its facts over all of its rows.

    purchase (earliest purchase time), customer_id (smallest non-NULL), approved and
    carrier (earliest non-NULL), delivered_at (latest non-NULL delivery), estimate
    (latest estimated date), status_rank (highest).  Unused columns are pruned by Catalyst.
    """
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min("order_purchase_timestamp").alias("purchase"),
                 F.min("customer_id").alias("customer_id"),
                 F.min("order_approved_at").alias("approved"),
                 F.min("order_delivered_carrier_date").alias("carrier"),
                 F.max("order_delivered_customer_date").alias("delivered_at"),
                 F.max("order_estimated_delivery_date").alias("estimate"),
                 F.max(status_rank(standard_status())).alias("status_rank")))


def order_ids(orders: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids."""
    return orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()


def distinct_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct order-line rows whose order_id is a known order.

    The semi join runs first, so the distinct is clustered by the join's ``order_id``
    partitioning and needs no second shuffle.
    """
    return items.join(order_ids(orders), "order_id", "left_semi").distinct()


def distinct_within(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows with a non-NULL ``key``, clustered by it.

    Equal rows have equal keys, so one shuffle by the key serves both the distinct and the
    grouping or join by key that follows.
    """
    return rows.where(F.col(key).isNotNull()).repartition(key).distinct()


def lines_with(items: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct order lines of known orders with the order's facts attached.

    ``facts`` has one row per order, so an inner join both filters to known orders and
    attaches the facts; the duplicates are then dropped over the line columns on the
    join's ``order_id`` partitioning.  Orders are scanned and shuffled once, not once for
    the filter and again for the facts.
    """
    return items.join(facts, "order_id", "inner").dropDuplicates(items.columns)


def customer_attributes(customers: DataFrame, city: bool = False) -> DataFrame:
    """Per customer_id: smallest person id, smallest standardized state and smallest
    non-NULL zip, plus the smallest standardized city when ``city`` is set (that needs
    the spelling lookup, so it is only added on request)."""
    aggs = [F.min("customer_unique_id").alias("customer_unique_id"),
            F.min(upper_trim("customer_state")).alias("customer_state"),
            F.min("customer_zip_code_prefix").alias("customer_zip")]
    if city:
        customers = with_standard_name(customers, "customer_city", "_std_city")
        aggs.append(F.min("_std_city").alias("customer_city"))
    return customers.groupBy("customer_id").agg(*aggs)


def with_customer(facts: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Order facts with the :func:`customer_attributes` of their customer."""
    return facts.join(customer_attributes(customers), "customer_id", how)


def category_names(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per product_id: the English category name, exact match, 'unknown' when missing.

    The product catalog and category list do not grow with order volume; Spark's
    size-checked broadcast (or a shuffle join above the threshold) picks the strategy.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    return (products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "left")
            .select("product_id",
                    F.coalesce(F.col("product_category_name_english"), F.lit(UNKNOWN)).alias("category")))


def with_category(lines: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Lines with ``category``: English name of the product's category or 'unknown'."""
    return (lines.join(category_names(products, translation), "product_id", "left")
            .withColumn("category", F.coalesce(F.col("category"), F.lit(UNKNOWN))))


def seller_states(sellers: DataFrame) -> DataFrame:
    """Per seller_id: trimmed upper-case state."""
    return sellers.groupBy("seller_id").agg(F.min(upper_trim("seller_state")).alias("seller_state"))


def standard_status(col: str = "order_status") -> Column:
    return lower_trim(col)
