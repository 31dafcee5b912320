"""Gold marts for SQL analytics.

Lines are first reduced to one row per order (or per order and category / seller) on
the ``order_id`` partitioning they already share with the order facts, so the join needs
no extra shuffle and the final group-bys combine map-side.  Sums of money are exact
DECIMAL(12,2) amounts returned as DECIMAL(18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import days_between, utc_date, utc_month
from orderlake.functions.money import TOTAL, money, money_sum
from orderlake.operators.quantiles import exact_median
from orderlake.plans.facts import (
    UNKNOWN,
    customer_attributes,
    distinct_lines,
    lines_with,
    order_facts,
    seller_states,
    with_category,
)
from orderlake.plans.layers import stage_table, table_name, write_table
from orderlake.sources.raw import RawTables


def _ratio(num, den):
    return F.when(den == 0, F.lit(None)).otherwise(num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- daily sales

def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order: lines, exact revenue and freight."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(money("price")).alias("revenue"),
        F.sum(money("freight_value")).alias("freight"))


def sales_daily(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase date (UTC) with lines: orders, lines, revenue and freight."""
    lines = lines_with(items, order_facts(orders).select("order_id", "purchase"))
    dated = lines.groupBy("order_id", "purchase").agg(
        F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("revenue"),
        F.sum(money("freight_value")).alias("freight"))
    return (dated.groupBy(utc_date("purchase").alias("sales_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.sum("items").cast("bigint").alias("items"),
                 F.sum("revenue").cast(TOTAL).alias("revenue"),
                 F.sum("freight").cast(TOTAL).alias("freight")))


def gold_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales mart written as gold ``sales_daily`` (replaced on rerun)."""
    raw = RawTables(spark, source_dir)
    return write_table(sales_daily(raw.orders, raw.items), table_name("gold", "sales_daily"))


# ---------------------------------------------------------------- monthly by category



def sales_monthly_by_category(orders, items, products, translation) -> DataFrame:
    lines = with_category(lines_with(items, order_facts(orders).select("order_id", "purchase")),
                          products, translation)
    per = lines.groupBy("order_id", "purchase", "category").agg(
        F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("revenue"))
    monthly = (per.groupBy(utc_month("purchase").alias("month"), "category")
               .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                    F.sum("items").cast("bigint").alias("items"),
                    F.sum("revenue").cast(TOTAL).alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.withColumn("share_of_month", _ratio(F.col("revenue"), month_total))


def gold_sales_monthly_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per English category with the category's share of the month."""
    raw = RawTables(spark, source_dir)
    mart = sales_monthly_by_category(raw.orders, raw.items, raw.products, raw.translation)
    return write_table(mart, table_name("gold", "sales_monthly_by_category"))


# ---------------------------------------------------------------- sellers

def delivery_facts(orders: DataFrame) -> DataFrame:
    """Per order: purchase, delivered_at, estimate, delivered / late flags and days."""
    facts = order_facts(orders)
    return facts.select(
        "order_id", "purchase", "delivered_at", "estimate", "customer_id",
        F.col("delivered_at").isNotNull().alias("delivered"),
        F.coalesce(utc_date("delivered_at") > utc_date("estimate"), F.lit(False)).alias("late"),
        days_between("delivered_at", "purchase").alias("days"))


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: sum and number of review scores over distinct (review, order) rows."""
    return (reviews.select("review_id", "order_id", "review_score").distinct()
            .groupBy("order_id")
            .agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n")))


def seller_performance(orders, items, reviews, sellers) -> DataFrame:
    lines = lines_with(items, delivery_facts(orders).select("order_id", "delivered", "late"))
    per = lines.groupBy("seller_id", "order_id", "delivered", "late").agg(
        F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("revenue"),
        F.sum(money("freight_value")).alias("freight"))
    per = per.join(review_totals(reviews), "order_id", "left")
    agg = per.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("freight").cast(TOTAL).alias("freight"),
        F.sum(F.col("delivered").cast("int")).cast("bigint").alias("delivered_orders"),
        F.sum((F.col("delivered") & F.col("late")).cast("int")).cast("bigint").alias("late_orders"),
        _ratio(F.sum("score_sum"), F.sum("score_n")).alias("avg_review_score"))
    return agg.join(seller_states(sellers), "seller_id", "left").select(
        "seller_id", "seller_state", "orders", "items", "revenue", "freight", "delivered_orders",
        "late_orders", "avg_review_score")


def gold_seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders, lines, revenue, freight, delivered and late orders, review mean."""
    raw = RawTables(spark, source_dir)
    mart = seller_performance(raw.orders, raw.items, raw.reviews, raw.sellers)
    return write_table(mart, table_name("gold", "seller_performance"))


# ---------------------------------------------------------------- customer state

def order_state_person(orders: DataFrame, customers: DataFrame, city: bool = False) -> DataFrame:
    """Per order: state ('unknown' without a customer record), person, and the
    standardized city ('unknown' when none) when ``city`` is set."""
    # orders without a customer get keys of their own, or they would all meet in one task
    key = F.coalesce("customer_id", F.concat(F.lit("none: "), "order_id")).alias("customer_id")
    joined = (order_facts(orders).select("order_id", key, "purchase")
              .join(customer_attributes(customers, city), "customer_id", "left"))
    cols = [F.col("order_id"), F.col("purchase"), F.col("customer_unique_id"),
            F.coalesce("customer_state", F.lit(UNKNOWN)).alias("state")]
    if city:
        cols.append(F.coalesce("customer_city", F.lit(UNKNOWN)).alias("city"))
    return joined.select(*cols)


def sales_by_customer_state(orders, customers, items) -> DataFrame:
    per = order_line_totals(distinct_lines(items, orders))
    joined = per.join(order_state_person(orders, customers), "order_id", "inner")
    agg = joined.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("customer_unique_id").cast("bigint").alias("customers"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("freight").cast(TOTAL).alias("freight"))
    return agg.withColumn("avg_order_value", _ratio(F.col("revenue"), F.col("orders")))


def gold_sales_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by customer state: orders, persons, revenue, freight, average order value."""
    raw = RawTables(spark, source_dir)
    mart = sales_by_customer_state(raw.orders, raw.customers, raw.items)
    return write_table(mart, table_name("gold", "sales_by_customer_state"))


# ---------------------------------------------------------------- delivery

def delivery_performance_monthly(orders: DataFrame) -> DataFrame:
    delivered = stage_table(delivery_facts(orders).where("delivered").withColumn("month", utc_month("purchase"))
                            .select("month", "late", "days"), "delivered")
    agg = delivered.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.sum(F.col("late").cast("int")).cast("bigint").alias("late_orders"),
        F.avg("days").alias("avg_days"))
    medians = exact_median(delivered, ["month"], "days", width=1.0, name="median_days")
    return (agg.join(medians, "month", "left")
            .select("month", "delivered_orders", "late_orders",
                    _ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
                    "avg_days", "median_days"))


def gold_delivery_performance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered and late orders, late share, mean and exact median days."""
    mart = delivery_performance_monthly(RawTables(spark, source_dir).orders)
    return write_table(mart, table_name("gold", "delivery_performance_monthly"))


# ---------------------------------------------------------------- payments

def known_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct payment rows of known orders, payment type trimmed lower case."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (payments.join(ids, "order_id", "left_semi").distinct()
            .withColumn("payment_type", F.lower(F.trim("payment_type"))))


def payment_type_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    rows = known_payments(payments, orders)
    agg = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        money_sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"))
    total = F.sum("total_value").over(Window.partitionBy(F.lit(0)))  # over one row per payment type
    return agg.withColumn("share_of_value", _ratio(F.col("total_value"), total))


def gold_payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment type: payments, orders, exact value, mean installments, value share."""
    raw = RawTables(spark, source_dir)
    return write_table(payment_type_mix(raw.payments, raw.orders), table_name("gold", "payment_type_mix"))


# ---------------------------------------------------------------- reviews

def review_scores_monthly(reviews: DataFrame) -> DataFrame:
    rows = reviews.select("review_id", "order_id", "review_score", "review_creation_date").distinct()
    score = F.col("review_score")
    return rows.groupBy(utc_month("review_creation_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg(score.cast("double")).alias("avg_score"),
        *[F.sum(F.when(score == s, 1).otherwise(0)).cast("bigint").alias(f"score_{s}") for s in range(1, 6)])


def gold_review_scores_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review creation month: reviews, mean score and count per score 1-5."""
    mart = review_scores_monthly(RawTables(spark, source_dir).reviews)
    return write_table(mart, table_name("gold", "review_scores_monthly"))


