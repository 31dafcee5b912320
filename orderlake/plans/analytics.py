"""Analyses over orders, buyers, lines, payments and reviews.

Every job reads the raw sources under ``source_dir`` and returns a lazy DataFrame.
Windows are used only over small, bounded tables (calendar days, months x categories,
sellers per month, the products of a category after a partial top-k), never over the
order-sized data; per-person and per-order work is aggregation, and per-person ordering
uses :func:`~orderlake.operators.sequence.annotate`, which splits a hot person's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import days_between, hours_between, iso_weekday, utc_hour, utc_month
from orderlake.functions.money import TOTAL, money, money_sum
from orderlake.functions.text import fold_accents, is_blank, lower_trim, standardize_name
from orderlake.operators.dedup import asc, desc, keep_one
from orderlake.operators.quantiles import exact_median
from orderlake.operators.ranks import rank_counts
from orderlake.operators.sequence import annotate
from orderlake.operators.validate import Rule, check
from orderlake.plans.facts import (
    UNKNOWN,
    customer_attributes,
    distinct_lines,
    lines_with,
    order_facts,
    seller_states,
    status_rank,
    with_category,
)
from orderlake.plans.gold import delivery_facts, known_payments, order_state_person, sales_daily
from orderlake.plans.layers import stage_table, table_name, write_table
from orderlake.sources.raw import RawTables

AS_OF = dt.datetime(2018, 10, 1, tzinfo=dt.timezone.utc)


def _ratio(num, den):
    return F.when(den == 0, F.lit(None)).otherwise(num.cast("double") / den.cast("double"))


def _month_index(col):
    return F.year(col) * 12 + F.month(col)


# ---------------------------------------------------------------- buyers

def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a person: order_id, customer_unique_id, purchase, month."""
    return (order_facts(orders).select("order_id", "customer_id", "purchase")
            .join(customer_attributes(customers).select("customer_id", "customer_unique_id"),
                  "customer_id", "inner")
            .where(F.col("customer_unique_id").isNotNull())
            .select("order_id", "customer_unique_id", "purchase", utc_month("purchase").alias("month")))


def new_and_returning_buyers(orders, customers) -> DataFrame:
    po = person_orders(orders, customers)
    firsts = po.groupBy("customer_unique_id").agg(F.min("month").alias("first_month"))
    per = po.groupBy("month", "customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    return (per.join(firsts, "customer_unique_id", "inner")
            .groupBy("month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("buyers"),
                 F.sum((F.col("first_month") == F.col("month")).cast("int")).cast("bigint").alias("new_buyers"),
                 F.sum("n").cast("bigint").alias("orders"))
            .select("month", "buyers", "new_buyers",
                    (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"), "orders"))


def monthly_new_and_returning_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: buying persons, first-time buyers, returning buyers and their orders."""
    raw = RawTables(spark, source_dir)
    return new_and_returning_buyers(raw.orders, raw.customers)


def cohort_retention(orders, customers) -> DataFrame:
    po = stage_table(person_orders(orders, customers).select("customer_unique_id", "month"), "person_months")
    active = po.distinct()
    cohorts = po.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    since = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    counts = (active.join(cohorts, "customer_unique_id", "inner")
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("persons")))
    return (counts.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since", "cohort_size", "persons",
                    _ratio(F.col("persons"), F.col("cohort_size")).alias("retention")))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons by first purchase month, counted in each later month they buy again."""
    raw = RawTables(spark, source_dir)
    return cohort_retention(raw.orders, raw.customers)


def rfm_scores(orders, customers, items, as_of: dt.datetime = AS_OF) -> DataFrame:
    po = person_orders(orders, customers)
    totals = (distinct_lines(items, orders)
              .groupBy("order_id").agg(F.sum(money("price") + money("freight_value")).alias("value")))
    per_person = (po.join(totals, "order_id", "inner")
                  .groupBy("customer_unique_id")
                  .agg(F.max("purchase").alias("latest"),
                       F.count(F.lit(1)).cast("bigint").alias("frequency"),
                       F.sum("value").cast(TOTAL).alias("monetary")))
    as_of_ts = F.lit(as_of).cast("timestamp")
    per_person = stage_table(per_person.withColumn(
        "recency_days", F.floor(days_between(as_of_ts, F.col("latest"))).cast("bigint")), "rfm")

    def score(measure: str, worse: str, width: float) -> DataFrame:
        ranks = rank_counts(per_person, measure, width)
        s = (F.lit(1) + F.floor(F.lit(5) * F.col(worse) / F.col("total"))).cast("int")
        return ranks.select(measure, s.alias(f"{measure}_score"))

    scored = (per_person
              .join(score("recency_days", "above", 30.0), "recency_days", "inner")
              .join(score("frequency", "below", 1.0), "frequency", "inner")
              .join(score("monetary", "below", 50.0), "monetary", "inner"))
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         F.col("recency_days_score").alias("r_score"),
                         F.col("frequency_score").alias("f_score"),
                         F.col("monetary_score").alias("m_score"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person as of 2018-10-01, scored 1-5."""
    raw = RawTables(spark, source_dir)
    return rfm_scores(raw.orders, raw.customers, raw.items)


def purchase_gaps(orders, customers) -> DataFrame:
    po = person_orders(orders, customers).select("customer_unique_id", "order_id", "purchase")
    numbered = annotate(po, "customer_unique_id", ["purchase", "order_id"], previous=["purchase"],
                        index="order_number")
    return (numbered.where(F.col("order_number") >= 2)
            .select("customer_unique_id", "order_number", "order_id", "purchase",
                    days_between("purchase", "_prev.purchase").alias("gap_days")))


def repeat_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between each returning buyer's order and their previous one."""
    raw = RawTables(spark, source_dir)
    return purchase_gaps(raw.orders, raw.customers)


# ---------------------------------------------------------------- orders

def final_statuses(orders: DataFrame) -> DataFrame:
    """Per order its status furthest along the lifecycle."""
    rows = (orders.where(F.col("order_id").isNotNull())
            .select("order_id", lower_trim("order_status").alias("status")))
    return keep_one(rows.withColumn("_rank", status_rank(F.col("status"))), ["order_id"],
                    [desc("_rank"), asc("status")]).drop("_rank")


def status_funnel(orders: DataFrame) -> DataFrame:
    final = final_statuses(orders)
    months = order_facts(orders).select("order_id", utc_month("purchase").alias("month"))
    counts = (final.join(months, "order_id", "inner").groupBy("month", "status")
              .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))
    return counts.withColumn("share", _ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy("month"))))


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and final standardized status, with monthly shares."""
    return status_funnel(RawTables(spark, source_dir).orders)


def stage_durations(orders: DataFrame) -> DataFrame:
    f = order_facts(orders)
    approval = hours_between("approved", "purchase")
    handoff = hours_between("carrier", "approved")
    transit = days_between("delivered_at", "carrier")

    def usable(x):
        return F.when(x >= 0, x)

    negative = F.coalesce(approval < 0, F.lit(False)) | F.coalesce(handoff < 0, F.lit(False)) | \
        F.coalesce(transit < 0, F.lit(False))
    return f.groupBy(utc_month("purchase").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg(usable(approval)).alias("approval_hours"),
        F.avg(usable(handoff)).alias("handoff_hours"),
        F.avg(usable(transit)).alias("transit_days"),
        F.sum(negative.cast("int")).cast("bigint").alias("negative_intervals"))


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: mean hours to approval and handoff, mean transit days."""
    return stage_durations(RawTables(spark, source_dir).orders)


def conflicting_versions(orders: DataFrame) -> DataFrame:
    cols = ["customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date",
            "order_estimated_delivery_date"]
    versions = (orders.where(F.col("order_id").isNotNull())
                .groupBy("order_id", *cols).agg(F.count(F.lit(1)).alias("_n")))
    aggs = [F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.array_sort(F.collect_set(lower_trim("order_status"))).alias("statuses")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}"), F.count(c).alias(f"_cnt{i}")]
    per = versions.groupBy("order_id").agg(*aggs).where(F.col("distinct_rows") >= 2)
    differs = [F.when((F.col(f"_min{i}") != F.col(f"_max{i}"))
                      | ((F.col(f"_cnt{i}") > 0) & (F.col(f"_cnt{i}") < F.col("distinct_rows"))), F.lit(c))
               for i, c in enumerate(cols)]
    return per.select("order_id", "rows", "distinct_rows", "statuses",
                      F.array_compact(F.array(*differs)).alias("differing_columns"))


def order_conflicting_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose raw rows disagree, with the statuses seen and differing columns."""
    return conflicting_versions(RawTables(spark, source_dir).orders)


def weekday_hour_sales(orders, items) -> DataFrame:
    facts = order_facts(orders).select("order_id", "purchase")
    revenue = distinct_lines(items, orders).groupBy("order_id").agg(F.sum(money("price")).alias("revenue"))
    return (facts.join(revenue, "order_id", "left")
            .groupBy(iso_weekday("purchase").alias("weekday"), utc_hour("purchase").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue")))


def sales_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by ISO weekday and UTC hour of purchase."""
    raw = RawTables(spark, source_dir)
    return weekday_hour_sales(raw.orders, raw.items)


# ---------------------------------------------------------------- lines and sellers

def top_products(orders, items, products, translation, k: int = 10) -> DataFrame:
    lines = with_category(distinct_lines(items, orders).where(F.col("product_id").isNotNull()),
                          products, translation)
    per = lines.groupBy("category", "product_id").agg(
        money_sum("price").alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.desc("items"), F.asc("product_id"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "revenue", "items", "orders"))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue products of each English category, ties broken."""
    raw = RawTables(spark, source_dir)
    return top_products(raw.orders, raw.items, raw.products, raw.translation)


def seller_sla(orders, items) -> DataFrame:
    handoff = order_facts(orders).select("order_id", F.col("carrier").alias("handoff"))
    lines = lines_with(items, handoff)
    agg = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count("handoff").cast("bigint").alias("handed_off"),
        F.sum(F.coalesce(F.col("handoff") > F.col("shipping_limit_date"), F.lit(False)).cast("int"))
        .cast("bigint").alias("late_handoffs"))
    return agg.withColumn("late_share", _ratio(F.col("late_handoffs"), F.col("handed_off")))


def seller_shipping_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: lines, lines handed to the carrier, and those handed over late."""
    raw = RawTables(spark, source_dir)
    return seller_sla(raw.orders, raw.items)


def seller_rank(orders, items) -> DataFrame:
    months = order_facts(orders).select("order_id", utc_month("purchase").alias("month"))
    per = lines_with(items, months).groupBy("month", "seller_id").agg(money_sum("price").alias("revenue"))
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("revenue")))
                            .cast("int"))
    prev = ranked.select(F.add_months("month", 1).alias("month"), "seller_id", F.col("rank").alias("prev_rank"))
    return ranked.join(prev, ["month", "seller_id"], "left").select(
        "month", "seller_id", "revenue", "rank", "prev_rank")


def seller_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by monthly revenue, with each seller's rank the month before."""
    raw = RawTables(spark, source_dir)
    return seller_rank(raw.orders, raw.items)


def delivery_lanes(orders, customers, items, sellers) -> DataFrame:
    lines = distinct_lines(items, orders).join(seller_states(sellers), "seller_id", "left") \
        .withColumn("seller_state", F.coalesce("seller_state", F.lit(UNKNOWN)))
    per = lines.groupBy("order_id", "seller_state").agg(
        F.sum(money("price")).alias("price"), F.sum(money("freight_value")).alias("freight"))
    states = order_state_person(orders, customers).select("order_id", F.col("state").alias("customer_state"))
    facts = delivery_facts(orders).select("order_id", "delivered", "late", "days")
    joined = per.join(facts, "order_id", "inner").join(states, "order_id", "inner")
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum(F.col("delivered").cast("int")).cast("bigint").alias("delivered_orders"),
        F.sum((F.col("delivered") & F.col("late")).cast("int")).cast("bigint").alias("late_orders"),
        F.avg(F.when(F.col("delivered"), F.col("days"))).alias("avg_days"),
        _ratio(F.sum("freight"), F.sum("price")).alias("freight_ratio"))


def delivery_lanes_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller-state to customer-state lane: orders, deliveries, lateness, freight share."""
    raw = RawTables(spark, source_dir)
    return delivery_lanes(raw.orders, raw.customers, raw.items, raw.sellers)


def basket_sizes(orders, items) -> DataFrame:
    per = distinct_lines(items, orders).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum(money("price")).alias("revenue"))
    return per.groupBy("lines").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg(F.col("products").cast("double")).alias("avg_products"),
        F.sum((F.col("sellers") >= 2).cast("int")).cast("bigint").alias("multi_seller_orders"),
        F.sum("revenue").cast(TOTAL).alias("revenue"))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of lines, with distinct products and multi-seller orders."""
    raw = RawTables(spark, source_dir)
    return basket_sizes(raw.orders, raw.items)


def freight_outliers(orders, items, products, translation, factor: float = 3.0) -> DataFrame:
    lines = with_category(distinct_lines(items, orders), products, translation)
    medians = exact_median(lines, ["category"], "freight_value", width=1.0, name="category_median")
    return (lines.join(medians, "category", "inner")
            .where(F.col("freight_value") > F.lit(factor) * F.col("category_median"))
            .select("order_id", "order_item_id", "product_id", "category", "freight_value", "category_median"))


def freight_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose freight exceeds three times their category's exact median freight."""
    raw = RawTables(spark, source_dir)
    return freight_outliers(raw.orders, raw.items, raw.products, raw.translation)


def item_date_validation(items, orders) -> DataFrame:
    times = order_facts(orders).select("order_id", F.col("purchase").alias("order_time"))
    lines = lines_with(items, times)
    return check(lines, [
        Rule("limit_before_purchase", ~F.coalesce(F.col("shipping_limit_date") >= F.col("order_time"), F.lit(False))),
        Rule("non_positive_price", ~F.coalesce(F.col("price") > 0, F.lit(False))),
        Rule("negative_freight", ~F.coalesce(F.col("freight_value") >= 0, F.lit(False))),
    ]).select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
              "freight_value", "order_time", "failed_rules")


def item_order_date_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines checked against their orders; valid and rejected lines are written apart."""
    raw = RawTables(spark, source_dir)
    checked = stage_table(item_date_validation(raw.items, raw.orders), "dated-lines")
    valid = write_table(checked.where(F.size("failed_rules") == 0),
                        table_name("silver", "order_items_dated_valid"))
    rejected = write_table(checked.where(F.size("failed_rules") > 0),
                           table_name("silver", "order_items_dated_rejected"))
    return valid.unionByName(rejected)


# ---------------------------------------------------------------- payments and reviews

def payment_reconciliation(orders, items, payments) -> DataFrame:
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    line_totals = (distinct_lines(items, orders).groupBy("order_id")
                   .agg(F.sum(money("price") + money("freight_value")).cast(TOTAL).alias("items_total")))
    pay_totals = (payments.join(ids, "order_id", "left_semi").distinct().groupBy("order_id")
                  .agg(money_sum("payment_value").alias("payments_total")))
    joined = ids.join(line_totals, "order_id", "left").join(pay_totals, "order_id", "left")
    issue = (F.when(F.col("payments_total").isNull(), F.lit("no_payments"))
             .when(F.col("items_total").isNull(), F.lit("no_lines")).otherwise(F.lit("mismatch")))
    return (joined.where(F.col("items_total").isNull() | F.col("payments_total").isNull()
                         | (F.col("items_total") != F.col("payments_total")))
            .select("order_id", "items_total", "payments_total",
                    (F.col("payments_total") - F.col("items_total")).cast(TOTAL).alias("difference"),
                    issue.alias("issue")))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from lines' price plus freight, or lack either."""
    raw = RawTables(spark, source_dir)
    return payment_reconciliation(raw.orders, raw.items, raw.payments)


def payments_by_month(orders, payments) -> DataFrame:
    months = order_facts(orders).select("order_id", utc_month("purchase").alias("month"))
    kinds = ["credit_card", "boleto", "voucher", "debit_card"]
    rows = known_payments(payments, orders).join(months, "order_id", "inner").withColumn(
        "_kind", F.when(F.col("payment_type").isin(kinds), F.col("payment_type")).otherwise(F.lit("other")))
    pivoted = rows.groupBy("month").pivot("_kind", [*kinds, "other"]).agg(F.sum(money("payment_value")))
    parts = [F.coalesce(F.col(k), F.lit(0)).cast(TOTAL) for k in [*kinds, "other"]]
    total = sum(parts[1:], parts[0])
    return pivoted.select("month", *[p.alias(k) for p, k in zip(parts, [*kinds, "other"])],
                          total.cast(TOTAL).alias("total"))


def payments_pivot_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment value per purchase month, one column per payment type."""
    raw = RawTables(spark, source_dir)
    return payments_by_month(raw.orders, raw.payments)


def review_coverage(orders, reviews) -> DataFrame:
    months = order_facts(orders).select("order_id", utc_month("purchase").alias("month"))
    per = (reviews.select("review_id", "order_id", "review_comment_message").distinct()
           .groupBy("order_id")
           .agg(F.count_distinct("review_id").alias("_ids"),
                F.max(F.coalesce(~is_blank("review_comment_message"), F.lit(False))
                      .cast("int")).alias("_commented")))
    joined = months.join(per, "order_id", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("_ids").cast("bigint").alias("reviewed_orders"),
        F.sum(F.when(F.col("_ids") >= 2, 1).otherwise(0)).cast("bigint").alias("multi_review_orders"),
        F.sum(F.coalesce(F.col("_commented"), F.lit(0))).cast("bigint").alias("commented_orders"))


def review_coverage_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: orders, reviewed, multiply reviewed and commented orders."""
    raw = RawTables(spark, source_dir)
    return review_coverage(raw.orders, raw.reviews)


def response_times(reviews: DataFrame) -> DataFrame:
    rows = (reviews.select("review_id", "order_id", "review_score", "review_creation_date",
                           "review_answer_timestamp").distinct()
            .withColumn("hours", hours_between("review_answer_timestamp", "review_creation_date")))
    rows = rows.withColumn("hours", F.when(F.col("hours") >= 0, F.col("hours")))
    agg = rows.groupBy("review_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("hours").cast("bigint").alias("answered"),
        F.avg("hours").alias("avg_hours"))
    medians = exact_median(rows, ["review_score"], "hours", width=1.0, name="median_hours")
    return agg.join(medians, "review_score", "left").select(
        "review_score", "reviews", "answered", "avg_hours", "median_hours")


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review score: reviews, answered reviews, mean and exact median answer hours."""
    return response_times(RawTables(spark, source_dir).reviews)


def word_counts(reviews: DataFrame) -> DataFrame:
    rows = (reviews.select("review_id", "order_id", "review_score", "review_comment_message").distinct()
            .where(F.col("review_comment_message").isNotNull()))
    words = rows.select("review_id", "order_id", "review_score",
                        F.explode(F.regexp_extract_all(F.lower(fold_accents("review_comment_message")),
                                                       F.lit(r"\p{L}+"), 0)).alias("word"))
    per_review = words.groupBy("review_id", "order_id", "review_score", "word").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_review.groupBy("review_score", "word").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("reviews"))


def review_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word frequencies of review comments per score, folding case and accents."""
    return word_counts(RawTables(spark, source_dir).reviews)


def shared_reviews(reviews: DataFrame) -> DataFrame:
    content = F.struct("review_score", "review_comment_title", "review_comment_message",
                       "review_creation_date", "review_answer_timestamp")
    per = reviews.groupBy("review_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.array_sort(F.collect_set("order_id")).alias("order_ids"),
        (F.count_distinct(content) == 1).alias("same_content"))
    return per.where(F.col("orders") >= 2)


def shared_review_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids attached to several orders and whether their content agrees."""
    return shared_reviews(RawTables(spark, source_dir).reviews)


# ---------------------------------------------------------------- calendars

def running_totals(orders, items) -> DataFrame:
    daily = sales_daily(orders, items)
    upto = Window.orderBy("sales_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("sales_date", "revenue",
                        F.sum("revenue").over(upto).cast("decimal(22,2)").alias("cumulative_revenue"),
                        F.sum("orders").over(upto).cast("bigint").alias("cumulative_orders"))


def sales_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with running totals of revenue and orders (one row per sales date;
    the calendar is bounded by the number of days, so one ordered window suffices)."""
    raw = RawTables(spark, source_dir)
    return running_totals(raw.orders, raw.items)


def moving_average_7d(orders, items) -> DataFrame:
    daily = sales_daily(orders, items).select("sales_date", "revenue")
    bounds = daily.agg(F.min("sales_date").alias("lo"), F.max("sales_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("sales_date"))
    filled = calendar.join(daily, "sales_date", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(TOTAL)))
    last7 = Window.orderBy("sales_date").rowsBetween(-6, 0)
    return filled.select("sales_date", "revenue",
                         F.sum("revenue").over(last7).cast(TOTAL).alias("revenue_7d"),
                         (F.sum("revenue").over(last7).cast("double") / F.lit(7.0)).alias("avg_7d"))


def sales_moving_average_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day trailing revenue and daily average over a gap-free calendar."""
    raw = RawTables(spark, source_dir)
    return moving_average_7d(raw.orders, raw.items)


# ---------------------------------------------------------------- grouping sets

def rollup_state_city(orders, customers, items) -> DataFrame:
    per = distinct_lines(items, orders).groupBy("order_id").agg(F.sum(money("price")).alias("revenue"))
    joined = per.join(order_state_person(orders, customers, city=True), "order_id", "inner")
    agg = joined.rollup("state", "city").agg(
        F.count("*").alias("orders"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "state").otherwise("total")
    return agg.select(level.alias("level"), "state", "city", "orders", "revenue")


def sales_rollup_state_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders rolled up from customer city to state to grand total."""
    raw = RawTables(spark, source_dir)
    return rollup_state_city(raw.orders, raw.customers, raw.items)


def cube_category_state(orders, customers, items, products, translation) -> DataFrame:
    lines = with_category(distinct_lines(items, orders), products, translation)
    per = lines.groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("revenue"))
    states = order_state_person(orders, customers).select("order_id", "state")
    joined = per.join(states, "order_id", "inner")
    agg = joined.cube("category", "state").agg(
        F.grouping("category").alias("_gc"), F.grouping("state").alias("_gs"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").cast(TOTAL).alias("revenue"))
    return agg.select("category", "state", (F.col("_gc") == 1).alias("all_categories"),
                      (F.col("_gs") == 1).alias("all_states"), "orders", "items", "revenue")


def sales_cube_category_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue for every category and customer-state combination with all subtotals."""
    raw = RawTables(spark, source_dir)
    return cube_category_state(raw.orders, raw.customers, raw.items, raw.products, raw.translation)


# ---------------------------------------------------------------- text

def city_variants(customers, sellers, geolocation, updates) -> DataFrame:
    values = (customers.select(F.col("customer_city").alias("raw"))
              .unionByName(sellers.select(F.col("seller_city").alias("raw")))
              .unionByName(geolocation.select(F.col("geolocation_city").alias("raw")))
              .unionByName(updates.select(F.col("customer_city").alias("raw")))
              .where(F.col("raw").isNotNull()))
    per_raw = values.groupBy("raw").agg(F.count(F.lit(1)).alias("_n"))
    keyed = per_raw.withColumn("city_key", standardize_name("raw")).where(F.col("city_key").isNotNull())
    return (keyed.groupBy("city_key")
            .agg(F.array_sort(F.collect_list("raw")).alias("spellings"),
                 F.sum("_n").cast("bigint").alias("occurrences"))
            .where(F.size("spellings") >= 2))


def city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized city names that have several raw spellings across the sources."""
    raw = RawTables(spark, source_dir)
    return city_variants(raw.customers, raw.sellers, raw.geolocation, raw.updates)



def seller_review_trend(orders, items, reviews) -> DataFrame:
    """Per seller and purchase month: reviews of the seller's orders, their mean score,
    and the change of the mean from the seller's previous calendar month."""
    months = order_facts(orders).select("order_id", utc_month("purchase").alias("month"))
    seller_orders = lines_with(items, months).select("seller_id", "order_id", "month").distinct()
    rows = reviews.select("review_id", "order_id", "review_score").distinct()
    per = (seller_orders.join(rows, "order_id", "inner")
           .groupBy("seller_id", "month")
           .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("review_score").alias("avg_score")))
    prev = per.select("seller_id", F.add_months("month", 1).alias("month"), F.col("avg_score").alias("_prev"))
    return per.join(prev, ["seller_id", "month"], "left").select(
        "seller_id", "month", "reviews", "avg_score", (F.col("avg_score") - F.col("_prev")).alias("score_change"))


def seller_review_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers' monthly review volume and mean score with the month-over-month change."""
    raw = RawTables(spark, source_dir)
    return seller_review_trend(raw.orders, raw.items, raw.reviews)
