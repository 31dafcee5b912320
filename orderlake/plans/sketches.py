"""Approximate answers with stated error bounds, and sampling for manual review.

The sketches are Spark's mergeable aggregates: HyperLogLog++ for distinct counts, theta sketches
where sets are also intersected, and Greenwald-Khanna summaries for quantiles.  Both combine map-side and keep a bounded
state per group, whatever the group's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import utc_date, utc_month
from orderlake.functions.text import lower_trim
from orderlake.plans.analytics import person_orders
from orderlake.plans.gold import delivery_facts
from orderlake.plans.layers import table_name, write_table
from orderlake.plans.web import checked_events
from orderlake.operators.validate import split
from orderlake.sources.raw import RawTables, read_source
from orderlake.sources.schemas import SOURCES

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.02
# A theta sketch keeps up to 2 to this power hashes (256 KB).  Up to that many buyers it is exact,
# beyond it the standard error is 0.6 % of both periods' buyers together.
THETA_LG = 15
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_distinct_buyers(orders, customers, rsd: float = DISTINCT_RSD) -> DataFrame:
    po = person_orders(orders, customers)
    return po.groupBy(utc_date("purchase").alias("purchase_date")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("approx_buyers"))


def approx_daily_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying persons per purchase date (HyperLogLog++)."""
    raw = RawTables(spark, source_dir)
    return daily_distinct_buyers(raw.orders, raw.customers)


def delivery_days_quantiles(orders, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    delivered = delivery_facts(orders).where("delivered")
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    agg = delivered.groupBy(utc_month("purchase").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"), q.alias("_q"))
    return agg.select("month", "delivered_orders", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per month."""
    return delivery_days_quantiles(RawTables(spark, source_dir).orders)


def heavy_hitters(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all lines.  Counts are exact: the
    per-seller aggregate combines map-side, so even a seller with a third of all lines
    costs one partial count per task, and the total is a scalar subquery."""
    total = items.agg(F.count(F.lit(1))).scalar()
    per = items.groupBy("seller_id").agg(F.count(F.lit(1)).cast("bigint").alias("approx_lines"))
    return per.where(F.col("approx_lines") >= F.lit(share) * total)


def approx_heavy_hitter_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with at least one percent of all order lines."""
    return heavy_hitters(RawTables(spark, source_dir).items)


def _cells(df: DataFrame, table_index: int) -> DataFrame:
    """Each row unpivoted into (table, column, 64-bit value hash) cells."""
    cells = F.array(*[
        F.struct(F.lit(table_index).alias("t"), F.lit(i).alias("i"),
                 F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"))
        for i, c in enumerate(df.columns)])
    return df.select(F.inline(cells))


def column_cardinality(tables: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column of every table: exact row count and estimated distinct non-NULL values.

    All tables are unpivoted into (table, column, value hash) cells and reduced by one
    aggregate with one sketch per column, so the plan holds a single sketch aggregate
    and a single shuffle however many tables and columns there are, and each task
    combines its cells before the shuffle.
    """
    names = list(tables)
    cells = reduce(lambda a, b: a.unionByName(b), [_cells(df, k) for k, df in enumerate(tables.values())])
    per = cells.groupBy("t", "i").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                                      F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_distinct"))
    spark = cells.sparkSession
    columns = spark.createDataFrame([(k, i) for k, df in enumerate(tables.values()) for i in range(len(df.columns))],
                                    "t INT, i INT")
    per = columns.join(per, ["t", "i"], "left").fillna(0)  # the columns of empty tables, too
    table_names = F.array(*[F.lit(n) for n in names])
    column_names = F.array(*[F.array(*[F.lit(c) for c in df.columns]) for df in tables.values()])
    return per.select(F.element_at(table_names, F.col("t") + 1).alias("table_name"),
                      F.element_at(F.element_at(column_names, F.col("t") + 1), F.col("i") + 1).alias("column_name"),
                      "row_count", "approx_distinct")


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every column of every raw source."""
    raw = RawTables(spark, source_dir)
    return column_cardinality({name: raw.table(name) for name in SOURCES})


def stratified_sample(orders: DataFrame, fractions: dict[str, float] | None = None,
                      default_fraction: float = 1.0, seed: int = 7) -> DataFrame:
    """Rows kept independently with their stratum's probability; strata are the
    standardized status (NULL its own stratum).  Fraction 1.0 keeps every row."""
    fractions = {"delivered": 0.01} if fractions is None else fractions
    stratum = lower_trim("order_status")
    rows = orders.withColumn("stratum", stratum)
    p = F.lit(default_fraction)
    for name, fraction in fractions.items():
        p = F.when(F.col("stratum") == F.lit(name), F.lit(fraction)).otherwise(p)
    keep = (p >= 1.0) | (F.rand(seed) < p)
    return rows.where(keep)


def stratified_order_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status-stratified sample of raw order rows: 1% of delivered, all of the rest."""
    return stratified_sample(RawTables(spark, source_dir).orders)


def daily_buyer_summaries(events: DataFrame) -> DataFrame:
    """Per UTC date a theta sketch of the users who purchased."""
    bought = events.where("event_type = 'purchase'")
    return bought.groupBy(utc_date("ts").alias("date")).agg(F.theta_sketch_agg("user_id", THETA_LG).alias("buyers"))


def weekly_overlaps(summaries: DataFrame) -> DataFrame:
    """Buyers common to every two weeks, and of both together, from daily summaries alone.

    There is one small row per week, so the pairs grow with the calendar and not with the events.
    """
    weeks = summaries.groupBy(F.date_trunc("week", "date").cast("date").alias("week")).agg(F.theta_union_agg("buyers", THETA_LG).alias("buyers"))
    one, other = weeks.toDF("week_a", "buyers_a"), weeks.toDF("week_b", "buyers_b")

    return one.join(other, F.col("week_a") < F.col("week_b")).select(
        "week_a", "week_b", F.theta_sketch_estimate(F.theta_intersection("buyers_a", "buyers_b")).alias("approx_common"),
        F.theta_sketch_estimate(F.theta_union("buyers_a", "buyers_b", THETA_LG)).alias("approx_total"))


def buyer_overlap_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated common web buyers of any two weeks; the daily summaries stay in a gold table."""
    valid, _ = split(checked_events(read_source(spark, source_dir, "events")))
    return weekly_overlaps(write_table(daily_buyer_summaries(valid), table_name("gold", "web_buyers_daily")))
