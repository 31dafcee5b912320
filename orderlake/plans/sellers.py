"""How sellers keep up with their orders and compare with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import AMOUNT, money
from orderlake.operators.running import running_total
from orderlake.operators.skyline import skyline
from orderlake.plans.analytics import final_statuses
from orderlake.plans.facts import lines_with, order_facts, with_category
from orderlake.plans.gold import delivery_facts
from orderlake.sources.raw import RawTables


def seller_orders(items: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per seller and order, with the order's facts."""
    return items.select("order_id", "seller_id").distinct().join(facts, "order_id")


def backlog_at_purchase(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order and seller: the seller's orders that were open when it was bought.

    An order is open after its purchase and before its handoff to the carrier.  Purchases add
    one to the seller's open orders and handoffs take one off, so a running total over both
    gives the number at any time, without comparing orders with each other.
    """
    lost = final_statuses(orders).where("status IN ('canceled', 'unavailable')")
    facts = order_facts(orders).join(lost, "order_id", "left_anti").select("order_id", "purchase", "carrier")
    sold = seller_orders(items, facts)
    opens = F.col("carrier").isNull() | (F.col("carrier") > F.col("purchase"))
    # at the same instant handoffs come first, then the counts are read, then new orders open
    steps = F.array(*[F.struct(at.alias("at"), F.lit(step).alias("step"), F.lit(change).alias("change")) for at, step, change in (
        (F.when(opens, F.col("carrier")), 0, -1), (F.col("purchase"), 1, 0), (F.when(opens, F.col("purchase")), 2, 1))])
    events = sold.select("order_id", "seller_id", "purchase", F.explode(steps).alias("event")).select(
        "order_id", "seller_id", "purchase", "event.*").where("at IS NOT NULL OR step = 1")
    counted = running_total(events, "seller_id", ["at", "step", "order_id"], "change", "open_orders")
    return counted.where("step = 1").select("order_id", "seller_id", "purchase", F.col("open_orders").cast("bigint").alias("open_orders"))


def seller_backlog_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every order a seller receives, how many of its earlier orders still waited for the carrier."""
    raw = RawTables(spark, source_dir)
    return backlog_at_purchase(raw.orders, raw.items)


def late_streaks(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: deliveries, late ones, the longest unbroken series of late ones and the current one.

    All late deliveries with the same number of punctual ones before them form a series.
    """
    delivered = delivery_facts(orders).where("delivered").select(
        "order_id", "delivered_at", F.col("late").cast("int").alias("late"), (1 - F.col("late").cast("int")).alias("punctual"))
    numbered = running_total(seller_orders(items, delivered), "seller_id", ["delivered_at", "order_id"], "punctual", "before")
    series = numbered.groupBy("seller_id", "before").agg(
        F.count("*").alias("deliveries"), F.sum("late").alias("length"), F.min(F.when(F.col("late") == 1, F.col("delivered_at"))).alias("start"),
        F.max(F.when(F.col("late") == 1, F.col("delivered_at"))).alias("end"))
    # the earliest of the longest series; the last one is current
    longest = F.min(F.when(F.col("length") > 0, F.struct((-F.col("length")).alias("less"), "before", "start", "end")))
    return series.groupBy("seller_id").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("length").alias("late_deliveries"),
        F.max("length").alias("longest_streak"), longest.alias("longest"), F.max_by("length", "before").alias("current_streak"),
    ).select("seller_id", "deliveries", "late_deliveries", "longest_streak", F.col("longest.start").alias("streak_start"),
             F.col("longest.end").alias("streak_end"), "current_streak")


def seller_late_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller the longest series of late deliveries, and the one still running."""
    raw = RawTables(spark, source_dir)
    return late_streaks(raw.orders, raw.items)


def _rounded(total: str, count: Column | str) -> Column:
    """The mean ``total / count / 100`` with two decimals, halves away from zero, in whole numbers throughout."""
    total, count = F.col(total), F.col(count) if isinstance(count, str) else count
    doubled = F.abs(total) * 2 + count
    whole = (doubled - F.pmod(doubled, count * 2)) / (count * 2)
    return F.when(count > 0, (F.signum(total) * whole / 100).cast(AMOUNT))


def category_sellers(orders: DataFrame, items: DataFrame, reviews: DataFrame, products: DataFrame,
                     translation: DataFrame) -> DataFrame:
    """Per category and seller: mean price of the lines, mean delivery days and mean review score of their orders."""
    micros = F.unix_micros("delivered_at") - F.unix_micros("purchase")
    facts = order_facts(orders).select("order_id", micros.alias("micros"))
    lines = with_category(lines_with(items, facts), products, translation)
    scores = reviews.select("review_id", "order_id", "review_score").distinct().groupBy("order_id").agg(
        F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))
    per_order = lines.groupBy("category", "seller_id", "order_id", "micros").agg(
        F.sum((money("price") * 100).cast("bigint")).alias("cents"), F.count("price").alias("prices")).join(scores, "order_id", "left")
    sums = per_order.groupBy("category", "seller_id").agg(
        F.sum("cents").alias("cents"), F.sum("prices").alias("prices"), (F.sum("micros") / 1_000_000).cast("bigint").alias("seconds"),
        F.count("micros").alias("delivered"), (F.sum("score") * 100).alias("points"), F.sum("scores").alias("scores"))
    return sums.select("category", "seller_id", _rounded("cents", "prices").alias("avg_price"),
                       # a hundredth of a day has 864 seconds
                       _rounded("seconds", F.col("delivered") * 864).alias("avg_days"), _rounded("points", "scores").alias("avg_score"))


def seller_skyline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category the sellers that no other beats in price, delivery time and review score at once."""
    raw = RawTables(spark, source_dir)
    sellers = category_sellers(raw.orders, raw.items, raw.reviews, raw.products, raw.translation)
    return skyline(sellers, ["category"], low=["avg_price", "avg_days"], high=["avg_score"])
