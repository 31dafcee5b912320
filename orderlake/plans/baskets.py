"""Market-basket analyses: product pairs and category pairs bought together.

Pairs are counted by joining each basket's items with themselves on ``order_id``.  For
product pairs the items are pruned first (Apriori): a product found in fewer than the
minimum number of baskets cannot be in a frequent pair, and baskets left with a single
product are dropped, so only candidate pairs of frequent products are formed.  Category
baskets hold at most one entry per category, so their pairs are bounded by the fixed
category list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.facts import distinct_lines, with_category
from orderlake.plans.layers import stage_table
from orderlake.sources.raw import RawTables


def _pairs(baskets: DataFrame, item: str) -> DataFrame:
    a = baskets.select("order_id", F.col(item).alias("a"))
    b = baskets.select("order_id", F.col(item).alias("b"))
    return a.join(b, "order_id", "inner").where(F.col("a") < F.col("b"))


def product_pairs(orders: DataFrame, items: DataFrame, min_support: int = 2) -> DataFrame:
    baskets = stage_table((distinct_lines(items, orders).where(F.col("product_id").isNotNull())
                           .select("order_id", "product_id").distinct()), "baskets")
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_product.where(F.col("n") >= min_support)
    pruned = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = pruned.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    pruned = pruned.join(sizes.select("order_id"), "order_id", "left_semi")
    counts = (_pairs(pruned, "product_id").groupBy("a", "b")
              .agg(F.count(F.lit(1)).cast("bigint").alias("orders_together"))
              .where(F.col("orders_together") >= min_support))
    na = frequent.select(F.col("product_id").alias("a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("product_id").alias("b"), F.col("n").alias("nb"))
    n = n_baskets.cast("double")
    support = F.col("orders_together") / n
    return (counts.join(na, "a", "inner").join(nb, "b", "inner")
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together",
                    support.alias("support"),
                    (F.col("orders_together") / F.col("na")).alias("confidence_a_to_b"),
                    (support / ((F.col("na") / n) * (F.col("nb") / n))).alias("lift")))


def product_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders, with support, confidence, lift."""
    raw = RawTables(spark, source_dir)
    return product_pairs(raw.orders, raw.items)


def category_pairs(orders, items, products, translation) -> DataFrame:
    baskets = stage_table(with_category(distinct_lines(items, orders), products, translation)
                          .select("order_id", "category").distinct(), "category_baskets")
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    per = baskets.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    counts = _pairs(baskets, "category").groupBy("a", "b").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders_together"))
    na = per.select(F.col("category").alias("a"), F.col("n").alias("orders_a"))
    nb = per.select(F.col("category").alias("b"), F.col("n").alias("orders_b"))
    return (counts.join(na, "a", "inner").join(nb, "b", "inner")
            .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "orders_together",
                    "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * n_baskets.cast("double")
                     / (F.col("orders_a") * F.col("orders_b")).cast("double")).alias("lift")))


def category_cross_sell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of English categories bought in the same order, with their lift."""
    raw = RawTables(spark, source_dir)
    return category_pairs(raw.orders, raw.items, raw.products, raw.translation)
