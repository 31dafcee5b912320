"""Row accounting from bronze to silver: kept, quarantined and collapsed rows per source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import silver
from orderlake.plans.geo import LAT_RANGE, LNG_RANGE, zip_centroids
from orderlake.sources.raw import RawTables


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def _checked_counts(checked: DataFrame) -> DataFrame:
    """Kept and quarantined rows of a rule-checked build, in one pass."""
    bad = F.size("failed_rules") > 0
    return checked.agg(F.sum((~bad).cast("long")).alias("silver_rows"), F.sum(bad.cast("long")).alias("quarantined_rows"))


def _row(source: str, bronze: DataFrame, kept: DataFrame, quarantined: DataFrame | None,
         checked: DataFrame | None = None) -> DataFrame:
    parts = [_count(bronze, "bronze_rows")]
    if checked is not None:
        parts.append(_checked_counts(checked))
    else:
        parts.append(_count(kept, "silver_rows"))
        if quarantined is not None:
            parts.append(_count(quarantined, "quarantined_rows"))
    if quarantined is None and checked is None:
        parts.append(bronze.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("quarantined_rows")))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["bronze_rows", "silver_rows", "quarantined_rows"]])
    return sums.select(F.lit(source).alias("source"), "bronze_rows", "silver_rows", "quarantined_rows",
                       (F.col("bronze_rows") - F.col("silver_rows") - F.col("quarantined_rows"))
                       .alias("collapsed_rows"))


def row_accounting(raw: RawTables) -> DataFrame:
    orders = silver.build_orders(raw.orders, raw.customers)
    items = silver.build_items(raw.items, raw.orders, raw.products, raw.sellers, raw.translation)
    payments = silver.build_payments(raw.payments, raw.orders)
    reviews = silver.build_reviews(raw.reviews, raw.orders)
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    outliers = raw.geolocation.where(~(lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)))
    rows = [
        _row("shop_orders", raw.orders, orders.kept, orders.quarantined, orders.checked),
        _row("shop_customers", raw.customers, silver.build_customers(raw.customers).kept, None),
        _row("order_items", raw.items, items.kept, items.quarantined, items.checked),
        _row("order_payments", raw.payments, payments.kept, payments.quarantined, payments.checked),
        _row("order_reviews", raw.reviews, reviews.kept, reviews.quarantined, reviews.checked),
        _row("products", raw.products, silver.build_products(raw.products, raw.translation).kept, None),
        _row("sellers", raw.sellers, silver.build_sellers(raw.sellers).kept, None),
        _row("geolocation", raw.geolocation, zip_centroids(raw.geolocation), outliers),
    ]
    return reduce(lambda a, b: a.unionByName(b), rows)


def layer_row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned source: bronze rows, silver rows, quarantined and collapsed rows."""
    return row_accounting(RawTables(spark, source_dir))



def rule_counts(raw: RawTables) -> DataFrame:
    """Per rule-checked silver build and rule: rows checked, rows failing the rule and
    their share, also for rules that no row fails.  A row failing several rules counts once
    for each."""
    builds = {
        "shop_orders": silver.build_orders(raw.orders, raw.customers).checked,
        "order_items": silver.build_items(raw.items, raw.orders, raw.products, raw.sellers,
                                          raw.translation).checked,
        "order_payments": silver.build_payments(raw.payments, raw.orders).checked,
        "order_reviews": silver.build_reviews(raw.reviews, raw.orders).checked,
    }
    frames = []
    for source, checked in builds.items():
        rules = checked.schema["failed_rules"].metadata["rules"]
        counts = checked.agg(F.count("*").alias("checked_rows"), F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.count_if(F.array_contains("failed_rules", rule)).alias("failed_rows"))
            for rule in rules]).alias("rules"))
        frames.append(counts.select("checked_rows", F.inline("rules")).select(
            F.lit(source).alias("source"), "rule", "checked_rows", "failed_rows",
            F.try_divide("failed_rows", "checked_rows").alias("share")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def quarantine_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each silver validation rule fails, per source, to see which defects drive
    the quarantine."""
    return rule_counts(RawTables(spark, source_dir))
