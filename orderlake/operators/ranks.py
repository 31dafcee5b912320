"""Exact rank counts without a global sort in one task.

For every distinct value the number of rows with a strictly smaller (and strictly
greater) value is found in two aggregation passes: a fixed-width histogram with a
running count over its buckets, then a running count over the distinct values inside
each bucket.  Only the histogram (bounded by range / width) and one bucket's distinct
values (bounded by width / resolution) are ever windowed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_counts(df: DataFrame, value: str, width: float, keys: list[str] | None = None) -> DataFrame:
    """Distinct ``value`` per group with ``count``, ``below`` (rows strictly smaller),
    ``above`` (rows strictly greater) and ``total`` (rows in the group)."""
    keys = list(keys or [])
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("count"))
              .withColumn("_b", F.floor(F.col(value) / F.lit(width))))
    hist = counts.groupBy(*keys, "_b").agg(F.sum("count").alias("_c"))
    over_buckets = Window.partitionBy(*keys).orderBy("_b")
    hist = (hist.withColumn("_before", F.coalesce(
                F.sum("_c").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("total", F.sum("_c").over(Window.partitionBy(*keys))))
    within = Window.partitionBy(*keys, "_b").orderBy(value)
    ranked = counts.withColumn("_prior", F.coalesce(
        F.sum("count").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = ranked.join(hist.select(*keys, "_b", "_before", "total"), [*keys, "_b"], "inner")
    below = F.col("_before") + F.col("_prior")
    return out.select(*keys, value, "count", below.cast("bigint").alias("below"),
                      (F.col("total") - below - F.col("count")).cast("bigint").alias("above"),
                      F.col("total").cast("bigint").alias("total"))
