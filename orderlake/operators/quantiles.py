"""Exact medians without gathering a group into one task.

``percentile`` or a window over a whole group would hold every value of the group in one
task.  Instead the median is located in two aggregation passes:

1. a histogram of fixed-width buckets per group (bounded by the value range / width)
   and a running count over it, to find the bucket holding each middle rank;
2. the distinct values of just those buckets with their counts (bounded by the bucket
   width and the value resolution), and a running count over them.

Only the small histogram and the chosen buckets' distinct values are windowed.  The
values are staged once in the shared checkpoint folder, since both passes read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.snapshots import stage_table


def exact_median(df: DataFrame, keys: list[str], value: str, width: float, name: str = "median") -> DataFrame:
    """Per group of ``keys``: the middle non-NULL ``value``, or the mean of the two
    middle values when their number is even.  ``width`` is the first-pass bucket width
    in the value's unit."""
    v = stage_table(df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
                    .withColumn("_b", F.floor(F.col("_v") / F.lit(width))), "median_values")
    hist = v.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_upto", F.sum("_c").over(running))
    totals = hist.groupBy(*keys).agg(F.max("_upto").alias("_n"))
    ranks = totals.select(*keys, F.explode(F.array(
        F.struct(F.lit(0).alias("_side"), F.floor((F.col("_n") + 1) / 2).alias("_k")),
        F.struct(F.lit(1).alias("_side"), (F.floor(F.col("_n") / 2) + 1).alias("_k")),
    )).alias("_r")).select(*keys, "_r._side", "_r._k")
    targets = (ranks.join(hist, keys, "inner")
               .where((F.col("_k") > F.col("_upto") - F.col("_c")) & (F.col("_k") <= F.col("_upto")))
               .select(*keys, "_side", "_b", (F.col("_k") - (F.col("_upto") - F.col("_c"))).alias("_kin")))
    chosen = v.join(targets.select(*keys, "_b").distinct(), [*keys, "_b"], "left_semi")
    values = chosen.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("_upto", F.sum("_c").over(within))
    picked = (targets.join(values, [*keys, "_b"], "inner")
              .where((F.col("_kin") > F.col("_upto") - F.col("_c")) & (F.col("_kin") <= F.col("_upto"))))
    low = F.max(F.when(F.col("_side") == 0, F.col("_v")))
    high = F.max(F.when(F.col("_side") == 1, F.col("_v")))
    return picked.groupBy(*keys).agg(((low + high) / F.lit(2.0)).alias(name))
