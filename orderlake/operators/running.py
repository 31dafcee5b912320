"""Running totals within a key, without putting a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.snapshots import stage_table


def running_total(rows: DataFrame, key: str, order: list[str], value: str, total: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` up to and including each row of its key.

    Rows are cut into ranges of about equal size by key and order, so one very large key is
    spread over many tasks.  Each range is summed on its own; what came before it in its key
    is added from a table with one row per range and key.  ``order`` should be total within a
    key, as rows that tie are summed in any order.
    """
    columns = [F.col(f"`{name}`") for name in rows.columns]
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage_table(rows.select(F.struct(*columns).alias("row"))
                         .repartitionByRange(count, f"row.{key}", *[f"row.{name}" for name in order])
                         .withColumn("range", F.spark_partition_id()), "running-total")
    own = F.col(f"row.{key}")
    sums = ranged.groupBy("range", own.alias("key")).agg(F.sum(f"row.{value}").alias("sum"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(F.col("range").alias("at"), "key", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    up_to_here = (Window.partitionBy("range", own).orderBy(*[f"row.{name}" for name in order])
                  .rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.withColumn("within", F.coalesce(F.sum(f"row.{value}").over(up_to_here), F.lit(0)))
            .join(before, (F.col("range") == F.col("at")) & own.eqNullSafe(F.col("key")))
            .select("row.*", (F.col("before") + F.col("within")).alias(total)))
