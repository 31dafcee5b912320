"""Orders and lines stored in equal buckets, so that marts join them without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.gold import sales_daily
from orderlake.plans.layers import create_layers, table_location, table_name
from orderlake.sources.raw import RawTables

#: Both tables must have the same number.  One bucket is read by one task.
BUCKETS = 64


def write_bucketed(rows: DataFrame, full_name: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Replace a table by ``rows``, dealt into sorted buckets by the hash of ``key``, and return it.

    The rows are dealt out before they are written, so there is one file per bucket.
    """
    spark = rows.sparkSession
    create_layers(spark)
    (rows.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", table_location(spark, full_name)).saveAsTable(full_name))
    return spark.table(full_name)


def sales_from_bucketed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sales mart from bucketed copies of the orders and their lines.

    Storing costs one shuffle of each table; every later join or aggregate by order saves one.
    """
    raw = RawTables(spark, source_dir)
    orders = write_bucketed(raw.orders, table_name("silver", "orders_by_id"), "order_id")
    items = write_bucketed(raw.items, table_name("silver", "order_items_by_id"), "order_id")
    return sales_daily(orders, items)
