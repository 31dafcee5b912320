"""Incremental maintenance of the daily sales mart and of silver orders.

Both keep all rows delivered so far in a shared folder (see
:class:`~orderlake.operators.snapshots.DeliveredTables`) and make only those partitions of
their tables anew that a delivery touches: months of sales, or buckets of order ids.  All
others keep their files, a repeated delivery changes nothing, and after the last
delivery the tables equal a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import month_number, utc_date
from orderlake.operators.snapshots import DeliveredTables, key_bucket, replace_partitions
from orderlake.plans.facts import order_facts
from orderlake.plans.gold import sales_daily
from orderlake.plans.layers import table_location, table_name, write_table
from orderlake.plans.silver import ORDER_COLUMNS, build_orders, materialized

#: The property of the gold table that names the folder it is kept current from.
SOURCE = "orderlake.delivered"


class SalesDailyRefresh:
    """The gold table of daily sales kept current as order lines are delivered.

    ``orders`` is the (static) orders source.  Lines, mart and gold table are partitioned by
    month, and a delivery replaces only the months of its own lines.
    """

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame):
        self.spark = spark
        self.months = order_facts(orders).select("order_id", month_number(utc_date("purchase")).alias("part"))
        self.tables = DeliveredTables(spark, folder, lambda lines: {
            "mart": sales_daily(orders, lines.drop("part", "delivery")).withColumn("part", month_number("sales_date"))})

    def apply(self, delivery: DataFrame, name: str | int | None = None) -> DataFrame:
        """Add a delivery of lines and return the daily sales from the gold table."""
        months = self.tables.add(delivery.join(self.months, "order_id").select(*delivery.columns, "part"), name)
        mart, gold = self.tables.read("mart"), table_name("gold", "sales_daily")
        if self._is_source_of(gold):
            replace_partitions(mart.where(F.col("part").isin(months)).withColumnRenamed("part", "month_number"),
                               table_location(self.spark, gold), "month_number")
            self.spark.catalog.recoverPartitions(gold)
            self.spark.catalog.refreshTable(gold)
        else:  # made by another job, or not there yet
            write_table(mart.withColumnRenamed("part", "month_number"), gold, partition_by=["month_number"])
            self.spark.sql(f"ALTER TABLE {gold} SET TBLPROPERTIES ('{SOURCE}' = '{self.tables.folder}')")
        return self.spark.table(gold).drop("month_number")

    def _is_source_of(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table) and not self.spark.sql(f"SHOW TBLPROPERTIES {table}").where(
            (F.col("key") == SOURCE) & (F.col("value") == self.tables.folder)).isEmpty()


#: Parts of the stored orders.  With more of them, a small delivery touches a smaller share.
BUCKETS = 32


class SilverOrdersUpsert:
    """Silver orders and their quarantine kept current as raw order rows arrive.

    For every order id in a delivery the survivor is chosen again among all rows ever
    delivered for it, so a new row can replace a survivor or move an order between silver and
    quarantine; rows with a NULL order id are quarantined as they arrive.  Raw rows and both
    tables are stored in buckets of order ids, and a delivery reads and writes only its own.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame, buckets: int = BUCKETS):
        self.bucket = key_bucket("order_id", buckets)

        def build(rows: DataFrame) -> dict[str, DataFrame]:
            orders = build_orders(rows, customers, materialized)
            return {"silver": orders.kept.select("*", self.bucket), "quarantine": orders.quarantined.select("*", self.bucket)}

        self.tables = DeliveredTables(spark, folder, build)

    def apply(self, delivery: DataFrame, name: str | int | None = None) -> DataFrame:
        """Add a delivery of raw orders and return the silver orders.

        Name deliveries that may have to be repeated, as repeated rows count in the quarantine.
        """
        self.tables.add(delivery.select(*ORDER_COLUMNS, self.bucket), name)
        return self.tables.read("silver").drop("part")

    def quarantined(self) -> DataFrame:
        return self.tables.read("quarantine").drop("part")
