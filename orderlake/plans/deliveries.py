"""Bronze tables that are loaded delivery by delivery."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import utc_date
from orderlake.functions.money import money, money_sum
from orderlake.plans.facts import order_facts
from orderlake.plans.layers import table_name, write_table

DELIVERY = "source_delivery"


def load_line_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines from ``folder``, which has a sub-folder ``source_delivery=<name>`` per
    delivery, into bronze ``order_items_delivered``, each row with its delivery's name."""
    return write_table(spark.read.parquet(folder), table_name("bronze", "order_items_delivered"), partition_by=[DELIVERY])


def sales_lineage(orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per sales date and delivery: the raw rows, distinct lines and revenue it supplied."""
    dated = order_facts(orders).select("order_id", utc_date("purchase").alias("sales_date"))
    lines = delivered.join(dated, "order_id").groupBy("sales_date", *delivered.columns).agg(F.count("*").alias("copies"))
    return lines.groupBy("sales_date", DELIVERY).agg(
        F.sum("copies").alias("source_rows"), F.count("*").alias("items"), money_sum(money("price")).alias("revenue"))


def write_sales_lineage(spark: SparkSession, orders: DataFrame, folder: str) -> DataFrame:
    """Load the deliveries and write where each day's sales came from as gold
    ``sales_daily_lineage``."""
    return write_table(sales_lineage(orders, load_line_deliveries(spark, folder)), table_name("gold", "sales_daily_lineage"))


class EvolvingTable:
    """A Parquet table whose deliveries may bring new columns or lack known ones.

    Each delivery is appended as it is, under its own name, and columns are matched by name
    when the table is read, so no earlier delivery is ever written again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.folder)

    def load(self, rows: DataFrame, name: str) -> tuple[list[str], list[str]]:
        """Append a delivery unless it is there already; returns the columns it adds and lacks."""
        try:
            known = self.read()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            added, lacking = list(rows.columns), []
        else:
            if not known.where(F.col(DELIVERY) == name).isEmpty():
                return [], []
            added = [column for column in rows.columns if column not in known.columns]
            lacking = [column for column in known.columns if column not in (*rows.columns, DELIVERY)]
        rows.withColumn(DELIVERY, F.lit(name)).write.mode("append").partitionBy(DELIVERY).parquet(self.folder)
        return added, lacking
