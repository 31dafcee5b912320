"""Product returns of the wholesale orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import instant, utc_month
from orderlake.plans.facts import UNKNOWN
from orderlake.plans.layers import table_name, write_table
from orderlake.sources.raw import read_source


def _first_of_each(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per ``keys``, the first by ``order``; rows are partitioned and sorted by the first key."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.repartition(keys[0]).withColumn("place", place).where(F.col("place") == 1).drop("place")


def returns_by_brand(lines: DataFrame, orders: DataFrame, parts: DataFrame) -> DataFrame:
    """Per order month and brand: lines, returned lines and their sales value.

    Exact repeats of a line count once, also where its order is repeated.  They are found by
    sorting, which spills to disk where memory is short, and the join with orders uses the same
    partitions and order.
    """
    columns = ["l_orderkey", *(column for column in lines.columns if column != "l_orderkey")]
    distinct = _first_of_each(lines.where(F.col("l_orderkey").isNotNull()), columns, "l_orderkey")
    dated = orders.where(F.col("o_orderkey").isNotNull() & F.col("o_orderdate").isNotNull()).select(
        F.col("o_orderkey").alias("l_orderkey"), utc_month(instant(orders, "o_orderdate")).alias("month"))
    dated = _first_of_each(dated, ["l_orderkey"], "month")
    brands = parts.select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("brand"))
    sold = distinct.join(dated, "l_orderkey").join(brands, "l_partkey", "left")
    returned = F.coalesce(F.col("l_returnflag") == "R", F.lit(False))
    amount = F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0.0))
    totals = sold.groupBy("month", F.coalesce("brand", F.lit(UNKNOWN)).alias("brand")).agg(
        F.count("*").alias("lines"), F.count_if(returned).alias("returned_lines"),
        F.sum(amount).alias("sales_amount"), F.sum(F.when(returned, amount).otherwise(0.0)).alias("returned_amount"))
    return totals.select("month", "brand", "lines", "returned_lines",
                         (F.col("returned_lines") / F.col("lines")).alias("return_rate"), "sales_amount", "returned_amount")


def gold_returns_monthly_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly returns by brand, written as gold ``returns_monthly_by_brand``."""
    lines, orders, parts = (read_source(spark, source_dir, name) for name in ("lineitem", "orders", "part"))
    return write_table(returns_by_brand(lines, orders, parts), table_name("gold", "returns_monthly_by_brand"))
