"""Star schema of sales for reports: order lines with date, customer, product and seller.

Members get a key when they are first seen and keep it: keys are stored apart from the
dimensions and only ever appended to, while dimension and fact tables are replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import iso_weekday, utc_date
from orderlake.plans.layers import create_layers, stage_table, table_location, table_name, write_table
from orderlake.plans.silver import build_items, build_orders, build_products, build_sellers
from orderlake.sources.raw import RawTables

#: Key of the member that stands for a missing or unknown one.
UNKNOWN_KEY = -1


def member_keys(members: DataFrame, folder: str) -> DataFrame:
    """(member, key) for all members ever seen, new ones stored in ``folder`` first.

    ``members`` has one string column.  New keys lie above all earlier ones and have gaps,
    so they are given out by all tasks at once.
    """
    spark = members.sparkSession
    schema = "member STRING, key BIGINT"
    fresh, above = members.toDF("member").where("member IS NOT NULL").distinct(), 0
    try:
        known = spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        fresh = fresh.join(known, "member", "left_anti")
        above = known.agg(F.max("key")).first()[0] or 0
    fresh.select("member", (F.monotonically_increasing_id() + F.lit(above + 1)).alias("key")).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _date_key(date: Column) -> Column:
    return F.date_format(date, "yyyyMMdd").cast("int")


def date_dimension(dates: DataFrame) -> DataFrame:
    """Every date from the first to the last of ``dates`` (one column, ``date``)."""
    days = dates.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("date"))
    return days.select(_date_key(F.col("date")).alias("date_key"), "date", F.year("date").alias("year"),
                       F.month("date").alias("month"), iso_weekday(F.col("date").cast("timestamp")).alias("weekday"))


def gold_sales_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes ``dim_date``, ``dim_customer``, ``dim_product``, ``dim_seller`` and the fact
    table ``fact_sales``, and returns the facts: one row per valid line of a valid order."""
    raw = RawTables(spark, source_dir)
    create_layers(spark)
    orders = stage_table(build_orders(raw.orders, raw.customers).kept.select(
        "order_id", utc_date("order_purchase_timestamp").alias("date"), "customer_unique_id", "customer_state"), "star-orders")
    lines = build_items(raw.items, raw.orders, raw.products, raw.sellers, raw.translation).kept.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    facts = stage_table(lines.join(orders, "order_id"), "star-lines")

    write_table(date_dimension(facts.select("date")), table_name("gold", "dim_date"))
    people = orders.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id").agg(
        F.min("customer_state").alias("customer_state"))
    members = {"customer": people, "product": build_products(raw.products, raw.translation).kept,
               "seller": build_sellers(raw.sellers).kept}
    for name, rows in members.items():
        own_id, key = rows.columns[0], f"{name}_key"
        keys = member_keys(rows.select(own_id), table_location(spark, table_name("gold", f"dim_{name}_keys"))).toDF(own_id, key)
        unknown = spark.range(1).select(F.lit(UNKNOWN_KEY).cast("bigint").alias(key))
        write_table(keys.join(rows, own_id).unionByName(unknown, allowMissingColumns=True), table_name("gold", f"dim_{name}"))
        facts = facts.join(keys.join(rows.select(own_id), own_id, "left_semi"), own_id, "left").withColumn(
            key, F.coalesce(key, F.lit(UNKNOWN_KEY)))
    return write_table(facts.select("order_id", "order_item_id", _date_key(F.col("date")).alias("date_key"), "customer_key",
                                    "product_key", "seller_key", "price", "freight_value"), table_name("gold", "fact_sales"))
