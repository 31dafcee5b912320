"""Erasure of the personal data of customers who were deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.history import latest_versions
from orderlake.plans.customers import ADDRESS, KEY, all_versions
from orderlake.plans.layers import stage_table, table_name, write_table
from orderlake.sources.raw import RawTables

#: What is personal in each table.
PERSONAL = {
    "shop_customers": ["customer_zip_code_prefix", "customer_city"],
    "order_reviews": ["review_comment_title", "review_comment_message"],
    "customer_updates": ["customer_zip_code_prefix", "customer_city"],
}


def marked_rows(customers: DataFrame, orders: DataFrame, reviews: DataFrame, updates: DataFrame) -> dict[str, DataFrame]:
    """The three tables that hold personal data, with ``_erase`` true in rows of deleted persons.

    A person is deleted if the last version of their address is a delete.  Reviews are theirs
    if they belong to an order placed under one of their customer records.
    """
    last = latest_versions(all_versions(customers, orders, updates), KEY, ADDRESS)
    people = stage_table(last.where("op = 'D'").select(KEY), "deleted-people")
    records = customers.join(people, KEY, "left_semi").select("customer_id")
    placed = orders.join(records, "customer_id", "left_semi").select("order_id").distinct()

    def marked(rows: DataFrame, theirs: DataFrame) -> DataFrame:
        (key,) = theirs.columns
        found = rows.join(theirs.withColumn("_erase", F.lit(True)), key, "left")
        return found.select(*rows.columns, F.coalesce("_erase", F.lit(False)).alias("_erase"))

    return {"shop_customers": marked(customers, people), "order_reviews": marked(reviews, placed),
            "customer_updates": marked(updates, people)}


def erased(marked: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with ``columns`` NULL where they are marked; nothing else changes."""
    return marked.withColumns({name: F.when(~F.col("_erase"), F.col(name)) for name in columns}).drop("_erase")


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write copies of the three tables without the data of deleted persons (silver
    ``<table>_erased``) and report per table how many rows and values that concerned."""
    raw = RawTables(spark, source_dir)
    reports = []
    for name, marked in marked_rows(raw.customers, raw.orders, raw.reviews, raw.updates).items():
        columns = PERSONAL[name]
        write_table(erased(marked, columns), table_name("silver", f"{name}_erased"))
        reports.append(marked.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("total_rows"), F.count_if("_erase").alias("person_rows"),
            reduce(Column.__add__, [F.count_if(F.col("_erase") & F.col(column).isNotNull()) for column in columns]).alias("values_erased")))
    return reduce(DataFrame.union, reports)
