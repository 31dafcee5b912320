"""Access to the raw source tables stored as Parquet, one file or folder per source."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.schemas import SOURCES


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw source, ``<root>/<name>.parquet``, as delivered."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazily opened raw sources under one folder.

    Each attribute is a lazy DataFrame; nothing is read until an action runs, and
    Catalyst prunes every scan to the columns a job uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def updates(self) -> DataFrame:
        return self.table("customer_updates")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @cached_property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    def all_sources(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SOURCES}
