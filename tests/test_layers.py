"""Layer namespaces, table replacement on rerun, bronze lineage and the quality blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.quality import duplicate_count, null_counts
from orderlake.plans.bronze import load_sources
from orderlake.plans.layers import LAYER_COMMENTS, layer_namespaces, table_name, write_table
from orderlake.sources.raw import RawTables

from tests.conftest import data_dir


def test_layers_are_created_once_with_their_comments(spark):
    first = {r.namespace: r.comment for r in layer_namespaces(spark, prefix="shopx").collect()}
    second = {r.namespace: r.comment for r in layer_namespaces(spark, prefix="shopx").collect()}
    assert first == second == {f"shopx_{k}": v for k, v in LAYER_COMMENTS.items()}


def test_rerun_replaces_a_table(spark):
    name = table_name("gold", "replace_check", "shopx")
    write_table(spark.range(5), name)
    assert write_table(spark.range(3), name).count() == 3


def test_bronze_load_keeps_rows_and_adds_lineage(spark):
    raw = RawTables(spark, data_dir("odd"))
    when = dt.datetime(2019, 1, 2, tzinfo=dt.timezone.utc)
    sources = {"shop_orders": raw.orders, "order_items": raw.items}
    for _ in range(2):
        report = {r.source: r for r in load_sources(spark, sources, "b7", when, prefix="shopx").collect()}
    assert report["shop_orders"].row_count == raw.orders.count()
    assert report["order_items"].column_count == len(raw.items.columns)
    bronze = spark.table("shopx_bronze.shop_orders")
    assert bronze.drop("_source_file", "_batch_id", "_ingested_at").exceptAll(raw.orders).count() == 0
    lineage = bronze.select("_source_file", "_batch_id", "_ingested_at").distinct().collect()
    assert [(r._source_file, r._batch_id, r._ingested_at) for r in lineage] == [
        ("shop_orders.parquet", "b7", dt.datetime(2019, 1, 2))]


def test_null_and_duplicate_counts(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "y"), (None, "y")], "k string, v string")
    assert tuple(null_counts(df, ["k", "v"]).first()) == (2, 1)
    assert duplicate_count(df, ["k"]).first()[0] == 2
    assert duplicate_count(df, ["k", "v"]).first()[0] == 1
    assert duplicate_count(df.where(F.lit(False)), ["k"]).first()[0] == 0
