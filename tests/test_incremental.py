"""Incremental refreshes end at the full rebuild; repeated deliveries change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlake.plans.gold import sales_daily
from orderlake.plans.incremental import SalesDailyRefresh, SilverOrdersUpsert
from orderlake.plans.silver import build_orders
from orderlake.sources.raw import RawTables

from tests.conftest import data_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_daily_refresh_equals_full_mart(spark, scratch_dir):
    raw = RawTables(spark, data_dir("sf0.01"))
    parts = raw.items.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3)
    refresh = SalesDailyRefresh(spark, os.path.join(scratch_dir, "mart"), raw.orders)
    mart = None
    for p in [parts[0], parts[1], parts[1], parts[2], parts[3], parts[3]]:
        mart = refresh.apply(p)
    assert same(mart, sales_daily(raw.orders, raw.items))


def test_silver_upsert_equals_full_build(spark, scratch_dir):
    raw = RawTables(spark, data_dir("odd"))
    month = F.date_format("order_purchase_timestamp", "yyyy")
    years = sorted(r[0] for r in raw.orders.select(month).distinct().collect())
    upsert = SilverOrdersUpsert(spark, os.path.join(scratch_dir, "silver"), raw.customers)
    silver = None
    for y in years:
        silver = upsert.apply(raw.orders.where(month == y))
    full = build_orders(raw.orders, raw.customers)
    assert same(silver, full.kept)
    assert upsert.quarantined().count() == full.quarantined.count()


def test_a_delivery_replaces_only_the_partitions_it_touches(spark, scratch_dir):
    from orderlake.operators.snapshots import DeliveredTables

    def rows(*pairs):
        return spark.createDataFrame(pairs, "part INT, v INT")

    def files():
        return {part: sorted(os.listdir(f"{scratch_dir}/small/{part}"))
                for part in os.listdir(f"{scratch_dir}/small") if part.startswith("part=")}

    def stored(table):
        return sorted((r.part, r.v) for r in table.read("small").collect())

    # a part with a negative value has no small values at all
    def build(known):
        bad = known.where("v < 0").select("part").distinct()
        return {"small": known.join(bad, "part", "left_anti").where("v < 100").select("part", "v")}

    tables = DeliveredTables(spark, scratch_dir, build)
    assert tables.add(rows((1, 10), (2, 20), (3, 30), (3, 300)), "a") == {1, 2, 3}
    before = files()
    assert tables.add(rows((2, 21)), "b") == tables.add(rows((2, 21)), "b") == {2}
    assert {part for part, names in files().items() if names != before[part]} == {"part=2"}
    assert stored(tables) == stored(DeliveredTables(spark, scratch_dir, build)) == [(1, 10), (2, 20), (2, 21), (3, 30)]
    tables.add(rows((3, -1)))
    assert stored(tables) == [(1, 10), (2, 20), (2, 21)]
    assert tables.add(rows()) == set() and stored(tables) == [(1, 10), (2, 20), (2, 21)]


def test_the_gold_table_is_replaced_month_by_month(spark, scratch_dir):
    raw = RawTables(spark, data_dir("sf0.001"))
    refresh = SalesDailyRefresh(spark, scratch_dir, raw.orders)
    refresh.apply(raw.items)

    def files():
        return {row[0] for row in spark.table("ecommerce_gold.sales_daily").select("_metadata.file_path").distinct().collect()}

    before, line = files(), raw.items.join(raw.orders.where("order_purchase_timestamp IS NOT NULL"), "order_id", "left_semi").limit(1)
    mart = refresh.apply(line.withColumn("order_item_id", F.lit(99)))
    assert len(before - files()) == len(files() - before) == 1
    assert mart.agg(F.sum("items")).first()[0] == sales_daily(raw.orders, raw.items).agg(F.sum("items")).first()[0] + 1


def test_empty_deliveries_give_empty_tables(spark, scratch_dir):
    from orderlake.plans.customers import AddressSnapshot, StoredHistory, all_versions
    from orderlake.plans.incremental import SilverOrdersUpsert
    raw = RawTables(spark, data_dir("sf0.001"))
    none = all_versions(raw.customers, raw.orders, raw.updates).where("false")
    snapshot, history = AddressSnapshot(spark, f"{scratch_dir}/a"), StoredHistory(spark, f"{scratch_dir}/b")
    snapshot.merge(none)
    history.update(none)
    silver = SilverOrdersUpsert(spark, f"{scratch_dir}/c", raw.customers)
    assert silver.apply(raw.orders.where("false")).count() == silver.quarantined().count() == 0
    assert snapshot.current().count() == history.read().count() == 0
    assert silver.apply(raw.orders.limit(50)).count() > 0
