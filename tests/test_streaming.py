"""Incremental ingestion and the streaming jobs' agreement with their batch forms."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake.plans.gold import sales_daily
from orderlake.plans.incremental import SalesDailyRefresh, SilverOrdersUpsert
from orderlake.plans.silver import build_orders
from orderlake.sources.raw import RawTables
from orderlake.sources.schemas import ORDERS
from orderlake.streaming import ingest, jobs

from tests.conftest import data_dir

HEADER = ",".join(ORDERS.fieldNames())


def land(folder, name, ids):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(HEADER + "\n" + "".join(f"{i},c{i},delivered,2017-01-05 10:00:00,,,,2017-02-01\n" for i in ids))


def test_each_file_is_ingested_exactly_once(spark, scratch_dir):
    landing, target, progress = (os.path.join(scratch_dir, p) for p in ("landing", "bronze", "progress"))
    land(landing, "a.csv", [1, 2])
    ingest.ingest_new_files(spark, landing, target, progress)
    ingest.ingest_new_files(spark, landing, target, progress)
    land(landing, "b.csv", [3, 3])
    ingest.ingest_new_files(spark, landing, target, progress)
    rows = ingest.read_ingested(spark, target)
    assert sorted((r.order_id, r._source_file) for r in rows.collect()) == [
        ("1", "a.csv"), ("2", "a.csv"), ("3", "b.csv"), ("3", "b.csv")]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_old_files_are_ingested(spark, scratch_dir):
    landing, target, progress = (os.path.join(scratch_dir, p) for p in ("landing", "bronze", "progress"))
    land(landing, "new.csv", [1])
    ingest.ingest_new_files(spark, landing, target, progress)
    land(landing, "old.csv", [2])
    os.utime(os.path.join(landing, "old.csv"), (0, 10**9))
    ingest.ingest_new_files(spark, landing, target, progress)
    assert {r.order_id for r in ingest.read_ingested(spark, target).collect()} == {"1", "2"}


def deliver(table, folder, name, part, parts=6):
    """Land one of ``parts`` consecutive shares of a table as a file of the stream's folder."""
    rows = table.where(F.floor(F.col("_metadata.row_index") * parts / table.count()) == part)
    rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def run_in_steps(spark, scratch_dir, job, name, other=()):
    """Six micro-batches over four runs, each of which resumes from the folder of the last."""
    raw, source, state = RawTables(spark, data_dir("sf0.001")), os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    for table in other:
        raw.table(table).write.parquet(os.path.join(source, f"{table}.parquet"))
    result = None
    for parts in ((0, 1), (2,), (3, 4), (5,)):
        for part in parts:
            deliver(raw.table(name), source, name, part)
        result = job(spark, source, folder=state)
    return raw.table(name), result


def test_customer_upserts_resume_and_let_the_last_change_decide(spark, scratch_dir):
    updates, result = run_in_steps(spark, scratch_dir, jobs.stream_customer_upserts, "customer_updates")
    last = (updates.where("upper(trim(op)) IN ('U', 'D')").groupBy("customer_unique_id")
            .agg(F.max_by(F.struct(F.upper(F.trim("op")).alias("op"), "customer_zip_code_prefix", "customer_city",
                                   "customer_state", F.col("changed_at").alias("updated_at")),
                          F.struct("changed_at", "change_id")).alias("change"))
            .select("customer_unique_id", "change.*").where("op = 'U'").drop("op"))
    assert result.columns == last.columns
    assert same(result, last)


def test_sales_daily_refresh_resumes_and_writes_the_gold_table(spark, scratch_dir):
    items, result = run_in_steps(spark, scratch_dir, jobs.stream_sales_daily_refresh, "order_items", ["shop_orders"])
    expected = sales_daily(RawTables(spark, data_dir("sf0.001")).orders, items)
    assert same(result, expected)
    assert same(spark.table("ecommerce_gold.sales_daily").select(expected.columns), expected)


def test_dedup_alerts_and_counts_resume(spark, scratch_dir):
    orders, unique = run_in_steps(spark, os.path.join(scratch_dir, "a"), jobs.stream_orders_dedup, "shop_orders")
    ids = orders.where("order_id IS NOT NULL").select("order_id").distinct()
    assert unique.count() == ids.count() and same(unique.select("order_id"), ids)
    assert unique.exceptAll(orders.distinct()).count() == 0

    _, alerts = run_in_steps(spark, os.path.join(scratch_dir, "b"), jobs.stream_late_delivery_alerts, "shop_orders")
    assert alerts.columns == ["order_id", "estimated_date", "delivered_date", "days_late"]
    assert alerts.count() == alerts.select("order_id").distinct().count() > 0
    assert alerts.where("days_late < 1").count() == 0

    _, hourly = run_in_steps(spark, os.path.join(scratch_dir, "c"), jobs.stream_hourly_order_counts, "shop_orders")
    assert same(hourly, orders.groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w")).agg(
        F.count("*").alias("n"), F.count_if(F.col("order_id").isNull()).alias("m")).select("w.start", "w.end", "n", "m"))

    _, daily = run_in_steps(spark, os.path.join(scratch_dir, "d"), jobs.stream_orders_quality_counts, "shop_orders")
    assert daily.columns == ["purchase_date", "order_rows", "null_order_id", "null_customer_id", "unknown_status"]
    assert daily.agg(F.sum("order_rows"), F.sum("null_order_id")).first() == orders.agg(
        F.count("*"), F.count_if(F.col("order_id").isNull())).first()


def test_a_delivery_that_stopped_is_repeated(spark, scratch_dir):
    raw = RawTables(spark, data_dir("odd"))
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    refresh = SalesDailyRefresh(spark, f"{scratch_dir}/mart", raw.orders)
    silver = SilverOrdersUpsert(spark, f"{scratch_dir}/silver", raw.customers)
    refresh.apply(raw.items.where(half), 1)
    silver.apply(raw.orders.where(half), 1)

    def stops(rows):
        raise InterruptedError

    for job, rows in ((refresh, raw.items), (silver, raw.orders)):
        build, job.tables.build = job.tables.build, stops
        with pytest.raises(InterruptedError):
            job.apply(rows.where(~half | half.isNull()), 2)
        job.tables.build = build
    again = SalesDailyRefresh(spark, f"{scratch_dir}/mart", raw.orders)
    assert same(again.apply(raw.items.where(~half), 2), sales_daily(raw.orders, raw.items))
    full = build_orders(raw.orders, raw.customers)
    assert same(silver.apply(raw.orders.where(~half | half.isNull()), 2), full.kept)
    assert silver.quarantined().count() == full.quarantined.count()


def test_stream_sales_daily_refresh_equals_batch_mart(spark):
    source = data_dir("sf0.01")
    raw = RawTables(spark, source)
    assert same(jobs.stream_sales_daily_refresh(spark, source), sales_daily(raw.orders, raw.items))


def test_stream_dedup_keeps_one_row_per_order(spark):
    source = data_dir("odd")
    out = jobs.stream_orders_dedup(spark, source)
    raw = RawTables(spark, source)
    ids = raw.orders.where("order_id is not null").select("order_id").distinct().count()
    assert out.count() == ids == out.select("order_id").distinct().count()


def test_stream_alerts_and_counts_agree_with_the_table(spark):
    from orderlake.functions.calendar import utc_date

    source = data_dir("odd")
    orders = RawTables(spark, source).orders
    alerts = jobs.stream_late_delivery_alerts(spark, source)
    late = orders.where(F.col("order_id").isNotNull()
                        & (utc_date("order_delivered_customer_date") > utc_date("order_estimated_delivery_date")))
    assert alerts.count() == alerts.select("order_id").distinct().count() == late.select("order_id").distinct().count()
    hourly = jobs.stream_hourly_order_counts(spark, source)
    assert hourly.agg(F.sum("order_rows")).first()[0] == orders.count()


def test_stream_sliding_reviews_match_a_batch_window(spark):
    source = data_dir("sf0.01")
    reviews = RawTables(spark, source).reviews.dropDuplicates(["review_id", "order_id"])
    batch = (reviews.groupBy(F.window("review_creation_date", "7 days", "1 day"))
             .agg(F.count(F.lit(1)).alias("reviews"))
             .select(F.col("window.start").alias("window_start"), "reviews"))
    streamed = jobs.stream_review_score_sliding(spark, source).select("window_start", "reviews")
    assert same(streamed, batch)
