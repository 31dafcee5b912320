"""Approximate answers stay within their stated bounds; the sample keeps rare strata."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlake.functions.calendar import utc_date
from orderlake.plans.analytics import person_orders
from orderlake.plans.sketches import (
    approx_column_cardinality,
    approx_daily_distinct_buyers,
    approx_delivery_days_quantiles,
    approx_heavy_hitter_sellers,
    stratified_sample,
)
from orderlake.plans.gold import delivery_facts
from orderlake.functions.calendar import utc_month
from orderlake.sources.raw import RawTables

from tests.conftest import data_dir


def test_daily_distinct_buyers_within_bounds(spark):
    source = data_dir("sf0.1")
    raw = RawTables(spark, source)
    exact = {r[0]: r[1] for r in person_orders(raw.orders, raw.customers)
             .groupBy(utc_date("purchase")).agg(F.count_distinct("customer_unique_id")).collect()}
    approx = {r.purchase_date: r.approx_buyers for r in approx_daily_distinct_buyers(spark, source).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - x) <= max(2, 0.10 * x) for d, x in exact.items())
    big = [d for d, x in exact.items() if x >= 100]
    assert not big or sum(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in big) >= 0.9 * len(big)


def test_column_cardinality_within_bounds(spark):
    source = data_dir("sf0.01")
    raw = RawTables(spark, source)
    got = {(r.table_name, r.column_name): r.approx_distinct for r in approx_column_cardinality(spark, source).collect()}
    for (table, column), approx in got.items():
        x = raw.table(table).select(column).where(F.col(column).isNotNull()).distinct().count()
        assert abs(approx - x) <= max(2, 0.10 * x), (table, column, approx, x)


def test_quantiles_within_rank_error(spark):
    source = data_dir("sf0.01")
    delivered = delivery_facts(RawTables(spark, source).orders).where("delivered") \
        .withColumn("month", utc_month("purchase"))
    days = {}
    for r in delivered.select("month", "days").collect():
        days.setdefault(r.month, []).append(r.days)
    for r in approx_delivery_days_quantiles(spark, source).collect():
        values = sorted(days[r.month])
        n = len(values)
        assert r.delivered_orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark):
    source = data_dir("sf0.01")
    items = RawTables(spark, source).items
    n = items.count()
    counts = {r.seller_id: r[1] for r in items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.approx_lines for r in approx_heavy_hitter_sellers(spark, source).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(c - counts[s]) <= 0.005 * n for s, c in got.items())


def test_stratified_sample_keeps_rare_strata(spark):
    orders = RawTables(spark, data_dir("sf0.1")).orders
    sample = stratified_sample(orders, seed=1)
    assert sample.exceptAll(orders.withColumn("stratum", F.lower(F.trim("order_status")))).count() == 0
    rare = orders.where(F.lower(F.trim("order_status")) != "delivered").count()
    assert sample.where(F.col("stratum") != "delivered").count() == rare
    n = orders.where(F.lower(F.trim("order_status")) == "delivered").count()
    k = sample.where(F.col("stratum") == "delivered").count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
