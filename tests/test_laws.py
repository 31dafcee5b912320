"""Laws the jobs promise, checked on the supplied and the odd-rows tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.functions.money import money
from orderlake.operators.quality import quality_report
from orderlake.operators.quality import orphan_references
from orderlake.plans import accounting, analytics, customers, geo, gold, silver
from orderlake.plans.facts import distinct_lines
from orderlake.sources.raw import RawTables

from tests.conftest import data_dir

SETS = ["sf0.01", "odd"]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("tables", SETS)
def test_silver_customers_one_row_per_id_and_ignores_spelling_and_repeats(spark, tables):
    raw = RawTables(spark, data_dir(tables))
    built = silver.build_customers(raw.customers).kept
    assert built.count() == raw.customers.select("customer_id").distinct().count()
    respelled = raw.customers.withColumn("customer_city", F.concat(F.lit("  "), F.upper("customer_city"), F.lit(" ")))
    assert same(silver.build_customers(respelled.unionByName(raw.customers.limit(50))).kept, built)


@pytest.mark.parametrize("tables", SETS)
def test_centroids_ignore_repeats_and_outliers(spark, tables):
    raw = RawTables(spark, data_dir(tables))
    base = geo.zip_centroids(raw.geolocation)
    outlier = raw.geolocation.limit(3).withColumn("geolocation_lat", F.lit(40.0))
    noisy = raw.geolocation.unionByName(raw.geolocation.limit(100)).unionByName(outlier)
    a = {r.zip_code_prefix: r for r in base.collect()}
    b = {r.zip_code_prefix: r for r in geo.zip_centroids(noisy).collect()}
    assert set(a) == set(b)
    for z, r in a.items():
        assert (r.points, r.city, r.state) == (b[z].points, b[z].city, b[z].state)
        assert abs(r.lat - b[z].lat) < 1e-9 and abs(r.lng - b[z].lng) < 1e-9


@pytest.mark.parametrize("tables", SETS)
def test_daily_sums_equal_line_sums(spark, tables):
    raw = RawTables(spark, data_dir(tables))
    daily = gold.sales_daily(raw.orders, raw.items).agg(F.sum("revenue"), F.sum("freight"), F.sum("items")).first()
    lines = distinct_lines(raw.items, raw.orders).agg(
        F.sum(money("price")), F.sum(money("freight_value")), F.count(F.lit(1))).first()
    assert tuple(daily) == tuple(lines)


@pytest.mark.parametrize("tables", SETS)
def test_orphan_listing_matches_report(spark, tables):
    raw = RawTables(spark, data_dir(tables))
    listed = orphan_references(raw.orders, raw.customers, "customer_id", "customer_id").count()
    has_null = raw.orders.where(F.col("customer_id").isNull()).limit(1).count()
    assert listed + has_null == quality_report(raw.orders, raw.customers).first().orphan_customer_id


@pytest.mark.parametrize("tables", SETS)
def test_running_total_ends_at_totals_and_rollup_adds_up(spark, tables):
    raw = RawTables(spark, data_dir(tables))
    running = analytics.running_totals(raw.orders, raw.items).orderBy(F.desc("sales_date")).first()
    daily = gold.sales_daily(raw.orders, raw.items).agg(F.sum("revenue"), F.sum("orders")).first()
    assert (running.cumulative_revenue, running.cumulative_orders) == tuple(daily)
    roll = analytics.rollup_state_city(raw.orders, raw.customers, raw.items).collect()
    total = [r for r in roll if r.level == "total"][0]
    states = [r for r in roll if r.level == "state"]
    assert sum(r.revenue for r in states) == total.revenue
    for s in states:
        assert sum(r.revenue for r in roll if r.level == "city" and r.state == s.state) == s.revenue


@pytest.mark.parametrize("tables", SETS)
def test_history_intervals_never_overlap_and_collapsed_rows_are_not_negative(spark, tables):
    source = data_dir(tables)
    raw = RawTables(spark, source)
    hist = customers.address_history(customers.all_versions(raw.customers, raw.orders, raw.updates))
    w = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    overlaps = hist.withColumn("_next_from", F.lead("valid_from").over(w)).where(
        F.col("_next_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next_from"))))
    assert overlaps.count() == 0
    assert hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0
    assert accounting.layer_row_accounting(spark, source).where("collapsed_rows < 0").count() == 0


@pytest.mark.parametrize("tables", SETS)
def test_deduplication_removes_exactly_the_surplus_rows(spark, tables):
    from orderlake.operators.quality import duplicate_count

    raw = RawTables(spark, data_dir(tables))
    kept = silver.deduplicate_orders(raw.orders).count()
    assert kept == raw.orders.count() - duplicate_count(raw.orders, ["order_id"]).first()[0]
