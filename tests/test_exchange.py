"""Nested order documents and stored buyer summaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators.validate import split
from orderlake.plans import exchange, silver, sketches, web
from orderlake.sources.raw import read_source

from tests.conftest import data_dir
from tests.test_streaming import same


def test_documents_hold_exactly_the_silver_rows(spark):
    source = data_dir("odd")
    read = exchange.order_documents_exchange(spark, source)
    orders, items, payments = (build(spark, source) for build in (silver.silver_orders, silver.silver_order_items, silver.silver_payments))
    assert same(read.select(orders.columns), orders)
    for rows, name, columns in ((items, "items", exchange.LINE), (payments, "payments", exchange.PAYMENT)):
        assert read.where(F.col(name).isNull()).isEmpty()
        assert same(read.select("order_id", F.inline(name)), rows.join(orders, "order_id", "left_semi").select("order_id", *columns))


def test_documents_keep_any_text(spark, scratch_dir):
    odd = "  a \"b\" \\ \n\r\t  é 🙂 </x> "
    rows = spark.createDataFrame([(odd, 1, None, "12.10"), ("", None, odd, None)], "order_id STRING, n INT, t STRING, d STRING").select(
        "order_id", F.array(F.struct("n", "t", F.col("d").cast("decimal(12,2)"))).alias("items"),
        F.expr("TIMESTAMP '1816-03-30 05:56:08.065813+00:00'").alias("at"), F.array().cast("array<int>").alias("none"))
    exchange.write_documents(rows, f"{scratch_dir}/out")
    assert same(exchange.read_documents(spark, f"{scratch_dir}/out", rows.schema), rows)


def test_weekly_overlaps_are_within_their_error(spark, monkeypatch):
    events = split(web.checked_events(read_source(spark, data_dir("sf0.01"), "events")))[0]
    weeks = events.where("event_type = 'purchase'").groupBy(F.date_trunc("week", "ts").cast("date").alias("week")).agg(F.collect_set("user_id").alias("users"))
    users = {row.week: set(row.users) for row in weeks.collect()}
    exact = {(a, b): (len(users[a] & users[b]), len(users[a] | users[b])) for a in users for b in users if a < b}
    for size in (sketches.THETA_LG, 7):  # the second is smaller than the sets, so it has to estimate
        monkeypatch.setattr(sketches, "THETA_LG", size)
        found = {(row.week_a, row.week_b): (row.approx_common, row.approx_total) for row in sketches.weekly_overlaps(
            sketches.daily_buyer_summaries(events)).collect()}
        assert set(found) == set(exact)
        error = 5 / 2 ** (size / 2)
        assert all(abs(a - b) <= max(2, error * exact[pair][1]) for pair in exact for a, b in zip(found[pair], exact[pair]))
