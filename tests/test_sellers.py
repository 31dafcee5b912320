"""Running totals, skylines and the stream of orders without a review, on small inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.operators.running import running_total
from orderlake.operators.skyline import skyline, unbeaten
from orderlake.streaming import jobs

from tests.test_streaming import deliver, same
from orderlake.sources.raw import RawTables
from tests.conftest import data_dir


def test_running_total_of_a_key_that_spans_ranges(spark):
    dice = random.Random(1)
    rows = [(dice.choice(["hot", "hot", "hot", "a", None]), k, dice.choice([None, -2, 5])) for k in range(900)]
    dice.shuffle(rows)
    found = running_total(spark.createDataFrame(rows, "range STRING, at INT, row INT"), "range", ["at"], "row", "total")
    assert found.select(F.count_distinct("range")).first()[0] == 2
    totals, expected = {}, set()
    for key, at, value in sorted(rows, key=lambda row: row[1]):
        totals[key] = totals.get(key, 0) + (value or 0)
        expected.add((key, at, value, totals[key]))
    assert {tuple(row) for row in found.collect()} == expected


def test_skyline_matches_all_comparisons(spark):
    points = np.random.default_rng(4).integers(0, 12, (400, 3)).astype(float)
    beaten = [any((other <= point).all() and (other < point).any() for other in points) for point in points]
    assert unbeaten(points).tolist() == [k for k, lost in enumerate(beaten) if not lost]
    rows = [(k % 3, *map(float, point)) for k, point in enumerate(points)] + [(0, None, 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "kind INT, price DOUBLE, days DOUBLE, score DOUBLE")
    found = sorted(map(tuple, skyline(frame, ["kind"], ["price", "days"], ["score"], blocks=5).collect()))
    whole = [row for row in rows if row[1] is not None]
    assert found == sorted(a for a in whole if not any(
        b[0] == a[0] and b[1] <= a[1] and b[2] <= a[2] and b[3] >= a[3] and b[1:] != a[1:] for b in whole))
    assert skyline(frame.where("false"), ["kind"], ["price"], ["score"]).count() == 0


def without_review(orders, reviews):
    """The same result from whole tables."""
    bought = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchase"))
    timely = bought.join(reviews.select("order_id", "review_creation_date"), "order_id").where(
        "review_creation_date >= date_trunc('day', purchase) AND review_creation_date <= purchase + INTERVAL 60 DAYS")
    latest = max(orders.agg(F.max("order_purchase_timestamp")).first()[0], reviews.agg(F.max("review_creation_date")).first()[0])
    return (bought.join(timely, "order_id", "left_anti").withColumn("due", F.expr("purchase + INTERVAL 60 DAYS"))
            .where(F.col("due") < F.lit(latest)))


@pytest.mark.parametrize("ahead", ["shop_orders", "order_reviews"])
def test_orders_without_review_in_steps(spark, scratch_dir, ahead):
    raw, source = RawTables(spark, data_dir("sf0.01")), f"{scratch_dir}/in"
    other = {"shop_orders": "order_reviews", "order_reviews": "shop_orders"}[ahead]
    for first, second in (((0, 1, 2), (0,)), ((), (1, 2)), ((3,), (3,))):
        for part in first:
            deliver(raw.table(ahead), source, ahead, part, 4)
        for part in second:
            deliver(raw.table(other), source, other, part, 4)
        found = jobs.stream_orders_without_review(spark, source, folder=f"{scratch_dir}/state")
    expected = without_review(raw.orders, raw.reviews)
    assert expected.count() > 5 and same(found, expected)


def test_a_late_review_takes_its_order_out(spark, scratch_dir):
    source, day = f"{scratch_dir}/in", dt.datetime(2018, 1, 1, 12, tzinfo=dt.timezone.utc)
    orders = [("a", day), ("b", day), ("c", day + dt.timedelta(90)), (None, day)]

    def land(table, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")

    land("shop_orders", orders, "order_id STRING, order_purchase_timestamp TIMESTAMP")
    land("order_reviews", [("a", day + dt.timedelta(61))], "order_id STRING, review_creation_date TIMESTAMP")
    found = jobs.stream_orders_without_review(spark, source, folder=f"{scratch_dir}/state")
    assert {row.order_id for row in found.collect()} == {"a", "b"}
    land("order_reviews", [("b", dt.datetime(2018, 2, 20, tzinfo=dt.timezone.utc))], "order_id STRING, review_creation_date TIMESTAMP")
    found = jobs.stream_orders_without_review(spark, source, folder=f"{scratch_dir}/state")
    assert {row.order_id for row in found.collect()} == {"a"}


def test_stalled_orders_in_steps(spark, scratch_dir):
    raw, source, state = RawTables(spark, data_dir("sf0.001")), f"{scratch_dir}/in", f"{scratch_dir}/state"
    for parts in ((2, 0), (), (1, 3)):  # out of order, and a run without news
        for part in parts:
            deliver(raw.orders, source, "shop_orders", part, 4)
        found = jobs.stream_stalled_orders(spark, source, folder=state)
    times, closed = {}, set()
    for row in raw.orders.where("order_id IS NOT NULL").collect():
        times.setdefault(row.order_id, set()).update(row[name] for name in jobs.MILESTONES if row[name])
        if row.order_delivered_customer_date or row.order_status.strip().lower() in ("delivered", "canceled", "unavailable"):
            closed.add(row.order_id)
    now, limit, expected = max(max(own) for own in times.values()), dt.timedelta(21), set()
    for order, own in times.items():
        steps = sorted(own)
        expected |= {(order, a, a + limit, b) for a, b in zip(steps, steps[1:]) if b - a > limit}
        if order not in closed and now - steps[-1] > limit:
            expected.add((order, steps[-1], steps[-1] + limit, None))
    assert {tuple(row) for row in found.collect()} == expected and len(expected) > 5
    alerts = spark.read.parquet(f"{state}/alerts")
    assert alerts.count() == alerts.select("order_id", "stalled_since").distinct().count() >= len(expected)
