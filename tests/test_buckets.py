"""Bucketed tables give the same mart without shuffling orders or lines."""

from __future__ import annotations

import re

from orderlake.plans.buckets import sales_from_bucketed_tables
from orderlake.plans.gold import sales_daily
from orderlake.sources.raw import RawTables

from tests.conftest import data_dir
from tests.test_streaming import same


def test_bucketed_tables_join_without_an_exchange(spark):
    source = data_dir("sf0.01")
    raw = RawTables(spark, source)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart = sales_from_bucketed_tables(spark, source)
        plan = mart._jdf.queryExecution().executedPlan().toString()
        plain = sales_daily(raw.orders, raw.items)._jdf.queryExecution().executedPlan().toString()
        shuffled = re.compile(r"Exchange hashpartitioning\(order_id")
        assert shuffled.search(plain) and not shuffled.search(plan)
        assert same(mart, sales_daily(raw.orders, raw.items))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
