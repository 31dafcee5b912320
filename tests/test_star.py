"""The sales star schema: whole dimensions and keys that last."""

from __future__ import annotations

import os

from orderlake.plans import silver, star

from tests.conftest import data_dir


def test_every_fact_finds_its_members_and_keys_last(spark):
    source = data_dir("sf0.001")
    facts = star.gold_sales_star_schema(spark, source)
    before = sorted(map(tuple, facts.collect()))
    lines = silver.silver_order_items(spark, source).join(silver.silver_orders(spark, source), "order_id", "left_semi")
    assert len(before) == lines.count() == len({row[:2] for row in before})
    for name in ("date", "customer", "product", "seller"):
        keys = [row[0] for row in spark.table(f"ecommerce_gold.dim_{name}").select(f"{name}_key").collect()]
        assert len(keys) == len(set(keys)) and {row[f"{name}_key"] for row in facts.collect()} <= set(keys)
    assert sorted(map(tuple, star.gold_sales_star_schema(spark, source).collect())) == before


def test_new_members_get_new_keys(spark, scratch_dir):
    def keys(*names):
        rows = spark.createDataFrame([(name,) for name in names], "name STRING")
        return {row.member: row.key for row in star.member_keys(rows, os.path.join(scratch_dir, "keys")).collect()}

    first = keys("a", "b", "b", None)
    then = keys("c", "a")
    assert set(first) == {"a", "b"} and {name: then[name] for name in first} == first
    assert len(set(then.values())) == 3 and min(then.values()) > 0
