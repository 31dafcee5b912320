"""Monthly returns by brand: repeated order lines count once, whatever memory they need."""

from __future__ import annotations

import datetime as dt

from orderlake.plans.returns import returns_by_brand


def _returns(spark):
    lines = spark.createDataFrame(
        [(1, 7, 1, 10.0, 0.5, "R"), (1, 7, 1, 10.0, 0.5, "R"),  # a repeat
         (1, 7, 2, 10.0, 0.5, "R"), (1, None, 3, 0.0, 0.0, None), (1, None, 3, -0.0, 0.0, None),  # 0.0 equals -0.0
         (2, 8, 1, 4.0, None, "N"), (3, 7, 1, 9.0, 0.0, "R"), (None, 7, 1, 9.0, 0.0, "R")],
        "l_orderkey BIGINT, l_partkey BIGINT, l_linenumber INT, l_extendedprice DOUBLE, l_discount DOUBLE, "
        "l_returnflag STRING")
    orders = spark.createDataFrame([(1, dt.datetime(2020, 5, 3)), (1, dt.datetime(2020, 5, 3)),  # a repeat
                                    (2, dt.datetime(2020, 5, 31)), (3, None)],
                                   "o_orderkey BIGINT, o_orderdate TIMESTAMP_NTZ")
    parts = spark.createDataFrame([(7, "A"), (8, "B")], "p_partkey BIGINT, p_brand STRING")
    return returns_by_brand(lines, orders, parts)


def test_repeated_lines_count_once(spark):
    month = dt.date(2020, 5, 1)
    assert sorted(map(tuple, _returns(spark).collect())) == [
        (month, "A", 2, 2, 1.0, 10.0, 10.0), (month, "B", 1, 0, 0.0, 0.0, 0.0), (month, "unknown", 1, 0, 0.0, 0.0, 0.0)]


def test_whole_lines_are_not_kept_in_hash_tables(spark, capsys):
    _returns(spark).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan
    keys = [step.split("functions=")[0] for step in plan.splitlines() if "Aggregate(keys=[" in step]
    assert not [step for step in keys if "l_linenumber" in step]
