"""Orders quality report: the four basic scenarios, NULL and exactness edge cases,
a property test against a plain Python model, and the single-plan shape."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.operators.quality import quality_report

ORDERS = "order_id string, customer_id string"
CUSTOMERS = "customer_id string"


def report(spark, orders, customers):
    o = spark.createDataFrame(orders, ORDERS)
    c = spark.createDataFrame([(x,) for x in customers], CUSTOMERS)
    r = quality_report(o, c).first()
    return (r.null_order_id, r.null_customer_id, r.duplicate_order_id, r.orphan_customer_id)


@pytest.mark.parametrize("orders, customers, expected", [
    ([("o1", "c1"), ("o2", "c2")], ["c1", "c2"], (0, 0, 0, 0)),
    ([(None, "c1"), ("o2", "c2")], ["c1", "c2"], (1, 0, 0, 0)),
    ([("o1", "c1"), ("o1", "c2")], ["c1", "c2"], (0, 0, 1, 0)),
    ([("o1", "c1"), ("o2", "c999")], ["c1"], (0, 0, 0, 1)),
])
def test_basic_scenarios(spark, orders, customers, expected):
    assert report(spark, orders, customers) == expected


@pytest.mark.parametrize("orders, customers, expected", [
    ([(None, "a")] * 3, ["a"], (3, 0, 2, 0)),
    ([("1", "a")] * 3, ["a"], (0, 0, 2, 0)),
    ([("1", "z"), ("2", "z")], ["a"], (0, 0, 0, 1)),
    ([("1", None), ("2", None)], ["a", None], (0, 2, 0, 1)),
    ([("1", "z")], ["a", None], (0, 0, 0, 1)),
    ([], ["a"], (0, 0, 0, 0)),
    ([("1", "a"), ("2", "b")], [], (0, 0, 0, 2)),
    ([("", "a"), ("x", "A"), ("X", "a ")], ["a", "a"], (0, 0, 0, 2)),
])
def test_null_and_exactness_edge_cases(spark, orders, customers, expected):
    assert report(spark, orders, customers) == expected


def python_model(orders, customers):
    null_o = sum(1 for o, _ in orders if o is None)
    null_c = sum(1 for _, c in orders if c is None)
    dup = len(orders) - len({o for o, _ in orders})
    parents = {c for c in customers if c is not None}
    orphans = len({c for _, c in orders if c is None or c not in parents})
    return (null_o, null_c, dup, orphans)


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "", " a"]))


@settings(max_examples=25, deadline=None)
@given(orders=st.lists(st.tuples(keys, keys), max_size=12), customers=st.lists(keys, max_size=5))
def test_report_matches_python_model(spark, orders, customers):
    assert report(spark, orders, customers) == python_model(orders, customers)


def test_report_is_one_plan_with_two_order_scans(spark):
    o = spark.createDataFrame([("1", "a")], ORDERS)
    c = spark.createDataFrame([("a",)], CUSTOMERS)
    plan = quality_report(o, c)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") <= 3
