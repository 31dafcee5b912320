"""Deduplication, validation, exact medians and rank counts against brute force."""

from __future__ import annotations

import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from orderlake.operators.dedup import asc, desc, keep_last, keep_one
from orderlake.operators.quantiles import exact_median
from orderlake.operators.ranks import rank_counts
from orderlake.operators.validate import Rule, check, split


def test_keep_one_picks_by_order_with_nulls_last(spark):
    df = spark.createDataFrame([("k", 1.0, "b"), ("k", 3.0, None), ("k", 3.0, "a"), ("j", None, "z")],
                               "key string, price double, name string")
    got = {r.key: (r.price, r.name) for r in keep_one(df, ["key"], [desc("price"), asc("name")]).collect()}
    assert got == {"k": (3.0, "a"), "j": (None, "z")}


def test_keep_one_handles_a_hot_key(spark):
    rows = [("hot", i % 97, f"n{i}") for i in range(5000)] + [("cold", 1, "x")]
    df = spark.createDataFrame(rows, "key string, v int, name string").repartition(8)
    got = {r.key: (r.v, r.name) for r in keep_one(df, ["key"], [desc("v"), asc("name")]).collect()}
    expected_hot = min(((v, n) for k, v, n in rows if k == "hot"), key=lambda t: (-t[0], t[1]))
    assert got["hot"] == expected_hot and got["cold"] == (1, "x")


def test_keep_last_is_the_mirror_of_ascending_order(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, "a"), ("k", 2, None)], "key string, t int, s string")
    got = keep_last(df, ["key"], [asc("t"), asc("s")]).first()
    assert (got.t, got.s) == (2, None)


def test_validation_splits_add_up(spark):
    df = spark.createDataFrame([(1, 5.0), (2, -1.0), (3, None), (None, 0.0)], "id int, price double")
    checked = check(df, [Rule("null_id", F.col("id").isNull()), Rule("bad_price", F.col("price") <= 0)])
    valid, rejected = split(checked)
    assert valid.count() + rejected.count() == df.count()
    got = {r.id: r.failed_rules for r in checked.collect()}
    assert got == {1: [], 2: ["bad_price"], 3: [], None: ["null_id", "bad_price"]}


def test_exact_median_matches_statistics_median(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 40)) / 4) for _ in range(501)]
    rows += [("b", float(rnd.random() * 100)) for _ in range(300)]
    rows += [("c", 2.5)] * 1000 + [("c", 7.0)]
    rows += [("d", None), ("d", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", width=1.0).collect()}
    for g in "abcd":
        values = [v for k, v in rows if k == g and v is not None]
        assert abs(got[g] - statistics.median(values)) < 1e-9


def test_rank_counts_match_brute_force(spark):
    rnd = random.Random(5)
    values = [rnd.choice([1, 2, 2, 3, 10, 55, 56, 400]) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for r in rank_counts(df, "v", width=50.0).collect():
        assert r.below == sum(1 for x in values if x < r.v)
        assert r.above == sum(1 for x in values if x > r.v)
        assert r.total == len(values)


def test_sequence_neighbours_with_a_key_spread_over_ranges(spark):
    from orderlake.operators.sequence import annotate

    rnd = random.Random(11)
    rows = [("hot", t, (t * 7) if t % 5 == 0 else None) for t in range(3000)]
    rows += [(f"k{i % 7}", t, t if rnd.random() < 0.3 else None) for i, t in enumerate(range(500))]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(4)
    outs = [annotate(df, "k", ["t"], previous=["t"], following=["t"], carry="v", index="idx", partitions=8,
                     max_window_rows=limit) for limit in (0, 10_000)]
    expected = {}
    for key in {k for k, _, _ in rows}:
        seq = sorted((t, v) for k, t, v in rows if k == key)
        last = None
        for i, (t, v) in enumerate(seq):
            last = v if v is not None else last
            expected[(key, t)] = (seq[i - 1][0] if i else None, seq[i + 1][0] if i + 1 < len(seq) else None,
                                  last, i + 1)
    for out in outs:
        got = {(r.k, r.t): (r._prev.t if r._prev else None, r._next.t if r._next else None, r._carried, r.idx)
               for r in out.collect()}
        assert got == expected


keys_st = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(st.tuples(keys_st, st.integers(0, 3)), max_size=15))
def test_keep_one_removes_exactly_the_surplus_rows(spark, rows):
    from orderlake.operators.quality import duplicate_count

    df = spark.createDataFrame(rows, "k string, v int")
    kept = keep_one(df, ["k"], [desc("v")]).count()
    assert kept == len(rows) - duplicate_count(df, ["k"]).first()[0]
