"""Change data capture, type 2 history and as-of lookups on small made-up feeds."""

from __future__ import annotations

import datetime as dt

from orderlake.operators.history import as_of, current_rows, latest_versions, scd2_intervals
from orderlake.operators.sequence import largest_group
from orderlake.plans import customers as cust

VERSIONS = ("customer_unique_id string, version_time timestamp, kind int, sequence bigint, op string, "
            "customer_zip_code_prefix int, customer_city string, customer_state string")
ADDRESS = cust.ADDRESS


def t(day):
    return dt.datetime(2018, 1, day)


def versions(spark, rows):
    return spark.createDataFrame(rows, VERSIONS)


def snapshot(spark, rows):
    return {r.customer_unique_id: (r.customer_zip_code_prefix, r.customer_city, r.customer_state, r.updated_at)
            for r in current_rows(latest_versions(versions(spark, rows), "customer_unique_id", ADDRESS),
                                  ADDRESS, "customer_unique_id").collect()}


def test_latest_change_wins_and_late_changes_do_not(spark):
    rows = [("p", t(1), 0, None, "U", 1, "a", "X"),
            ("p", t(5), 1, 10, "U", 2, "b", "X"),
            ("p", t(3), 1, 11, "U", 3, "late", "X")]
    assert snapshot(spark, rows) == {"p": (2, "b", "X", t(5))}


def test_delete_removes_and_older_upsert_does_not_revive(spark):
    rows = [("p", t(1), 0, None, "U", 1, "a", "X"), ("p", t(4), 1, 20, "D", None, None, None),
            ("p", t(2), 1, 21, "U", 9, "old", "X"), ("q", t(2), 1, 22, "U", None, None, "Y")]
    assert snapshot(spark, rows) == {"q": (None, None, "Y", t(2))}


def history(spark, rows):
    h = scd2_intervals(versions(spark, rows), "customer_unique_id", ADDRESS)
    return sorted((r.customer_unique_id, r.customer_city, r.valid_from, r.valid_to, r.is_current) for r in h.collect())


def test_scd2_collapses_unchanged_and_closes_on_delete(spark):
    rows = [("p", t(1), 0, None, "U", 1, "a", "X"),
            ("p", t(2), 1, 1, "U", 1, "a", "X"),
            ("p", t(3), 1, 2, "U", 1, "b", "X"),
            ("p", t(4), 1, 3, "D", None, None, None),
            ("p", t(5), 1, 4, "D", None, None, None),
            ("p", t(6), 1, 5, "U", 1, "b", "X"),
            ("q", t(2), 1, 6, "U", None, None, None),
            ("q", t(3), 1, 7, "U", None, None, None)]
    assert history(spark, rows) == [
        ("p", "a", t(1), t(3), False), ("p", "b", t(3), t(4), False), ("p", "b", t(6), None, True),
        ("q", None, t(2), None, True)]


def test_scd2_equal_times_keep_only_the_last(spark):
    rows = [("p", t(1), 1, 1, "U", 1, "a", "X"), ("p", t(1), 1, 2, "U", 1, "b", "X")]
    assert history(spark, rows) == [("p", "b", t(1), None, True)]


def test_current_history_equals_snapshot(spark):
    rows = [("p", t(1), 0, None, "U", 1, "a", "X"), ("p", t(3), 1, 1, "U", 2, "b", "X"),
            ("p", t(2), 1, 2, "U", 2, "c", "X"), ("r", t(2), 1, 3, "U", 5, "z", "Z"),
            ("r", t(4), 1, 4, "D", None, None, None)]
    v = versions(spark, rows)
    current = {(r.customer_unique_id, r.customer_city)
               for r in scd2_intervals(v, "customer_unique_id", ADDRESS).where("is_current").collect()}
    snap = {(k, x[1]) for k, x in snapshot(spark, rows).items()}
    assert current == snap


def test_batches_merge_to_the_one_shot_result_and_reapply_is_a_no_op(spark):
    rows = [("p", t(1), 0, None, "U", 1, "a", "X"), ("p", t(5), 1, 10, "U", 2, "b", "X"),
            ("p", t(3), 1, 11, "U", 3, "c", "X"), ("q", t(2), 1, 12, "D", None, None, None)]
    state = None
    for batch in [rows[:1], rows[1:2], rows[1:2], rows[2:]]:
        state = cust.merge_change_batch(state, versions(spark, batch))
    got = {r.customer_unique_id: r.customer_city for r in current_rows(state, ADDRESS, "customer_unique_id").collect()}
    assert got == {"p": "b"}


def test_as_of_picks_the_version_valid_at_the_event(spark):
    hist = spark.createDataFrame(
        [("p", 1, "a", "X", t(1), t(3)), ("p", 1, "b", "X", t(3), t(5)), ("p", 1, "c", "X", t(7), None)],
        "customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string, "
        "valid_from timestamp, valid_to timestamp")
    events = spark.createDataFrame([("o0", "p", t(1)), ("o1", "p", t(2)), ("o2", "p", t(3)), ("o3", "p", t(6)),
                                    ("o4", "p", t(9)), ("o5", "x", t(2))],
                                   "order_id string, customer_unique_id string, purchase timestamp")
    got = {r.order_id: r.customer_city for r in as_of(events, hist, "customer_unique_id", "purchase", ADDRESS).collect()}
    assert got == {"o0": "a", "o1": "a", "o2": "b", "o3": None, "o4": "c", "o5": None}


def test_changes_between_exports(spark):
    columns = "customer_unique_id STRING, zip INT, city STRING, state STRING"
    earlier = spark.createDataFrame([("a", 1, None, "SP"), ("b", 2, "x", "SP"), ("c", 3, "y", "RJ")], columns)
    later = spark.createDataFrame([("a", 1, None, "SP"), ("b", 2, None, "SP"), ("d", None, None, None)], columns)
    assert sorted(map(tuple, cust.export_changes(earlier, later).collect())) == [
        ("b", "update", 2, "x", "SP", 2, None, "SP"), ("c", "delete", 3, "y", "RJ", None, None, None),
        ("d", "insert", None, None, None, None, None, None)]
    assert cust.export_changes(later, later).count() == 0


def test_repeated_versions_change_no_history_and_are_counted_as_they_are(spark, scratch_dir, monkeypatch):
    rows = versions(spark, [("p1", t(day), 1, day, "U", zip_code, "a", "SP") for day, zip_code in ((1, 1), (2, 1), (3, 2))])
    counted = []
    monkeypatch.setattr("orderlake.operators.history.largest_group",
                        lambda found, key: counted.append(found) or largest_group(found, key))
    stored = cust.StoredHistory(spark, scratch_dir)
    stored.update(rows.union(rows))
    assert sorted(row[:-3] for row in stored.read().collect()) == [("p1", 1, "a", "SP"), ("p1", 2, "a", "SP")]
    # dropping them before would shuffle all versions once more
    assert "Aggregate" not in counted[0]._jdf.queryExecution().optimizedPlan().toString()
