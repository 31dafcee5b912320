"""Session limits and the order of funnel steps, on small made-up events."""

from __future__ import annotations

import datetime as dt

from orderlake.plans import web

START = dt.datetime(2024, 1, 1, 23, 50, tzinfo=dt.timezone.utc)


def events(spark, rows):
    return spark.createDataFrame(
        [(k, START + dt.timedelta(microseconds=after), user, kind, None, None) for k, (user, after, kind) in enumerate(rows)],
        "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING")


def test_sessions_end_after_more_than_half_an_hour(spark):
    half_hour = 1_800_000_000
    found = web.sessions(events(spark, [
        (1, 0, "view"), (1, half_hour, "purchase"), (1, 2 * half_hour + 1, "error"), (2, 5, "view")]))
    rows = found.select("user_id", "session_number", "events", "purchases", "errors", "duration_seconds").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2, 1, 0, 1800.0), (1, 2, 1, 0, 1, 0.0), (2, 1, 1, 0, 0, 0.0)]


def test_funnel_steps_follow_each_other_on_one_day(spark):
    ten_minutes = 600_000_000
    rows = [(1, 0, "view"), (1, 1, "click"), (1, 2, "purchase"),
            (2, 0, "click"), (2, 0, "view"), (2, 3, "purchase"),  # the click does not follow the view
            (3, 0, "view"), (3, 1, "click"), (3, ten_minutes, "purchase")]  # bought on the next day
    found = web.conversion_funnel(events(spark, rows)).collect()
    assert [tuple(row)[1:] for row in found] == [(3, 2, 1, 2 / 3, 1 / 3)]
