"""Web analytics: clean events, sessions and the daily conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import instant, utc_date
from orderlake.functions.text import lower_trim
from orderlake.operators.dedup import asc, desc, keep_one
from orderlake.operators.validate import Rule, check, split
from orderlake.plans.layers import stage_table, table_name, write_table
from orderlake.sources.raw import read_source

#: A session ends when this much time passes without an event.  An event that comes exactly
#: half an hour after the last one still belongs to it.
SESSION_GAP = "30 minutes"


def checked_events(events: DataFrame) -> DataFrame:
    """One row per event id with the names of the rules it fails.

    Copies that differ collapse to the latest, then to the smallest values with NULL last.
    """
    rows = events.select("event_id", instant(events, "ts"), "user_id", lower_trim("event_type").alias("event_type"),
                         "value", "props")
    survivors = keep_one(rows, ["event_id"], [
        desc(F.unix_micros("ts")), asc("user_id"), asc("event_type"), asc("value"), asc("props")])
    return check(survivors, [Rule(f"null_{column}", F.col(column).isNull()) for column in ("ts", "user_id", "event_type")])


def silver_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver web events: one complete row per event id; incomplete events are quarantined."""
    valid, rejected = split(stage_table(checked_events(read_source(spark, source_dir, "events")), "web-events"))
    write_table(rejected, table_name("silver", "web_events_quarantine"))
    return write_table(valid, table_name("silver", "web_events"))


def sessions(events: DataFrame) -> DataFrame:
    """Events per user grouped into sessions, numbered in time order."""
    def of_type(name: str):
        return F.count_if(F.col("event_type") == name)

    grouped = events.groupBy("user_id", F.session_window("ts", SESSION_GAP)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"),
        of_type("purchase").alias("purchases"), of_type("error").alias("errors"))
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("session_start"))
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)
    return grouped.select("user_id", "session_start", "session_end", number.cast("bigint").alias("session_number"),
                          "events", "purchases", "errors", length.alias("duration_seconds"))


def web_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of every web user, with their length, purchases and errors."""
    valid, _ = split(checked_events(read_source(spark, source_dir, "events")))
    return sessions(valid)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per date: users who viewed, who clicked after a view, and who purchased after such a click.

    Whoever clicks after any view clicks after the first one, so the earliest time of each
    step decides the next.
    """
    steps = events.where(F.col("event_type").isin("view", "click", "purchase")).select(
        "user_id", "event_type", "ts", utc_date("ts").alias("event_date"))
    own_day = Window.partitionBy("event_date", "user_id")

    def first(name: str, after: str | None = None):
        counted = F.col("event_type") == name
        return F.min(F.when(counted & (F.col("ts") > F.col(after)) if after else counted, F.col("ts"))).over(own_day)

    users = (steps.withColumn("viewed", first("view")).withColumn("clicked", first("click", "viewed"))
             .groupBy("event_date", "user_id").agg(
                 F.first("viewed").alias("viewed"), F.first("clicked").alias("clicked"),
                 F.max((F.col("event_type") == "purchase") & (F.col("ts") > F.col("clicked"))).alias("bought")))
    daily = users.groupBy("event_date").agg(
        F.count("viewed").alias("viewers"), F.count("clicked").alias("clickers"), F.count_if("bought").alias("buyers"))
    return daily.where("viewers > 0").select(
        "*", (F.col("clickers") / F.col("viewers")).alias("click_rate"),
        (F.col("buyers") / F.col("viewers")).alias("purchase_rate"))


def web_conversion_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily conversion funnel of the web shop, by UTC date."""
    valid, _ = split(checked_events(read_source(spark, source_dir, "events")))
    return conversion_funnel(valid)
