"""Structured Streaming jobs over the raw sources read as file streams.

Each job reads a source table as a stream, runs with ``availableNow`` (everything present
is processed, then the query stops, so it can be scheduled like a batch job) and keeps
its checkpoint in the shared checkpoint folder, so a restarted run resumes where the
last committed micro-batch ended.  Event-time operators use watermarks wide enough for
the sources' late rows, which bounds their state.  Results that change
as data arrives (window counts, current addresses, the daily mart) are upserted into a
stored table from ``foreachBatch``; replaying a batch gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import month_number, utc_date
from orderlake.functions.text import lower_trim
from orderlake.operators.snapshots import DeliveredTables, stage_table
from orderlake.plans import customers as cust
from orderlake.plans.facts import KNOWN_STATUSES
from orderlake.plans.incremental import SalesDailyRefresh
from orderlake.plans.layers import table_name
from orderlake.session import job_folder
from orderlake.sources.raw import read_source
from orderlake.streaming.ingest import ANY_AGE

#: How far rows may arrive behind the newest one; a watermark this wide drops none.
LATE_ROWS = "45 days"
#: Files per micro-batch, so a backlog is worked off in steps of a bounded size.
FILES_PER_BATCH = 64


def source_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A raw source as a file stream: the folder ``<root>/<name>.parquet`` or, when
    that is a single file, the files of ``root`` with that name."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = (spark.readStream.schema(batch.schema).option("maxFileAge", ANY_AGE)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def run_folder(spark: SparkSession, job: str, folder: str | None = None) -> str:
    """Where a job keeps its progress and results: the caller's folder, from which a later
    run goes on, or else a new one."""
    return folder or job_folder(spark, "orderlake", "streams", f"{job}-{uuid.uuid4().hex}")


def run_append(stream: DataFrame, folder: str) -> DataFrame:
    """Append a stream to a Parquet folder until all available input is processed."""
    (stream.writeStream.format("parquet").outputMode("append")
     .option("checkpointLocation", f"{folder}/checkpoint").option("path", f"{folder}/out")
     .trigger(availableNow=True).start().awaitTermination())
    return stream.sparkSession.read.parquet(f"{folder}/out")


def run_upsert(windows: DataFrame, folder: str) -> DataFrame:
    """Run an update-mode stream of windows into a table that has each window's latest values.

    The table is stored by month, so a batch replaces the months that it still changes."""
    keys = ["window_start", "window_end"]

    def latest(rows: DataFrame) -> dict[str, DataFrame]:
        values = [name for name in rows.columns if name not in (*keys, "part", "delivery")]
        last = rows.groupBy(*keys, "part").agg(F.max_by(F.struct(*values), F.col("delivery").cast("bigint")).alias("last"))
        return {"windows": last.select(*keys, "last.*", "part")}

    tables = DeliveredTables(windows.sparkSession, f"{folder}/windows", latest)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        tables.add(batch.withColumn("part", month_number(utc_date("window_start"))), batch_id)

    (windows.writeStream.outputMode("update").foreachBatch(upsert)
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return tables.read("windows").drop("part")


def _flat_window(df: DataFrame) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     *[c for c in df.columns if c != "window"])


# ---------------------------------------------------------------- orders

def orders_dedup(stream: DataFrame) -> DataFrame:
    """One row per order id (the first to arrive); rows without an id dropped."""
    return (stream.where(F.col("order_id").isNotNull())
            .withWatermark("order_purchase_timestamp", LATE_ROWS)
            .dropDuplicatesWithinWatermark(["order_id"]))


def stream_orders_dedup(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Deduplicate the raw orders stream by order id."""
    return run_append(orders_dedup(source_stream(spark, source_dir, "shop_orders")),
                      run_folder(spark, "orders-dedup", folder))


def hourly_order_counts(stream: DataFrame) -> DataFrame:
    return _flat_window(stream.withWatermark("order_purchase_timestamp", LATE_ROWS)
                        .groupBy(F.window("order_purchase_timestamp", "1 hour"))
                        .agg(F.count(F.lit(1)).alias("order_rows"),
                             F.count_if(F.col("order_id").isNull()).alias("null_order_id_rows")))


def stream_hourly_order_counts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Raw order rows per one-hour purchase window, late rows included."""
    return run_upsert(hourly_order_counts(source_stream(spark, source_dir, "shop_orders")),
                      run_folder(spark, "hourly-orders", folder))


def late_delivery_alerts(stream: DataFrame) -> DataFrame:
    """One alert per order delivered after its estimated date (UTC dates)."""
    late = utc_date("order_delivered_customer_date") > utc_date("order_estimated_delivery_date")
    return (stream.where(F.col("order_id").isNotNull() & late)
            .withWatermark("order_purchase_timestamp", LATE_ROWS)
            .dropDuplicatesWithinWatermark(["order_id"])
            .select("order_id", utc_date("order_estimated_delivery_date").alias("estimated_date"),
                    utc_date("order_delivered_customer_date").alias("delivered_date"),
                    F.datediff(utc_date("order_delivered_customer_date"),
                               utc_date("order_estimated_delivery_date")).alias("days_late")))


def stream_late_delivery_alerts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Alerts for orders whose delivery passed the estimated date, one per order."""
    return run_append(late_delivery_alerts(source_stream(spark, source_dir, "shop_orders")),
                      run_folder(spark, "late-alerts", folder))


def orders_quality_counts(stream: DataFrame) -> DataFrame:
    std = lower_trim("order_status")
    return _flat_window(stream.withWatermark("order_purchase_timestamp", LATE_ROWS)
            .groupBy(F.window("order_purchase_timestamp", "1 day"))
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.sum(F.col("order_id").isNull().cast("int")).alias("null_order_id"),
                 F.sum(F.col("customer_id").isNull().cast("int")).alias("null_customer_id"),
                 F.sum((~F.coalesce(std.isin(KNOWN_STATUSES), F.lit(False))).cast("int")).alias("unknown_status")))


def stream_orders_quality_counts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Per UTC purchase date: raw order rows and their key and status defects."""
    counts = run_upsert(orders_quality_counts(source_stream(spark, source_dir, "shop_orders")),
                        run_folder(spark, "orders-quality", folder))
    return counts.select(utc_date("window_start").alias("purchase_date"), "order_rows", "null_order_id",
                         "null_customer_id", "unknown_status")


# ---------------------------------------------------------------- customers, sales, reviews

def stream_customer_upserts(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the change feed, read as a stream, into the current address per person.

    Per person the last change in (changed_at, change_id) order decides.  Deletes are kept as
    markers, so a late older change never revives a person, and merging a batch again after
    a restart changes nothing."""
    folder = run_folder(spark, "customer-upserts", folder)
    snapshot = cust.AddressSnapshot(spark, f"{folder}/state")

    def merge(batch: DataFrame, batch_id: int) -> None:
        snapshot.merge(cust.feed_versions(batch), batch_id)

    (source_stream(spark, source_dir, "customer_updates").writeStream.foreachBatch(merge)
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return snapshot.current()


def stream_sales_daily_refresh(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the gold table of daily sales current from the order-lines stream and the orders."""
    orders = read_source(spark, source_dir, "shop_orders")
    folder = run_folder(spark, "sales-daily", folder)
    refresh = SalesDailyRefresh(spark, f"{folder}/state", orders)

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(batch, batch_id)

    (source_stream(spark, source_dir, "order_items").writeStream.foreachBatch(apply)
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.table(table_name("gold", "sales_daily")).drop("month_number")


def review_score_sliding(stream: DataFrame) -> DataFrame:
    """Review volume and mean score in 7-day windows sliding by one day; exact
    repeated review rows count once."""
    return _flat_window(stream.withWatermark("review_creation_date", LATE_ROWS)
                        .dropDuplicatesWithinWatermark(["review_id", "order_id"])
                        .groupBy(F.window("review_creation_date", "7 days", "1 day"))
                        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")))


def stream_review_score_sliding(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Seven-day sliding review volume and mean score from the reviews stream."""
    return run_upsert(review_score_sliding(source_stream(spark, source_dir, "order_reviews")),
                      run_folder(spark, "review-sliding", folder))


# ---------------------------------------------------------------- orders and their reviews

#: Buyers have so long for a review before they are reminded, in hours so that no time zone matters.
REVIEW_TIME = "INTERVAL 1440 HOURS"


def timely_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """(order_id, purchase) of every order row whose buyer wrote a review in time.

    Both streams have a watermark and the join bounds the time between them, so the state
    holds the purchases and reviews of about ``REVIEW_TIME`` and ``LATE_ROWS`` only.
    """
    bought = orders.where("order_id IS NOT NULL").select("order_id", F.col("order_purchase_timestamp").alias("purchase"))
    written = reviews.select(F.col("order_id").alias("reviewed"), F.col("review_creation_date").alias("created"))
    in_time = ((F.col("order_id") == F.col("reviewed")) & (utc_date("created") >= utc_date("purchase"))
               & F.expr(f"created >= purchase - INTERVAL 24 HOURS AND created <= purchase + {REVIEW_TIME}"))
    return (bought.withWatermark("purchase", LATE_ROWS).join(written.withWatermark("created", LATE_ROWS), in_time)
            .select("order_id", "purchase"))


def stream_orders_without_review(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Orders that got no review within 60 days of purchase, from the orders and reviews streams.

    One query appends the timely reviews that the two streams' join finds, another what was
    bought and how far both streams have come.  An order is due once either stream is past its
    time.  A late review takes it out again.
    """
    folder = run_folder(spark, "orders-without-review", folder)
    orders, reviews = (source_stream(spark, source_dir, name) for name in ("shop_orders", "order_reviews"))
    seen = run_append(orders.select("order_id", F.col("order_purchase_timestamp").alias("at")).union(
        reviews.select(F.lit(None).cast("string"), "review_creation_date")), f"{folder}/seen")
    reviewed = run_append(timely_reviews(orders, reviews), f"{folder}/reviewed")
    latest = seen.agg(F.max("at").alias("latest"))
    waiting = (seen.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("at").alias("purchase"))
               .join(reviewed, ["order_id", "purchase"], "left_anti").withColumn("due", F.expr(f"purchase + {REVIEW_TIME}")))
    return waiting.where(F.col("due") < latest.scalar())


#: An order without progress for so long is stalled.
STALL = "INTERVAL 504 HOURS"
MILESTONES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def stalls(progress: DataFrame) -> DataFrame:
    """(order_id, stalled_since, alert_at, resumed_at) from rows of order_id, milestone times ``at`` and ``closed``.

    Time runs up to the latest milestone of all orders.  An open order can be stalled at its last milestone.
    """
    progress = progress.where("order_id IS NOT NULL")
    now = progress.agg(F.max(F.array_max("at"))).scalar()
    orders = progress.groupBy("order_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("at")))).alias("at"), F.max("closed").alias("closed"))
    steps = orders.select("order_id", "closed", F.posexplode("at").alias("k", "stalled_since"), F.get("at", F.col("k") + 1).alias("resumed_at"))
    until = F.coalesce("resumed_at", F.when(~F.col("closed"), now))
    return (steps.withColumn("alert_at", F.expr(f"stalled_since + {STALL}")).where(until > F.col("alert_at"))
            .select("order_id", "stalled_since", "alert_at", "resumed_at"))


def stream_stalled_orders(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Orders without progress for 21 days, from the orders stream.

    The stalls are worked out anew from all progress seen, so late rows correct them.  Each
    run appends the stalls that no earlier run reported to ``<folder>/alerts``, from which
    people are alerted, so nobody is alerted twice, also after a restart.
    """
    folder = run_folder(spark, "stalled-orders", folder)
    status = lower_trim("order_status")
    closed = F.col("order_delivered_customer_date").isNotNull() | F.coalesce(status.isin("delivered", "canceled", "unavailable"), F.lit(False))
    progress = run_append(source_stream(spark, source_dir, "shop_orders").select(
        "order_id", F.array_compact(F.array(*MILESTONES)).alias("at"), closed.alias("closed")), f"{folder}/progress")
    found = stage_table(stalls(progress), "stalls")
    alerts, once = f"{folder}/alerts", ["order_id", "stalled_since"]
    found.limit(0).write.mode("append").parquet(alerts)
    found.join(spark.read.schema(found.schema).parquet(alerts), once, "left_anti").write.mode("append").parquet(alerts)
    return found
