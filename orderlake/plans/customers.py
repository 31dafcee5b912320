"""Customer address history: change data capture, type 2 history and as-of addresses.

Versions per person (``customer_unique_id``) come from two places:

* each customer record whose ``customer_id`` has orders, dated by that customer id's
  earliest purchase (kind 0);
* each distinct change of the address feed, dated by ``changed_at`` (kind 1), with the
  operation trimmed upper case; only 'U' and 'D' count.

Versions are ordered by time, then records before feed changes, then ``change_id``, then
the smallest (zip, city, state) with NULL last, so a late change (higher change_id,
earlier time) never overrides a later one and input order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.history import as_of, current_rows, latest_versions, scd2_intervals
from orderlake.operators.sequence import largest_group
from orderlake.operators.snapshots import DeliveredTables, key_bucket
from orderlake.plans.analytics import person_orders
from orderlake.plans.layers import table_name, write_table
from orderlake.sources.raw import RawTables

KEY = "customer_unique_id"
ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]
#: Parts of the stored snapshot and history.
BUCKETS = 32
VERSION_COLUMNS = [KEY, "version_time", "kind", "sequence", "op", *ADDRESS]


def record_versions(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Versions from customer records that have orders, dated by the first purchase."""
    first = (orders.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("order_purchase_timestamp").alias("version_time")))
    return customers.join(first, "customer_id", "inner").select(
        KEY, "version_time", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("sequence"),
        F.lit("U").alias("op"), *ADDRESS)


def feed_versions(updates: DataFrame) -> DataFrame:
    """Versions from the change feed: repeated change ids once, only 'U' and 'D'."""
    op = F.upper(F.trim(F.col("op")))
    return (updates.dropDuplicates(["change_id"])
            .select(KEY, F.col("changed_at").alias("version_time"), F.lit(1).alias("kind"),
                    F.col("change_id").alias("sequence"), op.alias("op"), *ADDRESS)
            .where(F.col("op").isin("U", "D")))


def all_versions(customers: DataFrame, orders: DataFrame, updates: DataFrame) -> DataFrame:
    return record_versions(customers, orders).unionByName(feed_versions(updates))


def address_snapshot(versions: DataFrame) -> DataFrame:
    """Current address per person: the last version wins, a delete removes the person."""
    return current_rows(latest_versions(versions, KEY, ADDRESS), ADDRESS, KEY)


def customer_cdc_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the address change feed to the per-person snapshot; written to silver."""
    raw = RawTables(spark, source_dir)
    snapshot = address_snapshot(all_versions(raw.customers, raw.orders, raw.updates))
    return write_table(snapshot, table_name("silver", "customer_address_current"))


def address_history(versions: DataFrame) -> DataFrame:
    """Type 2 address history with half-open validity intervals and a current flag."""
    return scd2_intervals(versions, KEY, ADDRESS)


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 address history per person; written to silver."""
    raw = RawTables(spark, source_dir)
    history = address_history(all_versions(raw.customers, raw.orders, raw.updates))
    return write_table(history, table_name("silver", "customer_address_history"))


#: Names of the address columns in a full export.
EXPORTED = ["zip", "city", "state"]


def export_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How one full address export differs from an earlier one: a row per person who was
    added, removed or changed, with the old and new address.  NULL equals NULL."""
    def named(export: DataFrame, prefix: str) -> DataFrame:
        return export.select(KEY, F.lit(True).alias(f"in_{prefix}"),
                             *[F.col(name).alias(f"{prefix}_{name}") for name in EXPORTED])

    both = named(earlier, "old").join(named(later, "new"), KEY, "full")
    change = (F.when(F.col("in_old").isNull(), "insert").when(F.col("in_new").isNull(), "delete")
              .when(~F.struct(*[f"old_{name}" for name in EXPORTED]).eqNullSafe(
                  F.struct(*[F.col(f"new_{name}").alias(f"old_{name}") for name in EXPORTED])), "update"))
    return both.select(KEY, change.alias("change"), *[f"{side}_{name}" for side in ("old", "new") for name in EXPORTED]).where(
        F.col("change").isNotNull())


def write_export_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Write the changes between two exports as the silver table ``customer_export_changes``."""
    return write_table(export_changes(earlier, later), table_name("silver", "customer_export_changes"))


def order_addresses(orders: DataFrame, customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Each order with the buyer's address valid at purchase time (NULLs when none)."""
    events = person_orders(orders, customers).select("order_id", KEY, "purchase")
    versions = all_versions(customers, orders, updates)
    history = address_history(versions)
    # A person's history rows never outnumber their versions, so this bounds the timeline.
    bound = largest_group(events, KEY) + largest_group(versions, KEY)
    return as_of(events, history, KEY, "purchase", ADDRESS, largest=bound).select(
        "order_id", KEY, "purchase", *ADDRESS, "valid_from")


def order_address_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the address that was valid when they were placed."""
    raw = RawTables(spark, source_dir)
    return order_addresses(raw.orders, raw.customers, raw.updates)


# ---------------------------------------------------------------- batch by batch

def merge_change_batch(state: DataFrame | None, batch_versions: DataFrame) -> DataFrame:
    """Merge a batch of versions into a latest-version state (tombstones kept).

    Merging is a union and a ``max(struct)`` per person, so it is order-insensitive and
    idempotent: a late change never overrides a later stored one, an older upsert never
    revives a deleted person, and applying a batch twice changes nothing.
    """
    merged = batch_versions if state is None else state.unionByName(batch_versions)
    return latest_versions(merged.select(*VERSION_COLUMNS), KEY, ADDRESS)


class AddressSnapshot:
    """The latest version of every person's address, stored in buckets of persons.

    Deletes stay as markers.  A batch replaces only the buckets of its persons.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.bucket = key_bucket(KEY, buckets)
        self.tables = DeliveredTables(spark, folder, lambda versions: {
            "latest": merge_change_batch(None, versions).select("*", self.bucket)})

    def merge(self, batch: DataFrame, name: str | int | None = None) -> None:
        self.tables.add(batch.select(*VERSION_COLUMNS, self.bucket), name)

    def current(self) -> DataFrame:
        return current_rows(self.tables.read("latest"), ADDRESS, KEY)


def apply_change_batches(spark: SparkSession, folder: str, batches: list[DataFrame]) -> DataFrame:
    """Apply version batches one after another, persisting the snapshot after each; returns
    the final live snapshot."""
    snapshot = AddressSnapshot(spark, folder)
    for number, batch in enumerate(batches):
        snapshot.merge(batch, number)
    return snapshot.current()


class StoredHistory:
    """The type 2 address history and the versions it comes from, stored in buckets of persons.

    Only the buckets touched by a batch are rebuilt, from all of their versions, so a late
    change is placed by its time (intervals split or closed).
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.bucket = key_bucket(KEY, buckets)
        self.tables = DeliveredTables(spark, folder, lambda versions: {
            # repeated versions change nothing: of those with equal time one counts
            "history": address_history(versions.select(*VERSION_COLUMNS)).select("*", self.bucket)})

    def update(self, batch: DataFrame, name: str | int | None = None) -> None:
        self.tables.add(batch.select(*VERSION_COLUMNS, self.bucket), name)

    def read(self) -> DataFrame:
        return self.tables.read("history").drop("part")


def maintain_history(spark: SparkSession, folder: str, batches: list[DataFrame]) -> DataFrame:
    """Apply version batches in order to a stored history; returns the final history."""
    history = StoredHistory(spark, folder)
    for number, batch in enumerate(batches):
        history.update(batch, number)
    return history.read()
