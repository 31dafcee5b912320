"""Audit jobs over the raw sources: the orders quality report and the model profiles.

Each job reads the raw tables under ``source_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.quality import (
    column_profile,
    duplicate_count,
    key_uniqueness,
    null_counts,
    orphan_keys,
    orphan_references,
    quality_report,
    reference_check,
)
from orderlake.sources.raw import RawTables
from orderlake.sources.schemas import SOURCE_KEYS, SOURCE_REFERENCES, SOURCES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orders_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have missing, duplicate or orphaned keys: one row of four counts."""
    raw = RawTables(spark, source_dir)
    return quality_report(raw.orders, raw.customers)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL and blank-text counts for every column of every raw source."""
    raw = RawTables(spark, source_dir)
    return _union([column_profile(raw.table(name), name) for name in SOURCES])


def model_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key uniqueness of every raw source: distinct keys, surplus and repeated rows."""
    raw = RawTables(spark, source_dir)
    return _union([key_uniqueness(raw.table(name), name, keys) for name, keys in SOURCE_KEYS.items()])


def model_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reference between raw sources: orphan keys, rows holding them, NULL rows."""
    raw = RawTables(spark, source_dir)
    frames = []
    for child, parent in SOURCE_REFERENCES:
        ct, cc = child.split(".")
        pt, pc = parent.split(".")
        frames.append(reference_check(raw.table(ct), cc, raw.table(pt), pc, child, parent))
    return _union(frames)


def orders_orphan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids used by orders but missing from customers, with their usage."""
    raw = RawTables(spark, source_dir)
    return orphan_references(raw.orders, raw.customers, "customer_id", "customer_id")


def null_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose primary key (order_id) is NULL: one row, ``null_order_id``."""
    return null_counts(RawTables(spark, source_dir).orders, ["order_id"])


def null_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer reference (customer_id) is NULL: one row, ``null_customer_id``."""
    return null_counts(RawTables(spark, source_dir).orders, ["customer_id"])


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus order rows beyond the first per order_id (NULLs form one key): one row,
    ``duplicate_order_id``."""
    return duplicate_count(RawTables(spark, source_dir).orders, ["order_id"], "duplicate_order_id")


def orphan_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer ids of orders (NULL as one) with no customer record: one row,
    ``orphan_customer_id``."""
    raw = RawTables(spark, source_dir)
    return orphan_keys(raw.orders, raw.customers, "customer_id", name="orphan_customer_id")
