"""Data-quality measurements: NULL keys, surplus keys, orphaned references, profiles.

The checks report only; they never drop or change a row.  Each returns a lazy DataFrame
so several measurements share one plan and one action.

Semantics kept exactly:

* surplus keys count rows beyond the first per key, and all NULL keys form one group
  (the key is wrapped in a struct, which is never NULL itself);
* an orphan is a distinct child key with no equal parent key; NULL never equals
  anything, so a NULL child key is one orphan even when the parent holds a NULL;
* comparisons are exact: no trimming or case folding, and '' is not NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.text import is_blank


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``null_<column>`` = rows where the column is NULL, for each column."""
    return df.agg(*[_count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])


def duplicate_count(df: DataFrame, keys: list[str], name: str = "duplicate_rows") -> DataFrame:
    """One row: row count minus distinct key tuples, NULL counting as a value."""
    key = F.struct(*[F.col(k) for k in keys])
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias(name))


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None,
                name: str = "orphan_keys") -> DataFrame:
    """One row: distinct child key values (NULL as one value) equal to no parent value."""
    parent_key = parent_key or child_key
    keys = child.select(F.col(child_key).alias("_k")).distinct()
    parents = parent.select(F.col(parent_key).alias("_p")).distinct()
    missing = keys.join(parents, F.col("_k") == F.col("_p"), "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def quality_report(orders: DataFrame, customers: DataFrame, order_key: str = "order_id",
                   customer_key: str = "customer_id") -> DataFrame:
    """The orders quality report as one row of four BIGINT counts.

    ``null_order_id``, ``null_customer_id``, ``duplicate_order_id`` and
    ``orphan_customer_id``.  Orders are scanned twice (one aggregate pass, one key pass)
    inside a single plan; the two one-row results are combined by a union and a sum.
    Empty orders give four zeros.
    """
    per_row = orders.agg(
        _count_if(F.col(order_key).isNull()).alias("null_order_id"),
        _count_if(F.col(customer_key).isNull()).alias("null_customer_id"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(order_key)))).cast("bigint")
        .alias("duplicate_order_id"),
    )
    orphans = orphan_keys(orders, customers, customer_key, name="orphan_customer_id")
    names = ["null_order_id", "null_customer_id", "duplicate_order_id", "orphan_customer_id"]
    both = per_row.unionByName(orphans, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: row_count, null_count and blank_count (STRING columns only).

    A single aggregate pass over the table, then an unpivot of its one row.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(_count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(_count_if(c.isNotNull() & is_blank(c)).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_b{i}").alias("blank_count"))
        for i, f in enumerate(df.schema.fields)
    ])
    return (one.select(F.col("_rows"), F.inline(rows))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("_rows").alias("row_count"), "null_count", "blank_count"))


def key_uniqueness(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """One row: row_count, distinct_keys, surplus_rows, repeated_rows, null_key_rows.

    Two partial-aggregated group-bys (whole rows, then keys) instead of two distinct
    counts, so a hot key is combined map-side before any shuffle.
    """
    cols = [f"`{c}`" for c in df.columns]
    whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = whole.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.max(F.when(any_null, F.lit(1)).otherwise(F.lit(0))).alias("_null_key"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("_distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("_null_key") == 1, F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("null_key_rows"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
        "row_count",
        "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("surplus_rows"),
        (F.col("row_count") - F.col("_distinct_rows")).alias("repeated_rows"),
        "null_key_rows",
    )


def reference_check(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                    child_name: str, parent_name: str) -> DataFrame:
    """One row for a child -> parent reference: orphan_keys, orphan_rows, null_rows.

    Child values are counted per value first (partial aggregation absorbs hot values),
    then anti-joined against the distinct parent values.
    """
    counts = child.groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_col).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    orphans = (counts.where(F.col("_v").isNotNull())
               .join(parents, F.col("_v") == F.col("_p"), "left_anti")
               .agg(F.count(F.lit(1)).alias("orphan_keys"), F.sum("_rows").alias("orphan_rows")))
    nulls = counts.where(F.col("_v").isNull()).agg(F.sum("_rows").alias("null_rows"))
    both = orphans.unionByName(nulls, allowMissingColumns=True)
    return both.agg(
        F.lit(child_name).alias("child"),
        F.lit(parent_name).alias("parent"),
        F.coalesce(F.sum("orphan_keys"), F.lit(0)).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.sum("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def orphan_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                      order_key: str = "order_id", time_col: str = "order_purchase_timestamp") -> DataFrame:
    """One row per distinct non-NULL child key with no parent: rows using it, distinct
    non-NULL order ids among them and their earliest time."""
    parents = parent.select(F.col(parent_key).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    per_key = (child.where(F.col(child_key).isNotNull())
               .groupBy(child_key)
               .agg(F.count(F.lit(1)).cast("bigint").alias("order_rows"),
                    F.count_distinct(order_key).cast("bigint").alias("orders"),
                    F.min(time_col).alias("first_purchase")))
    return per_key.join(parents, F.col(child_key) == F.col("_p"), "left_anti")
