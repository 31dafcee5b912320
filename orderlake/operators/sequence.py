"""Ordered neighbours within a key, without putting a key's rows in one task.

``Window.partitionBy(key)`` sends every row of a key to one task, so one person or
seller holding a large share of the data would stall a job.  :func:`annotate` instead:

1. range-partitions the rows by ``(key, order)`` and sorts each range: a hot key is cut
   into several ranges of balanced size.  The sorted rows are written once to the shared
   checkpoint folder with their range id and position, so every later step sees the same
   ranges;
2. computes neighbours, positions and carried values inside each range with windows over
   the range id (each range is bounded by the partition size, not by the key);
3. patches the first and last rows of each range from a table with one row per range
   (its first row, last row and last carried value).  That table has at most
   ``partitions`` rows, so broadcasting it is bounded by a parameter.

When the largest key is proven small (one partial-aggregated count per key, at most
``max_window_rows`` rows), a plain window over the key gives the same result with fewer
jobs; the range path is taken only when some key is too large for one task.

The caller gives an ``order`` that is total within a key; ties are broken by position
and are not deterministic otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.snapshots import stage_table


def _struct(key: str, cols: list[str]) -> Column:
    return F.struct(F.col(key).alias("_k"), *[F.col(c) for c in cols])


MAX_WINDOW_ROWS = 1_000_000


def largest_group(df: DataFrame, key: str) -> int:
    """Rows of the most frequent key (0 for an empty frame)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0


def _windowed(df: DataFrame, key: str, order: list[str], previous: list[str], following: list[str],
              carry: str | None, index: str | None) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    cols = [F.col(f"`{c}`") for c in df.columns]
    if previous:
        cols.append(F.lag(F.struct(*[F.col(c) for c in previous])).over(w).alias("_prev"))
    if following:
        cols.append(F.lead(F.struct(*[F.col(c) for c in following])).over(w).alias("_next"))
    if carry:
        cols.append(F.last(carry, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
                    .alias("_carried"))
    if index:
        cols.append(F.row_number().over(w).cast("int").alias(index))
    return df.select(*cols)


def annotate(df: DataFrame, key: str, order: list[str], previous: list[str] | None = None,
             following: list[str] | None = None, carry: str | None = None, index: str | None = None,
             partitions: int | None = None, max_window_rows: int = MAX_WINDOW_ROWS,
             largest: int | None = None) -> DataFrame:
    """``df`` with, per row and within its key in ``order``:

    * ``_prev``: struct of the ``previous`` columns of the row before (NULL for the first);
    * ``_next``: struct of the ``following`` columns of the row after (NULL for the last);
    * ``_carried``: the last non-NULL value of column ``carry`` up to and including this row;
    * ``index``: 1-based position of the row within its key.

    ``largest`` is a known upper bound on the rows of any key; without it the bound is
    measured on ``df``.
    """
    previous, following = list(previous or []), list(following or [])
    bound = largest_group(df, key) if largest is None else largest
    if bound <= max_window_rows:
        return _windowed(df, key, order, previous, following, carry, index)
    return _range_split(df, key, order, previous, following, carry, index, partitions)


def _range_split(df: DataFrame, key: str, order: list[str], previous: list[str], following: list[str],
                 carry: str | None, index: str | None, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ranged = (df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
              .sortWithinPartitions(key, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    staged = stage_table(ranged, "sequence")

    in_range = Window.partitionBy("_pid").orderBy("_pos")
    local = staged
    if previous:
        local = local.withColumn("_lp", F.lag(_struct(key, previous)).over(in_range))
    if following:
        local = local.withColumn("_ln", F.lead(_struct(key, following)).over(in_range))
    if carry:
        carried = F.when(F.col(carry).isNotNull(), _struct(key, [carry]))
        local = local.withColumn("_lc", F.last(carried, ignorenulls=True).over(
            in_range.rowsBetween(Window.unboundedPreceding, 0)))
    local = local.withColumn("_rn", F.row_number().over(in_range)) \
        .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy("_pid")))

    aggs = [F.min_by(_struct(key, previous), "_pos").alias("_first_p"),
            F.max_by(_struct(key, previous), "_pos").alias("_last_p"),
            F.min_by(_struct(key, following), "_pos").alias("_first_f")]
    if carry:
        aggs.append(F.max_by(F.when(F.col(carry).isNotNull(), _struct(key, [carry])),
                             F.when(F.col(carry).isNotNull(), F.col("_pos"))).alias("_last_c"))
    ranges = staged.groupBy("_pid").agg(*aggs)
    over_ranges = Window.orderBy("_pid")
    edge_cols = [F.col("_pid"), F.lag("_last_p").over(over_ranges).alias("_edge_prev"),
                 F.lead("_first_f").over(over_ranges).alias("_edge_next")]
    if carry:
        edge_cols.append(F.last("_last_c", ignorenulls=True).over(
            over_ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("_edge_carry"))
    edges = ranges.select(*edge_cols)
    out = local.join(F.broadcast(edges), "_pid", "inner")

    def same_key(s: Column) -> Column:
        return F.when(s.isNotNull() & (s["_k"] == F.col(key)), s)

    extra = []
    if previous:
        prev = F.when(F.col("_rn") == 1, F.col("_edge_prev")).otherwise(F.col("_lp"))
        extra.append(same_key(prev).dropFields("_k").alias("_prev"))
    if following:
        nxt = F.when(F.col("_rn") == F.col("_cnt"), F.col("_edge_next")).otherwise(F.col("_ln"))
        extra.append(same_key(nxt).dropFields("_k").alias("_next"))
    if carry:
        got = F.coalesce(same_key(F.col("_lc")), same_key(F.col("_edge_carry")))
        extra.append(got[carry].alias("_carried"))
    result = out.select(*cols, "_pid", "_rn", *extra)
    if index:
        per = staged.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_c"))
        before = per.withColumn("_before", F.coalesce(F.sum("_c").over(
            Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        first_rn = local.groupBy("_pid", key).agg(F.min("_rn").alias("_first_rn"))
        result = (result.join(before.select("_pid", key, "_before"), ["_pid", key], "inner")
                  .join(first_rn, ["_pid", key], "inner")
                  .withColumn(index, (F.col("_before") + F.col("_rn") - F.col("_first_rn") + 1).cast("int"))
                  .drop("_before", "_first_rn"))
    return result.drop("_pid", "_rn")
