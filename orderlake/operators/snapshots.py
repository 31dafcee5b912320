"""Intermediates and stored tables kept in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import job_folder

#: The part in which a table without any rows is stored.
NO_PART = -2


class DeliveredTables:
    """Rows as they are delivered, and the tables made from them.

    All are plain Parquet, partitioned by their column ``part``: a month or a bucket of keys.
    ``build`` makes the tables, by name, from all rows of some parts.  A delivery adds its
    rows and replaces the partitions that it touches.  No table is made from its own earlier
    rows, so a delivery that stopped half-way is repeated under its name and then complete.
    """

    def __init__(self, spark: SparkSession, folder: str, build: Callable[[DataFrame], dict[str, DataFrame]]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.build = build

    def add(self, rows: DataFrame, delivery: str | int | None = None) -> set[int]:
        """Add rows with a column ``part`` and return the parts they touch.

        A delivery of a name that was there before replaces its rows of these parts.
        """
        rows = stage_table(rows.withColumn("delivery", F.lit(str(uuid.uuid4() if delivery is None else delivery))), "delivery")
        parts, path = parts_of(rows), f"{self.folder}/delivered"
        if parts:
            replace_partitions(rows, path, "part", "delivery")
            rows = self.spark.read.schema(rows.schema).option("basePath", path).parquet(
                *[f"{path}/part={part}" for part in sorted(parts)])
        # one more row per part, so that a part whose rows are all gone is replaced too
        marks = self.spark.createDataFrame([(part, False) for part in parts or {NO_PART}], "part INT, filled BOOLEAN")
        for name, table in self.build(rows).items():
            replace_partitions(table.withColumn("filled", F.lit(True)).unionByName(marks, allowMissingColumns=True),
                               f"{self.folder}/{name}", "part")
        return parts

    def read(self, name: str) -> DataFrame:
        """The current rows of a table with their ``part``; valid until the next delivery."""
        return self.spark.read.parquet(f"{self.folder}/{name}").where("filled").drop("filled")


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` in place of the partitions they belong to; all others stay as they are."""
    (rows.hint("rebalance", *map(F.col, by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def parts_of(rows: DataFrame) -> set[int]:
    """The parts that ``rows`` belong to."""
    return {row[0] for row in rows.select("part").distinct().collect()}


def key_bucket(key: str, buckets: int) -> Column:
    """A part for tables that are changed key by key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("part")


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate once as Parquet under the shared checkpoint folder and read
    it back, so several consumers share one computation and a lost executor never forces
    the lineage before it to be recomputed.  (A reliable ``checkpoint()`` without a
    persisted input computes its plan twice, once to count and once to write.)"""
    path = job_folder(df.sparkSession, "orderlake", "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
