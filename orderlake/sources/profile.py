"""Profiles of CSV folders: per file its record count and header.

Files are listed with the ``binaryFile`` source selecting only path and length (file
contents are never loaded), so zero-byte files can be left out; names starting with '_'
or '.' are hidden by Spark's file listing.  Records are counted line by line in all blocks of
a file at once (a quoted line break does not end a record, blank lines are not records), and
the header fields come from the first record of each file, after which reading stops.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.csv import file_headers, list_files, source_name


def _record_starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts the records that begin in a run of lines, and tells if a quoted field is open behind
    it: both for a run that begins between records and for one inside a quoted field."""
    field = r'(?:"(?:[^"]|"")*+"|(?!"))[^,]*+'
    closed = re.compile(f"{field}(?:,{field})*+")
    for run, frame in enumerate(frames):
        for (path, block), lines in frame.groupby(["path", "block"], sort=False):
            starts, is_open = [0, 0], [False, True]
            for filled, quoted in zip(lines["filled"].tolist(), lines["quoted"].tolist()):
                for k in (0, 1):
                    starts[k] += filled and not is_open[k]
                    if quoted:
                        is_open[k] = not closed.fullmatch(f'"{quoted}' if is_open[k] else quoted.removeprefix("\ufeff"))
            yield pd.DataFrame([(path, block, run, starts, is_open)])


def record_counts(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Per file: CSV records after the header (a quoted line break does not end a record,
    blank lines are not records).

    A block of a file does not show whether it begins inside a quoted field.  So each is counted
    for both cases, and the blocks before it then tell which one holds.  No task reads a large
    file whole.
    """
    glob = f"{folder.rstrip('/')}/{pattern}"
    lines = spark.read.text(glob).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        (F.col("value") != "").alias("filled"),
        F.when(F.col("value").contains('"'), F.col("value")).otherwise("").alias("quoted"))
    runs = lines.mapInPandas(
        _record_starts, "path STRING, block BIGINT, run INT, starts ARRAY<BIGINT>, is_open ARRAY<BOOLEAN>")
    files = runs.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("block", "run", "starts", "is_open"))).alias("runs"))
    records = F.expr("""AGGREGATE(runs, (0L AS n, FALSE AS open), (sum, next) -> (
        sum.n + next.starts[INT(sum.open)] AS n, next.is_open[INT(sum.open)] AS open), sum -> sum.n)""")
    # every file and every part has a header of its own
    return (files.select(source_name(glob, "path").alias("file_name"), records.alias("n")).where("n > 0")
            .groupBy("file_name").agg(F.sum(F.col("n") - 1).alias("row_count")))


def header_columns(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Per non-empty file: header column count and names, read from the file's head."""
    headers = file_headers(spark, f"{folder.rstrip('/')}/{pattern}")
    return headers.select("file_name", F.size("header").cast("int").alias("column_count"),
                          F.col("header").alias("columns"))


def profile_csv(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """One row per non-empty file matching ``pattern`` directly in ``folder``:
    file_name, row_count (records after the header), column_count and columns."""
    glob = f"{folder.rstrip('/')}/{pattern}"
    listing = list_files(spark, glob).select("file_name").distinct()
    records = record_counts(spark, folder, pattern)
    headers = file_headers(spark, glob)
    return (listing.join(records, "file_name", "left").join(headers, "file_name", "left")
            .select("file_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.size("header").cast("int").alias("column_count"),
                    F.col("header").alias("columns")))
