"""Document lengths in flat token files that have no index, found by their separators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.snapshots import stage_table


def _scan(separator: int, id_bytes: int):
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [np.frombuffer(content or b"", f"<u{id_bytes}") for content in frame["content"]]
            yield pd.DataFrame({"file": frame["file"], "block": frame["block"], "n_ids": [len(own) for own in ids],
                                "ends": [np.flatnonzero(own == separator) for own in ids]})

    return blocks


def documents_by_separator(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """Every document of the token files: file, ordinal, start, n_tokens and whether it is closed.

    ``blocks`` has one row per piece of a file: file, block (its place in the file) and
    content (little-endian ids of ``id_bytes`` bytes).  Blocks are cut anywhere between two
    ids.  Each is searched on its own, and a prefix scan over the blocks' id and separator
    counts then places the boundaries in the file, so a document may span many blocks and a
    large file is spread over many tasks.  ``ordinal`` counts the documents of a file from 0
    and ``n_tokens`` leaves the separator out.  Ids behind the last separator form an
    unclosed document.  NULL content counts as empty.
    """
    found = stage_table(
        blocks.select("file", "block", "content")
        .mapInPandas(_scan(separator, id_bytes), "file STRING, block BIGINT, n_ids BIGINT, ends ARRAY<BIGINT>"),
        "separators")
    counts = found.select("file", "block", "n_ids", F.size("ends").alias("closed"),
                          F.try_element_at("ends", F.lit(-1)).alias("last"))
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("base", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    placed = placed.select(
        "file", "block", "base",
        F.coalesce(F.sum("closed").over(earlier), F.lit(0)).alias("ordinal"),
        F.coalesce(F.max(F.col("base") + F.col("last") + 1).over(earlier), F.lit(0)).alias("open_since"),
        F.lead("block").over(in_file).isNull().alias("is_last"))

    ends = F.transform("ends", lambda end: F.col("base") + end)
    rest = F.col("base") + F.col("n_ids")
    last_start = F.when(F.size("ends") > 0, F.col("base") + F.try_element_at("ends", F.lit(-1)) + 1).otherwise(F.col("open_since"))
    unclosed = F.when(F.col("is_last") & (rest > last_start), F.array(rest)).otherwise(F.array().cast("array<bigint>"))
    spans = found.join(placed, ["file", "block"]).select(
        "file", "ordinal", "open_since", F.size("ends").alias("closed"), F.concat(ends, unclosed).alias("ends"))
    return spans.select("file", "ordinal", "closed", F.posexplode(F.arrays_zip(
        F.concat(F.array("open_since"), F.transform("ends", lambda end: end + 1)).alias("start"),
        F.col("ends").alias("end"))).alias("k", "span")).where("span.end IS NOT NULL").select(
        "file", (F.col("ordinal") + F.col("k")).alias("ordinal"), F.col("span.start").alias("start"),
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"), (F.col("k") < F.col("closed")).alias("is_closed"))
