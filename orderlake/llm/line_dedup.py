"""Removal of lines that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.snapshots import stage_table

#: Bits of a task's filter of hashes seen once (16 MB); beyond about one key per ten bits more lines
#: are suspected in vain, which costs time but changes no result.
FILTER_BITS = 1 << 27
PROBES = 4
#: The filter of hashes seen twice has 2^16 segments, chosen by a hash's first 16 bits, of 4096 bits
#: each, of which the other 48 bits set four.  That makes 32 MB for any number of lines.
SEGMENTS = 1 << 16
SEGMENT_WORDS = 64
UNNAMED = (1 << 63) - 1


def _keys(min_length: int):
    """Per line whose key is long enough: its document, row, number and 128-bit key hash."""
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, rows, numbers, hashes = [], [], [], []
            for doc, row, text in zip(frame["doc"], frame["row"], frame["text"]):
                for number, line in enumerate((text or "").encode("utf-8", "surrogatepass").split(b"\n")):
                    # bytes.strip and bytes.lower treat exactly ASCII white space and A-Z
                    key = line.strip().lower()
                    if len(key) >= min_length and len(key.decode("utf-8", "surrogatepass")) >= min_length:
                        ids.append(doc)
                        rows.append(row)
                        numbers.append(number)
                        hashes.append(xxhash.xxh3_128_digest(key))
            pairs = np.frombuffer(b"".join(hashes), ">i8").reshape(-1, 2).astype(np.int64)
            yield pd.DataFrame({"doc": np.array(ids, np.int64), "row": np.array(rows, np.int64), "line": np.array(numbers, np.int32),
                                "high": pairs[:, 0], "low": pairs[:, 1]})

    return of


class BloomFilter:
    """A set of 64-bit hashes that may also report a few others."""

    def __init__(self, bits: int):
        self.bits = np.uint64(bits)
        self.bytes = np.zeros(bits // 8, np.uint8)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return (hashes + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % self.bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places = self._places(hashes)
        return ((self.bytes[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)

    def add(self, hashes: np.ndarray) -> None:
        places = self._places(hashes).ravel()
        np.bitwise_or.at(self.bytes, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each hash once per batch, so a very common line is a few rows before the shuffle."""
    for frame in frames:
        hashes, counts = np.unique(frame["low"].to_numpy(np.int64), return_counts=True)
        yield pd.DataFrame({"low": hashes, "again": counts > 1})


def _seen_twice(bits: int):
    """The segments of a filter that holds every hash seen more than once, and a few others."""
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = BloomFilter(bits), np.zeros((SEGMENTS, SEGMENT_WORDS), np.uint64)
        for frame in frames:
            hashes, first, counts = np.unique(frame["low"].to_numpy(np.int64).view(np.uint64),
                                              return_inverse=True, return_counts=True)
            again = (counts > 1) | once.holds(hashes)
            again[first[frame["again"].to_numpy(bool)]] = True
            once.add(hashes)
            repeated = hashes[again]
            for shift in range(0, 48, 12):
                place = repeated >> np.uint64(shift) & np.uint64(4095)
                np.bitwise_or.at(twice, (repeated >> np.uint64(48), place >> np.uint64(6)), np.uint64(1) << (place & np.uint64(63)))
        used = np.flatnonzero(twice.any(axis=1))
        yield pd.DataFrame({"segment": used.astype(np.int32), "words": list(twice[used].view(np.int64))})

    return of


def _segment(low: Column) -> Column:
    return F.shiftrightunsigned(low, 48).cast("int")


def _may_be_in(words: Column, low: Column) -> Column:
    """Whether all four bits of a hash are set in its segment."""
    places = [F.shiftrightunsigned(low, shift).bitwiseAND(F.lit(4095)).cast("int") for shift in range(0, 48, 12)]
    return reduce(and_, [F.getbit(F.get(words, F.shiftright(place, 6)), place.bitwiseAND(F.lit(63))) == 1 for place in places])


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_length: int = 10, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Per document: id, text without repeated lines, n_lines before and n_dropped.

    Lines are compared without surrounding ASCII white space and with A-Z in lower case.  A
    line of ``min_length`` code points or more that is found in two documents stays only in
    the one with the smallest id, there with all its repeats.  NULL text is one empty line.
    Rows with the same id count as one document, whose texts each lose their own lines; rows
    without an id count as one document behind all others.

    Two Bloom filters find the lines to compare.  Tasks that each see a share of all 64-bit hashes,
    which are combined before they travel, note in one filter what they saw once and in the
    other what they saw again.  The second one has a fixed size and is sent to all lines.  Only
    lines that it may hold are shuffled and compared by 128-bit hash, so whatever it holds in
    vain adds work and changes no result.  The smallest document id is chosen by a
    pre-aggregated minimum, so a line that a third of all documents share is never gathered in one place.
    """
    named = docs.select(F.col(id_column).alias("id"), F.coalesce(id_column, F.lit(UNNAMED)).cast("bigint").alias("doc"),
                        F.xxhash64(text_column).alias("row"), F.col(text_column).alias("text"))
    lines = stage_table(named.select("doc", "row", "text").mapInPandas(
        _keys(min_length), "doc BIGINT, row BIGINT, line INT, high BIGINT, low BIGINT"), "line-keys")
    twice = (lines.select("low").mapInPandas(_merged, "low BIGINT, again BOOLEAN").repartition(_segment(F.col("low")))
             .mapInPandas(_seen_twice(filter_bits), "segment INT, words ARRAY<BIGINT>"))
    # at most SEGMENTS rows of 64 words
    found = (lines.withColumn("segment", _segment(F.col("low"))).join(F.broadcast(twice), "segment")
             .where(_may_be_in(F.col("words"), F.col("low"))).drop("segment", "words"))
    firsts = (found.groupBy("high", "low").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
              .where("first < last").select("high", "low", "first"))
    dropped = (found.join(firsts, ["high", "low"]).where("doc != first")
               .groupBy("doc", "row").agg(F.collect_set("line").alias("lines")))

    @F.pandas_udf("text STRING, n_lines BIGINT, n_dropped BIGINT")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            all_lines = (text or "").split("\n")
            gone = set() if drop is None else set(drop)
            rows.append(("\n".join(line for k, line in enumerate(all_lines) if k not in gone), len(all_lines), len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return named.join(dropped, ["doc", "row"], "left").select("id", without("text", "lines").alias("kept")).select(
        F.col("id").alias(id_column), F.col("kept.text").alias(text_column), "kept.n_lines", "kept.n_dropped")
