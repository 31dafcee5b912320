"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.encoding import encoder

#: Ids after which a shard ends; a longer document has a shard of its own.
SHARD_IDS = 1 << 20
#: Boundaries between two entries of the select table.
SELECT_EVERY = 256

SHARD_SCHEMA = """part INT, shard INT, n_ids BIGINT, n_docs BIGINT, doc_ids ARRAY<BIGINT>, id_bytes INT,
                  ids BINARY, low_bits INT, low BINARY, high BINARY, marks BINARY"""


@dataclass(frozen=True)
class Boundaries:
    """Ascending numbers in about ``2 + log2(largest / count)`` bits each.

    The low bits of each number are packed side by side.  The rest is a bit string in which
    number k sets the bit at ``(number >> low_bits) + k``.  Number k is read by finding the
    k-th set bit, starting from the nearest entry of ``marks``.
    """

    count: int
    low_bits: int
    low: bytes
    high: bytes
    marks: bytes

    @classmethod
    def of(cls, numbers: np.ndarray) -> Boundaries:
        count = len(numbers)
        numbers = np.asarray(numbers, np.int64)
        largest = int(numbers[-1]) if count else 0
        low_bits = max(0, (largest // max(count, 1)).bit_length() - 1)
        places = (numbers >> low_bits) + np.arange(count)
        high = np.zeros((largest >> low_bits) + count + 1, np.uint8)
        high[places] = 1
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SELECT_EVERY].astype("<u4").tobytes())

    def select(self, k: int) -> int:
        """Number k, without decoding those before its mark."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        mark, ahead = int(np.frombuffer(self.marks, "<u4")[k // SELECT_EVERY]), k % SELECT_EVERY
        at, place = mark >> 3, mark
        skip = ahead + int(np.unpackbits(np.frombuffer(self.high, np.uint8, 1, at), bitorder="little")[:mark & 7].sum())
        while True:
            bits = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8, min(64, len(self.high) - at), at),
                                                bitorder="little"))
            if skip < len(bits):
                place = at * 8 + int(bits[skip])
                break
            skip, at = skip - len(bits), at + 64
        first = k * self.low_bits
        span = np.unpackbits(np.frombuffer(self.low, np.uint8)[first >> 3:(first + self.low_bits + 7) >> 3],
                             bitorder="little")[first & 7:(first & 7) + self.low_bits]
        return ((place - k) << self.low_bits) | sum(1 << j for j in np.flatnonzero(span).tolist())

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((places - np.arange(self.count)) << self.low_bits) | low


def _shards(tokenizer_file: str, end_id: int):
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoder(tokenizer_file)
        dtype = tokenizer.dtype if end_id < 1 << 16 else np.dtype("<u4")
        end = np.array([end_id], dtype).tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        parts: list[bytes] = []
        doc_ids: list[int | None] = []
        size = 0

        def row() -> pd.DataFrame:
            ends = np.cumsum([len(ids) // dtype.itemsize for ids in parts])
            edges = Boundaries.of(ends)
            return pd.DataFrame([(part, shard, int(ends[-1]), len(parts), doc_ids, dtype.itemsize, b"".join(parts),
                                  edges.low_bits, edges.low, edges.high, edges.marks)])

        for frame in frames:
            for start in range(0, len(frame), 256):
                some = frame.iloc[start:start + 256]
                texts = ["" if text is None else text for text in some.iloc[:, 1]]
                for doc_id, ids in zip(some.iloc[:, 0], tokenizer.encode(texts)):
                    if dtype != tokenizer.dtype:
                        ids = np.frombuffer(ids, tokenizer.dtype).astype(dtype).tobytes()
                    parts.append(ids + end)
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    size += len(ids) // dtype.itemsize + 1
                    if size >= SHARD_IDS:
                        yield row()
                        shard, size, parts, doc_ids = shard + 1, 0, [], []
        if parts:
            yield row()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text", order: Sequence[str] = ()) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending id order.

    ``order`` names other columns to sort by.  Rows that are equal in them stand in any order.

    The folder holds Parquet rows of about ``SHARD_IDS`` ids each: the ids as one binary
    array, the document ids, and the documents' ends as ``Boundaries``.  Parquet is only the
    container: it brings commits that survive lost tasks and works on every store that Spark
    writes.  Documents are dealt out by ranges of the order, so no task holds more than its
    range.  NULL texts count as empty and give the end id alone; NULL ids come first.
    """
    places = [F.col(f"place_{k}") for k in range(len(order))] or [F.col("id")]
    (docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"),
                 *[F.col(name).alias(f"place_{k}") for k, name in enumerate(order)])
     .repartitionByRange(*places).sortWithinPartitions(*places).select("id", "text")
     .mapInPandas(_shards(tokenizer_file, end_id), SHARD_SCHEMA)
     .write.option("parquet.block.size", 16 << 20).parquet(path))


def _documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples(index=False):
            ids = np.frombuffer(row.ids, f"<u{row.id_bytes}")
            ends = Boundaries(row.n_docs, row.low_bits, row.low, row.high, row.marks).all()
            starts = np.concatenate(([0], ends[:-1]))
            yield pd.DataFrame({
                "part": row.part, "shard": row.shard,
                "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64"),
                "offset": starts, "n_tokens": ends - starts,
                "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files: doc_id, start, n_tokens and the CRC-32 of their ids.

    ``start`` counts the ids of all documents before.  It is the sum over earlier shards, a
    window over one small row per shard, plus the offset within the shard.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    documents = shards.select("part", "shard", "n_docs", "doc_ids", "id_bytes", "ids", "low_bits", "low", "high",
                              "marks").mapInPandas(
        _documents, "part INT, shard INT, doc_id BIGINT, offset BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
    return documents.join(bases, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
