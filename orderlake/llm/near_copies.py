"""Near-duplicate documents by 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.operators.snapshots import stage_table

SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
COUNTED_AT_ONCE = 1 << 16
#: Buckets above this size are linked through shared neighbours instead of in pairs.
PAIRED_BUCKET = 64


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.  Words are
    split at ASCII white space and only A-Z are lower-cased, which are exactly what
    ``bytes.split`` and ``bytes.lower`` do.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    last = ends[size - 1:].tolist()
    first = [0, *(ends[:len(words) - size] + 1).tolist()]
    counts = np.zeros(64, np.int64)
    for k in range(0, len(last), COUNTED_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED)
                  for a, b in zip(first[k:k + COUNTED_AT_ONCE], last[k:k + COUNTED_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return of(text)


def _mask(bits: range) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << 64) if value >> 63 else value


def _balls(distance: int) -> list[int]:
    """Masks that flip up to ``distance`` of the 64 bits."""
    flips = [0]
    for count in range(1, distance + 1):
        flips += [sum(1 << bit for bit in chosen) for chosen in combinations(range(64), count)]
    return [flip - (1 << 64) if flip >> 63 else flip for flip in flips]


def close_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect every two fingerprints within ``max_distance`` bits.

    ``distinct`` has one long column without repeats.  The 64 bits are split into
    ``max_distance + 3`` blocks.  Two close fingerprints agree in three blocks at least, so
    they meet in a bucket of one of the block triples, where their distance is verified.
    A bucket over ``PAIRED_BUCKET`` would make too many pairs.  Its members are linked
    through the values halfway between them instead: two fingerprints are within the
    distance exactly if they share such a value, so a crowd of near copies gives a few rows
    per member and loses no link.  Links can therefore run through values that are no
    fingerprint themselves.
    """
    (name,) = distinct.columns
    count = max_distance + 3
    edges = [round(64 * k / count) for k in range(count + 1)]
    blocks = [range(edges[k], edges[k + 1]) for k in range(count)]
    triples = [sum(_mask(blocks[k]) for k in chosen) for chosen in combinations(range(count), 3)]
    value = F.col(name)
    keyed = distinct.select(
        value.alias("value"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("triple"), value.bitwiseAND(F.lit(mask)).alias("bits"))
                            for k, mask in enumerate(triples)])).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stage_table(keyed.join(sizes, "bucket"), "fingerprint-buckets")

    small = shared.where(F.col("members") <= PAIRED_BUCKET).select("bucket", "value")
    pairs = (small.toDF("bucket", "a").join(small.toDF("bucket", "b"), "bucket")
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
             .select("a", "b"))

    crowded = shared.where(F.col("members") > PAIRED_BUCKET).select("value").distinct()
    inner, outer = _balls(max_distance // 2), _balls(max_distance - max_distance // 2)
    halfway = crowded.select(
        "value", F.explode(F.array(*[F.struct(F.col("value").bitwiseXOR(F.lit(flip)).alias("middle"),
                                              F.lit(k < len(inner)).alias("near"))
                                     for k, flip in enumerate(outer)])).alias("step")).select("value", "step.*")
    centres = (halfway.groupBy("middle")
               .agg(F.min(F.when(F.col("near"), F.col("value"))).alias("centre"), F.count("*").alias("members"))
               .where("members > 1 AND centre IS NOT NULL"))
    stars = halfway.join(centres, "middle").where("value != centre").select("value", "centre")
    return pairs.union(stars).distinct()


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Per document its fingerprint and the smallest id in its group of near copies.

    Returns (id, fingerprint BIGINT, group_id), one row per input row.  Documents are linked
    if their fingerprints differ in ``max_distance`` bits or fewer (3 at most), and a group
    is everything reachable over links.  NULL, empty and blank texts have fingerprint 0,
    which links like any other.  NULL ids take part, but a group is named by one only if it
    has no other id.  Equal fingerprints are merged before the search, so exact copies cost
    nothing there.
    """
    printed, named = _grouped(docs, id_column, text_column, shingle, max_distance)
    return printed.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "group_id")


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """(id, row, fingerprint) per row, where ``row`` stands for id and text, and (fingerprint, group_id, root)."""
    if not 0 <= max_distance <= 3:
        raise ValueError(f"max_distance must be 0 to 3, not {max_distance}")
    printed = stage_table(docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("row"),
                                      fingerprint(F.col(text_column), shingle).alias("fingerprint")),
                          "fingerprints")
    firsts = printed.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = close_fingerprints(firsts.select("fingerprint"), max_distance)
    roots = connected_components(links).toDF("fingerprint", "root")
    rooted = firsts.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group_id"))
    return printed, rooted.join(groups, "root").select("fingerprint", "group_id", "root")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Of different texts with that id, one stays.  Rows that repeat id and text count as one
    document.  Rows without an id cannot be told apart and all stay.
    """
    printed, groups = _grouped(docs, id_column, text_column, shingle, max_distance)
    leaders = (printed.where("id IS NOT NULL").join(groups, "fingerprint").groupBy("root")
               .agg(F.min(F.struct("id", "row")).alias("first")).select("first.row"))
    rows = docs.where(F.col(id_column).isNotNull()).select(F.struct("*").alias("doc"), F.xxhash64(id_column, text_column).alias("row"))
    named = rows.join(leaders, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
    return named.union(docs.where(F.col(id_column).isNull()))
