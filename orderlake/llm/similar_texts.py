"""Near-duplicate documents by the similarity of their word shingles, found by MinHash signatures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.operators.snapshots import stage_table

#: A signature has so many chunks of so many 16-bit symbols.
CHUNKS, SYMBOLS = 12, 6
#: Shingles whose symbols are computed at once, which bounds memory for very long texts.
AT_ONCE = 1 << 13
#: Shingles of the texts that are compared in one task; larger clusters are compared block by block.
BLOCK_SHINGLES = 1 << 21

#: Bits of the map that tells which texts are in clusters.  It is sent to all tasks and never larger than 16 MB.
MAP_BITS = 1 << 27
#: Bits in one row of Spark's bitmaps.
ROW_BITS = 1 << 15

_DICE = np.random.default_rng(20)
_SCATTER = _DICE.integers(0, 1 << 63, CHUNKS * SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
_COMBINE = _DICE.integers(0, 1 << 63, CHUNKS * SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
_SALT = _DICE.integers(0, 1 << 63, CHUNKS * SYMBOLS, np.uint64)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The distinct 64-bit hashes of all runs of ``length`` words, sorted.

    Words are split at ASCII white space and only A-Z are lower-cased.  A shorter text has one
    shingle, its whole word sequence; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(length, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _PRIME + hashes[k:len(words) - size + 1 + k]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def index_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a set is looked up; none for an empty set.

    Symbol k of the signature comes from the shingle that comes first when all are scattered
    the k-th way.  Each chunk gives one key for every symbol that is left out.
    """
    if not len(shingles):
        return np.empty(0, np.int64)
    least = np.full(len(_SCATTER), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), AT_ONCE):
        np.minimum(least, (shingles[k:k + AT_ONCE] * _SCATTER[:, None]).min(axis=1), out=least)
    terms = ((least * _PRIME) >> np.uint64(48)) * _COMBINE
    whole = np.repeat(terms.reshape(CHUNKS, SYMBOLS).sum(axis=1, dtype=np.uint64), SYMBOLS)
    return (whole - terms + _SALT).view(np.int64)


def _signed(text: Column, length: int) -> Column:
    @F.pandas_udf("n BIGINT, node BIGINT, keys ARRAY<BIGINT>")
    def of(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(text, length) for text in texts]
        return pd.DataFrame({"n": [len(one) for one in sets],
                             "node": np.array([xxhash.xxh64_intdigest(one.tobytes()) for one in sets], np.uint64).view(np.int64),
                             "keys": [index_keys(one) for one in sets]})

    return of(text)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect everything that similar pairs connect.

    Two sets are similar if the shared shingles are at least ``percent`` % of all in both.
    Then they also share one of each set's rarest ``n - percent * n / 100 + 1``, so only such
    pairs are compared, and only if they are not connected yet.
    """
    sizes = np.array(list(map(len, sets)))
    _, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    flat, ends = rank[flat], np.cumsum(sizes)
    shared_from = int((counts == 1).sum())  # ranks below belong to one set only
    own = [np.sort(flat[end - size:end]) for size, end in zip(sizes, ends)]
    rarest = [one[:len(one) - -(-percent * len(one) // 100) + 1] for one in own]
    rarest = [one[np.searchsorted(one, shared_from):] for one in rarest]
    holders: dict[int, list[int]] = {}
    group, links = np.arange(len(sets)), []
    held = np.zeros(len(counts), bool)
    for k in np.argsort(sizes, kind="stable").tolist():
        near = np.zeros(len(sets), bool)
        for shingle in rarest[k].tolist():
            before = holders.setdefault(shingle, [])
            near[before] = True
            before.append(k)
        near &= (group != group[k]) & (100 * sizes >= percent * sizes[k])
        held[own[k]] = True
        for other in np.flatnonzero(near).tolist():
            if group[other] != group[k]:
                common = int(np.count_nonzero(held[own[other]]))
                if 100 * common >= percent * (sizes[k] + sizes[other] - common):
                    links.append((k, other))
                    group[group == group[other]] = group[k]
        held[own[k]] = False
    return links


def _mostly_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` whose ``text_hash`` is among those of ``members``, and a few others.

    It spares the shuffle of the texts that are like no other.
    """
    place = F.pmod("text_hash", F.lit(MAP_BITS))
    bit = (place % ROW_BITS).cast("int")
    bitmap = members.groupBy(F.floor(place / ROW_BITS).alias("map_row")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("map_row", F.floor(place / ROW_BITS)).join(F.broadcast(bitmap), "map_row")
            .where(F.getbit(byte, bit % 8) == 1).drop("map_row", "bits"))


def _linked(rows: DataFrame, length: int, percent: int) -> DataFrame:
    def of(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("node")
        nodes = frame["node"].to_numpy()
        links = links_within([shingle_set(text, length) for text in frame["text"]], percent)
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    return rows.groupBy("cluster", "blocks").applyInPandas(of, "a BIGINT, b BIGINT")


def similar_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        shingle: int = 4, percent: int = 80) -> DataFrame:
    """(id, n_shingles, group_id): per row the size of its shingle set and its group's smallest id.

    Two texts are linked if they share at least ``percent`` % of their distinct word shingles.  A
    group is everything reachable over links.  NULL, empty and blank texts have no shingles and
    are linked with nothing.  NULL ids take part, but name a group only if it has no other id.

    Candidates are found by a Hamming join of MinHash signatures.  Two signatures that differ in
    fewer than 2 symbols per chunk on average agree in some chunk but for one symbol, so they
    share a key that leaves it out.  At a similarity of 0.8 a fifth of the symbols differ, and
    all chunks fail together in 3 of 1,000,000 pairs.

    All texts of a key are tied to one of them, and what is tied together is a cluster.  Each
    text goes to its cluster once, where full sets are compared.  A cluster above
    ``BLOCK_SHINGLES`` is dealt into blocks, of which every two are compared in a task of their
    own.  Tasks return a tree of links, never all pairs.  Equal sets are merged beforehand.
    """
    text = F.col(text_column)
    signed = stage_table(docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"),
                                     _signed(text, shingle).alias("own")).select("id", "text_hash", "own.*"), "signatures")
    nodes = signed.where("n > 0").groupBy("node").agg(
        F.min("id").alias("first"), F.min(F.struct("id", "text_hash")).alias("one"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    ties = (keyed.join(keyed.groupBy("key").agg(F.min("node").alias("least"), F.count("*").alias("members")).where("members > 1"), "key")
            .where("node != least").select("node", "least"))
    clusters = connected_components(ties).toDF("node", "cluster")
    clusters = clusters.union(clusters.select("cluster", "cluster").distinct())

    placed = stage_table(nodes.select("node", "one", "n").join(clusters, "node"), "clusters")
    blocks = placed.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("count"))
    block = F.pmod(F.xxhash64("node"), F.col("count")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("count") - 1), lambda other: (F.col("count") == 1) | (other != block))
    dealt = placed.join(blocks, "cluster").select(
        "cluster", "node", F.col("one.id").alias("key"), "one.text_hash",
        F.transform(others, lambda other: F.struct(F.least(block, other), F.greatest(block, other))).alias("all_blocks"))
    hashed = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    texts = _mostly_members(hashed, dealt).withColumnRenamed("text_hash", "hash").join(
        dealt, F.col("id").eqNullSafe(F.col("key")) & (F.col("hash") == F.col("text_hash")))
    links = _linked(texts.select("cluster", "node", "text", F.explode("all_blocks").alias("blocks")), shingle, percent)
    roots = connected_components(links).toDF("node", "root")

    firsts = nodes.select("node", "first").join(roots, "node", "left").select(
        "node", "first", F.coalesce("root", "node").alias("root"))
    groups = firsts.groupBy("root").agg(F.min("first").alias("group_id"))
    named = firsts.join(groups, "root").select("node", "group_id")
    return signed.join(named, "node", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("group_id")).otherwise(F.col("id")).alias("group_id"))
