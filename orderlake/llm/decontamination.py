"""Benchmark passages in documents, found by SimHash of item-sized windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.text import folded_words, shingles
from orderlake.operators.snapshots import stage_table

SHINGLE = 5
#: Fingerprints of passages with a similarity of 0.8 differ in 10 of 64 bits on average, with a
#: standard deviation of 3.
RADIUS = 24
#: Keeps products that should be whole numbers from being rounded up.
ROUNDING = 1e-6
LANES = 0x0000000100000001


def _bit_counts(one: Column) -> list[Column]:
    """Sums that count how often each of the 64 bits is set, two counts to a sum."""
    return [F.sum(F.shiftrightunsigned(one, bit).bitwiseAND(F.lit(LANES))).alias(f"bits_{bit}") for bit in range(32)]


def _fingerprint(count: Column) -> Column:
    """The SimHash from ``_bit_counts``: the bits set in more than half of the shingles."""
    def bit(k: int) -> Column:
        own = F.shiftrightunsigned(F.col(f"bits_{k % 32}"), 32 * (k // 32)).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(own * 2 > count, F.lit((1 << k) - ((1 << 64) if k == 63 else 0))).otherwise(F.lit(0).cast("bigint"))

    return reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(64)))


def _hamming_blocks(print_: Column) -> Column:
    """``RADIUS + 1`` blocks of the fingerprint, of which close ones share one at least."""
    edges = [round(64 * k / (RADIUS + 1)) for k in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(k).alias("block"),
                              F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
                     for k, (low, high) in enumerate(zip(edges, edges[1:]))])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8,
                   id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                   item_text_column: str = "text") -> DataFrame:
    """(id, text_hash, item, word, similarity): where documents hold benchmark items.

    Words are compared in lower case without punctuation.  A window is as long as the item it
    is compared with, or shorter at the end of a text.  Similarity is exact: five-word shingles
    weighted by how often they occur, the smaller weights' sum over the larger ones'.  ``word``
    is where the best window begins; there is one row per document text and item.

    No similar window is missed for being skipped.  It holds ``min_similarity`` of the item's
    shingles at least, so it holds one of the item's rarest, by which texts and items meet.
    It can begin at a shingle of the item, as moving it there loses nothing shared.  The
    windows that begin so and hold enough shingles of the item, in any order, get a SimHash.
    Those within ``RADIUS`` bits of the item's are found through blocks of bits, of which two
    such fingerprints always share one, and are verified.

    NULL and empty texts match nothing.  An item of fewer than five words is one shingle and
    only matches a text that consists of the same words.  Repeated rows count once.  Items
    with one id and different texts are looked for one by one, and the best match is returned.
    """
    items = stage_table(
        benchmark.select(F.col(item_column).alias("item"), shingles(folded_words(F.col(item_text_column)), SHINGLE).alias("own"))
        .where(F.size("own") > 0).distinct()
        .select("item", "own", F.xxhash64("item", "own").alias("target"), F.size("own").alias("length")), "benchmark-items")
    ones = items.select("target", "length", F.explode("own").alias("one"))
    by_rarity = Window.partitionBy("target").orderBy("holders", "one")
    rare = stage_table(
        ones.join(ones.groupBy("one").agg(F.count("*").alias("holders")), "one")
        .withColumn("rank", F.row_number().over(by_rarity))
        .where(F.col("rank") <= F.col("length") - F.ceil(F.col("length") * min_similarity - ROUNDING) + 1)
        .select("target", "one").distinct(), "benchmark-rare-shingles")

    # a struct equals another one also where both ids are NULL
    text = F.col(text_column)
    read = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")).alias("row"), text.alias("text"))
    all_ones = shingles(folded_words(F.col("text")), SHINGLE)
    met = stage_table(read.select("row", F.explode(all_ones).alias("one")).join(rare, "one").select("row", "target").distinct()
                      .groupBy("row").agg(F.collect_list("target").alias("targets")), "benchmark-texts")
    texts = stage_table(read.join(met, "row").dropDuplicates(["row"]).select("row", "targets", all_ones.alias("all")),
                        "benchmark-text-shingles")
    shared = (texts.select("row", "targets", F.size("all").alias("size"), F.posexplode("all").alias("at", "one"))
              .join(ones.distinct(), "one").where(F.array_contains("targets", F.col("target")))
              .groupBy("row", "target", "length", "size").agg(F.sort_array(F.collect_list("at")).alias("places")))

    def enough(at: Column, k: Column) -> Column:
        """Whether the window that begins at the k-th place holds as many places as a similar one."""
        both = F.least(F.col("length"), F.col("size") - at) + F.col("length")
        least = F.ceil(both * (min_similarity / (1 + min_similarity)) - ROUNDING).cast("int")
        return F.coalesce(F.get("places", k + least - 1) < at + F.col("length"), F.lit(False))

    windows = shared.select("row", "target", "length", F.explode(F.filter("places", enough)).alias("word"))
    inside = stage_table(windows.join(texts, "row").select(
        "row", "target", "word", F.slice("all", F.col("word") + 1, F.col("length")).alias("own")), "benchmark-windows")

    def printed(rows: DataFrame, *key: str) -> DataFrame:
        counted = rows.select(*key, F.explode("own").alias("one")).groupBy(*key).agg(
            F.count("*").alias("ones"), *_bit_counts(F.col("one")))
        return counted.select(*key, _fingerprint(F.col("ones")).alias("print"))

    where = ["row", "target", "word"]
    near = (printed(inside, *where).select(*where, "print", F.explode(_hamming_blocks(F.col("print"))).alias("shared"))
            .join(printed(items, "target").select("target", F.col("print").alias("item_print"),
                                                  F.explode(_hamming_blocks(F.col("print"))).alias("shared")), ["target", "shared"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select(*where).distinct())

    def weights(rows: DataFrame, weight: str, *key: str) -> DataFrame:
        return rows.select(*key, F.explode("own").alias("one")).groupBy(*key, "one").agg(F.count("*").alias(weight))

    common = (weights(inside.join(near, where, "left_semi"), "weight", *where)
              .join(weights(items, "item_weight", "target"), ["target", "one"], "left").groupBy(*where)
              .agg(F.sum(F.least("weight", F.coalesce("item_weight", F.lit(0)))).alias("common"), F.sum("weight").alias("total")))
    similar = common.join(items.select("target", "item", "length"), "target").withColumn(
        "similarity", F.col("common") / (F.col("total") + F.col("length") - F.col("common")))
    return (similar.where(F.col("similarity") >= min_similarity).groupBy("row", "item")
            .agg(F.max(F.struct("similarity", (-F.col("word")).alias("back"))).alias("best"))
            .select(F.col("row.id").alias(id_column), "row.text_hash", F.col("item").alias(item_column),
                    (-F.col("best.back")).alias("word"), "best.similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8,
                      id_column: str = "doc_id", text_column: str = "text", **columns: str) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    found = find_benchmark(docs, benchmark, min_similarity, id_column, text_column, **columns).select(
        F.struct(F.col(id_column).alias("id"), "text_hash").alias("row")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")).alias("row"))
    return rows.join(found, "row", "left_anti").select("doc.*")
