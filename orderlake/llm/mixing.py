"""A training mix that gives every source its target share of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.text import words
from orderlake.operators.snapshots import stage_table

#: Points of the schedule; every source gets its share of them, and one at least.
SLOTS = 1 << 17
#: Documents of a source that one task orders at a time.
BUCKET_ROWS = 2_000
GOLDEN_RATIO = 0.6180339887498949


def reshare(sources: list[tuple[int, float]], total: float, limit: float) -> list[float]:
    """Split ``total`` by weight, no share above ``limit`` times its source's size.

    ``sources`` holds (size, weight).  What a full source can't take is reshared among the
    others by weight until none is above its limit.
    """
    shares = [0.0] * len(sources)
    open_ = [k for k, (size, weight) in enumerate(sources) if size > 0 and weight > 0]
    left = total
    while open_:
        weight = sum(sources[k][1] for k in open_)
        full = [k for k in open_ if left * sources[k][1] / weight > limit * sources[k][0]]
        if not full:
            for k in open_:
                shares[k] = left * sources[k][1] / weight
            break
        for k in full:
            shares[k] = limit * sources[k][0]
        left = max(0.0, left - sum(shares[k] for k in full))
        open_ = [k for k in open_ if k not in full]
    return shares


def _slots(sources: DataFrame) -> DataFrame:
    """(source, block, slot, blocks): which slots of the schedule each source holds.

    Point i is the fraction of i times the golden ratio; its slot goes to the source whose
    interval holds it.  Points meet intervals through the grid cells that both touch.  A
    source too small for any point gets the slot at its interval's start.
    """
    spark = sources.sparkSession
    cell = "CAST(FLOOR({} * 1024) AS INT)"
    held = sources.where("quota > 0").select("source", "low", "high", F.explode(
        F.sequence(F.expr(cell.format("low")), F.expr(cell.format("high")))).alias("cell"))
    points = spark.range(SLOTS).select(F.col("id").alias("slot"), F.expr(f"id * {GOLDEN_RATIO}D % 1").alias("point"))
    drawn = (points.withColumn("cell", F.expr(cell.format("point"))).join(held, "cell")
             .where("point >= low AND point < high").select("source", "slot"))
    missed = sources.where("quota > 0").join(drawn, sources.source.eqNullSafe(drawn.source), "left_anti").select(
        "source", F.floor(F.col("low") * SLOTS).alias("slot"))
    of_source = Window.partitionBy("source")
    return drawn.union(missed).select(
        "source", "slot", (F.row_number().over(of_source.orderBy("slot")) - 1).alias("block"),
        F.count("*").over(of_source).alias("blocks"))


def plan_mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, limit: float = 2.0, seed: int = 17,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many words the mix takes of each document, and where in the mix they stand.

    Returns, per document: id, source, text_hash, rows (how many input rows repeat it), size,
    source_size, target (of its source), taken (words of one row, repeats counted) and copies,
    an array of (slot, words).  The mix holds ``share`` times all words.  Sources in
    code-point order, NULL last, take the weights in turn, and no target is above ``limit``
    times its source's size.

    Each source is shuffled by a seeded hash and read in that order, again from the start
    where its target exceeds its size, until the target is taken.  What is taken is cut into
    equal blocks, one per slot that the source holds in a golden-ratio schedule, so every
    stretch of the mix is close to the target shares.  A copy stands in the slot of the block
    in which it begins.

    The running word count is a sum over hash buckets of about ``BUCKET_ROWS`` documents plus
    a window within each, so a source with most of the documents is spread over many tasks.
    One row per source is collected.  NULL texts have size 0 and are never taken.
    """
    id_, source, text = (F.col(name) for name in (id_column, source_column, text_column))
    sized = stage_table(
        docs.select(id_.alias("id"), source.alias("source"), F.xxhash64(text).alias("text_hash"),
                    F.size(words(text)).cast("bigint").alias("size"))
        .groupBy("id", "source", "text_hash", "size").agg(F.count("*").alias("rows")), "mix-sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")), F.count("*")).collect(),
                    key=lambda row: (row[0] is None, (row[0] or "").encode("utf-8", "surrogatepass")))
    targets = reshare([(row[1], weights[k % len(weights)]) for k, row in enumerate(totals)],
                      share * sum(row[1] for row in totals), limit)
    whole, low, rows = sum(targets) or 1.0, 0.0, []
    for row, target in zip(totals, targets):
        rows.append((row[0], row[1], target, round(target), low, low + target / whole, -(-row[2] // BUCKET_ROWS)))
        low += target / whole
    sources = docs.sparkSession.createDataFrame(
        rows, "source STRING, source_size BIGINT, target DOUBLE, quota BIGINT, low DOUBLE, high DOUBLE, buckets BIGINT")
    facts = sources.select(F.col("source").alias("of"), "source_size", "target", "quota", "buckets")

    placed = (sized.join(facts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("place", F.xxhash64(F.lit(seed), "id", "text_hash"))
              .withColumn("bucket", F.pmod(F.shiftright("place", 40), F.col("buckets"))))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("place", "id", "text_hash")
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy(F.col("source").alias("of"), F.col("bucket").alias("at")).agg(
        F.sum(F.col("size") * F.col("rows")).alias("words")).select(
        "of", "at", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum(F.col("size") * F.col("rows")).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begun = (placed.withColumn("within", within)
             .join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
             .withColumn("begin", F.col("base") + F.col("within")).drop("of", "at"))

    slots = _slots(sources)
    copies = (begun.where("size > 0 AND quota > 0").select(
        "id", "source", "text_hash", "size", "rows", "quota",
        F.explode(F.sequence(F.lit(0), F.floor(F.col("quota") / F.col("source_size")))).alias("copy"),
        (F.col("begin") + F.col("copy") * F.col("source_size")).alias("start"))
        .where("start < quota")
        .withColumn("words", F.least(F.col("size"), F.ceil((F.col("quota") - F.col("start")) / F.col("rows")))))
    counts = slots.where("block = 0").select(F.col("source").alias("of"), "blocks")
    stood = (copies.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("own_block", F.floor(F.col("start") * F.col("blocks") / F.col("quota")).cast("int"))
             .join(slots.select(F.col("source").alias("of"), "block", "slot"),
                   F.col("source").eqNullSafe(F.col("of")) & (F.col("own_block") == F.col("block"))))
    taken = stood.groupBy(F.col("id").alias("key"), F.col("source").alias("of"), F.col("text_hash").alias("hash")).agg(
        F.sum("words").alias("taken"),
        F.sort_array(F.collect_list(F.struct("copy", "slot", "words"))).alias("copies"))
    return begun.join(taken, F.col("id").eqNullSafe(F.col("key")) & F.col("source").eqNullSafe(F.col("of"))
                      & (F.col("text_hash") == F.col("hash")), "left").select(
        "id", "source", "text_hash", "rows", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"), "copies")


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, limit: float = 2.0, seed: int = 17,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed documents with their columns unchanged, one row per copy taken.

    The last copy of a source can be cut; it then holds the words taken, joined by spaces.
    The rows are dealt out by slot, so files written from them are in the order of the mix.
    """
    plan = plan_mix(docs, weights, share, limit, seed, id_column, text_column, source_column)
    key = ("id", "source", "text_hash")
    taken = plan.where("taken > 0").select(F.struct(*key).alias("row"), "size", "copies")
    # a struct equals another one also where both hold NULLs
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"), F.struct(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.xxhash64(text_column).alias("text_hash")).alias("row"))
    copies = rows.join(taken, "row").select("doc", "text", "row", "size", F.explode("copies").alias("copy"))
    placed = copies.repartitionByRange("copy.slot").sortWithinPartitions("copy.slot", "copy.copy", "row.text_hash", "row.id")
    cut = F.array_join(F.slice(words(F.col("text")), 1, F.col("copy.words").cast("int")), " ")
    text = F.when(F.col("copy.words") < F.col("size"), cut).otherwise(F.col("text"))
    return placed.select(*[text.alias(name) if name == text_column else F.col("doc").getField(name).alias(name)
                           for name in docs.columns])
