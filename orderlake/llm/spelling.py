"""Spelling variants: words that differ by one letter, and the usual form of each."""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.snapshots import stage_table

#: Maximal runs of the letters of western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """All letter runs of a text with A-Z in lower case; none for NULL."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def _node(way: Column, beginning: Column) -> Column:
    return F.xxhash64(way, beginning)


def _trie(spelled: DataFrame, depth: int) -> DataFrame:
    """(node, edges) of all words' beginnings from ``depth`` letters on.

    An edge has its letter (none where a word ends), the node below and the number of words
    there.  If it is one, the word and its letters after the edge are given too.  Nodes that
    lead to one word are left out, as these letters replace them.
    """
    steps = spelled.select("way", "spelled", F.explode(F.sequence(F.lit(depth), F.length("spelled"))).alias("depth"))
    edges = steps.groupBy(
        _node(F.col("way"), F.left("spelled", F.col("depth"))).alias("node"),
        F.substring("spelled", F.col("depth") + 1, F.lit(1)).alias("letter"),
    ).agg(F.count("*").alias("words"), F.min(F.struct("spelled", "way", "depth")).alias("one"))
    word, reached = F.col("one.spelled"), F.col("one.depth") + 1
    alone = F.when(F.col("words") == 1, F.struct(word.alias("word"), F.substr(word, reached + 1).alias("rest")))
    edge = F.struct("letter", _node(F.col("one.way"), F.left(word, reached)).alias("below"), alone.alias("alone"))
    return (edges.groupBy("node").agg(F.collect_list(edge).alias("edges"), F.sum("words").alias("words"))
            .where("words > 1").select("node", "edges"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): the pairs that differ by one inserted, deleted or replaced letter, both ways.

    ``words`` has one column of distinct words without NULLs.  States (word, node, letters
    left, edits) walk down a trie of all words, one level at a time: each step joins them with
    the trie's edges.  A state follows its next letter, or spends its only edit by skipping a
    letter or taking another edge.  A state that has spent it and reaches the end of a word
    makes a pair.

    Edits are only made in the second half of a word, where few words share a node.  The trie
    also holds all words reversed, on which the first half's edits are found.  Letters are only
    skipped, or replaced by greater ones: the other word of each pair finds the rest.  Where one
    word is left below an edge, its remaining letters are compared at once, so there are as
    many steps as two words share letters after their first half.
    """
    words = words.toDF("word")
    spelled = words.select("word", F.explode(F.array(
        F.struct(F.lit(0).alias("way"), F.col("word").alias("spelled")),
        F.struct(F.lit(1).alias("way"), F.reverse("word").alias("spelled")))).alias("one")).select("word", "one.*")
    half = F.floor(F.length("spelled") / 2).cast("int")
    shortest = words.agg(F.min(F.length("word"))).first()[0] or 0
    trie = _trie(spelled, shortest // 2).persist(StorageLevel.MEMORY_AND_DISK)
    states = spelled.select("word", "way", _node(F.col("way"), F.left("spelled", half)).alias("node"),
                            F.substr("spelled", half + 1).alias("left"), F.lit(0).alias("edits"))
    next_letter, after_it = F.left("left", F.lit(1)), F.substr("left", F.lit(2))
    letter, other = F.col("edge.letter"), F.col("edge.alone")
    found = []
    while True:
        unspent = states.where("edits = 0")
        skipped = unspent.select("word", "way", "node", after_it.alias("left"), F.lit(1).alias("edits"))
        same, replaced = letter == next_letter, (F.col("edits") == 0) & (letter > next_letter)
        step = stage_table(
            states.union(skipped).join(trie, "node").select("word", "way", "left", "edits", F.explode("edges").alias("edge"))
            .where(same | replaced)
            .select("word", "way", F.when(other.isNull(), F.col("edge.below")).alias("node"), after_it.alias("left"),
                    F.when(same, F.col("edits")).otherwise(1).alias("edits"), other.alias("other"))
            .where("IF(other IS NULL, edits = 1 OR left != '', edits = 1 AND left = other.rest)"), "spelling-steps")
        found.append(step.where("other IS NOT NULL").select(
            "word", F.when(F.col("way") == 1, F.reverse("other.word")).otherwise(F.col("other.word")).alias("near")))
        states = step.where("other IS NULL").drop("other")
        if states.isEmpty():
            break
    trie.unpersist()
    pairs = reduce(DataFrame.union, found)
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_variants(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the usual form of every frequent word.

    ``occurrences`` has one column, a row per occurrence of a word; NULLs are ignored.  Words of at
    least ``min_letters`` letters and ``min_count`` occurrences ``n`` take part.  A word's form
    is the most frequent of its ``n_near`` near words (of equals the first in code-point order)
    if that occurs at least ``ratio`` times as often, else NULL.  Its root is the last form that
    is reached by going from form to form, or the word itself.
    """
    if ratio < 2:
        raise ValueError(f"ratio must be 2 or more, not {ratio}")
    word = F.col("word")
    words = stage_table(occurrences.toDF("word").where(F.length("word") >= min_letters)
                        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = near_words(words.select("word")).join(words.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = stage_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")

    # each step doubles how far the roots are followed; a chain grows by the ratio with every form
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or min_count
    longest = math.log(max(most / max(min_count, 1), 1), ratio)
    for _ in range(math.ceil(math.log2(max(longest, 1))) + 1):
        further = roots.toDF("root", "further")
        roots = stage_table(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", word).alias("root"), "n", "n_near", "form_n")
