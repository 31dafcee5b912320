"""Quality rules for documents, applied as a cascade that stops at the first failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import let, shingles, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named test: ``fails`` gets the named measures and gives the condition that rejects."""

    name: str
    measures: tuple[str, ...]
    fails: Callable[..., Column]


def repeated_words(own_words: Column) -> Column:
    """How many words lie in a run of eight words that the text holds twice or more.

    Most texts have no such run, which distinct run hashes show; only the others have their
    hashes sorted to find the repeated runs and add up what they cover.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - start, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, k: F.struct(run.alias("run"), k.alias("start"))))
        return let(placed, lambda rows: let(F.sort_array(F.transform(
            F.filter(rows, lambda row, k: F.coalesce(F.get(rows, k + 1)["run"] == row["run"], F.lit(False))
                     | ((k > 0) & (F.get(rows, F.greatest(k - 1, F.lit(0)))["run"] == row["run"]))),
            lambda row: row["start"])), covered))

    return F.when(F.size(own_words) <= WINDOW, F.lit(0)).otherwise(let(
        shingles(own_words, WINDOW),
        lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(repeats(runs))))


def symbols(text: Column) -> Column:
    """How many of ``#*$%&|<>`` the text holds."""
    without = reduce(lambda rest, symbol: F.replace(rest, F.lit(symbol), F.lit("")), SYMBOLS, text)
    return F.length(text) - F.length(without)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


#: What rules can measure, from a text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, own: F.size(own),
    "word_chars": lambda text, own: F.length(F.array_join(own, "")),
    "distinct_words": lambda text, own: F.size(F.array_distinct(own)),
    "n_repeat_words": lambda text, own: repeated_words(own),
    "n_symbols": lambda text, own: symbols(text),
    "n_lines": lambda text, own: F.size(F.split(text, "\n")),
    "n_dup_lines": lambda text, own: repeated_lines(text),
}

#: What each measure goes through, in characters and words, as an estimate of its cost.
STEPS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, own: F.lit(1),
    "word_chars": lambda text, own: F.length(text),
    "distinct_words": lambda text, own: F.size(own),
    "n_repeat_words": lambda text, own: WINDOW * F.size(own),
    "n_symbols": lambda text, own: len(SYMBOLS) * F.length(text),
    "n_lines": lambda text, own: F.length(text),
    "n_dup_lines": lambda text, own: 2 * F.length(text),
}

#: The limits every document must meet: 20 words, and at most 30 % of them in repeated runs.
BASE_RULES = (
    Rule("few_words", ("n_words",), lambda words: words < 20),
    Rule("repeated_runs", ("n_repeat_words", "n_words"), lambda repeated, words: 100 * repeated > 30 * words),
)
#: Further limits: one symbol per ten words, half of the lines repeating earlier ones, and a
#: vocabulary of two distinct words per square root of the length (prose has over three).
RULES = (
    *BASE_RULES,
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda repeated, lines: 2 * repeated > lines),
    Rule("tiny_vocabulary", ("distinct_words", "n_words"), lambda distinct, words: distinct * distinct < 4 * words),
)


def cascade(rules: Sequence[Rule], measured: Callable[[str], Column]) -> Column:
    """The first rule that rejects, or NULL; the rules behind it are not evaluated."""
    return reduce(lambda rest, rule: F.when(rule.fails(*map(measured, rule.measures)), F.lit(rule.name)).otherwise(rest),
                  reversed(rules), F.lit(None).cast("string"))


def first_failure(text: Column, rules: Sequence[Rule]) -> Column:
    """The cascade over a text, which is split into words once."""
    return let(F.struct(text.alias("text"), words(text).alias("words")), lambda row: cascade(
        rules, lambda name: MEASURES[name](row["text"], row["words"]).cast("bigint")))


def by_rejection_per_cost(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text",
                          sample_rows: int = 500) -> list[Rule]:
    """The rules in the order in which a cascade rejects most documents per step taken.

    Steps and rejections are counted on a sample: the ``sample_rows`` texts of smallest hash and
    their copies.  So the order is the same in every run and for every layout of the files.  It
    changes how long a cascade takes and which of several failed rules is named, never which
    documents pass.  The sample stays in its tasks; one row of counts is collected.
    """
    hashed = docs.select(F.coalesce(text_column, F.lit("")).alias("text")).withColumn("place", F.xxhash64("text"))
    last = hashed.select("place").orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]
    if last is None:
        return list(rules)
    sample = hashed.where(F.col("place") <= last).select("text", words(F.col("text")).alias("words"))
    text, own = F.col("text"), F.col("words")
    counts = sample.agg(*[value for rule in rules for value in (
        F.count_if(rule.fails(*[MEASURES[name](text, own).cast("bigint") for name in rule.measures])),
        F.sum(reduce(add, [STEPS[name](text, own) for name in rule.measures]).cast("bigint")))]).first()
    rates = {rule.name: counts[2 * k] / max(counts[2 * k + 1], 1) for k, rule in enumerate(rules)}
    return sorted(rules, key=lambda rule: rates[rule.name], reverse=True)


def keep_good(docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged.

    NULL, empty and blank texts have no words and are rejected.
    """
    order = by_rejection_per_cost(docs, rules, text_column)
    return docs.where(first_failure(F.coalesce(text_column, F.lit("")), order).isNull())


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Sequence[Rule] = RULES,
            wanted: Sequence[str] = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) -> DataFrame:
    """Every document's ``wanted`` measures and the rule that rejects it, one row per input row.

    ``failed_rule`` is NULL if the document is good.  The wanted measures are computed for all
    documents, once.  What only rules need is computed when the cascade gets there, so not for
    documents that an earlier rule rejects.  A NULL text has no words.
    """
    order = by_rejection_per_cost(docs, rules, text_column)
    split = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn(
        "words", words(F.col("text")))

    def of(name: str) -> Column:
        return MEASURES[name](F.col("text"), F.col("words")).cast("bigint")

    measured = split.select("*", F.struct(*[of(name).alias(name) for name in wanted]).alias("own"))
    return measured.select(F.col("id").alias(id_column), "own.*", cascade(
        order, lambda name: F.col(f"own.{name}") if name in wanted else of(name)).alias("failed_rule"))
