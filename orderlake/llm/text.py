"""Word and shingle expressions built from SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: space and U+0009 to U+000D.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[ \t-\r]+"
#: Everything in ASCII that is neither a letter nor a digit.
ASCII_SEPARATOR_RUN = r"[\x00-/:-@\[-`{-\x7f]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words between white space; none for NULL, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def folded_words(text: Column) -> Column:
    """Lower-case words without ASCII punctuation, for matching quoted passages."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), ASCII_SEPARATOR_RUN), "")


def shingles(of_words: Column, length: int) -> Column:
    """One 64-bit hash per run of ``length`` words, repeats included, in text order.

    A shorter text has one shingle, its whole word sequence; a text without words has none.
    """
    def runs(hashes: Column) -> Column:
        count = F.size(hashes)
        starts = F.sequence(F.lit(0), F.greatest(count - length, F.lit(0)))
        full = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]))
        return (F.when(count >= length, full)
                .when(count > 0, F.array(F.xxhash64(F.lit("short"), hashes)))
                .otherwise(F.array().cast("array<bigint>")))

    return let(F.transform(of_words, lambda word: F.xxhash64(word)), runs)
