"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

from orderlake.llm import spelling
from tests.llm import brute


def made_up_words(count: int) -> list[str]:
    dice = random.Random(9)
    words = {"".join(dice.choice("abé") for _ in range(dice.randint(1, 9))) for _ in range(count)}
    return sorted(words | {"letter" * 40, "letter" * 40 + "s", "letterletter", "leterletter", "lettterletter", "𝒶bcdef", "𝒷bcdef"})


def test_near_words_match_all_pairs(spark):
    words = made_up_words(700)
    found = spelling.near_words(spark.createDataFrame([(word,) for word in words], "any STRING")).collect()
    assert len(found) == len(set(found))
    assert {(row.word, row.near) for row in found} == brute.near_words(words)


def test_forms_and_roots(spark):
    counts = {"harbour": 500, "harbor": 100, "harbr": 9, "harbors": 20, "harborz": 4, "lantern": 30, "lanterm": 6, "lantezn": 6,
              "lanter": 7, "short": 900, "meadow": 5}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "run STRING"), min_letters=6).collect()
    assert {tuple(row) for row in found} == {
        ("harbour", None, "harbour", 500, 1, None), ("harbor", "harbour", "harbour", 100, 2, 500),
        ("harbors", "harbor", "harbour", 20, 1, 100), ("lantern", None, "lantern", 30, 3, None),
        ("lanterm", "lantern", "lantern", 6, 2, 30), ("lantezn", "lantern", "lantern", 6, 1, 30),
        ("lanter", None, "lanter", 7, 2, None), ("meadow", None, "meadow", 5, 0, None)}
    assert spelling.spelling_variants(spark.createDataFrame([], "run STRING")).count() == 0


def test_letter_runs(spark):
    rows = spark.createDataFrame([("L'École  D’ÉTÉ 3x\nnaïve",), (None,), ("",)], "text STRING")
    assert [row[0] for row in rows.select(spelling.letter_runs(rows.text)).collect()] == [["l", "École", "d", "ÉtÉ", "x", "naïve"], [], []]
