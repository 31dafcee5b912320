"""Near-duplicate groups by shingle similarity, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlake.llm import similar_texts
from tests.llm import brute
from tests.llm.test_operators import TEXTS, by_id, prose


def edited(text: str, edits: int, seed: int) -> str:
    dice, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[dice.randrange(len(words))] = f"w{dice.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # texts made up for the test: copies with few to many edits, which link in chains, and a shared passage
    base, passage = prose(41, 150), prose(42, 60)
    copies = [edited(base, k % 9, k) for k in range(70)] + [edited(edited(base, 6, 1), k % 3, k) for k in range(20)]
    return [*TEXTS, *copies, *(f"{prose(k, 90)} {passage}" for k in range(100, 130)), "One two three", "one TWO three", "one two"]


@pytest.mark.parametrize("block", [similar_texts.BLOCK_SHINGLES, 3000])
def test_groups_match_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", block)
    rows = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)], "doc_id BIGINT, text STRING, node INT, id STRING")
    found = by_id(similar_texts.similar_text_groups(rows), "doc_id", "n_shingles", "group_id")
    assert found == brute.similar_groups(dict(enumerate(texts)))


def test_signatures_find_similar_pairs():
    dice = np.random.default_rng(3)
    for _ in range(300):
        common, own, other = np.split(dice.integers(0, 1 << 63, 180, np.uint64), [144, 162])  # 144 of 180 are shared
        keys = [similar_texts.index_keys(np.unique(np.concatenate([common, extra]))) for extra in (own, other)]
        assert set(keys[0]) & set(keys[1])


def test_repeated_and_missing_ids(spark):
    text = prose(50, 30)
    rows = spark.createDataFrame([(1, text), (1, text), (1, prose(51, 30)), (None, text), (None, None), (None, prose(52, 30))],
                                 "doc_id BIGINT, text STRING")
    found = similar_texts.similar_text_groups(rows).collect()
    assert sorted((str(row.doc_id), row.n_shingles, str(row.group_id)) for row in found) == [
        ("1", 27, "1"), ("1", 27, "1"), ("1", 27, "1"), ("None", 0, "None"), ("None", 27, "1"), ("None", 27, "None")]
    assert similar_texts.similar_text_groups(rows.where("false")).count() == 0
