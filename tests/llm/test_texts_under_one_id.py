"""Different texts that share an id are all kept, and class names of pages are read as a whole."""

from __future__ import annotations

import pytest

from orderlake.llm import line_dedup, near_copies, page_text
from tests.llm.test_operators import prose


def test_texts_under_one_id_keep_their_own_lines(spark):
    shared = "This line is in several texts."
    rows = [(1, shared), (2, f"{shared}\nonly in the first text"), (2, f"only in the second text\n{shared}"),
            (None, f"{shared}\nonly in the third text"), (None, f"only in the fourth text\n{shared}")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id INT, text STRING"), filter_bits=1 << 10)
    assert {row.text for row in kept.collect()} == {shared, *(f"only in the {k} text" for k in ("first", "second", "third", "fourth"))}


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, prose(61, 50), 0), (1, prose(62, 50), 0), (1, prose(62, 50), 0), (2, prose(63, 50), 0), (3, prose(61, 50), 0)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, row INT")
    found = near_copies.keep_one_per_group(docs)
    assert found.columns == docs.columns and sorted(found.collect()) == sorted([rows[0], rows[1], rows[3]])


@pytest.mark.parametrize("page", [
    '<div class="main-menu">Home</div><div class="content">Story</div>', '<div id="main-nav">Home</div><div>Story</div>',
    '<div class="content has-sidebar">Story</div>', '<article><div class="no-comments">Story</div></article>',
    '<div class="ad">Buy</div><div id="main"><p>Story</p><p class="share-buttons big">Share</p></div>'])
def test_class_names(page):
    assert page_text.main_text(f"<body>{page}</body>", set()) == "Story"
