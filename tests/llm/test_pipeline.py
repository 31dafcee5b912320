"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_token_files_keep_the_shares_of_the_mix_in_every_stretch(spark, scratch_dir):
    rows = [(k, " ".join(["word"] * (20 + k // 3 % 30)), "abc"[k % 3], k) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, _id INT")
    mixed = os.path.join(scratch_dir, "mixed")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(mixed)
    index = corpus_pipeline.write_tokens(spark, spark.read.parquet(mixed), "").orderBy("start").collect()
    total = sum(row.n_tokens for row in index)

    def shares(stretch):
        tokens = {source: sum(row.n_tokens for row in stretch if rows[row.doc_id][2] == source) for source in "abc"}
        return [tokens[source] / sum(tokens.values()) for source in "abc"]

    assert shares(index) == pytest.approx([4 / 9, 5 / 27, 10 / 27], abs=0.01)
    for part in range(10):
        stretch = [row for row in index if part <= 10 * row.start / total < part + 1]
        assert shares(stretch) == pytest.approx(shares(index), abs=0.05)


def test_documents_that_are_in_no_file_are_written_by_id(spark):
    docs = spark.createDataFrame([(2, "two"), (1, None), (3, "")], "doc_id BIGINT, text STRING")
    assert [row.doc_id for row in corpus_pipeline.write_tokens(spark, docs, "").orderBy("start").collect()] == [1, 2, 3]
