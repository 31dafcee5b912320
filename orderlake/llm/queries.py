"""The operators applied to whole tables with production settings.

Each function takes (spark, folder), where the folder holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, licenses, line_dedup, mixing, near_copies, page_text, personal_data, quality, similar_texts
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.session import job_folder
from orderlake.sources.raw import read_source

#: Weights that the sources of the mix take in turn.
MIX_WEIGHTS = (3.0, 1.0, 2.0)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = personal_data.find_personal_data(read_source(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", F.get(names, span["kind"]), span["start"], span["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    term = personal_data.KINDS.index("term")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{personal_data.KINDS[kind]}") for kind in range(term)],
        F.sha2(listed(F.filter("spans", lambda span: span["kind"] != term)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count(term).alias("n_term"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_text.extract_text(read_source(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 % of all words takes of every document."""
    plan = mixing.plan_mix(read_source(spark, folder, "documents"), MIX_WEIGHTS)
    return plan.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken",
                       F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).drop("col")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    measured = quality.measure(read_source(spark, folder, "documents"))
    base = F.col("failed_rule")
    failed = quality.cascade(quality.BASE_RULES, F.col).isNotNull()
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), base.isNull().alias("kept"), "failed_rule")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    groups = near_copies.near_copy_groups(read_source(spark, folder, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def similar_text_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and group of similar texts, of which one is kept."""
    groups = similar_texts.similar_text_groups(read_source(spark, folder, "documents"), shingle=4, percent=80)
    return groups.select("doc_id", "n_shingles", F.col("group_id").alias("component_id"),
                         (F.col("doc_id") == F.col("group_id")).alias("kept"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold."""
    path = f"{job_folder(spark, 'orderlake', 'token-files')}-{os.urandom(8).hex()}"
    write_token_files(read_source(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return read_token_files(spark, path)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to an earlier document, and what is left."""
    kept = line_dedup.drop_repeated_lines(read_source(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in all documents."""
    return licenses.find_licenses(read_source(spark, folder, "documents"), licenses.notices(spark)).drop("text_hash")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return decontamination.find_benchmark(read_source(spark, folder, "documents"),
                                          read_source(spark, folder, "benchmark")).drop("text_hash")
