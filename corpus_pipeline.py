"""The training corpus in five stages, from raw documents to token files.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import decontamination, mixing, near_copies, quality, queries
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.session import job_folder
from orderlake.sources.raw import read_source


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.keep_one_per_group(docs, shingle=3, max_distance=2)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return decontamination.without_benchmark(docs, read_source(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents until the sources have their target shares, in mixed order."""
    return mixing.mix(docs, queries.MIX_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files and returns their index.

    Documents read from files keep the order in which they are stored there, which is that of
    the mix.  Others are written by id.
    """
    path = job_folder(spark, "orderlake", f"corpus-{uuid.uuid4().hex}")
    order = ("_metadata.file_name", "_metadata.row_index")
    try:
        docs.select(*order)
    except AnalysisException:
        order = ()
    write_token_files(docs, path, queries.tokenizer_file(), queries.END_ID, order=order)
    return read_token_files(spark, path)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage begins."""
    docs = read_source(spark, sf_dir, "documents")
    base = job_folder(spark, "orderlake", f"pipeline-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
