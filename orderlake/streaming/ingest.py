"""Incremental CSV ingestion with Structured Streaming.

The file source remembers in its checkpoint which files it has read, and the file sink
commits each micro-batch atomically with its own log, so every landed file is appended
exactly once: a rerun with nothing new adds nothing, and a run stopped midway resumes
from the last committed batch without losing or repeating a file's records.
``availableNow`` processes everything present and then stops, so the job runs like a
batch job on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources.schemas import ORDERS

#: A landed file counts as new whatever its modification time; by default the file source
#: passes over files more than a week older than the newest one.
ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, landing: str, schema: StructType = ORDERS,
                   pattern: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(schema)
              .option("header", "true").option("mode", "PERMISSIVE").option("timeZone", "UTC")
              .option("pathGlobFilter", pattern).option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing).withColumn("_source_file", F.col("_metadata.file_name"))


def ingest_new_files(spark: SparkSession, landing: str, target: str, progress: str,
                     schema: StructType = ORDERS, max_files_per_trigger: int | None = None) -> None:
    """Append every not-yet-ingested file of ``landing`` to the Parquet table at
    ``target``; ``progress`` is the checkpoint kept between runs."""
    query = (landing_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
             .writeStream.format("parquet")
             .option("checkpointLocation", progress)
             .option("path", target)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The rows committed so far (read through the sink's log, so partial output of an
    interrupted batch is never visible)."""
    return spark.read.parquet(target)
