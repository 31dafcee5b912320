"""Bronze loads: raw sources copied unchanged into the bronze namespace.

Values are never trimmed, deduplicated or filtered here; lineage columns record where
and when each row was ingested.  A rerun replaces each table, so loading twice never
doubles rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.layers import create_layers, stage_table, table_name, write_table
from orderlake.sources.csv import decoded, judged_records, read_csv
from orderlake.sources.raw import read_source
from orderlake.sources.schemas import ORDERS, SOURCES

DEFAULT_BATCH = "initial"
DEFAULT_INGESTED_AT = dt.datetime(2018, 10, 1, tzinfo=dt.timezone.utc)


def with_lineage(df: DataFrame, batch_id: str, ingested_at: dt.datetime) -> DataFrame:
    """Add ``_source_file`` (file base name), ``_batch_id`` and ``_ingested_at``."""
    return (df.withColumn("_source_file", F.col("_metadata.file_name"))
            .withColumn("_batch_id", F.lit(batch_id))
            .withColumn("_ingested_at", F.lit(ingested_at).cast("timestamp")))


def load_orders_csv(spark: SparkSession, path: str, prefix: str = "ecommerce",
                    single_file: bool = False) -> DataFrame:
    """Read orders CSV files (file, folder or glob) with the declared eight-column
    schema and write them unchanged as the bronze orders table (replaced on rerun).

    A path that matches nothing raises ``FileNotFoundError`` and writes nothing.  With
    ``single_file`` the path must name one file, else ``ValueError`` is raised.
    """
    return write_table(read_csv(spark, path, ORDERS, single_file), table_name("bronze", "orders", prefix))


def load_decodable_orders(spark: SparkSession, path: str, prefix: str = "ecommerce") -> DataFrame:
    """Load the well-formed records of orders CSV files as the bronze table ``orders_decoded``
    and return the malformed ones, which are kept with their reason in its quarantine."""
    records = stage_table(judged_records(spark, path), "order-records")
    write_table(decoded(records), table_name("bronze", "orders_decoded", prefix))
    return write_table(records.where(F.col("reason").isNotNull()), table_name("bronze", "orders_decoded_quarantine", prefix))


def load_sources(spark: SparkSession, sources: dict[str, DataFrame], batch_id: str = DEFAULT_BATCH,
                 ingested_at: dt.datetime = DEFAULT_INGESTED_AT, prefix: str = "ecommerce") -> DataFrame:
    """Write each source to ``<prefix>_bronze.<source>`` with lineage columns and report
    one row per source: source, bronze_table, row_count, column_count."""
    create_layers(spark, prefix)
    rows = []
    for name, df in sources.items():
        full = table_name("bronze", name, prefix)
        written = write_table(with_lineage(df, batch_id, ingested_at), full)
        rows.append(written.agg(F.lit(name).alias("source"), F.lit(full).alias("bronze_table"),
                                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                                F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def bronze_batch_load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every raw source into its own bronze table with source file, batch id and
    ingestion time on each row."""
    sources = {name: read_source(spark, source_dir, name) for name in SOURCES}
    return load_sources(spark, sources)


def orders_with_lineage(spark: SparkSession, source_dir: str, batch_id: str = DEFAULT_BATCH,
                        ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Raw orders with their lineage columns (source file, batch id, ingestion time),
    as bronze stores them; nothing is written."""
    return with_lineage(read_source(spark, source_dir, "shop_orders"), batch_id, ingested_at)
