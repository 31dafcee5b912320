"""Layer namespaces and table writes.

Bronze holds raw ingested data, silver cleaned and validated data, gold business marts.
Each layer is a catalog namespace ``<prefix>_<layer>``.  Tables are written as external
Parquet tables under the namespace's location, so a rerun replaces the table's files even
when a new session's catalog has forgotten it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.snapshots import stage_table

__all__ = ["create_layers", "layer_namespaces", "namespace", "stage_table", "table_location", "table_name",
           "write_table"]

# Layer name and the comment its namespace is created with.
LAYER_COMMENTS = {
    "bronze": "Source files as delivered, with their lineage",
    "silver": "Standardized tables, one row per key, with rejects set apart",
    "gold": "Marts that reports and analysts query",
}
DEFAULT_PREFIX = "ecommerce"


def namespace(layer: str, prefix: str = DEFAULT_PREFIX, catalog: str | None = None) -> str:
    name = f"{prefix}_{layer}"
    return f"{catalog}.{name}" if catalog else name


def table_name(layer: str, table: str, prefix: str = DEFAULT_PREFIX, catalog: str | None = None) -> str:
    return f"{namespace(layer, prefix, catalog)}.{table}"


def create_layers(spark: SparkSession, prefix: str = DEFAULT_PREFIX, catalog: str | None = None) -> list[str]:
    """Create the bronze, silver and gold namespaces if missing; a rerun changes nothing."""
    created = []
    for layer, comment in LAYER_COMMENTS.items():
        ns = namespace(layer, prefix, catalog)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {ns} COMMENT '{comment}'")
        created.append(ns)
    return created


def layer_namespaces(spark: SparkSession, prefix: str = DEFAULT_PREFIX, catalog: str | None = None) -> DataFrame:
    """Create the namespaces and list them with their comments and locations."""
    rows = []
    for ns in create_layers(spark, prefix, catalog):
        db = spark.catalog.getDatabase(ns)
        rows.append((ns, db.description, db.locationUri))
    return spark.createDataFrame(rows, "namespace string, comment string, location string")


def table_location(spark: SparkSession, full_name: str) -> str:
    ns, table = full_name.rsplit(".", 1)
    return f"{spark.catalog.getDatabase(ns).locationUri.rstrip('/')}/{table}"


def write_table(df: DataFrame, full_name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, fmt: str = "parquet",
                location: str | None = None) -> DataFrame:
    """Write ``df`` as table ``full_name`` (replaced on rerun by default) and return the
    table as a fresh DataFrame that reads the written files."""
    spark = df.sparkSession
    ns = full_name.rsplit(".", 1)[0]
    layer = ns.rsplit("_", 1)[-1]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {ns} COMMENT '{LAYER_COMMENTS.get(layer, ns)}'")
    path = location or table_location(spark, full_name)
    writer = df.write.mode(mode).format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(full_name)
    spark.catalog.refreshTable(full_name)
    return spark.table(full_name)

