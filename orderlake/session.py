"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(master: str | None = None, app_name: str = "orderlake",
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time, adaptive execution and the UI off.

    ``conf`` entries override the defaults, so a cluster can pass its own shuffle
    partition count, warehouse folder and checkpoint folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut by writing there (staged tables, ``DataFrame.checkpoint``, job state),
    never to a machine-local folder.  When the session names no such folder, a state
    folder under the warehouse location (the cluster's shared table storage) is used.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        value = f"{warehouse.rstrip('/')}/_orderlake_state"
    sc.setCheckpointDir(value)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared checkpoint folder for a job's own state."""
    return "/".join([checkpoint_dir(spark), *parts])
