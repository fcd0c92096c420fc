"""Spark session helpers: session construction and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.incomelens.output.dir"


def build_session(master: str | None = None, app_name: str = "incomelens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for the library (AQE on, UTC, no UI).

    On a cluster leave ``master`` as None so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    When the session names none (a local run), a folder under the SQL
    warehouse directory is used and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_incomelens_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder where a job writes its result tables.

    ``spark.incomelens.output.dir`` wins; otherwise a folder inside the
    shared folder, so every executor can read what another one wrote.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = f"{shared_dir(spark)}/incomelens-tables"
    return f"{root.rstrip('/')}/{name}"


def load_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one load, so that it never holds rows of an earlier one."""
    return f"{output_dir(spark, name)}/load-{uuid.uuid4().hex}"
