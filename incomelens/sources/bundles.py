"""Bundles: several tables of one run that belong together, saved as one.

The tables are written first and a manifest last.  A reader starts from the
manifest, so it never sees a bundle whose run stopped half-way, and it checks
that every table still has the rows the manifest promises.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "manifest"


class IncompleteBundle(Exception):
    """The folder has no finished bundle, or a table of it has lost rows."""


def save_bundle(spark: SparkSession, folder: str, tables: dict[str, DataFrame], about: dict,
                partition_by: str = "model") -> None:
    """Write ``tables``, each partitioned by ``partition_by``, then the manifest with ``about``.

    ``folder`` must not exist yet.
    """
    rows = {}
    for name, table in tables.items():
        table.write.partitionBy(partition_by).parquet(f"{folder}/{name}")
        rows[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}").count()
    manifest = json.dumps({"rows": rows, "about": about, "partition_by": partition_by})
    spark.createDataFrame([(manifest,)], "value string").coalesce(1).write.text(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """The manifest of a finished bundle."""
    try:
        lines = spark.read.text(f"{folder}/{MANIFEST}").collect()
    except AnalysisException as error:
        raise IncompleteBundle(f"{folder} has no manifest") from error
    if len(lines) != 1:
        raise IncompleteBundle(f"the manifest of {folder} was not finished")
    return json.loads(lines[0].value)


def read_bundle(spark: SparkSession, folder: str, table: str, name: str | None = None) -> DataFrame:
    """One table of a finished bundle, or only the part of it that belongs to one model."""
    manifest = read_manifest(spark, folder)
    key, path = manifest["partition_by"], f"{folder}/{table}"
    expected = manifest["rows"][table]
    try:
        rows = spark.read.parquet(path) if expected else None
    except AnalysisException as error:
        raise IncompleteBundle(f"{path} is gone") from error
    if rows is None:
        raise IncompleteBundle(f"{path} is empty")
    if rows.count() != expected:
        raise IncompleteBundle(f"{path} should have {expected} rows")
    rows = rows.withColumn(key, F.col(key).cast("string"))
    return rows if name is None else rows.where(F.col(key) == name)
