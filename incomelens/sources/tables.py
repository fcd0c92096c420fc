"""Reading survey files and writing result tables.

Reads are lazy: filters and column lists applied afterwards reach the
Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layout import SurveyFile
from ..session import shared_dir


def table_path(data_dir: str, table: str) -> str:
    """Path of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Lazy scan of one Parquet table."""
    return spark.read.parquet(table_path(data_dir, table))


def read_survey(spark: SparkSession, data_dir: str, survey: SurveyFile,
                country: str | None = None, year: int | None = None) -> DataFrame:
    """Scan a survey file, restricted to one country and/or year when given.

    The comparison is exact (case and spaces matter); null never matches.
    Catalyst pushes both predicates into the Parquet reader.
    """
    df = read_table(spark, data_dir, survey.table)
    if country is not None:
        df = df.where(F.col(survey.country) == F.lit(country))
    if year is not None:
        df = df.where(F.col(survey.year) == F.lit(int(year)))
    return df


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write a table, partitioned by the given columns, to a folder that doesn't exist yet.

    The rebalance hint lets adaptive execution group rows by partition value
    (few files per partition) while splitting a skewed partition value over
    several tasks.
    """
    df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write (replace) an unpartitioned result table."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read again.

    For long chains of steps: unlike a checkpoint, the result carries over
    nothing that the optimizer had inferred about the steps before.
    """
    folder = f"{shared_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_back(spark: SparkSession, path: str, schema_like: DataFrame | None = None) -> DataFrame:
    """Read a written table; with ``schema_like`` restore its column order and types.

    Partition columns come back last and with inferred types; the reference
    frame fixes both.
    """
    df = spark.read.option("basePath", path).parquet(path)
    if schema_like is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schema_like.schema.fields])
