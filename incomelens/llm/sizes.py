"""Keeping what an operator holds in memory and on disk within bounds."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 250_000


def broadcast_if_small(side: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has few enough of them.

    A larger one is left as it is, and the join shuffles both sides.
    """
    return F.broadcast(side) if side.limit(most_rows + 1).count() <= most_rows else side


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each finished step.

    For operators that store every intermediate result and so never read a
    step's shuffle files again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Hand Python workers few rows at a time, for steps over whole documents, which may be long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
