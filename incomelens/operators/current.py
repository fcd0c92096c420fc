"""Current rows: the latest delivery of every record.

Survey files arrive with exact repeats and later re-deliveries.  The valid
row of a key is the one with the greatest delivery time; rows equal in key
and delivery time are copies.  ``row_number() = 1`` over the key lets Spark
plan a per-partition group limit before the shuffle, and the result stays
hash-partitioned by the key, so a following join on the same key reuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..layout import SurveyFile


def latest_rows(df: DataFrame, keys: list[str], order_col: str = "loaded_at") -> DataFrame:
    """One row per key: the one with the greatest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_delivery_rank", F.row_number().over(w))
              .where(F.col("_delivery_rank") == 1)
              .drop("_delivery_rank"))


def current(df: DataFrame, survey: SurveyFile) -> DataFrame:
    """Latest delivery per (country, year, id) of a survey file."""
    return latest_rows(df, survey.key, survey.delivered)
