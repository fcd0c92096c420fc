"""Missing-value profiles and data-dependent column pruning.

A profile is one aggregation pass over the data (all columns at once, per
group if asked), unpivoted to one row per column.  Pruning decisions need
the profile's numbers, so the pruning functions are eager: they run the
profile job, read back one small row per column, and return the pruned
frame together with the kept column list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_missing


def null_counts(df: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """(groups..., column_name, n, n_null, frac) for every column of ``df``.

    Missing is null, or NaN in a floating column; empty text is not missing.
    One pass with partial aggregation; the result has one row per column
    (and group).
    """
    groups = list(groups or [])
    fields = [f for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(is_missing(f.name, f.dataType).cast("long")).alias(f"_m{i}")
             for i, f in enumerate(fields)]
    wide = df.groupBy(*groups).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.lit(i).alias("_pos"),
                               F.col(f"_m{i}").alias("n_null")) for i, f in enumerate(fields)])
    long = wide.select(*groups, F.col("_n").alias("n"), F.explode(cells).alias("c"))
    return long.select(*groups, "c.column_name", "c._pos", "n",
                       F.coalesce(F.col("c.n_null"), F.lit(0)).alias("n_null")) \
               .withColumn("frac", F.try_divide(F.col("n_null").cast("double"), F.col("n")))


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, n, n_null, frac, all_missing) in column order."""
    prof = null_counts(df)
    return prof.select("column_name", "n", "n_null", "frac",
                       (F.col("n_null") == F.col("n")).alias("all_missing"))


def profile_rows(df: DataFrame) -> list[tuple[str, float]]:
    """(column, missing fraction) in column order; one job, one small row per column."""
    rows = null_counts(df).orderBy("_pos").select("column_name", "frac").collect()
    return [(r["column_name"], r["frac"] if r["frac"] is not None else 0.0) for r in rows]


def drop_empty_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop columns missing in every row; returns the frame and the kept columns."""
    kept = [c for c, frac in profile_rows(df) if frac < 1.0]
    return df.select(*kept), kept


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8,
                        protect: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Drop columns with missing share >= threshold, except protected ones."""
    kept = [c for c, frac in profile_rows(df) if frac < threshold or c in protect]
    return df.select(*kept), kept


def classify_profile(prof: DataFrame, sparse_at: float = 0.8) -> DataFrame:
    """Per-column profile -> counts of complete, to-impute, sparse and empty columns."""
    f = F.col("frac")
    return prof.agg(F.count(F.lit(1)).cast("int").alias("n_columns"),
                    F.sum((f == 0).cast("int")).cast("int").alias("n_complete"),
                    F.sum(((f > 0) & (f < sparse_at)).cast("int")).cast("int").alias("n_impute"),
                    F.sum((f >= sparse_at).cast("int")).cast("int").alias("n_sparse"),
                    F.sum((f == 1).cast("int")).cast("int").alias("n_empty"))
