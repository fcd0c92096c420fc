"""Running totals over the sorted values of a group, and the weighted median.

A window over a whole group would sort a country's values in one task.  Here
the distinct values are dealt to buckets of bounded size by approximate cut
points; the buckets' own totals give each bucket its starting point, and only
the values inside a bucket are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000
# Weights that differ from half the total by less than this share count as half.
ROUNDING = 1e-9


def running_totals(df: DataFrame, groups: list[str], value: str, measures: list[str],
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per group and distinct value with the sums of ``measures``.

    Each measure ``m`` is summed for the value itself (``m``), for all lower
    values (``below_m``) and for the whole group (``all_m``).  Group columns
    and values must not be null.
    """
    sums = df.groupBy(*groups, value).agg(*[F.sum(m).alias(m) for m in measures]).checkpoint()
    buckets = 1 + sums.count() // rows_per_bucket
    cuts = [i / buckets for i in range(1, buckets + 1)]
    bounds = sums.groupBy(*groups).agg(
        F.percentile_approx(value, cuts, max(10_000, 10 * buckets)).alias("_bounds"))
    placed = (sums.join(bounds, groups)
              .withColumn("_bucket", F.size(F.filter("_bounds", lambda x: x < F.col(value)))).drop("_bounds"))

    whole = Window.partitionBy(*groups)
    lower = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*groups, "_bucket").agg(*[F.sum(m).alias(m) for m in measures]).select(
        *groups, "_bucket", *[F.coalesce(F.sum(m).over(lower), F.lit(0)).alias(f"_start_{m}") for m in measures],
        *[F.sum(m).over(whole).alias(f"all_{m}") for m in measures])
    inside = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(starts, [*groups, "_bucket"]).select(
        *groups, value, *measures,
        *[(F.col(f"_start_{m}") + F.coalesce(F.sum(m).over(inside), F.lit(0))).alias(f"below_{m}") for m in measures],
        *[f"all_{m}" for m in measures])


def weighted_median(value: str, weight: str) -> F.Column:
    """Aggregate over ``running_totals``: the value at which half the weight is reached.

    Where a value reaches exactly half, the mean of it and the next higher one.
    """
    reached = F.col(f"below_{weight}") + F.col(weight)
    half, slack = F.col(f"all_{weight}") / 2, F.col(f"all_{weight}") * ROUNDING
    return (F.min(F.when(reached >= half - slack, F.col(value)))
            + F.min(F.when(reached > half + slack, F.col(value)))) / 2
