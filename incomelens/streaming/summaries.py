"""Small mergeable summaries of deliveries, kept up to date by a stream.

One row per country and year holds exact counts and two sketches: one that
estimates the number of different persons, one the distribution of wages.  A
new delivery is summarised by itself and merged into the stored row; earlier
deliveries are never read again.  Coarser figures are merged from the stored
rows in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import store
from .deliveries import run_batches

PERSON_SKETCH = 13  # log2 of the registers: about 1 % error
WAGE_SKETCH = 1600  # about 0.2 % of the ranks


def summarise(rows: DataFrame, groups: list[str], person: list[str], wage: Column) -> DataFrame:
    """``groups..., n_rows, n_wages, persons, wages``: the summary of some rows, two of the columns being sketches."""
    return rows.select(*groups, F.xxhash64(*person).alias("_person"), wage.cast("double").alias("_wage")).groupBy(*groups).agg(
        F.count("*").alias("n_rows"), F.count("_wage").alias("n_wages"),
        F.hll_sketch_agg("_person", PERSON_SKETCH).alias("persons"),
        F.kll_sketch_agg_double("_wage", WAGE_SKETCH).alias("wages"))


def merged() -> list[Column]:
    """Aggregates that merge summaries into one."""
    return [F.sum("n_rows").alias("n_rows"), F.sum("n_wages").alias("n_wages"),
            F.hll_union_agg("persons").alias("persons"), F.kll_merge_agg_double("wages", WAGE_SKETCH).alias("wages")]


def keep_summaries(stream: DataFrame, groups: list[str], person: list[str], wage: Column, root: str, checkpoint: str,
                   available_now: bool = True, name: str = "summaries"):
    """Merge every delivery of the stream into the stored summaries under ``root``.

    Each batch writes all summaries anew, which are few and small.  A batch
    that runs again after a stop starts from those stored before it, so no
    delivery is lost or counted twice.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new, earlier = summarise(batch, groups, person, wage), read_summaries(spark, root, batch_id)
        rows = new if earlier is None else new.unionByName(earlier).groupBy(*groups).agg(*merged())
        store.write_batch(rows, root, batch_id)

    return run_batches(stream, on_batch, checkpoint, available_now, name)


def read_summaries(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The summaries as the newest batch (older than ``before`` when given) left them; None without any."""
    ids = [i for i in store.complete_batches(spark, root) if before is None or i < before]
    return spark.read.parquet(store.batch_path(root, ids[-1])) if ids else None


def roll_up(summaries: DataFrame, groups: list[str]) -> DataFrame:
    """Figures of every combination of the groups, null standing for all: counts, persons and median wage."""
    rows = summaries.cube(*groups).agg(*merged())
    median = F.when(F.col("n_wages") > 0, F.kll_sketch_get_quantile_double("wages", F.lit(0.5)))
    return rows.select(*groups, "n_rows", "n_wages", F.hll_sketch_estimate("persons").alias("approx_persons"),
                       median.alias("approx_median"))
