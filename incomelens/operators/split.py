"""Deterministic stratified splits and folds.

Rows are ordered by a seeded hash of their id columns.  To keep the ranking
windows bounded, rows are first spread over hash blocks of about
``block_rows`` rows; within each (stratum, block) the first share * n rows by
hash order go to training.  The training share is then exact per
block up to rounding, whatever the skew of the strata.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quantiles import maybe_broadcast, quantile_group, quartile_cuts

DEFAULT_BLOCK_ROWS = 200_000


def hash_order(id_cols: list[str], seed: int, salt: str = "") -> F.Column:
    """A seeded pseudo-random order key from id columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in id_cols])


def n_blocks(df: DataFrame, block_rows: int) -> int:
    """Number of hash blocks for a frame (one count job)."""
    return max(1, math.ceil(df.count() / block_rows))


def with_quartile(df: DataFrame, target: str, groups: list[str] | None = None) -> DataFrame:
    """Add ``quartile`` (1-4) of ``target`` by exact interpolated quartile cuts.

    1 if at most the 25th percentile, 2 if at most the median, 3 if at most
    the 75th percentile, else 4.  Cuts are one row per group; they are
    broadcast when there are few groups and shuffle-joined otherwise.
    """
    cuts = quartile_cuts(df, groups or [], target)
    if groups:
        joined = df.join(maybe_broadcast(cuts, 3 * cuts.count()), groups)
    else:
        row = cuts.first()
        joined = df.withColumns({c: F.lit(row[c] if row else None).cast("double")
                                 for c in ("_q1", "_q2", "_q3")})
    return joined.withColumn("quartile", quantile_group(target, ["_q1", "_q2", "_q3"])) \
                 .drop("_q1", "_q2", "_q3")


def stratified_split(df: DataFrame, target: str, id_cols: list[str], train_share: float = 0.8,
                     seed: int = 42, block_rows: int = DEFAULT_BLOCK_ROWS, groups: list[str] | None = None) -> DataFrame:
    """Add ``quartile`` and ``is_train``: about ``train_share`` of each target quartile trains.

    With ``groups``, each group has its own quartiles and is split by itself.
    """
    q = with_quartile(df, target, groups)
    blocks = n_blocks(q, block_rows)
    order = hash_order(id_cols, seed, "split")
    q = q.withColumn("_order", order).withColumn("_block", F.pmod(F.col("_order"), F.lit(blocks)))
    part = Window.partitionBy(*(groups or []), "quartile", "_block")
    w = part.orderBy("_order", *id_cols)
    q = q.withColumn("_rn", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(part))
    # rounded up the more often the higher the quartile, so that a few rows also leave some to test with
    quota = F.floor(F.col("_n") * F.lit(train_share) + F.col("quartile") / 5)
    return q.withColumn("is_train", F.col("_rn") <= quota) \
            .drop("_order", "_block", "_rn", "_n")


def assign_folds(df: DataFrame, id_cols: list[str], k: int = 5, seed: int = 42,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``fold`` (1..k): rows dealt round-robin in hash order within hash blocks.

    Fold sizes differ by at most one row per block.
    """
    blocks = n_blocks(df, block_rows)
    order = hash_order(id_cols, seed, "fold")
    out = df.withColumn("_order", order).withColumn("_block", F.pmod(F.col("_order"), F.lit(blocks)))
    w = Window.partitionBy("_block").orderBy("_order", *id_cols)
    return out.withColumn("fold", (F.pmod(F.row_number().over(w) - 1, F.lit(k)) + 1).cast("int")) \
              .drop("_order", "_block")
