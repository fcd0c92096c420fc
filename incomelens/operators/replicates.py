"""Standard errors of weighted medians, poverty rates and Gini coefficients by resampling.

Two hundred replicates are made in one pass: each row counts a random number
of times (Poisson, mean one) in each of them, told by the row's id alone.  The
rows of a group are first summed into at most ``BINS`` bins by value, so what a
task holds is bounded whatever the size of a group.  Up to that many different
values a group's replicates are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLICATES = 200
BINS = 4096
ROWS_AT_ONCE = 5_000


def measures(x: np.ndarray, weights: np.ndarray, smooth: bool = False) -> dict[str, np.ndarray]:
    """Median, poverty rate and Gini coefficient per column of ``weights``; ``x`` is ascending.

    With ``smooth`` each x stands for a range of values, so the median and the
    share below a line are interpolated.
    """
    total, up_to = weights.sum(0), np.cumsum(weights, axis=0)
    columns = np.arange(weights.shape[1])
    if smooth:
        share = (up_to - weights / 2) / total
        median = np.array([np.interp(0.5, share[:, c], x) for c in columns])
        poor = np.array([np.interp(0.6 * median[c], x, share[:, c], left=0, right=1) for c in columns])
    else:
        half = (up_to >= total / 2 * (1 - 1e-12)).argmax(0)
        beyond = (up_to > total / 2 * (1 + 1e-12)).argmax(0)
        median = (x[half] + x[beyond]) / 2
        below = np.searchsorted(x, 0.6 * median, "left")
        poor = np.where(below > 0, up_to[below - 1, columns], 0) / total
    gini = (weights * x[:, None] * (2 * up_to - weights - total)).sum(0) / total / (x @ weights)
    return {"median": median, "poverty_rate": poor, "gini": gini}


def _draws(keys: np.ndarray, replicates: int) -> np.ndarray:
    """How often each replicate draws each row: Poisson numbers that follow from the row's key alone."""
    out = np.zeros((len(keys), replicates), np.uint16)
    for i, key in enumerate(keys.astype(np.uint64)):
        out[i] = np.random.Generator(np.random.Philox(key=int(key))).poisson(1.0, replicates)
    return out


def replicate_errors(rows: DataFrame, groups: list[str], ids: list[str], value: str, weight: str,
                     replicates: int = REPLICATES, bins: int = BINS, seed: int = 42) -> DataFrame:
    """``groups..., measure, std_error`` of each group; values must be known and weights above 0.

    The error is null for a group of one row, and for a Gini coefficient that
    isn't defined in the replicates.
    """
    keys = [F.col(g).cast("string") for g in groups]
    people = rows.select(F.to_json(F.array(*keys)).alias("group"), F.xxhash64(F.lit(seed), *ids).alias("key"),
                         F.col(value).cast("double").alias("x"), F.col(weight).cast("double").alias("w"))
    cuts = {r.group: np.unique(r.cuts) for r in people.groupBy("group").agg(F.percentile_approx(
        "x", F.array(*[F.lit(i / bins) for i in range(1, bins + 1)]), 4 * bins).alias("cuts")).collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for at in range(0, large.num_rows, ROWS_AT_ONCE):
                batch = large.slice(at, ROWS_AT_ONCE)
                names, x, w = np.array(batch["group"].to_pylist(), object), batch["x"].to_numpy(), batch["w"].to_numpy()
                drawn = _draws(batch["key"].to_numpy(), replicates) * w[:, None]
                for name in set(names):
                    own = np.flatnonzero(names == name)
                    place = np.searchsorted(cuts[name], x[own], "left")
                    own, place = own[order := np.argsort(place, kind="stable")], place[order]
                    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                    sums = np.add.reduceat(drawn[own], starts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(starts)), pa.array(place[starts].astype(np.int32)),
                         pa.array(np.diff(np.append(starts, len(own)))), pa.array(np.add.reduceat(x[own], starts)),
                         pa.array(np.minimum.reduceat(x[own], starts)), pa.array(np.maximum.reduceat(x[own], starts)),
                         pa.array([s.tobytes() for s in sums], pa.binary())],
                        names=["group", "bin", "n", "total", "low", "high", "sums"])

    def spread(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(cuts[key[0].as_py()]) + 1
        n, total, low, high = np.zeros(size), np.zeros(size), np.full(size, np.inf), np.full(size, -np.inf)
        weights = np.zeros((size, replicates))
        for batch in batches:
            place = batch["bin"].to_numpy()
            np.add.at(n, place, batch["n"].to_numpy())
            np.add.at(total, place, batch["total"].to_numpy())
            np.minimum.at(low, place, batch["low"].to_numpy())
            np.maximum.at(high, place, batch["high"].to_numpy())
            for p, sums in zip(place, batch["sums"]):
                weights[p] += np.frombuffer(sums.as_buffer())
        held = n > 0
        smooth = bool((low[held] < high[held]).any())
        x = total[held] / n[held] if smooth else low[held]
        drawn = weights[held]
        drawn = drawn[:, drawn.sum(0) > 0]  # a replicate of very few rows may have drawn none
        with np.errstate(divide="ignore", invalid="ignore"):
            found = measures(x, drawn, smooth) if n.sum() > 1 and drawn.shape[1] > 1 else {}
        errors = [float(v.std(ddof=1)) for v in found.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()] * len(found), pa.string()), pa.array(list(found), pa.string()),
             pa.array([e if np.isfinite(e) else None for e in errors], pa.float64())], names=["group", "measure", "std_error"])

    # rows of near values sit together, so that each task sends few bins
    packed = people.repartitionByRange("group", "x").sortWithinPartitions("group", "x").mapInArrow(
        count, "group string, bin int, n long, total double, low double, high double, sums binary")
    found = packed.groupBy("group").applyInArrow(spread, "group string, measure string, std_error double")
    types = dict(rows.dtypes)
    names = F.from_json("group", "array<string>")
    return found.select(*[names[i].cast(types[g]).alias(g) for i, g in enumerate(groups)], "measure", "std_error")
