"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is summed exactly, as integers, in Spark.  Its eigenvectors are
first found in single precision and then refined with matrix products in
extended precision (Ogita and Aishima), which converges quadratically.
Eigenvalues too close together for that get a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .matrix_sums import summed

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
LARGEST_ENTRY = 1 << 30
NO_VARIANCE = 1e-13
_LONG_LIMIT = float(1 << 62)
_WIDE = np.longdouble


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors of a symmetric matrix, from rough eigenvectors.

    Each round measures how far the vectors are from being orthonormal and from
    making the matrix diagonal, and corrects both with products of matrices.
    Within a cluster of close eigenvalues the correction can't tell the vectors
    apart; they are turned by the eigenvectors of the cluster's own small matrix.
    """
    a, x = matrix.astype(_WIDE), vectors.astype(_WIDE)
    one = np.eye(len(a), dtype=_WIDE)
    scale = max(np.abs(a).sum(0).max(), _WIDE(1e-300))
    smallest = 8 * len(a) * np.finfo(_WIDE).eps
    for _ in range(rounds):
        lack = one - x.T @ x
        inside = x.T @ a @ x
        values = np.diag(inside) / (1 - np.diag(lack))
        rest = inside - np.diag(np.diag(inside))
        if np.abs(lack).max() <= smallest and np.abs(rest).max() <= smallest * scale:
            break
        close = 2 * (np.sqrt((rest ** 2).sum()) + scale * np.sqrt((lack ** 2).sum()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        x = x + x @ np.where(apart, (inside + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        for cluster in _clusters(values, close):
            x[:, cluster] = _solve_cluster(a, x[:, cluster], scale)
        x = x @ (1.5 * one - 0.5 * (x.T @ x))
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Groups of two or more eigenvalues that follow each other more closely than ``close``."""
    order = np.argsort(values, kind="stable")
    breaks = np.flatnonzero(np.diff(values[order]) > close) + 1
    return [g for g in np.split(order, breaks) if len(g) > 1]


def _solve_cluster(a: np.ndarray, x: np.ndarray, scale: float) -> np.ndarray:
    """Turn the vectors of one cluster so that they diagonalise the matrix within their span."""
    inside = x.T @ a @ x
    middle = np.trace(inside) / len(inside)
    shifted = inside - middle * np.eye(len(inside), dtype=_WIDE)
    size = np.abs(shifted).max()
    if size <= scale * np.finfo(_WIDE).eps * len(a):
        return x  # equal eigenvalues: any basis of the span will do
    turn = np.linalg.eigh(((shifted + shifted.T) / (2 * size)).astype(np.float64))[1].astype(_WIDE)
    return x @ turn


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector, and how well the fit list is whitened by it."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def shown(self) -> np.ndarray:
        """Components that have any variance; the others can't be scaled to one."""
        return self.values > NO_VARIANCE * max(self.trace, 1e-300)

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, per row and dimension, exact."""
        return self.count * x - self.sums

    def project(self, deviations: np.ndarray) -> np.ndarray:
        """Whitened components of rows; 0 for a component without variance."""
        scale = np.where(self.shown, 1 / np.sqrt(np.where(self.shown, self.values, 1)), 0)
        return (deviations / self.count) @ (self.vectors * scale).astype(np.float64)


def _steps(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``id, x`` of the usable vectors, in whole steps of 1/64 above the offset."""
    entry = lambda v: F.floor(v.cast("double") * STEPS)
    bounded = lambda v: F.greatest(F.least(entry(v), F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY)) + OFFSET
    finite = lambda v: v.isNotNull() & (F.abs(v) < float("inf"))
    return (vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("v"))
            .where(F.col("v").isNotNull() & F.forall("v", finite) & (F.size("v") > 0))
            .select("id", F.transform("v", bounded).alias("x")))


def fit_whitening(steps: DataFrame, dims: int, components: int) -> Whitening:
    """Fit on all rows of ``x`` (arrays of ``dims`` whole numbers)."""
    first = summed(steps.select("x"), lambda b: np.append(_steps(b["x"], dims).sum(0), b.num_rows), dims + 1, np.int64)
    count, sums = int(first[-1]), first[:-1]
    middle = np.round(sums / max(count, 1)).astype(np.int64)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        near = _steps(batch["x"], dims) - middle
        # whole numbers stay exact in doubles up to 2**53, which lets the fast product be used
        exact = float(np.abs(near).max()) ** 2 * len(near) < 2.0 ** 53
        wide = near.astype(np.float64 if exact else _WIDE)
        return (wide.T @ wide).astype(_WIDE).ravel()

    spread = summed(steps.select("x"), products, dims * dims, _WIDE).reshape(dims, dims)
    shift = (sums - count * middle).astype(_WIDE) / count
    covariance = spread / count - np.outer(shift, shift)
    rough = np.linalg.eigh((covariance / max(np.abs(covariance).max(), 1e-300)).astype(np.float32))[1]
    values, basis = refine_eigenvectors(covariance, rough)
    return Whitening(count, sums, values[:components], basis[:, :components], float(np.trace(covariance)))


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector, one row per vector and component.

    ``vec_id, component, n, deviation, whitened, explained, identity_error``:
    ``n`` counts the vectors of the fit, ``deviation`` is the exact squared
    distance from their mean times ``n`` squared, ``explained`` the component's
    share of all variance, and ``identity_error`` how far the covariance of the
    result is from the identity at most.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out; so are those that differ in length from most.  Repeated rows count as
    often as they occur.  Entries beyond 2**24 count as that.  A component
    without variance has 0 as its value everywhere, and a deviation too large
    for a long is null.  An empty table gives an empty result.
    """
    usable = _usable(vectors, vec_id, embedding)
    lengths = usable.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = (f"vec_id {usable.dtypes[0][1]}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims = lengths["dims"]
    usable = usable.where(F.size("x") == dims)
    model = fit_whitening(usable, dims, components)
    kept = len(model.values)

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        white = model.project(model.deviations(_steps(batch["x"], dims)))
        return np.concatenate([(white.T @ white).ravel(), white.sum(0)])

    found = summed(usable.select("x"), covariance, kept * kept + kept) / model.count
    means = found[kept * kept:]
    off = found[:kept * kept].reshape(kept, kept) - np.outer(means, means) - np.diag(model.shown)
    error, explained = float(np.abs(off).max()), (model.values / max(model.trace, 1e-300)).astype(np.float64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = model.deviations(_steps(batch["x"], dims))
            size = (away.astype(np.float64) ** 2).sum(1)
            repeated = np.repeat(np.arange(len(away)), kept)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(repeated)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(away))),
                pa.array(np.full(len(repeated), model.count)),
                pa.array((away * away).sum(1)[repeated], mask=(size > _LONG_LIMIT)[repeated]),
                pa.array(model.project(away).ravel()),
                pa.array(np.tile(explained, len(away))),
                pa.array(np.full(len(repeated), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(rows, schema)
