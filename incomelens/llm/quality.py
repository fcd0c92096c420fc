"""Quality scores of documents, learned from labelled ones.

Each text is described by a few statistics of its characters, words and lines.
Random Fourier features of them approximate a Gaussian kernel, and ridge
regression on these is solved from sums that Spark adds up over the labelled
rows.  Isotonic regression on rows kept out of that fit turns the raw scores
into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .matrix_sums import summed

FEATURES = 400
WIDTH = 5.0
PENALTY = 1e-3
CALIBRATION_STEPS = 1000
CALIBRATION_PART = 4
STATISTICS = 20

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_BLANK = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
_STOP = np.isin(_CODES, np.frombuffer(b".,;:?'\"-()", np.uint8))
_OTHER = (_CODES < 128) & ~(_UPPER | _LOWER | _DIGIT | _BLANK | _STOP)


def text_statistics(text: str | None) -> np.ndarray:
    """Twenty numbers about the whole text; all zero for a null or blank one."""
    out = np.zeros(STATISTICS)
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    filled = int(counts[~_BLANK].sum())
    if not filled:
        return out
    gap = _BLANK[raw]
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    stops = np.flatnonzero(~gap & np.concatenate((gap[1:], [True]))) + 1
    sizes = stops - starts
    words = text.lower().split()
    different = len(set(words))
    lines = [x for x in text.split("\n") if x.strip()]
    share = counts[counts > 0] / len(raw)
    first, last = raw[starts], raw[stops - 1]
    out[:] = [
        np.log1p(len(words)), sizes.mean(), sizes.std(), np.log1p(sizes.max()),
        counts[_UPPER].sum() / filled, counts[_DIGIT].sum() / filled, counts[_STOP].sum() / filled,
        counts[_OTHER].sum() / filled, counts[128:].sum() / filled, counts[_OTHER].max() / filled,
        different / len(words), different / np.sqrt(len(words)),
        _UPPER[first].mean(), _OTHER[last].mean(), (sizes == 1).mean(), (sizes <= 3).mean(),
        np.log1p(len(words) / len(lines)), len(set(lines)) / len(lines),
        np.mean([x.rstrip()[-1] in ".!?:;\"" for x in lines]), -(share * np.log(share)).sum()]
    return out


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, the random features, their weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant, one row per text."""
        near = np.clip((statistics - self.centre) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(near @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        """Ridge score, about 0 to 1, before calibration."""
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated score; a hundredth of it is the raw score, which orders texts of one calibration step."""
        raw = self.raw(statistics)
        return 0.99 * np.interp(raw, self.raw_scores, self.shares) + 0.01 * np.clip(raw, 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def describe_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, statistics`` for every row, from its whole text, stored.

    Learning and scoring both work on these few numbers, so each text is read
    once and never shuffled.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(x) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))],
                                             names=["doc_id", "statistics"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(describe, f"doc_id {rows.dtypes[0][1]}, statistics array<double>").checkpoint()


def train_quality_model(described: DataFrame, good: str = "quality", seed: int = 3) -> QualityModel:
    """Fit on every described text with a label of 0 or 1; rows with another or no label don't count.

    A quarter of the rows, told by their statistics, calibrates the scores.
    Only sums over the rows and at most ``CALIBRATION_STEPS`` curve points reach
    the driver.  With one label only, or none, every text gets that label's
    score or 0.5.
    """
    calibrates = F.pmod(F.xxhash64("statistics"), F.lit(CALIBRATION_PART)) == 0
    rows = (described.select("statistics", F.col(good).cast("double").alias("good"), calibrates.alias("calibrates"))
            .where(F.col("good").isin(0.0, 1.0)).checkpoint())
    size = STATISTICS

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch["statistics"])
        return np.concatenate([[len(x), batch["good"].to_numpy().sum()], x.sum(0), (x ** 2).sum(0)])

    found = summed(rows, moments, 2 + 2 * size)
    count, share = found[0], found[1] / found[0] if found[0] else 0.5
    centre = found[2:2 + size] / max(count, 1)
    spread = np.sqrt(np.maximum(found[2 + size:] / max(count, 1) - centre ** 2, 0))
    rng = np.random.default_rng(seed)
    blank = QualityModel(centre, np.where(spread > 1e-9, spread, 1.0), rng.normal(size=(size, FEATURES)) / WIDTH,
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1),
                         np.array([0.0]), np.array([share]))
    if share in (0.0, 1.0) or not count:
        return blank

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z, y = blank.features(_matrix(batch["statistics"])), batch["good"].to_numpy()
        # both labels weigh the same, however rare one is
        weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))[:, None]
        return np.concatenate([(z.T @ (z * weight)).ravel(), (z * weight).T @ y, [len(y)]])

    wide = FEATURES + 1
    fitted = summed(rows.where("not calibrates"), equations, wide * wide + wide + 1)
    used = max(fitted[-1], 1)
    weights = np.linalg.solve(fitted[:wide * wide].reshape(wide, wide) / used + PENALTY / FEATURES * np.eye(wide),
                              fitted[wide * wide:-1] / used)
    model = QualityModel(**(vars(blank) | {"weights": weights}))

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.round(np.clip(model.raw(_matrix(batch["statistics"])), 0, 1) * CALIBRATION_STEPS)
            yield pa.RecordBatch.from_arrays([pa.array(score / CALIBRATION_STEPS), batch["good"]], names=["raw", "good"])

    points = (rows.where("calibrates").mapInArrow(raw, "raw double, good double")
              .groupBy("raw").agg(F.avg("good").alias("good"), F.count("*").cast("double").alias("n")).checkpoint())
    if points.isEmpty():
        return QualityModel(**(vars(model) | {"raw_scores": np.array([0.0, 1.0]), "shares": np.array([0.0, 1.0])}))
    curve = IsotonicRegression(featuresCol="raw", labelCol="good", weightCol="n").fit(points)
    return QualityModel(**(vars(model) | {"raw_scores": curve.boundaries.toArray(),
                                          "shares": curve.predictions.toArray()}))


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every described text; higher means better.

    Null, empty and blank texts are scored like any other, by statistics that
    are all zero.  Repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(_matrix(batch["statistics"])))],
                                             names=["doc_id", "score"])

    rows = described.select("doc_id", "statistics")
    return rows.mapInArrow(score, f"doc_id {rows.dtypes[0][1]}, score double")
