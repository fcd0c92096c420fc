"""Hard negatives: rows of another label that score nearly as high as a positive.

Rows are kept in shards; in each, buckets of similar length hold one sorted
list per coordinate.  A row can only reach a threshold if its value in an
anchor's strongest coordinates lies in a certain range, so the rows in all of
those ranges are candidates, and only they are scored (the idea of LEMP).
Where the ranges hold most of a bucket, the whole bucket is scored at once.
Both ways are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STEPS = 256
LARGEST_ENTRY = 1 << 24
SHARD_ROWS = 8192
BUCKET_ROWS = 1024
ANCHOR_BLOCK = 1024
FOCUS = 3
SELECTIVE = 0.1
_NO_FLOOR, _NO_CEILING = -(1 << 62), 1 << 62


class Bucket:
    """Rows of similar length with their sorted coordinate lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.x = ids, labels, x
        self.longest = float(lengths.max())
        self.unit = x / np.maximum(lengths, 1e-9)[:, None]
        self.order = np.argsort(self.unit, axis=0, kind="stable").T
        # one ascending list for all coordinates: values lie from -1 to 1, four apart per coordinate
        self.sorted = (np.take_along_axis(self.unit.T, self.order, 1) + 4.0 * np.arange(x.shape[1])[:, None]).ravel()

    def candidates(self, unit: np.ndarray, needed: np.ndarray) -> tuple[list[np.ndarray | None], np.ndarray]:
        """Rows that may have a cosine of ``needed`` or more with each anchor; None stands for all rows."""
        focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS]
        at = np.take_along_axis(unit, focus, 1)
        bound = np.clip(needed, 0, 1)[:, None]
        reach = np.sqrt((1 - bound ** 2) * np.maximum(1 - at ** 2, 0)) + 1e-9
        # a cosine of at least 0 < bound: the row's value can't be further than this from bound * at
        low, high = np.clip(at * bound - reach, -1.5, 1.5), np.clip(at * bound + reach, -1.5, 1.5)
        # beyond the anchor's own direction a row may point closer to the coordinate's axis
        low, high = np.where(-at >= bound, -1.5, low), np.where(at >= bound, 1.5, high)
        start = np.searchsorted(self.sorted, low + 4.0 * focus, "left")
        stop = np.searchsorted(self.sorted, high + 4.0 * focus, "right")
        narrow = np.argmin(stop - start, axis=1)
        rows = np.arange(len(unit))
        count = (stop - start)[rows, narrow]
        listed = (needed > 0) & (count < SELECTIVE * len(self.ids))
        found: list[np.ndarray | None] = [None] * len(unit)
        flat = self.order.ravel()
        for i in np.flatnonzero(listed & (needed <= 1 + 1e-9)):
            own = flat[start[i, narrow[i]]:stop[i, narrow[i]]]
            values = self.unit[own][:, focus[i]]
            found[i] = own[((values >= low[i] - 1e-9) & (values <= high[i] + 1e-9)).all(1)]
        return found, needed > 1 + 1e-9


def _exact_kind(x: np.ndarray, y: np.ndarray) -> type:
    """The fastest number type in which inner products of these rows are exact."""
    most = np.sqrt((x.astype(float) ** 2).sum(1).max() * (y.astype(float) ** 2).sum(1).max())
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def best_in_bucket(bucket: Bucket, best: tuple[np.ndarray, ...], asked: dict[str, np.ndarray], k: int,
                   same_label: bool) -> tuple[np.ndarray, ...]:
    """Update ``best`` (question, score, id; the first ``k`` of each question) with a bucket's rows."""
    count = len(asked["anchor"])
    held = np.bincount(best[0], minlength=count)
    worst = np.full(count, _NO_FLOOR)
    full = held[best[0]] >= k
    if full.any():
        np.minimum.at(kth := np.full(count, _NO_CEILING), best[0][full], best[1][full])
        worst = np.where(kth < _NO_CEILING, kth, worst)
    floor = np.maximum(asked["floor"], worst)
    needed = floor / np.maximum(asked["length"] * bucket.longest, 1e-9)
    listed, hopeless = bucket.candidates(asked["unit"], needed)
    whole = np.array([i for i, rows in enumerate(listed) if rows is None and not hopeless[i]], np.int64)
    kind = _exact_kind(asked["x"], bucket.x)
    rows_as_kind = bucket.x.astype(kind)
    found = [best]

    def keep(question: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        fits = ((score >= floor[question]) & (score <= asked["ceiling"][question])
                & (bucket.ids[row] != asked["anchor"][question])
                & ((bucket.labels[row] == asked["label"][question]) == same_label))
        found.append((question[fits], score[fits], bucket.ids[row[fits]]))

    for at in range(0, len(whole), 256):
        part = whole[at:at + 256]
        score = asked["x"][part].astype(kind) @ rows_as_kind.T
        question, row = np.nonzero((score >= floor[part, None]) & (score <= asked["ceiling"][part, None]))
        keep(part[question], row, score[question, row].astype(np.int64))
        found = [_first(found, k)]
    for i, rows in enumerate(listed):
        if rows is not None and len(rows):
            keep(np.full(len(rows), i), rows, (rows_as_kind[rows] @ asked["x"][i].astype(kind)).astype(np.int64))
    return _first(found, k)


def _first(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` of each question: highest score first, ties by smaller id."""
    question, score, row = (np.concatenate([f[i] for f in found]) for i in range(3))
    order = np.lexsort((row, -score, question))
    question, score, row = question[order], score[order], row[order]
    place = np.arange(len(question)) - np.searchsorted(question, question, "left")
    return question[place < k], score[place < k], row[place < k]


def _pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
    dims, shard = key
    x = _matrix(rows["x"], dims.as_py())
    order = np.argsort(-(x.astype(float) ** 2).sum(1), kind="stable")
    ids, labels = (rows[c].to_numpy()[order].astype(np.int64).tobytes() for c in ("id", "label"))
    return pa.table({"dims": pa.array([dims.as_py()], pa.int32()), "shard": pa.array([shard.as_py()], pa.int64()),
                     "ids": pa.array([ids], pa.binary()), "labels": pa.array([labels], pa.binary()),
                     "vectors": pa.array([x[order].tobytes()], pa.binary())})


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.int32).reshape(-1, dims)


def _search(k: int, same_label: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, ids, labels, vectors, questions in zip(*(batch[c] for c in (
                    "dims", "ids", "labels", "vectors", "questions"))):
                x = np.frombuffer(vectors.as_buffer(), np.int32).reshape(-1, dims.as_py())
                ids, labels = (np.frombuffer(b.as_buffer(), np.int64) for b in (ids, labels))
                lengths = np.sqrt((x.astype(float) ** 2).sum(1))
                rows = questions.values
                asked = {c: rows.field(c).to_numpy(zero_copy_only=False)
                         for c in ("anchor", "positive", "label", "floor", "ceiling")}
                asked["x"] = _matrix(rows.field("x"), dims.as_py())
                asked["length"] = np.sqrt((asked["x"].astype(float) ** 2).sum(1))
                asked["unit"] = asked["x"] / np.maximum(asked["length"], 1e-9)[:, None]
                best = tuple(np.empty(0, np.int64) for _ in range(3))
                for at in range(0, len(ids), BUCKET_ROWS):
                    part = slice(at, at + BUCKET_ROWS)
                    best = best_in_bucket(Bucket(ids[part], labels[part], x[part], lengths[part]),
                                          best, asked, k, same_label)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked["anchor"][best[0]]), pa.array(asked["positive"][best[0]]),
                     pa.array(best[2]), pa.array(best[1])], names=["anchor", "positive", "id", "score"])
    return search


@contextmanager
def _few_rows_a_batch(spark: SparkSession) -> Iterator[None]:
    """Hand packed shards to Python a few at a time, so that a worker's memory stays bounded."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "4")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _highest(questions: DataFrame, index: DataFrame, shards: int, k: int, same_label: bool) -> DataFrame:
    """``anchor, positive, rank, id, score``: the first ``k`` rows for every question, over all shards."""
    questions = questions.checkpoint()
    blocks = max(1, -(-questions.count() // ANCHOR_BLOCK))
    packed = (questions.groupBy("dims", F.pmod(F.xxhash64("anchor", "positive"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("anchor", "positive", "label", "floor", "ceiling", "x")).alias("questions"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    with _few_rows_a_batch(questions.sparkSession):
        found = (packed.join(index, ["dims", "shard"])
                 .mapInArrow(_search(k, same_label), "anchor long, positive long, id long, score long").checkpoint())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, vec_id: str = "vec_id",
                        label: str = "label", embedding: str = "embedding",
                        shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Hard negatives of each anchor: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Entries become whole steps of 1/256 and a score is their inner product.  An
    anchor's positives are the highest-scoring other rows of its label; for
    each, the first rows of other labels are returned that score from
    ``least_percent`` to ``most_percent`` of the positive.  Ties go to the
    smaller id; fewer rows give fewer results.

    ``is_anchor`` is a condition on the columns of ``vectors``.  Rows with a
    null id or label, or whose vector is null, empty or holds a null or
    non-finite entry take no part.  Only vectors of one length are compared.
    Of several rows with one id the one of smallest label and vector counts.
    Entries beyond 2**16 count as that.
    """
    step = lambda v: F.floor(v.cast("double") * STEPS)
    bounded = lambda v: F.greatest(F.least(step(v), F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY)).cast("int")
    finite = lambda v: v.isNotNull() & (F.abs(v) < float("inf"))
    rows = (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                           F.col(embedding).alias("v"), is_anchor.alias("is_anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", finite))
            .groupBy("id").agg(F.min(F.struct("label", F.transform("v", bounded).alias("x"), "is_anchor")).alias("row"))
            .select("id", "row.*", F.size("row.x").alias("dims")).checkpoint())
    shards = max(1, -(-rows.count() // shard_rows))
    index = (rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
             .select("dims", "shard", "id", "label", "x").groupBy("dims", "shard")
             .applyInArrow(_pack_shard, "dims int, shard long, ids binary, labels binary, vectors binary").checkpoint())
    anchors = rows.where("is_anchor").select("dims", F.col("id").alias("anchor"), "label", "x")
    near = _highest(anchors.select("*", F.lit(0).cast("long").alias("positive"), F.lit(_NO_FLOOR).alias("floor"),
                                   F.lit(_NO_CEILING).alias("ceiling")), index, shards, positives, True)
    near = near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")).checkpoint()
    # whole-number division; nothing lies in the window of a negative score
    windows = (near.where("positive_score >= 0").join(anchors, "anchor")
               .withColumn("floor", F.expr(f"(positive_score * {least_percent} + 99) div 100"))
               .withColumn("ceiling", F.expr(f"positive_score * {most_percent} div 100")))
    hard = _highest(windows, index, shards, negatives, False)
    return (hard.join(near, ["anchor", "positive"])
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
