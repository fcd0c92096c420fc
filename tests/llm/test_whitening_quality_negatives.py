"""Whitening, hard negatives and quality scores on made-up vectors and texts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from incomelens.llm.hard_negatives import mine_hard_negatives
from incomelens.llm.quality import describe_texts, score_quality, text_statistics, train_quality_model
from incomelens.llm.whitening import refine_eigenvectors, whiten

ODD = [(9000, None), (9002, [math.nan] + [1.0] * 11), (9003, [None] + [1.0] * 11), (9004, [math.inf] + [1.0] * 11),
       (9005, []), (9006, [1.0, 2.0])]


def test_refined_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    values = np.array([5, 5, 5 - 1e-9, 3, 3, 3, 2, 1, 1 - 1e-7, 1e-3, 0, 0])
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    rough = np.linalg.eigh(matrix.astype(np.float32))[1]
    found, vectors = refine_eigenvectors(matrix, rough)
    assert np.abs(found - values).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-17
    assert np.abs(vectors.T @ matrix @ vectors - np.diag(found)).max() < 1e-15


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12))
    vectors[:, 3] = 0.5  # no variance
    vectors[:, 5] = vectors[:, 4]  # one direction without variance
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist())]  # a repeated row
    df = spark.createDataFrame([(*r, 1) for r in rows + ODD], "vec_id long, embedding array<double>, component int")
    got = whiten(df.repartition(5)).toPandas()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    count = len(x)
    assert len(got) == count * 12 and set(got["n"]) == {count} and got["identity_error"].max() < 1e-10
    exact = {i: int(((count * v - x.sum(0)) ** 2).sum()) for (i, _), v in zip(rows, x)}
    assert all(exact[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    for component in range(1, 11):
        part = got[got["component"] == component].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x[:700] - x.mean(0)) @ basis[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(want[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * want, atol=1e-7)
        assert np.allclose(part["explained"], values[component - 1] / values.sum(), rtol=1e-9)
    assert (got.loc[got["component"] > 10, "whitened"] == 0).all()


@pytest.mark.parametrize("rows", [0, 1])
def test_whitening_of_next_to_nothing(spark, rows):
    df = spark.createDataFrame([(1, [0.5, 0.25])], "vec_id long, embedding array<float>").limit(rows)
    got = whiten(df).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in got] == [(1, 0, 0.0, 0.0), (2, 0, 0.0, 0.0)][:2 * rows]


@pytest.mark.parametrize("stretched", [False, True])
def test_hard_negatives_against_brute_force(spark, stretched):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 12))
    x = centres[rng.integers(0, 9, 1500)] + 0.2 * rng.normal(size=(1500, 12))
    if stretched:  # lengths of every size, so that short vectors are ruled out
        x *= np.exp(2 * rng.normal(size=(1500, 1)))
    x[200:400] = x[200]  # made-up copies: ties
    label = rng.integers(0, 3, 1500)
    label[7] = 77  # a label of its own
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, label))]
    odd = [(i, v, 1) for i, v in ODD] + [(9010, [1.0] * 12, None), (None, [1.0] * 12, 1), rows[5]]
    df = spark.createDataFrame([(*r, 2) for r in rows + odd],
                               "vec_id long, embedding array<double>, label int, shard int")
    got = sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 50 == 0, shard_rows=600).collect()))
    steps = np.floor(256 * x).astype(int)
    want = []
    for a in range(0, 1500, 50):
        score = steps @ steps[a]
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != a]
        for p in [i for i in order if label[i] == label[a]][:5]:
            hard = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(hard[:3], 1)]
    assert want and got == sorted(want)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).collect() == []


def _text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 120))]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)  # made-up texts: shouted ones are bad
    rows = [(i, _text(rng, i % 5 > 0), int(i % 5 > 0), 0.5) for i in range(1000)]
    odd = [(2000, None, 1, 0.5), (2001, "", None, 0.5), (2002, " \n\t", 0, 0.5), (2003, "wort " * 200_000, None, 0.5),
           (2004, "x", 7, 0.5), rows[1]]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int, score double")
    texts = describe_texts(df)
    model = train_quality_model(texts.join(df.select("doc_id", "quality").distinct(), "doc_id").where("doc_id % 2 = 0"))
    got = score_quality(texts, model).collect()
    assert len(got) == len(rows + odd) and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    assert score[2000] == score[2001] == score[2002]
    right = [(score[i] >= 0.7) == (i % 5 > 0) for i in range(1, 1000, 2)]
    assert np.mean(right) > 0.98


def test_quality_with_one_label_or_none(spark):
    df = spark.createDataFrame([(1, "some text", 1), (2, None, None)], "doc_id long, text string, quality int")
    texts = describe_texts(df)
    labelled = texts.join(df.select("doc_id", "quality"), "doc_id")
    assert {r.score > 0.9 for r in score_quality(texts, train_quality_model(labelled)).collect()} == {True}
    none = train_quality_model(labelled.where("quality is null"))
    assert [round(r.score, 1) for r in score_quality(texts, none).collect()] == [0.5, 0.5]
    assert score_quality(texts.limit(0), none).collect() == []


def test_statistics_read_the_whole_text():
    assert (text_statistics("word " * 50_000) != text_statistics("word " * 50_000 + "OTHER")).any()
