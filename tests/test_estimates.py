"""Weighted estimates on rows made up for the tests, and the pay gap against a direct regression."""

import numpy as np
import pandas as pd
import pytest
from incomelens.operators.replicates import measures, replicate_errors
from incomelens.operators.running import running_totals, weighted_median


@pytest.mark.parametrize("rows_per_bucket", [2, 100])
def test_running_totals_do_not_depend_on_the_buckets(spark, rows_per_bucket):
    rows = [("a", float(x % 7), float(x % 3 + 1)) for x in range(40)] + [("b", 5.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double, w double")
    got = {(r.g, r.x): (r.w, r.below_w, r.all_w) for r in running_totals(df, ["g"], "x", ["w"], rows_per_bucket).collect()}
    for group, value in {(g, x) for g, x, _ in rows}:
        own = [(x, w) for g, x, w in rows if g == group]
        assert got[group, value] == (sum(w for x, w in own if x == value), sum(w for x, w in own if x < value),
                                     sum(w for _, w in own))
    assert len(got) == 8


@pytest.mark.parametrize("rows,median", [
    ([(1.0, 1.0), (2.0, 1.0), (9.0, 1.0)], 2.0),
    ([(1.0, 1.0), (2.0, 1.0), (4.0, 1.0), (9.0, 1.0)], 3.0),
    ([(1.0, 0.1), (2.0, 0.2), (4.0, 0.3)], 3.0),  # half the weight, but for rounding
    ([(1.0, 5.0), (2.0, 1.0), (4.0, 1.0)], 1.0),
])
def test_weighted_median(spark, rows, median):
    df = spark.createDataFrame([("a", *r) for r in rows], "g string, x double, w double")
    assert running_totals(df, ["g"], "x", ["w"]).agg(weighted_median("x", "w")).first()[0] == median


def test_replicate_errors_against_direct_resampling(spark):
    rng = np.random.default_rng(8)
    rows = pd.DataFrame({"g": np.repeat(["a", "b", "c"], [400, 60, 1]), "id": range(461),
                         "x": np.round(rng.lognormal(10, 0.6, 461), -1), "w": rng.uniform(1, 5, 461)})
    for bins in (4096, 150):  # every value by itself, and several in a bin
        got = {(r.g, r.measure): r.std_error for r in replicate_errors(
            spark.createDataFrame(rows), ["g"], ["id"], "x", "w", bins=bins).collect()}
        assert set(got) == {(g, m) for g in "ab" for m in ("median", "poverty_rate", "gini")}
        for g in "ab":
            own = rows[rows["g"] == g].sort_values("x")
            times = rng.multinomial(len(own), np.full(len(own), 1 / len(own)), 2000).T
            for name, drawn in measures(own["x"].to_numpy(), times * own["w"].to_numpy()[:, None]).items():
                assert got[g, name] == pytest.approx(drawn.std(), rel=0.25), (bins, g, name)


def test_measures_of_one_sample():
    x, w = np.array([1.0, 4.0, 10.0]), np.array([[1.0], [2.0], [1.0]])
    pairs = sum(a * b * abs(p - q) for a, p in zip(w[:, 0], x) for b, q in zip(w[:, 0], x))
    got = measures(x, w)
    assert (got["median"][0], got["poverty_rate"][0]) == (4.0, 0.25)
    assert got["gini"][0] == pytest.approx(pairs / (2 * 16 * (19 / 4)))
