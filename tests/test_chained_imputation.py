"""Chained imputation and pooled means on rows made up for the tests."""

import numpy as np
import pandas as pd
import pytest

from incomelens.operators.impute import impute_chained
from incomelens.plans.income import pooled_imputed_means, pooled_means


@pytest.fixture(scope="module")
def holes():
    """b follows a, c follows b; half of b and c is missing, often together."""
    rng = np.random.default_rng(3)
    a = rng.uniform(0, 100, 800)
    b = 2 * a + rng.normal(size=800)
    c = -b + rng.normal(size=800)
    rows = pd.DataFrame({"id": range(800), "a": a, "b": b, "c": c, "e": np.nan})
    rows.loc[rows["id"] % 2 == 0, "b"] = np.nan
    rows.loc[rows["id"] % 4 < 2, "c"] = np.nan
    return rows


def test_later_columns_use_values_filled_in_the_same_sweep(spark, holes):
    df = spark.createDataFrame(holes)
    got = impute_chained(df, ["id"], ["b", "c", "e"], ["a"], copies=3, sweeps=1).toPandas()
    assert len(got) == 2400 and got["e"].isna().all()
    # after one sweep c already fits b where both were filled: b was filled before it
    both = got[got["id"] % 4 == 0]
    assert np.corrcoef(both["b"], both["c"])[0, 1] < -0.99
    for copy, part in got.groupby("imputation"):
        part = part.sort_values("id")
        for column in ("b", "c"):
            known = holes[column].notna().to_numpy()
            assert (part[column].to_numpy()[known] == holes[column][known]).all()
            assert set(part[column]) <= set(holes[column].dropna())
    assert got.groupby("id")["b"].nunique().max() > 1  # the copies differ


def test_nothing_to_fill_or_to_fill_from(spark):
    df = spark.createDataFrame([(1, 5, None), (2, None, None)], "id int, a int, b int")
    got = impute_chained(df, ["id"], ["a", "b"], [], copies=2).collect()
    assert sorted((r.imputation, r.id, r.a, r.b) for r in got) == [(1, 1, 5, None), (1, 2, 5, None), (2, 1, 5, None), (2, 2, 5, None)]
    assert impute_chained(df.limit(0), ["id"], ["a"], ["b"]).collect() == []


def test_pooled_means_follow_the_formulas(spark):
    w, x = np.array([1.0, 2.0, 3.0]), np.array([[1.0, 2.0, 6.0], [1.0, 5.0, 6.0]])
    df = spark.createDataFrame([(c + 1, float(w[i]), float(x[c, i])) for c in range(2) for i in range(3)],
                               "imputation int, w double, x double")
    got = pooled_means(df, ["x"], "w", 2).first()
    means = x @ w / 6
    within = np.mean([1.5 * ((w * (x[c] - means[c])) ** 2).sum() / 36 for c in range(2)])
    between = means.var(ddof=1)
    assert (got.n, got.estimate) == (3, pytest.approx(means.mean()))
    assert (got.var_within, got.var_between) == (pytest.approx(within), pytest.approx(between))
    assert got.std_error == pytest.approx(np.sqrt(within + 1.5 * between))


def test_pooled_means_of_the_survey(spark, sf_dir):
    got = pooled_imputed_means(spark, sf_dir, copies=2, sweeps=1).toPandas().set_index("column_name")
    assert len(got) == 7 and got["n"].nunique() == 1
    assert (got.loc[got["n_missing"] == 0, "var_between"] == 0).all() and not got["estimate"].isna().any()
    some = got[(got["n_missing"] > 0) & (got["n_missing"] < 0.8 * got["n"])]
    assert (some["std_error"] ** 2 >= some["var_within"]).all()
