"""Forests that draw rows by weight, and bundles, on rows made up for the tests."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from incomelens.operators.split import stratified_split
from incomelens.plans import forest_studies
from incomelens.sources.bundles import IncompleteBundle, read_bundle, save_bundle


def _people(spark, changed: dict[int, float] | None = None):
    rng = np.random.default_rng(9)
    a, b, c = rng.uniform(0, 10, (3, 600))
    y = 4 * a + rng.normal(size=600)
    y[300:] = -3 * b[300:]
    for i, value in (changed or {}).items():
        y[i] = value
    return spark.createDataFrame(pd.DataFrame({
        "g": np.repeat(["AA", "BB"], 300), "id": range(600), "a": a, "b": b, "c": c, "y": y,
        "w": np.where(np.arange(600) % 3 == 0, 6.0, 1.0)})).repartition(4)


@pytest.fixture(scope="module")
def people(spark):
    return _people(spark).checkpoint()


def test_an_unfinished_bundle_is_not_read(spark, people, tmp_path):
    rows = people.select(F.col("g").alias("model"), "id")
    with pytest.raises(IncompleteBundle):
        read_bundle(spark, str(tmp_path / "none"), "rows")
    rows.write.partitionBy("model").parquet(str(tmp_path / "half" / "rows"))  # the run stopped before its manifest
    with pytest.raises(IncompleteBundle):
        read_bundle(spark, str(tmp_path / "half"), "rows")
    save_bundle(spark, str(tmp_path / "whole"), {"rows": rows}, {})
    assert read_bundle(spark, str(tmp_path / "whole"), "rows").count() == 600
    os.rename(tmp_path / "whole" / "rows" / "model=AA", tmp_path / "AA")  # a part is lost
    with pytest.raises(IncompleteBundle):
        read_bundle(spark, str(tmp_path / "whole"), "rows")


@pytest.mark.parametrize("rows", [5, 9, 16, 100])
def test_few_rows_also_leave_some_to_test_with(spark, rows):
    df = spark.range(rows).select("id", F.col("id").cast("double").alias("y"), F.lit("A").alias("g"))
    trained = stratified_split(df, "y", ["id"], groups=["g"]).where("is_train").count()
    assert 0.7 * rows <= trained < rows


def test_effects_and_unseen_predictions_stay_within_the_wages(spark, sf_dir):
    rows = forest_studies.wage_earners(spark, sf_dir, "AT", 2017).toPandas()
    effects = forest_studies.wage_effects(spark, sf_dir).toPandas()
    assert effects["predicted"].between(rows["actual"].min(), rows["actual"].max()).all()
    assert (effects.groupby("variable")["persons"].sum() == len(rows)).all()
    assert set(effects.loc[effects["variable"] == "Hours", "value"]) == set(rows["Hours"])


def test_reloaded_income_forests_predict_the_same(spark, sf_dir):
    got = forest_studies.income_study_bundle(spark, sf_dir).toPandas()
    assert set(got["model"]) == {"Y_netto_kombi", "Y_netto", "Y_brutto"}
    assert np.allclose(got["predicted"], got["reloaded"], rtol=1e-12)
    assert not got["is_train"].all()
