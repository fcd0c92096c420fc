"""Splits, folds, permutations, donor search, imputation and forests on small built frames."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from incomelens.operators.impute import impute_pmm, nearest_donor_values
from incomelens.operators.split import assign_folds, stratified_split
from incomelens.plans import income, models


@pytest.fixture(scope="module")
def people(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1200):
        x = rnd.uniform(0, 10)
        z = rnd.uniform(0, 10)
        group = "AA" if i % 3 else "BB"
        # Rows with small x share one target value: ties at a quartile cut.
        y = 5.0 if x < 3 else 3 * x + rnd.gauss(0, 0.5)
        rows.append((group, i, x, z, y, 1.0 + (i % 4)))
    return spark.createDataFrame(rows, "grp string, id long, x double, z double, y double, w double")


def test_split_keeps_every_row_and_share_per_quartile(people):
    out = stratified_split(people, "y", ["id"], 0.8, seed=3, block_rows=300).toPandas()
    assert len(out) == 1200 and out["id"].is_unique
    for _, part in out.groupby("quartile"):
        share = part["is_train"].mean()
        assert abs(share - 0.8) < 0.02
    again = stratified_split(people, "y", ["id"], 0.8, seed=3, block_rows=300).toPandas()
    assert out.sort_values("id")["is_train"].tolist() == again.sort_values("id")["is_train"].tolist()


def test_folds_are_balanced(people):
    out = assign_folds(people, ["id"], k=5, block_rows=250).toPandas()
    sizes = out["fold"].value_counts()
    assert set(sizes.index) == {1, 2, 3, 4, 5}
    assert sizes.max() - sizes.min() <= math.ceil(1200 / 250)


def test_nearest_donor_is_among_k_closest(spark, people):
    rows = people.withColumn("donor", F.col("id") % 4 != 0)
    got = nearest_donor_values(rows, ["grp"], ["id"], "x", "z", "donor", k=3, seed=5).toPandas()
    src = rows.toPandas()
    assert len(got) == (~src["donor"]).sum()
    for rec in got.itertuples():
        me = src[src["id"] == rec.id].iloc[0]
        donors = src[src["donor"] & (src["grp"] == me["grp"])].copy()
        donors["d"] = (donors["x"] - me["x"]).abs()
        cut = donors.nsmallest(3, "d")["d"].max()
        allowed = set(donors[donors["d"] <= cut]["z"])
        assert rec.donor_value in allowed


def test_nearest_donor_over_score_buckets(spark, people):
    rows = people.withColumn("donor", F.col("id") % 5 != 0)
    got = nearest_donor_values(rows, [], ["id"], "x", "z", "donor", k=2, block_rows=200).toPandas()
    assert got["donor_value"].notna().all()
    assert set(got["donor_value"]) <= set(rows.where("donor").toPandas()["z"])


def test_donors_are_near_for_any_block_size(spark):
    # recipients above 100 are far from most blocks' donors
    rows = spark.range(400).select("id", F.col("id").cast("double").alias("x"), F.col("id").alias("z"), (F.col("id") < 100).alias("donor"))
    for size in (20, 100, 1000):
        got = nearest_donor_values(rows, [], ["id"], "x", "z", "donor", k=5, block_rows=size).toPandas()
        assert len(got) == 300 and set(got["donor_value"]) <= {95, 96, 97, 98, 99}


def test_donor_search_pairs_no_rows(spark, capsys):
    rows = spark.range(100).select("id", F.col("id").cast("double").alias("x"), F.col("id").alias("z"), (F.col("id") % 2 == 0).alias("donor"))
    nearest_donor_values(rows, [], ["id"], "x", "z", "donor").explain()
    plan = capsys.readouterr().out
    assert "Arrow" in plan and "Join" not in plan


def test_pmm_fills_many_columns(spark):
    rows = spark.range(600).select("id", (F.col("id") % 50).cast("double").alias("x"), *[
        F.when((F.col("id") + c) % 9 != 0, F.col("id") % 50 * (c + 1)).alias(f"c{c}") for c in range(7)])
    names = [f"c{c}" for c in range(7)]
    before = rows.toPandas().sort_values("id")
    after = impute_pmm(rows, ["id"], names, ["x"]).toPandas().sort_values("id")
    for c, name in enumerate(names):
        known = before[name].notna().to_numpy()
        assert (after[name].to_numpy()[known] == before[name].to_numpy()[known]).all()
        assert set(after[name]) <= set(before[name].dropna())
        assert (after[name] - after["x"] * (c + 1)).abs().max() <= 5 * (c + 1)


def test_pmm_fills_from_observed_values_only(spark, people):
    holes = people.withColumn("z", F.when(F.col("id") % 7 == 0, None).otherwise(F.col("z")))
    out = impute_pmm(holes, ["id"], ["z"], ["x"], sweeps=2).toPandas().sort_values("id")
    src = holes.toPandas().sort_values("id")
    assert out["z"].notna().all()
    known = src["z"].notna().values
    assert (out["z"].values[known] == src["z"].values[known]).all()
    assert set(out["z"]) <= set(src["z"].dropna())


def test_comparison_of_filled_and_observed_values(spark):
    before = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, None, 5), (4, None, 5)], "id int, a int, b int")
    after = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, 2, 5), (4, 2, 5)], "id int, a int, b int")
    got = {r.column_name: tuple(r)[1:] for r in income.compare_filled(before, after, ["id"], ["a", "b"]).collect()}
    assert got == {"a": (4, 2, 2, 0.5, 1.5, 2.0, 0.5), "b": (4, 0, 0, 0.0, 5.0, None, None)}


def test_saved_forest_scores_later_years(spark, sf_dir):
    got = models.saved_model_scoring(spark, sf_dir).toPandas()
    assert len(got) and (got["pb010"] > 2017).all() and (got["pb020"] == "AT").all()
    assert got["predicted"].notna().all() and (got["predicted"] > 0).all()


def test_forest_summary_counts_whole_trees(spark, sf_dir):
    for row in models.forest_summary(spark, sf_dir).collect():
        assert row.trees == 500 and (row.total_nodes - row.trees) % 2 == 0 and row.max_depth > 0
