"""Missing-value profiles, column pruning, delivery checks and inferred levels, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incomelens.layout import PERSON_QUEST
from incomelens.operators import quality
from incomelens.operators.codebook import infer_levels
from incomelens.plans.quality import assert_no_conflicting_deliveries, delivered_rows, validate_deliveries

DAY = [dt.datetime(2026, 1, d) for d in range(1, 4)]


def test_columns_are_pruned_from_exactly_eighty_percent_missing(spark):
    rows = [(i, 1.0 if i < 2 else None, 1.0 if i < 3 else None, None, None) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, at_limit double, below double, empty double, pb040 double")
    assert quality.drop_sparse_columns(df, 0.8, ("pb040",))[1] == ["id", "below", "pb040"]
    assert quality.drop_empty_columns(df)[1] == ["id", "at_limit", "below"]
    shares = {r.column_name: (r.n_null, r.frac) for r in quality.null_counts(df).collect()}
    assert shares == {"id": (0, 0.0), "at_limit": (8, 0.8), "below": (7, 0.7), "empty": (10, 1.0), "pb040": (10, 1.0)}


def test_levels_follow_code_points_whatever_their_number(spark):
    few = spark.createDataFrame([("b",), ("B",), (None,), ("é",), ("b",), ("a",)], "x string")
    assert {r.x: r.level for r in infer_levels(few, "x").collect()} == {"B": 1, "a": 2, "b": 3, "é": 4}
    many = spark.range(150_000).select(F.format_string("%06d", "id").alias("x"))
    assert infer_levels(many, "x").where(F.col("level") != F.col("x").cast("int") + 1).count() == 0
    assert infer_levels(many, "x").count() == 150_000


def test_deliveries_are_checked_against_each_other(spark, tmp_path):
    tables = {
        "pers_quest": ("pb020 string, pb010 int, pb030 long, px030 long, pb040 double, loaded_at timestamp", [
            ("AT", 2017, 1, 1, 1.0, DAY[0]), ("AT", 2017, 1, 1, 1.0, DAY[0]), ("AT", 2017, 1, 1, None, DAY[1]),
            ("AT", 2017, 2, 9, 1.0, DAY[0]), ("AT", 2017, 3, 1, 2.0, DAY[0])]),
        "pers_register": ("rb020 string, rb010 int, rb030 long, rb220 long, rb230 long, rb050 double, loaded_at timestamp", [
            ("AT", 2017, 1, 2, None, 1.0, DAY[0]), ("AT", 2017, 2, None, 8, None, DAY[0])]),
        "hh_quest": ("hb020 string, hb010 int, hb030 long, loaded_at timestamp", [("AT", 2017, 1, DAY[0])]),
        "hh_register": ("db020 string, db010 int, db030 long, db090 double, loaded_at timestamp", [
            ("AT", 2017, 1, 1.0, DAY[0]), ("AT", 2017, 1, 1.0, DAY[2])]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.file, r.rule): (r.n_rows, r.n_bad) for r in validate_deliveries(spark, str(tmp_path)).collect()}
    assert got == {
        ("pers_quest", "exact_repeats"): (5, 1), ("pers_quest", "redeliveries"): (5, 1),
        ("pers_register", "exact_repeats"): (2, 0), ("pers_register", "redeliveries"): (2, 0),
        ("hh_quest", "exact_repeats"): (1, 0), ("hh_quest", "redeliveries"): (1, 0),
        ("hh_register", "exact_repeats"): (2, 0), ("hh_register", "redeliveries"): (2, 1),
        ("pers_quest", "person_without_register"): (3, 1), ("pers_quest", "household_without_register"): (3, 1),
        ("pers_register", "parent_missing"): (2, 1), ("pers_quest", "weight_missing"): (3, 1),
        ("pers_register", "weight_missing"): (2, 1), ("hh_register", "weight_missing"): (1, 0)}


def test_conflicting_deliveries_stop_the_check(spark):
    rows = [("AT", 2017, 1, 1.0, None, DAY[0]), ("AT", 2017, 1, None, 1.0, DAY[0])]  # the value moved to another column
    df = spark.createDataFrame(rows, "pb020 string, pb010 int, pb030 long, a double, b double, loaded_at timestamp")
    with pytest.raises(RuntimeError):
        assert_no_conflicting_deliveries(delivered_rows(df, PERSON_QUEST), PERSON_QUEST)
