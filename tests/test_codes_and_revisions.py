"""Large codebooks, corrections by later deliveries and text numbers, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from incomelens.functions.columns import lenient_double
from incomelens.layout import SurveyFile
from incomelens.operators.codebook import count_answers, label_counts
from incomelens.operators.revisions import column_revisions


def test_a_codebook_of_a_hundred_thousand_entries(spark):
    book = spark.range(100_000).select(
        F.lit("big").alias("codebook"), F.lit("a").alias("variable"), F.col("id").cast("string").alias("code"),
        F.col("id").cast("int").alias("ord"), F.concat(F.lit("label "), F.floor(F.col("id") / 2)).alias("label"))
    rows = spark.createDataFrame([("x", 99_998, 1.0), ("x", 99_999, 2.0), ("x", 5, 4.0), ("y", 4, 8.0), ("y", -1, 16.0),
                                  ("y", None, 32.0)], "g string, a int, w double")
    got = label_counts(count_answers(rows, ["a"], ["g"], "w"), book, "big", ["g"])
    assert sorted(map(tuple, got.collect())) == [
        ("x", "a", "label 2", 4, 1, 4.0), ("x", "a", "label 49999", 99_998, 2, 3.0), ("y", "a", "label 2", 4, 1, 8.0)]


def test_revisions_compare_each_delivery_with_the_one_before(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [("AT", 2017, 1, day(1), 1.0, "a"), ("AT", 2017, 1, day(2), 3.0, "a "), ("AT", 2017, 1, day(2), 3.0, "a "),
            ("AT", 2017, 1, day(5), float("nan"), "a "), ("AT", 2017, 2, day(3), None, None),
            ("AT", 2017, 2, day(4), float("nan"), "b"), ("DE", 2017, 2, day(9), 7.0, "c")]
    df = spark.createDataFrame(rows, "c string, y int, id int, loaded_at timestamp, x double, t string")
    got = column_revisions(df, SurveyFile("made_up", "c", "y", "id"))
    assert sorted(map(tuple, got.collect())) == [("t", 3, 2, 1, 0, None), ("x", 3, 2, 0, 1, 2.0)]


def test_revisions_of_rows_without_key_or_delivery_time(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [(None, 2017, 1, None, 1.0), (None, 2017, 1, None, 1.0), (None, 2017, 1, day(2), 4.0), ("AT", None, None, day(1), None),
            ("AT", None, None, day(3), 2.0), ("AT", None, None, day(3), 2.0), ("AT", 2017, None, day(4), 9.0)]
    df = spark.createDataFrame(rows, "c string, y int, id int, loaded_at timestamp, x double")
    survey = SurveyFile("made_up", "c", "y", "id")
    assert [tuple(r) for r in column_revisions(df, survey).collect()] == [("x", 2, 2, 1, 0, 3.0)]
    assert [tuple(r) for r in column_revisions(df.limit(0), survey).collect()] == [("x", 0, 0, 0, 0, None)]


def test_revisions_shuffle_a_file_once(spark):
    df = spark.createDataFrame([], "c string, y int, id int, loaded_at timestamp, x double, t string")
    found = column_revisions(df, SurveyFile("made_up", "c", "y", "id"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_numbers_in_any_white_space(spark):
    texts = ["\t12.5\n", " 1e3 ", "1 2", "", None, "NaN", "\r\n-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lenient_double("t")).collect()] == [12.5, 1000.0, None, None, None, None, -7.0]
