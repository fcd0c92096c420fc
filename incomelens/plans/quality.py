"""Data-quality jobs: missing-value profiles, column pruning, delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_missing
from ..layout import (FATHER_ID, HOUSEHOLD_REGISTER, MOTHER_ID, PERSON_HOUSEHOLD, PERSON_QUEST,
                      PERSON_REGISTER, SURVEY_FILES)
from ..operators import quality
from ..operators.current import current
from ..operators.linking import salted_key
from ..operators.revisions import column_revisions
from ..session import output_dir
from ..sources.tables import read_survey, read_table, write_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fraction of every questionnaire column (all rows, repeats count)."""
    return quality.null_profile(read_table(spark, data_dir, "pers_quest"))


def null_profile_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fraction of every questionnaire column within every country."""
    prof = quality.null_counts(read_table(spark, data_dir, "pers_quest"), ["pb020"])
    return prof.select("pb020", "column_name", "n", "n_null", "frac")


def null_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey file: complete, to-impute, sparse and empty column counts."""
    out = None
    for s in SURVEY_FILES:
        part = quality.classify_profile(quality.null_counts(read_table(spark, data_dir, s.table))) \
                      .select(F.lit(s.table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def _kept_table(spark: SparkSession, kept: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(kept)],
                                 "column_name string, position int")


def drop_empty_columns(spark: SparkSession, data_dir: str, country: str = "AT") -> DataFrame:
    """Columns kept after dropping those missing in every row of one country.

    The pruned data set is written; the returned frame lists the kept columns.
    """
    df = read_survey(spark, data_dir, PERSON_QUEST, country=country)
    pruned, kept = quality.drop_empty_columns(df)
    write_table(pruned, output_dir(spark, "drop_empty_columns") + "/data")
    return _kept_table(spark, kept)


# Targets and weight are never pruned, however sparse.
PROTECTED = ("py010n", "py010g", "pb040")


def drop_sparse_columns(spark: SparkSession, data_dir: str, country: str = "AT",
                        threshold: float = 0.8) -> DataFrame:
    """Columns kept after dropping those at least ``threshold`` missing (targets, weight exempt)."""
    df = read_survey(spark, data_dir, PERSON_QUEST, country=country)
    pruned, kept = quality.drop_sparse_columns(df, threshold, PROTECTED)
    write_table(pruned, output_dir(spark, "drop_sparse_columns") + "/data")
    return _kept_table(spark, kept)


def _rule(file: str, rule: str, df: DataFrame, bad: F.Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.coalesce(F.sum(bad.cast("long")), F.lit(0)).alias("n_bad")) \
             .select(F.lit(file).alias("file"), F.lit(rule).alias("rule"), "n_rows", "n_bad")


def delivered_rows(df: DataFrame, survey) -> DataFrame:
    """Per key and delivery time: rows ``n``, and whether they differ (``clash``); stored once for all rules."""
    row = F.xxhash64(*df.columns, F.array(*[F.col(c).isNull() for c in df.columns]))
    return df.groupBy(*survey.key, survey.delivered).agg(
        F.count("*").alias("n"), (F.min(row) != F.max(row)).alias("clash")).checkpoint()


def assert_no_conflicting_deliveries(rows: DataFrame, survey) -> None:
    """Fail when one key is delivered twice at the same time with different rows."""
    if clash := rows.where("clash").first():
        raise RuntimeError(f"{survey.table}: key delivered twice at {clash[survey.delivered]} "
                           "with different rows")


def _raw_rules(rows: DataFrame, survey) -> DataFrame:
    """exact_repeats and redeliveries of a file without conflicting deliveries."""
    per_key = rows.groupBy(*survey.key).agg(F.count("*").alias("times"), F.sum("n").alias("n"))
    counts = per_key.agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.col("n") - F.col("times")), F.lit(0)).alias("repeats"),
                         F.count_if(F.col("times") > 1).alias("again"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(survey.table).alias("file"), F.lit(rule).alias("rule"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                 F.col(bad).alias("n_bad")) for rule, bad in (("exact_repeats", "repeats"), ("redeliveries", "again"))])))


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per (file, rule): repeats, re-deliveries, broken links, missing weights.

    The report is written; the run fails when a key is delivered twice at
    the same time with different rows.
    """
    parts: list[DataFrame] = []
    for s in SURVEY_FILES:
        rows = delivered_rows(read_table(spark, data_dir, s.table), s)
        assert_no_conflicting_deliveries(rows, s)
        parts.append(_raw_rules(rows, s))
    cur = {s.table: current(read_table(spark, data_dir, s.table).select(*s.key, s.delivered, *cols), s).checkpoint()
           for s, cols in ((PERSON_QUEST, [PERSON_HOUSEHOLD, "pb040"]), (HOUSEHOLD_REGISTER, ["db090"]),
                           (PERSON_REGISTER, [FATHER_ID, MOTHER_ID, "rb050"]))}
    pq, pr = cur[PERSON_QUEST.table], cur[PERSON_REGISTER.table]
    hr = cur[HOUSEHOLD_REGISTER.table]
    reg_keys = pr.select(*[F.col(k).alias(q) for k, q in zip(PERSON_REGISTER.key, PERSON_QUEST.key)]) \
                 .withColumn("_hit", F.lit(True))
    p_link = pq.select(*PERSON_QUEST.key).join(reg_keys, PERSON_QUEST.key, "left")
    parts.append(_rule(PERSON_QUEST.table, "person_without_register", p_link, F.col("_hit").isNull()))
    hh_keys = hr.select(F.col("db020").alias("pb020"), F.col("db010").alias("pb010"),
                        F.col("db030").alias(PERSON_HOUSEHOLD)).withColumn("_hit", F.lit(True))
    h_link = pq.select("pb020", "pb010", PERSON_HOUSEHOLD).join(
        hh_keys, ["pb020", "pb010", PERSON_HOUSEHOLD], "left")
    parts.append(_rule(PERSON_QUEST.table, "household_without_register", h_link,
                       F.col("_hit").isNull()))
    ids = pr.select(*PERSON_REGISTER.key).withColumn("_hit", F.lit(True))
    linked = pr.select(*PERSON_REGISTER.key, FATHER_ID, MOTHER_ID)
    for role, col in (("f", FATHER_ID), ("m", MOTHER_ID)):
        key = f"_{role}"
        linked = linked.withColumn(key, salted_key(col, PERSON_REGISTER.key))
        found = ids.select(F.col("rb020"), F.col("rb010"), F.col("rb030").alias(key),
                           F.col("_hit").alias(f"_hit{role}"))
        linked = linked.join(found, ["rb020", "rb010", key], "left")
    orphan = ((F.col(FATHER_ID).isNotNull() & F.col("_hitf").isNull())
              | (F.col(MOTHER_ID).isNotNull() & F.col("_hitm").isNull()))
    parts.append(_rule(PERSON_REGISTER.table, "parent_missing", linked, orphan))
    for survey, col in ((PERSON_QUEST, "pb040"), (PERSON_REGISTER, "rb050"),
                        (HOUSEHOLD_REGISTER, "db090")):
        frame = cur[survey.table]
        dtype = frame.schema[col].dataType
        parts.append(_rule(survey.table, "weight_missing", frame, is_missing(col, dtype)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    report_path = output_dir(spark, "validate_deliveries") + "/report"
    write_table(out.coalesce(1), report_path)
    return spark.read.parquet(report_path)


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the four survey files later deliveries corrected, how often and in which direction."""
    out = None
    for s in SURVEY_FILES:
        part = column_revisions(read_table(spark, data_dir, s.table), s).select(F.lit(s.table).alias("file"), "*")
        out = part if out is None else out.unionByName(part)
    return out
