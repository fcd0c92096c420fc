"""Loaders shared by the jobs: current rows of each survey file, derived weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import first_known, lenient_double
from ..layout import PERSON_QUEST, PERSON_REGISTER, SurveyFile
from ..operators.current import current
from ..sources.tables import read_survey, read_table


def current_survey(spark: SparkSession, data_dir: str, survey: SurveyFile,
                   country: str | None = None, year: int | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Latest delivery per key of a survey file, optionally one country/year.

    ``columns`` limits the read to the key, delivery time and those columns
    (the ones present), so the scan reads nothing else.
    """
    df = read_survey(spark, data_dir, survey, country, year)
    if columns is not None:
        keep = list(dict.fromkeys(survey.key + [survey.delivered]
                                  + [c for c in columns if c in df.columns]))
        df = df.select(*keep)
    return current(df, survey)


def codebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "codebook_entries")


def person_weight(pb040: str = "pb040", rb050: str = "rb050") -> Column:
    """Person weight: questionnaire weight, else register weight."""
    return first_known(pb040, rb050)


def selected_weight(pb060: str = "pb060", pb040: str = "pb040", rb050: str = "rb050") -> Column:
    """Selected-respondent weight: the text weight read leniently, else the person weight."""
    return F.coalesce(lenient_double(pb060), first_known(pb040, rb050))


def persons_with_register(spark: SparkSession, data_dir: str, quest_cols: list[str],
                          register_cols: list[str], country: str | None = None,
                          year: int | None = None) -> DataFrame:
    """Current questionnaire persons with columns of their current register row."""
    from ..operators.linking import link_register
    pq = current_survey(spark, data_dir, PERSON_QUEST, country, year, quest_cols)
    pr = current_survey(spark, data_dir, PERSON_REGISTER, country, year, register_cols)
    return link_register(pq.select(*PERSON_QUEST.key, *[c for c in quest_cols if c not in PERSON_QUEST.key]),
                         pr, register_cols)


# DuckDB fragments used by the check queries beside each job: the latest
# delivery per key, and the lenient number reading of text.
CURRENT_SQL = ("select * from {table} qualify row_number() over "
               "(partition by {country}, {year}, {id} order by loaded_at desc) = 1")
LENIENT_SQL = ("(case when regexp_full_match({c}, "
               "'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
               "and isfinite(try_cast(regexp_replace({c}, '\\s', '', 'g') as double)) "
               "then try_cast(regexp_replace({c}, '\\s', '', 'g') as double) end)")


def current_sql(survey: SurveyFile, where: str = "") -> str:
    """DuckDB text of the current rows of a survey file (for check queries)."""
    table = survey.table if not where else f"(select * from {survey.table} where {where})"
    return CURRENT_SQL.format(table=table, country=survey.country, year=survey.year, id=survey.id)


def lenient_sql(c: str) -> str:
    return LENIENT_SQL.format(c=c)
