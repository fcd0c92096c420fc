"""Left joins that link persons, registers and households.

All joins here are left outer equi-joins on (country, year, id) keys.  The
right side is projected to the columns it contributes before the join, so the
Parquet scan reads only those.  Sort-merge joins on the full composite key
spread rows evenly; a mostly-null link key (parent ids) is salted so the null
rows, which can match nothing, do not all land in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..layout import (FATHER_ID, HOUSEHOLD_QUEST, HOUSEHOLD_REGISTER, MOTHER_ID,
                      PERSON_HOUSEHOLD, PERSON_QUEST, PERSON_REGISTER, SurveyFile)

# Null link keys are replaced by a value from this many negative salts.
NULL_KEY_SALTS = 4096


def salted_key(key: str | Column, seed_cols: list[str]) -> Column:
    """The key, or for a null key a negative salt that matches no real id.

    Ids are non-negative, so a salt in [-NULL_KEY_SALTS, -1] never matches,
    and the null rows spread over partitions instead of forming one hot key.
    """
    key = F.col(key) if isinstance(key, str) else key
    salt = -1 - F.pmod(F.xxhash64(*seed_cols), F.lit(NULL_KEY_SALTS))
    return F.coalesce(key.cast("long"), salt)


def attach(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
           columns: list[str], prefix: str = "", null_safe: bool = False) -> DataFrame:
    """Left-join ``columns`` of ``right`` onto ``left``; the right keys do not appear.

    ``prefix`` is put before every attached column name.  With ``null_safe``
    a null key matches a null key.
    """
    tmp = [f"_rk{i}" for i in range(len(right_keys))]
    r = right.select(*[F.col(k).alias(t) for k, t in zip(right_keys, tmp)],
                     *[F.col(c).alias(prefix + c) for c in columns])
    if null_safe:
        cond = [left[lk].eqNullSafe(r[t]) for lk, t in zip(left_keys, tmp)]
    else:
        cond = [left[lk] == r[t] for lk, t in zip(left_keys, tmp)]
    return left.join(r, cond, "left").drop(*tmp)


def link_register(persons: DataFrame, register: DataFrame, columns: list[str],
                  pq: SurveyFile = PERSON_QUEST, pr: SurveyFile = PERSON_REGISTER) -> DataFrame:
    """Questionnaire persons with register columns of the same country, year and id."""
    return attach(persons, register, pq.key, pr.key, columns)


def link_household(persons: DataFrame, households: DataFrame, columns: list[str],
                   survey: SurveyFile, pq: SurveyFile = PERSON_QUEST,
                   household_col: str = PERSON_HOUSEHOLD) -> DataFrame:
    """Persons with columns of their household (same country, year, household id)."""
    return attach(persons, households, [pq.country, pq.year, household_col],
                  survey.key, columns)


def link_chain(persons: DataFrame, register: DataFrame, hh_quest: DataFrame,
               hh_register: DataFrame, register_cols: list[str], hq_cols: list[str],
               hr_cols: list[str]) -> DataFrame:
    """Person ⟕ register ⟕ household questionnaire ⟕ household register.

    One row per person row; the right sides' country, year and id columns are
    not repeated.  The two household joins share one shuffle on the household
    key.
    """
    out = link_register(persons, register, register_cols)
    out = link_household(out, hh_quest, hq_cols, HOUSEHOLD_QUEST)
    return link_household(out, hh_register, hr_cols, HOUSEHOLD_REGISTER)


def parent_lookup(register: DataFrame, quest: DataFrame, columns: list[str],
                  pr: SurveyFile = PERSON_REGISTER, pq: SurveyFile = PERSON_QUEST) -> DataFrame:
    """Register persons who have a questionnaire row, with its ``columns``.

    Keyed by the register's (country, year, id).
    """
    q = quest.select(*[F.col(k).alias(rk) for k, rk in zip(pq.key, pr.key)], *columns)
    return register.select(*pr.key).join(q, pr.key, "inner")


def link_parents(register: DataFrame, parents: DataFrame, columns: list[str],
                 pr: SurveyFile = PERSON_REGISTER,
                 roles: tuple[tuple[str, str], ...] = (("father_", FATHER_ID),
                                                       ("mother_", MOTHER_ID))) -> DataFrame:
    """Attach each parent's ``columns`` under a role prefix (one-hop self-join).

    Parent ids are mostly null; they are salted before the join (see
    ``salted_key``), so those rows spread over the shuffle.
    """
    out = register
    for prefix, id_col in roles:
        key = f"_{prefix}key"
        out = out.withColumn(key, salted_key(id_col, pr.key))
        out = attach(out, parents, [pr.country, pr.year, key], pr.key, columns, prefix=prefix)
        out = out.drop(key)
    return out


def merge_keep_left(left: DataFrame, right: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Left join on equal-named keys; columns present in both come from the left only.

    Returns the merged frame and the shared non-key column names removed from
    the right side.
    """
    key_low = {k.lower() for k in keys}
    left_low = {c.lower() for c in left.columns}
    shared = [c for c in right.columns if c.lower() in left_low and c.lower() not in key_low]
    keep = [c for c in right.columns if c.lower() not in left_low or c.lower() in key_low]
    return left.join(right.select(*keep), keys, "left"), shared
