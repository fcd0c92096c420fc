"""Linking jobs over all countries and years: joins, weights, targets, frames.

Every file is reduced to its current rows (latest delivery per country,
year and id) and joined on the full (country, year, id) key.  The
deduplication shuffles each file by that key, and the person-register join
reuses that partitioning, so it adds no shuffle of its own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import lenient_double, nan_to_null
from ..layout import (HOUSEHOLD_QUEST, HOUSEHOLD_REGISTER, PERSON_QUEST, PERSON_REGISTER)
from ..operators.current import current
from ..operators.linking import (attach, link_chain as chain, link_household, link_parents,
                                 link_register, merge_keep_left, parent_lookup)
from ..operators.shape import rename_map
from ..session import load_dir
from ..sources.tables import read_back, read_table, write_partitioned, write_table
from .common import (current_sql, current_survey, lenient_sql, person_weight,
                     persons_with_register, selected_weight)
from .tables import INCOME_COMPONENTS, rename_rules, row_sum_expr

log = logging.getLogger(__name__)
PK = PERSON_QUEST.key


def left_join_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire persons with register columns; the register's key columns dropped."""
    return persons_with_register(spark, data_dir, [], ["rb050", "rb080", "rb090", "rb210"])


def link_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ⟕ register ⟕ household questionnaire ⟕ household register, all countries and years."""
    pq = current_survey(spark, data_dir, PERSON_QUEST, columns=["px030"]).select(*PK, "px030")
    pr = current_survey(spark, data_dir, PERSON_REGISTER, columns=["rb090"])
    hq = current_survey(spark, data_dir, HOUSEHOLD_QUEST, columns=["hx040", "hx090"])
    hr = current_survey(spark, data_dir, HOUSEHOLD_REGISTER, columns=["db040", "db090"])
    return chain(pq, pr, hq, hr, ["rb090"], ["hx040", "hx090"], ["db040", "db090"])


def attach_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each questionnaire person with pb040, raw pb060 and the household weight db090."""
    pq = current_survey(spark, data_dir, PERSON_QUEST, columns=["px030", "pb040", "pb060"])
    hr = current_survey(spark, data_dir, HOUSEHOLD_REGISTER, columns=["db090"])
    out = link_household(pq.select(*PK, "px030", "pb040", "pb060"), hr, ["db090"], HOUSEHOLD_REGISTER)
    return out.select(*PK, "pb040", "pb060", "db090")


PARENT_COLUMNS = ["py010n", "pe040", "pl051", "pl111"]


def parent_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each register person with income, education, occupation and branch of both parents.

    A second table, ``parents_found``, counts the persons whose father and whose
    mother has a questionnaire row.
    """
    pr = current_survey(spark, data_dir, PERSON_REGISTER, columns=["rb220", "rb230"])
    pq = current_survey(spark, data_dir, PERSON_QUEST, columns=PARENT_COLUMNS)
    parents = parent_lookup(pr, pq, PARENT_COLUMNS).withColumn("found", F.lit(True))
    out = link_parents(pr.select(*PERSON_REGISTER.key, "rb220", "rb230"), parents, [*PARENT_COLUMNS, "found"]).checkpoint()
    write_table(parents_found(out), load_dir(spark, "parent_link") + "/parents_found")
    return out.select(*PERSON_REGISTER.key,
                      *[f"father_{c}" for c in PARENT_COLUMNS],
                      *[f"mother_{c}" for c in PARENT_COLUMNS])


def parents_found(linked: DataFrame) -> DataFrame:
    """Counts of persons whose father / mother questionnaire row was found."""
    return linked.agg(F.count("father_found").alias("fathers"),
                      F.count("mother_found").alias("mothers"))


def left_join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households with the number of households in their region; a null region matches null.

    The region counts are pre-aggregated (one row per country and region)
    before the join, so a large region costs one row in the join.
    """
    hr = current_survey(spark, data_dir, HOUSEHOLD_REGISTER, columns=["db040"])
    counts = hr.groupBy("db020", "db040").agg(F.count(F.lit(1)).alias("region_households"))
    out = attach(hr.select("db020", "db010", "db030", "db040"), counts,
                 ["db020", "db040"], ["db020", "db040"], ["region_households"], null_safe=True)
    return out


def renamed_current(spark: SparkSession, data_dir: str, survey, layout: str) -> DataFrame:
    df = current(read_table(spark, data_dir, survey.table), survey)
    out, absent = rename_map(df, rename_rules(spark, data_dir, layout))
    if absent:
        log.info("rename rules of %s without a column: %s", layout, ", ".join(absent))
    return out


MERGE_KEY = ["survey_year", "country", "person_id"]


def merged_register(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, list[str]]:
    reg = renamed_current(spark, data_dir, PERSON_REGISTER, "register")
    quest = renamed_current(spark, data_dir, PERSON_QUEST, "person")
    merged, shared = merge_keep_left(reg, quest, MERGE_KEY)
    return reg, quest, merged, shared


def register_questionnaire_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register persons with their questionnaire row; shared columns come from the register.

    The merged table is written partitioned by country and year; the shared
    names are written beside it, and the merge is checked to hold one row per person.
    """
    reg, quest, merged, shared = merged_register(spark, data_dir)
    folder = load_dir(spark, "register_questionnaire_merge")
    write_table(spark.createDataFrame([(c,) for c in shared], "column_name string").coalesce(1), f"{folder}/shared_columns")
    write_partitioned(merged, f"{folder}/table", ["country", "survey_year"])
    back = read_back(spark, f"{folder}/table", merged)
    check = back.agg(F.count(F.lit(1)).alias("n"),
                     F.count_distinct(*[F.col(k) for k in MERGE_KEY]).alias("d")).first()
    if check["n"] != check["d"]:
        raise RuntimeError(f"merge produced {check['n']} rows for {check['d']} persons")
    return back.select(*MERGE_KEY, "sex", "loaded_at", "household_id", "person_weight", "wage_net")


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row auditing the register-questionnaire merge (inputs, output, matches, shared names)."""
    reg, quest, merged, shared = merged_register(spark, data_dir)
    flagged = merged.select(*MERGE_KEY, F.col("household_id").isNotNull().alias("_m"))
    none = F.lit(None).cast("long")
    parts = (reg.agg(F.count(F.lit(1)).alias("n_register"), none.alias("n_quest"),
                     none.alias("n_out"), none.alias("n_distinct"), none.alias("n_matched"))
             .unionByName(quest.agg(none.alias("n_register"), F.count(F.lit(1)).alias("n_quest"),
                                    none.alias("n_out"), none.alias("n_distinct"),
                                    none.alias("n_matched")))
             .unionByName(flagged.agg(
                 none.alias("n_register"), none.alias("n_quest"),
                 F.count(F.lit(1)).alias("n_out"),
                 F.count_distinct(*[F.col(k) for k in MERGE_KEY]).alias("n_distinct"),
                 F.coalesce(F.sum(F.col("_m").cast("long")), F.lit(0)).alias("n_matched"))))
    return parts.agg(*[F.max(c).alias(c) for c in
                       ("n_register", "n_quest", "n_out", "n_distinct", "n_matched")]
                     ).withColumn("n_shared", F.lit(len(shared)))


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons at work (register activity 1) with a known gross wage above zero."""
    df = persons_with_register(spark, data_dir, ["py010g"], ["rb210"])
    wage = lenient_double("py010g")
    return (df.where((F.col("rb210") == 1) & wage.isNotNull() & (wage > 0))
              .select(*PK, wage.alias("gross_wage")))


def coalesce_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person weight and selected-respondent weight from the first known source."""
    df = persons_with_register(spark, data_dir, ["pb040", "pb060"], ["rb050"])
    return df.select(*PK, person_weight().alias("pw"), selected_weight().alias("pw_selected"))


def weighted_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with a known person weight: the base of weighted person estimates."""
    df = coalesce_weights(spark, data_dir).select(*PK, "pw")
    return df.where(F.col("pw").isNotNull())


def weighted_frame_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with a known selected-respondent weight after the fallbacks."""
    df = coalesce_weights(spark, data_dir).select(*PK, "pw_selected")
    return df.where(F.col("pw_selected").isNotNull())


def household_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households of current questionnaire persons with their weight hw."""
    pq = current_survey(spark, data_dir, PERSON_QUEST, columns=["px030"])
    homes = pq.select("pb020", "pb010", "px030").distinct()
    hr = current_survey(spark, data_dir, HOUSEHOLD_REGISTER, columns=["db090"])
    out = link_household(homes, hr, ["db090"], HOUSEHOLD_REGISTER)
    return out.select("pb020", "pb010", "px030", nan_to_null("db090").alias("hw"))


def weighted_frame_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per household with a known household weight."""
    return household_weights(spark, data_dir).where(F.col("hw").isNotNull())


def income_targets(df: DataFrame) -> dict[str, F.Column]:
    """The three income targets: combined net, net wage, gross wage (text read leniently)."""
    return {"Y_netto_kombi": row_sum_expr(df, INCOME_COMPONENTS),
            "Y_netto": nan_to_null("py010n"),
            "Y_brutto": lenient_double("py010g")}


def derive_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person the three income targets and age (survey year minus birth year)."""
    df = persons_with_register(spark, data_dir, ["px030", "py010n", "py020n", "py050n", "py010g"],
                               ["rb080"])
    hq = current_survey(spark, data_dir, HOUSEHOLD_QUEST, columns=["hy040n", "hy090n"])
    df = link_household(df, hq, ["hy040n", "hy090n"], HOUSEHOLD_QUEST)
    t = income_targets(df)
    return df.select(*PK, *[v.alias(k) for k, v in t.items()],
                     (F.col("pb010") - F.col("rb080")).cast("int").alias("Age"))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case frame of gross wage, seven predictors and weight, persons at work."""
    df = persons_with_register(spark, data_dir,
                               ["py010g", "pe040", "pl031", "pl051", "pl060", "pl200", "pb040"],
                               ["rb210", "rb080", "rb090", "rb050"])
    wage = lenient_double("py010g")
    out = df.where((F.col("rb210") == 1) & (wage > 0)).select(
        *PK, wage.alias("Lohn"), F.col("pe040").alias("Educ"), F.col("pl031").alias("Empl"),
        F.col("pl051").alias("Branch"), nan_to_null("pl060").alias("Hours"),
        nan_to_null("pl200").alias("Experience"),
        (F.col("pb010") - F.col("rb080")).cast("int").alias("Age"),
        F.col("rb090").alias("Gender"), person_weight().alias("weight"))
    return out.dropna("any")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One questionnaire row per household: smallest person id, then latest delivery."""
    df = read_table(spark, data_dir, "pers_quest")
    w = Window.partitionBy("pb020", "pb010", "px030").orderBy(F.col("pb030").asc(),
                                                             F.col("loaded_at").desc())
    first = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return first.select("pb020", "pb010", "px030", "pb030", "pb040", "loaded_at")


_P = current_sql(PERSON_QUEST)
_R = current_sql(PERSON_REGISTER)
_H = current_sql(HOUSEHOLD_QUEST)
_D = current_sql(HOUSEHOLD_REGISTER)
_PR_JOIN = "left join r on r.rb020 = p.pb020 and r.rb010 = p.pb010 and r.rb030 = p.pb030"
_PW = ("coalesce(case when isnan(p.pb040) then null else p.pb040 end, "
       "case when isnan(r.rb050) then null else r.rb050 end)")

LEFT_JOIN_REKEY_SQL = f"""
with p as ({_P}), r as ({_R})
select p.pb020, p.pb010, p.pb030, r.rb050, r.rb080, r.rb090, r.rb210 from p {_PR_JOIN}
"""
LINK_CHAIN_SQL = f"""
with p as ({_P}), r as ({_R}), h as ({_H}), d as ({_D})
select p.pb020, p.pb010, p.pb030, p.px030, r.rb090, h.hx040, h.hx090, d.db040, d.db090
from p {_PR_JOIN}
left join h on h.hb020 = p.pb020 and h.hb010 = p.pb010 and h.hb030 = p.px030
left join d on d.db020 = p.pb020 and d.db010 = p.pb010 and d.db030 = p.px030
"""
ATTACH_WEIGHTS_SQL = f"""
with p as ({_P}), d as ({_D})
select p.pb020, p.pb010, p.pb030, p.pb040, p.pb060, d.db090 from p
left join d on d.db020 = p.pb020 and d.db010 = p.pb010 and d.db030 = p.px030
"""
PARENT_LINK_SQL = f"""
with p as ({_P}), r as ({_R}),
par as (select r.rb020, r.rb010, r.rb030, p.py010n, p.pe040, p.pl051, p.pl111 from r
        join p on p.pb020 = r.rb020 and p.pb010 = r.rb010 and p.pb030 = r.rb030)
select r.rb020, r.rb010, r.rb030,
  f.py010n as father_py010n, f.pe040 as father_pe040, f.pl051 as father_pl051, f.pl111 as father_pl111,
  m.py010n as mother_py010n, m.pe040 as mother_pe040, m.pl051 as mother_pl051, m.pl111 as mother_pl111
from r
left join par f on f.rb020 = r.rb020 and f.rb010 = r.rb010 and f.rb030 = r.rb220
left join par m on m.rb020 = r.rb020 and m.rb010 = r.rb010 and m.rb030 = r.rb230
"""
LEFT_JOIN_NULL_SAFE_SQL = f"""
with d as ({_D}), c as (select db020, db040, count(*) as n from d group by all)
select d.db020, d.db010, d.db030, d.db040, c.n as region_households from d
left join c on c.db020 = d.db020 and c.db040 is not distinct from d.db040
"""
REGISTER_QUESTIONNAIRE_MERGE_SQL = f"""
with p as ({_P}), r as ({_R})
select r.rb010 as survey_year, r.rb020 as country, r.rb030 as person_id, r.rb090 as sex,
  r.loaded_at, p.px030 as household_id, p.pb040 as person_weight, p.py010n as wage_net
from r left join p on p.pb020 = r.rb020 and p.pb010 = r.rb010 and p.pb030 = r.rb030
"""
JOIN_AUDIT_SQL = f"""
with p as ({_P}), r as ({_R}),
m as (select r.*, p.pb030 as matched from r
      left join p on p.pb020 = r.rb020 and p.pb010 = r.rb010 and p.pb030 = r.rb030)
select (select count(*) from r) as n_register, (select count(*) from p) as n_quest,
  count(*) as n_out, count(distinct (rb020, rb010, rb030)) as n_distinct,
  count(matched) as n_matched,
  (select count(*) from (select target_name from rename_rules where layout = 'register'
     intersect select target_name from rename_rules where layout = 'person')
   where target_name not in ('survey_year', 'country', 'person_id')) :: integer as n_shared
from m
"""
FILTER_CONJUNCTION_SQL = f"""
with p as ({_P}), r as ({_R})
select p.pb020, p.pb010, p.pb030, {lenient_sql('p.py010g')} as gross_wage from p {_PR_JOIN}
where r.rb210 = 1 and {lenient_sql('p.py010g')} > 0
"""
COALESCE_WEIGHTS_SQL = f"""
with p as ({_P}), r as ({_R})
select p.pb020, p.pb010, p.pb030, {_PW} as pw,
  coalesce({lenient_sql('p.pb060')}, {_PW}) as pw_selected
from p {_PR_JOIN}
"""
WEIGHTED_FRAME_SQL = f"""
with p as ({_P}), r as ({_R})
select p.pb020, p.pb010, p.pb030, {_PW} as pw from p {_PR_JOIN} where {_PW} is not null
"""
WEIGHTED_FRAME_SELECTED_SQL = f"""
with p as ({_P}), r as ({_R})
select * from (select p.pb020, p.pb010, p.pb030, coalesce({lenient_sql('p.pb060')}, {_PW}) as pw_selected
  from p {_PR_JOIN}) where pw_selected is not null
"""
WEIGHTED_FRAME_HOUSEHOLD_SQL = f"""
with p as ({_P}), d as ({_D}), h as (select distinct pb020, pb010, px030 from p)
select h.pb020, h.pb010, h.px030, d.db090 as hw from h
join d on d.db020 = h.pb020 and d.db010 = h.pb010 and d.db030 = h.px030
where d.db090 is not null and not isnan(d.db090)
"""
DERIVE_TARGETS_SQL = f"""
with p as ({_P}), r as ({_R}), h as ({_H})
select p.pb020, p.pb010, p.pb030,
  coalesce(p.py010n, 0) + coalesce(p.py020n, 0) + coalesce(p.py050n, 0)
    + coalesce(h.hy040n, 0) + coalesce(h.hy090n, 0) as Y_netto_kombi,
  p.py010n as Y_netto, {lenient_sql('p.py010g')} as Y_brutto,
  cast(p.pb010 - r.rb080 as integer) as Age
from p {_PR_JOIN}
left join h on h.hb020 = p.pb020 and h.hb010 = p.pb010 and h.hb030 = p.px030
"""
MODEL_FRAME_SQL = f"""
with p as ({_P}), r as ({_R})
select * from (
  select p.pb020, p.pb010, p.pb030, {lenient_sql('p.py010g')} as Lohn, p.pe040 as Educ,
    p.pl031 as Empl, p.pl051 as Branch, p.pl060 as Hours, p.pl200 as Experience,
    cast(p.pb010 - r.rb080 as integer) as Age, r.rb090 as Gender, {_PW} as weight
  from p {_PR_JOIN} where r.rb210 = 1 and {lenient_sql('p.py010g')} > 0)
where columns(*) is not null
"""
FIRST_PER_KEY_SQL = """
select pb020, pb010, px030, pb030, pb040, loaded_at from pers_quest
qualify row_number() over (partition by pb020, pb010, px030 order by pb030, loaded_at desc) = 1
"""
