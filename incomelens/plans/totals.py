"""Weighted totals and summaries per country and year.

Grouped sums and counts run with a map-side partial aggregation, so a
country holding a large share of the rows is combined on every executor
before the shuffle.  Exact medians use the selection operator in
``operators.quantiles`` instead of a per-group value buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, thousands_text
from ..layout import HOUSEHOLD_QUEST, HOUSEHOLD_REGISTER, PERSON_QUEST, PERSON_REGISTER
from ..operators.linking import attach, link_household
from ..operators.quantiles import grouped_quantiles
from ..sources.tables import read_table
from .common import current_sql, current_survey, person_weight, persons_with_register
from .linked import household_weights

CY = ["pb020", "pb010"]


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def person_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted person total per country and year, rounded half-even, with dotted text."""
    df = persons_with_register(spark, data_dir, ["pb040"], ["rb050"])
    out = df.groupBy(*CY).agg(F.bround(_zero_sum(person_weight()), 0).alias("total"))
    return out.withColumn("total_text", thousands_text("total"))


def household_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households of questionnaire persons, each once, and their weighted total."""
    hw = household_weights(spark, data_dir)
    return hw.groupBy(*CY).agg(F.count(F.lit(1)).alias("households"),
                               F.bround(_zero_sum("hw"), 0).alias("total"))


def summary_stats(spark: SparkSession, data_dir: str, value: str = "py010n") -> DataFrame:
    """Count, mean and exact median of the net wage per country and year (NaN as missing)."""
    pq = current_survey(spark, data_dir, PERSON_QUEST, columns=[value])
    vals = pq.select(*CY, nan_to_null(value).alias("v"))
    basic = vals.groupBy(*CY).agg(F.count("v").alias("n"), F.avg("v").alias("mean"))
    med = grouped_quantiles(vals, CY, "v", [0.5]).select(*CY, F.col("quantile").alias("median"))
    return basic.join(med, CY, "left").select(*CY, "n", "mean", "median")


def n_distinct_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct birth-country texts per country, with missing counted as one value."""
    df = read_table(spark, data_dir, "pers_quest")
    return df.groupBy("pb020").agg(
        (F.count_distinct("pb210") + F.max(F.col("pb210").isNull().cast("long"))).alias("n_distinct"))


def totals_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons, households and their weighted totals per country and year (not rounded)."""
    persons = (persons_with_register(spark, data_dir, ["pb040"], ["rb050"])
               .groupBy(*CY).agg(F.count(F.lit(1)).alias("persons"),
                                 _zero_sum(person_weight()).alias("weighted_persons")))
    homes = (household_weights(spark, data_dir)
             .groupBy(*CY).agg(F.count(F.lit(1)).alias("households"),
                               _zero_sum("hw").alias("weighted_households")))
    return persons.join(homes, CY, "left").select(
        *CY, "persons", "weighted_persons",
        F.coalesce("households", F.lit(0)).alias("households"),
        F.coalesce("weighted_households", F.lit(0.0)).alias("weighted_households"))


def weighted_income_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-weighted mean equivalised household income per country, year and region."""
    df = persons_with_register(spark, data_dir, ["px030", "pb040"], ["rb050"])
    hq = current_survey(spark, data_dir, HOUSEHOLD_QUEST, columns=["hx090"])
    hr = current_survey(spark, data_dir, HOUSEHOLD_REGISTER, columns=["db040"])
    df = link_household(df, hq, ["hx090"], HOUSEHOLD_QUEST)
    df = link_household(df, hr, ["db040"], HOUSEHOLD_REGISTER)
    df = df.select(*CY, "db040", person_weight().alias("pw"), nan_to_null("hx090").alias("inc"))
    df = df.where(F.col("pw").isNotNull() & F.col("inc").isNotNull())
    return df.groupBy(*CY, "db040").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("pw").alias("weight"),
        (F.sum(F.col("pw") * F.col("inc")) / F.sum("pw")).alias("mean_income"))


def parent_income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children's and fathers' mean net wage by the father's education, per country."""
    pr = current_survey(spark, data_dir, PERSON_REGISTER, columns=["rb220"])
    pq = current_survey(spark, data_dir, PERSON_QUEST, columns=["py010n", "pe040"])
    earners = pq.select(*PERSON_QUEST.key, nan_to_null("py010n").alias("py010n"), "pe040") \
                .where(F.col("py010n").isNotNull())
    people = attach(earners, pr.withColumn("_reg", F.lit(True)), PERSON_QUEST.key,
                    PERSON_REGISTER.key, ["rb220", "_reg"]).where(F.col("_reg"))
    fathers = people.select("pb020", "pb010", F.col("pb030").alias("_fid"),
                            F.col("py010n").alias("father_py010n"),
                            F.col("pe040").alias("father_pe040"))
    kids = people.where(F.col("rb220").isNotNull())
    pairs = kids.join(fathers, (kids.pb020 == fathers.pb020) & (kids.pb010 == fathers.pb010)
                      & (kids.rb220 == fathers._fid)).select(kids.pb020, "py010n", "father_py010n",
                                                             "father_pe040")
    return pairs.groupBy("pb020", "father_pe040").agg(
        F.count(F.lit(1)).alias("n"), F.avg("py010n").alias("mean_child"),
        F.avg("father_py010n").alias("mean_father")).withColumn(
        "gap", F.col("mean_child") - F.col("mean_father"))


def approx_median_income(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median net wage per country and year from a bounded sketch (rank error 1/accuracy)."""
    df = read_table(spark, data_dir, "pers_quest").select(*CY, nan_to_null("py010n").alias("v"))
    return (df.where(F.col("v").isNotNull()).groupBy(*CY)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("v", 0.5, accuracy).alias("approx_median")))


def approx_distinct_persons(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (year, person id) pairs per country (HyperLogLog++)."""
    df = read_table(spark, data_dir, "pers_register")
    return df.groupBy("rb020").agg(
        F.approx_count_distinct(F.struct("rb010", "rb030"), rsd).alias("approx_persons"))


_P = current_sql(PERSON_QUEST)
_R = current_sql(PERSON_REGISTER)
_H = current_sql(HOUSEHOLD_QUEST)
_D = current_sql(HOUSEHOLD_REGISTER)
_PR = "left join r on r.rb020 = p.pb020 and r.rb010 = p.pb010 and r.rb030 = p.pb030"
_PW = "coalesce(p.pb040, r.rb050)"

PERSON_TOTAL_SQL = f"""
with p as ({_P}), r as ({_R})
select pb020, pb010, total, replace(format('{{:,.0f}}', total), ',', '.') as total_text from (
  select p.pb020, p.pb010, round_even(coalesce(sum({_PW}), 0), 0) as total from p {_PR} group by all)
"""
HOUSEHOLD_TOTAL_SQL = f"""
with p as ({_P}), d as ({_D}), h as (select distinct pb020, pb010, px030 from p)
select h.pb020, h.pb010, count(*) as households,
  round_even(coalesce(sum(case when isnan(d.db090) then null else d.db090 end), 0), 0) as total
from h left join d on d.db020 = h.pb020 and d.db010 = h.pb010 and d.db030 = h.px030 group by all
"""
SUMMARY_STATS_SQL = f"""
with p as ({_P})
select pb020, pb010, count(v) as n, avg(v) as mean, median(v) as median
from (select pb020, pb010, case when isnan(py010n) then null else py010n end as v from p) group by all
"""
N_DISTINCT_NULL_SQL = """
select pb020, count(distinct pb210) + max(case when pb210 is null then 1 else 0 end) as n_distinct
from pers_quest group by all
"""
TOTALS_BY_COUNTRY_YEAR_SQL = f"""
with p as ({_P}), r as ({_R}), d as ({_D}),
a as (select p.pb020, p.pb010, count(*) as persons, coalesce(sum({_PW}), 0) as weighted_persons
      from p {_PR} group by all),
h as (select distinct pb020, pb010, px030 from p),
b as (select h.pb020, h.pb010, count(*) as households,
        coalesce(sum(case when isnan(d.db090) then null else d.db090 end), 0) as weighted_households
      from h left join d on d.db020 = h.pb020 and d.db010 = h.pb010 and d.db030 = h.px030 group by all)
select a.pb020, a.pb010, a.persons, a.weighted_persons, b.households, b.weighted_households
from a join b on a.pb020 = b.pb020 and a.pb010 = b.pb010
"""
WEIGHTED_INCOME_BY_REGION_SQL = f"""
with p as ({_P}), r as ({_R}), h as ({_H}), d as ({_D}),
x as (select p.pb020, p.pb010, d.db040, {_PW} as pw,
        case when isnan(h.hx090) then null else h.hx090 end as inc
      from p {_PR}
      left join h on h.hb020 = p.pb020 and h.hb010 = p.pb010 and h.hb030 = p.px030
      left join d on d.db020 = p.pb020 and d.db010 = p.pb010 and d.db030 = p.px030)
select pb020, pb010, db040, count(*) as persons, sum(pw) as weight, sum(pw * inc) / sum(pw) as mean_income
from x where pw is not null and inc is not null group by all
"""
PARENT_INCOME_GAP_SQL = f"""
with p as ({_P}), r as ({_R}),
e as (select r.rb020, r.rb010, r.rb030, r.rb220, p.py010n, p.pe040 from r
      join p on p.pb020 = r.rb020 and p.pb010 = r.rb010 and p.pb030 = r.rb030
      where p.py010n is not null and not isnan(p.py010n))
select c.rb020 as pb020, f.pe040 as father_pe040, count(*) as n, avg(c.py010n) as mean_child,
  avg(f.py010n) as mean_father, avg(c.py010n) - avg(f.py010n) as gap
from e c join e f on f.rb020 = c.rb020 and f.rb010 = c.rb010 and f.rb030 = c.rb220
group by all
"""
