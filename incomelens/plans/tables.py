"""Table-level jobs: scans, projections, renames, casts and row filters.

Each job reads one survey file lazily; projections and predicates reach the
Parquet scan, and none of them shuffles.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_missing, lenient_double, trunc_int
from ..layout import PERSON_QUEST, SURVEY_FILES
from ..operators import shape
from ..operators.codebook import load_entries
from ..session import output_dir
from ..sources.tables import read_back, read_survey, read_table, write_table
from .common import codebooks, lenient_sql

log = logging.getLogger(__name__)


def scan_filter(spark: SparkSession, data_dir: str, country: str = "AT") -> DataFrame:
    """All rows and columns of the person questionnaire for one country (exact match)."""
    return read_survey(spark, data_dir, PERSON_QUEST, country=country)


def scan_project(spark: SparkSession, data_dir: str, country: str = "AT") -> DataFrame:
    """Only the weight columns of one country's questionnaire rows (pb060 stays text)."""
    return read_survey(spark, data_dir, PERSON_QUEST, country=country).select("pb030", "pb040", "pb060")


def roundtrip_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the household register partitioned by country and year and read it back.

    The job's own folder is replaced as a whole, so writing twice equals
    writing once; values, NaN, nulls and microsecond timestamps survive.
    """
    df = read_table(spark, data_dir, "hh_register")
    path = output_dir(spark, "roundtrip_parquet") + "/hh_register"
    df.hint("rebalance", "db020", "db010").write.mode("overwrite") \
        .partitionBy("db020", "db010").parquet(path)
    return read_back(spark, path, df)


def shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and distinct (country, year, id) keys of each survey file."""
    parts = []
    for s in SURVEY_FILES:
        df = read_table(spark, data_dir, s.table)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"),
                            F.count_distinct(*[F.col(k) for k in s.key]).alias("n_keys"))
                       .select(F.lit(s.table).alias("table_name"), "n_rows",
                               F.lit(len(df.columns)).alias("n_cols"), "n_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns wanted from the person questionnaire, in order; some editions lack
# rb040, pb050, pe040_f and pb190_f.
WANTED_PERSON = ["pb010", "pb020", "pb030", "px030", "rb040", "pb050", "py010g", "py010g_f",
                 "py010g_i", "pe040", "pe040_f", "pl031", "pl051", "pl060", "pb190", "pb190_f",
                 "ph010"]


def select_any(spark: SparkSession, data_dir: str, wanted: list[str] | None = None) -> DataFrame:
    """Wanted columns that exist, in wanted order; the missing ones are written as a report."""
    df = read_table(spark, data_dir, "pers_quest")
    out, missing = shape.select_any(df, wanted or WANTED_PERSON)
    report = spark.createDataFrame([(i + 1, m) for i, m in enumerate(missing)],
                                   "position int, column_name string")
    write_table(report.coalesce(1), output_dir(spark, "select_any") + "/missing_columns")
    if missing:
        log.info("wanted columns missing: %s", ", ".join(missing))
    return out


def drop_any(spark: SparkSession, data_dir: str,
             names: tuple[str, ...] = ("rb010", "rb020", "rb040", "rb999")) -> DataFrame:
    """The register without the listed columns; unknown names are ignored."""
    return shape.drop_any(read_table(spark, data_dir, "pers_register"), list(names))


def drop_all(spark: SparkSession, data_dir: str,
             names: tuple[str, ...] = ("db090_f", "db100")) -> DataFrame:
    """The household register without the listed columns, each of which must exist."""
    return shape.drop_all(read_table(spark, data_dir, "hh_register"), list(names))


HOUSEHOLD_REGISTER_NAMES = ["year", "country", "hid", "region", "weight_h", "weight_h_f",
                            "degurba", "loaded"]


def rename_positional(spark: SparkSession, data_dir: str,
                      names: list[str] | None = None) -> DataFrame:
    """New names for all household-register columns by position; counts must agree."""
    return shape.rename_positional(read_table(spark, data_dir, "hh_register"),
                                   names or HOUSEHOLD_REGISTER_NAMES)


def rename_rules(spark: SparkSession, data_dir: str, layout: str) -> dict[str, str]:
    """The rename dictionary of one layout (a small fixed table, size-checked)."""
    rows = (read_table(spark, data_dir, "rename_rules").where(F.col("layout") == layout)
            .orderBy("position").limit(10_001).collect())
    if len(rows) > 10_000:
        raise ValueError("rename dictionary too large to apply by name")
    return {r["source_name"]: r["target_name"] for r in rows}


def rename_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register renamed by the 'register' dictionary; absent sources are reported."""
    df = read_table(spark, data_dir, "pers_register")
    out, absent = shape.rename_map(df, rename_rules(spark, data_dir, "register"))
    write_table(spark.createDataFrame([(c,) for c in absent], "source_name string").coalesce(1),
                output_dir(spark, "rename_map") + "/absent_rules")
    return out


SAFE_REQUEST = [("pb030", "bigint"), ("pl111", "string"), ("pl130", "int"),
                ("pb050", "double"), ("pl100", "double")]


def safe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested columns when present, else typed all-null columns."""
    return shape.safe_columns(read_table(spark, data_dir, "pers_quest"), SAFE_REQUEST)


def cast_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns (suffix _f or _i) of the questionnaire cast to int by truncation."""
    df = shape.cast_by_suffix(read_table(spark, data_dir, "pers_quest"), ("_f", "_i"), "int")
    return df.select("pb030", "pb040_f", "pb060_f", "py010n_f", "py010g_f", "py010g_i")


def cast_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "rl0") -> DataFrame:
    """Childcare-hour columns (prefix rl0) of the register cast to whole hours."""
    df = shape.cast_by_prefix(read_table(spark, data_dir, "pers_register"), prefix, "int")
    return df.select("rb030", *shape.columns_by_prefix(df, prefix))


# Income value columns: 'py' + three digits + 'n' (net) or 'g' (gross).
INCOME_PATTERN = r"py[0-9]{3}[ng]"


def cast_by_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income columns picked by name pattern cast to double (text read leniently)."""
    df = shape.cast_by_pattern(read_table(spark, data_dir, "pers_quest"), INCOME_PATTERN, "double")
    return df.select("pb030", "py010n", "py020n", "py050n", "py010g", "py010g_f")


def cast_by_list(spark: SparkSession, data_dir: str,
                 names: tuple[str, ...] = ("hh030", "hx040", "hx060")) -> DataFrame:
    """Household count columns cast to double; every listed column must exist."""
    df = shape.cast_by_list(read_table(spark, data_dir, "hh_quest"), list(names), "double")
    return df.select("hb030", *names)


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected-respondent weight text read as a number, junk as null."""
    df = read_table(spark, data_dir, "pers_quest")
    return df.select("pb030", "pb060", lenient_double("pb060").alias("pb060_num"))


def int_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric text read leniently and truncated toward zero to int."""
    df = read_table(spark, data_dir, "pers_quest")
    return df.select("pb030", trunc_int(lenient_double("pb060")).alias("pb060_int"),
                     trunc_int(lenient_double("py010g")).alias("py010g_int"))


def filter_label(spark: SparkSession, data_dir: str, label: str = "Working") -> DataFrame:
    """Register rows whose activity code carries the given label in the 'short' codebook.

    The label is turned into its codes once, so the filter is a plain IN list
    pushed to the scan.
    """
    entries = load_entries(codebooks(spark, data_dir), "short", ["rb210"]).get("rb210", [])
    codes = [int(e.code) for e in entries if e.label == label and e.code.lstrip("-").isdigit()]
    df = read_table(spark, data_dir, "pers_register").select("rb020", "rb010", "rb030", "rb210")
    return df.where(F.col("rb210").isin(codes) if codes else F.lit(False))


def filter_any_above(spark: SparkSession, data_dir: str, threshold: float = 1200.0) -> DataFrame:
    """Rows with at least one income component strictly above the threshold."""
    df = read_table(spark, data_dir, "pers_quest").select("pb030", "py010n", "py020n", "py050n")
    cond = None
    for c in ("py010n", "py020n", "py050n"):
        term = F.coalesce(F.col(c) > threshold, F.lit(False))
        cond = term if cond is None else cond | term
    return df.where(cond)


def filter_floor(spark: SparkSession, data_dir: str, target: str = "py010n",
                 floor: float = 1200.0) -> DataFrame:
    """Rows whose target is known and strictly above the floor."""
    df = read_table(spark, data_dir, "pers_quest").select("pb030", target)
    return df.where(F.col(target).isNotNull() & ~F.isnan(target) & (F.col(target) > floor))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household questionnaire rows with no null and no NaN in any column."""
    df = read_table(spark, data_dir, "hh_quest")
    cond = F.lit(True)
    for f in df.schema.fields:
        cond = cond & ~is_missing(f.name, f.dataType)
    return df.where(cond).select("hb030", "hb020", "hb010", "hh060", "hy040n", "loaded_at")


def complete_cases_subset(spark: SparkSession, data_dir: str, subset: tuple[str, ...] = ("db090",)
                          ) -> DataFrame:
    """Household register rows with a known (not null, not NaN) household weight."""
    df = read_table(spark, data_dir, "hh_register")
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in subset:
        cond = cond & ~is_missing(c, types[c])
    return df.where(cond).select("db020", "db010", "db030", "db090")


# Income components of the combined net income; the household ones are not
# part of the person questionnaire and are skipped there.
INCOME_COMPONENTS = ["py010n", "py020n", "py050n", "hy040n", "hy090n"]


def row_sum_expr(df: DataFrame, components: list[str]) -> F.Column:
    """Sum of the present components with null (and NaN) as zero."""
    present = [c for c in components if c in df.columns]
    total = F.lit(0.0)
    for c in present:
        total = total + F.coalesce(F.when(~F.isnan(c), F.col(c)), F.lit(0.0))
    return total


def row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise sum of income components, missing as zero, absent columns skipped."""
    df = read_table(spark, data_dir, "pers_quest")
    return df.select("pb030", row_sum_expr(df, INCOME_COMPONENTS).alias("income_sum"))


def _int_sql(c: str) -> str:
    v = lenient_sql(c)
    return (f"(case when {v} > -2147483649 and {v} < 2147483648 "
            f"then cast(trunc({v}) as integer) end)")


SCAN_FILTER_SQL = "select * from pers_quest where pb020 = 'AT'"
SCAN_PROJECT_SQL = "select pb030, pb040, pb060 from pers_quest where pb020 = 'AT'"
ROUNDTRIP_PARQUET_SQL = "select * from hh_register"
SHAPE_REPORT_SQL = """
select 'pers_quest' as table_name, count(*) as n_rows,
  (select count(*) from (select column_name from (describe pers_quest))) :: integer as n_cols,
  (select count(*) from (select distinct pb020, pb010, pb030 from pers_quest)) as n_keys from pers_quest
union all
select 'pers_register', count(*), (select count(*) from (describe pers_register)) :: integer,
  (select count(*) from (select distinct rb020, rb010, rb030 from pers_register)) from pers_register
union all
select 'hh_quest', count(*), (select count(*) from (describe hh_quest)) :: integer,
  (select count(*) from (select distinct hb020, hb010, hb030 from hh_quest)) from hh_quest
union all
select 'hh_register', count(*), (select count(*) from (describe hh_register)) :: integer,
  (select count(*) from (select distinct db020, db010, db030 from hh_register)) from hh_register
"""
SELECT_ANY_SQL = ("select pb010, pb020, pb030, px030, py010g, py010g_f, py010g_i, pe040, pl031, "
                  "pl051, pl060, pb190, ph010 from pers_quest")
DROP_ANY_SQL = "select * exclude (rb010, rb020) from pers_register"
DROP_ALL_SQL = "select * exclude (db090_f, db100) from hh_register"
RENAME_POSITIONAL_SQL = ("select db010 as year, db020 as country, db030 as hid, db040 as region, "
                         "db090 as weight_h, db090_f as weight_h_f, db100 as degurba, "
                         "loaded_at as loaded from hh_register")
RENAME_MAP_SQL = """
select rb010 as survey_year, rb020 as country, rb030 as person_id, rb050 as register_weight,
  rb050_f as register_weight_f, rb080 as birth_year, rb090 as sex, rb210 as activity,
  rb220 as father_id, rb230 as mother_id, rl030 as care_centre_hours, rl040 as care_daycare_hours,
  rl050 as care_minder_hours, rl060 as care_grandparent_hours, loaded_at
from pers_register
"""
SAFE_COLUMN_SQL = ("select pb030, pl111, pl130, cast(null as double) as pb050, "
                   "cast(null as double) as pl100 from pers_quest")
CAST_BY_SUFFIX_SQL = ("select pb030, pb040_f, pb060_f, py010n_f, py010g_f, py010g_i "
                      "from pers_quest")
CAST_BY_PREFIX_SQL = ("select rb030, cast(trunc(rl030) as integer) as rl030, "
                      "cast(trunc(rl040) as integer) as rl040, cast(trunc(rl050) as integer) as rl050, "
                      "cast(trunc(rl060) as integer) as rl060 from pers_register")
CAST_BY_REGEX_SQL = (f"select pb030, py010n, py020n, py050n, {lenient_sql('py010g')} as py010g, "
                     "py010g_f from pers_quest")
CAST_BY_LIST_SQL = ("select hb030, cast(hh030 as double) as hh030, cast(hx040 as double) as hx040, "
                    "cast(hx060 as double) as hx060 from hh_quest")
LENIENT_CAST_SQL = f"select pb030, pb060, {lenient_sql('pb060')} as pb060_num from pers_quest"
INT_CAST_SQL = (f"select pb030, {_int_sql('pb060')} as pb060_int, {_int_sql('py010g')} as py010g_int "
                "from pers_quest")
FILTER_LABEL_SQL = """
select rb020, rb010, rb030, rb210 from pers_register
where cast(rb210 as varchar) in (select code from codebook_entries
  where codebook = 'short' and variable = 'rb210' and label = 'Working')
"""
FILTER_ANY_ABOVE_SQL = ("select pb030, py010n, py020n, py050n from pers_quest "
                        "where coalesce(py010n > 1200, false) or coalesce(py020n > 1200, false) "
                        "or coalesce(py050n > 1200, false)")
FILTER_FLOOR_SQL = ("select pb030, py010n from pers_quest where py010n is not null "
                    "and not isnan(py010n) and py010n > 1200")
COMPLETE_CASES_SQL = """
select hb030, hb020, hb010, hh060, hy040n, loaded_at from hh_quest
where columns(*) is not null
  and not isnan(hh060) and not isnan(hx050) and not isnan(hx090) and not isnan(hy040n)
  and not isnan(hy090n) and not isnan(hy120n)
"""
COMPLETE_CASES_SUBSET_SQL = ("select db020, db010, db030, db090 from hh_register "
                             "where db090 is not null and not isnan(db090)")
ROW_SUM_SQL = """
select pb030, coalesce(case when isnan(py010n) then null else py010n end, 0)
  + coalesce(case when isnan(py020n) then null else py020n end, 0)
  + coalesce(case when isnan(py050n) then null else py050n end, 0) as income_sum
from pers_quest
"""
