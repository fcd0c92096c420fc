"""Income studies: imputation jobs and the three-target income forests.

Two study designs are offered:

* clean: persons with some income above 1200, sparse columns dropped,
  complete cases only;
* full: persons at work with their parents' income, education, occupation
  and branch linked, sparse columns dropped, remaining gaps filled by
  predictive mean matching.

Both fit one weighted forest per income target, save every model, its test
predictions and permutation importances (with a model column), and return
a comparison table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.categories import COMPARISON_LABELS, category_of
from ..functions.columns import nan_to_null
from ..layout import PERSON_QUEST
from ..operators.forest import ForestSpec
from ..operators.impute import impute_chained, impute_pmm as fill_pmm, nearest_donor_values
from ..operators.quality import profile_rows
from ..operators.running import running_totals
from ..session import output_dir
from ..sources.tables import write_table
from .common import person_weight, persons_with_register
from .models import TARGETS, analysis_frame, linked_persons, run_forest

log = logging.getLogger(__name__)
PK = PERSON_QUEST.key

IMPUTE_CANDIDATES = ["pe040", "pl031", "pl060", "pl200", "pb190", "ph010", "rb080"]


def _imputed(spark: SparkSession, data_dir: str, country: str, sweeps: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """One country's persons before and after their partly missing predictors were filled.

    Columns with a missing share strictly between 0 and 0.8 are filled;
    complete columns serve as predictors; targets and weight are left out.
    """
    df = persons_with_register(spark, data_dir,
                               ["pe040", "pl031", "pl060", "pl200", "pb190", "ph010", "py010n",
                                "py010g", "pb040"], ["rb080"], country=country)
    df = df.withColumns({c: nan_to_null(c) for c in ("pl060", "pl200")}).checkpoint(eager=True)
    fracs = dict(profile_rows(df.select(*IMPUTE_CANDIDATES)))
    todo = [c for c in IMPUTE_CANDIDATES if 0 < fracs[c] < 0.8]
    complete = [c for c in IMPUTE_CANDIDATES if fracs[c] == 0]
    return df, fill_pmm(df, PK, todo, complete, sweeps=sweeps, seed=seed)


def impute_pmm(spark: SparkSession, data_dir: str, country: str = "AT", sweeps: int = 5,
               seed: int = 42) -> DataFrame:
    """Fill partly missing predictors of one country's persons by predictive mean matching."""
    _, filled = _imputed(spark, data_dir, country, sweeps, seed)
    return filled.select("pb010", "pb030", *IMPUTE_CANDIDATES, "py010n", "pb040")


def imputation_check(spark: SparkSession, data_dir: str, country: str = "AT", sweeps: int = 5,
                     seed: int = 42) -> DataFrame:
    """Per column, how much imputation filled in and how far filled values differ from observed ones."""
    return compare_filled(*_imputed(spark, data_dir, country, sweeps, seed), PK, IMPUTE_CANDIDATES)


def compare_filled(before: DataFrame, after: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per column: counts and means of observed and filled values, and their distance.

    The distance is the largest gap between the two cumulative shares over all
    values (0: equal distributions, 1: no overlap); null where nothing was filled.
    """
    was = before.select(*keys, F.struct(*columns).alias("was"))
    now = after.select(*keys, F.struct(*columns).alias("now"))
    cells = was.join(now, keys).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"was.{c}").cast("double").alias("was"),
                 F.col(f"now.{c}").cast("double").alias("now")) for c in columns]))).checkpoint()
    filled = F.when(F.col("was").isNull(), F.col("now"))
    counts = cells.groupBy("column_name").agg(
        F.count("*").alias("n"), F.count_if(F.col("was").isNull()).alias("n_missing"), F.count(filled).alias("n_filled"),
        (F.count(filled) / F.count("*")).alias("filled_share"), F.avg("was").alias("mean_observed"),
        F.avg(filled).alias("mean_filled"))
    values = cells.where("now is not null").select("column_name", "now", F.expr("int(was is null)").alias("new"),
                                                   F.expr("int(was is not null)").alias("old"))
    apart = F.expr("abs(try_divide(below_new + new, all_new) - try_divide(below_old + old, all_old))")
    distance = running_totals(values, ["column_name"], "now", ["new", "old"]).groupBy("column_name").agg(F.max(apart).alias("distance"))
    return counts.join(distance, "column_name", "left")


def pooled_means(copies: DataFrame, columns: list[str], weight: str, number: int) -> DataFrame:
    """``column_name, n, estimate, var_within, var_between, std_error`` over filled copies of the same rows.

    The error joins the sampling error within a copy and the differences
    between the copies, which come from imputing (Rubin's rules).
    """
    cells = copies.select("imputation", F.col(weight).alias("w"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])))
    means = cells.groupBy("imputation", "column_name").agg((F.sum(F.expr("w * x")) / F.sum("w")).alias("mean"))
    spread = F.sum(F.expr("pow(w * (x - mean), 2)")) / F.sum("w") ** 2
    single = cells.join(F.broadcast(means), ["imputation", "column_name"]).groupBy("imputation", "column_name", "mean").agg(
        F.count("*").alias("n"), F.when(F.count("*") > 1, spread * F.count("*") / (F.count("*") - 1)).alias("within"))
    pooled = single.groupBy("column_name").agg(
        F.first("n").alias("n"), F.avg("mean").alias("estimate"), F.avg("within").alias("var_within"),
        (F.var_samp("mean") if number > 1 else F.lit(0.0)).alias("var_between"))
    return pooled.withColumn("std_error", F.sqrt(F.col("var_within") + (1 + 1 / number) * F.col("var_between")))


def pooled_imputed_means(spark: SparkSession, data_dir: str, country: str = "AT", copies: int = 5, sweeps: int = 5,
                         seed: int = 42) -> DataFrame:
    """Means of partly missing answers of persons at work, with errors that include the uncertainty of imputing."""
    persons = persons_with_register(spark, data_dir, ["pe040", "pl031", "pl060", "pl200", "pb190", "ph010", "pb040"],
                                    ["rb050", "rb080", "rb210"], country=country)
    rows = persons.where(F.col("rb210") == 1).select(*PK, person_weight().alias("weight"), *[
        nan_to_null(c).alias(c) if c in ("pl060", "pl200") else F.col(c) for c in IMPUTE_CANDIDATES]).where("weight > 0").checkpoint()
    known = rows.agg(F.count("*").alias("n"), *[F.count(c).alias(c) for c in IMPUTE_CANDIDATES]).first()
    missing = {c: known["n"] - known[c] for c in IMPUTE_CANDIDATES}
    todo = [c for c in IMPUTE_CANDIDATES if 0 < missing[c] < 0.8 * known["n"]]
    complete = [c for c in IMPUTE_CANDIDATES if not missing[c]]
    found = pooled_means(impute_chained(rows, PK, todo, complete, copies, sweeps, seed), todo + complete, "weight", copies)
    counts = spark.createDataFrame([(c, known["n"], m) for c, m in missing.items()], "column_name string, n long, n_missing long")
    out = counts.join(found.drop("n"), "column_name", "left")
    # the copies of a complete column are equal, and differ in rounding only
    between = F.when(F.col("n_missing") > 0, F.col("var_between")).otherwise(F.when(F.col("estimate").isNotNull(), 0.0))
    return out.select("column_name", "n", "n_missing", "estimate", "var_within", between.alias("var_between"),
                      F.when(F.col("n_missing") > 0, F.col("std_error")).otherwise(F.sqrt("var_within")).alias("std_error"))


def donor_match(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Years worked for persons missing them, from a donor of nearest age (same country, year)."""
    df = persons_with_register(spark, data_dir, ["pl200"], ["rb080"])
    rows = df.select(*PK, (F.col("pb010") - F.col("rb080")).cast("int").alias("age"),
                     nan_to_null("pl200").alias("pl200")).where(F.col("age").isNotNull())
    rows = rows.withColumn("_donor", F.col("pl200").isNotNull())
    filled = nearest_donor_values(rows, ["pb020", "pb010"], PK, "age", "pl200", "_donor",
                                  k=5, seed=seed, salt="years")
    recips = rows.where(~F.col("_donor")).select(*PK, "age")
    return recips.join(filled, PK, "left").select(*PK, "age",
                                                  F.col("donor_value").alias("pl200_filled"))


def _predictors(frame: DataFrame) -> list[str]:
    fixed = set(PK) | {"rb210", "weight"} | set(TARGETS)
    return [c for c in frame.columns if c not in fixed]


def _prune(frame: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, list[str], dict]:
    """Drop entirely missing and >= threshold missing predictor columns (targets, weight exempt)."""
    fracs = dict(profile_rows(frame))
    kept = [c for c in _predictors(frame) if fracs[c] < min(threshold, 1.0)]
    dropped = [c for c in _predictors(frame) if c not in kept]
    log.info("dropped sparse predictors: %s", ", ".join(dropped))
    return frame.select(*PK, "weight", *TARGETS, *kept), kept, fracs


def _forests(spark: SparkSession, study: str, frame: DataFrame, feats: list[str],
             floor: float) -> DataFrame:
    """One weighted forest per target; save models, importances and the comparison table."""
    folder = output_dir(spark, study)
    rows, imps = [], []
    for target in TARGETS:
        data = frame.where((F.col(target) > floor) & F.col("weight").isNotNull()) \
                    .select(*PK, target, "weight", *feats)
        res = run_forest(spark, f"{study}_{target}", data, target, feats, ForestSpec())
        rows.append({"model": target, "n": res["n_train"] + res["n_test"], "r2": res["r2"],
                     "rmse": res["rmse"], "mae": res["mae"]})
        imps.append(res["importance"].withColumn("model", F.lit(target)))
    stacked = imps[0]
    for i in imps[1:]:
        stacked = stacked.unionByName(i)
    stacked = stacked.withColumn("category", category_of("variable"))
    write_table(stacked, f"{folder}/importance")
    table = spark.createDataFrame([(r["model"], COMPARISON_LABELS.get(r["model"]), r["n"], r["r2"],
                                    r["rmse"], r["mae"]) for r in rows],
                                  "model string, Modell string, n bigint, r2 double, rmse double, "
                                  "mae double")
    write_table(table.coalesce(1), f"{folder}/comparison")
    return spark.read.parquet(f"{folder}/comparison")


def income_forests_clean(spark: SparkSession, data_dir: str, country: str = "AT",
                         year: int = 2017, floor: float = 1200.0) -> DataFrame:
    """Three income forests on persons with some income above the floor, complete cases only."""
    linked = linked_persons(spark, data_dir, country, year)
    frame = analysis_frame(spark, data_dir, linked, parents=False)
    above = None
    for t in TARGETS:
        term = F.coalesce(F.col(t) > floor, F.lit(False))
        above = term if above is None else above | term
    frame = frame.where(above).checkpoint(eager=True)
    pruned, feats, _ = _prune(frame)
    complete = pruned.dropna("any", subset=feats)
    out = _forests(spark, "income_forests_clean", complete, feats, floor)
    return out.select("model", "n", "r2", "rmse", "mae")


def full_study_frame(spark: SparkSession, data_dir: str, country: str, year: int,
                     without: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Persons at work with targets, weight and complete predictors, and the predictors' names.

    Parents are linked, sparse predictors dropped and the other gaps imputed.
    """
    linked = linked_persons(spark, data_dir, country, year, parents=True)
    frame = analysis_frame(spark, data_dir, linked, parents=True).drop(*without)
    frame = frame.where(F.col("rb210") == 1).checkpoint(eager=True)
    pruned, feats, fracs = _prune(frame)
    todo = [c for c in feats if fracs[c] > 0]
    complete = [c for c in feats if fracs[c] == 0]
    return fill_pmm(pruned, PK, todo, complete, sweeps=5, seed=42), feats


def income_forests_full(spark: SparkSession, data_dir: str, country: str = "AT",
                        year: int = 2017) -> DataFrame:
    """Full study: parents linked, sparse columns dropped, gaps imputed, three targets compared."""
    filled, feats = full_study_frame(spark, data_dir, country, year)
    return _forests(spark, "income_forests_full", filled, feats, 0.0)
