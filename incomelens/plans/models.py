"""Income models: analysis frames, stratified splits, weighted forests and their reports.

Frames are built with DataFrame joins over current rows; forests draw their
rows by weight; splits, folds and permutations are hash-ordered inside bounded
blocks (see ``operators.split`` and ``operators.importance``).
Every fitted model is saved under its own name with its test predictions
and permutation importances.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import lenient_double, nan_to_null
from ..layout import HOUSEHOLD_QUEST, HOUSEHOLD_REGISTER, PERSON_QUEST, PERSON_REGISTER
from ..operators.codebook import load_entries, occupation_band, ord_of
from ..operators.bagged_forests import grow_forests, predict_forests
from ..operators.forest import ForestSpec, fit_forest, load_model, metrics, predict, save_model
from ..operators.importance import permutation_importance, permute_column as shuffle
from ..operators.linking import link_household, link_parents, link_register, parent_lookup
from ..operators.split import assign_folds, stratified_split as split_rows
from ..session import load_dir
from ..sources.tables import read_table, write_table
from .common import codebooks, current_survey, person_weight, persons_with_register
from .linked import income_targets

log = logging.getLogger(__name__)
PK = PERSON_QUEST.key

# Predictors of the gross-wage forests: name -> source column.  The seven
# are a subset of the eleven.
WAGE_SEVEN = {"Educ": "pe040", "Empl": "pl031", "Branch": "pl051", "Hours": "pl060",
              "Experience": "pl200", "Age": None, "Gender": "rb090"}
WAGE_ELEVEN = {**WAGE_SEVEN, "Marital": "pb190", "Health": "ph010", "OwnorRent": "hh021",
               "Degruba": "db100"}

QUEST_COLS = ["px030", "pb040", "pb060", "pb190", "pb210", "pb220a", "pe040", "pl031", "pl040",
              "pl051", "pl060", "pl111", "pl130", "pl150", "pl200", "ph010", "py010n", "py020n",
              "py050n", "py010g"]
REGISTER_COLS = ["rb050", "rb080", "rb090", "rb210", "rb220", "rb230", "rl030", "rl040", "rl050",
                 "rl060"]
HQ_COLS = ["hh010", "hh021", "hh030", "hh050", "hh060", "hx040", "hx060", "hy040n", "hy090n",
           "hy120n"]
HR_COLS = ["db040", "db100"]
TARGETS = ["Y_netto_kombi", "Y_netto", "Y_brutto"]


def linked_persons(spark: SparkSession, data_dir: str, country: str | None, year: int | None,
                   parents: bool = False) -> DataFrame:
    """Current questionnaire persons with register and household columns (and parents)."""
    pq = current_survey(spark, data_dir, PERSON_QUEST, country, year, QUEST_COLS)
    pr = current_survey(spark, data_dir, PERSON_REGISTER, country, year, REGISTER_COLS)
    hq = current_survey(spark, data_dir, HOUSEHOLD_QUEST, country, year, HQ_COLS)
    hr = current_survey(spark, data_dir, HOUSEHOLD_REGISTER, country, year, HR_COLS)
    out = link_register(pq.select(*PK, *QUEST_COLS), pr, REGISTER_COLS)
    out = link_household(out, hq, HQ_COLS, HOUSEHOLD_QUEST)
    out = link_household(out, hr, HR_COLS, HOUSEHOLD_REGISTER)
    if parents:
        cols = ["py010n", "pe040", "pl051", "pl111"]
        lookup = parent_lookup(pr, pq, cols)
        kin = link_parents(pr.select(*PERSON_REGISTER.key, "rb220", "rb230"), lookup, cols)
        kin = kin.drop("rb220", "rb230")
        out = link_register(out, kin, [f"{p}_{c}" for p in ("father", "mother") for c in cols])
    return out


def analysis_frame(spark: SparkSession, data_dir: str, linked: DataFrame, parents: bool) -> DataFrame:
    """Targets, weight and every predictor as numbers, named as in the income reports.

    Text codes (birth country, citizenship, branch, region) become codebook
    levels after trimming and case folding; occupation is banded.
    """
    cb = load_entries(codebooks(spark, data_dir), "long", ["pb210", "pl111", "db040"])
    birth = cb.get("pb210", [])
    branch = cb.get("pl111", [])
    region = cb.get("db040", [])
    t = income_targets(linked)
    cols = {
        **{k: v.alias(k) for k, v in t.items()},
        "Age": (F.col("pb010") - F.col("rb080")).cast("double"),
        "Gender": F.col("rb090"), "Marital": F.col("pb190"),
        "Country_Birth": ord_of(F.upper(F.trim("pb210")), birth),
        "Citizenship": ord_of(F.upper(F.trim("pb220a")), birth),
        "Health": F.col("ph010"), "Educ": F.col("pe040"), "Empl_Status": F.col("pl031"),
        "Empl_Type": F.col("pl040"), "Occupation": occupation_band("pl051"),
        "Branch_NACE": ord_of(F.lower(F.trim("pl111")), branch),
        "Hours": nan_to_null("pl060"), "FirmSize": F.col("pl130"), "Managerial": F.col("pl150"),
        "Experience": nan_to_null("pl200"),
        "Urbanisation": F.col("db100"), "Region": ord_of(F.upper(F.trim("db040")), region),
        "Dwelling": F.col("hh010"), "Rooms": F.col("hh030"), "KeepWarm": F.col("hh050"),
        "Rent": nan_to_null("hh060"), "Tax_Wealth": nan_to_null("hy120n"),
        "HH_Size": F.col("hx040"), "HH_Type": F.col("hx060"),
        "Childcare_Centre": nan_to_null("rl030"), "Childcare_Daycare": nan_to_null("rl040"),
        "Childcare_Minder": nan_to_null("rl050"), "Childcare_Grandp": nan_to_null("rl060"),
    }
    if parents:
        for role, suffix in (("father", "Father"), ("mother", "Mother")):
            cols[f"Income_{suffix}"] = nan_to_null(f"{role}_py010n")
            cols[f"Educ_{suffix}"] = F.col(f"{role}_pe040")
            cols[f"Occup_{suffix}"] = occupation_band(f"{role}_pl051")
            cols[f"Branch_{suffix}"] = ord_of(F.lower(F.trim(f"{role}_pl111")), branch)
    return linked.select(*PK, F.col("rb210"), person_weight().alias("weight"),
                         *[c.cast("double").alias(k) for k, c in cols.items()])


def _save_run(spark: SparkSession, name: str, model, test_scored: DataFrame, label: str,
              importance: DataFrame | None) -> None:
    folder = load_dir(spark, f"models/{name}")
    save_model(spark, model, f"{folder}/model")
    write_table(test_scored.select(*PK, F.col(label).alias("actual"),
                                   F.col("prediction").alias("predicted")), f"{folder}/test_predictions")
    if importance is not None:
        write_table(importance.withColumn("model", F.lit(name)), f"{folder}/importance")


def run_forest(spark: SparkSession, name: str, frame: DataFrame, label: str, features: list[str],
               spec: ForestSpec, importance: bool = True, save: bool = True) -> dict:
    """Split 80/20 by target quartiles, fit, score the test part, save; return the metrics."""
    frame = frame.checkpoint(eager=True)
    parts = split_rows(frame, label, PK, 0.8, spec.seed).checkpoint(eager=True)
    train = parts.where(F.col("is_train"))
    test = parts.where(~F.col("is_train"))
    model = fit_forest(train, features, label, "weight", spec)
    scored = predict(model, test, features).checkpoint(eager=True)
    m = metrics(scored, label)
    imp = permutation_importance(model, test, features, label, PK, spec.seed) if importance else None
    if save:
        _save_run(spark, name, model, scored, label, imp)
    n_train = train.count()
    return {"model": name, "n_train": n_train, "n_test": m["n"], **m,
            "scored": scored, "importance": imp, "fitted": model}


def _metrics_row(spark: SparkSession, rows: list[dict], cols: list[tuple[str, str]]) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in cols)
    return spark.createDataFrame([tuple(r[c] for c, _ in cols) for r in rows], schema)


def predictor_columns(predictors: dict[str, str | None]) -> list[F.Column]:
    """Raw-code predictors as doubles; a None source means age (survey year - birth year)."""
    return [((F.col("pb010") - F.col("rb080")) if src is None else nan_to_null(F.col(src).cast("double")))
            .cast("double").alias(k) for k, src in predictors.items()]


def _wage_frame(spark: SparkSession, data_dir: str, predictors: dict[str, str | None],
                country: str | None, year: int | None) -> DataFrame:
    linked = linked_persons(spark, data_dir, country, year)
    wage = lenient_double("py010g")
    frame = linked.where((F.col("rb210") == 1) & (wage > 0)).select(
        *PK, wage.alias("Lohn"), *predictor_columns(predictors), person_weight().alias("weight"))
    return frame.dropna("any")


WAGE_COLUMNS = [("model", "string"), ("n_train", "bigint"), ("n_test", "bigint"),
                ("r2", "double"), ("rmse", "double"), ("mae", "double")]


def _wage_forest(spark: SparkSession, data_dir: str, name: str, predictors: dict, mtry: int,
                 country: str, year: int) -> DataFrame:
    frame = _wage_frame(spark, data_dir, predictors, country, year)
    res = run_forest(spark, name, frame, "Lohn", list(predictors), ForestSpec(mtry=mtry))
    return _metrics_row(spark, [res], WAGE_COLUMNS)


def wage_forest_eleven(spark: SparkSession, data_dir: str, country: str = "AT",
                       year: int = 2017) -> DataFrame:
    """Weighted gross-wage forest on eleven predictors (4 tried per split), hold-out metrics."""
    return _wage_forest(spark, data_dir, "wage_forest_eleven", WAGE_ELEVEN, 4, country, year)


def wage_forest_seven(spark: SparkSession, data_dir: str, country: str = "AT",
                      year: int = 2017) -> DataFrame:
    """Weighted gross-wage forest on seven predictors (3 tried per split), hold-out metrics."""
    return _wage_forest(spark, data_dir, "wage_forest_seven", WAGE_SEVEN, 3, country, year)


def forest_summary(spark: SparkSession, data_dir: str, country: str = "AT", year: int = 2017) -> DataFrame:
    """Trees, nodes and depth of the two wage forests, with the settings they were fitted with."""
    rows = []
    for name, predictors, mtry in (("seven", WAGE_SEVEN, 3), ("eleven", WAGE_ELEVEN, 4)):
        frame = _wage_frame(spark, data_dir, predictors, country, year).checkpoint()
        if n := frame.count():
            spec = ForestSpec(mtry=mtry)
            train = split_rows(frame, "Lohn", PK, 0.8, spec.seed).where("is_train")
            size = fit_forest(train, list(predictors), "Lohn", "weight", spec).nodes.agg(
                F.count("*").alias("trees"), F.sum("nodes").alias("nodes"), F.max("depth").alias("depth")).first()
            rows.append((name, n, size["trees"], len(predictors), mtry, spec.min_leaf, size["nodes"], size["depth"]))
    return spark.createDataFrame(rows, "model string, n bigint, trees int, predictors int, tried_per_split int, "
                                       "min_leaf int, total_nodes bigint, max_depth int")


def saved_model_scoring(spark: SparkSession, data_dir: str, country: str = "AT", year: int = 2017) -> DataFrame:
    """Gross wages of all later years, predicted by one year's wage forest after saving and reloading it.

    Every person at work with known predictors is scored, whether the wage is
    known or not.  Without any training row the predictions are null.
    """
    persons = persons_with_register(
        spark, data_dir, ["py010g", "pe040", "pl031", "pl051", "pl060", "pl200", "pb040"],
        ["rb050", "rb080", "rb090", "rb210"], country=country)
    feats, spec = list(WAGE_SEVEN), ForestSpec(mtry=3)
    known = persons.where(F.col("rb210") == 1).select(
        *PK, lenient_double("py010g").alias("actual"), person_weight().alias("weight"),
        *predictor_columns(WAGE_SEVEN)).dropna("any", subset=feats).checkpoint()
    later = known.where(F.col("pb010") > year)
    rows = known.where((F.col("pb010") == year) & (F.col("actual") > 0) & F.col("weight").isNotNull())
    if rows.isEmpty():
        return later.select(*PK, "actual", F.lit(None).cast("double").alias("predicted"))
    train = split_rows(rows, "actual", PK, 0.8, spec.seed).where("is_train")
    folder = load_dir(spark, "saved_model_scoring") + "/model"
    save_model(spark, fit_forest(train, feats, "actual", "weight", spec), folder)
    return predict(load_model(spark, folder, feats, spec.seed), later, feats).select(*PK, "actual", F.col("prediction").alias("predicted"))


def _fit_predict_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wage_frame(spark, data_dir, WAGE_SEVEN, None, None)


def forest_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seven-predictor wage forest on the training rows; one row per test person."""
    res = run_forest(spark, "forest_fit_predict", _fit_predict_frame(spark, data_dir), "Lohn",
                     list(WAGE_SEVEN), ForestSpec(mtry=3), importance=False)
    return res["scored"].select(*PK, F.col("Lohn").alias("actual"),
                                F.col("prediction").alias("predicted"))


def importance_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation importance of the seven predictors of the wage forest on its test rows."""
    res = run_forest(spark, "importance_permutation", _fit_predict_frame(spark, data_dir), "Lohn",
                     list(WAGE_SEVEN), ForestSpec(mtry=3), importance=True)
    return res["importance"].select("variable", "importance", F.col("rank").cast("int"))


def forest_oof(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Out-of-fold R² of the wage forest: k hash folds, each scored by a forest of the others."""
    frame = assign_folds(_fit_predict_frame(spark, data_dir), PK, k).checkpoint(eager=True)
    feats = list(WAGE_SEVEN)
    # the forest that scores a fold is named by it and fitted on all other rows
    others = frame.withColumn("scores", F.explode(F.sequence(F.lit(1), F.lit(k)))).where(F.col("scores") != F.col("fold"))
    forests = grow_forests(others, "scores", PK, feats, "Lohn", "weight", ForestSpec(mtry=3))
    scored = predict_forests(frame, forests, "fold", PK).select("fold", "Lohn", "prediction").checkpoint(eager=True)
    err = F.col("Lohn") - F.col("prediction")
    agg = [F.count(F.lit(1)).alias("n"),
           (1 - F.sum(err * err) / (F.var_pop("Lohn") * F.count(F.lit(1)))).alias("r2")]
    per_fold = scored.groupBy("fold").agg(*agg)
    overall = scored.agg(*agg).select(F.lit(0).alias("fold"), "n", "r2")
    return per_fold.unionByName(overall).select(F.col("fold").cast("int"), "n", "r2")


def permute_column(spark: SparkSession, data_dir: str, column: str = "pl060",
                   seed: int = 42) -> DataFrame:
    """Questionnaire rows with one column's values shuffled across rows (seeded)."""
    df = read_table(spark, data_dir, "pers_quest")
    return shuffle(df, column, seed).select("pb030", "loaded_at", F.col("shuffled").cast("double"))


def multi_target(spark: SparkSession, data_dir: str, country: str = "AT") -> DataFrame:
    """The same forest for three income targets on one shared frame; one row per target."""
    linked = linked_persons(spark, data_dir, country, None)
    feats = list(WAGE_SEVEN)
    base = linked.select(*PK, person_weight().alias("weight"),
                         *[v.alias(k) for k, v in income_targets(linked).items()],
                         *predictor_columns(WAGE_SEVEN)).checkpoint(eager=True)
    rows = []
    for target in TARGETS:
        data = base.where(F.col(target) > 0).select(*PK, target, "weight", *feats).dropna("any")
        res = run_forest(spark, f"multi_target_{target}", data, target, feats,
                         ForestSpec(mtry=2), importance=False)
        rows.append({"target": target, "n": res["n_train"] + res["n_test"], "r2": res["r2"],
                     "rmse": res["rmse"], "mae": res["mae"]})
    return _metrics_row(spark, rows, [("target", "string"), ("n", "bigint"), ("r2", "double"),
                                      ("rmse", "double"), ("mae", "double")])


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Current questionnaire persons with a net wage, split 80/20 within its quartile groups."""
    pq = current_survey(spark, data_dir, PERSON_QUEST, columns=["py010n"])
    rows = pq.select(*PK, nan_to_null("py010n").alias("py010n")).where(F.col("py010n").isNotNull())
    out = split_rows(rows, "py010n", PK, 0.8, seed)
    return out.select(*PK, F.col("quartile").cast("int"), "is_train")

