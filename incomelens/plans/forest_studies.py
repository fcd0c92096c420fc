"""Studies with forests that draw persons by their survey weight.

They need what Spark ML's forest doesn't offer: predictions by trees that never
saw a person, one forest per country or per income target grown in the same
jobs, and models kept as a plain table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import lenient_double
from ..layout import PERSON_QUEST
from ..operators.bagged_forests import (BAGGED, Forests, forest_nodes, forests_from_nodes, grow_forests,
                                        predict_forests)
from ..operators.forest import ForestSpec
from ..operators.importance import shuffle_within
from ..operators.quantiles import maybe_broadcast
from ..operators.split import stratified_split
from ..session import load_dir
from ..sources.bundles import read_bundle, read_manifest, save_bundle
from .common import person_weight, persons_with_register
from .income import full_study_frame
from .models import TARGETS, WAGE_SEVEN, predictor_columns

PK = PERSON_QUEST.key
FEATURES = list(WAGE_SEVEN)
LEAST_PERSONS = 20
WAGE_SPEC = ForestSpec(mtry=3, max_depth=BAGGED.max_depth)


def wage_earners(spark: SparkSession, data_dir: str, country: str | None = None, year: int | None = None) -> DataFrame:
    """Persons at work with a gross wage (``actual``), a weight and all seven predictors."""
    persons = persons_with_register(
        spark, data_dir, ["py010g", "pe040", "pl031", "pl051", "pl060", "pl200", "pb040"],
        ["rb050", "rb080", "rb090", "rb210"], country=country, year=year)
    rows = persons.where(F.col("rb210") == 1).select(
        *PK, person_weight().alias("weight"), lenient_double("py010g").alias("actual"), *predictor_columns(WAGE_SEVEN))
    return rows.where((F.col("actual") > 0) & (F.col("weight") > 0)).dropna("any")


def wage_forest_unseen(spark: SparkSession, data_dir: str, country: str = "AT", year: int = 2017) -> DataFrame:
    """Every worker's gross wage beside the mean prediction of the trees that never drew them."""
    rows = wage_earners(spark, data_dir, country, year).checkpoint()
    forests = grow_forests(rows, "pb020", PK, FEATURES, "actual", "weight", WAGE_SPEC)
    return predict_forests(rows, forests, "pb020", PK, "weight").select(
        "pb030", "weight", "actual", "draws", "trees_without", F.col("unseen_prediction").alias("predicted"))


def forest_importance(test: DataFrame, forests: Forests, model: str, ids: list[str], label: str,
                      seed: int = 42) -> DataFrame:
    """``model, variable, importance``: how much the squared error grows if a predictor is shuffled in its model."""
    error = lambda df, *keys: predict_forests(df, forests, model, ids).groupBy(model, *keys).agg(
        F.avg((F.col(label) - F.col("prediction")) ** 2).alias("mse"))
    mixed = shuffle_within(test.select(*dict.fromkeys([model, *ids, label, *forests.features])), [model], ids,
                           forests.features, seed)
    plain = error(test).withColumnRenamed("mse", "plain")
    return error(mixed, "variable").join(F.broadcast(plain), model).select(
        model, "variable", (F.col("mse") - F.col("plain")).alias("importance"))


def importance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which predictors matter for the gross wage in each country, each by its own forest.

    Countries with fewer than 20 persons are listed without importances.
    """
    rows = wage_earners(spark, data_dir).checkpoint()
    counts = rows.groupBy("pb020").agg(F.count("*").alias("n"))
    enough = rows.join(maybe_broadcast(counts, counts.count()), "pb020").where(F.col("n") >= LEAST_PERSONS)
    parts = stratified_split(enough, "actual", PK, groups=["pb020"]).checkpoint()
    forests = grow_forests(parts.where("is_train"), "pb020", PK, FEATURES, "actual", "weight", WAGE_SPEC)
    found = forest_importance(parts.where("not is_train"), forests, "pb020", PK, "actual").checkpoint()
    order = Window.partitionBy("pb020").orderBy(F.desc("importance"), "variable")
    total = F.sum("importance").over(Window.partitionBy("pb020"))
    ranked = found.withColumn("rank", F.row_number().over(order)).withColumn(
        "rel_pct", F.when(total != 0, F.bround(100 * F.col("importance") / total, 1)))
    means = ranked.groupBy("variable").agg(F.avg("rank").alias("mean_rank"))
    listed = counts.withColumn("variable", F.explode(F.array(*map(F.lit, FEATURES))))
    return (listed.join(ranked, ["pb020", "variable"], "left").join(means, "variable", "left")
            .select("pb020", "variable", "n", "importance", "rel_pct", "rank", "mean_rank"))


def wage_effects(spark: SparkSession, data_dir: str, country: str = "AT", year: int = 2017) -> DataFrame:
    """How the predicted gross wage changes with one predictor alone, beside the plain differences.

    The forest tells a predictor's values apart only where a tree cuts, which
    is at most 31 places.  So everybody is scored once per predictor and range
    between cuts, however many values there are, all in one walk down each tree.
    """
    rows = wage_earners(spark, data_dir, country, year).checkpoint()
    train = stratified_split(rows, "actual", PK).where("is_train")
    forests = grow_forests(train, "pb020", PK, FEATURES, "actual", "weight", WAGE_SPEC)
    cuts = {f: own.tolist() for f, own in zip(FEATURES, forests.cuts.get(country, [np.empty(0)] * len(FEATURES)))}
    places = [(f, place) for f in FEATURES for place in range(len(cuts[f]) + 1)]
    asked = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "pos int, variable string, place int")
    weighted = lambda c: F.sum(F.col("weight") * F.col(c)) / F.sum("weight")
    predicted = (predict_forests(rows.select("pb020", "weight", *FEATURES), forests, "pb020", PK, moved=True)
                 .select("weight", F.posexplode("moved_predictions").alias("pos", "prediction"))
                 .groupBy("pos").agg(weighted("prediction").alias("predicted")).join(F.broadcast(asked), "pos").drop("pos"))
    below = lambda f: F.aggregate(F.array(*map(F.lit, cuts[f])).cast("array<double>"), F.lit(0),
                                  lambda n, cut: n + (F.col(f) > cut).cast("int"))
    values = rows.select("weight", "actual", F.inline(F.array(*[
        F.struct(F.lit(f).alias("variable"), F.col(f).alias("value"), below(f).alias("place")) for f in FEATURES])))
    return (values.groupBy("variable", "value", "place").agg(F.count("*").alias("persons"), weighted("actual").alias("mean_wage"))
            .join(F.broadcast(predicted), ["variable", "place"], "left")
            .select("variable", "value", "persons", "mean_wage", "predicted"))


def _income_rows(spark: SparkSession, data_dir: str, country: str, year: int) -> tuple[DataFrame, list[str]]:
    """One row per income target and person who has it, split into training and test rows."""
    frame, features = full_study_frame(spark, data_dir, country, year, without=("Empl_Type",))
    rows = frame.where("weight > 0").select(*PK, "weight", *features, F.inline(F.array(*[
        F.struct(F.lit(t).alias("model"), F.col(t).alias("actual")) for t in TARGETS]))).where("actual > 0").checkpoint()
    return stratified_split(rows, "actual", [*PK, "model"], groups=["model"]).drop("quartile").checkpoint(), features


def _fit_measures(scored: DataFrame) -> DataFrame:
    """Per model: persons, and how well test and unseen training rows are predicted."""
    def r2(error: F.Column, actual: F.Column) -> F.Column:
        spread = F.var_pop(actual) * F.count(actual)
        return F.when(spread > 0, 1 - F.sum(error * error) / spread)

    test = F.when(~F.col("is_train"), F.col("actual"))
    unseen = F.when(F.col("is_train") & F.col("unseen_prediction").isNotNull(), F.col("actual"))
    error = test - F.col("prediction")
    found = scored.groupBy("model").agg(
        F.count("*").alias("n"), r2(error, test).alias("r2_test"),
        r2(unseen - F.col("unseen_prediction"), unseen).alias("r2_oob"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"))
    models = scored.sparkSession.createDataFrame([(t,) for t in TARGETS], "model string")
    return models.join(found, "model", "left").fillna(0, ["n"])


def income_model_fit(spark: SparkSession, data_dir: str, country: str = "AT", year: int = 2017) -> DataFrame:
    """Hold-out and out-of-bag R² of the full study's three income forests.

    A training row is predicted only by the trees that never drew it.  An
    out-of-bag R² far above that of the test rows would show overfitting.
    """
    rows, features = _income_rows(spark, data_dir, country, year)
    forests = grow_forests(rows.where("is_train"), "model", [*PK, "model"], features, "actual", "weight")
    return _fit_measures(predict_forests(rows, forests, "model", [*PK, "model"], "weight"))


def save_income_study(spark: SparkSession, data_dir: str, folder: str, country: str = "AT", year: int = 2017) -> DataFrame:
    """Fit the three income forests and save them with all their results; returns the scored rows."""
    rows, features = _income_rows(spark, data_dir, country, year)
    ids = [*PK, "model"]
    forests = grow_forests(rows.where("is_train"), "model", ids, features, "actual", "weight")
    scored = predict_forests(rows, forests, "model", ids, "weight").checkpoint()
    save_bundle(spark, folder, {
        "trees": forest_nodes(spark, forests),
        "metrics": _fit_measures(scored),
        "predictions": scored.select("model", *PK, "is_train", "actual", F.col("prediction").alias("predicted")),
        "importances": forest_importance(rows.where("not is_train"), forests, "model", ids, "actual"),
    }, {"country": country, "year": year, "features": features, "seed": forests.seed})
    return scored


def load_income_forest(spark: SparkSession, folder: str, name: str) -> Forests:
    """One saved income forest by its name, ready to predict."""
    about = read_manifest(spark, folder)["about"]
    return forests_from_nodes(read_bundle(spark, folder, "trees", name), about["features"], about["seed"])


def income_study_bundle(spark: SparkSession, data_dir: str, country: str = "AT", year: int = 2017) -> DataFrame:
    """Save the full income study as one bundle, reload each forest by name and score everybody again."""
    folder = load_dir(spark, "income_study")
    scored = save_income_study(spark, data_dir, folder, country, year)
    again = None
    for name in TARGETS:
        part = scored.where(F.col("model") == name)
        if part.isEmpty():
            continue
        rows = part.select("model", *PK, "is_train", "actual", F.col("prediction").alias("predicted"),
                           *[c for c in scored.columns if c in read_manifest(spark, folder)["about"]["features"]])
        part = predict_forests(rows, load_income_forest(spark, folder, name), "model", PK)
        again = part if again is None else again.unionByName(part)
    columns = ["model", "pb030", "is_train", "actual", "predicted"]
    if again is None:
        return scored.withColumnsRenamed({"prediction": "predicted"}).select(*columns, F.col("predicted").alias("reloaded"))
    return again.select(*columns, F.col("prediction").alias("reloaded"))
