"""Report jobs over stored model runs: metrics, importance tables, chart data.

Stored importances hold one row per run and predictor, predictions one row
per run and scored person; both grow with the number of runs.  Rankings are
windows partitioned by run (a run has one row per predictor), metrics are
single-pass aggregations with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.categories import (COMPARISON_LABELS, MODEL_LABELS, OTHER_CATEGORY,
                                   PREDICTOR_CATEGORIES, category_of, label_from)
from ..session import load_dir
from ..sources.tables import read_table, write_partitioned


def importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fit_importance")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fit_predictions")


def fit_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> list[F.Column]:
    """Aggregates n, r2 (= 1 - SSE/SST, null when SST = 0), rmse and mae, unweighted.

    SST is count * population variance, which Spark merges stably across
    partitions, so one pass suffices.
    """
    err = F.col(actual) - F.col(predicted)
    sse = F.sum(err * err)
    sst = F.var_pop(actual) * F.count(F.lit(1))
    return [F.count(F.lit(1)).alias("n"),
            F.when(sst != 0, 1 - sse / sst).alias("r2"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae")]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out n, R², RMSE and MAE of every stored run."""
    test = predictions(spark, data_dir).where(~F.col("is_train"))
    return test.groupBy("run_id").agg(F.first("model").alias("model"), *fit_metrics(test)) \
               .select("run_id", "model", "n", "r2", "rmse", "mae")


def share_columns(df: DataFrame, part: str, value: str) -> DataFrame:
    """Add rank (value desc, variable asc) and rel_pct (percent of the part's sum, 1 decimal)."""
    w_rank = Window.partitionBy(part).orderBy(F.col(value).desc(), F.col("variable").asc())
    total = F.sum(value).over(Window.partitionBy(part))
    return df.withColumn("rank", F.row_number().over(w_rank)) \
             .withColumn("rel_pct", F.when(total != 0, F.bround(100 * F.col(value) / total, 1)))


def importance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and percent share of every predictor within its run."""
    df = share_columns(importances(spark, data_dir), "run_id", "importance")
    return df.select("run_id", "variable", "importance", "rank", "rel_pct")


def head_n(spark: SparkSession, data_dir: str, run: str | None = None, n: int = 15) -> DataFrame:
    """The first ``n`` predictors of one run (default: the smallest run id) by importance."""
    imp = importances(spark, data_dir)
    if run is None:
        run = imp.agg(F.min("run_id")).first()[0]
    top = imp.where(F.col("run_id") == run).orderBy(F.col("importance").desc(),
                                                    F.col("variable").asc()).limit(n)
    w = Window.orderBy(F.col("importance").desc(), F.col("variable").asc())
    return top.select("variable", "importance", F.row_number().over(w).alias("position"))


def mean_importance(imp: DataFrame) -> DataFrame:
    return imp.groupBy("model", "variable").agg(F.avg("importance").alias("mean_importance"))


def top_n_ties(spark: SparkSession, data_dir: str, model: str = "Y_netto", n: int = 20) -> DataFrame:
    """Top ``n`` predictors of a model by mean importance over its runs, ties at the cut kept."""
    means = mean_importance(importances(spark, data_dir).where(F.col("model") == model))
    w = Window.partitionBy("model").orderBy(F.col("mean_importance").desc())
    return means.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n) \
                .select("variable", "mean_importance", "rank")


def top_n_per_group(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` predictors of every run, ties at the cut kept."""
    w = Window.partitionBy("run_id").orderBy(F.col("importance").desc())
    df = importances(spark, data_dir).withColumn("rank", F.rank().over(w))
    return df.where(F.col("rank") <= n).select("run_id", "model", "variable", "importance", "rank")


def category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors in display order: mean importance ascending, then name.

    The window runs over one row per predictor name, a vocabulary that does
    not grow with the number of runs.
    """
    means = importances(spark, data_dir).groupBy("variable").agg(
        F.avg("importance").alias("mean_importance"))
    w = Window.orderBy(F.col("mean_importance").asc(), F.col("variable").asc())
    return means.withColumn("plot_order", F.row_number().over(w))


def category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic category of every stored predictor row."""
    return importances(spark, data_dir).select("run_id", "variable",
                                               category_of("variable").alias("category"))


def relabel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable name of every stored model target (null for unknown targets)."""
    return importances(spark, data_dir).select("model").distinct() \
        .withColumn("model_label", label_from(MODEL_LABELS, "model"))


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model importance tables stacked by column name; missing columns become null.

    The gross-wage table is built without its country column to show the
    fill; the stack then has every input row once.
    """
    imp = importances(spark, data_dir)
    parts = [imp.where(F.col("model") == "Y_netto_kombi"),
             imp.where(F.col("model") == "Y_netto"),
             imp.where(F.col("model") == "Y_brutto").drop("country")]
    rest = imp.where(~F.col("model").isin("Y_netto_kombi", "Y_netto", "Y_brutto"))
    out = parts[0]
    for p in parts[1:] + [rest]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("run_id", "model", "country", "year", "variable", "importance")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of importance per topic category within every run, with readable model names."""
    df = share_columns(importances(spark, data_dir), "run_id", "importance")
    return df.groupBy("run_id", "model", category_of("variable").alias("category")) \
             .agg(F.sum("rel_pct").alias("pct")) \
             .select("run_id", label_from(MODEL_LABELS, "model").alias("model_label"),
                     "category", "pct")


def report_importance(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Bar-chart data: top ``n`` predictors per model with share, label text and category."""
    means = mean_importance(importances(spark, data_dir))
    total = F.sum("mean_importance").over(Window.partitionBy("model"))
    w = Window.partitionBy("model").orderBy(F.col("mean_importance").desc())
    df = (means.withColumn("rel_pct", F.when(total != 0,
                                             F.bround(100 * F.col("mean_importance") / total, 1)))
               .withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n))
    return df.select("model", "variable", "mean_importance", "rel_pct",
                     F.format_string("%.1f%%", F.col("rel_pct")).alias("label"),
                     category_of("variable").alias("category"), "rank")


def pred_vs_actual_bins(spark: SparkSession, data_dir: str, width: float = 1000.0) -> DataFrame:
    """Counts of test rows per (model, actual bin, predicted bin); bins are floor(value / width)."""
    test = predictions(spark, data_dir).where(~F.col("is_train"))
    return test.groupBy("model",
                        F.floor(F.col("actual") / width).cast("long").alias("actual_bin"),
                        F.floor(F.col("predicted") / width).cast("long").alias("predicted_bin")) \
               .agg(F.count(F.lit(1)).alias("n"))


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scored rows with residual, absolute error and split name."""
    df = predictions(spark, data_dir)
    res = F.col("actual") - F.col("predicted")
    return df.select("run_id", "person_id", "model", "actual", "predicted",
                     res.alias("residual"), F.abs(res).alias("abs_error"),
                     F.when(F.col("is_train"), "train").otherwise("test").alias("split"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model target pooling its runs: test R², RMSE, MAE, rows and runs."""
    df = predictions(spark, data_dir)
    err = F.col("actual") - F.col("predicted")
    is_test = ~F.col("is_train")
    t_act = F.when(is_test, F.col("actual"))
    t_err = F.when(is_test, err)
    n_test = F.sum(is_test.cast("long"))
    sse = F.sum(t_err * t_err)
    sst = F.var_pop(t_act) * n_test
    return df.groupBy("model").agg(
        F.when(sst != 0, 1 - sse / sst).alias("r2_test"),
        F.sqrt(F.avg(t_err * t_err)).alias("rmse"),
        F.avg(F.abs(t_err)).alias("mae"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("run_id").alias("runs")
    ).select("model", label_from(COMPARISON_LABELS, "model").alias("Modell"),
             "r2_test", "rmse", "mae", "n", "runs")


def model_results_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store importances and predictions keyed by model and run, reload, and summarise per run.

    Tables are partitioned by model only: runs grow with the data, and a folder
    for each would give many small files.
    """
    folder = load_dir(spark, "model_results")
    write_partitioned(importances(spark, data_dir), f"{folder}/importance", ["model"])
    write_partitioned(predictions(spark, data_dir), f"{folder}/predictions", ["model"])
    imp = spark.read.parquet(f"{folder}/importance")
    pred = spark.read.parquet(f"{folder}/predictions")
    a = imp.groupBy("run_id", "model").agg(F.count(F.lit(1)).alias("n_importance"),
                                          F.sum("importance").alias("sum_importance"))
    b = pred.groupBy("run_id", "model").agg(F.count(F.lit(1)).alias("n_predictions"),
                                           F.sum(F.col("is_train").cast("long")).alias("n_train"))
    out = a.join(b, ["run_id", "model"], "full")
    return out.select("run_id", "model",
                      F.coalesce("n_importance", F.lit(0)).alias("n_importance"),
                      F.coalesce("n_predictions", F.lit(0)).alias("n_predictions"),
                      F.coalesce("n_train", F.lit(0)).alias("n_train"),
                      F.coalesce("sum_importance", F.lit(0.0)).alias("sum_importance"))


_CAT_SQL = ("case " + " ".join(
    "when variable in ({}) then '{}'".format(", ".join(f"'{v}'" for v in names), cat)
    for cat, names in PREDICTOR_CATEGORIES.items()) + f" else '{OTHER_CATEGORY}' end")
_MODEL_SQL = ("case model when 'Y_netto' then 'Nettolohn' when 'Y_brutto' then 'Bruttolohn' "
              "when 'Y_netto_kombi' then 'Netto-Kombi' end")

REGRESSION_METRICS_SQL = """
select run_id, any_value(model) as model, count(*) as n,
  case when var_pop(actual) * count(*) <> 0
       then 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) end as r2,
  sqrt(avg((actual - predicted) ^ 2)) as rmse, avg(abs(actual - predicted)) as mae
from fit_predictions where not is_train group by run_id
"""
IMPORTANCE_SHARE_SQL = """
select run_id, variable, importance,
  cast(row_number() over (partition by run_id order by importance desc, variable) as integer) as rank,
  case when sum(importance) over (partition by run_id) <> 0 then
    round_even(100 * importance / sum(importance) over (partition by run_id), 1) end as rel_pct
from fit_importance
"""
HEAD_N_SQL = """
select variable, importance,
  cast(row_number() over (order by importance desc, variable) as integer) as position
from fit_importance where run_id = (select min(run_id) from fit_importance)
order by importance desc, variable limit 15
"""
TOP_N_TIES_SQL = """
select * from (select variable, avg(importance) as mean_importance,
  cast(rank() over (order by avg(importance) desc) as integer) as rank
  from fit_importance where model = 'Y_netto' group by variable) where rank <= 20
"""
TOP_N_PER_GROUP_SQL = """
select * from (select run_id, model, variable, importance,
  cast(rank() over (partition by run_id order by importance desc) as integer) as rank
  from fit_importance) where rank <= 10
"""
CATEGORY_ORDER_SQL = """
select variable, avg(importance) as mean_importance,
  cast(row_number() over (order by avg(importance), variable) as integer) as plot_order
from fit_importance group by variable
"""
CATEGORY_MAP_SQL = f"select run_id, variable, {_CAT_SQL} as category from fit_importance"
RELABEL_MODEL_SQL = f"select model, {_MODEL_SQL} as model_label from (select distinct model from fit_importance)"
STACK_MODELS_SQL = """
select run_id, model, case when model = 'Y_brutto' then null else country end as country,
  year, variable, importance from fit_importance
"""
CATEGORY_SHARE_SQL = f"""
with s as (select run_id, model, variable,
  case when sum(importance) over (partition by run_id) <> 0 then
    round_even(100 * importance / sum(importance) over (partition by run_id), 1) end as rel_pct
  from fit_importance)
select run_id, {_MODEL_SQL} as model_label, {_CAT_SQL} as category, sum(rel_pct) as pct
from s group by run_id, model, {_CAT_SQL}
"""
REPORT_IMPORTANCE_SQL = f"""
with m as (select model, variable, avg(importance) as mean_importance from fit_importance group by all),
s as (select *, case when sum(mean_importance) over (partition by model) <> 0 then
        round_even(100 * mean_importance / sum(mean_importance) over (partition by model), 1) end as rel_pct,
      cast(rank() over (partition by model order by mean_importance desc) as integer) as rank from m)
select model, variable, mean_importance, rel_pct, printf('%.1f%%', rel_pct) as label,
  {_CAT_SQL} as category, rank from s where rank <= 20
"""
PRED_VS_ACTUAL_BINS_SQL = """
select model, cast(floor(actual / 1000) as bigint) as actual_bin,
  cast(floor(predicted / 1000) as bigint) as predicted_bin, count(*) as n
from fit_predictions where not is_train group by all
"""
PREDICTIONS_TABLE_SQL = """
select run_id, person_id, model, actual, predicted, actual - predicted as residual,
  abs(actual - predicted) as abs_error, case when is_train then 'train' else 'test' end as split
from fit_predictions
"""
MODEL_COMPARISON_SQL = """
select model, case model when 'Y_netto_kombi' then 'Netto-Kombi' when 'Y_netto' then 'Nettolohn (PY010N)'
  when 'Y_brutto' then 'Bruttolohn (PY010G)' end as Modell,
  1 - sum(case when not is_train then (actual - predicted) ^ 2 end)
    / (var_pop(case when not is_train then actual end) * sum(case when not is_train then 1 else 0 end)) as r2_test,
  sqrt(avg(case when not is_train then (actual - predicted) ^ 2 end)) as rmse,
  avg(case when not is_train then abs(actual - predicted) end) as mae,
  count(*) as n, count(distinct run_id) as runs
from fit_predictions group by model
"""
MODEL_RESULTS_STORE_SQL = """
with a as (select run_id, model, count(*) as n_importance, sum(importance) as sum_importance
           from fit_importance group by all),
b as (select run_id, model, count(*) as n_predictions, sum(case when is_train then 1 else 0 end) as n_train
      from fit_predictions group by all)
select coalesce(a.run_id, b.run_id) as run_id, coalesce(a.model, b.model) as model,
  coalesce(n_importance, 0) as n_importance, coalesce(n_predictions, 0) as n_predictions,
  coalesce(n_train, 0) as n_train, coalesce(sum_importance, 0) as sum_importance
from a full join b on a.run_id = b.run_id and a.model = b.model
"""
