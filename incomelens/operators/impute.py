"""Donor imputation: nearest-donor search and predictive mean matching.

Nearest donors are found without pairing rows: recipients and donors are
sorted together by group and score over range partitions.  Each recipient looks
at ``k`` donors on each side in that order, keeps the ``k`` closest and takes
one of them by a seeded hash.  A partition also gets the nearest donors of its
neighbours, so its edges don't matter.

Predictive mean matching scores every partly missing column by a linear
regression on the other columns; a missing value takes the observed value of a
donor with a near score.  Several sweeps refine the fill.  A sweep fits all
regressions in one pass and searches the donors of all columns together, so
its number of jobs doesn't grow with the columns.

``impute_chained`` updates the columns one after another instead, draws the
regression coefficients at random and makes several filled copies at once, so
that estimates can show how uncertain the filled values are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_missing
from ..sources.tables import stored

DEFAULT_BLOCK_ROWS = 200_000


def nearest_donor_values(rows: DataFrame, groups: list[str], id_cols: list[str], score: str,
                         value: str, is_donor: str, k: int = 5, seed: int = 42, salt: str = "",
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(groups..., id_cols..., donor_value) for every recipient (``is_donor`` false) with a donor.

    Donors are rows of the same groups with ``is_donor`` true; the value comes
    from one of the ``k`` donors with the closest ``score``.  Recipients whose
    group has no donor are absent.
    """
    keys = list(dict.fromkeys(groups + id_cols))
    known = rows.where(F.col(is_donor).isNotNull())
    for g in groups:
        known = known.where(F.col(g).isNotNull())
    base = known.select(*keys, F.col(score).cast("double").alias("_s"), F.col(value).alias("_v"), F.col(is_donor).alias("_d"),
                        F.xxhash64(F.lit(0), *groups).alias("_g"), F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys).alias("_h")).checkpoint()
    blocks = max(1, math.ceil(base.count() / block_rows))
    placed = (base.repartitionByRange(blocks, *groups, "_s", *id_cols)
              .sortWithinPartitions(*groups, "_s", F.col("_d").desc(), *id_cols)
              .withColumn("_p", F.spark_partition_id()).checkpoint())
    kind = {f.name: f.dataType.simpleString() for f in placed.schema.fields}

    def outermost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for donors in _whole(batches):
            first, last = (donors.filter(pc.equal(donors["_g"], donors["_g"][i])) for i in (0, len(donors) - 1))
            for part, upper in ((first[:k], False), (last[max(0, len(last) - k):], True)):
                part = part.append_column("upper", pa.array([upper] * len(part), pa.bool_()))
                yield from part.append_column("place", pa.array(range(len(part)), pa.int32())).to_batches()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole(batches):
            yield from _near_values(block, edges, keys, k).to_batches()

    # at most 2k donors of each block
    edges = placed.where("_d").select("_p", "_g", "_s", "_v").mapInArrow(
        outermost, f"_p int, _g long, _s double, _v {kind['_v']}, upper boolean, place int").toArrow()
    edges = edges.sort_by([("_p", "ascending"), ("place", "ascending")])
    found = placed.mapInArrow(search, ", ".join(f"`{c}` {kind[c]}" for c in keys) + f", donor_value {kind['_v']}")
    return found.dropDuplicates(keys)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition as one table, or nothing if it has none."""
    found = [b for b in batches if len(b)]
    if found:
        yield pa.Table.from_batches(found)


def _near_values(block: pa.Table, edges: pa.Table, keys: list[str], k: int) -> pa.Table:
    """The recipients of a sorted block, each with the value of one of its ``k`` closest donors."""
    own, is_donor = block["_p"][0], block["_d"].to_numpy()
    # a group that goes on in other blocks is the last or the first one there
    below = edges.filter(pc.and_(edges["upper"], pc.and_(pc.less(edges["_p"], own), pc.equal(edges["_g"], block["_g"][0]))))
    above = edges.filter(pc.and_(pc.invert(edges["upper"]), pc.and_(pc.greater(edges["_p"], own), pc.equal(edges["_g"], block["_g"][-1]))))
    below = below[max(0, len(below) - k):]
    donors = pa.concat_tables([t.select(["_g", "_s", "_v"]) for t in (below, block.filter(block["_d"]), above[:k])], promote_options="default")
    if not len(donors):
        return block[:0].select(keys).append_column("donor_value", donors["_v"])
    asked = np.flatnonzero(~is_donor)
    near = (len(below) + np.cumsum(is_donor)[asked])[:, None] + np.arange(-k, k)
    inside = (near >= 0) & (near < len(donors))
    near = np.where(inside, near, 0)
    inside &= donors["_g"].to_numpy()[near] == block["_g"].to_numpy()[asked][:, None]
    apart = np.abs(block["_s"].to_numpy()[asked][:, None] - donors["_s"].to_numpy()[near])
    closest, number = np.lexsort((apart, ~inside), axis=1), np.minimum(inside.sum(1), k)
    each = np.arange(len(asked))
    near = near[each, closest[each, block["_h"].to_numpy()[asked] % np.maximum(number, 1)]]
    return block.select(keys).take(asked[number > 0]).append_column("donor_value", donors["_v"].take(near[number > 0]))


def _regressions(rows: DataFrame, targets: list[str], predictors: list[str]) -> np.ndarray:
    """Coefficients (constant first) of each target on all other columns, from rows that know it.

    Spark sums the products of the columns; only these sums reach the driver.
    """
    columns = targets + predictors
    width = len(columns) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(targets), width, width))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[columns].to_numpy(float)])
            for i, c in enumerate(targets):
                known = x[~batch[f"_miss_{c}"].to_numpy(bool)]
                total[i] += known.T @ known
        yield pd.DataFrame({"place": np.arange(total.size), "part": total.ravel()})

    wide = rows.select(*[F.col(c).cast("double").alias(c) for c in columns], *[f"_miss_{c}" for c in targets])
    sums = wide.mapInPandas(products, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    total = np.zeros(len(targets) * width * width)
    total[sums["place"]] = sums["part"]
    out = np.zeros((len(targets), width))
    for i, gram in enumerate(total.reshape(-1, width, width)):
        used = np.array([j for j in range(width) if j != i + 1 and gram[j, j] > 0], int)
        scale = np.sqrt(np.diag(gram))[used]
        scaled = gram[np.ix_(used, used)] / np.outer(scale, scale) + 1e-9 * np.eye(len(used))
        out[i, used] = np.linalg.lstsq(scaled, gram[used, i + 1] / scale, rcond=None)[0] / scale
    return out


def impute_pmm(df: DataFrame, id_cols: list[str], columns: list[str], predictors: list[str],
               sweeps: int = 5, seed: int = 42, k: int = 5,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Fill ``columns`` by predictive mean matching; observed values never change.

    ``predictors`` must be complete.  The start values are each column's approximate median
    (an observed value).  Every filled value is an observed value of the
    same column.
    """
    if not columns:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    flags = {c: f"_miss_{c}" for c in columns}
    # steps are stored: what the optimizer infers about a checkpoint's many columns would grow with every sweep
    out = df.withColumns({flags[c]: is_missing(c, types[c]) for c in columns})
    stats = out.agg(*[F.percentile_approx(F.when(~F.col(flags[c]), F.col(c)), 0.5, 10_000)
                      .alias(f"m_{c}") for c in columns]).first()
    order = [c for c in columns if stats[f"m_{c}"] is not None]
    out = stored(out.withColumns({c: F.when(F.col(flags[c]), F.lit(stats[f"m_{c}"]).cast(types[c]))
                                  .otherwise(F.col(c)) for c in columns}))
    predictors = list(predictors)
    for sweep in range(sweeps):
        fitted = _regressions(out, order, predictors)
        parts = []
        for c, weights in zip(order, fitted.tolist()):
            terms = [f"double(`{name}`) * ({weight!r}D)" for name, weight in zip(order + predictors, weights[1:]) if weight]
            score = F.expr(" + ".join([f"({weights[0]!r}D)", *terms]))
            parts.append(F.struct(F.lit(c).alias("_column"), score.alias("_score"), F.col(c).cast("double").alias("_value"),
                                  (~F.col(flags[c])).alias("_donor")))
        scored = out.select(*id_cols, F.inline(F.array(*parts)))
        found = nearest_donor_values(scored, ["_column"], id_cols, "_score", "_value", "_donor", k, seed, str(sweep), block_rows)
        filled = found.groupBy(*id_cols).agg(*[
            F.max(F.when(F.col("_column") == c, F.col("donor_value"))).alias(f"_fill_{c}") for c in order])
        out = stored(out.join(filled, id_cols, "left").withColumns({
            c: F.when(F.col(flags[c]), F.coalesce(F.col(f"_fill_{c}").cast(types[c]), F.col(c))).otherwise(F.col(c))
            for c in order}).drop(*[f"_fill_{c}" for c in order]))
    return out.drop(*flags.values())


def _drawn_coefficients(rows: DataFrame, column: str, others: list[str], copies: int,
                        rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Per copy, the regression of ``column`` on ``others`` (constant first) and a random draw around it.

    The draw follows the distribution of the coefficients given the rows that
    know the column.  Only sums of products reach the driver.
    """
    width = len(others) + 2

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((copies, width, width))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch[others].to_numpy(float), batch["_known"].to_numpy(float)])
            for c in range(copies):
                own = x[batch["imputation"].to_numpy() == c + 1]
                total[c] += own.T @ own
        yield pd.DataFrame({"place": np.arange(total.size), "part": total.ravel()})

    known = rows.where(~F.col(f"_miss_{column}")).select(
        "imputation", F.col(column).cast("double").alias("_known"), *[F.col(c).cast("double").alias(c) for c in others])
    sums = known.mapInPandas(products, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    total = np.zeros(copies * width * width)
    total[sums["place"]] = sums["part"]
    fitted, drawn = np.zeros((2, copies, width - 1))
    for c, gram in enumerate(total.reshape(copies, width, width)):
        used = np.flatnonzero(np.diag(gram)[:-1] > 0)
        if not len(used):
            continue
        scale = np.sqrt(np.diag(gram))[used]
        inverse = np.linalg.inv(gram[np.ix_(used, used)] / np.outer(scale, scale) + 1e-6 * np.eye(len(used)))
        fitted[c, used] = inverse @ (gram[used, -1] / scale) / scale
        beta = np.append(fitted[c], -1)
        freedom = max(gram[0, 0] - len(used), 1)
        spread = np.sqrt(max(beta @ gram @ beta, 0) / rng.chisquare(freedom))
        drawn[c] = fitted[c]
        drawn[c, used] += spread * (np.linalg.cholesky(inverse) @ rng.normal(size=len(used))) / scale
    return fitted, drawn


def impute_chained(df: DataFrame, id_cols: list[str], columns: list[str], predictors: list[str], copies: int = 5,
                   sweeps: int = 5, seed: int = 42, k: int = 5, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``copies`` filled copies of the rows, told apart by ``imputation`` (from 1).

    In every sweep the columns are filled one after another, each from a
    regression on all others as they stand, including those just filled.  A
    missing value is scored with randomly drawn coefficients and takes the value
    of an observed row with a near score.  All copies are filled in the same
    jobs, and each column's result is stored before the next, so plans stay
    short.  ``predictors`` must be complete; a column without any observed value
    stays empty and takes no part.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.withColumns({f"_miss_{c}": is_missing(c, types[c]) for c in columns})
    middle = out.agg(F.count("*"), *[F.percentile_approx(F.when(~F.col(f"_miss_{c}"), F.col(c)), 0.5, 10_000).alias(c)
                                     for c in columns]).first()
    filled = [c for c in columns if middle[c] is not None]
    keys = ["imputation", *id_cols]
    start = {c: F.when(F.col(f"_miss_{c}"), F.lit(middle[c]).cast(types[c])).otherwise(F.col(c)) for c in filled}
    out = stored(out.withColumns(start).withColumn("imputation", F.explode(F.sequence(F.lit(1), F.lit(copies)))))
    rng = np.random.default_rng(seed)
    for sweep in range(sweeps):
        for column in filled:
            others = [c for c in [*filled, *predictors] if c != column]
            fitted, drawn = _drawn_coefficients(out, column, others, copies, rng)

            def score(weights: np.ndarray) -> F.Column:
                own = [F.array(*map(F.lit, w))[F.col("imputation") - 1] for w in weights.T.tolist()]
                return sum((w * F.col(c).cast("double") for w, c in zip(own[1:], others)), own[0])

            missing = F.col(f"_miss_{column}")
            scored = out.select(*keys, F.when(missing, score(drawn)).otherwise(score(fitted)).alias("_score"),
                                F.col(column).alias("_value"), (~missing).alias("_donor"))
            found = nearest_donor_values(scored, ["imputation"], id_cols, "_score", "_value", "_donor", k, seed,
                                         f"{sweep} {column}", block_rows)
            out = stored(out.join(found, keys, "left").withColumn(column, F.coalesce("donor_value", column)).drop("donor_value"))
    return out.drop(*[f"_miss_{c}" for c in columns])
