"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SMALL_SOURCES = 10_000


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                 temperature: float = 0.5, text: str = "text", source: str = "source") -> DataFrame:
    """Mean repetitions per source: ``mix_source, rate``.

    A source's size is the characters of its texts.  Its target share is its
    weight (sources without one get none), or else its size to the power
    ``temperature``.  The rates keep the expected size of the whole unchanged.
    Documents without a source form a source of their own, named by the empty
    text; a source without any text has rate 0.
    """
    sizes = (docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("mix_source"))
             .agg(F.coalesce(F.sum(F.length(text)), F.lit(0)).cast("double").alias("size")))
    if weights is None:
        weight = F.pow("size", F.lit(float(temperature)))
    else:
        given = F.lit(None).cast("double")
        for name, value in weights.items():
            given = F.when(F.col("mix_source") == name, float(value)).otherwise(given)
        weight = F.coalesce(given, F.lit(0.0))
    sized = sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    all_size, all_weight = sized.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.try_divide(F.col("weight") * F.lit(all_size), F.lit(all_weight) * F.col("size"))
    return sized.select("mix_source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _poisson_steps(rates: DataFrame) -> DataFrame:
    """Each source's Poisson distribution function at 0, 1, 2, ... far into its upper tail: ``mix_source, steps``."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int")
    upward = Window.partitionBy("mix_source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    factor = F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log("rate") - F.log(F.greatest("k", F.lit(1))))
    return (rates.where("rate > 0").select("mix_source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
            .withColumn("log_p", F.sum(factor).over(upward)).withColumn("total", F.sum(F.exp("log_p")).over(upward))
            .groupBy("mix_source").agg(F.array_sort(F.collect_list("total")).alias("steps")))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                seed: int = 17, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A hash of seed and document id gives a uniform number; inverting the
    Poisson distribution with the source's rate turns it into the document's
    number of copies.  The same seed gives the same mixture, whatever the
    partitioning.  The copies are dealt to partitions and ordered inside them
    by another hash, which shuffles them over the whole output.  All columns
    are kept and ``mix_copy`` (from 1) is added, replacing a column of that
    name.  Repeated rows get equal numbers of copies; an empty table stays
    empty.
    """
    steps = _poisson_steps(source_rates(docs, weights, temperature, text, source)).checkpoint()
    if steps.limit(SMALL_SOURCES + 1).count() <= SMALL_SOURCES:
        steps = F.broadcast(steps)
    kept = [c for c in docs.columns if c != "mix_copy"]
    # the document travels as one column, so that its own columns may have any name
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    own_id = F.col(f"doc.{doc_id}").cast("string")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), own_id), 11).cast("double") + 0.5) / float(1 << 53)
    copies = F.size(F.filter("steps", lambda s: s < F.col("uniform")))
    counted = (rows.withColumn("mix_source", F.coalesce(F.col(f"doc.{source}").cast("string"), F.lit("")))
               .withColumn("uniform", uniform).join(steps, "mix_source")
               .select("doc", copies.alias("copies")).where("copies > 0"))
    order = F.xxhash64(F.lit(seed + 1), own_id, "copy")
    return (counted.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("place", order).repartition("place").sortWithinPartitions("place")
            .select(*[F.col(f"doc.{c}") for c in kept], F.col("copy").alias("mix_copy")))
