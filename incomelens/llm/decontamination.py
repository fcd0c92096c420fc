"""Finding benchmark passages in documents by SimHash, with DataFrame functions only.

Documents are read in windows as long as a benchmark item.  Windows and items
get 64-bit SimHash fingerprints over their word 5-grams.  Fingerprints are cut
into one block more than the radius, so that any two within the radius agree
on a block; those pairs are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import SHINGLE_WORDS
from .sizes import broadcast_if_small, short_lived_shuffles

RADIUS = 19
SIMILARITY = 0.8
_BITS = 64


def _words(text: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: F.Column) -> F.Column:
    """Hash of every 5-gram in order; none for fewer than five words."""
    last = F.size(words) - (SHINGLE_WORDS - 1)
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last),
                                        lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each group: a bit is set where the weights (``n``) of shingles with it prevail."""
    sums = [F.sum(F.when(F.getbit("shingle", F.lit(i)) == 1, F.col("n")).otherwise(-F.col("n"))).alias(f"bit{i}")
            for i in range(_BITS)]
    bits = [F.when(F.col(f"bit{i}") > 0, F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
            for i in range(_BITS)]
    fingerprint = bits[0]
    for bit in bits[1:]:
        fingerprint = fingerprint.bitwiseOR(bit)
    return (shingles.groupBy(*keys).agg(F.sum("n").alias("total"), *sums)
            .select(*keys, "total", fingerprint.alias("fingerprint")))


def _blocks(fingerprint: str) -> F.Column:
    """The fingerprint cut into ``RADIUS + 1`` numbered blocks."""
    cuts = [_BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    parts = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    return F.posexplode(F.array(*parts)).alias("block", "bits")


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, similarity, first_word``.

    An item is found where a window of its length has a weighted Jaccard
    similarity of at least 0.8 with it, over word 5-grams weighted by how often
    they occur.  ``first_word`` is the best window's first word (from 0).
    Only windows that hold a 5-gram of the benchmark can be similar at all, so
    the others are never fingerprinted.  Items of fewer than five words, null
    texts and rows without an id take no part; repeated items and repeated
    documents count once.  Different texts under one id, of a document or an
    item, are read apart.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _find(docs, benchmark, doc_id, text, item_id, item_text)


def _find(docs: DataFrame, benchmark: DataFrame, doc_id: str, text: str, item_id: str, item_text: str) -> DataFrame:
    items = (benchmark.select(F.col(item_id).alias("item_id"), _words(F.col(item_text)).alias("words")).distinct()
             .select("item_id", F.xxhash64("words").alias("item_version"), F.size("words").alias("n_words"),
                     F.posexplode(_shingles(F.col("words"))).alias("at", "shingle")))
    items = items.checkpoint()
    item = ["item_id", "item_version", "n_words"]
    item_shingles = items.groupBy(*item, "shingle").agg(F.count("*").alias("n"))

    doc_words = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_id"), _words(F.col(text)).alias("words"))
    places = items.select("shingle", "at", "n_words").distinct().checkpoint()
    windows = (doc_words.select("doc_id", "text_id", F.posexplode(_shingles(F.col("words"))).alias("place", "shingle"))
               .join(broadcast_if_small(places), "shingle")
               .select("doc_id", "text_id", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("first_word"), "n_words")
               .distinct().groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("windows"))
               .checkpoint())
    cut = (doc_words.join(broadcast_if_small(windows), ["doc_id", "text_id"]).dropDuplicates(["doc_id", "text_id"])
           .select("doc_id", "text_id", "words", F.explode("windows").alias("window"))
           .select("doc_id", "text_id", "window.*", F.slice("words", F.col("window.first_word") + 1, F.col("window.n_words")).alias("words"))
           .select("doc_id", "text_id", "first_word", "n_words", F.explode(_shingles(F.col("words"))).alias("shingle"))
           .groupBy("doc_id", "text_id", "first_word", "n_words", "shingle").agg(F.count("*").alias("n")).checkpoint())
    window = ["doc_id", "text_id", "first_word", "n_words"]

    marked = _fingerprints(cut, window).select("*", _blocks("fingerprint"))
    known = (_fingerprints(item_shingles, item)
             .select(*item, F.col("total").alias("item_total"), F.col("fingerprint").alias("item_fingerprint"),
                     _blocks("fingerprint")).checkpoint())
    pairs = (marked.join(broadcast_if_small(known), ["n_words", "block", "bits"])
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
             .select(*window, "item_id", "item_version", "total", "item_total").distinct())
    shared = (pairs.join(cut, window)
              .join(item_shingles.select("item_id", "item_version", "shingle", F.col("n").alias("item_n")),
                    ["item_id", "item_version", "shingle"])
              .groupBy(*window, "item_id", "item_version", "total", "item_total").agg(F.sum(F.least("n", "item_n")).alias("both")))
    score = F.col("both") / (F.col("total") + F.col("item_total") - F.col("both"))
    best = F.max(F.struct(F.col("similarity"), -F.col("first_word")))
    return (shared.withColumn("similarity", score).where(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word")))
