"""The operators with their production settings over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bigram_model import fit_bigram_model, score_texts
from .decontamination import find_contamination
from .hard_negatives import mine_hard_negatives
from .jaccard_join import jaccard_components
from .language import predict_language, train_language_model
from .line_dedup import drop_repeated_lines
from .mixing import mix_sources
from .neighbours import nearest_neighbours
from .personal_data import find_personal_data
from .quality import describe_texts, score_quality, train_quality_model
from .whitening import whiten
from .wrappers import extract_main_text


def _part(parts: int) -> F.Column:
    """Part of a document in a fixed split by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def neighbours_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(_part(4) != 2))
    return predict_language(docs, model).select(
        "doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated so that no source outweighs the others too much."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that stand elsewhere before."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_bigram_model(docs.where(_part(7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def hard_negatives_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 50.

    Every seventh id counts under the next label, so that labels don't simply
    follow the vectors.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    texts = describe_texts(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(_part(4) != 2)
    model = train_quality_model(texts.join(labels.dropDuplicates(), "doc_id"))
    return score_quality(texts, model).select(
        "doc_id", (_part(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
