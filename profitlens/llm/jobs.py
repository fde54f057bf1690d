"""Corpus jobs over a data folder of Parquet tables (``documents``, ``labels``, ``benchmark``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm import (
    decontamination, language, licenses, near_duplicates, quality, repeated_passages, sentence_spans, sharding,
    tokenization, toxicity,
)
from profitlens.llm.texts import held_out
from profitlens.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs = _table(spark, data_dir, "documents")
    index = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "similar"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return language.identify_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or grants."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is usual for its language and source."""
    return quality.filter_quality(_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur elsewhere, as counts and a digest."""
    return repeated_passages.drop_repeated_passages(_table(spark, data_dir, "documents")).drop("text")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding."""
    return tokenization.encode_documents(_table(spark, data_dir, "documents"))


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without runs of sentences that stood earlier in the corpus."""
    return sentence_spans.drop_repeated_sentences(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight with near-equal bytes, and its place there."""
    shards = sharding.shard_documents(_table(spark, data_dir, "documents"), 8)
    # Sizes decide, so a further shard would take rows from all others.
    return shards.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
