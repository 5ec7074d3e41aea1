"""Each operation of this package applied to its whole table in a source folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (bpe, hard_negatives, language, licences, line_dedup, minhash_dedup, mixing, nearest, quality,
                         source_divergence, toxicity, url_rules, vector_dedup)
from cadenza.llm.url_rules import Rule
from cadenza.sources.tables import table_path

URL_RULES = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
             Rule("com/fr/", "allow"), Rule("com/de/", "block")]
# Hosts that no rule covers but whose names give spam away.
URL_SCREENS = [Rule("*casino*", "block"), Rule("*-pills*", "block"), Rule("*-bets*", "block")]


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return url_rules.judge_urls(spark.read.parquet(table_path(source_dir, "pages")), URL_RULES, URL_SCREENS)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest_neighbours(spark.read.parquet(table_path(source_dir, "embeddings")),
                                      F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which embeddings nearly repeat another one of the same label (cosine 0.93)."""
    return vector_dedup.near_duplicate_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another one nearly word for word (4-word shingles, similarity 0.8)."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return minhash_dedup.near_duplicates(documents, width=4)


def held_out(folds: int, fold: int) -> Column:
    """Documents kept out of training: those whose id's CRC-32 leaves `fold` by `folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    documents, labels = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(documents, labels, learn_from=~held_out(3, 1))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digests of every document's tokens, and of the text they decode to.

    `vocabulary` is a vocabulary file; by default the word-wise one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.token_digests(spark.read.parquet(table_path(source_dir, "documents")), bpe.read_vocabulary(path))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    documents, labels = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "labels"))
    scored = quality.score_quality(documents, labels, learn_from=~held_out(5, 0))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document already has."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return line_dedup.remove_repeated_passages(documents).select("doc_id", "text", "removed_lines")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document should appear so that large sources weigh less."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    rated = mixing.source_rates(documents, mixing.tempered_shares(documents), least_rate=1.0)
    return rated.select("doc_id", "source", "rate", mixing.copies(F.col("rate"), F.col("doc_id")).alias("copies"))


def page_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence each page states or inherits from its site's directories."""
    return licences.scan_licences(spark.read.parquet(table_path(source_dir, "pages")))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources of a language differ most, and the terms that set each source apart."""
    return source_divergence.source_divergence(spark.read.parquet(table_path(source_dir, "documents")))


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with a seventh of the labels moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    embeddings = spark.read.parquet(table_path(source_dir, "embeddings")).withColumn("label", label)
    return hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document's text, learned from three quarters of the documents."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    named = language.identify_languages(documents, learn_from=~held_out(4, 2))
    return named.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
