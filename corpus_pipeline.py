"""From raw documents to training tokens: a chain of stages over the documents table.

Each stage takes (spark, docs, source_dir), where docs is what the stage before it kept, and
works on all of it. Between two stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import bpe, line_dedup, minhash_dedup, mixing, toxicity
from cadenza.llm.staging import staged
from cadenza.operators.sequence import number_rows
from cadenza.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the toxicity model, learned from all labels, does not reject."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    scored = toxicity.score_toxicity(docs, labels, learn_from=F.lit(True), keep_columns=True)
    return scored.where("predicted = 0").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has; one left with no text at all goes."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    cleaned = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars"))
                              .otherwise(F.char_length("text"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Texts that share an id are judged each on its own. Of rows that repeat both id and text one
    stays. Rows without an id all stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        dropped = minhash_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    rows = number_rows(named.dropDuplicates(["doc_id", "text"]), [F.col("doc_id"), F.sha2("text", 256)], name="_row")
    dropped = minhash_dedup.near_duplicates(rows, id_col="_row").where(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    kept = rows.join(dropped, "_row", "left_anti").select(*docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents, with those of scarce sources repeated so that large sources weigh less.

    Every document stays at least once.
    """
    rated = mixing.source_rates(docs, mixing.tempered_shares(docs), least_rate=1.0, rate_col="_rate_")
    times = mixing.copies(F.col("_rate_"), F.col("doc_id"))
    return rated.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """(doc_id, tokens) of every document, in the vocabulary that TOKENIZER_DIR provides."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(docs, bpe.read_vocabulary(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order, from the documents of a source folder."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
