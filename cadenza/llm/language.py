"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything between letters becomes one blank. Runs of one to four
characters are hashed into `BUCKETS` numbered buckets. Every task counts the buckets of its
documents by language; the sums give a table of log-probabilities, which all tasks share.
A text's score under each language is the sum of its n-grams' rows of that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_GRAM = 4
BUCKETS = 1 << 16
# The table of log-probabilities holds at most so many cells, 4 bytes each. With more languages
# than fit, buckets are folded together.
MODEL_CELLS = 1 << 24
SMOOTHING = 0.1
UNKNOWN = "und"
# Texts are handled in blocks of about so many characters; a longer one is cut into pieces.
BLOCK_CHARS = 1 << 19


@cache
def _letters() -> np.ndarray:
    """For every code point the lower-case letter, or a blank for anything but a letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def text_pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Blocks of texts with the number of the text each piece belongs to."""
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text), 1), BLOCK_CHARS):
            piece = text[at:at + BLOCK_CHARS]
            if size + len(piece) > BLOCK_CHARS and pieces:
                yield rows, pieces
                rows, pieces, size = [], [], 0
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield rows, pieces


def gram_buckets(pieces: list[str]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Where each piece starts, and for each n-gram length the bucket of the n-gram at every place.

    Places where an n-gram would reach into the next piece get the bucket number `BUCKETS`.
    """
    joined = "".join(f" {p}" for p in pieces).encode("utf-32-le", "surrogatepass")
    codes = _letters()[np.frombuffer(joined, np.uint32)]
    starts = np.cumsum([0] + [len(p) + 1 for p in pieces])
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    keep[starts[:-1]] = True
    starts = np.concatenate([[0], np.cumsum(keep)])[starts]
    codes = codes[keep]
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)

    def by_length() -> Iterator[np.ndarray]:
        rolled = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST_GRAM + 1):
            end = len(codes) - n + 1
            if end <= 0:
                return
            rolled = rolled[:end] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
            spread = rolled * np.uint32(0x9E3779B1)
            buckets = ((spread ^ (spread >> np.uint32(15))) * np.uint32(0x85EBCA77) >> shift).astype(np.int64)
            for k in range(1, n):  # the last n - 1 places of a piece
                last = starts[1:] - k
                buckets[last[(last >= 0) & (last < end)]] = BUCKETS
            yield buckets

    return starts[:-1], by_length()


def count_grams(documents: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, bucket, n): how often each language's documents have an n-gram of the bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}

        def found() -> Iterator[pd.DataFrame]:
            for lang, n in counts.items():
                at = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "bucket": at.astype(np.int32), "n": n[at]})
            counts.clear()

        for batch in batches:
            for lang, group in batch.groupby("lang"):
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, pieces in text_pieces(group["text"].tolist()):
                    for buckets in gram_buckets(pieces)[1]:
                        total += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
                if len(counts) >= 256:
                    yield from found()
        yield from found()

    texts = documents.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    return (texts.where("lang IS NOT NULL AND text IS NOT NULL")
            .mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def fit_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang"
                  ) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages in order of name, log-probability by bucket and language, and log prior."""
    texts = documents.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in texts.groupBy(F.col(lang_col).cast("string")).count().collect()}
    languages = sorted(sizes)
    width = BUCKETS
    while width > 1 and width * len(languages) > MODEL_CELLS:
        width //= 2
    # at most MODEL_CELLS rows
    rows = (count_grams(texts, text_col, lang_col).groupBy("lang", F.pmod("bucket", F.lit(width)).alias("bucket"))
            .agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((width, len(languages)), SMOOTHING)
    place = {lang: k for k, lang in enumerate(languages)}
    counts[rows["bucket"].to_numpy(np.int64), rows["lang"].map(place).to_numpy(np.int64)] += rows["n"].to_numpy(float)
    prior = np.log([sizes[lang] for lang in languages]) - np.log(max(sum(sizes.values()), 1))
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), prior


def log_likelihoods(texts: list[str], table: np.ndarray) -> np.ndarray:
    """Log-likelihood of every text under every language of the table."""
    scores = np.zeros((len(texts), table.shape[1]))
    padded = np.vstack([np.tile(table, (BUCKETS // len(table), 1)), np.zeros((1, table.shape[1]), np.float32)])
    for rows, pieces in text_pieces(texts):
        starts, by_length = gram_buckets(pieces)
        for buckets in by_length:
            inside = starts < len(buckets)  # the last piece can be shorter than the n-gram
            sums = np.add.reduceat(padded[buckets], starts[inside], axis=0, dtype=np.float64)
            np.add.at(scores, np.asarray(rows)[inside], sums)
    return scores


def identify_languages(documents: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", keep_columns: bool = False) -> DataFrame:
    """The most likely language of every document: doc_id, lang_pred, score.

    Learns from the documents that `learn_from` admits and that have a text and a language.
    `score` is the language's probability given the text. A null text, one without any letter, and
    every text when there is nothing to learn from, get `und` and the score 0. Of equally likely
    languages the first by name is taken. Each row is judged on its own, so rows that repeat an id
    each give a row. With `keep_columns` the two new columns follow the documents' own, which must
    not have their names. Other columns are ignored.
    """
    languages, table, prior = fit_languages(documents.where(learn_from), text_col, lang_col)
    model = documents.sparkSession.sparkContext.broadcast((languages, table, prior))
    kept = documents.columns if keep_columns else [id_col]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages, table, prior = model.value
        for batch in batches:
            out = batch[kept].assign(lang_pred=UNKNOWN, score=0.0)
            known = np.flatnonzero(batch["_letters"].to_numpy(bool))
            if len(known) and languages:
                scores = log_likelihoods(batch["_text"].iloc[known].tolist(), table) + prior
                best = scores.argmax(axis=1)
                out.iloc[known, -2] = [languages[k] for k in best]
                out.iloc[known, -1] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            yield out

    text = F.col(text_col)
    rows = documents.select(*kept, text.alias("_text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema.fields]
    return rows.mapInPandas(predict, ", ".join([*fields, "lang_pred string", "score double"]))
