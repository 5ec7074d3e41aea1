"""Text quality by random-indexing word vectors and a small calibrated network.

Every vocabulary entry has a fixed sparse random index vector. A word's vector is the sum of
the index vectors around its occurrences, so words used alike lie close. A document is the mean
of its words' vectors. Words outside the vocabulary stand in by their shape (letter case, digits,
punctuation), and a word that repeats the one before is an entry of its own. A network with one
hidden layer maps the mean to a score, and a temperature fitted on documents it has not seen
turns the score into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.labelled import labelled_sample

DIMENSIONS = 64
VOCABULARY = 20_000
HIDDEN, STEPS = 32, 600
_CACHED_WORDS = 500_000
_REPEATED = "\x00repeated"
_CLASSES = [(re.compile(p), c) for p, c in ((r"[^\W\d_]*[^\W\d_A-ZÀ-ÖØ-Þ]", "a"), (r"[A-ZÀ-ÖØ-Þ]+", "A"), (r"\d+", "0"))]


def shape(word: str) -> str:
    """A word's outline: runs of letters, capitals and digits as one sign each, at most 8 signs."""
    for pattern, sign in _CLASSES:
        word = pattern.sub(sign, word)
    return "\x00" + re.sub(r"(.)\1+", r"\1", word[:64])[:8]


def entries(text: str) -> list[str]:
    """The words of a text; one that repeats its neighbour is marked as such."""
    words = text.split()
    return [w if w != before else _REPEATED for before, w in zip([None, *words], words)]


def index_vector(entry: str) -> np.ndarray:
    """Eight random places of a vector, half up and half down, fixed by the entry's text."""
    out = np.zeros(DIMENSIONS)
    places = np.random.default_rng(zlib.crc32(entry.encode("utf-8", "replace"))).permutation(DIMENSIONS)[:8]
    out[places[:4]], out[places[4:]] = 1, -1
    return out


class WordVectors:
    """Rows of vectors by word, with a row for each shape and a last one for anything else."""

    def __init__(self, words: list[str], vectors: np.ndarray):
        self.row = {w: k for k, w in enumerate(words)}
        self.vectors = np.vstack([vectors, np.zeros(vectors.shape[1])])
        self.known: dict[str, int] = {}

    def number(self, word: str) -> int:
        found = self.row.get(word)
        if found is None:
            found = self.row.get(shape(word), len(self.vectors) - 1)
        if len(self.known) >= _CACHED_WORDS:
            self.known.clear()
        self.known[word] = found
        return found

    def pool(self, text: str) -> np.ndarray:
        """The mean vector of a whole text (zeros if it has no words), and its length's logarithm."""
        known, number = self.known.get, self.number
        rows = [number(w) if (k := known(w)) is None else k for w in entries(text)]
        out = np.zeros(DIMENSIONS + 1)
        if rows:
            counts = np.bincount(rows, minlength=0)
            used = np.flatnonzero(counts)
            out[:-1] = counts[used] @ self.vectors[used] / len(rows)
            out[-1] = np.log(len(rows)) / 10
        return out


def learn_vectors(sample: DataFrame) -> WordVectors:
    """Vectors of the sample's most used words and of all their shapes.

    The vocabulary has VOCABULARY entries at most, which also bounds what reaches the driver.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            words = pd.Series([w for t in f["text"] for e in set(entries(t or "")) for w in {e, e if e == _REPEATED else shape(e)}], dtype=object)
            counts = words.value_counts()
            yield pd.DataFrame({"word": counts.index.astype(object), "n": counts.to_numpy()})

    top = (sample.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .where("n >= 3").orderBy(F.desc("n"), "word").limit(VOCABULARY).collect())
    words = sorted(r["word"] for r in top)
    blank = WordVectors(words, np.zeros((len(words), 1)))

    def context(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = np.stack([*map(index_vector, words), np.zeros(DIMENSIONS)])
        sums = np.zeros((len(words) + 1, DIMENSIONS))
        for f in frames:
            for t in f["text"]:
                rows = np.array([blank.number(e) for e in entries(t or "")], np.int64)
                for gap in (1, 2):
                    np.add.at(sums, rows[gap:], index[rows[:-gap]])
                    np.add.at(sums, rows[:-gap], index[rows[gap:]])
        used = np.flatnonzero(np.abs(sums[:-1]).sum(axis=1))
        yield pd.DataFrame({"row": used, "v": pd.Series(list(sums[used]), dtype=object)})

    vectors = np.stack([index_vector(w) for w in words]) if words else np.zeros((0, DIMENSIONS))
    added = [F.sum(F.col("v")[k]).alias(str(k)) for k in range(DIMENSIONS)]
    sums = sample.mapInPandas(context, "row int, v array<double>").groupBy("row").agg(*added).toPandas()
    if len(sums):
        met = sums.drop(columns="row").to_numpy(float)
        vectors[sums["row"]] += met / np.maximum(np.linalg.norm(met, axis=1, keepdims=True), 1e-9) * np.sqrt(8)
    return WordVectors(words, vectors)


class Network:
    """One hidden layer, trained with Adam on all rows at each step; then a fitted temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        rng = np.random.default_rng(3)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = (x - self.mean) / self.scale
        checked = np.arange(len(z)) % 5 == 0
        fit, target = z[~checked], y[~checked]
        self.parts = [rng.normal(size=(z.shape[1], HIDDEN)) / np.sqrt(z.shape[1]), np.zeros(HIDDEN),
                      rng.normal(size=HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        first, second = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        for step in range(1, STEPS + 1):
            hidden = np.tanh(fit @ self.parts[0] + self.parts[1])
            error = (self._chance(hidden @ self.parts[2] + self.parts[3]) - target) / max(len(fit), 1)
            back = np.outer(error, self.parts[2]) * (1 - hidden ** 2)
            slopes = [fit.T @ back + 1e-3 * self.parts[0], back.sum(axis=0),
                      hidden.T @ error + 1e-3 * self.parts[2], error.sum(keepdims=True)]
            for p, slope, m, v in zip(self.parts, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if checked.any():
            raw, seen = self._raw(x[checked]), y[checked]
            choices = np.exp(np.linspace(0, 3, 61))
            self.temperature = min(choices, key=lambda t: -np.mean(np.log(
                np.where(seen == 1, self._chance(raw / t), 1 - self._chance(raw / t)) + 1e-12)))

    @staticmethod
    def _chance(raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def _raw(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.parts[0] + self.parts[1])
        return hidden @ self.parts[2] + self.parts[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return self._chance(self._raw(x) / self.temperature)


def score_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.3,
                  per_class: int = 5000, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score (probability of good quality), predicted (0 or 1).

    Word vectors, network and temperature are learned from at most about `per_class` documents of
    each label, among those whose `doc_id` meets `learn_from`; only texts are looked at.

    A null or empty text gets the score of a text without words. Without labels of both kinds
    every score is 1. Repeated rows give a row each, an empty table none; other columns are ignored.
    """
    sample = labelled_sample(documents, labels, label_col, learn_from, per_class, id_col, text_col)
    words = learn_vectors(sample)
    names, vectors = list(words.row), words.vectors[:-1]
    shared = documents.sparkSession.sparkContext.broadcast((names, vectors))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = WordVectors(*shared.value)
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"], "label": f["label"], "x": [own.pool(t or "") for t in f["text"]]})

    known = sample.mapInPandas(measure, "doc_id long, label int, x array<double>").toPandas().sort_values("doc_id")
    network = Network(np.stack(known["x"]), known["label"].to_numpy(float)) if known["label"].nunique() == 2 else None
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = WordVectors(*shared.value)
        for f in frames:
            x = np.array([own.pool(t or "") for t in f["text"]]).reshape(len(f), DIMENSIONS + 1)
            p = np.ones(len(f)) if network is None else network.score(x)
            yield pd.DataFrame({"doc_id": f["doc_id"], "score": p, "predicted": (p >= threshold).astype(np.int32)})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(score, f"doc_id {kind}, score double, predicted int")
