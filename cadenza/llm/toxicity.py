"""Toxicity scores from a learned lexicon, matched with one typing error allowed.

The lexicon holds words, and stems that count once a word goes on after them, which are far
more common in texts labelled toxic than in others. Its trie is walked together with a
Levenshtein automaton: a state is the set of trie nodes reachable with at most one edit, and
states and their transitions are made when first met, so most words are dismissed after a few
letters. A word that is at home in other texts is no misspelling. What is found is weighed by its surroundings: within quotation marks or after a verb
of reporting it counts less. A logistic model turns a document's sums into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.labelled import fit_logistic, labelled_sample

# Letters, with digits between them: these may stand for letters.
WORD = re.compile(r"[^\W\d_]+(?:\d+[^\W\d_]+)*")
_LETTERS = re.compile(r"[^\W\d_]+")
STEM_LETTERS = range(3, 8)
# Shorter words turn into too many others by one edit.
LEAST_FUZZY_LETTERS = 4
MOST_TERMS = 2000
QUOTED_WEIGHT = 0.25
_WINDOW = 60
_REPORTING = re.compile(r"\b(said|says|say|called|calls|wrote|quote[ds]?|word|term|insults?)\b\W*$", re.I)
_OPENING, _CLOSING = "\"“«„‘'", "\"”»“’'"
_CACHED_WORDS = 500_000
_UNKNOWN = 0.0, False  # one object for all words that fit no term


class Lexicon:
    """Terms with weights. `stem*` fits longer words that begin with it, without an error.

    `ordinary` words are never taken for misspelled terms.
    """

    def __init__(self, terms: dict[str, float], ordinary: Collection[str] = ()):
        self.ordinary = frozenset(ordinary)
        self.children: list[dict[str, int]] = [{}]
        self.word: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        self.fuzzy: set[int] = set()
        for term, weight in terms.items():
            at = 0
            for c in term.rstrip("*"):
                at = self.children[at].setdefault(c, len(self.children))
                if at == len(self.children):
                    self.children.append({})
            (self.stem if term.endswith("*") else self.word)[at] = weight
            if not term.endswith("*") and len(term) >= LEAST_FUZZY_LETTERS:
                self.fuzzy.add(at)
        # A state: nodes with the errors made so far, and the weight of a stem already passed.
        self.states: dict[tuple[frozenset, float], int] = {}
        self.content: list[tuple[frozenset, float]] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)}, 0.0)
        self.found: dict[str, tuple[float, bool]] = {}

    def _state(self, nodes: set[tuple[int, int]], passed: float) -> int:
        todo = list(nodes)
        while todo:  # letters of the term that the word lacks
            node, errors = todo.pop()
            if not errors:
                for child in self.children[node].values():
                    if (child, 1) not in nodes:
                        nodes.add((child, 1))
                        todo.append((child, 1))
        key = frozenset(nodes), passed
        if key not in self.states:
            self.states[key] = len(self.content)
            self.content.append(key)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, c: str) -> int:
        nodes, passed = self.content[state]
        after = set()
        for node, errors in nodes:
            child = self.children[node].get(c)
            if child is not None:
                after.add((child, errors))
            if not errors:
                after.add((node, 1))
                after.update((other, 1) for letter, other in self.children[node].items() if letter != c)
                passed = max(passed, self.stem.get(node, 0.0))
        self.moves[state][c] = to = self._state(after, passed)
        return to

    def match(self, word: str) -> tuple[float, bool]:
        """Weight of the best term that fits a word (0: none), and whether it is spelled right."""
        known = self.found.get(word)
        if known is None:
            state = self.start
            for c in word:
                to = self.moves[state].get(c)
                state = self._move(state, c) if to is None else to
                if not self.content[state][0] and not self.content[state][1]:
                    break
            nodes, passed = self.content[state]
            right = max([passed, *(self.word.get(n, 0.0) for n, errors in nodes if not errors)])
            wrong = max([0.0, *(self.word[n] for n, errors in nodes if errors and n in self.fuzzy and word not in self.ordinary)])
            known = (right, True) if right else (wrong, False) if wrong else _UNKNOWN
            if not known[0] and len(parts := _LETTERS.findall(word)) > 1:
                known = max(map(self.match, parts))
            if len(self.found) >= _CACHED_WORDS:
                self.found.clear()
            self.found[word] = known
        return known


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether a match stands within quotation marks or right after a verb of reporting."""
    before, after = text[max(0, start - _WINDOW):start], text[end:end + _WINDOW]
    opened = max(before.rfind(c) for c in _OPENING[:5])
    closed = min((k for c in _CLOSING[:5] if (k := after.find(c)) >= 0), default=-1)
    line = "\n" in before[opened:] or "\n" in after[:max(closed, 0)]
    odd = sum(before.count(c) for c in _OPENING[:5]) % 2 == 1
    return opened >= 0 and closed >= 0 and odd and not line or bool(_REPORTING.search(before))


def evidence(text: str, lexicon: Lexicon) -> list[float]:
    """What a whole text shows: weight of its matches, density, variety, misspellings, length."""
    low = text.lower()
    words = WORD.findall(low)
    match = lexicon.match
    hits = {w: m for w in set(words) if (m := match(w))[0]}
    right = wrong = best = 0.0
    terms = set()
    if hits:
        for m in WORD.finditer(low):
            if m.group() in hits:
                weight, exact = hits[m.group()]
                weight *= QUOTED_WEIGHT if _quoted(low, m.start(), m.end()) else 1
                right, wrong = right + weight * exact, wrong + weight * (not exact)
                best = max(best, weight * exact)
                terms.add(m.group())
    n = max(len(words), 1)
    return [np.log1p(right), np.log1p(100 * right / n), np.log1p(len(terms)), best, np.log1p(wrong),
            np.log1p(100 * wrong / n), np.log(n) / 10]


def learn_lexicon(sample: DataFrame, least_documents: int = 5, least_ratio: float = 6.0) -> dict[str, float]:
    """Terms and stems at least `least_ratio` times as frequent in toxic texts, with log ratios.

    At most MOST_TERMS, those with the clearest evidence first.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, label in zip(f["text"], f["label"]):
                terms = set()
                for w in set(WORD.findall((text or "").lower())):
                    terms.add(w[:40])
                    terms.update(w[:n] + "*" for n in STEM_LETTERS if len(w) > n)
                seen[label].update(terms)
            both = seen[0] | seen[1]
            yield pd.DataFrame({"term": list(both), "clean": [seen[0][t] for t in both],
                                "toxic": [seen[1][t] for t in both]})

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    ratio = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    rows = (sample.mapInPandas(count, "term string, clean long, toxic long").groupBy("term")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(F.col("toxic") >= least_documents).withColumn("weight", ratio)
            .where(F.col("weight") >= float(np.log(least_ratio)))
            .orderBy(F.desc(F.col("toxic") * F.col("weight")), "term").limit(MOST_TERMS).collect())
    found = {r["term"]: (r["toxic"], r["weight"]) for r in rows}
    # A stem says no more than a longer term that nearly all of its documents hold.
    longest: dict[str, int] = {}
    for term, (n, _) in found.items():
        word = term.rstrip("*")
        for k in range(1, len(word) + (not term.endswith("*"))):
            longest[word[:k] + "*"] = max(longest.get(word[:k] + "*", 0), n)
    return {t: float(w) for t, (n, w) in found.items() if not t.endswith("*") or longest.get(t, 0) < 0.8 * n}


def ordinary_words(sample: DataFrame, terms: dict[str, float], least_ratio: float = 6.0) -> list[str]:
    """Words one edit away from a term that several clean texts hold.

    Words at least `least_ratio` times as frequent in toxic texts are none.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms)
        for f in frames:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, label in zip(f["text"], f["label"]):
                for w in set(WORD.findall((text or "").lower())):
                    weight, right = lexicon.match(w)
                    if weight and not right:
                        seen[label][w] += 1
            both = seen[0] | seen[1]
            if both:
                yield pd.DataFrame({"word": list(both), "clean": [seen[0][w] for w in both], "toxic": [seen[1][w] for w in both]})

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    rows = (sample.mapInPandas(count, "word string, clean long, toxic long").groupBy("word")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean > 1")
            .where(F.col("toxic") * sizes.get(0, 0) < least_ratio * F.col("clean") * sizes.get(1, 0)).select("word").collect())
    return [r["word"] for r in rows]


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.7,
                   per_class: int = 5000, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", keep_columns: bool = False) -> DataFrame:
    """One row per document: doc_id, score (probability that it is toxic), predicted (0 or 1).

    With `keep_columns`, all of the documents' columns come first instead of doc_id; columns named
    score or predicted are replaced.

    The lexicon and the model are learned from at most about `per_class` documents of each label,
    among those whose `doc_id` meets `learn_from`; only texts are looked at. Half of them give
    the lexicon, the other half fit the model.

    A null or empty text gets the score of a text without matches. Without labels of both kinds
    every score is 0. Repeated rows give a row each, an empty table none; other columns are ignored.
    """
    sample = labelled_sample(documents, labels, label_col, learn_from, per_class, id_col, text_col)
    half = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(2)) == 0
    terms = learn_lexicon(sample.where(half))
    ordinary = ordinary_words(sample.where(half), terms)
    width = 7

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(terms, ordinary)
        for f in frames:
            yield pd.DataFrame({"label": f["label"], "x": [evidence(t or "", lexicon) for t in f["text"]]})

    known = sample.where(~half).mapInPandas(measure, "label int, x array<double>").toPandas()
    model = None
    if known["label"].nunique() == 2:
        model = fit_logistic(np.stack(known["x"]), known["label"].to_numpy(float))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms, ordinary)
        for texts in batches:
            x = np.array([evidence(t or "", lexicon) for t in texts]).reshape(len(texts), width)
            yield pd.Series(np.zeros(len(x)) if model is None else
                            1 / (1 + np.exp(-np.clip(x @ model[:-1] + model[-1], -30, 30))))

    score = F.pandas_udf(score, "double")
    kept = [c for c in documents.columns if c not in ("score", "predicted")] if keep_columns else [F.col(id_col).alias("doc_id")]
    return documents.select(*kept, score(F.col(text_col)).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
