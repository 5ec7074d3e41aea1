"""Source divergence, hard negatives and language identification. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import hard_negatives, language, queries, source_divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, value string"


# ---- source divergence ------------------------------------------------------

def differences(rows, least=3, top=200):
    """What source_divergence returns, by one loop over plain integers."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    used, docs, whole = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang, source].update(terms)
        whole[lang].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in whole:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        by_source = {s: shares(c) for (x, s), c in used.items() if x == lang}
        q = shares(whole[lang])
        for source, p in by_source.items():
            pairs = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), s) for s, r in by_source.items() if s != source]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if used[lang, source][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:None if part == "pair" else top]
                out += [(lang, source, part, item, -v, k) for k, (v, item) in enumerate(ranked, 1)]
    return sorted(out)


def source_rows():
    rng = random.Random(3)
    words = ["Term", "term", "ÉTÉ", "été", "naïve", "日本", "a", "𝒳y", "ß", *[f"{a}{b}" for a in "bcdfg" for b in "aeiou"]]
    rows = []
    for k in range(400):  # the first source holds a third of all rows
        source = "big" if k % 3 == 0 else f"s{k % 41}"
        text = rng.choice([" ", "1", "\n", "-"]).join(rng.choices(words[k % 7:], k=rng.randrange(12)))
        rows.append((k, text, rng.choice(["en", "fr"]), source, "clash"))
    rows += [(900, None, "en", "s1", ""), (901, "term term", None, "s1", ""), (902, "term", None, None, ""),
             (903, "term", None, "s9", ""), (904, "", "de", "only", ""), (905, "12 34", "de", None, ""), rows[5], rows[5],
             (906, "long " * 30000, "en", "s2", "")]
    return rows


def test_source_divergence_equals_a_plain_loop(spark):
    rows = source_rows()
    table = spark.createDataFrame(rows, DOCUMENTS)
    got = source_divergence.source_divergence(table, top_terms=5)
    assert sorted(tuple(r) for r in got.collect()) == differences([r[1:4] for r in rows], top=5)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_joint_leaves_visit_exactly_the_cells_in_use():
    rng = np.random.default_rng(2)
    filled = rng.random((16, 64)) < 0.05
    for one_block in (True, False):
        got = set(zip(*[x.tolist() for x in source_divergence.joint_leaves(filled, one_block)]))
        want = {(a, b, c) for a in range(16) for b in range(16) for c in range(64)
                if ((a < 8 and b < 8) if one_block else (a < 8) != (b < 8)) and (filled[a, c] or filled[b, c])}
        assert got == want


# ---- hard negatives -----------------------------------------------------------

def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for shape in ((1, 1, 1), (33, 65, 40), (101, 64, 37), (20, 0, 20)):
        a, b = rng.integers(-300, 300, shape[:2]), rng.integers(-300, 300, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()
        assert (hard_negatives.strassen(a << 40, b) == (a << 40) @ b).all()  # too large for doubles


def negatives_by_sorting(rows, every):
    """What hard_negatives returns, by sorting all rows for each anchor."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    out = []
    for i in np.flatnonzero(ids % every == 0):
        scores = x @ x[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:3], 1)]
    return sorted(tuple(int(v) for v in r) for r in out)


def test_hard_negatives_equal_sorting(spark):
    rng = np.random.default_rng(4)
    x = np.float32(rng.normal(size=(700, 12)))
    x[::3] = x[:10].repeat(24, axis=0)[:len(x[::3])]  # a third of the rows are copies, so scores tie
    rows = [(k, [float(c) for c in v], k % 4) for k, v in enumerate(x)] + [(900, [0.0] * 12, 1)]
    odd = [(2000, None, 1), (2050, [float("nan")] * 12, 1), (2100, [None] * 12, 1), (2150, [float("inf")] * 12, 1),
           (2200, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, label int")
    table = table.withColumns({"score": F.lit("clash"), "rank": F.lit(0)})
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(tuple(r) for r in got) == negatives_by_sorting(rows, 50) and got
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.where("label = 1"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.withColumn("embedding", F.array().cast("array<float>")), F.lit(True)).count() > 0


# ---- languages ------------------------------------------------------------------

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["scha", "ung", "ei", "tz"], "cc": ["ñi", "ción", "que", "ll"],
             "dd": ["の", "日本", "語", "かな"]}


def language_rows(n=400):
    rng = random.Random(5)
    return [(k, " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(1, 40))), lang, "s", "clash")
            for k in range(n) for lang in [rng.choice(list(SYLLABLES))]]


def test_languages_of_held_out_and_odd_texts(spark):
    rows = language_rows()
    odd = [(1000, None, "aa", "s", ""), (1001, "", "aa", "s", ""), (1002, "12 ½ !?", "aa", "s", ""),
           (1003, "Scheiung UNGTZ eitz", None, "s", ""), (1004, "kalomi ta " * 150_000, None, "s", ""), (1005, "x", None, None, ""),
           rows[0], rows[0]]
    table = spark.createDataFrame(rows + odd, DOCUMENTS).withColumn("score", F.lit("clash"))
    got = language.identify_languages(table, F.col("doc_id") % 4 != 2).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    named = {r.doc_id: r for r in got}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(named[r[0]].lang_pred == r[2] for r in held) >= 0.98 * len(held)
    assert [named[k].lang_pred for k in range(1000, 1005)] == ["und", "und", "und", "bb", "aa"]
    assert named[1005].lang_pred in SYLLABLES and named[1000].score == 0
    nothing = language.identify_languages(table, F.lit(False)).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]
    assert language.identify_languages(table.limit(0), F.lit(True)).count() == 0


def test_n_grams_stay_inside_their_text():
    """Scores do not depend on which texts share a block, nor on marks between letters."""
    rng = np.random.default_rng(6)
    table = rng.normal(size=(language.BUCKETS, 3)).astype(np.float32)
    texts = ["a", "", "Ab c", "日本", "xyz" * 50]
    together = language.log_likelihoods(texts, table)
    alone = np.vstack([language.log_likelihoods([t], table) for t in texts])
    assert np.allclose(together, alone)
    assert np.allclose(language.log_likelihoods(["ab, 12 c"], table), together[2:3])


def test_registered_forms_run_on_a_folder(spark, scratch):
    rows = language_rows(120)
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    rng = np.random.default_rng(8)
    vectors = [(k, [float(c) for c in np.float32(v)], k % 3) for k, v in enumerate(rng.normal(size=(200, 8)))]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    languages = queries.document_languages(spark, scratch)
    assert languages.columns == ["doc_id", "held_out", "lang_pred", "score"] and languages.count() == 120
    sources = queries.source_differences(spark, scratch)
    assert sorted(tuple(r) for r in sources.collect()) == differences([r[1:4] for r in rows])
    assert sources.columns == ["lang", "source", "part", "item", "value", "rank"]
    moved = [(k, v, (label + 1) % 10 if k % 7 == 0 else label) for k, v, label in vectors]
    negatives = queries.mined_negatives(spark, scratch)
    assert sorted(tuple(r) for r in negatives.collect()) == negatives_by_sorting(moved, 50)
    assert negatives.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
