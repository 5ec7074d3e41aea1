"""Operations on texts, against plain-Python versions and on odd rows. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import bpe, licences, line_dedup, minhash_dedup, mixing, quality, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, score double, kept string"
ODD = [None, "", " \n\t", "one", "x " * 40_000]


def table(spark, texts, sources=("a",)):
    rows = [(k, t, "en", sources[k % len(sources)], 0.5, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, 120).split()
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for k in rng.sample(range(len(copy)), edits):
                copy[k] = words(rng, 1)
            texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(table(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in root:
        for a, x in enumerate(sets):
            for b in range(a):
                both = len(x & sets[b])
                if both and 100 * both >= 80 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert [got[k].component_id for k in range(len(texts))] == root
    assert [got[k].n_shingles for k in range(len(texts))] == list(map(len, sets))
    assert all(got[k].kept == (root[k] == k) for k in got)
    assert minhash_dedup.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_texts_that_only_resemble_a_large_group_are_not_compared_in_pairs(spark, monkeypatch):
    rng = random.Random(10)
    base = words(rng, 150).split()
    texts = []
    for k in range(600):
        copy = list(base)
        for at in rng.sample(range(len(copy)), 2 if k % 3 == 0 else rng.randint(7, 12)):
            copy[at] = words(rng, 1)
        texts.append(" ".join(copy))
    rows = {}

    def counted(df, purpose, staged=minhash_dedup.staged):
        table = staged(df, purpose)
        rows[purpose] = max(rows.get(purpose, 0), table.count())
        return table

    monkeypatch.setattr(minhash_dedup, "staged", counted)
    got = minhash_dedup.near_duplicates(table(spark, texts)).collect()
    assert len({r.component_id for r in got if r.doc_id % 3 == 0}) == 1 and sum(r.kept for r in got) > 200
    assert max(rows.values()) <= 40 * len(texts), rows


def test_near_duplicates_meet_away_from_their_hub(spark):
    rng = random.Random(11)
    base = words(rng, 150).split()
    texts = []
    for k in range(40):  # families that resemble the base, each other's members by what the base lacks
        own = list(base)
        for at in rng.sample(range(len(own)), 9):
            own[at] = words(rng, 1)
        texts += [" ".join(own), " ".join(own[:-1] + [words(rng, 1)]), " ".join(own[3:])]
    texts += [" ".join(base[:n]) for n in range(150, 60, -9)] + [" ".join(base)] * 2
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for _ in range(12):
        for a, x in enumerate(sets):
            for b in range(a):
                if 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(table(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == root


def test_near_duplicates_go_by_row_when_ids_repeat(spark):
    rng = random.Random(9)
    a, b, c = (words(rng, 60) for _ in range(3))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c), (None, a), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (4, None)], key=str)


def test_repeated_passages_stay_once(spark):
    rng = random.Random(2)
    long_line = words(rng, 55)
    verses = "\n".join(words(rng, 12) for _ in range(30))
    own = [words(rng, 30) + "\n" + words(rng, 9) for _ in range(6)]
    texts = [f"{own[0]}\n{long_line}\n{own[1]}", f"{long_line}\n{own[2]}", f"{own[3]}\n{verses}\n{own[4]}",
             f"{words(rng, 8)}\n{verses}", own[5], *ODD]
    rows = line_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows][0] == texts[0] and rows[1].text == own[2]
    assert rows[2].text == texts[2] and rows[3].text == texts[3].split("\n")[0]
    assert [(r.text, r.removed_lines) for r in rows[4:]] == [(t, 0) for t in texts[4:]]
    assert rows[0].kept == "clash" and line_dedup.remove_repeated_passages(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("shared, stays", [
    ([12] * 10, False), ([18] * 3, False), ([3, 25, 3], False), ([1] * 20, False), ([9, 9], True), ([19], True)])
def test_repeated_runs_of_short_lines_go_whole(spark, shared, stays):
    rng = random.Random(8)
    run = [words(rng, n) for n in shared]
    texts = ["\n".join([words(rng, 7), *run, words(rng, 6)]) for _ in range(2)]
    texts.append("\n".join([words(rng, 5), "\n\n".join(run), words(rng, 4)]))
    rows = line_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    ends = [t.split("\n")[0] + "\n" + t.split("\n")[-1] for t in texts]
    assert [r.text for r in rows] == (texts if stays else [texts[0], *ends[1:]])


def test_texts_are_cleaned_once_when_their_result_is_filtered(spark, capsys):
    docs = table(spark, ["one", "two"]).withColumn("n_chars", F.length("text"))
    corpus_pipeline.drop_repeated_passages(spark, docs, "").explain("simple")
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("ArrowEvalPython") == 1


def test_repeats_in_one_text_and_in_text_without_blanks(spark):
    chinese = "".join(chr(0x4e00 + 7 * k) for k in range(60))
    texts = ["\n".join(["la la la la la"] * 9), f"a\n{chinese}", f"b\n{chinese}"]
    rows = line_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join(["la la la la la"] * 4), texts[1], "b"]


def test_chunks_do_not_depend_on_what_stands_before():
    rng = random.Random(3)
    verses = [words(rng, 12) for _ in range(60)]
    ends = [{h for _, _, h in line_dedup.chunks("\n".join([*before, *verses]))} for before in ([], ["Title"], ["A b", "C"])]
    assert all(len(ends[0] & e) >= len(ends[0]) - 2 for e in ends[1:])


def test_toxicity_learns_words_stems_and_misspellings(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for k in range(600):
        t = words(rng, 40).split()
        if k % 3 == 0:
            for _ in range(3):
                t[rng.randrange(40)] = rng.choice(["blorptard", "zqx" + words(rng, 1), "vunkface"])
        texts.append(" ".join(t))
        labels.append((k, int(k % 3 == 0)))
    texts += [words(rng, 30) + " you blorptarb and vunkfase " + words(rng, 5), *ODD]
    marks = spark.createDataFrame([*labels, (None, 1), (3, 1), (10_000, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(table(spark, texts), marks, F.col("doc_id") < 400).orderBy("doc_id").collect()
    assert [r.predicted for r in got[400:600]] == [y for _, y in labels[400:]]
    assert all(0 <= r.score <= 1 for r in got) and got[600].score > got[601].score and got[601].predicted == 0
    none = toxicity.score_toxicity(table(spark, texts[:5]), marks.limit(0), F.lit(True)).collect()
    assert [r.score for r in none] == [0.0] * 5


def test_lexicon_automaton_finds_terms_with_one_edit():
    known = toxicity.Lexicon({"scoundrel": 2.0, "oaf": 1.0, "brut*": 3.0})
    assert known.match("scoundrel") == (2.0, True) and known.match("oaf") == (1.0, True)
    for wrong in ("scoundral", "scondrel", "scounddrel", "coundrel", "scoundrels"):
        assert known.match(wrong) == (2.0, False), wrong
    assert known.match("brutish") == (3.0, True)
    assert [known.match(w)[0] for w in ("brut", "oak", "scoundal", "")] == [0, 0, 0, 0]


def test_short_terms_are_found_misspelled_unless_the_word_is_ordinary():
    known = toxicity.Lexicon({"idiot": 2.0, "scum": 1.0, "stupid": 3.0}, {"scam"})
    assert [known.match(w) for w in ("idiott", "scumm", "scam", "stup1d")] == [(2.0, False), (1.0, False), (0.0, False), (3.0, False)]
    right, wrong = (toxicity.evidence(t, known) for t in ("you stupid2", "you stup1d 1d1ot"))
    assert right[0] > 0 == right[4] and wrong[4] > 0 == wrong[0]
    assert toxicity.evidence("a2stupid", known)[0] > 0


def test_ordinary_words_come_from_clean_texts(spark):
    rows = [(0, "the clown wore a crown"), (0, "a crown"), (1, "you clown"), (1, "you clownn"), (1, "cl0wn")]
    assert toxicity.ordinary_words(spark.createDataFrame(rows, "label int, text string"), {"clown": 2.0}) == ["crown"]


def test_quoted_terms_weigh_less():
    known = toxicity.Lexicon({"scoundrel": 2.0})
    open_, quoted = (toxicity.evidence(t, known)[0] for t in ("you are a scoundrel indeed", 'the play "The scoundrel" opens'))
    assert open_ > quoted > 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    texts = [words(rng, 40) if k % 3 else " | ".join(w + "%%" for w in words(rng, 30).split()) for k in range(450)] + ODD
    marks = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(450)], "doc_id long, quality int")
    got = quality.score_quality(table(spark, texts), marks, F.col("doc_id") < 300).orderBy("doc_id").collect()
    assert np.mean([r.predicted == (k % 3 > 0) for k, r in enumerate(got[300:450])]) > 0.95
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    letters = "abcdeth 's'll<|endoftext|>Σσİßéñ123\t\n\x1c\x85́ ́ !!??ΑΒ가中文🙂\x00ａＡ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(800)]
    texts += [*ODD, "aaaaaaaa" * 300, "a<|endoftext|>b", "It's 1999, isn't it?"]
    theirs = Tokenizer.from_file(vocabulary)
    want = theirs.encode_batch([t or "" for t in texts], add_special_tokens=False)
    definition = bpe.read_vocabulary(vocabulary)
    encoded = bpe.encode_documents(table(spark, texts), definition)
    got = {r.doc_id: r.tokens for r in encoded.collect()}
    back = {r.doc_id: r.text for r in bpe.decode_documents(encoded, definition).collect()}
    for k, e in enumerate(want):
        assert got[k] == e.ids, texts[k]
        assert back[k] == theirs.decode(e.ids, skip_special_tokens=False)


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(7)
    docs = table(spark, [words(rng, rng.randint(5, 80)) for _ in range(900)] + ODD[:4], ["a", "a", "a", "b", "c", None])
    got = mixing.source_rates(docs, {"a": 1, "b": 1, "c": 2}, trust=1.0).where("source IS NOT NULL").collect()
    total = {s: sum(r.rate * len((r.text or "").split()) for r in got if r.source == s) for s in "abc"}
    assert all(r.rate >= 0 and r.kept == "clash" for r in got)
    assert total["c"] > 1.5 * total["b"]
    known = mixing.source_rates(docs.where("source IS NOT NULL"), {"a": 1, "b": 1, "c": 2}, trust=1.0, budget=30_000).collect()
    for s, want in (("a", 7500), ("b", 7500), ("c", 15_000)):
        assert abs(sum(r.rate * len((r.text or "").split()) for r in known if r.source == s) - want) < 100
    assert mixing.source_rates(docs.limit(0), {"a": 1}).count() == 0


def test_licences_are_found_and_inherited(spark):
    notice = "<p>x</p><p>Licensed under the <b>Apache</b> License, Version 2.0.</p>"
    rows = [(1, "http://h.org/a/", notice), (2, "http://h.org/a/b/c.html?x=/", "<p>text</p>"), (3, "http://h.org/z", None),
            (4, "http://h.org/a/b/d", "All rights reserved."), (5, None, "license"), (6, "http://h.org/a/b/LICENSE",
             "licensed under the GNU General Public License, version 3"), (7, "http://h.org/a/q", "all the rights we have")]
    got = licences.scan_licences(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: (r.licence, r.origin) for r in got} == {
        1: ("Apache-2.0", "notice"), 2: ("GPL-3.0", "directory"), 3: (None, None), 4: ("proprietary", "notice"),
        5: (None, None), 6: ("GPL-3.0", "notice"), 7: ("Apache-2.0", "directory")}


@pytest.mark.parametrize("notice, licence", [
    ("Released under the MIT License. &copy; h.org", "MIT"), ("available under the <a href='/l'>MIT licence</a>", "MIT"),
    ("This work is licensed under the GNU General Public License, version 3. &copy; h.org", "GPL-3.0"),
    ("Licensed under the Apache License, Version 2.0", "Apache-2.0"), ("Text is under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("Foo is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "as published by the Free Software Foundation; either version 2 of the License, or any later version", "GPL-2.0"),
    ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation, either version 3 of the License", "LGPL-3.0"),
    ("Copyright X. All rights reserved. Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that", "BSD-3-Clause"), ("distributed under GPLv3", "GPL-3.0"),
    ("SPDX-License-Identifier: MPL-2.0", "MPL-2.0"), ("licensed under CC BY 3.0", None),
    ("KOMMT MIT IN DIE STADT", None), ("a license to use the software under the rules", None)])
def test_licence_notices_in_their_usual_forms(notice, licence):
    known = licences.Templates(licences.TEMPLATES, {"the": 1.2, "of": 1.2, "under": 2.0, "mit": 2.4, "by": 1.5}, 8.0)
    assert known.best(f"<p>Some text before it.</p> {notice} <p>and after</p>", 0.9)[0] == licence
