"""Operations on embeddings and URLs, against brute force and on odd rows. All rows are made up."""

from __future__ import annotations

import fnmatch
import random

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import nearest, url_rules, vector_dedup
from cadenza.llm.components import connected_components
from cadenza.llm.url_rules import Rule

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = np.vstack([rng.normal(size=(500, 16)), *[b + rng.normal(size=(8, 16)) * 0.3 for b in base], base[:5], base[:5]])
    rows = [(k, [float(c) for c in np.float32(v)], k % 3, "clash") for k, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [float("inf")] * 16]
    rows += [(2000 + k, v, 1, "odd") for k, v in enumerate(odd)] + [(3000, rows[0][1], None, "no label")]
    return spark.createDataFrame(rows, SCHEMA), np.array([r[1] for r in rows[:len(x)]]), np.array([r[2] for r in rows[:len(x)]])


def test_neighbours_recall_and_scores(spark):
    table, x, _ = vectors(spark)
    got = nearest.nearest_neighbours(table.where("vec_id < 2500"), F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for q in range(0, len(x), 20):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        mine = sorted(found[q])
        assert [r for r, _, _ in mine] == list(range(1, 11)) and all(abs(far[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(len(x)), far))[:10]))
    assert set(found) == set(range(0, len(x), 20)) and hits >= 0.9 * 10 * len(found)
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 40)  # so that slabs are cut
    table, x, labels = vectors(spark)
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    for _ in range(20):
        root = np.array([min([root[k], *root[linked[k]]]) for k in range(len(x))])
    assert [got[k].n_links for k in range(len(x))] == linked.sum(axis=1).tolist() and linked.any()
    assert [got[k].component_id for k in range(len(x))] == root.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in [*range(2000, 2007), 3000])


def test_comparing_vectors_stores_each_once(spark, monkeypatch):
    table, _, _ = vectors(spark)
    stored, write = [], vector_dedup.staged

    def counted(df, purpose):
        out = write(df, purpose)
        stored.append(out.count())
        return out

    monkeypatch.setattr(vector_dedup, "staged", counted)
    assert vector_dedup.near_duplicate_vectors(table).count() == table.count()
    assert stored and max(stored) <= table.count()


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(5, 5), (None, 3), (60, 50), (50, 60)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)} | {5: 5, 50: 50, 60: 50}


def test_rules_by_host_and_path(spark):
    rules = [Rule("org/", "allow"), Rule("shop.org/x/", "block"), Rule("*ads*/b*n", "block")]
    cases = {"http://A.Shop.ORG/x/1?y#z": ("a.shop.org", "/x/1", "shop.org/x/", "block"),
             "http://shop.org": ("shop.org", "", None, "allow"), "https://xorg/": ("xorg", "/", None, "allow"),
             "ftp://evil.com/.shop.org/x/": ("evil.com", "/.shop.org/x/", None, "allow"), None: ("", "", None, "allow"),
             "no scheme.org/": ("", "", None, "allow"), "http://my-ads.net/big/banner": ("my-ads.net", "/big/banner", "*ads*/b*n", "block"),
             "http://é.org/" + "ü" * 50_000: ("é.org", "/" + "ü" * 50_000, "org/", "allow")}
    df = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, rules).collect()}
    assert [got[k] for k in range(len(cases))] == list(cases.values())


def test_automaton_matches_glob_patterns_over_many_words():
    rng = random.Random(2)
    patterns = sorted({"".join(rng.choice("ab*") for _ in range(rng.randint(1, 9))) for _ in range(90)})
    hosts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    fits = url_rules.RuleAutomaton(patterns).fits([f".{h}\x1f".encode() for h in hosts])
    for h, row in zip(hosts, fits):
        assert [fnmatch.fnmatchcase("." + h, "*." + p) for p in patterns] == row.tolist()
