"""Loads into a published catalog: what they write, and that the result equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators import albums as A
from cadenza.operators import merge as M
from cadenza.plans import ingest
from cadenza.sources import catalog_store
from cadenza.sources.tables import read_feed_lines, read_source_catalog
from tests.compare import normalise

LOAD = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def test_a_small_feed_leaves_other_folders_in_place(spark, sf001, scratch):
    """Two small loads after a large one: few new folders, and the tables of one merge of everything."""
    lines = read_feed_lines(spark, sf001)
    base = read_source_catalog(spark, sf001, ingest.CATALOG_INPUT_TABLES)
    root = f"{scratch}/catalog"
    # made-up lines for the test: a new track by a known and a new artist, then new lyrics for it
    extra = ['{"Artist(s)": "Nova Halcyon, Quite New", "song": "One More", "Album": "Late", "Release Date": "2021-05-06"}',
             '{"Artist(s)": "Nova Halcyon, Quite New", "song": "One More", "Album": "Late", "Release Date": "2021-05-06", "text": "la"}']
    late = [spark.createDataFrame([(f"z{k}", 1, line)], lines.schema) for k, line in enumerate(extra)]
    first = ingest.ingest(spark, lines, root, base=base, load_time=LOAD)
    results = [first] + [ingest.ingest(spark, feed, root, load_time=LOAD) for feed in late]
    for before, after in zip(results, results[1:]):
        for name in schemas.INGEST_TABLES:
            old, new = set(before.manifest.folders(name)), set(after.manifest.folders(name))
            assert len(old - new) <= 1 and len(new - old) <= 2, name
    assert results[1].manifest.tables["track_lyrics"] == first.manifest.tables["track_lyrics"]
    assert results[2].manifest.tables["artist"] == results[1].manifest.tables["artist"]
    whole = ingest.ingest(spark, reduce(DataFrame.unionByName, late, lines), f"{scratch}/whole", base=base, load_time=LOAD)
    for name in schemas.INGEST_TABLES:
        assert normalise(results[2].tables[name].collect()) == normalise(whole.tables[name].collect()), name


def test_many_small_loads_join_their_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(catalog_store, "MAX_FOLDERS", 2)
    monkeypatch.setattr(catalog_store, "DEFAULT_PARTS", 1)
    root = f"{scratch}/catalog"
    for k in range(3):  # made-up lines for the test
        line = f'{{"Artist(s)": "A{k}, Both", "song": "S{k}", "Album": "X{k}", "Release Date": "20{10 + k}-01-01"}}'
        feed = spark.createDataFrame([(f"f{k}", 1, line)], "file_name string, line_no bigint, line string")
        result = ingest.ingest(spark, feed, root, load_time=LOAD)
    assert all(len(f) <= 2 for f in result.manifest.tables["artist"]["folders"].values())
    t = result.tables
    assert sorted((r.id, r.name) for r in t["artist"].collect()) == [(1, "A0"), (2, "Both"), (3, "A1"), (4, "A2")]
    assert t["track"].count() == 3 and t["track_artist"].count() == 6
    rebuilt = A.album_counts_by_year(t["album"], t["album_artist"])
    assert normalise(t["artist_album_count_year"].collect()) == normalise(rebuilt.collect())


def catalog_rows(rng):
    """A small made-up catalog that breaks no rule."""
    artists = [(k, f"n{k}", f"k{k}", LOAD) for k in range(1, 9)]
    albums = [(k, f"a{k}", None, f"a{k}|null", None, LOAD) for k in range(1, 9)]
    tracks = [(k, f"{k:064d}", f"t{k}", None, None, None, None, False, None, rng.randrange(1, 9), LOAD) for k in range(1, 9)]
    pairs = [sorted({(rng.randrange(1, 9), rng.randrange(1, 9)) for _ in range(10)}) for _ in range(2)]
    return {"artist": artists, "album": albums, "track": tracks, "album_artist": pairs[0], "track_artist": pairs[1],
            "track_lyrics": [(k, "la") for k in range(1, 6)]}


@pytest.mark.parametrize("seed", range(4))
def test_checking_changes_finds_what_a_full_check_finds(spark, seed):
    rng = random.Random(seed)
    rows = catalog_rows(rng)
    changed, removed = {}, {}
    for name in ("artist", "album", "track"):  # some rows go, with or without their children
        gone = rng.sample(range(1, 9), rng.choice([0, 0, 1, 2]))
        removed[name] = spark.createDataFrame([(k,) for k in gone], "id long")
        rows[name] = [r for r in rows[name] if r[0] not in gone]
    new = {"artist": [(rng.choice([3, 20]), "x" * rng.choice([1, 300]), rng.choice(["k3", "new"]), LOAD)],
           "track": [(21, rng.choice(["short", "9" * 64]), rng.choice([None, "t"]), None, None, None, None, True, None, rng.choice([None, 77]), LOAD)],
           "album_artist": [(rng.choice([1, 50]), rng.choice([2, 60, None])), (3, 3)], "track_lyrics": [(rng.choice([1, 99]), None)]}
    for name, data in new.items():
        rows[name] = rows[name] + data
        changed[name] = spark.createDataFrame(data, schemas.CATALOG_TABLES[name])
    catalog = {name: spark.createDataFrame(data, schemas.CATALOG_TABLES[name]) for name, data in rows.items()}
    want = {(r.table_name, r.rule): r.violations for r in M.check_constraints(catalog).collect()}
    got = {(r.table_name, r.rule): r.violations for r in M.check_changes(catalog, changed, removed).collect()}
    assert got == want and sum(want.values()) > 0


@pytest.mark.parametrize("job,tables", [
    (ingest.merge_album_artists, ["artist", "album", "album_artist"]), (ingest.merge_track_artists, ["artist", "track", "track_artist"]),
    (ingest.upsert_tracks, ["album", "track"]), (ingest.upsert_lyrics, ["track", "track_lyrics"]),
    (ingest.upsert_audio, ["track", "audio_feature"]), (ingest.merged_album_counts_by_year, ["artist", "album", "album_artist"]),
    (ingest.merged_artist_leaderboard_page, ["artist", "album", "album_artist"]), (ingest.merged_discographies, ["artist", "album", "album_artist"])])
def test_single_table_merges_read_only_their_tables(spark, sf0001, scratch, job, tables):
    read_feed_lines(spark, sf0001).write.parquet(f"{scratch}/feed_lines.parquet")
    for name, df in read_source_catalog(spark, sf0001, tables).items():
        df.write.parquet(f"{scratch}/cat_{name}.parquet")
    assert job(spark, scratch).count() > 0
