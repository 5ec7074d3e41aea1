"""Jobs on published stores: takedowns, expiry of versions, shortened like logs, exported feeds."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators import albums as A
from cadenza.operators import feed, likes, similar, songs
from cadenza.plans import ingest, maintenance
from cadenza.plans import likes as like_jobs
from cadenza.plans import songs as song_jobs
from cadenza.sources import catalog_store
from cadenza.sources.tables import read_source_catalog, read_stored_likes
from tests.compare import normalise

LOAD = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def small_catalog(spark):
    """A made-up catalog: artist 1 alone on album 1 and track 1, with artist 2 on album 2 and track 2.

    Track 3, by artist 2, lies on album 1. Artist 3 has nothing.
    """
    rows = {
        "artist": [(k, f"n{k}", f"k{k}", LOAD) for k in (1, 2, 3)],
        "album": [(k, f"a{k}", dt.date(2020, 1, 1), f"a{k}|2020-01-01", 2020, LOAD) for k in (1, 2)],
        "album_artist": [(1, 1), (2, 1), (2, 2)],
        "track": [(k, f"{k:064d}", f"t{k}", None, None, None, None, False, None, album, LOAD) for k, album in ((1, 2), (2, 2), (3, 1))],
        "track_artist": [(1, 1), (2, 1), (2, 2), (3, 2)],
        "track_lyrics": [(1, "la"), (2, "la")],
        "audio_feature": [(k, 0.5, 0.5, *[k] * 7, None, None) for k in (1, 3)],
        "like_counter": [(1, 5, LOAD), (2, 6, LOAD)],
    }
    return {n: spark.createDataFrame(data, schemas.CATALOG_TABLES[n]) for n, data in rows.items()}


def published(spark, root):
    tables = small_catalog(spark)
    tables["artist_album_count_year"] = A.album_counts_by_year(tables["album"], tables["album_artist"])
    log = spark.createDataFrame([(k, k % 3 + 1, LOAD) for k in range(9)], schemas.LIKE_EVENT)
    return catalog_store.publish(spark, root, tables, appends={"like_event": log})


def test_takedown_removes_only_what_nobody_else_made(spark, scratch):
    first = published(spark, scratch)
    removed = maintenance.take_down_artist(spark, scratch, 1)
    t = catalog_store.read_version(spark, scratch)
    ids = {n: sorted(r[0] for r in t[n].collect()) for n in ("artist", "album", "track", "track_lyrics", "audio_feature", "like_counter")}
    assert ids == {"artist": [2, 3], "album": [2], "track": [2, 3], "track_lyrics": [2], "audio_feature": [3], "like_counter": [2]}
    assert [tuple(r) for r in t["album_artist"].collect()] == [(2, 2)]
    assert sorted(tuple(r) for r in t["track_artist"].collect()) == [(2, 2), (3, 2)]
    assert {r.id: r.album_id for r in t["track"].collect()} == {2: 2, 3: None}
    assert t["like_event"].where("track_id = 1").isEmpty() and t["like_event"].count() == 6
    assert normalise(t["artist_album_count_year"].collect()) == normalise(A.album_counts_by_year(t["album"], t["album_artist"]).collect())
    assert removed == {"track": 1, "track_artist": 2, "track_lyrics": 1, "audio_feature": 1, "like_counter": 1, "like_event": 3,
                       "album": 1, "album_artist": 2, "nulled": 1, "artist": 1, "artist_album_count_year": 1}
    # the version before stays as it was, and an unknown artist changes nothing
    assert catalog_store.read_version(spark, scratch, first)["artist"].count() == 3
    assert set(maintenance.take_down_artist(spark, scratch, 77).values()) == {0}
    latest = catalog_store.latest_manifest(spark, scratch)
    assert latest.version == 3 and latest.tables == catalog_store.list_manifests(spark, scratch)[1].tables


def test_ids_are_not_given_twice_after_a_takedown(spark, scratch):
    def feed_of(line):
        return spark.createDataFrame([("f", 1, line)], schemas.FEED_LINES)

    # made-up lines for the test
    ingest.ingest(spark, feed_of('{"Artist(s)": "A", "song": "x", "Album": "L"}'), scratch, load_time=LOAD)
    maintenance.take_down_artist(spark, scratch, 1)
    t = ingest.ingest(spark, feed_of('{"Artist(s)": "B", "song": "y", "Album": "M"}'), scratch, load_time=LOAD).tables
    assert [[r.id for r in t[n].collect()] for n in ("artist", "album", "track")] == [[2], [2], [2]]


def stored_folders(root):
    return {os.path.relpath(d, root) for d, _, files in os.walk(f"{root}/tables") if any(f.endswith(".parquet") for f in files)}


def test_expiry_frees_only_what_no_kept_version_uses(spark, scratch):
    published(spark, scratch)
    for artist in (1, 3, 2):
        maintenance.take_down_artist(spark, scratch, artist)
    failed = catalog_store.VersionBuilder(spark, scratch)
    failed.put("artist", small_catalog(spark)["artist"])  # never committed
    kept = catalog_store.list_manifests(spark, scratch)[-2:]
    before = [{n: normalise(df.collect()) for n, df in catalog_store.read_version(spark, scratch, m).items()} for m in kept]
    assert catalog_store.expire_versions(spark, scratch, keep=2) == ([1, 2], [])
    used = {f for m in kept for n in m.tables for f in m.folders(n)}
    running = stored_folders(scratch) - used
    assert running and all(f in str(failed.paths["artist"]) for f in running)  # a load that may still run
    assert catalog_store.expire_versions(spark, scratch, keep=2, grace_hours=-1) == ([], [])
    assert stored_folders(scratch) <= used
    assert [m.version for m in catalog_store.list_manifests(spark, scratch)] == [3, 4]
    assert [{n: normalise(df.collect()) for n, df in catalog_store.read_version(spark, scratch, m).items()} for m in kept] == before


def test_expiry_leaves_what_other_runs_wrote(spark, scratch, monkeypatch):
    published(spark, scratch)
    maintenance.take_down_artist(spark, scratch, 1)
    catalog_store.VersionBuilder(spark, scratch).put("artist", small_catalog(spark)["artist"])
    before = stored_folders(scratch)
    monkeypatch.setattr(catalog_store, "_made", set())
    versions, leftovers = catalog_store.expire_versions(spark, scratch, keep=1, grace_hours=-1)
    used = {f for m in catalog_store.list_manifests(spark, scratch) for n in m.tables for f in m.folders(n)}
    assert versions == [] and leftovers and not used & set(leftovers) and stored_folders(scratch) == before
    assert [m.version for m in catalog_store.list_manifests(spark, scratch)] == [1, 2]


def test_old_likes_become_hourly_counts_and_none_is_lost(spark, sf001, scratch):
    cutoff = like_jobs.RETENTION_CUTOFF
    log = {(r.id, r.track_id, r.created_at) for r in read_stored_likes(spark, sf001)[0].collect()}
    limit = cutoff.replace(tzinfo=None)
    hours = like_jobs.like_log_retention(spark, sf001, store_root=scratch)
    want = Counter((t, at.replace(minute=0, second=0, microsecond=0)) for _, t, at in log if at < limit)
    assert {(r.track_id, r.hour): r.likes for r in hours.collect()} == want
    state = catalog_store.read_version(spark, scratch)
    assert sorted(tuple(r) for r in state["like_event"].collect()) == sorted(r for r in log if r[2] >= limit)
    again = catalog_store.read_version(spark, scratch, like_jobs.fold_old_likes(spark, scratch, cutoff))
    for name in ("like_event", "like_hour"):
        assert normalise(again[name].collect()) == normalise(state[name].collect())


def test_store_charts_equal_single_lists(spark, sf001, scratch):
    from cadenza.sources.tables import read_like_events

    cat = read_source_catalog(spark, sf001, ["track", "track_artist", "artist", "like_counter"])
    events = read_like_events(spark, sf001)
    like_jobs.apply_likes(spark, scratch, events, cat)
    first = dt.datetime(2024, 3, 9, 10, tzinfo=dt.timezone.utc)
    charts = like_jobs.store_charts(spark, scratch, cat, first, first + dt.timedelta(hours=1), limit=5).collect()
    for k in range(5):
        as_of = first + dt.timedelta(minutes=15 * k)
        want = likes.top_liked(events, cat["track"], cat["track_artist"], cat["artist"], as_of, 60, 5)
        mine = sorted(tuple(r)[1:] for r in charts if r.as_of == as_of.replace(tzinfo=None))
        assert mine == sorted(tuple(r) for r in want.collect()) and mine
    as_of = first + dt.timedelta(minutes=7)
    assert (normalise(like_jobs.store_top_liked(spark, scratch, cat, as_of, 90, 20).collect())
            == normalise(likes.top_liked(events, cat["track"], cat["track_artist"], cat["artist"], as_of, 90, 20).collect()))


def test_exported_feed_decodes_to_the_same_values(spark, scratch):
    cat = small_catalog(spark)
    # made-up values that are awkward in JSON
    odd = ['a "b" \\ \n\r\t\u0001 é𝒳', " padded ", "1.10", "null"]
    cat["track_lyrics"] = spark.createDataFrame([(1, odd[0]), (2, odd[1])], schemas.TRACK_LYRICS)
    cat["track"] = cat["track"].withColumns({"genre": F.lit(odd[2]), "emotion": F.lit(odd[3])})
    audio = [(1, float("nan"), float("-inf"), *[None] * 7, None, None), (2, 0.1 + 0.2, -0.0, *[7] * 7, "C# min", "4/4")]
    cat["audio_feature"] = spark.createDataFrame(audio, schemas.AUDIO_FEATURE)
    records = songs.feed_records(cat)
    songs.feed_lines(records).write.text(f"{scratch}/feed")
    lines = spark.read.text(f"{scratch}/feed").select(F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
                                                      F.col("value").alias("line"))
    back = feed.decode_feed(lines).select(*schemas.DECODED_COLUMNS)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, records.drop("track_id").collect()))
    first = records.where("track_id = 1").first()
    assert (first.tempo, first.loudness, first.text, first.artists, first.explicit) == (None, None, odd[0], "n1", "No")
    assert records.where("track_id = 2").first().artists == "n1, n2"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_of_the_given_catalog(spark, scratch, scale):
    records = song_jobs.catalog_export_feed(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), f"{scratch}/feed")
    lines = spark.read.text(f"{scratch}/feed").select(F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
                                                      F.col("value").alias("line"))
    back = feed.decode_feed(lines).select(*schemas.DECODED_COLUMNS)
    assert normalise(back.collect()) == normalise(records.drop("track_id").collect())


def test_similar_tracks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar, "CELL_PROFILES", 100)  # so that there are many cells
    rng = np.random.default_rng(3)
    x = rng.integers(0, 101, (1500, 7))
    x[::3] = x[0]  # a third of all tracks sound the same
    rows = [(k, None, None, *map(int, v), None, None) for k, v in enumerate(x)] + [(5000, None, None, *[None] * 7, None, None)]
    got = {}
    for r in similar.similar_tracks(spark.createDataFrame(rows, schemas.AUDIO_FEATURE)).collect():
        got.setdefault(r.track_id, []).append((r.rank, r.similar_track_id, r.distance))
    assert set(got) == set(range(len(x)))
    near = 0
    for k, found in got.items():
        found.sort()
        away = np.sqrt(((x - x[k]) ** 2).sum(axis=1))
        assert [r for r, _, _ in found] == list(range(1, 11)) and k not in {o for _, o, _ in found} and len({o for _, o, _ in found}) == 10
        assert all(d == away[o] for _, o, d in found)
        true = np.sort(np.delete(away, k))[:10]
        near += sum(d <= 1.1 * t for (_, _, d), t in zip(found, true))
    assert near == 10 * len(x)
    few = spark.createDataFrame(rows[1:3], schemas.AUDIO_FEATURE)
    assert sorted((r.track_id, r.similar_track_id) for r in similar.similar_tracks(few).collect()) == [(1, 2), (2, 1)]
    assert similar.similar_tracks(few.limit(0)).count() == 0
