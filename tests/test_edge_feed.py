"""A small feed, made up for the test, whose catalog follows from the rules by hand.

It has a track delivered three times (the last one wins, but its blank lyrics erase nothing),
two spellings of one artist, an artist credited twice on one record, an album without a date,
a record that is all null, and two artists whose names have no letter that keys keep.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from cadenza.operators import albums as A
from cadenza.plans import ingest

LOAD = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def record(artists, song, album, date, **more):
    return {"Artist(s)": artists, "song": song, "Album": album, "Release Date": date} | more


FEED = [
    record("Petra Lund, Omar Vale", "Ebb", "Tides", "1987-10-31", text="low water", Popularity=3),
    record("Ночь", "Ebb", "Tides", "1987-10-31"),
    record("omar vale,PETRA LUND", "EBB!", "tides", " 1987-10-31", text="still water", Popularity="5"),
    record("Omar Vale, Omar Vale", "Harbour", "Piers", "1987"),
    record("東京", "Harbour", "Tides", "1990-02-03", Explicit="YES"),
    record("Petra Lund,Omar Vale", "ebb", "TIDES", "1987-10-31", text="\t", Popularity=None),
    record(None, None, None, None),
]


def catalog(spark, scratch):
    rows = [("tides.ndjson", k, json.dumps(r, ensure_ascii=False)) for k, r in enumerate(FEED, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    return ingest.ingest(spark, lines, f"{scratch}/catalog", load_time=LOAD).tables


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def test_catalog_of_the_feed(spark, scratch):
    t = catalog(spark, scratch)
    assert rows(t["artist"], "id", "name", "name_key") == [
        (1, "Petra Lund", "petralund"), (2, "Omar Vale", "omarvale"), (3, "Ночь", "")]
    assert rows(t["album"], "id", "name", "album_key") == [
        (1, "Tides", "tides|1987-10-31"), (2, "Piers", "piers|null"), (3, "Tides", "tides|1990-02-03")]
    keys = ["ebb|tides|1987-10-31|omarvale,petralund", "ebb|tides|1987-10-31|", "harbour|piers||omarvale,omarvale",
            "harbour|tides|1990-02-03|", "|||"]
    tracks = sorted(t["track"].collect(), key=lambda r: r.id)
    assert [r.track_hash for r in tracks] == [hashlib.sha256(k.encode()).hexdigest() for k in keys]
    assert [(r.title, r.album_id, r.popularity, r.explicit) for r in tracks] == [
        ("ebb", 1, None, False), ("Ebb", 1, None, False), ("Harbour", 2, None, False), ("Harbour", 3, None, True),
        ("", None, None, False)]
    assert rows(t["album_artist"], "album_id", "artist_id") == [(1, 1), (1, 2), (1, 3), (2, 2), (3, 3)]
    assert rows(t["track_artist"], "track_id", "artist_id") == [(1, 1), (1, 2), (2, 3), (3, 2), (4, 3)]
    assert rows(t["track_lyrics"], "track_id", "lyrics") == [(1, "still water")]
    assert t["audio_feature"].count() == 5
    assert rows(t["artist_album_count_year"], "release_year", "artist_id", "album_count") == [
        (1987, 1, 1), (1987, 2, 1), (1987, 3, 1), (1990, 3, 1)]


def test_pages_over_the_feed(spark, scratch):
    t = catalog(spark, scratch)
    tables = t["album"], t["album_artist"], t["artist"]
    first = A.artist_leaderboard_page(spark, *tables, size=2).collect()
    assert [(r.artist_id, r.album_count, r.total_albums, r.has_next) for r in first] == [(3, 2, 3, True), (1, 1, 3, True)]
    works = A.discography_page(spark, t["artist"], t["album_artist"], t["album"], 3).collect()
    assert [(r.album_id, r.has_next) for r in works] == [(3, False), (1, False)]
