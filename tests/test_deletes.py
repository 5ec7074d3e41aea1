"""Cascading deletes against row counts taken in plain Python."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cadenza.plans import maintenance


def _rows(d, t):
    return pq.read_table(f"{d}/{t}.parquet").to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def src(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _report(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def test_delete_artist(spark, src):
    got = _report(maintenance.delete_artist_cascade(spark, src, artist_id=1))
    want = {}
    for t, col in [("artist", "id"), ("album", None), ("album_artist", "artist_id"), ("track", None),
                   ("track_artist", "artist_id")]:
        rows = _rows(src, f"cat_{t}")
        removed = 0 if col is None else sum(r[col] == 1 for r in rows)
        want[t] = (len(rows) - removed, removed)
    assert got == want


def test_delete_album(spark, src):
    got = _report(maintenance.delete_album_set_null(spark, src, album_id=1))
    album, bridge, track = (_rows(src, f"cat_{t}") for t in ("album", "album_artist", "track"))
    a = sum(r["id"] == 1 for r in album)
    b = sum(r["album_id"] == 1 for r in bridge)
    nulled = sum(r["album_id"] == 1 for r in track)
    assert got == {"album": (len(album) - a, a, 0), "album_artist": (len(bridge) - b, b, 0),
                   "track": (len(track), 0, nulled)}


def test_delete_track(spark, src):
    got = _report(maintenance.delete_track_cascade(spark, src, track_id=1))
    want = {}
    for t, col in [("track", "id"), ("track_artist", "track_id"), ("track_lyrics", "track_id"),
                   ("audio_feature", "track_id"), ("like_counter", "track_id")]:
        rows = _rows(src, f"cat_{t}")
        removed = sum(r[col] == 1 for r in rows)
        want[t] = (len(rows) - removed, removed)
    tracks = {r["id"] for r in _rows(src, "cat_track")}
    log = {r["event_id"]: r["track_id"] for r in _rows(src, "like_events") if r["track_id"] in tracks}
    removed = sum(v == 1 for v in log.values())
    want["like_event"] = (len(log) - removed, removed)
    assert got == want


def test_delete_missing_id_changes_nothing(spark, src):
    got = _report(maintenance.delete_artist_cascade(spark, src, artist_id=10**12))
    assert all(v[1] == 0 for v in got.values())
