"""Song versions against a plain-Python grouping of the same tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from cadenza.plans.songs import song_versions
from tests.feed_model import key, load


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_songs_with_several_tracks(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    artists, songs = defaultdict(set), defaultdict(list)
    for r in load(source, "cat_track_artist"):
        artists[r["track_id"]].add(r["artist_id"])
    dates = {r["id"]: r["release_date"] for r in load(source, "cat_album")}
    likes = {r["track_id"]: r["like_count"] for r in load(source, "cat_like_counter")}
    for t in load(source, "cat_track"):
        if t["id"] in artists:
            songs[frozenset(artists[t["id"]]), key(t["title"]) or (t["title"],)].append(t)
    expected = set()
    for tracks in songs.values():
        if len(tracks) > 1:
            first = min(tracks, key=lambda t: t["id"])
            dated = [d for t in tracks if (d := dates.get(t["album_id"]))]
            expected.add((first["id"], first["title"], len(tracks), min(dated, default=None),
                          sum(likes.get(t["id"], 0) for t in tracks)))
    got = [tuple(r) for r in song_versions(spark, source).collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert folder == "odd" or expected
