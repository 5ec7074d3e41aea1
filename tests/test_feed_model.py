"""Feed and ingest jobs against the plain-Python model of the same rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cadenza.plans import feed as J
from cadenza.plans import ingest as I
from tests import feed_model as FM
from tests.compare import normalise

LOAD_TIME = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
CATALOG = ["artist", "album", "album_artist", "track", "track_artist", "track_lyrics", "audio_feature"]


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


_MODELS: dict[str, FM.Feed] = {}


def model(source_dir: str) -> FM.Feed:
    if source_dir not in _MODELS:
        _MODELS[source_dir] = FM.Feed(FM.load(source_dir, "feed_lines"))
    return _MODELS[source_dir]


def same(df, expected_rows, columns=None):
    cols = columns or df.columns
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    a, b = normalise(got), normalise(expected_rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)


@pytest.fixture(params=_dirs(), ids=["sf0.01", "odd"])
def src(request):
    return request.param


def test_scan_and_decode(spark, src):
    m = model(src)
    same(J.scan_feed_lines(spark, src).select("file_name", "line_no"),
         [(r["file_name"], r["line_no"]) for r in m.records])
    cols = ["artists", "song", "text", "length", "emotion", "genre", "album", "release_date", "musical_key",
            "tempo", "loudness", "time_signature", "explicit", "popularity", "energy", "danceability",
            "positiveness", "speechiness", "liveness", "acousticness", "instrumentalness"]
    df = J.decode_feed(spark, src)
    assert df.columns == ["file_name", "line_no", *cols]
    same(df, [(r["file_name"], r["line_no"], *[r["decoded"][c] for c in cols]) for r in m.records])


def test_clean(spark, src):
    m = model(src)
    df = J.clean_feed(spark, src)
    cols = df.columns[2:]
    same(df, [(r["file_name"], r["line_no"], *[r["clean"][c] for c in cols]) for r in m.records])


def test_credits_and_keys(spark, src):
    m = model(src)
    same(J.key_artists(spark, src),
         [(r["file_name"], r["line_no"], i + 1, n, k) for r in m.records
          for i, (n, k) in enumerate(zip(r["credits"], r["keys"]))])
    same(J.key_albums(spark, src), [(r["file_name"], r["line_no"], r["album_key"]) for r in m.records])
    same(J.fingerprint_tracks(spark, src),
         [(r["file_name"], r["line_no"], r["track_key"], r["track_hash"]) for r in m.records])


def test_audits(spark, src):
    m = model(src)
    present_d = sum(FM.trim(r["decoded"]["release_date"]) is not None for r in m.records)
    parsed_d = sum(r["clean"]["release_date"] is not None for r in m.records)
    present_l = sum(FM.trim(r["decoded"]["length"]) is not None for r in m.records)
    parsed_l = sum(r["clean"]["duration_ms"] is not None for r in m.records)
    same(J.feed_parse_report(spark, src), [("release_date", present_d, parsed_d, present_d - parsed_d),
                                            ("length", present_l, parsed_l, present_l - parsed_l)])
    spellings: dict[str, set] = {}
    count: dict[str, int] = {}
    for r in m.records:
        for n, k in zip(r["credits"], r["keys"]):
            spellings.setdefault(k, set()).add(n)
            count[k] = count.get(k, 0) + 1
    first = m.artists()
    same(J.artist_key_collisions(spark, src),
         [(k, first[k], len(s), count[k]) for k, s in spellings.items() if len(s) >= 2])
    pos: dict[str, list] = {}
    for r in m.records:
        pos.setdefault(r["track_hash"], []).append((r["file_name"], r["line_no"]))
    same(J.track_redeliveries(spark, src),
         [(h, len(p), *p[0], *p[-1]) for h, p in pos.items() if len(p) >= 2])


def test_extracts(spark, src):
    m = model(src)
    same(J.extract_artists(spark, src), list(m.artists().items()))
    same(J.extract_albums(spark, src),
         [(k, a["name"], a["release_date"], a["release_year"]) for k, a in m.albums().items()])
    same(J.link_album_artists(spark, src), list(m.album_links()))
    same(J.link_track_artists(spark, src), list(m.track_links()))
    same(J.extract_tracks(spark, src), [(h, *t.values()) for h, t in m.tracks().items()])
    same(J.extract_lyrics(spark, src), list(m.lyrics().items()))
    same(J.extract_audio(spark, src), [(h, *[a[c] for c in FM.AUDIO]) for h, a in m.audio().items()])


def _catalog(src):
    names = {n: f"cat_{n}" for n in CATALOG}
    return {n: FM.load(src, t) for n, t in names.items()}


def test_ids(spark, src):
    m = model(src)
    cat = _catalog(src)
    merged = FM.merge(m, cat, LOAD_TIME)
    old = {"artist": {r["name_key"] for r in cat["artist"]}, "album": {r["album_key"] for r in cat["album"]},
           "track": {r["track_hash"] for r in cat["track"]}}
    expected = [("artist", r["name_key"], r["id"]) for r in merged["artist"] if r["name_key"] not in old["artist"]]
    expected += [("album", r["album_key"], r["id"]) for r in merged["album"] if r["album_key"] not in old["album"]]
    expected += [("track", r["track_hash"], r["id"]) for r in merged["track"] if r["track_hash"] not in old["track"]]
    same(J.assign_new_ids(spark, src), expected)
    keys = {"artist": {k for r in m.records for k in r["keys"]},
            "album": {r["album_key"] for r in m.records if r["album_key"] is not None},
            "track": {r["track_hash"] for r in m.records}}
    resolved = [("artist", r["name_key"], r["id"]) for r in cat["artist"] if r["name_key"] in keys["artist"]]
    resolved += [("album", r["album_key"], r["id"]) for r in cat["album"] if r["album_key"] in keys["album"]]
    resolved += [("track", r["track_hash"], r["id"]) for r in cat["track"] if r["track_hash"] in keys["track"]]
    same(J.resolve_ids(spark, src), resolved)


def _rows(table: list[dict], cols: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in table]


def test_fresh_load(spark, sf001):
    m = model(sf001)
    empty = {n: [] for n in CATALOG}
    expected = FM.merge(m, empty, LOAD_TIME)
    tracks = I.ingest_tracks(spark, sf001)
    same(tracks, _rows(expected["track"], tracks.columns))
    counts = I.ingest_album_counts_by_year(spark, sf001)
    key_of = {r["id"]: r["name_key"] for r in expected["artist"]}
    same(counts, [(r["release_year"], r["artist_id"], key_of[r["artist_id"]], r["album_count"])
                  for r in expected["artist_album_count_year"]])
    report = I.catalog_ingest(spark, sf001)
    same(report, [(n, len(expected[n])) for n in [*CATALOG, "artist_album_count_year"]])


def test_merge(spark, src):
    m = model(src)
    cat = _catalog(src)
    expected = FM.merge(m, cat, LOAD_TIME)
    got = I.merged_tables(spark, src, I.DEFAULT_LOAD_TIME)
    for name in [*CATALOG, "artist_album_count_year"]:
        df = got[name]
        same(df, _rows(expected[name], df.columns))


def test_merge_change_summary(spark, src):
    m = model(src)
    cat = _catalog(src)
    merged = FM.merge(m, cat, LOAD_TIME)
    year_of = {r["id"]: r["release_year"] for r in cat["album"]}
    before_summary: dict = {}
    for r in cat["album_artist"]:
        y = year_of.get(r["album_id"])
        if y is not None:
            k = (y, r["artist_id"])
            before_summary[k] = before_summary.get(k, 0) + 1
    cat["artist_album_count_year"] = [{"release_year": y, "artist_id": a, "album_count": n}
                                      for (y, a), n in before_summary.items()]
    keys = {"artist": ["id"], "album": ["id"], "album_artist": ["album_id", "artist_id"], "track": ["id"],
            "track_artist": ["track_id", "artist_id"], "track_lyrics": ["track_id"],
            "audio_feature": ["track_id"], "artist_album_count_year": ["release_year", "artist_id"]}
    want = []
    for name, key in keys.items():
        def norm(r):
            return {k: (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime)
                        and v.tzinfo else v) for k, v in r.items()}
        old = {tuple(r[c] for c in key): norm(r) for r in cat[name]}
        new = {tuple(r[c] for c in key): norm(r) for r in merged[name]}
        cols = [c for c in (merged[name][0] if merged[name] else {}) if c not in key]
        changed = sum(1 for k in new if k in old and any(old[k].get(c) != new[k].get(c) for c in cols))
        both = sum(1 for k in new if k in old)
        want.append((name, len(set(new) - set(old)), changed, len(set(old) - set(new)), both - changed))
    got = I.merge_change_summary(spark, src)
    same(got, want)
