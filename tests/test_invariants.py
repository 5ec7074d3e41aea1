"""Laws of the jobs: paging, validation, publishing, re-loading and batching."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.operators import albums as A
from cadenza.operators import likes as L
from cadenza.plans import album_stats, ingest, likes
from cadenza.sources import catalog_store
from cadenza.sources.tables import read_feed_lines, read_like_events, read_source_catalog
from tests.compare import normalise

LOAD = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def test_leaderboard_pages_concatenate_to_full_ranking(spark, sf001):
    c = read_source_catalog(spark, sf001, ["album", "album_artist", "artist"])
    ranking = A.artist_album_counts(c["album"], c["album_artist"], c["artist"])
    seen, cursor = [], None
    while True:
        page = A.fetch_page(ranking, A.LEADERBOARD_ORDER, cursor, 20)
        seen += [(r.artist_id, r.album_count) for r in page.rows]
        if page.cursor is None:
            break
        cursor = page.cursor
    full = album_stats.artist_leaderboard_full(spark, sf001).orderBy("position").collect()
    assert seen == [(r.artist_id, r.album_count) for r in full]


def test_discography_pages_concatenate(spark, sf001):
    c = read_source_catalog(spark, sf001, ["artist", "album_artist", "album"])
    listing = A.discography_listing(c["album_artist"], c["album"], 1)
    seen, cursor = [], None
    while True:
        page = A.fetch_page(listing, A.DISCOGRAPHY_ORDER, cursor, 3)
        seen += [r.album_id for r in page.rows]
        if page.cursor is None:
            break
        cursor = page.cursor
    full = (album_stats.artist_discographies(spark, sf001).filter(F.col("artist_id") == 1)
            .orderBy("position").collect())
    assert seen == [r.album_id for r in full]


def test_parameter_bounds(spark, sf0001):
    with pytest.raises(ValueError):
        album_stats.artist_leaderboard_page(spark, sf0001, year=1800)
    with pytest.raises(ValueError):
        album_stats.artist_leaderboard_page(spark, sf0001, size=0)
    with pytest.raises(ValueError):
        album_stats.artist_leaderboard_page(spark, sf0001, size=201)
    with pytest.raises(ValueError):
        album_stats.discography_page(spark, sf0001, artist_id=0)
    with pytest.raises(LookupError):
        album_stats.discography_page(spark, sf0001, artist_id=999_999)
    with pytest.raises(ValueError):
        likes.top_liked_hour(spark, sf0001, window_minutes=0)
    with pytest.raises(ValueError):
        likes.top_liked_hour(spark, sf0001, limit=201)


def test_known_artist_without_albums_has_total_zero(spark, scratch):
    # made-up rows for the test: artist 2 has no album
    artist = spark.createDataFrame([(1, "A", "a", LOAD), (2, "B", "b", LOAD)],
                                   "id bigint, name string, name_key string, created_at timestamp")
    album = spark.createDataFrame([(10, "X", dt.date(2020, 1, 1), "x|2020-01-01", 2020, LOAD)],
                                  "id bigint, name string, release_date date, album_key string, "
                                  "release_year int, created_at timestamp")
    bridge = spark.createDataFrame([(10, 1)], "album_id bigint, artist_id bigint")
    page = A.discography_page(spark, artist, bridge, album, 2).collect()
    assert len(page) == 1 and page[0].position is None and page[0].total_albums == 0 and not page[0].has_next


def test_publish_round_trip_and_invisible_failure(spark, sf001, scratch):
    root = f"{scratch}/catalog"
    source = read_source_catalog(spark, sf001)
    m = catalog_store.publish(spark, root, source)
    back = catalog_store.read_version(spark, root, m)
    for name, df in source.items():
        assert normalise(back[name].collect()) == normalise(df.collect()), name
    # a version that is written but never committed stays invisible
    vb = catalog_store.VersionBuilder(spark, root)
    vb.put("artist", source["artist"].limit(1))
    assert catalog_store.latest_manifest(spark, root).version == m.version
    assert catalog_store.read_version(spark, root)["artist"].count() == source["artist"].count()


def _tables(result):
    return {k: normalise(v.collect()) for k, v in result.tables.items()}


def test_reload_changes_nothing_and_batches_equal_one_load(spark, sf001, scratch):
    lines = read_feed_lines(spark, sf001)
    once = ingest.ingest(spark, lines, f"{scratch}/once", load_time=LOAD)
    again = ingest.ingest(spark, lines, f"{scratch}/once", load_time=LOAD)
    assert again.manifest.version == once.manifest.version + 1
    assert _tables(again) == _tables(once)
    cut = 900
    first = lines.filter(F.col("line_no") <= cut)
    rest = lines.filter(F.col("line_no") > cut)
    ingest.ingest(spark, first, f"{scratch}/split", load_time=LOAD)
    split = ingest.ingest(spark, rest, f"{scratch}/split", load_time=LOAD)
    assert _tables(split) == _tables(once)


def test_malformed_line_fails_without_publishing(spark, scratch):
    # made-up feed lines for the test; the second is not JSON
    good = '{"Artist(s)": "IU", "song": "A", "Album": "X", "Release Date": "2020-01-01", "Popularity": "40"}'
    rows = [("f-1.ndjson", 1, good), ("f-1.ndjson", 2, "{bad-json}")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    with pytest.raises(Exception):
        ingest.ingest(spark, lines, f"{scratch}/bad", load_time=LOAD)
    assert catalog_store.latest_manifest(spark, f"{scratch}/bad") is None
    bad_number = [("f-1.ndjson", 1, good.replace('"40"', '"forty"'))]
    with pytest.raises(Exception):
        ingest.ingest(spark, spark.createDataFrame(bad_number, lines.schema), f"{scratch}/bad2", load_time=LOAD)
    blank = [("f-1.ndjson", 1, good), ("f-1.ndjson", 2, "   \t")]
    ok = ingest.ingest(spark, spark.createDataFrame(blank, lines.schema), f"{scratch}/ok", load_time=LOAD)
    assert ok.tables["track"].count() == 1


def test_like_batches_are_idempotent_and_consistent(spark, sf001, scratch):
    events = read_like_events(spark, sf001)
    cat = read_source_catalog(spark, sf001, ["track", "track_artist", "artist", "like_counter"])
    root = f"{scratch}/likes"
    half = events.filter(F.col("event_id") % 2 == 0)
    likes.apply_likes(spark, root, half, cat, compact_every=2)
    likes.apply_likes(spark, root, events, cat, compact_every=2)
    likes.apply_likes(spark, root, events, cat, compact_every=2)
    state = likes.read_like_state(spark, root)
    # the second batch folded two deltas into the base; the third left one (empty) delta
    assert len(catalog_store.latest_manifest(spark, root).tables["like_counter_delta"]) == 1
    want = L.like_counter_update(events, cat["track"], cat["like_counter"])
    assert normalise(state["like_counter"].collect()) == normalise(want.collect())
    log_counts = state["like_event"].groupBy("track_id").count()
    diff = (state["like_counter"].join(cat["like_counter"].select("track_id", F.col("like_count").alias("old")),
                                       "track_id", "left")
            .join(log_counts, "track_id", "left")
            .filter(F.col("like_count") - F.coalesce("old", F.lit(0)) != F.coalesce("count", F.lit(0))))
    assert diff.count() == 0
    assert state["like_event"].count() == L.accepted_likes(events, cat["track"]).count()


def test_blank_feed_leaves_catalog_unchanged(spark, sf0001, scratch):
    base = read_source_catalog(spark, sf0001, ingest.CATALOG_INPUT_TABLES)
    lines = spark.createDataFrame([("f.ndjson", 1, ""), ("f.ndjson", 2, " \t ")],
                                  "file_name string, line_no bigint, line string")
    result = ingest.ingest(spark, lines, f"{scratch}/blank", base=base, load_time=LOAD)
    for name in ingest.CATALOG_INPUT_TABLES:
        got = result.tables[name]
        assert normalise(got.collect()) == normalise(base[name].select(*got.columns).collect()), name


@pytest.mark.parametrize("step,window", [(1440, 1440), (60, 1440), (90, 1440), (720, 60)])
def test_replay_matches_single_windows(spark, sf001, step, window):
    """Every replayed instant equals the trailing-window count computed on its own."""
    events = read_like_events(spark, sf001)
    track = read_source_catalog(spark, sf001, ["track"])["track"]
    first = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    last = dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc)
    got = L.top_liked_replay(events, track, first, last, step_minutes=step, window_minutes=window, limit=5)
    got_rows = sorted((r.as_of.replace(tzinfo=None), r.rank, r.track_id, r.inc_count) for r in got.collect())
    want = []
    t = first
    while t <= last:
        counts = L.window_counts(events, track, t, window)
        top = counts.orderBy(F.col("inc_count").desc(), F.col("track_id").asc()).limit(5).collect()
        want += [(t.replace(tzinfo=None), i + 1, r.track_id, r.inc_count) for i, r in enumerate(top)]
        t += dt.timedelta(minutes=step)
    assert got_rows == sorted(want)


def test_two_writers_of_one_version_cannot_both_publish(spark, sf0001, scratch):
    root = f"{scratch}/race"
    source = read_source_catalog(spark, sf0001, ["artist"])
    first = catalog_store.VersionBuilder(spark, root)
    second = catalog_store.VersionBuilder(spark, root)
    first.put("artist", source["artist"])
    second.put("artist", source["artist"].limit(1))
    first.commit({"writer": 1})
    with pytest.raises(Exception):
        second.commit({"writer": 2})
    latest = catalog_store.latest_manifest(spark, root)
    assert latest.version == 1 and latest.progress == {"writer": 1}
    assert catalog_store.read_version(spark, root)["artist"].count() == source["artist"].count()


def test_of_racing_writers_exactly_one_publishes(spark, sf0001, scratch):
    from concurrent.futures import ThreadPoolExecutor

    root = f"{scratch}/threads"
    catalog_store.publish(spark, root, read_source_catalog(spark, sf0001, ["artist"]), progress={"kept": 1})
    writers = [catalog_store.VersionBuilder(spark, root) for _ in range(6)]

    def commit(k):
        try:
            return writers[k].commit({"writer": k})
        except FileExistsError:
            return None

    with ThreadPoolExecutor(6) as pool:
        won = [m for m in pool.map(commit, range(6)) if m]
    assert len(won) == 1
    assert catalog_store.latest_manifest(spark, root) == won[0]
    assert won[0].progress["kept"] == 1
    assert [m.version for m in catalog_store.list_manifests(spark, root)] == [1, 2]


def test_change_summary_counts_null_changes(spark):
    from cadenza.operators.merge import change_summary

    # made-up rows for the test
    before = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, "c", 5), (4, "d", 1)],
                                   "id bigint, name string, popularity int")
    after = spark.createDataFrame([(1, "a", 10), (2, "b", 7), (3, "c", None), (5, "e", 2)],
                                  "id bigint, name string, popularity int")
    r = change_summary("track", before, after, ["id"]).collect()[0]
    assert (r.added_rows, r.changed_rows, r.removed_rows, r.unchanged_rows) == (1, 2, 1, 1)
