"""Physical plans: no Python evaluation, filters and column pruning at the scan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cadenza.operators import albums as A
from cadenza.operators.paging import page_rows
from cadenza.plans import album_stats, feed, likes
from cadenza.sources.tables import read_source_catalog


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [
    album_stats.artist_album_counts, album_stats.artist_total_albums, album_stats.artist_discographies,
    likes.like_rejects, likes.like_running_counts, likes.top_liked_hour, likes.top_liked_daily_replay,
    likes.artist_likes_window, feed.clean_feed, feed.key_artists, feed.fingerprint_tracks,
    feed.extract_tracks, feed.extract_lyrics, feed.artist_key_collisions,
])
def test_no_python_evaluation(spark, sf0001, capsys, job):
    text = plan_text(job(spark, sf0001), capsys)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_window_filter_reaches_the_scan(spark, sf0001, capsys):
    text = plan_text(likes.top_liked_hour(spark, sf0001), capsys)
    assert "GreaterThanOrEqual(created_at" in text and "LessThanOrEqual(created_at" in text


def test_feed_scan_reads_only_line_columns(spark, sf0001, capsys):
    text = plan_text(feed.extract_artists(spark, sf0001), capsys)
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in text


def test_album_scans_are_pruned(spark, sf0001, capsys):
    text = plan_text(album_stats.artist_album_counts(spark, sf0001), capsys)
    assert "ReadSchema: struct<id:bigint,release_year:int>" in text
    assert "IsNotNull(release_year)" in text


def test_year_page_prunes_summary_partitions(spark, sf001, scratch, capsys):
    from cadenza.plans import ingest as I
    from cadenza.sources import catalog_store
    from cadenza.sources.tables import read_feed_lines

    root = f"{scratch}/cat"
    I.ingest(spark, read_feed_lines(spark, sf001), root)
    t = catalog_store.read_version(spark, root, None, ["artist", "artist_album_count_year"])
    ranking = A.leaderboard_ranking(None, None, t["artist"], t["artist_album_count_year"], year=2020)
    text = plan_text(ranking, capsys)
    assert "PartitionFilters: [isnotnull(release_year" in text and "(release_year#" in text
    page = album_stats.published_leaderboard_page(spark, root, year=2020).collect()
    want = (A.album_counts_by_year(*[catalog_store.read_version(spark, root)[n] for n in ("album", "album_artist")])
            .filter("release_year = 2020").orderBy("album_count", ascending=False).collect())
    assert page[0].album_count == want[0].album_count


def test_leaderboard_names_only_its_page(spark, sf0001, capsys):
    cat = read_source_catalog(spark, sf0001, ["album", "album_artist", "artist"])
    counts = A.artist_album_counts(cat["album"], cat["album_artist"], cat["artist"]).drop("artist_name")
    names = cat["artist"].select(F.col("id").alias("artist_id"), "name")
    text = plan_text(page_rows(counts, A.LEADERBOARD_ORDER, None, 20, names), capsys)
    tree = text[:text.index("(1) ")].splitlines()
    limit = next(i for i, line in enumerate(tree) if "TakeOrderedAndProject" in line)
    assert any("Join" in line for line in tree[:limit])
