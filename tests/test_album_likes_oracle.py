"""Album statistics and like analytics jobs against their reference SQL."""

from __future__ import annotations

import pytest

from cadenza.plans import album_stats, album_stats_sql, likes, likes_sql
from tests.compare import assert_same

CASES = {
    "album_counts_by_year": (album_stats.album_counts_by_year, album_stats_sql.ALBUM_COUNTS_BY_YEAR_SQL),
    "artist_album_counts": (album_stats.artist_album_counts, album_stats_sql.ARTIST_ALBUM_COUNTS_SQL),
    "total_albums": (album_stats.total_albums, album_stats_sql.TOTAL_ALBUMS_SQL),
    "total_albums_by_year": (album_stats.total_albums_by_year, album_stats_sql.TOTAL_ALBUMS_BY_YEAR_SQL),
    "total_albums_in_year": (album_stats.total_albums_in_year, album_stats_sql.TOTAL_ALBUMS_IN_YEAR_SQL),
    "artist_total_albums": (album_stats.artist_total_albums, album_stats_sql.ARTIST_TOTAL_ALBUMS_SQL),
    "artist_total_albums_in_year": (album_stats.artist_total_albums_in_year,
                                    album_stats_sql.ARTIST_TOTAL_ALBUMS_IN_YEAR_SQL),
    "artist_leaderboard_full": (album_stats.artist_leaderboard_full, album_stats_sql.ARTIST_LEADERBOARD_FULL_SQL),
    "artist_year_leaderboards": (album_stats.artist_year_leaderboards,
                                 album_stats_sql.ARTIST_YEAR_LEADERBOARDS_SQL),
    "artist_discographies": (album_stats.artist_discographies, album_stats_sql.ARTIST_DISCOGRAPHIES_SQL),
    "artist_leaderboard_page": (album_stats.artist_leaderboard_page, album_stats_sql.ARTIST_LEADERBOARD_PAGE_SQL),
    "artist_leaderboard_next_page": (album_stats.artist_leaderboard_next_page,
                                     album_stats_sql.ARTIST_LEADERBOARD_NEXT_PAGE_SQL),
    "artist_leaderboard_year_page": (album_stats.artist_leaderboard_year_page,
                                     album_stats_sql.ARTIST_LEADERBOARD_YEAR_PAGE_SQL),
    "artist_leaderboard_year_next_page": (album_stats.artist_leaderboard_year_next_page,
                                          album_stats_sql.ARTIST_LEADERBOARD_YEAR_NEXT_PAGE_SQL),
    "discography_page": (album_stats.discography_page, album_stats_sql.DISCOGRAPHY_PAGE_SQL),
    "discography_next_page": (album_stats.discography_next_page, album_stats_sql.DISCOGRAPHY_NEXT_PAGE_SQL),
    "discography_year_page": (album_stats.discography_year_page, album_stats_sql.DISCOGRAPHY_YEAR_PAGE_SQL),
    "like_log_append": (likes.like_log_append, likes_sql.LIKE_LOG_APPEND_SQL),
    "like_rejects": (likes.like_rejects, likes_sql.LIKE_REJECTS_SQL),
    "like_counter_update": (likes.like_counter_update, likes_sql.LIKE_COUNTER_UPDATE_SQL),
    "like_running_counts": (likes.like_running_counts, likes_sql.LIKE_RUNNING_COUNTS_SQL),
    "like_counts": (likes.like_counts, likes_sql.LIKE_COUNTS_SQL),
    "top_liked_hour": (likes.top_liked_hour, likes_sql.TOP_LIKED_HOUR_SQL),
    "top_liked_day": (likes.top_liked_day, likes_sql.TOP_LIKED_DAY_SQL),
    "top_liked_daily_replay": (likes.top_liked_daily_replay, likes_sql.TOP_LIKED_DAILY_REPLAY_SQL),
    "artist_likes_window": (likes.artist_likes_window, likes_sql.ARTIST_LIKES_WINDOW_SQL),
    "most_liked_tracks": (likes.most_liked_tracks, likes_sql.MOST_LIKED_TRACKS_SQL),
    "stored_top_liked": (likes.stored_top_liked, likes_sql.STORED_TOP_LIKED_SQL),
    "like_counter_audit": (likes.like_counter_audit, likes_sql.LIKE_COUNTER_AUDIT_SQL),
    "artist_likes_daily_replay": (likes.artist_likes_daily_replay, likes_sql.ARTIST_LIKES_DAILY_REPLAY_SQL),
    "daily_chart_corrections": (likes.daily_chart_corrections, likes_sql.DAILY_CHART_CORRECTIONS_SQL),
    "track_listeners": (likes.track_listeners, likes_sql.TRACK_LISTENERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["artist_leaderboard_full", "like_running_counts", "like_counter_update",
                                  "top_liked_day", "artist_discographies", "like_rejects", "like_log_append",
                                  "top_liked_daily_replay", "artist_total_albums", "most_liked_tracks",
                                  "artist_likes_window", "top_liked_hour", "stored_top_liked",
                                  "like_counter_audit", "artist_likes_daily_replay",
                                  "daily_chart_corrections", "track_listeners"])
def test_odd_tables(spark, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
