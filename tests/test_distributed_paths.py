"""Whole queries with ordered numbering against their reference SQL."""

from __future__ import annotations

import pytest

from cadenza.plans import album_stats, album_stats_sql, likes, likes_sql
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (likes.like_running_counts, likes_sql.LIKE_RUNNING_COUNTS_SQL),
    (album_stats.artist_leaderboard_full, album_stats_sql.ARTIST_LEADERBOARD_FULL_SQL),
    (album_stats.artist_year_leaderboards, album_stats_sql.ARTIST_YEAR_LEADERBOARDS_SQL),
    (album_stats.artist_discographies, album_stats_sql.ARTIST_DISCOGRAPHIES_SQL),
])
def test_distributed_numbering_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
