"""Song reports over a source folder of catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import similar, songs
from cadenza.session import work_dir
from cadenza.sources.tables import read_source_catalog, staged


def song_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs that the catalog holds as several tracks (single, album, reissue), with their likes added up."""
    cat = read_source_catalog(spark, source_dir, ["track", "track_artist", "album", "like_counter"])
    return songs.song_versions(cat["track"], cat["track_artist"], cat["album"], cat["like_counter"])


def catalog_export_feed(spark: SparkSession, source_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Write every track as a raw feed record into `feed_dir`, and return the records.

    The files hold one JSON object per line. Decoding them gives exactly the returned values.
    """
    cat = read_source_catalog(spark, source_dir, ["track", "album", "track_artist", "artist", "track_lyrics", "audio_feature"])
    records = staged(songs.feed_records(cat), "feed-records")
    songs.feed_lines(records).write.text(feed_dir or work_dir(spark, "feed-export"))
    return records


def similar_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every track the ten tracks that sound most like it."""
    return similar.similar_tracks(read_source_catalog(spark, source_dir, ["audio_feature"])["audio_feature"])
