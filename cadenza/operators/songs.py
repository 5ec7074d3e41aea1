"""Whole tracks from the catalog tables: versions of a song, and records as a feed delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions.text import match_key


def song_versions(track: DataFrame, track_artist: DataFrame, album: DataFrame, like_counter: DataFrame) -> DataFrame:
    """One row per song with two or more tracks: song_id, title, versions, first_release_date, like_count.

    Tracks are versions of one song when their credited artists are the same set and their titles
    have the same match key; a title without a key must be the same string. Tracks without
    credits are left out. `song_id` and `title` are those of the smallest track id.
    """
    credits = track_artist.groupBy("track_id").agg(F.array_sort(F.collect_set("artist_id")).alias("artists"))
    # no key holds a blank, so a title put behind one meets no key
    name = F.when(F.col("key") == "", F.concat(F.lit(" "), "title")).otherwise(F.col("key"))
    tracks = (track.select(F.col("id").alias("track_id"), "title", "album_id", match_key("title").alias("key"))
              .join(credits, "track_id")
              .join(like_counter.select("track_id", "like_count"), "track_id", "left")
              .join(album.select(F.col("id").alias("album_id"), "release_date"), "album_id", "left"))
    songs = tracks.groupBy("artists", name.alias("name")).agg(
        F.min(F.struct("track_id", "title")).alias("first"), F.count("*").alias("versions"),
        F.min("release_date").alias("first_release_date"),
        F.sum(F.coalesce("like_count", F.lit(0))).alias("like_count"))
    return songs.where("versions > 1").select(
        F.col("first.track_id").alias("song_id"), "first.title", "versions", "first_release_date", "like_count")


def feed_records(catalog: dict[str, DataFrame]) -> DataFrame:
    """Every track as the raw feed record that would load it: track_id and the 21 decoded fields.

    Artists are listed by ascending id. A tempo or loudness that is no finite number becomes null,
    as JSON has no form for it.
    """
    names = (catalog["track_artist"].join(catalog["artist"].select(F.col("id").alias("artist_id"), "name"), "artist_id")
             .groupBy("track_id").agg(F.expr("listagg(name, ', ') WITHIN GROUP (ORDER BY artist_id)").alias("artists")))
    albums = catalog["album"].select(F.col("id").alias("album_id"), F.col("name").alias("album"),
                                     F.col("release_date").cast("string").alias("release_date"))
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in ("tempo", "loudness")}
    return (catalog["track"].withColumnsRenamed({"id": "track_id", "title": "song", "duration_str": "length"})
            .withColumn("explicit", F.when(F.col("explicit"), "Yes").otherwise("No"))
            .join(albums, "album_id", "left").join(names, "track_id", "left")
            .join(catalog["track_lyrics"].withColumnRenamed("lyrics", "text"), "track_id", "left")
            .join(catalog["audio_feature"].withColumns(finite), "track_id", "left")
            .select("track_id", *schemas.DECODED_COLUMNS))


def feed_lines(records: DataFrame) -> DataFrame:
    """(value): each record as one JSON object under the feed's own field names; nulls are left out."""
    fields = schemas.RAW_STRING_FIELDS + schemas.RAW_DOUBLE_FIELDS + schemas.RAW_INT_FIELDS
    return records.select(F.to_json(F.struct(*[F.col(c).alias(name) for name, c in fields])).alias("value"))
