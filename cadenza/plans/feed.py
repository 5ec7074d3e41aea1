"""Feed jobs over a source folder holding `feed_lines` (and `cat_*` for lookups).

Each job reads the raw lines, decodes and keys them lazily and returns one
view of the feed: cleaned records, credits, keys, extracted entities, audits,
or the ids the catalog holds or would assign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import entities as E
from cadenza.operators import feed as FD
from cadenza.operators import history
from cadenza.session import work_dir
from cadenza.sources.tables import read_feed_lines, read_source_catalog


def _decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.decode_feed(read_feed_lines(spark, source_dir))


def _keyed(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.keyed_feed(_decoded(spark, source_dir))


def _credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.keyed_credits(_keyed(spark, source_dir))


def scan_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-blank feed lines with their file name and line number (the input order of every later
    step).
    """
    return FD.scan_feed_lines(read_feed_lines(spark, source_dir))


def decode_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-blank line decoded into the 21 typed fields of a raw track record; a malformed
    line fails the job.
    """
    return _decoded(spark, source_dir)


def clean_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded records with trimmed text, parsed dates and durations and the explicit flag."""
    return FD.clean_feed(_decoded(spark, source_dir))


def explode_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per credited artist of each record, in list order, repeats kept."""
    return FD.explode_credits(_decoded(spark, source_dir))


def key_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits with the artist name's match key (case, accents, spacing, punctuation and width
    ignored).
    """
    return FD.key_artists(FD.explode_credits(_decoded(spark, source_dir)))


def key_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's album identity key: match key of the album name, a bar, then the date or
    'null'.
    """
    return FD.key_albums(_keyed(spark, source_dir))


def fingerprint_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's track key (title, album, date, sorted artist keys) and its SHA-256 hash."""
    return FD.fingerprint_tracks(_keyed(spark, source_dir))


def feed_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per parsed field (release date, length): values present, parsed and rejected."""
    return FD.feed_parse_report(_decoded(spark, source_dir))


def artist_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match keys under which several different artist spellings collapse, with the spelling
    kept.
    """
    return FD.artist_key_collisions(FD.key_artists(FD.explode_credits(_decoded(spark, source_dir))))


def track_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks delivered in more than one record, with the positions of the first and the winning
    last record.
    """
    return FD.track_redeliveries(FD.fingerprint_tracks(_keyed(spark, source_dir)))


def track_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each track: its values, and from which record until which they held."""
    return history.track_history(_keyed(spark, source_dir))


def extract_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """One artist per match key, named by its first spelling in input order."""
    return E.extract_artists(_credits(spark, source_dir)).select("name_key", "name")


def extract_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    """One album per album key, named and dated by its first record."""
    return E.extract_albums(_keyed(spark, source_dir)).drop("first_seen")


def link_album_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (album key, artist key) credits over all records with an album."""
    return E.link_album_artists(_credits(spark, source_dir))


def extract_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """One track per hash with the values of its last record, nulls included."""
    return E.extract_tracks(_keyed(spark, source_dir)).drop("first_seen")


def link_track_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (track hash, artist key) credits over all records."""
    return E.link_track_artists(_credits(spark, source_dir))


def extract_lyrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each track's lyrics from its last record with non-blank lyrics."""
    return E.extract_lyrics(_keyed(spark, source_dir))


def extract_audio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each track's eleven audio features from its last record, even when all are null."""
    return E.extract_audio(_keyed(spark, source_dir))


def stage_keyed_feed(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Decode, validate and key the feed once; write it as Parquet and read it back.

    Jobs that branch into several aggregations read the staged columns
    instead of decoding every line again; a malformed line fails here.
    """
    keyed = FD.keyed_feed(FD.decode_feed(lines))
    path = work_dir(spark, "keyed-feed")
    keyed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_keyed_feed(spark, read_feed_lines(spark, source_dir))


def assign_new_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids the feed's unseen artists, albums and tracks get, after each table's largest id."""
    keyed = _staged(spark, source_dir)
    cat = read_source_catalog(spark, source_dir, ["artist", "album", "track"])
    parts = [
        ("artist", E.extract_artists(FD.keyed_credits(keyed)), "name_key", cat["artist"], "name_key"),
        ("album", E.extract_albums(keyed), "album_key", cat["album"], "album_key"),
        ("track", E.extract_tracks(keyed), "track_hash", cat["track"], "track_hash"),
    ]
    last = E.max_ids({"artist": cat["artist"], "album": cat["album"], "track": cat["track"]})
    out = None
    for entity, extracted, key, table, table_key in parts:
        fresh = E.new_keys(extracted.select(key, "first_seen"), key, table, table_key)
        ids = E.assign_ids(fresh, last[entity]).select(
            F.lit(entity).alias("entity"), F.col(key).alias("natural_key"), "id")
        out = ids if out is None else out.unionByName(ids)
    return out


def resolve_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog ids of the artists, albums and tracks the feed names."""
    keyed = _staged(spark, source_dir)
    cat = read_source_catalog(spark, source_dir, ["artist", "album", "track"])
    parts = [
        ("artist", FD.keyed_credits(keyed), "name_key", cat["artist"], "name_key"),
        ("album", keyed, "album_key", cat["album"], "album_key"),
        ("track", keyed, "track_hash", cat["track"], "track_hash"),
    ]
    out = None
    for entity, keys, key, table, table_key in parts:
        r = E.resolve(keys, key, table, table_key).select(F.lit(entity).alias("entity"), "natural_key", "id")
        out = r if out is None else out.unionByName(r)
    return out
