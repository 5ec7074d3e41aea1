"""Entity extraction from keyed feed records: artists, albums, tracks and links.

Three conflict rules coexist and all follow input order (file_name,
line_no, then credit position):

* artists and albums: the first spelling wins (`min_by`);
* tracks and audio features: the last record wins as a whole (`max_by` of a
  struct, so nulls of the last record replace earlier values);
* lyrics: the last non-blank lyrics win.

Each is one `groupBy` whose partial aggregation runs before the shuffle, so
a key that holds a third of all records (the empty key of names without a
Latin letter, digit or Hangul, or a hugely popular artist) still sends one
row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.feed import record_order
from cadenza.operators.sequence import number_rows

TRACK_PAYLOAD = ["title", "duration_ms", "duration_str", "genre", "emotion", "explicit", "popularity",
                 "album_key"]


def _credit_order():
    return F.struct(F.col("file_name"), F.col("line_no"), F.col("position"))


def extract_artists(credits: DataFrame) -> DataFrame:
    """(name_key, name, first_seen): one artist per match key, first spelling wins."""
    order = _credit_order()
    return (credits.groupBy("name_key")
            .agg(F.min_by("artist_name", order).alias("name"), F.min(order).alias("first_seen")))


def extract_albums(keyed: DataFrame) -> DataFrame:
    """(album_key, name, release_date, release_year, first_seen), first record wins."""
    order = record_order()
    payload = F.struct(F.col("album").alias("name"), "release_date", "release_year")
    return (keyed.filter(F.col("album_key").isNotNull())
            .groupBy("album_key")
            .agg(F.min_by(payload, order).alias("_p"), F.min(order).alias("first_seen"))
            .select("album_key", "_p.name", "_p.release_date",
                    F.col("_p.release_year").cast("int").alias("release_year"), "first_seen"))


def link_album_artists(credits: DataFrame) -> DataFrame:
    """Distinct (album_key, name_key) over every credit of a record with an album."""
    return credits.filter(F.col("album_key").isNotNull()).select("album_key", "name_key").distinct()


def extract_tracks(keyed: DataFrame) -> DataFrame:
    """One row per track_hash with the values of its last record, plus first_seen."""
    order = record_order()
    payload = F.struct(*TRACK_PAYLOAD)
    return (keyed.groupBy("track_hash")
            .agg(F.max_by(payload, order).alias("_p"), F.min(order).alias("first_seen"))
            .select("track_hash", *[F.col(f"_p.{c}").alias(c) for c in TRACK_PAYLOAD], "first_seen"))


def link_track_artists(credits: DataFrame) -> DataFrame:
    """Distinct (track_hash, name_key)."""
    return credits.select("track_hash", "name_key").distinct()


def extract_lyrics(keyed: DataFrame) -> DataFrame:
    """(track_hash, lyrics) from the last record with non-blank lyrics."""
    return (keyed.filter(F.col("lyrics").isNotNull())
            .groupBy("track_hash").agg(F.max_by("lyrics", record_order()).alias("lyrics")))


def extract_audio(keyed: DataFrame) -> DataFrame:
    """The eleven audio features of each track's last record, nulls included."""
    payload = F.struct(*schemas.AUDIO_COLUMNS)
    return (keyed.groupBy("track_hash").agg(F.max_by(payload, record_order()).alias("_p"))
            .select("track_hash", *[F.col(f"_p.{c}").alias(c) for c in schemas.AUDIO_COLUMNS]))


def max_id(table: DataFrame) -> int:
    """Largest id of a catalog table, 0 when empty (one scalar aggregate)."""
    v = table.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def max_ids(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Largest id of several tables in one job, 0 for an empty table."""
    parts = [df.agg(F.max("id").alias("m")).select(F.lit(name).alias("t"), "m") for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.t: int(r.m) if r.m is not None else 0 for r in union.collect()}


def new_keys(extracted: DataFrame, key: str, existing: DataFrame, existing_key: str) -> DataFrame:
    """Extracted rows whose key is absent from the catalog table (exact comparison)."""
    return extracted.join(existing.select(F.col(existing_key).alias(key)), key, "left_anti")


def assign_ids(new: DataFrame, offset: int) -> DataFrame:
    """Add `id` = offset + 1, 2, ... in first_seen order, dense and distributed."""
    numbered = number_rows(new, [F.col("first_seen").asc()], name="_n")
    return numbered.withColumn("id", F.col("_n") + F.lit(offset)).drop("_n")


def resolve(keys: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """(natural_key, id) for the distinct non-null keys the table holds."""
    wanted = keys.select(F.col(key).alias("natural_key")).filter(F.col("natural_key").isNotNull())
    return (table.select(F.col(table_key).alias("natural_key"), "id")
            .join(wanted, "natural_key", "left_semi"))
