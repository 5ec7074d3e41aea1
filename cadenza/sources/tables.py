"""Readers for the input tables of a source folder.

A source folder holds one Parquet table per name: `feed_lines`,
`like_events`, and the catalog tables with a `cat_` prefix
(`cat_artist`, `cat_album`, ...). Every reader applies the fixed schema, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza import schemas
from cadenza.session import work_dir

# Catalog tables a source folder provides, by catalog name.
SOURCE_CATALOG_TABLES = {
    "artist": "cat_artist",
    "album": "cat_album",
    "album_artist": "cat_album_artist",
    "track": "cat_track",
    "track_artist": "cat_track_artist",
    "track_lyrics": "cat_track_lyrics",
    "audio_feature": "cat_audio_feature",
    "like_counter": "cat_like_counter",
}


def table_path(source_dir: str, name: str) -> str:
    """Path of a named table in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    """A table of a source folder read with a fixed schema."""
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feed: one row per delivered line (file_name, line_no, line)."""
    return spread(read_table(spark, source_dir, "feed_lines", schemas.FEED_LINES))


def spread(df: DataFrame) -> DataFrame:
    """Use every core for per-row work when a scan yields fewer splits than cores.

    Decoding and keying a feed line is CPU work; a small table stored as one
    row group would otherwise run it in a single task. Large inputs already
    have at least as many splits as cores and are left alone (no shuffle).
    Order lives in columns, so moving rows changes no result.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_like_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw like log (event_id, track_id, created_at, received_at)."""
    return read_table(spark, source_dir, "like_events", schemas.LIKE_EVENTS)


def read_stored_likes(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The event log (id, track_id, created_at) and the counter that a like job has stored."""
    log = read_table(spark, source_dir, "stored_like_event", schemas.LIKE_EVENT)
    return log, read_table(spark, source_dir, "stored_like_counter", schemas.CATALOG_TABLES["like_counter"])


def read_source_catalog(spark: SparkSession, source_dir: str,
                        names: list[str] | None = None) -> dict[str, DataFrame]:
    """The catalog tables of a source folder, keyed by catalog table name."""
    wanted = names or list(SOURCE_CATALOG_TABLES)
    return {
        n: read_table(spark, source_dir, SOURCE_CATALOG_TABLES[n], schemas.CATALOG_TABLES[n])
        for n in wanted
    }


def empty_catalog(spark: SparkSession, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Empty tables with the catalog schemas: the starting point of a fresh load."""
    wanted = names or list(SOURCE_CATALOG_TABLES)
    return {n: spark.createDataFrame([], schemas.CATALOG_TABLES[n]) for n in wanted}


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once to the shared work folder and read back, for steps that use it repeatedly."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
