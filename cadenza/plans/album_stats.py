"""Album statistics jobs over a source folder of catalog tables.

Each job takes a SparkSession and the folder holding the `cat_*` tables and
returns a DataFrame. Parameters default to the values the reports are
usually run with; every one can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import albums as A
from cadenza.session import work_dir
from cadenza.sources import catalog_store
from cadenza.sources.tables import read_source_catalog

DEFAULT_YEAR = 2023
DEFAULT_ARTIST = 1
DEFAULT_SIZE = 20


def _cat(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_source_catalog(spark, source_dir, list(names))


def album_counts_by_year(spark: SparkSession, source_dir: str, catalog_root: str | None = None) -> DataFrame:
    """Rebuild the yearly summary and publish it as a whole, replacing the old one."""
    c = _cat(spark, source_dir, "album", "album_artist")
    summary = A.album_counts_by_year(c["album"], c["album_artist"])
    root = catalog_root or work_dir(spark, "summary")
    m = catalog_store.publish(spark, root, {"artist_album_count_year": summary})
    return catalog_store.read_version(spark, root, m, ["artist_album_count_year"])["artist_album_count_year"] \
        .select("release_year", "artist_id", "album_count")


def artist_album_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time number of dated albums per artist, with the artist's name.

    This is the ranking behind the all-time leaderboard.
    """
    c = _cat(spark, source_dir, "album", "album_artist", "artist")
    return A.artist_album_counts(c["album"], c["album_artist"], c["artist"])


def total_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of albums in the catalog, undated albums included (one row)."""
    return A.total_albums(_cat(spark, source_dir, "album")["album"])


def total_albums_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of albums released in each year; undated albums appear in no row."""
    return A.total_albums_by_year(_cat(spark, source_dir, "album")["album"])


def total_albums_in_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Number of albums released in one year (one row, 0 when none)."""
    return A.total_albums_in_year(_cat(spark, source_dir, "album")["album"], year)


def artist_total_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Albums credited to every catalog artist, undated included; 0 for artists without albums."""
    c = _cat(spark, source_dir, "artist", "album_artist", "album")
    return A.artist_total_albums(c["artist"], c["album_artist"], c["album"])


def artist_total_albums_in_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Albums every catalog artist released in one year; 0 when none."""
    c = _cat(spark, source_dir, "artist", "album_artist", "album")
    return A.artist_total_albums(c["artist"], c["album_artist"], c["album"], year=year)


def artist_leaderboard_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """The complete all-time leaderboard (most dated albums first, then lowest id) with
    positions.
    """
    c = _cat(spark, source_dir, "album", "album_artist", "artist")
    return A.artist_leaderboard_full(c["album"], c["album_artist"], c["artist"])


def artist_year_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every release year, that year's complete leaderboard from the yearly summary, with
    positions.
    """
    c = _cat(spark, source_dir, "album", "album_artist", "artist")
    summary = A.album_counts_by_year(c["album"], c["album_artist"])
    return A.artist_year_leaderboards(summary, c["artist"])


def artist_discographies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every artist's dated albums, newest year first, then by album id, with positions per
    artist.
    """
    c = _cat(spark, source_dir, "album_artist", "album")
    return A.artist_discographies(c["album_artist"], c["album"])


def artist_leaderboard_page(spark: SparkSession, source_dir: str, size: int = DEFAULT_SIZE,
                            year: int | None = None) -> DataFrame:
    """First leaderboard page (all-time, or of one year from the summary)."""
    c = _cat(spark, source_dir, "album", "album_artist", "artist")
    return A.artist_leaderboard_page(spark, c["album"], c["album_artist"], c["artist"],
                                     year=year, size=size)


def artist_leaderboard_next_page(spark: SparkSession, source_dir: str, size: int = DEFAULT_SIZE,
                                 year: int | None = None) -> DataFrame:
    """Second leaderboard page, reached through the first page's cursor."""
    c = _cat(spark, source_dir, "album", "album_artist", "artist")
    cursor = A.leaderboard_cursor(c["album"], c["album_artist"], c["artist"], year=year, size=size)
    if cursor is None:
        return A.empty_page(spark, A.count_albums(c["album"], year))
    return A.artist_leaderboard_page(spark, c["album"], c["album_artist"], c["artist"],
                                     year=year, after=cursor, size=size)


def artist_leaderboard_year_page(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR,
                                 size: int = DEFAULT_SIZE) -> DataFrame:
    """First leaderboard page of one release year, with that year's album total and the next
    cursor.
    """
    return artist_leaderboard_page(spark, source_dir, size=size, year=year)


def artist_leaderboard_year_next_page(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR,
                                      size: int = DEFAULT_SIZE) -> DataFrame:
    """Second leaderboard page of one release year, reached through the first page's cursor."""
    return artist_leaderboard_next_page(spark, source_dir, size=size, year=year)


def discography_page(spark: SparkSession, source_dir: str, artist_id: int = DEFAULT_ARTIST,
                     size: int = DEFAULT_SIZE) -> DataFrame:
    """First page of one artist's discography, newest year first, with the artist's album total."""
    c = _cat(spark, source_dir, "artist", "album_artist", "album")
    return A.discography_page(spark, c["artist"], c["album_artist"], c["album"], artist_id, size=size)


def discography_next_page(spark: SparkSession, source_dir: str, artist_id: int = DEFAULT_ARTIST,
                          size: int = DEFAULT_SIZE) -> DataFrame:
    """Second page of one artist's discography, reached through the first page's cursor."""
    c = _cat(spark, source_dir, "artist", "album_artist", "album")
    cursor = A.discography_cursor(c["artist"], c["album_artist"], c["album"], artist_id, size=size)
    if cursor is None:
        total = A.artist_album_total(c["album_artist"], c["album"], artist_id)
        return A.empty_page(spark, total, discography=True)
    return A.discography_page(spark, c["artist"], c["album_artist"], c["album"], artist_id,
                              after=cursor, size=size)


def discography_year_page(spark: SparkSession, source_dir: str, artist_id: int = DEFAULT_ARTIST,
                          year: int = DEFAULT_YEAR, size: int = DEFAULT_SIZE) -> DataFrame:
    """First page of one artist's albums of one year, by album id, with that year's total."""
    c = _cat(spark, source_dir, "artist", "album_artist", "album")
    return A.discography_page(spark, c["artist"], c["album_artist"], c["album"], artist_id,
                              year=year, size=size)


def published_leaderboard_page(spark: SparkSession, catalog_root: str, year: int | None = None,
                               after: tuple | None = None, size: int = DEFAULT_SIZE) -> DataFrame:
    """A leaderboard page over the latest published catalog version.

    With a year, the ranking is read from the stored yearly summary, which is
    partitioned by release_year, so only that year's folder is scanned.
    """
    t = catalog_store.read_version(spark, catalog_root, None,
                                   ["album", "album_artist", "artist", "artist_album_count_year"])
    return A.artist_leaderboard_page(spark, t["album"], t["album_artist"], t["artist"],
                                     summary=t["artist_album_count_year"], year=year, after=after, size=size)
