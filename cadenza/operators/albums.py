"""Album statistics: yearly summary, per-artist counts, totals, rankings, pages.

Every count is aggregated before it is joined to names, so only one row per
artist (or per artist and year) reaches the name join. Rankings are numbered
with `number_rows`, never with a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.paging import (
    Page,
    SortKey,
    check_size,
    check_year,
    fetch_page,
    page_frame,
)
from cadenza.operators.sequence import number_rows

# Leaderboard order: most albums first, then lowest artist id.
LEADERBOARD_ORDER = [SortKey("album_count", descending=True), SortKey("artist_id")]
# Discography order: newest year first, then lowest album id.
DISCOGRAPHY_ORDER = [SortKey("release_year", descending=True), SortKey("album_id")]
# One year's albums of an artist: by album id.
DISCOGRAPHY_YEAR_ORDER = [SortKey("album_id")]


def _dated_credits(album: DataFrame, album_artist: DataFrame) -> DataFrame:
    """(album_id, artist_id, release_year) for every credit of a dated album."""
    dated = album.filter(F.col("release_year").isNotNull()).select(
        F.col("id").alias("album_id"), "release_year")
    return album_artist.select("album_id", "artist_id").join(dated, "album_id", "inner")


def album_counts_by_year(album: DataFrame, album_artist: DataFrame) -> DataFrame:
    """Albums per (release_year, artist_id); undated albums excluded.

    A shared album counts once for each credited artist.
    """
    return (_dated_credits(album, album_artist)
            .groupBy("release_year", "artist_id")
            .agg(F.count(F.lit(1)).alias("album_count"))
            .select(F.col("release_year").cast("int"), "artist_id", "album_count"))


def _counts(album: DataFrame, album_artist: DataFrame, summary: DataFrame | None = None,
            year: int | None = None) -> DataFrame:
    """(artist_id, album_count): all dated albums, or those of one year from the summary."""
    if year is None:
        return _dated_credits(album, album_artist).groupBy("artist_id").agg(F.count(F.lit(1)).alias("album_count"))
    by_year = summary if summary is not None else album_counts_by_year(album, album_artist)
    return by_year.filter(F.col("release_year") == F.lit(year)).select("artist_id", "album_count")


def _artist_names(artist: DataFrame) -> DataFrame:
    return artist.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))


def artist_album_counts(album: DataFrame, album_artist: DataFrame, artist: DataFrame) -> DataFrame:
    """All-time dated albums per artist, with the artist's name."""
    return leaderboard_ranking(album, album_artist, artist)


def total_albums(album: DataFrame) -> DataFrame:
    """Number of albums, undated ones included."""
    return album.agg(F.count(F.lit(1)).alias("total_albums"))


def total_albums_by_year(album: DataFrame) -> DataFrame:
    """Number of albums per non-null release year."""
    return (album.filter(F.col("release_year").isNotNull())
            .groupBy(F.col("release_year").cast("int").alias("release_year"))
            .agg(F.count(F.lit(1)).alias("total_albums")))


def total_albums_in_year(album: DataFrame, year: int) -> DataFrame:
    """One row: the year and its number of albums (0 when none)."""
    check_year(year)
    return (album.filter(F.col("release_year") == F.lit(year))
            .agg(F.count(F.lit(1)).alias("total_albums"))
            .select(F.lit(year).cast("int").alias("release_year"), "total_albums"))


def count_albums(album: DataFrame, year: int | None = None) -> int:
    """Scalar album count, of one year or of all albums (undated included)."""
    check_year(year)
    df = album if year is None else album.filter(F.col("release_year") == F.lit(year))
    return df.count()


def artist_total_albums(artist: DataFrame, album_artist: DataFrame, album: DataFrame,
                        year: int | None = None) -> DataFrame:
    """Albums credited to every artist (undated included unless a year is given); 0 if none."""
    check_year(year)
    albums = album if year is None else album.filter(F.col("release_year") == F.lit(year))
    credited = (album_artist.join(albums.select(F.col("id").alias("album_id")), "album_id", "left_semi")
                .groupBy("artist_id").agg(F.count(F.lit(1)).alias("total_albums")))
    ids = artist.select(F.col("id").alias("artist_id"))
    return (ids.join(credited, "artist_id", "left")
            .select("artist_id", F.coalesce("total_albums", F.lit(0).cast("bigint")).alias("total_albums")))


def _positions(df: DataFrame, order: list[SortKey], group: list[str] = ()) -> DataFrame:
    return number_rows(df, [k.order() for k in order], group=group, name="position")


def artist_leaderboard_full(album: DataFrame, album_artist: DataFrame, artist: DataFrame) -> DataFrame:
    """The whole all-time leaderboard with positions 1, 2, ..."""
    ranked = _positions(artist_album_counts(album, album_artist, artist), LEADERBOARD_ORDER)
    return ranked.select("position", "artist_id", "artist_name", "album_count")


def artist_year_leaderboards(summary: DataFrame, artist: DataFrame) -> DataFrame:
    """For every year of the summary, its leaderboard with positions."""
    ranked = _positions(summary.join(_artist_names(artist), "artist_id", "inner"), LEADERBOARD_ORDER, ["release_year"])
    return ranked.select("release_year", "position", "artist_id", "artist_name", "album_count")


def artist_discographies(album_artist: DataFrame, album: DataFrame) -> DataFrame:
    """Every artist's dated albums, newest first, with positions per artist.

    Credits reference existing artists (a declared foreign key), so the
    artist table is not joined.
    """
    listing = (album_artist.select("album_id", "artist_id")
               .join(album.filter(F.col("release_year").isNotNull())
                     .select(F.col("id").alias("album_id"), F.col("name").alias("album_name"),
                             F.col("release_year").cast("int").alias("release_year")),
                     "album_id", "inner"))
    ranked = _positions(listing, DISCOGRAPHY_ORDER, ["artist_id"])
    return ranked.select("artist_id", "position", "album_id", "album_name", "release_year")


def full_discographies(artist: DataFrame, album_artist: DataFrame, album: DataFrame) -> DataFrame:
    """Every artist's dated albums, newest first, with the total of all its albums.

    An artist without dated albums gives one row without an album.
    """
    totals = artist_total_albums(artist, album_artist, album)
    return (_artist_names(artist).join(totals, "artist_id").join(artist_discographies(album_artist, album), "artist_id", "left")
            .select("artist_id", "artist_name", "position", "album_id", "album_name", "release_year", "total_albums"))


# ---- pages -------------------------------------------------------------

_LEADERBOARD_ITEMS = [
    T.StructField("artist_id", T.LongType()), T.StructField("artist_name", T.StringType()),
    T.StructField("album_count", T.LongType()),
]
_LEADERBOARD_CURSOR = [T.StructField("next_album_count", T.LongType()),
                       T.StructField("next_artist_id", T.LongType())]
_DISCOGRAPHY_ITEMS = [
    T.StructField("album_id", T.LongType()), T.StructField("album_name", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
]
_DISCOGRAPHY_CURSOR = [T.StructField("next_release_year", T.IntegerType()),
                       T.StructField("next_album_id", T.LongType())]
_DISCOGRAPHY_YEAR_CURSOR = [T.StructField("next_album_id", T.LongType())]


def leaderboard_ranking(album: DataFrame, album_artist: DataFrame, artist: DataFrame,
                        summary: DataFrame | None = None, year: int | None = None) -> DataFrame:
    """Every artist's albums, all-time or of one year of the summary, with the artist's name."""
    check_year(year)
    counts = _counts(album, album_artist, summary, year)
    return counts.join(_artist_names(artist), "artist_id", "inner").select("artist_id", "artist_name", "album_count")


def artist_leaderboard_page(spark: SparkSession, album: DataFrame, album_artist: DataFrame,
                            artist: DataFrame, *, summary: DataFrame | None = None,
                            year: int | None = None, after: tuple | None = None,
                            size: int = 20) -> DataFrame:
    """One leaderboard page with the album total (of the year, or of all albums).

    Credits reference existing artists (a declared foreign key), so names are looked up for the page only.
    """
    check_size(size)
    check_year(year)
    page = fetch_page(_counts(album, album_artist, summary, year), LEADERBOARD_ORDER, after, size, _artist_names(artist))
    total = count_albums(album, year)
    return page_frame(spark, page, _LEADERBOARD_ITEMS, _LEADERBOARD_CURSOR, total)


def leaderboard_cursor(album: DataFrame, album_artist: DataFrame, artist: DataFrame, *,
                       summary: DataFrame | None = None, year: int | None = None,
                       after: tuple | None = None, size: int = 20) -> tuple | None:
    """The next cursor of a leaderboard page, or None on the last page."""
    check_year(year)
    return fetch_page(_counts(album, album_artist, summary, year), LEADERBOARD_ORDER, after, size).cursor


def require_artist(artist: DataFrame, artist_id: int) -> None:
    """Fail for a non-positive or unknown artist id."""
    if not isinstance(artist_id, int) or artist_id <= 0:
        raise ValueError(f"artist_id must be positive, got {artist_id!r}")
    if artist.filter(F.col("id") == F.lit(artist_id)).select("id").limit(1).isEmpty():
        raise LookupError(f"artist {artist_id} does not exist")


def discography_listing(album_artist: DataFrame, album: DataFrame, artist_id: int,
                        year: int | None = None) -> DataFrame:
    """The artist's dated albums (of one year, if given)."""
    albums = album.filter(F.col("release_year").isNotNull())
    if year is not None:
        albums = albums.filter(F.col("release_year") == F.lit(year))
    credits = album_artist.filter(F.col("artist_id") == F.lit(artist_id)).select("album_id")
    return credits.join(
        albums.select(F.col("id").alias("album_id"), F.col("name").alias("album_name"),
                      F.col("release_year").cast("int").alias("release_year")),
        "album_id", "inner")


def artist_album_total(album_artist: DataFrame, album: DataFrame, artist_id: int,
                       year: int | None = None) -> int:
    """Albums credited to one artist (of one year, if given), undated included without a year."""
    albums = album if year is None else album.filter(F.col("release_year") == F.lit(year))
    credits = album_artist.filter(F.col("artist_id") == F.lit(artist_id))
    return credits.join(albums.select(F.col("id").alias("album_id")), "album_id", "left_semi").count()


def discography_page(spark: SparkSession, artist: DataFrame, album_artist: DataFrame,
                     album: DataFrame, artist_id: int, *, year: int | None = None,
                     after: tuple | None = None, size: int = 20) -> DataFrame:
    """One page of an artist's discography (all years, or one year by album id)."""
    check_size(size)
    check_year(year)
    require_artist(artist, artist_id)
    page = _discography_fetch(album_artist, album, artist_id, year, after, size)
    total = artist_album_total(album_artist, album, artist_id, year)
    cursor_fields = _DISCOGRAPHY_CURSOR if year is None else _DISCOGRAPHY_YEAR_CURSOR
    return page_frame(spark, page, _DISCOGRAPHY_ITEMS, cursor_fields, total)


def _discography_fetch(album_artist, album, artist_id, year, after, size) -> Page:
    order = DISCOGRAPHY_ORDER if year is None else DISCOGRAPHY_YEAR_ORDER
    return fetch_page(discography_listing(album_artist, album, artist_id, year), order, after, size)


def discography_cursor(artist: DataFrame, album_artist: DataFrame, album: DataFrame,
                       artist_id: int, *, year: int | None = None, after: tuple | None = None,
                       size: int = 20) -> tuple | None:
    """The next cursor of a discography page, or None on the last page."""
    check_size(size)
    check_year(year)
    require_artist(artist, artist_id)
    return _discography_fetch(album_artist, album, artist_id, year, after, size).cursor


def empty_page(spark: SparkSession, total: int, discography: bool = False,
               year_listing: bool = False) -> DataFrame:
    """The one-row page returned when there is no page to seek to."""
    items = _DISCOGRAPHY_ITEMS if discography else _LEADERBOARD_ITEMS
    if discography:
        cursor = _DISCOGRAPHY_YEAR_CURSOR if year_listing else _DISCOGRAPHY_CURSOR
    else:
        cursor = _LEADERBOARD_CURSOR
    return page_frame(spark, Page([], False, None), items, cursor, total)
