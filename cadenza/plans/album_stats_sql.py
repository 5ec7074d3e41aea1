"""Reference SQL (DuckDB dialect) for the album statistics jobs.

Each constant states, over the source tables registered as views under their
own names, exactly what the job of the same name returns. The test suite
runs both and compares the rows.
"""

_DATED_COUNTS = """
    SELECT aa.artist_id, ar.name AS artist_name, count(*) AS album_count
    FROM cat_album_artist aa
    JOIN cat_album a ON a.id = aa.album_id
    JOIN cat_artist ar ON ar.id = aa.artist_id
    WHERE a.release_year IS NOT NULL
    GROUP BY aa.artist_id, ar.name
"""

_YEAR_COUNTS = """
    SELECT CAST(a.release_year AS INTEGER) AS release_year, aa.artist_id, count(*) AS album_count
    FROM cat_album_artist aa JOIN cat_album a ON a.id = aa.album_id
    WHERE a.release_year IS NOT NULL
    GROUP BY 1, 2
"""

ALBUM_COUNTS_BY_YEAR_SQL = _YEAR_COUNTS

ARTIST_ALBUM_COUNTS_SQL = _DATED_COUNTS

TOTAL_ALBUMS_SQL = "SELECT count(*) AS total_albums FROM cat_album"

TOTAL_ALBUMS_BY_YEAR_SQL = """
    SELECT CAST(release_year AS INTEGER) AS release_year, count(*) AS total_albums
    FROM cat_album WHERE release_year IS NOT NULL GROUP BY 1
"""

TOTAL_ALBUMS_IN_YEAR_SQL = """
    SELECT CAST(2023 AS INTEGER) AS release_year, count(*) AS total_albums
    FROM cat_album WHERE release_year = 2023
"""

ARTIST_TOTAL_ALBUMS_SQL = """
    SELECT ar.id AS artist_id, count(a.id) AS total_albums
    FROM cat_artist ar
    LEFT JOIN cat_album_artist aa ON aa.artist_id = ar.id
    LEFT JOIN cat_album a ON a.id = aa.album_id
    GROUP BY ar.id
"""

ARTIST_TOTAL_ALBUMS_IN_YEAR_SQL = """
    SELECT ar.id AS artist_id, count(a.id) AS total_albums
    FROM cat_artist ar
    LEFT JOIN cat_album_artist aa ON aa.artist_id = ar.id
    LEFT JOIN cat_album a ON a.id = aa.album_id AND a.release_year = 2023
    GROUP BY ar.id
"""

ARTIST_LEADERBOARD_FULL_SQL = f"""
    SELECT row_number() OVER (ORDER BY album_count DESC, artist_id) AS position,
           artist_id, artist_name, album_count
    FROM ({_DATED_COUNTS})
"""

ARTIST_YEAR_LEADERBOARDS_SQL = f"""
    SELECT y.release_year,
           row_number() OVER (PARTITION BY y.release_year ORDER BY y.album_count DESC, y.artist_id)
               AS position,
           y.artist_id, ar.name AS artist_name, y.album_count
    FROM ({_YEAR_COUNTS}) y JOIN cat_artist ar ON ar.id = y.artist_id
"""

ARTIST_DISCOGRAPHIES_SQL = """
    SELECT aa.artist_id,
           row_number() OVER (PARTITION BY aa.artist_id ORDER BY a.release_year DESC, a.id) AS position,
           a.id AS album_id, a.name AS album_name, CAST(a.release_year AS INTEGER) AS release_year
    FROM cat_album_artist aa JOIN cat_album a ON a.id = aa.album_id
    WHERE a.release_year IS NOT NULL
"""


def _leaderboard_page(ranking: str, total: str, first: int, size: int = 20) -> str:
    """Rows first+1 .. first+size of a ranking, in the page layout."""
    last = first + size
    return f"""
    WITH r AS ({ranking}),
    o AS (SELECT *, row_number() OVER (ORDER BY album_count DESC, artist_id) AS rn FROM r),
    n AS (SELECT count(*) AS n FROM r),
    t AS ({total}),
    c AS (SELECT album_count AS next_album_count, artist_id AS next_artist_id
          FROM o, n WHERE rn = {last} AND n.n > {last}),
    p AS (SELECT * FROM o WHERE rn > {first} AND rn <= {last})
    SELECT CAST(p.rn - {first} AS INTEGER) AS position, p.artist_id, p.artist_name, p.album_count,
           t.total_albums,
           CASE WHEN p.rn IS NULL THEN false ELSE n.n > {last} END AS has_next,
           c.next_album_count, c.next_artist_id
    FROM t CROSS JOIN n LEFT JOIN p ON true LEFT JOIN c ON p.rn IS NOT NULL
    """


_YEAR_RANKING = f"""
    SELECT y.artist_id, ar.name AS artist_name, y.album_count
    FROM ({_YEAR_COUNTS}) y JOIN cat_artist ar ON ar.id = y.artist_id WHERE y.release_year = 2023
"""
_TOTAL_ALL = "SELECT count(*) AS total_albums FROM cat_album"
_TOTAL_2023 = "SELECT count(*) AS total_albums FROM cat_album WHERE release_year = 2023"

ARTIST_LEADERBOARD_PAGE_SQL = _leaderboard_page(_DATED_COUNTS, _TOTAL_ALL, 0)
ARTIST_LEADERBOARD_NEXT_PAGE_SQL = _leaderboard_page(_DATED_COUNTS, _TOTAL_ALL, 20)
ARTIST_LEADERBOARD_YEAR_PAGE_SQL = _leaderboard_page(_YEAR_RANKING, _TOTAL_2023, 0)
ARTIST_LEADERBOARD_YEAR_NEXT_PAGE_SQL = _leaderboard_page(_YEAR_RANKING, _TOTAL_2023, 20)


def _discography_page(first: int, year: int | None = None, size: int = 20) -> str:
    last = first + size
    year_cond = "" if year is None else f"AND a.release_year = {year}"
    total_cond = "" if year is None else f"AND a.release_year = {year}"
    order = "a.release_year DESC, a.id" if year is None else "a.id"
    if year is None:
        cursor_cols = "CAST(release_year AS INTEGER) AS next_release_year, album_id AS next_album_id"
        cursor_out = "c.next_release_year, c.next_album_id"
    else:
        cursor_cols = "album_id AS next_album_id"
        cursor_out = "c.next_album_id"
    return f"""
    WITH l AS (SELECT a.id AS album_id, a.name AS album_name, CAST(a.release_year AS INTEGER) AS release_year,
                      row_number() OVER (ORDER BY {order}) AS rn
               FROM cat_album_artist aa JOIN cat_album a ON a.id = aa.album_id
               WHERE aa.artist_id = 1 AND a.release_year IS NOT NULL {year_cond}),
    n AS (SELECT count(*) AS n FROM l),
    t AS (SELECT count(a.id) AS total_albums FROM cat_album_artist aa
          JOIN cat_album a ON a.id = aa.album_id WHERE aa.artist_id = 1 {total_cond}),
    c AS (SELECT {cursor_cols} FROM l, n WHERE rn = {last} AND n.n > {last}),
    p AS (SELECT * FROM l WHERE rn > {first} AND rn <= {last})
    SELECT CAST(p.rn - {first} AS INTEGER) AS position, p.album_id, p.album_name, p.release_year,
           t.total_albums,
           CASE WHEN p.rn IS NULL THEN false ELSE n.n > {last} END AS has_next,
           {cursor_out}
    FROM t CROSS JOIN n LEFT JOIN p ON true LEFT JOIN c ON p.rn IS NOT NULL
    """


DISCOGRAPHY_PAGE_SQL = _discography_page(0)
DISCOGRAPHY_NEXT_PAGE_SQL = _discography_page(20)
DISCOGRAPHY_YEAR_PAGE_SQL = _discography_page(0, year=2023)
