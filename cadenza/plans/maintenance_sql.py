"""Reference SQL (DuckDB dialect) for the maintenance jobs.

Constraint counts are written out rule by rule; delete reports count the
rows each cascade removes.
"""


def _pk(table: str, cols: list[str]) -> str:
    key = ", ".join(cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    not_nulls = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"""SELECT '{table}' AS table_name, 'primary_key' AS rule,
        (SELECT count(*) FROM cat_{table} WHERE {nulls})
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cat_{table} WHERE {not_nulls}
                                            GROUP BY {key} HAVING count(*) > 1)) AS violations"""


def _not_null(table: str, cols: list[str]) -> str:
    cond = " OR ".join(f"{c} IS NULL" for c in cols)
    return f"SELECT '{table}', 'not_null', count(*) FILTER (WHERE {cond}) FROM cat_{table}"


def _length(table: str, cond: str) -> str:
    return f"SELECT '{table}', 'length', count(*) FILTER (WHERE coalesce({cond}, false)) FROM cat_{table}"


def _unique(table: str, col: str) -> str:
    return f"""SELECT '{table}', 'unique_key', coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM cat_{table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"""


def _fk(table: str, refs: list[tuple[str, str]]) -> str:
    cond = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT id FROM cat_{p}))" for c, p in refs)
    return f"SELECT '{table}', 'foreign_key', count(*) FILTER (WHERE {cond}) FROM cat_{table}"


CHECK_CONSTRAINTS_SQL = " UNION ALL ".join([
    _pk("artist", ["id"]), _not_null("artist", ["created_at", "id", "name", "name_key"]),
    _length("artist", "length(name) > 255 OR length(name_key) > 255"), _unique("artist", "name_key"),
    _pk("album", ["id"]), _not_null("album", ["album_key", "created_at", "id", "name"]),
    _length("album", "length(name) > 255 OR length(album_key) > 300"), _unique("album", "album_key"),
    _pk("album_artist", ["album_id", "artist_id"]), _not_null("album_artist", ["album_id", "artist_id"]),
    _fk("album_artist", [("album_id", "album"), ("artist_id", "artist")]),
    _pk("track", ["id"]), _not_null("track", ["created_at", "explicit", "id", "title", "track_hash"]),
    _length("track", "length(title) > 255 OR length(duration_str) > 16 OR length(genre) > 64 "
                     "OR length(emotion) > 32 OR length(track_hash) <> 64"),
    _unique("track", "track_hash"), _fk("track", [("album_id", "album")]),
    _pk("track_artist", ["track_id", "artist_id"]), _not_null("track_artist", ["artist_id", "track_id"]),
    _fk("track_artist", [("track_id", "track"), ("artist_id", "artist")]),
    _pk("track_lyrics", ["track_id"]), _not_null("track_lyrics", ["track_id"]),
    _fk("track_lyrics", [("track_id", "track")]),
    _pk("audio_feature", ["track_id"]), _not_null("audio_feature", ["track_id"]),
    _length("audio_feature", "length(musical_key) > 16 OR length(time_signature) > 8"),
    _fk("audio_feature", [("track_id", "track")]),
    _pk("like_counter", ["track_id"]), _not_null("like_counter", ["like_count", "track_id", "updated_at"]),
    _fk("like_counter", [("track_id", "track")]),
])


def _removal(table: str, cond: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS row_count, "
            f"count(*) FILTER (WHERE coalesce({cond}, false)) AS removed_rows FROM cat_{table}")


DELETE_ARTIST_CASCADE_SQL = " UNION ALL ".join([
    _removal("artist", "id = 1"), _removal("album", "false"), _removal("album_artist", "artist_id = 1"),
    _removal("track", "false"), _removal("track_artist", "artist_id = 1"),
])

DELETE_ALBUM_SET_NULL_SQL = " UNION ALL ".join([
    f"SELECT *, CAST(0 AS BIGINT) AS nulled_refs FROM ({_removal('album', 'id = 1')})",
    f"SELECT *, CAST(0 AS BIGINT) FROM ({_removal('album_artist', 'album_id = 1')})",
    "SELECT 'track', count(*), CAST(0 AS BIGINT), count(*) FILTER (WHERE album_id = 1) FROM cat_track",
])

DELETE_TRACK_CASCADE_SQL = " UNION ALL ".join([
    _removal("track", "id = 1"), _removal("track_artist", "track_id = 1"),
    _removal("track_lyrics", "track_id = 1"), _removal("audio_feature", "track_id = 1"),
    _removal("like_counter", "track_id = 1"),
    """SELECT 'like_event', count(*) FILTER (WHERE track_id <> 1), count(*) FILTER (WHERE track_id = 1)
       FROM (SELECT DISTINCT event_id, track_id FROM like_events WHERE track_id IN (SELECT id FROM cat_track))""",
])

PUBLISH_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM cat_{t}"
    for t in ["artist", "album", "album_artist", "track", "track_artist", "track_lyrics", "audio_feature",
              "like_counter"])
