"""Fixed schemas of the raw inputs and of every catalog table.

Nothing is inferred: every reader applies one of these schemas, so a table
written by one run is read back with the same types by the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))

LIKE_EVENTS = _struct(("event_id", _L), ("track_id", _L), ("created_at", _TS), ("received_at", _TS))

LIKE_LISTENER = _struct(("event_id", _L), ("listener_id", _L))

# JSON field names of one raw track record, with the column each one decodes to.
RAW_STRING_FIELDS = [
    ("Artist(s)", "artists"),
    ("song", "song"),
    ("text", "text"),
    ("Length", "length"),
    ("emotion", "emotion"),
    ("Genre", "genre"),
    ("Album", "album"),
    ("Release Date", "release_date"),
    ("Key", "musical_key"),
    ("Time signature", "time_signature"),
    ("Explicit", "explicit"),
]
RAW_DOUBLE_FIELDS = [("Tempo", "tempo"), ("Loudness (db)", "loudness")]
RAW_INT_FIELDS = [
    ("Popularity", "popularity"),
    ("Energy", "energy"),
    ("Danceability", "danceability"),
    ("Positiveness", "positiveness"),
    ("Speechiness", "speechiness"),
    ("Liveness", "liveness"),
    ("Acousticness", "acousticness"),
    ("Instrumentalness", "instrumentalness"),
]

# Column order of a decoded record.
DECODED_COLUMNS = [
    "artists", "song", "text", "length", "emotion", "genre", "album", "release_date",
    "musical_key", "tempo", "loudness", "time_signature", "explicit", "popularity", "energy",
    "danceability", "positiveness", "speechiness", "liveness", "acousticness", "instrumentalness",
]

AUDIO_INT_COLUMNS = [c for _, c in RAW_INT_FIELDS if c != "popularity"]
AUDIO_COLUMNS = ["tempo", "loudness", *AUDIO_INT_COLUMNS, "musical_key", "time_signature"]

ARTIST = _struct(("id", _L), ("name", _S), ("name_key", _S), ("created_at", _TS))
ALBUM = _struct(
    ("id", _L), ("name", _S), ("release_date", _DATE), ("album_key", _S), ("release_year", _I),
    ("created_at", _TS),
)
ALBUM_ARTIST = _struct(("album_id", _L), ("artist_id", _L))
TRACK = _struct(
    ("id", _L), ("track_hash", _S), ("title", _S), ("duration_ms", _I), ("duration_str", _S),
    ("genre", _S), ("emotion", _S), ("explicit", _B), ("popularity", _I), ("album_id", _L),
    ("created_at", _TS),
)
TRACK_ARTIST = _struct(("track_id", _L), ("artist_id", _L))
TRACK_LYRICS = _struct(("track_id", _L), ("lyrics", _S))
AUDIO_FEATURE = _struct(
    ("track_id", _L), ("tempo", _D), ("loudness", _D),
    *[(c, _I) for c in AUDIO_INT_COLUMNS],
    ("musical_key", _S), ("time_signature", _S),
)
LIKE_EVENT = _struct(("id", _L), ("track_id", _L), ("created_at", _TS))
LIKE_HOUR = _struct(("track_id", _L), ("hour", _TS), ("likes", _L))
LIKE_COUNTER = _struct(("track_id", _L), ("like_count", _L), ("updated_at", _TS))
ALBUM_COUNT_YEAR = _struct(("release_year", _I), ("artist_id", _L), ("album_count", _L))
LIKE_REJECT = _struct(("event_id", _L), ("track_id", _L), ("created_at", _TS), ("reason", _S))
LIKE_COUNTER_DELTA = _struct(("track_id", _L), ("likes", _L), ("last_like", _TS))
TOP_LIKED = _struct(("rank", _I), ("track_id", _L), ("inc_count", _L), ("title", _S), ("artist_names", _S))

# The catalog: table name -> schema. The first seven are written by ingest,
# the summary is rebuilt from album and album_artist.
CATALOG_TABLES: dict[str, T.StructType] = {
    "artist": ARTIST,
    "album": ALBUM,
    "album_artist": ALBUM_ARTIST,
    "track": TRACK,
    "track_artist": TRACK_ARTIST,
    "track_lyrics": TRACK_LYRICS,
    "audio_feature": AUDIO_FEATURE,
    "like_counter": LIKE_COUNTER,
    "like_event": LIKE_EVENT,
    "like_hour": LIKE_HOUR,
    "artist_album_count_year": ALBUM_COUNT_YEAR,
    "like_reject": LIKE_REJECT,
    "like_counter_delta": LIKE_COUNTER_DELTA,
    "top_liked": TOP_LIKED,
}

# Tables an ingest writes, in the order they are reported.
INGEST_TABLES = [
    "artist", "album", "album_artist", "track", "track_artist", "track_lyrics", "audio_feature",
    "artist_album_count_year",
]

# Declared keys: primary key columns, unique natural keys, non-null columns,
# length limits and references (child column -> parent table).
PRIMARY_KEYS = {
    "artist": ["id"], "album": ["id"], "album_artist": ["album_id", "artist_id"], "track": ["id"],
    "track_artist": ["track_id", "artist_id"], "track_lyrics": ["track_id"],
    "audio_feature": ["track_id"], "like_counter": ["track_id"], "like_event": ["id"],
    "artist_album_count_year": ["release_year", "artist_id"],
}
UNIQUE_KEYS = {"artist": "name_key", "album": "album_key", "track": "track_hash"}
NOT_NULL = {
    "artist": ["created_at", "id", "name", "name_key"],
    "album": ["album_key", "created_at", "id", "name"],
    "album_artist": ["album_id", "artist_id"],
    "track": ["created_at", "explicit", "id", "title", "track_hash"],
    "track_artist": ["artist_id", "track_id"],
    "track_lyrics": ["track_id"],
    "audio_feature": ["track_id"],
    "like_counter": ["like_count", "track_id", "updated_at"],
    "like_event": ["id", "track_id", "created_at"],
    "artist_album_count_year": ["release_year", "artist_id", "album_count"],
}
# Maximum lengths of bounded text columns; track_hash must be exactly 64.
MAX_LENGTHS = {
    "artist": {"name": 255, "name_key": 255},
    "album": {"name": 255, "album_key": 300},
    "track": {"title": 255, "duration_str": 16, "genre": 64, "emotion": 32},
    "audio_feature": {"musical_key": 16, "time_signature": 8},
}
TRACK_HASH_LENGTH = 64
FOREIGN_KEYS = {
    "album_artist": [("album_id", "album"), ("artist_id", "artist")],
    "track": [("album_id", "album")],
    "track_artist": [("track_id", "track"), ("artist_id", "artist")],
    "track_lyrics": [("track_id", "track")],
    "audio_feature": [("track_id", "track")],
    "like_counter": [("track_id", "track")],
    "like_event": [("track_id", "track")],
    "artist_album_count_year": [("artist_id", "artist")],
}
