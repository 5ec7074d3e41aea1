"""Reference SQL (DuckDB dialect) for the feed jobs that need no match key.

Match keys need Unicode NFKC normalisation, which DuckDB lacks, so the keyed
views (keys, fingerprints, extractions) are tested against a plain-Python
model instead. `_T(x)` strips U+0000..U+0020 from both ends and turns an
empty result into NULL.
"""


def _trim(x: str) -> str:
    return f"nullif(regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


def _json(field: str) -> str:
    return f"""json_extract_string(line, '$."{field}"')"""


_STRING_FIELDS = [("Artist(s)", "artists"), ("song", "song"), ("text", "text"), ("Length", "length"),
                  ("emotion", "emotion"), ("Genre", "genre"), ("Album", "album"),
                  ("Release Date", "release_date"), ("Key", "musical_key")]
_INT_FIELDS = [("Popularity", "popularity"), ("Energy", "energy"), ("Danceability", "danceability"),
               ("Positiveness", "positiveness"), ("Speechiness", "speechiness"), ("Liveness", "liveness"),
               ("Acousticness", "acousticness"), ("Instrumentalness", "instrumentalness")]

_NON_BLANK = "SELECT file_name, line_no, line FROM feed_lines WHERE regexp_matches(line, '[^\\s]')"

SCAN_FEED_LINES_SQL = _NON_BLANK

DECODE_FEED_SQL = f"""
    SELECT file_name, line_no,
           {', '.join(f'{_json(j)} AS {c}' for j, c in _STRING_FIELDS)},
           CAST({_trim(_json('Tempo'))} AS DOUBLE) AS tempo,
           CAST({_trim(_json('Loudness (db)'))} AS DOUBLE) AS loudness,
           {_json('Time signature')} AS time_signature,
           {_json('Explicit')} AS explicit,
           {', '.join(f'CAST({_trim(_json(j))} AS INTEGER) AS {c}' for j, c in _INT_FIELDS)}
    FROM ({_NON_BLANK})
"""

_DURATION = "'^\\+?([0-9]+)[\\x00-\\x20]*:[\\x00-\\x20]*\\+?([0-9]+)[\\x00-\\x20]*:*$'"

CLEAN_FEED_SQL = f"""
    WITH d AS ({DECODE_FEED_SQL}),
    p AS (SELECT *, {_trim('length')} AS len_t, {_trim('release_date')} AS date_t,
                 TRY_CAST(regexp_extract({_trim('length')}, {_DURATION}, 1) AS HUGEINT) AS mm,
                 TRY_CAST(regexp_extract({_trim('length')}, {_DURATION}, 2) AS HUGEINT) AS ss
          FROM d)
    SELECT file_name, line_no,
           coalesce({_trim('song')}, '') AS title,
           {_trim('album')} AS album,
           {_trim('text')} AS lyrics,
           len_t AS duration_str,
           CASE WHEN regexp_matches(len_t, {_DURATION}) AND ss < 60 AND (mm * 60 + ss) * 1000 <= 2147483647
                THEN CAST((mm * 60 + ss) * 1000 AS INTEGER) END AS duration_ms,
           {_trim('genre')} AS genre,
           {_trim('emotion')} AS emotion,
           {_trim('musical_key')} AS musical_key,
           {_trim('time_signature')} AS time_signature,
           CASE WHEN regexp_full_match(date_t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date_t AS DATE) END
               AS release_date,
           CAST(year(CASE WHEN regexp_full_match(date_t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                          THEN TRY_CAST(date_t AS DATE) END) AS INTEGER) AS release_year,
           coalesce(lower(explicit) = 'yes', false) AS explicit,
           popularity, tempo, loudness, energy, danceability, positiveness, speechiness, liveness,
           acousticness, instrumentalness
    FROM p
"""

EXPLODE_CREDITS_SQL = f"""
    WITH d AS ({DECODE_FEED_SQL}),
    parts AS (SELECT file_name, line_no, {_trim('unnest(string_split(artists, \',\'))')} AS artist_name,
                     generate_subscripts(string_split(artists, ','), 1) AS part
              FROM d WHERE regexp_matches(artists, '[^\\s]'))
    SELECT file_name, line_no,
           CAST(row_number() OVER (PARTITION BY file_name, line_no ORDER BY part) AS INTEGER) AS position,
           artist_name
    FROM parts WHERE artist_name IS NOT NULL
"""

FEED_PARSE_REPORT_SQL = f"""
    WITH c AS ({CLEAN_FEED_SQL}),
    d AS ({DECODE_FEED_SQL}),
    j AS (SELECT d.release_date AS raw_date, d.length AS raw_length, c.release_date, c.duration_ms
          FROM d JOIN c USING (file_name, line_no))
    SELECT 'release_date' AS field, count({_trim('raw_date')}) AS present, count(release_date) AS parsed,
           count({_trim('raw_date')}) - count(release_date) AS rejected FROM j
    UNION ALL
    SELECT 'length', count({_trim('raw_length')}), count(duration_ms),
           count({_trim('raw_length')}) - count(duration_ms) FROM j
"""
