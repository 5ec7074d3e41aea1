"""Raw feed: scan, decode, clean and key track records.

Input order is (file_name, line_no); every later "first" or "last" rule uses
it, so both columns travel with every row. All steps here are narrow (one
`select` per step, no shuffle): a record is decoded, cleaned and keyed where
it is read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza import schemas
from cadenza.functions import text as X

# Decoding schema: text fields and integers as text (integers may come quoted), tempo and
# loudness as numbers, plus a column that receives malformed lines.
_CORRUPT = "_corrupt_record"
_RECORD = ([T.StructField(j, T.StringType(), True) for j, _ in schemas.RAW_STRING_FIELDS + schemas.RAW_INT_FIELDS]
           + [T.StructField(j, T.DoubleType(), True) for j, _ in schemas.RAW_DOUBLE_FIELDS])
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
           "allowNonNumericNumbers": "false"}
_JSON_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _parsed(line: str, mark: str) -> Column:
    """The line read as the first of two array elements, the second being a mark.

    A line that closes the array itself, or holds anything besides one object, cannot leave exactly
    these two elements, as it does not know the mark.
    """
    element = T.StructType([*_RECORD, T.StructField(mark, T.IntegerType(), True)])
    whole = T.StructType([T.StructField(mark, T.ArrayType(element), True), T.StructField(_CORRUPT, T.StringType(), True)])
    return F.from_json(F.concat(F.lit(f'{{"{mark}":['), F.col(line), F.lit(f',{{"{mark}":1}}]}}')), whole, _STRICT)


def _number_as_written(text: Column, name: str) -> Column:
    """A text field's value; if it came as a bare number, with the digits of the line."""
    pattern = f'"{re.escape(name)}"\\s*:\\s*({_JSON_NUMBER})'
    written = F.regexp_extract("line", pattern, 1)
    return F.when(text.rlike(f"^{_JSON_NUMBER}$") & (written != ""), written).otherwise(text)


def record_order() -> Column:
    """Sort key of a record in input order."""
    return F.struct(F.col("file_name"), F.col("line_no"))


def scan_feed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their position (file_name, line_no)."""
    return lines.filter(~X.is_blank("line")).select("file_name", "line_no", "line")


def decode_feed(lines: DataFrame) -> DataFrame:
    """Decode every non-blank line into the 21 typed fields of a raw record.

    Unknown fields are ignored and missing ones are null. A line that is not one JSON object, or
    a numeric field holding anything but a number (for integer fields, also a quoted integer),
    fails the job: the check is a filter, which no later projection can prune away.
    """
    mark = uuid.uuid4().hex
    # A generator's output is computed once, whereas both the filter and the columns would parse.
    parsed = scan_feed_lines(lines).select("*", F.explode(F.array(_parsed("line", mark))).alias("_j"))
    found, j = F.col(f"_j.{mark}"), F.get(f"_j.{mark}", F.lit(0))
    bad = (F.col(f"_j.{_CORRUPT}").isNotNull() | found.isNull() | (F.size(found) != 2) | j.isNull()
           | F.get(found, F.lit(1)).getField(mark).isNull())
    cols = {col: _number_as_written(j.getField(name), name) for name, col in schemas.RAW_STRING_FIELDS}
    cols |= {col: j.getField(name) for name, col in schemas.RAW_DOUBLE_FIELDS}
    for json_name, col in schemas.RAW_INT_FIELDS:
        text = j.getField(json_name)
        cols[col] = F.trim(text).try_cast("int")
        bad = bad | (text.isNotNull() & (~text.rlike(r"^ *[+-]?[0-9]+ *$") | cols[col].isNull()))
    message = F.concat(F.lit("malformed feed line "), F.col("file_name"), F.lit(":"),
                       F.col("line_no").cast("string"))
    checked = parsed.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select("file_name", "line_no", *[cols[c].alias(c) for c in schemas.DECODED_COLUMNS])


def clean_columns() -> dict[str, Column]:
    """Cleaned fields of a decoded record, as expressions over its columns."""
    release_date = X.parse_iso_date("release_date")
    return {
        "title": F.coalesce(X.trim_to_null("song"), F.lit("")),
        "album": X.trim_to_null("album"),
        "lyrics": X.trim_to_null("text"),
        "duration_str": X.trim_to_null("length"),
        "duration_ms": X.parse_duration_ms("length"),
        "genre": X.trim_to_null("genre"),
        "emotion": X.trim_to_null("emotion"),
        "musical_key": X.trim_to_null("musical_key"),
        "time_signature": X.trim_to_null("time_signature"),
        "release_date": release_date,
        "release_year": F.year(release_date),
        "explicit": X.explicit_flag("explicit"),
        "popularity": F.col("popularity"),
        "tempo": F.col("tempo"),
        "loudness": F.col("loudness"),
        **{c: F.col(c) for c in schemas.AUDIO_INT_COLUMNS},
    }


CLEAN_COLUMNS = [
    "title", "album", "lyrics", "duration_str", "duration_ms", "genre", "emotion", "musical_key",
    "time_signature", "release_date", "release_year", "explicit", "popularity", "tempo", "loudness",
    *schemas.AUDIO_INT_COLUMNS,
]


def clean_feed(decoded: DataFrame) -> DataFrame:
    """Trimmed text, parsed dates and durations, explicit flag; one row per record."""
    c = clean_columns()
    return decoded.select("file_name", "line_no", *[c[n].alias(n) for n in CLEAN_COLUMNS])


def explode_credits(decoded: DataFrame) -> DataFrame:
    """One row per credited artist of a record, with its 1-based position."""
    return decoded.select(
        "file_name", "line_no", F.posexplode(X.split_credits("artists")).alias("_pos", "artist_name")
    ).select("file_name", "line_no", (F.col("_pos") + 1).cast("int").alias("position"), "artist_name")


def key_artists(credits: DataFrame) -> DataFrame:
    """Credits with the match key of the artist name."""
    return credits.select("file_name", "line_no", "position", "artist_name",
                          X.match_key("artist_name").alias("name_key"))


def keyed_feed(decoded: DataFrame) -> DataFrame:
    """One row per record: cleaned fields, credits with their keys, album key and track identity.

    Credit keys are computed inside the record's row (`transform`), so the
    track fingerprint needs no grouping.
    """
    c = clean_columns()
    base = decoded.select(
        "file_name", "line_no",
        *[c[n].alias(n) for n in CLEAN_COLUMNS],
        X.split_credits("artists").alias("credits"),
    )
    keyed = base.select(
        "*",
        F.transform("credits", lambda n: X.match_key(n)).alias("credit_keys"),
        X.match_key("album").alias("_album_nk"),
        X.match_key(X.trim_to_null("title")).alias("_title_nk"),
    )
    track_key = X.track_key("_title_nk", "_album_nk", "release_date", "credit_keys")
    return keyed.select(
        "*",
        X.album_key("_album_nk", "release_date").alias("album_key"),
        track_key.alias("track_key"),
        X.sha256_hex(track_key).alias("track_hash"),
    ).drop("_album_nk", "_title_nk")


def keyed_credits(keyed: DataFrame) -> DataFrame:
    """Credits of keyed records: (file_name, line_no, position, artist_name, name_key, album_key, track_hash)."""
    z = F.arrays_zip(F.col("credits").alias("n"), F.col("credit_keys").alias("k"))
    return (keyed.select("file_name", "line_no", "album_key", "track_hash", F.posexplode(z).alias("_pos", "_c"))
            .select("file_name", "line_no", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_c.n").alias("artist_name"), F.col("_c.k").alias("name_key"),
                    "album_key", "track_hash"))


def key_albums(keyed: DataFrame) -> DataFrame:
    """(file_name, line_no, album_key) of keyed records."""
    return keyed.select("file_name", "line_no", "album_key")


def fingerprint_tracks(keyed: DataFrame) -> DataFrame:
    """(file_name, line_no, track_key, track_hash) of keyed records."""
    return keyed.select("file_name", "line_no", "track_key", "track_hash")


def feed_parse_report(decoded: DataFrame) -> DataFrame:
    """Per parsed field: values present, values parsed, values rejected."""
    c = clean_columns()
    agg = decoded.agg(
        F.count_if(X.trim_to_null("release_date").isNotNull()).alias("d_present"),
        F.count_if(c["release_date"].isNotNull()).alias("d_parsed"),
        F.count_if(X.trim_to_null("length").isNotNull()).alias("l_present"),
        F.count_if(c["duration_ms"].isNotNull()).alias("l_parsed"),
    )
    rows = F.expr("stack(2, 'release_date', d_present, d_parsed, 'length', l_present, l_parsed) "
                  "AS (field, present, parsed)")
    return (agg.select(rows)
            .select("field", "present", "parsed", (F.col("present") - F.col("parsed")).alias("rejected")))


def artist_key_collisions(credits_keyed: DataFrame) -> DataFrame:
    """Match keys under which two or more distinct spellings collapse."""
    order = F.struct("file_name", "line_no", "position")
    return (credits_keyed.groupBy("name_key")
            .agg(F.min_by("artist_name", order).alias("chosen_name"),
                 F.count_distinct("artist_name").alias("spellings"),
                 F.count(F.lit(1)).alias("credits"))
            .filter(F.col("spellings") >= 2)
            .select("name_key", "chosen_name", "spellings", "credits"))


def track_redeliveries(fingerprints: DataFrame) -> DataFrame:
    """Track hashes delivered in two or more records, with first and last positions."""
    order = record_order()
    return (fingerprints.groupBy("track_hash")
            .agg(F.count(F.lit(1)).alias("records"), F.min(order).alias("_first"), F.max(order).alias("_last"))
            .filter(F.col("records") >= 2)
            .select("track_hash", "records",
                    F.col("_first.file_name").alias("first_file_name"),
                    F.col("_first.line_no").alias("first_line_no"),
                    F.col("_last.file_name").alias("last_file_name"),
                    F.col("_last.line_no").alias("last_line_no")))
