"""Column expressions that clean and key raw feed values.

Every function maps Columns to a Column built from Spark's own functions, so
the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which trimming strips from both ends.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# A line is blank when every character is white space in Java's sense: space,
# tab, line and paragraph breaks and the other Unicode spaces, but not the
# no-break spaces.
_NOT_BLANK = r"[^\p{javaWhitespace}]"

# Strict ISO calendar date.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"

# Minutes and seconds around one colon, optional '+' signs, padding inside,
# and any trailing colons (empty trailing parts are dropped).
_DURATION = r"^\+?(\d+)[\x00-\x20]*:[\x00-\x20]*\+?(\d+)[\x00-\x20]*:*\z"

# What a match key keeps: ASCII lower-case letters, digits and Hangul.
_KEY_DROP = r"[^a-z0-9\p{IsHangul}]"

_ICU = "com.ibm.icu.text.Normalizer"
_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_to_null(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; an empty result becomes null."""
    return F.nullif(F.btrim(_col(c), F.lit(CONTROL_AND_SPACE)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null or for a string made only of white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike(_NOT_BLANK)


def parse_iso_date(c: Column | str) -> Column:
    """Trimmed value as a date when it is exactly yyyy-MM-dd and a real day."""
    t = trim_to_null(c)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_duration_ms(c: Column | str) -> Column:
    """`mm:ss` as milliseconds; null unless seconds < 60 and it fits an int."""
    t = trim_to_null(c)
    mm = F.regexp_extract(t, _DURATION, 1)
    ss = F.regexp_extract(t, _DURATION, 2)
    m, s = mm.try_cast("bigint"), ss.try_cast("bigint")
    total = F.try_multiply(F.try_add(F.try_multiply(m, F.lit(60)), s), F.lit(1000))
    ok = t.rlike(_DURATION) & (s < 60) & (total <= _INT_MAX)
    return F.when(ok, total.cast("int"))


def explicit_flag(c: Column | str) -> Column:
    """True exactly when the untrimmed value is 'yes' in any case."""
    return F.coalesce(F.lower(_col(c)) == F.lit("yes"), F.lit(False))


def split_credits(c: Column | str) -> Column:
    """Comma list to an array of trimmed, non-empty names, order and repeats kept."""
    c = _col(c)
    parts = F.transform(F.split(c, ","), lambda x: F.btrim(x, F.lit(CONTROL_AND_SPACE)))
    kept = F.filter(parts, lambda x: x != F.lit(""))
    return F.when(is_blank(c), F.array().cast("array<string>")).otherwise(kept)


def _icu(method: str, s: Column, compat: bool) -> Column:
    return F.call_function("reflect", F.lit(_ICU), F.lit(method), s, F.lit(compat))


def match_key(c: Column | str) -> Column:
    """Match key of an already trimmed name; null stays null and '' is a valid key.

    NFKC, lower case, NFD, drop combining marks, NFC, then keep only a-z, 0-9
    and Hangul. Full-width forms, ligatures, accents, case, spacing and
    punctuation therefore all collapse. ICU normalisation runs through
    `reflect`, so it stays on the JVM; project the key once and reuse the
    column, because `reflect` is not deterministic to the optimizer.
    """
    c = _col(c)
    folded = F.lower(_icu("compose", c, True))
    stripped = F.regexp_replace(_icu("decompose", folded, False), r"\p{M}", "")
    recomposed = _icu("compose", stripped, False)
    return F.when(c.isNotNull(), F.regexp_replace(recomposed, _KEY_DROP, ""))


def album_key(name_key: Column | str, release_date: Column | str) -> Column:
    """Album identity: name key, '|', ISO date or the word 'null'; null without a name."""
    d = F.coalesce(F.date_format(_col(release_date), "yyyy-MM-dd"), F.lit("null"))
    return F.when(_col(name_key).isNotNull(), F.concat(_col(name_key), F.lit("|"), d))


def track_key(title_key: Column | str, album_name_key: Column | str,
              release_date: Column | str, credit_keys: Column | str) -> Column:
    """Track natural key: title, album, date and sorted artist keys, bar-separated."""
    parts = [
        F.coalesce(_col(title_key), F.lit("")),
        F.coalesce(_col(album_name_key), F.lit("")),
        F.coalesce(F.date_format(_col(release_date), "yyyy-MM-dd"), F.lit("")),
        F.array_join(F.array_sort(_col(credit_keys)), ","),
    ]
    return F.concat_ws("|", *parts)


def sha256_hex(c: Column | str) -> Column:
    """SHA-256 of the UTF-8 bytes as 64 lower-case hex digits."""
    return F.sha2(_col(c), 256)
