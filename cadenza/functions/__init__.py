"""Column-level helpers: trimming, parsing and keying of raw values."""

from cadenza.functions.text import (
    album_key,
    explicit_flag,
    is_blank,
    match_key,
    parse_duration_ms,
    parse_iso_date,
    sha256_hex,
    split_credits,
    track_key,
    trim_to_null,
)

__all__ = [
    "album_key", "explicit_flag", "is_blank", "match_key", "parse_duration_ms", "parse_iso_date",
    "sha256_hex", "split_credits", "track_key", "trim_to_null",
]
