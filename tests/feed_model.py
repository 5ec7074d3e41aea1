"""A plain-Python model of feed cleaning, keying, extraction and merging.

It processes small tables row by row, rule by rule, so the Spark jobs can be
compared with an independent, obviously-correct implementation.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import unicodedata

import pyarrow.parquet as pq
import regex

CTRL = "".join(chr(i) for i in range(0x21))
_NOT_JAVA_SPACE = {"\u00a0", "\u2007", "\u202f"}
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|[+-]?[0-9]+(\.[0-9]*)?")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_DIGITS = re.compile(r"\+?[0-9]+")

STRING_FIELDS = [("Artist(s)", "artists"), ("song", "song"), ("text", "text"), ("Length", "length"),
                 ("emotion", "emotion"), ("Genre", "genre"), ("Album", "album"),
                 ("Release Date", "release_date"), ("Key", "musical_key"),
                 ("Time signature", "time_signature"), ("Explicit", "explicit")]
DOUBLE_FIELDS = [("Tempo", "tempo"), ("Loudness (db)", "loudness")]
INT_FIELDS = [("Popularity", "popularity"), ("Energy", "energy"), ("Danceability", "danceability"),
              ("Positiveness", "positiveness"), ("Speechiness", "speechiness"), ("Liveness", "liveness"),
              ("Acousticness", "acousticness"), ("Instrumentalness", "instrumentalness")]
AUDIO = ["tempo", "loudness", "energy", "danceability", "positiveness", "speechiness", "liveness",
         "acousticness", "instrumentalness", "musical_key", "time_signature"]


def java_space(ch: str) -> bool:
    if ch in _NOT_JAVA_SPACE:
        return False
    if unicodedata.category(ch) in ("Zs", "Zl", "Zp"):
        return True
    return ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"


def blank(s) -> bool:
    return s is None or all(java_space(c) for c in s)


def trim(s):
    if s is None:
        return None
    t = s.strip(CTRL)
    return t or None


def key(s):
    if s is None:
        return None
    r = unicodedata.normalize("NFKC", s).lower()
    r = unicodedata.normalize("NFD", r)
    r = "".join(c for c in r if not unicodedata.category(c).startswith("M"))
    r = unicodedata.normalize("NFC", r)
    return regex.sub(r"[^a-z0-9\p{Hangul}]", "", r)


def _text(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


class Malformed(ValueError):
    pass


def decode(line: str) -> dict:
    try:
        obj = json.loads(line, parse_float=lambda x: ("num", x), parse_int=lambda x: ("num", x))
    except json.JSONDecodeError as e:
        raise Malformed(line) from e
    if not isinstance(obj, dict):
        raise Malformed(line)

    def raw(name):
        v = obj.get(name)
        if isinstance(v, tuple):
            return v[1]
        return _text(v)

    out = {c: raw(j) for j, c in STRING_FIELDS}
    for j, c in INT_FIELDS:
        t = trim(raw(j))
        if t is None:
            out[c] = None
        elif _INT.fullmatch(t) and -2**31 <= int(t) < 2**31:
            out[c] = int(t)
        else:
            raise Malformed(line)
    for j, c in DOUBLE_FIELDS:
        t = trim(raw(j))
        if t is None:
            out[c] = None
        elif _NUM.fullmatch(t):
            out[c] = float(t)
        else:
            raise Malformed(line)
    return out


def parse_date(s):
    t = trim(s)
    if t is None or not _DATE.fullmatch(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def parse_duration(s):
    t = trim(s)
    if t is None:
        return None
    parts = t.split(":")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) != 2:
        return None
    a, b = (p.strip(CTRL) for p in parts)
    if not (_DIGITS.fullmatch(a) and _DIGITS.fullmatch(b)):
        return None
    mm, ss = int(a.lstrip("+")), int(b.lstrip("+"))
    if ss >= 60:
        return None
    total = (mm * 60 + ss) * 1000
    return total if total <= 2**31 - 1 else None


def credits(artists) -> list[str]:
    if blank(artists):
        return []
    return [t for t in (p.strip(CTRL) for p in artists.split(",")) if t]


def clean(d: dict) -> dict:
    rd = parse_date(d["release_date"])
    out = {
        "title": trim(d["song"]) or "",
        "album": trim(d["album"]),
        "lyrics": trim(d["text"]),
        "duration_str": trim(d["length"]),
        "duration_ms": parse_duration(d["length"]),
        "genre": trim(d["genre"]),
        "emotion": trim(d["emotion"]),
        "musical_key": trim(d["musical_key"]),
        "time_signature": trim(d["time_signature"]),
        "release_date": rd,
        "release_year": rd.year if rd else None,
        "explicit": d["explicit"] is not None and d["explicit"].lower() == "yes",
    }
    for c in ["popularity", "tempo", "loudness", "energy", "danceability", "positiveness", "speechiness",
              "liveness", "acousticness", "instrumentalness"]:
        out[c] = d[c]
    return out


def load(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


class Feed:
    """Every record of a feed, keyed, in input order."""

    def __init__(self, lines: list[dict]):
        rows = [r for r in lines if not blank(r["line"])]
        rows.sort(key=lambda r: (r["file_name"].encode("utf-8"), r["line_no"]))
        self.records = []
        for r in rows:
            d = decode(r["line"])
            c = clean(d)
            names = credits(d["artists"])
            keys = [key(n) for n in names]
            album_nk = key(c["album"])
            album_key = None if album_nk is None else album_nk + "|" + (
                c["release_date"].isoformat() if c["release_date"] else "null")
            track_key = "|".join([key(trim(d["song"])) or "", album_nk or "",
                                  c["release_date"].isoformat() if c["release_date"] else "",
                                  ",".join(sorted(keys))])
            self.records.append({
                "file_name": r["file_name"], "line_no": r["line_no"], "decoded": d, "clean": c,
                "credits": names, "keys": keys, "album_key": album_key, "track_key": track_key,
                "track_hash": hashlib.sha256(track_key.encode("utf-8")).hexdigest(),
            })

    def artists(self) -> dict[str, str]:
        out: dict[str, str] = {}
        for r in self.records:
            for n, k in zip(r["credits"], r["keys"]):
                out.setdefault(k, n)
        return out

    def albums(self) -> dict[str, dict]:
        out: dict[str, dict] = {}
        for r in self.records:
            if r["album_key"] is not None and r["album_key"] not in out:
                c = r["clean"]
                out[r["album_key"]] = {"name": c["album"], "release_date": c["release_date"],
                                       "release_year": c["release_year"]}
        return out

    def tracks(self) -> dict[str, dict]:
        out: dict[str, dict] = {}
        for r in self.records:
            c = r["clean"]
            out.pop(r["track_hash"], None)
            out[r["track_hash"]] = {
                "title": c["title"], "duration_ms": c["duration_ms"], "duration_str": c["duration_str"],
                "genre": c["genre"], "emotion": c["emotion"], "explicit": c["explicit"],
                "popularity": c["popularity"], "album_key": r["album_key"],
            }
        return out

    def track_first_seen(self) -> list[str]:
        seen: dict[str, None] = {}
        for r in self.records:
            seen.setdefault(r["track_hash"], None)
        return list(seen)

    def album_links(self) -> set[tuple[str, str]]:
        return {(r["album_key"], k) for r in self.records if r["album_key"] is not None for k in r["keys"]}

    def track_links(self) -> set[tuple[str, str]]:
        return {(r["track_hash"], k) for r in self.records for k in r["keys"]}

    def lyrics(self) -> dict[str, str]:
        out = {}
        for r in self.records:
            if r["clean"]["lyrics"] is not None:
                out[r["track_hash"]] = r["clean"]["lyrics"]
        return out

    def audio(self) -> dict[str, dict]:
        return {r["track_hash"]: {c: r["clean"][c] for c in AUDIO} for r in self.records}


def merge(feed: Feed, cat: dict[str, list[dict]], load_time: dt.datetime) -> dict[str, list[dict]]:
    """The catalog after merging the feed into `cat` (lists of row dicts)."""
    artist = [dict(r) for r in cat["artist"]]
    by_name_key = {r["name_key"]: r["id"] for r in artist}
    next_id = max([r["id"] for r in artist], default=0)
    for k, n in feed.artists().items():
        if k not in by_name_key:
            next_id += 1
            by_name_key[k] = next_id
            artist.append({"id": next_id, "name": n, "name_key": k, "created_at": load_time})
    album = [dict(r) for r in cat["album"]]
    by_album_key = {r["album_key"]: r["id"] for r in album}
    next_id = max([r["id"] for r in album], default=0)
    for k, a in feed.albums().items():
        if k not in by_album_key:
            next_id += 1
            by_album_key[k] = next_id
            album.append({"id": next_id, "name": a["name"], "release_date": a["release_date"],
                          "album_key": k, "release_year": a["release_year"], "created_at": load_time})
    album_artist = {(r["album_id"], r["artist_id"]) for r in cat["album_artist"]}
    album_artist |= {(by_album_key[a], by_name_key[k]) for a, k in feed.album_links()}
    track = {r["track_hash"]: dict(r) for r in cat["track"]}
    next_id = max([r["id"] for r in cat["track"]], default=0)
    feed_tracks = feed.tracks()
    for h in feed.track_first_seen():
        t = feed_tracks[h]
        payload = {k: v for k, v in t.items() if k != "album_key"}
        payload["album_id"] = None if t["album_key"] is None else by_album_key[t["album_key"]]
        if h in track:
            track[h].update(payload)
        else:
            next_id += 1
            track[h] = {"id": next_id, "track_hash": h, **payload, "created_at": load_time}
    by_hash = {h: r["id"] for h, r in track.items()}
    track_artist = {(r["track_id"], r["artist_id"]) for r in cat["track_artist"]}
    track_artist |= {(by_hash[h], by_name_key[k]) for h, k in feed.track_links()}
    lyrics = {r["track_id"]: r["lyrics"] for r in cat["track_lyrics"]}
    for h, text in feed.lyrics().items():
        lyrics[by_hash[h]] = text
    audio = {r["track_id"]: {c: r[c] for c in AUDIO} for r in cat["audio_feature"]}
    for h, feats in feed.audio().items():
        audio[by_hash[h]] = feats
    year_of = {r["id"]: r["release_year"] for r in album}
    summary: dict[tuple, int] = {}
    for a, ar in album_artist:
        y = year_of[a]
        if y is not None:
            summary[(y, ar)] = summary.get((y, ar), 0) + 1
    return {
        "artist": artist, "album": album,
        "album_artist": [{"album_id": a, "artist_id": b} for a, b in album_artist],
        "track": list(track.values()),
        "track_artist": [{"track_id": a, "artist_id": b} for a, b in track_artist],
        "track_lyrics": [{"track_id": k, "lyrics": v} for k, v in lyrics.items()],
        "audio_feature": [{"track_id": k, **v} for k, v in audio.items()],
        "artist_album_count_year": [{"release_year": y, "artist_id": a, "album_count": n}
                                    for (y, a), n in summary.items()],
    }
