"""Incremental merge of extracted feed entities into catalog tables.

* insert-only merges (artists, albums, both bridges): unseen keys are added
  with a `left_anti` join, existing rows are never touched;
* upserts (tracks, lyrics, audio features): every payload column of a key
  the feed carries is replaced, nulls included, while ids and creation times
  are kept; new keys get fresh ids.

Bridges are merged as one distinct union (one aggregate shuffle, combined
map-side), which also collapses pairs a bridge already holds twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.entities import TRACK_PAYLOAD, assign_ids, max_id, new_keys
from cadenza.sources.tables import staged


def new_artists(artist: DataFrame, extracted: DataFrame, load_time: datetime, last_id: int) -> DataFrame:
    """The feed's artists with match keys that `artist` lacks, with fresh ids after `last_id`."""
    fresh = assign_ids(new_keys(extracted, "name_key", artist, "name_key"), last_id)
    return fresh.select("id", "name", "name_key", F.lit(load_time).cast("timestamp").alias("created_at"))


def merge_artists(artist: DataFrame, extracted: DataFrame, load_time: datetime,
                  last_id: int | None = None) -> DataFrame:
    """Catalog artists plus the feed's unseen match keys, with fresh ids after `last_id`."""
    last_id = max_id(artist) if last_id is None else last_id
    return artist.select(*schemas.ARTIST.fieldNames()).unionByName(new_artists(artist, extracted, load_time, last_id))


def new_albums(album: DataFrame, extracted: DataFrame, load_time: datetime, last_id: int) -> DataFrame:
    """The feed's albums with album keys that `album` lacks, with fresh ids after `last_id`."""
    fresh = assign_ids(new_keys(extracted, "album_key", album, "album_key"), last_id)
    return fresh.select("id", "name", "release_date", "album_key", "release_year",
                        F.lit(load_time).cast("timestamp").alias("created_at"))


def merge_albums(album: DataFrame, extracted: DataFrame, load_time: datetime,
                 last_id: int | None = None) -> DataFrame:
    """Catalog albums plus the feed's unseen album keys; existing albums are never renamed."""
    last_id = max_id(album) if last_id is None else last_id
    return album.select(*schemas.ALBUM.fieldNames()).unionByName(new_albums(album, extracted, load_time, last_id))


def _add_pairs(bridge: DataFrame, pairs: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct union of the bridge and the resolved pairs: one aggregate shuffle."""
    return bridge.select(*cols).unionByName(pairs.select(*cols).dropna()).distinct()


def album_pairs(links: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """(album_id, artist_id) of the feed's (album_key, name_key) links."""
    return (links.join(albums.select("album_key", F.col("id").alias("album_id")), "album_key", "inner")
            .join(artists.select("name_key", F.col("id").alias("artist_id")), "name_key", "inner")
            .select("album_id", "artist_id"))


def merge_album_artists(album_artist: DataFrame, links: DataFrame, albums: DataFrame,
                        artists: DataFrame) -> DataFrame:
    """The bridge plus the feed's (album_key, name_key) links resolved to ids."""
    return _add_pairs(album_artist, album_pairs(links, albums, artists), ["album_id", "artist_id"])


def track_pairs(links: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """(track_id, artist_id) of the feed's (track_hash, name_key) links."""
    return (links.join(tracks.select("track_hash", F.col("id").alias("track_id")), "track_hash", "inner")
            .join(artists.select("name_key", F.col("id").alias("artist_id")), "name_key", "inner")
            .select("track_id", "artist_id"))


def merge_track_artists(track_artist: DataFrame, links: DataFrame, tracks: DataFrame,
                        artists: DataFrame) -> DataFrame:
    """The bridge plus the feed's (track_hash, name_key) links resolved to ids."""
    return _add_pairs(track_artist, track_pairs(links, tracks, artists), ["track_id", "artist_id"])


def upsert_tracks(track: DataFrame, extracted: DataFrame, albums: DataFrame, load_time: datetime,
                  last_id: int | None = None) -> DataFrame:
    """Tracks with the feed's latest values; ids and created_at of existing tracks kept."""
    last_id = max_id(track) if last_id is None else last_id
    feed = (extracted.join(albums.select("album_key", F.col("id").alias("album_id")), "album_key", "left")
            .withColumn("_in_feed", F.lit(True)))
    fresh_ids = assign_ids(new_keys(extracted.select("track_hash", "first_seen"), "track_hash",
                                    track, "track_hash"), last_id)
    feed = feed.join(fresh_ids.select("track_hash", F.col("id").alias("_new_id")), "track_hash", "left")
    old = track.select(*schemas.TRACK.fieldNames()).withColumn("_in_catalog", F.lit(True))
    payload = [c for c in TRACK_PAYLOAD if c != "album_key"] + ["album_id"]
    o, f = old.alias("o"), feed.alias("f")
    joined = o.join(f, F.col("o.track_hash") == F.col("f.track_hash"), "full_outer")
    in_feed = F.col("f._in_feed").isNotNull()
    cols = [
        F.coalesce(F.col("o.id"), F.col("f._new_id")).alias("id"),
        F.coalesce(F.col("o.track_hash"), F.col("f.track_hash")).alias("track_hash"),
    ]
    for c in payload:
        cols.append(F.when(in_feed, F.col(f"f.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    cols.append(F.coalesce(F.col("o.created_at"), F.lit(load_time).cast("timestamp")).alias("created_at"))
    return joined.select(*cols).select(*schemas.TRACK.fieldNames())


def track_ids(track: DataFrame, extracted: DataFrame, last_id: int | None = None) -> DataFrame:
    """(track_hash, id) of all tracks after the merge: existing ids, then fresh ones."""
    last_id = max_id(track) if last_id is None else last_id
    fresh = assign_ids(new_keys(extracted.select("track_hash", "first_seen"), "track_hash", track, "track_hash"), last_id)
    return track.select("track_hash", "id").unionByName(fresh.select("track_hash", "id"))


def _replace_by_track(existing: DataFrame, feed_rows: DataFrame, columns: list[str]) -> DataFrame:
    kept = existing.select(*columns).join(feed_rows.select("track_id"), "track_id", "left_anti")
    return kept.unionByName(feed_rows.select(*columns))


def upsert_lyrics(lyrics: DataFrame, extracted: DataFrame, tracks: DataFrame) -> DataFrame:
    """Lyrics replaced by the feed's latest non-blank lyrics; others kept."""
    rows = extracted.join(tracks.select("track_hash", F.col("id").alias("track_id")), "track_hash", "inner")
    return _replace_by_track(lyrics, rows, schemas.TRACK_LYRICS.fieldNames())


def upsert_audio(audio: DataFrame, extracted: DataFrame, tracks: DataFrame) -> DataFrame:
    """Audio features of every feed track replaced as a whole; others kept."""
    rows = extracted.join(tracks.select("track_hash", F.col("id").alias("track_id")), "track_hash", "inner")
    return _replace_by_track(audio, rows, schemas.AUDIO_FEATURE.fieldNames())


# ---- integrity ------------------------------------------------------------

def _any(conds: list) -> object:
    out = None
    for c in conds:
        out = c if out is None else out | c
    return out


def _key_text(cols: list[str]):
    """Exact text form of a (possibly composite) key, for grouping keys of all tables together."""
    return F.concat_ws("\u0001", *[F.col(c).cast("string") for c in cols])


def _row_rules(name: str) -> dict[str, object]:
    """Row-level rules of a table: null key part, missing required value, over-long text."""
    rules = {
        "primary_key": _any([F.col(c).isNull() for c in schemas.PRIMARY_KEYS[name]]),
        "not_null": _any([F.col(c).isNull() for c in schemas.NOT_NULL[name]]),
    }
    limits = schemas.MAX_LENGTHS.get(name)
    if limits:
        over = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()]
        if name == "track":
            over.append(F.coalesce(F.length("track_hash") != schemas.TRACK_HASH_LENGTH, F.lit(False)))
        rules["length"] = _any(over)
    return rules


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_constraints(catalog: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for every declared rule of the catalog tables present.

    Rules: primary_key (null or shared key), not_null, length (bounded text
    columns), unique_key (natural keys), foreign_key (references without a
    parent row). All tables are checked together in three aggregations over
    a long format, each combined map-side before its shuffle:

    1. row rules: one (table, rule, flag) row per row and rule;
    2. shared keys: (table, rule, key text) counted, keys seen twice summed;
    3. references: child references and parent ids grouped by (parent, id);
       an id without a parent row makes its child rows orphans. A row whose
       two references are both orphans is found with a join on the (small)
       orphan ids and counted once.
    """
    tables = {n: df for n, df in catalog.items() if n in schemas.PRIMARY_KEYS}
    flags, keys, refs, parents = [], [], [], []
    for name, df in tables.items():
        rules = _row_rules(name)
        pairs = ", ".join(f"'{r}', CAST(`{r}` AS INT)" for r in rules)
        flags.append(df.select(*[c.alias(r) for r, c in rules.items()])
                     .select(F.lit(name).alias("table_name"),
                             F.expr(f"stack({len(rules)}, {pairs}) AS (rule, v)")))
        key_sets = [("primary_key", schemas.PRIMARY_KEYS[name])]
        if name in schemas.UNIQUE_KEYS:
            key_sets.append(("unique_key", [schemas.UNIQUE_KEYS[name]]))
        for rule, cols in key_sets:
            keys.append(df.filter(~_any([F.col(c).isNull() for c in cols]))
                        .select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                                _key_text(cols).alias("k")))
        for col, parent in schemas.FOREIGN_KEYS.get(name, []):
            if parent in tables:
                refs.append((name, col, parent))
    for parent in sorted({p for _, _, p in refs}):
        parents.append(tables[parent].select(F.lit(parent).alias("parent"), F.col("id").alias("id"),
                                             F.lit(1).alias("is_parent"), F.lit(None).cast("string").alias("ref")))

    row_counts = _union(flags).groupBy("table_name", "rule").agg(F.sum("v").cast("bigint").alias("violations"))
    shared = (_union(keys).groupBy("table_name", "rule", "k").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1).groupBy("table_name", "rule").agg(F.sum("n").alias("violations")))
    parts = [row_counts, shared]
    spark = next(iter(tables.values())).sparkSession
    if refs:
        ref_rows = [tables[t].filter(F.col(c).isNotNull())
                    .select(F.lit(p).alias("parent"), F.col(c).alias("id"), F.lit(0).alias("is_parent"),
                            F.lit(f"{t}.{c}").alias("ref"))
                    for t, c, p in refs]
        grouped = (_union(ref_rows + parents).groupBy("parent", "id")
                   .agg(F.max("is_parent").alias("has"),
                        *[F.count_if(F.col("ref") == F.lit(f"{t}.{c}")).alias(f"{t}.{c}") for t, c, _ in refs]))
        orphans = grouped.filter(F.col("has") == 0)
        per_ref = orphans.agg(*[F.coalesce(F.sum(F.col(f"`{t}.{c}`")), F.lit(0)).alias(f"{t}.{c}")
                                for t, c, _ in refs]).first()
        fk_counts: dict[str, int] = {}
        for t, c, _ in refs:
            fk_counts[t] = fk_counts.get(t, 0) + int(per_ref[f"{t}.{c}"])
        for t in {t for t, _, _ in refs}:
            pair = [(c, p) for tt, c, p in refs if tt == t]
            if len(pair) == 2 and fk_counts[t] > 0:
                (c1, p1), (c2, p2) = pair
                o1 = orphans.filter(F.col("parent") == p1).select(F.col("id").alias(c1))
                o2 = orphans.filter(F.col("parent") == p2).select(F.col("id").alias(c2))
                both = tables[t].join(o1, c1, "inner").join(o2, c2, "inner").count()
                fk_counts[t] -= both
        parts.append(spark.createDataFrame([(t, "foreign_key", n) for t, n in fk_counts.items()],
                                           "table_name string, rule string, violations bigint"))
    result = _union([p.select("table_name", "rule", F.col("violations").cast("bigint")) for p in parts])
    # Every (table, rule) pair appears, with 0 when nothing broke it.
    expected = [(t, r) for t in tables for r in
                ["primary_key", "not_null", *(["length"] if t in schemas.MAX_LENGTHS else []),
                 *(["unique_key"] if t in schemas.UNIQUE_KEYS else []),
                 *(["foreign_key"] if any(tt == t for tt, _, _ in refs) else [])]]
    frame = spark.createDataFrame(expected, "table_name string, rule string")
    summed = result.groupBy("table_name", "rule").agg(F.sum("violations").alias("violations"))
    return frame.join(summed, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def _rules(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Every (table, rule) that applies among the given tables."""
    return [(t, r) for t in tables for r in
            ["primary_key", "not_null", *(["length"] if t in schemas.MAX_LENGTHS else []),
             *(["unique_key"] if t in schemas.UNIQUE_KEYS else []),
             *(["foreign_key"] if any(p in tables for _, p in schemas.FOREIGN_KEYS.get(t, [])) else [])]]


def check_changes(catalog: dict[str, DataFrame], changed: dict[str, DataFrame],
                  removed: dict[str, DataFrame] | None = None) -> DataFrame:
    """What `check_constraints` finds in a catalog that broke no rule before a change.

    `changed` holds the rows of each table that are new or written anew, `removed` the ids that
    parent tables lost (one column, `id`). Only these meet the other tables: no join moves an
    unchanged table as long as the changes are small enough to be broadcast.
    """
    tables = {n: df for n, df in catalog.items() if n in schemas.PRIMARY_KEYS}
    changed = {n: df for n, df in changed.items() if n in tables}
    spark = next(iter(tables.values())).sparkSession
    expected = _rules(tables)

    def fact(kind: str, table: str, rule: str, *columns: str) -> Column:
        """What a row says about a rule, as (kind, text); null if one of the columns is."""
        text = F.concat_ws("\u0001", F.lit(table), F.lit(rule), *[F.col(c).cast("string") for c in columns])
        value = F.struct(F.lit(kind).alias("kind"), text.alias("k"))
        return F.when(~_any([F.col(c).isNull() for c in columns]), value) if columns else value

    def keys(name: str) -> list[Column]:
        unique = [fact("key", name, "unique_key", schemas.UNIQUE_KEYS[name])] if name in schemas.UNIQUE_KEYS else []
        return [fact("key", name, "primary_key", *schemas.PRIMARY_KEYS[name]), *unique]

    def said(df: DataFrame, facts: list[Column]) -> DataFrame:
        return df.select(F.inline(F.array_compact(F.array(*facts))))

    # One scan for each table: broken rows, keys, and the parents' keys that rows refer to.
    asked = []
    for name, rows in changed.items():
        broken = [F.when(bad, fact("broken", name, rule)) for rule, bad in _row_rules(name).items()]
        parents = [F.when(F.col(c).isNotNull(), fact("parent", p, "primary_key", c))
                   for c, p in schemas.FOREIGN_KEYS.get(name, []) if p in tables]
        asked.append(said(rows, [*broken, *keys(name), *parents]))
    asked += [said(ids, [fact("parent", p, "primary_key", "id")]) for p, ids in (removed or {}).items() if p in tables]
    if not asked:
        return spark.createDataFrame([(*rule, 0) for rule in expected], "table_name string, rule string, violations long")
    # Stored first, so that its size is known and a small one is broadcast to the tables' scans.
    wanted = staged(_union(asked).groupBy("k").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("broken", "key", "parent")]),
                    "asked-keys")
    parents = {p for name in changed for _, p in schemas.FOREIGN_KEYS.get(name, [])}
    looked_at = [n for n in tables if n in {*changed, *parents, *(removed or {})}]
    held = _union([said(tables[n], keys(n)).select("k") for n in looked_at]).join(wanted.select("k"), "k", "left_semi")
    met = wanted.join(held.groupBy("k").agg(F.count("*").alias("held")), "k", "left").na.fill(0, ["held"])
    part = F.split("k", "\u0001")
    broken = F.col("broken") + F.when((F.col("key") > 0) & (F.col("held") > 1), F.col("held")).otherwise(0)
    lost = (F.col("parent") > 0) & (F.col("held") == 0)
    faults = staged(met.select(part[0].alias("t"), part[1].alias("r"), F.get(part, F.lit(2)).try_cast("long").alias("id"),
                               broken.alias("n"), lost.alias("lost")).where("n > 0 OR lost"), "faults")
    found = {(r.t, r.r): r for r in faults.groupBy("t", "r").agg(F.sum("n").alias("n"), F.bool_or("lost").alias("lost")).collect()}
    counts = {rule: found[rule].n if rule in found else 0 for rule in expected}

    # Children are looked at only if a parent is missing, which a sound merge never causes.
    missing, orphans = {t for (t, _), r in found.items() if r.lost}, []
    for name in tables:
        refs = [(c, p) for c, p in schemas.FOREIGN_KEYS.get(name, []) if p in missing]
        rows, orphan = tables[name], F.lit(False)
        for c, p in refs:
            gone = faults.where((F.col("t") == p) & F.col("lost")).select(F.col("id").alias(c), F.lit(True).alias(f"_{c}"))
            rows, orphan = rows.join(gone, c, "left"), orphan | F.col(f"_{c}").isNotNull()
        if refs:
            orphans.append(rows.where(orphan).select(F.lit(name).alias("t")))
    for r in _union(orphans).groupBy("t").count().collect() if orphans else []:
        counts[r["t"], "foreign_key"] += r["count"]
    return spark.createDataFrame([(*rule, n) for rule, n in counts.items()], "table_name string, rule string, violations long")


# ---- audit ------------------------------------------------------------------

def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of every table, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
             for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.t: r.n for r in union.collect()}


def change_summary(name: str, before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """(table_name, added_rows, changed_rows, removed_rows, unchanged_rows) between two states.

    Rows are matched on `key`; a matched row is changed when any other column
    differs (null-safe, exact). Each side is compared on its distinct rows,
    so a row a table holds twice (which its key forbids) counts once. One
    full outer join per table.
    """
    values = [c for c in after.columns if c not in key]
    b = (before.select(*key, *values).distinct()
         .select(*key, *[F.col(c).alias(f"_b_{c}") for c in values]).withColumn("_in_b", F.lit(True)))
    a = (after.select(*key, *values).distinct()
         .select(*key, *[F.col(c).alias(f"_a_{c}") for c in values]).withColumn("_in_a", F.lit(True)))
    j = b.join(a, key, "full_outer")
    same = None
    for c in values:
        eq = F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
        same = eq if same is None else same & eq
    same = F.lit(True) if same is None else same
    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
    return j.agg(
        F.count_if(in_a & ~in_b).alias("added_rows"),
        F.count_if(in_a & in_b & ~same).alias("changed_rows"),
        F.count_if(in_b & ~in_a).alias("removed_rows"),
        F.count_if(in_a & in_b & same).alias("unchanged_rows"),
    ).select(F.lit(name).alias("table_name"), "added_rows", "changed_rows", "removed_rows", "unchanged_rows")


# ---- deletes ----------------------------------------------------------------

def delete_artist(catalog: dict[str, DataFrame], artist_id: int) -> dict[str, DataFrame]:
    """Remove an artist and its album and track credits (and its summary rows)."""
    out = dict(catalog)
    out["artist"] = catalog["artist"].filter(F.col("id") != F.lit(artist_id))
    for bridge in ("album_artist", "track_artist", "artist_album_count_year"):
        if bridge in catalog:
            out[bridge] = catalog[bridge].filter(F.col("artist_id") != F.lit(artist_id))
    return out


def delete_album(catalog: dict[str, DataFrame], album_id: int) -> dict[str, DataFrame]:
    """Remove an album and its credits; its tracks stay with a null album_id."""
    out = dict(catalog)
    out["album"] = catalog["album"].filter(F.col("id") != F.lit(album_id))
    out["album_artist"] = catalog["album_artist"].filter(F.col("album_id") != F.lit(album_id))
    t = catalog["track"]
    out["track"] = t.withColumn(
        "album_id", F.when(F.col("album_id") == F.lit(album_id), F.lit(None).cast("bigint"))
        .otherwise(F.col("album_id"))).select(*t.columns)
    return out


def delete_track(catalog: dict[str, DataFrame], track_id: int) -> dict[str, DataFrame]:
    """Remove a track and every row that references it."""
    out = dict(catalog)
    out["track"] = catalog["track"].filter(F.col("id") != F.lit(track_id))
    for child in ("track_artist", "track_lyrics", "audio_feature", "like_counter", "like_event"):
        if child in catalog:
            out[child] = catalog[child].filter(F.col("track_id") != F.lit(track_id))
    return out
