"""Catalog ingest: load or merge a raw track feed into a versioned catalog.

The whole load is one job:

1. decode, validate, clean and key every feed record in one narrow pass and
   stage the keyed records as Parquet under the shared work folder (a
   malformed line fails the job here, before any catalog table is written);
2. extract artists, albums, tracks, links, lyrics and audio features with
   one aggregation each over the staged records;
3. merge them into the base catalog (insert-only or upsert), giving new
   keys dense ids after the largest existing id in first-seen order;
4. rebuild the yearly album summary from the merged tables;
5. check every declared constraint and refuse to publish on a violation;
6. publish all eight tables as one new version.

Each merged table is written into the unpublished version folder and read
back for the steps that need it, so nothing is computed twice and lineage
stays short. Because first-seen order and last-wins rules only depend on
(file_name, line_no), cutting the feed into consecutive batches and merging
them one after another gives the same catalog as one load.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators import albums as A
from cadenza.operators import entities as E
from cadenza.operators import feed as FD
from cadenza.operators import merge as M
from cadenza.plans.feed import stage_keyed_feed
from cadenza.session import work_dir
from cadenza.sources import catalog_store
from cadenza.sources.tables import empty_catalog, read_feed_lines, read_source_catalog, staged

DEFAULT_LOAD_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)
CATALOG_INPUT_TABLES = ["artist", "album", "album_artist", "track", "track_artist", "track_lyrics",
                        "audio_feature"]


class ConstraintViolation(RuntimeError):
    """A merged catalog broke a declared constraint; nothing was published."""


@dataclass
class IngestResult:
    manifest: catalog_store.Manifest
    tables: dict[str, DataFrame]


def at_once(tasks: dict[str, Callable], most: int = 8) -> dict:
    """The results of several jobs, of which up to `most` run at the same time."""
    with ThreadPoolExecutor(max_workers=most) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def merge_feed(keyed: DataFrame, builder: catalog_store.VersionBuilder, load_time: datetime) -> dict[str, DataFrame]:
    """Merge staged keyed records into the catalog that `builder` holds.

    Only the parts of a table that the records' keys fall into are read and, where rows change,
    written anew; new artists, albums and credits are added beside what is there. Tables are
    written in three waves that follow their dependencies, those of one wave as concurrent jobs.
    """
    credits = FD.keyed_credits(keyed)
    unknown = {n: builder.read(n) for n in ("artist", "album", "track") if n not in builder.last_ids}
    before = at_once({"last": lambda: E.max_ids(unknown) if unknown else {}, "parts": lambda: _feed_parts(keyed, builder)})
    last, parts = builder.last_ids | before["last"], before["parts"]

    def artists() -> DataFrame:
        old = builder.read_parts("artist", parts["artist"])
        return old.unionByName(builder.add_rows("artist", M.new_artists(old, E.extract_artists(credits), load_time, last["artist"])))

    def albums() -> DataFrame:
        old = builder.read_parts("album", parts["album"])
        return old.unionByName(builder.add_rows("album", M.new_albums(old, E.extract_albums(keyed), load_time, last["album"])))

    known = at_once({"artist": artists, "album": albums})

    def tracks() -> DataFrame:
        rows = M.upsert_tracks(builder.read_parts("track", parts["track"]), E.extract_tracks(keyed), known["album"],
                               load_time, last["track"])
        builder.replace_parts("track", rows, parts["track"])
        return builder.read_parts("track", parts["track"])

    def album_credits() -> None:
        pairs = staged(M.album_pairs(E.link_album_artists(credits), known["album"], known["artist"]).distinct(), "credits")
        old = builder.read_parts("album_artist", builder.parts_of("album_artist", pairs))
        added = builder.add_rows("album_artist", pairs.join(old, pairs.columns, "left_anti"))
        summary = "artist_album_count_year"
        if summary not in builder.paths:
            builder.put(summary, A.album_counts_by_year(builder.read("album"), builder.read("album_artist")))
            return
        gained = A.album_counts_by_year(known["album"], added)
        years = builder.parts_of(summary, gained)
        both = builder.read_parts(summary, years).unionByName(gained)
        builder.replace_parts(summary, both.groupBy("release_year", "artist_id").agg(F.sum("album_count").alias("album_count")), years)

    known |= at_once({"track": tracks, "album_artist": album_credits})
    by_track = known["track"].select("track_hash", F.col("id").alias("track_id")).join(
        keyed.groupBy("track_hash").agg(F.bool_or(F.col("lyrics").isNotNull()).alias("sung")), "track_hash")
    touched = by_track.agg(*[F.collect_set(F.when(F.col("sung") | (n != "track_lyrics"), builder.part(n))).alias(n)
                             for n in ("track_artist", "track_lyrics", "audio_feature")]).first()
    parts |= {n: set(map(str, found)) for n, found in touched.asDict().items()}

    def track_credits() -> None:
        pairs = M.track_pairs(E.link_track_artists(credits), known["track"], known["artist"]).distinct()
        builder.add_rows("track_artist", pairs.join(builder.read_parts("track_artist", parts["track_artist"]), pairs.columns, "left_anti"))

    def replace(name: str, merge: Callable, extracted: DataFrame) -> None:
        builder.replace_parts(name, merge(builder.read_parts(name, parts[name]), extracted, known["track"]), parts[name])

    done = at_once({
        "track_artist": track_credits,
        "track_lyrics": lambda: replace("track_lyrics", M.upsert_lyrics, E.extract_lyrics(keyed)),
        "audio_feature": lambda: replace("audio_feature", M.upsert_audio, E.extract_audio(keyed)),
        "last": lambda: E.max_ids({n: known[n] for n in ("artist", "album", "track")}),
    })
    builder.last_ids |= {n: max(last[n], top) for n, top in done["last"].items()}
    return {n: builder.read(n) for n in schemas.INGEST_TABLES}


def _feed_parts(keyed: DataFrame, builder: catalog_store.VersionBuilder) -> dict[str, set[str]]:
    """The parts of the artist, album and track tables that the records' keys fall into."""
    keys = keyed.select("track_hash", "album_key", F.explode_outer("credit_keys").alias("name_key"))
    columns = {"artist": "name_key", "album": "album_key", "track": "track_hash"}
    found = keys.agg(*[F.collect_set(F.when(F.col(c).isNotNull(), builder.part(n))).alias(n) for n, c in columns.items()]).first()
    return {n: set(map(str, parts)) for n, parts in found.asDict().items()}


def _fed_rows(keyed: DataFrame, builder: catalog_store.VersionBuilder) -> dict[str, DataFrame]:
    """The rows of each table that the records brought or may have changed.

    A part is written as a whole, so most rows in it are copies of rows that were checked before.
    """
    rows = {n: builder.written(n) for n in schemas.INGEST_TABLES}
    rows["track"] = staged(rows["track"].join(keyed.select("track_hash").distinct(), "track_hash", "left_semi"), "fed-tracks")
    ids = rows["track"].select(F.col("id").alias("track_id"))
    return rows | {n: rows[n].join(ids, "track_id", "left_semi") for n in ("track_lyrics", "audio_feature")}


def one_row_per_credit(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Catalog tables in which a credit listed twice counts once."""
    return {n: df.distinct() if n in ("album_artist", "track_artist") else df for n, df in tables.items()}


def require_constraints(tables: dict[str, DataFrame], changed: dict[str, DataFrame] | None = None,
                        removed: dict[str, DataFrame] | None = None) -> None:
    """Raise ConstraintViolation if any declared rule is broken.

    With `changed` and `removed`, only what changed since a checked version is looked at.
    """
    report = M.check_constraints(tables) if changed is None else M.check_changes(tables, changed, removed)
    broken = report.filter(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken)
        raise ConstraintViolation(f"refusing to publish: {detail}")


def ingest(spark: SparkSession, lines: DataFrame, catalog_root: str,
           base: dict[str, DataFrame] | None = None, load_time: datetime = DEFAULT_LOAD_TIME,
           progress: dict | None = None, base_manifest: catalog_store.Manifest | None = None) -> IngestResult:
    """Load `lines` into `base` (default: the latest version under catalog_root, else empty).

    Publishes one new version holding all eight tables, or nothing. A load into a published version
    writes and checks only what the feed touches.
    """
    builder = catalog_store.VersionBuilder(spark, catalog_root, base_manifest)
    keyed = stage_keyed_feed(spark, lines)
    whole = base is not None
    if base is None:
        empty = empty_catalog(spark, CATALOG_INPUT_TABLES)
        base = {n: df for n, df in empty.items() if n not in builder.paths}
    else:
        base = one_row_per_credit(base)
        builder.paths.pop("artist_album_count_year", None)
    at_once({n: lambda n=n, df=df: builder.put(n, df) for n, df in base.items()})
    tables = merge_feed(keyed, builder, load_time)
    # a load into a checked version has to check its own changes only
    require_constraints(tables, None if whole else _fed_rows(keyed, builder))
    manifest = builder.commit(progress)
    return IngestResult(manifest, tables)


def table_counts(tables: dict[str, DataFrame], before: dict[str, DataFrame] | None = None) -> list[tuple]:
    """(table_name, row_count[, added_rows]) in the catalog's reporting order.

    Merges only add rows, so rows added = rows after - rows before (the
    rebuilt summary counts all its rows as added).
    """
    after = M.row_counts({n: tables[n] for n in schemas.INGEST_TABLES})
    if before is None:
        return [(n, after[n]) for n in schemas.INGEST_TABLES]
    old = M.row_counts({n: before[n] for n in schemas.INGEST_TABLES if n in before})
    return [(n, after[n], after[n] if n == "artist_album_count_year" else after[n] - old[n])
            for n in schemas.INGEST_TABLES]


def report_frame(spark: SparkSession, rows: list[tuple], with_added: bool) -> DataFrame:
    """The ingest report as a DataFrame."""
    schema = "table_name string, row_count bigint" + (", added_rows bigint" if with_added else "")
    return spark.createDataFrame(rows, schema)


# ---- jobs over a source folder ---------------------------------------------

def catalog_ingest(spark: SparkSession, source_dir: str, catalog_root: str | None = None,
                   load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Load the feed into a fresh catalog; one row per written table with its row count."""
    root = catalog_root or work_dir(spark, "catalog")
    result = ingest(spark, read_feed_lines(spark, source_dir), root,
                    base=empty_catalog(spark, CATALOG_INPUT_TABLES), load_time=load_time)
    return report_frame(spark, table_counts(result.tables), with_added=False)


def catalog_merge_ingest(spark: SparkSession, source_dir: str, catalog_root: str | None = None,
                         load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Merge the feed into the source catalog; row counts and rows added per table."""
    root = catalog_root or work_dir(spark, "catalog")
    base = read_source_catalog(spark, source_dir, CATALOG_INPUT_TABLES)
    result = ingest(spark, read_feed_lines(spark, source_dir), root, base=base, load_time=load_time)
    return report_frame(spark, table_counts(result.tables, base), with_added=True)


def fresh_load_tables(spark: SparkSession, source_dir: str, load_time: datetime) -> dict[str, DataFrame]:
    """Every table a fresh load of the source folder's feed publishes."""
    root = work_dir(spark, "catalog")
    return ingest(spark, read_feed_lines(spark, source_dir), root,
                  base=empty_catalog(spark, CATALOG_INPUT_TABLES), load_time=load_time).tables


def merged_tables(spark: SparkSession, source_dir: str, load_time: datetime) -> dict[str, DataFrame]:
    """Every table of the source catalog after merging the source folder's feed."""
    root = work_dir(spark, "catalog")
    base = read_source_catalog(spark, source_dir, CATALOG_INPUT_TABLES)
    return ingest(spark, read_feed_lines(spark, source_dir), root, base=base, load_time=load_time).tables


def ingest_tracks(spark: SparkSession, source_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The track table a fresh load writes."""
    return fresh_load_tables(spark, source_dir, load_time)["track"]


def ingest_album_counts_by_year(spark: SparkSession, source_dir: str,
                                load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The yearly summary a fresh load publishes, with each artist's match key."""
    t = fresh_load_tables(spark, source_dir, load_time)
    keys = t["artist"].select(F.col("id").alias("artist_id"), "name_key")
    return (t["artist_album_count_year"].join(keys, "artist_id", "inner")
            .select("release_year", "artist_id", "name_key", "album_count"))


def merged_albums(spark: SparkSession, source_dir: str, load_time: datetime) -> dict[str, DataFrame]:
    """Artists, albums, album credits and yearly summary after merging the feed, from one new version."""
    base = read_source_catalog(spark, source_dir, ["artist", "album", "album_artist"])
    keyed = stage_keyed_feed(spark, read_feed_lines(spark, source_dir))
    credits = FD.keyed_credits(keyed)
    builder = catalog_store.VersionBuilder(spark, work_dir(spark, "catalog"))
    out = at_once({
        "artist": lambda: builder.put("artist", M.merge_artists(base["artist"], E.extract_artists(credits), load_time)),
        "album": lambda: builder.put("album", M.merge_albums(base["album"], E.extract_albums(keyed), load_time)),
    })
    out["album_artist"] = builder.put("album_artist", M.merge_album_artists(
        base["album_artist"], E.link_album_artists(credits), out["album"], out["artist"]))
    out["artist_album_count_year"] = builder.put("artist_album_count_year",
                                                 A.album_counts_by_year(out["album"], out["album_artist"]))
    require_constraints({n: out[n] for n in base})
    return catalog_store.read_version(spark, builder.root, builder.commit())


def merged_album_counts_by_year(spark: SparkSession, source_dir: str,
                                load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The yearly album summary after merging the feed into the source catalog."""
    return merged_albums(spark, source_dir, load_time)["artist_album_count_year"]


def merged_artist_leaderboard_page(spark: SparkSession, source_dir: str, size: int = 20,
                                   load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """First all-time leaderboard page after merging the feed into the source catalog."""
    t = merged_albums(spark, source_dir, load_time)
    return A.artist_leaderboard_page(spark, t["album"], t["album_artist"], t["artist"], size=size)


def merged_discographies(spark: SparkSession, source_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every artist's discography and album total, from the version that the merged feed published."""
    t = merged_albums(spark, source_dir, load_time)
    return A.full_discographies(t["artist"], t["album_artist"], t["album"])


def _merge_one(spark: SparkSession, source_dir: str, name: str, build, base_names: list[str]) -> DataFrame:
    """Merge one table and publish it alone as a new version; return it read back.

    `build` takes the keyed feed and the base tables, of which only those named are read.
    """
    base = read_source_catalog(spark, source_dir, base_names)
    keyed = stage_keyed_feed(spark, read_feed_lines(spark, source_dir))
    root = work_dir(spark, "catalog")
    m = catalog_store.publish(spark, root, {name: build(keyed, base)})
    return catalog_store.read_version(spark, root, m, [name])[name]


def merge_artists(spark: SparkSession, source_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The artist table with the feed's unseen artists added and published as a new version."""
    return _merge_one(spark, source_dir, "artist", lambda k, b: M.merge_artists(
        b["artist"], E.extract_artists(FD.keyed_credits(k)), load_time), ["artist"])


def merge_albums(spark: SparkSession, source_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The album table with the feed's unseen albums added and published as a new version."""
    return _merge_one(spark, source_dir, "album", lambda k, b: M.merge_albums(
        b["album"], E.extract_albums(k), load_time), ["album"])


def merge_album_artists(spark: SparkSession, source_dir: str,
                        load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The album credits after the merge: existing pairs plus the feed's, without duplicates."""
    return merged_albums(spark, source_dir, load_time)["album_artist"]


def merge_track_artists(spark: SparkSession, source_dir: str,
                        load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The track credits after the merge: existing pairs plus the feed's, without duplicates."""

    def build(keyed: DataFrame, base: dict[str, DataFrame]) -> DataFrame:
        credits = FD.keyed_credits(keyed)
        return M.merge_track_artists(base["track_artist"], E.link_track_artists(credits),
                                     M.track_ids(base["track"], E.extract_tracks(keyed)),
                                     M.merge_artists(base["artist"], E.extract_artists(credits), load_time))

    return _merge_one(spark, source_dir, "track_artist", build, ["artist", "track", "track_artist"])


def upsert_tracks(spark: SparkSession, source_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The track table after the merge: new tracks added, feed tracks' payload replaced, ids
    kept.
    """
    return _merge_one(spark, source_dir, "track", lambda k, b: M.upsert_tracks(
        b["track"], E.extract_tracks(k), M.merge_albums(b["album"], E.extract_albums(k), load_time), load_time), ["track", "album"])


def upsert_lyrics(spark: SparkSession, source_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The lyrics table after the merge: the feed's latest non-blank lyrics replace older ones."""
    return _merge_one(spark, source_dir, "track_lyrics", lambda k, b: M.upsert_lyrics(
        b["track_lyrics"], E.extract_lyrics(k), M.track_ids(b["track"], E.extract_tracks(k))), ["track", "track_lyrics"])


def upsert_audio(spark: SparkSession, source_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The audio feature table after the merge: feed tracks' features replaced as a whole."""
    return _merge_one(spark, source_dir, "audio_feature", lambda k, b: M.upsert_audio(
        b["audio_feature"], E.extract_audio(k), M.track_ids(b["track"], E.extract_tracks(k))), ["track", "audio_feature"])


def merge_change_summary(spark: SparkSession, source_dir: str,
                         load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Audit of a merge: per catalog table, rows the feed added, changed and left alone.

    Rows are matched on each table's primary key; the yearly summary is
    compared as rebuilt from the catalog before and after the merge.
    """
    base = read_source_catalog(spark, source_dir, CATALOG_INPUT_TABLES)
    base["artist_album_count_year"] = A.album_counts_by_year(base["album"], base["album_artist"])
    merged = merged_tables(spark, source_dir, load_time)
    parts = [M.change_summary(n, base[n], merged[n].select(*base[n].columns), schemas.PRIMARY_KEYS[n])
             for n in schemas.INGEST_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
