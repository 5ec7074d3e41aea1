"""Take feed files back out of a published catalog, as though they had never been delivered.

Only the keys that the files name are worked on. What only they named goes; what they had renamed
or overwritten gets back the value of the other files or, without one, of the catalog that the feed
was merged into. Everything that stays keeps its id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators import albums as A
from cadenza.operators import entities as E
from cadenza.operators import feed as FD
from cadenza.operators import merge as M
from cadenza.plans.feed import stage_keyed_feed
from cadenza.plans.ingest import (
    CATALOG_INPUT_TABLES,
    DEFAULT_LOAD_TIME,
    at_once,
    ingest,
    one_row_per_credit,
    require_constraints,
)
from cadenza.session import work_dir
from cadenza.sources import catalog_store
from cadenza.sources.tables import read_feed_lines, read_source_catalog, staged

DEFAULT_FILE = "deliveries/feed-000-0000.ndjson"
SUMMARY = "artist_album_count_year"
# Jobs at the same time; each holds its broadcast tables in the driver's memory.
TOGETHER = 3


def retract_files(spark: SparkSession, catalog_root: str, lines: DataFrame, file_names: list[str],
                  before: dict[str, DataFrame]) -> catalog_store.Manifest:
    """Publish the latest version without what `file_names` brought into it.

    `lines` is the whole feed that the catalog was built from, `before` the tables that it was merged
    into. The version remembers the names of retracted files, so that later retractions do not count
    them in; a corrected delivery therefore needs a new name. A file that the feed lacks, or that is
    retracted again, changes nothing. Likes of a track that goes leave with it.
    """
    builder = catalog_store.VersionBuilder(spark, catalog_root)
    if builder.base is None:
        raise FileNotFoundError(f"no published catalog version under {catalog_root}")
    retracted = sorted({*file_names, *builder.base.progress.get("retracted", [])})
    keyed = stage_keyed_feed(spark, lines)
    bad, rest = keyed.where(F.col("file_name").isin(file_names)), keyed.where(~F.col("file_name").isin(retracted))
    if bad.isEmpty():
        return builder.base
    published = {n: builder.read(n) for n in builder.paths}
    bad_credits, credits = FD.keyed_credits(bad), FD.keyed_credits(rest)

    # Artists and albums that the earlier catalog had never took anything from the feed.
    keys = at_once({
        "artist": lambda: staged(bad_credits.select("name_key").distinct().join(before["artist"], "name_key", "left_anti"), "retracted"),
        "album": lambda: staged(bad.select("album_key").dropna().distinct().join(before["album"], "album_key", "left_anti"), "retracted"),
        "track": lambda: staged(bad.select("track_hash").distinct(), "retracted"),
    })
    records = staged(rest.join(keys["track"], "track_hash", "left_semi"), "other-records")
    ids = staged(published["track"].join(keys["track"], "track_hash", "left_semi").select("track_hash", F.col("id").alias("track_id")), "retracted")

    artists = E.extract_artists(credits.join(keys["artist"], "name_key", "left_semi")).select("name_key", "name")
    albums = E.extract_albums(rest.join(keys["album"], "album_key", "left_semi")).drop("first_seen")
    tracks = (E.extract_tracks(records).join(published["album"].select("album_key", F.col("id").alias("album_id")), "album_key", "left")
              .drop("album_key", "first_seen"))
    tracks = _or_before(tracks, before["track"], keys["track"], "track_hash")
    by_track = {"track_lyrics": E.extract_lyrics(records), "audio_feature": E.extract_audio(records)}
    by_track = {n: _or_before(df.join(ids, "track_hash").drop("track_hash"), before[n], ids, "track_id") for n, df in by_track.items()}
    values = {"artist": artists, "album": albums, "track": tracks, **by_track}
    values = at_once({n: lambda df=df: staged(df, "restored") for n, df in values.items()}, TOGETHER)
    gone = at_once({n: lambda n=n, key=schemas.UNIQUE_KEYS[n]: staged(
        published[n].join(keys[n], key, "left_semi").join(values[n], key, "left_anti").select("id"), "gone") for n in keys}, TOGETHER)

    def lost(bridge: str, key: str, pairs, links) -> DataFrame:
        """The credits that only the retracted files gave."""
        work = bridge.removesuffix("_artist")
        both = [f"{work}_id", "artist_id"]
        named, other = links(bad_credits), links(credits.join(bad.select(key).distinct(), key, "left_semi"))
        return staged(published[bridge].join(pairs(named, published[work], published["artist"]), both, "left_semi")
                      .join(pairs(other, published[work], published["artist"]), both, "left_anti")
                      .join(before[bridge], both, "left_anti").select(*both), "lost-credits")

    credits_lost = at_once({
        "album_artist": lambda: lost("album_artist", "album_key", M.album_pairs, E.link_album_artists),
        "track_artist": lambda: lost("track_artist", "track_hash", M.track_pairs, E.link_track_artists),
    })

    def replace(name: str, key: str, among: DataFrame) -> None:
        own = [c for c in schemas.CATALOG_TABLES[name].fieldNames() if c == key or c not in values[name].columns]
        builder.change_rows(name, among.select(key), key, lambda rows: rows.select(*own).join(values[name], key))

    def drop_credits(bridge: str) -> None:
        pairs = credits_lost[bridge]
        builder.change_rows(bridge, pairs.select(pairs.columns[0]).distinct(), pairs.columns[0],
                            lambda rows: rows.join(pairs, pairs.columns, "left_anti"))

    def recount() -> None:
        """The yearly summary less the credits lost."""
        fewer = A.album_counts_by_year(published["album"], credits_lost["album_artist"])
        years = builder.parts_of(SUMMARY, fewer)
        if years:
            both = builder.read_parts(SUMMARY, years).unionByName(fewer.withColumn("album_count", -F.col("album_count")))
            builder.replace_parts(SUMMARY, both.groupBy("release_year", "artist_id").agg(F.sum("album_count").alias("album_count"))
                                  .where("album_count > 0"), years)

    jobs = {
        **{n: lambda n=n: replace(n, schemas.UNIQUE_KEYS[n], keys[n]) for n in keys},
        **{n: lambda n=n: replace(n, "track_id", ids) for n in by_track},
        **{n: lambda n=n: drop_credits(n) for n in credits_lost},
        **{n: lambda n=n: builder.change_rows(n, gone["track"].select(F.col("id").alias("track_id")), "track_id")
           for n in ("like_counter", "like_event") if n in builder.paths},
    }
    at_once(jobs | ({SUMMARY: recount} if SUMMARY in builder.paths else {}), TOGETHER)
    tables = {n: builder.read(n) for n in builder.paths}
    # Rows of other keys are copies of rows that were checked before; credits and likes were only removed.
    changed = {n: builder.written(n).join(keys[n], schemas.UNIQUE_KEYS[n], "left_semi") for n in keys}
    changed |= {n: builder.written(n).join(ids, "track_id", "left_semi") for n in by_track}
    require_constraints(tables, changed, gone)
    return builder.commit({"retracted": retracted})


def _or_before(values: DataFrame, table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """`values`, and for keys without one the rows that the earlier table has."""
    earlier = table.join(keys.select(key), key, "left_semi").join(values.select(key), key, "left_anti")
    return values.unionByName(earlier.select(*values.columns))


def retract_delivery(spark: SparkSession, source_dir: str, file_name: str = DEFAULT_FILE, catalog_root: str | None = None,
                     load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Merge the feed into the source catalog, then retract one of its files; rows left, removed and
    changed per table.
    """
    root = catalog_root or work_dir(spark, "catalog")
    before = one_row_per_credit(read_source_catalog(spark, source_dir, CATALOG_INPUT_TABLES))
    lines = read_feed_lines(spark, source_dir)
    merged = ingest(spark, lines, root, base=before, load_time=load_time).manifest
    left = retract_files(spark, root, lines, [file_name], before)
    counts = M.row_counts(catalog_store.read_version(spark, root, left, schemas.INGEST_TABLES))

    def compare(name: str) -> tuple:
        old, new = catalog_store.differing_rows(spark, root, name, merged, left)
        key = [schemas.UNIQUE_KEYS[name]] if name in schemas.UNIQUE_KEYS else schemas.PRIMARY_KEYS[name]
        found = M.change_summary(name, old, new, key).first()
        return name, counts[name], found["removed_rows"], found["changed_rows"]

    rows = at_once({n: lambda n=n: compare(n) for n in schemas.INGEST_TABLES}, TOGETHER)
    return spark.createDataFrame([rows[n] for n in schemas.INGEST_TABLES],
                                 "table_name string, row_count long, removed_rows long, changed_rows long")
