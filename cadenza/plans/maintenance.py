"""Catalog maintenance jobs: constraint checks, cascading deletes, publishing.

Deletes follow the rules the catalog schema declares: deleting an artist
removes its credits; deleting an album removes its credits and detaches its
tracks; deleting a track removes every row that references it. Each delete
is published as one new catalog version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import albums as A
from cadenza.operators import likes as L
from cadenza.operators import merge as M
from cadenza.plans.ingest import at_once, one_row_per_credit, require_constraints
from cadenza.session import work_dir
from cadenza.sources import catalog_store
from cadenza.sources.tables import SOURCE_CATALOG_TABLES, read_like_events, read_source_catalog, staged

DEFAULT_ID = 1


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per table and rule for the eight catalog tables of the source folder."""
    return M.check_constraints(read_source_catalog(spark, source_dir))


def _publish_change(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame],
                    order: list[str], extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish the changed tables as one version and report row counts and removals."""
    root = work_dir(spark, "catalog")
    m = catalog_store.publish(spark, root, {n: after[n] for n in order})
    written = catalog_store.read_version(spark, root, m, order)
    rows = []
    for n in order:
        b, a = before[n].count(), written[n].count()
        row = [n, a, b - a]
        if extra is not None:
            row.append(extra[n].count() if n in extra else 0)
        rows.append(tuple(row))
    schema = "table_name string, row_count bigint, removed_rows bigint"
    if extra is not None:
        schema += ", nulled_refs bigint"
    return spark.createDataFrame(rows, schema)


def delete_artist_cascade(spark: SparkSession, source_dir: str, artist_id: int = DEFAULT_ID) -> DataFrame:
    """Delete an artist and its album and track credits; report rows left and removed per table."""
    names = ["artist", "album", "album_artist", "track", "track_artist"]
    before = read_source_catalog(spark, source_dir, names)
    return _publish_change(spark, before, M.delete_artist(before, artist_id), names)


def delete_album_set_null(spark: SparkSession, source_dir: str, album_id: int = DEFAULT_ID) -> DataFrame:
    """Delete an album and its credits, detaching its tracks; report rows left, removed and
    detached.
    """
    names = ["album", "album_artist", "track"]
    before = read_source_catalog(spark, source_dir, names)
    nulled = {"track": before["track"].filter(F.col("album_id") == F.lit(album_id))}
    return _publish_change(spark, before, M.delete_album(before, album_id), names, extra=nulled)


def delete_track_cascade(spark: SparkSession, source_dir: str, track_id: int = DEFAULT_ID) -> DataFrame:
    """Delete a track and every row that references it; report rows left and removed per table."""
    names = ["track", "track_artist", "track_lyrics", "audio_feature", "like_counter"]
    before = read_source_catalog(spark, source_dir, names)
    before["like_event"] = L.like_log_rows(read_like_events(spark, source_dir), before["track"])
    order = [*names, "like_event"]
    return _publish_change(spark, before, M.delete_track(before, track_id), order)


def publish_catalog(spark: SparkSession, source_dir: str, catalog_root: str | None = None) -> DataFrame:
    """Write the eight catalog tables as one new version and read it back."""
    source = read_source_catalog(spark, source_dir)
    root = catalog_root or work_dir(spark, "catalog")
    m = catalog_store.publish(spark, root, source)
    back = catalog_store.read_version(spark, root, m, list(SOURCE_CATALOG_TABLES))
    rows = [(n, back[n].count()) for n in SOURCE_CATALOG_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---- deletes on a published catalog ----------------------------------------

# What goes with a row of each table: (table, column that refers to it).
DEPENDENTS = {
    "artist": [("album_artist", "artist_id"), ("track_artist", "artist_id"), ("artist_album_count_year", "artist_id")],
    "album": [("album_artist", "album_id")],
    "track": [("track_artist", "track_id"), ("track_lyrics", "track_id"), ("audio_feature", "track_id"),
              ("like_counter", "track_id"), ("like_event", "track_id")],
}


def remove_entities(builder: catalog_store.VersionBuilder, entity: str, ids: DataFrame) -> dict[str, int]:
    """Remove artists, albums or tracks (`ids`: one column `id`) with all rows that depend on them.

    Tracks of a removed album stay, without album; their number is returned under `nulled`. The
    yearly summary follows only the removal of artists: an album's other artists need a recount.
    """
    jobs = {entity: lambda: builder.change_rows(entity, ids, "id")}
    for table, column in DEPENDENTS[entity]:
        if table in builder.paths:
            jobs[table] = lambda t=table, c=column: builder.change_rows(t, ids.select(F.col("id").alias(c)), c)
    if entity == "album":
        jobs["nulled"] = lambda: builder.change_rows("track", ids.select(F.col("id").alias("album_id")), "album_id",
                                                     lambda rows: rows.withColumn("album_id", F.lit(None).cast("long")))
    return at_once(jobs)


def _only_by(bridge: DataFrame, work: str, artist_id: int) -> DataFrame:
    """(id): the works credited to this artist and to nobody else."""
    own = bridge.where(F.col("artist_id") == artist_id).select(work).distinct()
    shared = bridge.where(F.col("artist_id") != artist_id).join(own, work, "left_semi").select(work)
    return own.join(shared, work, "left_anti").select(F.col(work).alias("id"))


def take_down_artist(spark: SparkSession, catalog_root: str, artist_id: int) -> dict[str, int]:
    """Remove an artist, and the works credited to nobody else, from the latest published version.

    Works shared with others stay and lose this credit. The result is one new version, whose changes
    are checked before it is published; folders without any affected row are carried over. Returns
    the number of rows removed from each table, and under `nulled` the tracks that lost their album.
    """
    builder = catalog_store.VersionBuilder(spark, catalog_root)
    if builder.base is None:
        raise FileNotFoundError(f"no published catalog version under {catalog_root}")
    gone = {entity: staged(_only_by(builder.read(f"{entity}_artist"), f"{entity}_id", artist_id), "taken-down")
            for entity in ("track", "album")}
    gone["artist"] = spark.createDataFrame([(artist_id,)], "id long")
    removed: dict[str, int] = {}
    for entity, ids in gone.items():
        for table, n in remove_entities(builder, entity, ids).items():
            removed[table] = removed.get(table, 0) + n
    tables = {n: builder.read(n) for n in builder.paths}
    # Rows that stay are as they were when last checked, or have lost an album they need not have.
    require_constraints(tables, {}, gone)
    builder.commit()
    return removed


def artist_takedown(spark: SparkSession, source_dir: str, artist_id: int = DEFAULT_ID,
                    catalog_root: str | None = None) -> DataFrame:
    """Publish the source catalog with its like log, then take one artist down; rows left and removed
    per table.
    """
    root = catalog_root or work_dir(spark, "catalog")
    tables = one_row_per_credit(read_source_catalog(spark, source_dir))
    require_constraints(tables)
    builder = catalog_store.VersionBuilder(spark, root)
    at_once({n: lambda n=n, df=df: builder.put(n, df) for n, df in tables.items()})
    at_once({
        "like_event": lambda: builder.append("like_event", L.like_log_rows(read_like_events(spark, source_dir), builder.read("track"))),
        "summary": lambda: builder.put("artist_album_count_year", A.album_counts_by_year(builder.read("album"), builder.read("album_artist"))),
    })
    builder.commit()
    removed = take_down_artist(spark, root, artist_id)
    left = catalog_store.read_version(spark, root)
    counts = M.row_counts(left)
    rows = [(n, counts[n], removed.get(n, 0), removed["nulled"] if n == "track" else 0) for n in left]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, removed_rows bigint, nulled_refs bigint")
