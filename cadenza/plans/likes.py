"""Like analytics jobs over a source folder (`like_events` and `cat_*` tables).

Jobs that change state publish it through the versioned store: the event
log and the reject table grow by appended folders, the counter is replaced
as a whole. `store_root` defaults to a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators import likes as L
from cadenza.session import work_dir
from cadenza.sources import catalog_store
from cadenza.sources.tables import read_like_events, read_source_catalog, read_stored_likes, read_table

# The instant the reports look back from, and the month a replay covers.
DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)
REPLAY_FIRST = datetime(2024, 3, 2, tzinfo=timezone.utc)
REPLAY_LAST = datetime(2024, 4, 1, tzinfo=timezone.utc)
CHARTS_FIRST = datetime(2024, 3, 1, 1, tzinfo=timezone.utc)
RETENTION_CUTOFF = datetime(2024, 3, 25, tzinfo=timezone.utc)
STORED_LOG_AS_OF = datetime(2024, 3, 20, 21, tzinfo=timezone.utc)


def _inputs(spark: SparkSession, source_dir: str, *names: str):
    return read_like_events(spark, source_dir), read_source_catalog(spark, source_dir, list(names))


COMPACT_EVERY = 16


def current_counter(state: dict[str, DataFrame]) -> DataFrame:
    """The like counter of a store version: its base plus every delta since.

    Deltas are per-batch per-track totals; folding them in is one
    aggregation (combined map-side) and one join with the base.
    """
    deltas = state.get("like_counter_delta")
    base = state["like_counter"]
    if deltas is None:
        return base
    per_track = deltas.groupBy("track_id").agg(F.sum("likes").alias("likes"),
                                               F.max("last_like").alias("last_like"))
    return L.apply_to_counter(base, per_track, incremental=True)


def read_like_state(spark: SparkSession, root: str, manifest: catalog_store.Manifest | None = None
                    ) -> dict[str, DataFrame]:
    """Event log, rejects, counter (deltas folded in) and top list of a like store version."""
    state = catalog_store.read_version(spark, root, manifest)
    state["like_counter"] = current_counter(state)
    state.pop("like_counter_delta", None)
    return state


def apply_likes(spark: SparkSession, root: str, raw_likes: DataFrame, catalog: dict[str, DataFrame],
                *, top_as_of: datetime | None = None, window_minutes: int = L.DEFAULT_WINDOW,
                limit: int = L.DEFAULT_LIMIT, progress: dict | None = None,
                base: catalog_store.Manifest | None = None,
                compact_every: int = COMPACT_EVERY) -> catalog_store.Manifest:
    """Apply a set of raw likes to the like store as one version.

    Likes already in the log (redelivered copies from an earlier batch) and
    rejects already recorded are skipped, so applying the same likes twice
    changes nothing. The counter is kept as a base table plus one appended
    delta of per-track totals per batch, so a batch writes only what it
    changed; every `compact_every` batches the deltas are folded into a new
    base. The counter starts from the catalog's counter when the store is
    empty. With `top_as_of`, the trailing top list over the whole log is
    published in the same version, so log, counter and list always describe
    the same likes.
    """
    current = base if base is not None else catalog_store.latest_manifest(spark, root)
    accepted, rejected = L.split_likes(raw_likes, catalog["track"])
    builder = catalog_store.VersionBuilder(spark, root, current, use_latest=False)
    if current is not None:
        state = catalog_store.read_version(spark, root, current,
                                           ["like_event", "like_reject", "like_counter", "like_counter_delta"])
        # A redelivered copy repeats its event_id, so only logged ids inside
        # this batch's id range can match; the range filter lets Parquet
        # statistics skip the log folders of earlier batches.
        lo, hi = raw_likes.agg(F.min("event_id"), F.max("event_id")).first()
        logged = state["like_event"].select(F.col("id").alias("event_id"))
        seen_rejects = state["like_reject"].select("event_id")
        if lo is not None:
            logged = logged.filter(F.col("event_id").between(lo, hi))
            seen_rejects = seen_rejects.filter(F.col("event_id").between(lo, hi))
        accepted = accepted.join(logged, "event_id", "left_anti")
        rejected = rejected.join(seen_rejects, "event_id", "left_anti")
        old_log = state["like_event"]
    else:
        builder.put("like_counter", catalog["like_counter"])
        old_log = None
    new_log = builder.append("like_event", accepted.select(F.col("event_id").alias("id"), "track_id",
                                                           "created_at"))
    builder.append("like_reject", rejected)
    delta = L.per_track_likes(new_log.select("track_id", "created_at"))
    builder.append("like_counter_delta", delta.select("track_id", "likes", "last_like"))
    deltas = builder.paths.get("like_counter_delta") or []
    if len(deltas) >= compact_every:
        folded = current_counter({"like_counter": builder.read("like_counter"),
                                  "like_counter_delta": builder.read("like_counter_delta")})
        builder.put("like_counter", folded)
        builder.clear("like_counter_delta")
    if top_as_of is not None:
        log = new_log if old_log is None else old_log.unionByName(new_log)
        events = log.select(F.col("id").alias("event_id"), "track_id", "created_at")
        builder.put("top_liked", L.top_liked(events, catalog["track"], catalog["track_artist"],
                                             catalog["artist"], top_as_of, window_minutes, limit))
    return builder.commit(progress)


def fold_old_likes(spark: SparkSession, root: str, cutoff: datetime) -> catalog_store.Manifest:
    """Shorten a store's event log: likes before `cutoff` become hourly counts per track.

    Counts and shortened log are published as one version, so a reader finds each like in exactly one
    of them. A like logged twice counts once. Hours folded earlier keep their counts, and running the
    job again changes nothing.
    """
    builder = catalog_store.VersionBuilder(spark, root)
    log, old = builder.read("like_event"), builder.read("like_hour")
    hours = old.unionByName(L.hourly_likes(log, cutoff)).groupBy("track_id", "hour").agg(F.sum("likes").alias("likes"))
    kept = log.where(F.col("created_at") >= F.lit(cutoff)).dropDuplicates(["id"])
    builder.put("like_hour", hours)
    builder.clear("like_event")
    builder.append("like_event", kept)
    return builder.commit()


def like_log_retention(spark: SparkSession, source_dir: str, cutoff: datetime = RETENTION_CUTOFF,
                       store_root: str | None = None) -> DataFrame:
    """Store the given event log, fold its likes before the cut-off and return their hourly counts."""
    root = store_root or work_dir(spark, "likes")
    log, _ = read_stored_likes(spark, source_dir)
    catalog_store.publish(spark, root, {}, appends={"like_event": log})
    m = fold_old_likes(spark, root, cutoff)
    return catalog_store.read_version(spark, root, m, ["like_hour"])["like_hour"]


def _store_events(spark: SparkSession, root: str) -> DataFrame:
    return catalog_store.read_version(spark, root, None, ["like_event"])["like_event"].withColumnRenamed("id", "event_id")


def store_top_liked(spark: SparkSession, root: str, catalog: dict[str, DataFrame], as_of: datetime,
                    window_minutes: int = L.DEFAULT_WINDOW, limit: int = L.DEFAULT_LIMIT) -> DataFrame:
    """The most liked tracks up to any instant, from the event log that a like store holds."""
    return L.top_liked(_store_events(spark, root), catalog["track"], catalog["track_artist"], catalog["artist"],
                       as_of, window_minutes, limit)


def store_charts(spark: SparkSession, root: str, catalog: dict[str, DataFrame], first: datetime = CHARTS_FIRST,
                 last: datetime = REPLAY_LAST, step_minutes: int = 15, window_minutes: int = L.DEFAULT_WINDOW,
                 limit: int = L.DEFAULT_LIMIT) -> DataFrame:
    """The store's top list at every step from `first` to `last`, with titles and artist names."""
    ranked = L.top_liked_replay(_store_events(spark, root), catalog["track"], first, last, step_minutes, window_minutes, limit)
    return L.name_tracks(ranked, catalog["track"], catalog["track_artist"], catalog["artist"]).select(
        "as_of", "rank", "track_id", "inc_count", "title", "artist_names")


def like_log_append(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Append the accepted likes to the event log (rejects to the reject table); return the log."""
    events, cat = _inputs(spark, source_dir, "track", "like_counter")
    root = store_root or work_dir(spark, "likes")
    accepted, rejected = L.split_likes(events, cat["track"])
    log = accepted.select(F.col("event_id").alias("id"), "track_id", "created_at")
    m = catalog_store.publish(spark, root, {}, appends={"like_event": log, "like_reject": rejected})
    return catalog_store.read_version(spark, root, m, ["like_event"])["like_event"]


def like_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw likes that cannot enter the event log, with the reason for each."""
    events, cat = _inputs(spark, source_dir, "track")
    return L.like_rejects(events, cat["track"])


def like_counter_update(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Add the accepted likes to the counter and publish the new counter as a whole."""
    events, cat = _inputs(spark, source_dir, "track", "like_counter")
    root = store_root or work_dir(spark, "likes")
    counter = L.like_counter_update(events, cat["track"], cat["like_counter"])
    m = catalog_store.publish(spark, root, {"like_counter": counter})
    return catalog_store.read_version(spark, root, m, ["like_counter"])["like_counter"]


def like_running_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every accepted like, its track's cumulative count right after it."""
    events, cat = _inputs(spark, source_dir, "track", "like_counter")
    return L.like_running_counts(events, cat["track"], cat["like_counter"])


def like_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored cumulative like count of every catalog track, 0 without a counter row."""
    cat = read_source_catalog(spark, source_dir, ["track", "like_counter"])
    return L.like_counts(cat["track"], cat["like_counter"])


def top_liked_hour(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   window_minutes: int = 60, limit: int = 10) -> DataFrame:
    """The tracks with the most likes in the trailing window up to `as_of`, with title and
    artists.
    """
    events, cat = _inputs(spark, source_dir, "track", "track_artist", "artist")
    return L.top_liked(events, cat["track"], cat["track_artist"], cat["artist"], as_of, window_minutes, limit)


def top_liked_day(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 200 most liked tracks of the 24 hours up to `as_of`."""
    return top_liked_hour(spark, source_dir, as_of, window_minutes=1440, limit=200)


def top_liked_daily_replay(spark: SparkSession, source_dir: str, first: datetime = REPLAY_FIRST,
                           last: datetime = REPLAY_LAST) -> DataFrame:
    """For every midnight of the replayed range, the ten tracks most liked in the preceding day."""
    events, cat = _inputs(spark, source_dir, "track")
    return L.top_liked_replay(events, cat["track"], first, last, step_minutes=1440,
                              window_minutes=1440, limit=10)


def artist_likes_window(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ten artists whose credited tracks gained the most likes in the trailing day."""
    events, cat = _inputs(spark, source_dir, "track", "track_artist", "artist")
    return L.artist_likes_window(events, cat["track"], cat["track_artist"], cat["artist"], as_of,
                                 window_minutes=1440, limit=10)


def most_liked_tracks(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """The tracks with the most likes of all time, after the log is applied to the counter."""
    events, cat = _inputs(spark, source_dir, "track", "track_artist", "artist", "like_counter")
    return L.most_liked_tracks(events, cat["track"], cat["track_artist"], cat["artist"], cat["like_counter"], limit)


def stored_top_liked(spark: SparkSession, source_dir: str, as_of: datetime = STORED_LOG_AS_OF,
                     window_minutes: int = 720, limit: int = 50) -> DataFrame:
    """The tracks with the most likes in a window up to any instant, from a stored event log."""
    log, _ = read_stored_likes(spark, source_dir)
    cat = read_source_catalog(spark, source_dir, ["track", "track_artist", "artist"])
    return L.top_liked(log.withColumnRenamed("id", "event_id"), cat["track"], cat["track_artist"], cat["artist"],
                       as_of, window_minutes, limit)


def like_counter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks whose stored counter and stored event log disagree, for a look after a restart."""
    log, after = read_stored_likes(spark, source_dir)
    return L.counter_audit(read_source_catalog(spark, source_dir, ["like_counter"])["like_counter"], after, log)


def track_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many different listeners stand behind each track's likes, and how many likes are repeats."""
    events, cat = _inputs(spark, source_dir, "track")
    listeners = read_table(spark, source_dir, "like_listener", schemas.LIKE_LISTENER)
    return L.track_listeners(L.accepted_likes(events, cat["track"]), listeners)


def artist_likes_daily_replay(spark: SparkSession, source_dir: str, first: datetime = REPLAY_FIRST,
                              last: datetime = REPLAY_LAST) -> DataFrame:
    """For every midnight of the replayed range, the ten artists most liked in the preceding day."""
    events, cat = _inputs(spark, source_dir, "track", "track_artist", "artist")
    return L.artist_likes_replay(events, cat["track"], cat["track_artist"], cat["artist"], first, last)


def daily_chart_corrections(spark: SparkSession, source_dir: str, first: datetime = REPLAY_FIRST,
                            last: datetime = REPLAY_LAST) -> DataFrame:
    """The daily top-ten lists that late likes changed after publication, track by track."""
    events, cat = _inputs(spark, source_dir, "track")
    return L.chart_corrections(events, cat["track"], first, last)
