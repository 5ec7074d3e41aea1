"""Like analytics: event log, rejects, cumulative counter, trailing top lists.

The raw log may hold redelivered copies of a like (same event_id, identical
rows); each like counts once. Counts are always aggregated per track before
any join, so the hottest track (a tenth of all likes) reaches a join as one
row. Joins against the growing track table carry no broadcast hint: adaptive
execution broadcasts a side only after measuring it. The only explicit
broadcasts are of top-k lists, whose size is bounded by `limit` (<= 200).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.sequence import number_rows

MIN_WINDOW, MAX_WINDOW, DEFAULT_WINDOW = 1, 1440, 60
MIN_LIMIT, MAX_LIMIT, DEFAULT_LIMIT = 1, 200, 10
# Steps per window from which a replay counts likes per step bucket first.
BUCKETED_REPLAY_MIN_STEPS = 4
# Tasks that share the likes of one split of the log, of which it may hold several million.
TASKS_PER_SPLIT = 8

REASON_MISSING = "missing_track"
REASON_INVALID = "invalid_track"
REASON_UNKNOWN = "unknown_track"


def check_window(window_minutes: int) -> None:
    """Fail for a window outside 1 to 1440 minutes."""
    if not isinstance(window_minutes, int) or not MIN_WINDOW <= window_minutes <= MAX_WINDOW:
        raise ValueError(f"window must be {MIN_WINDOW} to {MAX_WINDOW} minutes, got {window_minutes!r}")


def check_limit(limit: int) -> None:
    """Fail for a limit outside 1 to 200."""
    if not isinstance(limit, int) or not MIN_LIMIT <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be {MIN_LIMIT} to {MAX_LIMIT}, got {limit!r}")


def _track_ids(track: DataFrame) -> DataFrame:
    return track.select(F.col("id").alias("track_id"))


def distinct_likes(events: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies collapse."""
    return events.select("event_id", "track_id", "created_at").dropDuplicates(["event_id"])


def accepted_likes(events: DataFrame, track: DataFrame) -> DataFrame:
    """Distinct likes whose track exists: (event_id, track_id, created_at)."""
    return distinct_likes(events).join(_track_ids(track), "track_id", "left_semi") \
        .select("event_id", "track_id", "created_at")


def like_log_rows(events: DataFrame, track: DataFrame) -> DataFrame:
    """Accepted likes in the event log's shape (id, track_id, created_at)."""
    return accepted_likes(events, track).select(F.col("event_id").alias("id"), "track_id", "created_at")


def like_rejects(events: DataFrame, track: DataFrame) -> DataFrame:
    """Distinct likes that cannot enter the log, with the reason.

    Unknown tracks are found among the distinct track ids, and only rejected likes are
    de-duplicated, so accepted likes are never held in memory.
    """
    likes = events.select("event_id", "track_id", "created_at")
    ids = likes.select("track_id").where("track_id > 0").distinct()
    unknown = likes.join(ids.join(_track_ids(track), "track_id", "left_anti"), "track_id", "left_semi")
    reason = (F.when(F.col("track_id").isNull(), F.lit(REASON_MISSING))
              .when(F.col("track_id") <= 0, F.lit(REASON_INVALID)).otherwise(F.lit(REASON_UNKNOWN)))
    return (likes.where("track_id IS NULL OR track_id <= 0").unionByName(unknown)
            .dropDuplicates(["event_id"]).withColumn("reason", reason))


def split_likes(events: DataFrame, track: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) from one de-duplicated pass over the raw likes.

    Rows are tagged with a left join against the track ids, so one shuffle
    serves both outputs.
    """
    likes = distinct_likes(events)
    known = _track_ids(track).withColumn("_known", F.lit(True))
    tagged = likes.join(known, "track_id", "left")
    reason = (F.when(F.col("track_id").isNull(), F.lit(REASON_MISSING))
              .when(F.col("track_id") <= 0, F.lit(REASON_INVALID))
              .when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN)))
    tagged = tagged.withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).select("event_id", "track_id", "created_at")
    rejected = tagged.filter(F.col("reason").isNotNull()).select("event_id", "track_id", "created_at", "reason")
    return accepted, rejected


def per_track_likes(accepted: DataFrame) -> DataFrame:
    """(track_id, likes, last_like) from accepted likes; partial aggregation absorbs hot tracks."""
    return accepted.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("likes"), F.max("created_at").alias("last_like"))


def apply_to_counter(counter: DataFrame, per_track: DataFrame, incremental: bool = False) -> DataFrame:
    """Add per-track like counts to the counter, creating rows for new tracks.

    updated_at becomes the newest applied like. When likes are applied in
    several batches (`incremental`), a late like can be older than one
    applied before, so the newer of the two times is kept.
    """
    old = counter.select("track_id", F.col("like_count").alias("_old"), F.col("updated_at").alias("_old_at"))
    merged = old.join(per_track, "track_id", "full_outer")
    updated = F.greatest("last_like", "_old_at") if incremental else F.coalesce("last_like", "_old_at")
    return merged.select(
        "track_id",
        (F.coalesce("_old", F.lit(0).cast("bigint")) + F.coalesce("likes", F.lit(0).cast("bigint")))
        .alias("like_count"),
        updated.alias("updated_at"),
    )


def like_counter_update(events: DataFrame, track: DataFrame, counter: DataFrame) -> DataFrame:
    """The counter after adding every accepted like of the log."""
    per_track = per_track_likes(distinct_likes(events)).join(_track_ids(track), "track_id", "left_semi")
    return apply_to_counter(counter, per_track)


def running_counts(accepted: DataFrame, counter: DataFrame) -> DataFrame:
    """For every accepted like, the track's count right after it.

    Likes are numbered per track by (created_at, event_id) with
    `number_rows`, which splits a hot track over many tasks.
    """
    numbered = number_rows(accepted, [F.col("created_at").asc(), F.col("event_id").asc()],
                           group=["track_id"], name="_nth")
    old = counter.select("track_id", F.col("like_count").alias("_old"))
    return (numbered.join(old, "track_id", "left")
            .select("event_id", "track_id", "created_at",
                    (F.coalesce("_old", F.lit(0).cast("bigint")) + F.col("_nth")).alias("like_count")))


def like_running_counts(events: DataFrame, track: DataFrame, counter: DataFrame) -> DataFrame:
    """Running counts of the accepted likes of a raw log."""
    return running_counts(accepted_likes(events, track), counter)


def like_counts(track: DataFrame, counter: DataFrame) -> DataFrame:
    """Stored count of every track, 0 without a counter row."""
    return (_track_ids(track).join(counter.select("track_id", "like_count"), "track_id", "left")
            .select("track_id", F.coalesce("like_count", F.lit(0).cast("bigint")).alias("like_count")))


# ---- trailing windows ---------------------------------------------------

def _in_window(as_of: datetime, window_minutes: int) -> Column:
    start = as_of - timedelta(minutes=window_minutes)
    c = F.col("created_at")
    return (c >= F.lit(start)) & (c <= F.lit(as_of))


def window_counts(events: DataFrame, track: DataFrame, as_of: datetime, window_minutes: int) -> DataFrame:
    """(track_id, inc_count): distinct likes per catalog track in [as_of - window, as_of].

    The time filter reaches the Parquet scan; the distinct count is planned
    on (track_id, event_id) first, which spreads a hot track evenly.
    """
    recent = events.filter(_in_window(as_of, window_minutes)).select("track_id", "event_id")
    counts = (recent.filter(F.col("track_id").isNotNull())
              .groupBy("track_id").agg(F.count_distinct("event_id").alias("inc_count")))
    return counts.join(_track_ids(track), "track_id", "left_semi")


def artist_names(tracks: DataFrame, track_artist: DataFrame, artist: DataFrame) -> DataFrame:
    """(track_id, artist_names) for a small set of tracks.

    Distinct names sorted ignoring case and accents, then exactly, joined by
    ', '; tracks without credits get no row (a later left join gives null).
    """
    credits = track_artist.join(F.broadcast(tracks.select("track_id")), "track_id", "inner")
    names = (credits.join(artist.select(F.col("id").alias("artist_id"), "name"), "artist_id", "inner")
             .select("track_id", "name").distinct())
    return names.groupBy("track_id").agg(joined_names())


def joined_names() -> Column:
    """Aggregate: names sorted ignoring case and accents, then exactly, joined by ', '."""
    return F.expr("listagg(name, ', ') WITHIN GROUP (ORDER BY collate(name, 'UNICODE_CI_AI'), name)").alias("artist_names")


def top_liked(events: DataFrame, track: DataFrame, track_artist: DataFrame, artist: DataFrame,
              as_of: datetime, window_minutes: int = DEFAULT_WINDOW,
              limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Top `limit` tracks by likes in the trailing window, with title and artists."""
    check_window(window_minutes)
    check_limit(limit)
    counts = window_counts(events, track, as_of, window_minutes)
    return rank_with_names(counts, track, track_artist, artist, limit)


def rank_with_names(counts: DataFrame, track: DataFrame, track_artist: DataFrame,
                    artist: DataFrame, limit: int, value: str = "inc_count") -> DataFrame:
    """Top `limit` of (track_id, value), ranked, with title and artist names.

    The top-k runs per partition before one merge; only the at most 200
    chosen rows are broadcast to fetch titles and names.
    """
    order = [F.col(value).desc(), F.col("track_id").asc()]
    top = counts.select("track_id", value).orderBy(*order).limit(limit)
    titles = track.select(F.col("id").alias("track_id"), "title").join(F.broadcast(top), "track_id", "inner")
    named = titles.join(artist_names(top, track_artist, artist), "track_id", "left")
    rank = F.row_number().over(Window.orderBy(*order))
    return named.select(rank.cast("int").alias("rank"), "track_id", value, "title", "artist_names")


def most_liked_tracks(events: DataFrame, track: DataFrame, track_artist: DataFrame, artist: DataFrame,
                      counter: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """All-time top tracks by cumulative likes once the log is added to the counter."""
    check_limit(limit)
    totals = like_counter_update(events, track, counter).join(_track_ids(track), "track_id", "left_semi")
    return rank_with_names(totals, track, track_artist, artist, limit, value="like_count")


def replay_instants(first: datetime, last: datetime, step_minutes: int) -> list[datetime]:
    """The instants first, first + step, ... up to last."""
    out, t = [], first
    while t <= last:
        out.append(t)
        t += timedelta(minutes=step_minutes)
    return out


def top_liked_replay(events: DataFrame, track: DataFrame, first_as_of: datetime, last_as_of: datetime,
                     step_minutes: int = 1440, window_minutes: int = 1440,
                     limit: int = DEFAULT_LIMIT, as_known: bool = False) -> DataFrame:
    """For each instant first, first + step, ..., last: the top tracks of its window.

    With `as_known`, an instant counts only the likes received by then.

    The window of instant k is [a_k - window, a_k], both ends included.
    When the window is a whole number m >= 4 of steps, likes are first counted
    per (track, step bucket), bucket b holding (a_(b-1), a_b]: the window of
    instant k is buckets k-m+1..k plus the likes exactly at a_(k-m). Each
    bucket count is spread over the m instants that contain it, so a hot
    track costs m rows per bucket, not per like. Other windows assign each
    like to its (at most m + 1) instants directly, which is cheaper when m
    is small. The top `limit` per instant is a
    row_number filter, which Spark pre-limits within each task before the
    shuffle.
    """
    check_limit(limit)
    counts = replay_counts(events, track, first_as_of, last_as_of, step_minutes, window_minutes, as_known)
    ranked = _top_of_each(counts, "inc_count", "track_id", limit)
    return ranked.select(_instant(first_as_of, step_minutes), "rank", "track_id", "inc_count")


def _top_of_each(counts: DataFrame, value: str, key: str, limit: int) -> DataFrame:
    """The `limit` highest rows of each replayed instant, ranked; ties go to the smaller key."""
    w = Window.partitionBy("_k").orderBy(F.col(value).desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= limit)


def _instant(first_as_of: datetime, step_minutes: int) -> Column:
    first_s = F.lit(first_as_of).cast("timestamp")
    return F.timestamp_seconds(F.unix_seconds(first_s) + F.col("_k") * F.lit(step_minutes * 60)).alias("as_of")


def replay_counts(events: DataFrame, track: DataFrame, first_as_of: datetime, last_as_of: datetime,
                  step_minutes: int, window_minutes: int, as_known: bool = False) -> DataFrame:
    """(_k, track_id, inc_count): likes per catalog track in the window of the k-th instant."""
    check_window(window_minutes)
    if step_minutes <= 0:
        raise ValueError("step_minutes must be positive")
    n_instants = len(replay_instants(first_as_of, last_as_of, step_minutes))
    span = (events.filter((F.col("created_at") >= F.lit(first_as_of - timedelta(minutes=window_minutes)))
                          & (F.col("created_at") <= F.lit(last_as_of)))
            .filter(F.col("track_id").isNotNull()))
    if not as_known and window_minutes % step_minutes == 0 and window_minutes // step_minutes >= BUCKETED_REPLAY_MIN_STEPS:
        return _replay_by_bucket(span, track, first_as_of, step_minutes, window_minutes // step_minutes, n_instants)
    counts = _replay_by_like(span, first_as_of, step_minutes, window_minutes, n_instants, as_known)
    return counts.join(_track_ids(track), "track_id", "left_semi")


def artist_likes_replay(events: DataFrame, track: DataFrame, track_artist: DataFrame, artist: DataFrame,
                        first_as_of: datetime, last_as_of: datetime, step_minutes: int = 1440,
                        window_minutes: int = 1440, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """For each instant first, first + step, ..., last: the top artists of its window.

    Likes are counted per instant and track before they meet the credits. Names are fetched for
    the ranked rows only.
    """
    check_limit(limit)
    per_track = replay_counts(events, track, first_as_of, last_as_of, step_minutes, window_minutes)
    per_artist = (per_track.join(track_artist.select("track_id", "artist_id").distinct(), "track_id")
                  .groupBy("_k", "artist_id").agg(F.sum("inc_count").alias("likes")))
    names = artist.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    return (_top_of_each(per_artist, "likes", "artist_id", limit).join(names, "artist_id")
            .select(_instant(first_as_of, step_minutes), "rank", "artist_id", "artist_name", "likes"))


def chart_corrections(events: DataFrame, track: DataFrame, first_as_of: datetime, last_as_of: datetime,
                      step_minutes: int = 1440, window_minutes: int = 1440, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Tracks whose rank in a past top list changes once late likes are in.

    Compares, for each instant, the list made from the likes received by then with the list made
    from all. A track that one of them lacks has a null rank and count there.
    """
    lists = {name: top_liked_replay(events, track, first_as_of, last_as_of, step_minutes, window_minutes, limit, known)
             .withColumnsRenamed({"rank": f"{name}_rank", "inc_count": f"{name}_count"})
             for name, known in (("published", True), ("final", False))}
    return (lists["published"].join(lists["final"], ["as_of", "track_id"], "full")
            .where("NOT (published_rank <=> final_rank)")
            .select("as_of", "track_id", "published_rank", "published_count", "final_rank", "final_count"))


def counter_audit(before: DataFrame, after: DataFrame, log: DataFrame) -> DataFrame:
    """Tracks whose counter gained more or fewer likes than the event log holds for them.

    `before` and `after` are counters (track_id, like_count), `log` the stored events (id,
    track_id) between them; an event written twice counts once. `difference` is positive where the
    counter took too many likes and negative where it missed some. Tracks that agree are left out.
    """
    logged = log.groupBy("track_id").agg(F.count_distinct("id").alias("log_likes"))
    columns = ["previous_count", "stored_count", "log_likes"]
    sides = [before.select("track_id", F.col("like_count").alias("previous_count")),
             after.select("track_id", F.col("like_count").alias("stored_count")), logged]
    joined = sides[0].join(sides[1], "track_id", "full").join(sides[2], "track_id", "full")
    return (joined.select("track_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns])
            .withColumn("difference", F.col("stored_count") - F.col("previous_count") - F.col("log_likes"))
            .where("difference != 0"))


def hourly_likes(log: DataFrame, before: datetime) -> DataFrame:
    """(track_id, hour, likes): distinct likes created before an instant, per track and UTC clock hour."""
    seconds = F.unix_seconds("created_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    return (log.where(F.col("created_at") < F.lit(before)).groupBy("track_id", hour.alias("hour"))
            .agg(F.count_distinct("id").alias("likes")))


def track_listeners(accepted: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per liked track: likes, different listeners, repeated and anonymous likes, most by one listener.

    `listeners` names the listener of a like (event_id, listener_id); without one it is anonymous.
    Likes are counted per track and listener first, which spreads a hot track over many tasks.
    """
    known = F.col("listener_id").isNotNull()
    each = (accepted.join(listeners, "event_id", "left").groupBy("track_id", "listener_id").agg(F.count("*").alias("n")))
    return (each.groupBy("track_id").agg(
        F.sum("n").alias("likes"), F.count_if(known).alias("listeners"),
        F.sum(F.when(known, F.col("n") - 1).otherwise(0)).alias("repeat_likes"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("anonymous_likes"),
        F.max(F.when(known, F.col("n")).otherwise(0)).alias("top_listener_likes")))


def name_tracks(ranked: DataFrame, track: DataFrame, track_artist: DataFrame, artist: DataFrame) -> DataFrame:
    """Ranked rows with the title and artist names of their track_id."""
    ids = ranked.select("track_id").distinct()
    credits = (track_artist.join(ids, "track_id", "left_semi")
               .join(artist.select(F.col("id").alias("artist_id"), "name"), "artist_id").select("track_id", "name").distinct())
    return (ranked.join(track.select(F.col("id").alias("track_id"), "title"), "track_id")
            .join(credits.groupBy("track_id").agg(joined_names()), "track_id", "left"))


def _rel_micros(first_as_of: datetime, time_col: str = "created_at") -> Column:
    return F.unix_micros(F.col(time_col)) - F.unix_micros(F.lit(first_as_of).cast("timestamp"))


def _replay_by_bucket(span: DataFrame, track: DataFrame, first_as_of: datetime, step_minutes: int, m: int,
                      n_instants: int) -> DataFrame:
    # The number of tasks follows the size of the log, so that none has to hold more of a larger log.
    tasks = TASKS_PER_SPLIT * span.rdd.getNumPartitions()
    step_us = F.lit(step_minutes * 60 * 1_000_000)
    rel = _rel_micros(first_as_of)
    rem = F.pmod(rel, step_us)
    bucket = ((rel - rem) / step_us).cast("long") + F.when(rem == 0, 0).otherwise(1)
    per_like = (span.select("event_id", "track_id", bucket.alias("_b"), (rem == 0).alias("_edge"))
                .repartition(tasks, "track_id", "_b")
                .groupBy("track_id", "_b", "event_id").agg(F.bool_or("_edge").alias("_edge")))
    per_bucket = (per_like.groupBy("track_id", "_b")
                  .agg(F.count("event_id").alias("_n"), F.count(F.when(F.col("_edge"), F.col("event_id"))).alias("_e"))
                  .join(_track_ids(track), "track_id", "left_semi"))
    inside = per_bucket.select("track_id", F.explode(F.sequence("_b", F.col("_b") + (m - 1))).alias("_k"),
                               F.col("_n").alias("_c"))
    edge = per_bucket.filter(F.col("_e") > 0).select("track_id", (F.col("_b") + m).alias("_k"),
                                                     F.col("_e").alias("_c"))
    return (inside.unionByName(edge).filter((F.col("_k") >= 0) & (F.col("_k") < n_instants))
            .repartition(tasks, "_k", "track_id").groupBy("_k", "track_id").agg(F.sum("_c").alias("inc_count")))


def _replay_by_like(span: DataFrame, first_as_of: datetime, step_minutes: int, window_minutes: int,
                    n_instants: int, as_known: bool) -> DataFrame:
    step_us, win_us = step_minutes * 60 * 1_000_000, window_minutes * 60 * 1_000_000
    rel = _rel_micros(first_as_of, "created_at")
    seen = F.greatest(rel, _rel_micros(first_as_of, "received_at")) if as_known else rel
    # instants k with a_k - window <= t <= a_k: ceil(rel / step) <= k <= floor((rel + window) / step)
    lo_rem = F.pmod(seen, F.lit(step_us))
    k_lo = ((seen - lo_rem) / F.lit(step_us)).cast("long") + F.when(lo_rem == 0, 0).otherwise(1)
    hi = rel + F.lit(win_us)
    k_hi = ((hi - F.pmod(hi, F.lit(step_us))) / F.lit(step_us)).cast("long")
    k_lo = F.greatest(k_lo, F.lit(0))
    k_hi = F.least(k_hi, F.lit(n_instants - 1))
    assigned = (span.select("event_id", "track_id", k_lo.alias("_lo"), k_hi.alias("_hi"))
                .filter(F.col("_lo") <= F.col("_hi"))
                .select("event_id", "track_id", F.explode(F.sequence("_lo", "_hi")).alias("_k")))
    return assigned.groupBy("_k", "track_id").agg(F.count_distinct("event_id").alias("inc_count"))


def artist_likes_window(events: DataFrame, track: DataFrame, track_artist: DataFrame,
                        artist: DataFrame, as_of: datetime, window_minutes: int = 1440,
                        limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Top artists by likes on their credited tracks in the trailing window.

    A like of a track with two artists counts for each; a credit listed
    twice counts once. Counts are per track before joining credits, so the
    join and the de-duplication see only liked tracks.
    """
    check_window(window_minutes)
    check_limit(limit)
    per_track = window_counts(events, track, as_of, window_minutes)
    per_artist = (per_track.join(track_artist.select("track_id", "artist_id"), "track_id", "inner")
                  .dropDuplicates(["track_id", "artist_id"])
                  .groupBy("artist_id").agg(F.sum("inc_count").alias("likes")))
    top = per_artist.orderBy(F.col("likes").desc(), F.col("artist_id").asc()).limit(limit)
    names = artist.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    named = names.join(F.broadcast(top), "artist_id", "inner")
    rank = F.row_number().over(Window.orderBy(F.col("likes").desc(), F.col("artist_id").asc()))
    return named.select(rank.cast("int").alias("rank"), "artist_id", "artist_name",
                        F.col("likes").cast("bigint"))
