"""The history of each track: which values the feed gave it, from which record until which.

A version is a run of a track's successive records that leave it in the same state. Finding the
runs needs each record's predecessor, and one track may hold a large share of all records, so no
window spans a whole track. Records are dealt out in input order per track, in slices of similar
size. Each slice finds its own runs; what it must know of earlier slices is the state that its
first track had reached there, which is at most one row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.feed import record_order
from cadenza.sources.tables import staged

# A record replaces all of these, with nulls too; lyrics stay until a record brings new ones.
_ABOUT = ["title", "duration_ms", "duration_str", "genre", "emotion", "explicit", "popularity"]
REPLACED = [*_ABOUT, *schemas.AUDIO_COLUMNS]


def track_history(keyed: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per track and version: its span of records, their number, and the state.

    Versions count from 1 in input order. `to_file_name` and `to_line_no` name the record that began
    the next version, and are null for the latest. Values that come back later make a new version.
    """
    slices = slices or int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored first: dealing by range looks at its input twice, and lines are costly to decode.
    records = staged(keyed.select("track_hash", record_order().alias("at"), F.struct(*REPLACED).alias("given"), "lyrics"), "track-records")
    dealt = staged(records.repartitionByRange(slices, "track_hash", "at").withColumn("slice", F.spark_partition_id()), "track-slices")
    so_far = Window.partitionBy("track_hash", "slice").orderBy("at")
    earlier = Window.partitionBy("track_hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)

    ends = dealt.groupBy("track_hash", "slice").agg(
        F.max_by("given", "at").alias("given"), F.max_by("lyrics", F.when(F.col("lyrics").isNotNull(), F.col("at"))).alias("lyrics"))
    reached = ends.select("track_hash", "slice", F.last("given").over(earlier).alias("given_before"),
                          F.last("lyrics", ignorenulls=True).over(earlier).alias("lyrics_before")).where("given_before IS NOT NULL")
    given_before = F.coalesce(F.lag("given").over(so_far), "given_before")
    lyrics_before = F.coalesce(F.last("lyrics", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), "lyrics_before")
    changed = ~F.col("given").eqNullSafe(F.col("before")) | (F.col("lyrics").isNotNull() & ~F.col("lyrics").eqNullSafe(F.col("sung")))
    runs = staged(dealt.join(reached, ["track_hash", "slice"], "left")
                  .select("track_hash", "slice", "at", "given", "lyrics", given_before.alias("before"), lyrics_before.alias("sung"))
                  .withColumn("nth", F.sum(changed.cast("long")).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy("track_hash", "slice", "nth")
                  .agg(F.min("at").alias("at"), F.count("*").alias("records"),
                       F.min_by(F.struct("given", F.coalesce("lyrics", "sung").alias("lyrics")), "at").alias("state")), "track-runs")

    begun = runs.groupBy("track_hash", "slice").agg(F.max("nth").alias("versions"))
    begun = begun.select("track_hash", "slice", F.coalesce(F.sum("versions").over(earlier), F.lit(0)).alias("versions_before"))
    version = F.col("versions_before") + F.col("nth")
    # A run goes on with the last version of the slice before (nth is 0), or it ends the version before its own.
    own = F.struct(version.alias("version"), "at", "records", "state", F.lit(None).cast(runs.schema["at"].dataType).alias("until"))
    ended = F.struct((version - 1).alias("version"), F.lit(None).cast(runs.schema["at"].dataType).alias("at"), F.lit(0).cast("long").alias("records"),
                     F.lit(None).cast(runs.schema["state"].dataType).alias("state"), F.col("at").alias("until"))
    spans = (runs.join(begun, ["track_hash", "slice"])
             .select("track_hash", F.explode(F.when(F.col("nth") > 0, F.array(own, ended)).otherwise(F.array(own))).alias("v"))
             .select("track_hash", "v.*").where("version > 0").groupBy("track_hash", "version")
             .agg(F.min("at").alias("at"), F.min("until").alias("until"), F.sum("records").alias("records"),
                  F.min_by("state", "at").alias("state")))
    values = {c: F.col(f"state.given.{c}") for c in REPLACED} | {"lyrics": F.col("state.lyrics")}
    return spans.select(
        "track_hash", F.col("version").cast("int").alias("version"),
        F.col("at.file_name").alias("from_file_name"), F.col("at.line_no").alias("from_line_no"),
        F.col("until.file_name").alias("to_file_name"), F.col("until.line_no").alias("to_line_no"), "records",
        *[values[c].alias(c) for c in (*_ABOUT, "lyrics", *schemas.AUDIO_COLUMNS)])

