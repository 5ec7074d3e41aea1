"""Track history against a plain loop over the records of each track."""

from __future__ import annotations

import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cadenza.operators import feed as FD
from cadenza.operators.history import REPLACED, track_history
from cadenza.plans import feed
from cadenza.schemas import AUDIO_COLUMNS
from tests.compare import normalise


def plain_history(records: list[dict]) -> list[tuple]:
    """Versions of the tracks of `records`, which are in input order."""
    out = []
    records = sorted(records, key=lambda r: (r["track_hash"], r["file_name"], r["line_no"]))
    for track, rows in groupby(records, key=lambda r: r["track_hash"]):
        lyrics, versions = None, []
        for r in rows:
            lyrics = r["lyrics"] if r["lyrics"] is not None else lyrics
            state = r | {"lyrics": lyrics}
            state = tuple(state[c] for c in [*REPLACED[:7], "lyrics", *AUDIO_COLUMNS])
            if versions and versions[-1][-1] == state:
                versions[-1][2] += 1
            else:
                versions.append([r["file_name"], r["line_no"], 1, state])
        for n, (name, line, count, state) in enumerate(versions):
            until = versions[n + 1][:2] if n + 1 < len(versions) else (None, None)
            out.append((track, n + 1, name, line, *until, count, *state))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_feed(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cleaned = feed.clean_feed(spark, source).dropDuplicates(["file_name", "line_no"])
    marked = cleaned.join(feed.fingerprint_tracks(spark, source).distinct(), ["file_name", "line_no"])
    copies = feed.scan_feed_lines(spark, source).groupBy("file_name", "line_no").count()
    records = [r.asDict() for r in marked.join(copies, ["file_name", "line_no"]).collect() for _ in range(r["count"])]
    got = feed.track_history(spark, source)
    assert normalise(got.collect()) == normalise(plain_history(records))
    latest = got.where("to_file_name IS NULL")
    for extracted in (feed.extract_lyrics(spark, source), feed.extract_audio(spark, source)):
        kept = latest if "tempo" in extracted.columns else latest.where("lyrics IS NOT NULL")
        assert normalise(kept.select(extracted.columns).collect()) == normalise(extracted.collect())


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_one_track_over_many_slices(spark, slices):
    """A made-up track whose values and lyrics come, go and return, beside small ones."""
    rows = spark.range(400).select(
        F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("t"), F.col("id") % 7)).alias("track_hash"),
        F.concat(F.lit("file-"), F.floor(F.col("id") / 150)).alias("file_name"), (F.col("id") % 150).alias("line_no"),
        F.when(F.col("id") % 90 == 5, F.concat(F.lit("words "), F.floor(F.col("id") / 200))).alias("lyrics"),
        *[F.lit(None).cast("int").alias(c) for c in REPLACED if c not in ("title", "popularity")],
        F.lit("a").alias("title"), F.when(F.col("id") % 100 < 70, F.floor(F.col("id") / 25) % 3).alias("popularity"))
    expected = plain_history([r.asDict() for r in rows.collect()])
    assert normalise(track_history(rows, slices).collect()) == normalise(expected)
    assert max(v[1] for v in expected) > 10


def test_empty_feed(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert track_history(FD.keyed_feed(FD.decode_feed(lines))).count() == 0
