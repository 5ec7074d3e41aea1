"""Streams that start anew: no input is lost or applied twice."""

from __future__ import annotations

import datetime as dt
import os

from cadenza.operators.likes import like_counter_update
from cadenza.plans import ingest
from cadenza.plans.likes import read_like_state
from cadenza.sources.tables import empty_catalog, read_like_events, read_source_catalog
from cadenza.streaming.likes import run_like_stream


def _deliver(folder: str, name: str, song: str) -> None:
    # made-up delivery file for the test
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write('{"Artist(s)": "Petra Lund", "song": "%s", "Album": "Tides"}\n' % song)


def _finish(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_likes_with_a_new_checkpoint(spark, sf0001, scratch):
    events = read_like_events(spark, sf0001)
    half = events.agg({"received_at": "max"}).first()[0] - dt.timedelta(days=15)
    catalog = read_source_catalog(spark, sf0001, ["track", "track_artist", "artist", "like_counter"])
    events.where(events.received_at <= half).coalesce(1).write.parquet(f"{scratch}/one")
    events.where(events.received_at > half).coalesce(1).write.parquet(f"{scratch}/two")
    for folder, state in (("one", "first"), ("two", "second"), ("two", "third")):
        _finish(run_like_stream(spark, f"{scratch}/{folder}", f"{scratch}/store", f"{scratch}/{state}", catalog))
    got = read_like_state(spark, f"{scratch}/store")["like_counter"]
    want = like_counter_update(events, catalog["track"], catalog["like_counter"])
    count = lambda df: sorted((r.track_id, r.like_count) for r in df.collect())
    assert count(got) == count(want)
