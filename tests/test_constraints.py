"""Constraint counts against a row-by-row count in plain Python."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cadenza import schemas
from cadenza.plans import maintenance

NAMES = ["artist", "album", "album_artist", "track", "track_artist", "track_lyrics", "audio_feature",
         "like_counter"]


def brute_force(source_dir: str) -> dict[tuple[str, str], int]:
    t = {n: pq.read_table(f"{source_dir}/cat_{n}.parquet").to_pylist() for n in NAMES}
    out = {}
    for n, rows in t.items():
        pk = schemas.PRIMARY_KEYS[n]
        keys = Counter(tuple(r[c] for c in pk) for r in rows if all(r[c] is not None for c in pk))
        null_pk = sum(any(r[c] is None for c in pk) for r in rows)
        out[(n, "primary_key")] = null_pk + sum(v for v in keys.values() if v > 1)
        out[(n, "not_null")] = sum(any(r[c] is None for c in schemas.NOT_NULL[n]) for r in rows)
        if n in schemas.MAX_LENGTHS:
            lim = schemas.MAX_LENGTHS[n]

            def over(r):
                bad = any(r[c] is not None and len(r[c]) > m for c, m in lim.items())
                return bad or (n == "track" and r["track_hash"] is not None and len(r["track_hash"]) != 64)

            out[(n, "length")] = sum(over(r) for r in rows)
        if n in schemas.UNIQUE_KEYS:
            k = schemas.UNIQUE_KEYS[n]
            c = Counter(r[k] for r in rows if r[k] is not None)
            out[(n, "unique_key")] = sum(v for v in c.values() if v > 1)
        refs = [(c, p) for c, p in schemas.FOREIGN_KEYS.get(n, []) if p in t]
        if refs:
            ids = {p: {r["id"] for r in t[p]} for _, p in refs}
            out[(n, "foreign_key")] = sum(
                any(r[c] is not None and r[c] not in ids[p] for c, p in refs) for r in rows)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_constraint_counts(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.table_name, r.rule): r.violations for r in maintenance.check_constraints(spark, d).collect()}
    want = brute_force(d)
    assert len(got) == 29
    assert got == want


def test_orphan_rows_count_once(spark):
    # made-up rows for the test: one credit points at a missing album and a missing artist
    from cadenza.operators.merge import check_constraints

    artist = spark.createDataFrame([(1, "a", "a", None)], schemas.ARTIST)
    album = spark.createDataFrame([(1, "x", None, "x|null", None, None)], schemas.ALBUM)
    bridge = spark.createDataFrame([(1, 1), (9, 9), (9, 1), (1, 1)], schemas.ALBUM_ARTIST)
    got = {(r.table_name, r.rule): r.violations
           for r in check_constraints({"artist": artist, "album": album, "album_artist": bridge}).collect()}
    assert got[("album_artist", "foreign_key")] == 2
    assert got[("album_artist", "primary_key")] == 2
    assert got[("artist", "not_null")] == 1
