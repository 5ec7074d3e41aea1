"""Keyset paging law: following the cursors yields the full ranking exactly once."""

from __future__ import annotations

import random

import pytest

from cadenza.operators.paging import SortKey, fetch_page, seek_past

ORDERS = {
    "leaderboard": [SortKey("album_count", descending=True), SortKey("artist_id")],
    "discography": [SortKey("release_year", descending=True), SortKey("album_id")],
}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("kind", sorted(ORDERS))
def test_pages_concatenate(spark, seed, kind):
    rnd = random.Random(seed)
    n = rnd.randint(0, 90)
    ids = rnd.sample(range(1, 10_000), n)
    # few distinct values, so ties on the first key are common
    rows = [(i, rnd.randint(1, 6)) for i in ids]
    a, b = ("artist_id", "album_count") if kind == "leaderboard" else ("album_id", "release_year")
    df = spark.createDataFrame(rows, f"{a} bigint, {b} bigint")
    keys = ORDERS[kind]
    size = rnd.randint(1, 25)
    seen, cursor, pages = [], None, 0
    while True:
        page = fetch_page(df, keys, cursor, size)
        pages += 1
        seen += [(r[b], r[a]) for r in page.rows]
        assert len(page.rows) <= size
        if page.cursor is None:
            break
        assert page.has_next and len(page.rows) == size
        cursor = page.cursor
    want = sorted(((v, i) for i, v in rows), key=lambda t: (-t[0], t[1]))
    assert seen == want
    assert pages == max(1, -(-n // size))


def test_seek_predicate_is_strict(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 4)], "artist_id bigint, album_count bigint")
    cond = seek_past(ORDERS["leaderboard"], (5, 1))
    assert sorted(r.artist_id for r in df.filter(cond).collect()) == [2, 3]
