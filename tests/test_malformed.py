"""A malformed feed line fails every job that decodes the feed."""

from __future__ import annotations

import pytest

from cadenza.plans import feed


@pytest.fixture()
def bad_source(spark, scratch):
    # made-up feed lines for the test; line 3 is not a JSON object
    good = '{"Artist(s)": "IU", "song": "A", "Album": "X", "Release Date": "2020-01-01", "Popularity": "7"}'
    rows = [("f.ndjson", 1, good), ("f.ndjson", 2, "  "), ("f.ndjson", 3, "[1, 2]"), ("f.ndjson", 4, good)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    df.write.parquet(f"{scratch}/feed_lines.parquet")
    return scratch


@pytest.mark.parametrize("job", [feed.decode_feed, feed.clean_feed, feed.explode_credits, feed.key_artists,
                                 feed.fingerprint_tracks, feed.extract_artists, feed.extract_tracks,
                                 feed.feed_parse_report, feed.link_track_artists])
def test_malformed_line_fails(spark, bad_source, job):
    with pytest.raises(Exception, match="malformed feed line f.ndjson:3"):
        job(spark, bad_source).collect()


def test_scan_does_not_decode(spark, bad_source):
    assert feed.scan_feed_lines(spark, bad_source).count() == 3


# made-up lines for the test, each malformed in its own way
MALFORMED = [
    "{'song': 'x'}", '{"song":"x"} garbage', '{"song":"x"}{"song":"y"}', '{"song":"x"},{"song":"y"}', '"x"', "7", "null",
    '{"song":"x"', '{"Tempo":"120.5d"}', '{"Tempo":"NaN"}', '{"Tempo":"Infinity"}', '{"Tempo":NaN}', '{"Tempo":"120.5"}',
    '{"song":"x"}],"r":[{"song":"y"}', '{"song":"x"}],"q":[{"a":2}', '{"song":"x"}]} {"z":[1', '{"song":"x"},{}]} {"z":[1',
    '{"song":"x"},{"song":"y"', '{"song":[1',
    '{"Popularity":""}', '{"Popularity":"4.5"}', '{"Popularity":4.5}', '{"Energy":"many"}', '{"Energy":"99999999999"}',
]


@pytest.mark.parametrize("line", MALFORMED)
def test_strict_decoding(spark, line):
    from cadenza.operators.feed import decode_feed as decode

    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    with pytest.raises(Exception, match="malformed feed line f:1"):
        decode(df).collect()


def test_accepted_numbers(spark):
    from cadenza.operators.feed import decode_feed as decode

    # made-up line for the test
    line = ' {"Tempo": 0.5, "Loudness (db)": 1e-1, "Popularity": " 40 ", "Energy": 7, "song": true, "new": [1]} '
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    row = decode(df).first()
    assert (row.tempo, row.loudness, row.popularity, row.energy, row.song) == (0.5, 0.1, 40, 7, "true")


def test_ingest_refuses_malformed_lines(spark, scratch):
    from cadenza.plans import ingest
    from cadenza.sources import catalog_store

    # made-up lines for the test; the second has text after its object
    rows = [("f", 1, '{"song":"x"}'), ("f", 2, '{"song":"x"} y')]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    with pytest.raises(Exception, match="malformed feed line f:2"):
        ingest.ingest(spark, df, f"{scratch}/none")
    assert catalog_store.latest_manifest(spark, f"{scratch}/none") is None


def test_numbers_in_text_fields_keep_their_digits(spark):
    from cadenza.operators.feed import decode_feed as decode

    # made-up lines for the test
    lines = ['{"song": 1.10, "Album":-2.50e3, "text": "1.10", "Genre": 7, "Length": "a \\"song\\": 9.90"}', '{"x": "song", "song": "1999"}']
    df = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    a, b = decode(df).orderBy("line_no").collect()
    assert (a.song, a.album, a.text, a.genre, a.length, b.song) == ("1.10", "-2.50e3", "1.10", "7", 'a "song": 9.90', "1999")


def test_a_line_is_parsed_once(spark):
    from cadenza.operators.feed import decode_feed as decode

    df = spark.createDataFrame([("f", 1, "{}")], "file_name string, line_no bigint, line string")
    plan = decode(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
