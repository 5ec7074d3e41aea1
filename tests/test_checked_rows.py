"""Which rows the constraint check of a changed catalog looks at. All rows are made up."""

from __future__ import annotations

import json

import pytest

from cadenza import schemas
from cadenza.plans import ingest, maintenance, retraction


@pytest.fixture()
def checked(monkeypatch):
    """The number of rows of each table that the last check took as changed."""
    found = {}

    def spy(module):
        real = module.require_constraints

        def check(tables, changed=None, removed=None):
            found.clear()
            found.update({n: df.count() for n, df in (tables if changed is None else changed).items()})
            real(tables, changed, removed)

        monkeypatch.setattr(module, "require_constraints", check)

    for module in (ingest, maintenance, retraction):
        spy(module)
    return found


def feed(spark, name, songs):
    lines = [json.dumps({"Artist(s)": f"A{k}", "song": f"S{k}", "Album": f"L{k}", "text": name}) for k in songs]
    return spark.createDataFrame([(name, k, line) for k, line in enumerate(lines, 1)], schemas.FEED_LINES)


def test_a_load_checks_the_tracks_it_brings(spark, scratch, checked):
    ingest.ingest(spark, feed(spark, "a", range(60)), scratch)
    ingest.ingest(spark, feed(spark, "b", [3, 99]), scratch)
    assert (checked["track"], checked["track_lyrics"], checked["audio_feature"]) == (2, 2, 2)


def test_a_takedown_checks_no_rows_that_stay(spark, scratch, checked):
    ingest.ingest(spark, feed(spark, "a", range(60)), scratch)
    maintenance.take_down_artist(spark, scratch, 1)
    assert sum(checked.values()) == 0


def test_a_retraction_checks_the_tracks_of_its_file(spark, scratch, checked):
    lines = feed(spark, "a", range(60)).unionByName(feed(spark, "b", [3, 99]))
    before = ingest.empty_catalog(spark, ingest.CATALOG_INPUT_TABLES)
    ingest.ingest(spark, lines, scratch, base=before)
    retraction.retract_files(spark, scratch, lines, ["b"], before)
    assert (checked["track"], checked["track_lyrics"], checked["audio_feature"]) == (1, 1, 1)
