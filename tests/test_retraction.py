"""Files taken back out of a published catalog, against a plain merge of all other files."""

from __future__ import annotations

import os

import pytest

from cadenza import schemas
from cadenza.plans import ingest as I
from cadenza.plans.retraction import retract_files
from cadenza.sources import catalog_store
from cadenza.sources.tables import read_source_catalog
from tests.compare import normalise
from tests.feed_model import Feed, load, merge

KEYS = {"artist": "name_key", "album": "album_key", "track": "track_hash"}


def rows_of(tables: dict) -> dict[str, list]:
    return {n: normalise(tables[n].select(*schemas.CATALOG_TABLES[n].fieldNames()).collect()) for n in schemas.INGEST_TABLES}


def expected_tables(source: str, feed: list[dict], published: dict, without: set[str]) -> dict[str, list]:
    """The merge of all other files, with the ids that the published catalog gave."""
    lines = [r for r in feed if r["file_name"] not in without]
    model = merge(Feed(lines), {n: load(source, f"cat_{n}") for n in I.CATALOG_INPUT_TABLES}, I.DEFAULT_LOAD_TIME)
    ids = {}
    for n, key in KEYS.items():
        known = {r[key]: r["id"] for r in published[n].collect()}
        ids[f"{n}_id"] = {r["id"]: known[r[key]] for r in model[n]}
        ids[n] = ids[f"{n}_id"]
    out = {}
    for n in schemas.INGEST_TABLES:
        columns = schemas.CATALOG_TABLES[n].fieldNames()
        out[n] = normalise([[ids[n if c == "id" else c].get(r[c]) if c in ids or c == "id" else r[c] for c in columns] for r in model[n]])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_like_a_merge_without_the_files(spark, scratch, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    # The given feed is one file; its lines are dealt to five, so that most keys are in several.
    feed = [r | {"file_name": f"file-{r['line_no'] % 5}"} for r in load(source, "feed_lines")]
    lines = spark.createDataFrame([tuple(r[c] for c in schemas.FEED_LINES.fieldNames()) for r in feed], schemas.FEED_LINES)
    before = I.one_row_per_credit(read_source_catalog(spark, source, I.CATALOG_INPUT_TABLES))
    published = I.ingest(spark, lines, scratch, base=before).tables

    def retract(name: str) -> dict[str, list]:
        return rows_of(catalog_store.read_version(spark, scratch, retract_files(spark, scratch, lines, [name], before)))

    once = retract("file-4")
    assert once == expected_tables(source, feed, published, {"file-4"}) != rows_of(published)
    assert retract("file-4") == once
    assert retract("never delivered") == once
    assert retract("file-1") == expected_tables(source, feed, published, {"file-1", "file-4"})
