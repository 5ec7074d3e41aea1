"""Maintenance jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from cadenza.plans import maintenance, maintenance_sql
from tests.compare import assert_same

CASES = {
    "check_constraints": (maintenance.check_constraints, maintenance_sql.CHECK_CONSTRAINTS_SQL),
    "delete_artist_cascade": (maintenance.delete_artist_cascade, maintenance_sql.DELETE_ARTIST_CASCADE_SQL),
    "delete_album_set_null": (maintenance.delete_album_set_null, maintenance_sql.DELETE_ALBUM_SET_NULL_SQL),
    "delete_track_cascade": (maintenance.delete_track_cascade, maintenance_sql.DELETE_TRACK_CASCADE_SQL),
    "publish_catalog": (maintenance.publish_catalog, maintenance_sql.PUBLISH_CATALOG_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_maintenance_matches_reference_sql(spark, name, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    assert_same(job(spark, d), d, sql)
