"""Feed jobs that need no match key, against their reference SQL."""

from __future__ import annotations

import os

import pytest

from cadenza.plans import feed, feed_sql
from tests.compare import assert_same

CASES = {
    "scan_feed_lines": (feed.scan_feed_lines, feed_sql.SCAN_FEED_LINES_SQL),
    "decode_feed": (feed.decode_feed, feed_sql.DECODE_FEED_SQL),
    "clean_feed": (feed.clean_feed, feed_sql.CLEAN_FEED_SQL),
    "explode_credits": (feed.explode_credits, feed_sql.EXPLODE_CREDITS_SQL),
    "feed_parse_report": (feed.feed_parse_report, feed_sql.FEED_PARSE_REPORT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feed_matches_reference_sql(spark, name, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    assert_same(job(spark, d), d, sql)
