"""Rules for cleaning and keying single values, one case for each clause."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cadenza.functions import text as X


def apply(spark, rule, *values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule("v")).collect()]


def test_trimming_strips_control_characters_and_blanks_only(spark):
    assert apply(spark, X.trim_to_null, "\x1f\r\n tide pool\x07 ", "\x0b", " thin ", None) == \
        ["tide pool", None, " thin ", None]


def test_blank_lines(spark):
    # a figure space does not break a line and so is no white space here; an en quad is
    assert apply(spark, X.is_blank, "\x0c\r", " ", " 　", "-") == [True, False, True, False]


@pytest.mark.parametrize("value,kept", [
    ("1987-10-31", True), ("\t1987-10-31\n", True), ("1987-11-31", False), ("1900-02-29", False),
    ("2000-02-29", True), ("31-10-1987", False), ("1987-10-31T00", False), ("1987.10.31", False), ("87-10-31", False)])
def test_dates_are_real_days_in_one_form(spark, value, kept):
    (got,) = apply(spark, X.parse_iso_date, value)
    assert (str(got) if got else None) == (value.strip() if kept else None)


@pytest.mark.parametrize("value,seconds", [
    ("12:34", 754), ("0:59", 59), ("+2:+5", 125), ("\t2 : 5\n", 125), ("2:05::", 125), ("35791:23", 2147483),
    ("35791:24", None), ("2:99", None), ("2:-5", None), (":", None), ("2.5:00", None), ("125", None), ("0:2:05", None)])
def test_durations_are_minutes_and_seconds(spark, value, seconds):
    assert apply(spark, X.parse_duration_ms, value) == [seconds and seconds * 1000]


def test_explicit_is_an_untrimmed_yes(spark):
    assert apply(spark, X.explicit_flag, "yES", "yes\t", "1", None) == [True, False, False, False]


def test_credits_keep_order_case_and_repeats(spark):
    got = apply(spark, X.split_credits, "Petra Lund,\tOmar  Vale\x00,Petra Lund", ",\n,", "Lund; Vale", None)
    assert got == [["Petra Lund", "Omar  Vale", "Petra Lund"], [], ["Lund; Vale"], []]


@pytest.mark.parametrize("same", [
    ["Petra Lund", "PETRA-LUND", "p.e.t.r.a lund", "Pétrâ Lünd", "Ｐｅｔｒａ Ｌｕｎｄ", "Pétra Lund"],
    ["Oﬃce 9", "office９", "OFFICE ⁹"], ["노을 Club", "노을club", "노을 club"],
    ["", "...", "Ночь", "東京", "かな", "ßþ"[1:]]])
def test_names_that_differ_in_form_share_a_key(spark, same):
    keys = set(apply(spark, X.match_key, *same))
    assert len(keys) == 1 and None not in keys


def test_keys_keep_latin_letters_digits_and_korean(spark):
    assert apply(spark, X.match_key, "Zürich 21 (Живой) 봄", None) == ["zurich21봄", None]


def test_track_identity(spark):
    df = spark.createDataFrame([(["vale", "lund"],), (["lund", "vale"],), (["lund", "lund"],), ([],)], "k array<string>")
    keys = [r[0] for r in df.select(X.track_key(F.lit("ebb"), F.lit(None), F.lit("1987-10-31"), "k")).collect()]
    assert keys == ["ebb||1987-10-31|lund,vale"] * 2 + ["ebb||1987-10-31|lund,lund", "ebb||1987-10-31|"]
    assert apply(spark, X.sha256_hex, keys[0]) == [hashlib.sha256(keys[0].encode()).hexdigest()]
