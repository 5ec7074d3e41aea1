"""Column rules on generated strings, against the plain-Python model."""

from __future__ import annotations

import random

from cadenza.functions import text as X
from tests import feed_model as FM

# Characters the generator draws from: ASCII letters, digits and punctuation,
# white space and control characters, accented Latin, full-width forms,
# ligatures, Hangul syllables and jamo, Cyrillic, CJK, combining marks.
ALPHABET = (
    "abcXYZ019 ,:+-!?.&'/\t\n\r\x0b\x0c\x00\x1f"
    "éÉèüÜñÑøØßÆçÇ"
    "ＡＢＣａｂｃ０１２：，"
    "ﬁﬂ"
    "가나다한글아이유ㄱㅏ"
    "КиноЖЁ"
    "宇多田光"
    "́̈  　"
)


def _strings(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = rnd.randint(0, 12)
        out.append("".join(rnd.choice(ALPHABET) for _ in range(k)))
    # shapes close to durations and dates, with padding and odd parts
    for _ in range(n // 2):
        mm, ss = rnd.randint(0, 120), rnd.randint(0, 99)
        out.append(rnd.choice(["", " ", "\t", "+"]) + f"{mm:02d}" + rnd.choice([":", " :", ": ", "::"])
                   + f"{ss:02d}" + rnd.choice(["", ":", " ", "::", ":1"]))
        y, m, d = rnd.randint(1900, 2100), rnd.randint(0, 13), rnd.randint(0, 32)
        out.append(rnd.choice(["", " "]) + f"{y:04d}-{m:02d}-{d:02d}" + rnd.choice(["", " ", "x"]))
    return out


def test_rules_match_model(spark):
    values = _strings(7, 400)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select(
        "i",
        X.trim_to_null("v").alias("trim"),
        X.is_blank("v").alias("blank"),
        X.parse_duration_ms("v").alias("dur"),
        X.parse_iso_date("v").alias("date"),
        X.split_credits("v").alias("credits"),
        X.match_key(X.trim_to_null("v")).alias("key"),
        X.explicit_flag("v").alias("explicit"),
    ).orderBy("i").collect()
    for r in rows:
        v = values[r.i]
        assert r.trim == FM.trim(v), repr(v)
        assert r.blank == FM.blank(v), repr(v)
        assert r.dur == FM.parse_duration(v), repr(v)
        assert r.date == FM.parse_date(v), repr(v)
        assert r.credits == FM.credits(v), repr(v)
        assert r.key == FM.key(FM.trim(v)), repr(v)
        assert r.explicit == (v.lower() == "yes"), repr(v)
    assert any(r.dur is not None for r in rows) and any(r.date is not None for r in rows)
