"""Allow and block rules for URLs, matched all at once by a bit-parallel wildcard automaton.

A rule is `host/path`, where `*` stands for any run of characters within the host or the path.
It fits its host and all subdomains when the URL's path starts with the rule's path; a rule
without a slash fits any path. All rules are packed side by side into words of 64 bits
(Shift-And): one step per URL byte moves the states of every rule for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands between host and path in the scanned text; neither can hold it after cleaning.
_BORDER = 0x1F
_MATRIX_BYTES = 4 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    pattern: str
    verdict: str


class RuleAutomaton:
    """The rules as masks: which bits a byte may move a state into, and which it may stay in."""

    def __init__(self, patterns: Sequence[str]):
        take, stay, start, final, at = [], [], [], [], 0
        for pattern in patterns:
            host, slash, path = pattern.partition("/")
            symbols = f"*.{host}".encode() + bytes([_BORDER]) + (slash + path).encode() + b"*"
            start.append(at)
            in_host = True
            for c in symbols:
                if c == ord("*"):
                    stay.append((at, in_host))
                else:
                    take.append((c, at + 1))
                    at += 1
                    in_host = in_host and c != _BORDER
            final.append(at)
            at += 1
        self.words = at // 64 + 1
        self.take = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for c, bit in take:
            self.take[c, bit // 64] |= np.uint64(1 << bit % 64)
        for bit, in_host in stay:
            self.stay[:, bit // 64] |= np.uint64(1 << bit % 64)
            if in_host:
                self.stay[_BORDER, bit // 64] &= ~np.uint64(1 << bit % 64)
        self.start = np.zeros(self.words, np.uint64)
        for bit in start:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.final = final

    def fits(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row for each text, a column for each rule."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        out = np.zeros((len(texts), len(self.final)), bool)
        first = 0
        while first < len(order):
            longest = max(int(lengths[order[first]]), 1)
            rows = order[first:first + max(1, _MATRIX_BYTES // longest)]
            first += len(rows)
            chars = np.frombuffer(b"".join(texts[i].ljust(longest, b"\0") for i in rows),
                                  np.uint8).reshape(len(rows), longest)
            ends = np.searchsorted(-lengths[rows], -np.arange(longest), "left")
            state = np.tile(self.start, (len(rows), 1))
            for k in range(longest):
                n = ends[k]  # the texts that have a byte here
                now, c = state[:n], chars[:n, k]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:n] = (moved & self.take[c]) | (now & self.stay[c])
            for j, bit in enumerate(self.final):
                out[rows, j] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) > 0
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], screens: Sequence[Rule] = (),
               default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, screen.

    Of the rules that fit a URL the longest decides (of equally long ones, the first given).
    Where none fits, the longest fitting screen decides, and else the default. `rule` and
    `screen` name the pattern found, or are null.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z in lower case; the
    path from there to `?` or `#`. A null URL or one without `://` has an empty host and path and
    fits only what fits those. Repeated pages give a row each, an empty table none; other columns
    are ignored.
    """
    ranked = [(r, kind) for kind, group in (("rule", rules), ("screen", screens))
              for r in sorted(group, key=lambda r: -len(r.pattern))]
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    urls = pages.select(
        F.col(id_col).alias("page_id"),
        F.translate(F.coalesce(F.regexp_extract(url_col, split, 1), F.lit("")), _UPPER, _LOWER).alias("host"),
        F.coalesce(F.regexp_extract(url_col, split, 2), F.lit("")).alias("path"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = RuleAutomaton([r.pattern for r, _ in ranked])
        border = chr(_BORDER)
        for f in frames:
            fits = automaton.fits([f".{h.replace(border, '')}{border}{p.replace(border, '')}".encode()
                                   for h, p in zip(f["host"], f["path"])])
            verdict = np.full(len(f), default, object)
            for name in ("screen", "rule"):
                of = [j for j, (_, kind) in enumerate(ranked) if kind == name]
                found = np.full(len(f), None, object)
                for j in reversed(of):
                    found[fits[:, j]] = ranked[j][0].pattern
                    verdict[fits[:, j]] = ranked[j][0].verdict
                f[name] = found
            yield f.assign(verdict=verdict)[["page_id", "host", "path", "rule", "verdict", "screen"]]

    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.mapInPandas(
        run, f"page_id {kind}, host string, path string, rule string, verdict string, screen string")
