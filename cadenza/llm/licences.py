"""Licences of web pages and files: notices matched to templates, and inherited by directory.

Each licence has several templates. Around every word that is telling for a template, as many
words as it has are compared with it by the cosine of sparse TF-IDF vectors. Inverse document
frequencies of the templates' words come from all texts. A file without a notice inherits from
the licence file of its nearest ancestor directory, found by a join on directory paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import staged

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "as published by the Free Software Foundation, either version {} of the License")


def _gnu(title: str, short: str, version: str, dated: str) -> tuple[str, ...]:
    return (f"under the GNU {title}, version {version}", f"under version {version} of the GNU {title}",
            f"under the terms of the GNU {title}, version {version}", f"under the {short} version {version}",
            f"under the GNU {short} version {version}", f"under {short} {version}", f"under the {short}v{version}",
            f"under {short}v{version}", _GNU_HEADER.format(title, version), f"GNU {title} Version {version}, {dated}")


def _creative_commons(short: str, title: str) -> tuple[str, ...]:
    return (f"CC {short} 4.0", f"Creative Commons {title} 4.0", f"Creative Commons {title} 4.0 International License",
            f"Creative Commons {title} 4.0 International Public License")


_BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted"
# Short notices, standard headers and licence files, by SPDX identifier where there is one.
TEMPLATES = {
    "Apache-2.0": ("under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
                   "under Apache 2.0", "under the terms of the Apache License, Version 2.0",
                   "Apache License Version 2.0, January 2004"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3", "29 June 2007"),
    "GPL-2.0": _gnu("General Public License", "GPL", "2", "June 1991"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1", "February 1999"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3", "19 November 2007"),
    "MIT": ("under the MIT License", "under an MIT License", "under MIT License", "under the terms of the MIT License",
            "The MIT License (MIT)", "MIT License Copyright",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "BSD-3-Clause": (_BSD_OPENING, "under the BSD 3-Clause License", "under the 3-Clause BSD License", "BSD 3-Clause License",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    "BSD-2-Clause": ("under the BSD 2-Clause License", "under the 2-Clause BSD License", "BSD 2-Clause License",
                     "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                     "the following disclaimer in the documentation and/or other materials provided with the distribution. "
                     "This software is provided by the copyright holders and contributors as is"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "under the Mozilla Public License, version 2.0", "under the Mozilla Public License 2.0", "under the MPL 2.0",
                "under MPL 2.0", "Mozilla Public License Version 2.0"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "proprietary": ("All rights reserved",),
}
TEMPLATES = {name: texts if name == "proprietary" else (*texts, f"SPDX-License-Identifier: {name}")
             for name, texts in TEMPLATES.items()}
_TAG = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^<>]*>", re.S | re.I)
_WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version", "2.0": "2", "3.0": "3", "4.0": "4"}
# A directory's own page, or a file named for its licence, speaks for the directory.
_DIRECTORY_FILE = r"(?i)(^|/)(|index\.html?|licen[sc]e[^/]*|copying[^/]*)$"


def _words(text: str) -> list[str]:
    return [_SPELLINGS.get(w, w) for w in _WORD.findall(text.lower())]


class Templates:
    """TF-IDF vectors of the templates. Words that no template has weigh as the rarest one."""

    def __init__(self, templates: Mapping[str, Sequence[str]], idf: Mapping[str, float], rarest: float):
        self.idf, self.rarest = idf, rarest
        self.known: list[tuple[str, int, Counter, dict[str, float], set[str]]] = []
        # where in which templates a telling word stands: one at least as rare as their average word
        self.telling: dict[str, list[tuple[int, int]]] = {}
        for name, texts in templates.items():
            for words in map(_words, texts):
                average = sum(map(self._weight, words)) / len(words)
                for at, word in enumerate(words):
                    if self._weight(word) >= average - 1e-9:
                        self.telling.setdefault(word, []).append((len(self.known), at))
                self.known.append((name, len(words), Counter(words), self._vector(Counter(words)),
                                   {w for w in words if w[0].isdigit()}))

    def _weight(self, word: str) -> float:
        return self.idf.get(word, self.rarest)

    def _vector(self, counts: Counter) -> dict[str, float]:
        raw = {w: n * self._weight(w) for w, n in counts.items()}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {w: x / norm for w, x in raw.items()}

    def best(self, text: str, threshold: float) -> tuple[str | None, float]:
        """The licence of the notice that says most, and its cosine; none if all are below the threshold.

        A notice says as much as the words it shares with the template weigh, less those that differ.
        So a full header outweighs "All rights reserved" above it. Versions have to agree.
        """
        found: tuple[str | None, float] = (None, 0.0)
        most = -math.inf
        words = _words(_TAG.sub(" ", text))
        places = {(k, max(at - before, 0)) for at, word in enumerate(words) for k, before in self.telling.get(word, ())}
        for k, start in sorted(places):
            name, size, counts, vector, numbers = self.known[k]
            window = words[start:start + size]
            if not numbers.issubset(window):
                continue
            mine = Counter(window)
            cosine = sum(x * vector.get(w, 0.0) for w, x in self._vector(mine).items())
            if cosine >= threshold:
                says = sum(self._weight(w) * (min(mine[w], counts[w]) - abs(mine[w] - counts[w])) for w in mine | counts)
                if says > most + 1e-9:
                    found, most = (name, cosine), says
        return found


def scan_licences(files: DataFrame, threshold: float = 0.9, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                  id_col: str = "page_id", path_col: str = "url", text_col: str = "html") -> DataFrame:
    """One row per file: page_id, licence, score, origin.

    `licence` is that of the notice which says most, among those whose cosine with a template is at
    least `threshold`, with origin `notice`; else the licence of the nearest directory above that has a licence file
    (origin `directory`); else all three are null. Of several licence files in one directory the
    best score decides, then the name. Query and fragment of a URL are no part of its path.

    Markup is ignored. A null or empty text has no notice, and a null path inherits nothing.
    Repeated rows give a row each, an empty table none; other columns are ignored.
    """
    terms = sorted({w for texts in templates.values() for t in texts for w in _words(t)})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = set(terms)
        seen: Counter = Counter()
        total = 0
        for f in frames:
            total += len(f)
            for t in f["text"]:
                seen.update(asked.intersection(_words(_TAG.sub(" ", t or ""))))
        yield pd.DataFrame({"word": ["", *seen], "n": [total, *seen.values()]})

    rows = files.select(F.col(id_col).alias("page_id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    # at most one row for each word of the templates
    seen = {r["word"]: r["n"] for r in rows.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = seen.pop("", 0)
    idf = {w: math.log((total + 1) / (seen.get(w, 0) + 1)) + 1 for w in terms}

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Templates(templates, idf, math.log(total + 1) + 1)
        for f in frames:
            best = [known.best(t or "", threshold) for t in f["text"]]
            yield pd.DataFrame({"page_id": f["page_id"], "path": f["path"],
                                "licence": pd.Series([n for n, _ in best], dtype=object),
                                "score": [s for _, s in best]})

    kind = rows.schema["page_id"].dataType.simpleString()
    own = staged(rows.mapInPandas(match, f"page_id {kind}, path string, licence string, score double")
                 .withColumn("path", F.regexp_replace(F.regexp_replace("path", r"(?s)[?#].*$", ""), r"^[A-Za-z][\w+.-]*://", "")),
                 "licence-notices")
    folder = F.regexp_replace("path", r"[^/]*$", "")
    spoken = (own.where(F.col("licence").isNotNull() & F.col("path").rlike(_DIRECTORY_FILE)).groupBy(folder.alias("folder"))
              .agg(F.min(F.struct((-F.col("score")).alias("less"), "licence")).alias("of")))
    # every folder above a distinct one, nearest first; a path has as many as it has slashes
    folders = own.where(F.col("licence").isNull() & F.col("path").isNotNull()).select(folder.alias("from")).distinct()
    parts = F.split("from", "/")
    above = folders.select("from", F.posexplode(F.transform(
        F.sequence(F.size(parts) - 1, F.lit(1), F.lit(-1)),
        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))).alias("far", "folder")).where("from <> ''")
    nearest = (above.join(spoken, "folder").groupBy("from").agg(F.min(F.struct("far", "of")).alias("near"))
               .select("from", F.col("near.of.licence").alias("theirs"), (-F.col("near.of.less")).alias("their_score")))
    joined = own.withColumn("from", F.when(F.col("licence").isNull(), folder)).join(nearest, "from", "left")
    return joined.select(
        "page_id", F.coalesce("licence", "theirs").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("score")).otherwise(F.col("their_score")).alias("score"),
        F.when(F.col("licence").isNotNull(), "notice").when(F.col("theirs").isNotNull(), "directory").alias("origin"))
