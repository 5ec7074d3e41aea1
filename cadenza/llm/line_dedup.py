"""Removal of passages that repeat across documents, by overlapping chunks of whole lines.

From every line that is not blank, a chunk goes on, and another one goes back, over as few lines
as hold the least number of words. Two documents share a passage of that length exactly when they
share such chunks, and these cover the passage from its first line to its last, however short its
lines are and whatever stands around it. All chunks but the first with the same content go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import staged

# Passages below this number of words are left alone: headings, greetings, short notices.
LEAST_WORDS = 20
# Thai to Myanmar, Khmer, kana and Han are written without blanks: two letters count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


def _count_words(line: str) -> int:
    n = len(line.split())
    return n if line.isascii() else n + sum(map(len, _UNSPACED.findall(line))) // 2


def _hash(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def chunks(text: str) -> Iterator[tuple[int, int, bytes]]:
    """(first line, number of lines, hash) of each chunk of a text. Blank lines are not hashed."""
    places: list[int] = []
    sizes: list[int] = []
    hashes: list[bytes] = []
    start = words = 0  # words from the line `start` on; the shortest chunk that ends here begins before it
    for k, line in enumerate(text.split("\n")):
        n = _count_words(line)
        if not n:
            continue
        places.append(k)
        sizes.append(n)
        hashes.append(_hash(line.encode("utf-8", "replace")))
        words += n
        begins = [start - 1] if start and words < LEAST_WORDS else []
        while words >= LEAST_WORDS:
            begins.append(start)
            words -= sizes[start]
            start += 1
        for b in begins:
            inside = hashes[b:]
            yield places[b], k - places[b] + 1, inside[0] if len(inside) == 1 else _hash(b"".join(inside))


def _placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        rows = [(name, *c) for name, text in zip(f["doc_id"], f["text"]) for c in chunks(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "line", "lines", "hash"])


def _without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    """Texts without the repeats that they hold, and the number of lines taken out."""
    out = []
    for text, found in zip(texts, repeats):
        if text is None or found is None or not len(found):
            out.append((text, 0))
            continue
        # rows with the same id may have other texts
        held = {(line, n): content for line, n, content in chunks(text)}
        lines, gone = text.split("\n"), set()
        for r in found:
            if held.get((r["line"], r["lines"])) == r["hash"]:
                gone.update(range(r["begin"], r["line"] + r["lines"]))
        # blank lines between two that go separate nothing any more
        last = None
        for k in sorted(gone):
            if last is not None and not any(map(str.strip, lines[last + 1:k])):
                gone.update(range(last + 1, k))
            last = k
        out.append(("\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone)))
    return pd.DataFrame(out, columns=["text", "removed"])


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             removed_col: str = "removed_lines") -> DataFrame:
    """The documents with repeated passages taken out of their texts, and the number of lines removed.

    A passage is a run of equal lines with at least LEAST_WORDS words in all; blank lines between
    them do not matter. Each of its lines stays where the passage comes first, by document id and
    line, unless it belongs to a still earlier passage there. All rows and all columns are returned;
    a text may end up empty. `removed_col` replaces a column of that name.

    Null, empty and short texts and rows with a null id come back unchanged. Rows that repeat an
    id count as one document. An empty table gives an empty result.
    """
    texts = documents.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    placed = staged(texts.mapInPandas(_placed, "doc_id long, line int, lines int, hash binary"), "line-chunks")
    first = (placed.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line", "lines")).alias("at"))
             .where("n > 1").select("hash", "at"))
    # a repeat that overlaps the first occurrence leaves that one whole
    begin = F.when(F.col("doc_id") == F.col("at.doc_id"), F.greatest("line", F.col("at.line") + F.col("at.lines"))).otherwise(F.col("line"))
    doomed = (placed.join(first, "hash").where("NOT (doc_id = at.doc_id AND line = at.line)").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.collect_set(F.struct("line", "lines", begin.alias("begin"), "hash")).alias("_repeats")))
    joined = documents.join(doomed, documents[id_col].cast("long") == doomed["_id"], "left")
    # a function that counts as deterministic would run twice, in a second worker, for a filter on its result
    without = F.pandas_udf(_without, "text string, removed int").asNondeterministic()
    cleaned = joined.withColumn("_clean", without(F.col(text_col), F.col("_repeats")))
    columns = [F.col("_clean.text").alias(c) if c == text_col else documents[c] for c in documents.columns if c != removed_col]
    return cleaned.select(*columns, F.col("_clean.removed").alias(removed_col))
