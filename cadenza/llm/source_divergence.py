"""How the sources of each language differ in the words they use.

For every language a matrix counts how often each source (row) uses each term (column). Most of
it is zero. It is cut into tiles, and each tile becomes a quadtree: a quadrant without any count
is not divided further. Two sources are compared by walking their quadrants together. Where both
are empty nothing is visited: all those columns have the same price, which is added at the end by
their number. Only columns where one of the two has a count are priced one by one.

All arithmetic is on whole numbers. With c the count of a term in a group, N the group's counts
and V the number of terms, the term's share there is p = 1 + floor(10**9 * (c + 1) / (N + V)), and
a group with share p differs from one with share q by floor((p - q)**2 / q).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.staging import staged

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Sides of a tile (powers of two): it compares two blocks of sources over one set of terms.
TILE_SOURCES, TILE_TERMS = 32, 1024
# Terms a task counts before it hands them on.
OPEN_TERMS = 1 << 20
# Terms are runs of A-Z, a-z and all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of parts of the documents; a term can have several rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, docs = defaultdict(Counter), defaultdict(Counter)

        def found() -> Iterator[pa.RecordBatch]:
            for (lang, source), n in times.items():
                # both counters met the terms in the same order
                columns = [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(n, pa.binary()),
                           pa.array(n.values(), pa.int64()), pa.array(docs[lang, source].values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            times.clear()
            docs.clear()

        for batch in batches:
            for lang, source, text in zip(*[c.to_pylist() for c in batch.columns]):
                words = text.translate(_TERM_BYTES).split()
                times[lang, source].update(words)
                docs[lang, source].update(dict.fromkeys(words).keys())
            if sum(map(len, times.values())) > OPEN_TERMS:
                yield from found()
        yield from found()

    rows = documents.select("lang", "source", F.col("text").cast("binary").alias("text"))
    return (rows.mapInArrow(count, "lang string, source string, term binary, n long, docs long")
            .withColumn("term", F.col("term").cast("string")))


def joint_leaves(filled: np.ndarray, one_block: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, other row, column) of every cell of two rows where at least one is filled.

    Rows come in two blocks of equal size. Rows of different blocks are compared or, with
    `one_block`, those of the first block among each other.
    """
    levels = [filled]
    while levels[-1].shape != (2, 1):
        m = levels[-1]
        m = m[::2] | m[1::2] if len(m) > 2 else m
        levels.append(m[:, ::2] | m[:, 1::2] if m.shape[1] > 1 else m)
    a, b = (np.array([0]), np.array([0])) if one_block else (np.array([0, 1]), np.array([1, 0]))
    c, above = np.zeros_like(a), levels[-1]
    for m in reversed(levels):
        if len(m) > len(above):
            a, b, c = (np.concatenate(x) for x in ((2 * a, 2 * a, 2 * a + 1, 2 * a + 1),
                                                   (2 * b, 2 * b + 1, 2 * b, 2 * b + 1), (c, c, c, c)))
        if m.shape[1] > above.shape[1]:
            a, b, c = np.concatenate([a, a]), np.concatenate([b, b]), np.concatenate([2 * c, 2 * c + 1])
        keep = m[a, c] | m[b, c]
        a, b, c, above = a[keep], b[keep], c[keep], m
    return a, b, c


def compare_tile(rows: pd.DataFrame) -> pd.DataFrame:
    """(lang, place, other, value, visited) of one tile: the price of the visited columns.

    Rows without a term name the sources and their share of a term they never use.
    """
    first, second = rows["i"].iloc[0], rows["j"].iloc[0]
    row = (rows["place"] % TILE_SOURCES + TILE_SOURCES * ((rows["place"] // TILE_SOURCES) != first)).to_numpy(np.int64)
    names = rows["term"].isna().to_numpy()
    column, terms = pd.factorize(rows["term"])
    width = 1 << max(len(terms) - 1, 0).bit_length()
    share = np.ones((2 * TILE_SOURCES, width), np.int64)
    place = np.full(2 * TILE_SOURCES, -1, np.int64)
    place[row[names]] = rows["place"].to_numpy(np.int64)[names]
    share[row[names]] = rows["p"].to_numpy(np.int64)[names, None]
    filled = np.zeros(share.shape, bool)
    filled[row[~names], column[~names]] = True
    share[row[~names], column[~names]] = rows["p"].to_numpy(np.int64)[~names]
    a, b, c = joint_leaves(filled, first == second)
    real = (place[a] >= 0) & (place[b] >= 0) & (a != b)
    a, b, c = a[real], b[real], c[real]
    p, q = share[a, c], share[b, c]
    value, visited = np.zeros((2, len(place), len(place)), np.int64)
    np.add.at(value, (a, b), (p - q) * (p - q) // q)
    np.add.at(visited, (a, b), 1)
    a, b = np.nonzero(visited)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "place": place[a], "other": place[b],
                         "value": value[a, b], "visited": visited[a, b]})


def _share(count: Column | str, total: str) -> Column:
    """The share of a term with this count, exact for any count; 1 where a language has no terms."""
    size = F.col(total) + F.col("n_terms")
    grown = F.lit(10**9).cast("decimal(10,0)") * (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")
    return F.when(size > 0, F.call_function("div", grown + F.lit(10**9), size.cast("decimal(19,0)"))).otherwise(0) + 1


def _difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """lang, source, part, item, value, rank: what sets each source of a language apart.

    Only terms found in at least `min_documents` documents of the language count.

    * part `pair`: every other source of the language with the difference summed over all terms.
    * part `term`: the `top_terms` terms whose share in the source is most above their share in the
      whole language, with that difference.

    Ranks start at 1, greatest value first, ties by item. A null text, language or source counts as
    an empty one. Each row is a document of its own, also when it repeats another. A source without
    terms is compared all the same; a language without terms has only differences of 0. An empty
    table gives an empty result. Other columns are ignored.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                              ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    # one shuffle: the sums by source and those by language both follow from it
    term = Window.partitionBy("lang", "term")
    cells = staged(count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term")
                   .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                   .withColumns({"docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term),
                                 "first": F.min("source").over(term) == F.col("source")})
                   .where(F.col("docs") >= min_documents).drop("docs"), "term-counts")
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts"))
    lang = Window.partitionBy("lang")
    groups = staged(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
                    .na.fill(0, ["total", "firsts"])
                    .withColumns({"n_terms": F.sum("firsts").over(lang), "lang_total": F.sum("total").over(lang),
                                  "n_sources": F.count("*").over(lang),
                                  "place": F.row_number().over(lang.orderBy("source")).cast("long") - 1})
                    .drop("firsts"), "sources")

    shares = cells.join(groups, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          _difference("p", "q").alias("value"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))

    tiles = F.ceil(F.col("n_terms") / TILE_TERMS).cast("long")
    block = F.expr(f"place div {TILE_SOURCES}")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n_sources - 1) div {TILE_SOURCES}")))

    def dealt(rows: DataFrame) -> DataFrame:
        met = rows.withColumn("met", blocks)
        return met.select("lang", "place", "term", "p", "tile", F.least(block, "met").alias("i"), F.greatest(block, "met").alias("j"))

    unused = F.lit(0).cast("long")
    named = (groups.where("n_terms > 0").withColumns({"p": _share(unused, "total"), "term": F.lit(None).cast("string"),
                                                      "tile": F.explode(F.sequence(unused, tiles - 1))}))
    used = shares.withColumn("tile", F.pmod(F.xxhash64("term"), tiles))
    compared = (dealt(used).unionByName(dealt(named)).groupBy("lang", "i", "j", "tile")
                .applyInPandas(compare_tile, "lang string, place long, other long, value long, visited long")
                .groupBy("lang", "place", "other").agg(F.sum("value").alias("value"), F.sum("visited").alias("visited")))
    ends = groups.select("lang", "source", "place", "n_terms", _share(unused, "total").alias("p"))
    pairs = (ends.join(ends.select("lang", F.col("source").alias("item"), F.col("place").alias("other"), F.col("p").alias("q")), "lang")
             .where("place <> other").join(compared, ["lang", "place", "other"], "left").na.fill(0, ["value", "visited"])
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("value") + (F.col("n_terms") - F.col("visited")) * _difference("p", "q")).alias("value"))
             .withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(terms)
