"""Near-duplicate embeddings: every pair of vectors with the same label, compared tile by tile.

The vectors of a label are dealt into tiles of bounded size, and every two tiles meet in one task.
There, single-precision products settle all pairs but those close to the threshold, which are
measured in double precision. A label that fits one tile is shuffled once; larger ones are copied
once for each of their tiles.

Pairs never leave a task. It returns, for each vector, a number of links and one edge that keeps
its group connected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.llm.staging import staged
from cadenza.llm.vectors import usable_vectors

# Rows of a tile for vectors of up to 64 components; longer vectors get fewer rows.
TILE_ROWS = 65536
# Pairs that are compared, and pairs that are measured in double precision, at once.
_PAIRS, _EXACT_PAIRS = 1 << 22, 1 << 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in single precision."""
    out = np.empty(vectors.shape, np.float32)
    for first in range(0, len(vectors), 4096):
        x = vectors[first:first + 4096].astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)  # keeps huge and tiny components within range
        out[first:first + 4096] = x / np.linalg.norm(x, axis=1, keepdims=True)
    return out


def _linked(x: np.ndarray, y: np.ndarray, cosine: float) -> np.ndarray:
    """Whether the rows of x and y have at least this cosine, in double precision."""
    x, y = x.astype(np.float64), y.astype(np.float64)
    x, y = x / np.abs(x).max(axis=1, keepdims=True), y / np.abs(y).max(axis=1, keepdims=True)
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)) >= cosine


def linked_in_tile(vectors: np.ndarray, sides: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The number of links of each row, and a root row that all rows it reaches share.

    `sides` says which of two tiles a row is from: rows of 0 meet rows of 1 only, and rows at -1
    meet each other.
    """
    unit = _unit(vectors)
    margin = 1e-6 + 1.2e-7 * vectors.shape[1]  # more than single precision can be off
    count, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    left, right = np.flatnonzero(sides < 1), np.flatnonzero(sides != 0)
    own = len(left) == len(right) == len(vectors)
    step = max(1, _PAIRS // max(1, len(right)))
    for first in range(0, len(left), step):
        a = left[first:first + step]
        b = right[first:] if own else right
        product = unit[a] @ unit[b].T
        near = product >= cosine - margin
        if own:
            near[:, :len(a)] = np.triu(near[:, :len(a)], 1)
        if not near.any():
            continue
        i, j = np.nonzero(near & (product < cosine + margin))
        for k in range(0, len(i), _EXACT_PAIRS):
            some = i[k:k + _EXACT_PAIRS], j[k:k + _EXACT_PAIRS]
            near[some] = _linked(vectors[a[some[0]]], vectors[b[some[1]]], cosine)
        count[a] += near.sum(axis=1)
        count[b] += near.sum(axis=0)
        i, j = np.nonzero(near & (root[a][:, None] != root[b]))
        i, j = a[i], b[j]
        while len(i):  # hang the roots of linked rows under the smaller one
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, root[i], low)
            np.minimum.at(root, root[j], low)
            while (root != root[root]).any():
                root = root[root]
            open_ = root[i] != root[j]
            i, j = i[open_], j[open_]
    return count, root


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors with the same non-null label and a cosine of at least `cosine` (in double precision)
    are linked. `n_links` counts a vector's links, `component_id` is the smallest id it reaches,
    itself included, and `kept` marks the vector that bears it.

    Null labels, vectors of different lengths, and vectors that are null, zero or hold a null or
    non-finite component link with nothing but are returned. Ids must be unique: rows that repeat
    an id are compared once, and rows with a null id are left out. An empty table gives an empty
    result; other columns are ignored.
    """
    all_ids = table.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("vec_id"))
    rows = staged(usable_vectors(table, vector_col).where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                  .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("v"), F.size(vector_col).alias("width")).dropDuplicates(["id"]),
                  "vectors")

    kind = ["label", "width"]
    sizes = rows.groupBy(*kind).agg(F.ceil(F.count("*") * F.greatest(F.col("width") / 64, F.lit(1)) / TILE_ROWS).alias("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiles = (rows.join(sizes, kind).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles"))).withColumn("other", other)
             .select(*kind, "id", "v", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"),
                     F.when(F.col("tile") == F.col("other"), -1).otherwise((F.col("tile") > F.col("other")).cast("int")).alias("side")))

    def links(g: pd.DataFrame) -> pd.DataFrame:
        # two tiles meet only each other here: each meets itself in a task of its own
        ids = g["id"].to_numpy()
        count, root = linked_in_tile(np.stack(g["v"]), g["side"].to_numpy(), cosine)
        some = count > 0
        return pd.DataFrame({"id": ids[some], "links": count[some], "root": ids[root[some]]})

    found = staged(tiles.groupBy(*kind, "i", "j").applyInPandas(links, "id long, links long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "id", "root")
    return (all_ids.join(counts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept")))
