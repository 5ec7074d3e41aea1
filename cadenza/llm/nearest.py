"""Approximate nearest neighbours by stable random projections, a kd-tree and a stopping test.

Every vector is projected on a few Gaussian directions. For two vectors at distance d, the
squared projected distance divided by d*d follows a chi-square law with as many degrees of
freedom. A kd-tree over the projections hands out candidates by growing projected distance,
and each is measured on the original vectors. The search ends when a vector nearer than the
k-th best so far would have shown up already with probability `confidence`.

The index is dealt into blocks of about `BLOCK_ROWS` rows, each with its own tree, and the
queries into chunks; every chunk meets every block once, and only the best k come back.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.vectors import matrix, usable_vectors

DIRECTIONS = 8
BLOCK_ROWS, CHUNK_QUERIES, LEAF_ROWS = 512, 2048, 32


def chi_square_quantile(p: float, freedom: int) -> float:
    """Quantile of the chi-square law, for an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(freedom // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def kd_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers by leaf of a kd-tree, halved along the widest side."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf_rows:
            done.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        order = np.argpartition(points[rows, axis], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return done


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, confidence: float) -> list[tuple[int, int, float]]:
    """(query, neighbour, distance): the nearest found in one block, at most k for each query."""
    directions = np.random.default_rng(7).normal(size=(vectors.shape[1], DIRECTIONS))
    points, targets = vectors @ directions, queries @ directions
    leaves = kd_leaves(points)
    low = np.stack([points[r].min(axis=0) for r in leaves])
    high = np.stack([points[r].max(axis=0) for r in leaves])
    limit = chi_square_quantile(confidence, DIRECTIONS)
    found = []
    for name, query, target in zip(query_ids, queries, targets):
        away = (np.maximum(np.maximum(low - target, target - high), 0) ** 2).sum(axis=1)
        order = np.argsort(away)
        best_ids, best, at, step = ids[:0], np.zeros(0), 0, 2
        while at < len(order) and (len(best) < k or away[order[at]] <= limit * best[-1] ** 2):
            rows = np.concatenate([leaves[j] for j in order[at:at + step]])
            rows = rows[ids[rows] != name]
            best_ids = np.concatenate([best_ids, ids[rows]])
            best = np.concatenate([best, np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))])
            keep = np.lexsort((best_ids, best))[:k]
            best_ids, best = best_ids[keep], best[keep]
            at, step = at + step, step * 2
        found += zip([name] * len(best), best_ids, best)
    return found


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, confidence: float = 0.95,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows of every query row: query_id, rank (from 1), vec_id, score.

    `score` is the Euclidean distance in double precision. A row is no neighbour of its own id;
    equal distances rank by smaller id. With fewer rows than k, all are returned.

    Rows with a null id, and vectors that are null, zero or hold a null or non-finite component,
    take no part. Vectors are compared only with those of the same length. Rows that repeat an id
    and vector count once. An empty table gives an empty result; other columns are ignored.
    """
    rows = usable_vectors(table, vector_col).where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("asks"),
        F.size(vector_col).alias("width")).dropDuplicates(["id", "v"])
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, chunks = -(-total // BLOCK_ROWS) or 1, -(-asking // CHUNK_QUERIES) or 1
    row, to = F.xxhash64("id"), lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    index = rows.select("id", "v", "width", F.pmod(row, F.lit(blocks)).alias("block"), F.explode(to(chunks)).alias("chunk"))
    asked = rows.where("asks").select("id", "v", "width", F.pmod(row, F.lit(chunks)).alias("chunk"),
                                      F.explode(to(blocks)).alias("block"))
    keys = ["width", "chunk", "block"]

    def search(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.DataFrame(
            search_block(members["id"].to_numpy(), matrix(members["v"]), queries["id"].to_numpy(),
                         matrix(queries["v"]), k, confidence), columns=["query_id", "vec_id", "score"])

    near = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
