"""Hard negatives for contrastive training: near rows of another label, by exact integer scores.

Vectors are turned into whole numbers, so inner products are exact. Anchors and candidates are
packed into blocks. A task multiplies one block of anchors with one block of candidates at a time,
by Strassen's recursion, and keeps only the best few of each anchor. Two passes are made:

1. the best rows of the anchor's own label (positives);
2. for each positive, the best rows of another label inside a window of scores below it.

The best few of two sets are the best few of both lists joined, so partial lists merge in any
order: within a task from block to block, then across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.staging import staged

SCALE = 256
ANCHOR_ROWS, CANDIDATE_ROWS = 1024, 4096
# Below this inner length Strassen's recursion stops.
LEAF = 16
NONE = np.iinfo(np.int64).min
# Lists of so many anchor blocks are kept in a task before they are handed on.
OPEN_BLOCKS = 64


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, modulo 2**64.

    Odd sides are padded with a zero row or column. Each level replaces eight products of halves
    by seven and some additions. Small factors whose products stay below 2**53 are multiplied as
    doubles, which is exact there.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if inner <= LEAF or min(rows, columns) <= LEAF:
        if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * inner < 2.0 ** 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * k), np.int64)
    out[:i, :k] = m1 + m4 - m5 + m7
    out[:i, k:] = m3 + m5
    out[i:, :k] = m2 + m4
    out[i:, k:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def best_of_tile(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of each row's k best allowed columns. Columns come by ascending id.

    Places without a column hold the score NONE.
    """
    left = np.where(allowed, scores, NONE)
    found, names = np.full((len(left), k), NONE), np.zeros((len(left), k), np.int64)
    line = np.arange(len(left))
    for r in range(min(k, left.shape[1])):
        at = left.argmax(axis=1)
        found[:, r], names[:, r] = left[line, at], ids[at]
        left[line, at] = NONE
    return found, names


def merge_best(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best of two lists per row: higher scores first, equal ones by smaller id."""
    scores, ids = np.concatenate([a[0], b[0]], axis=1), np.concatenate([a[1], b[1]], axis=1)
    order = np.lexsort((ids, ~scores), axis=1)[:, :a[0].shape[1]]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def score_window(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score from half to 95 hundredths of a positive's score, both included."""
    return -(-positive // 2), positive // 20 * 19 + positive % 20 * 19 // 20


def _matrix(values: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(values, np.int64).reshape(rows, len(values) // (8 * rows))


def _pack(rows: pd.DataFrame) -> dict:
    """Rows as one row: ids, labels and whole-number vectors; short vectors end in zeros."""
    rows = rows.sort_values("id")
    width = max(map(len, rows["v"]), default=0)
    v = np.zeros((len(rows), width))
    for k, x in enumerate(rows["v"]):
        v[k, :len(x)] = x
    whole = np.clip(np.floor(SCALE * v), -2.0 ** 62, 2.0 ** 62).astype(np.int64)
    return {"ids": rows["id"].to_numpy(np.int64).tobytes(), "labels": rows["label"].tolist(), "v": whole.tobytes()}


_BLOCK = "ids binary, labels array<string>, v binary"


def _candidate_blocks(rows: DataFrame) -> DataFrame:
    """All rows in blocks of at most CANDIDATE_ROWS."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_pack(batch[at:at + CANDIDATE_ROWS]) for at in range(0, len(batch), CANDIDATE_ROWS)])

    # A fixed number of parts: the work per row grows with the table, whatever its size in bytes.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staged(rows.select("id", "label", "v").repartition(parts, "id").mapInPandas(pack, _BLOCK), "candidates")


def _anchor_blocks(anchors: DataFrame, blocks: int) -> DataFrame:
    """Anchors in about `blocks` blocks, with the scores of each one's positives."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        goals = np.concatenate([np.asarray(g, np.int64) for g in rows["goals"]])
        return pd.DataFrame([_pack(rows) | {"block": rows["block"].iloc[0], "goals": goals.tobytes()}])

    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return staged(dealt.groupBy("block").applyInPandas(pack, f"block long, goals binary, {_BLOCK}"), "anchors")


def _best_rows(anchors: DataFrame, candidates: DataFrame, blocks: int, goals: int, k: int) -> DataFrame:
    """(anchor_id, goal, id, score): best rows of every anchor, at most k from each task.

    Without goals, the best of the anchor's label. With goals, for each of them the best of other
    labels within its window.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple] = {}

        def found() -> Iterator[pd.DataFrame]:
            for ids, lists in best.values():
                for goal, (scores, names) in enumerate(lists):
                    row, place = np.nonzero(scores != NONE)
                    yield pd.DataFrame({"anchor_id": ids[row], "goal": goal, "id": names[row, place],
                                        "score": scores[row, place]})
            best.clear()

        for batch in batches:
            for tile in batch.itertuples():
                anchor_ids, ids = np.frombuffer(tile.ids, np.int64), np.frombuffer(tile.c_ids, np.int64)
                a, c = _matrix(tile.v, len(anchor_ids)), _matrix(tile.c_v, len(ids))
                inner = min(a.shape[1], c.shape[1])
                scores = strassen(a[:, :inner], c[:, :inner].T)
                labels = pd.factorize(np.concatenate([tile.labels, tile.c_labels]))[0]
                same = labels[:len(a), None] == labels[None, len(a):]
                if goals:
                    wanted = np.frombuffer(tile.goals, np.int64).reshape(len(a), goals)
                    low, high = score_window(wanted)
                    allowed = [~same & (scores >= low[:, g, None]) & (scores <= high[:, g, None])
                               & (wanted[:, g, None] != NONE) for g in range(goals)]
                else:
                    allowed = [same & (anchor_ids[:, None] != ids)]
                lists = [best_of_tile(scores, ok, ids, k) for ok in allowed]
                if tile.block in best:
                    lists = [merge_best(x, y) for x, y in zip(best[tile.block][1], lists)]
                best[tile.block] = (anchor_ids, lists)
                if len(best) > OPEN_BLOCKS:
                    yield from found()
        yield from found()

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    dealt = candidates.select(every.alias("block"), *[F.col(c).alias(f"c_{c}") for c in ("ids", "labels", "v")])
    return dealt.join(anchors, "block").mapInPandas(search, "anchor_id long, goal int, id long, score long")


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Each component x counts as floor(256 * x), and a score is the inner product of two rows. An
    anchor's positives are its best `positives` other rows of its label. For each of them, the best
    `negatives` rows of other labels whose score lies between 50 and 95 hundredths of the
    positive's are returned, ranked from 1. Higher scores come first, ties by smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Of
    rows that share an id one counts, the least by label and vector. A shorter vector counts as
    ending in zeros. Scores are exact while they fit 64 bits. An anchor without positives, or a
    positive without a row in its window, gives no row; so does an empty table. Other columns are
    ignored.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                         v.alias("v"), is_anchor.alias("anchor"), finite.alias("finite"))
            .where("id IS NOT NULL AND label IS NOT NULL AND finite")
            .groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("r")).select("id", "r.*"))
    rows = staged(rows, "whole-vectors")
    blocks = -(-rows.where("anchor").count() // ANCHOR_ROWS) or 1
    candidates = _candidate_blocks(rows)

    def ranked(found: DataFrame, keys: list[str], name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
        return found.withColumn(name, F.row_number().over(order)).where(F.col(name) <= k)

    anchors = rows.where("anchor").select("id", "label", "v")
    plain = _anchor_blocks(anchors.withColumn("goals", F.array().cast("array<long>")), blocks)
    nearest = staged(ranked(_best_rows(plain, candidates, blocks, 0, positives), ["anchor_id"], "place", positives)
                     .select("anchor_id", (F.col("place") - 1).alias("goal"), F.col("id").alias("positive_id"),
                             F.col("score").alias("positive_score")), "positives")
    goals = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("goal") == g, F.col("positive_score"))), F.lit(int(NONE)))
        for g in range(positives)]).alias("goals"))
    aimed = _anchor_blocks(anchors.join(goals, "id"), blocks)
    found = ranked(_best_rows(aimed, candidates, blocks, positives, negatives), ["anchor_id", "goal"], "rank", negatives)
    return found.join(nearest, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
