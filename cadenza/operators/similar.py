"""Tracks that sound alike: nearest neighbours among whole-number audio profiles.

Tracks with equal profiles are searched once. Profiles are dealt into cells, the leaves of a tree
that halves a sample of them along the widest score. Each profile first looks around in its own
cell; the distance of its k-th neighbour there tells which other cells could hold nearer ones, and
only those are searched. A cell is passed over if everything in it lies at least 1 / `SLACK` of that
distance away, so a returned distance is at most `SLACK` times the true one at its rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.sources.tables import staged

SCORES = schemas.AUDIO_INT_COLUMNS
SLACK = 1.1
CELL_PROFILES = 2048
# Profiles that shape the tree, at most, and cells. Beyond this many cells they grow instead.
SAMPLE_PROFILES, MAX_CELLS = 200_000, 1 << 14
# Profiles compared with a cell at once.
CHUNK = 512

Tree = list[tuple[int, float, int, int]]


def split_tree(points: np.ndarray, leaves: int) -> Tree:
    """Nodes (axis, limit, left, right); a leaf has axis -1 and its number as limit."""
    tree: Tree = [(-1, 0, 0, 0)]
    todo, done = [(0, points, leaves)], 0
    while todo:
        node, rows, share = todo.pop()
        axis = int(np.ptp(rows, axis=0).argmax()) if len(rows) else 0
        limit = float(np.median(rows[:, axis])) if len(rows) else 0.0
        right = rows[:, axis] > limit if len(rows) else np.zeros(0, bool)
        if share > 1 and right.any():
            tree[node] = (axis, limit, len(tree), len(tree) + 1)
            todo += [(len(tree), rows[~right], share // 2), (len(tree) + 1, rows[right], share - share // 2)]
            tree += [(-1, 0, 0, 0)] * 2
        else:
            tree[node], done = (-1, done, 0, 0), done + 1
    return tree


def cell_numbers(points: np.ndarray, tree: Tree) -> np.ndarray:
    """The leaf each point falls into."""
    out, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        axis, limit, left, right = tree[node]
        if axis < 0:
            out[rows] = int(limit)
        elif len(rows):
            beyond = points[rows, axis] > limit
            todo += [(left, rows[~beyond]), (right, rows[beyond])]
    return out


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows; exact, as the numbers are whole and small."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * a @ b.T


def similar_tracks(audio: DataFrame, k: int = 10) -> DataFrame:
    """track_id, rank, similar_track_id, distance: the k nearest tracks by the seven audio scores.

    Ranks start at 1, ties go to the smaller id. Tracks with a null score take no part.
    """
    known = audio.select("track_id", *SCORES).dropna()
    # Of equal profiles, k + 1 tracks are enough to fill any list without the track itself.
    nth = F.row_number().over(Window.partitionBy(*SCORES).orderBy("track_id"))
    profiles = staged(known.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy(*SCORES)
                      .agg(F.array_sort(F.collect_list("track_id")).alias("ids")).withColumn("profile", F.col("ids")[0]), "profiles")
    total = profiles.count()
    share = min(1.0, SAMPLE_PROFILES / max(total, 1))
    sample = profiles.where(F.pmod(F.xxhash64("profile"), F.lit(1_000_000)) < share * 1_000_000).select(*SCORES).toPandas()
    tree = split_tree(sample.to_numpy(np.float64), min(max(total // CELL_PROFILES, 1), MAX_CELLS))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=cell_numbers(batch[SCORES].to_numpy(np.float64), tree))

    scores = ", ".join(f"{c} int" for c in SCORES)
    dealt = staged(profiles.select("profile", *SCORES).mapInPandas(deal, f"profile long, {scores}, cell long"), "cells")
    # one row per cell, of which there are at most MAX_CELLS
    sides = dealt.groupBy("cell").agg(*[F.min(c).alias(f"low_{c}") for c in SCORES], *[F.max(c).alias(f"high_{c}") for c in SCORES]).toPandas()
    cells = sides["cell"].to_numpy(np.int64)
    low, high = (sides[[f"{side}_{c}" for c in SCORES]].to_numpy(np.float64) for side in ("low", "high"))

    def reach(rows: pd.DataFrame) -> pd.DataFrame:
        """The cells that each profile of one cell has to search."""
        x, out = rows[SCORES].to_numpy(np.float64), []
        gap = np.maximum(np.maximum(low - x.max(axis=0), x.min(axis=0) - high), 0)
        gap = (gap * gap).sum(axis=1)
        for at in range(0, len(x), CHUNK):
            part = x[at:at + CHUNK]
            near = _squares(part, x)
            radius = np.partition(near, k, axis=1)[:, k] if len(x) > k else np.full(len(part), np.inf)
            close = np.flatnonzero(gap * SLACK**2 <= radius.max())  # cells in reach of anything here
            away = np.zeros((len(part), len(close)))
            for axis in range(x.shape[1]):
                side = np.maximum(np.maximum(low[close, axis] - part[:, axis, None], part[:, axis, None] - high[close, axis]), 0)
                away += side * side
            row, cell = np.nonzero((away * SLACK**2 < radius[:, None]) | (cells[close] == rows["cell"].iloc[0]))
            out.append(rows[["profile", *SCORES]].iloc[at + row].assign(cell=cells[close[cell]]))
        return pd.concat(out)

    def search(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        x, names, out = members[SCORES].to_numpy(np.float64), members["profile"].to_numpy(), []
        for at in range(0, len(asking) if len(x) else 0, CHUNK):
            part = asking.iloc[at:at + CHUNK]
            near = _squares(part[SCORES].to_numpy(np.float64), x)
            best = np.argpartition(near, min(k, len(x) - 1), axis=1)[:, :k + 1]  # the profile itself may be among them
            out.append(pd.DataFrame({"profile": np.repeat(part["profile"].to_numpy(), best.shape[1]), "other": names[best].ravel(),
                                     "square": np.take_along_axis(near, best, 1).ravel().astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"profile": [], "other": [], "square": []})

    asking = dealt.groupBy("cell").applyInPandas(reach, f"profile long, {scores}, cell long")
    nearest = Window.partitionBy("profile").orderBy("square", "other")
    found = (asking.groupBy("cell").cogroup(dealt.groupBy("cell")).applyInPandas(search, "profile long, other long, square long")
             .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1))
    lists = (found.join(profiles.select(F.col("profile").alias("other"), "ids"), "other")
             .select("profile", F.explode(F.transform("ids", lambda i: F.struct("square", i.alias("id")))).alias("near"))
             .groupBy("profile").agg(F.slice(F.array_sort(F.collect_list("near")), 1, k + 1).alias("near")))
    tracks = known.join(profiles.select("profile", *SCORES), SCORES).select("track_id", "profile").join(lists, "profile")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("track_id")), 1, k)
    return (tracks.select("track_id", F.posexplode(others).alias("place", "n"))
            .select("track_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("similar_track_id"),
                    F.sqrt(F.col("n.square").cast("double")).alias("distance")))
