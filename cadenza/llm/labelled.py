"""Bounded samples of labelled documents, and a small logistic fit for the models of this package."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import staged


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, learn_from: Column,
                    per_class: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, label): about `per_class` documents of each label (0 and 1) at most.

    Rows are chosen by a hash of their id, from those that `learn_from` (a condition on `doc_id`)
    admits. Null ids, labels other than 0 and 1 and documents with several labels are left out.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).where(learn_from)
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1e6
    chosen = known.where(" OR ".join(f"label = {k}" for k in sizes) or "false").where(
        share < F.when(F.col("label") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(per_class / max(sizes.get(0, 0), 1)))
    # at most about 2 * per_class ids, so every executor can hold them
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return staged(texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id"), "labelled-sample")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients (the last is the intercept) by Newton's method with a ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w
