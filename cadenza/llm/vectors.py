"""Shared steps for tables of embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has only finite, non-null components, not all zero."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as rows in double precision."""
    return np.stack([np.asarray(v, np.float64) for v in column])
