"""Helpers of the embedding operators: which vectors can be computed with, and as what matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(embeddings: DataFrame, column: str) -> int:
    """The length that most vectors have, the larger one of a tie; 0 where there is no vector."""
    found = (embeddings.groupBy(F.size(column).alias("length")).count().where("length > 0")
             .orderBy(F.desc("count"), F.desc("length")).first())
    return found["length"] if found else 0


def usable(vectors: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors of this length without null or non-finite entries, and these vectors in double precision."""
    at = np.array([i for i, v in enumerate(vectors) if v is not None and len(v) == length > 0], np.int64)
    rows = np.array([vectors.iloc[i] for i in at], np.float64).reshape(len(at), length)
    finite = np.isfinite(rows).all(1)
    return at[finite], rows[finite]
