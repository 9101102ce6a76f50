"""Embeddings as matrices, and cosines that do not depend on where a vector stands in its batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector is present, finite, without nulls and not zero."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def unit_rows(embeddings) -> np.ndarray:
    """The vectors in double precision, divided by their lengths."""
    matrix = np.array(list(embeddings), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def cosines(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines of unit vectors, summed in the same order for every row, so that equal vectors have equal ones."""
    return np.clip((others * vector).sum(axis=1), -1.0, 1.0)
