"""Embedding columns as whole numbers, so that distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components up to this size keep sums of products below 2**53, where doubles still count exactly.
LARGEST = 1 << 21


def is_finite(vector: str) -> Column:
    """True for vectors that hold components, all of them numbers: no null, NaN or infinity."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & ~F.coalesce(bad, F.lit(False))


def whole_components(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row for each vector: floor(scale * x) of its components, as doubles that hold whole numbers."""
    counts = np.diff(np.asarray(vectors.offsets))
    if len(counts) and counts.min() != counts.max():
        raise ValueError("all vectors must have the same number of components")
    out = np.floor(np.asarray(vectors.flatten(), np.float64) * scale).reshape(len(counts), -1)
    if np.abs(out).max(initial=0) > LARGEST:
        raise ValueError(f"scaled components beyond {LARGEST} can't be added exactly")
    return out
