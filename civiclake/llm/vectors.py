"""Embedding columns as integer arrays, for operators that need exact sums and comparisons."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = float("inf")


def usable_vectors(frame: DataFrame, vector: str, key: str) -> tuple[DataFrame, int]:
    """Rows whose vector is complete, and its length.

    NULL and empty vectors are left out, and those with a NULL, NaN or infinite
    component. The row with the smallest ``key`` sets the length; vectors of
    another length are left out as well. Without any vector the length is 0.
    """
    complete = frame.where(F.size(vector) > 0).where(F.forall(vector, lambda x: F.coalesce(F.abs(x) < INFINITY, F.lit(False))))
    size = complete.agg(F.min(F.struct(F.col(key), F.size(vector).alias("size")))["size"]).first()[0] or 0
    return complete.where(F.size(vector) == size), size


def as_integers(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """Every component as floor(scale * x), one row per vector.

    Components so large that squared distances or inner products could leave
    64 bits count as the largest one that cannot (131072 at 64 components and
    a scale of 1024).
    """
    flat = np.asarray(column.flatten(), np.float64).reshape(-1, size)
    most = isqrt((1 << 62) // size) // 2
    return np.clip(np.floor(flat * scale), -most, most).astype(np.int64)
