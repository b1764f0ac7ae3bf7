"""Vectors of a table as whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 20  # of a scaled component, in size; keeps sums of products exact


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    infinite = lambda x: F.abs(x) == F.lit(float("inf"))
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | infinite(x))


def dimension(vectors: DataFrame, vector: str) -> int:
    """Length of the longest vector, 1 at least."""
    return max(1, vectors.agg(F.max(F.size(vector))).first()[0] or 0)


def scaled_matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, a row for each vector; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"vector components must be at most {LARGEST // scale} in size")
    matrix = np.zeros((len(column), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
