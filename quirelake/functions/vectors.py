"""Helpers for dense vectors stored as array columns or, within tasks, as NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check whether a number is finite, returning null for null input.

    NaN returns false because Spark orders it above infinity.
    """
    return F.abs(number) < math.inf


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Check whether a vector has `dim` finite, non-null components that are not all zero."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # Detect nulls: with no match, array_contains returns null, not false, if any element is null.
    has_no_nulls = ~F.array_contains(vector, math.inf)
    is_valid = (
        (F.size(vector) == dim) & has_no_nulls & is_finite(max_abs) & (max_abs > 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def sanitize(vector: Column) -> Column:
    """Replace null, NaN and infinite components with zero."""
    return F.transform(
        vector, lambda value: F.when(is_finite(value), value).otherwise(0.0)
    )


def count_non_finite(vector: Column) -> Column:
    """Count the components that `sanitize` would replace. Return 0 for a null vector."""
    return F.coalesce(
        F.array_size(vector) - F.array_size(F.filter(vector, is_finite)), F.lit(0)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, first scaling by the max absolute value to avoid overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0.0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
