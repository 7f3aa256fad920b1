"""Helpers for processing embedding tables (integer `vec_id`, numeric array `embedding`) as matrices in Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATRIX_BYTES = 2**22


def is_finite(vector_col: str = "embedding") -> Column:
    """Check that a vector is non-empty and contains only finite numbers. Spark sorts NaN above infinity."""
    in_range = (F.array_min(vector_col) > float("-inf")) & (
        F.array_max(vector_col) < float("inf")
    )
    return in_range & F.forall(vector_col, F.isnotnull)


def most_common_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common `embedding` length (largest on ties) and its row count, or (0, 0) for empty input."""
    width_counts = vectors.groupBy(F.size("embedding").alias("width")).agg(
        F.count("*").alias("rows")
    )
    most_common = width_counts.orderBy(F.desc("rows"), F.desc("width")).first()
    return (most_common.width, most_common.rows) if most_common else (0, 0)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length `width` to a float64 matrix with one row per list."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        combined.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(combined), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each one's vector matrix fits in `MATRIX_BYTES`, with a minimum of one row per batch."""
    max_rows = max(1, MATRIX_BYTES // (8 * width))
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs, summing in column order so equal rows give bitwise-identical results."""
    totals = np.zeros(len(left_idx))
    for left_col, right_col in zip(left.T, right.T):
        totals += left_col[left_idx] * right_col[right_idx]
    return totals
