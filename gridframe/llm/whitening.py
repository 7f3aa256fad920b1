"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

The covariance matrix is never materialized, so task memory scales with width times components, not width squared.
Rows are packed into matrices once. Each `subspace` pass centres them, does two matrix products and sums the results.

Vectors are excluded if they are null or empty, contain a null or non-finite value, or differ from the most common
length. Rows are not deduplicated, and IDs are ignored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.subspace import leading_eigenpairs
from gridframe.llm.vectors import (
    MATRIX_BYTES,
    to_list_array,
    to_matrix,
    bounded_batches,
    is_finite,
    most_common_width,
)
from gridframe.llm.workspace import checkpoint_and_cleanup

TASK_BYTES = 4 * MATRIX_BYTES
# Number of partial sums merged at each node of the tree aggregation.
FAN_IN = 64
# Variances below this fraction of the largest are treated as rounding noise.
VARIANCE_TOLERANCE = 1e-12


def _sum_per_partition(
    cells: DataFrame, map_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply `map_fn` to each cell of packed doubles and sum the results within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            map_fn(np.frombuffer(cell.as_buffer()))
            for batch in batches
            for cell in batch["doubles"]
        )
        if (first := next(terms, None)) is not None:
            yield pa.record_batch({"doubles": [sum(terms, first).tobytes()]})

    return cells.mapInArrow(sum_partition, "doubles binary")


class RowMatrix:
    """The `count` vectors of a single-column DataFrame, checkpointed as packed blocks for repeated aggregation."""

    def __init__(
        self, vectors: DataFrame, width: int, count: int, task_bytes: int = TASK_BYTES
    ):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded_batches(batches, width):
                yield pa.record_batch(
                    {"doubles": [to_matrix(batch.column(0), width).tobytes()]}
                )

        self.width = width
        self.count = count
        self._tasks = math.ceil(8 * width * count / task_bytes)
        self._blocks = checkpoint_and_cleanup(
            vectors.mapInArrow(pack_blocks, "doubles binary")
        ).coalesce(self._tasks)

    def average(self, map_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum `map_fn` over all row blocks by tree aggregation and divide by the row count. Return a flat array."""
        width, num_partitions = self.width, self._tasks
        sums = _sum_per_partition(
            self._blocks, lambda block: map_fn(block.reshape(-1, width))
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            repartitioned = sums.withColumn("part", F.spark_partition_id()).repartition(
                num_partitions, "part"
            )
            sums = _sum_per_partition(
                repartitioned.sortWithinPartitions("part"), lambda partial: partial
            )
        return sum(np.frombuffer(row.doubles) for row in sums.collect()) / self.count

    def mean(self) -> np.ndarray:
        """Return the mean vector."""
        return self.average(lambda rows: rows.sum(axis=0))

    def covariance_times(self, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Multiply the population covariance matrix by a block of column vectors."""

        def multiply_block(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)

        return self.average(multiply_block).reshape(block.shape)


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `count` vectors whose overall variance is `total_variance`.

    `components` holds unit column vectors ordered by descending `variances`, each with its largest-magnitude entry
    positive. `residual` is the eigensolver's residual after `passes` covariance products.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (rows - self.mean) @ self.components / np.sqrt(self.variances)


def fit_whitening(
    vectors: DataFrame, max_components: int = 8, task_bytes: int = TASK_BYTES
) -> Whitening:
    """Fit up to `max_components` components on all rows, dropping zero-variance directions as they cannot be scaled.

    Input with fewer than two distinct vectors has no components. Tied variances give an arbitrary eigenspace basis.
    """
    if max_components < 1:
        raise ValueError("components must be positive")
    finite_vectors = vectors.select("embedding").where(is_finite())
    width, count = most_common_width(finite_vectors)
    if not count:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    matrix = RowMatrix(
        finite_vectors.where(F.size("embedding") == width), width, count, task_bytes
    )

    # A second pass corrects rounding error in the mean, which would otherwise give identical rows a nonzero variance.
    raw_mean = matrix.mean()
    moments = matrix.average(
        lambda rows: np.append(
            (rows - raw_mean).sum(axis=0), np.square(rows - raw_mean).sum()
        )
    )
    mean = raw_mean + moments[:-1]
    total_variance = float(moments[-1] - moments[:-1] @ moments[:-1])

    eigen = leading_eigenpairs(
        lambda block: matrix.covariance_times(mean, block),
        width,
        min(max_components, width),
    )
    has_variance = eigen.values > VARIANCE_TOLERANCE * max(eigen.values[0], 0)
    axes = eigen.vectors[:, has_variance]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    return Whitening(
        count,
        mean,
        axes,
        eigen.values[has_variance],
        total_variance,
        eigen.residual,
        eigen.passes,
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Filter to finite vectors of the model's width and add a `whitened` column with one value per component."""

    @F.arrow_udf("array<double>")
    def project(rows: pa.Array) -> pa.Array:
        return to_list_array(model.apply(to_matrix(rows, len(model.mean))))

    valid_vectors = vectors.where(
        is_finite() & (F.size("embedding") == len(model.mean))
    )
    return valid_vectors.withColumn(
        "whitened", project.asNondeterministic()("embedding")
    )


def identity_error(rows: DataFrame, model: Whitening) -> float | None:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity matrix.

    `rows` must be the rows the model was fitted on. Return None if the model has no components.
    """
    if not (width := len(model.variances)):
        return None
    matrix = RowMatrix(rows.select("whitened"), width, model.count)
    return float(
        np.abs(
            matrix.covariance_times(matrix.mean(), np.eye(width)) - np.eye(width)
        ).max()
    )
