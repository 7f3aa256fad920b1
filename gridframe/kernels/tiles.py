"""NumPy representation of one tile of a gridded series. Missing values are NaN."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FLAT_TOLERANCE = 1e-12


class Gaps(NamedTuple):
    """A batch of equal-length gaps, one per row, with their positions and the values before and after them."""

    positions: np.ndarray
    before: np.ndarray
    after: np.ndarray

    @property
    def context(self) -> np.ndarray:
        """The values before and after each gap, in time order."""
        return np.hstack([self.before, self.after])

    def select(self, rows: np.ndarray) -> "Gaps":
        """Return the subset of gaps selected by `rows`."""
        return Gaps(*(field[rows] for field in self))


class Tile:
    """Consecutive slots of one series: the core slots owned by this task, plus an overlap margin around them."""

    def __init__(self, table: pa.Table):
        self._table = table.sort_by("_slot")
        self.core = self.column("_core")
        self.step_micros = table["_step"][0].as_py()
        self.micros = self._table["ts"].cast(pa.int64()).to_numpy()

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array in slot order."""
        return self._table[name].to_numpy()

    def gaps(
        self, gap_lengths: np.ndarray, values: np.ndarray, context_size: int
    ) -> Iterator[Gaps]:
        """Yield the gaps that overlap the core, grouped by length. `gap_lengths` is positive where a gap starts."""
        padded = np.pad(values, context_size, constant_values=np.nan)
        offsets = np.arange(context_size)
        for length in np.unique(gap_lengths[gap_lengths > 0]):
            positions = np.flatnonzero(gap_lengths == length)[:, None] + np.arange(
                length
            )
            positions = positions[self.core.take(positions, mode="clip").any(axis=1)]
            if len(positions):
                yield Gaps(
                    positions,
                    padded[positions[:, :1] + offsets],
                    padded[positions[:, -1:] + context_size + 1 + offsets],
                )

    def result(self, columns: dict[str, np.ndarray], schema: pa.Schema) -> pa.Table:
        """Append `columns`, converting NaN to null, and return the core rows cast to `schema`."""
        table = self._table
        for name, values in columns.items():
            table = table.append_column(name, pa.array(values, from_pandas=True))
        return table.filter(self.core).select(schema.names).cast(schema)


def nan_mean(values: np.ndarray, axis: int = 1) -> np.ndarray:
    """Compute the mean, ignoring NaN and keeping dimensions. All-NaN slices return NaN without a warning."""
    present = ~np.isnan(values)
    with np.errstate(invalid="ignore"):
        return np.where(present, values, 0).sum(axis, keepdims=True) / present.sum(
            axis, keepdims=True
        )


def nan_std(values: np.ndarray, axis: int = 1) -> np.ndarray:
    """Compute the population standard deviation, handling NaN and dimensions like `nan_mean`."""
    return np.sqrt(nan_mean((values - nan_mean(values, axis)) ** 2, axis))


def is_flat(std: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Check whether `std` is within floating-point rounding error, relative to the magnitude of `mean`."""
    return std <= FLAT_TOLERANCE * np.maximum(np.abs(mean), 1)


def blend_edges(fills: np.ndarray, gaps: Gaps, weights: np.ndarray) -> np.ndarray:
    """Blend fills towards the value before each gap, then the value after, with `weights` indexed from that edge."""
    for edge_value, weight in (
        (gaps.before[:, -1:], weights),
        (gaps.after[:, :1], weights[::-1]),
    ):
        fills = fills + weight * np.nan_to_num(edge_value - fills)
    return fills
