"""Longest common extension (LCE) queries over a sequence, using a difference-cover sample of its suffixes.

Only suffixes whose start position modulo `PERIOD` is in `DIFFERENCE_COVER` are sorted (Burkhardt and Kärkkäinen, 2003).
For any two positions, some common shift of less than `PERIOD` moves both to sampled positions. A query therefore
compares that many symbols directly, runs a range minimum query over the longest common prefix (LCP) array, and then
compares the last few symbols (Puglisi and Turpin, 2008).
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every nonzero residue is the difference of exactly one pair of its members.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# For each difference between two positions, the residue of the first position at which both are sampled.
_COVER_OFFSETS = np.array(
    [
        next(
            residue
            for residue in DIFFERENCE_COVER
            if (residue + diff) % PERIOD in DIFFERENCE_COVER
        )
        for diff in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def _names(windows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix as ids starting at 0. Rows share an id if and only if they are equal."""
    row_type = pa.binary(windows.shape[1] * windows.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(windows), [None, pa.py_buffer(np.ascontiguousarray(windows))]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _prefix_doubling_ranks(window_ids: np.ndarray) -> list[np.ndarray]:
    """Rank every suffix by its first 1, 2, 4, ... window ids, until there are no ties. The last id must be unique."""
    rank_levels = [window_ids]
    while rank_levels[-1].max() < len(window_ids) - 1:
        sort_keys = rank_levels[-1].astype(np.int64) << 32
        prefix_length = 1 << len(rank_levels) - 1
        sort_keys[:-prefix_length] += rank_levels[-1][prefix_length:]
        rank_levels.append(
            np.unique(sort_keys, return_inverse=True)[1].astype(np.int32)
        )
    return rank_levels


def _build_lcp_array(rank_levels: list[np.ndarray]) -> np.ndarray:
    """Return the LCP length, in windows, of each pair of adjacent suffixes in sorted order."""
    suffix_array = np.argsort(rank_levels[-1])
    lcp = np.zeros(len(suffix_array) - 1, np.int32)
    for level, ranks in reversed(list(enumerate(rank_levels[:-1]))):
        lcp[ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]] += (
            1 << level
        )
    return lcp


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table in which row `k` holds the minimum of the `2 ** k` values starting at each index."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table


class LCEIndex:
    """An LCE index over non-negative symbols. Results are exact, since no comparison relies on hashes alone."""

    def __init__(self, symbols: np.ndarray):
        # Pad with distinct negative sentinels, enough for each residue class to end in a unique window.
        self._per_class = len(symbols) // PERIOD + 1
        padding = -1 - np.arange(2 * PERIOD, dtype=np.int32)
        self._windows = sliding_window_view(
            np.concatenate([symbols, padding], dtype=np.int32), PERIOD
        )
        sampled_positions = np.add.outer(
            DIFFERENCE_COVER, PERIOD * np.arange(self._per_class)
        ).ravel()
        rank_levels = _prefix_doubling_ranks(_names(self._windows[sampled_positions]))
        self._ranks = rank_levels[-1]
        self._minima = _build_sparse_table(_build_lcp_array(rank_levels))

    def _compared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return LCE lengths capped at `PERIOD`, by comparing a single window directly."""
        mismatches = self._windows[left] != self._windows[right]
        return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), PERIOD)

    def _equal_windows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the consecutive full windows that match, starting at each pair of sampled positions."""
        left_ranks, right_ranks = (
            self._ranks[
                _COVER_INDEX[positions % PERIOD] * self._per_class + positions // PERIOD
            ]
            for positions in (left, right)
        )
        low = np.minimum(left_ranks, right_ranks)
        high = np.maximum(left_ranks, right_ranks)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions, which must differ and be at most the sequence length."""
        lengths = self._compared(left, right)
        long_matches = np.flatnonzero(lengths == PERIOD)
        left = left[long_matches]
        right = right[long_matches]
        offsets = (_COVER_OFFSETS[(right - left) % PERIOD] - left) % PERIOD
        offsets += PERIOD * self._equal_windows(left + offsets, right + offsets)
        lengths[long_matches] = offsets + self._compared(
            left + offsets, right + offsets
        )
        return lengths
