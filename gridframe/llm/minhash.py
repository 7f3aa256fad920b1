"""MinHash over word shingles, with LSH band tuning, sequential Bayesian pruning and exact Jaccard verification.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). It uses hashes that are not part of any band, so
band collisions do not bias the estimate.
"""

import math
from fractions import Fraction

import numpy as np

from gridframe.llm.matching import Matcher
from gridframe.llm.text import hash_ranges, mix64, shingles

HASH_BATCH_SIZE = 32


def tune_bands(threshold: float, miss: float, max_bands: int) -> tuple[int, int]:
    """Return (bands, rows), maximizing rows per band subject to `max_bands` and the false negative bound `miss`."""

    def required_bands(rows: int) -> int:
        return (
            1
            if threshold == 1
            else math.ceil(math.log(miss) / math.log1p(-(threshold**rows)))
        )

    rows = max(
        (rows for rows in range(1, 17) if required_bands(rows) <= max_bands), default=1
    )
    return required_bands(rows), rows


def posterior_above(threshold: float, matches: int, num_hashes: int) -> float:
    """Return P(similarity >= `threshold`) given `matches` out of `num_hashes` hashes, under a uniform prior."""
    trials = num_hashes + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def min_required_matches(threshold: float, num_hashes: int, miss: float) -> int:
    """Return the minimum number of matching hashes a pair needs to avoid being pruned.

    The posterior after k matches is at least `1 - threshold` times the probability that a pair exactly at the
    threshold has at most k matches. Scaling the cutoff by that factor bounds the false negative rate by `miss`, even
    for such a pair.
    """
    cutoff = miss * (1 - threshold)
    return next(
        (
            count
            for count in range(num_hashes)
            if posterior_above(threshold, count, num_hashes) > cutoff
        ),
        num_hashes,
    )


class MinHash(Matcher):
    """Matches texts whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Banding and pruning have a combined false negative rate of at most `miss`, and there are no false positives.
    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `width` words forms a single shingle.
    """

    def __init__(
        self,
        width: int,
        threshold: float,
        miss: float,
        max_bands: int = 40,
        batches: int = 4,
    ):
        if width < 1 or not 0 < threshold <= 1 or not 0 < miss < 1:
            raise ValueError(
                "width must be positive, threshold in (0, 1] and miss in (0, 1)"
            )
        self.width = width
        self._threshold = Fraction(str(threshold))
        self.bands, self.rows = tune_bands(threshold, miss / 2, max_bands)
        self.band_bytes = 2 * self.rows
        self._needed = [
            min_required_matches(threshold, HASH_BATCH_SIZE * step, miss / 2 / batches)
            for step in range(1, batches + 1)
        ]
        seeds = np.arange(
            1, self.bands * self.rows + HASH_BATCH_SIZE * batches + 1, dtype=np.uint64
        )
        self._multipliers = mix64(seeds).astype(np.uint32) | 1

    def shingle_hashes(
        self, word_hashes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-unit bounds, given each unit's offset and length in `word_hashes`."""
        starts, ends, bounds = shingles(offsets, lengths, self.width)
        return hash_ranges(word_hashes, starts, ends), bounds

    def sketches(self, hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Return each unit's MinHash signature, with 16 bits per permutation. Units without shingles get all zeros."""
        values = hashes.astype(np.uint32) | 1
        non_empty = np.diff(bounds) > 0
        starts = bounds[:-1][non_empty]
        permuted = np.empty(len(hashes), np.uint32)
        minima = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in self._multipliers
        ]
        sketches = np.zeros((len(non_empty), len(minima)), "<u2")
        sketches[non_empty] = np.stack(minima, axis=1) >> 1
        return [row.tobytes() for row in sketches]

    def plausible(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare the non-band hashes in batches, pruning pairs as soon as their posterior is too low."""
        pruning_hashes = sketches.view("<u2")[:, -HASH_BATCH_SIZE * len(self._needed) :]
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.split(pruning_hashes, len(self._needed), axis=1), self._needed
        ):
            matches += np.count_nonzero(
                batch[left[candidates]] == batch[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def prepare(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full set of shingles as unhashed word tuples."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def similar(self, left: set, right: set) -> bool:
        """Check the exact Jaccard similarity against the threshold using integer arithmetic."""
        overlap = len(left & right)
        return overlap * self._threshold.denominator >= self._threshold.numerator * (
            len(left) + len(right) - overlap
        )
