"""Matrix-free solver for the leading eigenpairs of a covariance matrix, where each product costs one table scan.

Uses Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). A polynomial that is bounded
by 1 on the unwanted part of the spectrum, with maximal growth outside it, is applied to a block of vectors using
its three-term recurrence. QR and a Rayleigh-Ritz step then yield eigenpairs, whose residuals confirm convergence.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

MAX_DEGREE = 16
# Maximum amplification per filter of the first unconverged vector over the last requested one, to avoid precision loss.
_MAX_IMBALANCE = 1e9
# Each pass shrinks the last requested residual by a factor of exp(rate). Below this rate, a wider block is cheaper.
_MIN_RATE = 0.4


class Eigenpairs(NamedTuple):
    """Descending eigenvalues, one column of `vectors` each, and the largest `residual` relative to the first value."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


def _rayleigh_ritz(
    multiply: Product, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's Ritz values in descending order, the Ritz vectors, and their matrix products."""
    basis = np.linalg.qr(block).Q
    products = multiply(basis)
    values, rotation = np.linalg.eigh((basis.T @ products + products.T @ basis) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def chebyshev_filter(
    multiply: Product,
    block: np.ndarray,
    products: np.ndarray,
    low: float,
    high: float,
    degree: int,
) -> np.ndarray:
    """Apply a Chebyshev filter that damps [`low`, `high`], reusing the block's `products`. Columns are rescaled."""
    centre = (high + low) / 2
    radius = (high - low) / 2
    previous = block
    current = (products - centre * block) / radius
    for _ in range(degree - 1):
        scale = np.maximum(np.abs(current).max(axis=0), 1)
        previous = previous / scale
        current = current / scale
        previous, current = (
            current,
            2 * (multiply(current) - centre * current) / radius - previous,
        )
    return current


class _SpectrumTracker:
    """Counts matrix products and appends a Lanczos vector to each block to estimate the spectrum's lower bound."""

    def __init__(self, multiply: Product, start: np.ndarray):
        self._multiply, self.count = multiply, 0
        self._basis = np.linalg.qr(start).Q
        self._products = start[:, :0]

    def __call__(self, block: np.ndarray) -> np.ndarray:
        self.count += 1
        if self.count > min(len(block), 2 * MAX_DEGREE):
            return self._multiply(block)
        products = self._multiply(np.hstack([block, self._basis[:, -1:]]))
        self._products = np.hstack([self._products, products[:, -1:]])
        next_vector = np.linalg.qr(np.hstack([self._basis, products[:, -1:]])).Q[
            :, self.count :
        ]
        self._basis = np.hstack([self._basis, next_vector])
        return products[:, :-1]

    def floor(self) -> float:
        """Return the smallest Ritz value minus its residual. An overestimate only weakens the next filter."""
        basis = self._basis[:, : self._products.shape[1]]
        values, rotation = np.linalg.eigh(basis.T @ self._products)
        return max(
            values[0]
            - np.linalg.norm((self._products - values[0] * basis) @ rotation[:, 0]),
            0.0,
        )


def leading_eigenpairs(
    multiply: Product,
    dim: int,
    k: int,
    oversampling: int = 24,
    tolerance: float = 1e-13,
    max_passes: int = 1_000,
) -> Eigenpairs:
    """Compute the top `k` eigenpairs of the positive semi-definite matrix that `multiply` applies to a block.

    The block has `oversampling` extra columns to separate the damped interval from the requested eigenvalues. It
    doubles in size while an eigenvalue cluster extends beyond it. On return, no residual `|Vu - eu|` exceeds
    `tolerance` times the largest eigenvalue. Raises `ArithmeticError` if not converged after `max_passes`.
    """
    rng = np.random.default_rng(0)
    start = rng.standard_normal((dim, min(k + oversampling, dim) + 1))
    tracker = _SpectrumTracker(multiply, start[:, :1])
    values, vectors, products = _rayleigh_ritz(tracker, start[:, 1:])
    while True:
        scale = max(values[0], np.finfo(float).tiny)
        residuals = np.linalg.norm((products - vectors * values) / scale, axis=0)[:k]
        if residuals.max() <= tolerance:
            return Eigenpairs(
                values[:k], vectors[:, :k], float(residuals.max()), tracker.count
            )
        if tracker.count >= max_passes:
            raise ArithmeticError(
                f"a residual of {residuals.max():.1e} is left after {tracker.count} passes"
            )

        # Deflate converged vectors from every product so the filter does not amplify their rounding errors.
        num_locked = int(np.argmax(residuals > tolerance))
        # The last columns may have captured much smaller eigenvalues, which would leave those in between undamped.
        locked, high = vectors[:, :num_locked], max(
            values[-1 - (len(values) - k) // 12], tolerance * scale
        )
        low = min(tracker.floor(), high * (1 - 2**-10))

        def multiply_deflated(block: np.ndarray) -> np.ndarray:
            result = tracker(block)
            return result - locked @ (locked.T @ (result - high * block))

        first_rate, last_rate = (
            math.acosh(max((2 * values[i] - high - low) / (high - low), 1.001))
            for i in (num_locked, k - 1)
        )
        required_degree = math.ceil(
            math.log(4 * residuals.max() / tolerance) / last_rate
        )
        max_stable_degree = int(
            math.log(_MAX_IMBALANCE) / max(first_rate - last_rate, 1e-3)
        )
        new_vectors = rng.standard_normal(
            (dim, min(len(values), dim - len(values)) if last_rate < _MIN_RATE else 0)
        )
        # Keep the degree low while the spectral bounds are imprecise or the block is too narrow to benefit.
        degree = max(
            1,
            min(
                required_degree,
                max_stable_degree,
                2 * tracker.count,
                MAX_DEGREE // 4 if new_vectors.size else MAX_DEGREE,
            ),
        )
        filtered = chebyshev_filter(
            multiply_deflated,
            vectors[:, num_locked:],
            products[:, num_locked:],
            low,
            high,
            degree,
        )
        values, vectors, products = _rayleigh_ritz(
            tracker, np.hstack([locked, filtered, new_vectors])
        )
