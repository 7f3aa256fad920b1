"""A generalised additive model with pairwise interactions (Lou et al., 2013), for labels between 0 and 1.

The log-odds are a sum of table lookups: one table per binned feature, plus one with coarser bins for each selected
feature pair. Cyclic gradient boosting updates each table in turn with a shallow tree scaled by the learning rate.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `coarsening` is the number of feature bins merged into one interaction bin."""

    bins: int = 64
    coarsening: int = 4
    pairs: int = 8
    rounds: int = 40
    learning_rate: float = 0.1
    penalty: float = 2.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _gain(sums: np.ndarray, penalty: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + penalty)


def _fit_feature_tree(hist: np.ndarray, penalty: float, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree to one feature's gradient and Hessian histogram. Return the Newton step for each bin."""
    total = hist.sum(axis=1, keepdims=True)
    if depth == 0 or hist.shape[1] == 1:
        return np.full(hist.shape[1], total[0, 0] / (total[1, 0] + penalty))
    left = np.cumsum(hist, axis=1)[:, :-1]
    split = 1 + int(np.argmax(_gain(left, penalty) + _gain(total - left, penalty)))
    return np.concatenate(
        [
            _fit_feature_tree(child, penalty, depth - 1)
            for child in (hist[:, :split], hist[:, split:])
        ]
    )


def _fit_row_first_tree(hist: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Return the gain and steps of the best tree that splits a 2D histogram once by row, then each child by column."""
    prefix_sums = hist.cumsum(axis=1).cumsum(axis=2)
    children = (prefix_sums, prefix_sums[:, -1:] - prefix_sums)
    gains = sum(
        (_gain(child, penalty) + _gain(child[:, :, -1:] - child, penalty)).max(axis=1)
        for child in children
    )
    split = 1 + int(np.argmax(gains))
    steps = np.empty(hist.shape[1:])
    for rows in (slice(split), slice(split, None)):
        steps[rows] = _fit_feature_tree(hist[:, rows].sum(axis=1), penalty, depth=1)
    return float(gains.max()), steps


def _fit_pair_tree(hist: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    (row_gain, row_steps), (col_gain, col_steps) = (
        _fit_row_first_tree(h, penalty) for h in (hist, hist.swapaxes(1, 2))
    )
    return (row_gain, row_steps) if row_gain >= col_gain else (col_gain, col_steps.T)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute approximate quantile bin edges, each at the midpoint between two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
    )
    frequent = np.flatnonzero(counts * num_bins >= 2 * len(values))
    indices = np.intersect1d(
        np.concatenate([indices, frequent - 1]), np.arange(len(distinct) - 1)
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


class AdditiveModel:
    """A fitted model with lookup `tables` keyed by feature indices. With no training rows, every score is 0.5."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        settings: BoostingConfig = BoostingConfig(),
    ):
        self.settings = settings
        self.edges = [_bin_edges(column, settings.bins) for column in features.T]
        self.intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        self.tables: dict[tuple[int, ...], np.ndarray] = {}
        bins = self._bins(features)
        log_odds = np.full(len(labels), self.intercept)
        non_constant = [
            feature for feature, edges in enumerate(self.edges) if len(edges)
        ]
        self._boost([(feature,) for feature in non_constant], bins, labels, log_odds)

        def score_interaction(pair: tuple[int, int]) -> float:
            return _fit_pair_tree(
                self._sums(pair, self._cells(pair, bins), labels, log_odds),
                settings.penalty,
            )[0]

        pairs = sorted(
            combinations(non_constant, 2), key=score_interaction, reverse=True
        )[: settings.pairs]
        self._boost(pairs, bins, labels, log_odds)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(self._cells(term, bins))
        return _sigmoid(log_odds)

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def _width(self, term: tuple[int, ...]) -> int:
        return 1 if len(term) == 1 else self.settings.coarsening

    def _shape(self, term: tuple[int, ...]) -> list[int]:
        return [len(self.edges[feature]) // self._width(term) + 1 for feature in term]

    def _cells(self, term: tuple[int, ...], bins: list[np.ndarray]) -> np.ndarray:
        return np.ravel_multi_index(
            [bins[feature] // self._width(term) for feature in term], self._shape(term)
        )

    def _sums(
        self,
        term: tuple[int, ...],
        cells: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> np.ndarray:
        probabilities = _sigmoid(log_odds)
        shape = self._shape(term)
        derivatives = (labels - probabilities, probabilities * (1 - probabilities))
        return np.stack(
            [
                np.bincount(cells, derivative, np.prod(shape)).reshape(shape)
                for derivative in derivatives
            ]
        )

    def _boost(
        self,
        terms: list[tuple],
        bins: list[np.ndarray],
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        cells = {term: self._cells(term, bins) for term in terms}
        penalty = self.settings.penalty
        for term in terms * self.settings.rounds:
            hist = self._sums(term, cells[term], labels, log_odds)
            tree = (
                _fit_feature_tree(hist, penalty)
                if len(term) == 1
                else _fit_pair_tree(hist, penalty)[1]
            )
            step = self.settings.learning_rate * tree
            self.tables[term] = self.tables.get(term, 0) + step
            log_odds += step.take(cells[term])
