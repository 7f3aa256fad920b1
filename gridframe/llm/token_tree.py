"""Hierarchical softmax: predict a frequency class, then the token via binary decisions (Morin and Bengio, 2005).

Tokens are ranked by descending count, and a class is a range of ranks. Each internal node (fork) splits its range into
two of roughly equal frequency, so the average path stays short regardless of vocabulary size. A node's ID is the first
rank in its right subtree, which is unique to that node.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from gridframe.llm.text import sizes_to_bounds, concat_ranges


class TokenPaths(NamedTuple):
    """Flattened decision paths. Token `i` has `depths[i]` entries in the other arrays, beginning at `starts[i]`.

    A sign is 1 for the left branch and -1 for the right. A prior is the count-based log odds of the branch taken.
    """

    starts: np.ndarray
    depths: np.ndarray
    forks: np.ndarray
    signs: np.ndarray
    priors: np.ndarray


@dataclass(frozen=True)
class TokenTree:
    """Token `ranks`, the cumulative count before each rank (`reached`), and the class boundaries (`edges`)."""

    ranks: np.ndarray
    reached: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, num_classes: int) -> "TokenTree":
        """Build a tree from positive counts, with non-empty classes of roughly equal frequency."""
        order = np.argsort(-counts, kind="stable")
        edges = [0]
        cumsum = np.concatenate([[0], np.cumsum(counts[order])])
        for remaining in range(num_classes, 1, -1):
            split = int(
                np.searchsorted(
                    cumsum,
                    cumsum[edges[-1]] + (cumsum[-1] - cumsum[edges[-1]]) / remaining,
                )
            )
            edges.append(min(max(split, edges[-1] + 1), len(counts) - remaining + 1))
        return cls(np.argsort(order), cumsum, np.array([*edges, len(counts)]))

    @cached_property
    def classes(self) -> np.ndarray:
        """The frequency class of each token."""
        return np.searchsorted(self.edges, self.ranks, side="right") - 1

    @cached_property
    def paths(self) -> TokenPaths:
        """The paths to all tokens. They are much larger than the tree, so each worker builds them locally."""
        tokens, levels, cumsum = np.arange(len(self.ranks)), [], self.reached
        low, high = self.edges[self.classes], self.edges[self.classes + 1]
        while len(tokens):
            tokens, low, high = (array[high - low > 1] for array in (tokens, low, high))
            midpoint = np.searchsorted(
                cumsum[:-1] + cumsum[1:], cumsum[low] + cumsum[high]
            )
            split = np.clip(midpoint, low + 1, high - 1)
            sign = np.where(self.ranks[tokens] < split, 1, -1)
            prior = sign * np.log(
                (cumsum[split] - cumsum[low]) / (cumsum[high] - cumsum[split])
            )
            levels.append(
                (
                    tokens.astype(np.int32),
                    split.astype(np.int32),
                    sign.astype(np.int8),
                    prior,
                )
            )
            low, high = np.where(sign > 0, low, split), np.where(sign > 0, split, high)
        tokens, *decisions = map(np.concatenate, zip(*levels))
        depths = np.bincount(tokens, minlength=len(self.ranks))
        order = np.argsort(tokens, kind="stable")
        return TokenPaths(
            sizes_to_bounds(depths)[:-1],
            depths.astype(np.int16),
            *(array[order] for array in decisions)
        )


class HierarchicalSoftmax:
    """Forward and backward passes along the path from each target token's class to the token.

    The logit of a node's left branch is its count-based prior plus the dot product of its vector and the hidden state.
    """

    def __init__(self, tree: TokenTree, node_vectors: np.ndarray):
        self._paths = tree.paths
        self._vectors = node_vectors

    def forward(
        self, states: np.ndarray, targets: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        """Return the within-class log probability of each target selected by `valid_mask`."""
        depths = self._paths.depths.take(targets) * valid_mask
        # Sort by descending depth so the targets active at each level form a prefix. Decisions are stored by level.
        self._order, self._widths = (
            np.argsort(-depths, kind="stable"),
            len(depths) - np.bincount(depths).cumsum(),
        )
        row_idx = self._order.take(
            concat_ranges(np.zeros_like(self._widths), self._widths)
        )
        steps = self._paths.starts.take(targets).take(row_idx) + np.repeat(
            np.arange(len(self._widths)), self._widths
        )
        self.forks, self._signs = self._paths.forks.take(steps).astype(
            np.int64
        ), self._paths.signs.take(steps)
        self._states, self._used = states.take(row_idx, axis=0), self._vectors.take(
            self.forks, axis=0
        )

        logits = np.einsum("cw,cw->c", self._states, self._used) * self._signs
        logits += self._paths.priors.take(steps)
        self._log_chances = np.minimum(logits, 0) - np.log(1 + np.exp(-np.abs(logits)))
        return np.bincount(row_idx, self._log_chances, len(targets))

    def backward(self, state_grads: np.ndarray) -> np.ndarray:
        """Write the state gradients to `state_grads` and return the vector gradient for each node in `forks`."""
        logit_grads = ((np.exp(self._log_chances) - 1) * self._signs)[:, None]
        self._used *= logit_grads
        self._states *= logit_grads
        sorted_grads = np.zeros_like(state_grads)
        inverse_order = np.empty_like(self._order)
        for start, width in zip(
            sizes_to_bounds(self._widths).tolist(), self._widths.tolist()
        ):
            sorted_grads[:width] += self._used[start : start + width]
        inverse_order[self._order] = np.arange(len(inverse_order))
        sorted_grads.take(inverse_order, axis=0, out=state_grads, mode="clip")
        return self._states
