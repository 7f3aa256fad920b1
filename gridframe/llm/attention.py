"""A small causal self-attention language model in NumPy.

A single attention head with a learned relative position bias attends to the preceding tokens. Its output and the last
token's embedding predict the frequency class of the next token, and then the token within that class. This
hierarchical softmax covers the whole vocabulary, and is cheap enough to score every token of a corpus.

Texts are split into strides. Each stride is scored in a window that also includes the previous stride, so windows
overlap by half, and every token is scored once, with up to `2 * STRIDE` tokens of context from its own text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridframe.llm.text import sizes_to_bounds, segment_sums, concat_ranges
from gridframe.llm.token_tree import HierarchicalSoftmax, TokenTree

WIDTH = STRIDE = 16
NUM_CLASSES = 4 * WIDTH
LANE_LENGTH = 8 * STRIDE
BATCH_LANES = 32

# Logits use base 2, as exp2 is faster than exp. Sums within a factor of `_SAFE` of 1 have not over- or underflowed.
_BITS, _SAFE = 1 / math.log(2), 2.0**50
_SHAPES = {
    "query": (WIDTH, WIDTH),
    "distance": (2 * STRIDE,),
    "output": (2 * WIDTH, NUM_CLASSES),
    "bias": (NUM_CLASSES,),
}
_OFFSETS = sizes_to_bounds([np.prod(shape) for shape in _SHAPES.values()]).tolist()
_DENSE_ROWS = _OFFSETS[-1] // WIDTH
# Relative distance from each position in a lane back to each key in its attention window.
_DISTANCE = np.arange(LANE_LENGTH) % STRIDE + STRIDE - np.arange(2 * STRIDE)[:, None]


class Lanes(NamedTuple):
    """Texts padded to a multiple of `STRIDE` and packed into lanes, which are rows of `LANE_LENGTH` positions.

    Each row of `inputs` is prefixed with the stride preceding the lane. `continues` flags the strides that belong to
    the same text as the previous stride.
    """

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, lengths: np.ndarray) -> "Lanes":
        """Pack texts into lanes. Each must finish with the end token, which doubles as the next text's start token."""
        starts = sizes_to_bounds(-(-lengths // STRIDE)) * STRIDE
        padded_length = -(-starts[-1] // LANE_LENGTH) * LANE_LENGTH
        positions = concat_ranges(starts[:-1], lengths)
        inputs = np.zeros(STRIDE + padded_length, np.int32)
        targets = np.zeros(padded_length, np.int32)
        is_token = np.zeros(padded_length, bool)
        continues = np.ones(padded_length // STRIDE, bool)
        (
            inputs[STRIDE:][positions],
            targets[positions],
            is_token[positions],
            continues[starts[:-1] // STRIDE],
        ) = (np.roll(token_ids, 1), token_ids, True, False)
        input_windows = sliding_window_view(inputs, STRIDE + LANE_LENGTH)[::LANE_LENGTH]
        return cls(
            input_windows,
            *(
                array.reshape(len(input_windows), -1)
                for array in (targets, is_token, continues)
            )
        )

    def take(self, rows) -> "Lanes":
        """Select lanes by index array or slice."""
        return Lanes(*(array[rows] for array in self))


def _unpack_layers(dense_weights: np.ndarray) -> dict[str, np.ndarray]:
    layout = zip(_SHAPES.items(), pairwise(_OFFSETS))
    return {
        name: dense_weights.reshape(-1)[start:end].reshape(shape)
        for (name, shape), (start, end) in layout
    }


def _tables(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tables after the dense layers: internal tree node vectors (two rows each) and token embeddings."""
    vocab_size = (len(weights) - _DENSE_ROWS) // 3
    return (
        weights[_DENSE_ROWS:-vocab_size].reshape(vocab_size, -1),
        weights[-vocab_size:],
    )


def _exp2(logits: np.ndarray, subtract_max: bool) -> None:
    if subtract_max:
        logits -= logits.max(axis=1, keepdims=True)
    np.exp2(logits, out=logits)


def _column_sums(values: np.ndarray) -> np.ndarray:
    return np.ones((1, values.shape[-2]), values.dtype) @ values


def _split_by_stride(columns: np.ndarray) -> np.ndarray:
    return columns.reshape(*columns.shape[:2], -1, STRIDE).swapaxes(1, 2)


class _Batch:
    """Forward and backward passes over a fixed number of lanes, using preallocated buffers.

    Each lane is a separate matrix, small enough to be multiplied in the L1 cache. It has one column per position, so
    that elementwise operations run along long rows; only embeddings and `states` have one row per position.
    """

    def __init__(self, weights: np.ndarray, tree: TokenTree, num_lanes: int):
        def allocate_aligned(height: int, width: int = LANE_LENGTH) -> np.ndarray:
            """Allocate a cache-line-aligned array, which SIMD instructions need to run at full speed."""
            buffer = np.ones(num_lanes * height * width + 64, weights.dtype)
            return buffer[-buffer.ctypes.data % 64 // buffer.itemsize :][
                : len(buffer) - 64
            ].reshape(num_lanes, height, width)

        node_vectors, self.embeddings = _tables(weights)
        self.layers = _unpack_layers(weights[:_DENSE_ROWS])
        self.classes = tree.classes
        self.choices, self.first_embedding = HierarchicalSoftmax(
            tree, node_vectors
        ), len(weights) - len(self.embeddings)
        self.embedded = allocate_aligned(STRIDE + LANE_LENGTH, WIDTH)
        self.last = self.embedded[:, STRIDE:]
        self.keys = sliding_window_view(self.embedded, 2 * STRIDE, axis=1)[
            :, ::STRIDE
        ].mT
        # `hidden` stacks the last token's embedding, the attention output, and a constant 1 for the bias.
        self.hidden = allocate_aligned(2 * WIDTH + 1)
        self.states = allocate_aligned(LANE_LENGTH, 2 * WIDTH)
        self.identity = np.eye(WIDTH, dtype=weights.dtype)
        self.queries, self.context = allocate_aligned(WIDTH), self.hidden[:, WIDTH:-1]
        self.attention = allocate_aligned(2 * STRIDE)
        self.odds = allocate_aligned(NUM_CLASSES)
        self.first_cells = np.arange(num_lanes)[
            :, None
        ] * NUM_CLASSES * LANE_LENGTH + np.arange(LANE_LENGTH)
        self.to_state = allocate_aligned(3 * WIDTH)
        self.to_scores = allocate_aligned(2 * STRIDE)
        self.to_embedded = allocate_aligned(STRIDE + LANE_LENGTH, WIDTH)
        self.places = np.empty(len(node_vectors), np.int64)

    def load_weights(self) -> None:
        """Precompute the projections and attention mask used by `forward` from the current weights."""
        layers = self.layers
        self.projection = layers["query"].T * _BITS
        self.readout = np.column_stack([layers["output"].T, layers["bias"]]) * _BITS
        self.mask = np.exp(layers["distance"]).take(_DISTANCE) * (_DISTANCE >= 0)

    def forward(self, lanes: Lanes) -> np.ndarray:
        """Return each target's log probability, subtracting the max logit only if numerical stability requires it."""
        with np.errstate(all="ignore"):
            for subtract_max in (False, True):
                self._forward(lanes, subtract_max)
                if all(
                    1 / _SAFE < sums.min() and sums.max() < _SAFE
                    for sums in (self.scale, self.totals)
                ):
                    break
        self.wanted = self.first_cells + LANE_LENGTH * self.classes.take(lanes.targets)
        class_probs = np.maximum(
            self.odds.take(self.wanted) / self.totals, np.finfo(self.odds.dtype).tiny
        )
        self.states[:, :, :WIDTH] = self.last
        np.matmul(self.context.mT, self.identity, out=self.states[:, :, WIDTH:])
        in_class_log_probs = self.choices.forward(
            self.states.reshape(-1, 2 * WIDTH),
            lanes.targets.ravel(),
            lanes.real.ravel(),
        )
        return np.log(class_probs) + in_class_log_probs.reshape(-1, LANE_LENGTH)

    def _forward(self, lanes: Lanes, subtract_max: bool) -> None:
        self.embeddings.take(lanes.inputs, axis=0, out=self.embedded, mode="clip")
        self.hidden[:, :WIDTH] = self.last.mT
        np.matmul(self.projection, self.hidden[:, :WIDTH], out=self.queries)

        np.matmul(
            self.keys,
            _split_by_stride(self.queries),
            out=_split_by_stride(self.attention),
        )
        if subtract_max:
            self.attention[:, _DISTANCE < 0] = _split_by_stride(self.attention)[
                ~lanes.continues, :STRIDE
            ] = -np.inf
        _exp2(self.attention, subtract_max)
        self.attention *= self.mask
        _split_by_stride(self.attention)[~lanes.continues, :STRIDE] = 0
        self.scale = 1 / _column_sums(self.attention)
        np.matmul(
            self.keys.mT,
            _split_by_stride(self.attention),
            out=_split_by_stride(self.context),
        )
        self.context *= self.scale

        np.matmul(self.readout, self.hidden, out=self.odds)
        _exp2(self.odds, subtract_max)
        self.totals = _column_sums(self.odds)[:, 0]

    def gradient(self, lanes: Lanes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the lanes' negative log-likelihood, as weight row indices and values."""
        self.load_weights()
        self.forward(lanes)
        grad_logits, grad_scores = self.odds, self.to_scores
        grad_queries = self.to_state[:, :WIDTH]
        grad_context = self.to_state[:, 2 * WIDTH :]
        grad_logits.ravel()[self.wanted] -= self.totals
        grad_logits *= (lanes.real / self.totals)[:, None]
        np.matmul(self.layers["output"], grad_logits, out=self.to_state[:, WIDTH:])
        grad_output, grad_bias = (
            (grad_logits @ inputs).sum(axis=0)
            for inputs in (self.states, np.ones(LANE_LENGTH, grad_logits.dtype))
        )
        # Here and below, idle buffers are reused as scratch space so that a step's working set fits in the cache.
        node_ids, grad_nodes = self._sums_by_key(
            self.choices.forks,
            self.choices.backward(grad_scores.reshape(-1, 2 * WIDTH)),
        )
        self.to_state[:, WIDTH:] += grad_scores.reshape(self.states.shape).mT

        # The attention weights are unnormalized, so apply the normalization factor to the upstream gradient instead.
        grad_context *= self.scale
        np.matmul(
            self.keys, _split_by_stride(grad_context), out=_split_by_stride(grad_scores)
        )
        grad_scores -= np.einsum("lwp,lwp->lp", grad_context, self.context)[:, None]
        grad_scores *= self.attention
        np.matmul(
            self.keys.mT,
            _split_by_stride(grad_scores),
            out=_split_by_stride(grad_queries),
        )
        grad_distance = np.bincount(
            np.abs(_DISTANCE).ravel(), grad_scores.sum(axis=0).ravel()
        )

        layer_grads = (
            (grad_queries @ self.last).sum(axis=0),
            grad_distance,
            grad_output,
            grad_bias,
        )
        grad_dense = np.concatenate(
            [grad.T.ravel() for grad in layer_grads], dtype=grad_logits.dtype
        ).reshape(-1, WIDTH)
        self._back_to_embedded()
        token_ids, grad_embeddings = self._sums_by_key(
            lanes.inputs.ravel().astype(np.int64), self.to_embedded
        )
        node_rows = _DENSE_ROWS + np.add.outer(2 * node_ids, [0, 1]).ravel()
        rows = np.concatenate(
            [np.arange(_DENSE_ROWS), node_rows, self.first_embedding + token_ids]
        )
        return rows, np.concatenate([grad_dense, grad_nodes, grad_embeddings])

    def _back_to_embedded(self) -> None:
        """Backpropagate into `to_embedded`, summing each input's query, last-token, value and key gradients."""
        query_weights = self.layers["query"]
        num_lanes = len(self.last)
        identity = self.identity
        self.to_embedded[:, :STRIDE] = 0
        np.matmul(
            self.to_state[:, : 2 * WIDTH].mT,
            np.vstack([query_weights.T, identity]),
            out=self.to_embedded[:, STRIDE:],
        )
        scratch = self.queries.reshape(num_lanes, LANE_LENGTH, WIDTH)
        grad_values, grad_keys = self.odds.reshape(2, *self.keys.shape)
        np.matmul(self.to_state[:, 2 * WIDTH :].mT, identity, out=scratch)
        np.matmul(
            _split_by_stride(self.attention),
            scratch.reshape(num_lanes, -1, STRIDE, WIDTH),
            out=grad_values,
        )
        np.matmul(self.last, query_weights, out=scratch)
        np.matmul(
            _split_by_stride(self.to_scores),
            scratch.reshape(num_lanes, -1, STRIDE, WIDTH),
            out=grad_keys,
        )
        grad_keys += grad_values
        grad_by_stride = self.to_embedded.reshape(num_lanes, -1, STRIDE, WIDTH)
        grad_by_stride[:, :-1] += grad_keys[:, :, :STRIDE]
        grad_by_stride[:, 1:] += grad_keys[:, :, STRIDE:]

    def _sums_by_key(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct token or tree node ids in `keys` and the sum of `values` per id, in rows of `WIDTH`."""
        # Deduplicate without sorting: exactly one occurrence of each key reads back its own index.
        self.places[keys] = np.arange(len(keys))
        unique_keys = keys[self.places.take(keys) == np.arange(len(keys))]
        self.places[unique_keys] = np.arange(len(unique_keys))
        # View the values as complex numbers to add two adjacent elements per operation.
        pairs = values.view(np.result_type(values, np.complex64))
        flat_indices = np.arange(len(unique_keys) * pairs.shape[-1]).reshape(
            -1, pairs.shape[-1]
        )
        sums = np.zeros(flat_indices.size, pairs.dtype)
        np.add.at(
            sums,
            flat_indices.take(self.places.take(keys), axis=0).ravel(),
            pairs.ravel(),
        )
        return unique_keys, sums.view(values.dtype).reshape(-1, WIDTH)


@dataclass(frozen=True)
class AttentionModel:
    """The model's `weights`, in rows of `WIDTH` with embeddings last, and its hierarchical softmax token `tree`."""

    weights: np.ndarray
    tree: TokenTree

    @classmethod
    def untrained(cls, token_counts: np.ndarray) -> "AttentionModel":
        """Initialize a model that predicts the smoothed unigram distribution."""
        tree = TokenTree.of(token_counts + 0.01, NUM_CLASSES)
        shape = (_DENSE_ROWS + 3 * len(token_counts), WIDTH)
        weights = np.random.default_rng(0).normal(0, 0.1, shape).astype(np.float32)
        layers, (node_vectors, _) = _unpack_layers(weights[:_DENSE_ROWS]), _tables(
            weights
        )
        layers["output"][:] = node_vectors[:] = 0
        layers["bias"][:] = np.log(np.diff(tree.reached[tree.edges]) / tree.reached[-1])
        return cls(weights, tree)

    def _batches(
        self, weights: np.ndarray, lanes: Lanes, batch_size: int
    ) -> Iterator[tuple[_Batch, Lanes]]:
        batch = None
        for start in range(0, len(lanes.real), batch_size):
            batch_lanes = lanes.take(slice(start, start + batch_size))
            if batch is None or len(batch_lanes.real) < batch_size:
                batch = _Batch(weights, self.tree, len(batch_lanes.real))
                batch.load_weights()
            yield batch, batch_lanes

    def token_log10(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in the texts, given its preceding tokens."""
        lanes = Lanes.of(token_ids, lengths)
        log_probs = [
            batch.forward(batch_lanes)
            for batch, batch_lanes in self._batches(self.weights, lanes, BATCH_LANES)
        ]
        return np.concatenate(log_probs)[lanes.real] / np.log(10)

    def text_log10(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text."""
        return segment_sums(
            self.token_log10(token_ids, lengths), sizes_to_bounds(lengths)
        )

    def trained_weights(
        self, token_ids: np.ndarray, lengths: np.ndarray, rate: float, min_steps: int
    ) -> np.ndarray:
        """Return the weights after one epoch of row-wise Adagrad over the texts' lanes in shuffled order."""
        lanes = Lanes.of(token_ids, lengths)
        weights = self.weights.copy()
        order = np.random.default_rng(0).permutation(len(lanes.real))
        batch_size = int(np.clip(len(order) // min_steps, 1, BATCH_LANES))
        squared_grad_sums = np.full(len(weights), batch_size, weights.dtype)
        for batch, batch_lanes in self._batches(weights, lanes.take(order), batch_size):
            rows, gradient = batch.gradient(batch_lanes)
            squared_grad_sums[rows] += np.einsum("rw,rw->r", gradient, gradient) / WIDTH
            weights[rows] = (
                weights.take(rows, axis=0)
                - rate / np.sqrt(squared_grad_sums[rows, None]) * gradient
            )
        return weights
