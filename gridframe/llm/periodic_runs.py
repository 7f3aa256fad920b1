"""Detect and collapse consecutive repetitions in text, such as the output of a generator stuck in a loop.

A run is a maximal periodic sequence of words that is at least twice as long as its smallest period. In a run of
period `q`, at least `q` consecutive words equal the word `q` positions later. It is therefore enough to probe every
`q`-th word (a harmonic sum of probes over all periods) and extend each match in both directions with `LCEIndex`.

Words are split on ASCII whitespace and compared exactly. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.llm.extensions import LCEIndex
from gridframe.llm.spans import SPANS_TYPE, remove_spans, word_mask_to_spans
from gridframe.llm.tasks import add_columns
from gridframe.llm.text import (
    NON_SPACE,
    TextBlock,
    TokenSpans,
    sizes_to_bounds,
    coverage_mask,
    bounds_to_segment_ids,
    segment_sums,
    concat_ranges,
    batch_slices,
)

MIN_LENGTH = 12
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"

_PROBE_BATCH_SIZE = 2**16


def _encode_words(block: TextBlock, words: TokenSpans) -> np.ndarray:
    """Dictionary-encode the words as integers, appending a unique sentinel after each text."""
    word_bytes = np.frombuffer(block.data, np.uint8)[block.mask(NON_SPACE)]
    buffers = [
        None,
        pa.py_buffer(sizes_to_bounds(words.ends - words.starts)),
        pa.py_buffer(word_bytes),
    ]
    word_ids = (
        pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.insert(word_ids, words.bounds[1:], len(words) + np.arange(len(block)))


def _generate_probes(
    text_starts: np.ndarray, text_lengths: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (positions, periods) to probe, covering every candidate period of each text."""
    max_periods = np.where(text_lengths >= min_length, text_lengths // 2, 0)
    periods = concat_ranges(np.ones_like(max_periods), max_periods)
    offsets = np.repeat(text_starts, max_periods)
    steps = np.maximum(periods, min_length - periods)
    counts = (np.repeat(text_lengths, max_periods) - periods) // steps
    for batch in batch_slices(counts, _PROBE_BATCH_SIZE):
        offset, step, period = (
            np.repeat(values[batch], counts[batch])
            for values in (offsets, steps, periods)
        )
        yield offset + step * concat_ranges(
            np.ones_like(counts[batch]), counts[batch]
        ) - 1, period


def compute_runs(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    text_lengths: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return a (start, length, period) row for each run, sorted by start and period.

    The texts in `symbols` must be delimited by unique sentinels.
    """
    forward_lce = LCEIndex(symbols)
    backward_lce = LCEIndex(symbols[::-1])
    run_batches = [np.zeros((0, 3), np.int64)]
    for positions, periods in _generate_probes(text_starts, text_lengths, min_length):
        matches = np.flatnonzero(symbols[positions] == symbols[positions + periods])
        positions = positions[matches]
        periods = periods[matches]
        left_lengths = backward_lce.lengths(
            len(symbols) - positions, len(symbols) - positions - periods
        )
        # Keep only the first probe in each run to avoid duplicates.
        is_first = left_lengths < np.maximum(periods, min_length - periods)
        positions = positions[is_first]
        periods = periods[is_first]
        left_lengths = left_lengths[is_first]
        lengths = (
            left_lengths + periods + forward_lce.lengths(positions, positions + periods)
        )
        is_run = lengths >= np.maximum(2 * periods, min_length)
        run_batches.append(
            np.column_stack([positions - left_lengths, lengths, periods])[is_run]
        )

    # Multiples of a run's period yield the same span (Fine and Wilf, 1965). Keep the smallest, which sorts first.
    runs = np.unique(np.concatenate(run_batches), axis=0)
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Add `n_words` and all `runs` of at least `min_length` words, sorted by start (a 0-based word offset) and period.

    Runs may overlap or be nested. Also adds `repeated_spans`, covering the `n_repeated` words that fall after the
    first period of any run. A null, empty or blank text has no words and no runs.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def detect_runs(block: TextBlock) -> list:
        words = block.tokens()
        bounds = words.bounds + np.arange(len(words.bounds))
        starts, lengths, periods = compute_runs(
            _encode_words(block, words), bounds[:-1], words.counts, min_length
        ).T
        doc_idx = bounds_to_segment_ids(bounds)[starts]
        run_structs = pa.StructArray.from_arrays(
            [starts - bounds[doc_idx], lengths, periods], ["start", "length", "period"]
        )
        runs = pa.ListArray.from_arrays(np.searchsorted(starts, bounds), run_structs)
        is_repeated = coverage_mask(
            len(words), starts - doc_idx + periods, starts - doc_idx + lengths
        )
        return [
            words.counts,
            runs,
            segment_sums(is_repeated, words.bounds),
            word_mask_to_spans(block, words, is_repeated),
        ]

    return add_columns(
        docs_df,
        detect_runs,
        f"n_words long, runs {RUNS_TYPE}, n_repeated long, repeated_spans {SPANS_TYPE}",
    )


def collapse_runs(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Apply `find_runs` and remove the repeated words from `text`, preserving all other text, whitespace and nulls."""
    return remove_spans(find_runs(docs_df, min_length), "repeated_spans")
