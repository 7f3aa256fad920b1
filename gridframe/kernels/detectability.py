"""Score the detectability of filled gaps against their context, and refine the fills to reduce it."""

from math import comb
from typing import NamedTuple

import numpy as np

from .tiles import FLAT_TOLERANCE, Gaps, Tile, nan_std, is_flat, nan_mean, blend_edges

# Weight of each term in the detectability score.
SCORE_WEIGHTS = {"edge": 0.35, "variance": 0.25, "autocorr": 0.2, "ks": 0.2}
EDGE_SLOTS = 24

# Early stopping: from this pass onwards, stop refining a gap if its score changes by less than this tolerance.
STALL_FROM_PASS, STALL_CHANGE = 12, 0.01


class RefinementSettings(NamedTuple):
    """Settings for iterative refinement."""

    context: int
    target: float
    max_passes: int
    seed: int


def _move_nans_to_end(values: np.ndarray) -> np.ndarray:
    """Move NaNs to the end of each row, preserving the order of the other values."""
    return np.take_along_axis(
        values, np.argsort(np.isnan(values), axis=1, kind="stable"), axis=1
    )


def _edge_score(fills: np.ndarray, gaps: Gaps) -> np.ndarray:
    """Score how far the jump at each gap boundary exceeds the mean absolute first difference on that side."""
    side_scores = []
    for neighbours, edge_value in (
        (gaps.before[:, ::-1], fills[:, :1]),
        (gaps.after, fills[:, -1:]),
    ):
        diffs = np.abs(np.diff(neighbours[:, :EDGE_SLOTS]))
        std = nan_std(diffs)
        excess = (np.abs(edge_value - neighbours[:, :1]) - nan_mean(diffs)) / (
            3 * np.where(std > FLAT_TOLERANCE, std, np.nan)
        )
        side_scores.append(np.clip(excess, 0, 1))
    return np.nan_to_num(nan_mean(np.hstack(side_scores)))


def _variance_score(fills: np.ndarray, context: np.ndarray) -> np.ndarray:
    ratio = (nan_std(fills) ** 2 + 1e-10) / (nan_std(context) ** 2 + 1e-10)
    return np.minimum(1, np.abs(np.log(ratio)) / 2)


def _lag_correlation(values: np.ndarray) -> np.ndarray:
    """Return each row's lag-1 autocorrelation, or 0 where undefined. Any NaNs must be at the end of the row."""
    next_values = values[:, 1:]
    standardised = []
    for sample in (
        np.where(np.isnan(next_values), np.nan, values[:, :-1]),
        next_values,
    ):
        mean, std = nan_mean(sample), nan_std(sample)
        standardised.append((sample - mean) / np.where(is_flat(std, mean), np.nan, std))
    return np.nan_to_num(nan_mean(np.multiply(*standardised)))


def _autocorr_difference(fills: np.ndarray, context: np.ndarray) -> np.ndarray:
    return np.abs(_lag_correlation(fills) - _lag_correlation(context))


def _ks_confidence(fills: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Return one minus the exact two-sided p-value of the two-sample Kolmogorov-Smirnov test.

    This is the fraction of orderings of the pooled sample whose KS statistic is strictly less than the observed
    one. Orderings are counted as lattice paths, one row at a time (Hodges, 1958).
    """
    n = fills.shape[1]
    m = np.count_nonzero(~np.isnan(context), axis=1, keepdims=True)
    pooled = np.hstack([fills, context])[:, :, None]
    ranks_in_fill, ranks_in_context = (
        (sample[:, None, :] <= pooled).sum(axis=2) for sample in (fills, context)
    )
    observed_stat = np.abs(ranks_in_fill * m - ranks_in_context * n).max(
        axis=1, keepdims=True
    )

    col_indices = np.arange(context.shape[1] + 1)
    path_counts = np.where(col_indices == 0, 1.0, 0.0)
    for row in range(n + 1):
        in_band = np.abs(row * m - col_indices * n) < observed_stat
        path_counts = np.cumsum(path_counts * in_band, axis=1) * in_band
    total_paths = np.array([float(comb(n + size, n)) for size in col_indices])
    return np.minimum(1, np.take_along_axis(path_counts, m, axis=1) / total_paths[m])


def compute_score_terms(fills: np.ndarray, gaps: Gaps) -> dict[str, np.ndarray]:
    """Return each term and the weighted `score` as column vectors with one row per gap.

    A term is 0 if there are too few samples to compute it.
    """
    context = _move_nans_to_end(gaps.context)
    sample_size = np.minimum(
        fills.shape[1], np.count_nonzero(~np.isnan(context), axis=1, keepdims=True)
    )
    terms = {"edge": _edge_score(fills, gaps)}
    for name, scorer, min_samples in (
        ("variance", _variance_score, 3),
        ("autocorr", _autocorr_difference, 10),
        ("ks", _ks_confidence, 5),
    ):
        has_min_samples = sample_size >= min_samples
        terms[name] = np.where(
            has_min_samples,
            scorer(fills, context) if has_min_samples.any() else 0.0,
            0.0,
        )
    return {
        **terms,
        "score": sum(weight * terms[name] for name, weight in SCORE_WEIGHTS.items()),
    }


def _filled_run_lengths(is_filled: np.ndarray) -> np.ndarray:
    """Return an array with the length of each run of filled slots at its first slot, and 0 elsewhere."""
    starts, ends = (
        np.flatnonzero(np.diff(is_filled, prepend=False, append=False)).reshape(-1, 2).T
    )
    lengths = np.zeros(len(is_filled), dtype=int)
    lengths[starts] = ends - starts
    return lengths


def score_gaps(
    tile: Tile, values: np.ndarray, is_filled: np.ndarray, context: int
) -> dict[str, np.ndarray]:
    """Return arrays with each filled gap's terms and score at its first slot, and NaN elsewhere."""
    columns = {name: np.full(len(values), np.nan) for name in (*SCORE_WEIGHTS, "score")}
    for gaps in tile.gaps(_filled_run_lengths(is_filled), values, context):
        for name, term in compute_score_terms(values[gaps.positions], gaps).items():
            columns[name][gaps.positions[:, :1]] = term
    return columns


def _refine_step(
    fills: np.ndarray, gaps: Gaps, terms: dict[str, np.ndarray], noise: np.ndarray
) -> np.ndarray:
    """Run one refinement pass.

    Blend discontinuous edges, rescale towards the context's standard deviation, add noise scaled to the context's
    roughness, and apply light smoothing.
    """
    length = fills.shape[1]
    context = _move_nans_to_end(gaps.context)
    blend_slots = min(6, length // 4)
    if blend_slots >= 2:
        blended = blend_edges(
            fills, gaps, 0.3 * np.maximum(0, 1 - np.arange(length) / blend_slots)
        )
        fills = np.where(terms["edge"] > 0.3, blended, fills)

    scale_delta = 0.1 * (nan_std(context) / np.maximum(nan_std(fills), 1e-10) - 1)
    fills = fills + np.where(terms["variance"] > 0.4, scale_delta, 0) * (
        fills - nan_mean(fills)
    )

    has_min_samples = np.count_nonzero(~np.isnan(context), axis=1, keepdims=True) >= 10
    fills = (
        fills
        + np.where(has_min_samples, 0.01 * nan_std(np.diff(context, n=2)), 0) * noise
    )

    width = max(1, min(3, length // 3))
    window = np.clip(
        np.arange(length)[:, None] + np.arange(width) - width // 2, 0, length - 1
    )
    return fills + 0.1 * (fills[:, window].mean(axis=2) - fills)


def refine_gap_fills(
    tile: Tile,
    values: np.ndarray,
    is_filled: np.ndarray,
    series_seed: int,
    settings: RefinementSettings,
) -> dict[str, np.ndarray]:
    """Refine each filled gap until it meets the target, stalls or reaches `max_passes`, keeping the best-scoring fill.

    Each gap's noise is seeded by its series and start time, and its context always uses the unrefined values.
    The result is therefore deterministic across tilings and task retries.
    """
    columns = {
        name: np.full(len(values), np.nan)
        for name in ("polished", "passes", "score_before", "score_after")
    }
    for gaps in tile.gaps(_filled_run_lengths(is_filled), values, settings.context):
        fills = values[gaps.positions]
        terms = compute_score_terms(fills, gaps)
        for name, initial_value in zip(
            columns, (fills, 0, terms["score"], terms["score"])
        ):
            columns[name][gaps.positions] = initial_value

        seeds = [
            [settings.seed, series_seed % 2**64, int(start) % 2**64]
            for start in tile.micros[gaps.positions[:, 0]]
        ]
        active_mask = terms["score"][:, 0] > settings.target
        rngs = np.array(
            [
                np.random.default_rng(seed) if is_active else None
                for seed, is_active in zip(seeds, active_mask)
            ]
        )
        for pass_no in range(1, settings.max_passes + 1):
            if not active_mask.any():
                break
            gaps, rngs = gaps.select(active_mask), rngs[active_mask]
            prev_terms = {name: term[active_mask] for name, term in terms.items()}
            noise = np.array([rng.standard_normal(fills.shape[1]) for rng in rngs])
            fills = _refine_step(fills[active_mask], gaps, prev_terms, noise)
            terms = compute_score_terms(fills, gaps)

            score = terms["score"]
            improved = score[:, 0] < columns["score_after"][gaps.positions[:, 0]]
            columns["polished"][gaps.positions[improved]] = fills[improved]
            columns["score_after"][gaps.positions[improved]] = score[improved]
            columns["passes"][gaps.positions] = pass_no
            stalled = (pass_no >= STALL_FROM_PASS) & (
                np.abs(score - prev_terms["score"]) < STALL_CHANGE
            )
            active_mask = ((score > settings.target) & ~stalled)[:, 0]
    return columns
