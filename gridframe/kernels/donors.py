"""Donor-based imputation: fill each gap in a tile with the best-matching segment of the same series."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from .tiles import FLAT_TOLERANCE, Gaps, Tile, nan_std, is_flat, nan_mean, blend_edges

DAY_MICROS = 86_400_000_000
TIE_TOLERANCE = 1e-12

# Candidate score weights: context similarity, boundary similarity, and daily and weekly seasonality.
CONTEXT_SHARE = 0.5
BOUNDARY_SHARE = 0.3
SEASON_SHARE = 0.2

# Number of top candidates scored first to set the pruning threshold for the rest.
SHORTLIST_SIZE = 48
# Batch size for candidate scoring. Keeps temporary arrays small at any grid resolution.
BLOCK_SIZE = 1024


class DonorSearchConfig(NamedTuple):
    """Donor search settings. Durations are in microseconds."""

    radius: int
    periods: tuple[int, ...]
    context: int
    refine: bool
    blend: int


def relative_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return 1 for equal values, decreasing to 0 as their difference approaches their magnitude."""
    return np.maximum(
        0, 1 - np.abs(a - b) / np.maximum(np.maximum(np.abs(a), 1), np.abs(b))
    )


def window_similarity(target: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compare windows along axis 1 by correlation, mean, standard deviation and RMSE, ignoring pairs with a NaN."""
    paired = ~np.isnan(target + candidates)
    count = paired.sum(axis=1)

    def mean_product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.einsum("swc,swc->sc", x, y) / count

    with np.errstate(invalid="ignore", divide="ignore"):
        a, b = np.where(paired, target, 0), np.where(paired, candidates, 0)
        mean_a = a.sum(axis=1) / count
        mean_b = b.sum(axis=1) / count
        scale = np.maximum(
            np.maximum(np.abs(a).sum(axis=1), np.abs(b).sum(axis=1)) / count, 1
        )
        difference = a - b
        rmse_score = np.maximum(
            0, 1 - np.sqrt(mean_product(difference, difference)) / scale
        )

        a, b = (a - mean_a[:, None]) * paired, (b - mean_b[:, None]) * paired
        std_a = np.sqrt(mean_product(a, a))
        std_b = np.sqrt(mean_product(b, b))
        mean_score = relative_similarity(mean_a, mean_b)
        std_score = relative_similarity(std_a, std_b)
        correlation = mean_product(a, b) / (std_a * std_b)
    shape_score = np.where(
        is_flat(std_a, mean_a) | is_flat(std_b, mean_b),
        std_score,
        (correlation + 1) / 2,
    )
    return np.where(
        count == 1,
        mean_score,
        0.35 * shape_score + 0.3 * mean_score + 0.2 * std_score + 0.15 * rmse_score,
    )


def _mean_side_score(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Average the left and right scores, ignoring NaN. Return a neutral 0.5 if both are NaN."""
    mean = (np.fmin(left, right) + np.fmax(left, right)) / 2
    return np.where(np.isnan(mean), 0.5, mean)


def period_offsets(search: DonorSearchConfig, step: int) -> list[int]:
    """Convert each period to a slot offset. Donors may start at these offsets even outside the search radius."""
    return [max(1, round(period / step)) for period in search.periods]


def _periodicity_score(distance: np.ndarray, periods: tuple[int, ...]) -> np.ndarray:
    """Compute the part of the seasonal score that depends only on the time distance."""
    time_of_day_score = np.abs(distance % DAY_MICROS - DAY_MICROS / 2) / (
        DAY_MICROS / 2
    )
    cycles = distance / np.array(periods)[:, None]
    rounded = np.maximum(1, np.rint(cycles))
    return 0.45 * time_of_day_score + 0.3 * np.maximum(
        0, 1 - 4 * np.abs(cycles - rounded) / rounded
    ).max(axis=0)


class DonorFinder:
    """Precomputed state for donor searches in one tile's `values`, which start at `origin` (epoch microseconds)."""

    def __init__(
        self, values: np.ndarray, origin: int, step: int, search: DonorSearchConfig
    ):
        self.values = values
        self.origin = origin
        self.step = step
        self.search = search
        self.padded = np.pad(values, search.context, constant_values=np.nan)

        positions = np.arange(len(values))
        next_missing = np.minimum.accumulate(
            np.where(np.isnan(values), positions, len(values))[::-1]
        )[::-1]
        self.observed_run, self.weekdays = next_missing - positions, self._weekday(
            positions
        )

        forward = np.union1d(
            np.arange(1, min(search.radius // step, len(values)) + 1),
            period_offsets(search, step),
        )
        self.offsets = np.concatenate([-forward[::-1], forward])
        self.rhythm = _periodicity_score(np.abs(self.offsets) * step, search.periods)

    def best_start(self, start: int, length: int) -> int:
        """Return the start index of the best donor for a gap in this tile, or -1 if there is none."""
        in_bounds = slice(
            *np.searchsorted(self.offsets, [-start, len(self.values) - start])
        )
        context = self.padded[self._beside(length) + start]
        return self._best(
            start, length, context, self.offsets[in_bounds], self.rhythm[in_bounds]
        )[0]

    def best_offer(
        self, start: int, length: int, context: np.ndarray, positions: np.ndarray
    ) -> tuple[int, float]:
        """Return the best donor start in `positions` (or -1) and its score. The gap may be outside this tile."""
        distance = np.abs(positions - start)
        allowed = (distance <= self.search.radius // self.step) | np.isin(
            distance, self.offsets
        )
        periodicity = _periodicity_score(
            distance[allowed] * self.step, self.search.periods
        )
        return self._best(
            start,
            length,
            context.reshape(2, -1, 1),
            positions[allowed] - start,
            periodicity,
        )

    def _weekday(self, positions: np.ndarray | int) -> np.ndarray | int:
        return (self.origin + positions * self.step) // DAY_MICROS % 7

    def _beside(self, length: int) -> np.ndarray:
        return (
            np.array([[0], [self.search.context + length]])
            + np.arange(self.search.context)
        )[:, :, None]

    def _best(
        self,
        start: int,
        length: int,
        context: np.ndarray,
        offsets: np.ndarray,
        periodicity: np.ndarray,
    ) -> tuple:
        """Return the best donor start (or -1) and its score. Break ties by smallest distance, then earliest start."""
        usable = (self.observed_run[start + offsets] >= length) & (
            np.abs(offsets) >= length + self.search.context
        )
        starts = start + offsets[usable]
        context_indices = self._beside(length)
        if not len(starts):
            return -1, 0.0

        boundary_scores = relative_similarity(
            context[0, -1], self.values[starts]
        ), relative_similarity(context[1, 0], self.values[starts + length - 1])
        seasonal_scores = periodicity[usable] + np.where(
            self.weekdays[starts] == self._weekday(start), 0.25, 0.125
        )
        partial_scores = (
            BOUNDARY_SHARE * _mean_side_score(*boundary_scores)
            + SEASON_SHARE * seasonal_scores
        )

        def score(indices: np.ndarray) -> np.ndarray:
            return partial_scores[indices] + CONTEXT_SHARE * _mean_side_score(
                *window_similarity(
                    context, self.padded[context_indices + starts[indices]]
                )
            )

        # Context similarity is expensive to compute. Prune only candidates that cannot reach the
        # shortlist's best score even with a perfect context match, so the result is still exact.
        threshold = (
            score(
                np.argpartition(partial_scores, -SHORTLIST_SIZE)[-SHORTLIST_SIZE:]
            ).max()
            if len(starts) > SHORTLIST_SIZE
            else 0
        )
        candidates = np.flatnonzero(
            partial_scores + CONTEXT_SHARE >= threshold - 2 * TIE_TOLERANCE
        )
        scores = np.concatenate(
            [
                score(candidates[i : i + BLOCK_SIZE])
                for i in range(0, len(candidates), BLOCK_SIZE)
            ]
        )
        best_starts = starts[candidates[scores >= scores.max() - TIE_TOLERANCE]]
        return best_starts[np.argmin(np.abs(best_starts - start))], scores.max()


def adjust_donors(donors: np.ndarray, gaps: Gaps, blend_slots: int) -> np.ndarray:
    """Adjust donors to their gaps: correct the trend, then the mean and standard deviation, then blend the edges."""
    length = donors.shape[1]
    left = gaps.before[:, -1:]
    right = gaps.after[:, :1]
    first = donors[:, :1]
    last = donors[:, -1:]

    offset = np.nan_to_num(0.35 * np.where(np.isnan(left), right - last, left - first))
    if length > 1:
        interpolated = left + (right - left) * np.arange(1, length + 1) / (length + 1)
        trend_correction = 0.4 * (
            interpolated - (first + (last - first) * np.arange(length) / (length - 1))
        )
        donors = donors + np.where(np.isnan(trend_correction), offset, trend_correction)

        mean = nan_mean(donors)
        std = nan_std(donors)
        context = gaps.context
        z_scores = np.where(
            is_flat(std, mean), 0, (donors - mean) / np.maximum(std, FLAT_TOLERANCE)
        )
        rescaled = nan_mean(context) + z_scores * nan_std(context)
        has_context = np.count_nonzero(~np.isnan(context), axis=1, keepdims=True) >= 2
        donors = np.where(has_context, donors + 0.15 * (rescaled - donors), donors)
    else:
        donors = donors + offset

    blend_width = min(blend_slots, length)
    return blend_edges(
        donors, gaps, np.maximum(blend_width - np.arange(length), 0) / (blend_width + 1)
    )


def fill_from_donors(
    tile: Tile, values: np.ndarray, gap_lengths: np.ndarray, search: DonorSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's fill value and donor offset in slots. Both are NaN outside gaps or if no donor is found."""
    fills = np.full(len(values), np.nan)
    offsets = np.full(len(values), np.nan)
    if not gap_lengths.any():
        return fills, offsets
    finder = DonorFinder(values, tile.micros[0], tile.step_micros, search)
    for gaps in tile.gaps(gap_lengths, values, search.context):
        length = gaps.positions.shape[1]
        starts = np.array(
            [finder.best_start(start, length) for start in gaps.positions[:, 0]]
        )
        gaps, sources = gaps.select(starts >= 0), starts[starts >= 0, None] + np.arange(
            length
        )
        fills[gaps.positions] = (
            adjust_donors(values[sources], gaps, search.blend)
            if search.refine
            else values[sources]
        )
        offsets[gaps.positions] = sources - gaps.positions
    return fills, offsets


def donors_by_tile(
    tiles: pa.StructArray, values: tuple[str, ...], search: DonorSearchConfig
) -> pa.StructArray:
    """Return fills and offsets in the order of each tile's possibly unsorted `lists`. Null tiles get empty lists."""
    field_types = {"fill": pa.float64(), "offset": pa.int64()}
    chunks = {
        f"_{field}_{name}": [pa.array([], field_types[field])]
        for name in values
        for field in field_types
    }
    sizes = np.zeros(len(tiles) + 1, np.int32)
    for row in np.flatnonzero(tiles.is_valid()):
        columns = {name: items.values for name, items in tiles[row]["lists"].items()}
        step = tiles[row]["step"].as_py()
        positions = columns["_slot"].to_numpy() - np.min(columns["_slot"])
        times = {
            "ts": tiles[row]["origin"].as_py() + step * positions,
            "_step": np.full_like(positions, step),
        }
        tile = Tile(pa.table(columns | times))
        for name in values:
            results = fill_from_donors(
                tile, tile.column(name), tile.column(f"_length_{name}"), search
            )
            for field, result in zip(field_types, results):
                chunks[f"_{field}_{name}"].append(
                    pa.array(result[positions], from_pandas=True).cast(
                        field_types[field]
                    )
                )
        sizes[row + 1] = len(positions)
    lists = [
        pa.ListArray.from_arrays(sizes.cumsum(), pa.concat_arrays(parts))
        for parts in chunks.values()
    ]
    return pa.StructArray.from_arrays(lists, list(chunks))


def pack_tile(
    tile: Tile, values: np.ndarray, gap_lengths: np.ndarray, search: DonorSearchConfig
) -> dict:
    """Pack a tile into one record with its values, the gaps that start in its core, and their context."""
    slots = tile.column("_slot")
    core = np.flatnonzero(tile.core)
    gaps = [
        {"slot": slots[positions[0]], "length": len(positions), "context": context}
        for gap_group in tile.gaps(gap_lengths * tile.core, values, search.context)
        for positions, context in zip(gap_group.positions, gap_group.context)
    ]
    metadata = {
        "slot": slots[0],
        "origin": tile.micros[0],
        "step": tile.step_micros,
        "core": [core[0], core[-1] + 1],
    }
    return {
        "gaps": gaps,
        "periods": period_offsets(search, tile.step_micros),
        "stock": {**metadata, "values": values},
    }


def find_donor_candidates(
    gaps: list[dict], donor_tile: dict, search: DonorSearchConfig
) -> Iterator[dict]:
    """For each gap in a packed tile, yield the best donor that starts in the core of `donor_tile`, if any."""
    values = np.asarray(donor_tile["values"], float)
    finder = DonorFinder(values, donor_tile["origin"], donor_tile["step"], search)
    positions = np.arange(*donor_tile["core"])
    for gap in gaps:
        start = gap["slot"] - donor_tile["slot"]
        context = np.array([gap["context"]], float)
        donor_start, score = finder.best_offer(start, gap["length"], context, positions)
        if donor_start >= 0:
            donor = values[None, donor_start : donor_start + gap["length"]]
            fills = (
                adjust_donors(donor, Gaps(None, *np.hsplit(context, 2)), search.blend)
                if search.refine
                else donor
            )
            yield {
                "slot": gap["slot"],
                "offset": donor_start - start,
                "score": score,
                "fills": fills[0],
            }
