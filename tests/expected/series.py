"""Brute-force reference implementations of gap filling for a single time series."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from itertools import groupby, pairwise
from statistics import correlation, fmean, median

from tests.expected.stats import first, group_by, mean, drop_nulls

DAY = timedelta(days=1)


def current(rows: list[dict], keys: tuple[str, ...]) -> list[dict]:
    """Return the latest revision for each key and timestamp, replacing NaN with None."""
    ordered = sorted(
        rows,
        key=lambda row: (
            row["updated_at"] is not None,
            row["updated_at"] or 0,
            row["line_id"],
        ),
    )
    latest = {(row["ts"], *map(row.get, keys)): row for row in ordered if row["ts"]}
    return [
        {name: value if value == value else None for name, value in row.items()}
        for row in latest.values()
    ]


@dataclass
class Series:
    """A time series on a regular grid. `step` is None if there are too few points to infer the grid."""

    times: list[datetime]
    rows: list[dict | None]
    values: list[float | None]
    step: timedelta | None
    source_rows: int

    def gaps(self, longest: float = 24) -> list[range]:
        null_runs = runs([value is None for value in self.values]) if self.step else []
        return [gap for gap in null_runs if len(gap) <= longest]

    def at(self, idx: int) -> float | None:
        return self.values[idx] if 0 <= idx < len(self.values) else None

    def around(self, gap: range, width: int) -> tuple[list, list]:
        return [self.at(gap.start - width + k) for k in range(width)], [
            self.at(gap.stop + k) for k in range(width)
        ]

    def filled_with(self, fills: dict[int, float]) -> "Series":
        values = [fills.get(idx, value) for idx, value in enumerate(self.values)]
        return Series(self.times, self.rows, values, self.step, self.source_rows)


def runs(flags: list[bool]) -> list[range]:
    groups = [
        list(indices)
        for flag, indices in groupby(range(len(flags)), key=flags.__getitem__)
        if flag
    ]
    return [range(indices[0], indices[-1] + 1) for indices in groups]


def build_gridded_series(
    rows: list[dict], keys: tuple[str, ...], value_col: str
) -> dict[tuple, Series]:
    series_by_key = {}
    for key, group in group_by(rows, lambda row: tuple(map(row.get, keys))).items():
        by_time = {row["ts"]: row for row in group}
        times, step = sorted(by_time), None
        if len(times) >= 3:
            step = timedelta(
                seconds=max(
                    1,
                    round(median((b - a).total_seconds() for a, b in pairwise(times))),
                )
            )
            times = [
                times[0] + slot * step
                for slot in range((times[-1] - times[0]) // step + 1)
            ]
        grid_rows = [by_time.get(ts) for ts in times]
        series_by_key[key] = Series(
            times,
            grid_rows,
            [row and row[value_col] for row in grid_rows],
            step,
            len(group),
        )
    return series_by_key


def linear(series: Series, longest: float = 24) -> dict[int, float]:
    fills = {}
    for gap in series.gaps(longest):
        left, right = series.at(gap.start - 1), series.at(gap.stop)
        if None not in (left, right):
            fills |= {
                idx: left + (right - left) * k / (len(gap) + 1)
                for k, idx in enumerate(gap, 1)
            }
    return fills


def seasonal_fill(series: Series, blend: bool) -> dict[int, float]:
    linear_fills = linear(series)
    observed = dict(zip(series.times, series.values))
    fills = {}
    for idx in (idx for gap in series.gaps() for idx in gap):
        lagged = observed.get(series.times[idx] - DAY)
        interp = linear_fills.get(idx)
        fills[idx] = (
            0.7 * lagged + 0.3 * interp
            if blend and None not in (lagged, interp)
            else first(lagged, interp)
        )
    return {idx: value for idx, value in fills.items() if value is not None}


def population_stddev(values) -> float:
    avg = fmean(values)
    return (
        0.0
        if len(set(values)) == 1
        else math.sqrt(fmean([(value - avg) ** 2 for value in values]))
    )


def _level_similarity(a: float, b: float) -> float:
    return max(0, 1 - abs(a - b) / max(abs(a), abs(b), 1))


def _similarity(own: list, other: list) -> float | None:
    pairs = [pair for pair in zip(own, other) if None not in pair]
    if len(pairs) < 2:
        return _level_similarity(*pairs[0]) if pairs else None
    a, b = zip(*pairs)
    stddevs = population_stddev(a), population_stddev(b)
    shape_score = (
        _level_similarity(*stddevs)
        if min(stddevs) <= 1e-12
        else (correlation(a, b) + 1) / 2
    )
    rmse_score = max(
        0,
        1
        - math.dist(a, b)
        / math.sqrt(len(a))
        / max(fmean(map(abs, a)), fmean(map(abs, b)), 1),
    )
    return (
        0.35 * shape_score
        + 0.3 * _level_similarity(fmean(a), fmean(b))
        + 0.2 * _level_similarity(*stddevs)
        + 0.15 * rmse_score
    )


def _seasonal_similarity(own: datetime, other: datetime) -> float:
    delta = abs(own - other)
    alignments = [
        max(0, 1 - 4 * abs(r - max(1, round(r))) / max(1, round(r)))
        for r in (delta / DAY, delta / DAY / 7)
    ]
    phase_diff = min(delta % DAY, -delta % DAY) / (DAY / 2)
    return (
        0.45 * (1 - phase_diff)
        + 0.25 * (1 if own.weekday() == other.weekday() else 0.5)
        + 0.3 * max(alignments)
    )


def find_best_donor(
    series: Series, gap: range, radius: timedelta = 28 * DAY
) -> range | None:
    (before, after), candidates = series.around(gap, 6), []
    for start, ts in enumerate(series.times):
        donor, delta = range(start, start + len(gap)), abs(ts - series.times[gap.start])
        is_outside_context = donor.stop <= gap.start - 6 or donor.start >= gap.stop + 6
        if (
            (delta <= radius or delta in (DAY, 7 * DAY))
            and is_outside_context
            and None not in map(series.at, donor)
        ):
            context = first(
                mean(map(_similarity, (before, after), series.around(donor, 6))), 0.5
            )
            boundary_pairs = [
                (before[-1], series.at(donor[0])),
                (after[0], series.at(donor[-1])),
            ]
            boundary = first(
                mean(
                    _level_similarity(*pair)
                    for pair in boundary_pairs
                    if None not in pair
                ),
                0.5,
            )
            candidates.append(
                (
                    0.5 * context
                    + 0.3 * boundary
                    + 0.2 * _seasonal_similarity(series.times[gap.start], ts),
                    donor,
                )
            )
    best_score = max((score for score, _ in candidates), default=0)
    ties = [donor for score, donor in candidates if score >= best_score - 1e-12]
    return min(
        ties,
        key=lambda donor: (abs(donor.start - gap.start), donor.start),
        default=None,
    )


def refine(series: Series, gap: range, donor: range) -> list[float]:
    values, n = [series.at(idx) for idx in donor], len(gap)
    before, after = series.around(gap, 6)
    left = before[-1]
    right = after[0]
    context = drop_nulls(before + after)
    if None not in (left, right) and n > 1:
        values = [
            v
            + 0.4
            * (
                left
                + (right - left) * (k + 1) / (n + 1)
                - values[0]
                - (values[-1] - values[0]) * k / (n - 1)
            )
            for k, v in enumerate(values)
        ]
    elif left is not None or right is not None:
        values = [
            v + 0.35 * (left - values[0] if left is not None else right - values[-1])
            for v in values
        ]
    if n > 1 and len(context) > 1:
        scale = (
            population_stddev(context) / population_stddev(values)
            if population_stddev(values) > 1e-12
            else 0
        )
        values = [
            0.85 * v + 0.15 * (fmean(context) + (v - fmean(values)) * scale)
            for v in values
        ]
    taper_width = min(3, n)
    for anchor, indices in (
        (left, range(taper_width)),
        (right, range(n - 1, n - 1 - taper_width, -1)),
    ):
        for k, idx in enumerate(indices if anchor is not None else ()):
            values[idx] += (
                (taper_width - k) / (taper_width + 1) * (anchor - values[idx])
            )
    return values


def donor_fills(
    series: Series, refined: bool = True, radius: timedelta = 28 * DAY
) -> dict[int, float]:
    fills = {}
    for gap in series.gaps():
        if donor := find_best_donor(series, gap, radius):
            fills |= zip(
                gap, refine(series, gap, donor) if refined else map(series.at, donor)
            )
    return fills


def has_donor(series: Series, gap: range) -> bool:
    radius = 28 * DAY // series.step
    starts = [
        *range(gap.start - radius, gap.start - 5 - len(gap)),
        *range(gap.stop + 6, gap.start + radius + 1),
    ]
    return any(
        None not in map(series.at, range(start, start + len(gap))) for start in starts
    )


def profile_mean(series: Series, idx: int) -> tuple[float, str]:
    target = series.times[idx]
    cell_values = drop_nulls(
        v
        for ts, v in zip(series.times, series.values)
        if (ts.hour, ts.weekday()) == (target.hour, target.weekday())
    )
    if len(cell_values) >= 5:
        return fmean(cell_values), "cell"
    return (
        (mean(series.values), "series") if drop_nulls(series.values) else (0.0, "zero")
    )


def find_artefacts(series: Series) -> list[tuple[range, float]]:
    if not series.step or len(series.values) < 7:
        return []
    min_magnitude = (max(map(abs, drop_nulls(series.values)), default=0) or 1) / 100

    def score_linearity(centre: int) -> float:
        points = [
            (idx, series.at(idx))
            for idx in range(centre - 3, centre + 4)
            if series.at(idx) is not None
        ]
        if len(points) < 3:
            return 0.0
        indices, values = zip(*points)
        return (
            float(abs(values[0]) >= min_magnitude)
            if len(set(values)) == 1
            else correlation(indices, values) ** 2
        )

    scores = [
        score_linearity(min(max(idx, 3), len(series.values) - 4))
        for idx in range(len(series.values))
    ]
    return [
        (run, fmean(scores[idx] for idx in run))
        for run in runs([score > 0.999 for score in scores])
        if len(run) > max(1, timedelta(hours=1) // series.step)
        and max(map(abs, drop_nulls(map(series.at, run))), default=min_magnitude)
        >= min_magnitude
    ]


def ks_distinctness(a: list[float], b: list[float]) -> float:
    """Return one minus the exact two-sided Kolmogorov-Smirnov p-value, counting lattice paths in exact arithmetic."""
    ks_statistic = max(
        abs(
            Fraction(sum(v <= x for v in a), len(a))
            - Fraction(sum(v <= x for v in b), len(b))
        )
        for x in a + b
    )

    @cache
    def count_paths(i: int, j: int) -> int:
        if (
            min(i, j) < 0
            or abs(Fraction(i, len(a)) - Fraction(j, len(b))) >= ks_statistic
        ):
            return 0
        return 1 if i == j == 0 else count_paths(i - 1, j) + count_paths(i, j - 1)

    return count_paths(len(a), len(b)) / math.comb(len(a) + len(b), len(a))


def detectability_scores(filled: Series, gap: range) -> tuple[float, ...]:
    values, (before, after) = [filled.at(idx) for idx in gap], filled.around(gap, 48)
    context = drop_nulls(before + after)
    edge_scores = []
    for side, endpoint in ((before[::-1], values[0]), (after, values[-1])):
        diffs = [abs(a - b) for a, b in pairwise(side[:24]) if None not in (a, b)]
        if side[0] is not None and diffs and population_stddev(diffs) > 1e-12:
            edge_scores.append(
                min(
                    1,
                    max(
                        0,
                        (abs(endpoint - side[0]) - fmean(diffs))
                        / (3 * population_stddev(diffs)),
                    ),
                )
            )

    def lag1_autocorr(x: list[float]) -> float:
        return (
            correlation(x[:-1], x[1:])
            if min(population_stddev(x[:-1]), population_stddev(x[1:])) > 1e-12
            else 0.0
        )

    sample_size = min(len(values), len(context))
    edge = float(first(mean(edge_scores), 0))
    variance = (
        min(
            1,
            abs(
                math.log(
                    (population_stddev(values) ** 2 + 1e-10)
                    / (population_stddev(context) ** 2 + 1e-10)
                )
            )
            / 2,
        )
        if sample_size >= 3
        else 0
    )
    autocorr = (
        abs(lag1_autocorr(values) - lag1_autocorr(context)) if sample_size >= 10 else 0
    )
    ks = ks_distinctness(values, context) if sample_size >= 5 else 0
    return (
        edge,
        variance,
        autocorr,
        ks,
        0.35 * edge + 0.25 * variance + 0.2 * autocorr + 0.2 * ks,
    )
