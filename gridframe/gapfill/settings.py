"""Series specifications and gap-fill settings."""

from dataclasses import dataclass, replace
from datetime import timedelta

from gridframe.functions.times import DAY, SECOND, WEEK
from gridframe.operators.sequences import SLOTS_PER_BUCKET

DONOR_METHODS = ("donor_match", "donor_refined")
METHODS = ("linear", "previous_period", "seasonal_linear", *DONOR_METHODS)


@dataclass(frozen=True)
class SeriesSpec:
    """Column roles for a table with timestamp column `ts`. Columns without a role are null in generated rows.

    Attributes:
        keys: Columns that identify a series, compared with null-safe equality.
        values: Columns to fill, each independently.
        attributes: Columns forward-filled onto generated rows, or backfilled if there is no earlier row.
        revised_by: Ordering columns for deduplicating rows with the same timestamp; the greatest is kept.
            Leave empty if there are no duplicates.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    revised_by: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns that have a role."""
        return (*self.keys, "ts", *self.values, *self.attributes, *self.revised_by)


@dataclass(frozen=True)
class FillSettings:
    """Configuration for gap filling.

    Attributes:
        method: One of `METHODS`.
        step: Grid step in whole seconds; inferred per series if None.
        min_rows: Minimum rows per series. Shorter series pass through unchanged.
        max_gap: Maximum gap length in slots. Longer gaps are left entirely unfilled.
        period: Lag used by the seasonal methods.
        donor_periods: Seasonal periods that a donor should align with, in addition to `period`.
        donor_radius: Maximum time between a gap and the start of a donor.
        donor_context: Number of slots compared on each side of a gap and a donor.
        edge_blend: Number of slots at each edge of a refined fill that are blended with the neighbouring value.
        detect_artefacts: Also refill segments that appear stuck or interpolated. Donor methods only.
        profile_fallback: Use the weekly profile for gaps with no matching donor. Donor methods only.
        polish: Iteratively refine fills to reduce their detectability. `donor_refined` only.
        bounds: Lower and upper bounds for imputed values. Observed values are never clipped.
        tile_slots: Minimum number of slots that a task processes at a time. Does not affect results.
    """

    method: str = "donor_refined"
    step: timedelta | None = None
    min_rows: int = 3
    max_gap: int = 24
    period: timedelta = DAY
    donor_periods: tuple[timedelta, ...] = (DAY, WEEK)
    donor_radius: timedelta = 28 * DAY
    donor_context: int = 6
    edge_blend: int = 3
    detect_artefacts: bool = False
    profile_fallback: bool = False
    polish: bool = False
    bounds: tuple[float, float] | None = None
    tile_slots: int = SLOTS_PER_BUCKET

    def __post_init__(self):
        if self.method not in METHODS:
            raise ValueError(
                f"method must be one of {', '.join(METHODS)}, not {self.method!r}"
            )
        if self.step is not None and (self.step < SECOND or self.step % SECOND):
            raise ValueError("step must be a positive number of whole seconds")
        if self.donor_context < 1 or min(
            self.period, *self.donor_periods, DAY
        ) <= timedelta(0):
            raise ValueError("donor_context and all periods must be positive")
        if (
            self.detect_artefacts or self.profile_fallback
        ) and self.method not in DONOR_METHODS:
            raise ValueError(
                "detect_artefacts and profile_fallback need a donor method"
            )
        if self.bounds and not self.bounds[0] <= self.bounds[1]:
            raise ValueError("the lower bound must not lie above the upper one")
        if self.polish and self.method != "donor_refined":
            raise ValueError("polish needs the method donor_refined")

    def using(self, method: str) -> "FillSettings":
        """Return a copy of these settings for `method`, with unsupported options disabled."""
        is_donor_method = method in DONOR_METHODS
        return replace(
            self,
            method=method,
            detect_artefacts=self.detect_artefacts and is_donor_method,
            profile_fallback=self.profile_fallback and is_donor_method,
            polish=self.polish and method == "donor_refined",
        )
