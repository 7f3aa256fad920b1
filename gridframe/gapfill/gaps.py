"""Gap detection. A gap is a maximal run of consecutive grid slots without a value."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import floor_div, or_zero
from gridframe.functions.times import SECOND, micros
from gridframe.gapfill.grid import Grid, tile_window, shift_by_slots
from gridframe.operators.aggregates import summarize
from gridframe.operators.reshape import union_all
from gridframe.operators.sequences import (
    preceding_max,
    episodes,
    known,
    next_known,
    previous_known,
    with_running_aggregates,
)


@dataclass(frozen=True)
class GapExpressions:
    """Expressions describing a row's gap in one value column, for the output of `build_tiles_with_neighbours`."""

    value: str
    max_gap: int

    @property
    def before(self) -> Column:
        """The slot index (`place`) and `value` of the previous observation; null if there is none."""
        return F.col(f"_before_{self.value}")

    @property
    def after(self) -> Column:
        """The slot index (`place`) and `value` of the next observation; null if there is none."""
        return F.col(f"_after_{self.value}")

    @property
    def first_slot(self) -> Column:
        """The index of the gap's first slot."""
        return F.coalesce(self.before.place + 1, F.lit(0))

    @property
    def length(self) -> Column:
        """The gap length in slots. Overestimated for gaps extending past the tile, which are too long to fill anyway."""
        return F.coalesce(self.after.place, F.col("_last") + 1) - self.first_slot

    @property
    def is_fillable(self) -> Column:
        """Whether the row's value is null and its gap is short enough to be filled."""
        return (
            F.isnull(self.value) & F.isnotnull("_step") & (self.length <= self.max_gap)
        )


def gap_margin_slots(max_gap: int) -> int:
    """Return the tile margin, in slots per side, needed to include both neighbours of any fillable gap."""
    return max(max_gap, 0) + 1


def build_tiles_with_neighbours(
    grid: Grid,
    max_gap: int,
    margin_slots: int = 0,
    margin_time: timedelta = timedelta(0),
) -> DataFrame:
    """Build tiles with each row's previous and next observation per value column, for use with `GapExpressions`."""
    value_cols = grid.spec.values
    tiles = grid.tiles(gap_margin_slots(max_gap) + margin_slots, margin_time)
    tiles = tiles.withColumns(
        {f"_known_{name}": known("_slot", name) for name in value_cols}
    )
    neighbours = {
        f"_{side}_{name}": neighbour_fn(f"_known_{name}").over(tile_window())
        for name in value_cols
        for side, neighbour_fn in (("before", previous_known), ("after", next_known))
    }
    return tiles.withColumns(neighbours).drop(
        *[f"_known_{name}" for name in value_cols]
    )


def find_consecutive_runs(grid: Grid, slots: DataFrame, **totals: Column) -> DataFrame:
    """Group consecutive core slots into runs with `run_start`, `run_end`, `slots`, `step_seconds` and `totals`."""
    with_origin_ts = slots.withColumn("ts", shift_by_slots(-F.col("_slot")))
    runs = episodes(
        with_origin_ts, ["_series", "ts", "_step"], "_slot", grid.tile_slots, **totals
    )
    return grid.named(runs, time="first_slot").select(
        *grid.spec.keys,
        shift_by_slots(F.col("first_slot")).alias("run_start"),
        shift_by_slots(F.col("last_slot")).alias("run_end"),
        "slots",
        (F.col("_step") / micros(SECOND)).cast("long").alias("step_seconds"),
        *totals,
    )


def find_gaps(grid: Grid, value_col: str, max_gap: int) -> DataFrame:
    """Return one row per gap of any length, with its missing row count and whether it is `eligible` for filling.

    Gaps are derived from adjacent observations without generating empty slots, so cost scales with the row count.
    """
    slot = F.col("_slot")
    series_cols = ["_series", "ts", "_step"]
    source_slots = grid.slots().withColumns(
        {"ts": shift_by_slots(-slot), "_observed": F.when(F.isnotnull(value_col), slot)}
    )
    # A sentinel observation one slot past the end of each grid closes any trailing gap.
    sentinels = grid.origins().withColumns(
        {"_slot": F.col("_last") + 1, "_observed": F.col("_last") + 1}
    )
    points = union_all(
        df.select(*series_cols, slot, "_observed") for df in (source_slots, sentinels)
    ).where(F.isnotnull("_step"))
    points = with_running_aggregates(
        points,
        ["_series"],
        slot,
        floor_div(slot, grid.tile_slots),
        _before=preceding_max("_observed"),
    )
    in_or_after_gap = points.withColumn("_first", or_zero(F.col("_before") + 1)).where(
        "NOT _first <=> _observed"
    )
    length = F.max("_observed") - F.col("_first")
    gaps = summarize(
        in_or_after_gap,
        [*series_cols, "_first"],
        slots=length,
        _rows=F.count_if(F.isnull("_observed")),
    )
    return grid.named(gaps, time="_first").select(
        *grid.spec.keys,
        shift_by_slots(F.col("_first")).alias("gap_start"),
        shift_by_slots(F.col("_first") + F.col("slots") - 1).alias("gap_end"),
        "slots",
        (F.col("_step") / micros(SECOND)).cast("long").alias("step_seconds"),
        (F.col("slots") - F.col("_rows")).alias("missing_rows"),
        (F.col("slots") <= max_gap).alias("eligible"),
    )
