"""Incrementally refill the ranges affected by an ingested batch, with the same result as a full refresh.

A series' step is a median over its entire history, computed by merging histograms stored per source partition.
This detects step changes while reading only the partitions that the batch touched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import floor_div
from gridframe.functions.times import SECOND, micros, shift_time
from gridframe.gapfill.filling import fill_grid
from gridframe.gapfill.grid import Grid, gridded_extents, build_extent_lookup
from gridframe.gapfill.settings import FillSettings, SeriesSpec
from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import null_safe_join
from gridframe.operators.sequences import (
    merge_histograms,
    step_histograms,
    time_bucket_id,
)
from gridframe.session import materialize
from gridframe.sources.summaries import PARTITION_COLUMN, refresh_partition_summaries
from gridframe.sources.warehouse import Table, Warehouse


def refresh_linear_fill(
    store: Warehouse,
    source: Table,
    target: Table,
    new_rows: DataFrame,
    spec: SeriesSpec,
    settings: FillSettings,
) -> None:
    """Incrementally update the linear fills in `target` after `new_rows` have been ingested into `source`.

    A series with an unchanged start and step is updated only within one gap length of the new timestamps and where
    its extent has grown. A series whose start or step has changed is fully rewritten. Series without new rows are
    left as is. Grid extents are stored in `grids/<name>` and written last, so an interrupted refresh is safe to retry.
    """
    if settings.method != "linear" or spec.attributes:
        raise ValueError(
            "only linear fills without carried attributes stay this close to a change"
        )

    def build_histograms(rows: DataFrame) -> DataFrame:
        return step_histograms(
            rows,
            [PARTITION_COLUMN, *spec.keys],
            F.col(PARTITION_COLUMN) + time_bucket_id(),
        )

    merged = merge_histograms(
        refresh_partition_summaries(
            store, f"{source.name}_steps", source, build_histograms
        ),
        spec.keys,
    )
    extents = materialize(gridded_extents(merged, settings))
    grids_table = store.table(f"grids/{target.name}")
    old_extents = grids_table.read() if grids_table.exists() else extents.limit(0)
    margin_slots = max(settings.max_gap, 0) + 1
    ranges = build_extent_lookup(
        _find_affected_ranges(extents, old_extents, new_rows, spec, margin_slots),
        spec.keys,
    )

    # Fill the affected range as a separate grid, padded to contain every gap that overlaps it.
    margin_seconds = margin_slots * F.col("step_seconds")
    start = shift_time("_from", SECOND, -margin_seconds)
    end = shift_time("_until", SECOND, margin_seconds)
    refill_extents = ranges.with_columns(
        {"first_ts": F.greatest("first_ts", start), "last_ts": F.least("last_ts", end)}
    )
    rows = source.read_partitions(
        source.partitions_spanned(refill_extents.rows, "first_ts", "last_ts")
    )
    refilled = fill_grid(
        Grid(spec, rows.select(*spec.columns), refill_extents, settings.tile_slots),
        settings,
    )

    def join_affected_ranges(df: DataFrame, how: str) -> DataFrame:
        return ranges.join(
            df, how, also=F.col("ts").between(F.col("_from"), F.col("_until"))
        )

    affected_partitions = target.partitions_spanned(ranges.rows, "_from", "_until")
    target.replace_matching(
        join_affected_ranges(refilled, "left_semi"),
        join_affected_ranges,
        within=affected_partitions,
    )
    grids_table.replace(extents.drop("_series"))


def _find_affected_ranges(
    extents: DataFrame,
    old_extents: DataFrame,
    new_rows: DataFrame,
    spec: SeriesSpec,
    margin_slots: int,
) -> DataFrame:
    """Return each changed series' new extent and the range (`_from` to `_until`) in which its fills may change."""
    changes = summarize(
        new_rows, spec.keys, _first_change=F.min("ts"), _last_change=F.max("ts")
    )
    old_grids = old_extents.select(
        *spec.keys, F.struct("first_ts", "last_ts", "step_seconds").alias("_old")
    )

    step = F.col("step_seconds")
    is_same_grid = (F.col("_old.first_ts") == F.col("first_ts")) & (
        F.col("_old.step_seconds") == step
    )
    offset_micros = F.unix_micros(
        F.least("_first_change", "_old.last_ts")
    ) - F.unix_micros("first_ts")
    first_slot = floor_div(offset_micros, step * micros(SECOND)) - margin_slots
    start = shift_time("first_ts", SECOND, step * first_slot)
    end = shift_time("_last_change", SECOND, step * margin_slots)
    return null_safe_join(
        null_safe_join(extents, changes, spec.keys), old_grids, spec.keys, "left"
    ).select(
        *extents.columns,
        F.when(is_same_grid, start)
        .otherwise(F.least("first_ts", "_old.first_ts"))
        .alias("_from"),
        F.when(is_same_grid, end)
        .otherwise(F.greatest("last_ts", "_old.last_ts"))
        .alias("_until"),
    )
