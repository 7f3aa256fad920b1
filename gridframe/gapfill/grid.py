"""Align time series to regular grids and partition them into overlapping tiles.

Every fill method reads only a bounded range around a slot. Each series is therefore split into tiles, each with a
margin of that size copied from its neighbours, and all further processing happens within a tile. This requires one
shuffle, and no task ever holds more than one tile of a series, regardless of the series' length.

Tile rows have these internal columns:

- `_series`: a numeric surrogate key, far cheaper to shuffle and sort than the series keys, which `named` restores.
- `_tile`: the tile index.
- `_core`: false for rows in the tile's margin.
- `_slot`: the slot index, counted from the series' first timestamp.
- `_last`: the index of the series' last slot.
- `_step`: the step in microseconds; null for a series that is too short for a grid and is only passed through.
- `_created`: true for generated rows, where the source had no row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.functions.columns import ColumnOrName
from gridframe.functions.numbers import floor_div, nan_to_null, or_zero
from gridframe.functions.times import SECOND, micros
from gridframe.gapfill.settings import FillSettings, SeriesSpec
from gridframe.kernels.tiles import Tile
from gridframe.operators.joins import Lookup
from gridframe.operators.ranking import latest_per_timestamp, estimate_num_partitions
from gridframe.operators.reshape import require_columns, union_all
from gridframe.operators.sequences import infer_resolution
from gridframe.session import materialize

TILE_KEY = ("_series", "_tile")
SLOTS_PER_TASK = 1_000_000

_POSITION_COLUMNS = ("_series", "_step", "_last", "_slot")


@dataclass(frozen=True)
class Grid:
    """Source `rows` and their per-series `extents`: `source_rows`, `first_ts`, `last_ts`, `step_seconds`."""

    spec: SeriesSpec
    rows: DataFrame
    extents: Lookup
    tile_slots: int

    @classmethod
    def infer(
        cls, rows: DataFrame, spec: SeriesSpec, settings: FillSettings = FillSettings()
    ) -> "Grid":
        """Infer a grid spanning each series' first to last timestamp, using its median interval as the step."""
        require_columns(rows, spec.columns)
        rows = rows.where(F.isnotnull("ts"))
        if spec.revised_by:
            rows = latest_per_timestamp(rows, spec.keys, spec.revised_by)
        numeric_columns = {
            name: nan_to_null(F.col(name).try_cast("double")) for name in spec.values
        }
        rows = materialize(rows.withColumns(numeric_columns))
        num_partitions = estimate_num_partitions(rows.sparkSession, rows.count())
        extents = gridded_extents(
            infer_resolution(rows, spec.keys, tasks=num_partitions), settings
        )
        return cls(
            spec, rows, build_extent_lookup(extents, spec.keys), settings.tile_slots
        )

    def with_rows(self, rows: DataFrame) -> "Grid":
        """Return a copy of this grid with different source rows for the same series."""
        return replace(self, rows=rows)

    def slots(self) -> DataFrame:
        """Return the grid-aligned source rows with their position columns. Off-grid rows are dropped."""
        return (
            _with_grid_position(self.extents.join(self.rows))
            .select(*self.rows.columns, *_POSITION_COLUMNS)
            .drop(*self.spec.keys)
        )

    def origins(self) -> DataFrame:
        """Return the first slot of every series that has a grid, with its extent and position columns."""
        return _with_grid_position(
            self.extents.rows.where(F.isnotnull("step_seconds")).withColumn(
                "ts", F.col("first_ts")
            )
        )

    def named(self, rows: DataFrame, time: str = "ts") -> DataFrame:
        """Join the series keys back onto rows produced by `slots` or `tiles`."""
        return self.extents.keyed_by("_series", self.spec.keys).join(
            rows, spread_by=[time]
        )

    def tile_width(self, margin: Column | int) -> Column:
        """Return the number of core slots per tile, scaled so that margins add at most 50% to the shuffle size."""
        return F.greatest(F.lit(self.tile_slots), F.lit(4 * margin))

    def tiles(
        self, margin_slots: int = 0, margin_time: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return one row per grid slot and tile, with tiles overlapping by `margin_slots` plus `margin_time`."""
        slot = F.col("_slot")
        tile = F.col("_tile")
        series_last_slot = F.col("_last")
        margin = margin_slots + or_zero(F.ceil(micros(margin_time) / F.col("_step")))
        width = self.tile_width(margin)
        tile_first_slot = F.greatest(tile * width - margin, F.lit(0))
        tile_last_slot = F.least((tile + 1) * width + margin - 1, series_last_slot)

        min_slot = F.greatest(slot - margin, F.lit(0))
        max_slot = F.least(slot + margin, series_last_slot)
        covering_tiles = F.sequence(
            floor_div(min_slot, width), floor_div(max_slot, width)
        )
        replicated_rows = self.slots().withColumn("_tile", F.explode(covering_tiles))
        # Start every tile with a placeholder row so that slots are generated even for tiles with no source rows.
        placeholder_rows = (
            self.origins()
            .withColumn(
                "_tile",
                F.explode(
                    F.sequence(
                        F.lit(0).cast("long"), floor_div(series_last_slot, width)
                    )
                ),
            )
            .withColumns(
                {"_slot": tile_first_slot, "ts": shift_by_slots(tile_first_slot)}
            )
            .select("ts", *_POSITION_COLUMNS, "_tile", F.lit(True).alias("_created"))
        )
        rows = union_all(
            [replicated_rows.withColumn("_created", F.lit(False)), placeholder_rows]
        ).repartition(self.tasks(), *TILE_KEY)

        # Explode each row to generate the missing slots between it and the next row.
        next_slot = F.lead(slot).over(tile_window(slot, F.desc("_created")))
        gap_size = F.when(F.isnull("_step"), 0).otherwise(
            F.coalesce(next_slot - 1, tile_last_slot) - slot
        )
        offset = F.col("_offset")
        slot_columns = {
            name: F.when(offset == 0, F.col(name))
            for name in self.rows.drop(*self.spec.keys, "ts").columns
        }
        slot_columns |= {
            "ts": shift_by_slots(offset),
            "_slot": slot + offset,
            "_created": F.col("_created") | (offset > 0),
        }
        return (
            rows.withColumn("_blanks", gap_size)
            .where(F.col("_blanks") >= 0)
            .withColumn(
                "_offset", F.explode(F.sequence(F.lit(0).cast("long"), "_blanks"))
            )
            .withColumns(slot_columns)
            .withColumn("_core", floor_div(slot, width) == tile)
            .drop("_blanks", "_offset")
        )

    def beside_tiles(self, tiles: DataFrame, per_series: DataFrame) -> DataFrame:
        """Left-join one row per `_series` onto `tiles`, replicating it per tile to avoid reshuffling the slots."""
        num_steps = F.try_divide(
            F.unix_seconds("last_ts") - F.unix_seconds("first_ts"), "step_seconds"
        )
        last_tile = floor_div(or_zero(F.ceil(num_steps)), self.tile_slots)
        tile_keys = self.extents.rows.select(
            "_series", F.explode(F.sequence(F.lit(0), last_tile)).alias("_tile")
        )
        return tiles.join(
            tile_keys.join(per_series, "_series").hint("shuffle_hash"),
            list(TILE_KEY),
            "left",
        )

    def tasks(self) -> int:
        """Return the partition count for the tiles, based on slots because the size of sparse input understates the work."""
        required_partitions = ceil((self.extents.totals["slots"] or 0) / SLOTS_PER_TASK)
        return max(
            self.rows.sparkSession.sparkContext.defaultParallelism, required_partitions
        )


def gridded_extents(inferred: DataFrame, settings: FillSettings) -> DataFrame:
    """Assign an ID to each series from `infer_resolution` and apply the `step` and `min_rows` settings to its step."""
    step = (
        F.col("step_seconds")
        if settings.step is None
        else F.lit(settings.step // SECOND).cast("long")
    )
    effective_step = F.when(F.col("source_rows") >= settings.min_rows, step)
    return inferred.withColumns(
        {"step_seconds": effective_step, "_series": F.monotonically_increasing_id()}
    )


def build_extent_lookup(extents: DataFrame, keys: Sequence[str]) -> Lookup:
    """Build the extent lookup for a grid, including the total `slots` and the `finest_step` in seconds."""
    num_steps = F.try_divide(
        F.unix_seconds("last_ts") - F.unix_seconds("first_ts"), "step_seconds"
    )
    return Lookup(
        extents,
        keys,
        slots=F.sum(or_zero(num_steps) + 1),
        finest_step=F.min("step_seconds"),
    )


def tile_window(*order: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by tile and ordered by slot by default. It requires no additional shuffle."""
    return Window.partitionBy(*TILE_KEY).orderBy(*(order or ["_slot"]))


def apply_per_tile(
    tiles: DataFrame,
    compute: Callable[[Tile], dict[str, np.ndarray]],
    added_columns_ddl: str,
) -> DataFrame:
    """Apply `compute` to each tile and return the core rows with the new columns declared in `added_columns_ddl`."""
    schema = StructType(
        [*tiles.schema, *StructType.fromDDL(added_columns_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_tile(table):
        tile = Tile(table)
        return tile.result(compute(tile), arrow_schema)

    return tiles.groupBy(*TILE_KEY).applyInArrow(process_tile, schema)


def _with_grid_position(rows: DataFrame) -> DataFrame:
    """Filter to grid-aligned rows and add position columns. The rows must already be joined to their extents."""
    step = F.col("step_seconds") * micros(SECOND)
    origin = F.unix_micros("first_ts")
    elapsed = F.unix_micros("ts") - origin
    on_grid = F.col("ts").between(F.col("first_ts"), F.col("last_ts")) & (
        step.isNull() | (elapsed % step == 0)
    )
    last_slot = floor_div(F.unix_micros("last_ts") - origin, step)
    slot = floor_div(elapsed, step)
    return rows.where(on_grid).withColumns(
        {"_step": step, "_last": or_zero(last_slot), "_slot": or_zero(slot)}
    )


def shift_by_slots(slots: Column) -> Column:
    """Return the row's timestamp shifted by the given number of slots."""
    return F.timestamp_micros(F.unix_micros("ts") + or_zero(slots * F.col("_step")))
