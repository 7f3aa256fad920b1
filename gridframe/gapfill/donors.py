"""Donor imputation: fill gaps from similar, fully observed segments earlier or later in the same series.

Spark finds the gaps, and NumPy scores the candidates. Normally a tile's margin contains every candidate. If the grid
is so fine that the margin would exceed `MAX_MARGIN_SLOTS`, tiles stay small, each gap is joined to every tile in
range, and the best-scoring candidate is selected. Both strategies choose the same donors, and both keep task memory
independent of the grid step.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.functions.columns import record
from gridframe.functions.numbers import floor_div, nan_to_null
from gridframe.functions.times import SECOND, micros
from gridframe.gapfill.gaps import (
    GapExpressions,
    gap_margin_slots,
    build_tiles_with_neighbours,
)
from gridframe.gapfill.grid import TILE_KEY, Grid
from gridframe.gapfill.methods import with_profile_mean
from gridframe.gapfill.settings import FillSettings
from gridframe.kernels.donors import (
    TIE_TOLERANCE,
    DonorSearchConfig,
    find_donor_candidates,
    donors_by_tile,
    pack_tile,
)
from gridframe.kernels.tiles import Tile
from gridframe.operators.joins import Lookup
from gridframe.operators.ranking import first_per_key
from gridframe.session import materialize

MAX_MARGIN_SLOTS = 2**14

_PACKED_TILE_SCHEMA = """
    _series long, _tile long, _last long, periods array<long>,
    gaps array<struct<slot: long, length: int, context: array<double>>>,
    stock struct<slot: long, origin: long, step: long, core: array<int>, values: array<double>>"""
_MATCH_COLUMN_TYPES = {"fill": "double", "offset": "long"}
_CANDIDATES_SCHEMA = (
    "_series long, slot long, offset long, score double, fills array<double>"
)


def compute_donor_fills(grid: Grid, settings: FillSettings) -> DataFrame:
    """Return grid slots with a fillable flag `_open_<value>`, `_fill_<value>` and the donor's `_offset_<value>`.

    The donor is the segment that best matches the gap's context, edges, time of day and time of week.
    With `settings.profile_fallback`, fillable slots also get the weekly profile mean in `_fallback_<value>`.
    """
    periods = (settings.period, *settings.donor_periods)
    config = DonorSearchConfig(
        radius=micros(settings.donor_radius),
        periods=tuple({micros(period) for period in periods}),
        context=settings.donor_context,
        refine=settings.method == "donor_refined",
        blend=settings.edge_blend,
    )
    margin_slots = max(settings.max_gap, 0) + settings.donor_context
    max_distance = max(settings.donor_radius, *periods)
    finest_step = grid.extents.totals["finest_step"]
    if finest_step is None or max_distance <= MAX_MARGIN_SLOTS * finest_step * SECOND:
        return _search_within_tiles(
            _build_gap_tiles(grid, settings, margin_slots, max_distance),
            grid.spec.values,
            config,
        )

    tiles = materialize(_build_gap_tiles(grid, settings, margin_slots))
    slots = tiles.where("_core")
    width = grid.tile_width(gap_margin_slots(settings.max_gap) + margin_slots)
    for name in grid.spec.values:
        fills = _select_best_donors(
            _join_gaps_to_donor_tiles(_pack_tiles(tiles, name, config), width, config),
            config,
        )
        renamed_fills = fills.toDF(
            "_series", "_slot", f"_fill_{name}", f"_offset_{name}"
        )
        slots = slots.join(renamed_fills, ["_series", "_slot"], "left")
    return slots


def _build_gap_tiles(
    grid: Grid,
    settings: FillSettings,
    margin_slots: int,
    margin_time: timedelta = timedelta(0),
) -> DataFrame:
    """Build tiles with `_open_<value>` and `_length_<value>`, which is positive at the start of a fillable gap."""
    tiles = build_tiles_with_neighbours(
        grid, settings.max_gap, margin_slots, margin_time
    )
    for name in grid.spec.values:
        gap = GapExpressions(name, settings.max_gap)
        length = F.when(
            gap.is_fillable & (F.col("_slot") == gap.first_slot), gap.length
        ).otherwise(0)
        tiles = tiles.withColumns(
            {f"_open_{name}": gap.is_fillable, f"_length_{name}": length}
        )
        tiles = tiles.drop(gap.before, gap.after)
        if settings.profile_fallback:
            # Join before the search: Spark loses the tile partitioning afterwards and would reshuffle every row.
            fallback = F.when(F.col(f"_open_{name}"), F.col("_profile.mean"))
            tiles = (
                with_profile_mean(tiles, grid, name)
                .withColumn(f"_fallback_{name}", fallback)
                .drop("_profile")
            )
    return tiles


def gap_tile_search_input(values: tuple[str, ...]) -> Column:
    """Build the search input for a tile collected into `_slots`; null unless a fillable gap overlaps its core."""
    has_gap = F.exists(
        "_slots",
        lambda slot: slot["_core"]
        & reduce(or_, (slot[f"_open_{name}"] for name in values)),
    )
    required_cols = ["_slot", "_core", *values, *(f"_length_{name}" for name in values)]
    arrays = record(**{name: F.col("_slots")[name] for name in required_cols})
    return F.when(
        has_gap,
        record(
            origin=F.unix_micros(F.array_min("_slots.ts")), step="_step", lists=arrays
        ),
    )


def _search_within_tiles(
    tiles: DataFrame, values: tuple[str, ...], config: DonorSearchConfig
) -> DataFrame:
    """Collect each tile into one row and search it for donors, sending Python only the values of tiles with gaps."""
    result_fields = [
        (f"_{kind}_{name}", data_type)
        for name in values
        for kind, data_type in _MATCH_COLUMN_TYPES.items()
    ]
    schema = ", ".join(
        f"`{name}` array<{data_type}>" for name, data_type in result_fields
    )

    @F.arrow_udf(schema)
    def search_tiles(search_inputs: pa.Array) -> pa.Array:
        return donors_by_tile(search_inputs, values, config)

    group_cols = [*TILE_KEY, "_step", "_last"]
    collected = tiles.groupBy(*group_cols).agg(
        F.collect_list(F.struct(*tiles.drop(*group_cols).columns)).alias("_slots")
    )
    with_donors = collected.withColumn(
        "_found", search_tiles.asNondeterministic()(gap_tile_search_input(values))
    )
    zipped = F.arrays_zip(
        "_slots", *(F.col("_found")[name].alias(name) for name, _ in result_fields)
    )
    return (
        with_donors.select(*group_cols, F.inline(zipped))
        .where("_slots._core")
        .select("*", "_slots.*")
        .drop("_slots")
    )


def _pack_tiles(tiles: DataFrame, value: str, config: DonorSearchConfig) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_PACKED_TILE_SCHEMA))

    def pack_group(table):
        tile = Tile(table)
        metadata = {name: table[name][0].as_py() for name in (*TILE_KEY, "_last")}
        packed = pack_tile(
            tile, tile.column(value), tile.column(f"_length_{value}"), config
        )
        return pa.Table.from_pylist([metadata | packed], schema)

    series_with_gaps = Lookup(
        tiles.where(F.col(f"_open_{value}")).select("_series").distinct(), ["_series"]
    )
    projected = tiles.select(
        *TILE_KEY, "_last", "_step", "_slot", "_core", "ts", value, f"_length_{value}"
    )
    return materialize(
        series_with_gaps.join(projected, "left_semi")
        .groupBy(*TILE_KEY)
        .applyInArrow(pack_group, _PACKED_TILE_SCHEMA)
    )


def _join_gaps_to_donor_tiles(
    packed_tiles: DataFrame, width: Column, config: DonorSearchConfig
) -> DataFrame:
    """Join each tile's gaps to the donor data (`stock`) of every tile that may contain candidates for them."""
    first_gap_start = F.array_min("gaps.slot")
    last_gap_start = F.array_max("gaps.slot")

    def get_tile_ids(min_offset: Column, max_offset: Column) -> Column:
        min_slot = F.greatest(first_gap_start + min_offset, F.lit(0))
        max_slot = F.least(last_gap_start + max_offset, "_last")
        return F.when(
            min_slot <= max_slot,
            F.sequence(floor_div(min_slot, width), floor_div(max_slot, width)),
        ).otherwise(F.array())

    radius = floor_div(F.lit(config.radius), F.col("stock.step"))
    seasonal_tile_ids = F.flatten(
        F.transform(
            "periods",
            lambda period: F.concat(
                get_tile_ids(-period, -period), get_tile_ids(period, period)
            ),
        )
    )
    donor_tile_id = F.explode(
        F.array_union(get_tile_ids(-radius, radius), seasonal_tile_ids)
    ).alias("_tile")
    gaps_by_donor_tile = packed_tiles.where(F.size("gaps") > 0).select(
        "_series", donor_tile_id, "gaps"
    )
    return gaps_by_donor_tile.join(
        packed_tiles.select(*TILE_KEY, "stock"), list(TILE_KEY)
    )


def _select_best_donors(
    gap_tile_pairs: DataFrame, config: DonorSearchConfig
) -> DataFrame:
    """Select each gap's best donor, if any, and return `_series`, `_slot`, fill value and donor offset per slot."""
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATES_SCHEMA))

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (pair,) in (
            batch.slice(i, 1).to_pylist()
            for batch in batches
            for i in range(len(batch))
        ):
            candidates = find_donor_candidates(pair["gaps"], pair["stock"], config)
            yield pa.RecordBatch.from_pylist(
                [{"_series": pair["_series"], **candidate} for candidate in candidates],
                schema,
            )

    gap_keys = ["_series", "slot"]
    is_best = (
        F.col("score")
        >= F.max("score").over(Window.partitionBy(*gap_keys)) - TIE_TOLERANCE
    )
    top_candidates = (
        gap_tile_pairs.mapInArrow(generate_candidates, _CANDIDATES_SCHEMA)
        .withColumn("is_best", is_best)
        .where("is_best")
    )
    fills = first_per_key(top_candidates, gap_keys, [F.abs("offset"), "offset"]).select(
        "*", F.posexplode("fills").alias("n", "fill")
    )
    return fills.select(
        "_series",
        (F.col("slot") + F.col("n")).alias("_slot"),
        nan_to_null("fill"),
        "offset",
    )
