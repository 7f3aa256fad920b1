"""Read-only reports on gaps in the market tables and the values each fill method would impute."""

from dataclasses import replace
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.gapfill import (
    FillSettings,
    Grid,
    SeriesSpec,
    fill_grid,
    methods,
    was_filled,
)
from gridframe.gapfill.artefacts import detect_artefacts
from gridframe.gapfill.donors import compute_donor_fills
from gridframe.gapfill.filling import REPLACED_COLUMNS, propagate_attributes
from gridframe.gapfill.gaps import (
    GapExpressions,
    find_gaps,
    build_tiles_with_neighbours,
)
from gridframe.gapfill.grid import shift_by_slots
from gridframe.gapfill.realism import (
    DEFAULT_REFINEMENT,
    score_imputations,
    refine_fills,
)
from gridframe.kernels.detectability import RefinementSettings
from gridframe.plans.gapfill.series import (
    LOAD_SPEC,
    GENERATION_SPEC,
    PRICE_SPEC,
    select_load_feed,
)
from gridframe.sources.tables import Sources

DEFAULT_SETTINGS = FillSettings()


def _price_grid(
    spark: SparkSession,
    data_dir: str,
    settings: FillSettings,
    spec: SeriesSpec = PRICE_SPEC,
) -> Grid:
    return Grid.infer(
        Sources(spark, data_dir).current("area_prices").select(*spec.columns),
        spec,
        settings,
    )


def _output_grid(spark: SparkSession, data_dir: str, settings: FillSettings) -> Grid:
    return Grid.infer(
        Sources(spark, data_dir)
        .current("area_generation")
        .select(*GENERATION_SPEC.columns),
        GENERATION_SPEC,
        settings,
    )


def _donor_proposals(
    spark: SparkSession, data_dir: str, settings: FillSettings
) -> DataFrame:
    grid = _price_grid(spark, data_dir, settings)
    return grid.named(compute_donor_fills(grid, settings).where("_open_price"))


def _filled_prices(spark: SparkSession, data_dir: str, settings: FillSettings) -> Grid:
    grid = _price_grid(spark, data_dir, settings)
    return grid.with_rows(
        fill_grid(grid, settings).select(
            *PRICE_SPEC.columns, was_filled("price").alias("filled")
        )
    )


def series_gaps(
    spark: SparkSession, data_dir: str, *, settings: FillSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer each price series' time step and list its gaps, flagging those short enough to fill."""
    return find_gaps(_price_grid(spark, data_dir, settings), "price", settings.max_gap)


def gapfill_seasonal(
    spark: SparkSession, data_dir: str, *, settings: FillSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare two fills for short price gaps: previous-day values alone, and blended with linear interpolation."""
    grid = _price_grid(
        spark, data_dir, settings, replace(PRICE_SPEC, attributes=("currency",))
    )
    gap = GapExpressions("price", settings.max_gap)
    slots = grid.named(methods.build_seasonal_slots(grid, settings)).select(
        *PRICE_SPEC.keys,
        "ts",
        F.coalesce(
            "price", F.when(gap.is_fillable, methods.previous_period(gap))
        ).alias("previous_period"),
        F.coalesce(
            "price", F.when(gap.is_fillable, methods.seasonal_linear(gap))
        ).alias("seasonal_linear"),
        F.isnotnull("price").alias("observed"),
        "currency",
    )
    return propagate_attributes(slots, grid)


def gapfill_donor_match(
    spark: SparkSession, data_dir: str, *, settings: FillSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each slot in a short price gap, return the price and timestamp from the most similar complete window."""
    slots = _donor_proposals(spark, data_dir, settings.using("donor_match"))
    donor_ts = F.when(
        F.isnotnull("_offset_price"), shift_by_slots(F.col("_offset_price"))
    )
    return slots.select(
        *PRICE_SPEC.keys,
        "ts",
        donor_ts.alias("donor_ts"),
        F.col("_fill_price").alias("price"),
    )


def gapfill_donor_refined(
    spark: SparkSession, data_dir: str, *, settings: FillSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill each short price gap from its best donor, adjusted to the gap's trend, scale and boundary values."""
    slots = _donor_proposals(spark, data_dir, settings.using("donor_refined"))
    return slots.select(*PRICE_SPEC.keys, "ts", F.col("_fill_price").alias("price"))


def artefact_runs(
    spark: SparkSession, data_dir: str, *, settings: FillSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List runs of generation output that appear flatlined or interpolated and are candidates for imputation."""
    return detect_artefacts(_output_grid(spark, data_dir, settings), "output_mw")


def gapfill_artefact_repair(
    spark: SparkSession, data_dir: str, *, settings: FillSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair gaps and artefacts in generation output, and return the imputed values.

    Short gaps and short artefacts are filled from donors, falling back to the weekly profile, and clipped at zero
    by default. The `cause` column indicates whether a slot was a gap or an artefact.
    """
    settings = replace(
        settings,
        detect_artefacts=True,
        profile_fallback=True,
        bounds=settings.bounds or (0, inf),
    )
    repaired = fill_grid(_output_grid(spark, data_dir, settings), settings).where(
        was_filled("output_mw")
    )
    cause = F.when(was_filled("output_mw", REPLACED_COLUMNS), "artefact").otherwise(
        "gap"
    )
    return repaired.select(*GENERATION_SPEC.columns, cause.alias("cause"))


def gapfill_profile_mean(
    spark: SparkSession, data_dir: str, *, settings: FillSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute short load forecast gaps with the weekly profile mean, the fallback method when no donor exists."""
    forecasts = select_load_feed(
        Sources(spark, data_dir).current("area_load"), "day_ahead"
    ).select(*LOAD_SPEC.columns)
    grid = Grid.infer(forecasts, LOAD_SPEC, settings)
    fillable_slots = build_tiles_with_neighbours(grid, settings.max_gap).where(
        F.col("_core") & GapExpressions("load_mw", settings.max_gap).is_fillable
    )
    profile_fills = grid.named(
        methods.with_profile_mean(fillable_slots, grid, "load_mw")
    )
    return profile_fills.select(
        *LOAD_SPEC.keys, "ts", F.col("_profile.mean").alias("load_mw"), "_profile.basis"
    )


def imputation_detectability(
    spark: SparkSession, data_dir: str, *, settings: FillSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score how distinguishable each imputed price gap is from the surrounding values."""
    return score_imputations(
        _filled_prices(spark, data_dir, settings), "price", "filled", settings.max_gap
    )


def gapfill_iterative_refinement(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FillSettings = DEFAULT_SETTINGS,
    refinement: RefinementSettings = DEFAULT_REFINEMENT
) -> DataFrame:
    """Iteratively refine donor-filled price gaps towards a target detectability score, and report why each stopped.

    Returns one row per filled slot with its `donor_price` and final `price`, plus the gap's `passes`, scores and
    `outcome`: `on_target`, `stalled` or `out_of_passes`.
    """
    refined = refine_fills(
        _filled_prices(spark, data_dir, settings),
        "price",
        "filled",
        settings.max_gap,
        refinement,
    )
    outcome = (
        F.when(F.col("score_after") <= refinement.target, "on_target")
        .when(F.col("passes") < refinement.max_passes, "stalled")
        .otherwise("out_of_passes")
    )
    return refined.where("filled").select(
        *PRICE_SPEC.keys,
        "ts",
        F.col("price").alias("donor_price"),
        F.col("polished").alias("price"),
        "passes",
        "score_before",
        "score_after",
        outcome.alias("outcome"),
    )
