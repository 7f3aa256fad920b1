"""Table-level gap filling, with provenance columns and fill metrics."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import record, explode_structs
from gridframe.functions.numbers import clip, or_zero
from gridframe.functions.text import format_series_key
from gridframe.gapfill import methods
from gridframe.gapfill.artefacts import nullify_artefacts
from gridframe.gapfill.donors import compute_donor_fills
from gridframe.gapfill.gaps import GapExpressions, build_tiles_with_neighbours
from gridframe.gapfill.grid import Grid
from gridframe.gapfill.realism import REFINEMENT_COLUMNS, refine_fills
from gridframe.gapfill.settings import DONOR_METHODS, FillSettings, SeriesSpec
from gridframe.operators.aggregates import summarize
from gridframe.operators.sequences import forward_backward_fill, time_bucket_id
from gridframe.session import materialize

CREATED_ROW = "gapfill_created_row"
FILLED_COLUMNS = "gapfill_filled_columns"
REPLACED_COLUMNS = "gapfill_replaced_columns"
RUN_ID = "gapfill_run_id"


def fill_table(
    df: DataFrame, spec: SeriesSpec, settings: FillSettings = FillSettings()
) -> DataFrame:
    """Align every series to a regular grid and fill its short gaps; see `fill_grid`."""
    return fill_grid(Grid.infer(df, spec, settings), settings)


def fill_grid(grid: Grid, settings: FillSettings) -> DataFrame:
    """Fill short gaps and return one row per grid slot, with the source columns and provenance columns.

    `gapfill_created_row` flags slots that had no source row, and `gapfill_filled_columns` lists the imputed
    columns. Observed values never change, unless artefacts are detected and can be refilled; those are also
    listed in `gapfill_replaced_columns`.
    """
    spec, source_cols = grid.spec, grid.rows.columns
    if settings.detect_artefacts:
        grid = nullify_artefacts(grid)

    def clip_to_bounds(fill_col: str) -> Column:
        return (
            clip(F.col(fill_col), *settings.bounds)
            if settings.bounds
            else F.col(fill_col)
        )

    filled_values = {
        name: F.coalesce(name, clip_to_bounds(f"_fill_{name}")) for name in spec.values
    }
    flags = {f"_filled_{name}": F.isnotnull(f"_fill_{name}") for name in spec.values}
    slots = _compute_fill_values(grid, settings).withColumns(
        {**filled_values, **flags, CREATED_ROW: F.col("_created")}
    )
    slots = grid.named(slots).select(*grid.rows.columns, *flags, CREATED_ROW)

    provenance = {
        FILLED_COLUMNS: _concat_matching_names(
            {name: F.col(f"_filled_{name}") for name in spec.values}
        )
    }
    if settings.detect_artefacts:
        slots = slots.withColumns(
            {name: F.coalesce(name, f"_suspect_{name}") for name in spec.values}
        )
        replaced_flags = {
            name: F.col(f"_filled_{name}") & F.isnotnull(f"_suspect_{name}")
            for name in spec.values
        }
        provenance[REPLACED_COLUMNS] = _concat_matching_names(replaced_flags)
    if settings.polish:
        for name in spec.values:
            slots = refine_fills(
                grid.with_rows(slots), name, f"_filled_{name}", settings.max_gap
            )
            slots = slots.withColumn(
                name, F.coalesce(clip_to_bounds("polished"), name)
            ).drop(*REFINEMENT_COLUMNS)

    filled_df = slots.withColumns(provenance).select(
        *source_cols, CREATED_ROW, *provenance
    )
    return propagate_attributes(filled_df, grid) if spec.attributes else filled_df


def _compute_fill_values(grid: Grid, settings: FillSettings) -> DataFrame:
    """Return one row per slot with `_fill_<value>`, which is null where no fill applies."""
    if settings.method in DONOR_METHODS:
        slots = compute_donor_fills(grid, settings)
        for name in grid.spec.values if settings.profile_fallback else ():
            slots = slots.withColumn(
                f"_fill_{name}", F.coalesce(f"_fill_{name}", f"_fallback_{name}")
            )
        return slots

    if settings.method == "linear":
        slots, fill_fn = (
            build_tiles_with_neighbours(grid, settings.max_gap).where("_core"),
            methods.linear,
        )
    else:
        slots = methods.build_seasonal_slots(grid, settings)
        fill_fn = (
            methods.previous_period
            if settings.method == "previous_period"
            else methods.seasonal_linear
        )
    gaps = [GapExpressions(name, settings.max_gap) for name in grid.spec.values]
    return slots.withColumns(
        {f"_fill_{gap.value}": F.when(gap.is_fillable, fill_fn(gap)) for gap in gaps}
    )


def propagate_attributes(slots: DataFrame, grid: Grid) -> DataFrame:
    """Forward- and backward-fill attributes within each series. Series too short for a grid are left unchanged."""
    spec = grid.spec
    slots = materialize(slots).withColumn("_own", F.struct(*spec.attributes))
    propagated = grid.extents.join(
        forward_backward_fill(
            slots, spec.keys, "ts", time_bucket_id(), spec.attributes, grid.tasks()
        )
    )
    attribute_exprs = {
        name: F.when(F.isnull("step_seconds"), F.col("_own")[name]).otherwise(
            F.col(name)
        )
        for name in spec.attributes
    }
    return propagated.withColumns(attribute_exprs).select(*slots.columns).drop("_own")


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def was_filled(value_col: str, provenance_col: str = FILLED_COLUMNS) -> Column:
    """Return whether `value_col` was imputed in each row of a filled table, according to `provenance_col`."""
    return F.find_in_set(F.lit(value_col), provenance_col) > 0


def with_run_metadata(
    filled_df: DataFrame, run_id: str, method: str, as_of: datetime
) -> DataFrame:
    """Add audit columns for the run ID, fill method and update timestamp."""
    return filled_df.withColumns(
        {
            RUN_ID: F.lit(run_id),
            "gapfill_method": F.lit(method),
            "gapfill_updated_at": F.lit(as_of),
        }
    )


def fill_metrics(filled_df: DataFrame, grid: Grid) -> DataFrame:
    """Count rows, missing values and filled values per series (`group_key`) and value column."""
    count_exprs = {}
    for name in grid.spec.values:
        was_missing = F.isnull(name) | was_filled(name)
        if REPLACED_COLUMNS in filled_df.columns:
            was_missing &= ~was_filled(name, REPLACED_COLUMNS)
        count_exprs[f"_counts_{name}"] = record(
            value_column=F.lit(name),
            missing_before=F.count_if(was_missing),
            missing_after=F.count_if(F.isnull(name)),
            filled_values=F.count_if(was_filled(name)),
        )
    series_stats = summarize(
        filled_df,
        grid.spec.keys,
        output_rows=F.count("*"),
        created_rows=F.count_if(CREATED_ROW),
        _last_slot=F.max("ts"),
        **count_exprs,
    )
    return (
        grid.extents.join(series_stats, spread_by=["output_rows"])
        .select("*", explode_structs(*map(F.col, count_exprs)))
        .select(
            format_series_key(grid.spec.keys).alias("group_key"),
            "value_column",
            "source_rows",
            "output_rows",
            "created_rows",
            "missing_before",
            "missing_after",
            "filled_values",
            "first_ts",
            F.col("_last_slot").alias("last_ts"),
            F.when(F.isnull("step_seconds"), "skipped_insufficient_points")
            .otherwise("ok")
            .alias("status"),
        )
    )


def aggregate_fill_metrics(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate `fill_metrics` output by `keys`, such as table or run, or to a single row if there are no keys."""
    count_cols = (
        "source_rows",
        "created_rows",
        "missing_before",
        "missing_after",
        "filled_values",
    )
    return summarize(
        metrics,
        keys,
        series_columns=F.count("*"),
        **{name: or_zero(F.sum(name)) for name in count_cols},
    )
