"""Detection of implausibly linear segments, such as stuck meter readings and gaps interpolated upstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.times import HOUR, MICROSECOND, SECOND, shift_time
from gridframe.gapfill.gaps import find_consecutive_runs
from gridframe.gapfill.grid import Grid, tile_window
from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import Lookup, interval_join

# Values below this fraction of a series' peak count as idle (e.g. solar at night) and can legitimately be constant.
SMALL_VALUE_RATIO = 0.01
MIN_WINDOW_VALUES = 3


def _score_slots(grid: Grid, value_col: str, window_size: int) -> DataFrame:
    """Return grid slots with `_score`, the centred rolling R-squared of value against slot index, and `_is_small`."""
    half_window, keys = window_size // 2, ["_series"]
    rolling_window = tile_window().rowsBetween(-half_window, half_window)
    peak_lookup = Lookup(
        summarize(grid.slots(), keys, _peak=F.max(F.abs(value_col))), keys
    )
    peak = F.coalesce(F.nullifzero("_peak"), F.lit(1.0))
    rolling_max = F.max(value_col).over(rolling_window)
    r_squared = (
        F.when(F.count(value_col).over(rolling_window) < MIN_WINDOW_VALUES, 0.0)
        .when(
            rolling_max == F.min(value_col).over(rolling_window),
            (F.abs(rolling_max) / peak >= SMALL_VALUE_RATIO).cast("double"),
        )
        .otherwise(F.regr_r2(value_col, "_slot").over(rolling_window))
    )
    # Slots too close to a series boundary for a full window reuse the score of the nearest full window.
    from_start = F.col("_slot")
    to_end = F.col("_last") - F.col("_slot")
    edge_scores = [
        F.when(from_start == half_window - k, F.lead("_fit", k).over(tile_window()))
        for k in range(1, half_window + 1)
    ]
    edge_scores += [
        F.when(to_end == half_window - k, F.lag("_fit", k).over(tile_window()))
        for k in range(1, half_window + 1)
    ]
    return (
        peak_lookup.join(
            grid.tiles(2 * half_window).where(F.col("_last") >= 2 * half_window)
        )
        .withColumn("_fit", r_squared)
        .withColumns(
            {
                "_score": F.coalesce(*edge_scores, "_fit"),
                "_is_small": F.abs(value_col) / peak < SMALL_VALUE_RATIO,
            }
        )
        .where("_core")
    )


def detect_artefacts(
    grid: Grid, value_col: str, window_size: int = 7, threshold: float = 0.999
) -> DataFrame:
    """Find runs of slots, longer than an hour, whose rolling R-squared exceeds `threshold`.

    Returns `run_start`, `run_end`, `slots` and `mean_r2`. Runs containing only idle values are excluded.
    """
    score = F.col("_score")
    runs = find_consecutive_runs(
        grid,
        _score_slots(grid, value_col, window_size).where(score > threshold),
        scores=score,
        large=(~F.col("_is_small")).cast("int"),
    )
    mean_r2 = F.col("scores") / F.col("slots")
    is_long = F.col("slots") > F.greatest(
        F.lit(1), F.floor(HOUR // SECOND / F.col("step_seconds"))
    )
    is_idle = F.col("large").eqNullSafe(0)
    artefacts = runs.where(is_long & ~is_idle)
    return artefacts.select(
        *grid.spec.keys, "run_start", "run_end", "slots", mean_r2.alias("mean_r2")
    )


def nullify_artefacts(grid: Grid) -> Grid:
    """Set artefacts to null in every value column, preserving the original values in `_suspect_<value>`."""
    df, keys = grid.rows, grid.spec.keys
    for name in grid.spec.values:
        runs = detect_artefacts(grid, name)
        intervals = runs.select(
            *keys,
            F.col("run_start").alias("_from"),
            shift_time("run_end", MICROSECOND).alias("_until"),
        )
        df = interval_join(
            df, intervals, keys, "left", start="_from", end="_until", few_intervals=True
        )
        updates = {
            f"_suspect_{name}": F.when(F.isnotnull("_from"), F.col(name)),
            name: F.when(F.isnull("_from"), F.col(name)),
        }
        df = df.withColumns(updates).drop("_from", "_until")
    return grid.with_rows(df)
