"""Gap imputation methods. All use observed values only, so imputed values never depend on other imputed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import record
from gridframe.functions.times import HOUR, WEEK, micros, period_number
from gridframe.gapfill.gaps import GapExpressions, build_tiles_with_neighbours
from gridframe.gapfill.grid import Grid, tile_window
from gridframe.gapfill.settings import FillSettings
from gridframe.operators.aggregates import summarize

PREVIOUS_PERIOD_SHARE, LINEAR_SHARE = 0.7, 0.3
MIN_PROFILE_SAMPLES = 5


def linear(gap: GapExpressions) -> Column:
    """Interpolate linearly in time between the gap's neighbours. Returns null if either is missing."""
    fraction = F.try_divide(
        F.col("_slot") - gap.before.place, gap.after.place - gap.before.place
    )
    return gap.before.value + (gap.after.value - gap.before.value) * fraction


def build_seasonal_slots(grid: Grid, settings: FillSettings) -> DataFrame:
    """Return grid slots with their gap neighbours and the values observed exactly one period earlier."""
    offset = -micros(settings.period)
    lag_window = tile_window(F.unix_micros("ts")).rangeBetween(offset, offset)
    tiles = build_tiles_with_neighbours(
        grid, settings.max_gap, margin_time=settings.period
    )
    return tiles.withColumns(
        {f"_ago_{name}": F.max(name).over(lag_window) for name in grid.spec.values}
    ).where("_core")


def previous_period(gap: GapExpressions) -> Column:
    """Return the value one period earlier, falling back to linear interpolation.

    Requires the columns added by `build_seasonal_slots`.
    """
    return F.coalesce(f"_ago_{gap.value}", linear(gap))


def seasonal_linear(gap: GapExpressions) -> Column:
    """Return a weighted average of the value one period earlier and the linear interpolation.

    If either is null, the other is used. Requires the columns added by `build_seasonal_slots`.
    """
    blend = PREVIOUS_PERIOD_SHARE * F.col(f"_ago_{gap.value}") + LINEAR_SHARE * linear(
        gap
    )
    return F.coalesce(blend, previous_period(gap))


def with_profile_mean(slots: DataFrame, grid: Grid, value_col: str) -> DataFrame:
    """Add a `_profile` struct to tiled rows with the observed `mean` for the UTC hour of the week and its `basis`.

    The basis is `cell` if that hour has enough observations. Otherwise it falls back to `series` (the overall
    series mean), then to `zero`.
    """
    keys = ["_series"]
    hour_of_week = F.pmod(period_number("ts", HOUR), F.lit(WEEK // HOUR))
    observed = grid.slots().withColumn("_cell", hour_of_week)
    hourly_stats = summarize(
        observed, [*keys, "_cell"], _samples=F.count(value_col), _total=F.sum(value_col)
    )
    mean_entry = F.when(
        F.col("_samples") >= MIN_PROFILE_SAMPLES,
        F.struct("_cell", F.try_divide("_total", "_samples")),
    )
    series_mean = F.try_divide(F.sum("_total"), F.sum("_samples"))
    profiles = summarize(
        hourly_stats,
        keys,
        _means=F.map_from_entries(F.collect_list(mean_entry)),
        _overall=series_mean,
    )
    hourly_mean = F.try_element_at("_means", hour_of_week)
    profile = (
        F.when(hourly_mean.isNotNull(), record(mean=hourly_mean, basis=F.lit("cell")))
        .when(F.isnotnull("_overall"), record(mean="_overall", basis=F.lit("series")))
        .otherwise(record(mean=F.lit(0.0), basis=F.lit("zero")))
    )
    return (
        grid.beside_tiles(slots, profiles)
        .withColumn("_profile", profile)
        .drop("_means", "_overall")
    )
