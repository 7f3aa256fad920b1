"""Time series specs and helpers for gap filling the market tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.gapfill import FillSettings, SeriesSpec, was_filled
from gridframe.gapfill.filling import CREATED_ROW
from gridframe.gapfill.runs import GapfillFeed
from gridframe.sources.tables import SERIES_KEYS

LINEAR_FILL_SETTINGS = FillSettings(method="linear")

LOAD_SPEC = SeriesSpec(("resolution", "area", "area_type"), ("load_mw",))
PRICE_SPEC = SeriesSpec(SERIES_KEYS["area_prices"], ("price",))
GENERATION_SPEC = SeriesSpec(SERIES_KEYS["area_generation"], ("output_mw",))

# Specs covering every value column of each table, used for full-table runs.
TABLE_SPECS = {
    "area_load": SeriesSpec(SERIES_KEYS["area_load"], ("load_mw",)),
    "area_prices": SeriesSpec(
        SERIES_KEYS["area_prices"], ("price",), attributes=("area_type", "currency")
    ),
    "area_generation": SeriesSpec(
        SERIES_KEYS["area_generation"], ("output_mw", "consumption_mw")
    ),
    "renewable_forecasts": SeriesSpec(
        SERIES_KEYS["renewable_forecasts"],
        ("day_ahead_mw", "intraday_mw", "current_mw"),
    ),
    "border_series": SeriesSpec(SERIES_KEYS["border_series"], ("mw",)),
}

ACTUAL_LOAD = "actual_load"


def select_load_feed(load_df: DataFrame, feed: str) -> DataFrame:
    """Filter the load table to a single feed."""
    return load_df.where(F.col("feed") == feed).select(*LOAD_SPEC.columns, "updated_at")


def actual_load_feed(
    actual_load: DataFrame, revised_by: tuple[str, ...] = ()
) -> GapfillFeed:
    """Build the gap-fill feed for actual load. Load is smooth, so linear interpolation works well."""
    load_df = actual_load.select(
        *dict.fromkeys([*LOAD_SPEC.columns, "updated_at", *revised_by])
    )
    return GapfillFeed(
        ACTUAL_LOAD,
        "area_load",
        load_df,
        replace(LOAD_SPEC, revised_by=revised_by),
        LINEAR_FILL_SETTINGS,
    )


def with_fill_flags(filled_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the gap-filled load columns, the `created_row` and `filled` provenance flags, and any `extra_cols`."""
    flags = F.col(CREATED_ROW).alias("created_row"), was_filled("load_mw").alias(
        "filled"
    )
    return filled_df.select(*LOAD_SPEC.columns, *flags, *extra_cols)
