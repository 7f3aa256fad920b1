"""Weather forecasts and reanalysis grids, prepared for joining with market data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.prices import day_ahead
from gridframe.functions.market import SOLAR, WIND, is_technology
from gridframe.functions.numbers import clip, nan_to_null, or_zero
from gridframe.functions.times import DAY, HOUR, period_of_day
from gridframe.functions.weather import (
    WEATHER_INDEX_COLUMNS,
    WEATHER_MEASURES,
    kelvin_to_celsius,
    weather_indices,
    weather_label,
)
from gridframe.operators.aggregates import resample, sum_where, summarize, weighted_mean
from gridframe.operators.joins import Lookup, align_series
from gridframe.operators.ranking import (
    latest_per_timestamp,
    latest_per_key,
    nearest_in_time,
)
from gridframe.operators.reshape import select_series
from gridframe.operators.sequences import (
    preceding_max,
    known,
    time_bucket_id,
    with_running_aggregates,
)
from gridframe.session import materialize

VINTAGE_KEY = ("location_id", "model", "retrieved_at", "ts")
VALID_TIME_KEY = ("location_id", "ts")
VINTAGE_ORDER = ("retrieved_at", "line_id")

CELL_KEY = ("lat", "lon")
GRID_VARIABLES = (
    "temp_k",
    "wind_u_ms",
    "wind_v_ms",
    "radiation_acc_jm2",
    "precipitation_m",
)
GRID_FEATURES = ("temp_k", "wind_speed_ms", "radiation_jm2", "precipitation_m")


def build_forecast_vintages(forecast_lines: DataFrame) -> DataFrame:
    """Deduplicate forecasts within each retrieval and add energy indices and a readable weather label."""
    vintages = latest_per_key(forecast_lines, VINTAGE_KEY, ["line_id"])
    return vintages.withColumns(
        {**weather_indices(), "weather_label": weather_label(F.col("weather_code"))}
    )


def get_latest_location_settings(forecast_lines: DataFrame) -> DataFrame:
    """Return each location's settings from its latest retrieval."""
    latest = latest_per_key(forecast_lines, ["location_id"], VINTAGE_ORDER)
    return latest.select("location_id", "site.*", *VINTAGE_ORDER)


def get_latest_forecasts(forecast_lines: DataFrame) -> DataFrame:
    """Return the latest vintage per location and valid time.

    A row is kept only if the location was enabled and had a `country_code` in that vintage.
    """
    latest = latest_per_timestamp(
        forecast_lines, ["location_id"], VINTAGE_ORDER
    ).select("*", "site.country_code")
    return latest.where(F.col("site.enabled") & F.isnotnull("country_code"))


def country_weather(forecast_lines: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute weighted means of the latest forecasts per country and valid time.

    Indices are nonlinear, so they are computed before aggregation. A missing value is treated as zero unless
    `skip_nulls` is set, which excludes both the value and its weight.
    """
    weight = or_zero(nan_to_null("site.weight"))
    return summarize(
        get_latest_forecasts(forecast_lines).withColumns(
            {**weather_indices(), "weight": weight}
        ),
        ["country_code", "ts"],
        locations=F.count("*"),
        retrieved_at=F.max("retrieved_at"),
        **{
            name: weighted_mean(name, "weight", skip_nulls)
            for name in (*WEATHER_MEASURES, *WEATHER_INDEX_COLUMNS)
        },
    )


def weather_snapshot(forecast_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Return each location's temperature nearest to `as_of` and at a map timestamp shared across its country."""
    location_keys = ["country_code", "location_id"]
    temperatures = materialize(
        get_latest_forecasts(forecast_lines).select(
            *location_keys, "ts", "temperature_c"
        )
    )
    nearest = nearest_in_time(temperatures, location_keys, as_of).toDF(
        *location_keys, "nearest_ts", "nearest_temperature_c"
    )
    map_time = F.coalesce(
        F.min(F.when(F.col("ts") >= as_of - HOUR, F.col("ts"))), F.max("ts")
    )
    map_time_lookup = Lookup(
        summarize(temperatures, ["country_code"], map_ts=map_time), ["country_code"]
    )
    map_temperatures = map_time_lookup.join(temperatures).where(
        F.col("ts") == F.col("map_ts")
    )
    map_temperatures = map_temperatures.select(
        *location_keys, F.col("temperature_c").alias("map_temperature_c")
    )
    return map_time_lookup.join(nearest, spread_by=["location_id"]).join(
        map_temperatures, location_keys, "left"
    )


def energy_weather_outlook(
    weather: DataFrame,
    areas: DataFrame,
    load: DataFrame,
    forecasts: DataFrame,
    prices: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Join the next 24 hours of country weather with each area's load, wind and solar forecasts and day-ahead price.

    `areas` maps each area to its `country_code`; `load` and `forecasts` must contain one area type per area.
    """

    def filter_to_horizon(df: DataFrame) -> DataFrame:
        return select_series(df, start=as_of, end=as_of + DAY)

    spine = (
        Lookup(areas.select("area", "country_code"), ["country_code"])
        .join(filter_to_horizon(weather))
        .select(
            "area",
            "ts",
            "temperature_c",
            "wind_80m_ms",
            "radiation_wm2",
            "precipitation_mm",
            (100 * F.col("renewables_index")).alias("renewables_pct"),
        )
    )
    join_keys = ["area", "ts"]
    wind, solar = (
        sum_where(is_technology(*technologies), "current_mw")
        for technologies in (WIND, [SOLAR])
    )
    market_series = [
        summarize(filter_to_horizon(load), join_keys, load_mw=F.avg("load_mw")),
        summarize(
            filter_to_horizon(forecasts), join_keys, wind_mw=wind, solar_mw=solar
        ),
        summarize(
            day_ahead(filter_to_horizon(prices)), join_keys, price=F.avg("price")
        ),
    ]
    return align_series(spine, market_series, join_keys)


def summarize_outlook(outlook: DataFrame) -> DataFrame:
    """Compute each area's mean temperature and price; peak wind, radiation and renewables; and total precipitation."""
    return summarize(
        outlook,
        ["area"],
        mean_temperature_c=F.avg("temperature_c"),
        mean_price=F.avg("price"),
        peak_wind_80m_ms=F.max("wind_80m_ms"),
        peak_radiation_wm2=F.max("radiation_wm2"),
        peak_renewables_pct=F.max("renewables_pct"),
        total_precipitation_mm=F.sum("precipitation_mm"),
    )


def get_latest_complete_cells(grid_lines: DataFrame) -> DataFrame:
    """Return the latest complete record for each grid cell and hour.

    Coordinates are rounded to remove single-precision floating-point noise.
    """
    complete = grid_lines.dropna(subset=[*CELL_KEY, *GRID_VARIABLES]).withColumns(
        {axis: F.round(axis, 2) for axis in CELL_KEY}
    )
    return latest_per_key(complete, ["ts", *CELL_KEY], ["line_id"]).drop("line_id")


def build_reanalysis_features(cells: DataFrame) -> DataFrame:
    """Derive wind speed and the radiation received since each cell's previous row.

    `cells` is the output of `get_latest_complete_cells` and is scanned twice. Source radiation is cumulative
    within each day, so the increment at midnight is set to zero.
    """
    previous = preceding_max(known("ts", "radiation_acc_jm2"))
    with_previous = with_running_aggregates(
        cells, CELL_KEY, "ts", time_bucket_id(), previous=previous
    )
    radiation_delta = clip(F.col("radiation_acc_jm2") - F.col("previous.value"), 0)
    features = {
        "wind_speed_ms": F.hypot("wind_u_ms", "wind_v_ms"),
        "radiation_jm2": or_zero(F.when(period_of_day("ts") != 0, radiation_delta)),
    }
    return with_previous.withColumns(features).select(*CELL_KEY, "ts", *GRID_FEATURES)


def compute_temperature_stats(hourly_weather: DataFrame, step: timedelta) -> DataFrame:
    """Compute the mean, minimum and maximum hourly temperature per region and period, in degrees Celsius."""
    temp_c = kelvin_to_celsius(F.col("temp_k"))
    statistics = {
        "mean_c": F.avg(temp_c),
        "min_c": F.min(temp_c),
        "max_c": F.max(temp_c),
    }
    return resample(
        hourly_weather, ["region_id"], step, hours=F.count("*"), **statistics
    )
