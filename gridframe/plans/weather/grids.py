"""Reanalysis grid data per cell and averaged by region."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics.geography import map_cells_to_regions, compute_regional_means
from gridframe.analytics.weather import (
    GRID_FEATURES,
    GRID_VARIABLES,
    get_latest_complete_cells,
    build_reanalysis_features,
    compute_temperature_stats,
)
from gridframe.functions.times import DAY
from gridframe.operators.aggregates import summarize_columns
from gridframe.session import materialize
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse


def _read_complete_cells(sources: Sources) -> DataFrame:
    return materialize(get_latest_complete_cells(sources.deliveries("weather_grid")))


def reanalysis_grid_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish `reanalysis_grid`: complete cells with wind speed and hourly radiation amounts."""
    cells = build_reanalysis_features(_read_complete_cells(Sources(spark, data_dir)))
    return Warehouse(spark, warehouse).publish("reanalysis_grid", cells, by_time="ts")


def regional_weather(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish `regional_weather`: the cleaned grid averaged per map region and hour."""
    sources = Sources(spark, data_dir)
    cells = _read_complete_cells(sources)
    cell_regions = map_cells_to_regions(cells, sources.deliveries("map_regions"))
    regional_means = compute_regional_means(
        build_reanalysis_features(cells), cell_regions, GRID_FEATURES
    )
    return Warehouse(spark, warehouse).publish(
        "regional_weather", regional_means, by_time="ts"
    )


def country_temperature(
    spark: SparkSession, data_dir: str, *, step: timedelta = DAY
) -> DataFrame:
    """Return each country's mean, min and max hourly temperature (a gas demand driver), per day by default."""
    sources = Sources(spark, data_dir)
    countries = sources.deliveries("map_regions").where(F.col("region_level") == 0)
    cells = _read_complete_cells(sources)
    hourly_temperatures = compute_regional_means(
        cells, map_cells_to_regions(cells, countries), ["temp_k"]
    )
    return compute_temperature_stats(hourly_temperatures, step).withColumnRenamed(
        "region_id", "country_code"
    )


def grid_variable_stats(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish `grid_variable_stats`: the count and range of each variable's raw values."""
    raw_cells = (
        Sources(spark, data_dir).deliveries("weather_grid").dropDuplicates(["line_id"])
    )
    return Warehouse(spark, warehouse).publish(
        "grid_variable_stats", summarize_columns(raw_cells, GRID_VARIABLES)
    )
