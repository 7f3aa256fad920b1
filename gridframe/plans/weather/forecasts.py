"""Weather forecasts per location and per country."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridframe.analytics import areas, weather
from gridframe.defaults import AS_OF
from gridframe.functions.times import MINUTE
from gridframe.functions.weather import WEATHER_INDEX_COLUMNS
from gridframe.plans.markets.tables import Market
from gridframe.session import meanwhile
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse


def weather_forecast_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert all forecast vintages with energy indices into `weather_forecasts`, and locations into `weather_locations`."""
    raw_forecasts = Sources(spark, data_dir).deliveries("weather_forecasts")
    store = Warehouse(spark, warehouse)
    location_table = store.table("weather_locations", ["location_id"])
    forecast_table = store.table(
        "weather_forecasts", weather.VINTAGE_KEY, by_time="retrieved_at"
    )
    with meanwhile(
        spark,
        lambda: location_table.upsert(
            weather.get_latest_location_settings(raw_forecasts),
            newer_by=weather.VINTAGE_ORDER,
        ),
    ):
        forecast_table.upsert(
            weather.build_forecast_vintages(raw_forecasts).drop("site"),
            newer_by=["line_id"],
        )
    return forecast_table.read().select(
        *weather.VINTAGE_KEY, *WEATHER_INDEX_COLUMNS, "weather_label"
    )


def country_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    skip_nulls: bool = False
) -> DataFrame:
    """Publish `country_weather`: hourly weighted averages per country of the latest forecasts for enabled locations."""
    country_forecasts = weather.country_weather(
        Sources(spark, data_dir).deliveries("weather_forecasts"), skip_nulls
    )
    return Warehouse(spark, warehouse).publish(
        "country_weather", country_forecasts, by_time="ts"
    )


def weather_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF + 40 * MINUTE
) -> DataFrame:
    """Return each location's forecast nearest to `as_of`, and its value at a country-wide map timestamp."""
    return weather.weather_snapshot(
        Sources(spark, data_dir).deliveries("weather_forecasts"), as_of
    )


def _build_outlook(market: Market) -> DataFrame:
    # No deduplication is needed: revisions cannot change which areas are listed, or their countries.
    raw_prices = market.sources.deliveries("area_prices")
    raw_load = market.lines("area_load", "actual")
    area_directory = areas.build_area_directory(
        raw_prices, raw_load, market.regions(), market.as_of
    )
    main_type_market = market.of_main_type()
    return weather.energy_weather_outlook(
        weather.country_weather(market.sources.deliveries("weather_forecasts")),
        area_directory,
        main_type_market.load("day_ahead"),
        main_type_market.renewable_forecasts(),
        market.price_rows(),
        market.as_of,
    )


def energy_weather_outlook(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Join the next 24 hours of country weather with each area's load, wind, solar and price.

    Publishes the hourly rows as `energy_weather_outlook` and each area's summary metrics as `energy_weather_summary`.
    """
    store = Warehouse(spark, warehouse)
    outlook = store.publish(
        "energy_weather_outlook", _build_outlook(Market(spark, data_dir, as_of))
    )
    store.table("energy_weather_summary").replace(weather.summarize_outlook(outlook))
    return outlook


def energy_weather_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise the next 24 hours per area: mean temperature and price; peak wind, solar and renewables; rainfall."""
    return weather.summarize_outlook(_build_outlook(Market(spark, data_dir, as_of)))
