"""Read-only reports on price model inputs and forecast uncertainty."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridframe.analytics.weather import country_weather
from gridframe.defaults import AS_OF
from gridframe.feeds import market_apis
from gridframe.forecast import bands, features, inputs
from gridframe.forecast.settings import WARMUP_DAYS, ForecastSettings
from gridframe.functions.times import DAY, market_day
from gridframe.plans.markets.tables import Market
from gridframe.sources.landed import filter_valid_lines, last_lines
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import read_table

TOMORROW = market_day(AS_OF) + DAY
DEFAULT_SETTINGS = ForecastSettings()


def price_forecast_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    target_day: date = TOMORROW,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    lead_in_days: int = WARMUP_DAYS,
    weather_table: str | None = None,
) -> DataFrame:
    """Align prices, load and renewables forecasts, and weather on a 15-minute time grid per area.

    `weather_table` is a table published by `country_weather`; if omitted, country weather is recomputed.
    """
    market = Market(spark, data_dir)
    if weather_table:
        weather_by_country = read_table(spark, weather_table)
    else:
        weather_by_country = country_weather(
            market.sources.deliveries("weather_forecasts")
        )
    return inputs.build_forecast_inputs(
        inputs.aggregate_auction_prices(market.price_rows()),
        inputs.get_archive_covariates(
            market.load("day_ahead"), market.renewable_forecasts()
        ),
        inputs.map_weather_to_areas(
            weather_by_country,
            market.sources.deliveries("area_prices"),
            market.regions(),
        ),
        *settings.history(target_day, lead_in_days),
        area_count=market.area_count("area_prices", "area_load", "renewable_forecasts"),
    )


def price_forecast_features(
    spark: SparkSession,
    data_dir: str,
    *,
    target_day: date = TOMORROW,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the label and the lag, covariate and calendar features for the ridge model."""
    return features.with_price_features(
        price_forecast_inputs(spark, data_dir, target_day=target_day, settings=settings)
    )


def daily_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    target_day: date = TOMORROW,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reshape renewables and weather inputs into one vector per market day, indexed by local time, for daily models."""
    forecast_inputs = price_forecast_inputs(
        spark, data_dir, target_day=target_day, settings=settings
    )
    return features.build_daily_feature_matrix(
        forecast_inputs, ["solar_mw", "wind_mw", *inputs.WEATHER_INPUTS]
    )


def price_source_blend(
    spark: SparkSession,
    data_dir: str,
    *,
    target_day: date = TOMORROW,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Blend archived and API prices, using API data for history only once it covers the training window."""
    sources = Sources(spark, data_dir)
    responses = filter_valid_lines(
        market_apis.read_answers(
            sources.landed("market_api"), market_apis.PRICE_DATASETS
        )
    )
    api_prices = market_apis.build_response_intervals(responses)
    return inputs.blend_sources(
        sources.current("area_prices"), api_prices, target_day, settings
    )


def auction_spread_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    target_day: date = TOMORROW,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Derive forecast band offsets from recent price spreads between the main and early auctions."""
    return bands.compute_spread_quantiles(
        inputs.aggregate_auction_prices(Market(spark, data_dir).price_rows()),
        target_day,
        settings,
    )


def price_horizon_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum price per hour across a vendor's forecast vintages."""
    horizons = filter_valid_lines(
        market_apis.read_horizons(Sources(spark, data_dir).landed("price_horizons"))
    )
    return bands.compute_vintage_envelope(last_lines(horizons, market_apis.HORIZON_KEY))
