"""Reports on load, generation and storage."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridframe.analytics import prices, system
from gridframe.defaults import AS_OF
from gridframe.functions.market import SLOT
from gridframe.plans.markets.tables import Market


def _read_balance_inputs(
    market: Market,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return slot prices, load, generation and flows, with one area type per area."""
    main_type_market = market.of_main_type()
    return (
        market.slots(),
        main_type_market.load(),
        main_type_market.generation(),
        market.flows(),
    )


def market_context(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each day-ahead price slot with load, renewables, storage and cross-border trade."""
    return system.market_context(*_read_balance_inputs(Market(spark, data_dir, as_of)))


def daily_market_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise prices, load, renewables and exports per area and market day."""
    return system.daily_market_summary(market_context(spark, data_dir, as_of=as_of))


def negative_price_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Measure how much of each area's consumption occurred at negative prices, overall or for one market day."""
    inputs = [
        prices.filter_market_day(df, day)
        for df in _read_balance_inputs(Market(spark, data_dir, as_of))
    ]
    return system.negative_price_exposure(system.market_context(*inputs))


def negative_price_drivers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise load, renewables, storage charging and exports during negative prices by month."""
    return system.negative_price_drivers(
        *_read_balance_inputs(Market(spark, data_dir, as_of).near_negative_prices())
    )


def negative_price_revenue(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Rank each area's technologies by their losses from generating at negative prices."""
    market = Market(spark, data_dir).near_negative_prices()
    return system.negative_price_revenue(market.generation(), market.slots(), k)


def residual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual load (load minus solar and wind), with and without net exports."""
    market = Market(spark, data_dir)
    return system.residual_load(market.load(), market.generation(), market.flows())


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample generation to mean hourly output per technology."""
    return system.generation_mix(
        Market(spark, data_dir).generation()
    ).withColumnRenamed("ts", "hour_start")


def storage_dispatch(
    spark: SparkSession, data_dir: str, *, step: timedelta = SLOT
) -> DataFrame:
    """Return pumped-hydro and battery discharge and charging as signed, labelled series in long format."""
    return system.storage_dispatch(Market(spark, data_dir).generation(), step)


def dispatch_by_price_band(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: Sequence[float] = system.DISPATCH_BIN_EDGES
) -> DataFrame:
    """Summarise hydro and storage dispatch by day-ahead price band."""
    market = Market(spark, data_dir)
    return system.dispatch_by_price_band(market.generation(), market.slots(), edges)


def renewable_forecast_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join wind and solar output with its day-ahead, intraday and current forecasts per slot."""
    market = Market(spark, data_dir)
    return system.join_forecasts_with_output(
        market.generation(), market.renewable_forecasts()
    )


def renewable_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias of the three wind and solar forecast horizons while prices are negative."""
    market = Market(spark, data_dir).near_negative_prices()
    return system.renewable_forecast_errors(
        market.generation(), market.renewable_forecasts(), market.slots()
    )


def load_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each area's published day-ahead load forecast against actual load, per day and overall."""
    return system.compute_load_forecast_accuracy(Market(spark, data_dir).load_rows())
