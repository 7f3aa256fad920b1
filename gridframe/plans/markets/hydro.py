"""Reports on hydro output and flexibility."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics import hydro
from gridframe.analytics.assets import get_registered_plants
from gridframe.analytics.system import AREA_TYPE_KEY
from gridframe.defaults import AS_OF
from gridframe.feeds import packages
from gridframe.functions.times import DAY, HOUR, floor_time
from gridframe.operators.aggregates import summarize, summarize_daily
from gridframe.operators.joins import Lookup
from gridframe.plans.markets.tables import Market


def hydro_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each area's latest hydro output, its share of generation and its utilisation of installed capacity."""
    market = Market(spark, data_dir, as_of)
    capacities = hydro.get_installed_hydro_capacity(
        packages.installed_capacity(market.sources.landed("installed_capacity"))
    )
    return hydro.hydro_snapshot(
        hydro.get_latest_hydro_output(market.of_hydro_type().generation(), as_of),
        capacities,
    )


def hydro_map(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each area's latest hydro output with the mean coordinates of its country's plants."""
    market = Market(spark, data_dir, as_of)
    plants = get_registered_plants(market.sources.deliveries("power_plants"))
    return hydro.hydro_map(
        hydro.get_latest_hydro_output(market.of_hydro_type().generation(), as_of),
        plants,
        market.regions(),
    )


def flexibility_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each hydro area's latest pumped-storage generation, pumping, residual load and price."""
    market = Market(spark, data_dir, as_of)
    generation = market.of_hydro_type().generation()
    load = market.of_main_type().load()
    return hydro.flexibility_snapshot(generation, load, market.price_rows(), as_of)


def hydro_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile hydro output and pumping by month of the year and by hour of the day."""
    return hydro.hydro_profile(Market(spark, data_dir).generation())


def _hydro_with_load(market: Market) -> DataFrame:
    num_partitions = market.tasks("area_generation", "area_load", "area_prices")
    return hydro.join_hydro_with_load(
        market.generation(), market.load(), market.price_rows(), num_partitions
    )


def hydro_load_curves(
    spark: SparkSession, data_dir: str, *, step: timedelta = HOUR
) -> DataFrame:
    """Average hydro output, pumping, load, residual load and price per `step` interval."""
    group_keys = [*AREA_TYPE_KEY, floor_time("ts", step).alias("ts")]
    aggregate = summarize if DAY % step else summarize_daily
    return aggregate(
        _hydro_with_load(Market(spark, data_dir)),
        group_keys,
        **hydro.market_mean_aggs()
    )


def hydro_market_summary(
    spark: SparkSession, data_dir: str, *, days: int = 21
) -> DataFrame:
    """Compare daily hydro output and pumping with load and prices over each area's most recent days."""
    market = Market(spark, data_dir)
    # Compute the start of each area's reporting window first, so older rows are filtered out before any shuffle.
    start_times = Lookup(
        hydro.get_summary_start_times(market.lines("area_load", "actual"), days),
        ["area"],
    )
    recent_market = market.narrowed(
        lambda df: start_times.join(df, "left_semi", also=F.col("ts") >= F.col("start"))
    )
    return hydro.hydro_market_summary(_hydro_with_load(recent_market), days)
