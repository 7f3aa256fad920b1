"""Jobs that load weather and climate files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.feeds import climate
from gridframe.operators.ranking import mark_latest
from gridframe.operators.reshape import union_all
from gridframe.plans.ingest.steps import intake, intake_new, publish_coverage
from gridframe.session import run_concurrently, meanwhile
from gridframe.sources.landed import filter_valid_lines
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse


def weather_api_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load API responses containing parallel arrays into `weather_api_forecasts`, keeping every forecast vintage.

    `is_latest` flags the most recent forecast for the latest target hour, per location and variable.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("weather_api_forecasts", climate.FORECAST_KEY, by_time="ts")
    with intake_new(
        sources, store, "weather_api", climate.read_forecast_arrays
    ) as parsed:
        table.upsert(climate.explode_forecast_values(filter_valid_lines(parsed)))
    forecasts = table.read()
    series_keys = ["location_id", "variable"]
    with meanwhile(
        spark, lambda: publish_coverage(store, "weather_api", table, series_keys, "ts")
    ):
        return mark_latest(forecasts, series_keys, ["ts", "fetched_at", "file_id"])


def climate_means_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load wide monthly regional means into the long table `climate_means`, keeping missing values."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("climate_means", climate.CLIMATE_KEY)
    with intake_new(
        sources, store, "climate_means", climate.read_climate_months
    ) as parsed:
        table.upsert(climate.climate_means(parsed))
        publish_coverage(
            store, "climate", table, ["variable", "region"], "period_start"
        )
    return table.read().drop("fetched_at")


def capacity_factor_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Unpivot wide hourly capacity factor files by country, overwriting one table per technology."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    with intake(
        store,
        "capacity_factors",
        climate.read_hourly_capacity_factors(sources.landed("capacity_factors")),
    ) as parsed:
        factors = climate.capacity_factors(filter_valid_lines(parsed))

        def publish_factors(technology: str) -> DataFrame:
            return store.publish(
                f"capacity_factors/{technology}",
                factors.where(F.col("technology") == technology),
            )

        return union_all(
            run_concurrently(
                spark,
                [
                    partial(publish_factors, name)
                    for name in climate.FACTOR_TECHNOLOGIES
                ],
            )
        )
