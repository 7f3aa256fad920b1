"""Jobs and reports on outages and the resulting asset availability."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics import assets, outages
from gridframe.defaults import AS_OF
from gridframe.feeds.registers import asset_overrides
from gridframe.functions.market import is_bidding_zone
from gridframe.operators.joins import Lookup
from gridframe.plans.markets.tables import Market
from gridframe.session import run_concurrently, materialize
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Table, Warehouse


def _read_registered_plants(sources: Sources) -> DataFrame:
    return assets.get_registered_plants(sources.deliveries("power_plants"))


def read_register(sources: Sources) -> DataFrame:
    """Build the asset register from manual overrides, production unit records and the plant register."""
    overrides = asset_overrides(sources.landed("asset_overrides"))
    return assets.build_asset_register(
        overrides,
        sources.deliveries("production_units"),
        _read_registered_plants(sources),
    )


def availability_table(store: Warehouse) -> Table:
    """Return the table of hourly availability per asset and layer."""
    return store.table("availability", outages.AVAILABILITY_KEY, by_hash="asset")


def refresh_availability(
    sources: Sources, store: Warehouse, notices: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute availability from outage notices for the 24 hours from `as_of`, then overwrite and return the table."""
    table = availability_table(store)
    active_segments = materialize(outages.active_outages(notices, as_of))
    table.replace(
        outages.compute_hourly_availability(
            active_segments, read_register(sources), as_of
        )
    )
    return table.read()


def active_outages(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve versioned outage notices to the outage segments that are still active."""
    active_segments = outages.active_outages(
        Sources(spark, data_dir).deliveries("outage_notices"), as_of
    )
    return active_segments.select(
        *outages.OUTAGE_SEGMENT_KEY,
        "version",
        "layer",
        "area",
        "available_mw",
        "reason",
        "updated_at"
    )


def asset_locations(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite `asset_locations` with the coordinates of each asset in the plant register and its child assets."""
    sources = Sources(spark, data_dir)
    asset_plants = assets.map_assets_to_plants(
        _read_registered_plants(sources), sources.deliveries("production_units")
    )
    locations = asset_plants.select("asset", "source_id", "lat", "lon", "inherited")
    return Warehouse(spark, warehouse).publish("asset_locations", locations)


def asset_reference(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve name, capacity, country and location for assets with active outages from four prioritised sources."""
    sources = Sources(spark, data_dir)
    active_segments = outages.active_outages(
        sources.deliveries("outage_notices"), as_of
    )
    return outages.get_outage_asset_attributes(
        active_segments, read_register(sources), sources.deliveries("map_regions")
    )


def availability_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Overwrite `availability` with each affected asset's available capacity over the next 24 hours.

    If the refresh fails, the previous table stays readable.
    """
    sources = Sources(spark, data_dir)
    return refresh_availability(
        sources,
        Warehouse(spark, warehouse),
        sources.deliveries("outage_notices"),
        as_of,
    )


def availability_map_points(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Overwrite `availability_map` with one point per plant, and one per country for assets without coordinates."""
    sources = Sources(spark, data_dir)
    inputs = outages.active_outages(
        sources.deliveries("outage_notices"), as_of
    ), read_register(sources)
    active_segments, register = run_concurrently(
        spark, [lambda df=df: materialize(df) for df in inputs]
    )
    asset_attributes = outages.get_outage_asset_attributes(
        active_segments, register, sources.deliveries("map_regions")
    )
    points = outages.availability_map(
        outages.compute_hourly_availability(active_segments, register, as_of),
        asset_attributes,
        _read_registered_plants(sources),
    )
    return Warehouse(spark, warehouse).publish("availability_map", points)


def outages_during_negative_prices(
    spark: SparkSession, data_dir: str, *, k: int = 25, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank outage technologies and reasons per area during negative prices, across all notice versions and statuses."""
    market = Market(spark, data_dir, as_of)
    main_type_lookup = Lookup(
        market.main_types().withColumn("is_main_type", F.lit(True)),
        ["area", "area_type"],
    )
    notices = main_type_lookup.join(
        market.sources.deliveries("outage_notices"), "left", spread_by=["line_id"]
    )
    notices = notices.where(is_bidding_zone() | F.col("is_main_type")).dropDuplicates(
        ["line_id"]
    )
    return outages.outages_during_negative_prices(
        notices, market.near_negative_prices().slots(), k
    )
