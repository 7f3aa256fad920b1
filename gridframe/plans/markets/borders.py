"""Reports on cross-border trade in power and gas."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridframe.analytics import borders, capacity
from gridframe.analytics.areas import explode_border_directions
from gridframe.defaults import AS_OF
from gridframe.feeds import gas, packages
from gridframe.functions.times import DAY, HOUR
from gridframe.plans.markets.tables import Market
from gridframe.session import materialize
from gridframe.sources.landed import filter_valid_lines
from gridframe.sources.tables import Sources


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each area's physical imports and exports per quarter-hour."""
    return borders.trade_balance(Market(spark, data_dir).flows())


def net_position_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's net physical position against every foreign country."""
    market = Market(spark, data_dir)
    return borders.net_position_by_country(market.flows(), market.regions())


def capacity_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the physical utilisation of each area's day-ahead import and export capacity."""
    return borders.capacity_utilisation(Market(spark, data_dir).border_rows())


def neighbour_price_curves(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each area's prices with its neighbours' prices and compute the spread per slot."""
    market = Market(spark, data_dir, as_of)
    return borders.compute_neighbour_spreads(market.slots(), market.neighbours())


def neighbour_spreads(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise price spreads between neighbouring areas and how often both prices are negative."""
    return borders.neighbour_spreads(
        neighbour_price_curves(spark, data_dir, as_of=as_of)
    )


def border_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise day-ahead transfer capacity, flow and price spread per border and direction."""
    market = Market(spark, data_dir)
    return borders.border_summary(market.border_rows(), market.slots())


def border_day_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    day_a: date = date(2024, 10, 26),
    day_b: date = date(2024, 10, 27),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rank each area's metered borders by the change in net exports between two market days."""
    market = Market(spark, data_dir, as_of)
    raw_flows = market.lines("border_series", "flow").dropna(subset=["ts"])
    metered_pairs = (
        explode_border_directions(raw_flows).select(*borders.AREA_PAIR_KEY).distinct()
    )
    return borders.border_day_delta(
        market.flows(),
        market.neighbours().join(metered_pairs, list(borders.AREA_PAIR_KEY)),
        day_a,
        day_b,
    )


def borders_during_negative_prices(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report flows and capacities on each of an area's borders while that area's price is negative."""
    market = Market(spark, data_dir, as_of).near_negative_prices()
    return borders.borders_during_negative_prices(
        market.border_rows(), market.slots(), market.neighbours()
    )


def export_window(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    contract: str = "Day-ahead",
) -> DataFrame:
    """Return the latest price spread to each neighbour and the transfer capacity for the next 24 hours."""
    market = Market(spark, data_dir, as_of)
    neighbour_pairs = market.neighbours(lookback=30 * DAY)
    return borders.export_window(
        market.price_rows(), market.border_rows(), neighbour_pairs, as_of, contract
    )


def allocation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare allocated with requested transfer capacity per border, contract and time."""
    return capacity.allocation_ratio(
        packages.read_capacity_allocations(
            Sources(spark, data_dir).landed("capacity_use")
        )
    )


def _read_current_gas_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = materialize(
        filter_valid_lines(gas.read_flows(Sources(spark, data_dir).landed("gas_flows")))
    )
    return gas.get_flow_request_windows(records).match(
        records, "period_from", "left_anti"
    )


def gas_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily gas flow, allocation and firm capacity per point, with totals per operator."""
    return capacity.summarize_gas_flows(_read_current_gas_records(spark, data_dir))


def gas_entry_flows(
    spark: SparkSession, data_dir: str, *, step: timedelta = HOUR
) -> DataFrame:
    """Aggregate the physical gas flow into each country's grids per `step` interval."""
    return capacity.aggregate_gas_entry_flows(
        _read_current_gas_records(spark, data_dir), step
    )
