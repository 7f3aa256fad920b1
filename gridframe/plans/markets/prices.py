"""Reports on day-ahead prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridframe.analytics import prices, trades
from gridframe.feeds import exchange
from gridframe.plans.markets.tables import Market
from gridframe.sources.landed import filter_valid_lines


def _negative_price_slots(market: Market, whole_periods: bool) -> DataFrame:
    return (
        prices.slot_prices(market.price_rows(), True)
        if whole_periods
        else market.near_negative_prices().slots()
    )


def negative_price_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    whole_periods: bool = False
) -> DataFrame:
    """Summarise the duration and magnitude of negative prices per bidding zone, overall or for one market day.

    In all reports that count hours, `whole_periods` counts an hourly price as a full hour instead of a quarter-hour.
    """
    price_rows = prices.filter_market_day(Market(spark, data_dir).price_rows(), day)
    return prices.summarize_negative_prices(
        prices.slot_prices(price_rows, whole_periods)
    )


def negative_price_profile(
    spark: SparkSession, data_dir: str, *, whole_periods: bool = False
) -> DataFrame:
    """Profile the occurrence of negative prices by month, hour of day and weekday."""
    return prices.negative_price_profile(
        _negative_price_slots(Market(spark, data_dir), whole_periods)
    )


def negative_price_matrix(
    spark: SparkSession, data_dir: str, *, whole_periods: bool = False
) -> DataFrame:
    """Cross-tabulate negative price hours by month of the year and hour of the day."""
    return prices.negative_price_matrix(
        _negative_price_slots(Market(spark, data_dir), whole_periods)
    )


def price_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: Sequence[float] = prices.PRICE_BIN_EDGES,
    whole_periods: bool = False
) -> DataFrame:
    """Count each area's hours in ordered price bands."""
    return prices.price_bands(
        prices.slot_prices(Market(spark, data_dir).price_rows(), whole_periods), edges
    )


def price_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = prices.QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate monthly price quantiles per area and across all areas."""
    return prices.compute_monthly_price_quantiles(
        Market(spark, data_dir).slots(), percents
    )


def price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day-ahead and intraday products from the bulk feed and the exchange by month."""
    market = Market(spark, data_dir)
    auction_days = filter_valid_lines(
        exchange.read_auction_days(market.sources.landed("exchange_auction"))
    )
    auctions = exchange.auction_quarters(auction_days)
    return prices.summarize_products_by_month(
        prices.union_product_prices(market.price_rows(), auctions)
    )


def intraday_trade_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday trade volume and the premium over the day-ahead price by lead time to delivery."""
    market = Market(spark, data_dir)
    trade_sides = exchange.winning_trades(
        filter_valid_lines(
            exchange.read_trades(market.sources.landed("exchange_trades"))
        )
    )
    return trades.compute_trade_premiums(
        trades.deduplicate_trades(trade_sides), market.price_rows()
    )
