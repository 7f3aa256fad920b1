"""Day-ahead price analytics, including the duration, magnitude and timing of negative prices.

Prices are analysed in 15-minute *slots*. Each priced slot counts as 15 minutes regardless of the source
resolution; by default, an hourly price is not forward-filled into the remaining slots of its hour.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import record, explode_structs
from gridframe.functions.market import (
    SLOT,
    SLOT_HOURS,
    is_bidding_zone,
    is_main_auction,
    price_product,
    resolution_hours,
    slot_hours,
)
from gridframe.functions.numbers import or_zero, percent
from gridframe.functions.times import (
    DAY,
    day_start,
    period_number,
    period_of_day,
    shift_time,
    utc_date,
    utc_month,
)
from gridframe.operators.aggregates import (
    aggregate_by_band,
    mean_where,
    resample,
    summarize,
)
from gridframe.operators.joins import null_safe_join
from gridframe.operators.reshape import select_series
from gridframe.operators.sequences import episodes

PRICE_BIN_EDGES = (-100, -50, 0, 25, 50)
QUANTILE_PERCENTS = (10, 25, 50, 75, 90)
# The relative rank error of the quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def is_negative(price_col: str = "price") -> Column:
    """Return whether the price is below zero."""
    return F.col(price_col) < 0


def month_start() -> Column:
    """Return the first day of each row's UTC month, for use as a grouping key."""
    return utc_month("ts").alias("month_start")


def filter_market_day(df: DataFrame, day: date | None) -> DataFrame:
    """Filter to one market day, or return all rows if `day` is None."""
    if day is None:
        return df
    return select_series(
        df, start=day_start(day), end=day_start(day + DAY), include_end=False
    )


def day_ahead(prices: DataFrame) -> DataFrame:
    """Filter to the main day-ahead auction in bidding zones."""
    return prices.where(is_bidding_zone() & is_main_auction())


def slot_prices(prices: DataFrame, whole_periods: bool = False) -> DataFrame:
    """Compute the mean day-ahead `price` per `area` and slot `ts`.

    By default, a price is assigned only to the first slot of its period, so an hourly price counts as 15 minutes.
    With `whole_periods`, it is repeated in every slot of its period.
    """
    df = day_ahead(prices).where(F.isnotnull("price"))
    if whole_periods:
        slot_offsets = F.sequence(
            F.lit(0), (resolution_hours() / SLOT_HOURS).cast("int") - 1
        )
        df = df.withColumn("_later", F.explode(slot_offsets)).withColumn(
            "ts", shift_time("ts", SLOT, F.col("_later"))
        )
    return resample(df, ["area"], SLOT, price=F.avg("price"))


def summarize_negative_prices(slots: DataFrame) -> DataFrame:
    """Compute priced and negative hours, minimum price, mean negative price and longest negative run per area."""
    totals = summarize(
        slots,
        ["area"],
        priced_hours=slot_hours(),
        negative_hours=slot_hours(is_negative()),
        negative_pct=percent(F.count_if(is_negative()), F.count("*")),
        min_price=F.min("price"),
        mean_negative_price=mean_where(is_negative(), "price"),
    )
    negative_runs = episodes(
        slots.where(is_negative()), ["area"], period_number("ts", SLOT)
    )
    longest_runs = summarize(
        negative_runs, ["area"], longest_block_hours=F.max("slots") * SLOT_HOURS
    )
    return null_safe_join(totals, longest_runs, ["area"], "left").withColumn(
        "longest_block_hours", or_zero("longest_block_hours")
    )


def negative_price_profile(slots: DataFrame) -> DataFrame:
    """Aggregate negative hours and prices per area by UTC month (yyyymm), hour of day and ISO weekday."""
    day = utc_date("ts")
    buckets = {
        "month": F.year(day) * 100 + F.month(day),
        "hour": period_of_day("ts"),
        "weekday": F.weekday(day) + 1,
    }
    dimensions = explode_structs(
        *[
            record(dimension=F.lit(name), bucket=bucket)
            for name, bucket in buckets.items()
        ]
    )
    return summarize(
        slots.where(is_negative()).select("area", "price", dimensions),
        ["area", "dimension", "bucket"],
        negative_hours=slot_hours(),
        mean_price=F.avg("price"),
        min_price=F.min("price"),
    )


def negative_price_matrix(slots: DataFrame) -> DataFrame:
    """Pivot negative hours per area and UTC month of year into hour-of-day columns `h00` to `h23`."""
    negative_slots = slots.where(is_negative()).withColumn("hour", period_of_day("ts"))
    hourly_aggs = {
        f"h{hour:02}": slot_hours(F.col("hour") == hour) for hour in range(24)
    }
    return summarize(
        negative_slots,
        ["area", F.month(utc_date("ts")).alias("month_of_year")],
        **hourly_aggs,
    )


def price_bands(
    slots: DataFrame, edges: Sequence[float] = PRICE_BIN_EDGES
) -> DataFrame:
    """Compute total hours and mean price per area and price band."""
    return aggregate_by_band(
        slots, ["area"], "price", edges, hours=slot_hours(), mean_price=F.avg("price")
    )


def explode_quantiles(
    df: DataFrame, quantiles_col: str, percents: Sequence[int]
) -> DataFrame:
    """Explode an array of quantiles into one row per quantile, labelled by `quantile_pct`."""
    structs = [
        record(quantile_pct=F.lit(pct), **{quantiles_col: F.get("_all", index)})
        for index, pct in enumerate(percents)
    ]
    return (
        df.withColumnRenamed(quantiles_col, "_all")
        .select("*", explode_structs(*structs))
        .drop("_all")
    )


def compute_monthly_price_quantiles(
    slots: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate monthly quantiles per area and overall (null `area`) using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        "price", [pct / 100 for pct in percents], SKETCH_ACCURACY
    )
    prices = slots.select("area", month_start(), "price")
    grouped = prices.groupingSets(
        [["area", "month_start"], ["month_start"]], "area", "month_start"
    )
    quantiles = explode_quantiles(
        grouped.agg(F.count("*").alias("slots"), approx_quantiles.alias("price")),
        "price",
        percents,
    )
    return quantiles.select("area", "month_start", "quantile_pct", "slots", "price")


def union_product_prices(prices: DataFrame, auction_slots: DataFrame) -> DataFrame:
    """Union day-ahead and intraday prices from the bulk feed and the exchange."""
    bulk = prices.where(is_bidding_zone()).select(
        "area",
        F.lit("bulk").alias("source"),
        price_product().alias("product"),
        "ts",
        "price",
    )
    exchange = auction_slots.where(F.col("metric") == "price")
    return bulk.union(
        exchange.select("area", F.lit("exchange"), "auction", "delivery_start", "value")
    )


def summarize_products_by_month(product_prices: DataFrame) -> DataFrame:
    """Compute the monthly interval count, time range, price statistics and negative hours of each product."""
    return summarize(
        product_prices,
        ["area", "source", "product", month_start()],
        intervals=F.count("*"),
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
        min_price=F.min("price"),
        mean_price=F.avg("price"),
        max_price=F.max("price"),
        negative_hours=slot_hours(is_negative()),
    )
