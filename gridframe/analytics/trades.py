"""Comparison of intraday trades with the day-ahead price of their delivery period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.prices import day_ahead
from gridframe.functions.market import SLOT, SLOT_HOURS, resolution_hours
from gridframe.functions.numbers import floor_div
from gridframe.functions.times import HOUR, local_date, micros, shift_time
from gridframe.operators.aggregates import sum_where, summarize, sum_where_or_zero
from gridframe.operators.joins import interval_join
from gridframe.operators.ranking import first_per_key


def deduplicate_trades(trade_sides: DataFrame) -> DataFrame:
    """Return one row per trade and area, considering only rows with a price and a positive volume.

    Most trades are listed twice, once as a buy and once as a sell.
    """
    valid_sides = trade_sides.where(F.isnotnull("price") & (F.col("volume") > 0))
    return first_per_key(valid_sides, ["trade_id", "area"], ["side", "order_id"])


def compute_trade_premiums(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute trade totals and the premium over day-ahead per area, delivery market day and lead time in whole hours.

    Trades are pre-aggregated by delivery start and lead time to avoid a range join on individual trades.
    """
    lead_hours = floor_div(
        F.unix_micros("delivery_start") - F.unix_micros("executed_at"), micros(HOUR)
    )
    totals = {
        "trades": F.count("*"),
        "volume": F.sum("volume"),
        "turnover": F.sum(F.col("price") * F.col("volume")),
    }
    delivery_totals = summarize(
        trades, ["area", "delivery_start", lead_hours.alias("lead_hours")], **totals
    )

    period_end = shift_time("ts", SLOT, (resolution_hours() / SLOT_HOURS).cast("int"))
    price_periods = day_ahead(prices).select(
        "area", F.col("ts").alias("start"), period_end.alias("end"), "price"
    )
    joined = interval_join(
        delivery_totals,
        price_periods,
        ["area"],
        "left",
        time="delivery_start",
        bucket=HOUR,
    )
    is_matched = F.isnotnull("day_ahead")
    excess_turnover = F.sum(F.col("turnover") - F.col("volume") * F.col("day_ahead"))
    return summarize(
        summarize(joined, delivery_totals.columns, day_ahead=F.avg("price")),
        ["area", local_date("delivery_start").alias("delivery_day"), "lead_hours"],
        trades=F.sum("trades"),
        volume=F.sum("volume"),
        weighted_price=F.sum("turnover") / F.sum("volume"),
        matched_volume=sum_where_or_zero(is_matched, "volume"),
        premium=F.try_divide(excess_turnover, sum_where(is_matched, "volume")),
    )
