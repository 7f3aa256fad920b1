"""Cross-border flows, transfer capacities and price spreads.

Sign conventions: *net export* is exports minus imports, and *net position* is imports minus exports.
A *spread* is the area's price minus its neighbour's.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.areas import (
    explode_border_directions,
    is_export,
    with_country_code,
)
from gridframe.analytics.prices import day_ahead, is_negative, month_start
from gridframe.functions.market import SLOT, slot_hours
from gridframe.functions.numbers import or_zero, percent, round_for_sorting
from gridframe.functions.times import DAY, day_start, floor_time
from gridframe.operators.aggregates import (
    category_totals,
    mean_where,
    resample,
    sum_where,
    summarize,
    sum_where_or_zero,
)
from gridframe.operators.joins import Lookup
from gridframe.operators.ranking import latest_per_key, add_row_numbers

BORDER_KEY = ("out_area", "in_area")
AREA_PAIR_KEY = ("area", "neighbour")


def is_flow() -> Column:
    """Return whether a border row is a physical flow."""
    return F.col("feed") == "flow"


def is_capacity(contract: str = "Day-ahead") -> Column:
    """Return whether a border row is a transfer capacity for `contract` between two different areas."""
    return (
        (F.col("feed") == "capacity")
        & (F.col("contract") == contract)
        & (F.col("out_area") != F.col("in_area"))
    )


def trade_balance(flows: DataFrame) -> DataFrame:
    """Compute imports, exports, net export and net position per area and slot.

    A flow from an area to itself counts as both an import and an export.
    """
    total_aggs = {
        "import_mw": sum_where_or_zero(~is_export(), "mw"),
        "export_mw": sum_where_or_zero(is_export(), "mw"),
    }
    imports = F.col("import_mw")
    exports = F.col("export_mw")
    balance = category_totals(
        explode_border_directions(flows), ["area"], SLOT, **total_aggs
    )
    return balance.withColumns(
        {"net_export_mw": exports - imports, "net_position_mw": imports - exports}
    )


def net_position_by_country(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute mean inflow minus mean outflow per area, foreign country and slot, averaging over a country's zones."""
    flows = flows.where(F.isnotnull("mw"))
    for side in ("out", "in"):
        flows = with_country_code(flows, regions, f"{side}_area", f"{side}_country")
        flows = flows.withColumn(
            f"{side}_country", F.coalesce(f"{side}_country", f"{side}_area")
        )
    international_flows = explode_border_directions(
        flows.where(F.col("out_country") != F.col("in_country"))
    )
    country = (
        F.when(is_export(), F.col("in_country"))
        .otherwise(F.col("out_country"))
        .alias("country")
    )
    net_position = or_zero(mean_where(~is_export(), "mw")) - or_zero(
        mean_where(is_export(), "mw")
    )
    return resample(
        international_flows, ["area", country], SLOT, net_position_mw=net_position
    )


def capacity_utilisation(border_rows: DataFrame) -> DataFrame:
    """Compute total flow as a percentage of total day-ahead capacity per area, direction and slot."""
    totals = resample(
        explode_border_directions(border_rows.where(is_flow() | is_capacity())),
        ["area", "direction"],
        SLOT,
        capacity_mw=sum_where_or_zero(~is_flow(), "mw"),
        flow_mw=sum_where_or_zero(is_flow(), "mw"),
    )
    return totals.where(F.col("capacity_mw") != 0).withColumn(
        "utilisation_pct", percent("flow_mw", "capacity_mw")
    )


def _select_area_prices(
    prices: DataFrame, area_alias: str, price_alias: str
) -> DataFrame:
    return prices.select(
        F.col("area").alias(area_alias), "ts", F.col("price").alias(price_alias)
    )


def compute_neighbour_spreads(slot_prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return both prices and their `spread` for each neighbour pair and each slot where both areas have a price."""
    home_prices = Lookup(pairs, ["area"]).join(
        _select_area_prices(slot_prices, "area", "home_price")
    )
    joined = home_prices.join(
        _select_area_prices(slot_prices, "neighbour", "neighbour_price"),
        ["neighbour", "ts"],
    )
    spread = F.col("home_price") - F.col("neighbour_price")
    return joined.select(
        *AREA_PAIR_KEY, "ts", "home_price", "neighbour_price", spread.alias("spread")
    )


def neighbour_spreads(spreads: DataFrame) -> DataFrame:
    """Aggregate `compute_neighbour_spreads` output into spread statistics and negative-price hours per pair and month.

    Rows with a null month hold each pair's statistics across all months.
    """
    home_negative = is_negative("home_price")
    neighbour_negative = is_negative("neighbour_price")
    grouped = spreads.select("*", month_start()).groupingSets(
        [[*AREA_PAIR_KEY, "month_start"], AREA_PAIR_KEY], *AREA_PAIR_KEY, "month_start"
    )
    return grouped.agg(
        slot_hours().alias("matched_hours"),
        slot_hours(home_negative).alias("home_negative_hours"),
        slot_hours(neighbour_negative).alias("neighbour_negative_hours"),
        slot_hours(home_negative & neighbour_negative).alias("joint_negative_hours"),
        F.avg("spread").alias("mean_spread"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        percent(
            F.count_if(home_negative & neighbour_negative), F.count_if(home_negative)
        ).alias("joint_pct"),
        mean_where(home_negative, "spread").alias("mean_spread_home_negative"),
    )


def border_summary(border_rows: DataFrame, slot_prices: DataFrame) -> DataFrame:
    """Summarize day-ahead capacity per border and direction, with the mean flow and spread at matching timestamps."""
    capacities = border_rows.where(is_capacity()).select(
        *BORDER_KEY, "ts", F.col("mw").alias("capacity")
    )
    flows = border_rows.where(is_flow()).select(
        *BORDER_KEY, "ts", F.col("mw").alias("flow")
    )
    joined = (
        capacities.join(flows, [*BORDER_KEY, "ts"], "left")
        .join(
            _select_area_prices(slot_prices, "out_area", "out_price"),
            ["out_area", "ts"],
            "left",
        )
        .join(
            _select_area_prices(slot_prices, "in_area", "in_price"),
            ["in_area", "ts"],
            "left",
        )
    )
    aggs = {
        "mean_capacity_mw": F.avg("capacity"),
        "min_capacity_mw": F.min("capacity"),
        "mean_flow_mw": F.avg("flow"),
    }
    borders = summarize(
        joined, BORDER_KEY, **aggs, spread=F.avg(F.col("out_price") - F.col("in_price"))
    )
    spread = F.when(is_export(), F.col("spread")).otherwise(0 - F.col("spread"))
    return explode_border_directions(borders).select(
        *AREA_PAIR_KEY, "direction", *aggs, spread.alias("mean_spread")
    )


def border_day_delta(
    flows: DataFrame, pairs: DataFrame, day_a: date, day_b: date
) -> DataFrame:
    """Compare mean imports and exports of `pairs` on two market days, ranked per area by absolute net export change."""
    day_filters = {
        label: (F.col("ts") >= day_start(day)) & (F.col("ts") < day_start(day + DAY))
        for label, day in (("a", day_a), ("b", day_b))
    }
    # A direction with no values defaults to 0 if the border has any data for that day.
    mean_aggs = {
        f"{name}_{label}_mw": F.when(
            F.count_if(day_filter) > 0,
            or_zero(mean_where(day_filter & direction_filter, "mw")),
        )
        for name, direction_filter in (
            ("import", ~is_export()),
            ("export", is_export()),
        )
        for label, day_filter in day_filters.items()
    }
    day_flows = flows.where((day_filters["a"] | day_filters["b"]) & F.isnotnull("mw"))
    mean_flows = summarize(
        explode_border_directions(day_flows), AREA_PAIR_KEY, **mean_aggs
    )
    deltas = {
        f"{name}_delta_mw": F.col(f"{name}_b_mw") - F.col(f"{name}_a_mw")
        for name in ("import", "export")
    }
    deltas["net_delta_mw"] = deltas["export_delta_mw"] - deltas["import_delta_mw"]
    changes = pairs.join(mean_flows, list(AREA_PAIR_KEY), "left").withColumns(deltas)
    ranked = add_row_numbers(
        changes,
        [round_for_sorting(F.abs("net_delta_mw")).desc_nulls_last(), "neighbour"],
        ["area"],
    )
    return ranked.select(*AREA_PAIR_KEY, "position", *mean_aggs, *deltas)


def borders_during_negative_prices(
    border_rows: DataFrame, slot_prices: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute mean flow and day-ahead capacity per border and direction while the home area's price is negative.

    The means are equivalent to averaging over a many-to-many join of flows and capacities within each slot. To avoid
    that join, each value is weighted by the number of rows it would match.
    """
    is_slot_start = F.col("ts") == floor_time("ts", SLOT)
    feed_filters = {"flow": is_flow(), "capacity": ~is_flow()}
    partial_aggs = {}
    for feed, is_feed in feed_filters.items():
        weight = F.greatest(F.count_if(~is_feed), F.lit(1))
        partial_aggs[f"{feed}_sum"] = sum_where(is_feed, "mw") * weight
        partial_aggs[f"{feed}_count"] = F.count_if(is_feed & F.isnotnull("mw")) * weight
    border_slots = resample(
        border_rows.where(is_flow() | (is_capacity() & is_slot_start)),
        BORDER_KEY,
        SLOT,
        **partial_aggs,
    )
    negative_slots = explode_border_directions(border_slots).join(
        slot_prices.where(is_negative()), ["area", "ts"], "left_semi"
    )
    mean_aggs = {
        f"mean_{feed}_mw": F.try_divide(F.sum(f"{feed}_sum"), F.sum(f"{feed}_count"))
        for feed in feed_filters
    }
    return summarize(
        negative_slots,
        [*AREA_PAIR_KEY, "direction"],
        **mean_aggs,
        negative_hours=slot_hours(),
    ).join(pairs, list(AREA_PAIR_KEY))


def export_window(
    prices: DataFrame,
    border_rows: DataFrame,
    pairs: DataFrame,
    as_of: datetime,
    contract: str = "Day-ahead",
) -> DataFrame:
    """Compute the spread between neighbours' latest prices, and their mean capacities over the next 24 hours."""
    recent_prices = day_ahead(prices.where(F.col("ts") >= as_of - 3 * DAY))
    latest_prices = latest_per_key(recent_prices, ["area"], ["ts", "line_id"])
    upcoming_capacity = border_rows.where(
        is_capacity(contract) & (F.col("ts") > as_of) & (F.col("ts") <= as_of + DAY)
    )
    mean_aggs = {
        "export_capacity_mw": mean_where(is_export(), "mw"),
        "import_capacity_mw": mean_where(~is_export(), "mw"),
    }
    return (
        pairs.join(
            _select_area_prices(latest_prices, "area", "home_price").drop("ts"), "area"
        )
        .join(
            _select_area_prices(latest_prices, "neighbour", "neighbour_price").drop(
                "ts"
            ),
            "neighbour",
        )
        .withColumn("spread", F.col("home_price") - F.col("neighbour_price"))
        .join(
            summarize(
                explode_border_directions(upcoming_capacity), AREA_PAIR_KEY, **mean_aggs
            ),
            list(AREA_PAIR_KEY),
            "left",
        )
        .fillna(0.0, list(mean_aggs))
    )
