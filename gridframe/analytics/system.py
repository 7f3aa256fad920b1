"""Load, generation and storage metrics and their relationship to prices.

Each source is aggregated to one row per area and slot before it is joined, so the joins are one-to-one and
reuse the partitioning of the aggregates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.areas import explode_border_directions, is_export
from gridframe.analytics.borders import trade_balance
from gridframe.analytics.prices import is_negative, month_start
from gridframe.functions.market import (
    HYDRO,
    PUMPED_STORAGE,
    RENEWABLES,
    SLOT,
    SLOT_HOURS,
    SOLAR,
    WIND,
    WIND_OFFSHORE,
    WIND_ONSHORE,
    is_battery,
    is_storage,
    is_technology,
    resolution_hours,
    slot_hours,
)
from gridframe.functions.numbers import clip, or_zero, percent
from gridframe.functions.text import slug
from gridframe.functions.times import DAY, HOUR, floor_time, local_date
from gridframe.operators.aggregates import (
    aggregate_by_band,
    category_totals,
    mean_where,
    resample,
    sum_where,
    summarize,
    summarize_daily,
    sum_where_or_zero,
)
from gridframe.operators.joins import align_series
from gridframe.operators.ranking import top_k
from gridframe.operators.reshape import (
    collect_top_field_names,
    unpivot_metrics,
    union_all,
)

AREA_SLOT_KEY = ("area", "ts")
AREA_TYPE_KEY = ("area", "area_type")
DISPATCH_BIN_EDGES = (0, 25, 50, 100, 200)
FORECAST_HORIZONS = ("day_ahead", "intraday", "current")
# Loads within this tolerance of zero are excluded from the percentage error.
LOAD_EPSILON = 1e-12


def net_generation(generation: DataFrame) -> DataFrame:
    """Compute output minus consumption per row, treating nulls as 0, and add a column-safe technology name."""
    net_mw = or_zero("output_mw") - or_zero("consumption_mw")
    return generation.select(
        "ts",
        "resolution",
        *AREA_TYPE_KEY,
        "technology",
        slug("technology").alias("column_name"),
        net_mw.alias("net_mw"),
    )


def pivot_net_generation(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot net generation into `<technology>_mw` columns, collecting any beyond the column limit in `other_fields`."""
    names, has_overflow = collect_top_field_names(
        df.select(F.lit("net"), "column_name")
    ).get("net", ([], False))
    aggs = {
        f"{name}_mw": sum_where(F.col("column_name") == name, "net_mw")
        for name in names
    }
    if has_overflow:
        overflow_entry = F.when(
            ~F.col("column_name").isin(names), F.struct("column_name", "net_mw")
        )
        aggs["other_fields"] = F.sort_array(F.collect_list(overflow_entry))
    return summarize(df, keys, **aggs) if aggs else df.select(*keys)


def generation_mix(generation: DataFrame, step: timedelta = HOUR) -> DataFrame:
    """Compute the mean output and sample count per technology and period."""
    keys = [*AREA_TYPE_KEY, "technology", floor_time("ts", step).alias("ts")]
    aggregate = summarize if DAY % step else summarize_daily
    return aggregate(
        generation,
        keys,
        mean_output_mw=F.avg("output_mw"),
        samples=F.count("output_mw"),
    )


def storage_dispatch(generation: DataFrame, step: timedelta = SLOT) -> DataFrame:
    """Return pumped-hydro and battery dispatch as labelled series, with discharge positive and charge negative."""
    metrics = {}
    for storage_type, condition in (
        ("Pumped Storage", is_technology(PUMPED_STORAGE)),
        ("Battery", is_battery()),
    ):
        metrics[f"{storage_type} Discharge"] = mean_where(condition, "output_mw")
        metrics[f"{storage_type} Charge"] = 0 - mean_where(condition, "consumption_mw")
    means = resample(generation.where(is_storage()), AREA_TYPE_KEY, step, **metrics)
    return unpivot_metrics(
        means, [*AREA_TYPE_KEY, "ts"], {label: label for label in metrics}
    )


def _storage_measures() -> dict[str, tuple[Column, str]]:
    is_pumped_storage = is_technology(PUMPED_STORAGE)
    return {
        "pumped_discharge_mw": (is_pumped_storage, "output_mw"),
        "pumped_charge_mw": (is_pumped_storage, "consumption_mw"),
        "battery_discharge_mw": (is_battery(), "output_mw"),
        "battery_charge_mw": (is_battery(), "consumption_mw"),
    }


def dispatch_by_price_band(
    generation: DataFrame, slots: DataFrame, edges: Sequence[float] = DISPATCH_BIN_EDGES
) -> DataFrame:
    """Compute mean hydro output and storage dispatch per area and price band."""
    measures = {"hydro_mw": (is_technology(*HYDRO), "output_mw"), **_storage_measures()}
    flexible_generation = generation.where(is_technology(*HYDRO) | is_battery())
    dispatch = resample(
        flexible_generation,
        AREA_TYPE_KEY,
        SLOT,
        **{name: sum_where_or_zero(*measure) for name, measure in measures.items()},
    )
    means = {name: F.avg(name) for name in measures}
    return aggregate_by_band(
        dispatch.join(slots, list(AREA_SLOT_KEY)),
        AREA_TYPE_KEY,
        "price",
        edges,
        slots=F.count("*"),
        **means,
    )


def _resample_load(load: DataFrame, keys: Sequence[str]) -> DataFrame:
    return resample(
        load.where(F.isnotnull("load_mw")), keys, SLOT, load_mw=F.avg("load_mw")
    )


def residual_load(
    load: DataFrame, generation: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute load minus solar and wind per slot: unadjusted, floored at zero, and with net exports added."""
    technologies = {
        "solar_mw": SOLAR,
        "onshore_mw": WIND_ONSHORE,
        "offshore_mw": WIND_OFFSHORE,
    }
    totals = {
        name: sum_where_or_zero(is_technology(technology), "output_mw")
        for name, technology in technologies.items()
    }
    renewables = category_totals(
        generation.where(is_technology(*RENEWABLES)), AREA_TYPE_KEY, SLOT, **totals
    )
    residual = (
        F.col("load_mw")
        - F.col("solar_mw")
        - F.col("onshore_mw")
        - F.col("offshore_mw")
    )
    return (
        align_series(
            _resample_load(load, AREA_TYPE_KEY), [renewables], [*AREA_TYPE_KEY, "ts"]
        )
        .join(
            trade_balance(flows).select(*AREA_SLOT_KEY, "net_export_mw"),
            list(AREA_SLOT_KEY),
            "left",
        )
        .fillna(0.0, [*technologies, "net_export_mw"])
        .select(
            *AREA_TYPE_KEY,
            "ts",
            "load_mw",
            *technologies,
            residual.alias("residual_mw"),
            clip(residual, 0).alias("floored_mw"),
            (residual + F.col("net_export_mw")).alias("with_exports_mw"),
        )
    )


def market_context(
    slots: DataFrame, load: DataFrame, generation: DataFrame, flows: DataFrame
) -> DataFrame:
    """Join each price slot with load, renewables, storage and trade.

    `load` and `generation` must contain one area type per area. Within each column group (renewables, storage,
    trade), missing values default to 0, but the whole group is null if it has no source rows in the slot.
    """
    is_renewable = is_technology(*RENEWABLES)
    renewable_measures = {
        "solar_mw": (is_technology(SOLAR), "output_mw"),
        "wind_mw": (is_technology(*WIND), "output_mw"),
    }
    totals = {
        name: sum_where(in_group, or_zero(F.when(condition, F.col(value_col))))
        for in_group, measures in (
            (is_renewable, renewable_measures),
            (is_storage(), _storage_measures()),
        )
        for name, (condition, value_col) in measures.items()
    }
    supply = category_totals(
        generation.where(is_renewable | is_storage()), ["area"], SLOT, **totals
    )
    return align_series(
        slots,
        [_resample_load(load, ["area"]), supply, trade_balance(flows)],
        AREA_SLOT_KEY,
    ).select(
        *AREA_SLOT_KEY,
        local_date("ts").alias("local_day"),
        "price",
        "load_mw",
        *renewable_measures,
        (F.col("load_mw") - or_zero("wind_mw") - or_zero("solar_mw")).alias(
            "residual_mw"
        ),
        *_storage_measures(),
        "import_mw",
        "export_mw",
        "net_export_mw",
    )


def daily_market_summary(context: DataFrame) -> DataFrame:
    """Aggregate prices, load, renewables and exports from `market_context` per area and market day."""
    return summarize(
        context,
        ["area", "local_day"],
        priced_hours=slot_hours(),
        negative_hours=slot_hours(is_negative()),
        min_price=F.min("price"),
        mean_price=F.avg("price"),
        mean_load_mw=F.avg("load_mw"),
        mean_renewables_mw=F.avg(F.col("solar_mw") + F.col("wind_mw")),
        mean_residual_mw=F.avg("residual_mw"),
        mean_net_export_mw=F.avg("net_export_mw"),
    )


def negative_price_exposure(context: DataFrame) -> DataFrame:
    """Compute each area's energy consumption, share of total consumption and mean residual load at negative prices."""
    negative_price_load = sum_where_or_zero(is_negative(), "load_mw")
    return summarize(
        context,
        ["area"],
        negative_hours=slot_hours(is_negative()),
        consumed_mwh=negative_price_load * SLOT_HOURS,
        consumed_pct=percent(negative_price_load, F.sum("load_mw")),
        mean_residual_mw=mean_where(is_negative(), "residual_mw"),
    )


def negative_price_drivers(
    slots: DataFrame, load: DataFrame, generation: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute monthly mean load, renewables, charging and net exports over each area's negative-price slots.

    Unlike in `market_context`, generation and flows are summed over all rows in a slot.
    """
    supply = resample(
        generation.where(is_technology(*RENEWABLES) | is_storage()),
        ["area"],
        SLOT,
        renewables_mw=sum_where_or_zero(is_technology(*RENEWABLES), "output_mw"),
        charge_mw=sum_where(is_storage(), or_zero("consumption_mw")),
    )
    net_export = sum_where_or_zero(is_export(), "mw") - sum_where_or_zero(
        ~is_export(), "mw"
    )
    trade = resample(
        explode_border_directions(flows), ["area"], SLOT, net_export_mw=net_export
    )
    return summarize(
        align_series(
            slots.where(is_negative()),
            [_resample_load(load, ["area"]), supply, trade],
            AREA_SLOT_KEY,
        ),
        ["area", month_start()],
        negative_hours=slot_hours(),
        consumed_mwh=or_zero(F.sum("load_mw")) * SLOT_HOURS,
        mean_load_mw=F.avg("load_mw"),
        mean_renewables_mw=F.avg(or_zero("renewables_mw")),
        mean_residual_mw=F.avg(F.col("load_mw") - or_zero("renewables_mw")),
        mean_charge_mw=F.avg("charge_mw"),
        mean_net_export_mw=F.avg("net_export_mw"),
    )


def negative_price_revenue(
    generation: DataFrame, slots: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `k` technologies per area with the largest losses from generating at negative prices."""
    keys = [*AREA_TYPE_KEY, "technology"]
    slot_output = resample(
        generation.where(F.isnotnull("output_mw")),
        [*keys, "resolution"],
        SLOT,
        mw=F.avg("output_mw"),
    )
    energy = F.col("mw") * resolution_hours()
    losses = summarize(
        slot_output.join(slots.where(is_negative()), list(AREA_SLOT_KEY)),
        keys,
        energy_mwh=F.sum(energy),
        revenue=F.sum(energy * F.col("price")),
        mean_price=F.avg("price"),
    )
    ranked = top_k(
        losses.where(F.col("energy_mwh") > 0),
        ["revenue", "technology"],
        k,
        AREA_TYPE_KEY,
    )
    return ranked.select(*keys, "position", "energy_mwh", "revenue", "mean_price")


def join_forecasts_with_output(
    generation: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Combine mean wind and solar output with the three forecast horizons per technology and slot."""
    keys = [*AREA_TYPE_KEY, "technology"]
    value_cols = ["output_mw", *(f"{horizon}_mw" for horizon in FORECAST_HORIZONS)]
    combined = union_all([generation, forecasts]).where(is_technology(*RENEWABLES))
    return resample(combined, keys, SLOT, **{name: F.avg(name) for name in value_cols})


def renewable_forecast_errors(
    generation: DataFrame, forecasts: DataFrame, slots: DataFrame
) -> DataFrame:
    """Compute the monthly mean error (forecast minus output) per horizon over negative-price slots."""
    with_actuals = join_forecasts_with_output(generation, forecasts).where(
        F.isnotnull("output_mw")
    )
    at_negative_prices = with_actuals.join(
        slots.where(is_negative()), list(AREA_SLOT_KEY), "left_semi"
    )
    errors = {
        f"{horizon}_error_mw": F.avg(F.col(f"{horizon}_mw") - F.col("output_mw"))
        for horizon in FORECAST_HORIZONS
    }
    return summarize(
        at_negative_prices,
        [*AREA_TYPE_KEY, "technology", month_start()],
        slots=F.count("*"),
        **errors,
    )


def compute_load_forecast_accuracy(load: DataFrame) -> DataFrame:
    """Compute `day_ahead` versus `actual` error metrics per series, by market day and overall (null `local_day`).

    Rows are paired only on an exact series and timestamp match, using an aggregation instead of a join.
    """
    series_keys = ["resolution", "area", "area_type"]
    feed_aggs = {
        feed: F.max(F.when(F.col("feed") == feed, F.col("load_mw")))
        for feed in ("day_ahead", "actual")
    }
    pairs = summarize(load, [*series_keys, "ts"], **feed_aggs).dropna(
        subset=list(feed_aggs)
    )
    error = F.col("day_ahead") - F.col("actual")
    abs_actual = F.abs("actual")
    daily_keys = [*series_keys, "local_day"]
    return (
        pairs.withColumn("local_day", local_date("ts"))
        .groupingSets([daily_keys, series_keys], *daily_keys)
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(error)).alias("mae_mw"),
            F.sqrt(F.avg(error * error)).alias("rmse_mw"),
            F.avg(error).alias("bias_mw"),
            mean_where(
                abs_actual > LOAD_EPSILON, percent(F.abs(error), abs_actual)
            ).alias("mape_pct"),
        )
    )
