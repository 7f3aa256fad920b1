"""Model-free estimates of forecast uncertainty."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.prices import explode_quantiles
from gridframe.forecast.settings import SLOTS_PER_DAY, ForecastSettings
from gridframe.functions.market import SLOT
from gridframe.functions.numbers import or_zero
from gridframe.functions.times import HOUR, day_start, shift_time
from gridframe.operators.aggregates import summarize
from gridframe.operators.ranking import latest_n_per_key
from gridframe.session import materialize

KWH_PER_MWH = 1000


def compute_spread_quantiles(
    auctions: DataFrame, target_day: date, settings: ForecastSettings
) -> DataFrame:
    """Compute band offsets per area as exact quantiles of the recent spreads between the main and early auctions.

    Uses the latest spreads before the target day, up to the number of slots in the training window. Areas without
    an early auction get zero offsets.
    """
    history = auctions.where(
        (F.col("ts") < day_start(target_day)) & F.isnotnull("price")
    )
    history = materialize(
        history.select(
            "area", "ts", (F.col("price") - F.col("early_price")).alias("spread")
        )
    )
    latest = latest_n_per_key(
        history.where(F.isnotnull("spread")),
        ["area"],
        settings.train_days * SLOTS_PER_DAY,
    )
    quantiles = F.percentile(
        "spread", [percent / 100 for percent in settings.quantile_percents]
    )
    spread_stats = summarize(
        latest, ["area"], band_offset=quantiles, pairs=F.count("*")
    )
    areas = history.select("area").distinct().join(spread_stats, "area", "left")
    offsets = explode_quantiles(areas, "band_offset", settings.quantile_percents)
    return offsets.select(
        "area",
        "quantile_pct",
        *[or_zero(name).alias(name) for name in ("band_offset", "pairs")]
    )


def with_spread_bands(
    forecasts: DataFrame, spreads: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Add quantile columns to point forecasts using the per-area offsets from `compute_spread_quantiles`."""
    offset_map = F.map_from_entries(
        F.collect_list(F.struct("quantile_pct", "band_offset"))
    )
    bands = {
        name: F.col("forecast") + F.col("_offsets")[percent]
        for name, percent in settings.quantiles.items()
    }
    return (
        forecasts.join(summarize(spreads, ["area"], _offsets=offset_map), "area")
        .withColumns(bands)
        .drop("_offsets")
    )


def compute_vintage_envelope(horizons: DataFrame) -> DataFrame:
    """Compute each hour's mean, min and max price per MWh across forecast vintages, at whole-hour lead times."""
    exploded = horizons.select(
        "area", "prediction_start", F.posexplode("prices").alias("slot", "price")
    )
    slot = F.col("slot")
    hourly = exploded.where(
        (slot > 0) & (slot % (HOUR // SLOT) == 0) & F.isnotnull("price")
    )
    return summarize(
        hourly,
        ["area", shift_time("prediction_start", SLOT, slot).alias("ts")],
        vintages=F.count("*"),
        mean_price=F.avg("price") * KWH_PER_MWH,
        min_price=F.min("price") * KWH_PER_MWH,
        max_price=F.max("price") * KWH_PER_MWH,
    )
