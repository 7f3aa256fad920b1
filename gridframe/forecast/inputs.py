"""Input data preparation for the price models."""

from datetime import date, datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.areas import with_country_code
from gridframe.defaults import MARKET_TIMEZONE
from gridframe.forecast.settings import ForecastSettings
from gridframe.functions.market import (
    SLOT,
    SOLAR,
    WIND,
    is_bidding_zone,
    is_early_auction,
    is_main_auction,
    is_technology,
)
from gridframe.functions.times import DAY, day_start, local_midnight, shift_time
from gridframe.operators.aggregates import (
    mean_where,
    summarize,
    summarize_daily,
    sum_where_or_zero,
)
from gridframe.operators.joins import (
    Lookup,
    asof_align,
    null_safe_join,
    explode_time_spine,
)
from gridframe.operators.reshape import select_series, unpivot_metrics, union_all
from gridframe.session import materialize

COVARIATES = ("load_mw", "solar_mw", "wind_mw")
MARKET_INPUTS = ("price", "early_price", *COVARIATES)
WEATHER_INPUTS = (
    "temperature_c",
    "wind_80m_ms",
    "radiation_wm2",
    "solar_index",
    "wind_index",
    "renewables_index",
    "load_index",
)

# An hourly value covers its own slot and the next three.
FORWARD_FILL_LIMIT = 3 * SLOT
# Size each task of the weather join to output roughly this many areas' worth of rows.
AREAS_PER_TASK = 32
# Target number of grid slots per alignment task. Each task holds all of its slots in memory.
SLOTS_PER_TASK = 200_000

# Minimum API coverage of the training window and the preceding week before the API is used for history.
MIN_READY_COVERAGE = 0.85
AUCTION_BY_API_DATASET = {"main_price": "main", "early_price": "early"}
AUCTION_COLUMNS = {"main": "price", "early": "early_price"}


def explode_delivery_slots(
    days: DataFrame,
    day: str = "target_date",
    zone: str = MARKET_TIMEZONE,
    fixed_24h: bool = False,
) -> DataFrame:
    """Explode each row into one row per `delivery_start` in its local day (92, 96 or 100 slots).

    With `fixed_24h`, every day has 96 slots regardless of DST transitions.
    """
    start = local_midnight(day, zone)
    end = (
        shift_time(start, DAY)
        if fixed_24h
        else local_midnight(F.date_add(day, 1), zone)
    )
    return explode_time_spine(
        days, start, shift_time(end, -SLOT), SLOT, name="delivery_start"
    )


def aggregate_auction_prices(price_rows: DataFrame) -> DataFrame:
    """Average the main auction `price` and the `early_price` per bidding zone and timestamp."""
    auctions = price_rows.where(
        is_bidding_zone()
        & (is_main_auction() | is_early_auction())
        & F.isnotnull("price")
    )
    main = mean_where(is_main_auction(), "price")
    early = mean_where(is_early_auction(), "price")
    return summarize_daily(auctions, ["area", "ts"], price=main, early_price=early)


def map_weather_to_areas(
    country_weather: DataFrame, area_rows: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join each distinct area in `area_rows` to the weather inputs of its country.

    The weather data is small enough for one partition, but the join fans each row out to every area in its
    country. It is therefore repartitioned first, based on the number of areas.
    """
    countries = with_country_code(area_rows.select("area").distinct(), regions)
    area_lookup = Lookup(countries, ["country_code"], areas=F.count("country_code"))
    num_partitions = max(1, ceil(area_lookup.totals["areas"] / AREAS_PER_TASK))
    return area_lookup.join(country_weather.repartition(num_partitions, "ts")).select(
        "area", "ts", *WEATHER_INPUTS
    )


def get_archive_covariates(
    load_forecasts: DataFrame, renewable_forecasts: DataFrame
) -> DataFrame:
    """Return the archived `COVARIATES` per area and source timestamp, with load and renewables in separate rows."""
    keys = ["area", "ts"]
    forecast_mw = F.coalesce("day_ahead_mw", "current_mw")
    solar, wind = (
        sum_where_or_zero(is_technology(*names), forecast_mw)
        for names in ([SOLAR], WIND)
    )
    load = summarize_daily(load_forecasts, keys, load_mw=F.avg("load_mw"))
    return union_all(
        [load, summarize_daily(renewable_forecasts, keys, solar_mw=solar, wind_mw=wind)]
    )


def get_api_covariates(api_intervals: DataFrame) -> DataFrame:
    """Return the API's `COVARIATES` per area and timestamp, identifying each series by its label."""
    is_load, is_renewable = (
        F.col("dataset") == name for name in ("load_forecast", "wind_solar_forecast")
    )
    sums = {
        tech: sum_where_or_zero(is_renewable & F.lower("label").contains(tech), "value")
        for tech in ("solar", "wind")
    }
    renewables = {
        f"{tech}_mw": F.when(F.bool_or(is_renewable), total)
        for tech, total in sums.items()
    }
    load = mean_where(is_load & F.lower("label").contains("forecast"), "value")
    forecasts = api_intervals.where(is_load | is_renewable)
    return summarize(
        forecasts,
        ["area", F.col("delivery_start").alias("ts")],
        load_mw=load,
        **renewables,
    )


def build_forecast_inputs(
    prices: DataFrame,
    covariates: DataFrame,
    weather: DataFrame,
    start: datetime,
    end: datetime,
    area_count: int | None = None,
) -> DataFrame:
    """Align all inputs to a 15-minute grid per area, from its first price at or after `start` to `end` (exclusive).

    Each slot takes the latest value at or shortly before it, so there is no look-ahead.
    `area_count` only affects partitioning. If omitted, the inputs are evaluated an extra time to count the areas.
    """
    in_range = select_series(
        union_all([prices, covariates, weather]),
        start=start,
        end=end,
        include_end=False,
    )
    if area_count is None:
        area_count = in_range.select("area").distinct().count()
    num_slots = area_count * ceil((end - start) / SLOT)
    num_partitions = max(
        ceil(num_slots / SLOTS_PER_TASK),
        prices.sparkSession.sparkContext.defaultParallelism,
    )
    return asof_align(
        in_range,
        ["area"],
        SLOT,
        FORWARD_FILL_LIMIT,
        end,
        leading="price",
        tasks=num_partitions,
    )


def materialize_inputs(inputs: DataFrame) -> DataFrame:
    """Materialize the output of `build_forecast_inputs` for reuse across models, keeping its partition count.

    Checkpointing loses the partitioning by area, so Spark would otherwise reshuffle based on compressed size.
    """
    materialized = materialize(inputs)
    return materialized.repartition(max(materialized.rdd.getNumPartitions(), 1), "area")


def compute_source_coverage(
    combined: DataFrame, target_day: date, settings: ForecastSettings
) -> DataFrame:
    """Compute `has_archive`, the API `coverage` and the area-level `ready` flag per area and auction."""
    days = settings.train_days + 7
    cutoff = day_start(target_day)
    is_covered = (
        F.isnotnull("fresh")
        & (F.col("ts") >= cutoff - days * DAY)
        & (F.col("ts") < cutoff)
    )
    auctions = summarize(
        combined,
        ["area", "auction"],
        has_archive=F.count("archive") > 0,
        coverage=F.count_if(is_covered) / (days * settings.fresh_rows_per_day),
    )
    ready = summarize(
        auctions,
        ["area"],
        ready=F.count_if(F.col("coverage") >= MIN_READY_COVERAGE)
        == len(AUCTION_BY_API_DATASET),
    )
    return null_safe_join(auctions, ready, ["area"])


def blend_sources(
    price_rows: DataFrame,
    api_intervals: DataFrame,
    target_day: date,
    settings: ForecastSettings,
) -> DataFrame:
    """Return one price per area, auction and timestamp, preferring the API and falling back to the archive.

    While API coverage of the training window is too low, history comes only from the archive, to avoid training
    a model on an inconsistent mix of sources.
    """
    archive = unpivot_metrics(
        aggregate_auction_prices(price_rows), ["area", "ts"], AUCTION_COLUMNS
    )
    auction = F.coalesce(
        *[
            F.when(F.col("dataset") == dataset, name)
            for dataset, name in AUCTION_BY_API_DATASET.items()
        ]
    )
    fresh = api_intervals.select("area", "delivery_start", auction, "value")
    rows = union_all(
        [
            archive.toDF("area", "ts", "auction", "archive"),
            fresh.toDF("area", "ts", "auction", "fresh"),
        ]
    )
    keys = ["area", "auction", "ts"]
    combined = materialize(
        summarize(
            rows.dropna(subset=["auction"]),
            keys,
            archive=F.avg("archive"),
            fresh=F.avg("fresh"),
        )
    )

    coverage = Lookup(
        compute_source_coverage(combined, target_day, settings), ["area", "auction"]
    )
    archive_only = (
        ~F.col("ready") & F.col("has_archive") & (F.col("ts") < day_start(target_day))
    )
    use_fresh = F.isnotnull("fresh") & ~archive_only
    price = F.when(use_fresh, F.col("fresh")).otherwise(F.col("archive"))
    source = F.when(use_fresh, "fresh").otherwise("archive")
    blended = coverage.join(combined).select(
        *keys, price.alias("price"), source.alias("source"), "coverage", "ready"
    )
    return blended.where(F.isnotnull("price"))


def blend_covariates(
    archive: DataFrame, fresh: DataFrame, readiness: DataFrame, target_day: date
) -> DataFrame:
    """Merge the `COVARIATES` per area and timestamp, preferring fresh values and setting `is_fresh` if any is used.

    Areas not marked `ready` in `readiness` use only the archive for history, provided they have archived data.
    """
    renamed = fresh.withColumnsRenamed({name: f"_fresh_{name}" for name in COVARIATES})
    aggregations = {name: F.max(name) for name in (*COVARIATES, *renamed.columns[2:])}
    combined = materialize(
        summarize(union_all([archive, renamed]), ["area", "ts"], **aggregations)
    )
    archive_flags = summarize(
        combined, ["area"], has_archive=F.count(F.coalesce(*COVARIATES)) > 0
    )
    areas = Lookup(
        null_safe_join(
            archive_flags, readiness.select("area", "ready"), ["area"], "left"
        ),
        ["area"],
    )

    archive_only = (
        ~F.col("ready").eqNullSafe(True)
        & F.col("has_archive")
        & (F.col("ts") < day_start(target_day))
    )
    fresh_cols = {
        name: F.when(~archive_only, F.col(f"_fresh_{name}")) for name in COVARIATES
    }
    blended = [F.coalesce(fresh_cols[name], name).alias(name) for name in COVARIATES]
    return areas.join(combined).select(
        "area",
        "ts",
        *blended,
        F.coalesce(*fresh_cols.values()).isNotNull().alias("is_fresh"),
    )


class BlendedSources:
    """Archive and fresh API data, blended over a forecast's input range.

    `prices` and `covariates` can be passed to `build_forecast_inputs`. `areas` has one row per area with prices,
    holding its API coverage and its `ready` and `trained_on_fresh` flags.
    """

    def __init__(
        self,
        price_rows: DataFrame,
        covariates: DataFrame,
        api: DataFrame,
        target_day: date,
        settings: ForecastSettings,
    ):
        (start, end), cutoff = settings.history(target_day), day_start(target_day)
        sources = (
            price_rows,
            covariates,
            api.withColumn("ts", F.col("delivery_start")),
        )
        price_rows, covariates, api = (
            select_series(df, start=start, end=end, include_end=False) for df in sources
        )

        prices = blend_sources(price_rows, api, target_day, settings)
        is_auction = {name: F.col("auction") == name for name in AUCTION_COLUMNS}
        coverage = {
            f"{name}_coverage": F.max(mask.cast("int") * F.col("coverage"))
            for name, mask in is_auction.items()
        }
        readiness = summarize(prices, ["area"], **coverage, ready=F.bool_or("ready"))
        price_cols = [
            F.when(is_auction[name], F.col("price")).alias(column)
            for name, column in AUCTION_COLUMNS.items()
        ]
        self.prices = prices.select("area", "ts", *price_cols)
        blended = blend_covariates(
            covariates, get_api_covariates(api), readiness, target_day
        )
        self.covariates = blended.drop("is_fresh")

        is_training = (F.col("ts") >= cutoff - settings.train_days * DAY) & (
            F.col("ts") < cutoff
        )
        provenance = union_all(
            [prices.withColumn("is_fresh", F.col("source") == "fresh"), blended]
        )
        training_flags = summarize(
            provenance,
            ["area"],
            trained_on_fresh=F.bool_or(F.col("is_fresh") & is_training),
        )
        self.areas = materialize(null_safe_join(readiness, training_flags, ["area"]))
