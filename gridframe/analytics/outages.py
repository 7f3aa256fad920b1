"""Hourly available capacity per asset, derived from versioned outage notices."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.areas import get_countries, with_country
from gridframe.analytics.assets import compute_country_centroids
from gridframe.analytics.prices import is_negative
from gridframe.functions.columns import record, explode_structs
from gridframe.functions.numbers import clip, or_zero, round_for_sorting
from gridframe.functions.times import HOUR, floor_time, shift_time
from gridframe.operators.aggregates import summarize, weighted_mean
from gridframe.operators.joins import explode_overlapping_periods, explode_time_spine
from gridframe.operators.ranking import latest_per_key, top_k
from gridframe.operators.sequences import count_points_within
from gridframe.sources.tables import REVISION_ORDER

# A notice is published as time segments, each versioned independently.
OUTAGE_SEGMENT_KEY = ("instance", "asset", "series_start", "series_end")
VERSION_ORDER = ("version", *REVISION_ORDER)

HORIZON_HOURS = 24
AVAILABILITY_KEY = ("asset", "hour_start", "layer")
CAPACITY_COLUMNS = ("installed_mw", "available_mw", "unavailable_mw")


def get_latest_outage_versions(notice_lines: DataFrame) -> DataFrame:
    """Return the latest version of each outage segment, regardless of status."""
    return latest_per_key(notice_lines, OUTAGE_SEGMENT_KEY, VERSION_ORDER)


def active_outages(notice_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Return active outage segments that end after `as_of`, with a `layer` column.

    Versions are deduplicated before filtering, so a cancellation supersedes earlier active versions.
    """
    is_active = (F.col("status") == "Active") & (
        F.coalesce("series_end", "outage_end") > as_of
    )
    return (
        get_latest_outage_versions(notice_lines)
        .where(is_active)
        .withColumn("layer", F.lower("outage_type"))
        .drop("reason_text")
    )


def get_outage_asset_attributes(
    outages: DataFrame, asset_registry: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the name, technology, capacity, country and coordinates of each asset with an active outage."""
    map_countries = get_countries(regions).select(
        F.col("country_code").alias("map_code"), F.col("country_name").alias("map_name")
    )
    notices = with_country(latest_per_key(outages, ["asset"], REVISION_ORDER), regions)
    has_coordinates = F.isnotnull("lat") & F.isnotnull("lon")
    return (
        notices.join(map_countries, "map_code", "left")
        .join(asset_registry, "asset", "left")
        .select(
            "asset",
            F.coalesce("corrected_name", "asset_name", "registered_name").alias("name"),
            F.coalesce("technology", "registered_technology").alias("technology"),
            "installed_mw",
            F.coalesce(
                "registered_country", "country_name", "map_name", "map_code"
            ).alias("country"),
            "lat",
            "lon",
            F.when(has_coordinates, "exact").otherwise("unknown").alias("location_tag"),
        )
    )


def availability_status() -> Column:
    """Classify availability as red, yellow, green or unknown.

    The status is unknown without a positive installed capacity, red if no capacity is available, yellow if the
    unavailable capacity exceeds both 1 MW and 1% of installed capacity, and green otherwise.
    """
    installed = F.col("installed_mw")
    available = F.col("available_mw")
    return (
        F.when(or_zero(installed) <= 0, "unknown")
        .when(available <= 0, "red")
        .when(
            available < installed - F.greatest(F.lit(1.0), installed * 0.01), "yellow"
        )
        .otherwise("green")
    )


def compute_hourly_availability(
    outages: DataFrame,
    asset_registry: DataFrame,
    as_of: datetime,
    hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Compute hourly planned, forced and combined availability from `as_of` for each asset with an active outage.

    When several outages overlap an hour, the lowest available capacity is used.
    """
    first_hour = floor_time(F.lit(as_of), HOUR)
    last_hour = shift_time(first_hour, HOUR, hours - 1)
    overlaps = explode_overlapping_periods(
        outages, "series_start", "series_end", first_hour, last_hour, HOUR, "hour_start"
    )
    is_planned = F.col("layer") == "planned"
    is_forced = F.col("layer") == "forced"
    hourly_outages = summarize(
        overlaps,
        ["asset", "hour_start"],
        planned=record(
            outages=F.count_if(is_planned),
            least=F.min(F.when(is_planned, F.col("available_mw"))),
        ),
        forced=record(
            outages=F.count_if(is_forced),
            least=F.min(F.when(is_forced, F.col("available_mw"))),
        ),
        combined=record(
            outages=F.count_if(is_planned | is_forced), least=F.min("available_mw")
        ),
        reasons=F.when(
            F.count("reason") > 0,
            F.array_join(F.sort_array(F.collect_set("reason")), "; "),
        ),
    )

    assets = (
        outages.select("asset")
        .distinct()
        .join(asset_registry.select("asset", "installed_mw"), "asset", "left")
    )
    layers = [
        record(
            layer=F.lit(name),
            outages=or_zero(f"{name}.outages"),
            available_mw=F.coalesce(f"{name}.least", "installed_mw"),
        )
        for name in ("planned", "forced", "combined")
    ]
    return (
        explode_time_spine(assets, first_hour, last_hour, HOUR, name="hour_start")
        .join(hourly_outages, ["asset", "hour_start"], "left")
        .select("*", explode_structs(*layers))
        .select(
            *AVAILABILITY_KEY,
            "outages",
            "installed_mw",
            "available_mw",
            clip(or_zero("installed_mw") - or_zero("available_mw"), 0).alias(
                "unavailable_mw"
            ),
            F.when(
                F.col("installed_mw") > 0, F.try_divide("available_mw", "installed_mw")
            ).alias("ratio"),
            availability_status().alias("status"),
            "reasons",
        )
    )


def availability_map(
    availability: DataFrame, assets: DataFrame, plants: DataFrame
) -> DataFrame:
    """Build availability map points: one per asset with coordinates, with the rest summed at their country centroid."""
    asset_availability = availability.join(
        assets.select("asset", "country", "lat", "lon", "location_tag"), "asset"
    )
    has_coordinates = F.col("location_tag") == "exact"
    located_assets = asset_availability.where(has_coordinates).withColumn(
        "assets", F.lit(1).cast("long")
    )
    sums = {name: F.sum(name) for name in CAPACITY_COLUMNS}
    country_totals = summarize(
        asset_availability.where(~has_coordinates),
        ["country", "hour_start", "layer"],
        assets=F.count("*"),
        **sums,
    )

    def to_map_points(df: DataFrame, mode: str, location_col: str) -> DataFrame:
        labels = F.lit(mode).alias("display_mode"), F.col(location_col).alias(
            "location_id"
        )
        return df.select(
            *labels, "hour_start", "layer", "lat", "lon", "assets", *CAPACITY_COLUMNS
        )

    centroid_points = to_map_points(
        country_totals.join(compute_country_centroids(plants), "country"),
        "country_centroid_aggregate",
        "country",
    )
    return (
        to_map_points(located_assets, "plant", "asset")
        .unionByName(centroid_points)
        .withColumn("status", availability_status())
    )


def outages_during_negative_prices(
    notices: DataFrame, slots: DataFrame, k: int = 25
) -> DataFrame:
    """Return each area's `k` most frequent technology and reason pairs among notices covering a negative-price slot.

    Mean available capacity is weighted by the number of negative-price slots each notice covers.
    """
    negative_slots = slots.where(is_negative())
    matched = count_points_within(
        notices,
        negative_slots,
        ["area"],
        "series_start",
        "series_end",
        "slots",
        ["instance"],
    )
    outage_stats = summarize(
        matched,
        [
            "area",
            "technology",
            F.coalesce("reason_text", "reason", F.lit("Unknown")).alias("reason"),
        ],
        instances=F.count_distinct("instance"),
        mean_available_mw=weighted_mean("available_mw", "slots", skip_nulls=True),
        first_start=F.min("outage_start"),
        last_end=F.max("outage_end"),
    )
    capacity_order = round_for_sorting("mean_available_mw").desc_nulls_last()
    ranked = top_k(
        outage_stats,
        [F.desc("instances"), capacity_order, F.asc_nulls_last("technology"), "reason"],
        k,
        ["area"],
    )
    return ranked.select("area", "position", *outage_stats.columns[1:])
