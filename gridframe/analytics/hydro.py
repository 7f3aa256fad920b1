"""Hydro power: installed capacity, latest output, profiles and flexibility."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.analytics.areas import select_preferred_area_type, with_country
from gridframe.analytics.assets import compute_country_centroids
from gridframe.analytics.prices import day_ahead
from gridframe.analytics.system import AREA_TYPE_KEY
from gridframe.functions.columns import record, explode_structs
from gridframe.functions.market import (
    HYDRO,
    PUMPED_STORAGE,
    RENEWABLES,
    RESERVOIR,
    RUN_OF_RIVER,
    area_type_rank,
    is_technology,
)
from gridframe.functions.numbers import band, or_zero, percent
from gridframe.functions.times import (
    DAY,
    floor_time,
    period_number,
    period_of_day,
    utc_date,
)
from gridframe.operators.aggregates import (
    sum_where,
    summarize,
    summarize_daily,
    sum_where_or_zero,
)
from gridframe.operators.joins import align_series, null_safe_join
from gridframe.operators.ranking import first_per_key, latest_per_key, top_k
from gridframe.operators.reshape import union_all
from gridframe.session import materialize

# Lookback windows for selecting an area's type from its hydro data and for finding its latest values.
AREA_TYPE_LOOKBACK = 30 * DAY
SNAPSHOT_LOOKBACK = 3 * DAY

HEAD_BIN_EDGES_M = (30, 100, 300)
HEAD_BIN_LABELS = ("<30", "30-100", "100-300", ">=300")
MARKET_COLUMNS = (
    "hydro_mw",
    "pumped_output_mw",
    "pumping_mw",
    "load_mw",
    "residual_mw",
    "price",
)


def get_installed_hydro_capacity(installed_capacity: DataFrame) -> DataFrame:
    """Return each area's hydro capacity by technology and in total, for its preferred area type and latest year."""
    technologies = {
        "pumped_mw": PUMPED_STORAGE,
        "river_mw": RUN_OF_RIVER,
        "reservoir_mw": RESERVOIR,
    }
    yearly_capacity = summarize(
        installed_capacity.where(is_technology(*HYDRO)),
        [*AREA_TYPE_KEY, "year"],
        **{
            name: sum_where(is_technology(technology), "installed_mw")
            for name, technology in technologies.items()
        },
        installed_mw=F.sum("installed_mw"),
    )
    return first_per_key(
        yearly_capacity,
        ["area"],
        [area_type_rank(), F.desc("year"), F.asc_nulls_last("area_type")],
    )


def flag_top_k_areas(capacities: DataFrame, k: int = 20) -> DataFrame:
    """Add an `in_top_<k>` flag to the result of `get_installed_hydro_capacity`."""
    capacities = materialize(capacities)
    ranked = capacities.orderBy(
        F.desc_nulls_last("installed_mw"), F.asc_nulls_last("area")
    )
    top_areas = ranked.limit(k).select("area", F.lit(True).alias("_top"))
    return (
        null_safe_join(capacities, top_areas, ["area"], "left")
        .withColumn(f"in_top_{k}", F.isnotnull("_top"))
        .drop("_top")
    )


def select_hydro_area_types(generation_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Select the preferred `area_type` for each `area` among those with recent hydro output data."""
    recent_hydro = generation_lines.where(
        is_technology(*HYDRO) & (F.col("ts") >= as_of - AREA_TYPE_LOOKBACK)
    )
    return select_preferred_area_type(recent_hydro).drop("latest")


def _filter_recent(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.where(F.col("ts") >= as_of - SNAPSHOT_LOOKBACK)


def _aggregate_recent_output(generation: DataFrame, as_of: datetime) -> DataFrame:
    is_hydro = is_technology(*HYDRO)
    is_pumped = is_technology(PUMPED_STORAGE)
    return summarize(
        _filter_recent(generation, as_of),
        [*AREA_TYPE_KEY, "ts"],
        has_hydro=F.bool_or(is_hydro),
        has_pumped=F.bool_or(is_pumped),
        hydro_mw=sum_where(is_hydro, "output_mw"),
        total_mw=F.sum("output_mw"),
        pumped_mw=sum_where(is_pumped, "output_mw"),
        pumping_mw=sum_where(is_pumped, "consumption_mw"),
        renewables_mw=sum_where(is_technology(*RENEWABLES), "output_mw"),
    )


def _latest(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["area"], ["ts"])


def get_latest_hydro_output(generation: DataFrame, as_of: datetime) -> DataFrame:
    """Return each area's output at `snapshot_ts`, its latest hydro timestamp in the lookback window.

    `generation` must contain a single area type per area.
    """
    return _latest(
        _aggregate_recent_output(generation, as_of).where("has_hydro")
    ).withColumnRenamed("ts", "snapshot_ts")


def hydro_snapshot(latest_output: DataFrame, capacities: DataFrame) -> DataFrame:
    """Compute the latest hydro output as a percentage of total generation and of installed hydro capacity.

    The inputs come from `get_latest_hydro_output` and `get_installed_hydro_capacity`.
    """
    return latest_output.join(
        capacities.select("area", "installed_mw"), "area", "left"
    ).select(
        *AREA_TYPE_KEY,
        "snapshot_ts",
        "hydro_mw",
        "total_mw",
        "installed_mw",
        percent("hydro_mw", "total_mw").alias("share_pct"),
        percent("hydro_mw", "installed_mw").alias("utilisation_pct"),
    )


def hydro_map(
    latest_output: DataFrame, plants: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join `get_latest_hydro_output` rows to their country's plant centroid, dropping countries without plants."""
    with_country_name = with_country(latest_output, regions).withColumnRenamed(
        "country_name", "country"
    )
    with_centroid = with_country_name.join(compute_country_centroids(plants), "country")
    return with_centroid.select(
        "area", "country", "lat", "lon", "snapshot_ts", "hydro_mw", "pumped_mw"
    )


def flexibility_snapshot(
    generation: DataFrame, load: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Return pumped output, pumping, residual load and price per hydro area, each at its own latest timestamp.

    `generation` and `load` must contain a single area type per area.
    """
    output = materialize(_aggregate_recent_output(generation, as_of))
    latest_pumped = _latest(output.where("has_pumped")).select(
        "area", F.col("pumped_mw").alias("pumped_output_mw"), "pumping_mw"
    )
    latest_load = _latest(
        summarize(_filter_recent(load, as_of), ["area", "ts"], load_mw=F.avg("load_mw"))
    )
    residual_load = latest_load.join(output, ["area", "ts"], "left").select(
        "area", (F.col("load_mw") - or_zero("renewables_mw")).alias("residual_mw")
    )
    latest_prices = _latest(
        summarize(
            day_ahead(_filter_recent(prices, as_of)),
            ["area", "ts"],
            price=F.avg("price"),
        )
    ).drop("ts")
    return align_series(
        output.where("has_hydro").select("area").distinct(),
        [latest_pumped, residual_load, latest_prices],
        ["area"],
    )


def hydro_profile(generation: DataFrame) -> DataFrame:
    """Compute mean output, consumption and net output per hydro technology, by UTC month of year and by hour of day."""
    buckets = {"month": F.month(utc_date("ts")), "hour": period_of_day("ts")}
    dimensions = explode_structs(
        *[
            record(dimension=F.lit(name), bucket=bucket)
            for name, bucket in buckets.items()
        ]
    )
    return summarize(
        generation.where(is_technology(*HYDRO)).select("*", dimensions),
        [*AREA_TYPE_KEY, "technology", "dimension", "bucket"],
        mean_output_mw=F.avg("output_mw"),
        mean_consumption_mw=F.avg("consumption_mw"),
        mean_net_mw=F.avg(F.col("output_mw") - or_zero("consumption_mw")),
    )


def join_hydro_with_load(
    generation: DataFrame,
    load: DataFrame,
    prices: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Enrich each load row with the hydro output, pumping, residual load and price at the same timestamp.

    The three inputs are combined in a single shuffle by day and area, into `num_partitions` partitions if given.
    `summarize_daily` can reuse this partitioning.
    """
    is_pumped = is_technology(PUMPED_STORAGE)
    keys = [*AREA_TYPE_KEY, "ts"]
    output = summarize_daily(
        generation.dropna(subset=keys),
        keys,
        hydro_mw=sum_where_or_zero(is_technology(*HYDRO), "output_mw"),
        pumped_output_mw=sum_where_or_zero(is_pumped, "output_mw"),
        pumping_mw=sum_where_or_zero(is_pumped, "consumption_mw"),
        renewables_mw=sum_where_or_zero(is_technology(*RENEWABLES), "output_mw"),
    )
    mean_prices = summarize_daily(
        day_ahead(prices).dropna(subset=["area", "ts"]),
        ["area", "ts"],
        price=F.avg("price"),
    )
    combined = union_all(
        [
            load.select(*keys, "load_mw", F.lit(True).alias("_is_load")),
            output,
            mean_prices,
        ]
    )
    day = period_number("ts", DAY)
    window_keys = ["ts", "area", "_day"]
    partitioned = (
        combined.repartition(num_partitions, day, "area")
        if num_partitions
        else combined.repartition(day, "area")
    )
    area_type_window = Window.partitionBy(*window_keys, "area_type")
    return (
        partitioned.withColumn("_day", day)
        .withColumns(
            {
                name: F.max(name).over(area_type_window)
                for name in output.drop(*keys).columns
            }
        )
        .withColumn("price", F.max("price").over(Window.partitionBy(*window_keys)))
        .where("_is_load")
        .withColumn("residual_mw", F.col("load_mw") - or_zero("renewables_mw"))
        .select(*AREA_TYPE_KEY, "ts", *MARKET_COLUMNS)
    )


def market_mean_aggs() -> dict[str, Column]:
    """Return a mean aggregate expression for each value column of `join_hydro_with_load`."""
    return {name: F.avg(name) for name in MARKET_COLUMNS}


def get_summary_start_times(load_lines: DataFrame, days: int) -> DataFrame:
    """Return the `start` of the earliest day that `hydro_market_summary` reports for each area."""
    load_days = (
        load_lines.dropna(subset=["ts"])
        .select(*AREA_TYPE_KEY, floor_time("ts", DAY).alias("day"))
        .distinct()
    )
    return summarize(
        top_k(load_days, [F.desc("day")], days, AREA_TYPE_KEY),
        ["area"],
        start=F.min("day"),
    )


def hydro_market_summary(hydro_with_load: DataFrame, days: int = 21) -> DataFrame:
    """Compute daily means of `join_hydro_with_load` output for each area's latest `days` UTC days with load data."""
    daily_means = summarize(
        hydro_with_load,
        [*AREA_TYPE_KEY, utc_date("ts").alias("utc_day")],
        **market_mean_aggs(),
    )
    return top_k(daily_means, [F.desc("utc_day")], days, AREA_TYPE_KEY).drop("position")


def _largest_plant_id(size_col: str) -> Column:
    return F.min(
        F.when(
            F.isnotnull(size_col), record(rank=-F.col(size_col), plant_id="plant_id")
        )
    ).plant_id


def summarize_hydro_fleet(plants: DataFrame) -> DataFrame:
    """Summarize hydro fleet counts, capacity and largest plants, overall and by country, type, decade and head."""
    labels = {
        "all": F.lit("all"),
        **{
            name: F.col(name).cast("string")
            for name in ("country", "plant_type", "decade")
        },
        "head": F.get(
            F.lit(list(HEAD_BIN_LABELS)), band("head_m", HEAD_BIN_EDGES_M) - 1
        ),
    }
    dimensions = [
        record(dimension=F.lit(name), label=F.coalesce(label, F.lit("Unknown")))
        for name, label in labels.items()
    ]
    return summarize(
        plants.select("*", explode_structs(*dimensions)),
        ["dimension", "label"],
        plants=F.count("*"),
        capacity_mw=F.sum("capacity_mw"),
        countries=F.count_distinct("country"),
        reservoirs=F.count_distinct("reservoir"),
        largest_plant=_largest_plant_id("capacity_mw"),
        largest_reservoir_plant=_largest_plant_id("volume_km3"),
    )


def get_largest_plants(plants: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` hydro plants by capacity and the top `k` by reservoir volume."""
    plants = materialize(plants)
    return union_all(
        top_k(
            plants.where(F.isnotnull(size_col)), [F.desc(size_col), "plant_id"], k
        ).select(
            F.lit(size_col).alias("ranking"),
            "position",
            "plant_id",
            "name",
            "country",
            "reservoir",
            F.col(size_col).alias("value"),
        )
        for size_col in ("capacity_mw", "volume_km3")
    )
