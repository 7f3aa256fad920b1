"""Reports on installed capacity, the hydro fleet, adequacy margins and grid projects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics import capacity, hydro
from gridframe.defaults import AS_OF
from gridframe.feeds import packages, registers
from gridframe.sources.landed import filter_valid_lines, last_lines
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse


def _read_installed_capacity(sources: Sources) -> DataFrame:
    return packages.installed_capacity(sources.landed("installed_capacity"))


def _read_hydro_plants(sources: Sources, as_of: datetime) -> DataFrame:
    valid_lines = filter_valid_lines(
        registers.read_hydro_inventory(sources.landed("hydro_plants"))
    )
    return registers.clean_hydro_plants(
        last_lines(valid_lines, ["plant_id"]), as_of.year
    )


def installed_capacity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum installed generation capacity by year, country, area type and technology."""
    sources = Sources(spark, data_dir)
    return capacity.aggregate_installed_capacity(
        _read_installed_capacity(sources), sources.deliveries("map_regions")
    )


def installed_hydro(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Return each area's latest installed hydro capacity by technology, flagging the top `k` areas."""
    return hydro.flag_top_k_areas(
        hydro.get_installed_hydro_capacity(
            _read_installed_capacity(Sources(spark, data_dir))
        ),
        k,
    )


def hydro_fleet_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise the hydro plant fleet overall and by country, type, decade and hydraulic head."""
    return hydro.summarize_hydro_fleet(
        _read_hydro_plants(Sources(spark, data_dir), as_of)
    )


def largest_hydro_plants(
    spark: SparkSession, data_dir: str, *, k: int = 20, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top `k` hydro plants by capacity and by reservoir size."""
    return hydro.get_largest_plants(
        _read_hydro_plants(Sources(spark, data_dir), as_of), k
    )


def adequacy_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas within each year by the latest revision of their year-ahead adequacy margin."""
    return capacity.rank_areas_by_adequacy(
        packages.read_forecast_margins(
            Sources(spark, data_dir).landed("forecast_margin")
        )
    )


def grid_project_ranking(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, *, k: int = 15
) -> DataFrame:
    """Publish `grid_projects` sorted by completion date, and rank the projects by border, size and status."""
    projects = packages.grid_projects(Sources(spark, data_dir).landed("grid_projects"))
    published = Warehouse(spark, warehouse).publish(
        "grid_projects", projects, order=[F.asc_nulls_last("completion_date")]
    )
    return capacity.rank_grid_projects(published, k)
