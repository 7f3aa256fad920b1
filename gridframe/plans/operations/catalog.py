"""Reports on the platform's datasets, their coverage and freshness, and job runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics import areas, geography, monitoring
from gridframe.defaults import AS_OF
from gridframe.feeds import run_logs
from gridframe.feeds.formats import validate_file_formats
from gridframe.operators.reshape import union_all
from gridframe.plans.markets.tables import Market
from gridframe.sources import paths
from gridframe.sources.tables import SERIES_KEYS, Sources
from gridframe.sources.warehouse import Warehouse

DATASETS = {
    "market": (*SERIES_KEYS, "outage_notices", "production_units"),
    "weather": ("weather_forecasts", "weather_grid"),
    "files": ("landed_files",),
}


def area_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    iso_codes: bool = False
) -> DataFrame:
    """List market areas with their country, their main area type and whether both prices and load exist.

    With `iso_codes`, UK and EL in area labels are mapped to the country codes GB and GR.
    """
    market = Market(spark, data_dir, as_of)
    code_aliases = areas.COUNTRY_CODE_ALIASES if iso_codes else None
    raw_load = market.lines("area_load", "actual")
    return areas.build_area_directory(
        market.price_rows(), raw_load, market.regions(), as_of, code_aliases
    )


def dataset_catalog(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Catalogue the range of every timestamp column. The published `dataset_catalog` table also has dataset sizes."""
    sources = Sources(spark, data_dir)
    tables = {
        dataset: {name: sources.deliveries(name) for name in names}
        for dataset, names in DATASETS.items()
    }
    size_exprs = [
        F.when(
            F.col("dataset") == dataset,
            sum(paths.size_in_bytes(spark, sources.path(name)) for name in names),
        )
        for dataset, names in DATASETS.items()
    ]
    catalog = monitoring.dataset_catalog(tables).withColumn(
        "dataset_bytes", F.coalesce(*size_exprs).cast("long")
    )
    return (
        Warehouse(spark, warehouse)
        .publish("dataset_catalog", catalog)
        .drop("dataset_bytes")
    )


def series_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report coverage, freshness and the start of the next incremental read per market table and area."""
    sources = Sources(spark, data_dir)

    def compute_table_freshness(table: str, keys: tuple[str, ...]) -> DataFrame:
        area_column = "area" if "area" in keys else "out_area"
        freshness = monitoring.series_freshness(
            sources.deliveries(table), keys, area_column, as_of
        )
        return freshness.select(F.lit(table).alias("table_name"), "*")

    return union_all(
        compute_table_freshness(table, keys) for table, keys in SERIES_KEYS.items()
    )


def download_coverage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the count, size and age of landed files and the number of failed downloads per feed.

    A download counts as failed if it is empty, an error page, truncated, or invalid for its feed's format.
    """
    return monitoring.compute_download_coverage(
        validate_file_formats(Sources(spark, data_dir).deliveries("landed_files")),
        as_of,
    )


def spatial_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions covered by outage notices and weather forecasts, with their bounding boxes."""
    sources = Sources(spark, data_dir)
    code_columns = {
        "outage_notices": "map_code",
        "weather_forecasts": "site.country_code",
    }
    codes = union_all(
        sources.deliveries(table).select(
            F.lit(table).alias("dataset"), F.col(column).alias("code")
        )
        for table, column in code_columns.items()
    )
    return geography.spatial_coverage(codes, sources.deliveries("map_regions"))


def job_run_statistics(
    spark: SparkSession, data_dir: str, *, last_n: int = 100
) -> DataFrame:
    """Summarise the success rate and latest duration of each job's recent runs, per action."""
    return monitoring.compute_run_statistics(
        run_logs.job_runs(Sources(spark, data_dir).landed("job_runs")), last_n
    )
