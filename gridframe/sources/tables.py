"""Source table schemas, readers and deduplication to the latest revision."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.ranking import latest_per_timestamp
from gridframe.operators.reshape import require_columns, replace_nan_with_null
from gridframe.sources import paths

_SERIES_SCHEMA_TEMPLATE = (
    "line_id long, ts timestamp, resolution string, {}, updated_at timestamp"
)

SCHEMAS = {
    "area_generation": _SERIES_SCHEMA_TEMPLATE.format(
        "area string, area_type string, technology string, output_mw double, consumption_mw double"
    ),
    "area_prices": _SERIES_SCHEMA_TEMPLATE.format(
        "area string, area_type string, contract string, sequence string, currency string, price double"
    ),
    "area_load": _SERIES_SCHEMA_TEMPLATE.format(
        "feed string, area string, area_type string, load_mw double"
    ),
    "renewable_forecasts": _SERIES_SCHEMA_TEMPLATE.format(
        "area string, area_type string, technology string, day_ahead_mw double, intraday_mw double, current_mw double"
    ),
    "border_series": _SERIES_SCHEMA_TEMPLATE.format(
        "feed string, out_area string, in_area string, contract string, mw double"
    ),
    "outage_notices": """
        line_id long, instance string, version int, asset string, asset_name string, area string,
        area_type string, map_code string, technology string, status string, outage_type string,
        outage_start timestamp, outage_end timestamp, series_start timestamp, series_end timestamp,
        available_mw double, reason string, reason_text string, updated_at timestamp""",
    "production_units": """
        line_id long, asset string, name string, area string, technology string, valid_start timestamp,
        valid_end timestamp, installed_mw double, child_assets array<string>, updated_at timestamp""",
    "power_plants": """
        line_id long, source_id string, name string, fuel string, country string, capacity_mw double,
        year_in double, lat double, lon double, eic_code string, project_id string""",
    "weather_forecasts": """
        line_id long, location_id string, model string, retrieved_at timestamp, ts timestamp,
        site struct<country_code: string, lat: double, lon: double, weight: double, enabled: boolean>,
        temperature_c double, wind_80m_ms double, radiation_wm2 double, precipitation_mm double,
        cloud_cover_pct double, weather_code int""",
    "weather_grid": """
        line_id long, ts timestamp, lat double, lon double, temp_k double, wind_u_ms double, wind_v_ms double,
        radiation_acc_jm2 double, precipitation_m double""",
    "map_regions": """
        region_id string, region_level int, name string, country_code string, area_aliases array<string>,
        rings array<array<struct<lon: double, lat: double>>>""",
    "landed_files": """
        file_id long, feed string, file_name string, scope string, window_start timestamp,
        window_end timestamp, fetched_at timestamp, content binary""",
}

# Columns that identify a series in each market table. Together with `ts`, they form the table's business key.
SERIES_KEYS = {
    "area_generation": ("resolution", "area", "area_type", "technology"),
    "area_prices": ("resolution", "area", "contract", "sequence"),
    "area_load": ("resolution", "feed", "area", "area_type"),
    "renewable_forecasts": ("resolution", "area", "area_type", "technology"),
    "border_series": ("resolution", "feed", "out_area", "in_area", "contract"),
}

REVISION_ORDER = ("updated_at", "line_id")


def current_rows(deliveries: DataFrame, table: str) -> DataFrame:
    """Keep the latest revision per business key, by publication time then delivery order, even if its value is null.

    Filters on the result's key columns are still pushed down to the scan.
    """
    df = deliveries.where(F.isnotnull("ts"))
    keys = SERIES_KEYS[table]
    # Co-locate each area's series so that partial aggregation shrinks downstream sums before their shuffle.
    return latest_per_timestamp(
        df, keys, REVISION_ORDER, together=[key for key in keys if key.endswith("area")]
    )


@dataclass(frozen=True)
class Sources:
    """Reader for a folder that stores each source table as `NAME.parquet`, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Check whether the table exists."""
        return paths.exists(self.spark, self.path(table))

    def check_columns(self, table: str) -> None:
        """Raise if the files are missing a declared column, which `deliveries` would silently read as null."""
        require_columns(
            self.spark.read.parquet(self.path(table)),
            self.deliveries(table).columns,
            table,
        )

    def deliveries(self, table: str) -> DataFrame:
        """Read all raw rows, including duplicates and superseded revisions, replacing NaN with null."""
        return replace_nan_with_null(
            self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        )

    def empty(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], SCHEMAS[table])

    def current(self, table: str) -> DataFrame:
        """Read a market table, keeping the latest revision per business key."""
        return current_rows(self.deliveries(table), table)

    def landed(self, feed: str) -> DataFrame:
        """Read the landed files for one feed."""
        return self.deliveries("landed_files").where(F.col("feed") == feed)
