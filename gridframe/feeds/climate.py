"""Readers for weather and climate files: forecast API responses, regional monthly means and renewable capacity factors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.columns import record
from gridframe.functions.numbers import loose_number, number, whole_number
from gridframe.functions.text import non_empty, trimmed
from gridframe.functions.times import parse_instant
from gridframe.operators.ranking import latest_per_key
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.sources.delimited import Dialect, Field, unpivot_cells, read_delimited
from gridframe.sources.json_files import read_json
from gridframe.sources.landed import FILE_ORDER, explode_lines, newest, require_non_null

FORECAST_KEY = ("file_id", "variable", "ts")
CLIMATE_KEY = ("variable", "region", "period_start")
FACTOR_KEY = ("file_name", "technology", "country", "ts")
FACTOR_TECHNOLOGIES = ("wind_onshore", "wind_offshore", "solar")


def read_forecast_arrays(files: DataFrame) -> DataFrame:
    """Read each API response into one row per `variable`, with `values` and `times` as parallel arrays."""
    responses = read_json(
        files, "hourly map<string, string>, hourly_units map<string, string>"
    )
    hourly = F.col("document.hourly")
    times = F.transform(F.from_json(hourly["time"], "array<string>"), parse_instant)
    responses = responses.withColumns(
        {"times": times, "_units": F.col("document.hourly_units")}
    )
    lines = explode_lines(
        responses,
        F.filter(F.map_entries(hourly), lambda entry: entry.key != "time"),
        "_entry",
    )
    return lines.withColumns(
        {
            "location_id": F.col("scope"),
            "variable": F.col("_entry.key"),
            "values": F.from_json("_entry.value", "array<string>"),
            "unit": non_empty(F.col("_units")[F.col("_entry.key")]),
        }
    ).drop("document", "_units", "_entry")


def explode_forecast_values(lines: DataFrame) -> DataFrame:
    """Zip and explode `times` and `values`, truncating to the shorter array.

    Null values are preserved. For duplicate timestamps, the last pair is kept.
    """
    pairs = F.slice(
        F.arrays_zip("times", "values"),
        1,
        F.least(F.array_size("times"), F.array_size("values")),
    )
    exploded = lines.select("*", F.posexplode(pairs).alias("_place", "_pair"))
    exploded = exploded.withColumns(
        {"ts": F.col("_pair.times"), "value": number("_pair.values")}
    ).where(F.isnotnull("ts"))
    latest = latest_per_key(exploded, FORECAST_KEY, ["line_no", "_place"])
    return latest.select(*FORECAST_KEY, "location_id", "value", "unit", "fetched_at")


def _parse_region_header(header: Column) -> Column:
    return F.when(~F.lower(F.trim(header)).isin("jahr", "monat"), trimmed(header))


def read_climate_months(files: DataFrame) -> DataFrame:
    """Read one wide row per month, rejecting summary lines and any file missing the year or month column."""
    fields = {
        "_year": Field("Jahr", whole_number, essential=True),
        "_month": Field("Monat", whole_number, essential=True),
    }
    lines = read_delimited(
        files,
        fields,
        Dialect(separator=";", preamble_lines=1),
        describe=_parse_region_header,
    )
    is_valid_month = F.col("_year").between(1, 9999) & F.col("_month").between(1, 12)
    lines = lines.withColumn(
        "period_start", F.when(is_valid_month, F.make_date("_year", "_month", F.lit(1)))
    )
    return require_non_null(lines, "period_start").drop("_year", "_month")


def climate_means(parsed_lines: DataFrame) -> DataFrame:
    """Return the most recently delivered value per variable, region and month, even if its cell is empty.

    Columns that are empty on every line of a file, including rejected lines, are treated as padding and dropped.
    """
    cells = unpivot_cells(parsed_lines).withColumnsRenamed(
        {"scope": "variable", "column": "region"}
    )
    column_has_data = F.bool_or(trimmed("cell").isNotNull()).over(
        Window.partitionBy("file_id", "column_no")
    )
    cells = cells.withColumn("_is_used", column_has_data).where(
        F.col("_is_used") & F.isnull("problem")
    )
    latest = latest_per_key(cells, CLIMATE_KEY, [*FILE_ORDER, "column_no"])
    return latest.select(
        *CLIMATE_KEY, loose_number("cell").alias("value"), "fetched_at"
    )


def _parse_factor_header(header: Column) -> Column:
    is_wind = F.col("file_name").startswith("wind_")
    is_solar = F.col("file_name").startswith("solar_")
    onshore, offshore, solar = FACTOR_TECHNOLOGIES
    technology = (
        F.when(is_wind & header.endswith("_ON"), onshore)
        .when(is_wind & header.endswith("_OFF"), offshore)
        .when(is_solar & (header != "time"), solar)
    )
    country = F.lower(F.substring_index(header, "_", 1))
    return F.when(
        technology.isNotNull(), record(technology=technology, country=country)
    )


def read_hourly_capacity_factors(files: DataFrame) -> DataFrame:
    """Read one wide row per hour from the latest file of each name.

    Technology and country are derived from the file name and column headers.
    """
    return require_non_null(
        read_delimited(
            newest(files),
            {"ts": Field("time", parse_instant)},
            describe=_parse_factor_header,
        ),
        "ts",
    )


def capacity_factors(lines: DataFrame) -> DataFrame:
    """Return one capacity factor per file, technology, country and hour, keeping the last line for duplicate hours."""
    cells = with_columns_evaluated_once(
        unpivot_cells(lines).select("*", "column.*"), factor=number("cell")
    )
    return latest_per_key(cells, FACTOR_KEY, ["line_no", "column_no"]).select(
        *FACTOR_KEY, "factor"
    )
