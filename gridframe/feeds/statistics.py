"""Readers for official statistics: agency API records, annual capacities and building typologies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import comma_number, number, whole_number
from gridframe.functions.text import first_non_empty
from gridframe.functions.times import parse_period_start
from gridframe.operators.ranking import latest_per_key
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.operators.sequences import forward_backward_fill
from gridframe.sources.delimited import SEMICOLONS, Field, unpivot_cells, read_delimited
from gridframe.sources.json_files import json_texts
from gridframe.sources.landed import FILE_ORDER, explode_lines, newest

# The fields of an agency record that are neither measures nor dimensions.
AGENCY_RESERVED_FIELDS = ("period", "unit", "units")

CAPACITY_KEY = ("freq", "fuel", "unit", "geo", "year")

# Labels for the second and third digits of a building variant code, with defaults for unmapped digits.
HEATING_SYSTEMS = {"0": "Gas", "1": "Bio"}
OTHER_HEATING = "Strom"
REFURBISHMENTS = {"1": "Unsaniert", "2": "Saniert"}
OTHER_REFURBISHMENT = "Modern"
# The oldest age class has only an end year, and the newest has only a start year.
OLDEST_CLASS_END = 1859
OLDEST_CLASS_START = 1800
NEWEST_CLASS_END = 2023


def read_agency_records(files: DataFrame) -> DataFrame:
    """Read records from the latest response per request as a `fields` map, plus `period` and `unit`."""
    payload = F.from_json("text", "response struct<data: array<map<string, string>>>")
    records = explode_lines(
        newest(json_texts(files), per="scope"), payload.response.data, "fields"
    )
    fields = F.col("fields")
    return records.withColumns(
        {
            "period": parse_period_start(fields["period"]),
            "unit": first_non_empty(fields["unit"], fields["units"]),
        }
    )


def read_annual_capacity(
    files: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Read wide rows with one column per year, using only `first_year` to `last_year` inclusive."""
    if first_year > last_year:
        raise ValueError("the first year lies after the last")

    def parse_year_header(header: Column) -> Column:
        return F.when(
            whole_number(header).between(first_year, last_year), whole_number(header)
        )

    return read_delimited(
        files,
        {name: Field(name) for name in CAPACITY_KEY[:-1]},
        describe=parse_year_header,
    )


def get_latest_annual_capacities(lines: DataFrame) -> DataFrame:
    """Return the latest capacity per key and year. A null never overwrites an earlier value."""
    cells = with_columns_evaluated_once(
        unpivot_cells(lines).withColumnRenamed("column", "year"),
        capacity=number("cell"),
    )
    latest = latest_per_key(
        cells.where(F.isnotnull("capacity")), CAPACITY_KEY, [*FILE_ORDER, "column_no"]
    )
    return latest.select(*CAPACITY_KEY, "capacity")


_TYPOLOGY_COLUMNS = ("building_class", "age_class", "variant", "method", "heat_demand")


def read_building_sheets(files: DataFrame) -> DataFrame:
    """Read the latest version of each typology sheet, leaving merged cells unfilled."""
    return read_delimited(
        newest(files), {name: Field(name) for name in _TYPOLOGY_COLUMNS}, SEMICOLONS
    )


def _decode_variant_digit(
    position: int, labels: dict[str, str], default: str
) -> Column:
    digit = F.substring("variant", position, 1)
    return F.coalesce(
        *[F.when(digit == code, label) for code, label in labels.items()],
        F.lit(default)
    )


def building_types(lines: DataFrame) -> DataFrame:
    """Forward- and backward-fill the merged cells of each sheet, then decode variants and age classes."""
    heating = _decode_variant_digit(2, HEATING_SYSTEMS, OTHER_HEATING)
    refurbishment = _decode_variant_digit(3, REFURBISHMENTS, OTHER_REFURBISHMENT)
    first_year = whole_number(F.regexp_extract("age_class", r"\d{4}", 0))
    last_year = whole_number(F.regexp_extract("age_class", r"\d{4}\z", 0))
    age_label = F.col("age_class")
    for substring, replacement in ((" ... ", "-"), ("- ...", ""), ("... -", "")):
        age_label = F.replace(age_label, F.lit(substring), F.lit(replacement))
    return forward_backward_fill(
        lines, ["file_id"], "line_no", None, _TYPOLOGY_COLUMNS
    ).select(
        "file_name",
        F.col("line_no").alias("row_no"),
        F.concat_ws(
            "_", "building_class", age_label, refurbishment, heating, "method"
        ).alias("type_id"),
        "building_class",
        heating.alias("heating"),
        refurbishment.alias("refurbishment"),
        F.when(first_year == OLDEST_CLASS_END, OLDEST_CLASS_START)
        .otherwise(first_year)
        .alias("year_from"),
        F.coalesce(last_year, F.lit(NEWEST_CLASS_END)).alias("year_until"),
        comma_number("heat_demand").alias("heat_demand"),
    )
