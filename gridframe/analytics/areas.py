"""Country lookup, area type selection and neighbour pairs for market areas."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import record, explode_structs
from gridframe.functions.market import area_type_rank, country_in_label, is_bidding_zone
from gridframe.functions.times import DAY
from gridframe.operators.aggregates import summarize
from gridframe.operators.ranking import first_per_key

# How long an area or border remains listed after its latest record.
AREA_LOOKBACK = 730 * DAY

# Country codes that European sources use instead of the ISO 3166 codes.
COUNTRY_CODE_ALIASES = {"UK": "GB", "EL": "GR"}


def get_countries(regions: DataFrame) -> DataFrame:
    """Return the `country_code`, `country_name` and `area_aliases` of the top-level map regions."""
    top_level = regions.where(F.col("region_level") == 0)
    return top_level.select(
        F.col("region_id").alias("country_code"),
        F.col("name").alias("country_name"),
        "area_aliases",
    )


def with_country_code(
    df: DataFrame,
    regions: DataFrame,
    area_col: str = "area",
    output_col: str = "country_code",
    synonyms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each area's country code by alias lookup, falling back to the code in its label, mapped via `synonyms`."""
    aliases = get_countries(regions).select(
        F.explode("area_aliases").alias(area_col), "country_code"
    )
    joined = df.join(
        summarize(aliases, [area_col], _listed_by=F.min("country_code")),
        area_col,
        "left",
    )
    label_code = country_in_label(area_col)
    synonym_exprs = [
        F.when(label_code == code, synonym)
        for code, synonym in (synonyms or {}).items()
    ]
    return joined.withColumn(
        output_col, F.coalesce("_listed_by", *synonym_exprs, label_code)
    ).drop("_listed_by")


def with_country(
    df: DataFrame, regions: DataFrame, synonyms: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the `country_code` and `country_name` of each row's `area`."""
    with_code = with_country_code(df, regions, synonyms=synonyms)
    return with_code.join(
        get_countries(regions).drop("area_aliases"), "country_code", "left"
    )


def select_preferred_area_type(
    df: DataFrame, time_col: str = "ts", first: Sequence[Column] = ()
) -> DataFrame:
    """Select one `area_type` per `area`, along with its `latest` timestamp.

    Types are ranked by the `first` expressions, then by priority (bidding zone, control area, country), then by most
    recent data, then by name.
    """
    area_types = summarize(df, ["area", "area_type"], latest=F.max(time_col))
    return first_per_key(
        area_types, ["area"], [*first, area_type_rank(), F.desc("latest"), "area_type"]
    )


def main_types(actual_load_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Select the `area_type` used to analyse each area's load and generation, preferring a pure bidding zone."""
    recent_load = actual_load_lines.where(F.col("ts") >= as_of - AREA_LOOKBACK)
    return select_preferred_area_type(recent_load, first=[~is_bidding_zone()]).drop(
        "latest"
    )


def build_area_directory(
    prices: DataFrame,
    actual_load_lines: DataFrame,
    regions: DataFrame,
    as_of: datetime,
    synonyms: Mapping[str, str] | None = None,
) -> DataFrame:
    """List areas with recent price or load data, with their country, main type and whether they have both."""
    recent_prices = prices.where(F.col("ts") >= as_of - AREA_LOOKBACK)
    price_areas = summarize(
        recent_prices, ["area"], is_zone=F.bool_or(is_bidding_zone())
    )
    areas = price_areas.join(main_types(actual_load_lines, as_of), "area", "full")
    has_both = F.isnotnull("area_type") & F.col("is_zone").eqNullSafe(True)
    return with_country(areas, regions, synonyms).select(
        "area",
        "country_code",
        "country_name",
        F.col("area_type").alias("main_type"),
        has_both.alias("has_both"),
    )


def explode_border_directions(border_rows: DataFrame) -> DataFrame:
    """Explode each border row into an Export row and an Import row, adding `area`, `neighbour` and `direction`."""
    export_struct = record(
        area="out_area", neighbour="in_area", direction=F.lit("Export")
    )
    import_struct = record(
        area="in_area", neighbour="out_area", direction=F.lit("Import")
    )
    return border_rows.select("*", explode_structs(export_struct, import_struct))


def is_export() -> Column:
    """Return whether a row from `explode_border_directions` is an export from its area."""
    return F.col("direction") == "Export"


def neighbours(capacity_lines: DataFrame, since: datetime) -> DataFrame:
    """Return pairs of different areas with transfer capacity between them at or after `since`, in both directions."""
    borders = capacity_lines.where(
        (F.col("ts") >= since) & (F.col("out_area") != F.col("in_area"))
    )
    return explode_border_directions(borders).select("area", "neighbour").distinct()
