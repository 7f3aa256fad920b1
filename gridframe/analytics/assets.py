"""Generation asset attributes and locations, reconciled across conflicting registers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import coalesce_sources
from gridframe.operators.ranking import first_per_key, latest_per_key


def get_registered_plants(plant_lines: DataFrame) -> DataFrame:
    """Deduplicate the plant register, keeping the first row with coordinates for each plant."""
    return first_per_key(
        plant_lines.dropna(subset=["lat", "lon"]), ["source_id"], ["line_id"]
    )


def compute_country_centroids(plants: DataFrame) -> DataFrame:
    """Compute the mean coordinates of the registered plants in each `country`."""
    return summarize(plants, ["country"], lat=F.avg("lat"), lon=F.avg("lon"))


def _parse_asset_codes() -> Column:
    """Extract asset codes from the Python-style set literals in `eic_code` and `project_id`."""
    tso_set = F.regexp_extract("project_id", r"'TSO':\s*\{([^}]*)\}", 1)
    code_arrays = [
        F.regexp_extract_all(text, F.lit("'([^']*)'"), 1)
        for text in (F.col("eic_code"), tso_set)
    ]
    return F.filter(
        F.flatten(F.array_compact(F.array(*code_arrays))),
        lambda code: ~F.lower(code).isin("nan", ""),
    )


def map_assets_to_plants(plants: DataFrame, unit_lines: DataFrame) -> DataFrame:
    """Map each `asset` code to the first registered plant that lists it or its parent unit (flagged `inherited`).

    Matches are deduplicated by code before joining to child assets, so a code listed by many plants does not
    cause join fan-out.
    """
    direct = first_per_key(
        plants.withColumn("asset", F.explode(_parse_asset_codes())),
        ["asset"],
        ["line_id"],
    )
    children = unit_lines.select(
        "asset", F.explode(F.array_compact("child_assets")).alias("child")
    ).distinct()
    inherited = (
        direct.join(children, "asset").drop("asset").withColumnRenamed("child", "asset")
    )
    matches = direct.withColumn("inherited", F.lit(False)).unionByName(
        inherited.withColumn("inherited", F.lit(True))
    )
    return first_per_key(matches, ["asset"], ["line_id", "inherited"])


def build_asset_register(
    overrides: DataFrame, unit_lines: DataFrame, plants: DataFrame
) -> DataFrame:
    """Build one row per asset found in any register, coalescing each attribute in order of source precedence.

    Manual overrides take priority. A plant matched through a parent unit contributes only its coordinates.
    """
    units = latest_per_key(
        unit_lines,
        ["asset"],
        [F.coalesce("valid_end", "valid_start"), "updated_at", "line_id"],
    )
    direct_attrs = {
        name: F.when(~F.col("inherited"), F.col(name))
        for name in ("name", "fuel", "country", "capacity_mw")
    }
    precedence = {
        "corrected_name": ["override.name"],
        "registered_name": ["plant.name", "unit.name"],
        "registered_technology": ["unit.technology", "plant.fuel"],
        "installed_mw": [
            "override.installed_mw",
            "unit.installed_mw",
            "plant.capacity_mw",
        ],
        "registered_country": ["override.country", "plant.country"],
        "lat": ["override.lat", "plant.lat"],
        "lon": ["override.lon", "plant.lon"],
    }
    sources = {
        "unit": units,
        "plant": map_assets_to_plants(plants, unit_lines).withColumns(direct_attrs),
        "override": overrides,
    }
    return coalesce_sources(sources, "asset", precedence, how="full")
