"""Spatial joins and aggregations over map regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import Lookup
from gridframe.operators.ranking import add_row_numbers
from gridframe.operators.spatial import assign_regions


def map_cells_to_regions(cells: DataFrame, regions: DataFrame) -> DataFrame:
    """Map each grid cell to the regions containing it. Containment is tested once per cell, not per cell and hour."""
    return assign_regions(cells.select("lat", "lon").distinct(), regions)


def compute_regional_means(
    cells: DataFrame, cell_regions: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Compute unweighted means per region and timestamp, using the mapping from `map_cells_to_regions`.

    All cells have similar row counts, so the join key is not skewed.
    """
    mean_aggs = {name: F.avg(name) for name in variables}
    return summarize(
        cells.join(cell_regions, ["lat", "lon"]),
        ["region_id", "ts"],
        cells=F.count("*"),
        **mean_aggs
    )


def locate_grid_elements(elements: DataFrame, regions: DataFrame) -> DataFrame:
    """Find the regions of each grid element's first two vertices, using the lowest id where regions overlap."""
    element_keys = ["element_id", "kind", "voltage_kv"]
    exploded = elements.select(
        *element_keys, F.posexplode("vertices").alias("end", "vertex")
    )
    vertices = exploded.select(*element_keys, "end", "vertex.*")
    endpoint_aggs = {
        name: F.min(F.when(F.col("end") == index, F.col("region_id")))
        for index, name in enumerate(("from_region", "to_region"))
    }
    return summarize(
        assign_regions(vertices, regions, "left"), element_keys, **endpoint_aggs
    )


def spatial_coverage(codes: DataFrame, regions: DataFrame) -> DataFrame:
    """List the distinct region `code`s per `dataset`, known regions first, with the known regions' bounding box."""
    points = F.flatten("rings")
    bbox_aggs = {
        "west": F.min(F.array_min(points["lon"])),
        "south": F.min(F.array_min(points["lat"])),
        "east": F.max(F.array_max(points["lon"])),
        "north": F.max(F.array_max(points["lat"])),
    }
    region_lookup = regions.select(
        F.col("region_id").alias("code"), F.col("name").alias("region_name"), "rings"
    )
    coverage = (
        codes.where(F.isnotnull("code")).distinct().join(region_lookup, "code", "left")
    )
    ranked = add_row_numbers(
        coverage.drop("rings"), [F.isnull("region_name"), "code"], ["dataset"]
    )
    with_bbox = Lookup(summarize(coverage, ["dataset"], **bbox_aggs), ["dataset"]).join(
        ranked, spread_by=["code"]
    )
    return with_bbox.select("dataset", "code", "region_name", "position", *bbox_aggs)
