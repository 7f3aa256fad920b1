"""Point-in-polygon spatial join, implemented as an equi-join on grid cells in planar coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName, as_column, record
from gridframe.functions.numbers import floor_div
from gridframe.operators.joins import Lookup

# Quantize coordinates to integers (about 1 cm resolution) so that the point-on-boundary test is exact.
UNITS_PER_DEGREE = 10_000_000
CELL_DEGREES = 0.25


def _units(degrees: ColumnOrName) -> Column:
    return F.rint(as_column(degrees) * UNITS_PER_DEGREE).try_cast("long")


def _edges_by_cell(regions: DataFrame, cell_size: int) -> DataFrame:
    """Build a spatial index: one row per region and candidate cell, with its edges in that cell's latitude band."""
    ring = F.col("ring")
    edges = F.zip_with(
        ring,
        F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1)),
        lambda a, b: record(
            x1=_units(a.lon), y1=_units(a.lat), x2=_units(b.lon), y2=_units(b.lat)
        ),
    )
    south = F.least("edge.y1", "edge.y2")
    north = F.greatest("edge.y1", "edge.y2")
    west = F.min(F.least("edge.x1", "edge.x2"))
    east = F.max(F.greatest("edge.x1", "edge.x2"))
    return (
        regions.select("region_id", F.explode("rings").alias("ring"))
        .select("region_id", F.explode(edges).alias("edge"))
        .withColumn(
            "_row",
            F.explode(
                F.sequence(floor_div(south, cell_size), floor_div(north, cell_size))
            ),
        )
        .groupBy("region_id", "_row")
        .agg(
            F.collect_list("edge").alias("_edges"),
            F.sequence(floor_div(west, cell_size), floor_div(east, cell_size)).alias(
                "columns"
            ),
        )
        .select("region_id", "_row", F.explode("columns").alias("_column"), "_edges")
    )


def _contains_point(edges: ColumnOrName, x: Column, y: Column) -> Column:
    """Ray casting test: true if an eastward ray crosses an odd number of edges and the point is not on an edge."""

    def cross_product(edge: Column) -> Column:
        return (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)

    def is_on_edge(edge: Column) -> Column:
        in_x_range = x.between(F.least(edge.x1, edge.x2), F.greatest(edge.x1, edge.x2))
        in_y_range = y.between(F.least(edge.y1, edge.y2), F.greatest(edge.y1, edge.y2))
        return in_x_range & in_y_range & (cross_product(edge) == 0)

    def ray_crosses_edge(edge: Column) -> Column:
        return ((edge.y1 > y) != (edge.y2 > y)) & (
            (cross_product(edge) > 0) == (edge.y2 > edge.y1)
        )

    return (F.size(F.filter(edges, ray_crosses_edge)) % 2 == 1) & ~F.exists(
        edges, is_on_edge
    )


def assign_regions(
    points: DataFrame,
    regions: DataFrame,
    how: str = "inner",
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Join points (`lon`, `lat`) to the `region_id` of every region that contains them.

    Containment uses the even-odd rule on the region's `rings`, so islands are included while holes (lakes)
    and boundary points are excluded. Each point is tested only against nearby regions, and only against
    their edges in its latitude band.
    """
    cell_size = round(cell_degrees * UNITS_PER_DEGREE)
    spatial_index = Lookup(_edges_by_cell(regions, cell_size), ["_row", "_column"])
    x, y = F.col("_x"), F.col("_y")
    indexed_points = points.withColumns({"_x": _units("lon"), "_y": _units("lat")})
    indexed_points = indexed_points.withColumns(
        {"_row": floor_div(y, cell_size), "_column": floor_div(x, cell_size)}
    )
    joined = spatial_index.join(
        indexed_points, how, spread_by=[x, y], also=_contains_point("_edges", x, y)
    )
    return joined.select(*points.columns, "region_id")
