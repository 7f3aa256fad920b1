"""Readers for registries of units, plants, charging points, tariffs, map features and grid elements."""

from collections.abc import Sequence
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import record
from gridframe.functions.numbers import (
    DECIMAL_PATTERN,
    comma_number,
    number,
    whole_number,
)
from gridframe.functions.text import non_empty, to_sorted_json, trimmed
from gridframe.functions.times import parse_date
from gridframe.operators.joins import Lookup
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.sources.containers import check_xml, parse_xml_records
from gridframe.sources.delimited import Dialect, Field, read_delimited
from gridframe.sources.json_files import read_json
from gridframe.sources.landed import (
    filter_valid_lines,
    explode_lines,
    last_lines,
    newest,
    reject_lines,
    require_non_null,
)

# Candidate key fields for a registry record, in order of preference.
REGISTRY_KEY_FIELDS = ("UnitNumber", "Id")

# Bounding box of the mapped area (south, west, north, east) and the power tags to keep.
MAP_BOUNDING_BOX = (47.2, 5.5, 55.2, 15.5)
POWER_TAGS = ("plant", "generator", "substation")
PROMOTED_TAGS = ("power", "name", "operator", "voltage", "source")

# Missing or invalid tariff dates default to the sentinel. Dates after the limit overflow nanosecond timestamps.
OPEN_VALIDITY = "2100-01-01"
LAST_VALID_DATE = "2262-04-11"

HYDRO_PLANT_TYPES = {
    "ROR": "Run-of-river",
    "STO": "Storage",
    "PS": "Pumped storage",
    "Canal": "Canal",
}
MIN_PLAUSIBLE_YEAR = 1800


def read_registry_records(files: DataFrame) -> DataFrame:
    """Read record `fields` from the latest version of each XML shard, using the file name prefix as `table_name`."""
    return parse_xml_records(newest(check_xml(files))).withColumn(
        "table_name", F.substring_index("file_name", "_", 1)
    )


def list_registry_columns(records: DataFrame) -> DataFrame:
    """Return a (`table_name`, `field`) row for every field of every record. `field` is null for an empty shard."""
    return records.select(
        "table_name", F.explode_outer(F.map_keys("fields")).alias("field")
    )


def with_registry_keys(records: DataFrame) -> DataFrame:
    """Add the table's field names (`table_fields`), the `record_key` and a duplicate key flag (`key_repeats`)."""
    table_schemas = (
        list_registry_columns(records)
        .groupBy("table_name")
        .agg(F.collect_set("field").alias("table_fields"))
    )
    key_field = F.get(
        F.array_intersect(F.lit(list(REGISTRY_KEY_FIELDS)), "table_fields"), 0
    )
    keyed_records = Lookup(table_schemas, ["table_name"]).join(
        records, spread_by=["file_id", "line_no"]
    )
    keyed_records = keyed_records.withColumn(
        "record_key", non_empty(F.col("fields")[key_field])
    )

    key_counts = (
        keyed_records.where(F.isnotnull("record_key"))
        .groupBy("table_name", "record_key")
        .count()
    )
    duplicate_keys = Lookup(
        key_counts.where(F.col("count") > 1), ["table_name", "record_key"]
    )
    joined = duplicate_keys.join(
        keyed_records, "left", spread_by=["file_id", "line_no"]
    )
    return joined.withColumn("key_repeats", F.isnotnull("count")).drop("count")


def read_map_elements(files: DataFrame) -> DataFrame:
    """Read map elements with their `tags` and coordinates, falling back to the centre coordinates."""
    schema = """elements array<struct<
        type: string, id: string, lat: string, lon: string,
        center: struct<lat: string, lon: string>, tags: map<string, string>>>"""
    elements = explode_lines(
        read_json(files, schema), F.col("document.elements"), "_element"
    )
    coordinates = {
        axis: F.coalesce(number(f"_element.{axis}"), number(f"_element.center.{axis}"))
        for axis in ("lat", "lon")
    }
    return with_columns_evaluated_once(
        elements,
        element_type=non_empty("_element.type"),
        element_id=whole_number("_element.id", "long"),
        tags=F.col("_element.tags"),
        **coordinates,
    ).drop("document", "_element")


def power_feature_filter(
    bbox: Sequence[float] = MAP_BOUNDING_BOX, tags: Sequence[str] = POWER_TAGS
) -> Column:
    """Build a predicate matching elements with one of the power `tags` inside `bbox` (south, west, north, east)."""
    if len(bbox) != 4 or not all(isinstance(bound, Real) for bound in bbox):
        raise ValueError("the box needs four numbers: south, west, north and east")
    south, west, north, east = bbox
    in_bbox = F.col("lat").between(south, north) & F.col("lon").between(west, east)
    return in_bbox & F.col("tags")["power"].isin(*tags)


def power_features(elements: DataFrame, predicate: Column) -> DataFrame:
    """Take the latest version of each element, then filter by `predicate` and promote the main tags to columns."""
    features = last_lines(elements, ["element_id", "element_type"]).where(predicate)
    tag_columns = [F.col("tags")[tag].alias(tag) for tag in PROMOTED_TAGS]
    return features.select(
        "element_type",
        "element_id",
        *tag_columns,
        "lat",
        "lon",
        to_sorted_json("tags").alias("tags_json"),
    )


def _parse_coordinate(text: Column) -> Column:
    return number(F.btrim(F.translate(text, ",", "."), F.lit(" .")))


def read_charging_points(files: DataFrame) -> DataFrame:
    """Read charging points from the latest version of each file. Unparseable fields become null; the row is kept."""
    fields = {
        "operator": Field("Betreiber"),
        "postcode": Field("Postleitzahl", whole_number),
        "lat": Field("Breitengrad", _parse_coordinate),
        "lon": Field("Längengrad", comma_number),
        "power_kw": Field("Nennleistung [kW]", comma_number),
    }
    return read_delimited(
        newest(files),
        fields,
        Dialect(separator=";", preamble_lines=10, skip_empty_rows=True),
    )


def _parse_validity_date(text: Column) -> Column:
    parsed_date = parse_date(text)
    return F.when(
        parsed_date <= F.lit(LAST_VALID_DATE).cast("date"), parsed_date
    ).otherwise(F.lit(OPEN_VALIDITY).cast("date"))


def read_tariffs(files: DataFrame) -> DataFrame:
    """Read grid tariffs from the latest version of each Windows-1252 export."""
    fields = {
        "grid_no": Field("Netz_Nr"),
        "operator": Field("Betreiber"),
        "energy_price": Field("Arbeitspreis", comma_number),
        "valid_from": Field("Gueltig_Seit", _parse_validity_date),
        "valid_until": Field("Gueltig_Bis", _parse_validity_date),
    }
    return read_delimited(
        newest(files), fields, Dialect(separator=";", encoding="windows-1252")
    )


HYDRO_FIELDS = {
    "plant_id": Field("id"),
    **{
        name: Field(name)
        for name in ("name", "country", "plant_type", "dam_name", "reservoir_name")
    },
    "year": Field("year", whole_number),
    **{name: Field(name, number) for name in ("capacity_mw", "head_m", "volume_km3")},
    **{
        name: Field(name, number)
        for name in ("plant_lat", "plant_lon", "dam_lat", "dam_lon")
    },
}


def read_hydro_inventory(files: DataFrame) -> DataFrame:
    """Parse Latin-1 hydro plant inventories into typed rows without cleaning them."""
    return require_non_null(
        read_delimited(files, HYDRO_FIELDS, Dialect(encoding="ISO-8859-1")), "plant_id"
    )


def clean_hydro_plants(plants: DataFrame, last_year: int) -> DataFrame:
    """Decode plant types, set out-of-range years and sizes to null, and fall back to the dam's name and coordinates."""
    type_code = F.trim("plant_type")
    plant_type = F.coalesce(
        *[F.when(type_code == key, name) for key, name in HYDRO_PLANT_TYPES.items()],
        F.lit("Unknown"),
    )
    year = F.when(F.col("year").between(MIN_PLAUSIBLE_YEAR, last_year), F.col("year"))
    coordinate_source = (
        F.when(F.isnotnull("plant_lat") & F.isnotnull("plant_lon"), "Plant")
        .when(F.isnotnull("dam_lat") & F.isnotnull("dam_lon"), "Dam")
        .otherwise("Missing")
    )
    return plants.select(
        "plant_id",
        "name",
        "country",
        "capacity_mw",
        plant_type.alias("plant_type"),
        year.alias("year"),
        (year - year % 10).alias("decade"),
        F.coalesce(trimmed("reservoir_name"), trimmed("dam_name")).alias("reservoir"),
        *[
            F.when(F.col(size_col) >= 0, F.col(size_col)).alias(size_col)
            for size_col in ("head_m", "volume_km3")
        ],
        F.coalesce("plant_lat", "dam_lat").alias("lat"),
        F.coalesce("plant_lon", "dam_lon").alias("lon"),
        coordinate_source.alias("coordinate_source"),
    )


def read_grid_elements(files: DataFrame) -> DataFrame:
    """Read grid nodes and links, keeping the first two WKT `vertices`, which serve as a link's endpoints."""
    fields = {
        "element_id": Field("element_id"),
        "voltage_kv": Field("voltage_kv", whole_number),
        "wkt": Field("wkt"),
    }
    vertex_pattern = rf"\s*({DECIMAL_PATTERN})\s+({DECIMAL_PATTERN})\s*"
    kind = F.when(
        F.col("wkt").rlike(rf"^\s*POINT\s*\({vertex_pattern}\)\s*\z"), "node"
    ).when(
        F.col("wkt").rlike(
            rf"^\s*LINESTRING\s*\({vertex_pattern}(?:,{vertex_pattern})++\)\s*\z"
        ),
        "link",
    )
    lons, lats = (
        F.slice(F.regexp_extract_all("wkt", F.lit(vertex_pattern), group), 1, 2)
        for group in (1, 2)
    )
    vertices = F.zip_with(
        lons, lats, lambda lon, lat: record(lon=number(lon), lat=number(lat))
    )
    elements = with_columns_evaluated_once(
        read_delimited(files, fields), kind=kind, vertices=vertices
    )
    return reject_lines(elements, F.isnull("kind"), "missing or unreadable geometry")


def asset_overrides(files: DataFrame) -> DataFrame:
    """Return the latest manual override per asset. It fully replaces earlier ones, so an empty field clears its override."""
    fields = {
        **{name: Field(name) for name in ("asset", "name", "country")},
        **{name: Field(name, number) for name in ("installed_mw", "lat", "lon")},
    }
    return last_lines(
        filter_valid_lines(require_non_null(read_delimited(files, fields), "asset")),
        ["asset"],
    ).select(*fields)
