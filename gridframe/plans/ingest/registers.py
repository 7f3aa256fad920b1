"""Jobs that load registries of units, plants, charging points, tariffs and grid elements."""

import re
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics.geography import locate_grid_elements
from gridframe.defaults import AS_OF
from gridframe.feeds import registers
from gridframe.functions.text import non_empty
from gridframe.operators.reshape import (
    collect_top_field_names,
    expand_fields_to_columns,
)
from gridframe.plans.ingest.steps import intake, intake_new
from gridframe.session import run_concurrently, materialize, meanwhile
from gridframe.sources.landed import filter_valid_lines, last_lines, select_valid_files
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse


def _safe_folder_name(prefix: str) -> str:
    """Escape a file name prefix for use as a folder name. Prefixes contain no underscores, so names cannot collide."""
    return "t_" + re.sub("[^A-Za-z0-9]", lambda match: f"_{ord(match[0]):x}_", prefix)


def unit_registry_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load XML registry shards into one table per file name prefix, and return every record's fields in long format.

    The schemas under `unit_registry` evolve as shards add new fields, and `unit_registry_records` stores each record
    with only its own fields. Duplicate keys are reported in `unit_registry_repeated_keys` and do not fail the load.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    records_table = store.table("unit_registry_records", by_hash="file_name")
    with intake_new(
        sources, store, "unit_registry", registers.read_registry_records
    ) as parsed:
        records = filter_valid_lines(parsed).select(
            "file_id", "file_name", "line_no", "table_name", "fields"
        )
        fields_by_prefix = collect_top_field_names(
            registers.list_registry_columns(parsed.where(F.isnull("problem")))
        )
        file_names = select_valid_files(parsed, "file_name")

        def write_records(prefix: str) -> None:
            rows = records.where(F.col("table_name") == prefix).select(
                "file_name", "line_no", "fields"
            )
            table = store.table(
                f"unit_registry/{_safe_folder_name(prefix)}",
                by_hash="file_name",
                evolving=True,
            )
            table.replace_groups(
                expand_fields_to_columns(rows, *fields_by_prefix[prefix]), file_names
            )

        with meanwhile(
            spark,
            lambda: run_concurrently(
                spark, [partial(write_records, prefix) for prefix in fields_by_prefix]
            ),
        ):
            records_table.replace_groups(records, file_names)
            keyed_records = registers.with_registry_keys(records_table.read())
            duplicate_keys = (
                keyed_records.where("key_repeats")
                .groupBy("table_name", "record_key")
                .agg(F.count("*").alias("records"))
            )
            store.table("unit_registry_repeated_keys").replace(duplicate_keys)

    return keyed_records.withColumn("field", F.explode("table_fields")).select(
        "file_name",
        F.col("line_no").alias("record_no"),
        "field",
        "table_name",
        "record_key",
        non_empty(F.col("fields")[F.col("field")]).alias("value"),
        "key_repeats",
    )


def map_features_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    box: Sequence[float] = registers.MAP_BOUNDING_BOX,
    tags: Sequence[str] = registers.POWER_TAGS,
) -> DataFrame:
    """Overwrite `power_features` with the map elements in a bounding box (south, west, north, east), and store counts."""
    feature_filter = registers.power_feature_filter(box, tags)
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    with intake(
        store,
        "map_features",
        registers.read_map_elements(sources.landed("map_features")),
    ) as parsed:
        features = store.publish(
            "power_features",
            registers.power_features(filter_valid_lines(parsed), feature_filter),
        )
        store.table("power_feature_counts").replace(
            features.groupBy("power").agg(F.count("*").alias("features"))
        )
    return features


def charging_points_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite `charging_points` with the latest registries, cleaning decimal commas and symbols in coordinates."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    with intake(
        store,
        "charging_points",
        registers.read_charging_points(sources.landed("charging_points")),
    ) as parsed:
        points = filter_valid_lines(parsed).select(
            "file_name", "operator", "postcode", "lat", "lon", "power_kw"
        )
        return store.publish("charging_points", points)


def grid_tariff_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load grid tariff exports into `grid_tariffs`, using 2100-01-01 for open-ended or unparseable validity dates."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("grid_tariffs")
    columns = (
        "file_name",
        "grid_no",
        "operator",
        "energy_price",
        "valid_from",
        "valid_until",
    )
    with intake_new(sources, store, "grid_tariffs", registers.read_tariffs) as parsed:
        table.replace_groups(
            filter_valid_lines(parsed).select(*columns),
            select_valid_files(parsed, "file_name"),
        )
    return table.read()


def hydro_plants_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the hydro plant inventory into `hydro_plants_raw`, and a cleaned version into `hydro_plants`."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    with intake(
        store,
        "hydro_plants",
        registers.read_hydro_inventory(sources.landed("hydro_plants")),
    ) as parsed:
        plants = last_lines(filter_valid_lines(parsed), ["plant_id"]).select(
            *registers.HYDRO_FIELDS
        )
        raw_plants = store.publish("hydro_plants_raw", plants)
        return store.publish(
            "hydro_plants", registers.clean_hydro_plants(raw_plants, as_of.year)
        )


def grid_topology_regions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    region_level: int = 2,
) -> DataFrame:
    """Load the transmission grid into `grid_nodes` and `grid_links`, assigning map regions at `region_level`."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    regions = sources.deliveries("map_regions").where(
        F.col("region_level") == region_level
    )
    with intake(
        store,
        "grid_topology",
        registers.read_grid_elements(sources.landed("grid_topology")),
    ) as parsed:
        # Deduplicate before dropping rejected rows, so a withdrawn element does not fall back to a stale geometry.
        elements = filter_valid_lines(
            last_lines(parsed.where(F.isnotnull("line_no")), ["element_id"])
        )
        located_elements = materialize(locate_grid_elements(elements, regions))
        nodes = located_elements.where(F.col("kind") == "node")
        links = located_elements.where(F.col("kind") == "link")
        with meanwhile(
            spark, lambda: store.table("grid_links").replace(links.drop("kind"))
        ):
            region = F.col("from_region").alias("region")
            store.table("grid_nodes").replace(
                nodes.select("element_id", "voltage_kv", region)
            )
    return located_elements
