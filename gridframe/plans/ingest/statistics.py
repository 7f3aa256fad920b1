"""Ingestion jobs for official statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.feeds import statistics
from gridframe.functions.text import to_sorted_json
from gridframe.operators.reshape import extract_measures
from gridframe.plans.ingest.steps import intake_new, publish_latest
from gridframe.session import meanwhile
from gridframe.sources.landed import filter_valid_lines, select_valid_files
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse


def agency_statistics_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load API records with an unknown schema into `agency_values` as measure rows, overwriting each request's rows.

    Also stores the raw records and publishes the latest value per request, dimension and measure.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    raw_table = store.table("agency_raw", by_hash="scope")
    table = store.table("agency_values", by_hash="scope")
    lineage_columns = ("scope", "file_id", "fetched_at", "line_no")
    measure_columns = ("measure", "period", "dimension", "unit", "value")
    with intake_new(
        sources, store, "agency_statistics", statistics.read_agency_records
    ) as parsed:
        records = filter_valid_lines(parsed)
        requests = select_valid_files(parsed, "scope")
        raw_records = records.select(
            *lineage_columns, to_sorted_json("fields").alias("payload_json")
        )
        with meanwhile(spark, lambda: raw_table.replace_groups(raw_records, requests)):
            measures = extract_measures(records, statistics.AGENCY_RESERVED_FIELDS)
            table.replace_groups(
                measures.select(*lineage_columns, *measure_columns), requests
            )
            publish_latest(
                store, "agency", table, ["scope", "dimension", "measure"], "period"
            )
    return table.read().select(
        "scope", F.col("line_no").alias("record_no"), *measure_columns
    )


def annual_capacity_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    first_year: int = 2019,
    last_year: int = 2025,
) -> DataFrame:
    """Unpivot capacity statistics with one column per year and upsert them into `annual_capacity`."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("annual_capacity", statistics.CAPACITY_KEY)
    reader = partial(
        statistics.read_annual_capacity, first_year=first_year, last_year=last_year
    )
    with intake_new(
        sources, store, "annual_capacity", reader, selection=f"{first_year}-{last_year}"
    ) as parsed:
        table.upsert(
            statistics.get_latest_annual_capacities(filter_valid_lines(parsed))
        )
    return table.read()


def building_typology_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse typology sheets with merged cells and load the decoded rows into `building_types`."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("building_types")
    with intake_new(
        sources, store, "building_types", statistics.read_building_sheets
    ) as parsed:
        table.replace_groups(
            statistics.building_types(filter_valid_lines(parsed)),
            select_valid_files(parsed, "file_name"),
        )
    return table.read()
