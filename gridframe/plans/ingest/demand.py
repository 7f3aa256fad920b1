"""Jobs that load demand-side files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridframe.feeds import demand
from gridframe.plans.ingest.steps import intake_new
from gridframe.sources.landed import filter_valid_lines, select_valid_files
from gridframe.sources.summaries import replace_indexed_groups
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse


def smart_meter_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append zipped half-hourly readings to `meter_readings`. A redelivered file replaces its previous rows."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("meter_readings", by_time="ts")
    with intake_new(
        sources, store, "smart_meters", demand.read_meter_readings
    ) as parsed:
        readings = filter_valid_lines(parsed).select(
            "meter", "tariff", "ts", "kwh", "file_name"
        )
        replace_indexed_groups(
            store, table, readings, select_valid_files(parsed, "file_name")
        )
    return table.read().drop("file_name")


def load_profile_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Unpivot industrial profiles with one column per quarter-hour into the long table `load_profiles`."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("load_profiles", by_hash="profile_id")
    with intake_new(sources, store, "load_profiles", demand.read_profiles) as parsed:
        profiles = filter_valid_lines(parsed)
        table.replace_groups(
            demand.unpivot_profiles(profiles), profiles.select("profile_id")
        )
    return table.read()


def parking_sessions_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    strip_offsets: bool = False
) -> DataFrame:
    """Load parking tickets into `parking_sessions`, with their ticket class and duration in whole minutes."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("parking_sessions", by_time="entered_at")
    columns = ("site", "ticket_id", "ticket_class", "entered_at", "left_at", "minutes")
    read_sessions = partial(demand.read_parking_sessions, strip_offsets=strip_offsets)
    with intake_new(sources, store, "parking_tickets", read_sessions) as parsed:
        replace_indexed_groups(
            store,
            table,
            filter_valid_lines(parsed).select(*columns, "file_name"),
            select_valid_files(parsed, "file_name"),
        )
    return table.read().select(*columns)
