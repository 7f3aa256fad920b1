"""Jobs that load gas market files."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.feeds import gas
from gridframe.functions.text import to_sorted_json
from gridframe.functions.times import DAY, floor_time, shift_time, utc_midnight
from gridframe.operators.merge import RequestWindows
from gridframe.operators.ranking import mark_latest
from gridframe.operators.reshape import extract_measures, union_all
from gridframe.plans.ingest.steps import (
    intake_new,
    publish_latest,
    replace_windows,
    resume_from,
)
from gridframe.session import run_concurrently, materialize, meanwhile
from gridframe.sources.landed import filter_valid_lines, last_lines, select_valid_files
from gridframe.sources.summaries import replace_indexed_groups
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse

FLOW_TABLES = {
    gas.PHYSICAL_FLOW: "physical_flow",
    gas.ALLOCATION: "allocation",
    gas.FIRM_CAPACITY: "firm_technical",
}
OTHER_FLOW_TABLE = "other"
FLOW_COLUMNS = (
    "indicator",
    "operator",
    "point",
    "direction",
    "period_from",
    "period_to",
    "value",
    "file_id",
)
FLOW_HISTORY_START = datetime(2024, 1, 1, tzinfo=UTC)

_DOWNLOAD_COLUMNS = ("file_id", "scope", "window_start", "window_end")


def _expand_to_full_days(downloads: DataFrame) -> DataFrame:
    """Expand each request window to full UTC days, including its start and end dates."""
    first_day = floor_time("window_start", DAY)
    last_day = floor_time("window_end", DAY)
    return downloads.withColumns({"start": first_day, "end": shift_time(last_day, DAY)})


def gas_flow_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    history_start: datetime = FLOW_HISTORY_START,
) -> DataFrame:
    """Load hourly gas records into one table per indicator under `gas_flows`. Each download overwrites its window.

    Later runs only modify rows from one day before the latest stored day onwards, and none before `history_start`.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table_name_cases = [
        F.when(F.col("indicator") == indicator, name)
        for indicator, name in FLOW_TABLES.items()
    ]
    table_name = F.coalesce(*table_name_cases, F.lit(OTHER_FLOW_TABLE))
    with intake_new(sources, store, "gas_flows", gas.read_flows) as parsed:
        records = filter_valid_lines(parsed)
        windows = gas.get_flow_request_windows(records)

        def load_table(name: str) -> DataFrame:
            table = store.table(f"gas_flows/{name}", by_time="period_from")
            since = resume_from(table, DAY, step=DAY)
            rows = records.where(table_name == name).select(
                *FLOW_COLUMNS, "unit", "scope"
            )
            replace_windows(
                table,
                rows,
                windows,
                F.col("period_from"),
                since and max(since, history_start),
            )
            return table.read().select(*FLOW_COLUMNS)

        table_names = [*FLOW_TABLES.values(), OTHER_FLOW_TABLE]
        return union_all(
            run_concurrently(spark, [partial(load_table, name) for name in table_names])
        )


def gas_storage_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load daily storage and LNG inventories into `gas_storage`, and return one row per site and gas day.

    Each download overwrites the days in its request window, unless it contains no valid records.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("gas_storage", by_time="gas_day")
    with intake_new(sources, store, "gas_storage", gas.read_storage) as parsed:
        records = filter_valid_lines(parsed)
        windows = RequestWindows(
            _expand_to_full_days(records.select(*_DOWNLOAD_COLUMNS).distinct())
        )
        replace_windows(
            table,
            records.drop("feed", "window_start", "window_end"),
            windows,
            utc_midnight("gas_day"),
        )

    key_columns = ["scope", "code", "gas_day"]
    inventories = materialize(
        last_lines(table.read(), key_columns).select(
            *key_columns, *gas.STORAGE_MEASURES
        )
    )
    return mark_latest(inventories, ["scope", "code"], ["gas_day"])


def _store_latest_raw_report(store: Warehouse, parsed: DataFrame) -> None:
    latest_files = (
        select_valid_files(parsed, "scope", "file_id")
        .groupBy("scope")
        .agg(F.max("file_id").alias("file_id"))
    )
    records = filter_valid_lines(parsed).join(
        latest_files.select("file_id"), "file_id", "left_semi"
    )
    raw_records = records.select(
        "scope",
        "file_id",
        "fetched_at",
        "line_no",
        to_sorted_json("fields").alias("payload_json"),
    )
    replace_indexed_groups(
        store,
        store.table("gas_report_raw", by_time="fetched_at"),
        raw_records,
        latest_files.select("scope"),
    )


def gas_report_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load XML reports of any schema as measure rows in `gas_report_values`. Each download overwrites its date range.

    Also stores the raw records of each report's latest download, and publishes the latest value of each measure.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("gas_report_values", by_time="gas_day")
    columns = ("measure", "scope", "gas_day", "dimension", "status", "unit", "value")
    with (
        intake_new(sources, store, "gas_reports", gas.read_reports) as parsed,
        meanwhile(spark, lambda: _store_latest_raw_report(store, parsed)),
    ):
        measures = extract_measures(
            filter_valid_lines(parsed), gas.REPORT_RESERVED_FIELDS
        )
        windows = RequestWindows(
            _expand_to_full_days(select_valid_files(parsed, *_DOWNLOAD_COLUMNS)),
            clear_untimed=True,
        )
        rows = measures.select("file_id", "line_no", *columns, "fetched_at")
        replace_windows(table, rows, windows, utc_midnight("gas_day"))
        publish_latest(
            store, "gas_report", table, ["scope", "measure", "dimension"], "gas_day"
        )
    return table.read().select("file_id", F.col("line_no").alias("record_no"), *columns)


def capacity_booking_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load booking API responses into `capacity_bookings` as numbered records with canonical JSON and a hash key."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table(
        "capacity_bookings",
        ["file_id", "record_no"],
        by_time="fetched_at",
        indexed="file_id",
    )
    with intake_new(sources, store, "capacity_bookings", gas.read_bookings) as parsed:
        records = filter_valid_lines(parsed).withColumnRenamed("line_no", "record_no")
        table.upsert(
            records.select(
                *table.keys, "scope", "payload_json", "record_key", "fetched_at"
            )
        )
    return table.read().drop("fetched_at")
