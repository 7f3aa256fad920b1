"""Ingestion jobs for grid operation data: balancing values, reserve tenders and grid frequency."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.feeds import balancing
from gridframe.functions.times import MICROSECOND, shift_time
from gridframe.operators.merge import RequestWindows
from gridframe.plans.ingest.steps import (
    intake_new,
    publish_coverage,
    publish_latest,
    replace_windows,
)
from gridframe.session import run_concurrently, meanwhile
from gridframe.sources.landed import filter_valid_lines, select_valid_files
from gridframe.sources.summaries import replace_indexed_groups
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse


def _to_raw_json_rows(parsed: DataFrame) -> DataFrame:
    """Serialize valid wide-format lines as JSON, keeping their file metadata and line numbers."""
    payload = balancing.wide_line_to_json().alias("payload_json")
    return filter_valid_lines(parsed).select(
        "file_id", "file_name", "scope", "fetched_at", "line_no", payload
    )


def balancing_values_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest wide-format balancing files into `balancing_values`, overwriting each download's inclusive time window.

    Also stores the raw lines, and publishes the latest value per zone and direction and the coverage per endpoint.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("balancing_values", by_time="ts_from")
    raw_table = store.table("balancing_raw", by_time="fetched_at")
    with (
        intake_new(sources, store, "balancing", balancing.read_balancing) as parsed,
        meanwhile(
            spark,
            lambda: raw_table.replace_groups(
                _to_raw_json_rows(parsed),
                select_valid_files(parsed, "file_id", "fetched_at"),
            ),
        ),
    ):
        downloads = select_valid_files(
            parsed, "file_id", "scope", "window_start", "window_end"
        ).withColumns(
            {
                "start": F.col("window_start"),
                "end": shift_time("window_end", MICROSECOND),
            }
        )
        windows = RequestWindows(downloads, clear_untimed=True)
        replace_windows(
            table,
            balancing.balancing_values(filter_valid_lines(parsed)),
            windows,
            F.col("ts_from"),
        )

    keys_by_publisher = {
        publish_latest: ["scope", "zone", "direction"],
        publish_coverage: ["scope"],
    }
    publish_kwargs = {
        "store": store,
        "name": "balancing",
        "table": table,
        "time": "ts_from",
        "scope": "endpoint",
    }
    run_concurrently(
        spark,
        [
            partial(publish, keys=keys, **publish_kwargs)
            for publish, keys in keys_by_publisher.items()
        ],
    )
    values = table.read().withColumnRenamed("scope", "endpoint")
    return values.select(
        "endpoint", "ts_from", "ts_to", "zone", "direction", "unit", "value", "file_id"
    )


def reserve_tender_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest reserve tender sheets as dated measure rows and raw rows, overwriting earlier rows from the same file."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("reserve_tender_values", by_time="delivery_date")
    raw_table = store.table("reserve_tender_raw", by_time="fetched_at")
    with (
        intake_new(sources, store, "reserve_tenders", balancing.read_tenders) as parsed,
        meanwhile(
            spark,
            lambda: replace_indexed_groups(
                store,
                raw_table,
                _to_raw_json_rows(parsed),
                select_valid_files(parsed, "file_name"),
            ),
        ),
    ):
        replace_indexed_groups(
            store,
            table,
            balancing.unpivot_tender_measures(filter_valid_lines(parsed)),
            select_valid_files(parsed, "file_name"),
        )
    return table.read()


def grid_frequency_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append zipped per-second readings to `grid_frequency`. A redelivered file overwrites its earlier rows."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("grid_frequency", by_time="ts")
    with intake_new(
        sources, store, "grid_frequency", balancing.read_frequency
    ) as parsed:
        readings = filter_valid_lines(parsed).select(
            "station", "ts", "frequency_hz", "file_name"
        )
        replace_indexed_groups(
            store, table, readings, select_valid_files(parsed, "file_name")
        )
    return table.read().drop("file_name")
