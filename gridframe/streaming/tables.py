"""Streaming jobs that maintain keyed tables and their derived tables, handling late and duplicate data.

The stored table is their only state, so data is never dropped for arriving late.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics import outages
from gridframe.analytics.weather import VALID_TIME_KEY, VINTAGE_ORDER
from gridframe.defaults import AS_OF
from gridframe.gapfill.refresh import refresh_linear_fill
from gridframe.plans.assets.outages import availability_table, read_register
from gridframe.plans.gapfill.series import (
    LINEAR_FILL_SETTINGS,
    LOAD_SPEC,
    with_fill_flags,
)
from gridframe.session import materialize
from gridframe.sources.tables import REVISION_ORDER, SERIES_KEYS, Sources
from gridframe.sources.warehouse import Warehouse
from gridframe.streaming.deliveries import (
    DEFAULT_NUM_BATCHES,
    await_queries,
    emit_changes,
    start,
    start_with_batch_id,
    stream_deliveries,
)

WEATHER_COLUMNS = (
    *VALID_TIME_KEY,
    "model",
    "retrieved_at",
    "temperature_c",
    "wind_80m_ms",
    "radiation_wm2",
)


def stream_generation_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert each batch into `generation`. A late-arriving older revision never overwrites a newer one."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table(
        "generation",
        ["ts", *SERIES_KEYS["area_generation"]],
        by_time="ts",
        period="day",
    )

    def process_batch(batch: DataFrame) -> None:
        table.upsert(batch.where(F.isnotnull("ts")), newer_by=REVISION_ORDER)

    await_queries(
        [
            start(
                stream_deliveries(sources, store, "area_generation", num_batches),
                store,
                "generation",
                process_batch,
            )
        ]
    )
    if not table.exists():
        process_batch(sources.empty("area_generation"))
    return table.read().select(
        *table.keys, "output_mw", "consumption_mw", *REVISION_ORDER
    )


def stream_latest_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert the latest forecast vintage per location and valid time into `latest_weather`, in any arrival order.

    Each batch writes its inserted and updated rows to `changes/latest_weather` exactly once.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("latest_weather", VALID_TIME_KEY, by_time="ts", period="day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        on_change = partial(emit_changes, store, table.name, batch_id)
        table.upsert(
            batch.select(*WEATHER_COLUMNS, "line_id"),
            newer_by=VINTAGE_ORDER,
            announce=on_change,
        )

    await_queries(
        [
            start_with_batch_id(
                stream_deliveries(sources, store, "weather_forecasts", num_batches),
                store,
                table.name,
                process_batch,
            )
        ]
    )
    if not table.exists():
        process_batch(sources.empty("weather_forecasts"), 0)
    return table.read().select(*WEATHER_COLUMNS)


def stream_gapfill_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert each batch of actual load into `streamed_load`, then gap-fill affected rows in `streamed_load_filled`."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    load_table = store.table("streamed_load", ["ts", *LOAD_SPEC.keys], by_time="ts")
    filled_table = store.table("streamed_load_filled", by_time="ts")

    def process_batch(batch: DataFrame) -> None:
        updates = batch.where(F.isnotnull("ts")).select(
            *LOAD_SPEC.columns, *REVISION_ORDER
        )
        load_table.upsert(updates, newer_by=REVISION_ORDER)
        refresh_linear_fill(
            store, load_table, filled_table, updates, LOAD_SPEC, LINEAR_FILL_SETTINGS
        )

    await_queries(
        [
            start(
                stream_deliveries(
                    sources, store, "area_load", num_batches, feed="actual"
                ),
                store,
                "load",
                process_batch,
            )
        ]
    )
    if not filled_table.exists():
        process_batch(sources.empty("area_load"))
    return with_fill_flags(filled_table.read())


def stream_availability_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
    num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert each batch of notices into `outage_pieces`, then recompute `availability` for the affected assets.

    The hourly horizon stays anchored at `as_of`; run `availability_refresh` to move all assets to a new horizon.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    segments = store.table("outage_pieces", outages.OUTAGE_SEGMENT_KEY, by_hash="asset")
    availability = availability_table(store)
    asset_register = materialize(read_register(sources).select("asset", "installed_mw"))

    def process_batch(batch: DataFrame) -> None:
        segments.upsert(batch, newer_by=outages.VERSION_ORDER)
        affected_assets = materialize(batch.select("asset").distinct())
        active_outages = outages.active_outages(
            segments.read_matching(affected_assets), as_of
        )
        availability.replace_groups(
            outages.compute_hourly_availability(active_outages, asset_register, as_of),
            affected_assets,
        )

    await_queries(
        [
            start(
                stream_deliveries(sources, store, "outage_notices", num_batches),
                store,
                "outages",
                process_batch,
            )
        ]
    )
    if not availability.exists():
        process_batch(sources.empty("outage_notices"))
    return availability.read()
