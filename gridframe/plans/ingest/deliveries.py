"""Jobs that load raw delivery tables into keyed warehouse tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.analytics.assets import get_registered_plants
from gridframe.analytics.system import net_generation, pivot_net_generation
from gridframe.defaults import AS_OF
from gridframe.operators.aggregates import summarize
from gridframe.operators.ranking import estimate_num_partitions
from gridframe.operators.reshape import conform_to_schema, union_all
from gridframe.plans.assets.outages import refresh_availability
from gridframe.session import run_concurrently, materialize
from gridframe.sources.tables import REVISION_ORDER, SCHEMAS, SERIES_KEYS, Sources
from gridframe.sources.warehouse import Warehouse

NOTICE_KEY = (
    "instance",
    "version",
    "asset",
    "outage_start",
    "outage_end",
    "series_start",
    "series_end",
    "status",
    "outage_type",
)


def plant_registry_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Conform the plant registry to its schema and upsert one geolocated row per plant into `power_plants`."""
    registry = spark.read.parquet(Sources(spark, data_dir).path("power_plants"))
    table = Warehouse(spark, warehouse).table("power_plants", ["source_id"])
    table.upsert(
        get_registered_plants(
            conform_to_schema(registry, StructType.fromDDL(SCHEMAS["power_plants"]))
        ).drop("line_id")
    )
    return table.read()


def net_generation_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return net generation per technology, and upsert it into the wide table `net_generation`.

    The table has one column per technology. A new technology adds a column that is null in older rows.
    """
    generation = materialize(
        net_generation(Sources(spark, data_dir).current("area_generation"))
    )
    key_columns = ("ts", "resolution", "area", "area_type")
    table = Warehouse(spark, warehouse).table(
        "net_generation", key_columns, by_time="ts", evolving=True
    )
    repartitioned = generation.repartitionByRange(
        estimate_num_partitions(spark, generation.count()), *key_columns
    )
    table.upsert(pivot_net_generation(repartitioned, key_columns), dealt=True)
    return generation


def market_tables_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the five market tables' deliveries into `current/<table>`, and return their row counts and time ranges.

    An older revision never overwrites a newer one, so a run can process any subset of the deliveries, in any order.
    Empty tables are omitted from the result.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)

    def refresh_table(name: str) -> DataFrame:
        table = store.table(
            f"current/{name}", ["ts", *SERIES_KEYS[name]], by_time="ts", period="day"
        )
        deliveries = sources.deliveries(name).where(F.isnotnull("ts"))
        repartitioned = deliveries.repartitionByRange(
            estimate_num_partitions(spark, deliveries.count()), *table.keys
        )
        table.upsert(repartitioned, newer_by=REVISION_ORDER, dealt=True)
        return table.read().select(F.lit(name).alias("table_name"), "ts", "updated_at")

    stored_rows = union_all(
        run_concurrently(spark, [partial(refresh_table, name) for name in SERIES_KEYS])
    )
    time_aggs = {
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "last_update": F.max("updated_at"),
    }
    return summarize(
        stored_rows, ["table_name"], current_rows=F.count("*"), **time_aggs
    )


def outage_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    then_refresh_availability: bool = False,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the full notice history into `outage_notices`, keeping one row per version of each outage segment."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("outage_notices", NOTICE_KEY, by_hash="instance")
    table.upsert(sources.deliveries("outage_notices"), newer_by=REVISION_ORDER)
    if then_refresh_availability:
        refresh_availability(sources, store, table.read(), as_of)
    return table.read().select(
        *NOTICE_KEY,
        "area",
        "technology",
        "available_mw",
        "reason",
        "reason_text",
        "updated_at",
    )
