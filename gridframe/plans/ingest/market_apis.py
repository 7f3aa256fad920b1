"""Jobs that load market API responses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.feeds import market_apis
from gridframe.feeds.market_apis import (
    DATASETS,
    HORIZON_KEY,
    INTERVAL_KEY,
    PRICE_DATASETS,
)
from gridframe.operators.joins import Lookup
from gridframe.operators.reshape import union_all
from gridframe.plans.ingest.steps import intake_new
from gridframe.session import run_concurrently, meanwhile
from gridframe.sources import paths
from gridframe.sources.csv_export import read_csv, write_csv
from gridframe.sources.landed import filter_valid_lines, last_lines
from gridframe.sources.summaries import incremental_max_per_key
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse

API_TABLES = {
    "api_prices": PRICE_DATASETS,
    "api_load_forecasts": ("load_forecast",),
    "api_wind_solar_forecasts": ("wind_solar_forecast",),
}


def market_api_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Load overlapping API responses into long-format price, load and wind-solar tables of UTC delivery intervals."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    read_responses = partial(market_apis.read_answers, datasets=datasets)
    selection_key = (
        ""
        if set(datasets) == set(DATASETS)
        else "-".join(name for name in DATASETS if name in datasets)
    )
    with intake_new(
        sources, store, "market_api", read_responses, selection_key
    ) as parsed:

        def load_table(name: str) -> DataFrame:
            table = store.table(name, INTERVAL_KEY, by_time="delivery_start")
            table.upsert(
                market_apis.build_response_intervals(
                    filter_valid_lines(parsed).where(
                        F.col("dataset").isin(*API_TABLES[name])
                    )
                )
            )
            return table.read()

        table_names = [
            name
            for name, table_datasets in API_TABLES.items()
            if set(table_datasets) & set(datasets)
        ]
        return union_all(
            run_concurrently(spark, [partial(load_table, name) for name in table_names])
        )


def chart_series_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally load quarter-hourly series into `chart_series`, resuming each after its latest stored timestamp."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("chart_series", ["series_id", "ts"], by_time="ts")
    with intake_new(
        sources, store, "chart_series", market_apis.read_chart_pairs
    ) as parsed:
        pairs = filter_valid_lines(parsed)
        if table.exists():
            high_water_marks = Lookup(
                incremental_max_per_key(store, table, ["series_id"], stored_until="ts"),
                ["series_id"],
            )
            pairs = high_water_marks.join(pairs, "left").where(
                F.isnull("stored_until") | (F.col("ts") > F.col("stored_until"))
            )
        table.upsert(market_apis.filter_advancing_pairs(pairs), update=["mwh", "mw"])
    return table.read()


def _append_history(spark: SparkSession, history_dir: str, horizons: DataFrame) -> None:
    """Append predictions from files not yet in the CSV history, serializing array columns as JSON."""
    json_columns = [F.to_json(name).alias(name) for name in ("prices", "origins")]
    rows = horizons.select("file_id", "fetched_at", *HORIZON_KEY, *json_columns)
    if paths.exists(spark, history_dir):
        rows = rows.join(
            read_csv(spark, history_dir, rows.schema).select("file_id"),
            "file_id",
            "left_anti",
        )
    write_csv(rows, history_dir, append=True)


def price_horizon_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store each price prediction as one row of 192 quarter-hours in `price_horizons`, and in a CSV history."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table("price_horizons", HORIZON_KEY, by_time="prediction_start")
    with intake_new(
        sources, store, "price_horizons", market_apis.read_horizons
    ) as parsed:
        horizons = filter_valid_lines(parsed)
        with meanwhile(
            spark,
            lambda: _append_history(
                spark, store.path("price_horizon_history"), horizons
            ),
        ):
            table.upsert(
                last_lines(horizons, HORIZON_KEY).select(
                    *HORIZON_KEY, "prices", "origins"
                )
            )
    return table.read()
