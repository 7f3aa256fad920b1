"""Readers for market API JSON responses: prices, forecasts, chart series and vendor price predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.market import market_code_to_area
from gridframe.functions.numbers import floor_div, number, whole_number
from gridframe.functions.text import non_empty
from gridframe.functions.times import parse_instant
from gridframe.operators.ranking import latest_per_key
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.operators.sequences import (
    add_delivery_end,
    preceding_max,
    with_running_aggregates,
)
from gridframe.session import materialize
from gridframe.sources.json_files import read_json
from gridframe.sources.landed import FILE_ORDER, explode_lines, require_non_null

PRICE_DATASETS = ("main_price", "early_price")
DATASETS = (*PRICE_DATASETS, "load_forecast", "wind_solar_forecast")
INTERVAL_KEY = ("area", "dataset", "label", "delivery_start")

HORIZON_KEY = ("area", "prediction_start")
HORIZON_SLOTS = 192

_FILES_PER_BUCKET = 1_000_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def _flatten_column_name(column: Column) -> Column:
    """Return the column name as a string, joining the parts of a multi-level name with slashes."""
    return F.coalesce(
        F.array_join(column.try_cast("array<string>"), " / "), column.try_cast("string")
    )


def read_answers(files: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Read one row per API response and index timestamp, with parallel `labels` and `values` arrays."""
    unknown = sorted(set(datasets) - set(DATASETS))
    if unknown or not datasets:
        raise ValueError(
            f"datasets must be some of {', '.join(DATASETS)}, not {unknown}"
        )
    schema = "dataset string, columns array<variant>, index array<string>, data array<array<string>>"
    responses = read_json(files, schema).withColumns(
        {
            "area": market_code_to_area("scope"),
            "dataset": F.col("document.dataset"),
            "labels": F.transform("document.columns", _flatten_column_name),
        }
    )
    responses = responses.where(
        F.isnotnull("problem") | F.col("dataset").isin(*datasets)
    )
    pairs = F.arrays_zip(
        F.col("document.index").alias("time"), F.col("document.data").alias("values")
    )
    lines = explode_lines(responses, pairs, "_pair").withColumn(
        "values", F.col("_pair.values")
    )
    lines = with_columns_evaluated_once(
        lines, delivery_start=parse_instant("_pair.time")
    )
    return require_non_null(lines, "delivery_start").drop("document", "_pair")


def build_response_intervals(lines: DataFrame) -> DataFrame:
    """Return the latest value and its delivery interval per area, dataset, label and start time.

    A price is valid until the next price, so null prices are dropped before computing intervals. A null
    forecast still ends the preceding interval and is dropped afterwards.
    """
    cells = lines.select("*", F.posexplode("labels").alias("column_no", "label"))
    cells = cells.withColumn("value", number(F.get("values", F.col("column_no"))))
    cells = cells.where(F.isnotnull("value") | ~F.col("dataset").isin(*PRICE_DATASETS))
    intervals = add_delivery_end(cells, ["file_id", "column_no"]).where(
        F.isnotnull("value")
    )
    latest = latest_per_key(intervals, INTERVAL_KEY, [*FILE_ORDER, "column_no"])
    return latest.select(*INTERVAL_KEY, "delivery_end", "value", "fetched_at")


def read_chart_pairs(files: DataFrame) -> DataFrame:
    """Read `[epoch milliseconds, energy]` pairs from chart files. Future periods have null values."""
    pairs = explode_lines(
        read_json(files, "series array<array<string>>"),
        F.col("document.series"),
        "_pair",
    )
    epoch_millis = whole_number(F.get("_pair", 0), "long")
    ts = F.when(
        epoch_millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        F.timestamp_millis(epoch_millis),
    )
    pairs = with_columns_evaluated_once(pairs, ts=ts, mwh=number(F.get("_pair", 1)))
    return (
        require_non_null(pairs, "ts")
        .withColumn("series_id", F.col("scope"))
        .drop("document", "_pair")
    )


def filter_advancing_pairs(pairs: DataFrame) -> DataFrame:
    """Keep non-null pairs after their series' high-water mark, the maximum timestamp across earlier files."""
    pairs = pairs.where(F.isnotnull("mwh"))
    max_ts_per_file = materialize(
        pairs.groupBy("series_id", "file_id").agg(F.max("ts").alias("reach"))
    )
    bucket = floor_div(F.col("file_id"), _FILES_PER_BUCKET)
    watermarks = with_running_aggregates(
        max_ts_per_file,
        ["series_id"],
        "file_id",
        bucket,
        resume_after=preceding_max("reach"),
    )
    new_pairs = pairs.join(watermarks.select("file_id", "resume_after"), "file_id")
    new_pairs = new_pairs.where(
        F.isnull("resume_after") | (F.col("ts") > F.col("resume_after"))
    )
    deduplicated = latest_per_key(new_pairs, ["file_id", "ts"], [-F.col("line_no")])
    return deduplicated.select(
        "series_id", "ts", "mwh", (F.col("mwh") * 4).alias("mw"), "file_id"
    )


def read_horizons(files: DataFrame, slots: int = HORIZON_SLOTS) -> DataFrame:
    """Read one row per prediction file, with entries at or after `fetched_at` truncated or null-padded to `slots`."""

    def is_upcoming_price(entry: Column) -> Column:
        return F.map_contains_key(entry, "price") & (
            parse_instant(entry["start"]) >= F.col("fetched_at")
        )

    def get_price_origin(entry: Column) -> Column:
        return F.when(~F.map_contains_key(entry, "price_origin"), "unknown").otherwise(
            non_empty(entry["price_origin"])
        )

    predictions = read_json(files, "array<map<string, string>>")
    predictions = with_columns_evaluated_once(
        predictions, _entries=F.filter("document", is_upcoming_price)
    )
    padded_entries = F.transform(
        F.sequence(F.lit(0), F.lit(slots - 1)), lambda slot: F.get("_entries", slot)
    )
    return predictions.select(
        "file_id",
        "file_name",
        "fetched_at",
        "problem",
        F.when(F.size("_entries") > 0, 1).alias("line_no"),
        F.col("scope").alias("area"),
        parse_instant(F.get("_entries", 0)["start"]).alias("prediction_start"),
        F.transform(padded_entries, lambda entry: number(entry["price"])).alias(
            "prices"
        ),
        F.transform(padded_entries, get_price_origin).alias("origins"),
    )
