"""Platform monitoring: table coverage, data freshness and job run statistics."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import record, explode_structs
from gridframe.functions.numbers import percent
from gridframe.functions.times import DAY
from gridframe.operators.aggregates import age_hours, coverage_summary, summarize
from gridframe.operators.merge import incremental_start_time
from gridframe.operators.ranking import top_k
from gridframe.operators.reshape import union_all

OVERALL = "OVERALL"
REPROCESSING_LOOKBACK = 14 * DAY
HISTORY_START = datetime(2014, 1, 1, tzinfo=UTC)


def _compute_time_ranges(dataset: str, table_name: str, df: DataFrame) -> DataFrame:
    """Compute each timestamp column's range and the table-wide range for the dataset's `OVERALL` row in one pass."""
    timestamp_cols = [
        column for column, data_type in df.dtypes if data_type == "timestamp"
    ]
    time_ranges = {
        (table_name, column): (F.min(column), F.max(column))
        for column in timestamp_cols
    }
    bounds = F.array(
        F.lit(None).cast("timestamp"),
        *[bound for time_range in time_ranges.values() for bound in time_range],
    )
    time_ranges[OVERALL, OVERALL] = F.array_min(bounds), F.array_max(bounds)
    range_structs = {
        f"_{index}": record(
            table_name=F.lit(table_label),
            column_name=F.lit(column),
            first_ts=first,
            last_ts=last,
        )
        for index, ((table_label, column), (first, last)) in enumerate(
            time_ranges.items()
        )
    }
    stats = summarize(df, [], row_count=F.count("*"), **range_structs)
    return stats.select(
        F.lit(dataset).alias("dataset"),
        explode_structs(*map(F.col, range_structs)),
        "row_count",
    )


def dataset_catalog(datasets: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return the range of every timestamp column in each dataset's tables, plus an `OVERALL` row per dataset."""
    time_ranges = [
        _compute_time_ranges(dataset, name, df)
        for dataset, tables in datasets.items()
        for name, df in tables.items()
    ]
    return summarize(
        union_all(time_ranges),
        ["dataset", "table_name", "column_name"],
        first_ts=F.min("first_ts"),
        last_ts=F.max("last_ts"),
        row_count=F.sum("row_count"),
        table_count=F.count("*").cast("int"),
        available=F.sum("row_count") > 0,
    )


def series_freshness(
    market_lines: DataFrame,
    series_keys: Sequence[str],
    area_col: str,
    as_of: datetime,
    overlap: timedelta = REPROCESSING_LOOKBACK,
) -> DataFrame:
    """Report a market table's deduplicated row count, time range, age and next incremental start time per area."""
    deduplicated = summarize(
        market_lines.where(F.isnotnull("ts")),
        ["ts", *series_keys],
        updated_at=F.max("updated_at"),
    )
    coverage = coverage_summary(
        deduplicated.withColumnRenamed(area_col, "area"), ["area"], updated="updated_at"
    )
    return coverage.withColumns(
        {
            "age_hours": age_hours("last_update", as_of),
            "resume_from": incremental_start_time("last_ts", overlap, HISTORY_START),
        }
    )


def compute_download_coverage(checked_files: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize checked files per feed: file count, failed downloads, total size, fetch times and age."""
    return summarize(
        checked_files,
        ["feed"],
        files=F.count("*"),
        failed_downloads=F.count("problem"),
        total_bytes=F.sum("bytes"),
        first_fetch=F.min("fetched_at"),
        last_fetch=F.max("fetched_at"),
        age_hours=age_hours(F.max("fetched_at"), as_of),
    )


def compute_run_statistics(runs: DataFrame, last_n: int = 100) -> DataFrame:
    """Compute the success rate and latest duration per job and action.

    Only finished runs among each job's `last_n` most recent runs are counted.
    """
    recent_runs = top_k(runs, [F.desc("started_at"), F.desc("run_id")], last_n, ["job"])
    finished_runs = recent_runs.where(
        ~F.col("status").eqNullSafe("running") & F.isnotnull("seconds")
    )
    success_count = F.count_if(F.col("status") == "succeeded")
    return summarize(
        finished_runs,
        ["job", "action"],
        samples=F.count("*"),
        successes=success_count,
        failures=F.count("*") - success_count,
        success_pct=percent(success_count, F.count("*")),
        latest_seconds=F.min_by("seconds", "position"),
    )
