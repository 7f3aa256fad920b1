"""Shared steps for ingestion jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.times import EPOCH, MICROSECOND
from gridframe.operators.aggregates import coverage_summary, merge_coverage
from gridframe.operators.joins import null_safe_join
from gridframe.operators.merge import RequestWindows
from gridframe.operators.ranking import latest_per_key
from gridframe.session import materialize, meanwhile
from gridframe.sources.landed import select_errors
from gridframe.sources.summaries import PARTITION_COLUMN, refresh_partition_summaries
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Table, Warehouse

# Download metadata columns that readers pass through alongside the data.
DOWNLOAD_COLUMNS = (
    "feed",
    "scope",
    "window_start",
    "window_end",
    "member",
    "member_no",
    "member_count",
    "line_no",
)
# Columns that uniquely identify one delivery of a file.
LANDING_COLUMNS = ("file_id", "file_name", "fetched_at")


def error_table(store: Warehouse, feed: str) -> Table:
    """Return the table that records a feed's malformed files and rejected lines."""
    return store.table(f"problems/{feed}", by_time="fetched_at")


def report_problems(store: Warehouse, feed: str, parsed: DataFrame) -> None:
    """Write parse errors to the feed's error table, replacing earlier entries for the same files."""
    error_table(store, feed).replace_groups(
        select_errors(parsed), parsed.select("file_id", "fetched_at")
    )


@contextmanager
def intake(store: Warehouse, feed: str, parsed: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a feed so it is parsed only once, and record its errors while the `with` block loads the rows."""
    parsed = materialize(parsed)
    with meanwhile(store.spark, lambda: report_problems(store, feed, parsed)):
        yield parsed


def find_new_files(files: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return the `LANDING_COLUMNS` of files not in `known_files`, without reading file contents."""
    return null_safe_join(
        files.select(*LANDING_COLUMNS),
        known_files.select(*LANDING_COLUMNS),
        LANDING_COLUMNS,
        "left_anti",
    )


@contextmanager
def intake_new(
    sources: Sources,
    store: Warehouse,
    feed: str,
    read: Callable[[DataFrame], DataFrame],
    selection: str = "",
) -> Iterator[DataFrame]:
    """Run `intake` incrementally, skipping files recorded in `applied/<feed>` without reading their contents.

    When a file arrives late, already applied files with higher ids are reprocessed to preserve file id order.
    Files are recorded only after the `with` block succeeds, so the next run retries an interrupted one. A job
    that loads only part of each file names that part in `selection` and gets a separate tracking table for it.
    """
    files = sources.landed(feed)
    applied_table = store.table("-".join(filter(None, [f"applied/{feed}", selection])))
    new_files = files.select(*LANDING_COLUMNS)
    if applied_table.exists():
        new_files = materialize(find_new_files(files, applied_table.read()))
        files = files.where(
            F.col("file_id") >= new_files.agg(F.min("file_id")).first()[0]
        )
    with intake(store, feed, read(files)) as parsed:
        yield parsed
    applied_table.append(new_files)


def resume_from(
    table: Table, overlap: timedelta, step: timedelta = MICROSECOND
) -> datetime | None:
    """Return the next run's start: the latest stored time floored to `step`, minus `overlap`. None on the first run."""
    latest_time = table.latest_time()
    return (
        None
        if latest_time is None
        else latest_time - (latest_time - EPOCH) % step - overlap
    )


def replace_windows(
    table: Table,
    rows: DataFrame,
    windows: RequestWindows,
    time: Column,
    since: datetime | None = None,
) -> None:
    """Merge downloads into a table as if each, in order, deleted its request window and inserted its rows.

    Rows loaded from the same files in an earlier run are also replaced. They share partitions with the incoming rows,
    so only those partitions and the ones covered by the windows are read. Rows before `since` are unchanged.
    """
    is_in_range = F.lit(True) if since is None else time >= since
    rows = rows.where(is_in_range)
    reloaded_ids = windows.file_ids.withColumnRenamed("file_id", "_reloaded")
    table.replace_matching(
        windows.match(rows, time, "left_anti"),
        lambda existing, how: existing.join(
            reloaded_ids, is_in_range & (F.col("file_id") == F.col("_reloaded")), how
        ),
        lambda existing, how: windows.match(existing, time, how, also=is_in_range),
        since=since,
        within=(
            table.partitions_of(rows, windows.days(table.by_time))
            if table.exists()
            else None
        ),
    )


def publish_latest(
    store: Warehouse,
    name: str,
    table: Table,
    keys: Sequence[str],
    time: str,
    **renames: str,
) -> None:
    """Overwrite `<name>_latest` with the latest row per key by `time`, breaking ties by most recent delivery.

    Candidate rows are stored per partition, so only changed partitions are read.
    """
    order_by = [time, "fetched_at", "file_id", "line_no"]
    name = f"{name}_latest"
    candidates = refresh_partition_summaries(
        store,
        name,
        table,
        lambda df: latest_per_key(df, [PARTITION_COLUMN, *keys], order_by),
    )
    store.table(name).replace(
        latest_per_key(candidates, keys, order_by).withColumnsRenamed(renames)
    )


def publish_coverage(
    store: Warehouse,
    name: str,
    table: Table,
    keys: Sequence[str],
    time: str,
    **renames: str,
) -> None:
    """Overwrite `<name>_coverage` with the row count, time range and latest download per key.

    Coverage is stored per partition, so only changed partitions are read.
    """
    name = f"{name}_coverage"
    partition_coverage = refresh_partition_summaries(
        store,
        name,
        table,
        lambda df: coverage_summary(df, [PARTITION_COLUMN, *keys], time),
    )
    store.table(name).replace(
        merge_coverage(partition_coverage, keys).withColumnsRenamed(renames)
    )
