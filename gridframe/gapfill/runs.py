"""Incremental gap-fill runs that keep a warehouse's filled tables up to date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.columns import record, explode_structs
from gridframe.functions.numbers import or_zero
from gridframe.functions.times import WEEK, from_micros
from gridframe.gapfill.filling import (
    fill_grid,
    fill_metrics,
    aggregate_fill_metrics,
    with_run_metadata,
)
from gridframe.gapfill.grid import Grid
from gridframe.gapfill.settings import FillSettings, SeriesSpec
from gridframe.operators.aggregates import summarize
from gridframe.operators.merge import collect_timestamps, is_after_watermark
from gridframe.operators.reshape import union_all
from gridframe.session import run_concurrently, materialize
from gridframe.sources.warehouse import Table, Warehouse

METRICS_SCHEMA = """
    feed string, table_name string, method string, group_key string, value_column string, source_rows long,
    output_rows long, created_rows long, missing_before long, missing_after long, filled_values long,
    first_ts timestamp, last_ts timestamp, status string"""

# Feed statuses in order of progress. If a run is retried, the most advanced status is recorded.
FEED_STATUSES = ("failed", "skipped", "processed")
# Write filled rows without repartitioning if that produces files with at least this many rows.
MIN_FILE_ROWS = 10_000


@dataclass(frozen=True)
class GapfillFeed:
    """The input `rows` and fill configuration for one feed of the source table `table_name`.

    The rows may include superseded revisions if `spec.revised_by` defines how to deduplicate them. Only the range
    being refilled is then deduplicated, and finding that range requires only a filtered scan.
    """

    name: str
    table_name: str
    rows: DataFrame
    spec: SeriesSpec
    settings: FillSettings

    @property
    def dataset(self) -> str:
        """The source table name, or `<table>/<feed>` if the table contains multiple feeds."""
        suffix = self.name.removeprefix(f"{self.table_name}_")
        return suffix if suffix == self.table_name else f"{self.table_name}/{suffix}"

    @property
    def change_time(self) -> str:
        """The watermark column used to detect changed rows: `updated_at` if present, otherwise `ts`."""
        return "updated_at" if "updated_at" in self.rows.columns else "ts"


class FeedResult(NamedTuple):
    """The result of processing a feed.

    `metrics` is None if none were computed, in which case the watermark (`mark`) is ignored.
    """

    status: str
    metrics: DataFrame | None = None
    mark: datetime | None = None
    error: Exception | None = None


def get_filled_table(store: Warehouse, feed_name: str) -> Table:
    """Return the table that stores a feed's filled series."""
    return store.table(f"filled/{feed_name}", by_time="ts")


def _get_watermarks_table(store: Warehouse) -> Table:
    return store.table("gapfill_marks", ["feed"])


def _get_metrics_table(store: Warehouse) -> Table:
    return store.table(
        "gapfill_metrics",
        ["as_of", "run_id", "feed", "group_key", "value_column"],
        by_time="as_of",
    )


def _get_run_feeds_table(store: Warehouse) -> Table:
    return store.table("gapfill_run_feeds", ["run_id", "feed"])


def read_run_totals(store: Warehouse) -> DataFrame:
    """Return each recorded run's read, write and fill counts per dataset, plus a total row with a null `dataset`.

    Runs are numbered chronologically. A total row's status is `failed` if any dataset failed, otherwise `success`.
    """
    run_keys = ["as_of", "run_id"]
    count_cols = ("missing_before", "missing_after", "filled_values")
    base_aggs = {
        "series": F.lit(1),
        "rows_read": F.max("source_rows"),
        "rows_written": F.max("output_rows"),
    }
    sums = {name: or_zero(F.sum(name)) for name in (*base_aggs, *count_cols)}
    series_aggs = base_aggs | {name: F.sum(name) for name in count_cols}
    series = summarize(
        _get_metrics_table(store).read(),
        [*run_keys, "feed", "group_key"],
        **series_aggs,
    )
    feeds = (
        _get_run_feeds_table(store)
        .read()
        .join(
            summarize(series, [*run_keys, "feed"], **sums), [*run_keys, "feed"], "left"
        )
    )

    run_status = F.when(F.bool_or(F.col("status") == "failed"), "failed").otherwise(
        "success"
    )
    status = (
        F.when(F.grouping("dataset") == 1, run_status)
        .otherwise(F.max("status"))
        .alias("status")
    )
    grouped = feeds.groupingSets(
        [[*run_keys, "dataset"], run_keys], *run_keys, "dataset"
    )
    totals = grouped.agg(status, *(total.alias(name) for name, total in sums.items()))
    return totals.select(
        F.dense_rank().over(Window.orderBy(*run_keys)).alias("run_no"),
        "dataset",
        "status",
        *sums,
    )


def read_watermarks(store: Warehouse) -> dict[str, datetime | None]:
    """Return each filled feed's watermark: the time of the latest change reflected in its filled table."""
    table = _get_watermarks_table(store)
    rows = (
        table.read().select("feed", F.unix_micros("mark")).collect()
        if table.exists()
        else []
    )
    return {feed: from_micros(watermark) for feed, watermark in rows}


@dataclass(frozen=True)
class GapfillRun:
    """A gap-fill run over a set of feeds. Source tables are never modified.

    A feed's first run fills its entire history. Later runs refill and overwrite the time range of rows changed
    since its watermark, extended back by `lookback`. Watermarks advance only after all tables are written, so the
    next run recovers from an interrupted one. A `manual_range` is refilled exactly as given and a `dry_run` only
    records metrics; neither advances watermarks. A feed failure is recorded and raised after the other feeds finish.
    """

    store: Warehouse
    run_id: str
    as_of: datetime
    lookback: timedelta = WEEK
    manual_range: tuple[datetime, datetime] | None = None
    dry_run: bool = False

    def __post_init__(self):
        if self.manual_range and self.manual_range[0] > self.manual_range[1]:
            raise ValueError("the manual range starts after it ends")

    def fill(self, feeds: Sequence[GapfillFeed]) -> DataFrame:
        """Fill the feeds concurrently, record the run, and return its metrics per series and value column."""
        spark = self.store.spark
        watermarks = read_watermarks(self.store)
        empty_metrics = spark.createDataFrame([], METRICS_SCHEMA).limit(0)
        results = run_concurrently(
            spark, [partial(self._attempt, feed, watermarks) for feed in feeds]
        )
        completed = {
            feed.name: result
            for feed, result in zip(feeds, results)
            if result.metrics is not None
        }
        error = next((result.error for result in results if result.error), None)

        metrics = materialize(
            union_all(
                [empty_metrics, *(result.metrics for result in completed.values())]
            )
        )
        audit_writes = [
            partial(_get_metrics_table(self.store).upsert, self._identified(metrics)),
            partial(self._record_feeds, feeds, results),
            # A no-op retry preserves the run record of the attempt that did the work.
            partial(
                self._record, metrics, error, keep_earlier=not (completed or error)
            ),
        ]
        run_concurrently(spark, audit_writes)
        if completed and not (self.dry_run or self.manual_range):
            self._move_marks({name: result.mark for name, result in completed.items()})
        if error:
            raise error
        return metrics

    def _attempt(
        self, feed: GapfillFeed, watermarks: dict[str, datetime | None]
    ) -> FeedResult:
        try:
            return self._fill_feed(feed, watermarks)
        except Exception as error:
            return FeedResult("failed", error=error)

    def _fill_feed(
        self, feed: GapfillFeed, watermarks: dict[str, datetime | None]
    ) -> FeedResult:
        """Refill the changed or manual range. An unchanged feed is skipped, but its first run still creates its table."""
        refill_range = self.manual_range
        watermark = None
        status = "processed"
        if not self.manual_range:
            changed = feed.rows.where(
                F.isnotnull("ts")
                & is_after_watermark(feed.change_time, watermarks.get(feed.name))
            )
            first_ts, last_ts, watermark = collect_timestamps(
                changed, F.min("ts"), F.max("ts"), F.max(feed.change_time)
            )
            status = "skipped" if first_ts is None else status
            if feed.name in watermarks:
                if first_ts is None:
                    return FeedResult(status)
                refill_range = first_ts - self.lookback, last_ts

        rows = (
            feed.rows.where(F.col("ts").between(*refill_range))
            if refill_range
            else feed.rows
        )
        grid = Grid.infer(rows, feed.spec, feed.settings)
        filled = with_run_metadata(
            fill_grid(grid, feed.settings).drop("line_id"),
            self.run_id,
            feed.settings.method,
            self.as_of,
        )
        if not self.dry_run:
            filled = self._write(
                feed,
                filled,
                grid,
                refill_range or (first_ts, last_ts),
                is_whole=not refill_range,
            )
        labels = {
            "feed": F.lit(feed.name),
            "table_name": F.lit(feed.table_name),
            "method": F.lit(feed.settings.method),
        }
        metrics = fill_metrics(filled, grid).withColumns(labels)
        return FeedResult(
            status, materialize(metrics) if self.dry_run else metrics, watermark
        )

    def _write(
        self,
        feed: GapfillFeed,
        filled: DataFrame,
        grid: Grid,
        time_range: tuple,
        is_whole: bool,
    ) -> DataFrame:
        """Overwrite `time_range`, or the entire table if `is_whole`, and read back the written rows."""
        table = get_filled_table(self.store, feed.name)
        slot_count = grid.extents.totals["slots"]
        skip_shuffle = bool(
            slot_count and all(time_range)
        ) and slot_count >= MIN_FILE_ROWS * grid.tasks() * table.periods_between(
            *time_range
        )
        if is_whole:
            table.replace(filled, dealt=skip_shuffle)
            return table.read()
        table.replace_range(filled, *time_range, skip_shuffle)
        return table.read_range(*time_range)

    def _identified(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"run_id": F.lit(self.run_id), "as_of": F.lit(self.as_of)}
        )

    def _record_feeds(
        self, feeds: Sequence[GapfillFeed], results: Sequence[FeedResult]
    ) -> None:
        rows = [
            record(
                feed=F.lit(feed.name),
                dataset=F.lit(feed.dataset),
                status=F.lit(result.status),
                progress=F.lit(FEED_STATUSES.index(result.status)),
                message=F.lit(result.error and str(result.error)).cast("string"),
            )
            for feed, result in zip(feeds, results)
        ]
        if rows:
            feed_statuses = self.store.spark.range(1, numPartitions=1).select(
                explode_structs(*rows)
            )
            _get_run_feeds_table(self.store).upsert(
                self._identified(feed_statuses), newer_by=["progress"]
            )

    def _record(
        self, metrics: DataFrame, error: Exception | None, keep_earlier: bool
    ) -> None:
        details = {
            "status": F.lit("failed" if error else "completed"),
            "message": F.lit(error and str(error)).cast("string"),
            "dry_run": F.lit(self.dry_run),
            "manual": F.lit(self.manual_range is not None),
        }
        runs = self.store.table("gapfill_runs", ["run_id"])
        runs.upsert(
            self._identified(aggregate_fill_metrics(metrics)).withColumns(details),
            update=() if keep_earlier else None,
        )

    def _move_marks(self, watermarks: dict[str, datetime | None]) -> None:
        rows = [
            record(feed=F.lit(name), mark=F.lit(watermark).cast("timestamp"))
            for name, watermark in watermarks.items()
        ]
        _get_watermarks_table(self.store).upsert(
            self.store.spark.range(1, numPartitions=1).select(explode_structs(*rows))
        )
