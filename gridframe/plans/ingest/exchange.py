"""Jobs that load power exchange files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.feeds import exchange
from gridframe.feeds.exchange import AUCTION_KEY, RESULT_KEY, TRADE_KEY
from gridframe.functions.numbers import or_zero
from gridframe.functions.times import EPOCH, day_start
from gridframe.operators.reshape import (
    collect_top_field_names,
    union_all,
    expand_fields_to_columns,
)
from gridframe.plans.ingest.steps import (
    DOWNLOAD_COLUMNS,
    intake,
    intake_new,
    resume_from,
)
from gridframe.session import run_concurrently, meanwhile
from gridframe.sources.landed import (
    filter_valid_lines,
    last_lines,
    select_valid_files,
    with_period_from_file_name,
)
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Table, Warehouse

# The exchange corrects its files for up to two weeks.
CORRECTION_PERIOD = timedelta(days=14)


@dataclass(frozen=True)
class Dataset:
    """Configuration for parsing, deduplicating and storing one exchange feed."""

    table_name: str
    key: Sequence[str]
    read: Callable[[DataFrame], DataFrame]
    winners: Callable[[DataFrame], DataFrame]
    period: str = "month"
    indexed: str | None = None

    def table(self, store: Warehouse) -> Table:
        """Return the dataset's warehouse table."""
        table_options = {
            "by_time": "delivery_start",
            "period": self.period,
            "indexed": self.indexed,
        }
        return store.table(self.table_name, self.key, **table_options)

    def upsert(self, table: Table, parsed: DataFrame, since: datetime | None) -> None:
        """Upsert the valid rows whose delivery starts at or after `since`, or all valid rows if `since` is None."""
        valid_rows = filter_valid_lines(parsed)
        is_in_range = F.lit(True) if since is None else F.col("delivery_start") >= since
        # Wide rows have no `delivery_start` until `winners` unpivots them, so they can only be filtered afterwards.
        deduplicated = self.winners(
            valid_rows.where(is_in_range)
            if "delivery_start" in valid_rows.columns
            else valid_rows
        ).where(is_in_range)
        table.upsert(
            deduplicated.withColumnRenamed("file_name", "source_file").drop(
                *DOWNLOAD_COLUMNS
            )
        )


_deduplicate_results = partial(last_lines, keys=RESULT_KEY)
DATASETS = {
    "exchange_trades": Dataset(
        "exchange_trades",
        TRADE_KEY,
        exchange.read_trades,
        exchange.winning_trades,
        period="day",
        indexed="trade_id",
    ),
    "exchange_statistics": Dataset(
        "exchange_statistics",
        RESULT_KEY,
        exchange.read_statistics,
        _deduplicate_results,
    ),
    "exchange_indices": Dataset(
        "exchange_indices", RESULT_KEY, exchange.read_indices, _deduplicate_results
    ),
    "exchange_auction": Dataset(
        "exchange_auctions",
        AUCTION_KEY,
        exchange.read_auction_days,
        exchange.auction_quarters,
    ),
}


def _load_new_files(
    sources: Sources, store: Warehouse, feed: str, overlap: timedelta | None = None
) -> DataFrame:
    """Upsert a feed's new files. If `overlap` is set, later runs load only deliveries in that correction window."""
    dataset = DATASETS[feed]
    table = dataset.table(store)
    with intake_new(sources, store, feed, dataset.read) as parsed:
        dataset.upsert(
            table, parsed, None if overlap is None else resume_from(table, overlap)
        )
    return table.read()


def exchange_trades_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    overlap: timedelta = CORRECTION_PERIOD,
) -> DataFrame:
    """Load zipped intraday trade files into `exchange_trades`, keeping the latest record for each trade side."""
    trades = _load_new_files(
        Sources(spark, data_dir),
        Warehouse(spark, warehouse),
        "exchange_trades",
        overlap,
    )
    time_columns = ("delivery_start", "delivery_end", "executed_at")
    return trades.select(
        *TRADE_KEY,
        *time_columns,
        "area",
        "price",
        "volume",
        "source_file",
        "published_at",
    )


def exchange_results_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    overlap: timedelta = CORRECTION_PERIOD,
) -> DataFrame:
    """Load `exchange_statistics` and `exchange_indices`, and return their union with source file and publication time."""
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)

    def load_feed(feed: str) -> DataFrame:
        results = _load_new_files(sources, store, feed, overlap)
        return results.select(
            F.lit(feed).alias("feed"),
            *RESULT_KEY,
            "price",
            "volume",
            "source_file",
            "published_at",
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(load_feed, feed)
                for feed in ("exchange_statistics", "exchange_indices")
            ],
        )
    )


def exchange_auction_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load wide intraday auction files into `exchange_auctions` as UTC quarter-hours, handling DST transitions."""
    quarter_hours = _load_new_files(
        Sources(spark, data_dir), Warehouse(spark, warehouse), "exchange_auction"
    )
    return quarter_hours.select(
        *AUCTION_KEY, "delivery_end", "delivery_day", "time_label", "value"
    )


def exchange_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    datasets: Sequence[str] = tuple(DATASETS),
    start_date: date | None = None,
    overlap: timedelta = CORRECTION_PERIOD,
    fetched_before: datetime | None = None,
) -> DataFrame:
    """Run the hourly incremental exchange load, skipping files whose file name period ends before the resume point.

    A table resumes `overlap` before its latest delivery, but not before the market day `start_date`, by default
    1970-01-01. Returns one row per file with its period, its table's `resume_from`, whether it was `selected`, and
    how many `stored_rows` now come from it.
    """
    if not datasets or set(datasets) - set(DATASETS):
        raise ValueError(
            f"datasets must be some of {', '.join(DATASETS)}, not {list(datasets)}"
        )
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    earliest_start = day_start(start_date or EPOCH.date())

    def refresh_feed(feed: str) -> DataFrame:
        dataset = DATASETS[feed]
        files = with_period_from_file_name(sources.landed(feed))
        table = dataset.table(store)
        since = max(resume_from(table, overlap) or earliest_start, earliest_start)
        if fetched_before:
            files = files.where(F.col("fetched_at") < fetched_before)
        is_selected = F.isnull("period_end") | (F.col("period_end") >= since)
        with intake(
            store,
            feed,
            dataset.read(files.where(is_selected).drop("period_start", "period_end")),
        ) as parsed:
            dataset.upsert(table, parsed, since)
        return files.join(
            table.read().groupBy("file_id").count(), "file_id", "left"
        ).select(
            "file_id",
            "feed",
            "period_start",
            "period_end",
            F.lit(since).alias("resume_from"),
            is_selected.alias("selected"),
            or_zero("count").alias("stored_rows"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(refresh_feed, feed) for feed in dict.fromkeys(datasets)]
        )
    )


def exchange_resume_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    first_run_at: datetime = datetime(2024, 11, 3, 14, tzinfo=UTC),
    overlap: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Run `exchange_refresh` on files fetched before `first_run_at`, then on all files, and return the second result."""
    warehouse_root = Warehouse(spark, warehouse).root
    exchange_refresh(
        spark, data_dir, warehouse_root, overlap=overlap, fetched_before=first_run_at
    )
    return exchange_refresh(spark, data_dir, warehouse_root, overlap=overlap)


def futures_results_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Split futures result files into one table per record type, and return their fields in long format.

    The `futures/<type>` schemas evolve to add a column for each new field, and `futures_records` stores each
    record with only its own fields. A redelivered file replaces its previous rows.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    records_table = store.table("futures_records", by_hash="file_name")
    with intake_new(sources, store, "futures_results", exchange.read_futures) as parsed:
        records = filter_valid_lines(parsed).select(
            "file_name", "line_no", "record_type", "fields"
        )
        fields_by_type = collect_top_field_names(
            records.select("record_type", F.explode(F.map_keys("fields")))
        )
        file_names = select_valid_files(parsed, "file_name")

        def write_records(record_type: str) -> None:
            rows = records.where(F.col("record_type") == record_type).drop(
                "record_type"
            )
            table = store.table(
                f"futures/{record_type.lower()}", by_hash="file_name", evolving=True
            )
            table.replace_groups(
                expand_fields_to_columns(
                    rows, *fields_by_type.get(record_type, ([], False))
                ),
                file_names,
            )

        with meanwhile(
            spark, lambda: records_table.replace_groups(records, file_names)
        ):
            run_concurrently(
                spark,
                [
                    partial(write_records, record_type)
                    for record_type in exchange.FUTURES_RECORD_TYPES
                ],
            )
    return exchange.unpivot_futures_fields(records_table.read())
