"""Ingest bulk packages into keyed tables: refresh, incremental and backfill jobs for actual load, and one other-feed refresh.

The warehouse table `actual_load` is seeded from the current actual rows of `area_load`, if that table exists.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.defaults import AS_OF
from gridframe.feeds import packages
from gridframe.feeds.packages import LOAD, LOAD_KEY
from gridframe.operators import merge
from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import Lookup
from gridframe.operators.merge import HighWaterMarks
from gridframe.operators.reshape import conform_to_schema, select_series, union_all
from gridframe.plans.ingest.steps import LANDING_COLUMNS, intake, find_new_files
from gridframe.session import run_concurrently, materialize, meanwhile
from gridframe.sources.blocks import scan_folder
from gridframe.sources.landed import (
    filter_valid_lines,
    filter_packages_between,
    recent_packages,
)
from gridframe.sources.summaries import incremental_max_per_key
from gridframe.sources.tables import Sources, current_rows
from gridframe.sources.warehouse import Warehouse

FEED = "load_package"
LOAD_COLUMNS = (*LOAD_KEY, "load_mw", "updated_at")

OTHER_FEEDS = {
    "installed_capacity": packages.INSTALLED_CAPACITY,
    "forecast_margin": packages.FORECAST_MARGIN,
    "grid_projects": packages.GRID_PROJECTS,
    "capacity_use": packages.CAPACITY_USE,
}
_OTHER_FEEDS_UNION_SCHEMA = """
    feed string, year int, ts timestamp, area string, area_type string, production_type string, out_area string,
    in_area string, project_type string, asset_code string, estimated_completion_date string, instance_code string,
    resolution string, contract_type string, category string, sequence string, asset_name string, status string,
    mw double, requested_mw double, capacity_price double, updated_at timestamp, file_id long"""


class LoadTable:
    """The `actual_load` warehouse table. `file_id` identifies the package that last wrote each row."""

    def __init__(self, sources: Sources, store: Warehouse):
        self._sources, self._store = sources, store
        self._table = store.table("actual_load", LOAD_KEY, by_time="ts", period="day")

    def _history(self) -> DataFrame:
        has_history = self._sources.has("area_load")
        deliveries = (
            self._sources.deliveries("area_load")
            if has_history
            else self._sources.empty("area_load")
        )
        return deliveries.where((F.col("feed") == "actual") & F.isnotnull("ts"))

    def read(self) -> DataFrame:
        """Return the stored table, or its seed rows if it has not been written yet."""
        if self._table.exists():
            return self._table.read()
        null_file_id = F.lit(None).cast("long").alias("file_id")
        return current_rows(self._history(), "area_load").select(
            *LOAD_COLUMNS, null_file_id
        )

    def lines(self) -> DataFrame:
        """Like `read`, but skip deduplication. Use when old revisions are harmless, such as for key existence checks."""
        return self._table.read() if self._table.exists() else self._history()

    def marks(self) -> HighWaterMarks:
        """Return the high-water marks. They are stored per partition, so only changed partitions are scanned."""
        if not self._table.exists():
            return HighWaterMarks.of(self._history())
        return HighWaterMarks.of(
            incremental_max_per_key(
                self._store, self._table, [], updated_at="updated_at", ts="ts"
            )
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert package rows, overwriting stored rows with the same key regardless of update time."""
        batch = updates.select(*LOAD_COLUMNS, "file_id")
        self._table.upsert(
            batch
            if self._table.exists()
            else merge.upsert(self.read(), batch, LOAD_KEY)
        )


def refresh_from_packages(
    sources: Sources,
    store: Warehouse,
    as_of: datetime,
    months: int,
    package_dir: str | None = None,
) -> DataFrame:
    """Upsert all valid rows from the recent packages, and return the refreshed table."""
    table = LoadTable(sources, store)
    filter_recent = partial(recent_packages, as_of=as_of, months=months)
    files = (
        scan_folder(sources.spark, package_dir, FEED, filter_recent)
        if package_dir
        else filter_recent(sources.landed(FEED))
    )
    with intake(store, FEED, LOAD.read(files)) as parsed:
        table.upsert(LOAD.winners(filter_valid_lines(parsed)))
    return table.read()


def bulk_package_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
    months: int = 3,
    package_dir: str | None = None,
) -> DataFrame:
    """Refresh the load table from the packages of the last `months` months, and return the whole table.

    Operators revise figures without always advancing their update time, so a package row overwrites the stored
    row even if its update time is older or its value is null. Packages that are too large to land as one row each
    can be left as plain files in `package_dir`, which is then read instead of the landed packages.
    """
    return refresh_from_packages(
        Sources(spark, data_dir),
        Warehouse(spark, warehouse),
        as_of,
        months,
        package_dir,
    )


def bulk_feed_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    feeds: Sequence[str] = tuple(OTHER_FEEDS),
    as_of: datetime = AS_OF,
    months: int = 3,
) -> DataFrame:
    """Upsert capacity, margin, project and capacity use packages into `packages/<feed>`, and return the tables' union.

    Monthly feeds are limited to the packages of the last `months` months. As with actual load, a package row
    overwrites the stored row even if its update time is older.
    """
    if not feeds or set(feeds) - set(OTHER_FEEDS):
        raise ValueError(
            f"feeds must be some of {', '.join(OTHER_FEEDS)}, not {list(feeds)}"
        )
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)

    def refresh_feed(name: str) -> DataFrame:
        feed = OTHER_FEEDS[name]
        files = sources.landed(name)
        recent_files = recent_packages(files, as_of, months)
        table = store.table(
            f"packages/{name}", feed.keys, by_time="ts" if feed.monthly else None
        )
        with intake(
            store, name, feed.read(recent_files if feed.monthly else files)
        ) as parsed:
            table.upsert(
                feed.winners(filter_valid_lines(parsed)).select(
                    *feed.columns, "file_id"
                )
            )
        return table.read().withColumn("feed", F.lit(name))

    tables = run_concurrently(
        spark, [partial(refresh_feed, name) for name in dict.fromkeys(feeds)]
    )
    return conform_to_schema(
        union_all(tables), StructType.fromDDL(_OTHER_FEEDS_UNION_SCHEMA)
    )


def bulk_incremental_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load only the rows published after the table's high-water mark, and return those changes.

    `action` is `insert` for a period after the stored ones and `upsert` for a revision or a late-arriving row.
    `package_updates` tracks each parsed package's last update, so packages at or below the high-water mark are skipped.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table, files, package_updates = (
        LoadTable(sources, store),
        sources.landed(FEED),
        store.table("package_updates", LANDING_COLUMNS),
    )
    high_water_marks = table.marks()
    if package_updates.exists() and high_water_marks.updated_at:
        processed_files = package_updates.read().where(
            F.isnull("last_update")
            | (F.col("last_update") <= high_water_marks.updated_at)
        )
        pending_ids = Lookup(
            find_new_files(files, processed_files).select("file_id"),
            ["file_id"],
            first=F.min("file_id"),
        )
        files = pending_ids.join(
            files.where(F.col("file_id") >= pending_ids.totals["first"]),
            "left_semi",
            spread_by=["file_id"],
        )
    with intake(store, FEED, LOAD.read(files)) as parsed:
        changes = LOAD.winners(high_water_marks.changes(filter_valid_lines(parsed)))
        last_updates = summarize(
            filter_valid_lines(parsed), ["file_id"], last_update=F.max("updated_at")
        )
        with meanwhile(
            spark,
            lambda: package_updates.upsert(
                files.select(*LANDING_COLUMNS).join(last_updates, "file_id", "left")
            ),
        ):
            table.upsert(changes)
    return changes.select(*LOAD_COLUMNS, "action")


def bulk_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    first_period: date = date(2024, 7, 1),
    last_period: date = date(2024, 10, 1),
) -> DataFrame:
    """Reload the monthly packages in a date range, and return their rows with `replaced` flagging existing keys.

    Rows published after the table's high-water mark are excluded. Loading them would advance the mark, and the
    next incremental load would then miss changes in other months.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = LoadTable(sources, store)
    with intake(
        store,
        FEED,
        LOAD.read(
            filter_packages_between(sources.landed(FEED), first_period, last_period)
        ),
    ) as parsed:
        historical_rows = table.marks().history(filter_valid_lines(parsed))
        min_ts, max_ts = merge.collect_timestamps(
            historical_rows, F.min("ts"), F.max("ts")
        )
        existing_keys = select_series(
            table.lines(), LOAD_KEY, start=min_ts, end=max_ts
        ).distinct()
        existing_keys = existing_keys.withColumn("stored", F.lit(True))
        updates = materialize(
            LOAD.winners(historical_rows).join(existing_keys, list(LOAD_KEY), "left")
        )
        table.upsert(updates)
    return updates.select(*LOAD_COLUMNS, F.isnotnull("stored").alias("replaced"))
