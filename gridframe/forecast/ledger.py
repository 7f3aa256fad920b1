"""The forecast run ledger, which tracks run status and determines which results are served.

A run is a forecast for one area, `variant` and `target_date`. Its status changes from `writing` to `completed` only
after all its results are stored. Readers see only completed runs, so partial results are never served.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.market import SLOT
from gridframe.functions.times import DAY, local_midnight, shift_time
from gridframe.operators import merge
from gridframe.operators.joins import null_safe_join
from gridframe.operators.ranking import first_per_key
from gridframe.operators.reshape import union_all
from gridframe.session import run_concurrently, materialize
from gridframe.sources.warehouse import Table, Warehouse

RUN_COLUMNS = ("run_id", "area", "target_date", "variant", "status", "created_at")
RESULT_TABLES = ("points", "quantiles", "metrics", "imported_points")
RETENTION_DAYS = 180

_CURVE_SCHEMA = """
    area string, delivery_start timestamp, metric string, value double, target_date date, created_at timestamp"""


def _latest_first_order() -> list[Column]:
    """Order runs latest first, breaking ties by preferring local runs to imported ones, then by highest run ID."""
    return [
        F.desc_nulls_last("created_at"),
        F.col("adopted").eqNullSafe(True),
        F.desc_nulls_last("run_id"),
    ]


def mark_superseded_runs(runs: DataFrame) -> DataFrame:
    """Mark all completed runs except the latest per area, target date and variant as `superseded`."""
    window = Window.partitionBy("area", "target_date", "variant", "status").orderBy(
        *_latest_first_order()
    )
    is_superseded = (F.col("status") == "completed") & (F.row_number().over(window) > 1)
    return runs.withColumn(
        "status", F.when(is_superseded, "superseded").otherwise(F.col("status"))
    )


class ForecastStore:
    """A warehouse's `forecast` tables. Runs expire only if `as_of` is set and `retention_days` is positive."""

    def __init__(
        self,
        store: Warehouse,
        as_of: datetime | None = None,
        retention_days: int = RETENTION_DAYS,
    ):
        self._store = store
        self._runs = store.table("forecast/runs", ["run_id"], evolving=True)
        cutoff = as_of - retention_days * DAY if as_of and retention_days > 0 else None
        self._is_expired = (F.col("created_at") < cutoff).eqNullSafe(True)

    def runs(self) -> DataFrame:
        """Return all unexpired runs."""
        return self._runs.read()

    def results(self, name: str) -> Table:
        """Return one of the `RESULT_TABLES`. Each row includes the `run_id` and `created_at` of its run."""
        return self._store.table(f"forecast/{name}", by_time="created_at")

    def served(self, name: str) -> DataFrame:
        """Read a result table, filtered to the latest completed runs."""
        completed = (
            self.runs()
            .where(F.col("status") == "completed")
            .select("run_id", "variant")
        )
        return self.results(name).read().join(completed, "run_id")

    def latest_curves(self, variant: str, percents: Sequence[int]) -> DataFrame:
        """Return the point forecast and requested quantiles of each area's latest completed run, for any target date.

        Imported runs have no quantiles, and their points map to consecutive slots from the start of the target day.
        """
        runs = self.runs().where(
            (F.col("status") == "completed") & (F.col("variant") == variant)
        )
        latest = first_per_key(
            runs.dropna(subset=["area", "target_date", "created_at"]),
            ["area"],
            _latest_first_order(),
        )
        latest = materialize(
            latest.select("run_id", "created_at", "area", "target_date")
        )

        def read_latest_results(name: str) -> DataFrame:
            return null_safe_join(
                self.results(name).read().drop("area"), latest, ["run_id", "created_at"]
            )

        curves = [self._store.spark.createDataFrame([], _CURVE_SCHEMA).limit(0)]
        if self.results("points").exists():
            curves.append(
                read_latest_results("points").withColumns(
                    {"metric": F.lit("point"), "value": F.col("forecast")}
                )
            )
        if self.results("quantiles").exists() and percents:
            metric_names = [
                F.when(F.col("quantile") == f"q{percent}", f"q{percent / 100}")
                for percent in percents
            ]
            curves.append(
                read_latest_results("quantiles").withColumn(
                    "metric", F.coalesce(*metric_names)
                )
            )
        if self.results("imported_points").exists():
            points = read_latest_results("imported_points").select(
                "*", F.posexplode("points").alias("slot", "value")
            )
            start = shift_time(local_midnight("target_date"), SLOT, F.col("slot"))
            curves.append(
                points.withColumns({"metric": F.lit("point"), "delivery_start": start})
            )
        return union_all(df.select(*curves[0].columns) for df in curves).dropna(
            subset=["metric", "value"]
        )

    def publish(self, runs: DataFrame, results: Mapping[str, DataFrame]) -> None:
        """Write new runs (passed with their final status) and their results, then supersede and expire older runs."""
        runs = runs.withColumn("adopted", F.lit(False))

        def replace_completed_status(status: str) -> DataFrame:
            return runs.replace("completed", status, subset=["status"])

        self._runs.upsert(replace_completed_status("writing"))
        try:
            self._store_results(runs, results)
        except Exception:
            self._runs.upsert(replace_completed_status("failed"))
            raise
        self._settle(runs)

    def adopt(self, runs: DataFrame, results: Mapping[str, DataFrame]) -> None:
        """Import finished external runs. Like `publish`, but records the runs only after writing their results."""
        self._store_results(runs, results)
        self._settle(runs.withColumn("adopted", F.lit(True)))

    def _store_results(self, runs: DataFrame, results: Mapping[str, DataFrame]) -> None:
        def write_table(name: str) -> None:
            self.results(name).replace_groups(
                results[name].where(~self._is_expired), runs.select("run_id")
            )

        run_concurrently(
            self._store.spark, [partial(write_table, name) for name in results]
        )

    def _settle(self, runs: DataFrame) -> None:
        """Commit final statuses, mark superseded runs and drop expired runs in a single ledger write."""
        if self._runs.exists():
            runs = materialize(merge.upsert(self.runs(), runs, ["run_id"]))
            self._drop_expired_results(runs)
        self._runs.replace(mark_superseded_runs(runs).where(~self._is_expired))

    def _drop_expired_results(self, runs: DataFrame) -> None:
        """Delete expired results before their runs, so an interruption cannot leave orphaned results."""
        if runs.where(self._is_expired).isEmpty():
            return
        for table in map(self.results, RESULT_TABLES):
            table.delete_where(self._is_expired)
