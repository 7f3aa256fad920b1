"""Job that loads daily solar park exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.defaults import AS_OF
from gridframe.feeds import solar
from gridframe.functions.times import utc_date
from gridframe.operators.joins import Lookup
from gridframe.plans.ingest.steps import intake
from gridframe.sources.landed import filter_valid_lines
from gridframe.sources.summaries import incremental_max_per_key
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse

FEED = "solar_parks"
HISTORY_START = date(2022, 11, 1)


def load_park_exports(
    files: DataFrame, store: Warehouse, run_day: date, since: date = HISTORY_START
) -> DataFrame:
    """Append landed exports to `solar_park_readings`, tagged with `run_day`, and return the whole table.

    For each park, load the days after its latest stored day (or `since` if it has none) and before `run_day`, which
    is still incomplete. Files for other days are not parsed, so reruns are idempotent.
    """
    table = store.table("solar_park_readings", by_time="day")
    export_day = utc_date("window_start")
    pending_files = files.where(export_day < run_day).withColumn(
        "stored_until", F.lit(since)
    )
    if table.exists():
        high_water_marks = Lookup(
            incremental_max_per_key(store, table, ["park"], stored_until="day").toDF(
                "scope", "stored_until"
            ),
            ["scope"],
        )
        pending_files = high_water_marks.join(
            pending_files.drop("stored_until"), "left", spread_by=["file_id"]
        )
    pending_files = pending_files.where(
        export_day > F.coalesce("stored_until", F.lit(since))
    ).drop("stored_until")
    with intake(store, FEED, solar.read_park_exports(pending_files)) as parsed:
        table.append(
            solar.unpivot_park_readings(filter_valid_lines(parsed)).withColumn(
                "run_day", F.lit(run_day)
            )
        )
    return table.read()


def solar_park_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    run_day: date = AS_OF.date()
) -> DataFrame:
    """Load the landed solar park exports into a long table, resuming each park after its latest stored day."""
    return load_park_exports(
        Sources(spark, data_dir).landed(FEED), Warehouse(spark, warehouse), run_day
    )
