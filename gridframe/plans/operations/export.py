"""Exports for use outside the cluster."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from gridframe.operators.reshape import select_series
from gridframe.session import new_scratch_path
from gridframe.sources.csv_export import read_csv, write_csv
from gridframe.sources.tables import Sources

WIND_AND_SOLAR_FILTER = "(technology ILIKE '%wind%' OR technology = 'Solar') AND area_type LIKE '%BZN%' AND output_mw IS NOT NULL"


def series_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    table: str = "area_generation",
    columns: Sequence[str] = (
        "ts",
        "resolution",
        "area",
        "area_type",
        "technology",
        "output_mw",
    ),
    where: Column | str | None = WIND_AND_SOLAR_FILTER,
    start: datetime | None = datetime(2024, 10, 1, tzinfo=UTC),
    end: datetime | None = datetime(2024, 11, 4, tzinfo=UTC),
) -> DataFrame:
    """Export a subset of a market table's current rows as CSV to a new `folder`, and return the data read back.

    `where` is a Column or SQL expression string. Both `start` and `end` are inclusive.
    """
    df = select_series(
        Sources(spark, data_dir).current(table), columns, where, start, end
    )
    folder = str(folder or new_scratch_path(spark, "export"))
    write_csv(df, folder)
    return read_csv(spark, folder, df.schema)
