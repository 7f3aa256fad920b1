"""Daily solar park exports with one column per plant. `scope` identifies the park and `window_start` the day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.numbers import comma_number, or_zero
from gridframe.functions.text import non_empty
from gridframe.functions.times import parse_timestamp_ntz, utc_date
from gridframe.sources.delimited import Dialect, Field, unpivot_cells, read_delimited
from gridframe.sources.landed import newest, require_non_null

EXPORT_DIALECT = Dialect(encoding="ISO-8859-1", preamble_lines=4)
# The portal returns a single cell for days with no readings.
MIN_PLANT_CELLS = 2


def read_park_exports(files: DataFrame) -> DataFrame:
    """Read one wide row per timestamp from the latest version of each export, rejecting files with too few plant cells."""
    ts_field = Field(0, lambda text: parse_timestamp_ntz(text, "dd.MM.yyyy HH:mm:ss"))
    lines = require_non_null(
        read_delimited(
            newest(files), {"ts": ts_field}, EXPORT_DIALECT, describe=non_empty
        ),
        "ts",
    )
    lines = lines.withColumns(
        {name: F.slice(name, 2, F.size(name)) for name in ("columns", "cells")}
    )

    # Each export covers one day, so its window partition fits in a single task.
    cell_count = F.sum(
        F.when(F.isnotnull("ts"), F.size(F.array_compact("columns")))
    ).over(Window.partitionBy("file_id"))
    is_readable_file = F.isnull("problem") | F.isnotnull("line_no")
    lines = lines.withColumn(
        "_is_small", is_readable_file & (or_zero(cell_count) < MIN_PLANT_CELLS)
    )
    has_too_few_cells = F.col("_is_small")
    rejection_columns = {
        "problem": F.when(
            has_too_few_cells, f"fewer than {MIN_PLANT_CELLS} plant cells"
        ).otherwise(F.col("problem")),
        "line_no": F.when(~has_too_few_cells, F.col("line_no")),
    }
    return (
        lines.where(~has_too_few_cells | (or_zero("line_no") <= 1))
        .withColumns(rejection_columns)
        .drop("_is_small")
    )


def unpivot_park_readings(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per plant reading, with the `day` of its export. Empty cells produce null values."""
    return unpivot_cells(lines).select(
        F.col("scope").alias("park"),
        F.col("column").alias("plant"),
        "ts",
        comma_number("cell").alias("value"),
        utc_date("window_start").alias("day"),
    )
