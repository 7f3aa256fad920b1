"""Tests that attribute propagation scales its partition count with the number of grid slots."""

from pyspark.sql import functions as F

from gridframe.functions.times import HOUR, shift_time
from gridframe.gapfill import SeriesSpec, fill_table
from gridframe.gapfill import grid as grids
from gridframe.plans.gapfill.series import LINEAR_FILL_SETTINGS
from tests.support import collect_tuples, utc
from tests.test_task_sizes import count_rows_per_partition


def test_partition_size_stays_bounded_as_slot_count_grows(spark, monkeypatch):
    monkeypatch.setattr(grids, "SLOTS_PER_TASK", 1_000)
    df = spark.range(40_000).where("id % 1000 != 500")
    df = df.select(
        shift_time(F.lit(utc("2024-01-01")), HOUR, F.expr("id % 1000")).alias("ts"),
        F.expr("nullif(string(id div 1000), '0') AS area"),
        F.expr("double(id) AS price"),
        F.expr("IF(id % 1000 = 700, 'EUR', NULL) AS currency"),
    )
    filled_df = fill_table(
        df,
        SeriesSpec(("area",), ("price",), attributes=("currency",)),
        LINEAR_FILL_SETTINGS,
    )
    assert max(count_rows_per_partition(filled_df)) < 3_500
    assert collect_tuples(filled_df.groupBy("currency").count()) == [("EUR", 40_000)]
