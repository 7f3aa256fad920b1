"""Tests that the forecast grid's partition count scales with its size."""

from pyspark.sql import functions as F

from gridframe.forecast import inputs
from gridframe.functions.market import SLOT
from gridframe.functions.times import DAY
from gridframe.plans.forecast.reports import price_forecast_inputs
from tests.support import assert_rows_equal, make_dataframe, collect_tuples, utc
from tests.test_scaling import get_query_plan


def test_partition_size_stays_bounded_as_area_count_grows(spark, monkeypatch):
    monkeypatch.setattr(inputs, "SLOTS_PER_TASK", 10 * 96)
    start = utc("2026-01-01")
    areas = [None, *(f"area{i}" for i in range(199))]
    prices, covariates, weather = (
        make_dataframe(
            spark,
            f"area string, ts timestamp, {name} double",
            [(area, start, 1.0) for area in areas],
        )
        for name in ("price", "load_mw", "temperature_c")
    )
    grid = inputs.build_forecast_inputs(prices, covariates, weather, start, start + DAY)
    assert (
        max(
            count
            for _, count in collect_tuples(grid.groupBy(F.spark_partition_id()).count())
        )
        <= 3 * inputs.SLOTS_PER_TASK
    )
    expected_slots = [
        (start + slot * SLOT, *[1.0 if slot < 4 else None] * 3) for slot in range(96)
    ]
    assert_rows_equal(
        grid, [(area, *slot) for area in areas for slot in expected_slots]
    )


def test_grid_sizing_does_not_deduplicate_revisions(spark, tables, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_count = dataframe_cls.count

    def count_spy(df) -> int:
        plans.append(get_query_plan(df, "simple"))
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    price_forecast_inputs(spark, tables)
    assert plans and not any("Window" in plan for plan in plans)
