"""Tests that inputs shared between forecast models are partitioned according to their slot count."""

from gridframe.forecast import inputs
from gridframe.plans.forecast import jobs
from tests.test_task_sizes import find_shuffles


def test_grid_is_shuffled_once_per_model_with_fixed_partition_count(
    spark, tables, warehouse, monkeypatch
):
    monkeypatch.setattr(inputs, "SLOTS_PER_TASK", 5_000)
    monkeypatch.setattr(
        jobs, "_publish_forecast", lambda ledger, fits, *args, **kwargs: fits
    )
    fits = jobs.price_forecast_external_model(spark, tables, warehouse)
    grid_shuffles = [
        shuffle for shuffle in find_shuffles(fits) if "delivery_start" not in shuffle
    ]
    assert len(grid_shuffles) == 2 and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in grid_shuffles
    )
