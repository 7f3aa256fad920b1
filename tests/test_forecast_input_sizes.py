"""Tests that price model inputs are prepared in partitions sized by row count."""

import pytest
from pyspark.sql import functions as F

from gridframe.analytics.weather import (
    VALID_TIME_KEY,
    VINTAGE_ORDER,
    get_latest_forecasts,
)
from gridframe.forecast.inputs import get_archive_covariates
from gridframe.operators import ranking
from gridframe.sources.tables import current_rows
from tests.support import assert_rows_equal, collect_tuples
from tests.test_scaling import get_query_plan
from tests.test_task_sizes import (
    make_generation_rows,
    count_rows_per_partition,
    find_shuffles,
)


@pytest.fixture(autouse=True)
def all_large(monkeypatch):
    for name, value in {
        "SMALL_BYTES": 0,
        "SMALL_ROWS": 0,
        "ROWS_PER_TASK": 600,
    }.items():
        monkeypatch.setattr(ranking, name, value)


def test_weather_vintages_are_not_sorted_before_shuffle(spark):
    site = F.expr("named_struct('country_code', 'QM', 'enabled', true) AS site")
    location_id = F.col("area").alias("location_id")
    retrieved_at = F.col("updated_at").alias("retrieved_at")
    vintages_df = make_generation_rows(spark).select(
        "line_id", "ts", location_id, retrieved_at, site
    )
    latest_df = get_latest_forecasts(vintages_df)
    plan = get_query_plan(latest_df, "simple")
    assert (
        "Sort" not in plan[plan.index("Exchange") :]
        and max(count_rows_per_partition(latest_df)) < 1_000
    )
    expected = ranking.latest_per_key(vintages_df, VALID_TIME_KEY, VINTAGE_ORDER)
    assert_rows_equal(
        latest_df.select("line_id"), collect_tuples(expected.select("line_id"))
    )


def test_covariate_aggregation_reuses_deduplication_partitioning(spark):
    current_df = current_rows(make_generation_rows(spark), "area_generation")
    df = current_df.withColumns(
        dict.fromkeys(["load_mw", "day_ahead_mw", "current_mw"], F.col("output_mw"))
    )
    covariates = get_archive_covariates(df, df)
    assert len(find_shuffles(covariates)) == 2 and covariates.count() == 2 * 4 * 960
