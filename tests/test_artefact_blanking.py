"""Tests that artefact repair avoids unnecessary shuffles and sorts."""

import pytest
from pyspark.sql import functions as F

from gridframe.functions.times import QUARTER_HOUR, shift_time
from gridframe.gapfill import FillSettings, Grid, SeriesSpec, fill_grid
from gridframe.gapfill.artefacts import nullify_artefacts
from gridframe.operators.joins import BROADCAST_LIMIT_SETTING
from tests.support import setting, collect_tuples, utc
from tests.test_scaling import get_query_plan


def stuck_meter_grid(spark) -> Grid:
    ts = shift_time(F.lit(utc("2024-01-01")), QUARTER_HOUR, F.col("id"))
    readings = F.expr("double(IF(id BETWEEN 90 AND 109, 500, id % 2 * 100)) AS mw")
    df = spark.range(200).select(
        ts.alias("ts"), F.lit(None).cast("string").alias("area"), readings
    )
    return Grid.infer(df, SeriesSpec(("area",), ("mw",)))


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("0", "ShuffledHashJoin")]
)
def test_artefact_run_lookup_uses_hash_join(spark, limit, join):
    with setting(spark, BROADCAST_LIMIT_SETTING, limit):
        nullified_df = nullify_artefacts(stuck_meter_grid(spark)).rows
    assert join in get_query_plan(nullified_df, "simple")
    assert collect_tuples(
        nullified_df.agg(F.count("*"), F.count("mw"), F.sum("_suspect_mw"))
    ) == [(200, 186, 14 * 500.0)]


def test_profile_fallback_does_not_reshuffle_slots(spark):
    plan = get_query_plan(
        fill_grid(stuck_meter_grid(spark), FillSettings(profile_fallback=True)),
        "simple",
    )
    assert "Exchange hashpartitioning" not in plan[: plan.index("ArrowEvalPython")]
