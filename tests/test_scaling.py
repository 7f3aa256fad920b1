"""Tests for query plan properties needed to scale to large and skewed data."""

import io
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.times import MINUTE, shift_time
from gridframe.gapfill import FillSettings, Grid, SeriesSpec, fill_grid
from gridframe.plans.markets import borders, prices, system
from gridframe.plans.markets.tables import Market
from gridframe.plans.registry import entry_points
from gridframe.session import scratch_root
from gridframe.sources.tables import SCHEMAS, Sources
from gridframe.sources.warehouse import Table
from tests.support import collect_tuples, utc, write_tables


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def guarded(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    return df


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    """Empty source tables. While active, checks every checkpointed or written plan for operators that scale poorly."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = Table._write
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(guarded(df))
        )
        patch.setattr(
            Table,
            "_write",
            lambda table, df, **options: original_write(table, guarded(df), **options),
        )
        yield write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
        )


def test_revisions_are_partially_deduplicated_before_shuffle(spark, tables):
    plan = get_query_plan(Sources(spark, tables).current("area_generation"), "simple")
    assert plan.index("Exchange") < plan.index("1, Partial")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tables):
    assert "EqualTo(feed,flow)" in get_query_plan(borders.trade_balance(spark, tables))
    assert "consumption_mw" not in get_query_plan(system.generation_mix(spark, tables))
    assert "GreaterThanOrEqual(ts," in get_query_plan(
        prices.negative_price_summary(spark, tables, day=utc("2024-10-27").date())
    )


def test_semi_joins_drop_unneeded_rows_before_shuffle(spark, tables):
    plan = get_query_plan(
        Market(spark, tables).near_negative_prices().of_main_type().generation(),
        "simple",
    )
    assert plan.count("LeftSemi") == 2 and plan.index("1, Partial") < plan.index(
        "LeftSemi"
    )


def test_price_summary_deduplicates_revisions_once(spark, tables):
    summary = prices.negative_price_summary(spark, tables)
    summary.collect()
    assert (
        get_query_plan(summary, "simple").partition("Initial Plan")[0].count("FileScan")
        == 1
    )


def test_long_series_is_filled_in_bounded_tiles_with_one_shuffle(spark):
    minutes = spark.range(200_001).where("id % 1000 != 500")
    series_df = minutes.select(
        shift_time(F.lit(utc("2024-01-01")), MINUTE, F.col("id")).alias("ts"),
        (F.col("id") * 2.0).alias("mw"),
    )
    settings = FillSettings(method="linear")
    grid = Grid.infer(series_df, SeriesSpec((), ("mw",)), settings)
    assert (
        max(size for _, size in collect_tuples(grid.tiles(25).groupBy("_tile").count()))
        == settings.tile_slots + 50
    )

    filled_df = fill_grid(grid, settings)
    assert get_query_plan(filled_df, "simple").count("Exchange hashpartitioning") == 1
    assert collect_tuples(filled_df.agg(F.count("mw"), F.avg("mw"))) == [
        (200_001, 200_000.0)
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
