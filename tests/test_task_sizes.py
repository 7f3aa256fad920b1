"""Tests that large tables are split into partitions of bounded size without unnecessary shuffles."""

from dataclasses import replace
from threading import Lock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.analytics.system import generation_mix
from gridframe.forecast.inputs import WEATHER_INPUTS, map_weather_to_areas
from gridframe.functions.times import HOUR, QUARTER_HOUR, shift_time
from gridframe.gapfill import FillSettings, Grid, SeriesSpec, fill_grid, runs
from gridframe.gapfill import grid as grids
from gridframe.operators import ranking
from gridframe.operators.aggregates import resample
from gridframe.operators.joins import BROADCAST_LIMIT_SETTING
from gridframe.plans.gapfill.series import LINEAR_FILL_SETTINGS
from gridframe.plans.ingest.deliveries import market_tables_refresh, net_generation_load
from gridframe.sources.tables import REVISION_ORDER, SERIES_KEYS, Sources, current_rows
from gridframe.sources.warehouse import Table, Warehouse
from tests.support import assert_rows_equal, setting, collect_tuples, utc, write_tables
from tests.test_scaling import get_query_plan

START = utc("2024-01-01")


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        count for _, count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]


def find_shuffles(df: DataFrame) -> list[str]:
    return [
        line
        for line in get_query_plan(df, "simple").splitlines()
        if " Exchange " in line
    ]


def make_generation_rows(spark) -> DataFrame:
    """Build twelve ten-day series with every key duplicated, some null keys and some null timestamps."""
    return spark.range(23_040, numPartitions=1).select(
        F.col("id").alias("line_id"),
        F.when(
            F.expr("id % 997 > 0"),
            shift_time(F.lit(START), QUARTER_HOUR, F.expr("id % 960")),
        ).alias("ts"),
        F.expr("IF(id % 11520 < 3840, 'PT15M', 'PT60M') AS resolution"),
        F.expr("nullif(string(id div 960 % 4), '0') AS area"),
        F.expr("IF(id div 960 % 4 < 2, 'BZN', 'CTA') AS area_type"),
        F.expr("string(id div 3840 % 3) AS technology"),
        F.expr("double(id) AS output_mw"),
        F.expr("timestamp_seconds(nullif(hash(id) % 3, 0)) AS updated_at"),
    )


def make_series_with_gaps(spark) -> DataFrame:
    slots = spark.range(12_000).where("id % 500 != 250")
    ts = shift_time(F.lit(START), QUARTER_HOUR, F.expr("id div 2"))
    return slots.select(
        ts.alias("ts"),
        F.expr("string(id % 2) AS area"),
        F.expr("double(id % 192) AS mw"),
    )


@pytest.fixture
def all_large(monkeypatch):
    """Lower the size thresholds so that the test tables are treated as large."""
    for name, value in {
        "SMALL_BYTES": 0,
        "SMALL_ROWS": 0,
        "ROWS_PER_TASK": 600,
    }.items():
        monkeypatch.setattr(ranking, name, value, raising=False)


@pytest.fixture
def written(monkeypatch) -> dict[str, list[str]]:
    """Record the shuffles in the query plan of each table's latest write."""
    shuffles_by_table = {}
    original_write = Table._write
    stdout_lock = Lock()

    def record_and_write(table: Table, df: DataFrame, **options) -> None:
        # Tables are written concurrently, and plans are captured from the shared stdout.
        with stdout_lock:
            shuffles_by_table[table.name] = find_shuffles(df)
        original_write(table, df, **options)

    monkeypatch.setattr(Table, "_write", record_and_write)
    return shuffles_by_table


def test_country_weather_fan_out_to_areas_is_spread_across_partitions(spark, tmp_path):
    hours = spark.range(200, numPartitions=1).select(
        shift_time(F.lit(START), HOUR, F.col("id")).alias("ts")
    )
    weather = hours.withColumns(
        {"country_code": F.lit("QM"), **dict.fromkeys(WEATHER_INPUTS, F.lit(1.0))}
    )
    areas = spark.range(320).select(F.expr("concat('QM-', id) AS area"))
    partition_sizes = count_rows_per_partition(
        map_weather_to_areas(
            weather, areas, Sources(spark, str(tmp_path)).empty("map_regions")
        )
    )
    assert (
        sum(partition_sizes) == 200 * 320
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_large_table_deduplication_does_not_sort_before_shuffle(spark, all_large):
    raw_df = make_generation_rows(spark)
    keys = ["ts", *SERIES_KEYS["area_generation"]]
    current_df = current_rows(raw_df, "area_generation")
    plan = get_query_plan(current_df, "simple")
    assert (
        len(find_shuffles(current_df)) == 1
        and "Sort" not in plan[plan.index("Exchange") :]
    )
    assert max(count_rows_per_partition(current_df)) < 2_000
    assert_rows_equal(
        current_df,
        collect_tuples(
            ranking.latest_per_key(raw_df.dropna(subset="ts"), keys, REVISION_ORDER)
        ),
    )


def test_large_table_colocates_technologies_by_area_and_timestamp(spark, all_large):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        current_df = current_rows(make_generation_rows(spark), "area_generation")
        key_partitions = collect_tuples(
            current_df.select("area", "ts", F.spark_partition_id())
        )
    assert (
        len(set(key_partitions)) == len({row[:2] for row in key_partitions}) == 4 * 960
    )


def test_grid_deduplication_partitions_large_table_by_series_and_day(spark, all_large):
    spec = SeriesSpec(
        SERIES_KEYS["area_generation"], ("output_mw",), revised_by=REVISION_ORDER
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        grid_df = Grid.infer(make_generation_rows(spark), spec).rows
    key_partitions = collect_tuples(
        grid_df.select(
            "area",
            "technology",
            F.expr("unix_seconds(ts) div 86400"),
            F.spark_partition_id(),
        )
    )
    assert len(key_partitions) == 12 * 960 and len(set(key_partitions)) == 12 * 10


def test_weekly_profile_join_does_not_shuffle_slots(spark):
    settings = FillSettings(profile_fallback=True)
    grid = Grid.infer(
        make_series_with_gaps(spark), SeriesSpec(("area",), ("mw",)), settings
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, "0"):
        filled_df = fill_grid(grid, settings)
    assert not [shuffle for shuffle in find_shuffles(filled_df) if "_salt" in shuffle]
    assert collect_tuples(filled_df.agg(F.count("mw"))) == [(12_000,)]


def test_initial_market_table_refresh_shuffles_once(
    spark, tmp_path, warehouse, written
):
    base_row = {
        "ts": START,
        "resolution": "PT15M",
        "feed": "actual",
        "area": "QM",
        "area_type": "BZN",
    }
    rows = [
        base_row | {"line_id": line_id, "load_mw": float(line_id)}
        for line_id in (1, 3, 2)
    ]
    source_dir = write_tables(
        tmp_path / "tables", **dict.fromkeys(SERIES_KEYS, ()) | {"area_load": rows}
    )
    report = market_tables_refresh(spark, source_dir, warehouse)
    assert_rows_equal(report.select("table_name", "current_rows"), [("area_load", 1)])
    assert len(written["current/area_load"]) == 1


@pytest.mark.parametrize(
    "due", [None, (utc("2024-02-01"), utc("2024-02-20"))], ids=["whole", "range"]
)
def test_large_gapfill_output_is_written_without_extra_shuffle(
    spark, warehouse, written, monkeypatch, due
):
    monkeypatch.setattr(runs, "MIN_FILE_ROWS", 1, raising=False)
    store = Warehouse(spark, warehouse)
    feed = runs.GapfillFeed(
        "load",
        "area_load",
        make_series_with_gaps(spark),
        SeriesSpec(("area",), ("mw",)),
        LINEAR_FILL_SETTINGS,
    )
    run = runs.GapfillRun(store, "first", START)
    run.fill([feed])
    if due:
        replace(run, run_id="second", manual_range=due).fill([feed])
    assert len(written["filled/load"]) == 1
    assert collect_tuples(
        runs.get_filled_table(store, "load").read().agg(F.count("*"), F.count("mw"))
    ) == [(12_000, 12_000)]


def test_large_market_table_refresh_scales_partitions_with_row_count(
    spark, tmp_path, all_large, written
):
    source_dir = write_tables(
        tmp_path / "tables",
        **{name: () for name in SERIES_KEYS if name != "area_generation"},
    )
    make_generation_rows(spark).write.parquet(f"{source_dir}/area_generation.parquet")
    assert collect_tuples(
        market_tables_refresh(spark, source_dir).select("current_rows")
    ) == [(12 * 960,)]
    (shuffle,) = written["current/area_generation"]
    assert (
        f", {ranking.estimate_num_partitions(spark, 23_016)}), REPARTITION_BY_NUM"
        in shuffle
    )


def test_wide_net_generation_is_aggregated_and_written_in_bounded_partitions(
    spark, tmp_path, all_large, written
):
    make_generation_rows(spark).write.parquet(f"{tmp_path}/area_generation.parquet")
    assert net_generation_load(spark, str(tmp_path)).count() == 12 * 960
    (shuffle,) = written["net_generation"]
    assert (
        f", {ranking.estimate_num_partitions(spark, 12 * 960)}), REPARTITION_BY_NUM"
        in shuffle
    )


@pytest.mark.parametrize(("hours", "exchanges"), [(1, 1), (24, 1), (7, 2)])
def test_generation_mix_avoids_extra_shuffle_when_periods_fall_within_days(
    spark, all_large, hours, exchanges
):
    current_df = current_rows(make_generation_rows(spark), "area_generation")
    mix_df = generation_mix(current_df, hours * HOUR)
    aggregations = {"mean": F.avg("output_mw"), "samples": F.count("output_mw")}
    assert len(find_shuffles(mix_df)) == exchanges
    assert_rows_equal(
        mix_df,
        collect_tuples(
            resample(
                current_df,
                ["area", "area_type", "technology"],
                hours * HOUR,
                **aggregations,
            )
        ),
    )


def test_large_table_step_inference_scales_partitions_with_row_count(
    spark, all_large, monkeypatch
):
    shuffles_per_call = []
    original_gridded_extents = grids.gridded_extents
    monkeypatch.setattr(
        grids,
        "gridded_extents",
        lambda df, own: shuffles_per_call.append(find_shuffles(df))
        or original_gridded_extents(df, own),
    )
    grid = Grid.infer(make_series_with_gaps(spark), SeriesSpec(("area",), ("mw",)))
    assert (
        len(shuffles_per_call[0]) == 2
        and f", {ranking.estimate_num_partitions(spark, 11_976)}), REPARTITION_BY_NUM"
        in shuffles_per_call[0][-1]
    )
    assert_rows_equal(
        grid.extents.rows.select("area", "step_seconds"), [("0", 900), ("1", 900)]
    )


@pytest.mark.parametrize("rows", [10**8, 10**9, 10**10])
def test_partition_size_stays_bounded_as_row_count_grows(spark, rows):
    assert rows / ranking.estimate_num_partitions(spark, rows) <= 1_000_000
