"""Tests for gap filling: results on small, hand-checkable series, settings, and run tracking."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gridframe.defaults import AS_OF
from gridframe.functions.times import DAY, HOUR, SECOND
from gridframe.gapfill import (
    METHODS,
    FillSettings,
    Grid,
    SeriesSpec,
    donors,
    fill_grid,
    fill_metrics,
    fill_table,
)
from gridframe.gapfill.gaps import find_gaps
from gridframe.gapfill.holdout import Holdout
from gridframe.gapfill.runs import (
    GapfillFeed,
    GapfillRun,
    get_filled_table,
    read_watermarks,
)
from gridframe.plans.gapfill import reports
from gridframe.sources.warehouse import Table, Warehouse
from tests.expected import series as brute_force
from tests.samples.series import wavy
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    records,
    collect_tuples,
    utc,
    write_tables,
)

T0 = utc("2026-01-01")
SINGLE_SERIES_SPEC = SeriesSpec((), ("value",))
LINEAR_FILL_SETTINGS = FillSettings(method="linear", max_gap=4)


def hourly(spark, values):
    return make_dataframe(
        spark,
        "ts timestamp, value double",
        [(T0 + hour * HOUR, value) for hour, value in enumerate(values)],
    )


def with_nulls_at(values, *indices) -> list:
    return [None if i in indices else value for i, value in enumerate(values)]


def filled(spark, values, **settings) -> list:
    return [
        row["value"]
        for row in records(
            fill_table(
                hourly(spark, values), SINGLE_SERIES_SPEC, FillSettings(**settings)
            ).orderBy("ts")
        )
    ]


def make_sine_wave(hours: int) -> list[float]:
    return [100 + 20 * math.sin(math.tau * hour / 24) for hour in range(hours)]


@pytest.mark.parametrize(
    ("max_gap", "expected"),
    [
        (4, list(range(10))),
        (3, with_nulls_at(range(10), 2, 3, 4, 5)),
        (0, with_nulls_at(range(10), 2, 3, 4, 5)),
    ],
)
def test_gap_is_never_partially_filled(spark, max_gap, expected):
    assert filled(
        spark, with_nulls_at(range(10), 2, 3, 4, 5), method="linear", max_gap=max_gap
    ) == pytest.approx(expected)


def test_seasonal_methods_use_previous_period(spark):
    values = with_nulls_at(range(48), 30)
    assert filled(spark, values, method="previous_period")[30] == 6
    assert filled(spark, values, method="seasonal_linear")[30] == pytest.approx(
        0.7 * 6 + 0.3 * 30
    )


def test_poorly_matching_donor_is_skipped(spark):
    values = make_sine_wave(96)
    values[30:33] = [500.0] * 3
    assert filled(
        spark, with_nulls_at(values, 54, 55, 56), method="donor_match", donor_context=3
    )[54:57] == pytest.approx(values[6:9])


def test_refinement_reduces_discontinuities_at_gap_boundaries(spark):
    values = [None] * 72
    values[23:33], values[47:50], values[54:57] = (
        [8, 9, 10, 100, 110, 120, 130, 13, 14, 15],
        [8, 9, 10],
        [13, 14, 15],
    )
    unrefined, refined = (
        filled(spark, values, method=method, donor_context=3, max_gap=4)
        for method in ("donor_match", "donor_refined")
    )
    assert abs(refined[50] - 10) < abs(unrefined[50] - 10) and abs(
        refined[53] - 13
    ) < abs(unrefined[53] - 13)


def test_value_columns_are_filled_and_counted_separately(spark):
    rows = [
        (
            None,
            T0 + h * HOUR,
            None if h == 2 else h,
            None if h in (2, 5) else 10 + h,
            "MW" if h == 1 else None,
            h,
        )
        for h in range(8)
        if h != 4
    ]
    df = make_dataframe(
        spark,
        "area string, ts timestamp, output double, use double, unit string, note int",
        rows,
    )
    grid = Grid.infer(
        df,
        SeriesSpec(("area",), ("output", "use"), attributes=("unit",)),
        LINEAR_FILL_SETTINGS,
    )
    result = fill_grid(grid, LINEAR_FILL_SETTINGS)
    filled_columns = {2: "output,use", 4: "output,use", 5: "use"}
    assert_rows_equal(
        result,
        [
            (
                None,
                T0 + h * HOUR,
                h,
                10 + h,
                "MW",
                None if h == 4 else h,
                h == 4,
                filled_columns.get(h, ""),
            )
            for h in range(8)
        ],
    )
    common_fields = T0, T0 + 7 * HOUR, "ok"
    assert_rows_equal(
        fill_metrics(result, grid),
        [
            ("area=<null>", "output", 7, 8, 1, 2, 0, 2, *common_fields),
            ("area=<null>", "use", 7, 8, 1, 3, 0, 3, *common_fields),
        ],
    )


def test_uses_explicit_step_and_deduplicates_timestamps(spark):
    df = make_dataframe(
        spark,
        "ts timestamp, value double, line int",
        [
            (T0, 0.0, 1),
            (T0 + HOUR, 9.0, 2),
            (T0 + HOUR, 2.0, 3),
            (T0 + 2 * HOUR, 4.0, 4),
        ],
    )
    result = fill_table(
        df,
        SeriesSpec((), ("value",), revised_by=("line",)),
        FillSettings(method="linear", step=HOUR / 2),
    )
    assert_rows_equal(result.select("value"), [(value,) for value in range(5)])


@pytest.mark.parametrize("method", METHODS)
def test_tiled_fill_matches_whole_series_reference(spark, method):
    points = {
        ts - segment * 400 * HOUR: value
        for segment in range(8)
        for ts, value in wavy(segment, 400, holes=10).items()
    }
    rows = [
        {"ts": ts, "value": value if value == value else None}
        for ts, value in points.items()
    ]
    series = brute_force.build_gridded_series(rows, (), "value")[()]
    expected_fills = {
        "linear": lambda: brute_force.linear(series),
        "previous_period": lambda: brute_force.seasonal_fill(series, blend=False),
        "seasonal_linear": lambda: brute_force.seasonal_fill(series, blend=True),
        "donor_match": lambda: brute_force.donor_fills(
            series, refined=False, radius=2 * DAY
        ),
        "donor_refined": lambda: brute_force.donor_fills(series, radius=2 * DAY),
    }[method]()
    settings = FillSettings(method=method, donor_radius=2 * DAY, tile_slots=1)
    result = fill_table(
        make_dataframe(spark, "ts timestamp, value double", rows),
        SINGLE_SERIES_SPEC,
        settings,
    )
    assert_rows_equal(
        result.select("ts", "value"),
        zip(series.times, series.filled_with(expected_fills).values),
    )


@pytest.mark.parametrize("method", ["donor_match", "donor_refined"])
def test_cross_tile_donor_search_matches_wide_margin_search(spark, monkeypatch, method):
    points = {
        ts - n * 400 * HOUR: value
        for n in range(4)
        for ts, value in wavy(n, 400, holes=10).items()
    }
    rows = [("wavy", ts, value, 1.0) for ts, value in points.items()] + [
        ("short", T0, None, None)
    ]
    # The only donor for the last of these gaps is one week earlier, outside the search radius.
    rows += [
        ("weekly", T0 + hour * HOUR, float(hour), None)
        for hour in (*range(20), 172, 178, 400)
    ]
    df = make_dataframe(
        spark, "name string, ts timestamp, value double, constant double", rows
    )
    spec = SeriesSpec(("name",), ("value", "constant"))
    settings = FillSettings(method, donor_radius=4 * DAY, tile_slots=1)
    expected = collect_tuples(fill_table(df, spec, settings))
    assert sum(row[0] == "weekly" and row[-1] == "value" for row in expected) == 5
    monkeypatch.setattr(donors, "MAX_MARGIN_SLOTS", 10)
    assert_rows_equal(fill_table(df, spec, settings), expected)


def test_tile_size_stays_bounded_at_one_second_resolution(spark):
    value = F.when(F.col("id") != 30_000, (F.col("id") % 20_000).cast("double"))
    df = spark.range(45_000).select(
        F.timestamp_seconds("id").alias("ts"), value.alias("value")
    )
    settings = FillSettings(method="donor_match", period=20_000 * SECOND)
    by_tile = donors.compute_donor_fills(
        Grid.infer(df, SINGLE_SERIES_SPEC), settings
    ).groupBy("_tile")
    tile_sizes, fill_counts = zip(
        *collect_tuples(by_tile.agg(F.count("*"), F.count("_fill_value")).drop("_tile"))
    )
    assert max(tile_sizes) == settings.tile_slots and sum(fill_counts) == 1


def test_profile_fallback_fills_gaps_without_a_donor(spark):
    assert filled(spark, [1, 2, None, 4, 9])[2] is None
    assert filled(spark, [1, 2, None, 4, 9], profile_fallback=True)[2] == 4


def test_artefacts_are_refilled_unless_too_long(spark):
    clean_values = [
        value + 3 * (hour % 2) for hour, value in enumerate(make_sine_wave(240))
    ]
    values = with_nulls_at(clean_values, 20)
    values[100:114], values[160:200] = [777.0] * 14, [555.0] * 40
    settings = FillSettings(detect_artefacts=True, profile_fallback=True, polish=True)
    grid = Grid.infer(hourly(spark, values), SINGLE_SERIES_SPEC, settings)
    result = fill_grid(grid, settings)
    changed_hours = [
        hour
        for hour, row in enumerate(records(result.orderBy("ts")))
        if row["value"] != values[hour]
    ]
    assert changed_hours == [20, *range(103, 111)]
    assert collect_tuples(
        fill_metrics(result, grid).select(
            "group_key", "missing_before", "missing_after", "filled_values"
        )
    ) == [("__all__", 1, 0, 9)]


def test_bounds_clip_filled_values_but_not_observations(spark, tmp_path):
    assert filled(spark, [-9, None, 1, None, 99], method="linear", bounds=(0, 20)) == [
        -9,
        0,
        1,
        20,
        99,
    ]
    outputs = [-1.0, -2.0, None, -4.0, -9.0]
    rows = [
        (n, T0 + n * HOUR, "PT60M", "AA", "BZN", "Solar", mw, None, None)
        for n, mw in enumerate(outputs)
    ]
    repaired = reports.gapfill_artefact_repair(
        spark, write_tables(tmp_path, area_generation=rows)
    )
    assert_rows_equal(
        repaired.select("ts", "output_mw", "cause"), [(T0 + 2 * HOUR, 0, "gap")]
    )


def test_finds_huge_gap_without_materializing_slots(spark):
    points = {0: None, 1: 1.0, 2: 2.0, 3: None, 5 * 10**9: 3.0, 5 * 10**9 + 1: None}
    df = make_dataframe(
        spark,
        "ts timestamp, value double",
        [(T0 + slot * SECOND, value) for slot, value in points.items()],
    )
    gaps = find_gaps(Grid.infer(df, SINGLE_SERIES_SPEC), "value", 24).select(
        "gap_start", "slots", "missing_rows", "eligible"
    )
    long_gap = (T0 + 3 * SECOND, 5 * 10**9 - 3, 5 * 10**9 - 4, False)
    assert_rows_equal(
        gaps, [(T0, 1, 0, True), long_gap, (T0 + max(points) * SECOND, 1, 0, True)]
    )


def test_held_out_ramp_is_recovered_exactly(spark):
    holdout = Holdout(T0 + 24 * HOUR, length=6, methods=("linear",))
    scores = holdout.scores(
        holdout.series(hourly(spark, range(72)), (), "value"), (), "value"
    )
    assert_rows_equal(
        scores,
        [
            (fault, "linear", 6, 0, 0, 0, 0, True)
            for fault in ("value_gap", "timestamp_gap")
        ],
    )


@pytest.mark.parametrize(
    "mistake",
    [
        lambda: FillSettings(method="guess"),
        lambda: FillSettings(method="linear", polish=True),
        lambda: FillSettings(step=timedelta(milliseconds=1500)),
        lambda: FillSettings(bounds=(1, 0)),
        lambda: Holdout(T0, faults=("meteor",)),
        lambda: Holdout(T0, length=25),
    ],
)
def test_invalid_settings_raise_value_error(mistake):
    with pytest.raises(ValueError):
        mistake()


def test_next_run_recovers_from_failed_run(spark, warehouse, monkeypatch):
    store = Warehouse(spark, warehouse)
    values = with_nulls_at(range(100), 10, 69, 90)

    def run_gapfill(run_id: str, hours: int):
        feed = GapfillFeed(
            "ramp",
            "ramps",
            hourly(spark, values[:hours]),
            SINGLE_SERIES_SPEC,
            LINEAR_FILL_SETTINGS,
        )
        return GapfillRun(store, run_id, AS_OF, lookback=5 * HOUR).fill([feed])

    run_gapfill("first", 70)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace_range", lambda *_: 1 / 0)
        run_gapfill("stopped", 100)
    assert read_watermarks(store) == {"ramp": T0 + 69 * HOUR}

    run_gapfill("second", 100)
    assert run_gapfill("idle", 100).count() == 0
    filled_df = get_filled_table(store, "ramp").read()
    assert_rows_equal(
        filled_df.select("value", "gapfill_run_id"),
        [(hour, "first" if hour < 65 else "second") for hour in range(100)],
    )
    runs = (
        store.table("gapfill_runs")
        .read()
        .select("run_id", "status", F.col("filled_values"))
    )
    assert_rows_equal(
        runs,
        [
            ("first", "completed", 1),
            ("stopped", "failed", 0),
            ("second", "completed", 2),
            ("idle", "completed", 0),
        ],
    )


def test_donor_search_receives_only_values_from_tiles_with_gaps(spark, monkeypatch):
    slot_count = spark.sparkContext.accumulator(0)
    original_search = donors.donors_by_tile

    def search_spy(tiles, *args):
        assert [field.name for field in tiles.type["lists"].type] == [
            "_slot",
            "_core",
            "value",
            "_length_value",
        ]
        slot_count.add(len(tiles.drop_null().field("lists").field("_slot").flatten()))
        return original_search(tiles, *args)

    monkeypatch.setattr(donors, "donors_by_tile", search_spy)
    complete_rows = [
        (key, T0 + hour * HOUR, float(hour % 24))
        for key in ("whole", "holed")
        for hour in range(5_000)
    ]
    df = make_dataframe(
        spark,
        "key string, ts timestamp, value double",
        complete_rows[:7_500] + complete_rows[7_503:],
    )
    settings = FillSettings(
        method="donor_match", donor_radius=2 * DAY, donor_periods=(), tile_slots=1_000
    )
    assert_rows_equal(
        fill_table(df, SeriesSpec(("key",), ("value",)), settings).select(*df.columns),
        complete_rows,
    )
    assert 1_000 < slot_count.value < 1_300
