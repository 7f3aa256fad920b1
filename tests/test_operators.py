"""Test the generic operators, mostly against brute-force results on seeded random rows with null keys and a hot key."""

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.functions.numbers import floor_div
from gridframe.functions.times import DAY, HOUR, MINUTE, QUARTER_HOUR, SECOND
from gridframe.operators import aggregates, joins, merge, ranking, reshape, sequences
from gridframe.operators.spatial import assign_regions
from gridframe.sources.tables import SCHEMAS
from tests.expected.geometry import contains
from tests.expected.series import runs
from tests.expected.stats import first, max_or_none, group_by, least, drop_nulls
from tests.samples.landed import REGIONS
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    setting,
    collect_tuples,
    utc,
)

T0 = utc("2026-01-01")
SKEWED_KEYS = ["hot", "hot", "hot", "cold", None]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows with unique (key, place) pairs and a nullable value."""
    rng = random.Random(1)
    values_by_key = {
        (rng.choice(SKEWED_KEYS), rng.randrange(-60, 60)): rng.choice(
            [None, rng.randrange(100)]
        )
        for _ in range(400)
    }
    return [(*composite_key, value) for composite_key, value in values_by_key.items()]


def test_running_aggregates_cross_tile_boundaries(spark, rows):
    result_df = sequences.with_running_aggregates(
        make_dataframe(spark, "key string, place long, value long", rows),
        ["key"],
        "place",
        floor_div(F.col("place"), 7),
        highest=sequences.preceding_max("value"),
        total=sequences.preceding_sum("value"),
        lowest=sequences.following_min("value"),
    )
    expected = []
    for key, position, value in rows:
        preceding, following = (
            [v for k, p, v in rows if k == key and direction * (p - position) > 0]
            for direction in (-1, 1)
        )
        expected.append(
            (
                key,
                position,
                value,
                max_or_none(preceding),
                sum(drop_nulls(preceding)),
                least(following),
            )
        )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("tiled", [True, False])
def test_nulls_are_forward_filled_then_backward_filled(spark, rows, tiled):
    tile = floor_div(F.col("place"), 3) if tiled else None
    filled_df = sequences.forward_backward_fill(
        make_dataframe(spark, "key string, place long, value long", rows),
        ["key"],
        "place",
        tile,
        ["value"],
    )
    expected = []
    for group in group_by(
        sorted(rows, key=lambda row: row[1]), lambda row: row[0]
    ).values():
        values = [row[2] for row in group]
        expected += [
            (*row[:2], first(*values[k::-1], *values[k:]))
            for k, row in enumerate(group)
        ]
    assert_rows_equal(filled_df, expected)


@pytest.mark.parametrize("tile_slots", [1, 4, 1000])
def test_episodes_are_merged_across_tiles(spark, rows, tile_slots):
    episodes_df = sequences.episodes(
        make_dataframe(spark, "key string, place long, value long", rows),
        ["key"],
        "place",
        tile_slots,
        ones=F.lit(1),
    )
    occupied_slots = {row[:2] for row in rows}
    expected = [
        (key, run[0] - 60, run[-1] - 60, len(run), len(run))
        for key in set(SKEWED_KEYS)
        for run in runs([(key, slot) in occupied_slots for slot in range(-60, 60)])
    ]
    assert_rows_equal(episodes_df, expected)


def test_resolution_is_median_interval_in_whole_seconds(spark):
    offsets_by_key = {
        "hourly": [0, 3600, 7200, 18000],
        "sparse": [0, 4e6, 9e6, 9e6],
        "half": [0, 2, 5],
        "tiny": [0, 0.1],
        None: [5],
    }
    timestamps_df = make_dataframe(
        spark,
        "key string, ts timestamp",
        [
            (k, T0 + timedelta(seconds=s))
            for k, offsets in offsets_by_key.items()
            for s in offsets
        ],
    )
    resolution_df = sequences.infer_resolution(timestamps_df, ["key"]).select(
        "key", "source_rows", "step_seconds"
    )
    assert_rows_equal(
        resolution_df,
        [
            ("hourly", 4, 3600),
            ("sparse", 4, 4_500_000),
            ("half", 3, 2),
            ("tiny", 2, 1),
            (None, 1, None),
        ],
    )


@pytest.fixture(scope="module")
def spans(spark, rows):
    """Return points, intervals (some empty, reversed or unbounded) and their expected matches."""
    rng = random.Random(2)
    points = [(key, T0 + position * 11 * HOUR) for key, position, _ in rows]
    bounds = [None, *(ts for _, ts in points[:20])]
    intervals = [
        (rng.choice(SKEWED_KEYS), interval_id, rng.choice(bounds), rng.choice(bounds))
        for interval_id in range(60)
    ]
    matches = [
        (*point, *interval[1:])
        for point, interval in product(points, intervals)
        if point[0] == interval[0]
        and None not in interval[2:]
        and interval[2] <= point[1] < interval[3]
    ]
    schema = "key string, number int, start timestamp, end timestamp"
    return (
        make_dataframe(spark, "key string, ts timestamp", points),
        make_dataframe(spark, schema, intervals),
        matches,
    )


def test_interval_join_finds_every_match_once(spans):
    points_df, intervals_df, matches = spans
    assert_rows_equal(joins.interval_join(points_df, intervals_df, ["key"]), matches)


def test_count_points_within_matches_brute_force_counts(spans):
    points_df, intervals_df, matches = spans
    expected = [
        (*interval, len(group))
        for interval, group in group_by(
            matches, lambda match: (match[0], *match[2:])
        ).items()
    ]
    assert_rows_equal(
        sequences.count_points_within(
            intervals_df, points_df, ["key"], "start", "end", "points"
        ),
        expected,
    )


def test_count_points_within_includes_start_and_excludes_shared_end(spark):
    points_df = make_dataframe(
        spark,
        "key string, ts timestamp",
        [(None, T0 + hour * HOUR) for hour in range(6)],
    )
    intervals = [
        (None, interval_id, T0 + interval_id % 3 * HOUR, T0 + 4 * HOUR)
        for interval_id in [0, *range(600)]
    ]
    intervals_df = make_dataframe(
        spark, "key string, number int, start timestamp, end timestamp", intervals
    )
    counts_df = sequences.count_points_within(
        intervals_df, points_df, ["key"], "start", "end", "points", spread_by=["number"]
    )
    assert_rows_equal(
        counts_df, [(*interval, 4 - interval[1] % 3) for interval in intervals]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_lookups_match_null_safe_join(spark, rows, how):
    facts_df = make_dataframe(spark, "key string, place long, value long", rows)
    labels_df = make_dataframe(
        spark, "key string, label string", [("hot", "a"), ("hot", "b"), (None, "c")]
    )
    with setting(spark, joins.BROADCAST_LIMIT_SETTING, "10"):
        salted = joins.Lookup(labels_df, ["key"])
    broadcast = joins.Lookup(labels_df, ["key"])
    assert broadcast.fits_broadcast and not salted.fits_broadcast
    for lookup in (salted, broadcast):
        assert_rows_equal(
            lookup.join(facts_df, how, spread_by=["place"]),
            collect_tuples(joins.null_safe_join(facts_df, labels_df, ["key"], how)),
        )


def test_full_join_matches_and_keeps_null_keys(spark):
    left_df = make_dataframe(spark, "k int, a int", [(None, 1), (1, 2)])
    right_df = make_dataframe(spark, "k int, b int", [(None, 3), (2, 4)])
    assert_rows_equal(
        joins.null_safe_join(left_df, right_df, ["k"], "full"),
        [(None, 1, 3), (1, 2, None), (2, None, 4)],
    )


def test_time_spine_spans_chunks_and_drops_empty_ranges(spark):
    ranges = [(T0, T0 + 9000 * MINUTE + MINUTE / 2), (T0 + MINUTE, T0), (T0, None)]
    spine_df = joins.explode_time_spine(
        make_dataframe(spark, "a timestamp, b timestamp", ranges), "a", "b", MINUTE
    )
    assert_rows_equal(
        spine_df.select("ts"), [(T0 + slot * MINUTE,) for slot in range(9001)]
    )


def test_asof_align_forward_fills_each_column_within_tolerance(spark):
    series_df = make_dataframe(
        spark,
        "ts timestamp, a double, b double",
        [(T0, 1.0, 5.0), (T0 + 20 * MINUTE, None, 6.0)],
    )
    aligned_df = joins.asof_align(
        series_df, [], QUARTER_HOUR, 45 * MINUTE, end=T0 + 90 * MINUTE
    )
    expected_values = [(1, 5), (1, 5), (1, 6), (1, 6), (None, 6), (None, None)]
    assert_rows_equal(
        aligned_df,
        [
            (T0 + slot * QUARTER_HOUR, *pair)
            for slot, pair in enumerate(expected_values)
        ],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_are_numbered_across_partitions(spark, rows, keys):
    df = make_dataframe(spark, "key string, place long, value long", rows)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = ranking.add_row_numbers(
            df, [F.desc_nulls_last("value"), "place", "key"], keys
        )
    sorted_rows = sorted(
        rows, key=lambda row: (-first(row[2], -1), row[1], row[0] or "")
    )
    groups = group_by(sorted_rows, lambda row: row[0] if keys else None).values()
    assert_rows_equal(
        numbered_df,
        [
            (*row, row_number)
            for group in groups
            for row_number, row in enumerate(group, 1)
        ],
    )


def test_latest_per_key_treats_null_as_oldest(spark):
    df = make_dataframe(
        spark,
        "key string, updated int, line int",
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, None, 3), (None, None, 4)],
    )
    assert_rows_equal(
        ranking.latest_per_key(df, ["key"], ["updated", "line"]),
        [("a", 1, 2), (None, None, 4)],
    )


@pytest.mark.parametrize(
    ("options", "conflicts"),
    [
        ({}, [("a", 1, None), (None, 3, "new")]),
        ({"update": ["value"]}, [("a", 2, None), (None, 2, "new")]),
        ({"update": []}, [("a", 2, "old"), (None, 2, "old")]),
        ({"newer_by": ["version"]}, [("a", 2, "old"), (None, 3, "new")]),
    ],
)
def test_upsert_variants_are_idempotent(spark, options, conflicts):
    schema = "key string, version int, value string"
    target_df = make_dataframe(
        spark, schema, [("a", 2, "old"), (None, 2, "old"), ("kept", 1, "old")]
    )
    updates_df = make_dataframe(
        spark, schema, [("a", 1, None), (None, 3, "new"), ("added", 1, "new")]
    )
    for _ in range(2):
        target_df = merge.upsert(target_df, updates_df, ["key"], **options)
        assert_rows_equal(
            target_df, [*conflicts, ("kept", 1, "old"), ("added", 1, "new")]
        )


@pytest.mark.parametrize("clear_untimed", [True, False])
def test_request_windows_match_applying_downloads_sequentially(spark, clear_untimed):
    rng = random.Random(3)
    timestamps = [None, *(T0 + 5 * HOUR * step for step in range(30))]
    downloads, input_rows, expected = [], [], []
    for file_id in range(25):
        scope, start, end = (
            rng.choice(SKEWED_KEYS),
            rng.choice(timestamps),
            rng.choice(timestamps),
        )
        new_rows = [(file_id, scope, ts) for ts in [None, *rng.sample(timestamps, 8)]]
        replaced_timestamps = {
            ts for ts in timestamps[1:] if start and end and start <= ts < end
        } | ({None} if clear_untimed else set())
        expected = [
            row
            for row in expected
            if row[1] != scope or row[2] not in replaced_timestamps
        ] + new_rows
        downloads.append((file_id, scope, start, end))
        input_rows += new_rows
    windows = merge.RequestWindows(
        make_dataframe(
            spark,
            "file_id long, scope string, start timestamp, end timestamp",
            downloads,
        ),
        clear_untimed,
    )
    assert_rows_equal(
        windows.match(
            make_dataframe(
                spark, "file_id long, scope string, ts timestamp", input_rows
            ),
            "ts",
            "left_anti",
        ),
        expected,
    )


def test_overlapping_windows_collapse_into_segments_by_latest_file(spark):
    nested_windows = [
        (
            file_id,
            "a",
            T0 + 2 * HOUR + file_id * MINUTE,
            T0 + 8 * HOUR - file_id * MINUTE,
        )
        for file_id in range(100)
    ]
    later_windows = [(100, 1, 9), (101, 4, 5), (102, 20, 26)]
    downloads = nested_windows + [
        (file_id, "a", T0 + start * HOUR, T0 + end * HOUR)
        for file_id, start, end in later_windows
    ]
    schema = "file_id long, scope string, start timestamp, end timestamp"
    segments_df = merge.RequestWindows(
        make_dataframe(spark, schema, downloads), clear_untimed=True
    ).segments.rows
    expected_hours = [
        (1, 4, 100),
        (4, 5, 101),
        (5, 9, 100),
        (20, 24, 102),
        (24, 26, 102),
    ]
    expected_segments = [
        (T0 + start * HOUR, T0 + end * HOUR, file_id)
        for start, end, file_id in expected_hours
    ]
    assert_rows_equal(
        segments_df.select("_from", "_until", "_replaced_by"),
        [*expected_segments, (None, None, 102)],
    )


def test_join_fanout_is_bounded_for_many_windows_in_one_day(spark):
    rng = random.Random(4)
    latest_file_ids = np.full(86_400, -1)
    downloads = []
    for file_id in range(20_000):
        length = 30_000 if file_id % 5_000 == 0 else rng.choice([1, 1, 2, 5])
        start = rng.randrange(40_000) if length < 10 else 10_000 + file_id
        latest_file_ids[start : start + length] = file_id
        downloads.append(
            (file_id, "a", T0 + start * SECOND, T0 + (start + length) * SECOND)
        )
    schema = "file_id long, scope string, start timestamp, end timestamp"
    windows = merge.RequestWindows(make_dataframe(spark, schema, downloads))
    segments_per_key = [
        count
        for *_, count in collect_tuples(
            windows.segments.rows.groupBy(*windows.segments.keys).count()
        )
    ]
    assert (
        sum(segments_per_key) > 5_000
        and max(segments_per_key) <= 34
        and len(windows.segments.totals["widths"]) > 1
    )

    source_file_ids = {second: rng.randrange(20_000) for second in range(0, 86_400, 3)}
    rows = [
        (
            source_file_id,
            "a",
            T0 + second * SECOND,
            bool(latest_file_ids[second] > source_file_id),
        )
        for second, source_file_id in source_file_ids.items()
    ]
    stored_df = make_dataframe(
        spark, "file_id long, scope string, ts timestamp, is_old boolean", rows
    )
    for how, is_superseded in {"left_semi": True, "left_anti": False}.items():
        assert_rows_equal(
            windows.match(stored_df, "ts", how),
            [row for row in rows if row[3] == is_superseded],
        )


def test_windows_too_large_to_broadcast_replace_the_same_rows(spark):
    downloads_df = make_dataframe(
        spark,
        "file_id long, scope string, start timestamp, end timestamp",
        [(50, None, T0, T0 + HOUR)],
    )
    input_rows = list(product(range(100), [None], [None, T0, T0 + HOUR]))
    with setting(spark, joins.BROADCAST_LIMIT_SETTING, "0"):
        windows = merge.RequestWindows(downloads_df, clear_untimed=True)
    retained_df = windows.match(
        make_dataframe(spark, "file_id long, scope string, ts timestamp", input_rows),
        "ts",
        "left_anti",
    )
    assert_rows_equal(
        retained_df, [row for row in input_rows if row[0] >= 50 or row[2] == T0 + HOUR]
    )


@pytest.mark.parametrize("cell_degrees", [0.25, 3.0])
def test_assign_regions_includes_islands_and_excludes_holes_and_boundaries(
    spark, cell_degrees
):
    points = [
        (x / 10, y / 10) for x in range(-5, 106, 3) for y in range(-5, 106, 5)
    ] + [(4.9, 2.1), (4.0, 4.0), (2.0, 1.5)]
    result_df = assign_regions(
        make_dataframe(
            spark, "lon double, lat double", [*points, (None, 1.0), (1e300, 1.0)]
        ),
        make_dataframe(spark, SCHEMAS["map_regions"], REGIONS),
        cell_degrees=cell_degrees,
    )
    assert_rows_equal(
        result_df,
        [
            (*point, region[0])
            for point, region in product(points, REGIONS)
            if contains(region[-1], *point)
        ],
    )


def test_categories_are_summed_per_timestamp_before_averaging(spark):
    power_df = make_dataframe(
        spark,
        "ts timestamp, kind string, mw double",
        [(T0, "wind", 1.0), (T0, "wind", 3.0), (T0 + MINUTE, "sun", 8.0)],
    )
    wind_total = aggregates.sum_where_or_zero(F.col("kind") == "wind", "mw")
    assert_rows_equal(
        aggregates.category_totals(power_df, [], DAY, wind=wind_total), [(T0, 2.0)]
    )


def test_weighted_mean_includes_weights_of_null_values_unless_skipped(spark):
    df = make_dataframe(
        spark,
        "key int, x double, w double",
        [(1, 10.0, 1.0), (1, None, 1.0), (2, 4.0, 0.0)],
    )
    means_df = df.groupBy("key").agg(
        aggregates.weighted_mean("x", "w"),
        aggregates.weighted_mean("x", "w", skip_nulls=True),
    )
    assert_rows_equal(means_df, [(1, 5.0, 10.0), (2, None, None)])


def test_conform_to_schema_renames_casts_adds_and_enforces_required_columns(spark):
    raw_df = make_dataframe(
        spark,
        "ID string, size string, extra int",
        [("1", "2.5", 0), ("2", "NaN", 0), ("x", "1", 0)],
    )
    conformed_df = reshape.conform_to_schema(
        raw_df,
        StructType.fromDDL("plant int, size double, name string"),
        {"ID": "plant"},
        ["plant"],
    )
    assert_rows_equal(conformed_df, [(1, 2.5, None), (2, None, None)])


def test_expand_fields_resolves_case_insensitive_name_collisions(spark):
    df = make_dataframe(
        spark,
        "id int, fields map<string, string>",
        [(1, {"Type": "a", "ID": "b"}), (2, {"type": "c", "x.y": "d"})],
    )
    wide_df = reshape.expand_fields_to_columns(df, ["type", "Type", "ID", "x.y"])
    assert wide_df.columns == ["id", "field_ID", "Type", "x.y"]
    assert_rows_equal(wide_df, [(1, "b", "a", None), (2, None, "c", "d")])


def test_fields_beyond_column_limit_stay_in_map_column(spark, monkeypatch):
    monkeypatch.setattr(reshape, "MAX_COLUMNS", 2)
    rows = [
        ("wide", {"a": "1", "b": "2", "z": "3"}),
        ("wide", {"z": "4"}),
        ("narrow", {"q": "5"}),
        ("empty", {}),
    ]
    df = make_dataframe(spark, "owner string, fields map<string, string>", rows)
    layouts = reshape.collect_top_field_names(
        df.select("owner", F.explode_outer(F.map_keys("fields")))
    )
    assert layouts == {
        "wide": (["a", "z"], True),
        "narrow": (["q"], False),
        "empty": ([], False),
    }
    wide_df = reshape.expand_fields_to_columns(
        df.where("owner = 'wide'"), *layouts["wide"]
    )
    assert_rows_equal(
        wide_df, [("wide", "1", "3", [("b", "2")]), ("wide", None, "4", [])]
    )
