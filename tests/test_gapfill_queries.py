"""Test the gap-filling queries against a slot-by-slot reference implementation in plain Python."""

import pytest

from gridframe.gapfill import FillSettings
from gridframe.plans.gapfill.reports import gapfill_iterative_refinement
from gridframe.plans.registry import entry_points
from gridframe.sources.tables import SCHEMAS
from tests.expected import gapfill
from tests.expected.series import (
    current,
    detectability_scores,
    build_gridded_series,
    runs,
)
from tests.expected.stats import group_by
from tests.samples.landed import make_landed_file, landed, lines
from tests.samples.series import make_edge_case_tables
from tests.support import (
    assert_rows_equal,
    read_table,
    records,
    has_parameter,
    collect_tuples,
    write_tables,
)

QUERIES = [name for name in entry_points() if hasattr(gapfill, name)]

PACKAGE = lines(
    "DateTime(UTC)\tResolutionCode\tAreaDisplayName\tAreaTypeCode\tTotalLoad[MW]\tUpdateTime(UTC)",
    "2024-11-04 02:00:00\tPT60M\thourly\tBZN\t\t2024-11-05 00:00:00",
    "2024-11-03T05:00:00+01:00\tPT60M\tconstant\tBZN\t7\t2024-11-05 00:00:00",
)


@pytest.fixture(scope="module")
def odd_series(spark, tmp_path_factory) -> str:
    files = landed(load_package=[make_landed_file("2024_11_load.csv", PACKAGE)])
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **{
            **dict.fromkeys(SCHEMAS, ()),
            **make_edge_case_tables(),
            "landed_files": files,
        }
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_on_edge_cases_with_small_tiles(
    spark, odd_series, side_by_side, name
):
    def assert_matches_reference(name):
        query = entry_points()[name]
        expected = getattr(gapfill, name)(odd_series)
        options = (
            {"settings": FillSettings(tile_slots=5)}
            if has_parameter(query, "settings")
            else {}
        )
        assert expected
        assert_rows_equal(query(spark, odd_series, **options), expected)

    side_by_side(assert_matches_reference, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not name.startswith("stream")]
)
def test_query_matches_reference_on_full_tables(spark, tables, side_by_side, name):
    side_by_side(
        lambda name: assert_rows_equal(
            entry_points()[name](spark, tables), getattr(gapfill, name)(tables)
        ),
        name,
    )


def test_iterative_refinement_lowers_scores_and_matches_reference(spark, odd_series):
    refined_df = gapfill_iterative_refinement(spark, odd_series)
    expected_donors = [
        row for row in gapfill.gapfill_donor_refined(odd_series) if row[-1] is not None
    ]
    assert_rows_equal(
        refined_df.select(*gapfill.PRICE_KEYS, "ts", "donor_price"), expected_donors
    )

    rows = records(refined_df)
    series_by_key = build_gridded_series(
        current(read_table(odd_series, "area_prices"), gapfill.PRICE_KEYS),
        gapfill.PRICE_KEYS,
        "price",
    )
    for key, group in group_by(
        rows, lambda row: tuple(map(row.get, gapfill.PRICE_KEYS))
    ).items():
        series = series_by_key[key]
        rows_by_slot = {series.times.index(row["ts"]): row for row in group}
        donor_filled = series.filled_with(
            {slot: row["donor_price"] for slot, row in rows_by_slot.items()}
        )
        for gap in runs([slot in rows_by_slot for slot in range(len(series.times))]):
            refined_series, row = (
                donor_filled.filled_with(
                    {slot: rows_by_slot[slot]["price"] for slot in gap}
                ),
                rows_by_slot[gap.start],
            )
            assert row["score_before"] == pytest.approx(
                detectability_scores(donor_filled, gap)[-1]
            )
            assert row["score_after"] == pytest.approx(
                detectability_scores(refined_series, gap)[-1]
            )
            assert row["score_after"] <= row["score_before"]
            assert (row["passes"] == 0) == (row["score_before"] <= 0.3)
            assert row["passes"] > 0 or refined_series == donor_filled
            assert row["outcome"] == "on_target" or 12 <= row["passes"] <= 50
    assert any(row["score_after"] < row["score_before"] for row in rows)


def test_iterative_refinement_does_not_depend_on_tiling(spark, odd_series):
    tiled_df = gapfill_iterative_refinement(
        spark, odd_series, settings=FillSettings(tile_slots=5)
    )
    assert_rows_equal(
        tiled_df, collect_tuples(gapfill_iterative_refinement(spark, odd_series))
    )
