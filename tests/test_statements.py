"""Tests that every query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from gridframe.plans.registry import entry_points
from gridframe.plans.statements import has_statement
from tests.expected import feeds, forecasts, gapfill, trades
from tests.support import assert_rows_equal, run_duckdb_query

REFERENCE_MODULES = (feeds, forecasts, gapfill, trades)


@pytest.mark.parametrize(
    "name", [name for name in entry_points() if has_statement(name)]
)
def test_query_matches_reference_sql(spark, tables, side_by_side, name):
    def check_query(name):
        expected_columns, expected_rows = run_duckdb_query(tables, name)
        result = entry_points()[name](spark, tables)
        assert result.columns == expected_columns
        assert_rows_equal(result, expected_rows)

    side_by_side(check_query, name)


def test_queries_without_sql_have_reference_implementation_or_no_exact_result():
    with_reference = {
        name
        for name in entry_points()
        for module in REFERENCE_MODULES
        if hasattr(module, name)
    }
    without_reference = {
        name for name in entry_points() if not has_statement(name)
    } - with_reference
    hand_computed = {"solar_park_refresh"}
    assert without_reference - hand_computed == {
        "gapfill_iterative_refinement",
        "price_forecast_external_model",
        "price_quantiles_approx",
    }
