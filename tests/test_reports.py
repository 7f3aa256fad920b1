"""Tests for reports: hand-crafted cases, written output, and properties that cannot be expressed in SQL."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from gridframe.__main__ import main
from gridframe.defaults import AS_OF
from gridframe.functions.times import DAY, HOUR, QUARTER_HOUR
from gridframe.plans.assets.capacity import grid_project_ranking, installed_hydro
from gridframe.plans.assets.outages import availability_refresh
from gridframe.plans.forecast.reports import price_forecast_inputs
from gridframe.plans.ingest.deliveries import outage_backfill
from gridframe.plans.markets.prices import (
    negative_price_summary,
    price_quantiles_approx,
)
from gridframe.plans.operations.catalog import area_directory, dataset_catalog
from gridframe.plans.weather.forecasts import country_weather
from gridframe.sources.warehouse import read_table
from tests.expected.stats import group_by
from tests.samples.landed import make_landed_file, landed, lines
from tests.samples.series import make_edge_case_tables
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    collect_tuples,
    utc,
    write_tables,
)


@pytest.fixture
def prices(spark, tmp_path) -> str:
    """Quarter-hour prices around a market day boundary, with a missing slot, a revision and a second auction."""
    midnight = utc("2024-10-26 22:00")
    slot_prices = {
        -2: -1.0,
        -1: -2.0,
        0: -3.0,
        2: -10.0,
        3: 0.0,
        4: float("nan"),
        5: -99.0,
    }
    rows = [
        (n, midnight + n * QUARTER_HOUR, "PT15M", "AA", "BZN", None, "1", None, p, None)
        for n, p in slot_prices.items()
    ]
    rows.append((-9, *rows[-1][1:8], 8.0, midnight))
    rows.append(
        (9, midnight + QUARTER_HOUR, "PT15M", "AA", "BZN", None, "2", None, -5.0, None)
    )
    return write_tables(tmp_path / "prices", area_prices=rows)


def test_negative_price_blocks_end_at_missing_slot_and_day_filter_boundary(
    spark, prices
):
    assert_rows_equal(
        negative_price_summary(spark, prices),
        [("AA", 1.5, 1.0, 200 / 3, -10, -4, 0.75)],
    )
    assert_rows_equal(
        negative_price_summary(spark, prices, day=date(2024, 10, 27)),
        [("AA", 1.0, 0.5, 50, -10, -6.5, 0.25)],
    )


@pytest.mark.parametrize("odd", [True, False])
def test_approximate_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, tables, tmp_path, odd
):
    source_dir = write_tables(tmp_path, **make_edge_case_tables()) if odd else tables
    slot_prices = [
        (key, ts.date().replace(day=1), price)
        for area, ts, price in run_duckdb_query(source_dir, "slot_prices")[1]
        for key in (area, None)
    ]
    prices_by_key = group_by(slot_prices, lambda row: row[:2])
    quantiles_by_key = group_by(
        collect_tuples(price_quantiles_approx(spark, source_dir)), lambda row: row[:2]
    )
    assert prices_by_key.keys() == quantiles_by_key.keys()
    for key, quantiles in quantiles_by_key.items():
        observed, quantiles = [row[2] for row in prices_by_key[key]], sorted(
            row[2:] for row in quantiles
        )
        assert [row[0] for row in quantiles] == [
            10,
            25,
            50,
            75,
            90,
        ] and quantiles == sorted(quantiles, key=lambda row: row[2])
        for percentile, count, price in quantiles:
            assert count == len(observed) and price in observed
            assert (
                sum(other < price for other in observed)
                <= (percentile + 1) / 100 * count + 1
            )
            assert (
                sum(other <= price for other in observed)
                >= (percentile - 1) / 100 * count - 1
            )


@pytest.fixture
def outages(spark, tmp_path) -> str:
    """A single 100 MW unit with overlapping, unbounded, reversed and cancelled outages."""

    def make_notice(
        instance, outage_type, available_mw, start, end, version=1, status="Active"
    ):
        bounds = {
            "series_start": None if start is None else AS_OF + start * HOUR,
            "series_end": AS_OF + end * HOUR,
        }
        state = {
            "version": version,
            "status": status,
            "outage_type": outage_type,
            "available_mw": available_mw,
        }
        return {
            "line_id": version,
            "instance": instance,
            "asset": "A",
            "reason": instance,
            **bounds,
            **state,
        }

    notices = [
        make_notice("works", "Planned", 60.0, None, 2),
        make_notice("fault", "FORCED", 0.0, 0.5, 1),
        make_notice("slight", None, 99.0, 2, 2.1),
        make_notice("reversed", "forced", 0.0, 3.75, 3.25),
        make_notice("cancelled", "forced", 0.0, 0, 9),
        make_notice("cancelled", "forced", 0.0, 0, 9, version=2, status="Cancelled"),
    ]
    units = [{"line_id": 1, "asset": "A", "installed_mw": 100.0}]
    return write_tables(
        tmp_path / "outages",
        outage_notices=notices,
        production_units=units,
        power_plants=[],
        landed_files=[],
    )


def test_availability_uses_most_severe_overlapping_outage_per_layer(spark, outages):
    outage_hours = availability_refresh(spark, outages).where("available_mw < 100")
    assert_rows_equal(
        outage_hours.select(
            "hour_start", "layer", "outages", "available_mw", "status", "reasons"
        ),
        [
            (AS_OF, "planned", 1, 60, "yellow", "fault; works"),
            (AS_OF, "forced", 1, 0, "red", "fault; works"),
            (AS_OF, "combined", 2, 0, "red", "fault; works"),
            (AS_OF + HOUR, "planned", 1, 60, "yellow", "works"),
            (AS_OF + HOUR, "combined", 1, 60, "yellow", "works"),
            (AS_OF + 2 * HOUR, "combined", 0, 99, "green", "slight"),
        ],
    )


def test_backfill_refreshes_availability_and_later_refresh_overwrites_it(
    spark, outages, warehouse
):
    for _ in range(2):
        assert (
            outage_backfill(
                spark, outages, warehouse, then_refresh_availability=True
            ).count()
            == 6
        )
    assert_rows_equal(
        read_table(spark, f"{warehouse}/availability"),
        collect_tuples(availability_refresh(spark, outages)),
    )
    assert (
        availability_refresh(spark, outages, warehouse, as_of=AS_OF + DAY).count() == 0
    )


def test_capacity_ranking_includes_null_area(spark, tmp_path):
    package = lines(
        "Year\tAreaDisplayName\tAreaTypeCode\tProductionType\tAggregatedInstalledCapacity[MW]",
        "2024\t\tBZN\tHydro Pumped Storage\t9",
        "2024.0\tAA\tBZN\tHydro Pumped Storage\t5",
    )
    source_dir = write_tables(
        tmp_path,
        landed_files=landed(installed_capacity=[make_landed_file("a.csv", package)]),
    )
    assert_rows_equal(
        installed_hydro(spark, source_dir, k=1).select("area", "in_top_1"),
        [(None, True), ("AA", False)],
    )


def test_projects_are_written_sorted_by_completion_date(spark, tables, warehouse):
    grid_project_ranking(spark, tables, warehouse)
    dates = pq.read_table(f"{warehouse}/grid_projects")["completion_date"].to_pylist()
    assert len(set(dates)) > 1 and dates == sorted(
        dates, key=lambda day: day or date.max
    )


def test_catalog_is_written_with_dataset_sizes(spark, tables, warehouse):
    dataset_catalog(spark, tables, warehouse)
    assert (
        read_table(spark, f"{warehouse}/dataset_catalog")
        .where("dataset_bytes > 0 AND table_name = 'OVERALL'")
        .count()
        == 3
    )


def test_forecast_inputs_can_use_published_country_weather(spark, tables, warehouse):
    country_weather(spark, tables, warehouse)
    inputs = price_forecast_inputs(
        spark, tables, weather_table=f"{warehouse}/country_weather"
    )
    assert_rows_equal(inputs, run_duckdb_query(tables, "price_forecast_inputs")[1])


def test_cli_runs_report(spark, prices, tmp_path, monkeypatch):
    monkeypatch.setattr("gridframe.__main__.build_session", lambda: spark)
    main(
        ["price_bands", prices, "--edges", "-2.5", "--output", str(tmp_path / "bands")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bands")),
        [("AA", 1, 0.5, -6.5), ("AA", 2, 1.0, 1.25)],
    )


def test_whole_periods_counts_hourly_price_as_full_hour(spark, tmp_path):
    hourly_prices = enumerate([-1.0, -3.0, 5.0])
    rows = [
        (n, AS_OF + n * HOUR, "PT60M", "AA", "BZN", None, "1", None, price, None)
        for n, price in hourly_prices
    ]
    for whole_periods, expected_hours in (
        (False, (0.75, 0.5, 0.25)),
        (True, (3, 2, 2)),
    ):
        summary = negative_price_summary(
            spark, write_tables(tmp_path, area_prices=rows), whole_periods=whole_periods
        )
        assert_rows_equal(
            summary.select("priced_hours", "negative_hours", "longest_block_hours"),
            [expected_hours],
        )


def test_country_weather_can_skip_locations_with_null_values(spark, tmp_path):
    site = {"country_code": "AA", "weight": 1.0, "enabled": True}
    rows = [
        {"location_id": str(value), "ts": AS_OF, "site": site, "temperature_c": value}
        for value in (8.0, None)
    ]
    for skip_nulls, expected_temperature in ((False, 4), (True, 8)):
        weather = country_weather(
            spark, write_tables(tmp_path, weather_forecasts=rows), skip_nulls=skip_nulls
        )
        assert_rows_equal(weather.select("temperature_c"), [(expected_temperature,)])


def test_iso_codes_option_maps_uk_to_gb(spark, tmp_path):
    regions = [("GB", 0, "Britain", "GB", None, [])]
    rows = [{"ts": AS_OF, "area": "UK", "area_type": "BZN"}]
    source_dir = write_tables(
        tmp_path, area_prices=rows, area_load=[], map_regions=regions
    )
    for iso_codes, expected_country in (
        (False, ("UK", None)),
        (True, ("GB", "Britain")),
    ):
        directory = area_directory(spark, source_dir, iso_codes=iso_codes)
        assert_rows_equal(
            directory.select("country_code", "country_name"), [expected_country]
        )
