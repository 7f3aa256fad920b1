"""Tests that reports match the hand-computed results for `samples.morning`."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gridframe.functions.market import PUMPED_STORAGE, RUN_OF_RIVER
from gridframe.functions.times import DAY, HOUR, MINUTE
from gridframe.plans.registry import entry_points
from tests.samples.morning import MIDNIGHT, NOW, T0, T1, T3, TABLES
from tests.support import assert_rows_equal, write_tables

TODAY = date(2024, 11, 4)
NOVEMBER = date(2024, 11, 1)
ZONE, CONTROL_AREA = ("AA", "BZN"), ("AA", "CTA")


def nulls(count: int) -> list:
    return [None] * count


EXPECTED_PRICES_AND_SYSTEM = {
    "negative_price_profile": [
        (area, *view, 0.25, price, price)
        for area, price in (("AA", -10), ("BB", -4))
        for view in (("month", 202411), ("hour", 10), ("weekday", 1))
    ],
    "negative_price_matrix": [
        (area, 11, *[0] * 10, 0.25, *[0] * 13) for area in ("AA", "BB")
    ],
    "market_context": [
        ("AA", T0, TODAY, -10, 100, 20, 45, 35, 0, 40, 6, 6, 23, 35, 12),
        ("AA", T1, TODAY, 25, 200, 0, 0, 200, 20, 0, 0, 0, 0, 0, 0),
        ("BB", T0, TODAY, -4, *nulls(8), 30, 10, -20),
        ("BB", T1, TODAY, 30, *nulls(8), 0, 0, 0),
    ],
    "daily_market_summary": [
        ("AA", TODAY, 0.5, 0.25, -10, 7.5, 150, 32.5, 117.5, 6),
        ("BB", TODAY, 0.5, 0.25, -4, 13, *nulls(3), -10),
    ],
    "residual_load": [
        (*ZONE, T0, 100, 20, 45, 0, 35, 35, 47),
        (*ZONE, T1, 200, 0, 0, 0, 200, 200, 200),
        (*CONTROL_AREA, T0, 400, 500, 0, 0, -100, 0, -88),
    ],
    "negative_price_drivers": [
        ("AA", NOVEMBER, 0.25, 25, 100, 130, -30, 46, 12),
        ("BB", NOVEMBER, 0.25, 0, None, 0, None, None, -20),
    ],
    "negative_price_exposure": [
        ("AA", 0.25, 25, 100 / 3, 35),
        ("BB", 0.25, 0, None, None),
    ],
    "negative_price_revenue": [
        (*ZONE, "Wind Onshore", 1, 22.5, -225, -10),
        (*ZONE, RUN_OF_RIVER, 2, 5, -50, -10),
        (*ZONE, "Solar", 3, 5, -50, -10),
        (*ZONE, "small battery", 4, 1, -10, -10),
        (*ZONE, "Big BATTERY", 5, 0.5, -5, -10),
        (*CONTROL_AREA, "Solar", 1, 500, -5000, -10),
    ],
    "generation_mix": [
        (*ZONE, "Solar", T0, 20, 2),
        (*ZONE, "Wind Offshore", T0, None, 0),
        (*CONTROL_AREA, "Solar", T0, 500, 1),
    ],
    "storage_dispatch": [
        (*ZONE, T0, "Pumped Storage Discharge", 0),
        (*ZONE, T0, "Pumped Storage Charge", -40),
        (*ZONE, T0, "Battery Discharge", 3),
        (*ZONE, T0, "Battery Charge", -6),
        (*ZONE, T1, "Pumped Storage Discharge", 20),
    ],
    "dispatch_by_price_band": [
        (*ZONE, 1, 1, 20, 0, 40, 6, 6),
        (*ZONE, 3, 1, 20, 20, 0, 0, 0),
    ],
    "renewable_forecast_errors": [
        (*ZONE, "Solar", NOVEMBER, 1, 6, None, -2),
        (*ZONE, "Wind Onshore", NOVEMBER, 1, *nulls(3)),
        (*CONTROL_AREA, "Solar", NOVEMBER, 1, *nulls(3)),
    ],
    "renewable_forecast_curves": [
        (*ZONE, "Solar", T0, 20, 26, None, 18),
        (*ZONE, "Solar", NOW, *nulls(3), 7),
        (*ZONE, "Wind Onshore", T0, 90, *nulls(3)),
        (*ZONE, "Wind Onshore", NOW, *nulls(3), 9),
        (*ZONE, "Wind Offshore", T1, *nulls(4)),
        (*CONTROL_AREA, "Solar", T0, 500, *nulls(3)),
    ],
}

EXPECTED_CROSS_BORDER = {
    "trade_balance": [
        ("AA", T0, 23, 35, 12, -12),
        ("AA", T1, 0, 0, 0, 0),
        ("BB", T0, 30, 10, -20, 20),
        ("BB", T1, 0, 0, 0, 0),
        ("CC-1", T0, 0, 6, 6, -6),
        ("CC-2", T0, 0, 2, 2, -2),
    ],
    "net_position_by_country": [
        ("AA", "BB", T0, -20),
        ("AA", "CC", T0, 4),
        ("BB", "AA", T0, 20),
        ("CC-1", "AA", T0, -6),
        ("CC-2", "AA", T0, -2),
    ],
    "capacity_utilisation": [
        ("AA", "Export", T0, 60, 35, 3500 / 60),
        ("AA", "Export", T1, 40, 0, 0),
        ("BB", "Import", T0, 60, 30, 50),
        ("BB", "Import", T1, 40, 0, 0),
    ],
    "neighbour_price_curves": [
        ("AA", "BB", T0, -10, -4, -6),
        ("AA", "BB", T1, 25, 30, -5),
        ("BB", "AA", T0, -4, -10, 6),
        ("BB", "AA", T1, 30, 25, 5),
    ],
    "neighbour_spreads": [
        (*pair, month, 0.5, 0.25, 0.25, 0.25, *spreads)
        for pair, spreads in {
            ("AA", "BB"): (-5.5, -6, -5, 100, -6),
            ("BB", "AA"): (5.5, 5, 6, 100, 6),
        }.items()
        for month in (NOVEMBER, None)
    ],
    "border_summary": [
        ("AA", "BB", "Export", 50, 40, 30, -5.5),
        ("AA", "BB", "Import", 9, 7, None, None),
        ("BB", "AA", "Export", 9, 7, None, None),
        ("BB", "AA", "Import", 50, 40, 30, 5.5),
    ],
    "border_day_delta": [
        ("AA", "BB", 1, 0, 0, 100, 20, 0, -80, -80),
        ("BB", "AA", 1, 100, 20, 0, 0, -80, 0, 80),
    ],
    "borders_during_negative_prices": [
        ("AA", "BB", "Export", 30, 60, 0.25),
        ("AA", "BB", "Import", 10, None, 0.25),
        ("BB", "AA", "Export", 10, None, 0.25),
        ("BB", "AA", "Import", 30, 60, 0.25),
    ],
    "export_window": [
        ("AA", "BB", None, 30, None, 0, 11),
        ("BB", "AA", 30, None, None, 11, 0),
    ],
    "allocation_ratio": [
        ("AA", "BB", None, T0, 30, 40, 75, 3, False),
        ("AA", "BB", None, T1, 5, 0, None, None, True),
    ],
}

EXPECTED_HYDRO = {
    "hydro_snapshot": [(*ZONE, T1, 20, 80, 200, 25, 10)],
    "hydro_map": [("AA", "Aland", 2, 4, T1, 20, 20)],
    "flexibility_snapshot": [("AA", 20, None, 200, None)],
    "hydro_profile": [
        (*ZONE, technology, *view, *means)
        for technology, means in {
            PUMPED_STORAGE: (10, 40, -10),
            RUN_OF_RIVER: (20, None, 20),
        }.items()
        for view in (("month", 11), ("hour", 10))
    ],
    **{
        name: [
            (*ZONE, period, 20, 10, 20, 150, 90, 7.5),
            (*CONTROL_AREA, period, 0, 0, 0, 400, -100, -10),
            ("BB", "BZN", period, *nulls(5), -4),
        ]
        for name, period in (("hydro_market_summary", TODAY), ("hydro_load_curves", T0))
    },
}

EXPECTED_ASSETS = {
    "installed_capacity_totals": [
        (2023, *ZONE, PUMPED_STORAGE, 999, 1),
        (2024, *ZONE, PUMPED_STORAGE, 150, 2),
        (2024, *ZONE, RUN_OF_RIVER, 50, 1),
        (2024, *CONTROL_AREA, PUMPED_STORAGE, 70, 1),
        (2024, None, "BZN", "Solar", 3, 1),
    ],
    "adequacy_margins": [
        (2025, "BB", "BZN", 7, None, 1),
        (2025, "CC", "BZN", 7, None, 2),
        (2025, *ZONE, None, T0, 3),
    ],
    "active_outages": [
        ("a", "U1", T0, NOW + HOUR, 1, "planned", "AA", 40, "works", T0),
        ("b", "X1", NOW + HOUR, NOW + 2 * HOUR, 1, "forced", "nowhere", 0, "works", T0),
    ],
    "asset_locations": [
        ("U1", "p1", 1, 2, False),
        ("K1", "p1", 1, 2, True),
        ("U2", "p2", 3, 6, False),
    ],
    "asset_reference": [
        ("U1", "Plant one", "Nuclear", 100, "Aland", 1, 2, "exact"),
        ("X1", "Fixed", "Nuclear", 30, "Aland", None, None, "unknown"),
    ],
    "availability_map_points": [
        ("plant", "U1", NOW, "combined", 1, 2, 1, 100, 40, 60, "yellow"),
        (
            "country_centroid_aggregate",
            "Aland",
            NOW + HOUR,
            "combined",
            2,
            4,
            1,
            30,
            0,
            30,
            "red",
        ),
    ],
    "outages_during_negative_prices": [
        ("AA", 1, "Nuclear", "works", 2, 25, None, None)
    ],
}

EXPECTED_WEATHER_AND_OPERATIONS = {
    "weather_forecast_load": [("L2", "m", T0, NOW, 0, 4, 1, 1, 1, 3, "Unknown")],
    "weather_snapshot": [
        ("AA", "L1", NOW, 10, NOW, 10),
        ("AA", "L2", NOW, 26, NOW, 26),
    ],
    "energy_weather_outlook": [
        ("AA", NOW, 14, 7.5, 625, 2, 47.03125, 120, 9, 7, None),
        ("AA", NOW + 80 * MINUTE, 12, *nulls(8)),
    ],
    "energy_weather_summary": [("AA", 13, None, 7.5, 625, 47.03125, 2)],
    "reanalysis_grid_load": [
        (0.5, 0.5, MIDNIGHT - HOUR, 280, 5, 0, 0),
        (0.5, 0.5, MIDNIGHT, 282, 5, 0, 0),
        (0.5, 0.5, MIDNIGHT + 2 * HOUR, 284, 5, 20, 0),
        (1.5, 1.5, MIDNIGHT - HOUR, 290, 5, 0, 0),
        (0, 2, MIDNIGHT - HOUR, 300, 2, 0, 0),
    ],
    "regional_weather": [
        ("A1", MIDNIGHT - HOUR, 1, 280, 5, 0, 0),
        ("AA", MIDNIGHT - HOUR, 3, 290, 4, 0, 0),
        *[(region, MIDNIGHT, 1, 282, 5, 0, 0) for region in ("A1", "AA")],
        *[(region, MIDNIGHT + 2 * HOUR, 1, 284, 5, 20, 0) for region in ("A1", "AA")],
    ],
    "country_temperature": [
        ("AA", MIDNIGHT - DAY, 1, 16.85, 16.85, 16.85),
        ("AA", MIDNIGHT, 2, 9.85, 8.85, 10.85),
    ],
    "series_freshness": [
        ("area_prices", "AA", 5, T0, T3, T0, 2, T3 - 14 * DAY),
        ("area_prices", "BB", 2, T0, T1, None, None, T1 - 14 * DAY),
    ],
    "spatial_coverage": [
        ("outage_notices", "AA", "Aland", 1, -2, -2, 12, 12),
        ("weather_forecasts", "AA", "Aland", 1, -2, -2, 12, 12),
        ("weather_forecasts", "ZZ", None, 2, -2, -2, 12, 12),
    ],
}

EXPECTED = (
    EXPECTED_PRICES_AND_SYSTEM
    | EXPECTED_CROSS_BORDER
    | EXPECTED_HYDRO
    | EXPECTED_ASSETS
    | EXPECTED_WEATHER_AND_OPERATIONS
)

# For these reports, the expected results cover only the rows matching the filter.
RESULT_FILTERS = {
    "generation_mix": lambda: F.col("technology").isin("Solar", "Wind Offshore"),
    "trade_balance": lambda: F.col("ts") >= T0,
    "net_position_by_country": lambda: F.col("ts") >= T0,
    "capacity_utilisation": lambda: F.col("ts") < NOW,
    "availability_map_points": lambda: F.expr(
        "unavailable_mw > 0 AND layer = 'combined'"
    ),
    "weather_forecast_load": lambda: F.col("location_id") == "L2",
    "series_freshness": lambda: F.col("table_name") == "area_prices",
}


@pytest.fixture(scope="module")
def morning(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("morning"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, morning, side_by_side, name):
    def check_report(name):
        report = entry_points()[name](spark, morning)
        assert_rows_equal(
            report.where(RESULT_FILTERS[name]()) if name in RESULT_FILTERS else report,
            EXPECTED[name],
        )

    side_by_side(check_report, name)
