"""Synthetic data for one morning in two neighbouring areas, small enough to verify every report by hand.

Covers these edge cases: revisions to null, an area with two area types, an off-grid timestamp, a self-referencing
border, flows without capacity, ties, and the 25-hour DST transition day.
"""

from gridframe.defaults import AS_OF
from gridframe.functions.market import PUMPED_STORAGE, RUN_OF_RIVER
from gridframe.functions.times import DAY, HOUR, MINUTE, QUARTER_HOUR
from tests.samples.landed import REGIONS, make_landed_file, landed, lines
from tests.support import utc

NOW = AS_OF
T0 = NOW - 2 * HOUR
T1, T2, T3 = (T0 + slot * QUARTER_HOUR for slot in (1, 2, 3))
MIDNIGHT = utc("2024-10-30")


def _table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build rows with `line_id` in ingestion order. Omitted columns fall back to `defaults`, or are null."""
    return [
        {"line_id": line_id, **defaults, **dict(zip(columns.split(), row))}
        for line_id, row in enumerate(rows)
    ]


def _make_package_files(*rows: str) -> list[dict]:
    return [make_landed_file("a.csv", lines(*rows).replace("|", "\t"))]


def _make_site(country_code: str, weight: float, enabled: bool = True) -> dict:
    return {"country_code": country_code, "weight": weight, "enabled": enabled}


TABLES = {
    "area_prices": _table(
        "area ts price updated_at sequence area_type",
        ("AA", T0, -10, T0),
        ("AA", T0, 99),
        ("AA", T1, 25),
        ("AA", T2, -5),
        ("AA", T2, None),
        ("AA", T1, -50, None, "2"),
        ("AA", T3, -1, None, "1", "CTA"),
        ("BB", T0, -4),
        ("BB", T1, 30),
        sequence="1",
        area_type="BZN",
    ),
    "area_load": _table(
        "area area_type ts load_mw feed",
        ("AA", "BZN", T0, 100),
        ("AA", "BZN", T1, 200),
        ("AA", "CTA", T0, 400),
        ("BB", "BZN", T0, 50),
        ("BB", "BZN", T0, None),
        ("AA", "BZN", NOW, 120, "day_ahead"),
        ("AA", "CTA", NOW, 900, "day_ahead"),
        feed="actual",
    ),
    "area_generation": _table(
        "technology ts output_mw consumption_mw area_type resolution",
        ("Solar", T0, 30),
        ("Solar", T0 + 5 * MINUTE, 10),
        ("Wind Onshore", T0, 90),
        (PUMPED_STORAGE, T0, 0, 40),
        ("Big BATTERY", T0, 2, 6),
        ("small battery", T0, 4),
        (RUN_OF_RIVER, T0, 20),
        (PUMPED_STORAGE, T1, 20),
        ("Wind Offshore", T1, float("nan")),
        ("Fossil Gas", T1, 60),
        ("Solar", T0, 500, None, "CTA", "PT60M"),
        area="AA",
        area_type="BZN",
        resolution="PT15M",
    ),
    "renewable_forecasts": _table(
        "technology ts current_mw day_ahead_mw",
        ("Solar", T0, 18, 26),
        ("Solar", NOW, 7),
        ("Wind Onshore", NOW, 9),
        area="AA",
        area_type="BZN",
    ),
    "border_series": _table(
        "out_area in_area ts mw feed contract",
        ("AA", "BB", T0, 30),
        ("BB", "AA", T0, 10),
        ("AA", "AA", T0, 5),
        ("CC-1", "AA", T0, 6),
        ("CC-2", "AA", T0, 2),
        ("AA", "BB", T1, 70),
        ("AA", "BB", T1, None),
        ("AA", "BB", utc("2024-10-26 21:45"), 100),
        ("AA", "BB", utc("2024-10-26 22:00"), 10),
        ("AA", "BB", utc("2024-10-27 22:45"), 30),
        ("AA", "BB", utc("2024-10-27 23:00"), 999),
        ("AA", "BB", T0, 60, "capacity", "Day-ahead"),
        ("AA", "BB", T1, 40, "capacity", "Day-ahead"),
        ("AA", "BB", T0, 500, "capacity", "Week-ahead"),
        ("AA", "AA", T0, 1000, "capacity", "Day-ahead"),
        ("BB", "AA", NOW, 7, "capacity", "Day-ahead"),
        ("BB", "AA", NOW + DAY, 11, "capacity", "Day-ahead"),
        feed="flow",
    ),
    "outage_notices": _table(
        "instance asset series_start series_end available_mw outage_type area version status",
        ("a", "U1", T0, NOW + HOUR, 40, "Planned", "AA"),
        ("b", "X1", NOW, NOW + HOUR, 0, "FORCED", "nowhere", 2, "Cancelled"),
        ("b", "X1", NOW, NOW + HOUR, 0, "FORCED", "nowhere"),
        ("b", "X1", NOW + HOUR, NOW + 2 * HOUR, 0, "FORCED", "nowhere"),
        ("c", "K1", T0 - HOUR, T0, 5, "planned", "AA"),
        ("d", "K1", T0, NOW, 10, "planned", "AA"),
        version=1,
        status="Active",
        area_type="BZN",
        map_code="AA",
        technology="Nuclear",
        reason="works",
        updated_at=T0,
    ),
    "production_units": _table(
        "asset name installed_mw child_assets valid_start",
        ("U1", "Unit one", 100, ["K1"], T0),
        ("U1", "Unit one", 80, None, T0 - DAY),
        ("K1", "Child", 20, ["K2"], T0),
    ),
    "power_plants": _table(
        "source_id lat lon name eic_code project_id",
        ("p1", None, None, "Unlocated", "{'U1'}"),
        ("p1", 1, 2, "Plant one", "{'U1', nan}"),
        ("p2", 3, 6, "Plant two", None, "{'ATLAS': {'x'}, 'TSO': {'U1', 'U2'}}"),
        ("p1", 9, 9, "Repeated"),
        country="Aland",
        capacity_mw=500,
    ),
    "weather_forecasts": _table(
        "location_id site ts temperature_c wind_80m_ms radiation_wm2 precipitation_mm weather_code retrieved_at",
        ("L1", _make_site("AA", 3), NOW, 10, 6, 500, 1, 3),
        ("L1", _make_site("AA", 3), NOW, 99, 99, 99, 99, 3, T0 - HOUR),
        ("L1", _make_site("AA", 3), NOW + 80 * MINUTE, 12),
        ("L2", _make_site("AA", 1), NOW, 26, 12, 1000, 5, 4),
        ("L3", _make_site("ZZ", 1, enabled=False), NOW, 0),
        model="m",
        retrieved_at=T0,
    ),
    "weather_grid": _table(
        "lat lon ts temp_k wind_u_ms wind_v_ms radiation_acc_jm2",
        (0.5000001, 0.5, MIDNIGHT - HOUR, 280, 3, 4, 100),
        (0.5, 0.5, MIDNIGHT, 282, 3, 4, 150),
        (0.5, 0.5, MIDNIGHT + HOUR, None, 3, 4, 160),
        (0.5, 0.4999999, MIDNIGHT + 2 * HOUR, 284, 3, 4, 170),
        (1.5, 1.5, MIDNIGHT - HOUR, 290, -3, -4, 10),
        (0, 2, MIDNIGHT - HOUR, 300, 0, 2, 10),
        precipitation_m=0,
    ),
    "map_regions": REGIONS,
    "landed_files": landed(
        installed_capacity=_make_package_files(
            "Year|AreaDisplayName|AreaTypeCode|ProductionType|AggregatedInstalledCapacity[MW]",
            f"2024|AA|BZN|{PUMPED_STORAGE}|150",
            f"2024.0|AA|BZN|{RUN_OF_RIVER}|50",
            f"2023|AA|BZN|{PUMPED_STORAGE}|999",
            f"2024|AA|CTA|{PUMPED_STORAGE}|70",
            f"2024|AA-N|BZN|{PUMPED_STORAGE}|NaN",
            "2024|elsewhere|BZN|Solar|3",
        ),
        forecast_margin=_make_package_files(
            "Year|AreaDisplayName|AreaTypeCode|ForecastMargin[MW]|UpdateTime(UTC)",
            "2025.0|AA|BZN||2024-11-04 10:00",
            "2025|AA|BZN|9|2024-11-01",
            "2025|CC|BZN|7|",
            "2025|BB|BZN|7|",
        ),
        capacity_use=_make_package_files(
            "DateTime(UTC)|InstanceCode|OutAreaDisplayName|InAreaDisplayName|AllocatedCapacity[MW]|"
            "RequestedCapacity[MW]|CapacityPrice[Currency/MWh]",
            "2024-11-04 10:00|I1|AA|BB|10|40|2",
            "2024-11-04 10:00|I2|AA|BB|20||4",
            "2024-11-04 10:15|I1|AA|BB|5|0|",
        ),
        asset_overrides=[
            make_landed_file(
                "a.csv",
                lines("asset,name,installed_mw", "X1,Withdrawn,1", "X1,Fixed,30"),
            )
        ],
    ),
}
