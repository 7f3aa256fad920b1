"""Synthetic market data for the forecast tests, with prices correlated with load, wind and an early auction."""

import json
import math
import random
from datetime import timedelta
from itertools import count

from gridframe.sources.tables import SCHEMAS
from tests.samples.landed import FEEDS, REGIONS, make_landed_file, landed, lines
from tests.support import utc

END = utc("2024-11-05 23:00")
QUARTER = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Area -> (days of history, time step, whether it has covariates in addition to the main price).
AREAS = {
    "AA": (45, QUARTER, True),
    "Hub": (20, HOUR, False),
    "Young (AA)": (11, QUARTER, True),
    "Newborn": (3, HOUR, True),
}

_RUN_FIELDS = (
    "run_id",
    "area",
    "target_date",
    "variant",
    "status",
    "created_at",
    "points",
)
_RUNS = [
    ("tied", "AA", "2024-11-05", "day_ahead", "completed", "2024-11-04T12:00:00Z", [1]),
    (
        "later",
        "Hub",
        "2024-11-01",
        "day_ahead",
        "completed",
        "2024-11-04T12:00:01Z",
        [2],
    ),
    (
        "a",
        "Newborn",
        "2024-10-28",
        "day_ahead",
        "completed",
        "2024-10-26T10:00:00Z",
        [3],
    ),
    (
        "b",
        "Newborn",
        "2024-10-27",
        "day_ahead",
        "completed",
        "2024-10-26T10:00:00Z",
        [4, None, *range(98)],
    ),
    ("c", "Newborn", "2024-11-02", "day_ahead", "writing", "2024-11-01T10:00:00Z", [5]),
    (
        "d",
        "Newborn",
        "2024-11-02",
        "backtest",
        "completed",
        "2024-11-01T10:00:00Z",
        [6],
    ),
    ("e", "Newborn", None, "day_ahead", "completed", "2024-11-01T10:00:00Z", [7]),
]


def _make_api_response_file(
    dataset: str, area: str, days: int, columns=("price",)
) -> dict:
    timestamps = [END - slot * QUARTER for slot in range(days * 96, 0, -1)]
    response = {
        "dataset": dataset,
        "columns": list(columns),
        "index": [ts.isoformat() for ts in timestamps],
        "data": [
            [7.5 + (slot + 3 * col_idx) % 11 for col_idx in range(len(columns))]
            for slot in range(len(timestamps))
        ],
    }
    return make_landed_file(f"{dataset}.json", response, area)


def make_market_tables() -> dict[str, list]:
    """Build all source tables, with gaps, NaN values and off-grid timestamps in the forecast inputs."""
    rng = random.Random(7)
    line_ids = count(1)
    tables = {name: [] for name in SCHEMAS}

    def maybe_add_row(table_name: str, **row) -> None:
        if rng.random() > 0.03:
            tables[table_name].append(
                {
                    "line_id": next(line_ids),
                    "resolution": "PT15M",
                    "area_type": "BZN",
                    **row,
                }
            )

    for area, (days, step, has_covariates) in AREAS.items():
        wind = 500.0
        for ts in (END - slot * step for slot in range(days * DAY // step, 0, -1)):
            wind = abs(wind + rng.gauss(0, 15))
            load = (
                3000
                + 800 * math.sin(ts.timestamp() / 13751)
                - 400 * (ts.weekday() >= 5)
            )
            price = (load - 2 * wind) / 20 - 60 + rng.gauss(0, 3)
            maybe_add_row(
                "area_prices",
                area=area,
                ts=ts,
                price=math.nan if rng.random() < 0.01 else price,
            )
            if has_covariates and not (ts.day == 30 and 3 <= ts.hour < 9):
                maybe_add_row(
                    "area_prices",
                    area=area,
                    ts=ts,
                    sequence="2",
                    price=price + rng.gauss(1, 2),
                )
                maybe_add_row(
                    "area_load",
                    area=area,
                    ts=ts + timedelta(minutes=7 * (rng.random() < 0.02)),
                    feed="day_ahead",
                    load_mw=load,
                )
                maybe_add_row(
                    "renewable_forecasts",
                    area=area,
                    ts=ts,
                    technology="Wind Onshore",
                    **{rng.choice(["day_ahead_mw", "current_mw"]): wind},
                )

    site = {"country_code": "AA", "weight": 2.0, "enabled": True}
    for ts in (END - hours * HOUR for hours in range(30, 300)):
        measures = {
            "temperature_c": rng.gauss(10, 5),
            "wind_80m_ms": rng.uniform(0, 15),
        }
        maybe_add_row(
            "weather_forecasts",
            location_id="L",
            model="m",
            retrieved_at=ts - DAY,
            ts=ts,
            site=site,
            **measures,
        )
    for contract, sequence in (
        (" Intraday ", "3"),
        (" ", "3"),
        ("Weekly", "9"),
        (None, "9"),
        (None, " 1"),
    ):
        maybe_add_row(
            "area_prices",
            area="AA",
            ts=END,
            contract=contract,
            sequence=sequence,
            price=-1.0,
        )

    response_files = [
        _make_api_response_file(dataset, "AA", 56)
        for dataset in ("main_price", "early_price")
    ]
    response_files += [
        _make_api_response_file("main_price", "Hub", 60),
        _make_api_response_file("early_price", "Hub", 2),
    ]
    response_files += [_make_api_response_file("main_price", "AA_API", 10)]
    for area in ("AA", "Hub", "Young (AA)"):
        response_files += [
            _make_api_response_file(
                "load_forecast",
                area,
                4,
                ["Forecasted Load", ["Late", "FORECAST"], "Actual Load"],
            ),
            _make_api_response_file(
                "wind_solar_forecast", area, 3, ["Wind Onshore", "Offshore WIND"]
            ),
        ]
    files = landed(
        market_api=response_files + FEEDS["market_api"],
        exchange_auction=FEEDS["exchange_auction"],
        forecast_runs=[
            make_landed_file(
                "runs.jsonl",
                lines(*(json.dumps(dict(zip(_RUN_FIELDS, run))) for run in _RUNS)),
            )
        ],
    )
    return {**tables, "map_regions": REGIONS, "landed_files": files}
