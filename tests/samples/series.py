"""Synthetic market time series covering the data quality issues that gap filling must handle."""

import math
import random
from datetime import timedelta
from itertools import count

from tests.support import utc

END = utc("2024-11-04 12:00")
HOUR = timedelta(hours=1)


def wavy(seed: int, num_slots: int, step: timedelta = HOUR, holes: int = 6) -> dict:
    """Generate a noisy daily sine wave keyed by timestamp, with null, NaN and missing-row gaps, a flatline and a ramp."""
    rng = random.Random(seed)
    timestamps = [END - (num_slots - slot) * step for slot in range(num_slots)]
    values = [
        round(40 + 50 * math.sin(ts.timestamp() / 13751) + rng.gauss(0, 4), 2)
        for ts in timestamps
    ]
    values[num_slots // 3 : num_slots // 3 + 14] = [61.7] * 14
    values[-12:] = [20 + 1.5 * slot for slot in range(12)]
    points = dict(zip(timestamps, values))
    for gap_length in [24, 25, 12, 7, 3, 2, 1, 1, 5, 10][:holes]:
        gap_start = rng.randrange(num_slots - gap_length)
        for ts in timestamps[gap_start : gap_start + gap_length]:
            points[ts] = rng.choice([None, math.nan, "absent"])
    return {ts: value for ts, value in points.items() if value != "absent"}


def _make_hourly_series(*values) -> dict:
    return {
        END - (len(values) - slot) * HOUR: value for slot, value in enumerate(values)
    }


def make_edge_case_series() -> dict[str, dict]:
    """Return edge-case series keyed by name, each mapping timestamps to values."""
    off_grid = {END - timedelta(minutes=minutes): 999.0 for minutes in (-7, 100, 1000)}
    return {
        "hourly": wavy(1, 400, holes=10) | off_grid,
        "quarterly": wavy(2, 300, HOUR / 4),
        "daily": wavy(3, 90, 24 * HOUR),
        "open ends": _make_hourly_series(
            None, None, *wavy(4, 60, holes=0).values(), None, None, None
        ),
        "long silence": wavy(5, 40, holes=0)
        | {ts - 700 * HOUR: value for ts, value in wavy(6, 40, holes=0).items()},
        "constant": _make_hourly_series(*[36154.5] * 40, None, None, *[36154.5] * 40),
        "idle": _make_hourly_series(*[0.0] * 12, 500.0, 3.0, 90.0, *[1.0] * 12),
        "no donor": _make_hourly_series(1.0, 2.0, None, 4.0, 5.0),
        "all null": _make_hourly_series(None, None, math.nan, None),
        "two rows": _make_hourly_series(None, 1.0),
        "one row": _make_hourly_series(math.nan),
        "half seconds": {
            END + timedelta(seconds=seconds): 1.0 for seconds in (0, 2, 5, 8, 10)
        },
    }


def make_raw_rows(
    series: dict[str, dict], value: str, key: str = "area", **constant_columns
) -> list[dict]:
    """Convert series to raw rows in random order, adding duplicates, stale revisions and rows with null timestamps."""
    rng = random.Random(0)
    line_ids = count(1)
    rows = []
    for name, points in series.items():
        for ts, observation in points.items():
            row = {
                **constant_columns,
                "line_id": next(line_ids),
                key: name,
                "ts": ts,
                value: observation,
                "updated_at": ts + HOUR,
            }
            stale_row = {
                **row,
                "line_id": next(line_ids),
                value: -1.0,
                "updated_at": rng.choice([ts, None]),
            }
            rows += rng.choice(
                [[row]] * 7
                + [[row, row], [row, stale_row], [row, {**stale_row, "ts": None}]]
            )
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build each of the five market tables from the edge-case series."""
    series = make_edge_case_series()
    zone_columns = {"resolution": "PT60M", "area_type": "BZN"}
    prices = make_raw_rows(series, "price", **zone_columns)
    for row in prices:
        row["currency"] = [None, None, "EUR", None, "GBP"][row["line_id"] % 5]
    prices += make_raw_rows(
        {"": series["no donor"], " ": series["open ends"]},
        "price",
        "sequence",
        area="hourly",
        **zone_columns
    )
    return {
        "area_prices": prices,
        "area_load": [
            row
            for feed in ("actual", "day_ahead")
            for row in make_raw_rows(series, "load_mw", feed=feed, **zone_columns)
        ],
        "area_generation": make_raw_rows(
            series, "output_mw", technology="Solar", **zone_columns
        ),
        "renewable_forecasts": make_raw_rows(
            series, "day_ahead_mw", technology="Solar", current_mw=1.0, **zone_columns
        ),
        "border_series": make_raw_rows(
            series, "mw", "out_area", in_area="AA", feed="flow", resolution="PT60M"
        ),
    }
