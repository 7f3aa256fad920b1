"""Reference implementations of the price models and their inputs, computed per area and day."""

import tempfile
from datetime import UTC, date, datetime, time, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd

from gridframe.sources.tables import SCHEMAS, SERIES_KEYS
from tests.expected import feeds
from tests.expected.files import BERLIN
from tests.expected.series import current, runs
from tests.expected.stats import first, max_or_none, group_by, least, mean, drop_nulls
from tests.support import read_table, run_duckdb_query, utc, write_tables

DAY = timedelta(days=1)


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), BERLIN).astimezone(UTC)


@cache
def features(folder: str) -> pd.DataFrame:
    columns, rows = run_duckdb_query(folder, "price_forecast_features")
    return pd.DataFrame(rows, columns=columns).astype(dict.fromkeys(columns[2:], float))


def _fit(area: pd.DataFrame, day: date):
    """Fit a ridge regression and return the target day's rows with forecasts, plus the training residuals.

    The L2 penalty is applied by appending rows to the design matrix.
    """
    train = area[
        area.price.notna()
        & (area.ts >= _midnight(day) - 56 * DAY)
        & (area.ts < _midnight(day))
    ]
    if len(train) < 672:
        return None, None
    names = area.columns[3:]
    median = pd.Series(
        {
            name: np.median(train[name].dropna()) if train[name].count() else 0.0
            for name in names
        }
    )
    centred = area[names].fillna(median) - median
    design = (centred / centred.loc[train.index].std().replace(0, 1)).assign(
        intercept=1.0
    )
    augmented = np.vstack(
        [design.loc[train.index], 5 * np.eye(len(names), len(names) + 1)]
    )
    weights = np.linalg.lstsq(
        augmented, np.append(train.price, np.zeros(len(names))), rcond=None
    )[0]
    fitted = area.assign(forecast=design @ weights)
    target = fitted[(fitted.ts >= _midnight(day)) & (fitted.ts < _midnight(day + DAY))]
    return target, (fitted.price - fitted.forecast)[train.index]


def price_forecast_run(folder):
    results = []
    for area, area_df in features(folder).groupby("area"):
        target, residuals = _fit(area_df, date(2024, 11, 5))
        for row in () if target is None else target.itertuples():
            quantiles = row.forecast + residuals.quantile([0.1, 0.25, 0.5, 0.75, 0.9])
            results.append((area, row.ts, row.forecast, *quantiles, len(residuals)))
    return results


def price_forecast_backtest(folder):
    results = []
    for area, area_df in features(folder).groupby("area"):
        daily_metrics = {}
        for day in (date(2024, 10, 22) + offset * DAY for offset in range(14)):
            target, _ = _fit(area_df, day)
            if target is not None and len(
                errors := (target.forecast - target.price).dropna()
            ):
                daily_metrics[day] = (
                    len(errors),
                    errors.abs().mean(),
                    np.sqrt((errors**2).mean()),
                    errors.mean(),
                )
        if daily_metrics:
            daily_metrics[None] = np.mean(list(daily_metrics.values()), axis=0)
        results += [(area, day, *metrics) for day, metrics in daily_metrics.items()]
    return results


def _build_day_vector(rows: list[dict], feature: str) -> list:
    by_slot = group_by(
        rows, lambda row: row["clock"].hour * 4 + row["clock"].minute // 15
    )
    values = [mean(row[feature] for row in by_slot[slot]) for slot in range(96)]
    for gap in runs([value is None for value in values]):
        if gap.start > 0 and gap.stop < 96:
            left = values[gap.start - 1]
            right = values[gap.stop]
            for offset, slot in enumerate(gap[:4], 1):
                values[slot] = left + (right - left) * offset / (len(gap) + 1)
    return values


def daily_feature_matrix(folder):
    columns, rows = run_duckdb_query(folder, "price_forecast_inputs")
    inputs = [
        {**dict(zip(columns, row)), "clock": row[1].astimezone(BERLIN)} for row in rows
    ]
    results = []
    for area, area_rows in group_by(inputs, lambda row: row["area"]).items():
        days = sorted(group_by(area_rows, lambda row: row["clock"].date()).items())
        for feature in (
            name for name in columns[5:] if drop_nulls(row[name] for row in area_rows)
        ):
            vectors = [_build_day_vector(day_rows, feature) for _, day_rows in days]
            for idx, (day, _) in enumerate(days):
                results.append(
                    (
                        area,
                        feature,
                        day,
                        list(map(first, *vectors[idx::-1], *vectors[idx:])),
                    )
                )
    return results


def _read_zone_prices(folder: str) -> list[dict]:
    rows = current(
        read_table(folder, "area_prices"),
        ("resolution", "area", "contract", "sequence"),
    )
    return [
        {
            **row,
            "is_main": row["sequence"] == "1" or not (row["sequence"] or "").strip(" "),
        }
        for row in rows
        if row["area_type"] == "BZN"
    ]


def price_source_blend(folder):
    cutoff, results = utc("2024-11-04 23:00"), []
    archive_rows = [
        row
        for row in _read_zone_prices(folder)
        if row["price"] is not None and (row["is_main"] or row["sequence"] == "2")
    ]
    archive = group_by(
        archive_rows, lambda row: (row["area"], "main" if row["is_main"] else "early")
    )
    fresh = group_by(
        feeds.market_api_ingest(folder),
        lambda row: (row[0], row[1].removesuffix("_price")),
    )
    for area in {area for area, _ in [*archive, *fresh]}:
        coverage = {
            a: sum(cutoff - 63 * DAY <= row[3] < cutoff for row in fresh[area, a])
            / 6048
            for a in ("main", "early")
        }
        ready = min(coverage.values()) >= 0.85
        for auction in coverage:
            by_time = group_by(archive[area, auction], lambda row: row["ts"])
            prices = {
                ts: (mean(row["price"] for row in rows), "archive")
                for ts, rows in by_time.items()
            }
            prices |= {
                row[3]: (row[5], "fresh")
                for row in fresh[area, auction]
                if ready or not by_time or row[3] >= cutoff
            }
            results += [
                (area, auction, ts, *price, coverage[auction], ready)
                for ts, price in prices.items()
            ]
    return results


def _read_covariate_sources(folder: str) -> tuple[dict, dict]:
    """Return the archive and API covariates, each keyed by (area, timestamp, kind)."""

    def read_grouped(table: str) -> dict:
        rows = current(read_table(folder, table), SERIES_KEYS[table])
        return group_by(
            (row for row in rows if row.get("feed") != "actual"),
            lambda row: (row["area"], row["ts"]),
        )

    archive = {
        (*key, "load"): mean(row["load_mw"] for row in rows)
        for key, rows in read_grouped("area_load").items()
    }
    for key, rows in read_grouped("renewable_forecasts").items():
        for kind, technologies in {
            "solar": ["Solar"],
            "wind": ["Wind Onshore", "Wind Offshore"],
        }.items():
            matching_rows = [row for row in rows if row["technology"] in technologies]
            archive[*key, kind] = sum(
                first(row["day_ahead_mw"], row["current_mw"], 0)
                for row in matching_rows
            )
    fresh = {}
    for (area, dataset, ts), rows in group_by(
        feeds.market_api_ingest(folder), lambda r: (*r[:2], r[3])
    ).items():
        if dataset == "load_forecast":
            fresh[area, ts, "load"] = mean(
                row[5] for row in rows if "forecast" in row[2].lower()
            )
        for kind in ("solar", "wind") if dataset == "wind_solar_forecast" else ():
            fresh[area, ts, kind] = sum(
                row[5] for row in rows if kind in row[2].lower()
            )
    return archive, fresh


def price_forecast_chain(folder):
    """Write the blended sources to temporary tables in the archive schema and run the forecast on them."""
    start = utc("2024-08-26 23:00")
    cutoff = utc("2024-11-04 23:00")
    end = utc("2024-11-05 23:00")
    shared_tables = {
        name: read_table(folder, name)
        for name in ("landed_files", "weather_forecasts", "map_regions")
    }
    with tempfile.TemporaryDirectory() as tmp_dir:
        recent = [
            row
            for row in read_table(folder, "area_prices")
            if row["ts"] and start <= row["ts"] < end
        ]
        blend = price_source_blend(
            write_tables(Path(tmp_dir, "recent"), area_prices=recent, **shared_tables)
        )
        ready = {row[0]: row[-1] for row in blend}
        archive, fresh = (
            {
                key: value
                for key, value in source.items()
                if value is not None and start <= key[1] < end
            }
            for source in _read_covariate_sources(folder)
        )
        archived = {area for area, _, _ in archive}
        values = archive | {
            k: v
            for k, v in fresh.items()
            if ready.get(k[0]) or k[0] not in archived or k[1] >= cutoff
        }

        tables = {name: [] for name in SCHEMAS.keys() - shared_tables.keys()}
        for area, auction, ts, price, *_ in blend:
            row = {"area": area, "area_type": "BZN", "ts": ts, "price": price}
            tables["area_prices"].append(
                row | {"sequence": "1" if auction == "main" else "2"}
            )
        for (area, ts, kind), value in values.items():
            technology = {"solar": "Solar", "wind": "Wind Onshore"}.get(kind)
            row = {
                "area": area,
                "ts": ts,
                "feed": "day_ahead",
                "load_mw": value,
                "day_ahead_mw": value,
            }
            tables["renewable_forecasts" if technology else "area_load"].append(
                row | {"technology": technology}
            )
        forecast = price_forecast_run(
            write_tables(Path(tmp_dir, "blended"), **tables, **shared_tables)
        )
    return [(*row, ready[row[0]]) for row in forecast]


def price_forecast_serving(folder):
    runs = []
    for (
        run_id,
        area,
        day,
        variant,
        status,
        created_at,
        points,
    ) in feeds.forecast_run_retention(folder):
        if (
            (variant, status) == ("day_ahead", "completed")
            and area
            and day
            and created_at
        ):
            curve = [
                (_midnight(day) + slot * DAY / 96, "point", value)
                for slot, value in enumerate(points or ())
            ]
            runs.append((created_at, False, run_id, area, day, curve))
    for area, rows in group_by(price_forecast_run(folder), lambda row: row[0]).items():
        metric_indices = {"point": 2, "q0.1": 3, "q0.5": 5, "q0.9": 7}
        curve = [
            (row[1], metric, row[idx])
            for row in rows
            for metric, idx in metric_indices.items()
        ]
        runs.append((utc("2024-11-04 12:00"), True, "", area, date(2024, 11, 5), curve))
    latest = {
        area: (curve, day, created_at)
        for created_at, _, _, area, day, curve in sorted(runs)
    }
    return [
        (area, *point, *run)
        for area, (curve, *run) in latest.items()
        for point in curve
        if point[2] is not None
    ]


def price_products(folder):
    def get_product(row):
        contract = (row["contract"] or "").strip(" ")
        names = {
            "2": "early_auction",
            "3": f"intraday:{contract}" if contract else "intraday",
        }
        return (
            "main_auction"
            if row["is_main"]
            else names.get(row["sequence"], contract or f"sequence:{row['sequence']}")
        )

    rows = [
        (row["area"], "bulk", get_product(row), row["ts"], row["price"])
        for row in _read_zone_prices(folder)
    ]
    rows += [
        (row[0], "exchange", row[1], row[3], row[7])
        for row in feeds.exchange_auction_ingest(folder)
        if row[2] == "price"
    ]
    return [
        (
            *key,
            len(group),
            min(times),
            max(times),
            least(prices),
            mean(prices),
            max_or_none(prices),
            sum(p < 0 for p in drop_nulls(prices)) / 4,
        )
        for key, group in group_by(
            rows, lambda row: (*row[:3], row[3].date().replace(day=1))
        ).items()
        for times, prices in [list(zip(*group))[3:]]
    ]
