"""Expected gap filling results. Each public function is named after its query and takes the input table folder."""

import math
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from tests.expected import series as one
from tests.expected.series import DAY, current, build_gridded_series
from tests.expected.stats import first, max_or_none, group_by, mean
from tests.support import read_table, run_duckdb_query, utc

LOAD_KEYS = ("resolution", "area", "area_type")
PRICE_KEYS = ("resolution", "area", "contract", "sequence")


def _read_load(folder: str, feed: str = "actual", until=None) -> list[dict]:
    rows = [row for row in read_table(folder, "area_load") if row["feed"] == feed]
    return current(
        [
            row
            for row in rows
            if None in (until, row["updated_at"]) or row["updated_at"] <= until
        ],
        LOAD_KEYS,
    )


def _read_price_series(folder: str) -> dict[tuple, one.Series]:
    return build_gridded_series(
        current(read_table(folder, "area_prices"), PRICE_KEYS), PRICE_KEYS, "price"
    )


@cache
def _find_price_donors(folder: str) -> list[tuple]:
    return [
        (key, s, [(gap, one.find_best_donor(s, gap)) for gap in s.gaps()])
        for key, s in _read_price_series(folder).items()
    ]


def _linear_fill_rows(rows: list[dict], *label) -> list[tuple]:
    return [
        (
            *key,
            ts,
            fills.get(idx, series.values[idx]),
            series.rows[idx] is None,
            idx in fills,
            *label,
        )
        for key, series in build_gridded_series(rows, LOAD_KEYS, "load_mw").items()
        for fills in [one.linear(series)]
        for idx, ts in enumerate(series.times)
    ]


def _refill_incrementally(
    before: list[dict], after: list[dict], lookback: timedelta, labels: tuple
) -> list[tuple]:
    existing_rows = _linear_fill_rows(before, labels[0])
    watermark = max_or_none(row["updated_at"] for row in before)
    changed = [
        row["ts"]
        for row in after
        if watermark is None or (row["updated_at"] and row["updated_at"] > watermark)
    ]
    if not changed:
        return existing_rows
    start, end = min(changed) - lookback, max(changed)
    retained_rows = [row for row in existing_rows if not start <= row[3] <= end]
    return retained_rows + _linear_fill_rows(
        [row for row in after if start <= row["ts"] <= end], labels[1]
    )


def gapfill_linear(folder):
    return _linear_fill_rows(_read_load(folder))


stream_gapfill_refresh = gapfill_linear


def gapfill_incremental(folder):
    return _refill_incrementally(
        _read_load(folder, until=utc("2024-11-02")), _read_load(folder), 7 * DAY, (1, 2)
    )


def revision_sweep_chain(folder):
    columns, refreshed = run_duckdb_query(folder, "bulk_package_refresh")
    return _refill_incrementally(
        _read_load(folder),
        [dict(zip(columns, row)) for row in refreshed],
        28 * DAY,
        (False, True),
    )


def series_gaps(folder):
    return [
        (
            *key,
            series.times[gap[0]],
            series.times[gap[-1]],
            len(gap),
            series.step.total_seconds(),
            series.rows[gap.start : gap.stop].count(None),
            len(gap) <= 24,
        )
        for key, series in _read_price_series(folder).items()
        for gap in series.gaps(math.inf)
    ]


def gapfill_seasonal(folder):
    results = []
    for key, series in _read_price_series(folder).items():
        seasonal, blended = (
            series.filled_with(one.seasonal_fill(series, blend))
            for blend in (False, True)
        )
        currencies = [row and row["currency"] for row in series.rows]
        last_currency = first(*currencies)
        for idx, ts in enumerate(series.times):
            last_currency = (
                first(currencies[idx], last_currency)
                if series.step
                else currencies[idx]
            )
            results.append(
                (
                    *key,
                    ts,
                    seasonal.at(idx),
                    blended.at(idx),
                    series.at(idx) is not None,
                    last_currency,
                )
            )
    return results


def gapfill_donor_match(folder):
    return [
        (
            *key,
            series.times[idx],
            donor and series.times[donor[k]],
            donor and series.at(donor[k]),
        )
        for key, series, donors in _find_price_donors(folder)
        for gap, donor in donors
        for k, idx in enumerate(gap)
    ]


def gapfill_donor_refined(folder):
    return [
        (*key, series.times[idx], value)
        for key, series, donors in _find_price_donors(folder)
        for gap, donor in donors
        for idx, value in zip(
            gap, one.refine(series, gap, donor) if donor else [None] * len(gap)
        )
    ]


def imputation_detectability(folder):
    results = []
    for key, series, donors in _find_price_donors(folder):
        fills = {
            idx: v
            for gap, donor in donors
            if donor
            for idx, v in zip(gap, one.refine(series, gap, donor))
        }
        filled = series.filled_with(fills)
        results += [
            (*key, series.times[gap.start], *one.detectability_scores(filled, gap))
            for gap, donor in donors
            if donor
        ]
    return results


def artefact_runs(folder):
    keys = (*LOAD_KEYS, "technology")
    return [
        (*key, series.times[run[0]], series.times[run[-1]], len(run), score)
        for key, series in build_gridded_series(
            current(read_table(folder, "area_generation"), keys), keys, "output_mw"
        ).items()
        for run, score in one.find_artefacts(series)
    ]


def gapfill_artefact_repair(folder):
    keys, results = (*LOAD_KEYS, "technology"), []
    for key, series in build_gridded_series(
        current(read_table(folder, "area_generation"), keys), keys, "output_mw"
    ).items():
        masked = series.filled_with(
            {idx: None for run, _ in one.find_artefacts(series) for idx in run}
        )
        fills = one.donor_fills(masked)
        for idx in (idx for gap in masked.gaps() for idx in gap):
            value = fills[idx] if idx in fills else one.profile_mean(masked, idx)[0]
            results.append(
                (
                    *key,
                    series.times[idx],
                    max(value, 0),
                    "gap" if series.at(idx) is None else "artefact",
                )
            )
    return results


def gapfill_profile_mean(folder):
    return [
        (*key, series.times[idx], *one.profile_mean(series, idx))
        for key, series in build_gridded_series(
            _read_load(folder, "day_ahead"), LOAD_KEYS, "load_mw"
        ).items()
        for gap in series.gaps()
        for idx in gap
    ]


def gapfill_fixed_grid(folder):
    times = [
        utc("2024-10-27 23:00") + timedelta(minutes=15 * slot) for slot in range(7 * 96)
    ]
    results = []
    for key, rows in group_by(
        _read_load(folder), lambda row: tuple(map(row.get, LOAD_KEYS))
    ).items():
        by_time = {row["ts"]: row for row in rows if row["load_mw"] is not None}
        load = {
            slot: Decimal(str(by_time[ts]["load_mw"]))
            for slot, ts in enumerate(times)
            if ts in by_time
        }
        for slot, ts in enumerate(times):
            a = max_or_none(k for k in load if k < slot)
            b = min((k for k in load if k > slot), default=None)
            if slot in load:
                results.append(
                    (*key, ts, by_time[ts]["load_mw"], None, by_time[ts]["updated_at"])
                )
            elif None in (a, b):
                results.append((*key, ts, None, None, None))
            else:
                value = (load[a] + (load[b] - load[a]) * (slot - a) / (b - a)).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                results.append((*key, ts, float(value), "linear_interpolate", None))
    return results


def gapfill_holdout(folder):
    start, results = utc("2024-10-30"), []
    window_rows = [
        row for row in _read_load(folder) if abs(row["ts"] - start) <= 28 * DAY
    ]
    for key, rows in group_by(
        window_rows, lambda row: tuple(map(row.get, LOAD_KEYS))
    ).items():
        actuals = dict(
            sorted((row["ts"], row["load_mw"]) for row in rows if row["ts"] >= start)[
                :8
            ]
        )
        retained = [row for row in rows if row["ts"] not in actuals]
        faults = {
            "value_gap": retained
            + [{**rows[0], "ts": ts, "load_mw": None} for ts in actuals],
            "timestamp_gap": retained,
        }
        for fault, input_rows in (
            faults.items() if len(actuals) == 8 and None not in actuals.values() else ()
        ):
            series = build_gridded_series(input_rows, LOAD_KEYS, "load_mw").get(
                key, one.Series([], [], [], None, 0)
            )
            for method, fill in (
                ("linear", one.linear),
                ("donor_refined", one.donor_fills),
            ):
                values = dict(
                    zip(series.times, series.filled_with(fill(series)).values)
                )
                errors = {
                    ts: abs(values[ts] - actual)
                    for ts, actual in actuals.items()
                    if values.get(ts) is not None
                }
                mse = mean(error**2 for error in errors.values())
                mape = mean(
                    100 * error / abs(actuals[ts])
                    for ts, error in errors.items()
                    if abs(actuals[ts]) > 1e-12
                )
                metrics = (
                    mean(errors.values()),
                    mse and math.sqrt(mse),
                    max_or_none(errors.values()),
                    mape,
                )
                results.append(
                    (
                        *key,
                        fault,
                        method,
                        len(errors),
                        *metrics,
                        len(errors) == 8 and None not in values.values(),
                    )
                )
    return results


RUN_TABLES = {
    "area_load": (
        ("resolution", "feed", "area", "area_type"),
        ["load_mw"],
        ["actual", "day_ahead"],
    ),
    "area_prices": (PRICE_KEYS, ["price"], [None]),
    "renewable_forecasts": (
        (*LOAD_KEYS, "technology"),
        ["day_ahead_mw", "intraday_mw", "current_mw"],
        [None],
    ),
    "border_series": (
        ("resolution", "feed", "out_area", "in_area", "contract"),
        ["mw"],
        ["flow", "capacity"],
    ),
}


def _compute_fill_metrics(table: str, rows: list[dict]) -> list[tuple]:
    (keys, value_cols, _), results = RUN_TABLES[table], []
    for value_col in value_cols:
        for key, s in build_gridded_series(rows, keys, value_col).items():
            n_filled = (
                len(one.linear(s))
                if "actual" in key
                else sum(len(g) for g in s.gaps() if one.has_donor(s, g))
            )
            label = "|".join(
                f"{name}={first(part, '<null>')}" for name, part in zip(keys, key)
            )
            n_missing = s.values.count(None)
            counts = (
                s.source_rows,
                len(s.times),
                s.rows.count(None),
                n_missing,
                n_missing - n_filled,
            )
            status = "ok" if s.step else "skipped_insufficient_points"
            results.append(
                (
                    table,
                    label,
                    value_col,
                    *counts,
                    n_filled,
                    s.times[0],
                    s.times[-1],
                    status,
                )
            )
    return results


def gapfill_run(folder):
    tables = {
        table: current(read_table(folder, table), keys)
        for table, (keys, _, _) in RUN_TABLES.items()
    }
    return [
        row
        for table, rows in tables.items()
        for row in _compute_fill_metrics(table, rows)
    ]


def gapfill_run_totals(folder):
    results = []
    for table, (keys, _, feeds) in RUN_TABLES.items():
        for feed in feeds:
            all_rows, watermark = [
                row for row in read_table(folder, table) if row.get("feed") == feed
            ], None
            initial = [
                row
                for row in all_rows
                if row["updated_at"] is None or row["updated_at"] <= utc("2024-11-02")
            ]
            for run_no, rows in enumerate(
                (current(snapshot, keys) for snapshot in (initial, all_rows, all_rows)),
                1,
            ):
                changed = [
                    row["ts"]
                    for row in rows
                    if watermark is None or (row["updated_at"] or watermark) > watermark
                ]
                start, end = (
                    (min(changed) - 28 * DAY, max(changed)) if changed else (None, None)
                )
                metrics = _compute_fill_metrics(
                    table,
                    [row for row in rows if changed and start <= row["ts"] <= end],
                )
                series, watermark = {
                    row[1]: row for row in metrics
                }.values(), max_or_none(row["updated_at"] for row in rows)
                totals = [
                    sum(row[n] for row in (series if n < 5 else metrics))
                    for n in (3, 4, 6, 7, 8)
                ]
                dataset = f"{table}/{feed}" if feed else table
                results.append(
                    (
                        run_no,
                        dataset,
                        "processed" if changed else "skipped",
                        len(series),
                        *totals,
                    )
                )
    by_run = group_by(results, lambda row: row[0])
    return results + [
        (run_no, None, "success", *map(sum, list(zip(*rows))[3:]))
        for run_no, rows in by_run.items()
    ]
