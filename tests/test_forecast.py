"""Tests for the price models: numerical correctness, accuracy on held-out days, and the forecast store."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridframe.defaults import AS_OF
from gridframe.forecast.features import build_daily_feature_matrix
from gridframe.forecast.inputs import explode_delivery_slots
from gridframe.forecast.ledger import ForecastStore
from gridframe.forecast.settings import ForecastSettings
from gridframe.kernels import regression
from gridframe.plans.forecast import jobs, reports
from gridframe.plans.registry import entry_points
from gridframe.sources.warehouse import Warehouse
from tests.expected import forecasts
from tests.samples.landed import FEEDS, landed
from tests.samples.market import make_market_tables
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    records,
    run_duckdb_query,
    collect_tuples,
    utc,
    write_tables,
)

QUERIES = [name for name in entry_points() if hasattr(forecasts, name)]
TARGET_START = utc("2024-11-04 23:00")


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("market"), **make_market_tables())


def _assert_matches_reference(spark, folder: str, name: str) -> None:
    assert_rows_equal(
        entry_points()[name](spark, folder),
        getattr(forecasts, name)(folder),
        tolerance=1e-7,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_on_edge_cases(spark, market, side_by_side, name):
    side_by_side(partial(_assert_matches_reference, spark, market), name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_on_full_tables(spark, tables, side_by_side, name):
    side_by_side(partial(_assert_matches_reference, spark, tables), name)


def test_features_match_duckdb_on_edge_cases(spark, market):
    assert_rows_equal(
        reports.price_forecast_features(spark, market),
        run_duckdb_query(market, "price_forecast_features")[1],
    )


def test_spread_quantiles_use_only_the_latest_differences(spark, tmp_path):
    def make_price_row(lag, sequence, value):
        ts = TARGET_START - timedelta(hours=7 * lag)
        return {
            "line_id": lag,
            "ts": ts,
            "area": "AA",
            "area_type": "BZN",
            "sequence": sequence,
            "price": value,
        }

    rows = [
        make_price_row(lag, sequence, value)
        for lag in range(200)
        for sequence, value in (("1", float(lag)), ("2", 0.0))
    ]
    settings = ForecastSettings(train_days=1, quantile_percents=(0, 50, 100))
    offsets = reports.auction_spread_quantiles(
        spark, write_tables(tmp_path, area_prices=rows), settings=settings
    )
    assert_rows_equal(
        offsets, [("AA", 0, 1.0, 96), ("AA", 50, 48.5, 96), ("AA", 100, 96.0, 96)]
    )


@pytest.mark.parametrize("folder", ["market", "tables"])
def test_sparse_model_beats_naive_baseline_on_held_out_day(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = records(jobs.price_forecast_external_model(spark, folder))
    assert all(
        row["q10"] <= row["q25"] <= row["q50"] <= row["q75"] <= row["q90"]
        for row in rows
    )

    actuals = (
        forecasts.features(folder)
        .set_index(["area", "ts"])
        .loc[[(row["area"], row["delivery_start"]) for row in rows]]
    )
    model_mae, naive_mae = (
        (actuals.price - predicted).abs().mean()
        for predicted in ([row["forecast"] for row in rows], actuals.lag_1d)
    )
    assert model_mae < 0.7 * naive_mae
    in_interval = actuals.price.between(
        [row["q10"] for row in rows], [row["q90"] for row in rows]
    )
    assert 0.6 < in_interval.sum() / actuals.price.count() < 0.95


def test_prediction_intervals_can_use_auction_spread(spark, market):
    forecast = jobs.price_forecast_external_model(
        spark, market, spread_bands=True
    ).where("model != 'ridge'")
    _, spreads = run_duckdb_query(market, "auction_spread_quantiles")
    expected = [
        (area, offset)
        for area, percent, offset, _ in spreads
        if percent == 90 and area in ("AA", "Hub")
    ]
    assert_rows_equal(
        forecast.groupBy("area").agg(F.avg(F.col("q90") - F.col("forecast"))), expected
    )


def test_sparse_model_falls_back_to_ridge_and_has_no_target_leakage(
    spark, market, tmp_path
):
    forecast = jobs.price_forecast_external_model(spark, market)
    counts = forecast.groupBy("area", "model").count()
    assert_rows_equal(
        counts,
        [
            ("AA", "sparse_autoregression", 96),
            ("Hub", "sparse_autoregression", 96),
            ("Young (AA)", "ridge", 96),
        ],
    )
    expected_ridge = [
        row for row in forecasts.price_forecast_run(market) if row[0] == "Young (AA)"
    ]
    assert_rows_equal(
        forecast.where("model = 'ridge'").drop("model"), expected_ridge, tolerance=1e-7
    )

    modified_tables = make_market_tables()
    for row in modified_tables["area_prices"]:
        if row["ts"] >= TARGET_START and "sequence" not in row:
            row["price"] = 5000.0
    assert_rows_equal(
        jobs.price_forecast_external_model(
            spark, write_tables(tmp_path, **modified_tables)
        ),
        collect_tuples(forecast),
        tolerance=1e-4,
    )


def test_sparse_model_recovers_the_only_informative_covariate():
    rng = np.random.default_rng(0)
    covariates = list(rng.normal(50, 20, (6, 50, 96)))
    prices = 2 * covariates[3] + 5
    labels = np.vstack([prices[:-1], np.full(96, np.nan)])
    history = np.nan_to_num(labels)
    weekdays = np.arange(50) % 7
    forecast, _, converged = regression.fit_sparse_autoregression(
        labels, history, covariates, weekdays, 56
    )
    assert converged and np.abs(forecast - prices[-1]).mean() < 1


def test_lasso_converges_on_collinear_features_or_reports_non_convergence(monkeypatch):
    rng, penalty = np.random.default_rng(1), 0.01
    design = rng.normal(size=(30, 1)) + 0.1 * rng.normal(size=(30, 40))
    gram = design.T @ design / 30
    xty = design.T @ (design[:, :3].sum(axis=1) + rng.normal(size=30)) / 30
    expected_coefs = np.zeros(40)
    for feature in list(range(40)) * 8_000:
        rho = (
            xty[feature]
            - gram[feature] @ expected_coefs
            + gram[feature, feature] * expected_coefs[feature]
        )
        expected_coefs[feature] = (rho - max(-penalty, min(rho, penalty))) / gram[
            feature, feature
        ]

    solver_args = gram[None], xty[None, :, None], penalty, np.zeros((1, 40, 1))
    coefs, converged = regression.solve_lasso(*solver_args)
    assert converged and np.abs(design @ (coefs.ravel() - expected_coefs)).max() < 1e-3
    monkeypatch.setattr(regression, "MAX_STEPS", 1)
    assert not regression.solve_lasso(*solver_args)[1]


def test_delivery_grid_handles_dst_transitions(spark):
    days = make_dataframe(
        spark,
        "target_date date",
        [(date(2024, 3, 31),), (date(2024, 10, 27),), (date(2026, 5, 18),)],
    )
    spans = (
        explode_delivery_slots(days)
        .groupBy("target_date")
        .agg(F.count("*"), F.min("delivery_start"), F.max("delivery_start"))
    )
    assert_rows_equal(
        spans.drop("target_date"),
        [
            (92, utc("2024-03-30 23:00"), utc("2024-03-31 21:45")),
            (100, utc("2024-10-26 22:00"), utc("2024-10-27 22:45")),
            (96, utc("2026-05-17 22:00"), utc("2026-05-18 21:45")),
        ],
    )
    assert explode_delivery_slots(days, fixed_24h=True).count() == 3 * 96


def test_daily_vectors_interpolate_across_dst_gap(spark):
    rows = [
        (
            "AA",
            utc("2024-03-30 23:00") + timedelta(minutes=15 * slot),
            float(slot + 4 * (slot >= 8)),
        )
        for slot in range(92)
    ]
    vectors = build_daily_feature_matrix(
        make_dataframe(spark, "area string, ts timestamp, x double", rows), ["x"]
    )
    assert_rows_equal(vectors, [("AA", "x", date(2024, 3, 31), list(range(96)))])


def _count_runs_by_status(store: ForecastStore) -> list[tuple]:
    return sorted(collect_tuples(store.runs().groupBy("status").count()))


def test_runs_are_skipped_superseded_and_expired(spark, market, warehouse):
    store = ForecastStore(Warehouse(spark, warehouse), AS_OF)
    day = date(2024, 11, 5)
    for _ in range(2):
        jobs.price_forecast_run(spark, market, warehouse)
    assert _count_runs_by_status(store) == [("completed", 3), ("skipped", 1)]
    assert store.results("points").read().count() == 3 * 96

    rerun_df = jobs.price_forecast_run(
        spark, market, warehouse, as_of=AS_OF + timedelta(hours=1), penalty=1.0
    )
    assert _count_runs_by_status(store) == [
        ("completed", 3),
        ("skipped", 2),
        ("superseded", 3),
    ]
    assert_rows_equal(
        store.served("points").select(*rerun_df.columns[:3]),
        collect_tuples(rerun_df.select(*rerun_df.columns[:3])),
    )
    assert store.served("quantiles").count() == 3 * 480

    jobs.price_forecast_run(
        spark,
        market,
        warehouse,
        as_of=AS_OF + timedelta(days=180, minutes=30),
        target_day=day,
    )
    assert _count_runs_by_status(store) == [
        ("completed", 3),
        ("skipped", 2),
        ("superseded", 3),
    ]
    assert store.results("points").read().count() == 6 * 96


def test_failed_run_is_not_served_and_can_be_retried(spark, warehouse):
    store = ForecastStore(Warehouse(spark, warehouse), AS_OF)

    def publish(run_id: str, forecast) -> None:
        schema = "run_id string, area string, target_date date, variant string, status string, created_at timestamp"
        run = make_dataframe(
            spark,
            schema,
            [(run_id, "AA", date(2024, 11, 5), "day_ahead", "completed", AS_OF)],
        )
        store.publish(
            run,
            {"points": run.select("run_id", "created_at", forecast.alias("forecast"))},
        )

    publish("first", F.lit(1.0))
    with pytest.raises(Exception, match="executor lost"):
        publish("second", F.raise_error("executor lost").cast("double"))
    assert _count_runs_by_status(store) == [("completed", 1), ("failed", 1)]
    assert collect_tuples(store.served("points").select("forecast")) == [(1.0,)]

    publish("second", F.lit(2.0))
    assert collect_tuples(store.served("points").select("forecast")) == [(2.0,)]


def test_backtests_supersede_earlier_runs_and_split_long_ranges(
    spark, market, warehouse
):
    short_df = jobs.price_forecast_backtest(spark, market, warehouse, days=2).where(
        "target_date IS NOT NULL"
    )
    long_df = jobs.price_forecast_backtest(
        spark, market, warehouse, days=30, as_of=AS_OF + timedelta(hours=1)
    )
    assert_rows_equal(
        long_df.where(F.col("target_date") >= date(2024, 11, 3)),
        collect_tuples(short_df),
        tolerance=1e-7,
    )
    assert long_df.where("area = 'AA'").count() == 31
    assert_rows_equal(
        ForecastStore(Warehouse(spark, warehouse), AS_OF)
        .served("metrics")
        .select(*long_df.columns),
        collect_tuples(long_df),
    )


def test_zero_retention_days_keeps_all_runs(spark, tmp_path):
    folder = write_tables(
        tmp_path, landed_files=landed(forecast_runs=FEEDS["forecast_runs"])
    )
    assert jobs.forecast_run_retention(spark, folder, retention_days=0).count() == 5


def test_chain_records_source_coverage_and_serving_is_read_only(
    spark, market, warehouse
):
    forecast = collect_tuples(
        jobs.price_forecast_chain(spark, market, warehouse).select(
            "area", "delivery_start", "q90"
        )
    )
    runs = (
        ForecastStore(Warehouse(spark, warehouse))
        .runs()
        .where("area IN ('AA', 'Hub', 'Young (AA)', 'Newborn')")
    )
    expected = [
        ("AA", "completed", 55 / 63, 55 / 63, True, True),
        ("Hub", "completed", 59 / 63, 1 / 63, False, True),
        ("Young (AA)", "completed", 0, 0, False, False),
        ("Newborn", "skipped", 0, 0, False, False),
    ]
    assert_rows_equal(
        runs.select(
            "area",
            "status",
            "main_coverage",
            "early_coverage",
            "ready",
            "trained_on_fresh",
        ),
        expected,
    )

    files_before = set(Path(warehouse).rglob("*"))
    served = jobs.stored_price_forecasts(spark, warehouse).where("metric = 'q0.9'")
    assert_rows_equal(served.select("area", "delivery_start", "value"), forecast)
    assert set(Path(warehouse).rglob("*")) == files_before


def test_chain_matches_base_forecast_without_api_files(spark, market, tmp_path):
    chain_df = jobs.price_forecast_chain(
        spark, write_tables(tmp_path, **make_market_tables() | {"landed_files": []})
    )
    assert_rows_equal(
        chain_df,
        [(*row, False) for row in forecasts.price_forecast_run(market)],
        tolerance=1e-7,
    )


def test_daily_completeness_threshold_is_configurable(spark, market):
    blend = reports.price_source_blend(
        spark, market, settings=ForecastSettings(fresh_rows_per_day=24)
    )
    assert_rows_equal(
        blend.where("area = 'Hub' AND auction = 'early'").select("coverage").distinct(),
        [(4 / 63,)],
    )
