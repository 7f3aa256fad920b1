"""Jobs that fit price models and publish their results to the forecast store."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.analytics.weather import country_weather
from gridframe.defaults import AS_OF
from gridframe.feeds import run_logs
from gridframe.forecast.bands import with_spread_bands
from gridframe.forecast.features import with_price_features
from gridframe.forecast.inputs import (
    BlendedSources,
    get_archive_covariates,
    map_weather_to_areas,
    build_forecast_inputs,
    materialize_inputs,
)
from gridframe.forecast.ledger import RETENTION_DAYS, RUN_COLUMNS, ForecastStore
from gridframe.forecast.ridge import compute_backtest_metrics, forecast_days
from gridframe.forecast.settings import WARMUP_DAYS, ForecastSettings
from gridframe.forecast.sparse import forecast_with_sparse_models
from gridframe.functions.market import SLOT
from gridframe.functions.times import DAY, market_day, shift_time
from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import null_safe_join
from gridframe.plans.forecast.reports import (
    DEFAULT_SETTINGS,
    auction_spread_quantiles,
    price_forecast_inputs,
)
from gridframe.plans.ingest.market_apis import market_api_ingest
from gridframe.plans.markets.tables import Market
from gridframe.session import materialize
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse

_RUN_KEY = ("run_id", "created_at")


def _with_run_metadata(
    rows: DataFrame, variant: str, day: date, as_of: datetime
) -> DataFrame:
    """Add a per-area `run_id` and `created_at`. The ID is deterministic, so a rerun overwrites the earlier attempt."""
    prefix = f"{variant}/{day}/{as_of.astimezone(UTC):%Y%m%dT%H%M%SZ}/"
    return rows.withColumns(
        {"run_id": F.concat_ws("", F.lit(prefix), "area"), "created_at": F.lit(as_of)}
    )


def _runs(
    predictions: DataFrame,
    variant: str,
    day: date,
    settings: ForecastSettings,
    success_condition: Column,
    more: Sequence[str] = (),
) -> DataFrame:
    """Build one run record per area, completed or skipped (insufficient data). `more` lists extra metadata columns."""
    runs = summarize(
        predictions,
        [*_RUN_KEY, "area"],
        status=F.when(F.bool_or(success_condition), "completed").otherwise("skipped"),
        **{name: F.max(name) for name in ("train_rows", *more)},
    )
    return runs.withColumns(
        {
            "target_date": F.lit(day),
            "variant": F.lit(variant),
            "settings": F.lit(repr(settings)),
        }
    )


def _publish_forecast(
    forecast_store: ForecastStore,
    predictions: DataFrame,
    variant: str,
    day: date,
    settings: ForecastSettings,
    more: Sequence[str] = (),
) -> DataFrame:
    """Publish a day's point and quantile forecasts, and return them in wide format."""
    predictions = materialize(predictions)
    quantile_cols = list(settings.quantiles)
    slots = predictions.where(F.isnotnull("forecast")).withColumn(
        "delivery_end", shift_time("delivery_start", SLOT)
    )
    id_cols = [*_RUN_KEY, "area", "delivery_start", "delivery_end"]
    results = {
        "points": slots.select(*id_cols, "forecast"),
        "quantiles": slots.unpivot(id_cols, quantile_cols, "quantile", "value"),
    }
    forecast_store.publish(
        _runs(predictions, variant, day, settings, F.isnotnull("forecast"), more),
        results,
    )
    return slots.select(
        "area", "delivery_start", "forecast", *quantile_cols, "train_rows", *more
    )


def price_forecast_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
    target_day: date | None = None,
    train_days: int = DEFAULT_SETTINGS.train_days,
    penalty: float = DEFAULT_SETTINGS.penalty,
    retention_days: int = RETENTION_DAYS,
    weather_table: str | None = None,
) -> DataFrame:
    """Fit one ridge model per area and publish its forecast with quantiles, by default for the next market day.

    Areas with insufficient data are recorded as skipped. New runs supersede earlier ones for the same day.
    `weather_table` is a published country weather table to use instead of the raw weather forecasts.
    """
    day = target_day or market_day(as_of) + DAY
    settings = ForecastSettings(train_days, penalty)
    inputs = price_forecast_inputs(
        spark, data_dir, target_day=day, settings=settings, weather_table=weather_table
    )
    predictions = _with_run_metadata(
        forecast_days(with_price_features(inputs), [day], settings),
        "day_ahead",
        day,
        as_of,
    )
    forecast_store = ForecastStore(Warehouse(spark, warehouse), as_of, retention_days)
    return _publish_forecast(forecast_store, predictions, "day_ahead", day, settings)


def price_forecast_chain(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
    target_day: date | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run the daily forecast pipeline: ingest API responses, blend them with the archive, then fit and publish.

    API prices, load, wind and solar take precedence over archived values, but replace history only in `ready` areas.
    Each run records the API's coverage of both auctions and whether it was trained on API data (`trained_on_fresh`).
    """
    day = target_day or market_day(as_of) + DAY
    store = Warehouse(spark, warehouse)
    market = Market(spark, data_dir)
    api_data = market_api_ingest(spark, data_dir, store.root)
    covariates = get_archive_covariates(
        market.load("day_ahead"), market.renewable_forecasts()
    )
    blended = BlendedSources(market.price_rows(), covariates, api_data, day, settings)

    weather_by_country = country_weather(market.sources.deliveries("weather_forecasts"))
    weather_by_area = map_weather_to_areas(
        weather_by_country, blended.areas, market.regions()
    )
    inputs = build_forecast_inputs(
        blended.prices, blended.covariates, weather_by_area, *settings.history(day)
    )
    predictions = null_safe_join(
        forecast_days(with_price_features(inputs), [day], settings),
        blended.areas,
        ["area"],
    )
    forecast_store = ForecastStore(store, as_of, retention_days)
    metadata_cols = blended.areas.drop("area").columns
    published = _publish_forecast(
        forecast_store,
        _with_run_metadata(predictions, "day_ahead", day, as_of),
        "day_ahead",
        day,
        settings,
        metadata_cols,
    )
    return published.drop(*set(metadata_cols) - {"ready"})


def stored_price_forecasts(
    spark: SparkSession,
    warehouse: str,
    *,
    variant: str = "day_ahead",
    percents: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Return each area's latest completed forecast and its quantile curves from the stored runs. Read-only."""
    return ForecastStore(Warehouse(spark, warehouse)).latest_curves(variant, percents)


def price_forecast_serving(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Import logged runs, run today's forecast and return each area's latest; areas short of data use an older run."""
    warehouse_root = Warehouse(spark, warehouse).root
    forecast_run_retention(spark, data_dir, warehouse_root, as_of=as_of)
    price_forecast_run(spark, data_dir, warehouse_root, as_of=as_of)
    return stored_price_forecasts(spark, warehouse_root)


def price_forecast_external_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
    target_day: date | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    retention_days: int = RETENTION_DAYS,
    spread_bands: bool = False,
) -> DataFrame:
    """Forecast each slot of the next market day with its own sparse autoregressive model, and publish the result.

    Quantiles come from the models' validation errors or, with `spread_bands`, from recent spreads between the two
    auctions. Areas with fewer than `settings.min_slot_days` days fall back to the ridge forecast. The `model` column
    records the model used, with an `_unconverged` suffix if any of the area's fits did not converge within tolerance.
    """
    day = target_day or market_day(as_of) + DAY
    inputs = materialize_inputs(
        price_forecast_inputs(spark, data_dir, target_day=day, settings=settings)
    )
    sparse_forecasts = forecast_with_sparse_models(inputs, day, settings)
    if spread_bands:
        spreads = auction_spread_quantiles(
            spark, data_dir, target_day=day, settings=settings
        )
        sparse_forecasts = with_spread_bands(sparse_forecasts, spreads, settings)

    join_keys = ["area", "delivery_start"]
    value_cols = ["forecast", *settings.quantiles]
    coalesced_cols = {name: F.coalesce(f"sparse.{name}", name) for name in value_cols}
    coalesced_cols["model"] = F.coalesce("sparse.model", F.lit("ridge"))
    predictions = (
        forecast_days(with_price_features(inputs), [day], settings)
        .join(
            sparse_forecasts.select(
                *join_keys, F.struct(*value_cols, "model").alias("sparse")
            ),
            join_keys,
            "left",
        )
        .withColumns(coalesced_cols)
        .drop("sparse")
    )
    forecast_store = ForecastStore(Warehouse(spark, warehouse), as_of, retention_days)
    return _publish_forecast(
        forecast_store,
        _with_run_metadata(predictions, "sparse", day, as_of),
        "sparse",
        day,
        settings,
        more=["model"],
    )


def price_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
    days: int = 14,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Refit the ridge model for each of the last `days` market days up to `as_of`; publish daily and overall errors."""
    if days < 1:
        raise ValueError("a backtest needs at least one day")
    tomorrow = market_day(as_of) + DAY
    lead_in_days = max(days, WARMUP_DAYS)
    inputs = price_forecast_inputs(
        spark,
        data_dir,
        target_day=tomorrow,
        settings=settings,
        lead_in_days=lead_in_days,
    )
    target_days = [tomorrow - offset * DAY for offset in range(1, days + 1)]
    forecasts = forecast_days(with_price_features(inputs), target_days, settings)
    predictions = materialize(
        _with_run_metadata(forecasts, "backtest", tomorrow, as_of)
    )

    metrics = compute_backtest_metrics(predictions)
    runs = _runs(
        predictions,
        "backtest",
        tomorrow,
        settings,
        F.isnotnull("forecast") & F.isnotnull("price"),
    )
    forecast_store = ForecastStore(Warehouse(spark, warehouse), as_of, retention_days)
    forecast_store.publish(
        runs, {"metrics": _with_run_metadata(metrics, "backtest", tomorrow, as_of)}
    )
    return metrics


def forecast_run_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: datetime = AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Merge logged runs into the forecast store, supersede earlier runs and expire those past the retention period.

    Returns the remaining runs, with `served_points` set for those currently being served.
    """
    logged_runs = materialize(
        run_logs.forecast_runs(Sources(spark, data_dir).landed("forecast_runs"))
    )
    forecast_store = ForecastStore(Warehouse(spark, warehouse), as_of, retention_days)
    forecast_store.adopt(
        logged_runs.select(*RUN_COLUMNS),
        {"imported_points": logged_runs.select(*_RUN_KEY, "points")},
    )
    served_points = forecast_store.served("imported_points").select(
        "run_id", F.col("points").alias("served_points")
    )
    return (
        forecast_store.runs().select(*RUN_COLUMNS).join(served_points, "run_id", "left")
    )
