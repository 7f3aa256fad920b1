"""Ridge regression price model, fitted per area and target day in a single job.

Spark builds and partitions the training windows. Each window is limited to a few thousand rows, so each fit
is a small NumPy solve inside a task.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.forecast.features import FEATURES
from gridframe.forecast.settings import ForecastSettings
from gridframe.functions.times import DAY, EPOCH, day_start, micros
from gridframe.kernels.regression import RidgeConfig, TargetDay, ridge_forecasts
from gridframe.operators.aggregates import summarize

# Adjacent target days have mostly overlapping training windows, so batch this many to share one copy of the rows.
DAYS_PER_TASK = 14
METRICS = ("slots", "mae", "rmse", "bias")

_FORECAST_SCHEMA = """
    area string, target_date date, train_rows long, delivery_start timestamp, price double, forecast double"""


def _build_target_day(day: date, train_days: int) -> TargetDay:
    bounds = day_start(day) - train_days * DAY, day_start(day), day_start(day + DAY)
    return TargetDay(day, *(micros(bound - EPOCH) for bound in bounds))


def forecast_days(
    features: DataFrame, target_days: Sequence[date], settings: ForecastSettings
) -> DataFrame:
    """Forecast every slot per area and target day, training on the window before that day.

    Returns the `forecast`, its quantiles (forecast plus training residual quantiles), the actual `price` if known,
    and `train_rows`. An area and day with too few training rows yields one row with a null `delivery_start`.
    """
    config = RidgeConfig(
        FEATURES, settings.penalty, settings.min_train_rows, settings.quantiles
    )
    schema = StructType.fromDDL(
        ", ".join(
            [_FORECAST_SCHEMA, *(f"{name} double" for name in settings.quantiles)]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    targets = [
        _build_target_day(day, settings.train_days) for day in sorted(target_days)
    ]
    batches = [
        targets[start : start + DAYS_PER_TASK]
        for start in range(0, len(targets), DAYS_PER_TASK)
    ]
    ts = F.col("epoch_micros")
    batch_ids = [
        F.when((ts >= days[0].train_from) & (ts < days[-1].end), i)
        for i, days in enumerate(batches)
    ]

    def fit_batch(table):
        return pa.Table.from_pylist(
            ridge_forecasts(table, batches[table["batch"][0].as_py()], config),
            arrow_schema,
        )

    return (
        features.select(
            "area", F.unix_micros("ts").alias("epoch_micros"), "price", *FEATURES
        )
        .withColumn("batch", F.explode(F.array(*batch_ids)))
        .where(F.isnotnull("batch"))
        .groupBy("area", "batch")
        .applyInArrow(fit_batch, schema)
    )


def compute_forecast_metrics(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the slot count, MAE, RMSE and bias per group, over slots with both a forecast and an actual price."""
    error = F.col("forecast") - F.col("price")
    with_actuals = forecasts.where(error.isNotNull())
    return summarize(
        with_actuals,
        keys,
        slots=F.count("*"),
        mae=F.avg(F.abs(error)),
        rmse=F.sqrt(F.avg(error**2)),
        bias=F.avg(error),
    )


def compute_backtest_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per area and target day, plus each area's unweighted means with a null `target_date`."""
    daily = compute_forecast_metrics(forecasts, ["area", "target_date"])
    groups = daily.groupingSets(
        [["area", "target_date"], ["area"]], "area", "target_date"
    )
    return groups.agg(*[F.avg(name).alias(name) for name in METRICS])
