"""Sparse autoregressive price model, with a separate LASSO fit for each local time slot of the target day."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.forecast.features import build_daily_feature_matrix
from gridframe.forecast.inputs import (
    MARKET_INPUTS,
    WEATHER_INPUTS,
    explode_delivery_slots,
)
from gridframe.forecast.settings import ForecastSettings
from gridframe.functions.market import SLOT
from gridframe.functions.times import day_start, period_of_day, to_local_time
from gridframe.kernels.regression import lasso_forecasts


def forecast_with_sparse_models(
    inputs: DataFrame, target_day: date, settings: ForecastSettings
) -> DataFrame:
    """Return the `forecast`, quantiles and `model` per `area` and `delivery_start`, for areas with enough history.

    The models select features from the daily vectors of past prices and of the target day's early auction, load,
    renewables and weather. Prices from the target day onward are masked first to prevent target leakage.
    """
    past_price = F.when(F.col("ts") < day_start(target_day), F.col("price"))
    masked = inputs.withColumns({"price": past_price, "label": past_price})
    vectors = build_daily_feature_matrix(
        masked, [*MARKET_INPUTS, *WEATHER_INPUTS], labels=["label"]
    )
    vectors = vectors.withColumn(
        "days_back", F.datediff(F.lit(target_day), "local_day")
    ).where(F.col("days_back") >= 0)
    model_args = (
        target_day.weekday(),
        settings.train_days,
        settings.min_slot_days,
        settings.quantile_percents,
    )
    schema = StructType.fromDDL(
        "area string, by_clock array<double>, offsets array<double>, converged boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_area(table):
        return pa.Table.from_pylist(lasso_forecasts(table, *model_args), arrow_schema)

    fitted = vectors.groupBy("area").applyInArrow(fit_area, schema)
    slots = explode_delivery_slots(fitted.withColumn("target_date", F.lit(target_day)))
    forecast = F.get("by_clock", period_of_day(to_local_time("delivery_start"), SLOT))
    quantiles = [
        (forecast + F.get("offsets", i)).alias(name)
        for i, name in enumerate(settings.quantiles)
    ]
    model = F.when(F.col("converged"), "sparse_autoregression").otherwise(
        "sparse_autoregression_unconverged"
    )
    return slots.select(
        "area",
        "delivery_start",
        forecast.alias("forecast"),
        *quantiles,
        model.alias("model")
    )
