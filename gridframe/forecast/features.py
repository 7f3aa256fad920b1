"""Feature engineering for the price models, based on the time grid from `build_forecast_inputs`.

The grid has 96 rows per area and day for a fixed number of days, regardless of input volume. Windows partitioned
by area are therefore bounded, and they all share a single shuffle.
"""

from collections.abc import Sequence
from math import tau

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.forecast.inputs import MARKET_INPUTS, WEATHER_INPUTS
from gridframe.forecast.settings import SLOTS_PER_DAY
from gridframe.functions.columns import record, explode_structs
from gridframe.functions.market import SLOT
from gridframe.functions.numbers import row_mean
from gridframe.functions.times import local_date, period_of_day, to_local_time
from gridframe.operators.aggregates import summarize

LAG_DAYS = {"lag_1d": 1, "lag_2d": 2, "lag_7d": 7}
CALENDAR_FEATURES = ("hour_sin", "hour_cos", "dow_sin", "dow_cos", "is_weekend")
FEATURES = (
    *MARKET_INPUTS[1:],
    *WEATHER_INPUTS,
    *LAG_DAYS,
    "lag_mean",
    "lag_spread",
    *CALENDAR_FEATURES,
)

# The spring DST transition leaves a gap of this many slots in a day.
MAX_INTERPOLATED_SLOTS = 4


def with_price_features(inputs: DataFrame) -> DataFrame:
    """Add price lags in elapsed time and cyclical encodings of the local time of day and weekday."""
    area_window = Window.partitionBy("area").orderBy("ts")
    lags = {
        name: F.lag("price", days * SLOTS_PER_DAY).over(area_window)
        for name, days in LAG_DAYS.items()
    }
    weekday = F.weekday(local_date("ts"))
    day_angle = tau * period_of_day(to_local_time("ts"), SLOT) / SLOTS_PER_DAY
    week_angle = tau * weekday / 7
    return inputs.withColumns(lags).withColumns(
        {
            "lag_mean": row_mean(*LAG_DAYS),
            "lag_spread": F.col("lag_1d") - F.col("lag_7d"),
            "hour_sin": F.sin(day_angle),
            "hour_cos": F.cos(day_angle),
            "dow_sin": F.sin(week_angle),
            "dow_cos": F.cos(week_angle),
            "is_weekend": (weekday >= 5).cast("double"),
        }
    )


def _interpolate_gaps(vector: Column) -> Column:
    """Linearly interpolate the first `MAX_INTERPOLATED_SLOTS` slots of each interior gap in a daily vector."""
    non_null_slots = F.array_compact(
        F.transform(vector, lambda value, slot: F.when(value.isNotNull(), slot))
    )

    def interpolate_slot(value: Column, slot: Column) -> Column:
        candidates = [
            F.when(F.get(vector, slot - lag).isNotNull(), slot - lag)
            for lag in range(1, MAX_INTERPOLATED_SLOTS + 1)
        ]
        before = F.coalesce(*candidates)
        after = F.array_min(F.filter(non_null_slots, lambda index: index > slot))
        left = F.get(vector, before)
        right = F.get(vector, after)
        return F.coalesce(
            value,
            F.when(
                left.isNotNull(),
                left + (right - left) * (slot - before) / (after - before),
            ),
        )

    return F.transform(vector, interpolate_slot)


def _interpolate_with_fallback(day: Column, fallback: Column) -> Column:
    """Interpolate a daily vector and fill the remaining nulls from `fallback`.

    Most days are either complete or empty, and skip the interpolation.
    """
    filled = F.zip_with(
        _interpolate_gaps(day.vector),
        fallback,
        lambda value, default: F.coalesce(value, default),
    )
    return (
        F.when(day.known == SLOTS_PER_DAY, day.vector)
        .when(day.known == 0, fallback)
        .otherwise(filled)
    )


def _null_day_vector() -> Column:
    return F.array_repeat(F.lit(None).cast("double"), SLOTS_PER_DAY)


def _ffill_bfill_days(days: Column) -> Column:
    """Interpolate each daily vector, then forward-fill and backward-fill the remaining nulls across days."""

    def append_filled_day(acc: Column, day: Column) -> Column:
        return F.concat(
            acc, F.array(_interpolate_with_fallback(day, F.element_at(acc, -1)))
        )

    first_values = F.aggregate(
        F.reverse(days),
        _null_day_vector(),
        lambda acc, day: _interpolate_with_fallback(day, acc),
    )
    return F.slice(
        F.aggregate(days, F.array(first_values), append_filled_day), 2, F.size(days)
    )


def build_daily_feature_matrix(
    inputs: DataFrame, features: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Build one vector of 96 `slot_values`, indexed by local time, per area, `feature` and `local_day`.

    The repeated DST hour is averaged, and the first slots of each intraday gap are interpolated. Remaining nulls
    are forward-filled, then backward-filled, from the same slot on other days, except in `labels`.
    All-null vectors are dropped.
    """
    columns = [*features, *labels]
    time_keys = [
        local_date("ts").alias("local_day"),
        period_of_day(to_local_time("ts"), SLOT).alias("slot"),
    ]
    means = summarize(
        inputs, ["area", *time_keys], **{name: F.avg(name) for name in columns}
    )
    days = summarize(
        means,
        ["area", "local_day"],
        by_slot=F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("slot", F.struct(*columns))))
        ),
        known=record(**{name: F.count(name) for name in columns}),
    )
    padded = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)),
        lambda slot: F.col("by_slot")[slot],
    )
    slots = F.when(
        F.size("by_slot") == SLOTS_PER_DAY, F.map_values("by_slot")
    ).otherwise(padded)
    vectors = [
        record(feature=F.lit(name), known=f"known.{name}", vector=f"slots.{name}")
        for name in columns
    ]
    series = summarize(
        days.withColumn("slots", slots).select(
            "area", "local_day", explode_structs(*vectors)
        ),
        ["area", "feature"],
        days=F.sort_array(F.collect_list(F.struct("local_day", "known", "vector"))),
    )

    interpolated = F.transform(
        "days", lambda day: _interpolate_with_fallback(day, _null_day_vector())
    )
    imputed = F.when(F.col("feature").isin(*labels), interpolated).otherwise(
        _ffill_bfill_days(F.col("days"))
    )
    per_day = F.arrays_zip(
        F.col("days.local_day").alias("local_day"), imputed.alias("slot_values")
    )
    return series.select("area", "feature", F.inline(per_day)).where(
        F.array_max("slot_values").isNotNull()
    )
