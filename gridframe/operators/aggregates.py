"""Resampling and aggregation operators."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName, as_column, record, explode_structs
from gridframe.functions.numbers import band, or_zero
from gridframe.functions.times import DAY, HOUR, floor_time, micros, period_number


def summarize(
    df: DataFrame, keys: Sequence[ColumnOrName], /, **aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute the aggregates, using each keyword as the output column name."""
    return df.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def summarize_daily(
    df: DataFrame, keys: Sequence[ColumnOrName], /, **aggregates: Column
) -> DataFrame:
    """Aggregate groups whose `ts` values fall within one UTC day. Avoids a shuffle if partitioned by day and key."""
    return summarize(
        df, [*keys, period_number("ts", DAY).alias("_day")], **aggregates
    ).drop("_day")


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`; null if there are no non-null values."""
    return F.sum(F.when(condition, as_column(value)))


def sum_where_or_zero(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`; 0 if there are no non-null values."""
    return or_zero(sum_where(condition, value))


def mean_where(condition: Column, value: ColumnOrName) -> Column:
    """Average `value` over the rows matching `condition`; null if there are no non-null values."""
    return F.avg(F.when(condition, as_column(value)))


def weighted_mean(
    value: ColumnOrName, weight: ColumnOrName, skip_nulls: bool = False
) -> Column:
    """Compute `sum(value * weight) / sum(weight)`; null if the total weight is zero.

    Unless `skip_nulls` is set, rows with a null value still add to the total weight, biasing the mean towards zero.
    """
    value = as_column(value)
    weight = as_column(weight)
    total_weight = sum_where(value.isNotNull(), weight) if skip_nulls else F.sum(weight)
    return F.try_divide(F.sum(value * weight), total_weight)


def resample(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    step: timedelta,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate each key's rows into epoch-aligned periods, setting `ts` to the period start."""
    return summarize(df, [*keys, floor_time("ts", step).alias("ts")], **aggregates)


def category_totals(
    df: DataFrame, keys: Sequence[str], step: timedelta, /, **totals: Column
) -> DataFrame:
    """Compute category totals per source timestamp, then average them over each period.

    The order matters for power values: they are additive at the same timestamp, but not across time.
    """
    timestamp_totals_df = summarize(df, [*keys, "ts"], **totals)
    return resample(
        timestamp_totals_df, keys, step, **{name: F.avg(name) for name in totals}
    )


def aggregate_by_band(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    edges: Sequence[float],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Bin `value` by `edges` and aggregate per key and `band`. Bands are 1-based; null values get a null band."""
    return summarize(df, [*keys, band(value, edges).alias("band")], **aggregates)


def coverage_summary(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str = "ts",
    updated: str = "fetched_at",
) -> DataFrame:
    """Return `row_count`, `first_ts`, `last_ts` and `last_update` for each key."""
    return summarize(
        df,
        keys,
        row_count=F.count("*"),
        first_ts=F.min(time_col),
        last_ts=F.max(time_col),
        last_update=F.max(updated),
    )


def merge_coverage(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial `coverage_summary` results into one row per key."""
    min_max_aggs = {
        "first_ts": F.min("first_ts"),
        "last_ts": F.max("last_ts"),
        "last_update": F.max("last_update"),
    }
    return summarize(summaries_df, keys, row_count=F.sum("row_count"), **min_max_aggs)


def age_hours(ts: ColumnOrName, as_of: datetime) -> Column:
    """Return the fractional hours elapsed from `ts` to `as_of`."""
    return (F.unix_micros(F.lit(as_of)) - F.unix_micros(ts)) / micros(HOUR)


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, mean and max of `columns` in a single pass, returning one row per column."""
    stats = {
        name: record(
            variable=F.lit(name),
            observations=F.count(name),
            min_value=F.min(name),
            mean_value=F.avg(name),
            max_value=F.max(name),
        )
        for name in columns
    }
    return summarize(df, [], **stats).select(explode_structs(*map(F.col, columns)))
