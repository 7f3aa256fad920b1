"""Joins for keyed time series. Join keys are compared with null-safe equality."""

from collections.abc import Mapping, Sequence
from copy import copy
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName, all_of
from gridframe.functions.times import (
    DAY,
    MICROSECOND,
    ceil_time,
    floor_time,
    micros,
    period_number,
    shift_time,
)
from gridframe.operators.aggregates import summarize
from gridframe.session import materialize

BROADCAST_LIMIT_SETTING = "spark.gridframe.lookup.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
LOOKUP_SALTS = 32
SPINE_CHUNK_SLOTS = 4096


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality and an optional extra condition, `also`."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = all_of(F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys)
    joined_df = left.join(
        right.withColumnsRenamed(right_keys),
        condition if also is None else condition & also,
        how,
    )
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in keys}
        )
    return joined_df.drop(*right_keys.values())


def align_series(
    spine_df: DataFrame,
    series_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each series to the spine. Keys must be non-null, which lets all joins share one partitioning."""
    return reduce(lambda acc, df: acc.join(df, list(keys), how), series_dfs, spine_df)


class Lookup:
    """A lookup table, such as one row per area or series, that is joined to a much larger fact table.

    Spark estimates an aggregate of a large table to be large too, so a plain join would shuffle the facts
    on a potentially skewed key. The lookup is therefore materialized and sized first. It is broadcast if it fits
    within `spark.gridframe.lookup.broadcastBytes`; otherwise the join is salted. Any aggregates passed by keyword
    are computed in the same pass as the size and stored in `totals`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], **aggregates: Column):
        self.rows = materialize(rows)
        self.keys = list(keys)
        limit_bytes = int(
            rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        size_bytes, *totals = self.rows.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*")))), *aggregates.values()
        ).first()
        self.fits_broadcast = (size_bytes or 0) <= limit_bytes
        self.totals = dict(zip(aggregates, totals))

    def with_columns(self, columns: Mapping[str, Column]) -> "Lookup":
        """Return a copy with the given fixed-width columns replaced, reusing the size estimate."""
        lookup = copy(self)
        lookup.rows = self.rows.withColumns(dict(columns))
        return lookup

    def keyed_by(self, key: str, columns: Sequence[str]) -> "Lookup":
        """Return a copy that selects `columns` and uses `key` as its join key."""
        lookup = copy(self)
        lookup.rows, lookup.keys = self.rows.select(key, *columns), [key]
        return lookup

    def join(
        self,
        fact_df: DataFrame,
        how: str = "inner",
        spread_by: Sequence[ColumnOrName] = ("ts",),
        also: Column | None = None,
    ) -> DataFrame:
        """Join `fact_df` (left side) to the lookup. `spread_by` determines the salt and should vary within a key."""
        if self.fits_broadcast:
            return null_safe_join(fact_df, F.broadcast(self.rows), self.keys, how, also)
        salted_df = fact_df.withColumn(
            "_salt", F.pmod(F.hash(*spread_by), F.lit(LOOKUP_SALTS))
        )
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALTS - 1)))
        )
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_salt"], how, also
        ).drop("_salt")


def coalesce_sources(
    sources: Mapping[str, DataFrame],
    key: str,
    precedence: Mapping[str, Sequence[str]],
    how: str = "left",
) -> DataFrame:
    """Join the sources on `key` and take the first non-null value of each attribute.

    Each source must have at most one row per key, and the first is the left side of the joins. `precedence`
    maps each output column to its `source.column` candidates in priority order.
    """
    struct_dfs = [
        df.select(key, F.struct("*").alias(name)) for name, df in sources.items()
    ]
    coalesced_cols = [
        F.coalesce(*candidates).alias(name) for name, candidates in precedence.items()
    ]
    return align_series(struct_dfs[0], struct_dfs[1:], [key], how).select(
        key, *coalesced_cols
    )


def explode_time_spine(
    df: DataFrame,
    first: ColumnOrName,
    last: ColumnOrName,
    step: timedelta,
    name: str = "ts",
) -> DataFrame:
    """Explode each row into one row per `step` from `first` to `last` inclusive, dropping rows with an empty range.

    Timestamps are generated in chunks to avoid building one large array for a long range.
    """
    first = F.unix_micros(first)
    last = F.unix_micros(last)
    step_micros = micros(step)
    chunk_starts = F.when(
        first <= last, F.sequence(first, last, F.lit(step_micros * SPINE_CHUNK_SLOTS))
    )
    chunk_end = F.least(last, F.col("_chunk") + step_micros * (SPINE_CHUNK_SLOTS - 1))
    return (
        df.withColumn("_chunk", F.explode(chunk_starts))
        .withColumn(
            "_tick", F.explode(F.sequence("_chunk", chunk_end, F.lit(step_micros)))
        )
        .withColumn(name, F.timestamp_micros("_tick"))
        .drop("_chunk", "_tick")
    )


def explode_overlapping_periods(
    intervals_df: DataFrame,
    start: str,
    end: str,
    first: Column,
    last: Column,
    step: timedelta,
    name: str = "ts",
) -> DataFrame:
    """Explode each half-open interval into one row per overlapping period that starts between `first` and `last`.

    A null bound is unbounded, and an empty or reversed interval produces no rows. Intervals are clipped to the
    requested range first, so a multi-year interval costs no more than one that just spans the range.
    """
    valid_df = intervals_df.where(F.coalesce(F.col(start) < F.col(end), F.lit(True)))
    clipped_start = F.greatest(floor_time(start, step), first)
    clipped_end = F.least(shift_time(end, -MICROSECOND), last)
    return explode_time_spine(valid_df, clipped_start, clipped_end, step, name)


def asof_align(
    df: DataFrame,
    keys: Sequence[str],
    step: timedelta,
    tolerance: timedelta,
    end: datetime,
    leading: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Align values to a gap-free, epoch-aligned grid up to `end` (exclusive) using backward as-of matching.

    Each column other than the keys and `ts` independently takes its latest non-null value at the slot or at most
    `tolerance` before it. A key's grid starts at its first row, or at the first non-null value of column `leading`.
    Rows are pre-aggregated to one per slot before the shuffle by key, so the time range bounds the rows per key.

    Spark sizes partitions by compressed bytes, which can put too many keys in one. `tasks` sets the partition count.
    """

    def maybe_repartition(
        input_df: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        return (
            input_df.repartition(tasks, *partition_cols)
            if tasks and partition_cols
            else input_df
        )

    value_cols = [name for name in df.columns if name not in (*keys, "ts")]
    latest_aggs = {}
    for name in value_cols:
        observed_micros = F.when(F.isnotnull(name), F.unix_micros("ts"))
        latest_aggs |= {
            name: F.max_by(name, observed_micros),
            f"_seen_{name}": F.max(observed_micros),
        }
    bucketed_df = df.withColumn("_slot", ceil_time("ts", step)).withColumn(
        "_day", period_number("_slot", DAY)
    )
    slots_df = summarize(
        maybe_repartition(bucketed_df, *keys, "_day"),
        [*keys, "_day", "_slot"],
        **latest_aggs,
    )
    slots_df = maybe_repartition(slots_df.drop("_day"), *keys)

    key_window = Window.partitionBy(*keys).orderBy("_slot")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in latest_aggs
    }
    valid_until = shift_time(
        F.least(F.lead("_slot").over(key_window), F.lit(end)), -MICROSECOND
    )
    slots_df = slots_df.withColumns({**filled_cols, "_until": valid_until})
    if leading:
        slots_df = slots_df.where(F.isnotnull(leading))

    cutoff_micros = F.unix_micros("ts") - micros(tolerance)
    fresh_cols = [
        F.when(F.col(f"_seen_{name}") >= cutoff_micros, F.col(name)).alias(name)
        for name in value_cols
    ]
    return explode_time_spine(slots_df, "_slot", "_until", step).select(
        *keys, "ts", *fresh_cols
    )


def interval_join(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    time: str = "ts",
    start: str = "start",
    end: str = "end",
    bucket: timedelta = DAY,
    few_intervals: bool = False,
) -> DataFrame:
    """Join points to intervals on `keys` and `start <= time < end`; null bounds never match.

    Both sides are bucketed by time, which turns the range join into an equi-join and distributes even a single
    key over many tasks. With `few_intervals`, the bucketed intervals are materialized and sized first, then hash
    joined: the points are never sorted, and are not shuffled if the intervals are small enough to broadcast.
    """
    bucket_ids = F.sequence(
        period_number(start, bucket),
        period_number(shift_time(end, -MICROSECOND), bucket),
    )
    bucketed_intervals_df = intervals_df.withColumn(
        "_bucket", F.explode(F.when(F.col(start) < F.col(end), bucket_ids))
    )
    if few_intervals:
        lookup = Lookup(bucketed_intervals_df, [*keys, "_bucket"])
        bucketed_intervals_df = lookup.rows.hint(
            "broadcast" if lookup.fits_broadcast else "shuffle_hash"
        )
    in_interval = (F.col(time) >= F.col(start)) & (F.col(time) < F.col(end))
    bucketed_points_df = points_df.withColumn("_bucket", period_number(time, bucket))
    return null_safe_join(
        bucketed_points_df,
        bucketed_intervals_df,
        [*keys, "_bucket"],
        how,
        also=in_interval,
    ).drop("_bucket")
