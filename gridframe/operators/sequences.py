"""Window operations that scale to series of any length.

A window over a whole series would run in a single task. These operators split each series into buckets (`_tile`),
process each bucket independently, and propagate only one summary row per bucket across the series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName, as_column, record
from gridframe.functions.numbers import floor_div, or_zero
from gridframe.functions.times import DAY, HOUR, SECOND, micros, period_number
from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import null_safe_join
from gridframe.session import materialize

TIME_BUCKET_DURATION = 16 * DAY
SLOTS_PER_BUCKET = 4096
BOUND_SALTS = 256


def time_bucket_id(ts: ColumnOrName = "ts") -> Column:
    """Return the ID of the time bucket containing `ts`."""
    return period_number(ts, TIME_BUCKET_DURATION)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, where `merge` combines two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: ColumnOrName, partition_cols: Sequence[ColumnOrName], order: Column
    ) -> Column:
        """Aggregate `value` over the preceding rows of the partition, or the following rows if `looks_ahead`."""
        window = Window.partitionBy(*partition_cols).orderBy(
            order.desc() if self.looks_ahead else order
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum over the preceding rows; null if there are no values."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def preceding_sum(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum over the preceding rows; 0 if there are none."""
    return RunningAggregate(
        as_column(value), F.sum, lambda left, right: or_zero(left) + or_zero(right)
    )


def following_min(value: ColumnOrName) -> RunningAggregate:
    """Build a running minimum over the following rows; null if there are no values."""
    return RunningAggregate(as_column(value), F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    bucket_id: Column | None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows, sorted by `order`.

    `bucket_id` must be non-decreasing in `order`. Pass None only for groups that are guaranteed to be small, such
    as the lines of one file. Bucketing reads `df` twice, so materialize it first if it is expensive to compute.
    """
    order = as_column(order)
    if bucket_id is None:
        return df.withColumns(
            {name: spec.over(spec.value, keys, order) for name, spec in columns.items()}
        )

    bucket_aggs = {name: spec.aggregate(spec.value) for name, spec in columns.items()}
    context_expr = record(
        **{
            name: spec.over(name, keys, F.col("_number"))
            for name, spec in columns.items()
        }
    )
    merged_cols = {
        name: spec.merge(
            spec.over(spec.value, ["_tile"], order), F.col("_beyond")[name]
        )
        for name, spec in columns.items()
    }
    return (
        _with_bucket_context(df, keys, bucket_id, bucket_aggs, context_expr)
        .withColumns(merged_cols)
        .drop("_tile", "_beyond")
    )


def _with_bucket_context(
    df: DataFrame,
    keys: Sequence[str],
    bucket_id: Column,
    bucket_aggs: Mapping[str, Column],
    context_expr: Column,
    tasks: int | None = None,
) -> DataFrame:
    """Add the bucket key as `_tile` and `context_expr`, a window over `bucket_aggs` by `_number`, as `_beyond`."""
    bucket_key = F.struct(bucket_id.alias("_number"), *keys)
    buckets_df = summarize(
        df.withColumn("_tile", bucket_key), ["_tile"], **bucket_aggs
    ).select("*", "_tile.*")
    context_df = buckets_df.select("_tile", context_expr.alias("_beyond"))
    if tasks:
        df = df.repartition(tasks, bucket_key)
        context_df = context_df.hint("shuffle_hash")
    return df.withColumn("_tile", bucket_key).join(context_df, "_tile")


def known(order: ColumnOrName, value: ColumnOrName) -> Column:
    """Return a (`place`, `value`) struct that sorts by `order`, or null if `value` is null."""
    return F.when(F.isnotnull(value), record(place=order, value=value))


def previous_known(name: str) -> Column:
    """Return a window function for the previous non-null value of a column."""
    return F.expr(f"lag(`{name}`) IGNORE NULLS")


def next_known(name: str) -> Column:
    """Return a window function for the next non-null value of a column. Runs in linear time without a second sort."""
    return F.expr(f"lead(`{name}`) IGNORE NULLS")


def forward_backward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket_id: Column | None,
    columns: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Forward-fill nulls in `columns` within each key, then backward-fill any leading nulls.

    `tasks` sets the partition count, for when sizing by compressed bytes would give a task more rows than it can sort.
    """
    if bucket_id is None:
        ordered_window = Window.partitionBy(*keys).orderBy(order)
        fill_values = {
            name: [
                func(name).over(ordered_window) for func in (previous_known, next_known)
            ]
            for name in columns
        }
        return df.withColumns(
            {name: F.coalesce(name, *fill_values[name]) for name in columns}
        )

    # Only leading nulls need a backward fill, and they all take the key's first non-null value.
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_tile")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_aggs = {}
    fallback_cols = {}
    filled_cols = {}
    for name in columns:
        first_col = f"_first_{name}"
        last_col = f"_last_{name}"
        bucket_aggs |= {
            first_col: F.min(known(order, name)),
            last_col: F.max(known(order, name)),
        }
        fallback_cols[name] = F.coalesce(
            F.max(last_col).over(preceding_window), F.min(first_col).over(key_window)
        ).value
        filled_cols[name] = F.coalesce(
            F.last(name, ignorenulls=True).over(running_window), F.col("_beyond")[name]
        )
    bucketed_df = _with_bucket_context(
        df, keys, bucket_id, bucket_aggs, record(**fallback_cols), tasks
    )
    return bucketed_df.withColumns(filled_cols).drop("_tile", "_beyond")


def infer_resolution(
    df: DataFrame, keys: Sequence[str], time_col: str = "ts", tasks: int | None = None
) -> DataFrame:
    """Infer each key's sampling interval, returning `source_rows`, `first_ts`, `last_ts` and `step_seconds`.

    The step is the exact median delta between consecutive distinct timestamps, rounded half-even to whole seconds
    and at least 1; null with fewer than two timestamps. Only histograms of the deltas are merged across buckets.

    Regular timestamps compress so well that Spark would put too many in one task. `tasks` sets the partition count.
    """
    partitioned_df = (
        df.repartition(tasks, time_bucket_id(time_col), *keys) if tasks else df
    )
    return merge_histograms(
        step_histograms(partitioned_df, keys, time_bucket_id(time_col), time_col), keys
    )


def step_histograms(
    df: DataFrame, keys: Sequence[str], bucket_id: Column, time_col: str = "ts"
) -> DataFrame:
    """Return the row count and time range per key, bucket and time delta. `bucket_id` must not decrease over time."""
    ts_micros = F.col("_micros")
    bucket_window = Window.partitionBy("_tile", *keys).orderBy(ts_micros)
    return (
        df.select(
            *keys, bucket_id.alias("_tile"), F.unix_micros(time_col).alias("_micros")
        )
        .withColumn("_distance", ts_micros - F.lag(ts_micros).over(bucket_window))
        .groupBy("_tile", *keys, "_distance")
        .agg(
            F.count("*").alias("_rows"),
            F.min(ts_micros).alias("_first"),
            F.max(ts_micros).alias("_last"),
        )
    )


def merge_histograms(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the per-bucket output of `step_histograms` into the result described in `infer_resolution`."""
    # Only the first row of each bucket has no delta yet, because its predecessor is in an earlier bucket.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_tile")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    delta = F.coalesce(
        "_distance", F.col("_first") - F.max("_last").over(preceding_window)
    )
    median_seconds = F.bround(
        F.percentile(F.nullifzero("_distance"), 0.5, F.col("_rows")) / micros(SECOND)
    ).cast("long")
    return (
        histogram_df.withColumn("_distance", delta)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("source_rows"),
            F.timestamp_micros(F.min("_first")).alias("first_ts"),
            F.timestamp_micros(F.max("_last")).alias("last_ts"),
            F.when(median_seconds < 1, 1)
            .otherwise(median_seconds)
            .alias("step_seconds"),
        )
    )


def episodes(
    df: DataFrame,
    keys: Sequence[str],
    slot: ColumnOrName,
    tile_slots: int = SLOTS_PER_BUCKET,
    **totals: Column,
) -> DataFrame:
    """Find the maximal runs of consecutive integer slots for each key (gaps and islands).

    Returns `first_slot`, `last_slot`, `slots` and the sum of each of `totals`. Filter `df` to the slots of
    interest first; a missing slot ends a run.
    """
    slot = as_column(slot)
    sums = [F.sum(name).alias(name) for name in totals]
    bucketed_df = df.withColumns(
        {"_slot": slot, "_tile": floor_div(slot, tile_slots), **totals}
    )
    bucket_window = Window.partitionBy("_tile", *keys).orderBy("_slot")
    partial_runs_df = (
        bucketed_df.withColumn(
            "_piece", F.col("_slot") - F.row_number().over(bucket_window)
        )
        .groupBy("_tile", *keys, "_piece")
        .agg(
            F.min("_slot").alias("first_slot"),
            F.max("_slot").alias("last_slot"),
            F.count("*").alias("slots"),
            *sums,
        )
    )
    # Merge boundary runs (at most two per bucket) in one partition per key. Interior runs stay partitioned by bucket.
    first = F.col("first_slot")
    last = F.col("last_slot")
    is_interior = (first % tile_slots != 0) & ((last + 1) % tile_slots != 0)
    merge_window = Window.partitionBy("_lane", *keys).orderBy(first)
    return (
        partial_runs_df.withColumn("_lane", F.when(is_interior, F.col("_tile")))
        .withColumn("_run", last - F.sum("slots").over(merge_window))
        .groupBy("_lane", *keys, "_run")
        .agg(
            F.min(first).alias("first_slot"),
            F.max(last).alias("last_slot"),
            F.sum("slots").alias("slots"),
            *sums,
        )
        .drop("_lane", "_run")
    )


def add_delivery_end(
    df: DataFrame, keys: Sequence[str], default_duration: timedelta = HOUR
) -> DataFrame:
    """Derive `delivery_end` from the `delivery_start` timestamps of each response, identified by `keys`.

    Each interval ends at the start of the next, so it spans any gaps. The last interval uses the median duration
    of the others, or `default_duration` if it is the only one.
    """
    start = F.unix_micros("delivery_start")
    response_window = Window.partitionBy(*keys)
    durations_df = df.withColumn(
        "_length", F.lead(start).over(response_window.orderBy("delivery_start")) - start
    )
    duration = F.coalesce(
        "_length",
        F.median("_length").over(response_window).cast("long"),
        F.lit(micros(default_duration)),
    )
    return durations_df.withColumn(
        "delivery_end", F.timestamp_micros(start + duration)
    ).drop("_length")


def count_points_within(
    intervals_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    name: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add each interval's count of points with the same key and `start <= ts < end`, dropping intervals with none.

    The count is the difference of a running count at the two bounds, which avoids a range join and makes the cost
    independent of interval length. It is computed from the bounds alone, so the other interval columns go through
    only one join. All joins are salted; `spread_by` should vary among intervals with the same key and bounds.
    """
    salt = F.pmod(F.hash(start, end, *spread_by), F.lit(BOUND_SALTS))
    intervals_df = intervals_df.where(F.col(start) < F.col(end)).withColumn(
        "_salt", salt
    )
    join_keys = [*keys, start, end, "_salt"]
    ranges_df = materialize(intervals_df.select(*join_keys).distinct())
    bounds_df = ranges_df.select(
        *keys,
        F.explode(F.array(start, end)).alias("ts"),
        "_salt",
        F.lit(0).alias("points"),
    )
    # Give points the highest salt so they sort after any bounds with the same timestamp.
    events_df = bounds_df.union(
        points_df.select(*keys, "ts", F.lit(BOUND_SALTS), F.lit(1))
    )
    events_df = materialize(
        events_df.groupBy(*keys, "ts", "_salt").agg(F.sum("points").alias("points"))
    )
    running_counts_df = with_running_aggregates(
        events_df,
        keys,
        F.struct("ts", "_salt"),
        time_bucket_id(),
        before=preceding_sum("points"),
    )
    for bound in (start, end):
        bound_counts_df = running_counts_df.select(
            *keys,
            "_salt",
            F.col("ts").alias(bound),
            F.col("before").alias(f"_before_{bound}"),
        )
        ranges_df = null_safe_join(ranges_df, bound_counts_df, [*keys, bound, "_salt"])
    counts_df = ranges_df.select(
        *join_keys, (F.col(f"_before_{end}") - F.col(f"_before_{start}")).alias(name)
    )
    return null_safe_join(
        intervals_df, counts_df.where(F.col(name) > 0), join_keys
    ).drop("_salt")
