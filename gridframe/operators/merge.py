"""Operators for merging an incoming batch into an existing table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.functions.columns import ColumnOrName, as_column
from gridframe.functions.numbers import floor_div, or_zero
from gridframe.functions.times import (
    DAY,
    MICROSECOND,
    floor_time,
    from_micros,
    micros,
    shift_time,
)
from gridframe.kernels.sweep import sweep_days
from gridframe.operators.joins import Lookup, null_safe_join, explode_time_spine
from gridframe.operators.ranking import latest_per_key
from gridframe.operators.reshape import union_all

IS_NEW = "_is_new"

# The sweep works in microseconds and represents null timestamps with a sentinel: a midnight about 270,000 years ago.
_SEGMENT_SCHEMA = "scope string, _day long, _from long, _until long, _replaced_by long, _width long, _cell long"
_NULL_TIME_SENTINEL = -100_000_000 * micros(DAY)


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    update: Sequence[str] | None = None,
    newer_by: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert a batch with one row per key into the stored rows. New columns are null in existing rows.

    By default the batch row replaces the stored row, even if it is older. With `update`, a key conflict updates
    only those columns, so an empty list ignores conflicts. With `newer_by`, the row with the greatest values in those
    columns is kept, which makes the result independent of batch order; only this mode allows duplicate keys.
    """
    if newer_by is not None:
        if update is not None:
            raise ValueError("choose either `update` or `newer_by`")
        return latest_per_key(union_all([stored, batch]), keys, newer_by)
    if update is None:
        return union_all(
            [null_safe_join(stored, batch.select(*keys), keys, "left_anti"), batch]
        )

    inserts_df = null_safe_join(batch, stored.select(*keys), keys, "left_anti")
    if update:
        joined_df = null_safe_join(
            stored, batch.select(*keys, F.struct(*update).alias("_new")), keys, "left"
        )
        updated_cols = {
            name: F.when(F.isnull("_new"), F.col(name)).otherwise(F.col("_new")[name])
            for name in update
        }
        stored = joined_df.withColumns(updated_cols).drop("_new")
    return union_all([stored, inserts_df])


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two keyed tables; `IS_NEW` flags `after_df` rows. Maps are unsupported."""
    union_df = union_all(
        df.withColumn(IS_NEW, F.lit(is_new))
        for df, is_new in ((before_df, False), (after_df, True))
    )
    flags_df = union_df.groupBy(*union_df.drop(IS_NEW).columns).agg(
        F.min(IS_NEW).alias(IS_NEW), F.max(IS_NEW).alias("_in_after")
    )
    return flags_df.where(F.col(IS_NEW) == F.col("_in_after")).drop("_in_after")


def collect_timestamps(
    df: DataFrame, *aggregates: Column
) -> tuple[datetime | None, ...]:
    """Collect table-wide timestamp aggregates as UTC datetimes, so that filters using them can be pushed down."""
    return tuple(map(from_micros, df.agg(*map(F.unix_micros, aggregates)).first()))


@dataclass(frozen=True)
class HighWaterMarks:
    """A table's latest publication time and latest period; None if the table has no such value."""

    updated_at: datetime | None
    ts: datetime | None

    @classmethod
    def of(cls, stored: DataFrame) -> "HighWaterMarks":
        """Compute both watermarks in a single pass."""
        return cls(*collect_timestamps(stored, F.max("updated_at"), F.max("ts")))

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return rows published after the watermark, with `action` set to `insert` for new periods, else `upsert`."""
        action = F.when(is_after_watermark("ts", self.ts), "insert").otherwise("upsert")
        return batch.where(
            is_after_watermark("updated_at", self.updated_at)
        ).withColumn("action", action)

    def history(self, batch: DataFrame) -> DataFrame:
        """Return rows that can be backfilled without advancing the watermark, so later runs do not miss changes."""
        return (
            batch
            if self.updated_at is None
            else batch.where(F.col("updated_at") <= self.updated_at)
        )


def is_after_watermark(time_col: str, watermark: datetime | None) -> Column:
    """Check whether `time_col` is after the watermark; always true if there is no watermark."""
    return F.lit(True) if watermark is None else F.col(time_col) > watermark


def incremental_start_time(
    latest: ColumnOrName, overlap: timedelta, earliest: datetime
) -> Column:
    """Return the start of the next incremental read: `latest` minus `overlap`, but no earlier than `earliest`."""
    return F.greatest(shift_time(latest, -overlap), F.lit(earliest))


def _disjoint_segments(ranges_df: DataFrame) -> DataFrame:
    """Split each scope's day wherever the latest covering file changes, in one sweep over its sorted ranges.

    Ranges with null timestamps collapse into one segment with null bounds.
    """
    sentinels = {
        "_day": _NULL_TIME_SENTINEL,
        "_from": _NULL_TIME_SENTINEL,
        "_until": _NULL_TIME_SENTINEL + 1,
    }
    ranges_df = ranges_df.withColumns(
        {
            name: F.coalesce(F.unix_micros(name), F.lit(value))
            for name, value in sentinels.items()
        }
    )
    # Overlapping requests are mostly duplicates once split by day, so keep only the latest file for each range.
    deduped_df = ranges_df.groupBy("scope", "_day", "_from", "_until").agg(
        F.max("file_id")
    )
    sorted_df = deduped_df.repartition("scope", "_day").sortWithinPartitions(
        "scope", "_day", "_from"
    )
    segments_df = sorted_df.mapInArrow(
        partial(sweep_days, to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))),
        _SEGMENT_SCHEMA,
    )
    has_timestamp = F.col("_day") != _NULL_TIME_SENTINEL
    return segments_df.withColumns(
        {name: F.when(has_timestamp, F.timestamp_micros(name)) for name in sentinels}
    )


class RequestWindows:
    """The time ranges requested by downloads, where each download overwrites earlier data in its range.

    Applying thousands of files sequentially is equivalent to a single rule: a row is superseded if a later file
    in the same scope covers its timestamp. This is evaluated by splitting the ranges into disjoint `segments` and
    joining to them. The segments are a `Lookup`, which avoids skew from a scope's busiest day or null timestamps.
    They are keyed by time cell, so a row is compared with a few dozen segments at most, however many its day has.

    `downloads_df` has `file_id`, `scope` and the half-open range `start` to `end`, which is empty if a bound is
    null. With `clear_untimed`, every download also replaces the rows in its scope that have a null timestamp.
    """

    def __init__(self, downloads_df: DataFrame, clear_untimed: bool = False):
        self.file_ids = downloads_df.select("file_id")
        days_df = explode_time_spine(
            downloads_df,
            floor_time("start", DAY),
            shift_time("end", -MICROSECOND),
            DAY,
            name="_day",
        )
        ranges_df = days_df.withColumns(
            {
                "_from": F.greatest("start", "_day"),
                "_until": F.least("end", shift_time("_day", DAY)),
            }
        )
        if clear_untimed:
            ranges_df = union_all([ranges_df, downloads_df])
        keys = ["scope", "_day", "_width", "_cell"]
        self.segments = Lookup(
            _disjoint_segments(ranges_df), keys, widths=F.collect_set("_width")
        )

    def days(self, name: str) -> DataFrame:
        """Return the start of each affected day, including null if rows without a timestamp are replaced."""
        return self.segments.rows.select(F.col("_day").alias(name))

    def match(
        self, df: DataFrame, ts: ColumnOrName, how: str, also: Column | bool = True
    ) -> DataFrame:
        """Return superseded rows that satisfy `also` if `how` is "left_semi", or all other rows if "left_anti"."""
        ts, day = as_column(ts), floor_time(ts, DAY)
        in_segment = ts.isNull() | ((ts >= F.col("_from")) & (ts < F.col("_until")))
        is_superseded = in_segment & (F.col("_replaced_by") > F.col("file_id")) & also
        time_of_day = or_zero(F.unix_micros(ts) - F.unix_micros(day))

        def join_segments(input_df: DataFrame, width: int) -> DataFrame:
            cell_keys = {
                "_day": day,
                "_width": F.lit(width),
                "_cell": floor_div(time_of_day, width),
            }
            return self.segments.join(
                input_df.withColumns(cell_keys),
                how,
                spread_by=["file_id"],
                also=is_superseded,
            ).drop(*cell_keys)

        widths = self.segments.totals["widths"] or [micros(DAY)]
        return (
            reduce(join_segments, widths, df)
            if how == "left_anti"
            else union_all(join_segments(df, width) for width in widths)
        )
