"""Ranking, deduplication and row numbering by key.

Spark applies a small rank limit both before and after the shuffle, so each task shuffles only
its top few rows per key, even for heavily skewed keys.
"""

from collections.abc import Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName
from gridframe.functions.times import DAY, SECOND, period_number, period_of_day
from gridframe.operators.joins import Lookup
from gridframe.operators.sequences import (
    preceding_sum,
    time_bucket_id,
    with_running_aggregates,
)
from gridframe.session import estimate_size_bytes, materialize

# Inputs up to this row count or file size in bytes are small enough for a single task to read and sort.
SMALL_ROWS, SMALL_BYTES = 1_000_000, 2**22
ROWS_PER_TASK = 500_000
# Tasks may grow to this many rows if that keeps the shuffle within the bypass merge threshold.
MAX_ROWS_PER_TASK = 1_000_000


def top_k(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    k: int,
    keys: Sequence[ColumnOrName] = (),
    name: str = "position",
) -> DataFrame:
    """Return the first `k` rows sorted by `order`, per key or overall, with 1-based row numbers."""
    if not keys:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).where(F.col(name) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key when sorted by `order`."""
    return top_k(df, order, 1, keys, name="_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order` values. Nulls rank lowest."""
    return first_per_key(df, keys, [F.desc_nulls_last(column) for column in order])


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count from a row count. Spark uses compressed bytes, a poor proxy for time series rows."""
    # Up to this many partitions, Spark writes shuffle output without buffering rows in memory.
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    max_partitions = max(
        bypass_threshold, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    min_partitions = max(
        ceil(rows / MAX_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(min(ceil(rows / ROWS_PER_TASK), max_partitions), min_partitions)


def latest_per_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate on `ts` and `keys` with `latest_per_key`, sizing partitions by row count.

    Time series compress so well that a task can read more rows than it can sort. Large tables are therefore first
    repartitioned by day and the `together` keys (default: all keys). Each day of a series stays contiguous and ordered,
    which improves compression in this and later shuffles and lets `summarize_daily` avoid a shuffle.
    """
    row_count = df.count() if estimate_size_bytes(df) > SMALL_BYTES else 0
    if row_count <= SMALL_ROWS:
        return latest_per_key(df, ["ts", *keys], order)

    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    day = period_number("ts", DAY)
    # A numeric sort prefix resolves almost all comparisons, so the sort rarely has to compare the keys.
    sort_prefix = F.shiftleft(
        F.xxhash64(day, *keys), (DAY // SECOND).bit_length()
    ) + period_of_day("ts", SECOND)
    partitioned_df = df.repartition(
        num_partitions, day, *(keys if together is None else together)
    ).withColumn("_day", day)
    return latest_per_key(
        partitioned_df.withColumn("_place", sort_prefix),
        ["_place", "ts", *keys, "_day"],
        order,
    ).drop("_place", "_day")


def mark_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Add `is_latest`, flagging the rows with the greatest `order` values per key among those matching `condition`."""
    sort_key = (
        F.struct(*order) if condition is None else F.when(condition, F.struct(*order))
    )
    latest_lookup = Lookup(
        df.groupBy(*keys).agg(F.max(sort_key).alias("_latest")), keys
    )
    is_latest = F.coalesce(sort_key == F.col("_latest"), F.lit(False))
    return (
        latest_lookup.join(df, spread_by=order)
        .withColumn("is_latest", is_latest)
        .drop("_latest")
    )


def nearest_in_time(
    df: DataFrame, keys: Sequence[str], target_time: datetime
) -> DataFrame:
    """Return the row whose `ts` is closest to `target_time` for each key, preferring the earlier row on a tie."""
    distance = F.abs(F.unix_micros("ts") - F.unix_micros(F.lit(target_time)))
    return first_per_key(df, keys, [distance, "ts"])


def latest_n_per_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the latest `n` rows by `ts` for each key. Use when `n` is too large for `top_k`. Reads `df` twice."""
    ranked_df = with_running_aggregates(
        df,
        keys,
        -F.unix_micros("ts"),
        -time_bucket_id(),
        _newer=preceding_sum(F.lit(1)),
    )
    return ranked_df.where(F.col("_newer") < n).drop("_newer")


def add_row_numbers(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add 1-based row numbers per key, sorted by `order`, using a distributed sort rather than one task per key."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    id_cols = {
        "_place": F.monotonically_increasing_id(),
        "_range": F.spark_partition_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    ranked_df = with_running_aggregates(
        indexed_df, keys, "_place", F.col("_range"), _ahead=preceding_sum(F.lit(1))
    )
    return ranked_df.withColumn(name, (F.col("_ahead") + 1).cast("int")).drop(
        "_place", "_range", "_ahead"
    )
