"""Helpers to read source tables as streams and run streaming queries until all available input is processed."""

from collections.abc import Callable, Iterable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridframe.functions.times import DAY, period_number
from gridframe.operators.reshape import replace_nan_with_null
from gridframe.sources import paths
from gridframe.sources.tables import SCHEMAS, Sources
from gridframe.sources.warehouse import Warehouse

BATCH_BYTES_SETTING = "spark.gridframe.stream.batchBytes"
DEFAULT_BATCH_BYTES = 2**32
DEFAULT_NUM_BATCHES = 3


def _read_file_stream(
    spark: SparkSession,
    schema: str | StructType,
    pattern: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files with a byte limit per micro-batch. Each batch still includes at least one file."""
    limit = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    reader = spark.readStream.options(
        maxBytesPerTrigger=min(limit, max_bytes or limit), recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(pattern)


def stream_deliveries(
    sources: Sources,
    store: Warehouse,
    table: str,
    num_batches: int = 1,
    feed: str | None = None,
) -> DataFrame:
    """Stream a source table, or one `feed` of it, reading each file once regardless of the file count.

    A file stream cannot split a file, so with `num_batches` above 1 the rows are first split by `rebatch_stream`, at
    the cost of a copy. A table that lands in many files can use 1. Do not switch between the two modes for a warehouse.
    """
    if not sources.has(table):
        raise FileNotFoundError(sources.path(table))
    # A stream's path can only refer to a single file if it is a glob pattern.
    pattern = sources.path(f"{{{table}}}")
    rows = replace_nan_with_null(
        _read_file_stream(sources.spark, SCHEMAS[table], pattern)
    )
    rows = rows if feed is None else rows.where(F.col("feed") == feed)
    time_column = next(
        name for name in ("ts", "updated_at", "fetched_at") if name in rows.columns
    )
    return (
        rows
        if num_batches == 1
        else rebatch_stream(rows, store, feed or table, num_batches, time_column)
    )


def _lot(rows: DataFrame, time_column: str, num_batches: int) -> Column:
    """Return each row's batch index, grouping whole UTC days chronologically into batches of roughly equal size.

    Rows with a null timestamp are assigned by hash.
    """
    day = period_number(time_column, DAY)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = rows.agg(F.percentile(day, quantiles)).first()[0] if quantiles else None
    batch_index = sum(((day > bound).cast("int") for bound in bounds or ()), F.lit(0))
    return F.when(
        day.isNull(), F.pmod(F.hash(rows.columns[0]), F.lit(num_batches))
    ).otherwise(batch_index)


def rebatch_stream(
    stream: DataFrame,
    store: Warehouse,
    name: str,
    num_batches: int,
    time_column: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Stage the available input in `inbox/<name>`, split into `num_batches` by `time_column`, and stream it back.

    Each resulting batch touches only the partitions for its own days. `transform` can first convert each input batch
    to another `schema`, including with operations that streaming DataFrames do not support.
    """
    spark = store.spark
    staging_path = store.path(f"inbox/{name}")

    def stage_batch(batch: DataFrame, number: int) -> None:
        rows = transform(batch)
        assigned = rows.withColumns(
            {
                "_lot": _lot(rows, time_column, num_batches),
                "_day": period_number(time_column, DAY),
            }
        )
        # A file stream reads the oldest files first, so the batches are written sequentially.
        for batch_index in range(num_batches):
            if not paths.exists(
                spark, f"{staging_path}/{number}/{batch_index}/_SUCCESS"
            ):
                batch_rows = (
                    assigned.where(F.col("_lot") == batch_index)
                    .hint("rebalance", "_day")
                    .drop("_lot", "_day")
                )
                batch_rows.write.mode("append").parquet(
                    f"{staging_path}/{number}/{batch_index}"
                )

    await_queries([start_with_batch_id(stream, store, f"inbox_{name}", stage_batch)])
    staged_bytes = (
        paths.size_in_bytes(spark, staging_path)
        if paths.exists(spark, staging_path)
        else 0
    )
    return _read_file_stream(
        spark,
        schema or stream.schema,
        f"{staging_path}/*",
        ceil(staged_bytes / num_batches),
    )


def start_with_batch_id(
    stream: DataFrame,
    store: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> StreamingQuery:
    """Like `start`, but `process_batch` also receives the batch ID, which is stable when a batch is replayed."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", store.path(f"checkpoints/{name}")
    )
    return writer.foreachBatch(process_batch).trigger(availableNow=True).start()


def start(
    stream: DataFrame,
    store: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], None],
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each available micro-batch, checkpointing to `checkpoints/<name>`."""
    return start_with_batch_id(
        stream, store, name, lambda batch, _: process_batch(batch), mode
    )


def emit_changes(store: Warehouse, name: str, number: int, rows: DataFrame) -> None:
    """Write a batch's changed rows to the Parquet change log `changes/<name>`, partitioned by `batch_id`.

    Each batch's partition is written atomically and never rewritten. Call this before updating the table, because a
    replay after an interruption would find fewer changes, or none.
    """
    changes_path = store.path(f"changes/{name}")
    if not paths.exists(store.spark, f"{changes_path}/batch_id={number}"):
        writer = rows.withColumn("batch_id", F.lit(number)).write.partitionBy(
            "batch_id"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            changes_path
        )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for the queries to finish processing their input. If one fails, the others are stopped."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
