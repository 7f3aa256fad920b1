"""A stateful streaming aggregation that bounds its state with a watermark and upserts changed windows into a table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.feeds.exchange import TRADE_KEY, read_trades
from gridframe.functions.times import QUARTER_HOUR, SECOND
from gridframe.operators.aggregates import summarize
from gridframe.operators.merge import collect_timestamps, is_after_watermark
from gridframe.plans.ingest.exchange import CORRECTION_PERIOD
from gridframe.plans.ingest.steps import report_problems
from gridframe.session import materialize
from gridframe.sources.landed import filter_valid_lines
from gridframe.sources.tables import Sources
from gridframe.sources.warehouse import Warehouse
from gridframe.streaming.deliveries import (
    DEFAULT_NUM_BATCHES,
    await_queries,
    rebatch_stream,
    start,
    stream_deliveries,
)

# Deduplication key: a line that matches an earlier one on all these columns is a duplicate.
TRADE_LINE_COLUMNS = (*TRADE_KEY, "area", "delivery_start", "price", "volume")
_TRADE_LINE_SCHEMA = """
    trade_id string, side string, order_id string, area string, delivery_start timestamp, price double, volume double"""


def trade_windows(
    trades: DataFrame, window_duration: timedelta, watermark_delay: timedelta
) -> DataFrame:
    """Deduplicate trade lines and aggregate them by area and delivery window, for streaming or batch input.

    A stream evicts state for lines and windows more than `watermark_delay` behind the latest delivery time.
    """
    deduplicated = (
        trades.select(*TRADE_LINE_COLUMNS)
        .withWatermark("delivery_start", f"{watermark_delay // SECOND} seconds")
        .dropDuplicates()
    )
    windows = summarize(
        deduplicated,
        ["area", F.window("delivery_start", f"{window_duration // SECOND} seconds")],
        trade_lines=F.count("*"),
        volume=F.sum("volume"),
        min_price=F.min("price"),
        mean_price=F.avg("price"),
        max_price=F.max("price"),
        last_delivery=F.max("delivery_start"),
    )
    return windows.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def stream_trade_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    window_duration: timedelta = QUARTER_HOUR,
    watermark_delay: timedelta = CORRECTION_PERIOD,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update `trade_windows` from overlapping trade archives, and return the complete windows.

    These are the windows within `watermark_delay` of the latest delivery time. Older ones may be missing late data.
    """
    sources = Sources(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table(
        "trade_windows", ["area", "window_start"], by_time="window_start"
    )

    def parse_trades(files: DataFrame) -> DataFrame:
        lines = materialize(read_trades(files))
        report_problems(store, "streamed_trades", lines)
        return filter_valid_lines(lines).select(*TRADE_LINE_COLUMNS)

    files = stream_deliveries(sources, store, "landed_files", feed="exchange_trades")
    trades = rebatch_stream(
        files,
        store,
        "exchange_trades",
        num_batches,
        "delivery_start",
        parse_trades,
        _TRADE_LINE_SCHEMA,
    )
    await_queries(
        [
            start(
                trade_windows(trades, window_duration, watermark_delay),
                store,
                "trade_windows",
                table.upsert,
                mode="update",
            )
        ]
    )
    if not table.exists():
        table.upsert(
            trade_windows(
                spark.createDataFrame([], _TRADE_LINE_SCHEMA),
                window_duration,
                watermark_delay,
            )
        )
    (latest,) = collect_timestamps(table.read(), F.max("last_delivery"))
    return (
        table.read()
        .where(is_after_watermark("window_start", latest and latest - watermark_delay))
        .drop("last_delivery")
    )
