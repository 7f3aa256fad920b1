"""Per-feed file format validation to detect truncated or corrupt downloads."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.reshape import union_all
from gridframe.sources.containers import check_archives, check_xml
from gridframe.sources.json_files import json_line_texts, json_texts
from gridframe.sources.landed import flag_failed_downloads

# Feeds grouped by the format check their loaders apply. All others are plain text, where truncation is undetectable.
FEEDS_BY_FORMAT_CHECK = {
    check_archives: ("exchange_trades", "grid_frequency", "smart_meters"),
    check_xml: ("gas_reports", "unit_registry"),
    json_line_texts: ("forecast_runs", "job_runs"),
    json_texts: (
        "agency_statistics",
        "capacity_bookings",
        "chart_series",
        "gas_flows",
        "gas_storage",
        "map_features",
        "market_api",
        "price_horizons",
        "weather_api",
    ),
}


def validate_file_formats(files: DataFrame) -> DataFrame:
    """Validate landed files of any feed, replacing `content` with its size in `bytes` and setting `problem` on failure."""
    files_with_size = files.withColumn("bytes", F.length("content"))
    feed = F.col("feed")
    text_files = flag_failed_downloads(
        files_with_size.where(
            ~feed.isin(*chain(*FEEDS_BY_FORMAT_CHECK.values())).eqNullSafe(True)
        )
    )
    results = [
        text_files,
        *(
            check(files_with_size.where(feed.isin(*feeds)))
            for check, feeds in FEEDS_BY_FORMAT_CHECK.items()
        ),
    ]
    return union_all(
        df.select(*files_with_size.drop("content").columns, "problem") for df in results
    )
