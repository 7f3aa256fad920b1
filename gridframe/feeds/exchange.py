"""Readers for power exchange feeds: intraday trades, statistics, indices, auctions and futures results."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import record
from gridframe.functions.numbers import comma_number, number
from gridframe.functions.text import non_empty
from gridframe.functions.times import (
    QUARTER_HOUR,
    from_local_time,
    parse_timestamp_ntz,
    parse_instant,
    shift_time,
    utc_date,
)
from gridframe.operators.ranking import latest_per_key
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.sources.containers import read_archive_members
from gridframe.sources.delimited import Dialect, Field, unpivot_cells, read_delimited
from gridframe.sources.landed import (
    FILE_ORDER,
    decode,
    newest,
    reject_lines,
    require_non_null,
    read_text_lines,
)

COMMENTED_DIALECT = Dialect(comment="#")

TRADE_KEY = ("trade_id", "side", "order_id")
RESULT_KEY = ("area", "index_name", "resolution", "delivery_start", "delivery_end")
AUCTION_KEY = ("area", "auction", "metric", "delivery_start")

# Status, prices, over-the-counter volumes, spreads and index levels.
FUTURES_RECORD_TYPES = ("ST", "PR", "OT", "SP", "IL")
# These fields only appear in files with options, but are always added to PR and OT records for a stable schema.
OPTION_FIELDS = ("Strike", "Underlying", "Type")

_DELIVERY_FIELDS = {
    "delivery_start": Field("DeliveryStart", parse_instant),
    "delivery_end": Field("DeliveryEnd", parse_instant),
}
_AUCTION_HEADER_PATTERN = r"^Hour (\d\d?)([AB]?) Q([1-4])\z"


def _parse_publication_time(first_line: Column) -> Column:
    utc_text = F.regexp_extract(
        first_line, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z", 0
    )
    market_time_text = F.regexp_extract(
        first_line, r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M", 0
    )
    return F.coalesce(
        parse_instant(utc_text),
        from_local_time(parse_timestamp_ntz(market_time_text, "dd/MM/yyyy hh:mm:ss a")),
    )


# Reads delimited files with comment lines and parses `published_at` (UTC or market time) from the first line.
read_with_publication_time = partial(
    read_delimited,
    dialect=COMMENTED_DIALECT,
    from_first_line={"published_at": _parse_publication_time},
)


def read_trades(files: DataFrame) -> DataFrame:
    """Read trades from the CSV members of ZIP archives. IDs remain strings to preserve leading zeros."""
    members = read_archive_members(files).where(
        F.isnull("member") | F.col("member").ilike("%.csv")
    )
    fields = {
        "trade_id": Field("TradeId"),
        "side": Field("Side"),
        "order_id": Field("OrderID"),
        **_DELIVERY_FIELDS,
        "executed_at": Field("ExecutionTime", parse_instant),
        "area": Field("DeliveryArea"),
        "product": Field("Product"),
        "price": Field("Price", number),
        "currency": Field("Currency"),
        "volume": Field("Volume", number),
    }
    return require_non_null(
        read_with_publication_time(members, fields),
        *TRADE_KEY,
        *_DELIVERY_FIELDS,
        "executed_at",
    )


def winning_trades(lines: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per trade side, ordered by archive, member and line number."""
    return latest_per_key(lines, TRADE_KEY, ["file_id", "member_no", "line_no"])


def read_statistics(files: DataFrame) -> DataFrame:
    """Read trading statistics per delivery period. `price` is the weighted average and `volume` is the buy volume."""
    fields = {
        **_DELIVERY_FIELDS,
        "price": Field("WeightedAveragePrice", number),
        "low_price": Field("LowPrice", number),
        "high_price": Field("HighPrice", number),
        "currency": Field("Currency"),
        "volume": Field("VolumeBuy", number),
        "sold_volume": Field("VolumeSell", number),
    }
    lines = require_non_null(
        read_with_publication_time(files, fields), *_DELIVERY_FIELDS
    )
    null_string = F.lit(None).cast("string")
    return lines.withColumns(
        {"area": F.col("scope"), "index_name": null_string, "resolution": null_string}
    )


def read_indices(files: DataFrame) -> DataFrame:
    """Read price indices per index name, resolution and delivery period."""
    fields = {
        "index_name": Field("IndexName"),
        "resolution": Field("TimeResolution"),
        **_DELIVERY_FIELDS,
        "price": Field("IndexPrice", number),
        "currency": Field("Currency"),
        "volume": Field("IndexVolume", number),
    }
    lines = read_with_publication_time(files, fields)
    return require_non_null(
        lines, *_DELIVERY_FIELDS, "index_name", "resolution"
    ).withColumn("area", F.col("scope"))


def _parse_auction_header(header: Column) -> Column:
    hour, suffix, quarter = (
        F.regexp_extract(header, _AUCTION_HEADER_PATTERN, group) for group in (1, 2, 3)
    )
    quarter_of_day = (hour.cast("int") - 1) * 4 + quarter.cast("int") - 1
    return F.when(
        header.rlike(_AUCTION_HEADER_PATTERN),
        record(label=header, quarter=quarter_of_day, is_repeat=suffix == "B"),
    )


def read_auction_days(files: DataFrame) -> DataFrame:
    """Read one wide row per delivery day, deriving the auction and metric (price or volume) from the file name."""
    fields = {
        "_midnight": Field(
            "Delivery day", lambda text: parse_timestamp_ntz(text, "dd/MM/yyyy")
        )
    }
    lines = read_with_publication_time(
        files, fields, describe=_parse_auction_header
    ).withColumns(
        {
            "delivery_day": utc_date("_midnight"),
            "area": F.col("scope"),
            "auction": F.substring_index("file_name", "_", 1),
            "metric": F.when(F.col("file_name").ilike("%price%"), "price").otherwise(
                "volume"
            ),
        }
    )
    return require_non_null(lines, "delivery_day")


def auction_quarters(days: DataFrame) -> DataFrame:
    """Return the latest non-null value per area, auction, metric and UTC quarter-hour.

    Column headers use local time. The suffix B marks the repeated hour at the autumn DST transition.
    The hour skipped in spring produces no rows.
    """
    local_time = shift_time("_midnight", QUARTER_HOUR, F.col("column.quarter"))
    earlier_ts = from_local_time(local_time)
    later_ts = from_local_time(local_time, repeated="later")
    start = F.when(F.col("column.is_repeat"), later_ts).otherwise(earlier_ts)
    cells = with_columns_evaluated_once(
        unpivot_cells(days), delivery_start=start, value=number("cell")
    )
    latest = latest_per_key(
        cells.dropna(subset=["delivery_start", "value"]),
        AUCTION_KEY,
        [*FILE_ORDER, "column_no"],
    )
    return latest.select(
        *AUCTION_KEY,
        shift_time("delivery_start", QUARTER_HOUR).alias("delivery_end"),
        "delivery_day",
        F.col("column.label").alias("time_label"),
        "value",
        "file_id",
        "file_name",
        "published_at",
    )


def read_futures(files: DataFrame) -> DataFrame:
    """Parse the latest version of each file into records with a `record_type` and a `fields` map.

    Each file declares the fields of its record types in comment lines. `line_no` counts all lines, including comments.
    """
    header_map_args = []
    for record_type in FUTURES_RECORD_TYPES:
        header = F.regexp_extract(
            "text", rf"(?m)^# Data type\({record_type}\);([^\r\n]*)", 1
        )
        header_map_args += [F.lit(record_type), F.split(non_empty(header), ";")]
    lines = read_text_lines(
        decode(newest(files)).withColumn("_layouts", F.create_map(*header_map_args))
    )

    record_type = F.substring_index("line", ";", 1)
    cells = F.split("line", ";")
    is_record = record_type.isin(*FUTURES_RECORD_TYPES)
    # Keep a non-record first line as a placeholder, so a file without records still supersedes earlier versions.
    records = lines.where(
        F.isnotnull("problem") | is_record | (F.col("line_no") == 1)
    ).withColumns(
        {
            "line_no": F.when(is_record, F.col("line_no")),
            "record_type": record_type,
            "_names": F.col("_layouts")[record_type],
            "_texts": F.slice(cells, 2, F.size(cells)),
        }
    )
    records = reject_lines(records, F.isnull("_names"), "no header for the record type")
    records = reject_lines(
        records, F.size("_names") != F.size("_texts"), "wrong number of fields"
    )
    records = reject_lines(
        records,
        F.size("_names") != F.size(F.array_distinct("_names")),
        "header repeats a field",
    )

    field_names = F.when(
        record_type.isin("PR", "OT"),
        F.array_union("_names", F.lit(list(OPTION_FIELDS))),
    )
    entries = F.zip_with(
        F.coalesce(field_names, "_names"),
        "_texts",
        lambda name, text: F.struct(name, non_empty(text)),
    )
    fields = F.when(F.isnull("problem"), F.map_from_entries(entries))
    return records.withColumn("fields", fields).drop(
        "line", "_layouts", "_names", "_texts"
    )


def unpivot_futures_fields(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and field, with the raw text and its numeric value where parseable."""
    fields = records.select(
        "file_name",
        "line_no",
        "record_type",
        F.explode("fields").alias("field", "text_value"),
    )
    return fields.select(
        "file_name",
        "line_no",
        "field",
        "record_type",
        "text_value",
        comma_number("text_value").alias("number_value"),
    )
