"""Reader for delimited files whose columns and column order can vary between files.

Large files are parsed in parallel as `Blocks`. Block boundaries do not affect rows, line numbers or reported errors.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import record
from gridframe.functions.numbers import or_zero
from gridframe.functions.text import non_empty
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.session import materialize
from gridframe.sources.blocks import Blocks, explode_listing
from gridframe.sources.landed import flag_error


@dataclass(frozen=True)
class Dialect:
    """Format options for a feed's delimited files. Empty lines are always skipped."""

    separator: str = ","
    quote: str = '"'
    encoding: str = "utf-8"
    preamble_lines: int = 0
    comment: str | None = None
    skip_empty_rows: bool = False
    # Used when splitting a file's header on `separator` yields fewer than `min_columns` fields.
    fallback_separator: str | None = None
    min_columns: int = 3


@dataclass(frozen=True)
class Field:
    """A column definition: a header name (ignoring case and padding) or 0-based index, and a parser.

    A file that is missing an `essential` column is rejected. Other missing columns are read as null.
    """

    header: str | int
    parse: Callable[[Column], Column] = non_empty
    essential: bool = False


COMMAS = Dialect()
SEMICOLONS = Dialect(separator=";")
TABS = Dialect(separator="\t")


def read_delimited(
    files: DataFrame | Blocks,
    fields: Mapping[str, Field],
    dialect: Dialect = COMMAS,
    describe: Callable[[Column], Column] | None = None,
    from_first_line: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Parse delimited files into rows with one column per declared field. `line_no` counts data lines only.

    For wide tables that encode data in their headers, `describe` maps each header to its parsed value, or to null
    to ignore the column. It runs once per block, and each row then keeps the `columns` and `cells` arrays for
    `unpivot_cells`. `from_first_line` adds columns parsed from the first line after the preamble.
    """
    parsers = dict(from_first_line or {})
    if dialect.fallback_separator:
        parsers["_falls_back"] = (
            lambda line: F.size(_cells(line, dialect, dialect.separator))
            < dialect.min_columns
        )
    blocks = (
        Blocks.of(files, dialect.encoding)
        .without_lines(dialect.preamble_lines)
        .with_first_line(parsers)
    )
    if blocks.is_split:
        blocks = _align_blocks_to_records(blocks, dialect)

    listing = blocks.listing(_split_with_fallback(_rows, F.col("text"), dialect))
    listing = _locate_fields(
        listing.withColumn(
            "_header", _split_with_fallback(_cells, F.col("_top_line"), dialect)
        ),
        fields,
    )
    if describe:
        listing = listing.withColumn("columns", F.transform("_header", describe))

    lines = explode_listing(listing, "_line", header_lines=1)
    lines = lines.withColumn(
        "cells", _split_with_fallback(_cells, F.col("_line"), dialect)
    )
    if fields:
        lines = lines.withColumns(
            {name: F.get("cells", F.col("_places")[name]) for name in fields}
        )
        lines = with_columns_evaluated_once(
            lines, **{name: field.parse(F.col(name)) for name, field in fields.items()}
        )
    lines = lines.drop("_falls_back", "_header", "_places", "_line")
    return lines if describe else lines.drop("cells")


def unpivot_cells(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per line and non-ignored column, with `column_no`, parsed header `column` and raw `cell`."""
    pairs = lines.select(
        "*", F.posexplode(F.arrays_zip("columns", "cells")).alias("column_no", "_pair")
    )
    unpivoted = pairs.withColumns(
        {"column": F.col("_pair.columns"), "cell": F.col("_pair.cells")}
    )
    return unpivoted.where(F.isnotnull("column")).drop("columns", "cells", "_pair")


def _align_blocks_to_records(blocks: Blocks, dialect: Dialect) -> Blocks:
    """If a block starts inside a quoted cell, move the rest of that record to the block where the record starts.

    Each block either resets the quote state to a fixed value, toggles it or leaves it unchanged. A block's initial
    state is therefore determined by the last reset and the number of toggles since.
    """
    preceding = blocks.along(last=-1)
    block_no = F.col("block_no")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggles = F.col("_flips")
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("long") + toggles), ignorenulls=True
    ).over(preceding)
    # A quote that is never closed is treated as a literal character.
    is_closed_later = block_no <= F.max(F.when(F.col("closes"), block_no)).over(
        blocks.along()
    )
    begins_record = ~F.col("_inside") | (F.col("rest") < F.col("length"))
    adjustments = materialize(
        blocks.summaries(
            _quoting=_split_with_fallback(_quoting, F.col("text"), dialect),
            length=F.length("text"),
        )
        .select("*", "_quoting.*")
        .withColumn("_flips", F.count_if(opens & ~stays_open).over(preceding))
        .withColumn(
            "_inside",
            ((or_zero(last_reset) + toggles) % 2 == 1)
            & is_closed_later.eqNullSafe(True),
        )
        .withColumn("_owner", F.max(F.when(begins_record, block_no)).over(preceding))
        .where("_inside")
        .select(*blocks.file, "block_no", "_owner", F.col("rest").alias("_moved"))
    )
    if adjustments.isEmpty():
        return blocks
    annotated = blocks.knowing(adjustments)
    fragments = F.sort_array(
        F.collect_list(
            record(number=block_no, text=F.substr("text", F.lit(1), "_moved"))
        )
    )
    suffixes = annotated.rows.where(F.isnotnull("_owner")).groupBy(
        *blocks.file, "_owner"
    )
    suffixes = suffixes.agg(
        F.array_join(fragments["text"], "").alias("_end")
    ).withColumnRenamed("_owner", "block_no")
    text = F.concat(
        F.substr("text", or_zero("_moved") + 1), F.coalesce("_end", F.lit(""))
    )
    return blocks.with_rows(
        annotated.knowing(suffixes)
        .rows.withColumn("text", text)
        .drop("_owner", "_moved", "_end")
    )


def _quoting(text: Column, dialect: Dialect, separator: str) -> Column:
    """Return a struct describing a block's quote state transition for both possible initial states.

    Starting outside quotes, `opens` is true if the block leaves a quoted cell unclosed. Starting inside a quoted
    cell, `closes` is true if the block closes it, `rest` is the number of characters that belong to that record,
    and `stays_open` is true if the block also ends inside a quoted cell.
    """
    quote, sep = dialect.quote, re.escape(separator)
    quoted_tail = rf"(?:[^{quote}]++|{quote}{quote})*+{quote}"
    unquoted = rf"[^{sep}\r\n]*+"
    cell = rf"(?:{quote}{quoted_tail}|(?!{quote})){unquoted}"
    remaining_cells = rf"(?:{sep}{cell})*+(?:[\r\n]|\z)"
    comment = rf"{re.escape(dialect.comment)}[^\r\n]*+|" if dialect.comment else ""
    record_tail = rf"\A{quoted_tail}{unquoted}{remaining_cells}"
    full_records = rf"(?:{comment}{cell}{remaining_cells})*+\z"
    closes = text.contains(quote) & text.rlike(rf"\A{quoted_tail}")
    return record(
        opens=text.contains(quote) & ~text.rlike(rf"\A{full_records}"),
        closes=closes,
        rest=F.coalesce(
            F.nullifzero(
                F.length(F.when(closes, F.regexp_extract(text, record_tail, 0)))
            ),
            F.length(text),
        ),
        stays_open=~(closes & text.rlike(record_tail + full_records)),
    )


def _locate_fields(files: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Resolve each field's index in each file's header (-1 if absent), and flag files missing a required column."""
    headers = F.transform("_header", lambda header: F.lower(F.trim(header)))

    def find_index(header: str | int) -> Column:
        return (
            F.lit(header)
            if isinstance(header, int)
            else F.array_position(headers, header.lower()).cast("int") - 1
        )

    files = files.withColumn(
        "_places",
        record(**{name: find_index(field.header) for name, field in fields.items()}),
    )
    for name, field in fields.items():
        if field.essential:
            files = flag_error(
                files, F.col("_places")[name] < 0, f"no column {field.header}"
            )
    return files


def _split_with_fallback(
    split: Callable[[Column, Dialect, str], Column], text: Column, dialect: Dialect
) -> Column:
    default = split(text, dialect, dialect.separator)
    if not dialect.fallback_separator:
        return default
    return F.when(
        F.col("_falls_back"), split(text, dialect, dialect.fallback_separator)
    ).otherwise(default)


def _cell_pattern(quote: str, separator: str) -> str:
    """Build the regex for one cell. Only a leading quote is special, and it can enclose separators and line breaks."""
    return rf"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote})?+[^{re.escape(separator)}\r\n]*+"


def _rows(text: Column, dialect: Dialect, separator: str) -> Column:
    """Split a file's text into an array of its header and data lines."""
    cell = _cell_pattern(dialect.quote, separator)
    sep = re.escape(separator)
    empty_cell = f"(?:{dialect.quote * 2})?"
    empty_row = (
        rf"{empty_cell}(?:{sep}{empty_cell})*+" if dialect.skip_empty_rows else ""
    )
    skip_pattern = rf"{empty_row}(?:[\r\n]|\z)" + (
        f"|{re.escape(dialect.comment)}" if dialect.comment else ""
    )
    return F.regexp_extract_all(
        text, F.lit(rf"(?<![^\r\n])(?!{skip_pattern}){cell}(?:{sep}{cell})*+"), 0
    )


def _cells(line: Column, dialect: Dialect, separator: str) -> Column:
    """Split a line into cells and unquote them. Most lines have no quotes and use a plain split as a fast path."""
    quote, sep = dialect.quote, re.escape(separator)

    def unquote(cell: Column) -> Column:
        inner = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit(quote * 2), F.lit(quote)
        )
        return F.when(cell.like(f"{quote}%{quote}"), inner).otherwise(cell)

    pattern = F.lit(f"({_cell_pattern(quote, separator)})\r?{sep}")
    parsed_cells = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(separator)), pattern, 1), unquote
    )
    return F.when(line.contains(quote), parsed_cells).otherwise(F.split(line, sep))
