"""Readers for grid operation files: balancing values, reserve tenders and frequency readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import bind, record
from gridframe.functions.numbers import comma_number, loose_number, number
from gridframe.functions.text import sha256_fingerprint, slug, spell_umlauts, trimmed
from gridframe.functions.times import (
    DAY,
    from_local_time,
    parse_timestamp_ntz,
    parse_date,
    parse_instant,
    shift_time,
)
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.sources.blocks import Blocks
from gridframe.sources.containers import read_archive_members
from gridframe.sources.delimited import (
    SEMICOLONS,
    Dialect,
    Field,
    unpivot_cells,
    read_delimited,
)
from gridframe.sources.landed import newest, require_non_null

# Metadata columns of a balancing file; all other columns hold values.
BALANCING_METADATA_COLUMNS = (
    "Datum",
    "Zeitzone",
    "von",
    "bis",
    "Datenkategorie",
    "Datentyp",
    "Einheit",
    "Status",
)

TENDER_DATE_SLUGS = ("date_from", "date_to")
TENDER_PRODUCT_SLUGS = ("product", "produkt")
TENDER_CALENDAR_SLUGS = ("year", "month", "day")


def wide_line_to_json() -> Column:
    """Serialize a wide row as a JSON map of header to cell text, keeping the first column for duplicate headers."""

    def build_cell_map(headers: Column) -> Column:
        def build_entry(name: Column) -> Column:
            return F.struct(
                name,
                F.try_element_at("cells", F.array_position(headers, name).cast("int")),
            )

        return F.map_from_entries(
            F.transform(F.sort_array(F.array_distinct(headers)), build_entry)
        )

    return F.to_json(bind("columns.header", build_cell_map))


def _parse_balancing_header(header: Column) -> Column:
    header_lower = F.lower(header)
    return record(
        header=header,
        holds_values=~F.trim(header).isin(*BALANCING_METADATA_COLUMNS),
        zone=F.trim(
            F.regexp_replace(header, r"(?i)\((?:MW|positiv|negativ)[^)]*\)", "")
        ),
        direction=F.when(header_lower.contains("positiv"), "positive").when(
            header_lower.contains("negativ"), "negative"
        ),
    )


def read_balancing(files: DataFrame) -> DataFrame:
    """Read balancing files into wide rows with period bounds in UTC.

    Each line has a date and start and end times, in either UTC or market time. At DST transitions, ambiguous
    local times become null and nonexistent ones shift forward to the end of the gap.
    """
    fields = {
        "_date": Field("Datum", trimmed),
        "_is_utc": Field(
            "Zeitzone", lambda timezone: F.upper(F.trim(timezone)) == "UTC"
        ),
        "_from": Field("von", trimmed),
        "_to": Field("bis", trimmed),
        "unit": Field("Einheit"),
    }
    lines = read_delimited(files, fields, SEMICOLONS, describe=_parse_balancing_header)
    start, end = (
        parse_timestamp_ntz(F.concat("_date", F.lit(" "), time_col), "dd.MM.yyyy HH:mm")
        for time_col in ("_from", "_to")
    )
    lines = with_columns_evaluated_once(
        lines,
        ts_from=start,
        ts_to=shift_time(end, DAY, (F.col("_to") == "00:00").cast("int")),
    )
    utc_bounds = {
        name: F.when(F.col("_is_utc"), F.col(name)).otherwise(
            from_local_time(name, repeated="null", skipped="forward")
        )
        for name in ("ts_from", "ts_to")
    }
    return lines.withColumns(utc_bounds).drop("_date", "_is_utc", "_from", "_to")


def balancing_values(lines: DataFrame) -> DataFrame:
    """Unpivot the value columns into one row per numeric cell, with a SHA-256 `record_key`."""
    cells = with_columns_evaluated_once(
        unpivot_cells(lines).where(F.col("column.holds_values")),
        value=loose_number("cell"),
    )
    record_key = sha256_fingerprint(
        "scope",
        F.unix_seconds("ts_from"),
        F.unix_seconds("ts_to"),
        "column.header",
        "cell",
    )
    return cells.where(F.isnotnull("value")).select(
        "scope",
        "ts_from",
        "ts_to",
        "column.zone",
        "column.direction",
        "unit",
        "value",
        "file_id",
        "line_no",
        "fetched_at",
        record_key.alias("record_key"),
    )


def read_tenders(files: DataFrame) -> DataFrame:
    """Read non-empty lines from the latest sheet per file name and extract `delivery_date` and `product`.

    Header spelling varies between sheets, so columns are matched by slug.
    """
    lines = read_delimited(
        newest(files),
        {},
        Dialect(separator=";", skip_empty_rows=True),
        describe=lambda header: record(
            header=F.trim(header), slug=slug(spell_umlauts(header))
        ),
    )

    def get_cells_by_slug(slugs: tuple[str, ...]) -> Column:
        return F.filter(
            F.arrays_zip("columns", "cells"),
            lambda pair: pair["columns"].slug.isin(*slugs),
        )["cells"]

    dates = F.array_compact(
        F.transform(get_cells_by_slug(TENDER_DATE_SLUGS), parse_date)
    )
    return lines.withColumns(
        {
            "delivery_date": F.get(dates, 0),
            "product": trimmed(F.get(get_cells_by_slug(TENDER_PRODUCT_SLUGS), 0)),
        }
    )


def unpivot_tender_measures(lines: DataFrame) -> DataFrame:
    """Unpivot tender sheets into one row per numeric cell, excluding the year, month and day columns."""
    cells = unpivot_cells(lines).where(
        ~F.col("column.slug").isin(*TENDER_CALENDAR_SLUGS)
    )
    return (
        with_columns_evaluated_once(cells, value=loose_number("cell"))
        .where(F.isnotnull("value"))
        .select(
            "file_name",
            F.col("line_no").alias("row_no"),
            F.col("column.header").alias("measure"),
            F.col("column.slug").alias("measure_slug"),
            "delivery_date",
            "product",
            "value",
        )
    )


def read_frequency(files: DataFrame) -> DataFrame:
    """Read per-second frequency measurements from the latest archive per file name.

    Single-member archives use German dates and decimal commas. Multi-member archives use ISO dates and may
    have a unit column before the value.
    """
    lines = (
        Blocks.of(read_archive_members(files, newest))
        .lines()
        .where(~F.col("line").eqNullSafe(""))
    )
    is_german_format = F.col("member_count") == 1
    lines = lines.withColumn(
        "_cells",
        F.when(is_german_format, F.split("line", ";")).otherwise(F.split("line", ",")),
    )
    first_cell = F.get("_cells", 0)
    second_cell = F.get("_cells", 1)
    last_cell = F.when(F.size("_cells") > 2, F.try_element_at("_cells", F.lit(-1)))
    iso_timestamp = parse_instant(
        F.concat(F.trim(first_cell), F.lit(" "), F.trim(second_cell))
    )
    readings = with_columns_evaluated_once(
        lines,
        ts=F.when(
            is_german_format, parse_timestamp_ntz(first_cell, "dd.MM.yyyy HH:mm:ss")
        ).otherwise(iso_timestamp),
        frequency_hz=F.when(is_german_format, comma_number(second_cell)).otherwise(
            number(last_cell)
        ),
    )
    return (
        require_non_null(readings, "ts")
        .withColumn("station", F.col("scope"))
        .drop("line", "_cells")
    )
