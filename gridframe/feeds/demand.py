"""Readers for demand-side feeds: smart meters, industrial load profiles and parking tickets."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import floor_div, number, whole_number
from gridframe.functions.text import trimmed
from gridframe.functions.times import (
    MINUTE,
    QUARTER_HOUR,
    micros,
    parse_instant,
    parse_wall_clock,
    shift_time,
)
from gridframe.sources.containers import read_archive_members
from gridframe.sources.delimited import Dialect, Field, unpivot_cells, read_delimited
from gridframe.sources.landed import last_lines, newest, reject_lines, require_non_null

# Start of the industrial profiles' metering year: midnight on 2016-01-01 in market time.
PROFILE_ORIGIN = datetime(2015, 12, 31, 23, tzinfo=UTC)

# Maps each parking card type to its ticket class.
TICKET_CLASSES = {
    "Kurzparker": "short_term",
    "Monatsticket": "middle_term",
    "Dauerparkerkarte": "long_term",
    "Verlorenes Ticket": "lost",
}


def read_meter_readings(files: DataFrame) -> DataFrame:
    """Read meter readings from all members of the latest archive per file name."""
    fields = {
        "meter": Field("meter", trimmed),
        "tariff": Field("tariff", trimmed),
        "ts": Field("DateTime", parse_instant),
        "kwh": Field("kwh", number),
    }
    return require_non_null(
        read_delimited(read_archive_members(files, newest), fields), "meter", "ts"
    )


def _parse_profile_slot(header: Column) -> Column:
    return whole_number(F.regexp_extract(header, r"^time(\d+)\z", 1))


def read_profiles(files: DataFrame) -> DataFrame:
    """Read one wide row per profile, storing its cells in an array to avoid tens of thousands of columns."""
    return require_non_null(
        read_delimited(
            files, {"profile_id": Field("id")}, describe=_parse_profile_slot
        ),
        "profile_id",
    )


def unpivot_profiles(
    lines: DataFrame, origin: datetime = PROFILE_ORIGIN, step: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Unpivot the latest row per profile into a time series, using elapsed time so DST changes have no effect."""
    cells = unpivot_cells(last_lines(lines, ["profile_id"]))
    ts = shift_time(F.lit(origin), step, F.col("column"))
    return cells.select("profile_id", ts.alias("ts"), number("cell").alias("value"))


def read_parking_sessions(
    files: DataFrame,
    ticket_classes: dict[str, str] = TICKET_CLASSES,
    strip_offsets: bool = False,
) -> DataFrame:
    """Read parking sessions with their ticket class and duration, rejecting incomplete rows and unknown cards.

    Set `strip_offsets` to parse timestamps as wall-clock time for sites with unreliable UTC offsets.
    """
    parse_time = parse_wall_clock if strip_offsets else parse_instant
    fields = {
        "ticket_id": Field(0),
        "card": Field(1),
        "entered_at": Field(2, parse_time),
        "left_at": Field(3, parse_time),
    }
    lines = require_non_null(
        read_delimited(
            newest(files), fields, Dialect(quote="'", fallback_separator=";")
        ),
        *fields
    )
    sessions = lines.withColumns(
        {
            "site": F.substring_index("file_name", "_", 1),
            "ticket_class": F.coalesce(
                *[
                    F.when(F.col("card") == card, name)
                    for card, name in ticket_classes.items()
                ]
            ),
            "minutes": floor_div(
                F.unix_micros("left_at") - F.unix_micros("entered_at"), micros(MINUTE)
            ),
        }
    )
    return reject_lines(
        sessions, F.isnull("ticket_class"), F.concat(F.lit("unknown card "), "card")
    )
