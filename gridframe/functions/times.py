"""Timestamp arithmetic, time zone conversion and parsing.

Spark's built-in calendar functions depend on the session time zone. These use epoch offsets instead, so a
job gives the same result on any cluster. A *wall-clock timestamp* stores a local time as if it were UTC.
"""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.defaults import MARKET_TIMEZONE
from gridframe.functions.columns import ColumnOrName, as_column
from gridframe.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATETIME_MINUTES_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_DATETIME_SECONDS_PATTERN = rf"{_DATETIME_MINUTES_PATTERN}:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the unit of Spark timestamps."""
    return duration // MICROSECOND


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a `unix_micros` value to a UTC datetime."""
    return None if epoch_micros is None else EPOCH + epoch_micros * MICROSECOND


def day_start(day: date, zone: str = MARKET_TIMEZONE) -> datetime:
    """Return the start of a local day as a UTC datetime."""
    return datetime.combine(day, time(), ZoneInfo(zone)).astimezone(UTC)


def market_day(instant: datetime, zone: str = MARKET_TIMEZONE) -> date:
    """Return the local date of a datetime in the given time zone."""
    return instant.astimezone(ZoneInfo(zone)).date()


def shift_time(
    ts: ColumnOrName, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Shift a timestamp by `duration * multiplier` of elapsed time, regardless of DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(micros(duration)).cast("long") * multiplier
    )


def period_number(ts: ColumnOrName, step: timedelta) -> Column:
    """Return the number of whole periods of length `step` between the epoch and a timestamp."""
    return floor_div(F.unix_micros(ts), micros(step))


def floor_time(ts: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to an epoch-aligned multiple of `step`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(step))))


def ceil_time(ts: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp up to an epoch-aligned multiple of `step`."""
    return floor_time(shift_time(ts, step - MICROSECOND), step)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return shift_time(F.lit(EPOCH), DAY, F.unix_date(day))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def period_of_day(ts: ColumnOrName, step: timedelta = HOUR) -> Column:
    """Return the zero-based index of a timestamp's hour (or other period) within its UTC day."""
    return F.pmod(period_number(ts, step), F.lit(DAY // step)).cast("int")


def to_local_time(ts: ColumnOrName, zone: str = MARKET_TIMEZONE) -> Column:
    """Convert a UTC timestamp to a wall-clock timestamp in the given time zone."""
    return F.from_utc_timestamp(ts, zone)


def local_date(ts: ColumnOrName, zone: str = MARKET_TIMEZONE) -> Column:
    """Return the local date of a timestamp in the given time zone."""
    return utc_date(to_local_time(ts, zone))


def from_local_time(
    local_ts: ColumnOrName,
    zone: str = MARKET_TIMEZONE,
    *,
    repeated: str = "earlier",
    skipped: str = "null",
) -> Column:
    """Convert a wall-clock timestamp to UTC, assuming the zone's DST shift is one hour.

    `repeated` resolves ambiguous times in autumn: "earlier", "later" or "null". `skipped` resolves
    nonexistent times in spring: "null", or "forward" for the first instant after the transition.
    """
    local_ts = as_column(local_ts)
    earlier = F.to_utc_timestamp(local_ts, zone)
    later = shift_time(earlier, HOUR)
    if_ambiguous = {"earlier": earlier, "later": later, "null": None}[repeated]
    if_nonexistent = {
        "forward": F.to_utc_timestamp(floor_time(local_ts, HOUR), zone),
        "null": None,
    }[skipped]
    return (
        F.when(to_local_time(earlier, zone) != local_ts, if_nonexistent)
        .when(to_local_time(later, zone) == local_ts, if_ambiguous)
        .otherwise(earlier)
    )


def local_midnight(day: ColumnOrName, zone: str = MARKET_TIMEZONE) -> Column:
    """Return the start of a local date as a UTC timestamp."""
    return from_local_time(utc_midnight(day), zone, skipped="forward")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse common ISO date and datetime formats, assuming UTC if there is no offset; null if invalid."""
    text = F.trim(text)
    with_offset = (
        F.when(
            text.rlike(rf"^{_DATETIME_SECONDS_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"^{_DATETIME_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"), text)
        .when(
            text.rlike(rf"^{_DATETIME_MINUTES_PATTERN}\z"),
            F.concat(text, F.lit(":00Z")),
        )
        .when(
            text.rlike(rf"^{_DATETIME_MINUTES_PATTERN}{_OFFSET_PATTERN}\z"),
            F.regexp_replace(text, _DATETIME_MINUTES_PATTERN, "$0:00"),
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as a wall-clock timestamp, ignoring any UTC offset."""
    return parse_instant(
        F.regexp_replace(
            F.trim(text),
            rf"^({_DATETIME_SECONDS_PATTERN}|{_DATETIME_MINUTES_PATTERN}){_OFFSET_PATTERN}\z",
            "$1",
        )
    )


def parse_period_start(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM`, `yyyy-MM-dd` or `yyyy-MM-ddTHH` as the UTC start of that month, day or hour."""
    text = F.trim(text)
    padded = F.concat(text, F.substr(F.lit("0000-01-01T00:00:00Z"), F.length(text) + 1))
    return F.when(
        text.rlike(r"^\d{4}-\d\d(-\d\d(T\d\d)?)?\z"), padded.try_cast("timestamp")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse the date part of an ISO date or datetime; null if invalid."""
    text = F.trim(text)
    is_iso_format = text.rlike(
        rf"^(?:{_DATE_PATTERN}|(?:{_DATETIME_SECONDS_PATTERN}|{_DATETIME_MINUTES_PATTERN}){_OFFSET_PATTERN}?)\z"
    )
    return F.when(is_iso_format, F.substring(text, 1, 10).try_cast("date"))


def parse_timestamp_ntz(text: ColumnOrName, pattern: str) -> Column:
    """Parse a naive datetime as a wall-clock timestamp using a Spark datetime pattern; null if invalid."""
    return F.try_to_timestamp(
        F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
