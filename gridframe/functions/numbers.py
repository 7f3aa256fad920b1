"""Numeric parsing and null-preserving arithmetic."""

from collections.abc import Sequence
from functools import reduce
from math import inf
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName, as_column

# Spark's cast also accepts "NaN", "Infinity", "1d" and hexadecimal, none of which is a valid measurement.
DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def number(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal point notation, returning null for invalid input."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"^ *{DECIMAL_PATTERN} *\z") & (F.abs(value) < inf), value
    )


def comma_number(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal comma notation, returning null for invalid input."""
    return number(F.replace(text, F.lit(","), F.lit(".")))


def loose_number(text: ColumnOrName) -> Column:
    """Parse a number in German or English notation, ignoring spaces.

    If a comma is present, it is the decimal separator and all dots are thousands separators, so `1.234,5` is
    1234.5, `1.234` is 1.234 and `1,234.5` is 1.2345.
    """
    text = as_column(text)
    german = F.translate(text, ",. \u00a0", ".")
    english = F.translate(text, " \u00a0", "")
    return number(F.when(text.contains(","), german).otherwise(english))


def whole_number(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer, including forms like `2024.0`, returning null for invalid input."""
    digits = F.regexp_extract(text, r"^ *([+-]?\d+)(?:\.0*)? *\z", 1)
    return F.when(digits != "", digits.try_cast(data_type))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip a value to a range. Unlike Spark's `greatest` and `least`, this preserves nulls."""
    clipped = F.when(value < low, float(low))
    if high is not None:
        clipped = clipped.when(value > high, float(high))
    return clipped.otherwise(value)


def round_for_sorting(value: ColumnOrName) -> Column:
    """Round a sort key so that values differing only by floating-point summation order compare equal."""
    return F.round(value, 9)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is null or zero."""
    return F.try_divide(100.0 * as_column(part), total)


def row_sum(*values: ColumnOrName) -> Column:
    """Return the row-wise sum of non-null values, or null if all are null."""
    return F.when(F.coalesce(*values).isNotNull(), reduce(add, map(or_zero, values)))


def row_mean(*values: ColumnOrName) -> Column:
    """Return the row-wise mean of non-null values, or null if all are null."""
    non_null_count = reduce(add, [F.isnotnull(value).cast("int") for value in values])
    return F.try_divide(row_sum(*values), non_null_count)


def band(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the 1-based bin index of a value. Each bin includes its lower edge."""
    value = as_column(value)
    return reduce(add, [(value >= edge).cast("int") for edge in edges], F.lit(1))
