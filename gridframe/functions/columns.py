"""Helpers for functions that accept either a Column or a column name."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, to avoid re-evaluating it for every array element."""
    return F.get(F.transform(F.array(value), func), 0)


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*[as_column(value).alias(name) for name, value in fields.items()])


def explode_structs(*structs: Column) -> Column:
    """Emit one row per struct, producing multiple projections of a row in a single pass."""
    return F.inline(F.array(*structs))
