"""Aggregate functions that ignore None, matching SQL null semantics."""

from collections import defaultdict
from statistics import fmean


def drop_nulls(values) -> list:
    return [value for value in values if value is not None]


def mean(values):
    return fmean(non_null) if (non_null := drop_nulls(values)) else None


def total(values):
    return sum(non_null) if (non_null := drop_nulls(values)) else None


def least(values):
    return min(drop_nulls(values), default=None)


def max_or_none(values):
    return max(drop_nulls(values), default=None)


def first(*values):
    return next(iter(drop_nulls(values)), None)


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
