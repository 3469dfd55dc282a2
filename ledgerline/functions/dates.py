"""UTC day windows over a timestamp column.

Day predicates are written as half-open timestamp ranges, not as
``to_date(ts) = day``, so that they reach the Parquet scan as pushed filters and
prune row groups by their min/max statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(day) -> Column:
    """Literal timestamp of 00:00:00 UTC on ``day``."""
    d = as_date(day)
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=UTC))


def utc_date(ts: str | Column = "block_timestamp") -> Column:
    """The UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def between_days(ts: str, start, end) -> Column:
    """``start <= date(ts) <= end``, both inclusive; a reversed range matches nothing."""
    s, e = as_date(start), as_date(end)
    c = F.col(ts)
    return (c >= midnight(s)) & (c < midnight(e + dt.timedelta(days=1)))


def on_day(ts: str, day) -> Column:
    """``date(ts) = day`` in UTC: from 00:00:00 inclusive to the next midnight exclusive."""
    return between_days(ts, day, day)


def day_runs(days: Iterable) -> list[tuple[dt.date, dt.date]]:
    """Collapse a set of dates into maximal runs of consecutive days."""
    ordered = sorted({as_date(d) for d in days})
    runs: list[list[dt.date]] = []
    for d in ordered:
        if runs and runs[-1][1] + dt.timedelta(days=1) == d:
            runs[-1][1] = d
        else:
            runs.append([d, d])
    return [(a, b) for a, b in runs]


def on_days(ts: str, days: Iterable) -> Column:
    """``date(ts)`` in a set of days, as an OR of pushable ranges; empty set matches nothing."""
    ranges = [between_days(ts, a, b) for a, b in day_runs(days)]
    if not ranges:
        return F.lit(False)
    return reduce(lambda x, y: x | y, ranges)
