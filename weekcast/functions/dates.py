"""Date helpers for weekly data (weeks start on Monday)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_monday(c: str | Column) -> Column:
    """True on Mondays; null for a null date.  ``weekday`` counts Monday as 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.weekday(c) == 0


def monday_of(c: str | Column) -> Column:
    """The Monday on or before a date (or the date part of a timestamp)."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.to_date(c)
    return F.date_sub(d, F.weekday(d))


def monday_before(as_of: str | dt.date) -> dt.date:
    """The Monday of the week containing ``as_of``: rows before it are completed weeks."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return as_of - dt.timedelta(days=as_of.weekday())
