"""The lenient order-date reading.

An order's creation date is read by its leading year-month-day only:
optional spaces, 1 to 4 ASCII digits, '-', optional spaces, 1 to 4 digits,
'-', optional spaces, 1 to 4 digits, then a non-digit or the end. Whatever
follows (a time, 'T', a carriage return) is ignored. Out-of-range parts roll
over instead of failing: the day is 1 January of year y plus m-1 months plus
d-1 days, so 2015-02-30 is 2 March and month 14 is February of the next year.
Years below 1 and text that does not match give NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PREFIX = r"^ *([0-9]{1,4})- *([0-9]{1,4})- *([0-9]{1,4})(?:[^0-9]|$)"


def lenient_date(c: Column | str) -> Column:
    """DATE of the leading year-month-day of `c`, or NULL when it does not resolve."""
    c = F.col(c) if isinstance(c, str) else c
    y, m, d = (F.regexp_extract(c, DATE_PREFIX, i).try_cast("int") for i in (1, 2, 3))
    day = F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)
    return F.when(y >= 1, day)


def to_cutoff(cutoff: str | dt.date | dt.datetime | Column | None) -> Column:
    """A cutoff day as a DATE column; None means the current UTC date."""
    if cutoff is None:
        return utc_day(F.current_timestamp())
    if isinstance(cutoff, Column):
        return cutoff.cast("date")
    if isinstance(cutoff, dt.datetime):
        cutoff = cutoff.date()
    if isinstance(cutoff, dt.date):
        return F.lit(cutoff)
    return F.lit(str(cutoff)).cast("date")


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp in the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
