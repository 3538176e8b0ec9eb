"""Calendar columns derived from epoch-second block timestamps.

All buckets are computed arithmetically from the epoch-second value and
the proleptic Gregorian calendar, so they are UTC by construction and do
not depend on the session or worker time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the
# range of instants that have a calendar month.  Anything outside (for
# example a millisecond value read as seconds) has no month.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_ts(ts: str | Column) -> Column:
    """True when the epoch-second timestamp falls in years 1 to 9999 (UTC)."""
    t = _col(ts)
    return t.isNotNull() & t.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an epoch-second timestamp, null outside years 1-9999."""
    t = _col(ts)
    return F.when(valid_ts(t), F.date_from_unix_date(F.floor(t / SECONDS_PER_DAY).cast("int")))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of the timestamp."""
    return F.trunc(utc_day(ts), "month")


def month_label(ts: str | Column) -> Column:
    """UTC calendar month written 'MM-YYYY' (the label used by every monthly series)."""
    return F.date_format(utc_day(ts), "MM-yyyy")


def label_to_month_start(label: str | Column) -> Column:
    """Parse an 'MM-YYYY' label back to the first day of that month."""
    return F.to_date(F.concat(F.lit("01-"), _col(label)), "dd-MM-yyyy")


def month_index(start: str | Column) -> Column:
    """Months since 01-1970 for a first-of-month date (01-1970 is 0)."""
    d = _col(start)
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_day(ts))
