"""Date expressions that do not depend on the session time zone.

Timestamps in the raw data are instants (UTC). Calendar dates of an instant are
taken in UTC from its microseconds since the epoch, so results are the same in
every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_number(d: str | Column) -> Column:
    """Days since 1970-01-01 of a date, for range frames over calendar days."""
    return F.unix_date(_col(d))


def month_start(d: str | Column) -> Column:
    """First day of a date's calendar month."""
    return F.trunc(_col(d), "month")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates), as an INT."""
    return F.datediff(_col(later), _col(earlier))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` (timestamps), as a DOUBLE."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
