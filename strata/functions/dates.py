"""Column expressions for dates and the run clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-04-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_timestamp(as_of: str) -> Column:
    """The run clock as a ``timestamp_ntz`` literal, so no time zone applies."""
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str) -> Column:
    return as_of_timestamp(as_of).cast("date")


def int_to_date(c: str | Column) -> Column:
    """``yyyymmdd`` integer to a date; NULL, 0, a length other than 8 or an
    impossible calendar date gives NULL. No range bound is applied.

    The digits are split arithmetically and checked against the month's
    length before ``make_date`` runs, which is several times cheaper than
    formatting the number as text and parsing it back (a negative number is
    never a valid eight-character date, and an eight-digit one is at least
    10000101)."""
    x = _col(c)
    year = F.floor(x / 10000).cast("int")
    month = (F.floor(x / 100) % 100).cast("int")
    day = (x % 100).cast("int")
    plausible = (x >= 10000101) & (x <= 99991231) & (month >= 1) & (month <= 12) & (day >= 1)
    month_length = F.dayofmonth(F.last_day(F.when(plausible, F.make_date(year, month, F.lit(1)))))
    return F.when(plausible & (day <= month_length), F.make_date(year, month, day))


def int_date_failure(c: str | Column, lo: int | None, hi: int) -> Column:
    """True when an integer date is non-positive, not eight characters long,
    above ``hi`` or below ``lo``; NULL passes (false)."""
    col = _col(c)
    bad = (col <= 0) | (F.length(col.cast("string")) != 8) | (col > hi)
    if lo is not None:
        bad = bad | (col < lo)
    return F.coalesce(bad, F.lit(False))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(_col(c), "month")
