"""Date expressions: integer dates, load times, months and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col


def normalize_as_of(as_of: str | dt.datetime | dt.date) -> str:
    """A load time as ``yyyy-MM-dd HH:mm:ss`` text, independent of any time zone."""
    if isinstance(as_of, dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(as_of, dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    text = str(as_of).strip()
    parsed = dt.datetime.fromisoformat(text)
    return parsed.strftime("%Y-%m-%d %H:%M:%S")


def load_timestamp(as_of: str) -> Column:
    """The load time as a ``timestamp_ntz`` literal."""
    return F.lit(normalize_as_of(as_of)).cast("timestamp_ntz")


def load_date(as_of: str) -> Column:
    """The calendar date of the load time."""
    return F.lit(normalize_as_of(as_of)[:10]).cast("date")


def int_to_date(c: str | Column, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL, 0, anything that is not exactly eight digits, and eight digits that
    name no calendar day all give NULL. With ``strict`` an eight-digit value
    that is no date raises instead. The date is built with integer arithmetic
    (year, month and day checked before ``make_date``), which is several times
    faster than parsing text and never raises for bad input.
    """
    v = col(c).cast("long")
    year = (v / 10000).cast("int")
    month = ((v / 100).cast("long") % 100).cast("int")
    day = (v % 100).cast("int")
    eight_digits = (v >= 10000000) & (v <= 99999999)
    month_ok = (month >= 1) & (month <= 12)
    first = F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))
    real_day = month_ok & (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    parsed = F.when(eight_digits & real_day, F.make_date(year, month, day))
    if strict:
        return F.when(eight_digits & ~real_day,
                      F.raise_error(F.concat(F.lit("not a yyyyMMdd date: "), v.cast("string")))
                      .cast("date")).otherwise(parsed)
    return parsed


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(c), "month")


def whole_years_between(start: str | Column, end: str | Column) -> Column:
    """Completed years from ``start`` to ``end`` (an age at a date)."""
    s, e = col(start), col(end)
    years = F.year(e) - F.year(s)
    before_birthday = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end`` as an int (negative when end is earlier)."""
    return F.datediff(col(end), col(start)).cast("int")
