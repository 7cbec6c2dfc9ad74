"""Calendar helpers: YYYYMMDD keys, point-in-time cut-offs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_key(key: Column) -> Column:
    """INT YYYYMMDD -> DATE."""
    return F.to_date(key.cast("string"), "yyyyMMdd")


def key_from_date(d: Column) -> Column:
    """DATE -> INT YYYYMMDD."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def midnight(d: Column) -> Column:
    """A DATE as TIMESTAMP_NTZ at 00:00, for 'public on that day' tests.

    A filing accepted at 16:05 is therefore first visible the next day."""
    return d.cast("timestamp_ntz")


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO string and return a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip())


def date_key_of(value) -> int:
    """A date (or ISO string) as its YYYYMMDD integer key."""
    return int(as_date(value).strftime("%Y%m%d"))


def days_before(value, days: int) -> _dt.date:
    return as_date(value) - _dt.timedelta(days=days)


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def normalize_symbols(symbols) -> list[str] | None:
    """Trim and upper-case a user's symbol list; None means all symbols."""
    if symbols is None:
        return None
    if isinstance(symbols, str):
        symbols = [symbols]
    return sorted({str(s).strip().upper() for s in symbols})
