"""Time helpers.  All store timestamps are naive (TIMESTAMP_NTZ); literals are built
as TIMESTAMP_NTZ so the session time zone can never move a day boundary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.datetime | dt.date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def day_bounds(day: dt.date | dt.datetime | str) -> tuple[Column, Column]:
    """[midnight, next midnight) of ``day`` as TIMESTAMP_NTZ literals."""
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day)
    return ntz(start), ntz(start + dt.timedelta(days=1))


def lookback_cutoff(as_of: dt.datetime | str, days: int) -> Column:
    """``as_of`` minus ``days`` days, keeping the time of day."""
    return ntz(as_datetime(as_of) - dt.timedelta(days=days))


def iso_micros(value: dt.datetime | str) -> str:
    """'yyyy-MM-ddTHH:mm:ss.ffffff' with six fraction digits."""
    return as_datetime(value).isoformat(timespec="microseconds")


def half_hour_slot(ts: Column) -> Column:
    """Start of the 30-minute slot holding ``ts``, on the hour or half hour (TIMESTAMP_NTZ)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.when(F.minute(ts) >= 30, F.lit(30)).otherwise(F.lit(0)), F.lit(0))
